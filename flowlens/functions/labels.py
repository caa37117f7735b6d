"""The six label rules used by the detectors and classifiers.

Each rule maps a free-text label to 0 (benign) / 1 (malicious). They differ on
purpose: detectors were built against different exports, and every job keeps
its own rule, so each is exposed under its own name.

``upper`` and ``trim`` are Spark's: ``trim`` removes spaces only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions.text import upper


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_benign_or_normal(label) -> Column:
    """Rule 1: 0 when the upper-cased text contains BENIGN or NORMAL, else 1 (NULL -> 1)."""
    u = upper(_col(label))
    return F.when(u.contains("BENIGN") | u.contains("NORMAL"), 0).otherwise(1).cast("int")


def tristate(label) -> Column:
    """Rule 2: benign words or '0' -> 0, MALICIOUS/ATTACK or '1' -> 1, anything else NULL."""
    s = upper(F.trim(_col(label)))
    return (F.when(s.contains("BENIGN") | s.contains("NORMAL") | (s == "0"), 0)
            .when(s.contains("MALICIOUS") | s.contains("ATTACK") | (s == "1"), 1)
            .cast("int"))


def benign_or_zero(label) -> Column:
    """Rule 3: 0 when the upper-cased text contains BENIGN or equals '0', else 1 (NORMAL is 1)."""
    u = upper(_col(label))
    return F.when(u.contains("BENIGN") | (u == "0"), 0).otherwise(1).cast("int")


def strict_benign(label) -> Column:
    """Rule 4: 0 iff the trimmed upper-cased text equals BENIGN."""
    return F.when(upper(F.trim(_col(label))) == "BENIGN", 0).otherwise(1).cast("int")


def strict_benign_untrimmed(label) -> Column:
    """Rule 5: 0 iff the upper-cased text equals BENIGN (spaces count)."""
    return F.when(upper(_col(label)) == "BENIGN", 0).otherwise(1).cast("int")


def numeric_label(label) -> Column:
    """Rule 6: the trimmed text as a number truncated toward zero; non-numbers and NULL -> 0."""
    from flowlens.functions.numeric import text_to_double

    v = text_to_double(label)
    return F.coalesce(F.when(F.abs(v) < 2.0 ** 31, v.cast("int")), F.lit(0)).cast("int")


RULES = {
    "l1": contains_benign_or_normal,
    "l2": tristate,
    "l3": benign_or_zero,
    "l4": strict_benign,
    "l5": strict_benign_untrimmed,
    "l6": numeric_label,
}
