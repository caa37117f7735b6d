"""Upper and lower case without a slow start.

Spark's ``upper`` and ``lower`` prepare tables for all of Unicode when an executor first calls them, which takes it
several seconds. Texts whose only letters are ASCII, nearly all labels and protocol names, don't need them.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII, and beyond it only characters without case: punctuation, spaces, controls and the mark for undecodable bytes.
PLAIN = r"^[\p{ASCII}\p{P}\p{Z}\p{Cc}\x{FFFD}]*+$"


def upper(c: Column) -> Column:
    """As Spark's ``upper``."""
    return F.when(c.rlike(PLAIN), F.translate(c, ascii_lowercase, ascii_uppercase)).otherwise(F.upper(c))


def lower(c: Column) -> Column:
    """As Spark's ``lower``."""
    return F.when(c.rlike(PLAIN), F.translate(c, ascii_uppercase, ascii_lowercase)).otherwise(F.lower(c))
