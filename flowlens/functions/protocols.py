"""Protocol encodings: static IANA-style codes, plain numbers and data-derived category codes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.numeric import text_to_double
from flowlens.functions.text import lower
from flowlens.operators.common import few_rows

# Protocol names and their static codes (IANA protocol numbers, RTP/RTCP ports,
# the ARP ethertype); every other name is 0.
STATIC_PROTOCOL_CODES = {
    "tcp": 6,
    "udp": 17,
    "icmp": 1,
    "rtp": 5004,
    "rtcp": 5005,
    "arp": 2054,
    "ipv6-icmp": 58,
    "igmp": 2,
    "esp": 50,
    "gre": 47,
    "rarp": 0,
}


def _code_map() -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(STATIC_PROTOCOL_CODES.items())])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def static_code(protocol, trim: bool = False) -> Column:
    """Lower-cased digits-only text -> that integer; known names -> their code; else 0 (NULL -> 0)."""
    t = lower(_col(protocol).cast("string"))
    if trim:
        t = F.trim(t)
    digits = t.rlike("^[0-9]+$")
    return F.coalesce(F.when(digits, t.try_cast("bigint")), F.element_at(_code_map(), t).cast("bigint"), F.lit(0)).cast("bigint")


def numeric_code(protocol) -> Column:
    """The trimmed text as a number, else 0."""
    return F.coalesce(text_to_double(protocol), F.lit(0.0))


def category_codes(df: DataFrame, column: str, out: str, partition_by: list[str] | None = None,
                   null_code: int | None = -1, null_text: str | None = None) -> DataFrame:
    """Add ``out`` = 0-based position of ``column`` among its sorted distinct texts.

    The distinct values are computed once (a small aggregate), ranked there, and
    joined back (broadcast if they are few, so that a frequent text is not
    shuffled to one task). ``partition_by`` ranks
    within each group (e.g. per upload). ``null_text`` replaces NULL before
    ranking; otherwise NULL gets ``null_code``.
    """
    keys = list(partition_by or [])
    value = F.col(column).cast("string")
    if null_text is not None:
        value = F.coalesce(value, F.lit(null_text))
    tagged = df.withColumn("__cat_value", value)
    distinct = tagged.select(*keys, "__cat_value").where(F.col("__cat_value").isNotNull()).distinct()
    ranked = distinct.withColumn(
        out,
        (F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("__cat_value").asc())) - 1).cast("int"))
    small = F.broadcast(ranked) if few_rows(distinct) else ranked
    joined = tagged.join(small, on=keys + ["__cat_value"], how="left")
    if null_code is not None:
        joined = joined.withColumn(out, F.coalesce(F.col(out), F.lit(null_code)).cast("int"))
    return joined.drop("__cat_value")
