"""Column expressions for coercing dirty text to numbers and keeping arithmetic finite.

All helpers return native Spark expressions, so they stay inside whole-stage codegen.
Spark's ANSI mode makes ``cast('6d' as double)`` throw and ``try_cast('6d' as double)``
return 6.0, so text is checked against an explicit pattern before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or scientific notation, as a whole cell after trimming.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Whole decimal numbers (ports, frame lengths of the transport view).
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Infinity spelled as the flow-upload exports spell it.
INFINITY_PATTERN = r"(?i)^[+-]?inf$"

INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_double(c) -> Column:
    """Trimmed decimal/scientific text as DOUBLE, anything else NULL."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def text_to_double_with_inf(c) -> Column:
    """As :func:`text_to_double`, also accepting ``inf``/``-inf``."""
    t = F.trim(_col(c).cast("string"))
    return (F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
            .when(t.rlike(INFINITY_PATTERN),
                  F.when(F.startswith(t, F.lit("-")), F.lit(-INF)).otherwise(F.lit(INF))))


def text_to_long(c) -> Column:
    """Trimmed whole decimal text as BIGINT, anything else NULL."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def nan_to_null(c) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def finite_or(c, fill: float = 0.0) -> Column:
    """Replace NULL, NaN and +/-infinity by ``fill``."""
    c = _col(c)
    bad = c.isNull() | F.isnan(c) | (c == F.lit(INF)) | (c == F.lit(-INF))
    return F.when(bad, F.lit(fill)).otherwise(c)


def div(a, b) -> Column:
    """IEEE division (x/0 gives +/-inf or NaN) without ANSI errors.

    Callers scrub the result with :func:`finite_or`, which is what pandas-style
    feature code expects from a zero denominator.
    """
    a, b = _col(a).cast("double"), _col(b).cast("double")
    pos_inf, neg_inf = F.lit(INF), F.lit(-INF)
    return (F.when(b != 0, a / b)
            .when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
            .when(F.isnan(a) | (a == 0), F.lit(float("nan")))
            .when(a > 0, pos_inf).otherwise(neg_inf))


def ln1p(c) -> Column:
    """ln(1+x) with NumPy's edge values: -inf at -1, NaN below."""
    c = _col(c).cast("double")
    return (F.when(c > -1, F.log1p(c))
            .when(c == -1, F.lit(-INF))
            .when(c.isNotNull(), F.lit(float("nan"))))


def zero_to(c, value: float) -> Column:
    c = _col(c)
    return F.when(c == 0, F.lit(value)).otherwise(c)


def round6(c) -> Column:
    """Round half-to-even to six decimals (NumPy's rounding)."""
    return F.bround(_col(c), 6)
