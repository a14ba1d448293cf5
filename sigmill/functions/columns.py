"""Column expressions shared by the signal jobs. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class names and their fixed codes: Buy 0, Hold 1, Sell 2.
CLASSES = ["Buy", "Hold", "Sell"]
BUY, HOLD, SELL = CLASSES


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_key(col) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_c(col), "month")


def pct_change(base, later) -> Column:
    """``(later - base) / later * 100``; null when either is null or ``later`` is 0."""
    later = _c(later)
    return F.try_divide(later - _c(base), later) * F.lit(100.0)


def _finite(pct) -> Column:
    pct = _c(pct)
    return F.when(~F.isnan(pct), pct)


def trend_label(pct, limit: float = 5.0) -> Column:
    """``Buy`` above ``limit``, ``Hold`` up to and including it, null for null."""
    pct = _finite(pct)
    return F.when(pct > F.lit(limit), F.lit(BUY)).when(pct <= F.lit(limit), F.lit(HOLD))


def trend_label_3way(pct, limit: float = 5.0) -> Column:
    """``Sell`` up to and including ``-limit``, ``Hold`` up to ``limit``, else ``Buy``."""
    pct = _finite(pct)
    return (F.when(pct <= F.lit(-limit), F.lit(SELL))
            .when(pct <= F.lit(limit), F.lit(HOLD))
            .when(pct > F.lit(limit), F.lit(BUY)))


def class_code(label) -> Column:
    """Fixed class code of a label (Buy 0, Hold 1, Sell 2) as a double."""
    label = _c(label)
    return (F.when(label == BUY, 0.0).when(label == HOLD, 1.0)
            .when(label == SELL, 2.0).cast("double"))


def class_name(code) -> Column:
    """Label of a class code."""
    return F.element_at(F.array(*[F.lit(c) for c in CLASSES]), _c(code).cast("int") + 1)


def argmax_class(probability) -> Column:
    """0-based index of the largest probability; the first index wins a tie."""
    p = _c(probability)
    return F.array_position(p, F.array_max(p)).cast("int") - 1


def round_half_even_2(col) -> Column:
    """Two decimals, halves to even after scaling by 100 in double precision."""
    return F.rint(_c(col) * F.lit(100.0)) / F.lit(100.0)


def buy_call(trend) -> Column:
    return F.coalesce(_c(trend) == F.lit(BUY), F.lit(False))


def good_accuracy(accuracy) -> Column:
    return F.coalesce(_c(accuracy) >= F.lit(0.5), F.lit(False))


def hash_order(seed: int, *cols) -> Column:
    """A partitioning-independent pseudo-random order key for rows."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *[_c(c).cast("string") for c in cols]))
