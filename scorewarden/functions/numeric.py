"""Column expressions for rounding, rate comparisons and basic statistics."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

_NOISE_DECIMALS = 12

# Above the cutoff the tail probability is below 1e-16; up to it the series converges within this many terms.
_CHI2_TAIL_CUTOFF = 70.0
_CHI2_SERIES_TERMS = 130


def round_half_even(value: Column | str, decimals: int = 4) -> Column:
    """Round half to even for reporting, first removing floating-point noise that could mask an exact tie."""
    return F.bround(F.bround(value, _NOISE_DECIMALS), decimals)


def rounded_sort_key(value: Column, decimals: int) -> Column:
    """Return a sort key that compares values rounded to ``decimals`` places."""
    return F.rint(value * 10.0**decimals)


def rate_ratio(count: str, total: str, other_count: str, other_total: str) -> Column:
    """Compute ``(count / total) / (other_count / other_total)``, or NULL if undefined.

    Uses a single division so that a ratio exactly at a threshold compares equal to it.
    """
    return F.try_divide(_product(count, other_total), _product(other_count, total))


def rate_difference(
    count: str, total: str, other_count: str, other_total: str
) -> Column:
    """Compute ``count / total - other_count / other_total`` with a single division, as in ``rate_ratio``."""
    return F.try_divide(
        _product(count, other_total) - _product(other_count, total),
        _product(total, other_total),
    )


def _product(left_col: str, right_col: str) -> Column:
    """Multiply two count columns as doubles to avoid bigint overflow on large tables."""
    return F.col(left_col).cast("double") * F.col(right_col)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def logit(probability: Column) -> Column:
    """Convert a probability to log-odds, returning NULL at 0 and 1."""
    return F.log(probability) - F.log1p(-probability)


def lookup(key_col: str, mapping: Mapping[Any, Any]) -> Column:
    """Look up the value of ``key_col`` in a small dictionary, returning NULL for missing keys."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), F.col(key_col))


def yates_chi2(a: str, b: str, c: str, d: str) -> Column:
    """Compute Yates-corrected chi-square for the contingency table ``[[a, b], [c, d]]``; 0 if a margin is zero."""
    w, x, y, z = (F.col(name).cast("double") for name in (a, b, c, d))
    total = w + x + y + z
    corrected_diff = F.greatest(F.abs(w * z - x * y) - total / 2, F.lit(0.0))
    margin_product = (w + x) * (y + z) * (w + y) * (x + z)
    return F.when(
        margin_product > 0, total * corrected_diff**2 / margin_product
    ).otherwise(0.0)


def chi2_p_value(statistic: Column) -> Column:
    """Compute the upper-tail chi-square p-value for one degree of freedom, accurate to about 1e-14.

    Spark has no error function, so this sums the power series of the lower tail.
    """
    series = F.aggregate(
        F.sequence(F.lit(_CHI2_SERIES_TERMS), F.lit(1)),
        F.lit(1.0),
        lambda acc, k: 1 + acc * statistic / (2 * k + 1),
    )
    lower_tail = F.sqrt(2 * statistic / F.pi()) * F.exp(-statistic / 2) * series
    return F.when(statistic > _CHI2_TAIL_CUTOFF, 0.0).otherwise(F.abs(1 - lower_tail))
