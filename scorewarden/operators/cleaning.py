"""Outlier capping, missing-value indicators, imputation and banding. No operator here drops rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.features import AGE_BANDS, INPUTS, Cap, Caps
from scorewarden.functions import sqltext as sql
from scorewarden.operators.frames import aggregate_features, unpivot_features
from scorewarden.operators.quantiles import exact_medians

FillValues = Mapping[str, float | None]
Bands = Mapping[str, tuple[float | None, float | None]]


def cap_outliers(df: DataFrame, caps: Caps) -> DataFrame:
    """Clip features to their caps, as doubles. Missing values stay NULL; absent columns are skipped."""
    capped_cols = [name for name in df.columns if name in caps]
    return df.withColumns(
        {name: F.expr(_clip(sql.present(name), caps[name])) for name in capped_cols}
    )


def cap_audit(df: DataFrame, caps: Caps, by: Sequence[str] = ()) -> DataFrame:
    """Count each capped feature's values beyond each bound, and report its maximum before and after capping."""

    def build_audit_exprs(name: str) -> dict[str, str]:
        value, (lower, upper) = sql.present(name), caps[name]
        return {
            "n_present": f"count({value})",
            "low_hits": f"count_if({value} < {sql.double(lower)})",
            "high_hits": f"count_if({value} > {sql.double(upper)})",
            "raw_max": f"max({value})",
            "capped_max": _clip(f"max({value})", caps[name]),
        }

    has_bounds = F.col("feature").isin(
        [name for name, cap in caps.items() if cap != Cap()]
    )
    return (
        aggregate_features(
            df, [name for name in df.columns if name in caps], build_audit_exprs, by
        )
        .filter(has_bounds)
        .withColumn("max_changed", F.expr("NOT (raw_max <=> capped_max)"))
    )


def add_missing_indicators(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a 0/1 ``<feature>_missing`` column so missing values can be identified after imputation."""
    return df.withColumns(
        {
            f"{name}_missing": F.expr(f"int({sql.present(name)} IS NULL)")
            for name in features
        }
    )


def fit_medians(df: DataFrame, features: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each feature's non-missing values, or ``None`` if it has none."""
    medians = dict(exact_medians(unpivot_features(df, features), ["feature"]).collect())
    return {name: medians.get(name) for name in features}


def impute_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace each feature's missing values with its fill value."""
    return df.withColumns(
        {
            name: F.expr(f"coalesce({sql.present(name)}, {sql.double(fill_value)})")
            for name, fill_value in fill_values.items()
        }
    )


def select_features(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the model inputs in ``df``, in ``INPUTS`` order, omitting the protected features in ``exclude``."""
    return [name for name in INPUTS if name in df.columns and name not in exclude]


def assign_bands(
    df: DataFrame, feature: str = "age", bands: Bands = AGE_BANDS
) -> DataFrame:
    """Add the ``band`` where ``low <= feature < high``, or NULL if the value is missing or matches no band."""
    value = sql.present(feature)
    cases = []
    for name, (low, high) in bands.items():
        lower_condition = (
            f"{value} IS NOT NULL" if low is None else f"{value} >= {sql.double(low)}"
        )
        upper_condition = "true" if high is None else f"{value} < {sql.double(high)}"
        cases.append(
            f"WHEN {lower_condition} AND {upper_condition} THEN {sql.string(name)}"
        )
    return df.withColumn("band", F.expr(f"CASE {' '.join(cases)} END"))


def _clip(value: str, cap: Cap) -> str:
    """Build SQL to clip ``value``. Avoids ``least`` and ``greatest``, which would replace NULL with the cap."""
    lower, upper = map(sql.double, cap)
    return (
        f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} "
        f"ELSE {value} END"
    )
