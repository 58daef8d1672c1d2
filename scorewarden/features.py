"""Credit model definitions: the label, features, default caps and age bands."""

from collections.abc import Mapping
from typing import NamedTuple


class Cap(NamedTuple):
    """Clipping bounds for a feature; ``None`` leaves that side unbounded."""

    lower: float | None = None
    upper: float | None = None


Caps = Mapping[str, Cap]

SEED = 42

# 1 if the borrower became 90 days past due within two years, else 0.
LABEL = "defaulted"

FEATURES = (
    "utilization",
    "age",
    "late_30_59",
    "debt_ratio",
    "income",
    "open_lines",
    "late_90",
    "estate_loans",
    "late_60_89",
    "dependents",
)

# Features with missing values in the development sample. Each gets a missing indicator as a model input.
IMPUTED = ("income", "dependents")
INPUTS = (*FEATURES, "income_missing", "dependents_missing")

# Features with enough distinct values for decile bins; the other inputs are small counts or flags.
CONTINUOUS = ("utilization", "age", "debt_ratio", "income", "open_lines")

# Fallback caps for data without a feature_specs table. Delinquency counts above 96 are credit bureau codes.
DEFAULT_CAPS: Caps = {
    "utilization": Cap(upper=1),
    "age": Cap(18, 100),
    "late_30_59": Cap(upper=96),
    "debt_ratio": Cap(upper=5000),
    "income": Cap(),
    "open_lines": Cap(upper=58),
    "late_90": Cap(upper=96),
    "estate_loans": Cap(upper=54),
    "late_60_89": Cap(upper=96),
    "dependents": Cap(),
}

# Fair-lending age bands: lower bound inclusive, upper bound exclusive.
AGE_BANDS = {"young": (None, 30), "middle": (30, 60), "senior": (60, None)}

# Expected sign of each feature's effect on default risk, according to credit theory.
EXPECTED_SIGNS = {
    "utilization": 1,
    "age": -1,
    "late_30_59": 1,
    "debt_ratio": 1,
    "income": -1,
    "late_90": 1,
    "late_60_89": 1,
}
