"""Column names and business defaults shared by all jobs."""

from dataclasses import dataclass
from datetime import date

LOAN_DAY_KEYS = ("loan_id", "full_date")
ID_COLUMNS = ("loan_id", "user_id", "full_date")
LABEL_COLUMN = "auto_cure_flag"
SCORE = "pred_pd"
FLAG_COLUMN = "pred_pd_binary_tc_thresh"
CATEGORY_COLUMNS = (
    "city",
    "disposition",
    "loan_type",
    "user_type",
    "verification_type",
    "risk_bucket",
)

# Next-day outcomes, which must be excluded from model features to prevent target leakage.
OUTCOME_COLUMNS = (LABEL_COLUMN, "roll_flag", "next_day_dpd")

# Sentinels for missing numeric and categorical values, and the placeholder that upstream systems use for "unknown".
MISSING_NUMBER = -99999.0
MISSING_CATEGORY = "missing"
MISSING_PLACEHOLDER = "--"

# Target share of overdue loans to flag as auto-cure, and the two feature selection thresholds.
COVERAGE_TARGET = 0.35
IV_THRESHOLD = 0.01
VARIANCE_TARGET = 0.70

# Start date for a job with no previous successful run.
DEFAULT_START = date(2023, 4, 1)

SEED = 42

# Names of the production (champion) cure model and its challenger in the lake.
CURE_MODEL = "DS"
CHALLENGER_MODEL = "ANL"


@dataclass(frozen=True)
class SamplePeriods:
    """Date boundaries of the training, out-of-time and validation samples."""

    start: date = date(2023, 4, 1)
    train_end: date = date(2023, 5, 15)
    oot_end: date = date(2023, 5, 25)
    validation_end: date = date(2023, 5, 31)

    def __post_init__(self) -> None:
        if not self.start <= self.train_end <= self.oot_end <= self.validation_end:
            raise ValueError(f"Sample dates must ascend: {self}")


SAMPLE_PERIODS = SamplePeriods()
