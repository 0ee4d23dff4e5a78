"""Split the snapshot into training, testing and monitoring periods.

Sample boundaries are at midnight, so a row timestamped 10:00 on the last training date is already out-of-time.
Monitoring baselines use calendar days instead and include that entire date.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.functions.categories import is_labelled
from duecast.functions.dates import in_window, moment, parse_day
from duecast.settings import SAMPLE_PERIODS, SamplePeriods

TRAIN = "train"
OUT_OF_TIME = "oot"
VALIDATION = "validation"


def _full_date_timestamp() -> Column:
    return F.col("full_date").cast("timestamp_ntz")


def is_up_to(cutoff_date: date | str) -> Column:
    """Check whether `full_date` is at or before midnight at the start of `cutoff_date`; null if it is null."""
    return _full_date_timestamp() <= moment(parse_day(cutoff_date))


def between(start_date: date, end_date: date) -> Column:
    """Check whether `full_date` is between midnight on `start_date` and midnight on `end_date`, inclusive."""
    return _full_date_timestamp().between(moment(start_date), moment(end_date))


def split_out_of_time(
    df: DataFrame, cutoff_date: date | str = SAMPLE_PERIODS.train_end
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those up to midnight on `cutoff_date` and those after it. Rows with a null date are dropped."""
    return df.filter(is_up_to(cutoff_date)), df.filter(~is_up_to(cutoff_date))


def split_name(cutoff_date: date | str = SAMPLE_PERIODS.train_end) -> Column:
    """Return the name of the split that `split_out_of_time` assigns each row to."""
    return F.when(is_up_to(cutoff_date), TRAIN).when(
        ~is_up_to(cutoff_date), OUT_OF_TIME
    )


def sample_period(periods: SamplePeriods = SAMPLE_PERIODS) -> Column:
    """Return each row's period: 'before', 'train', 'oot', 'validation' or 'after', or null if its date is null."""
    return (
        F.when(_full_date_timestamp() < moment(periods.start), "before")
        .when(is_up_to(periods.train_end), TRAIN)
        .when(is_up_to(periods.oot_end), OUT_OF_TIME)
        .when(is_up_to(periods.validation_end), VALIDATION)
        .when(_full_date_timestamp().isNotNull(), "after")
    )


def get_training_rows(
    df: DataFrame, label_col: str | None, periods: SamplePeriods = SAMPLE_PERIODS
) -> DataFrame:
    """Return the rows in the training period, keeping only labelled rows if `label_col` is given."""
    train_df = df.filter(between(periods.start, periods.train_end))
    return train_df.filter(is_labelled(label_col)) if label_col else train_df


def in_baseline(
    date_col: Column | str = "full_date", periods: SamplePeriods = SAMPLE_PERIODS
) -> Column:
    """Check whether a calendar day is in the training period, which is the baseline for measuring drift."""
    return in_window(date_col, periods.start, periods.train_end + timedelta(days=1))
