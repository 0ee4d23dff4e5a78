"""Features derived from a loan's repayment history. DPD is days past due; EDI is the daily instalment."""

from pyspark.sql import DataFrame

from duecast.features.timeline import (
    HORIZON_DAYS,
    LOAN,
    Family,
    positive_flag_sql,
    cents_sql,
    select_features,
)
from duecast.functions.numbers import ratio_sql

# DPD thresholds whose upward crossings are counted, keyed by the label used in column names.
DPD_THRESHOLDS = {"1": 1, "2": 2, "3": 3, "4": 4, "5": 5, "10": 10, "10plus": 11}

# Runs of consecutive daily DPD increases to count, as (start DPD, end DPD).
DPD_TRANSITIONS = (
    (0, 2),
    (0, 3),
    (1, 2),
    (2, 3),
    (2, 6),
    (1, 6),
    (6, 11),
    (2, 11),
    (1, 11),
)

_NEXT_DAY_DPD = LOAN.previous("dpd", -1)


def with_history_features(
    panel: DataFrame, family: Family, *passthrough_cols: str
) -> DataFrame:
    """Compute a family's features for every panel row, reusing the panel's partitioning to avoid a shuffle."""
    daily_df = select_features(panel, panel.columns, family.daily)
    return select_features(
        daily_df, [LOAN.owner, LOAN.day, *passthrough_cols], family.features
    )


def _dpd_entry_sql(threshold: int) -> str:
    return (
        f"int(dpd >= {threshold} AND {LOAN.previous('dpd', default='0')} < {threshold})"
    )


def _sum_by_horizon(measure: str) -> dict[str, str]:
    return {"until_now": LOAN.total(measure)} | {
        f"last{n}days": LOAN.last_days(measure, n) for n in HORIZON_DAYS
    }


def _build_efficiency_features(prefix: str, paid_col: str) -> dict[str, str]:
    paid_sums = _sum_by_horizon(paid_col)
    due_sums = _sum_by_horizon("due_cents")
    return {
        f"{prefix}collections_efficiency_{horizon}": ratio_sql(
            paid_sums[horizon], due_sums[horizon]
        )
        for horizon in paid_sums
    }


def _build_dpd_entry_features(label: str) -> dict[str, str]:
    entry_flag_col = f"entered_{label}"
    count_exprs = (
        LOAN.horizons(entry_flag_col)
        | {
            f"previously_last{days}_days": LOAN.last_days(
                entry_flag_col, days, skip_days=1
            )
            for days in HORIZON_DAYS
        }
        | {"previously": LOAN.total(entry_flag_col, skip_days=1)}
    )
    return {
        f"went_into_dpd{label}_{horizon}": expr for horizon, expr in count_exprs.items()
    }


def _build_dpd_transition_family(start: int, end: int) -> Family:
    name = f"consecutively_moved_to_dpd{end}" + (f"from{start}" if start else "")
    return Family(
        daily={
            name: f"int(dpd = {end} AND {LOAN.previous('dpd', end - start, default='0')} = {start})"
        },
        features={
            f"{name}_until_now": LOAN.total(name),
            f"{name}_until_now_flag": positive_flag_sql(LOAN.total(name)),
        },
    )


# The only family that uses future data. To avoid target leakage, never use next-day DPD or the two labels as inputs.
OUTCOME_FEATURES = Family(
    daily={"tomorrow": _NEXT_DAY_DPD},
    features={
        "asondate_dpd": "dpd",
        "last_day_dpd": LOAN.previous("dpd"),
        "next_day_dpd": "tomorrow",
        "auto_cure_flag": "IF(dpd > 0, int(tomorrow = 0), NULL)",
        "roll_flag": "IF(dpd > 0, int(tomorrow > dpd), NULL)",
    },
)

EPISODE_FEATURES = Family(
    daily={"entered_1": _dpd_entry_sql(1)},
    features={
        "instance_number": LOAN.total("entered_1"),
        "max_ever_dpd": LOAN.so_far("max(dpd)"),
    },
)

ON_TIME_FEATURES = Family(
    daily={"on_time": "int(due_amount > 0 AND paid_amount >= due_amount)"},
    features={
        f"edi_paid_on_time_{horizon}": expr
        for horizon, expr in _sum_by_horizon("on_time").items()
    },
)

# Adjusted efficiency caps each day's payment at the amount due, so catch-up payments do not mask missed instalments.
EFFICIENCY_FEATURES = Family(
    daily={
        "due_cents": cents_sql("due_amount"),
        "paid_cents": cents_sql("paid_amount"),
        "capped_cents": cents_sql("least(paid_amount, due_amount)"),
    },
    features=_build_efficiency_features("", "paid_cents")
    | _build_efficiency_features("adj_", "capped_cents"),
)

DPD_ENTRY_FEATURES = Family(
    daily={
        f"entered_{label}": _dpd_entry_sql(threshold)
        for label, threshold in DPD_THRESHOLDS.items()
    },
    features={
        name: expr
        for label in DPD_THRESHOLDS
        for name, expr in _build_dpd_entry_features(label).items()
    },
)

RECENCY_FEATURES = Family(
    daily={},
    features={
        name: LOAN.days_since(LOAN.last_day(condition, skip_days=1))
        for name, condition in {
            "days_since_last_payment": "paid_amount > 0",
            **{f"days_ago_indpd{level}": f"dpd = {level}" for level in range(1, 11)},
            "days_ago_indpd10plus": "dpd > 10",
        }.items()
    },
)

DPD_TRANSITION_FEATURES = Family.of(
    _build_dpd_transition_family(start, end) for start, end in DPD_TRANSITIONS
)

ALL_HISTORY_FEATURES = (
    OUTCOME_FEATURES
    + EPISODE_FEATURES
    + ON_TIME_FEATURES
    + EFFICIENCY_FEATURES
    + DPD_ENTRY_FEATURES
    + RECENCY_FEATURES
    + DPD_TRANSITION_FEATURES
)
