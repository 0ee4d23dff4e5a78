"""Build the feature snapshot from the raw tables: one wide row per overdue loan and day."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecast.features import loan_history
from duecast.features.ledger import ALL_LEDGER_FEATURES, build_ledger_timelines
from duecast.features.loan_context import (
    with_calendar,
    with_contact_features,
    with_loan_attributes,
)
from duecast.features.loan_parts import LoanParts
from duecast.features.messages import ALL_MESSAGE_FEATURES, build_message_features
from duecast.features.panel import daily_panel, get_distinct_loans
from duecast.features.repayments import (
    REPAYMENT_CHANNEL_FEATURES,
    build_repayment_features,
)
from duecast.features.summaries import ALL_BORROWER_FEATURES, BorrowerSummaries
from duecast.features.timeline import select_borrower_days
from duecast.functions.dates import in_window
from duecast.functions.numbers import MONEY_TOTAL_TYPE
from duecast.functions.sql import quoted
from duecast.operators.cleaning import require_columns
from duecast.operators.gathering import Gathering, get_task_count
from duecast.operators.joins import crowded_keys, filter_by_keys
from duecast.session import run_concurrently
from duecast.settings import ID_COLUMNS
from duecast.sources.lake import Lake
from duecast.sources.metadata import create_small_df
from duecast.sources.scratch import (
    HIGH_COMPRESSION_CODEC,
    checkpoint_df,
    new_scratch_path,
    staged,
)

_USER_DAY_KEY = ("user_id", "full_date")
_CONTACT_COLUMNS = ("was_called", "disposition")
# A snapshot row with its feature groups uses about as much task memory as this many event rows.
_ROW_WEIGHT = 5

# Snapshot columns in storage order, listed explicitly where no feature family's naming rule yields that order.
_STATE_COLUMNS = """
    loan_id user_id full_date was_called fd_month_year auto_cure_flag roll_flag asondate_dpd last_day_dpd
    next_day_dpd city days_since_last_payment disposition amount total_outstanding instance_number
    collections_week disbursal_ym
""".split()
_LOAN_TERM_COLUMNS = """
    max_ever_dpd total_expected_amount loan_type user_type verification_type tenure_days credit_score
    risk_bucket tenure_completed
""".split()
_LEDGER_COLUMNS = """
    unsettled_trxns_3_by_12 full_settled_trxns_overall_avg_daily unsettled_trxns_overall_avg_monthly
    partial_settled_trxns_3mnth_avg_daily unsettled_trxns credit_recovered_3mnth_avg_daily
    amt_recovered_0to30_12mnth_avg_daily amt_recovered_0to30_6mnth_avg_daily full_settled_trxns_3mnth_avg_daily
    amt_recovered_0to30_3mnth_avg_daily amt_recovered_31to60_12mnth_avg_daily credit_recovery_ratio_3_by_6
    unsettled_trxns_overall_avg_daily unsettled_trxns_3_by_6 amt_recovered_31to60_3_by_6
    credit_recovered_3_by_12 partial_settled_trxns_overall_avg_daily amt_recovered_31to60_overall_avg_monthly
    credit_recovery_ratio_3_mnth_avg_daily amt_recovered_31to60_3_by_12 amt_recovered_0to30_3_by_12
    credit_recovered_overall_avg_daily amt_recovered_31to60_overall_avg_daily amt_recovered_0to30_3_by_6
    credit_recovery_ratio_overall_mnth_avg_monthly amt_recovered_31to60_3mnth_avg_daily
    debit_amnt activation_age avg_trxns_amt_l3month_daily d_30_txns avg_debit_trxns_cnt_l2month_daily app_age
    d_1_txns no_app_customers total_txn_amnt active_days credit_amnt days_since_first_cust_added
    days_since_first_txn total_customers days_since_last_txn debit_trxns days_since_last_cust_added
    credit_extended_overall_avg_daily credit_trxns avg_trxns_cnt_l2month_daily avg_trxns_amt_l2month_daily
    total_txn_months avg_credit_trxns_cnt_l1month_daily avg_credit_trxns_cnt_l2month_daily
    avg_credit_trxns_cnt_l3month_daily avg_debit_trxns_cnt_l1month_daily credit_extended_last_month_value
    total_trxns
""".split()

SNAPSHOT_COLUMNS = (
    *_STATE_COLUMNS,
    *(
        loan_history.ON_TIME_FEATURES
        + loan_history.EFFICIENCY_FEATURES
        + loan_history.DPD_ENTRY_FEATURES
        + REPAYMENT_CHANNEL_FEATURES
    ).features,
    *(
        name
        for name in loan_history.RECENCY_FEATURES.features
        if name not in _STATE_COLUMNS
    ),
    *loan_history.DPD_TRANSITION_FEATURES.features,
    *ALL_MESSAGE_FEATURES.features,
    *_LOAN_TERM_COLUMNS,
    *_LEDGER_COLUMNS,
)


def _packed(
    part: DataFrame, name: str, key: Sequence[str], columns: Sequence[str], folder: str
) -> DataFrame:
    """Materialize a feature group's requested columns as one struct per key, so joins can copy them as one value."""
    fields = [
        f"double({column}) AS {column}" if data_type == MONEY_TOTAL_TYPE else column
        for column, data_type in part.dtypes
        if column in columns and column not in ID_COLUMNS
    ]
    struct_df = part.selectExpr(
        *key, *[f"struct({', '.join(fields)}) AS {name}"] * bool(fields)
    )
    return staged(struct_df, f"{folder}/{name}", HIGH_COMPRESSION_CODEC)


def _build_loan_features(
    lake: Lake, columns: Sequence[str], start: date | None, end: date | None
) -> DataFrame:
    """Return overdue loan-days with history features and loan terms, skipping loans that ended before `start`."""
    loan_days = lake["loan_days"]
    if start:
        loan_days = filter_by_keys(
            loan_days,
            get_distinct_loans(loan_days.filter(in_window("full_date", start))),
        )
    by_loan = Gathering.measured("loan_id", loan_days)
    panel = by_loan.apply(partial(daily_panel, n_tasks=by_loan.n_tasks), loan_days)
    history = loan_history.with_history_features(
        panel,
        loan_history.ALL_HISTORY_FEATURES.only(columns),
        "dpd",
        "total_outstanding",
    )
    overdue = history.filter("dpd > 0").filter(in_window("full_date", start, end))
    return with_loan_attributes(with_calendar(overdue), lake["loans"])


@dataclass(frozen=True)
class _SnapshotBuilder:
    """Builder for one snapshot. Each event table yields one or two feature groups for the loan-days in `cases`."""

    lake: Lake
    columns: Sequence[str]
    start: date | None
    end: date | None
    cases: DataFrame
    folder: str
    summaries: BorrowerSummaries | None

    def repayments(self) -> list[DataFrame]:
        counts = build_repayment_features(
            self.cases, self._events("repayments", "paid_at", "loan_id")
        )
        return [
            counts.join(
                self.cases.select("loan_id", "user_id").distinct().hint("merge"),
                "loan_id",
            )
        ]

    def calls(self) -> list[DataFrame]:
        contact_features = with_contact_features(
            self.cases, self._events("collection_calls", "called_at", "loan_id")
        )
        return [
            contact_features.filter("loan_id IS NOT NULL").withColumn(
                "was_called", F.expr("was_called = 1")
            )
        ]

    def messages(self) -> list[DataFrame]:
        events = self._events("bank_messages", "sent_at", "user_id")
        return [
            build_message_features(
                select_borrower_days(self.cases),
                events,
                ALL_MESSAGE_FEATURES.only(self.columns),
            )
        ]

    def ledger(self) -> list[DataFrame]:
        events = self._events("ledger_entries", "entry_at", "user_id")
        family = ALL_LEDGER_FEATURES.only(self.columns)
        return build_ledger_timelines(
            select_borrower_days(self.cases), events, family, f"{self.folder}/ledger"
        )

    def summarised(self) -> list[DataFrame]:
        feature_names = [name for name in ALL_BORROWER_FEATURES if name in self.columns]
        return [
            self.summaries.features(select_borrower_days(self.cases), feature_names)
        ]

    def packed(
        self, build_fn: Callable[[], list[DataFrame]], key: Sequence[str]
    ) -> list[DataFrame]:
        """Run one of the methods above and materialize each of its feature groups as a struct column."""
        groups = {
            f"{build_fn.__name__}_{i}": df.withColumnRenamed("as_of", "full_date")
            for i, df in enumerate(build_fn())
        }
        writes = [
            partial(_packed, df, name, key, self.columns, self.folder)
            for name, df in groups.items()
        ]
        return run_concurrently(self.lake.spark, *writes)

    def _events(self, table: str, timestamp_col: str, key_col: str) -> DataFrame:
        """Read events before `end`. If `start` is set, filter to keys in `cases`, as a short window has few overdue loans."""
        events = self.lake[table].filter(in_window(timestamp_col, None, self.end))
        return (
            filter_by_keys(events, checkpoint_df(self.cases.select(key_col).distinct()))
            if self.start
            else events
        )


def _tasks_by_day(loan_days: DataFrame) -> tuple[DataFrame, int]:
    """Return each day's first partition ID and partition count, plus the total count. Small days share a partition."""
    spark = loan_days.sparkSession
    day_counts = sorted(
        loan_days.groupBy("full_date").count().collect(), key=lambda row: str(row[0])
    )
    total_rows = sum(row_count for _, row_count in day_counts)
    row_offset = 0
    allocations = []
    n_partitions = get_task_count(spark, _ROW_WEIGHT * total_rows)
    for day, row_count in day_counts:
        allocations.append(
            (
                day,
                n_partitions * row_offset // total_rows,
                max(round(n_partitions * row_count / total_rows), 1),
            )
        )
        row_offset += row_count
    return (
        create_small_df(
            spark, allocations, "full_date date, _first_task int, _n_tasks int"
        ),
        n_partitions,
    )


def _join_feature_groups(
    loans: DataFrame, feature_groups: Sequence[DataFrame]
) -> DataFrame:
    """Join the feature structs to the loan-days in a single shuffle, which also partitions the rows by day.

    A feature group has one row for every loan-day, or for every borrower and day. Those rows are sorted before their
    matching loan-days and forward-filled. A skewed borrower's loans are salted, with the borrower's rows replicated per salt.
    """
    struct_cols = [
        name
        for group in feature_groups
        for name in group.columns
        if name not in ID_COLUMNS
    ]
    combined = loans.withColumn("_is_case", F.lit(True))
    for group in feature_groups:
        combined = combined.unionByName(
            group.withColumn("_is_case", F.lit(False)), allowMissingColumns=True
        )
    skewed_keys, (day_partitions, n_partitions) = run_concurrently(
        loans.sparkSession,
        partial(crowded_keys, combined.filter("_is_case"), _USER_DAY_KEY),
        partial(_tasks_by_day, loans),
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    is_loan_level = F.col("_is_case") | F.col("loan_id").isNotNull()
    loan_salt = F.array(F.pmod(F.xxhash64("loan_id"), n_salts))
    all_salts = F.sequence(F.lit(0), n_salts - 1)
    partition_id_sql = "_first_task + pmod(hash(user_id) + _salt, _n_tasks)"
    borrower_window = Window.partitionBy(
        "full_date", "_task", "user_id", "_salt"
    ).orderBy("loan_id", "_is_case")
    fill_window = borrower_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        combined.join(
            F.broadcast(skewed_keys),
            F.xxhash64(*_USER_DAY_KEY) == F.col("_key"),
            "left",
        )
        .join(F.broadcast(day_partitions), "full_date", "left")
        .withColumn(
            "_salt", F.explode(F.when(is_loan_level, loan_salt).otherwise(all_salts))
        )
        .withColumn("_task", F.expr(f"int(coalesce({partition_id_sql}, 0))"))
        .select(*combined.columns, "_salt", "_task")
        .repartitionById(n_partitions, "_task")
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(fill_window)
                for name in struct_cols
            }
        )
        .filter("_is_case")
        .select(*loans.columns, *struct_cols)
    )


def build_snapshot(
    lake: Lake,
    columns: Sequence[str] = SNAPSHOT_COLUMNS,
    start: date | None = None,
    end: date | None = None,
    *,
    folder: str | None = None,
    loan_parts: LoanParts | None = None,
    summaries: BorrowerSummaries | None = None,
) -> DataFrame:
    """Return the requested columns for every overdue loan-day in `[start, end)`, computed from the full history.

    A source table is read only if a requested column needs it. Borrower features are computed once per
    borrower and day, and are null for loans missing from `loans`. Monetary totals are returned as doubles.

    Passing precomputed `loan_parts` or `summaries` skips the raw loan or borrower tables, respectively. The result
    reads staging files in a new `folder`, which the caller may delete after writing the result. A small day's rows are
    in one partition and a large day's in several, so the result can be written by day without repartitioning.
    """
    folder = folder or new_scratch_path(lake.spark, "snapshot")
    loans = (
        loan_parts.assemble(start, end)
        if loan_parts
        else _build_loan_features(lake, columns, start, end)
    )
    loans = _packed(loans, "loan", ID_COLUMNS, columns, folder)
    builder, sources = (
        _SnapshotBuilder(
            lake, columns, start, end, loans.select(*ID_COLUMNS), folder, summaries
        ),
        [],
    )
    if summaries:
        sources += [(builder.summarised, _USER_DAY_KEY, ALL_BORROWER_FEATURES)]
    else:
        sources += [
            (builder.ledger, _USER_DAY_KEY, ALL_LEDGER_FEATURES.features),
            (builder.messages, _USER_DAY_KEY, ALL_MESSAGE_FEATURES.features),
        ]
    if not loan_parts:
        sources += [
            (builder.repayments, ID_COLUMNS, REPAYMENT_CHANNEL_FEATURES.features),
            (builder.calls, ID_COLUMNS, _CONTACT_COLUMNS),
        ]
    steps = [
        partial(builder.packed, build_fn, key)
        for build_fn, key, output_cols in sources
        if set(output_cols) & set(columns)
    ]
    snapshot = _join_feature_groups(
        loans,
        [group for groups in run_concurrently(lake.spark, *steps) for group in groups],
    )
    snapshot = snapshot.select(
        *[name if name in ID_COLUMNS else f"{name}.*" for name in snapshot.columns]
    )
    require_columns(snapshot, columns, "The snapshot")
    return snapshot.selectExpr(*map(quoted, columns))
