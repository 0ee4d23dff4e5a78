"""Streaming jobs that track per-loan state and each borrower's recent adverse bank messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecast.features.messages import BOUNCE_KINDS, filter_adverse_messages
from duecast.features.panel import get_latest_loan_days
from duecast.functions.dates import (
    to_day,
    month_start,
    week_start,
    get_overlapping_weeks,
)
from duecast.functions.numbers import sum_money
from duecast.operators.joins import key_pushdown_filter, broadcast_if_small
from duecast.settings import LOAN_DAY_KEYS
from duecast.sources.metadata import distinct_days
from duecast.sources.scratch import checkpoint_df, staging
from duecast.sources.warehouse import Warehouse
from duecast.streaming.runner import StreamJob


class LoanState(StreamJob):
    """Maintains one row per loan with its current and maximum DPD, overdue episodes, last payment and total paid.

    Days after a loan's last known date are aggregated incrementally into its state. Corrections and late data can
    invalidate that state, so only the affected loans are recomputed from their stored history. A replayed batch is
    treated as late data and so is counted once. State is partitioned by cohort, the month in which the loan first
    appeared, so cohorts whose loans have all closed are never rewritten. State and history are sorted by loan ID,
    so a small batch or a correction reads only the Parquet pages of its own loans.
    """

    name = "loan_state"
    feeds = {"loan_days": (*LOAN_DAY_KEYS, "dpd", "paid_amount", "loaded_at")}

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        history_schema = """month_start date, loan_id bigint, full_date date, dpd int, paid_amount decimal(12,2),
            loaded_at timestamp_ntz"""
        state_schema = """cohort date, first_month date, loan_id bigint, last_date date, current_dpd int, max_ever_dpd int,
            instance_number bigint, last_payment_date date, total_paid decimal(22,2)"""
        self.loads = warehouse.dated_table(
            "live_loan_days", "month_start", history_schema, order=["loan_id"]
        )
        self.states = warehouse.dated_table(
            "live_loan_state", "cohort", state_schema, order=["loan_id"]
        )
        self.logs = [self.loads]

    def prepare(self, loan_days: DataFrame) -> DataFrame:
        return loan_days.withColumn("month_start", month_start("full_date"))

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.loads.append(batch_df.distinct())
        self.states.recover()
        batch_loans_df = broadcast_if_small(
            batch_df.groupBy("loan_id").agg(F.min("full_date").alias("arrived_from"))
        )
        existing_df = checkpoint_df(
            self.states.read()
            .filter(key_pushdown_filter(batch_loans_df.select("loan_id")))
            .join(batch_loans_df, "loan_id")
        )
        updates_df = self._as_steps(get_latest_loan_days(batch_df))

        stale_df = existing_df.filter("arrived_from <= last_date")
        if earliest_month := stale_df.agg(
            F.min(F.least("first_month", month_start("arrived_from")))
        ).first()[0]:
            stale_ids_df = stale_df.select("loan_id")
            loads_df = self.loads.read_days(
                month for month in self.loads.days() if month >= earliest_month
            )
            history_df = get_latest_loan_days(
                loads_df.filter(key_pushdown_filter(stale_ids_df)), only=stale_ids_df
            )
            updates_df = updates_df.join(
                stale_ids_df, "loan_id", "left_anti"
            ).unionByName(self._as_steps(history_df))

        valid_state_df = existing_df.filter("arrived_from > last_date").select(
            *updates_df.columns
        )
        new_state_df = self._fold(valid_state_df.union(updates_df)).join(
            existing_df.select("loan_id", "cohort"), "loan_id", "left"
        )
        with staging(
            new_state_df.withColumn("cohort", F.coalesce("cohort", "first_month"))
        ) as staged_df:
            self.states.upsert(staged_df, ["loan_id"])

    @staticmethod
    def _as_steps(days: DataFrame) -> DataFrame:
        """Project loan-days to the state schema. `instance_number` is left null as it depends on the previous row."""
        return days.selectExpr(
            "loan_id",
            "month_start AS first_month",
            "full_date AS last_date",
            "dpd AS current_dpd",
            "dpd AS max_ever_dpd",
            "bigint(NULL) AS instance_number",
            "IF(paid_amount > 0, full_date, NULL) AS last_payment_date",
            "paid_amount AS total_paid",
        )

    @staticmethod
    def _fold(updates_df: DataFrame) -> DataFrame:
        previous_dpd = F.lag("current_dpd", default=0).over(
            Window.partitionBy("loan_id").orderBy("last_date")
        )
        is_episode_start = (F.col("current_dpd") > 0) & (previous_dpd <= 0)
        return (
            updates_df.withColumn(
                "instance_number",
                F.coalesce("instance_number", is_episode_start.cast("bigint")),
            )
            .groupBy("loan_id")
            .agg(
                F.min("first_month").alias("first_month"),
                *[
                    F.max(name).alias(name)
                    for name in ("last_date", "max_ever_dpd", "last_payment_date")
                ],
                F.max_by("current_dpd", "last_date").alias("current_dpd"),
                F.sum("instance_number").alias("instance_number"),
                sum_money("total_paid").alias("total_paid"),
            )
        )

    def result(self) -> DataFrame:
        return self.states.read().drop("cohort", "first_month")


class AdverseWindows(StreamJob):
    """Maintains each borrower's bounce and negative message counts for every non-empty trailing window."""

    name = "adverse_windows"
    feeds = {"bank_messages": ("message_id", "user_id", "sent_at", "adverse_kind")}

    def __init__(self, warehouse: Warehouse, days: int = 7):
        super().__init__(warehouse)
        self.reach = days - 1
        key_ddl = "week_start date, user_id bigint"
        self.seen = warehouse.dated_table(
            "live_adverse_seen",
            "week_start",
            f"{key_ddl}, message_id bigint, sent_on date, is_bounce boolean",
        )
        self.counts = warehouse.dated_table(
            "live_adverse_windows",
            "week_start",
            f"{key_ddl}, as_of date, n_bounces bigint, n_negative bigint",
        )
        self.logs = [self.seen]

    def prepare(self, bank_messages: DataFrame) -> DataFrame:
        return filter_adverse_messages(bank_messages).select(
            week_start("sent_at").alias("week_start"),
            "user_id",
            "message_id",
            to_day("sent_at").alias("sent_on"),
            F.col("adverse_kind").isin(*BOUNCE_KINDS).alias("is_bounce"),
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.seen.append(batch_df.distinct())
        affected_weeks = get_overlapping_weeks(
            distinct_days(batch_df, "sent_on"), 0, self.reach
        )
        windows_df = (
            self.seen.read_days(get_overlapping_weeks(affected_weeks, -self.reach, 0))
            .distinct()
            .withColumn(
                "as_of",
                F.explode(F.sequence("sent_on", F.date_add("sent_on", self.reach))),
            )
            .withColumn("week_start", week_start("as_of"))
            .filter(F.col("week_start").isin(*affected_weeks))
        )
        counts_df = windows_df.groupBy("week_start", "user_id", "as_of").agg(
            F.count_if("is_bounce").alias("n_bounces"),
            F.count_if(~F.col("is_bounce")).alias("n_negative"),
        )
        self.counts.replace_days(counts_df)

    def result(self) -> DataFrame:
        return self.counts.read().drop("week_start")
