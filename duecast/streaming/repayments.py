"""Streaming jobs that aggregate daily repayment totals and join payments to the scores that preceded them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.features.repayments import REPAYMENT_CHANNELS
from duecast.functions.categories import normalize_channel
from duecast.functions.dates import to_day, monday_of, week_start, get_overlapping_weeks
from duecast.functions.numbers import sum_money
from duecast.operators.outcomes import (
    HORIZON_DAYS,
    is_successful,
    explode_to_score_dates,
    successful_repayments,
)
from duecast.session import run_concurrently
from duecast.settings import LOAN_DAY_KEYS
from duecast.sources.metadata import distinct_days
from duecast.sources.warehouse import Warehouse
from duecast.streaming.runner import StreamJob


class DailyRepayments(StreamJob):
    """Maintains attempt counts, success counts and the amount collected per day and channel.

    A redelivered row has the same `paid_at` as its original, so each affected weekly partition can be
    deduplicated and re-aggregated independently.
    """

    name = "daily_repayments"
    feeds = {
        "repayments": ("repayment_id", "paid_at", "amount", "channel", "pay_status")
    }

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.seen = warehouse.dated_table(
            "live_repayments_seen",
            "week_start",
            "week_start date, repayment_id bigint, paid_on date, channel string, success boolean, amount decimal(12,2)",
        )
        self.totals = warehouse.dated_table(
            "live_daily_repayments",
            "week_start",
            """week_start date, paid_on date, channel string, n_attempts bigint, n_success bigint,
            collected decimal(22,2)""",
        )
        self.logs = [self.seen]

    def prepare(self, repayments: DataFrame) -> DataFrame:
        channel = normalize_channel("channel")
        return repayments.select(
            week_start("paid_at").alias("week_start"),
            "repayment_id",
            to_day("paid_at").alias("paid_on"),
            F.when(channel.isin(*REPAYMENT_CHANNELS), channel)
            .otherwise("OTHER")
            .alias("channel"),
            is_successful().alias("success"),
            "amount",
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.seen.append(batch_df.distinct())
        totals_df = (
            self.seen.read_days(distinct_days(batch_df, "week_start"))
            .distinct()
            .groupBy("week_start", "paid_on", "channel")
            .agg(
                F.count("*").alias("n_attempts"),
                F.count_if("success").alias("n_success"),
                sum_money(F.expr("IF(success, amount, NULL)")).alias("collected"),
            )
        )
        self.totals.replace_days(totals_df)

    def result(self) -> DataFrame:
        return self.totals.read().drop("week_start")


class RepaymentOutcomes(StreamJob):
    """Joins each scored loan-day to the loan's successful repayments in the next `horizon` days.

    Both sides of the join are stored, since either may arrive first. Each batch recomputes only the weeks
    that contain one of its scores or overlap the lookback window of one of its payments.
    """

    name = "repayment_outcomes"
    feeds = {
        "score_history": LOAN_DAY_KEYS,
        "repayments": ("repayment_id", "loan_id", "paid_at", "amount", "pay_status"),
    }

    def __init__(self, warehouse: Warehouse, horizon: int = HORIZON_DAYS):
        super().__init__(warehouse)
        self.horizon = horizon
        key_ddl = "week_start date, loan_id bigint"
        payment_ddl = "paid_at timestamp_ntz, amount decimal(12,2)"
        self.scores = warehouse.dated_table(
            "live_scored_days", "week_start", f"{key_ddl}, full_date date"
        )
        self.payments = warehouse.dated_table(
            "live_payments",
            "week_start",
            f"{key_ddl}, repayment_id bigint, {payment_ddl}",
        )
        self.matches = warehouse.dated_table(
            "live_outcomes",
            "week_start",
            f"{key_ddl}, full_date date, repayment_id bigint, days_after int, {payment_ddl}",
        )
        self.logs = [self.scores, self.payments]

    def prepare(self, score_history: DataFrame, repayments: DataFrame) -> DataFrame:
        payments_df = successful_repayments(repayments).select(
            "loan_id", "repayment_id", "paid_at", "amount"
        )
        events_df = score_history.select(*LOAN_DAY_KEYS).unionByName(
            payments_df, allowMissingColumns=True
        )
        return events_df.withColumn(
            "week_start", week_start(F.coalesce("full_date", to_day("paid_at")))
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        # This action also materializes the batch cache. Writes running concurrently with it would re-read the feeds.
        affected_weeks = self._weeks_touched(batch_df)
        new_payments_df = batch_df.filter("repayment_id IS NOT NULL").to(
            self.payments.schema
        )
        # Files are listed before the append, so this read excludes the batch's payments, which come from the cache.
        self.payments.recover()
        payments_df = self.payments.read_days(
            get_overlapping_weeks(affected_weeks, 1, 6 + self.horizon)
        ).union(new_payments_df)
        run_concurrently(
            self.warehouse.spark,
            lambda: self.scores.append(
                batch_df.filter("repayment_id IS NULL").distinct()
            ),
            lambda: self.payments.append(new_payments_df.distinct()),
        )
        # Read the narrow scores table back so Spark can use its file sizes to decide whether to broadcast it.
        scores_df = self.scores.read_days(affected_weeks).distinct()
        exploded_payments_df = explode_to_score_dates(
            payments_df.drop("week_start").distinct(), self.horizon
        )
        self.matches.replace_days(
            scores_df.join(exploded_payments_df, list(LOAN_DAY_KEYS))
        )

    def _weeks_touched(self, batch_df: DataFrame) -> set[date]:
        """Return the weeks that contain one of the batch's scores or overlap a payment's lookback window."""
        lookback_dates = [
            F.date_sub(to_day("paid_at"), days_after)
            for days_after in range(1, self.horizon + 1)
        ]
        days_df = batch_df.select(
            F.explode(F.array(to_day("full_date"), *lookback_dates)).alias("day")
        )
        return set(map(monday_of, distinct_days(days_df, "day")))

    def result(self) -> DataFrame:
        return self.matches.read().drop("week_start")
