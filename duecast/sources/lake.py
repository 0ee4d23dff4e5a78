"""The lender's input tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from duecast.sources import files
from duecast.sources.manifests import Manifest, manifest_from_table
from duecast.sources.publishing import lower_case_columns

# Schemas for all inputs except the feature snapshot, whose column types are set by its producer.
SCHEMAS = {
    "loans": """
        loan_id bigint, user_id bigint, disbursed_on date, amount decimal(12,2),
        total_expected_amount decimal(12,2), tenure_days int, loan_type string, user_type string,
        verification_type string, risk_bucket string, city string, credit_score string""",
    "loan_days": """
        loan_id bigint, full_date date, dpd int, due_amount decimal(12,2), paid_amount decimal(12,2),
        total_outstanding decimal(12,2), loaded_at timestamp_ntz""",
    "repayments": """
        repayment_id bigint, loan_id bigint, paid_at timestamp_ntz, amount decimal(12,2), channel string,
        pay_status string, loaded_at timestamp_ntz""",
    "collection_calls": "call_id bigint, loan_id bigint, called_at timestamp_ntz, disposition string, remark string",
    "bank_messages": """
        message_id bigint, user_id bigint, sent_at timestamp_ntz, readable boolean, account_kind string,
        direction string, channel string, amount decimal(12,2), available_balance decimal(12,2),
        card_due decimal(12,2), card_limit decimal(12,2), adverse_kind string, unread_text string,
        loaded_at timestamp_ntz""",
    "ledger_entries": """
        entry_id bigint, user_id bigint, customer_id bigint, entry_kind string, entry_at timestamp_ntz,
        amount decimal(12,2), credit_entry_id bigint, remark string, loaded_at timestamp_ntz""",
    "score_history": """
        loan_id bigint, user_id bigint, full_date date, score double, auto_cure_flag int,
        scored_at timestamp_ntz""",
    "model_scores": "loan_id bigint, full_date date, model_name string, score double, scored_at timestamp_ntz",
    "feature_manifest": "line_no bigint, list_name string, variables string, var_type string",
    "model_trees": """
        node_id bigint, model_name string, tree_no int, is_root boolean, is_leaf boolean, feature string,
        split_value double, yes_id bigint, no_id bigint, missing_id bigint, leaf_value double""",
    "job_runs": "run_id bigint, job_name string, started_at timestamp_ntz, run_state string, data_start_date string",
}


@dataclass(frozen=True)
class Lake:
    """A directory of input tables, read by name, e.g. `lake["loans"]`.

    For tables stored outside the directory, `elsewhere` maps names to paths and `named` maps them to catalog tables.
    """

    spark: SparkSession
    folder: str
    elsewhere: Mapping[str, str] = field(default_factory=dict)
    named: Mapping[str, str] = field(default_factory=dict)
    ignored: frozenset[str] = frozenset()

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        return self.elsewhere.get(name, f"{self.folder}/{name}.parquet")

    def without(self, *names: str) -> "Lake":
        """Return a copy that reports the given optional tables, such as the scheduler's run log, as absent."""
        return replace(self, ignored=self.ignored.union(names))

    def __contains__(self, name: str) -> bool:
        if name in self.ignored:
            return False
        if name in self.named:
            return self.spark.catalog.tableExists(self.named[name])
        return files.exists(self.spark, self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.named:
            return lower_case_columns(self.spark.table(self.named[name]))
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def manifest(self, model_name: str | None = None) -> Manifest:
        """Load a model's input list and the feature types, or only the types if no model is given."""
        return manifest_from_table(self["feature_manifest"], model_name)
