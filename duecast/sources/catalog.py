"""Managed tables in the session catalog, which any SQL query or job can reference by name instead of by path.

They share the publish and upsert interface of `Warehouse` tables, so a scoring run can write to either. Concurrent
writers are not supported. Without a metastore, tables last only as long as the session.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duecast.functions.sql import quoted, text_literal
from duecast.operators.joins import null_safe_join
from duecast.sources.metadata import create_small_df
from duecast.sources.scratch import new_scratch_path, temporary_folder

# Table property that holds the staging directory's name while a partition overwrite is in progress.
_PENDING_PROPERTY = "duecast.pending"


def _lower_case_field_names(schema: StructType) -> set[str]:
    return {name.lower() for name in schema.names}


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing layout: rows are hashed by `key` into `count` buckets, each sorted by `key` and `order`.

    Tables with the same spec are co-partitioned, so joins and windows on the key need no shuffle.
    """

    count: int
    key: str
    order: Sequence[str] = ()


@dataclass(frozen=True)
class NamedTable:
    """A managed Parquet table, optionally partitioned by the date column `day` or bucketed by `buckets`.

    If `schema` is declared, the table has those columns in that order and reads as empty until the first write. The
    schema may evolve between runs: an added column is null in existing rows, and a removed column remains queryable
    in SQL and is null in new rows.
    """

    spark: SparkSession
    database: str
    name: str
    day: str | None = None
    buckets: BucketSpec | None = None
    schema: StructType | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(
                f"A catalog table's name may hold only letters, digits and '_', got {self.name!r}"
            )

    @property
    def sql_name(self) -> str:
        """The quoted, fully qualified table name for use in SQL."""
        return ".".join(map(quoted, [*self.database.split("."), self.name]))

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.sql_name)

    def read(self) -> DataFrame:
        """Read the table's current rows. Filters on the date column use the catalog for partition pruning.

        If a replace was interrupted between its two renames, read from the backup table until a write restores it.
        """
        source_table = next(
            (table for table in (self, self._replaced) if table.exists()), None
        )
        if source_table is None and self.schema is not None:
            return create_small_df(self.spark, [], self.schema)
        df = self.spark.table((source_table or self).sql_name)
        return df if self.schema is None else df.to(self.schema.toNullable())

    def stored_buckets(self) -> int | None:
        """Return the stored table's bucket count, or None if it doesn't exist or isn't bucketed."""
        details = (
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.sql_name}").collect()
            if self.exists()
            else []
        )
        return next(
            (int(value) for name, value, _ in details if name == "Num Buckets"), None
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema, creating it if needed. `df` may be derived from the table itself.

        The data is loaded into a staging table that is swapped in only once complete, so a failed load raises and
        leaves the existing table unchanged.
        """
        self.recover()
        df = self._conformed(df)
        staging_table = self._sibling(f"loading_{uuid.uuid4().hex[:12]}")
        try:
            staging_table._create(df.schema)
            staging_table._insert(df)
            if self.exists():
                self._rename_to(self._replaced)
            staging_table._rename_to(self)
        finally:
            staging_table._drop()
            self.recover()

    def append(self, df: DataFrame) -> None:
        """Append `df`, creating the table if needed. `df` must have the table's columns, in any order."""
        if self._ready_for_more():
            self._insert(df)
        else:
            self.replace(df)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in `df`. A null date is treated as a regular partition.

        `df` may be derived from the table itself. It is first staged beside the table and recorded in a table
        property, so a failed load changes nothing and an interrupted overwrite is completed by the next write.
        """
        if not self._ready_for_more():
            self.replace(df)
            return
        columns = self.spark.catalog.listColumns(self.sql_name)
        if not self.day or [
            column.name.lower() for column in columns if column.isPartition
        ] != [self.day.lower()]:
            raise ValueError(
                f"{self.name} isn't stored by day, so it can only be replaced whole"
            )
        with temporary_folder(self.spark, "days", inside=self._home) as staging_dir:
            self._in_stored_order(df).to(self._stored_schema).write.parquet(staging_dir)
            self._alter(
                f"SET TBLPROPERTIES ('{_PENDING_PROPERTY}' = {text_literal(staging_dir.rpartition('/')[2])})"
            )
            self._take_in_pending_days()

    def upsert(self, batch_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `batch_df`, which must be unique on `keys`: replace matching rows and insert the rest.

        For a date-partitioned table, only the batch's partitions are read and rewritten, so `keys` must include the
        partition column. Key matching is null-safe, which keeps the upsert idempotent. `batch_df` is evaluated more
        than once and should be cheap to read.
        """
        if self.day and self.day.lower() not in map(str.lower, keys):
            raise ValueError(
                f"The keys of an upsert into {self.name} must include {self.day}"
            )
        if not self._ready_for_more():
            self.replace(batch_df)
            return
        existing_df = self.spark.table(self.sql_name)
        write = self.replace
        if self.day:
            days = {
                day
                for (day,) in batch_df.select(F.col(self.day).cast("date"))
                .distinct()
                .collect()
            }
            day_filter = F.col(self.day).isin(days - {None}) | (
                F.col(self.day).isNull() & F.lit(None in days)
            )
            existing_df = existing_df.filter(day_filter)
            write = self.replace_days
        unmatched_df = null_safe_join(
            existing_df, batch_df.selectExpr(*map(quoted, keys)), keys, "left_anti"
        )
        write(unmatched_df.union(self._in_stored_order(self._conformed(batch_df))))

    def truncate(self) -> None:
        """Delete all rows, keeping the table and its schema. No-op if the table doesn't exist."""
        self.recover()
        if self.exists():
            self.spark.sql(f"TRUNCATE TABLE {self.sql_name}")

    def recover(self) -> None:
        """Recover from an interrupted write. Every write calls this first, and so must any read-modify-write job.

        After a table swap, drop the backup if the new table is in place, and otherwise restore it. Then complete any
        pending partition overwrite.
        """
        if self._replaced.exists() and self.exists():
            self._replaced._drop()
        elif self._replaced.exists():
            self._replaced._rename_to(self)
        if self.exists():
            self._take_in_pending_days()

    def _ready_for_more(self) -> bool:
        """Run recovery, add any missing declared columns (metadata only), and return whether the table exists."""
        self.recover()
        if not self.exists():
            return False
        stored_names = _lower_case_field_names(self._stored_schema)
        if new_fields := [
            field
            for field in self.schema or ()
            if field.name.lower() not in stored_names
        ]:
            self._alter(f"ADD COLUMNS ({StructType(new_fields).toNullable().toDDL()})")
        return True

    def _take_in_pending_days(self) -> None:
        if staging_dir := dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.sql_name}").collect()
        ).get(_PENDING_PROPERTY):
            self._overwrite_days(
                self.spark.read.schema(self._stored_schema).parquet(
                    f"{self._home}/{staging_dir}"
                )
            )
            self._alter(f"UNSET TBLPROPERTIES ('{_PENDING_PROPERTY}')")

    def _overwrite_days(self, df: DataFrame) -> None:
        # Request dynamic partition overwrite explicitly, since the session default would delete all other partitions.
        self.spark.catalog.refreshTable(self.sql_name)
        target = f"{self.sql_name} WITH ('partitionOverwriteMode' = 'dynamic')"
        self.spark.sql(
            f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}", rows=self._dealt(df)
        )

    @property
    def _home(self) -> str:
        """The database location, which, unlike the shared scratch directory, doesn't expire."""
        return self.spark.catalog.getDatabase(self.database).locationUri.rstrip("/")

    @property
    def _stored_schema(self) -> StructType:
        return self.spark.table(self.sql_name).schema

    @property
    def _replaced(self) -> "NamedTable":
        return self._sibling("replaced")

    def _sibling(self, suffix: str) -> "NamedTable":
        return replace(self, name=f"{self.name}__{suffix}")

    def _create(self, schema: StructType) -> None:
        writer = create_small_df(self.spark, [], schema.toNullable()).write
        if self.buckets:
            writer = writer.bucketBy(self.buckets.count, self.buckets.key).sortBy(
                self.buckets.key, *self.buckets.order
            )
        writer.saveAsTable(self.sql_name, "parquet", partitionBy=self.day)

    def _conformed(self, df: DataFrame) -> DataFrame:
        if self.schema is None:
            return df
        return df.selectExpr(*map(quoted, self.schema.names)).to(
            self.schema.toNullable()
        )

    def _in_stored_order(self, df: DataFrame) -> DataFrame:
        stored_schema = self._stored_schema
        input_names = _lower_case_field_names(df.schema)
        if (
            not _lower_case_field_names(self.schema or stored_schema)
            <= input_names
            <= _lower_case_field_names(stored_schema)
        ):
            raise ValueError(
                f"{self.name} has the columns {stored_schema.names}, but the rows have {df.columns}"
            )
        null_cols = {
            f.name: F.lit(None).cast(f.dataType)
            for f in stored_schema
            if f.name.lower() not in input_names
        }
        return df.withColumns(null_cols).selectExpr(*map(quoted, stored_schema.names))

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition to write one file per bucket or small date partition, splitting large dates across tasks."""
        if self.buckets:
            return df.repartition(self.buckets.count, self.buckets.key)
        return df.hint("rebalance", self.day) if self.day else df

    def _insert(self, df: DataFrame) -> None:
        self._dealt(self._in_stored_order(df)).write.insertInto(self.sql_name)

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.sql_name} {clause}")

    def _rename_to(self, target: "NamedTable") -> None:
        self._alter(f"RENAME TO {target.sql_name}")

    def _drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name}")


@dataclass(frozen=True)
class Catalog:
    """A database in the session catalog."""

    spark: SparkSession
    database: str = "default"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Catalog":
        """Create an empty database in the cluster's shared scratch directory."""
        database = f"duecast_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE DATABASE {database} LOCATION {text_literal(new_scratch_path(spark, 'database'))}"
        )
        return cls(spark, database)

    def table(self, name: str) -> NamedTable:
        """Return an unpartitioned table."""
        return NamedTable(self.spark, self.database, name)

    def dated_table(
        self, name: str, date_col: str, schema: StructType | str | None = None
    ) -> NamedTable:
        """Return a table partitioned by `date_col`, which the catalog lists as the last column."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return NamedTable(self.spark, self.database, name, day=date_col, schema=schema)

    def bucketed_table(self, name: str, buckets: BucketSpec) -> NamedTable:
        """Return a bucketed table."""
        return NamedTable(self.spark, self.database, name, buckets=buckets)
