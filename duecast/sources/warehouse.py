"""Parquet result tables under a single root directory, written so that any job can be safely rerun.

Every overwrite uses Spark's dynamic partition overwrite, which writes to a staging directory and commits to
the table only after all tasks have succeeded. To give full-table overwrites the same protection, each table is
stored as the partition `table=<name>` of the root. Concurrent writers to a table are not supported.
"""

import json
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duecast.functions.sql import quoted
from duecast.sources import files
from duecast.sources.metadata import distinct_days, create_small_df
from duecast.sources.scratch import new_scratch_path, staged, temporary_folder

TABLE_NAME_COLUMN = "table"


def overwrite_partitions(
    df: DataFrame, partition_col: str, path: str, compression: str | None = None
) -> None:
    """Overwrite only the partitions of `path` that are present in `df`."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partition_col, compression
    )


class Table:
    """An unpartitioned table. If a schema is declared, reads return an empty DataFrame until the first write."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: StructType | str | None = None,
    ):
        if not re.fullmatch(r"[A-Za-z0-9_-]+", name):
            raise ValueError(
                f"A table name may hold only letters, digits, '_' and '-', got {name!r}"
            )
        self.spark = spark
        self.root = root
        self.name = name
        self.path = f"{root}/{TABLE_NAME_COLUMN}={name}"
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        if self.schema is None:
            return self.spark.read.parquet(self.path)
        return (
            self.spark.read.schema(self.schema).parquet(self.path)
            if self.exists()
            else self._no_rows(self.schema)
        )

    def create(self) -> None:
        """Create an empty table with the declared schema if it doesn't already exist."""
        self.recover()
        if not self.exists():
            self.replace(self._no_rows(self.schema))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema. If computing or writing `df` fails, the old table is preserved."""
        self._overwrite(df)
        self._forget_merge()

    def truncate(self) -> None:
        """Delete all rows and keep the schema. Does nothing if the table doesn't exist."""
        if self.exists():
            self.replace(self._no_rows(self.read().schema))

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if needed."""
        self.recover()
        self._conformed(df).write.parquet(self.path, mode="append")

    def upsert(self, batch_df: DataFrame, keys: Sequence[str]) -> None:
        """Update rows that match on `keys` and insert the rest. `batch_df` must have one row per key."""
        self.merge(
            batch_df,
            lambda existing_df: existing_df.join(
                batch_df, list(keys), "left_anti"
            ).unionByName(batch_df),
        )

    def merge(
        self, batch_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the existing rows that `batch_df` can affect with the result of applying `merge_fn` to them.

        The result is first staged in a directory next to the table and recorded in a marker file. If the job is
        interrupted while the table's files are being swapped, the next write completes the swap before reading
        anything, so no data is lost. If no existing rows are affected, as with a batch of new dates, staging is
        skipped. `batch_df` is evaluated more than once and should be cheap to read.
        """
        self.recover()
        existing_df = self._rows_near(batch_df) if self.exists() else None
        if existing_df is None:
            self._overwrite(merge_fn(self._no_rows(self.schema or batch_df.schema)))
            return
        with temporary_folder(self.spark, "merge", inside=self.root) as staging_dir:
            merged_df = staged(merge_fn(existing_df), f"{staging_dir}/rows")
            files.write_text_atomic(
                self.spark, self._merge_note, staging_dir.rpartition("/")[2]
            )
            self._overwrite(merged_df)
            self._forget_merge()

    def recover(self) -> None:
        """Complete an interrupted merge. Jobs must call this before a read-modify-write.

        Every write calls it, except a full-table overwrite, which supersedes the pending merge.
        """
        if staging_dir := files.read_text(self.spark, self._merge_note):
            self._overwrite(self.spark.read.parquet(f"{self.root}/{staging_dir}/rows"))
            self._forget_merge()

    def register(self, view_name: str) -> None:
        """Register a catalog view over the table's current files."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW IDENTIFIER(:view) AS SELECT * FROM parquet.{quoted(self.path)}",
            {"view": view_name},
        )

    @property
    def _merge_note(self) -> str:
        return f"{self.root}/_merging_{self.name}"

    def _forget_merge(self) -> None:
        if files.read_text(self.spark, self._merge_note):
            files.write_text_atomic(self.spark, self._merge_note, "")

    def _rows_near(self, batch_df: DataFrame) -> DataFrame | None:
        """Return the existing rows that merging `batch_df` would rewrite, or None if none are affected."""
        return self.read()

    def _overwrite(self, df: DataFrame) -> None:
        df = self._conformed(df)
        if TABLE_NAME_COLUMN in map(str.lower, df.columns):
            raise ValueError(f"The column name {TABLE_NAME_COLUMN!r} is reserved")
        old_file = files.find_any_file(self.spark, self.path)
        overwrite_partitions(
            df.withColumn(TABLE_NAME_COLUMN, F.lit(self.name)),
            TABLE_NAME_COLUMN,
            self.root,
        )
        # Dynamic partition overwrite is a no-op for an empty DataFrame, so any old files are still in place.
        is_unchanged = (
            files.exists(self.spark, old_file) if old_file else not self.exists()
        )
        if is_unchanged:
            self._no_rows(df.schema).write.parquet(self.path, mode="overwrite")

    def _no_rows(self, schema: StructType) -> DataFrame:
        return create_small_df(self.spark, [], schema)

    def _conformed(self, df: DataFrame) -> DataFrame:
        if self.schema is None:
            return df
        return df.selectExpr(*map(quoted, self.schema.names)).to(
            self.schema.toNullable()
        )


class DatePartitionedTable(Table):
    """A table partitioned by a date column. Reads and writes access only the relevant partitions.

    Files are sorted by the `order` columns, if any, so that filters on them benefit from data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        day: str,
        schema: StructType | str | None = None,
        order: Sequence[str] = (),
    ):
        super().__init__(spark, root, name, schema)
        self.day = day
        self.order = order

    def exists(self) -> bool:
        """Return whether the table has been written. An interrupted initial overwrite doesn't count."""
        return files.exists(self.spark, self._schema_note)

    def days(self) -> list[date]:
        """List the partition dates in ascending order."""
        parts = (name.partition("=") for name in files.list_dir(self.spark, self.path))
        return sorted(
            date.fromisoformat(value)
            for column, _, value in parts
            if column == self.day
        )

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._read_folders([self.path] if self.exists() else [])

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the given date partitions without listing the files of any others."""
        return self._read_folders(
            [self._folder(day) for day in sorted(set(days) & set(self.days()))]
        )

    def replace(
        self,
        df: DataFrame,
        start: date | None = None,
        end: date | None = None,
        *,
        rebalance: bool = True,
        compression: str | None = None,
    ) -> None:
        """Overwrite the whole table, or all partitions in `[start, end)`, with `df`.

        Pass `rebalance=False` to avoid a shuffle when `df` is already partitioned by date.
        """
        if start or end:
            self.recover()
        paths = [
            self._folder(day)
            for day in self.days()
            if (start or date.min) <= day and (not end or day < end)
        ]
        old_files = {path: files.find_any_file(self.spark, path) for path in paths}
        self._overwrite(df, rebalance, compression)
        # A partition that still has its old files received no new rows, so truncate it.
        for path, old_file in old_files.items():
            if old_file and files.exists(self.spark, old_file):
                self._no_rows(self._conformed(df).drop(self.day).schema).write.parquet(
                    path, mode="overwrite"
                )
        self._forget_merge()

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in `df` and leave the others unchanged."""
        self.recover()
        self._overwrite(df)

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if needed."""
        self.recover()
        self._note_schema(df)
        self._by_day(df).write.parquet(self.path, mode="append", partitionBy=self.day)

    def compact(self) -> None:
        """Compact and deduplicate each partition that contains files from more than one write."""
        fragmented_days = [
            day for day in self.days() if len(self._writes_into(day)) > 1
        ]
        if fragmented_days:
            self.merge(self.read_days(fragmented_days), DataFrame.distinct)

    def _writes_into(self, day: date) -> set[str]:
        """Return the write UUIDs of a partition's files. Spark names each file `part-<task>-<write UUID>`."""
        return set(
            re.findall(
                r"part-\d+-([0-9a-f-]{36})",
                " ".join(files.list_dir(self.spark, self._folder(day))),
            )
        )

    @property
    def _schema_note(self) -> str:
        return f"{self.path}/_schema.json"

    def _note_schema(self, df: DataFrame) -> None:
        """Save the schema to a sidecar file, since an empty partitioned table has no files to infer it from."""
        schema = self._conformed(df).schema.json()
        if files.read_text(self.spark, self._schema_note) != schema:
            files.write_text_atomic(self.spark, self._schema_note, schema)

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.day}={day}"

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        schema = self.schema or self._noted_schema()
        if not paths:
            return self._no_rows(schema)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.selectExpr(*map(quoted, schema.names))

    def _noted_schema(self) -> StructType:
        schema_json = files.read_text(self.spark, self._schema_note)
        if not schema_json:
            raise FileNotFoundError(
                f"Table {self.name} has not been written to {self.path}"
            )
        return StructType.fromJson(json.loads(schema_json))

    def _rows_near(self, batch_df: DataFrame) -> DataFrame | None:
        affected_days = set(distinct_days(batch_df, self.day)) & set(self.days())
        return (
            self._read_folders([self._folder(day) for day in sorted(affected_days)])
            if affected_days
            else None
        )

    def _overwrite(
        self, df: DataFrame, rebalance: bool = True, compression: str | None = None
    ) -> None:
        overwrite_partitions(
            self._by_day(df, rebalance), self.day, self.path, compression
        )
        self._note_schema(df)

    def _by_day(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Prepare `df` for writing. Rebalancing gives small partitions one file and splits large ones across tasks."""
        day = F.coalesce(
            self.day, F.raise_error(f"Every row of {self.name} needs a {self.day}")
        )
        output_df = self._conformed(df).withColumn(self.day, day)
        if rebalance:
            output_df = output_df.hint("rebalance", self.day)
        return (
            output_df.sortWithinPartitions(self.day, *self.order)
            if self.order
            else output_df
        )


@dataclass(frozen=True)
class Warehouse:
    """The root directory where jobs store their tables, models and exports."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        """Return an unpartitioned table."""
        return Table(self.spark, self.root, name, schema)

    def dated_table(
        self,
        name: str,
        day: str,
        schema: StructType | str | None = None,
        order: Sequence[str] = (),
    ) -> DatePartitionedTable:
        """Return a table partitioned by the date column `day`."""
        return DatePartitionedTable(self.spark, self.root, name, day, schema, order)

    def folder(self, *parts: str) -> str:
        """Return a path under the warehouse root for non-table artifacts."""
        return "/".join([self.root, *parts])

    def note(self, name: str) -> str:
        """Read a line of text state saved by a previous run, or an empty string if there is none."""
        return files.read_text(self.spark, self.folder("notes", name))

    def leave_note(self, name: str, text: str) -> None:
        """Save a line of text state for the next run."""
        files.write_text_atomic(self.spark, self.folder("notes", name), text)
