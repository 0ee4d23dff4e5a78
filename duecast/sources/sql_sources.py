"""Read date windows from Spark SQL or JDBC databases, and bulk load tables over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import DataType, DateType

from duecast.functions.dates import parse_day
from duecast.functions.numbers import finite_or_null, is_floating_type
from duecast.functions.sql import quoted
from duecast.session import is_local_mode
from duecast.sources.publishing import (
    conform_types,
    lower_case_columns,
    upper_case_columns,
)
from duecast.sources.scratch import checkpoint_df, new_scratch_path

JDBC_BATCH_SIZE = 10_000
MAX_LOAD_ATTEMPTS = 3
JDBC_CONF_PREFIX = "spark.duecast.jdbc."

# Table rename statements by SQL dialect. `new` is the unqualified name, and `schema` is empty or ends in a dot.
DEFAULT_RENAME_SQL = "ALTER TABLE {schema}{old} RENAME TO {new}"
RENAME_SQL_BY_DIALECT = {
    "db2": "RENAME TABLE {schema}{old} TO {new}",
    "derby": "RENAME TABLE {schema}{old} TO {new}",
    "mariadb": "RENAME TABLE {schema}{old} TO {schema}{new}",
    "mysql": "RENAME TABLE {schema}{old} TO {schema}{new}",
    "sqlserver": "EXEC sp_rename '{schema}{old}', '{new}'",
}


def query_window(
    spark: SparkSession, query: str, start: date | str, end: date | str
) -> DataFrame:
    """Run a Spark SQL query with `:start_date` and `:end_date` as bound parameters, never interpolated into the SQL."""
    return spark.sql(
        query, {"start_date": parse_day(start), "end_date": parse_day(end)}
    )


def _quote_identifier(name: str) -> str:
    return '"' + name.upper().replace('"', '""') + '"'


def _jdbc_date_literal(day: date | str, column_type: DataType) -> str:
    """Format a date or timestamp literal in JDBC escape syntax, which is portable across databases."""
    return (
        f"{{d '{parse_day(day)}'}}"
        if isinstance(column_type, DateType)
        else f"{{ts '{parse_day(day)} 00:00:00'}}"
    )


@dataclass(frozen=True)
class Database:
    """A SQL database accessed over JDBC.

    `options` are Spark's JDBC options, such as `user` and `password`. `connections` is the maximum number of
    concurrent connections.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Configure a database from `spark.duecast.jdbc.url`, with other `spark.duecast.jdbc.*` settings as options.

        In local mode, a missing URL falls back to a new embedded Derby database in the checkpoint directory.
        """
        settings = spark.conf.getAll.items()
        options = {
            k.removeprefix(JDBC_CONF_PREFIX): v
            for k, v in settings
            if k.startswith(JDBC_CONF_PREFIX)
        }
        if "url" in options:
            return cls(options.pop("url"), options)
        scratch_uri = urlparse(new_scratch_path(spark, "database"))
        if not is_local_mode(spark) or scratch_uri.scheme not in ("", "file"):
            raise RuntimeError(
                f"Set {JDBC_CONF_PREFIX}url to a database that all executors can reach"
            )
        return cls(f"jdbc:derby:{scratch_uri.path};create=true")

    def replace_table(self, df: DataFrame, table: str) -> None:
        """Overwrite a table with a bulk load, using upper-case column names and the published types.

        SQL has no NaN or infinity, so they become null. The data is loaded into a staging table that is swapped in
        only once complete. A task lost just after it commits inserts duplicates when rerun, so the row count is
        verified and the load is retried on a mismatch.
        """
        df = conform_types(upper_case_columns(df))
        float_cols = [
            column.name for column in df.schema if is_floating_type(column.dataType)
        ]
        df = checkpoint_df(
            df.withColumns({name: finite_or_null(name) for name in float_cols})
        )
        spark = df.sparkSession
        row_count = df.count()
        staging_table = f"{table}_{uuid.uuid4().hex[:8].upper()}"
        try:
            for _ in range(MAX_LOAD_ATTEMPTS):
                self._load(df, staging_table)
                if (
                    self._reader(
                        spark, f"(SELECT COUNT(*) AS n FROM {staging_table}) c"
                    )
                    .load()
                    .first()[0]
                    == row_count
                ):
                    self._swap(spark, staging_table, table)
                    return
            raise RuntimeError(
                f"The load of {table} doesn't hold its {row_count:,} rows"
            )
        except Exception:
            with suppress(Py4JJavaError), self._transaction(spark) as statement:
                statement.execute(f"DROP TABLE {staging_table}")
            raise

    def read_window(
        self,
        spark: SparkSession,
        table: str,
        start: date | str,
        end: date | str,
        date_col: str = "full_date",
        partition_col: str = "loan_id",
    ) -> DataFrame:
        """Read the rows dated in `[start, end)`, with lower-case column names.

        The filter is pushed down to the database, and the read is partitioned by the integer `partition_col` modulo
        the connection count. Unlike range partitioning, this avoids skew when IDs are clustered or have outliers.
        """
        date_type = (
            lower_case_columns(self._reader(spark, table).load())
            .schema[date_col.lower()]
            .dataType
        )
        date_sql = _quote_identifier(date_col)
        key_sql = _quote_identifier(partition_col)
        window = f"{date_sql} >= {_jdbc_date_literal(start, date_type)} AND {date_sql} < {_jdbc_date_literal(end, date_type)}"
        partition_expr = f"ABS({{fn MOD(COALESCE({key_sql}, 0), {self.connections})}})"
        predicates = [
            f"{window} AND {partition_expr} = {partition_id}"
            for partition_id in range(self.connections)
        ]
        return lower_case_columns(
            spark.read.jdbc(
                self.url, table, predicates=predicates, properties=self._read_options
            )
        )

    @property
    def _read_options(self) -> dict[str, str]:
        return {"fetchsize": str(JDBC_BATCH_SIZE), "preferTimestampNTZ": "true"} | dict(
            self.options
        )

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on failure."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _has(self, spark: SparkSession, table: str) -> bool:
        with suppress(Py4JJavaError), self._transaction(spark) as statement:
            return statement.execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
        return False

    def _swap(self, spark: SparkSession, staging_table: str, table: str) -> None:
        """Swap in the staging table. The old table is dropped last, so it survives even without transactional DDL."""
        schema, dot, name = table.rpartition(".")
        template = RENAME_SQL_BY_DIALECT.get(
            self.url.split(":")[1], DEFAULT_RENAME_SQL
        ).replace("{schema}", schema + dot)
        staging_name = staging_table.removeprefix(schema + dot)
        steps = [template.format(old=staging_name, new=name)]
        if self._has(spark, table):
            steps = [
                template.format(old=name, new=f"{staging_name}_OLD"),
                *steps,
                f"DROP TABLE {staging_table}_OLD",
            ]
        with self._transaction(spark) as statement:
            for step in steps:
                statement.execute(step)

    def _load(self, df: DataFrame, table: str) -> None:
        options = {
            "url": self.url,
            "dbtable": table,
            "createTableColumnTypes": ", ".join(
                f"{quoted(name)} {data_type}" for name, data_type in df.dtypes
            ),
            "batchsize": JDBC_BATCH_SIZE,
            "numPartitions": self.connections,
        }
        df.write.format("jdbc").options(**(options | dict(self.options))).save(
            mode="overwrite"
        )

    def _reader(self, spark: SparkSession, table: str) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            url=self.url, dbtable=table, **self._read_options
        )
