"""Read and write spreadsheet-compatible CSV files that round-trip every value losslessly."""

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duecast.sources import files

# RFC 4180 quoting. Spark's defaults would trim spaces, treat backslashes and NULs as escapes, and rewrite
# line breaks.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_EXPORT_PREFIXES = ("part-", "_SUCCESS", "_temporary")


def write_csv(df: DataFrame, folder: str) -> None:
    """Write one CSV file per task. Null is written as an empty field and an empty string as `""`.

    A previous export in `folder` is kept until the new one is complete, then moved to a sibling `_replaced` directory.
    Raises `FileExistsError` if `folder` contains anything else.
    """
    spark = df.sparkSession
    writer = df.write.options(**CSV_OPTIONS)
    unexpected_files = [
        name
        for name in files.list_dir(spark, folder)
        if not name.startswith(_EXPORT_PREFIXES)
    ]
    if unexpected_files:
        raise FileExistsError(
            f"{folder} holds more than an earlier export: {sorted(unexpected_files)}"
        )
    (parent, name), export_id = (
        posixpath.split(folder.rstrip("/")),
        files.generate_sortable_id(),
    )
    staging_dir = posixpath.join(parent, f"_writing-{name}-{export_id}")
    writer.csv(staging_dir)
    if files.exists(spark, folder):
        files.move_path(
            spark, folder, posixpath.join(parent, "_replaced", f"{name}-{export_id}")
        )
    files.move_path(spark, staging_dir, folder)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by `write_csv`, failing on any header or value that doesn't match the schema."""
    # Spark also reads `""` as null unless `nullValue` is overridden, so use a sentinel that can't occur in the data.
    options = CSV_OPTIONS | {
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)
