"""Scratch storage for intermediate results in the shared checkpoint directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from duecast.session import is_local_mode
from duecast.sources import files

# Parquet codec for large feature tables, which it compresses much better than the default codec.
HIGH_COMPRESSION_CODEC = "zstd"


def scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may do without the setting."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="duecast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def set_default_scratch_root(spark: SparkSession, folder: str) -> None:
    """Use `folder` as the checkpoint directory, unless the session already has one."""
    if (
        not spark.conf.get("spark.checkpoint.dir", None)
        and spark.sparkContext.getCheckpointDir() is None
    ):
        spark.sparkContext.setCheckpointDir(folder)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{scratch_root(spark)}/duecast-{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(
    spark: SparkSession, label: str, inside: str | None = None
) -> Iterator[str]:
    """Yield a unique directory path that is deleted on success and kept on failure for a retry to use.

    It is under the scratch root by default. Pass another parent as `inside` if it must outlive scratch expiry.
    """
    folder = (
        f"{inside}/_{label}-{uuid.uuid4().hex}"
        if inside
        else new_scratch_path(spark, label)
    )
    yield folder
    fs, hadoop_path = files.get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage. Best for narrow DataFrames that are read back in full."""
    scratch_root(df.sparkSession)
    # A checkpoint keeps its source's attribute IDs, which can break a later join with that source.
    return df.checkpoint().toDF(*df.columns)


def staged(
    df: DataFrame, folder: str | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize `df` as Parquet and read it back. Best for wide DataFrames, which benefit from column pruning."""
    spark = df.sparkSession
    folder = folder or new_scratch_path(spark, "staged")
    df.write.parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def staging(df: DataFrame) -> Iterator[DataFrame]:
    """Stage `df` as Parquet for the duration of a `with` block."""
    with temporary_folder(df.sparkSession, "staged") as folder:
        yield staged(df, folder)
