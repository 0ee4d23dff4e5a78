"""Skew-resistant joins, for data in which one key may hold a large share of the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from duecast.functions.categories import category
from duecast.functions.sql import as_column, quoted
from duecast.sources.metadata import collect_at_most
from duecast.sources.scratch import checkpoint_df

BROADCAST_LIMIT_SETTING = "spark.duecast.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
HOT_KEY_SHARE = 0.005
ROWS_PER_SALT = 100
MAX_SALTS = 10_000
MAX_SKEWED_KEYS = 50_000
MAX_LISTED_KEYS = 1000
_SLOT_BYTES = 16


def _estimate_bytes(field: StructField) -> Column:
    """Estimate a value's in-memory size, erring on the high side."""
    value = as_column(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return _SLOT_BYTES + 4 * F.coalesce(
            F.octet_length(F.to_json(value)), F.lit(0)
        ).cast("bigint")
    if isinstance(field.dataType, (StringType, BinaryType)):
        return _SLOT_BYTES + F.coalesce(F.octet_length(value), F.lit(0)).cast("bigint")
    return F.lit(_SLOT_BYTES)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _within_broadcast_limit(rows: DataFrame) -> Column:
    """Build an aggregate expression that checks whether the rows are small enough to broadcast."""
    return F.coalesce(
        F.sum(sum(map(_estimate_bytes, rows.schema))), F.lit(0)
    ) <= get_broadcast_limit(rows.sparkSession)


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan a DataFrame to check whether it is small enough to broadcast."""
    return rows.agg(_within_broadcast_limit(rows)).first()[0]


def find_oversized_groups(rows: DataFrame, group_col: str) -> set:
    """Return the values of a low-cardinality column whose groups are too large to broadcast."""
    return {
        value
        for value, fits in rows.groupBy(group_col)
        .agg(_within_broadcast_limit(rows))
        .collect()
        if not fits
    }


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint if it fits the broadcast limit.

    Broadcasting avoids shuffling the other side. A larger DataFrame falls back to a regular shuffle, where
    adaptive query execution splits the skewed partitions.
    """
    rows = checkpoint_df(rows)
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def _find_hot_values(rows: DataFrame, value: Column) -> list:
    """Find, in one pass, up to `1 / HOT_KEY_SHARE` non-null values that may exceed `HOT_KEY_SHARE` of the rows."""
    frequent_items = (
        rows.select(value.alias("value")).freqItems(["value"], HOT_KEY_SHARE).first()[0]
    )
    return [item for item in frequent_items if item is not None]


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in `rows` so that both sides of a join produce the same hash."""
    return F.xxhash64(
        *[
            as_column(key).cast(rows.select(as_column(key)).schema[0].dataType)
            for key in keys
        ]
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join to `keys`, a materialised single column of distinct keys. Rows with a hot key are never shuffled."""
    (key,) = keys.columns
    return join_dimension(rows, keys, key, "left_semi")


def key_pushdown_filter(keys: DataFrame) -> Column:
    """Build a pushdown predicate that matches every value in `keys`, a materialised single integer column.

    Applied before a join, it lets Parquet skip row groups in files sorted by the key. It uses an IN list for up to
    `MAX_LISTED_KEYS` keys, and a min/max range beyond that.
    """
    (key,) = keys.columns
    key_values = [value for (value,) in keys.take(MAX_LISTED_KEYS + 1)]
    if len(key_values) <= MAX_LISTED_KEYS:
        return (
            F.expr(f"{quoted(key)} IN ({', '.join(map(str, key_values))})")
            if key_values
            else F.lit(False)
        )
    return F.col(key).between(*keys.agg(F.min(key), F.max(key)).first())


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] | Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Perform an inner, left or anti join in which null keys match each other.

    `keys` either names columns on both sides, or maps right-side columns to expressions over the left side.
    """
    keys = keys if isinstance(keys, Mapping) else {key: as_column(key) for key in keys}
    right_aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    join_condition = [
        keys[key].eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def join_group_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join the per-group `summary` onto `rows`, using null-safe keys.

    The summary is broadcast if it fits the limit. Otherwise only its hot keys are broadcast, so their rows are never
    shuffled. With no keys, the summary must have at most one row, and its values are added as literals.
    """
    if not keys:
        summary_rows = collect_at_most(summary, 1, "A summary without keys")
        values = summary_rows[0] if summary_rows else [None] * len(summary.columns)
        return rows.withColumns(
            {
                f.name: F.lit(value).cast(f.dataType)
                for f, value in zip(summary.schema, values)
            }
        )
    summary = checkpoint_df(summary)
    if fits_broadcast(summary):
        return null_safe_join(rows, F.broadcast(summary), keys)
    key_hash = _key_hash(rows, keys)
    is_hot = key_hash.isin(_find_hot_values(rows, key_hash))
    hot_df = null_safe_join(
        rows.filter(is_hot), F.broadcast(summary.filter(is_hot)), keys
    )
    return hot_df.union(null_safe_join(rows.filter(~is_hot), summary, keys))


def join_as_of(
    df: DataFrame,
    histories: Sequence[DataFrame],
    key: str,
    date_col: str,
    same_day: bool = True,
) -> DataFrame:
    """Join each row of `df` to the latest row of each history with the same key, dated on or before it.

    With `same_day=False`, only earlier dates match. Each input must have at most one row per key and date, which
    bounds the rows per key in a task. Inputs are unioned and forward-filled in one shuffle, avoiding a range join.
    """
    timeline = df.withColumn("_asked", F.lit(True))
    struct_cols = [f"_known_{n}" for n in range(len(histories))]
    for struct_col, history in zip(struct_cols, histories):
        payload = F.struct(
            *[name for name in history.columns if name not in (key, date_col)]
        )
        history_rows = history.select(
            key, date_col, payload.alias(struct_col), F.lit(False).alias("_asked")
        )
        timeline = timeline.unionByName(history_rows, allowMissingColumns=True)
    tiebreaker = F.asc("_asked") if same_day else F.desc("_asked")
    fill_window = (
        Window.partitionBy(key)
        .orderBy(date_col, tiebreaker)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = timeline.withColumns(
        {name: F.last(name, ignorenulls=True).over(fill_window) for name in struct_cols}
    )
    return filled_df.filter("_asked").select(
        *df.columns, *[f"{name}.*" for name in struct_cols]
    )


def salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    *,
    packed: bool = False,
    balanced: bool = False,
) -> DataFrame:
    """Inner, left or semi join materialised, possibly skewed rows to a dimension table with one row per key.

    One pass finds the hot keys: up to `1 / HOT_KEY_SHARE` keys that may exceed `HOT_KEY_SHARE` of the rows.
    Their dimension rows are broadcast, and only the remaining keys are shuffled.

    Set `packed` if either side has long arrays. Spark estimates an array as one element and could broadcast gigabytes.
    Set `balanced` if counts show there are no hot keys, including null if the join keeps it. This skips hot key
    detection, so each side is read once.
    """
    shuffle_dimension = dimension.hint("merge") if packed else dimension
    if balanced:
        return rows.join(shuffle_dimension, key, how)
    is_hot = F.col(key).isNull() | F.col(key).isin(_find_hot_values(rows, F.col(key)))
    hot_df = rows.filter(is_hot).join(F.broadcast(dimension.filter(is_hot)), key, how)
    return hot_df.union(rows.filter(~is_hot).join(shuffle_dimension, key, how))


def join_dimension(
    rows: DataFrame, dimension: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Inner, left or semi join to a materialised dimension table with one row per key, avoiding skew at any size.

    The whole dimension is broadcast if it fits the limit. Otherwise only the rows for hot keys are broadcast.
    """
    if fits_broadcast(dimension):
        return rows.join(F.broadcast(dimension), key, how)
    return salted_join(rows, dimension, key, how)


def crowded_keys(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return the hashes of the most frequent keys, with the number of salts to use for each.

    Any key not returned has at most `ROWS_PER_SALT` rows, or less than `1 / MAX_SKEWED_KEYS` of all rows.
    """
    salts = rows.groupBy(F.xxhash64(*keys).alias("_key")).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts")
    )
    skewed_keys = (
        salts.filter("_salts > 1").orderBy(F.desc("_salts")).limit(MAX_SKEWED_KEYS)
    )
    return checkpoint_df(
        skewed_keys.withColumn("_salts", F.least("_salts", F.lit(MAX_SALTS)))
    )


def join_salted(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    skewed_keys: DataFrame,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Left join to a large table with few rows per key, using salting to avoid skew regardless of session settings.

    `skewed_keys` is the output of `crowded_keys`. Rows with those keys, including null, are salted by a hash of
    `salt_cols`, and the matching dimension rows are replicated for each salt.
    """
    key_hash = _key_hash(rows, keys)
    left, right = (
        side.join(F.broadcast(skewed_keys), key_hash == F.col("_key"), "left")
        for side in (rows, dimension)
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    left = left.withColumn(
        "_salts", F.pmod(F.xxhash64(*map(as_column, salt_cols)), n_salts)
    )
    right = right.withColumn("_salts", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    dimension_cols = [name for name in dimension.columns if name not in keys]
    return left.join(right, [*keys, "_salts"], "left").selectExpr(
        *map(quoted, [*rows.columns, *dimension_cols])
    )


def with_segments(
    rows: DataFrame, loans: DataFrame, *segments: str, repeats: bool = False
) -> DataFrame:
    """Add the segment columns of each row's loan. Unmatched loans and missing values become 'missing'.

    Set `repeats` unless there is at most one row per loan and day, since a single loan could otherwise skew the join.
    """
    loans = loans.select("loan_id", *segments)
    joined = (
        salted_join(rows, loans, "loan_id")
        if repeats
        else rows.join(loans, "loan_id", "left")
    )
    return joined.withColumns({segment: category(segment) for segment in segments})
