"""Helpers for applying NumPy code to a text column, and vectorized character utilities shared by several operators."""

import pickle
import unicodedata
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from duecast.sources import files

CHUNK_BYTES = 256 * 1024
ROW_GROUP_BYTES = 128 << 20

# Character classes. Letters come first, followed by the other word characters.
LOWER, UPPER, MARK, DIGIT, SPACE, STOP, PAUSE, SYMBOL = range(8)
N_CHAR_CLASSES = SYMBOL + 1

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _build_char_class_table() -> np.ndarray:
    """Build the character class lookup table for the four Unicode planes with letters. Caseless letters are LOWER."""
    class_by_category = {
        "Lu": UPPER,
        "Lt": UPPER,
        "L": LOWER,
        "M": MARK,
        "N": DIGIT,
        "Z": SPACE,
    }
    categories = map(unicodedata.category, map(chr, range(4 << 16)))
    table = np.array(
        [
            class_by_category.get(category, class_by_category.get(category[0], SYMBOL))
            for category in categories
        ],
        np.uint8,
    )
    for characters, char_class in (
        ("\t\n\v\f\r", SPACE),
        (".?。？।", STOP),
        (",;:'\"()-’“”，、", PAUSE),
    ):
        table[list(map(ord, characters))] = char_class
    return table


_CHAR_CLASS_TABLE = _build_char_class_table()


def to_code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def to_lowercase_code_points(text: str) -> np.ndarray:
    """Convert a text to lowercase code points, exactly one per input character."""
    return to_code_points(text.replace("İ", "i").lower().replace("ς", "σ"))


def get_char_classes(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point."""
    return _CHAR_CLASS_TABLE.take(code_points, mode="clip")


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


class RollingHash:
    """64-bit polynomial rolling hash with an odd base. Uses prefix sums to hash any substring in constant time."""

    def __init__(self, code_points: np.ndarray):
        powers = np.full(len(code_points) + 1, _HASH_MULTIPLIER, np.uint64).cumprod()
        self._sums = np.append(np.uint64(0), np.cumsum(code_points * powers[:-1]))
        self._inverses = np.full(
            len(code_points) + 1, pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64
        ).cumprod()

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw_hashes = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return (raw_hashes ^ (raw_hashes >> 29)) * np.uint64(_HASH_MULTIPLIER)


def ngram_hashes(code_points: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each `length`-character n-gram along the last axis. The high bits are best mixed."""
    n_grams = max(code_points.shape[-1] - length + 1, 0)
    hashes = np.zeros((*code_points.shape[:-1], n_grams), np.uint64)
    for offset in range(length):
        hashes += code_points[..., offset : offset + n_grams]
        hashes *= np.uint64(_HASH_MULTIPLIER)
    return hashes


def iter_text_chunks(encoded_texts: pa.Array) -> Iterator[list[str]]:
    """Yield whole texts in chunks of about `CHUNK_BYTES`. Null decodes to an empty string, invalid UTF-8 to U+FFFD."""
    chunk, size = [], 0
    for value in encoded_texts:
        data = value.as_py() or b""
        chunk.append(data.decode(errors="replace"))
        size += len(data) + 64
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def iter_text_slices(text: str, separator: str) -> Iterator[tuple[int, str]]:
    """Yield (offset, slice) pairs, splitting after a separator. A typical chunk is one slice, a long text several."""
    start = 0
    while start < len(text):
        end = text.find(separator, start + 2 * CHUNK_BYTES) + 1 or len(text)
        yield start, text[start:end]
        start = end


def count_unique_values(batches: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts across one or more batches, holding one batch at a time."""
    batch_counts = [np.unique(batch, return_counts=True) for batch in batches]
    if len(batch_counts) == 1:
        return batch_counts[0]
    values, counts = map(np.concatenate, zip(*batch_counts))
    distinct, inverse = np.unique(values, return_inverse=True)
    return distinct, np.bincount(inverse, counts)


def map_texts(text: str, func: Callable[[list[str]], Sequence], fields: str) -> Column:
    """Apply `func` to a text column as an Arrow UDF that returns a struct with the DDL schema `fields`.

    `func` maps a small chunk of texts to one sequence per field, so task memory depends on text length, not row count.
    """
    schema = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_chunks(batch):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(func(texts), arrow_type, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=list(arrow_type))

    # The UDF is deterministic. asNondeterministic() only stops the optimizer re-evaluating it for a downstream filter.
    return F.arrow_udf(process_batches, schema).asNondeterministic()(
        F.col(text).cast("string").cast("binary")
    )


def repartition_small_input(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition a DataFrame read from one small file, which would otherwise run as one task. No-op for other input."""
    spark, paths = df.sparkSession, df.inputFiles()
    if (
        len(paths) == 1
        and files.get_file_size(spark, unquote(paths[0])) <= ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, key)
    return df


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, so executors don't need the class installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting existing columns with the same names."""
    temp_col = temp_column_name()
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {name: F.col(temp_col)[name] for name in rows.schema[temp_col].dataType.names}
    ).drop(temp_col)


def temp_column_name() -> str:
    """Generate a unique temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"
