"""Text generators and table helpers for the corpus tests. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession

from duecast.operators.joins import BROADCAST_LIMIT_SETTING
from duecast.sources.metadata import create_small_df

SYLLABLES = {
    "aa": "ka lo mi ne tu ra se vi po da ki ma nu".split(),
    "bb": "sch ung ber ach ein ö ü zw pf ig ent orf".split(),
    "cc": "да но ви ка ре сто ль ми чу пра же".split(),
}

# Disable broadcast joins and partition coalescing to simulate large tables.
LARGE_DATA_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def random_words(seed: int, count: int, language: str = "aa") -> list[str]:
    """Generate `count` random words in a synthetic language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(seed: int, count: int = 60, language: str = "aa") -> str:
    """Generate a text of `count` words with one sentence per line."""
    words = random_words(seed, count, language)
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    )


def make_junk_text(seed: int, count: int = 60) -> str:
    """Generate low-quality text by corrupting prose in one of three ways, selected by the seed."""
    lines = [line.split() for line in prose(seed, count).split("\n")]
    corrupted_lines = [
        ["!! ".join(line).upper(), " | ".join(line), " ".join(line[:1] * len(line))]
        for line in lines
    ]
    return "\n".join(variants[seed % 3] for variants in corrupted_lines)


def with_low_hash_suffix(text: str) -> str:
    """Append a suffix that makes the text sort near the start when ordered by Spark's xxhash64."""
    prefix_hasher = xxhash.xxh64(text.encode(), seed=42)

    def signed_hash(suffix: str) -> int:
        hasher = prefix_hasher.copy()
        hasher.update(suffix.encode())
        return int.from_bytes(hasher.digest(), signed=True)

    return text + min(map(str, range(20_000)), key=signed_hash)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return create_small_df(spark, enumerate(texts), "doc_id bigint, text string")


def collect_sorted_dicts(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dicts, sorted by the given columns (`doc_id` by default) with nulls last."""
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_cols or ["doc_id"]])
        .to_pylist()
    )


def read_lake_table(folder: str, name: str) -> list[dict]:
    """Read a table from a lake directory as a list of dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def write_lake(folder: Path, **tables: DataFrame) -> str:
    """Write the given tables to a lake directory as Parquet and return its path."""
    folder.mkdir(exist_ok=True)
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def connected_component_ids(nodes: Sequence, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using set unions."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
