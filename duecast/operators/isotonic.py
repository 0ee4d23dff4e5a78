"""Exact isotonic regression of label rates, using a parallel pool adjacent violators algorithm (PAVA).

Adjacent blocks whose rates don't increase can be pooled in any order with the same result. Each range partition is
therefore pooled independently, and a second pass merges the remaining blocks. Few remain, because their rates are
distinct fractions: `n` rows produce at most about `n ** (2 / 3)` blocks, and typically `n ** (1 / 3)`.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema


def _pool_adjacent_violators(blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pool each group's blocks within each partition. Rates are compared in integer arithmetic, so ties are exact."""
    schema = to_arrow_schema(blocks.schema)
    n_keys = len(by)

    def pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for group_key, group_rows in groupby(rows, lambda row: row[:n_keys]):
            stack: list[tuple[float, float, int, int]] = []
            for *_, low, high, positives, negatives in group_rows:
                while stack and stack[-1][2] * negatives >= positives * stack[-1][3]:
                    low, _, prev_positives, prev_negatives = stack.pop()
                    positives = positives + prev_positives
                    negatives = negatives + prev_negatives
                stack.append((low, high, positives, negatives))
            yield pa.record_batch(
                list(zip(*(group_key + block for block in stack))), schema=schema
            )

    return blocks.sortWithinPartitions(*by, "low").mapInArrow(
        pool_partition, blocks.schema
    )


def fit_isotonic_blocks(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit an isotonic regression per group and return score ranges (`low` to `high`) with their label counts.

    `counts` holds `positives` and `negatives` per group and distinct `score`, as returned by `score_counts`. The
    blocks' positive rates are strictly increasing and minimise the squared error among all non-decreasing fits.
    """
    blocks = counts.selectExpr(
        *by, "score AS low", "score AS high", "positives", "negatives"
    )
    partial_blocks = _pool_adjacent_violators(blocks.repartitionByRange(*by, "low"), by)
    return _pool_adjacent_violators(
        partial_blocks.repartition(*by) if by else partial_blocks.repartition(1), by
    )
