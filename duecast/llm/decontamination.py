"""Detect benchmark contamination in documents by approximate matching, using q-gram filtering and banded alignment.

A window starts at every character of a benchmark item. By the q-gram lemma, a substring within k edits of a window of
m characters shares at least `m + 1 - (k + 1) * q` of its q-grams, and they lie on k + 1 adjacent diagonals.
Consecutive windows are indexed together as one passage. Shared q-grams are counted in overlapping bands of diagonals,
first per passage and then per sliding window, and only windows that meet the threshold are aligned. The filter has no
false negatives, and documents are scanned without a shuffle.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.llm.texts import (
    DIGIT,
    broadcast_with_code,
    ngram_hashes,
    get_char_classes,
    to_list_array,
    to_lowercase_code_points,
    map_texts,
    concat_ranges,
    temp_column_name,
)
from duecast.operators.joins import (
    crowded_keys,
    fits_broadcast,
    join_salted,
    join_group_summary,
)
from duecast.sources.scratch import checkpoint_df

log = logging.getLogger(__name__)

_CHARS_PER_BATCH = 1 << 19
_HITS_AT_ONCE = 1 << 21
_CELLS_AT_ONCE = 1 << 22
# One window per bit of the 64-bit mask that records which windows match.
_WINDOWS_PER_PASSAGE = 64


@dataclass(frozen=True)
class MatchRule:
    """Criteria for contamination: a substring within `error_rate` edits per character of a window of an item.

    A window is `window` characters long and may start anywhere in the item. An item shorter than a window must match
    in full, and one shorter than `exact_below` characters must also match exactly.
    """

    window: int = 75
    error_rate: float = 0.1
    q: int = 8
    exact_below: int = 25

    def __post_init__(self):
        if not (
            1 <= self.q <= self.exact_below <= self.window <= 1000
            and 0 <= self.error_rate < 1 / self.q
        ):
            raise ValueError(
                "A rule needs 1 <= q <= exact_below <= window <= 1000 and 0 <= error_rate < 1 / q"
            )

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edits per window length, capped for short windows so that one q-gram stays intact."""
        budget = np.minimum(
            (lengths * self.error_rate + 1e-9).astype(np.int64), lengths // self.q - 1
        )
        return budget * (lengths >= self.exact_below)

    def fitted_to(self, length: int) -> "MatchRule":
        """Return the rule for passages of this length. A passage shorter than `q` is matched as a single q-gram."""
        return self if length >= self.q else MatchRule(length, 0, length, length)

    def passages(self, item: str, n_windows: int = _WINDOWS_PER_PASSAGE) -> list[str]:
        """Split an item into distinct normalized passages that cover all its windows, at most `n_windows` each."""
        normalized = normalize_text(item)[0].tobytes().decode("utf-32-le").rstrip(" ")
        last_start = max(len(normalized) - self.window, 0)
        starts = range(0, last_start + 1, n_windows) if normalized else []
        return sorted(
            {
                normalized[start : start + self.window + n_windows - 1]
                for start in starts
            }
        )

    def windows(self, item: str) -> list[str]:
        """Return the distinct normalized windows of an item."""
        return self.passages(item, 1)


def normalize_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Normalize text to lowercase letters and digits, with one space after each word.

    Return the normalized code points and a mask of the input characters that were retained.
    """
    codes = to_lowercase_code_points(text)
    in_word = get_char_classes(codes) <= DIGIT
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    return np.where(in_word, codes, np.uint32(ord(" ")))[keep_mask], keep_mask


def compute_match_masks(patterns: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Return a bitmask per pattern character, with a bit set for each diagonal on which its region matches it.

    Characters run along the first axis. The band has `len(regions) - len(patterns) + 1` diagonals.
    """
    width = len(regions) - len(patterns) + 1
    masks = np.zeros(patterns.shape, np.min_scalar_type((1 << width) - 1))
    for diagonal in reversed(range(width)):
        masks <<= 1
        masks |= regions[diagonal : diagonal + len(patterns)] == patterns
    return masks


def compute_banded_edit_distances(
    rows: Iterable[np.ndarray], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pattern's minimum edit distance to a substring of its region, and the first diagonal attaining it.

    `rows` holds the output of `compute_match_masks`, one row per character, and only alignments within its `width`
    diagonals are considered. Adjacent cells of the edit distance matrix differ by at most one, so a row of the band is
    stored as the cost of its first cell plus two bit vectors, marking the positive and negative deltas between cells.
    A single addition updates the whole row.
    """
    band_mask = (1 << width) - 1
    h_pos = 0
    h_neg = 0
    cost = 0
    for match_mask in rows:
        diag_zero = (
            ((match_mask & h_pos) + h_pos) ^ h_pos | match_mask | h_neg
        ) & band_mask
        v_pos = h_neg | ~(diag_zero | h_pos)
        v_neg = diag_zero & h_pos
        next_diag_zero = diag_zero >> 1
        h_pos = v_neg | ~(next_diag_zero | v_pos)
        h_neg = next_diag_zero & v_pos
        cost += (~diag_zero & 1).astype(np.int32)
    best = cost * width
    for diagonal in range(1, width):
        cost += (h_pos & 1).astype(np.int32) - (h_neg & 1).astype(np.int32)
        best = np.minimum(best, cost * width + diagonal)
        h_pos = h_pos >> 1
        h_neg = h_neg >> 1
    return np.divmod(best.astype(np.int64), width)


def _find_run_starts(masks: np.ndarray, length: int) -> np.ndarray:
    """Return the bitwise AND of `length` consecutive masks, starting at each position along the first axis."""
    run_length = 1
    while run_length < length:
        shift = min(run_length, length - run_length)
        masks = masks[:-shift] & masks[shift:]
        run_length = run_length + shift
    return masks


class QGramIndex:
    """Inverted index from q-grams to passage positions. Hash collisions only inflate counts, so no match is missed."""

    def __init__(self, passages: list[str], rule: MatchRule):
        self.rule = rule
        self.span = rule.window + _WINDOWS_PER_PASSAGE - 1
        self.patterns = (
            np.array(passages, f"U{self.span}")
            .view(np.uint32)
            .reshape(len(passages), self.span)
        )
        n_chars = np.count_nonzero(self.patterns, axis=1)
        self.lengths = np.minimum(n_chars, rule.window)
        self.n_windows = n_chars - self.lengths + 1
        self.budgets = rule.edit_budget(self.lengths)
        self.needed = self.lengths + 1 - (self.budgets + 1) * rule.q
        self.step = int(self.budgets.max(initial=0)) + 1
        self.reach = self.span + 3 * self.step
        self.bands_at_once = max(1, _CELLS_AT_ONCE // (self.span * (3 * self.step + 1)))

        hashes = ngram_hashes(self.patterns, rule.q)
        passage_ids, offsets = np.nonzero(
            np.arange(hashes.shape[1]) <= n_chars[:, None] - rule.q
        )
        self.slot_bits = min(len(passage_ids).bit_length() + 4, 23)
        slots = self._slots(hashes[passage_ids, offsets])
        order = np.argsort(slots)
        self.passage_at = passage_ids[order].astype(np.int32)
        self.offset_at = offsets[order].astype(np.int16)
        slot_sizes = np.bincount(slots, minlength=1 << self.slot_bits)
        self.occupied = slot_sizes > 0
        self.starts = np.append(0, slot_sizes.cumsum()).astype(np.int32)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.slot_bits)).view(np.int64)

    def _bands(self, codes: np.ndarray, low: int, high: int) -> np.ndarray:
        """Return (passage, first diagonal) rows for the bands where `codes[low:high]` meets the q-gram threshold."""
        splittable = high - low > 4 * self.reach
        middle = (low + high) // 2
        if high - low <= _CHARS_PER_BATCH or not splittable:
            slots = self._slots(ngram_hashes(codes[low:high], self.rule.q))
            positions = np.flatnonzero(self.occupied[slots])
            slot_starts = self.starts[slots[positions]]
            n_hits = self.starts[slots[positions] + 1] - slot_starts
            if n_hits.sum() <= _HITS_AT_ONCE or not splittable:
                hits = concat_ranges(slot_starts, n_hits)
                diagonals = np.repeat(positions + low, n_hits) - self.offset_at[hits]
                return self._full_bands(
                    self.passage_at[hits].astype(np.int64), diagonals
                )
        return np.vstack(
            [
                self._bands(codes, low, middle + self.reach),
                self._bands(codes, middle, high),
            ]
        )

    def _full_bands(self, passage_ids: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
        """Count hits in bins of `step` diagonals and return the bands that meet the q-gram threshold.

        A band is two adjacent bins, so bands overlap by half.
        """
        bins, counts = np.unique(
            passage_ids << 32 | diagonals // self.step, return_counts=True
        )
        counts[:-1] += counts[1:] * (np.diff(bins) == 1)
        candidates = bins[counts >= self.needed[bins >> 32]]
        return np.column_stack(
            [candidates >> 32, (candidates & 0xFFFFFFFF) * self.step]
        )

    def _align(
        self, codes: np.ndarray, passage_ids: np.ndarray, band_starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the band, window, edit distance and end of each match in the bands at diagonals `band_starts`."""
        window_size = self.rule.window
        lengths = self.lengths[passage_ids]
        budgets = self.budgets[passage_ids]
        patterns = np.ascontiguousarray(self.patterns[passage_ids].T)
        width = self.reach - self.span + 1
        # Shape: (passage characters, bands).
        match_masks = compute_match_masks(
            patterns, codes[np.arange(self.reach)[:, None] + band_starts]
        )
        padding = patterns == 0
        match_masks[padding] = 0

        # The lemma holds for any q. With shorter q-grams, a single phrase shared by chance doesn't meet the threshold.
        q = (self.rule.q + 1) // 2
        cumulative_hits = np.pad(
            (_find_run_starts(match_masks, q) != 0).cumsum(axis=0, dtype=np.int16),
            ((1, 0), (0, 0)),
        )
        meets_threshold = (
            cumulative_hits[window_size - q + 1 :]
            - cumulative_hits[:_WINDOWS_PER_PASSAGE]
            >= lengths + 1 - (budgets + 1) * q
        )
        candidates = np.flatnonzero(
            meets_threshold
            & (np.arange(_WINDOWS_PER_PASSAGE)[:, None] < self.n_windows[passage_ids])
        )
        if not len(candidates):
            return candidates, candidates, candidates, candidates

        # Treat padding as a wildcard, which adds no cost, so short patterns can be aligned like full-length windows.
        match_masks[padding] = (1 << width) - 1
        edits, diagonal = compute_banded_edit_distances(
            (match_masks[row:].take(candidates) for row in range(window_size)), width
        )
        window, band = np.divmod(candidates, len(passage_ids))
        ends = band_starts[band] + window + lengths[band] + diagonal
        return tuple(x[edits <= budgets[band]] for x in (band, window, edits, ends))

    def _measure(
        self, codes: np.ndarray, pairs: np.ndarray, band_starts: np.ndarray
    ) -> np.ndarray:
        """Align all bands of the given text-passage pairs and return (pair, edits, start, end, window bitmask) rows."""
        unique_pairs, pair_indices = np.unique(pairs, return_inverse=True)
        no_match = np.iinfo(np.int64).max
        best = np.full((len(unique_pairs), _WINDOWS_PER_PASSAGE), no_match)
        for start in range(0, len(pairs), self.bands_at_once):
            batch = slice(start, start + self.bands_at_once)
            band, window, edits, ends = self._align(
                codes, pairs[batch] & 0xFFFFFFFF, band_starts[batch]
            )
            np.minimum.at(best, (pair_indices[batch][band], window), edits << 32 | ends)
        is_match = best != no_match
        ends = best & 0xFFFFFFFF
        starts = ends.min(axis=1) - self.lengths[unique_pairs & 0xFFFFFFFF]
        window_masks = np.packbits(is_match, axis=1, bitorder="little").view("<i8")
        rows = np.column_stack(
            [
                unique_pairs,
                best.min(axis=1) >> 32,
                starts,
                (ends * is_match).max(axis=1),
                window_masks,
            ]
        )
        return rows[is_match.any(axis=1)]

    def scan(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Return the text index, passage index, minimum edits, start, end and window bitmask of each matching pair.

        If a window matches a text more than once, the match with the fewest edits is used, with ties broken by the
        earliest position.
        """
        normalized = [normalize_text(text) for text in texts]
        padding = np.zeros(self.reach, np.uint32)
        text_lengths = np.array([len(codes) for codes, _ in normalized])
        text_offsets = np.cumsum(text_lengths + self.reach) - text_lengths
        codes = np.concatenate(
            [padding, *[x for codes, _ in normalized for x in (codes, padding)]]
        )
        passage_ids, diagonals = self._bands(
            codes, self.reach, len(codes) - self.reach
        ).T
        # Widen the band, since an alignment can extend below the first diagonal on which it has a hit.
        band_starts = diagonals - self.step
        pairs = (
            np.searchsorted(text_offsets, band_starts + self.reach) - 1
        ) << 32 | passage_ids
        order = np.argsort(pairs)
        split_points = np.flatnonzero(np.diff(pairs[order], prepend=-1))[
            self.bands_at_once :: self.bands_at_once
        ]
        matches = [
            self._measure(codes, pairs[batch], band_starts[batch])
            for batch in np.split(order, split_points)
        ]
        pairs, edits, starts, ends, window_masks = np.vstack(matches).T
        text_ids = pairs >> 32
        spans = np.stack([starts, ends - 1]) - text_offsets[text_ids]
        for text_id in set(text_ids.tolist()):
            spans[:, text_ids == text_id] = np.flatnonzero(normalized[text_id][1]).take(
                spans[:, text_ids == text_id], mode="clip"
            )
        return text_ids, pairs & 0xFFFFFFFF, edits, spans[0], spans[1] + 1, window_masks


def _split_into_passages(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Return each distinct (`item_id`, `passage`) with the item length `item_chars` and the passage hash `digest`."""
    schema = "item_chars bigint, passages array<string>"
    split_col = map_texts(
        "text",
        lambda texts: [list(map(len, texts)), list(map(rule.passages, texts))],
        schema,
    )
    df = benchmark.select("item_id", split_col.alias("cut"))
    df = df.select(
        "item_id", "cut.item_chars", F.explode("cut.passages").alias("passage")
    )
    return checkpoint_df(df.distinct().withColumn("digest", F.xxhash64("passage")))


def _deduplicate_windows(passages_df: DataFrame, rule: MatchRule) -> DataFrame:
    """Return a window bitmask `counted` per (`item_id`, `digest`). A window repeated in an item sets only one bit."""
    offsets = F.sequence(
        F.lit(0), F.greatest(F.length("passage") - rule.window, F.lit(0))
    )
    item_chars = F.max("item_chars").alias("item_chars")
    return checkpoint_df(
        passages_df.withColumn("offset", F.explode(offsets))
        .groupBy(
            "item_id",
            F.xxhash64(F.substr("passage", F.col("offset") + 1, F.lit(rule.window))),
        )
        .agg(F.min(F.struct("digest", "offset")).alias("first"), item_chars)
        .groupBy("item_id", "first.digest")
        .agg(F.expr("bit_or(shiftleft(1L, first.offset)) AS counted"), item_chars)
    )


def _build_matcher(passages_df: DataFrame, rule: MatchRule, text: str) -> Column:
    """Broadcast an index of a size-bounded set of passages and return an array column of each text's matches."""
    passages_by_rule: dict[MatchRule, dict[int, str]] = {rule: {}}
    for row in passages_df.select("digest", "passage").distinct().toArrow().to_pylist():
        passages_by_rule.setdefault(rule.fitted_to(len(row["passage"])), {})[
            row["digest"]
        ] = row["passage"]
    indexes = [
        (QGramIndex([*group.values()], group_rule), np.array([*group], np.int64))
        for group_rule, group in passages_by_rule.items()
    ]
    broadcast_indexes = broadcast_with_code(passages_df.sparkSession, indexes)

    def match_batch(texts: list[str]) -> list:
        scans = [
            (index.scan(texts), digests) for index, digests in broadcast_indexes.value
        ]
        text_ids, *match_fields = np.hstack(
            [
                [ids, digests[passage_ids], *rest]
                for (ids, passage_ids, *rest), digests in scans
            ]
        )
        matches = pa.StructArray.from_arrays(
            match_fields, ["digest", "edits", "start", "end", "windows"]
        )
        return [
            to_list_array(
                matches.take(text_ids.argsort()),
                np.bincount(text_ids, minlength=len(texts)),
            )
        ]

    schema = "matches array<struct<digest: bigint, edits: bigint, start: bigint, end: bigint, windows: bigint>>"
    return map_texts(text, match_batch, schema)["matches"]


def _iter_shard_matchers(
    passages_df: DataFrame, rule: MatchRule, windows_per_pass: int, text: str
) -> Iterator[Column]:
    """Yield one matcher per benchmark shard. Most benchmarks fit in a single shard."""
    n_chars = passages_df.agg(F.sum(F.length("passage"))).first()[0] or 0
    n_shards = max(1, math.ceil(n_chars / (windows_per_pass * rule.window)))
    for shard in range(n_shards):
        yield _build_matcher(
            passages_df.filter(F.pmod("digest", F.lit(n_shards)) == shard), rule, text
        )


def _join_benchmark_items(matches_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Join matches to the checkpointed items on passage digest. Salt skewed keys if the items can't be broadcast."""
    if fits_broadcast(items_df):
        return matches_df.join(F.broadcast(items_df), "digest")
    matches_df = checkpoint_df(matches_df)
    return join_salted(
        matches_df,
        items_df,
        ["digest"],
        crowded_keys(matches_df, ["digest"]),
        ["document"],
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    *,
    windows_per_pass: int = 50_000,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document and item of `benchmark` (`item_id`, `text`) found in it.

    The output columns are `key`, `item_id`, `n_windows` (the number of the item's windows that match), `edits` (the
    minimum edit distance among them), the character range `[start, end)` of the matches, accurate to within their
    edits, and the item length `item_chars`. Every item with a letter or digit is searched for, so use that length to
    distinguish contamination from chance matches of very short items. Case, punctuation and whitespace don't count as
    edits. At most roughly `windows_per_pass * rule.window` characters are indexed and broadcast at a time, so a larger
    benchmark takes multiple scans.

    Null and empty texts match nothing, and long texts are scanned in full, in chunks. Rows with the same key, including
    null, count as one document or item. Other columns are ignored, and no rows are returned if either input is empty.
    """
    passages_df = _split_into_passages(benchmark, rule)
    shard_dfs = [
        docs_df.select(F.col(key).alias("document"), matcher.alias("matches"))
        for matcher in _iter_shard_matchers(passages_df, rule, windows_per_pass, text)
    ]
    matches_df = reduce(DataFrame.union, shard_dfs).select(
        "document", F.inline("matches")
    )
    min_max_aggs = [F.min(x).alias(x) for x in ("edits", "start")] + [
        F.max(x).alias(x) for x in ("end", "item_chars")
    ]
    return (
        _join_benchmark_items(matches_df, _deduplicate_windows(passages_df, rule))
        .groupBy("document", "item_id", "digest")
        .agg(F.expr("bit_or(windows & counted) AS windows"), *min_max_aggs)
        .groupBy(F.col("document").alias(key), "item_id")
        .agg(F.sum(F.bit_count("windows")).alias("n_windows"), *min_max_aggs)
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    *,
    min_item_bytes: int = 0,
    windows_per_pass: int = 50_000,
    text: str = "text",
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no match, with all columns unchanged.

    Short items such as "yes" also occur in clean text. Items with fewer than `min_item_bytes` bytes after normalization
    are skipped and their count is logged as a warning; `find_contamination` still reports where they occur.

    A single-shard benchmark takes one scan and no shuffle. For each additional shard, only the hashes of the
    contaminated texts are checkpointed, so the corpus is never copied.
    """
    passages_df = _split_into_passages(benchmark, rule)
    is_too_short = F.octet_length("passage") < min(min_item_bytes, rule.window)
    if min_item_bytes and (n_skipped := passages_df.filter(is_too_short).count()):
        log.warning(
            "%d benchmark items have fewer than %d bytes, and drop no document",
            n_skipped,
            min_item_bytes,
        )
    matchers = _iter_shard_matchers(
        passages_df.filter(~is_too_short), rule, windows_per_pass, text
    )
    first_matcher = next(matchers)
    hash_col = temp_column_name()
    flag_col = temp_column_name()
    hashed_df = docs_df.withColumn(
        hash_col, F.unhex(F.sha2(F.col(text).cast("string"), 256))
    )
    if shard_hash_dfs := [
        checkpoint_df(hashed_df.filter(F.size(matcher) > 0).select(hash_col).distinct())
        for matcher in matchers
    ]:
        contaminated_df = (
            reduce(DataFrame.union, shard_hash_dfs)
            .distinct()
            .withColumn(flag_col, F.lit(True))
        )
        docs_df = (
            join_group_summary(hashed_df, contaminated_df, [hash_col])
            .filter(F.col(flag_col).isNull())
            .drop(hash_col, flag_col)
        )
    return docs_df.filter(F.size(first_matcher) == 0)
