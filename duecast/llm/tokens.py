"""Exact token counts of every prefix of every text, for byte-level BPE tokenizers.

Cutting a text changes its last tokens, so a list of tokens doesn't say what a shorter text costs. But the encoding of
a prefix is always that of a shorter prefix plus one token: the only token that ends there and that the merges would
leave apart from the token before it. Hence `count[end] = count[end - len(token)] + 1`, and one pass fills a table from
which truncation and budget questions are answered without encoding anything again.
"""

import json
import os
import re
import unicodedata
from array import array
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate
from operator import sub
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from duecast.llm.texts import (
    broadcast_with_code,
    to_list_array,
    map_texts,
    with_struct_fields,
)

MAX_CACHE_KEY_LENGTH = 32

# Unicode whitespace. No token spans a word and the whitespace after it, or letters and the punctuation after them,
# so words can be counted independently.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_PATTERN = re.compile(
    f" [a-zA-Zß-öø-ÿ]++(?=[ !#-&(-/:;?])|[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)
_INDENT_PATTERN = re.compile(f"[{_WHITESPACE_CHARS}]*")
# Maximum number of context characters the pre-tokenizer needs to split a text into pieces, as in "'ll".
_CONTEXT = 4
_STEM = 6
# Runs of more than `_PILE` combining marks are counted by `_CombiningMarkSequence`. Fewer than `_FUSIBLE` marks per
# combining class can compose with the base character.
_PILE = 16
_FUSIBLE = 4
# Marks with the lowest and the highest canonical combining class.
_LOWEST, _HIGHEST = "\u0334", "\u0345"
# Sample text used to detect tokenizers whose tokens span the word boundaries assumed by `_WORD_PATTERN`.
_PROBE_TEXT = "It's 12345 O'CLOCK, we'll go.\n\n  (Really)!\r\n\tnaïve foo-bar foo.com; a/b 中文。\n"


class _BoundedCache(dict):
    """Memoises a function for short keys. The whole cache is cleared when it reaches capacity."""

    def __init__(self, compute: Callable, capacity: int = 100_000):
        self.compute, self.capacity = compute, capacity

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.capacity:
            self.clear()
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class Table(NamedTuple):
    """DP table with one entry per prefix of a piece's `symbols`.

    `last` and `going_on` hold the last token and the token count if the piece continues after the prefix. `ended` holds
    the token count if the piece ends there.
    """

    symbols: str = ""
    last: Sequence[str] = ("",)
    going_on: Sequence[int] = (0,)
    ended: Sequence[int] = (0,)

    def between(self, start: int, end: int) -> "Table":
        """Slice the table to prefix lengths `start` through `end`, inclusive."""
        return Table(
            self.symbols[start:end], *[entries[start : end + 1] for entries in self[1:]]
        )


class BpeMerges:
    """A BPE vocabulary that maps each token to the first merge producing it. `suffix` is the end-of-word suffix."""

    def __init__(
        self, vocabulary: list[str], merges: list[tuple[str, str]], suffix: str
    ):
        self.suffix, self.ranks = suffix, {}
        self.origins = {
            token: (-1, "", "")
            for token in vocabulary
            if len(token.removesuffix(suffix)) == 1
        }
        for rank, (left, right) in enumerate(merges):
            if left in self.origins and self._may_follow(f"{left} {right}"):
                self.origins[left + right], self.ranks[left, right] = (
                    rank,
                    left,
                    right,
                ), rank
        self.longest, self.may_follow = max(map(len, self.origins)), _BoundedCache(
            self._may_follow, 600_000
        )
        self._in_order = sorted(self.origins)

    def _may_follow(self, pair: str) -> bool:
        """Check that, in "left right", the right part is a token that BPE keeps separate from the left one, if any.

        Undoes the merges of both tokens, latest first, to see whether a merge across their boundary takes precedence.
        """
        (left, right), rank_limit = pair.split(" "), float("inf")
        if not left or right not in self.origins:
            return right in self.origins
        while self.ranks.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self.origins[left],
                self.origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False

    def extend(self, table: Table, new_symbols: str) -> Table:
        """Return the DP table extended with `new_symbols`."""
        symbols, (last_tokens, partial_counts, final_counts) = (
            table.symbols + new_symbols,
            map(list, table[1:]),
        )
        may_follow, suffix = self.may_follow, self.suffix
        for end in range(len(last_tokens), len(symbols) + 1):
            start = final_start = end - 1
            while not may_follow[f"{last_tokens[start]} {symbols[start:end]}"]:
                start -= 1
            while not may_follow[
                f"{last_tokens[final_start]} {symbols[final_start:end]}{suffix}"
            ]:
                final_start -= 1
            last_tokens.append(symbols[start:end])
            partial_counts.append(partial_counts[start] + 1)
            final_counts.append(partial_counts[final_start] + 1)
        return Table(symbols, last_tokens, partial_counts, final_counts)

    def state_after(self, table: Table, new_symbols: str) -> tuple[Table, int]:
        """Extend the table and trim it to the entries that a later token can depend on.

        Returns the trimmed table, with counts relative to its first entry, and that entry's original count.
        """
        table = self.extend(table, new_symbols)
        end = len(table.symbols)
        start = next(
            n
            for n in range(max(end - self.longest, 0), end + 1)
            if self._begins_token(table.symbols[n:])
        )
        symbols, last_tokens, *counts = table.between(start, end)
        base = table.going_on[start]
        return (
            Table(
                symbols,
                tuple(last_tokens),
                *[tuple(count - base for count in entries) for entries in counts],
            ),
            base,
        )

    def _begins_token(self, symbols: str) -> bool:
        index = bisect_left(self._in_order, symbols)
        return index < len(self._in_order) and self._in_order[index].startswith(symbols)


class _MarkRun:
    """A run of combining marks: one mark's symbols, or two sub-runs of equal `size`. Caches its state transitions."""

    def __init__(self, content: "str | tuple[_Stretch, _Stretch]", size: int = 1):
        self.content = content
        self.size = size
        self._known = {}

    def cross(self, merges: BpeMerges, state: Table) -> tuple[Table, int]:
        """Return the memoised result of `BpeMerges.state_after` for this run's symbols."""
        if state not in self._known:
            if self.size == 1:
                self._known[state] = merges.state_after(state, self.content)
            else:
                mid_state, left_count = self.content[0].cross(merges, state)
                end_state, right_count = self.content[1].cross(merges, mid_state)
                self._known[state] = end_state, left_count + right_count
        return self._known[state]


class _CombiningMarkSequence:
    """Incremental token counter for a long sequence of combining marks on one base character.

    Normalisation sorts marks by combining class, so a new mark may be inserted mid-sequence. `head` holds the base
    character and the first marks of each class, and is normalised as usual. The remaining marks of each class are
    stored in runs of 1, 2, 4, ... marks, so each count visits only a few runs, most of them already cached.
    """

    def __init__(self, merges: BpeMerges, marks: dict[str, list[tuple[str, int, str]]]):
        self.merges = merges
        self.marks = marks
        self.head = ""
        self._seen = Counter()
        self._rests = defaultdict(list)
        self._single = _BoundedCache(_MarkRun)

    def add(self, character: str) -> None:
        """Append the next character of the text."""
        self.head += "" if self.marks[character] else character
        for mark, mark_class, symbols in self.marks[character]:
            self._seen[mark_class] += 1
            if self._seen[mark_class] <= _FUSIBLE:
                self.head += mark
                continue
            runs = self._rests[mark_class]
            runs.append(self._single[symbols])
            while len(runs) > 1 and runs[-2].size == runs[-1].size:
                runs[-2:] = [_MarkRun(tuple(runs[-2:]), 2 * runs[-1].size)]

    def count(self, table: Table, piece: str, normalized_head: str) -> int:
        """Count tokens after extending `table` with `piece`, which ends in the head's marks, and the other marks."""
        head_symbols = defaultdict(str)
        for _, mark_class, symbols in (
            mark for character in normalized_head for mark in self.marks[character]
        ):
            head_symbols[mark_class] += symbols
        state, total = self.merges.state_after(
            table, piece.removesuffix("".join(head_symbols.values()))
        )
        for mark_class, symbols in head_symbols.items():
            for run in self._single[symbols], *self._rests[mark_class]:
                state, delta = run.cross(self.merges, state)
                total += delta
        return total + state.ended[-1]


def _is_plain_bpe(config: dict) -> bool:
    """Check that a tokenizer always merges bytes in rank order and its special tokens are distinct from words."""
    model = config["model"]
    return (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and "ByteLevel" in json.dumps(config["pre_tokenizer"])
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(
            re.fullmatch(r"[<\[]\S+", token["content"])
            for token in config["added_tokens"]
        )
    )


class PrefixTokenCounter:
    """Counts tokens as defined by a `tokenizers` JSON file. The library only normalises and pre-tokenizes the text."""

    def __init__(self, path: str):
        config = json.loads(
            Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")
        )
        if not _is_plain_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"truncation": None, "padding": None})
        )
        model = config["model"]
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        pairs = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        self.merges = BpeMerges(
            list(model["vocab"]), pairs, model.get("end_of_word_suffix") or ""
        )
        self._words, self._stems = _BoundedCache(
            self._word_steps, 680_000
        ), _BoundedCache(partial(self.merges.extend, Table()))
        self._pieces, self._letters, self._spellings = map(
            _BoundedCache, (self._piece_counts, self._normal, self._spelling)
        )
        self._marks = _BoundedCache(self._marks_of)

        expected = [
            len(tokenizer.encode(_PROBE_TEXT[:n], add_special_tokens=False))
            for n in range(len(_PROBE_TEXT) + 1)
        ]
        if self.prefix_counts(_PROBE_TEXT).tolist() != expected:
            raise ValueError(
                f"{path} has tokens that reach from one word into the next"
            )

    def prefix_counts(self, text: str) -> np.ndarray:
        """Return the token count of every prefix of `text`, from length 0 to `len(text)`."""
        deltas = b"\0" + b"".join(
            map(self._words.__getitem__, _WORD_PATTERN.findall(text))
        )
        return np.frombuffer(deltas, np.int8).cumsum(dtype=np.int32)

    def _normal(self, text: str) -> str:
        return self.normalizer.normalize_str(text) if self.normalizer else text

    def _table(self, symbols: str) -> Table:
        """Build a piece's DP table from the cached table of its first `_STEM` symbols, which many pieces share."""
        return self.merges.extend(self._stems[symbols[:_STEM]], symbols[_STEM:])

    def _piece_counts(self, symbols: str) -> tuple[int, ...]:
        return tuple(self._table(symbols).ended)

    def _spelling(self, character: str) -> str | None:
        """Return a character's byte-level symbols, or None unless it forms one piece with a following letter."""
        pieces = self.splitter.pre_tokenize_str(self._normal(character + "a"))
        return pieces[0][0].removesuffix("a") if len(pieces) == 1 else None

    def _marks_of(self, character: str) -> list[tuple[str, int, str]]:
        """Decompose a character into (mark, combining class, symbols). Empty unless the normaliser reorders it."""
        if not self._normal(_HIGHEST + character + _LOWEST).endswith(_HIGHEST):
            return []
        pre_tokenize = self.splitter.pre_tokenize_str
        return [
            (mark, unicodedata.combining(mark), pre_tokenize(mark)[0][0])
            for mark in self._normal(character)
        ]

    def _word_steps(self, word: str) -> bytes:
        """Return each character's token count delta. Most words are one piece and map to symbols letter by letter."""
        is_plain = word.removeprefix(" ").isalpha() and unicodedata.is_normalized(
            "NFKC", word
        )
        if is_plain and None not in (
            char_symbols := list(map(self._spellings.__getitem__, word))
        ):
            final_counts = self._table("".join(char_symbols)).ended
            counts = list(
                map(
                    final_counts.__getitem__,
                    accumulate(map(len, char_symbols), initial=0),
                )
            )
        else:
            counts = self._word_counts(word)
        return array("b", map(sub, counts[1:], counts)).tobytes()

    def _word_counts(self, word: str) -> list[int]:
        """Return the prefix token counts of any word. An incomplete special token is counted as ordinary text."""
        counts, start = [0], 0
        for special_match in self.special.finditer(word):
            counts += self._counts(word[start : special_match.end() - 1], counts.pop())
            counts.append(counts[special_match.start()] + 1)
            start = special_match.end()
        return counts[:-1] + self._counts(word[start:], counts[-1])

    def _counts(self, text: str, base_count: int) -> list[int]:
        """Return the prefix token counts of a text without special tokens, offset by `base_count`."""
        normalized = self._normal(text)
        pieces = self.splitter.pre_tokenize_str(normalized)
        counts = [base_count]
        for symbols, (start, end) in pieces:
            running_total, piece_counts = counts[-1], self._pieces[symbols]
            counts += [running_total] * (start + 1 - len(counts))
            counts += [
                running_total + piece_counts[size]
                for size in _byte_offsets(normalized[start:end])
            ]
        counts += counts[-1:] * (len(normalized) + 1 - len(counts))
        if (
            "'" in normalized
            or len(normalized) != len(text)
            or normalized != "".join(map(self._letters.__getitem__, text))
        ):
            counts = self._recount(text, normalized, pieces, counts)
        # A whitespace run is a single piece unless a word follows, in which case its last character joins that word.
        if 1 < (indent := _INDENT_PATTERN.match(text).end()) < len(text):
            counts[: indent + 1] = self._counts(text[:indent], base_count)
        return counts

    def _recount(
        self, text: str, normalized: str, pieces: list, counts: list[int]
    ) -> list[int]:
        """Recompute prefix counts where truncation can affect earlier text: inside a contraction, or before an accent.

        The last few characters of each prefix are pre-tokenized again, and their piece's table is extended from there.
        """
        results, text_pos, normalized_pos, pending_pieces = (
            counts[:1],
            0,
            0,
            pieces[::-1],
        )
        table = Table()
        start = 0
        offsets = [0]
        mark_seq = None
        apostrophe_ends = {end for symbols, (_, end) in pieces if symbols == "'"}
        for prefix_len in range(1, len(text) + 1):
            if (
                text_pos + _PILE < prefix_len < len(text)
                and self._marks[text[prefix_len - 1]]
                and self._marks[text[prefix_len]]
            ):
                new_chars, mark_seq = (
                    (text[prefix_len - 1], mark_seq)
                    if mark_seq
                    else (
                        text[text_pos:prefix_len],
                        _CombiningMarkSequence(self.merges, self._marks),
                    )
                )
                for character in new_chars:
                    mark_seq.add(character)
            else:
                mark_seq = None
            tail = self._normal(
                mark_seq.head if mark_seq else text[text_pos:prefix_len]
            )
            if not mark_seq and normalized.startswith(tail, normalized_pos):
                text_pos, normalized_pos, tail = (
                    prefix_len,
                    normalized_pos + len(tail),
                    "",
                )
            elif tail.isspace():
                text_pos, tail = prefix_len, ""
            while pending_pieces and pending_pieces[-1][1][0] < normalized_pos:
                symbols, (start, end) = pending_pieces.pop()
                table = self._table(symbols)
                offsets = [0, *_byte_offsets(normalized[start:end])]
            context_start = max(start, normalized_pos - _CONTEXT)
            base_table = table.between(
                max(0, offsets[context_start - start] - self.merges.longest),
                offsets[context_start - start],
            )
            context_start -= context_start in apostrophe_ends
            tail_pieces = [
                symbols
                for symbols, _ in self.splitter.pre_tokenize_str(
                    normalized[context_start:normalized_pos] + tail
                )
            ] or [""]
            tail_counts = [
                self.merges.extend(base_table, tail_pieces[0]).ended[-1],
                *(self._pieces[piece][-1] for piece in tail_pieces[1:]),
            ]
            if mark_seq:
                tail_counts[-1] = mark_seq.count(
                    Table() if tail_pieces[1:] else base_table, tail_pieces[-1], tail
                )
            results.append(counts[min(start, context_start)] + sum(tail_counts))
        return results


def _byte_offsets(text: str) -> range | accumulate:
    """Return the UTF-8 end offset of each character."""
    return (
        range(1, len(text) + 1)
        if text.isascii()
        else accumulate(map(len, map(str.encode, text)))
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    *,
    limit: int = 2048,
    keep_table: bool = False,
    text: str = "text",
) -> DataFrame:
    """Add `n_tokens`, `over_limit`, and `fit_chars` and `fit_tokens` of the longest prefix within `limit` tokens.

    `tokenizer` is the path of a `tokenizers` JSON file, absolute or relative to `TOKENIZER_DIR`. No special tokens are
    added, and those already in the text count as one token each. With `keep_table`, `prefix_tokens` holds the token
    count of every prefix, for use with `tokens_in_prefix` and `longest_prefix_length`. No shuffle is required.

    Null text is treated as empty. Time and memory are linear in the text length, even within one long word; a long run
    of combining marks on one character adds a logarithmic factor. All rows are preserved, including duplicates, and
    the new columns overwrite existing columns with the same names.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    # A vocabulary is a few megabytes. Workers reuse the broadcast across tasks, which also preserves its word cache.
    counter = broadcast_with_code(docs.sparkSession, PrefixTokenCounter(tokenizer))

    def count_batch(texts: list[str]) -> list:
        tables = list(map(counter.value.prefix_counts, texts))
        totals = np.array([table[-1] for table in tables])
        fit_chars = [np.flatnonzero(table <= limit)[-1] for table in tables]
        columns = [
            totals,
            totals > limit,
            fit_chars,
            [table[n_chars] for table, n_chars in zip(tables, fit_chars)],
        ]
        return (
            columns + [to_list_array(np.concatenate(tables), list(map(len, tables)))]
            if keep_table
            else columns
        )

    schema = "n_tokens bigint, over_limit boolean, fit_chars bigint, fit_tokens bigint"
    return with_struct_fields(
        docs,
        map_texts(
            text, count_batch, schema + ", prefix_tokens array<int>" * keep_table
        ),
    )


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Look up the token count of the first `n_chars` characters in a `prefix_tokens` array."""
    return prefix_tokens[
        F.greatest(F.least(F.lit(n_chars), F.size(prefix_tokens) - 1), F.lit(0))
    ]


def longest_prefix_length(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length in characters of the longest prefix within `budget` tokens.

    Token counts are not monotonic within a word, so this takes the last prefix that fits.
    """
    return F.array_max(
        F.transform(
            prefix_tokens, lambda count, n_chars: F.when(count <= budget, n_chars)
        )
    )
