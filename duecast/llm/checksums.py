"""Compute the CRC-32 of every word n-gram in a stream of texts in a single scan, using prefix CRCs.

A CRC register is linear over GF(2): after a prefix and a substring, it equals the prefix's register shifted by the
substring's length, XOR the substring's own register. Shifting the register at an n-gram's start and XORing it with
the register at its end therefore cancels the prefix, so n-grams never have to be extracted or reread.
"""

from collections.abc import Iterator

import numpy as np

from duecast.llm.texts import CHUNK_BYTES

# The reflected generator polynomial of CRC-32.
CRC32_POLYNOMIAL = 0xEDB88320

_SPACE = ord(" ")
_DIGIT_BITS = 6
_RADIX = 1 << _DIGIT_BITS
_N_DIGITS = 6


def _build_crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = table >> 1 ^ (table & 1) * np.uint32(CRC32_POLYNOMIAL)
    return table


_CRC_TABLE = _build_crc_table()
# Maps each byte to its normalized form: A-Z is lowercased and non-alphanumeric ASCII becomes a space.
_NORMALIZATION_TABLE = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)).lower(),
    np.uint8,
)


def _update_registers(registers: np.ndarray, data: np.ndarray | int) -> np.ndarray:
    """Return the registers after feeding one byte into each."""
    return _CRC_TABLE.take(registers.astype(np.uint8) ^ data) ^ registers >> 8


def _apply_linear_maps(
    maps: np.ndarray, map_indices: np.ndarray | int, registers: np.ndarray
) -> np.ndarray:
    """Apply linear maps to registers. Each map is a lookup table with 256 entries for each of a register's 4 bytes."""
    offsets = np.asarray(map_indices, np.int64) * 1024
    result = np.zeros_like(registers)
    for byte in range(4):
        result ^= maps.ravel()[256 * byte :].take(
            offsets + (registers >> 8 * byte).astype(np.uint8)
        )
    return result


class Crc32:
    """Vectorized CRC-32 on zero-initialized registers, which can be advanced by data or by any number of zero bytes."""

    def __init__(self):
        identity = (
            np.arange(256, dtype=np.uint32)
            << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        )
        unit_shift = _update_registers(identity, 0)
        self._shifts = []
        # For each base-64 digit of a length, precompute the shift tables for its 64 possible values.
        for _ in range(_N_DIGITS):
            powers = [identity]
            for _ in range(_RADIX):
                powers.append(_apply_linear_maps(unit_shift, 0, powers[-1]))
            unit_shift = powers.pop()
            self._shifts.append(np.stack(powers))

    def shifted(self, registers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Advance each register by its length in zero bytes, i.e. multiply it by `x ** (8 * length)`."""
        registers = _apply_linear_maps(
            self._shifts[0], lengths & (_RADIX - 1), registers
        )
        long_indices = np.flatnonzero(lengths >= _RADIX)
        for digit_index, maps in enumerate(self._shifts[1:], 1):
            digits = lengths[long_indices] >> digit_index * _DIGIT_BITS & (_RADIX - 1)
            if digits.any():
                registers[long_indices] = _apply_linear_maps(
                    maps, digits, registers[long_indices]
                )
        return registers

    def running(
        self, data: np.ndarray, register: int, positions: np.ndarray
    ) -> np.ndarray:
        """Return the register value at each byte offset in `positions` of `data`, starting from `register`.

        The data is split into lanes that are processed in lockstep. Each lane's prefix is XORed in afterwards.
        """
        n_lanes = len(data) // _RADIX + 1
        lane_registers = np.zeros((_RADIX + 1, n_lanes), np.uint32)
        for offset, column in enumerate(np.resize(data, (n_lanes, _RADIX)).T):
            lane_registers[offset + 1] = _update_registers(
                lane_registers[offset], column
            )
        prefixes = np.append(np.uint32(register), lane_registers[-1, :-1])
        for stride in 1 << np.arange((n_lanes - 1).bit_length()):
            prefixes[stride:] ^= self.shifted(
                prefixes[:-stride], np.full(n_lanes - stride, stride * _RADIX)
            )
        lane = positions >> _DIGIT_BITS
        offset = positions & (_RADIX - 1)
        return lane_registers.take(offset * n_lanes + lane) ^ self.shifted(
            prefixes[lane], offset
        )

    def between(
        self,
        start_registers: np.ndarray,
        end_registers: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the CRC-32 of substrings from their start and end registers. Standard CRC-32 inverts both."""
        return ~(end_registers ^ self.shifted(~start_registers, lengths))

    def _words(
        self, data: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each chunk, yield the word end offsets in the raw and normalized data, and the registers at them."""
        register = 0
        normalized_offset = 0
        was_in_word = False
        for start in range(0, len(data), CHUNK_BYTES):
            chunk = _NORMALIZATION_TABLE.take(data[start : start + CHUNK_BYTES])
            in_word = chunk != _SPACE
            prev_in_word = np.append(was_in_word, in_word[:-1])
            normalized = chunk[in_word | prev_in_word]
            ends = np.flatnonzero(normalized == _SPACE)
            registers = self.running(
                normalized, register, np.append(ends, len(normalized))
            )
            yield start + np.flatnonzero(
                prev_in_word > in_word
            ), normalized_offset + ends, registers[:-1]
            register = registers[-1]
            normalized_offset = normalized_offset + len(normalized)
            was_in_word = in_word[-1]

    def grams(
        self, data: np.ndarray, bounds: np.ndarray, max_n: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each chunk and each `n` from 1 to `max_n`, yield `n` and each word n-gram's text index and CRC-32.

        `data` holds UTF-8 texts that each end with a separator, at the offsets in `bounds`. N-grams are hashed in
        normalized form, with one space between words. Only the last few word starts are carried over between chunks,
        so texts and words can be any length.
        """
        starts = np.zeros(max_n, np.int64)
        start_registers = np.zeros(max_n, np.uint32)
        text_ids = np.full(max_n - 1, -1)
        for raw_ends, ends, end_registers in self._words(data):
            chunk_text_ids = np.searchsorted(bounds, raw_ends, side="right")
            starts = np.append(starts, ends + 1)
            start_registers = np.append(
                start_registers, _update_registers(end_registers, _SPACE)
            )
            text_ids = np.append(text_ids, chunk_text_ids)
            for n in range(1, max_n + 1):
                first_words = slice(max_n - n, max_n - n + len(ends))
                same_text = text_ids[first_words] == chunk_text_ids
                yield n, chunk_text_ids[same_text], self.between(
                    start_registers[first_words],
                    end_registers,
                    ends - starts[first_words],
                )[same_text]
            starts = starts[len(ends) :]
            start_registers = start_registers[len(ends) :]
            text_ids = text_ids[len(ends) :]
