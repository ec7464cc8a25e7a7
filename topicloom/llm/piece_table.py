"""A hash table of text segments (pieces) in which any similar text of equal or shorter length gets enough hits.

Given any k + h disjoint segments of a text, k edits leave h intact that have no more edits than segments on either
side of them (Li et al., "Pass-Join", 2011). The j-th segment from either end of a text is therefore only searched for
within j characters of its original position. The constants affect performance only and never cause false negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from topicloom.llm.batches import (
    iter_chunk_slices,
    concat_ranges,
    mix_bits,
    get_utf8_buffers,
)

WORD_BYTES = 8
MAX_PIECE_CHARS = WORD_BYTES + 1
# Positions are binned into zones, each wider than the previous one by roughly this fraction.
ZONE_GROWTH = 0.2
MIN_SLOT_BITS = 18
# A slot number plus its 3-bit tag must fit in 31 bits.
MAX_SLOT_BITS = 28
ENTRIES_PER_STEP = 2**15
FREQUENCY_BITS = 20
SYMBOL_BINS = 32

# For each position in a query text that hits a slot: the query row, and the slot's entry offset and entry count.
Lookups = tuple[np.ndarray, np.ndarray, np.ndarray]


def get_char_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in characters."""
    return pc.utf8_length(texts).to_numpy().astype(np.int64)


def _to_frequency_bins(hashes: np.ndarray) -> np.ndarray:
    """Map segment hashes to the bins used for frequency counting."""
    return (hashes >> np.uint64(64 - FREQUENCY_BITS)).view(np.int64)


def compute_max_edits(lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the maximum edit distance that satisfies ``min_similarity``, given the length of the longer text."""
    return np.minimum(
        np.floor((1 - min_similarity) * lengths + 1e-9).astype(np.int64), lengths - 1
    )


def encode_symbols(texts: pa.Array) -> np.ndarray:
    """Encode each character as its last UTF-8 byte. Collisions can only overestimate similarity."""
    data, _ = get_utf8_buffers(texts)
    return data[np.roll(data, -1) & 0xC0 != 0x80]


def compute_symbol_histograms(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count the symbols per bin for each text, given the concatenated ``symbols`` and the text ``lengths``."""
    bins = np.repeat(np.arange(len(lengths)) * SYMBOL_BINS, lengths)
    bins += symbols & SYMBOL_BINS - 1
    return (
        np.bincount(bins, minlength=len(lengths) * SYMBOL_BINS)
        .reshape(-1, SYMBOL_BINS)
        .astype(np.int32)
    )


class PieceTable:
    """An index of the rarest segments of non-empty, similar-length texts, keyed by each zone edits can shift them to."""

    def __init__(self, texts: pa.Array, min_similarity: float):
        self.texts = texts
        self.min_similarity = min_similarity
        self.lengths = get_char_lengths(texts)
        self.limits = compute_max_edits(self.lengths, min_similarity)
        self.piece_chars = int(
            np.clip((self.lengths // (self.limits + 2)).min(), 1, MAX_PIECE_CHARS)
        )
        self.n_pieces = self.lengths // self.piece_chars
        # Some segments beyond the edit limit are required as hits. The rest allow omitting the most frequent segments.
        n_extra_segments = self.n_pieces - self.limits
        self.hits_needed = np.minimum(n_extra_segments, 2 + n_extra_segments // 4)

        # Segments are taken alternately from the start and end of a text. A column encodes a side and an offset from it.
        segment_nos, sides = np.divmod(np.arange(self.n_pieces.max()), 2)
        positions = segment_nos * self.piece_chars
        self.moves = np.minimum(segment_nos, self.limits.max())
        self.width = int(positions[-1] + self.moves[-1]) + 1
        self.columns = sides * self.width + positions
        zones = (np.log1p(np.arange(self.width) * ZONE_GROWTH) / ZONE_GROWTH).astype(
            np.int64
        )
        zones = np.concatenate([zones, zones + zones[-1] + 1])
        self.zone_seeds = mix_bits(np.arange(1, zones[-1] + 2, dtype=np.uint64))
        self.column_seeds, self.first_zones = (
            self.zone_seeds[zones],
            zones[self.columns - self.moves],
        )
        self.n_zones = zones[self.columns + self.moves] - self.first_zones + 1
        self._index()

    def _hashes(
        self, symbols: np.ndarray, lengths: np.ndarray, stride: int = 1
    ) -> np.ndarray:
        """Hash the segment starting at every ``stride``-th position. The result is indexed by (text, side, position)."""
        padding = np.zeros(self.width + WORD_BYTES, np.uint8)
        ends = np.cumsum(lengths)
        windows = np.empty((len(lengths), 2, len(padding)), np.uint8)
        for side, (data, starts) in enumerate(
            [(symbols, ends - lengths), (symbols[::-1], ends[-1] - ends)]
        ):
            data = np.concatenate([data, padding])
            if self.piece_chars > WORD_BYTES:
                data[:-1] += data[1:] * np.uint8(37)
            windows[:, side] = sliding_window_view(data, len(padding))[starts]
        words = np.ndarray(
            (len(lengths), 2, self.width),
            "<u8",
            windows,
            strides=(*windows.strides[:2], 1),
        )
        # Shift the multiplier so that bytes past the end of the segment overflow out of the product.
        multiplier = np.uint64(0x9E3779B97F4A7C15) << np.uint64(
            8 * max(WORD_BYTES - self.piece_chars, 0)
        )
        return np.multiply(words[:, :, ::stride], multiplier, order="C")

    def _index(self) -> None:
        frequencies = np.zeros(2**FREQUENCY_BITS, np.int32)
        segment_nos = np.arange(len(self.columns))
        self.bags, pending_chunks = (
            np.empty((len(self.texts), SYMBOL_BINS), np.int32),
            [],
        )
        for chunk in iter_chunk_slices(self.texts):
            symbols = encode_symbols(self.texts[chunk])
            self.bags[chunk] = compute_symbol_histograms(symbols, self.lengths[chunk])
            hashes = self._hashes(symbols, self.lengths[chunk], self.piece_chars)
            hashes = hashes.mT.reshape(len(hashes), -1)[:, : len(self.columns)]
            np.add.at(frequencies, _to_frequency_bins(hashes).ravel(), np.int32(1))
            pending_chunks.append((chunk, hashes))
        segments = np.repeat(segment_nos, self.n_zones)
        seeds = self.zone_seeds[concat_ranges(self.first_zones, self.n_zones)]
        entries = np.empty(np.cumsum(self.n_zones)[self.n_pieces - 1].sum(), "<i8")
        n_entries = 0
        self.slot_bits = min(
            max(len(entries).bit_length(), MIN_SLOT_BITS), MAX_SLOT_BITS
        )
        while pending_chunks:
            chunk, hashes = pending_chunks.pop()
            costs = np.where(
                segment_nos < self.n_pieces[chunk, None],
                frequencies[_to_frequency_bins(hashes)] * (self.moves + 1),
                2**62,
            )
            is_indexed = np.empty(costs.shape, bool)
            rarest_mask = (
                segment_nos < (self.limits[chunk] + self.hits_needed[chunk])[:, None]
            )
            np.put_along_axis(is_indexed, np.argsort(costs), rarest_mask, axis=1)
            selected = np.flatnonzero(is_indexed.take(segments, axis=1))
            keys = self._keys(
                (hashes.take(segments, axis=1) + seeds).ravel().take(selected)
            )
            entries[n_entries : n_entries + len(selected)] = (
                keys << 32 | chunk.start + selected // len(segments)
            )
            n_entries += len(selected)
        entries[:n_entries].sort()
        entry_rows, keys = entries[:n_entries].view("<i4").reshape(-1, 2).T
        self.marks, slot_sizes = np.zeros(2**self.slot_bits, np.uint8), np.zeros(
            2**self.slot_bits + 1, np.int32
        )
        for start in range(0, n_entries, ENTRIES_PER_STEP):
            chunk_keys = keys[start : start + ENTRIES_PER_STEP].astype(np.int64)
            is_new_key = (
                np.diff(chunk_keys, prepend=keys[start - 1] if start else -1) != 0
            )
            slots, tags = self._slots(chunk_keys)
            np.add.at(slot_sizes[1:], slots, np.int32(1))
            np.add.at(self.marks, slots, tags * is_new_key)
        self.owners, self.bounds = entry_rows.copy(), np.cumsum(
            slot_sizes, dtype=np.int32, out=slot_sizes
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        hashes >>= np.uint64(61 - self.slot_bits)
        return hashes.view(np.int64)

    @staticmethod
    def _slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split each key into a slot and one of eight tags. Tags filter out most false hits on an occupied slot."""
        tags = np.uint8(1) << (keys.astype(np.uint8) & np.uint8(7))
        keys >>= 3
        return keys, tags

    def look_up(self, symbols: np.ndarray, lengths: np.ndarray) -> Lookups:
        """Return the occupied slots that the query texts hit. ``owners`` maps each entry to its indexed row."""
        hashes = self._hashes(symbols, lengths).reshape(len(lengths), -1)
        hashes += self.column_seeds
        slots, tags = self._slots(self._keys(hashes.ravel()))
        hit_indices = np.flatnonzero(self.marks.take(slots) & tags != 0)
        slots = slots.take(hit_indices)
        offsets = self.bounds.take(slots).astype(np.int64)
        return (
            hit_indices // hashes.shape[1],
            offsets,
            self.bounds[1:].take(slots) - offsets,
        )
