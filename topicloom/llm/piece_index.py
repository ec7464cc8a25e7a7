"""Find near-duplicate candidates by streaming any number of query texts against an in-memory index.

The constants affect performance only and never cause false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.llm.batches import iter_chunk_slices, concat_ranges, find_run_starts
from topicloom.llm.edit_distance import within_edits
from topicloom.llm.edit_join import PAIRS_PER_STEP, passes_distance_bounds
from topicloom.llm.piece_table import (
    Lookups,
    PieceTable,
    get_char_lengths,
    compute_symbol_histograms,
    encode_symbols,
)

HITS_PER_STEP = 2**18
HITS_PER_SORT = 2**11
ALIGNED_CHARS_PER_STEP = 2**22
# A text with more index hits per character than this is treated as part of a dense group of near duplicates.
CROWD_HITS_PER_CHAR = 64


class PieceIndex(PieceTable):
    """An inverted index over the segments of distinct, non-empty texts of similar length.

    ``paired`` flags the indexed texts that may be similar to a text already passed to :meth:`screen`.
    """

    def __init__(self, texts: pa.Array, min_similarity: float):
        super().__init__(texts, min_similarity)
        self.paired = np.zeros(len(texts), bool)

    def _counted(
        self, lookups: Lookups, entry_rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the query and indexed rows that share enough segments, and whether over half the segments match."""
        rows, offsets, counts = lookups
        row_bits = len(self.texts).bit_length()
        min_hits = int(self.hits_needed.min())
        starts = find_run_starts(rows)
        hits_per_query = np.add.reduceat(counts, starts)
        chunk_starts = starts[
            find_run_starts(
                np.cumsum(hits_per_query) // HITS_PER_STEP,
                rows[starts] >> 31 - row_bits,
            )
        ]
        for chunk in (
            slice(*bounds) for bounds in pairwise([*chunk_starts, len(rows)])
        ):
            hits = entry_rows.take(concat_ranges(offsets[chunk], counts[chunk]))
            runs = slice(*np.searchsorted(starts, [chunk.start, chunk.stop]))
            hits |= np.repeat(
                (rows[starts[runs]] - rows[chunk.start] << row_bits).astype(np.int32),
                hits_per_query[runs],
            )
            # Hits are already ordered by query row, and sorting short slices is faster than sorting the whole array.
            hit_offsets = np.cumsum(hits_per_query[runs]) - hits_per_query[runs]
            for start, end in pairwise(
                [
                    *hit_offsets[
                        find_run_starts(hit_offsets // HITS_PER_SORT)
                    ].tolist(),
                    len(hits),
                ]
            ):
                hits[start:end].sort()
            shifted_hits = hits[min_hits - 1 :]
            pairs = shifted_hits[shifted_hits == hits[: len(shifted_hits)]]
            pair_starts = find_run_starts(pairs)
            query_rows = rows[chunk.start] + (pairs[pair_starts] >> row_bits)
            index_rows = pairs[pair_starts] & 2**row_bits - 1
            n_hits = np.diff(pair_starts, append=len(pairs)) + min_hits - 1
            selected = np.flatnonzero(n_hits >= self.hits_needed[index_rows])
            yield query_rows[selected], index_rows[selected], 2 * n_hits[
                selected
            ] > self.n_pieces[index_rows[selected]]

    def _beyond_crowd(self, lookups: Lookups) -> tuple[Lookups, np.ndarray]:
        """Flag indexed texts mostly covered by a dense group's hits, and restrict its lookups to unflagged texts."""
        rows, offsets, counts = lookups
        offsets, unique_indices, slots = np.unique(
            offsets, return_index=True, return_inverse=True
        )
        entry_rows = self.owners[concat_ranges(offsets, counts[unique_indices])]
        self.paired |= (
            2 * np.bincount(entry_rows, minlength=len(self.texts)) > self.n_pieces
        )
        unpaired_entries = np.flatnonzero(~self.paired[entry_rows])
        bounds = np.searchsorted(
            unpaired_entries, np.append(0, np.cumsum(counts[unique_indices]))
        )
        return (rows, bounds[slots], np.diff(bounds)[slots]), entry_rows[
            unpaired_entries
        ]

    def _candidates(
        self, texts: pa.Array, paired: np.ndarray, histograms: np.ndarray | None
    ) -> Iterator[np.ndarray]:
        """Flag likely matches directly, and yield the (query row, indexed row) pairs that need verification."""
        symbols = encode_symbols(texts)
        lengths = get_char_lengths(texts)
        rows, _, counts = lookups = self.look_up(symbols, lengths)
        searches = [(lookups, self.owners)]
        if (
            is_dense := np.bincount(rows, counts, len(texts))
            > CROWD_HITS_PER_CHAR * lengths
        ).any():
            paired |= is_dense
            dense_lookups, sparse_lookups = (
                tuple(column[mask[rows]] for column in lookups)
                for mask in (is_dense, ~is_dense)
            )
            searches = [
                (sparse_lookups, self.owners),
                self._beyond_crowd(dense_lookups),
            ]
        for query_rows, index_rows, is_likely_match in (
            pairs for search in searches for pairs in self._counted(*search)
        ):
            length_diff = self.lengths[index_rows] - lengths[query_rows]
            is_candidate = (
                (length_diff >= 0)
                & (length_diff <= self.limits[index_rows])
                & ~(paired[query_rows] & self.paired[index_rows])
            )
            left = query_rows[is_candidate & is_likely_match]
            right = index_rows[is_candidate & is_likely_match]
            is_distinct = pc.not_equal(
                texts.take(left), self.texts.take(right)
            ).to_numpy(zero_copy_only=False)
            paired[left[is_distinct]] = self.paired[right[is_distinct]] = True
            if len(
                pairs := np.stack([query_rows, index_rows])[
                    :, is_candidate & ~is_likely_match
                ].T
            ):
                histograms = (
                    compute_symbol_histograms(symbols, lengths)
                    if histograms is None
                    else histograms
                )
                unmatched = np.maximum(
                    self.bags.take(pairs[:, 1], axis=0)
                    - histograms.take(pairs[:, 0], axis=0),
                    0,
                )
                yield pairs[np.einsum("ij->i", unmatched) <= self.limits[pairs[:, 1]]]

    def _align(self, texts: pa.Array, paired: np.ndarray, pairs: np.ndarray) -> None:
        chunk_ids = np.cumsum(self.lengths[pairs[:, 1]]) // ALIGNED_CHARS_PER_STEP
        for chunk in np.split(pairs, find_run_starts(chunk_ids)[1:]):
            query_rows, index_rows = chunk[
                ~(paired[chunk[:, 0]] & self.paired[chunk[:, 1]])
            ].T
            within_bounds = passes_distance_bounds(
                texts.take(query_rows), self.texts.take(index_rows), self.min_similarity
            )
            for i, j, max_edits in np.column_stack(
                [query_rows, index_rows, self.limits[index_rows]]
            )[within_bounds].tolist():
                if not (paired[i] and self.paired[j]) and within_edits(
                    texts[i].as_py(), self.texts[j].as_py(), max_edits
                ):
                    paired[i] = self.paired[j] = True

    def screen(
        self, texts: pa.Array, histograms: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a mask of the texts that may be similar to a non-identical indexed text of equal or greater length.

        When screening texts that are already indexed, pass their ``bags`` as ``histograms`` to avoid recomputing them.
        """
        paired = np.zeros(len(texts), bool)
        pending = np.empty((0, 2), np.int64)
        for chunk in iter_chunk_slices(texts):
            for pairs in self._candidates(
                texts[chunk],
                paired[chunk],
                None if histograms is None else histograms[chunk],
            ):
                pending = np.concatenate([pending, pairs + [chunk.start, 0]])
                if len(pending) >= PAIRS_PER_STEP:
                    self._align(texts, paired, pending)
                    pending = pending[:0]
        self._align(texts, paired, pending)
        return paired
