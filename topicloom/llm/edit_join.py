"""Cluster texts by edit similarity using an exact similarity join with no false negatives.

An edit affects at most one of a text's disjoint pieces (segments), so a text within k edits contains all but k of
any subset of those pieces, each near its original position. Candidate pairs that share enough pieces are filtered
by two lower bounds on their distance, then verified by exact alignment. The tuning constants affect only
performance, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from topicloom.llm.batches import CHUNK_BYTES, concat_ranges, find_run_starts
from topicloom.llm.edit_distance import WORD_BITS, rows_within_edits, within_edits
from topicloom.llm.hamming import Pairs
from topicloom.llm.piece_table import (
    SYMBOL_BINS,
    PieceTable,
    compute_max_edits,
    get_char_lengths,
    compute_symbol_histograms,
    encode_symbols,
)

# Batch sizes for index hits, candidate pairs and the symbols in those pairs.
HITS_PER_STEP = 2**21
PAIRS_PER_STEP = 2**13
SYMBOLS_PER_STEP = 2**23
# Components with at most this many rows in a batch generate all their candidate pairs at once.
SMALL_GROUP_ROWS = 4
# Matches any character other than ASCII and the Latin-1 letters, which all encode to distinct symbols.
AMBIGUOUS_SYMBOL_PATTERN = r"[^\x00-\x7F\xC0-\xFF]"
ROW_BITS = 32
ROW_MASK = 2**ROW_BITS - 1


class _EncodedTexts:
    """Symbol-encoded texts sorted by length, with lower-bound filters on pairwise edit distance."""

    def __init__(self, texts: pa.Array, min_similarity: float):
        lengths = get_char_lengths(texts)
        self.order = np.argsort(lengths, kind="stable")
        self.lengths = lengths[self.order]
        self.roots = np.arange(len(texts))
        self.limits = compute_max_edits(self.lengths, min_similarity)
        self.starts = WORD_BITS + np.append(0, np.cumsum(self.lengths))
        self.batches = np.split(
            np.arange(len(texts)), find_run_starts(self.starts[:-1] // CHUNK_BYTES)[1:]
        )

        self.symbols = np.zeros(
            self.starts[-1] + self.lengths[-1] + WORD_BITS, np.uint8
        )
        self.bags = np.empty((len(texts), SYMBOL_BINS), np.int32)
        for rows in self.batches:
            self._symbols_of(rows)[:] = symbols = encode_symbols(
                texts.take(self.order[rows])
            )
            self.bags[rows] = compute_symbol_histograms(symbols, self.lengths[rows])

    def _symbols_of(self, rows: np.ndarray) -> np.ndarray:
        return self.symbols[self.starts[rows[0]] : self.starts[rows[-1] + 1]]

    def plausible(
        self, shorter: np.ndarray, longer: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield batches of unconnected pairs whose encoded texts may be within the edit limit.

        Each batch includes a flag indicating whether its encoded texts were verified to be within the limit.
        """
        bag_distances = np.empty(len(shorter), np.int64)
        for batch in (
            slice(start, start + PAIRS_PER_STEP)
            for start in range(0, len(shorter), PAIRS_PER_STEP)
        ):
            bag_distances[batch] = np.maximum(
                self.bags[longer[batch]] - self.bags[shorter[batch]], 0
            ).sum(axis=1)
        candidates = np.flatnonzero(bag_distances <= self.limits[longer])
        candidates = candidates[
            np.argsort(longer[candidates] << ROW_BITS | bag_distances[candidates])
        ]
        # Check each text's best candidate first, since most of its other pairs are then already connected.
        best_indices = find_run_starts(longer[candidates])
        phases = (candidates[best_indices], np.delete(candidates, best_indices))
        batch_size = int(
            np.clip(SYMBOLS_PER_STEP // self.lengths[-1], 1, PAIRS_PER_STEP)
        )
        # Vectorized alignment is only worthwhile while many pairs remain.
        vectorize_threshold = (WORD_BITS + self.limits[-1]) // 2
        for batch in (
            phase[start : start + batch_size]
            for phase in phases
            for start in range(0, len(phase), batch_size)
        ):
            batch = batch[self.roots[shorter[batch]] != self.roots[longer[batch]]]
            left, right, verified = shorter[batch], longer[batch], False
            if len(batch) > vectorize_threshold:
                width = -(-int(self.lengths[right].max()) // WORD_BITS) * WORD_BITS
                # Left-pad both texts in a pair with the same number of zeros, which preserves their distance.
                pad_widths = width - self.lengths[right]
                padded = (
                    self._padded(rows, pad_widths, width) for rows in (right, left)
                )
                length_diffs = self.lengths[right] - self.lengths[left]
                max_unverified = vectorize_threshold // 4
                matches = rows_within_edits(
                    *padded, length_diffs, self.limits[right], max_unverified
                )
                left, right, verified = (
                    left[matches],
                    right[matches],
                    len(matches) > max_unverified,
                )
            yield left, right, verified

    def _padded(
        self, rows: np.ndarray, pad_widths: np.ndarray, width: int
    ) -> np.ndarray:
        buffer = np.zeros((len(rows), 2 * width), np.uint8)
        buffer[:, width:] = sliding_window_view(self.symbols, width)[self.starts[rows]]
        return sliding_window_view(buffer, width, axis=1)[
            np.arange(len(rows)), width - pad_widths
        ]


class _SimilarityIndex(_EncodedTexts):
    """Encoded texts with a hash index over the pieces of those flagged as ``indexed``."""

    def __init__(self, texts: pa.Array, indexed: np.ndarray, min_similarity: float):
        super().__init__(texts, min_similarity)
        indexed_rows = np.flatnonzero(indexed[self.order])
        self.table = PieceTable(texts.take(self.order[indexed_rows]), min_similarity)
        self.owners, self.hits_needed = indexed_rows.astype(np.int32)[
            self.table.owners
        ], np.zeros_like(self.lengths)
        self.hits_needed[indexed_rows] = self.table.hits_needed
        self.shortest_partners = self.lengths - self.limits
        self.waiting = np.empty((2, 0), np.int64)

    def all_candidates(self) -> Pairs:
        """Yield candidate pairs for all rows. Pairs that no search depends on are buffered for batch alignment."""
        n_probes = np.cumsum(np.maximum(self.lengths, self.table.width))
        for rows in np.split(
            np.arange(len(n_probes)), find_run_starts(n_probes // CHUNK_BYTES)[1:]
        ):
            yield from self.candidates(rows)
        yield tuple(self.waiting)

    def candidates(self, rows: np.ndarray) -> Pairs:
        """Yield candidate pairs between the consecutive ``rows`` and later rows while the caller merges ``roots``.

        Probes are deduplicated per connected component to avoid enumerating all pairs in a near-duplicate cluster.
        """
        lengths = self.lengths[rows]
        roots = self.roots[rows]
        queries, starts, counts = self.table.look_up(self._symbols_of(rows), lengths)
        probes = starts << ROW_BITS | roots[queries]
        unique_indices = np.argsort(probes)
        unique_indices = unique_indices[find_run_starts(probes[unique_indices])]
        queries = roots[queries[unique_indices]]
        starts = starts[unique_indices]
        counts = counts[unique_indices]
        if len(rows) > 1 and counts.sum() > HITS_PER_STEP:
            hit_counts = np.bincount(queries, counts, len(self.roots))[roots]
            hot_rows = rows[2 * hit_counts > hit_counts.max()]
            yield np.full(len(hot_rows), hot_rows[0]), hot_rows
            for half in np.array_split(rows, 2):
                yield from self.candidates(half)
            return

        hit_rows = self.owners[concat_ranges(starts, counts)]
        end_row = np.searchsorted(self.shortest_partners, lengths[-1], side="right")
        hits = np.repeat(queries << ROW_BITS, counts) | hit_rows
        hits = hits[np.flatnonzero((hit_rows > rows[0]) & (hit_rows < end_row))]
        hits.sort()
        run_starts = find_run_starts(hits)
        pairs = hits[run_starts]
        pairs = pairs[
            np.diff(run_starts, append=len(hits)) >= self.hits_needed[pairs & ROW_MASK]
        ]
        yield from self._member_pairs(
            rows[np.argsort(roots)], np.sort(roots), pairs >> ROW_BITS, pairs & ROW_MASK
        )

    def _member_pairs(
        self,
        members: np.ndarray,
        roots: np.ndarray,
        queries: np.ndarray,
        hit_rows: np.ndarray,
    ) -> Pairs:
        """Pair each hit row with growing batches of the querying component's members until the two are merged."""
        starts, ends, batch_size = (
            np.searchsorted(roots, queries),
            np.searchsorted(roots, queries, side="right"),
            1,
        )
        counts = np.where(
            (ends - starts <= SMALL_GROUP_ROWS) & (queries != self.roots[hit_rows]),
            ends - starts,
            0,
        )
        pairs, starts = (
            np.stack(
                [members[concat_ranges(starts, counts)], np.repeat(hit_rows, counts)]
            ),
            starts + counts,
        )
        self.waiting = np.hstack([self.waiting, pairs[:, pairs[0] < pairs[1]]])
        if self.waiting.shape[1] >= PAIRS_PER_STEP:
            buffered_pairs, self.waiting = self.waiting, self.waiting[:, :0]
            yield tuple(buffered_pairs)
        while (
            pending := (starts < ends) & (self.roots[queries] != self.roots[hit_rows])
        ).any():
            starts, ends, queries, hit_rows = (
                column[pending] for column in (starts, ends, queries, hit_rows)
            )
            counts = np.minimum(ends - starts, batch_size)
            left = members[concat_ranges(starts, counts)]
            right = np.repeat(hit_rows, counts)
            yield left[left < right], right[left < right]
            starts, batch_size = starts + counts, min(
                4 * batch_size, 1 + HITS_PER_STEP // len(hit_rows)
            )


def passes_distance_bounds(
    shorter: pa.Array, longer: pa.Array, min_similarity: float
) -> np.ndarray:
    """Return whether each pair of non-empty texts passes the edit distance lower bounds. Similar pairs always pass."""
    passed = np.zeros(len(shorter), bool)
    if len(shorter):
        texts = _EncodedTexts(pa.concat_arrays([shorter, longer]), min_similarity)
        for left, _, _ in texts.plausible(*np.argsort(texts.order).reshape(2, -1)):
            passed[texts.order[left]] = True
    return passed


def find_similar_groups(
    texts: pa.Array, indexed: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Return the index of each text's connected component representative. Texts must be non-empty.

    Two texts are similar if 1 - edit distance / longer length is at least ``min_similarity``. Only similar pairs are
    linked, and every similar pair whose longer text is ``indexed`` ends up in the same component. Texts of equal
    length must have the same ``indexed`` value.
    """
    groups = np.arange(len(texts))
    if not indexed.any():
        return groups
    index = _SimilarityIndex(texts, indexed, min_similarity)
    members = {}
    order, roots = index.order, index.roots
    unambiguous = ~pc.match_substring_regex(texts, AMBIGUOUS_SYMBOL_PATTERN).to_numpy(
        zero_copy_only=False
    )[order]

    def is_similar(i: int, j: int) -> bool:
        return within_edits(
            texts[order[i]].as_py(), texts[order[j]].as_py(), int(index.limits[j])
        )

    for left, right, verified in (
        pairs for batch in index.all_candidates() for pairs in index.plausible(*batch)
    ):
        for i, j, confirmed in np.column_stack(
            [left, right, verified & unambiguous[left] & unambiguous[right]]
        ).tolist():
            if roots[i] != roots[j] and (confirmed or is_similar(i, j)):
                smaller, larger = sorted(
                    (members.pop(root, [root]) for root in roots[[i, j]].tolist()),
                    key=len,
                )
                larger += smaller
                roots[smaller], members[larger[0]] = larger[0], larger
    groups[order] = order[roots]
    return groups
