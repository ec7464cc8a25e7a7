"""Split texts into overlapping segments so that identical byte windows fall in segments with the same anchor.

A window's anchor is its minimizer, the substring with the smallest hash (Roberts et al., 2004), so it depends only on
the window's bytes. A segment is a run of windows that share an anchor. Each window belongs to exactly one segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from topicloom.functions.blocks import Batches
from topicloom.llm.batches import (
    find_run_starts,
    mix_bits,
    get_utf8_buffers,
    read_machine_words,
)
from topicloom.llm.documents import DOC_KEY_COLUMNS

# Prepending ``padding`` bytes to a segment aligns its anchor to a word boundary.
COLUMNS = [
    *DOC_KEY_COLUMNS,
    "start",
    "length",
    "padding",
    "anchor",
    "digest",
    "repeats",
]
SEGMENTS_SCHEMA = ", ".join(f"{name} bigint" for name in COLUMNS)
WORD_BYTES = 8
# Windows are processed in blocks, and each position is packed into one machine word with its hash.
POSITION_BITS = 20
BLOCK_WINDOWS = 2**16
MAX_WINDOW_BYTES = 2**POSITION_BITS - 2 * BLOCK_WINDOWS


def _compute_minimizers(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the substring hash at each byte offset and the position of each window's leftmost minimum hash."""
    hashes = mix_bits(read_machine_words(data, "<u8"))[: len(data) - WORD_BYTES + 1]
    width = WORD_BYTES
    while 8 * width <= window:
        hashes = hashes[:-width] * np.uint64(2 * width + 1) + hashes[width:]
        width *= 2
    position_mask = np.uint64(2**POSITION_BITS - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    n_covered, n_candidates = 1, window - width + 1
    while step := min(n_covered, n_candidates - n_covered):
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered += step
    return hashes.view(np.int64), (minima & position_mask).view(np.int64)


def _iter_block_ranges(offsets: np.ndarray, window: int) -> Iterator[tuple[int, int]]:
    """Yield ranges of window starts. Except in long texts, they end on text boundaries so duplicates split alike."""
    start, n_windows = 0, offsets[-1] - window + 1
    while start < n_windows:
        text_start = offsets[
            np.searchsorted(offsets, start + BLOCK_WINDOWS, side="right") - 1
        ]
        end = min(
            text_start if text_start > start else start + BLOCK_WINDOWS, n_windows
        )
        yield start, end
        start = end


def _segment_block(
    data: np.ndarray, offsets: np.ndarray, block_start: int, block_end: int, window: int
) -> np.ndarray:
    """Return one row per segment: its text index, followed by the ``COLUMNS`` from ``start`` onward."""
    block = data[block_start : block_end + window - 1]
    hashes, anchor_positions = _compute_minimizers(block, window)
    text_starts = (
        offsets[
            np.searchsorted(offsets, block_start) : np.searchsorted(offsets, block_end)
        ]
        - block_start
    )
    starts = np.sort(np.concatenate([find_run_starts(anchor_positions), text_starts]))
    text_ids = np.searchsorted(offsets, block_start + starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], block_end - block_start) + window - 1,
        offsets[text_ids + 1] - block_start,
    )
    starts, text_ids, ends = np.stack([starts, text_ids, ends])[
        :, ends - starts >= window
    ]
    contents = map(
        block.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, contents), np.uint64).view(
        np.int64
    )
    padding = (starts - anchor_positions[starts]) % WORD_BYTES
    anchors = hashes[anchor_positions[starts]]
    columns = [
        text_ids,
        block_start + starts - offsets[text_ids],
        ends - starts,
        padding,
        anchors,
        digests,
    ]
    run_starts = find_run_starts(text_ids, digests)
    return np.column_stack(
        [
            *(column[run_starts] for column in columns),
            np.diff(run_starts, append=len(starts)),
        ]
    )


def cut_into_segments(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Split keyed texts into segments and yield them as ``SEGMENTS_SCHEMA`` batches.

    Consecutive identical segments in periodic text collapse into one row, with their count in ``repeats``.
    """
    for docs in batches:
        data, offsets = get_utf8_buffers(docs["text"])
        if blocks := [
            _segment_block(data, offsets, start, end, window)
            for start, end in _iter_block_ranges(offsets, window)
        ]:
            text_ids, *columns = np.ascontiguousarray(np.concatenate(blocks).T)
            yield pa.record_batch(
                [*(docs[name].take(text_ids) for name in DOC_KEY_COLUMNS), *columns],
                COLUMNS,
            )
