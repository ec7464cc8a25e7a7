"""Remove every repeated substring from a corpus, using suffix arrays built column by column.

Column-wise construction suits many short strings, and a whole corpus's suffixes would not fit in one task. Texts are
therefore split into :mod:`segments`, which are grouped into collections by anchor. A segment with a unique anchor
cannot repeat and is skipped, and two copies are enough to represent any number of identical segments.

Identical windows have the same alignment relative to their anchors. Each symbol is therefore an eight-byte word
aligned to the anchor, which cuts both the steps and the suffixes by a factor of eight. A window that starts mid-word
consists of the tail of that word, available from the Burrows-Wheeler transform (BWT), followed by a prefix of the
suffix after it, so results are still byte-exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.errors import require
from topicloom.functions.blocks import Batches
from topicloom.llm.batches import groups, get_utf8_buffers
from topicloom.llm.bwt import StepSpillFiles, SuffixArray, sort_suffixes, step_files
from topicloom.llm.documents import (
    DOC_KEY_COLUMNS,
    join_results,
    select_keyed_text,
    bind_once,
    text_or_empty,
)
from topicloom.llm.segments import (
    MAX_WINDOW_BYTES,
    SEGMENTS_SCHEMA,
    WORD_BYTES,
    cut_into_segments,
)
from topicloom.llm.spans import merge_spans, replace_byte_ranges
from topicloom.llm.storage import broadcast_if_small, stored
from topicloom.runtime import map_batches, get_shared_dir
from topicloom.sources.files import qualify_path

WINDOW_BYTES = 200
COLLECTION_STRINGS = 2048
SEGMENT_KEY = ["anchor", "digest"]
RUNS_SCHEMA = "anchor bigint, digest bigint, run_start bigint, run_end bigint"


def _pack_into_words(
    data: np.ndarray, offsets: np.ndarray, paddings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack strings into order-preserving words, zero-padded at both ends. Return the words and string offsets."""
    lengths = np.diff(offsets)
    n_words = -(-(paddings + lengths) // WORD_BYTES)
    region_lengths = np.column_stack(
        [paddings, lengths, n_words * WORD_BYTES - paddings - lengths]
    )
    padded = np.zeros(region_lengths.sum(), np.uint8)
    padded[
        np.repeat(np.tile([False, True, False], len(lengths)), region_lengths.ravel())
    ] = data
    return padded.view(">u8").astype(np.uint64), np.append(0, np.cumsum(n_words))


def _common_prefix_bytes(
    words: np.ndarray, suffixes: SuffixArray, ends: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) of adjacent suffixes in bytes.

    This includes the equal leading bytes of the first mismatching word, unless either suffix has already ended.
    """
    lcp_words = suffixes.common.astype(np.int64)
    positions = suffixes.starts + lcp_words
    prev_positions = np.roll(suffixes.starts, 1) + lcp_words
    difference = words.take(positions, mode="clip") ^ words.take(
        prev_positions, mode="clip"
    )
    equal_bytes = sum(difference < 256**n_bytes for n_bytes in range(WORD_BYTES))
    return lcp_words * WORD_BYTES + equal_bytes * (
        (positions < ends) & (prev_positions < np.roll(ends, 1))
    )


def _find_repeated_windows(
    strings: pa.RecordBatch, window: int, spill_files: StepSpillFiles
) -> np.ndarray:
    """Return a mask of the byte offsets whose window also occurs elsewhere in ``strings``."""
    (data, offsets), paddings = (
        get_utf8_buffers(strings["content"]),
        strings["padding"].to_numpy(),
    )
    words, word_offsets = _pack_into_words(data, offsets, paddings)
    alphabet, symbols = np.unique(words, return_inverse=True)
    symbols = symbols.astype(np.min_scalar_type(len(alphabet)))
    suffixes = sort_suffixes(symbols, word_offsets, window // WORD_BYTES, spill_files)
    string_ids = suffixes.strings
    lcp_bytes = _common_prefix_bytes(words, suffixes, word_offsets[string_ids + 1])
    positions = (suffixes.starts - word_offsets[string_ids]) * WORD_BYTES - paddings[
        string_ids
    ]
    max_positions = np.diff(offsets)[string_ids] - window
    is_repeated = np.zeros(len(data), bool)
    for lead_bytes in range(WORD_BYTES):
        rows = np.flatnonzero(
            (positions >= lead_bytes) & (positions - lead_bytes <= max_positions)
        )
        prefix_ids = np.cumsum(lcp_bytes < window - lead_bytes)[rows]
        _, lead_ids = np.unique(
            alphabet[suffixes.transform[rows]] & np.uint64(256**lead_bytes - 1),
            return_inverse=True,
        )
        _, content_ids, counts = np.unique(
            prefix_ids * len(rows) + lead_ids, return_inverse=True, return_counts=True
        )
        repeated_rows = rows[counts[content_ids] > 1]
        is_repeated[
            offsets[string_ids[repeated_rows]] + positions[repeated_rows] - lead_bytes
        ] = True
    return is_repeated


def _find_runs_in_collection(
    strings: pa.RecordBatch, window: int, spill_files: StepSpillFiles
) -> pa.RecordBatch:
    """Return the byte ranges covered by each string's consecutive repeated windows, as ``RUNS_SCHEMA`` rows."""
    _, offsets = get_utf8_buffers(strings["content"])
    with_copies = pa.concat_batches(
        [strings, strings.filter(strings["copies"].to_numpy() > 1)]
    )
    is_repeated = _find_repeated_windows(with_copies, window, spill_files)[
        : offsets[-1]
    ]
    starts, ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    string_ids = np.searchsorted(offsets, starts, side="right") - 1
    runs = {
        "run_start": starts - offsets[string_ids],
        "run_end": ends - offsets[string_ids] + window - 1,
    }
    return pa.record_batch(
        {name: strings[name].take(string_ids) for name in SEGMENT_KEY} | runs
    )


def _find_runs_in_partition(
    batches: Batches, window: int, collection_strings: int, work_dir: str
) -> Iterator[pa.RecordBatch]:
    with step_files(work_dir) as spill_files:
        for strings in groups(batches, "anchor", collection_strings):
            yield _find_runs_in_collection(strings, window, spill_files)


def _find_runs_for_skewed_anchors(segments: DataFrame, window: int) -> DataFrame:
    """Return ``RUNS_SCHEMA`` rows for anchors with more distinct segments than fit in one collection.

    The segments are exploded into individual windows, which are distributed across all tasks. Window-length strings
    share a window only if they are identical, so counting copies is enough to detect repeats.
    """
    window_start = F.explode(F.sequence(F.lit(0), F.length("content") - window)).alias(
        "start"
    )
    window_hash = F.unhex(
        F.sha2(F.col("content").substr(F.col("start") + 1, F.lit(window)), 256)
    )
    windows = segments.select("*", window_start).select(
        *SEGMENT_KEY, "copies", "start", window_hash.substr(1, 16).alias("content")
    )
    repeated_hashes = broadcast_if_small(
        windows.groupBy("content")
        .agg(F.sum("copies").alias("n"))
        .filter(F.col("n") > 1)
        .drop("n")
    )
    spans = F.collect_list(
        F.struct("start", (F.col("start") + window).alias("end"))
    ).alias("spans")
    spans_by_segment = (
        windows.join(repeated_hashes, "content", "left_semi")
        .groupBy(*SEGMENT_KEY)
        .agg(spans)
    )
    return spans_by_segment.select(
        *SEGMENT_KEY,
        F.inline(merge_spans(F.col("spans"))).alias("run_start", "run_end"),
    )


def _deduplicate_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with its ``copies`` count and the ``content`` of its first occurrence."""
    first_occurrence = F.min(
        F.struct(*DOC_KEY_COLUMNS, "start", "length", "padding")
    ).alias("first")
    distinct_segments = (
        segments.groupBy(*SEGMENT_KEY)
        .agg(F.sum("repeats").alias("copies"), first_occurrence)
        .select("*", "first.*")
    )
    rows = F.collect_list(
        F.struct(*SEGMENT_KEY, "copies", "start", "length", "padding")
    ).alias("rows")
    segments_by_doc = distinct_segments.groupBy(*DOC_KEY_COLUMNS).agg(rows)

    def add_content(data: Column) -> Column:
        return F.transform(
            "rows",
            lambda row: row.withField(
                "content", data.substr(row.start + 1, row.length)
            ),
        )

    with_content = texts.join(segments_by_doc, DOC_KEY_COLUMNS).select(
        F.inline(bind_once(F.col("text").cast("binary"), add_content))
    )
    return with_content.drop("start", "length")


def _find_repeated_spans(
    docs: DataFrame, window: int, collection_strings: int, work_dir: str
) -> DataFrame:
    """Return the merged ``removed_spans`` for each document that contains a repeated substring."""
    texts = select_keyed_text(docs).select(*DOC_KEY_COLUMNS, "text")
    segments = stored(
        map_batches(texts, partial(cut_into_segments, window=window), SEGMENTS_SCHEMA)
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("repeats").alias("n"))
        .filter(F.col("n") > 1)
        .drop("n")
    )
    segments = stored(segments.join(stored(repeated_anchors), "anchor", "left_semi"))
    distinct_segments = stored(_deduplicate_segments(segments, texts))

    skewed_anchors = broadcast_if_small(
        distinct_segments.groupBy("anchor")
        .count()
        .filter(F.col("count") > collection_strings)
        .drop("count")
    )
    collections = (
        distinct_segments.join(skewed_anchors, "anchor", "left_anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    find_runs = partial(
        _find_runs_in_partition,
        window=window,
        collection_strings=collection_strings,
        work_dir=work_dir,
    )
    runs = map_batches(collections, find_runs, RUNS_SCHEMA)
    if not skewed_anchors.isEmpty():
        runs = runs.unionByName(
            _find_runs_for_skewed_anchors(
                distinct_segments.join(skewed_anchors, "anchor", "left_semi"), window
            )
        )

    extra_repeat_bytes = (F.col("repeats") - 1) * (F.col("length") - window + 1)
    start = F.col("start") + F.col("run_start")
    end = F.col("start") + F.col("run_end") + extra_repeat_bytes
    spans = F.collect_list(F.struct(start.alias("start"), end.alias("end"))).alias(
        "spans"
    )
    spans_by_doc = (
        segments.join(stored(runs), SEGMENT_KEY).groupBy(*DOC_KEY_COLUMNS).agg(spans)
    )
    return spans_by_doc.select(
        *DOC_KEY_COLUMNS, merge_spans(F.col("spans")).alias("removed_spans")
    )


def remove_repeated_passages(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    collection_strings: int = COLLECTION_STRINGS,
    work_dir: str | None = None,
) -> DataFrame:
    """Add ``removed_spans`` (merged UTF-8 byte ranges of repeated text) and the remaining ``kept_bytes`` to ``docs``.

    A byte is removed if it is in a substring of ``window_bytes`` bytes that also occurs at another position, in the
    same or another document, overlapping or not. All occurrences are removed, and a span boundary may split a
    character. Partial BWTs spill to ``work_dir``, which can be any path PyArrow can write and defaults to the session's
    shared directory. A path without a scheme resolves to Spark's default file system, not executor-local disk.
    ``collection_strings`` affects performance only: larger collections produce fewer, larger files.

    Null is treated as empty text, texts shorter than a window are unchanged, and long texts are not truncated.
    IDs may be null, and duplicate rows count as repeated text. Other columns are preserved unless an output column
    replaces them. Empty input returns no rows.
    """
    require(
        WORD_BYTES <= window_bytes <= MAX_WINDOW_BYTES,
        f"window_bytes must be {WORD_BYTES} to {MAX_WINDOW_BYTES}",
    )
    require(collection_strings > 0, "collection_strings must be positive")
    work_dir = qualify_path(
        docs.sparkSession, work_dir or get_shared_dir(docs.sparkSession)
    )
    spans_by_doc = _find_repeated_spans(
        docs, window_bytes, collection_strings, work_dir
    )
    spans = F.coalesce("removed_spans", F.array())
    kept_bytes = replace_byte_ranges(text_or_empty().cast("binary"), spans)
    return join_results(docs, spans_by_doc).withColumns(
        {"removed_spans": spans, "kept_bytes": kept_bytes}
    )
