"""Remove exact and near-duplicate lines across a corpus.

Identical normalised lines are deduplicated by digest. :mod:`screening` then filters the distinct lines to those that
may have a near duplicate. These candidates are grouped into length bands, where :mod:`edit_join` connects all similar
lines, and the first occurrence in each connected component is kept.

Optionally, only lines with a close SimHash are compared. They are joined on pigeonhole blocks of the fingerprint
without their text, which is then fetched only for the few lines that have a close fingerprint.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.errors import require
from topicloom.functions.blocks import Batches
from topicloom.llm import hamming
from topicloom.llm.batches import (
    iter_chunk_slices,
    find_run_starts,
    mix_bits,
    get_utf8_buffers,
    read_machine_words,
)
from topicloom.llm.components import label_by_component, smallest_reachable
from topicloom.llm.documents import (
    DOC_KEY_COLUMNS,
    join_results,
    select_keyed_text,
    bind_once,
)
from topicloom.llm.edit_distance import within_edits
from topicloom.llm.edit_join import find_similar_groups
from topicloom.llm.hamming import (
    majority_bits,
    find_pairs_across_labels,
    find_pairs_in_groups,
)
from topicloom.llm.piece_table import compute_max_edits
from topicloom.llm.screening import SimilarityScreener
from topicloom.llm.storage import broadcast_if_small, stored
from topicloom.runtime import map_batches

MIN_SIMILARITY = 0.9
GRAM_BYTES = 4
# When sizing a bucket that carries text, a line counts as one extra row per this many bytes.
BYTES_PER_ROW = 2048
# When sizing a length band, this many bytes count as one row, which gives a task up to 100 MB at a time.
BAND_BYTES_PER_ROW = 6144
# Memory the search uses per line in addition to its text.
LINE_OVERHEAD_BYTES = 128
# Minimum log ratio between the upper and lower length bounds of a band.
MIN_BAND_WIDTH = 0.01
# Small buckets are batched into a single join call.
FINGERPRINTS_PER_CALL = 2**15
LINES_PER_CALL = 512
# Normalised lines are as large as the input text, and a task buffers them for a whole split of a compressed table.
MAX_CACHED_FORM_BYTES = 2**30
# Label shared by all rows that have a match.
PAIRED_LABEL = -1
LINE_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "line_no"]
NODE_TYPE = "struct<doc_no: bigint, doc_tag: bigint, line_no: int>"
LINE_HASH_SCHEMA = (
    "doc_no bigint, doc_tag bigint, line_no int, digest bigint, fingerprint bigint"
)
NORMALISED_LINE_SCHEMA = (
    "doc_no bigint, doc_tag bigint, line_no int, digest bigint, line string, length int"
)

SPACE, NEWLINE = b" \n"
_SEPARATORS = bytes(
    code for code in range(128) if not chr(code).isalnum() and code != NEWLINE
)
_NORMALISATION_TABLE = bytes.maketrans(
    string.digits.encode() + _SEPARATORS, b"0" * 10 + b" " * len(_SEPARATORS)
)


def normalise(texts: pa.Array) -> np.ndarray:
    """Return the normalised lines of all texts as UTF-8 bytes, each terminated by a line feed.

    Letters are lowercased, digits become 0, and ASCII whitespace and punctuation between words collapse to one space.
    """
    data, offsets = get_utf8_buffers(pc.utf8_lower(texts))
    data = np.frombuffer(
        np.insert(data, offsets[1:], NEWLINE).tobytes().translate(_NORMALISATION_TABLE),
        np.uint8,
    )
    data = data[(data != SPACE) | (np.roll(data, 1) > SPACE)]
    return data[(data != SPACE) | (np.roll(data, -1) != NEWLINE)]


def compute_line_fingerprints(data: np.ndarray) -> np.ndarray:
    """Compute the SimHash of each normalised line over its distinct 4-byte n-grams; a shorter line is one n-gram."""
    ends = np.flatnonzero(data == NEWLINE)
    lengths = np.diff(ends, prepend=-1) - 1
    grams = read_machine_words(data, "<u4")
    starts = ends - lengths
    is_valid_gram = np.ones(len(data), bool)
    is_valid_gram[np.maximum(ends[:, None] - np.arange(GRAM_BYTES), 0)] = False
    is_short = (lengths > 0) & (lengths < GRAM_BYTES)
    grams[starts[is_short]] &= ((1 << 8 * lengths[is_short]) - 1).astype(np.uint64)
    is_valid_gram[starts[is_short]] = True
    line_keys = np.arange(len(ends) + 1, dtype=np.uint64) << np.uint64(32)
    grams |= np.repeat(line_keys[:-1], lengths + 1)
    grams = grams[is_valid_gram]
    grams.sort()
    grams = grams[np.concatenate([[True], grams[1:] != grams[:-1]])[: len(grams)]]
    counts = np.diff(np.searchsorted(grams, line_keys))
    grams &= np.uint64(2**32 - 1)
    return majority_bits(mix_bits(grams), counts).view(np.int64)


def _hash_chunk(docs: pa.RecordBatch, fingerprinted: bool) -> pa.RecordBatch:
    data = normalise(docs["text"])
    lines = data.tobytes().split(b"\n")[:-1]
    raw, offsets = get_utf8_buffers(docs["text"])
    line_offsets = np.searchsorted(np.flatnonzero(raw == NEWLINE), offsets) + np.arange(
        len(offsets)
    )
    doc_indices = np.repeat(np.arange(len(docs)), np.diff(line_offsets))
    columns = {name: docs[name].take(doc_indices) for name in DOC_KEY_COLUMNS} | {
        "line_no": (np.arange(len(lines)) - line_offsets[doc_indices]).astype(np.int32),
        "digest": np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64).view(
            np.int64
        ),
    }
    columns |= (
        {"fingerprint": compute_line_fingerprints(data)}
        if fingerprinted
        else {"line": pa.array(lines, pa.string())}
    )
    return pa.record_batch(columns).filter(np.fromiter(map(bool, lines), bool))


def _hash_batch(docs: pa.RecordBatch, fingerprinted: bool) -> pa.RecordBatch:
    return pa.concat_batches(
        [
            _hash_chunk(docs[chunk], fingerprinted)
            for chunk in iter_chunk_slices(docs["text"])
        ]
    )


def _fingerprint_lines(batches: Batches) -> Batches:
    return (_hash_batch(docs, fingerprinted=True) for docs in filter(len, batches))


def _normalise_batches(batches: Batches) -> Batches:
    """Yield ``NORMALISED_LINE_SCHEMA`` batches. Later duplicates within a batch have nulls in all non-key columns."""
    for docs in filter(len, batches):
        key_columns = [docs[name].to_numpy() for name in DOC_KEY_COLUMNS]
        order = np.lexsort(key_columns[::-1])
        lines = _hash_batch(
            docs.take(order[find_run_starts(*(col[order] for col in key_columns))]),
            fingerprinted=False,
        )
        is_first = np.zeros(len(lines), bool)
        is_first[np.unique(lines["digest"].to_numpy(), return_index=True)[1]] = True
        lines = lines.append_column("length", pc.utf8_length(lines["line"]))
        duplicates = lines.select(LINE_KEY_COLUMNS).filter(~is_first)
        nulls = [
            pa.nulls(len(duplicates), dtype)
            for dtype in lines.schema.types[len(LINE_KEY_COLUMNS) :]
        ]
        yield from filter(
            len,
            [
                lines.filter(is_first),
                pa.record_batch([*duplicates.columns, *nulls], lines.schema.names),
            ],
        )


def _find_candidate_pairs(
    buckets: pa.RecordBatch, labels: np.ndarray, masks: Sequence[int], max_distance: int
) -> hamming.Pairs:
    """Yield the pairs within ``max_distance`` bits in each bucket.

    Pairs that collide under an earlier mask or share a label may be skipped.
    """
    fingerprints, mask_nos, cells = (
        buckets[name].to_numpy() for name in ("fingerprint", "mask_no", "cell")
    )
    dense_groups: list[np.ndarray] = []
    for left, right in find_pairs_in_groups(
        fingerprints, cells, max_distance, set_aside=dense_groups.append
    ):
        first_mask = (
            (fingerprints[left] ^ fingerprints[right])[:, None] & masks == 0
        ).argmax(axis=1)
        is_first_mask = first_mask == mask_nos[left]
        yield left[is_first_mask], right[is_first_mask]
    for group in dense_groups:
        yield from find_pairs_across_labels(fingerprints, group, labels, max_distance)


def _filter_paired_fingerprints(
    buckets: pa.RecordBatch, masks: Sequence[int], max_distance: int
) -> pa.RecordBatch:
    labels = np.arange(len(buckets))
    for left, right in _find_candidate_pairs(buckets, labels, masks, max_distance):
        labels[left] = labels[right] = PAIRED_LABEL
    return buckets.select(["mask_no", "fingerprint"]).filter(labels == PAIRED_LABEL)


def _label_paired(rows: DataFrame, paired: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label the rows whose fingerprint already has a match, and add them to ``paired``.

    A line matched in any bucket has its text fetched anyway, so it stays a candidate in these buckets without a search.
    """
    paired = stored(paired)
    labels = paired.select("fingerprint", F.lit(True).alias("label")).distinct()
    labelled = rows.join(broadcast_if_small(labels), "fingerprint", "left")
    return labelled, paired.unionByName(
        labelled.filter("label").select(*paired.columns)
    )


def _find_verified_edges(
    buckets: pa.RecordBatch,
    masks: Sequence[int],
    max_distance: int,
    min_similarity: float,
) -> pa.RecordBatch:
    """Return a spanning forest for the components of similar lines, skipping pairs that are already connected."""
    lines = normalise(buckets["line"]).tobytes().decode().split("\n")[:-1]
    lengths = np.fromiter(map(len, lines), np.int64)
    roots = np.arange(len(lines))
    for left, right in _find_candidate_pairs(buckets, roots, masks, max_distance):
        edit_limits = compute_max_edits(
            np.maximum(lengths[left], lengths[right]), min_similarity
        )
        is_candidate = (roots[left] != roots[right]) & (
            np.abs(lengths[left] - lengths[right]) <= edit_limits
        )
        for i, j, max_edits in np.column_stack([left, right, edit_limits])[
            is_candidate
        ].tolist():
            if roots[i] != roots[j] and within_edits(lines[i], lines[j], max_edits):
                roots[roots == roots[j]] = roots[i]
    non_roots = np.flatnonzero(roots != np.arange(len(lines)))
    return pa.record_batch(
        {
            "node": buckets["node"].take(non_roots),
            "other": buckets["node"].take(roots[non_roots]),
        }
    )


def _split_text_lines() -> Column:
    return F.split(F.col("text").cast("string"), "\n")


def _join_line_text(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``line`` that each row's ``node`` points to."""
    rows = F.collect_list(F.struct(*candidates.columns)).alias("rows")
    per_document = candidates.groupBy(
        *(F.col("node")[name].alias(name) for name in DOC_KEY_COLUMNS)
    ).agg(rows)
    rows_with_text = bind_once(
        _split_text_lines(),
        lambda lines: F.transform(
            "rows", lambda row: row.withField("line", lines[row.node.line_no])
        ),
    )
    return texts.join(per_document, DOC_KEY_COLUMNS).select(F.inline(rows_with_text))


def _deduplicate_normalised_lines(texts: DataFrame) -> DataFrame:
    """Return every line's ``node``, with the normalised ``line`` and its ``length`` set only on first occurrences.

    Each batch is deduplicated before the shuffle, so a very common line doesn't cause skew. Each task outputs its
    lines sorted by length, which enables data skipping in later scans that filter on length.
    """
    shuffle_key = F.coalesce("digest", F.xxhash64(*LINE_KEY_COLUMNS))
    lines = map_batches(
        texts, _normalise_batches, NORMALISED_LINE_SCHEMA, MAX_CACHED_FORM_BYTES
    ).withColumn("digest", shuffle_key)
    dedup_window = Window.partitionBy("length", "digest").orderBy(*LINE_KEY_COLUMNS)
    lines = lines.withColumns(
        {
            "first": F.rank().over(dedup_window) == 1,
            "row_no": F.row_number().over(dedup_window),
        }
    )
    # A document that appears in several input rows produces duplicate line keys.
    lines = lines.filter(~F.col("first") | (F.col("row_no") == 1))
    first_only_columns = (
        F.when(F.col("first"), F.col(name)).alias(name) for name in ("line", "length")
    )
    return lines.select(F.struct(*LINE_KEY_COLUMNS).alias("node"), *first_only_columns)


def _find_edges_in_band(band: pa.RecordBatch, min_similarity: float) -> pa.RecordBatch:
    roots = find_similar_groups(
        band["line"], band["at_home"].to_numpy(zero_copy_only=False), min_similarity
    )
    non_roots = np.flatnonzero(roots != np.arange(len(band)))
    return pa.record_batch(
        {
            "node": band["node"].take(non_roots),
            "other": band["node"].take(roots[non_roots]),
        }
    )


def _find_all_edges(
    texts: DataFrame, min_similarity: float, bucket_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``LINE_KEY_COLUMNS`` of exact duplicates, and edges that connect all remaining similar lines.

    Each line is assigned to its own length band and replicated to every band that could hold a longer match.
    """
    n_bytes = F.octet_length("line") + LINE_OVERHEAD_BYTES
    lines = stored(_deduplicate_normalised_lines(texts).withColumn("n_bytes", n_bytes))
    screener = SimilarityScreener(
        lines.filter(F.isnotnull("length")),
        min_similarity,
        2 * bucket_rows * BAND_BYTES_PER_ROW,
    )
    length = F.length("line")
    band_width = max(-math.log(min_similarity), MIN_BAND_WIDTH)
    own_band, max_band = (
        F.floor(F.log(n_chars) / band_width)
        for n_chars in (length, (length + 1e-6) / min_similarity)
    )
    # Use the band number as the fingerprint, with a single mask that covers all bits.
    banded_lines = screener.paired_lines().withColumn(
        "fingerprint", F.explode(F.sequence(own_band, max_band))
    )
    edges = hamming.join_buckets(
        banded_lines.withColumns(
            {"mask_no": F.lit(0), "at_home": F.col("fingerprint") == own_band}
        ),
        [-1],
        partial(_find_edges_in_band, min_similarity=min_similarity),
        f"node {NODE_TYPE}, other {NODE_TYPE}",
        carry=["node", "line", "at_home"],
        bucket_rows=bucket_rows,
        weight=n_bytes / BAND_BYTES_PER_ROW,
        settle=label_by_component,
        wave_rows=screener.wave_bytes / BAND_BYTES_PER_ROW,
    )
    return lines.filter(F.isnull("length")).select("node.*"), edges


def _find_edges_by_fingerprint(
    texts: DataFrame, max_distance: int, min_similarity: float, bucket_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`_find_all_edges`, but only compare lines whose fingerprints are within ``max_distance`` bits."""
    lines = stored(map_batches(texts, _fingerprint_lines, LINE_HASH_SCHEMA))
    distinct_lines = stored(
        lines.groupBy("digest", "fingerprint")
        .agg(F.min(F.struct(*LINE_KEY_COLUMNS)).alias("node"))
        .drop("digest")
    )
    key_bits = max(
        hamming.compute_key_bits(distinct_lines.count(), bucket_rows),
        hamming.BITS // (max_distance + 1),
    )
    masks = hamming.build_pigeonhole_masks(max_distance, key_bits)
    paired = hamming.join_buckets(
        hamming.explode_by_mask(distinct_lines, masks),
        masks,
        partial(_filter_paired_fingerprints, masks=masks, max_distance=max_distance),
        "mask_no int, fingerprint bigint",
        bucket_rows=bucket_rows,
        min_rows=FINGERPRINTS_PER_CALL,
        settle=_label_paired,
    )
    paired = stored(
        paired.groupBy("fingerprint").agg(F.collect_set("mask_no").alias("mask_nos"))
    )
    candidates = stored(
        _join_line_text(distinct_lines.join(paired, "fingerprint"), texts)
    )
    edges = hamming.join_buckets(
        candidates.withColumn("mask_no", F.explode("mask_nos")),
        masks,
        partial(
            _find_verified_edges,
            masks=masks,
            max_distance=max_distance,
            min_similarity=min_similarity,
        ),
        f"node {NODE_TYPE}, other {NODE_TYPE}",
        carry=["node", "line"],
        bucket_rows=bucket_rows,
        weight=1 + F.octet_length("line") / BYTES_PER_ROW,
        min_rows=LINES_PER_CALL,
        settle=label_by_component,
    )
    return (
        lines.select(*LINE_KEY_COLUMNS).join(
            distinct_lines.select("node.*"), LINE_KEY_COLUMNS, "left_anti"
        ),
        edges,
    )


def _find_duplicate_lines(
    docs: DataFrame, max_distance: int | None, min_similarity: float, bucket_rows: int
) -> DataFrame:
    """Return the ``LINE_KEY_COLUMNS`` of every line except the first in its duplicate group."""
    texts = select_keyed_text(docs).select(
        *DOC_KEY_COLUMNS, F.make_valid_utf8("text").alias("text")
    )
    if max_distance is None:
        exact_duplicates, edges = _find_all_edges(texts, min_similarity, bucket_rows)
    else:
        exact_duplicates, edges = _find_edges_by_fingerprint(
            texts, max_distance, min_similarity, bucket_rows
        )
    return exact_duplicates.unionByName(smallest_reachable(edges).select("node.*"))


def remove_repeated_lines(
    docs: DataFrame,
    max_distance: int | None = None,
    min_similarity: float = MIN_SIMILARITY,
    bucket_rows: int = hamming.BUCKET_ROWS,
) -> DataFrame:
    """Remove duplicate lines from ``text``, adding the original ``n_lines`` and the 0-based ``removed_lines``.

    Lines are split on line feeds. Two lines match if, after :func:`normalise`, 1 - edit distance / longer length
    is at least ``min_similarity``. In each connected component, the line with the smallest ``doc_id`` and then line
    number is kept verbatim. No match is missed, but the cost is quadratic in the number of similar-length lines
    once they no longer fit in one task. Disk usage is linear in the text size. Setting ``max_distance`` also requires
    fingerprints to be within that Hamming distance, which is cheaper but misses many similar lines, especially short
    ones. ``bucket_rows`` affects performance only, never the result.

    Lines without a letter or digit are always kept. Null and empty texts are returned unchanged, with zero lines.
    Long lines and texts are not truncated. Null ids sort last, ties on id are broken by a hash of the text, and rows
    with the same id and text are treated as one document and get the same result. Other columns pass through unless
    an output column overwrites them. Empty input returns no rows.
    """
    require(0 < min_similarity <= 1, "min_similarity must be above 0 and at most 1")
    require(
        max_distance is None or max_distance >= 0, "max_distance must not be negative"
    )
    require(bucket_rows > 0, "bucket_rows must be positive")
    duplicates = _find_duplicate_lines(docs, max_distance, min_similarity, bucket_rows)
    per_document = duplicates.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("line_no")).alias("removed_lines")
    )

    def rebuild_text(lines: Column) -> Column:
        kept_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(
            F.transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return join_results(docs, broadcast_if_small(per_document)).withColumns(
        {
            "text": F.when(F.isnull("removed_lines"), F.col("text")).otherwise(
                bind_once(_split_text_lines(), rebuild_text)
            ),
            "removed_lines": F.coalesce("removed_lines", F.array()),
            "n_lines": F.when(F.col("text") != "", F.size(_split_text_lines()))
            .otherwise(0)
            .cast("bigint"),
        }
    )
