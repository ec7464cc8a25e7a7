"""Detect near-duplicate documents with SimHash, using exact tiled comparison of fingerprints.

Distinct fingerprints are sorted by popcount and split into tiles. Tile pairs whose popcounts differ too much are
skipped, and the rest are compared with XOR and popcount. To avoid quadratic cost in the corpus size, tiles are built
within buckets of a few thousand fingerprints. Bucketing never misses a matching pair.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.errors import require
from topicloom.llm import hamming
from topicloom.llm.batches import map_text_chunks
from topicloom.llm.components import (
    label_by_component,
    smallest_reachable,
    union_components,
)
from topicloom.llm.documents import (
    DOC_KEY_COLUMNS,
    NULL_ID_DOC_NO,
    select_keyed_text,
    select_one_row_per_key,
)
from topicloom.llm.hamming import find_close_pairs, majority_bits
from topicloom.llm.storage import stored, materialize_and_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
NODE_TYPE = "struct<doc_no: bigint, doc_tag: bigint>"


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes = [
        _shingle_hashes(text, shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return pa.array(
        majority_bits(
            np.concatenate(hashes), np.fromiter(map(len, hashes), np.int64)
        ).view(np.int64)
    )


def _find_spanning_edges(bucket: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest that preserves the connectivity of the bucket's pairs within ``max_distance``."""
    roots = np.arange(len(bucket))
    for left, right in find_close_pairs(bucket["fingerprint"].to_numpy(), max_distance):
        roots = union_components(roots, left, right)
    non_roots = np.flatnonzero(roots != np.arange(len(bucket)))
    return pa.record_batch(
        {
            "node": bucket["node"].take(non_roots),
            "other": bucket["node"].take(roots[non_roots]),
        }
    )


def _cluster_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and the smallest document key in each distinct fingerprint's component."""
    require(shingle_words > 0, "shingle_words must be positive")
    fingerprint = map_text_chunks(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )
    doc_fingerprints = stored(
        select_keyed_text(docs).select(
            *DOC_KEY_COLUMNS, "doc_id", fingerprint.alias("fingerprint")
        )
    )
    nodes, n_nodes = materialize_and_count(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS)).alias("node")
        )
    )
    masks = hamming.build_pigeonhole_masks(
        max_distance, hamming.compute_key_bits(n_nodes, bucket_rows)
    )
    edges = hamming.join_buckets(
        hamming.explode_by_mask(nodes, masks),
        masks,
        partial(_find_spanning_edges, max_distance=max_distance),
        f"node {NODE_TYPE}, other {NODE_TYPE}",
        carry=["node"],
        bucket_rows=bucket_rows,
        settle=label_by_component,
    )
    components = nodes.join(smallest_reachable(edges), "node", "left")
    return doc_fingerprints, components.select(
        "fingerprint", F.coalesce("root", "node").alias("first")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = hamming.BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the signed ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in more than half
    of the shingles' XXH64 hashes, so ties give 0. A text with fewer than ``shingle_words`` words is a single shingle.
    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest ID in the
    connected component. ``bucket_rows`` affects performance only.

    Long texts are not truncated. Null and blank texts have fingerprint zero and are matched like any other. Duplicate
    rows produce duplicate results. Rows with a null ID are matched too; a component with only such rows has a null
    ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    doc_fingerprints, representatives = _cluster_near_duplicates(
        docs, shingle_words, max_distance, bucket_rows
    )
    min_doc_no = F.col("first.doc_no")
    component_id = F.when(min_doc_no < NULL_ID_DOC_NO, min_doc_no).otherwise(
        F.col("doc_id")
    )
    return doc_fingerprints.join(representatives, "fingerprint").select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with all columns unchanged.

    The row with the smallest ID is kept, with nulls last. Ties are broken by a hash of the row.
    """
    _, representatives = _cluster_near_duplicates(
        docs, shingle_words, max_distance, hamming.BUCKET_ROWS
    )
    return select_one_row_per_key(docs, representatives.select("first.*").distinct())
