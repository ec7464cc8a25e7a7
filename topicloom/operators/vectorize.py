"""Convert texts to sparse count vectors: ascending ``term_ids`` with their ``term_counts``."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from topicloom.functions.blocks import (
    Batches,
    BatchTransform,
    build_count_vectors,
    from_bytes,
    get_columns_except,
    serialize_batch,
    to_lists,
)
from topicloom.functions.text import Tokenizer
from topicloom.functions.vectors import has_terms
from topicloom.operators.joins import (
    ENTRY_BYTES,
    TermLookup,
    map_with_entries,
    assign_block_ids,
)
from topicloom.runtime import (
    checkpoint,
    fits_broadcast,
    map_batches,
    materialize_with_metrics,
)

VECTOR_FIELDS = [
    StructField("term_ids", ArrayType(LongType())),
    StructField("term_counts", ArrayType(LongType())),
    StructField("unknown_tokens", LongType()),
]
# An id with more lines than this is salted, and its partial sums are merged MERGE_FAN_IN at a time.
MAX_MERGED_LINES = 4096
MERGE_FAN_IN = 64


class SkewedIds(NamedTuple):
    """Ids with too many lines for one task, and the number of salt buckets the largest needs (0 if there are none)."""

    table: DataFrame
    most_parts: int

    @classmethod
    def of(cls, lines: DataFrame) -> SkewedIds:
        """Detect skewed ids by counting lines per id. Only the ids are shuffled."""
        skewed_ids = (
            lines.groupBy("did").count().filter(F.col("count") > MAX_MERGED_LINES)
        )
        table, metrics = materialize_with_metrics(
            skewed_ids, checkpoint, n_ids=F.count("*"), most_lines=F.max("count")
        )
        can_broadcast = fits_broadcast(
            lines.sparkSession, metrics["n_ids"] * ENTRY_BYTES
        )
        return cls(
            F.broadcast(table) if can_broadcast else table,
            math.ceil(metrics["most_lines"] / MAX_MERGED_LINES),
        )


class PendingVectors(NamedTuple):
    """Deferred count vectors with this ``schema``, produced by applying the optional ``finish`` transform to ``rows``.

    A downstream Python stage can apply the transform itself, so data crosses the JVM-Python boundary only once.
    Each crossing would need its own Python worker for every running task.
    """

    rows: DataFrame
    finish: BatchTransform | None
    schema: StructType

    @classmethod
    def of(cls, vectors: DataFrame | PendingVectors) -> PendingVectors:
        """Wrap a DataFrame of vectors with no deferred transform; return pending vectors unchanged."""
        return (
            vectors if isinstance(vectors, cls) else cls(vectors, None, vectors.schema)
        )

    def non_empty(self) -> PendingVectors:
        """Filter out vectors that have no terms."""
        if (finish := self.finish) is None:
            return self._replace(rows=self.rows.filter(has_terms()))
        return self._replace(finish=lambda batch: _drop_empty_vectors(finish(batch)))


def _drop_empty_vectors(vectors: pa.RecordBatch) -> pa.RecordBatch:
    return vectors.filter(pc.greater(vectors["term_ids"].value_lengths(), 0))


def _tokenize_batch(
    batch: pa.RecordBatch, spaces_only: bool
) -> tuple[np.ndarray, pa.Array]:
    """Tokenize a batch's segmented ``content`` and return each token's row index along with the tokens."""
    texts = batch["content"]
    token_lists = (
        pc.split_pattern(texts, " ")
        if spaces_only
        else pc.ascii_split_whitespace(texts)
    )
    non_empty = pc.not_equal(token_lists.flatten(), "")
    return token_lists.value_parent_indices().filter(
        non_empty
    ).to_numpy(), token_lists.flatten().filter(non_empty)


def _count_known_terms(
    n_rows: int,
    rows: np.ndarray,
    vocab_indices: pa.Array,
    counts: np.ndarray,
    vocabulary: pa.Table,
) -> dict[str, pa.Array]:
    """Build ``VECTOR_FIELDS`` from parallel arrays of row indices, vocabulary indices (null if unknown) and counts."""
    is_known = vocab_indices.is_valid().to_numpy(zero_copy_only=False)
    term_ids = vocabulary["term_id"].take(vocab_indices.drop_null()).to_numpy()
    unknown_counts = np.bincount(rows[~is_known], counts[~is_known], n_rows).astype(
        np.int64
    )
    return build_count_vectors(n_rows, rows[is_known], term_ids, counts[is_known]) | {
        "unknown_tokens": unknown_counts
    }


def _count_tokens(
    batch: pa.RecordBatch, spaces_only: bool, vocabulary: pa.Table
) -> pa.RecordBatch:
    rows, tokens = _tokenize_batch(batch, spaces_only)
    vectors = _count_known_terms(
        len(batch),
        rows,
        pc.index_in(tokens, vocabulary["term"]),
        np.ones_like(rows),
        vocabulary,
    )
    return pa.record_batch(get_columns_except(batch, "content") | vectors)


def _count_by_join(
    texts: DataFrame, spaces_only: bool, vocabulary: DataFrame, schema: StructType
) -> DataFrame:
    """Dictionary-encode and count each batch, then join only its dictionary to the vocabulary. No text is shuffled."""

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            rows, tokens = _tokenize_batch(batch, spaces_only)
            encoded = tokens.dictionary_encode()
            vectors = build_count_vectors(
                len(batch), rows, encoded.indices.to_numpy(), np.ones_like(rows)
            )
            serialized = serialize_batch(
                pa.record_batch(get_columns_except(batch, "content") | vectors)
            )
            terms = to_lists(encoded.dictionary, np.array([len(encoded.dictionary)]))
            yield pa.record_batch({"terms": terms, "rows": [serialized]})

    def remap_term_ids(block: pa.StructScalar, entries: pa.Table) -> Batches:
        batch = from_bytes(block["rows"])
        vocab_indices = pc.index_in(block["terms"].values, entries["term"]).take(
            batch["term_ids"].flatten()
        )
        rows = batch["term_ids"].value_parent_indices().to_numpy()
        counts = batch["term_counts"].flatten().to_numpy()
        yield pa.record_batch(
            get_columns_except(batch)
            | _count_known_terms(len(batch), rows, vocab_indices, counts, entries)
        )

    blocks = assign_block_ids(
        map_batches(texts, encode_batches, "terms array<string>, rows binary")
    )
    return map_with_entries(blocks, vocabulary, "term", remap_term_ids, schema)


class Vectorizer:
    """Counts the tokens of texts against a ``vocabulary`` of ``term`` and ``term_id``, which has ``n_terms`` rows.

    The vocabulary is materialized and sized once. If it fits the broadcast budget, tokens are counted
    map-side, one Arrow batch at a time; exploding and grouping them would shuffle every token for the same
    result. Otherwise each batch of texts is joined with the subset of the vocabulary that it uses.
    """

    def __init__(self, vocabulary: DataFrame) -> None:
        self.vocabulary, self.n_terms, can_broadcast = TermLookup.of(vocabulary)
        self._ids = self.vocabulary.selectExpr("term", "bigint(term_id) AS term_id")
        sc = vocabulary.sparkSession.sparkContext
        self._shared = (
            sc.broadcast(self._ids.toArrow().combine_chunks())
            if can_broadcast
            else None
        )

    def pending(self, texts: DataFrame, tokenizer: Tokenizer) -> PendingVectors:
        """Vectorize like :meth:`transform`, but defer the final batch transform."""
        segmented = texts.withColumn("content", tokenizer.segmented("content"))
        spaces_only = tokenizer is Tokenizer.SPACES
        broadcast_vocab = self._shared
        schema = StructType([*texts.drop("content").schema, *VECTOR_FIELDS])
        if broadcast_vocab is None:
            return PendingVectors(
                _count_by_join(segmented, spaces_only, self._ids, schema), None, schema
            )
        return PendingVectors(
            segmented,
            lambda batch: _count_tokens(batch, spaces_only, broadcast_vocab.value),
            schema,
        )

    def transform(self, texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
        """Replace ``content`` with ``term_ids``, ``term_counts`` and ``unknown_tokens`` in each row."""
        rows, finish, schema = self.pending(texts, tokenizer)
        return (
            map_batches(rows, lambda batches: map(finish, batches), schema)
            if finish
            else rows
        )

    def documents(
        self, lines: DataFrame, skewed_ids: SkewedIds | None = None
    ) -> DataFrame:
        """Build one vector per ``did`` from valid lines using the training tokenizer, summing lines that share an id.

        Vectors are shuffled once, except for ``skewed_ids`` (detected if not given), which use tree aggregation.
        """
        lines, skewed_ids = lines.select(
            "line_id", "did", "content"
        ), skewed_ids or SkewedIds.of(lines)
        if not skewed_ids.most_parts:
            return _merge_vectors(self.transform(lines, Tokenizer.WHITESPACE))
        splits = (
            lines.join(skewed_ids.table, "did", how)
            for how in ("left_anti", "left_semi")
        )
        regular_vectors, skewed_vectors = (
            self.transform(split, Tokenizer.WHITESPACE) for split in splits
        )
        return _merge_vectors(regular_vectors).unionByName(
            _tree_merge_vectors(skewed_vectors, skewed_ids.most_parts)
        )


def _sum_sorted_vectors(batches: Batches) -> Batches:
    """Sum the vectors of rows sorted by ``did``, keeping at most one batch and one partial document in memory."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        dids, row_doc_indices = np.unique(rows["did"].to_numpy(), return_inverse=True)
        entry_doc_indices = np.repeat(
            row_doc_indices, rows["term_ids"].value_lengths().to_numpy()
        )
        entries = (
            rows[name].flatten().to_numpy() for name in ("term_ids", "term_counts")
        )
        merged = pa.record_batch(
            {
                "did": dids,
                **build_count_vectors(len(dids), entry_doc_indices, *entries),
            },
            schema=batch.schema,
        )
        carryover = [merged[-1:]]
        yield merged[:-1]
    yield from carryover


def _merge_vectors(vectors: DataFrame, *salt: Column) -> DataFrame:
    """Repartition and sum the vectors per ``did`` in each partition. Whole vectors are shuffled, not their entries."""
    rows = (
        vectors.repartition("did", *salt)
        .select("did", "term_ids", "term_counts")
        .sortWithinPartitions("did")
    )
    return map_batches(rows, _sum_sorted_vectors, rows.schema)


def _tree_merge_vectors(vectors: DataFrame, n_buckets: int) -> DataFrame:
    """Salt each id's lines across partitions, then merge the partial sums about ``MERGE_FAN_IN`` at a time."""
    partial_sums = _merge_vectors(
        vectors, F.pmod(F.xxhash64("line_id"), F.lit(n_buckets))
    )
    n_buckets = min(
        n_buckets, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    while (n_buckets := math.ceil(n_buckets / MERGE_FAN_IN)) > 1:
        partial_sums = _merge_vectors(
            partial_sums, F.pmod(F.xxhash64("term_counts"), F.lit(n_buckets))
        )
    return _merge_vectors(partial_sums)
