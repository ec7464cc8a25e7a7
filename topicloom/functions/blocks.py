"""Size-bounded blocks of sparse document count vectors used inside tasks, with conversion to and from Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

# Approximate number of (document, term, topic) cells per block. Bounds task memory usage.
MAX_BLOCK_CELLS = 1_000_000

Batches = Iterator[pa.RecordBatch]
BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lists_to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list. Every list must have ``width`` values."""
    return lists.flatten().to_numpy().reshape(len(lists), width)


def build_count_vectors(
    n_rows: int, row_indices: np.ndarray, term_ids: np.ndarray, counts: np.ndarray
) -> dict[str, pa.Array]:
    """Sum (row, term, count) entries into one sparse vector per row, sorted by term id."""
    stride = term_ids.max(initial=0) + 1
    keys = row_indices * stride + term_ids
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    unique_indices = order[group_starts]
    lengths = np.bincount(row_indices[unique_indices], minlength=n_rows)
    return {
        "term_ids": to_lists(term_ids[unique_indices], lengths),
        "term_counts": to_lists(np.add.reduceat(counts[order], group_starts), lengths),
    }


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch in the Arrow IPC stream format."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_bytes(value: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a record batch written by :func:`serialize_batch`."""
    return pa.ipc.open_stream(value.as_py()).read_next_batch()


def get_columns_except(batch: pa.RecordBatch, *excluded: str) -> dict[str, pa.Array]:
    """Return the batch's columns by name, omitting those in ``excluded``."""
    return {name: batch[name] for name in batch.schema.names if name not in excluded}


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


@dataclass(frozen=True)
class Block:
    """A sparse document-term matrix restricted to the terms that occur in its documents.

    Attributes:
        terms: Distinct term ids in the block, in ascending order.
        lengths: Number of entries per document. Each document's entries are contiguous.
        slots: Index into ``terms`` for each entry.
        counts: Term frequency within the document for each entry.
        columns: All other document columns.
    """

    terms: np.ndarray
    lengths: np.ndarray
    slots: np.ndarray
    counts: np.ndarray
    columns: dict[str, pa.Array]

    @classmethod
    def cut(cls, batch: pa.RecordBatch, n_topics: int) -> Iterator[Block]:
        """Split rows with ``term_ids`` and ``term_counts`` into blocks. A document is never split."""
        lengths = batch["term_ids"].value_lengths().to_numpy().astype(np.int64)
        block_ids = np.cumsum(lengths + 1) * n_topics // MAX_BLOCK_CELLS
        _, starts, sizes = np.unique(block_ids, return_index=True, return_counts=True)
        for start, size in zip(starts, sizes):
            rows = batch.slice(start, size)
            terms, slots = np.unique(
                rows["term_ids"].flatten().to_numpy(), return_inverse=True
            )
            counts = rows["term_counts"].flatten().to_numpy()
            columns = get_columns_except(rows, "term_ids", "term_counts")
            yield cls(terms, lengths[start : start + size], slots, counts, columns)

    @classmethod
    def unpack(cls, terms: pa.ListScalar, documents: pa.BinaryScalar) -> Block:
        """Deserialize a block written by :meth:`pack`."""
        batch = from_bytes(documents)
        lengths, slots, counts = (
            values.to_numpy().astype(np.int64)
            for values in (
                batch["slots"].value_lengths(),
                batch["slots"].flatten(),
                batch["counts"].flatten(),
            )
        )
        return cls(
            terms.values.to_numpy(),
            lengths,
            slots,
            counts,
            get_columns_except(batch, "slots", "counts"),
        )

    def pack(self) -> dict[str, pa.Array]:
        """Serialize the block to a single row so Spark can cache and shuffle it without decoding every document."""
        entries = {
            "slots": to_lists(_downcast(self.slots), self.lengths),
            "counts": to_lists(_downcast(self.counts), self.lengths),
        }
        documents = serialize_batch(pa.record_batch(self.columns | entries))
        return {
            "terms": matrix_to_lists(self.terms[None, :]),
            "documents": pa.array([documents]),
        }

    def vectors(self) -> dict[str, pa.Array]:
        """Reconstruct the original ``term_ids`` and ``term_counts`` columns."""
        return {
            "term_ids": to_lists(self.terms[self.slots], self.lengths),
            "term_counts": to_lists(self.counts, self.lengths),
        }

    def with_columns(self, **columns: pa.Array) -> Block:
        """Return a copy of the block with the given columns added or replaced."""
        return replace(self, columns=self.columns | columns)

    @property
    def starts(self) -> np.ndarray:
        """The offset of each document's first entry."""
        return np.cumsum(self.lengths) - self.lengths

    def sum_by_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-entry values along the last axis, returning one row per document."""
        non_empty = self.lengths > 0
        sums = np.zeros((len(non_empty), *values.shape[:-1]), values.dtype)
        sums[non_empty] = np.add.reduceat(values, self.starts[non_empty], axis=-1).T
        return sums

    def sum_by_term(self, values: np.ndarray) -> np.ndarray:
        """Sum a topics x entries array by term into a terms x topics array."""
        return np.stack(
            [np.bincount(self.slots, row, len(self.terms)) for row in values], axis=1
        )

    def padded_groups(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Bucket non-empty documents by length and yield (document indices, padded slots, padded counts)."""
        length_buckets = np.frexp(self.lengths)[1]
        starts = self.starts
        for bucket in np.unique(length_buckets[self.lengths > 0]):
            doc_indices = np.flatnonzero(length_buckets == bucket)
            offsets = np.arange(self.lengths[doc_indices].max())
            valid_mask = offsets < self.lengths[doc_indices, None]
            entry_indices = starts[doc_indices, None] + offsets * valid_mask
            yield doc_indices, self.slots[entry_indices], self.counts[
                entry_indices
            ] * valid_mask.astype(float)
