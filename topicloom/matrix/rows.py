"""Serialize document blocks and their partial sums to and from DataFrame rows.

Iterating over a few wide rows is several times faster than over one row per document, since Spark can
cache them and pass them to a task without decoding every count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from topicloom.functions.blocks import (
    Batches,
    Block,
    BatchTransform,
    from_bytes,
    matrix_to_lists,
    get_columns_except,
)
from topicloom.runtime import map_batches

PACKED_SCHEMA = "terms array<bigint>, documents binary"
# Each sweep output row holds either a packed block or a matrix of sums for its terms.
SWEEP_TYPES = {
    "terms": pa.list_(pa.int64()),
    "documents": pa.binary(),
    "sums": pa.binary(),
    "tallies": pa.list_(pa.float64()),
}
SWEEP_SCHEMA = from_arrow_schema(pa.schema(SWEEP_TYPES))


def block_of(row: pa.StructScalar) -> Block:
    """Deserialize the block in a packed row. If the row has a ``state``, its columns override the packed ones."""
    block = Block.unpack(row["terms"], row["documents"])
    return (
        block.with_columns(**get_columns_except(from_bytes(row["state"])))
        if "state" in row
        else block
    )


def iter_blocks(
    batch: pa.RecordBatch, width: int, finish: BatchTransform | None = None
) -> Iterator[Block]:
    """Iterate over the blocks in a batch of packed rows, count vectors, or rows that ``finish`` vectorizes."""
    batch = finish(batch) if finish else batch
    return (
        Block.cut(batch, width)
        if "term_ids" in batch.schema.names
        else map(block_of, batch.to_struct_array())
    )


def pack_documents(
    vectors: DataFrame, width: int, finish: BatchTransform | None = None
) -> DataFrame:
    """Pack count vectors into blocks, one row per block, sized for a matrix with ``width`` columns."""

    def pack(batches: Batches) -> Batches:
        return (
            pa.record_batch(block.pack())
            for batch in batches
            for block in iter_blocks(batch, width, finish)
        )

    return map_batches(vectors, pack, PACKED_SCHEMA)


def pack_within_ranges(
    vectors: DataFrame, width: int, boundaries: Sequence[int]
) -> DataFrame:
    """Pack vectors by ``place`` without crossing the ascending ``boundaries``. Each block gets its first ``place``."""

    def pack(batches: Batches) -> Batches:
        for batch in batches:
            for start, end in pairwise(
                np.unique([0, *np.searchsorted(batch["place"], boundaries), len(batch)])
            ):
                for block in Block.cut(batch[start:end], width):
                    yield pa.record_batch(
                        block.pack() | {"place": block.columns["place"][:1]}
                    )

    return map_batches(
        vectors.sortWithinPartitions("place"), pack, f"{PACKED_SCHEMA}, place bigint"
    )


def unpack_documents(blocks: DataFrame, schema: StructType) -> DataFrame:
    """Unpack blocks into one row per document, with the columns of ``schema``."""
    column_names = schema.fieldNames()

    def unpack(batches: Batches) -> Batches:
        for batch in batches:
            for block in map(block_of, batch.to_struct_array()):
                yield pa.record_batch(block.columns | block.vectors()).select(
                    column_names
                )

    return map_batches(blocks, unpack, schema)


def _sweep_row(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: columns.get(name, pa.nulls(1, dtype))
            for name, dtype in SWEEP_TYPES.items()
        }
    )


def block_row(block: Block) -> pa.RecordBatch:
    """Serialize a block as a sweep output row."""
    return _sweep_row(block.pack())


def sums_row(
    terms: np.ndarray, sums: np.ndarray, tallies: np.ndarray
) -> pa.RecordBatch:
    """Serialize ``terms``, their ``sums`` (one matrix row per term) and ``tallies`` as a sweep output row."""
    return _sweep_row(
        {
            "terms": matrix_to_lists(terms[None, :]),
            "sums": pa.array([sums.tobytes()]),
            "tallies": matrix_to_lists(tallies.astype(float)[None, :]),
        }
    )


def read_sums(
    batches: Batches, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Deserialize each row written by :func:`sums_row` into ``(terms, sums, tallies)``."""
    for batch in batches:
        for terms, sums, tallies in zip(
            batch["terms"], batch["sums"], batch["tallies"]
        ):
            yield terms.values.to_numpy(), np.frombuffer(sums.as_py()).reshape(
                -1, width
            ), tallies.values.to_numpy()
