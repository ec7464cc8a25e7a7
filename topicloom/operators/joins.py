"""Joins with lookup tables that are usually, but not always, small enough to broadcast."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.functions.blocks import Batches
from topicloom.runtime import checkpoint, fits_broadcast, materialize_with_metrics

# Memory overhead per lookup entry, excluding the key string.
ENTRY_BYTES = 64


class TermLookup(NamedTuple):
    """A narrow, materialized lookup table keyed by ``term``, with its size statistics."""

    table: DataFrame
    n_rows: int
    fits_broadcast: bool

    @classmethod
    def of(cls, table: DataFrame) -> TermLookup:
        """Checkpoint a table and check its estimated size against the broadcast threshold."""
        checkpointed, metrics = materialize_with_metrics(
            table, checkpoint, rows=F.count("*"), text=F.sum(F.octet_length("term"))
        )
        return cls(
            checkpointed,
            metrics["rows"],
            fits_broadcast(
                table.sparkSession, metrics["rows"] * ENTRY_BYTES + metrics["text"]
            ),
        )

    def for_join(self) -> DataFrame:
        """Return the table with a broadcast hint if it is small enough, or a sort-merge join hint otherwise."""
        return self.table.hint("broadcast" if self.fits_broadcast else "merge")


def assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Add a unique ``block_id`` to each row. The checkpoint keeps the ids stable across task retries."""
    return checkpoint(blocks.withColumn("block_id", F.monotonically_increasing_id()))


def map_with_entries(
    blocks: DataFrame,
    lookup: DataFrame,
    join_key: str,
    process_block: Callable[[pa.StructScalar, pa.Table], Batches],
    schema: StructType,
) -> DataFrame:
    """Call ``process_block(block, entries)`` per ``block_id``, with the ``lookup`` rows matching the block's ``terms``.

    Entries are sorted by ``join_key``. Terms are distinct within a block, so even the most frequent term adds
    only one row per block to the join, and the number of entries per block is bounded by the block's size.
    """
    block_terms = blocks.select(
        F.col("block_id").alias("wanted_by"), F.explode("terms").alias(join_key)
    )
    entries = block_terms.join(lookup.hint("merge"), join_key)
    arrow_schema = to_arrow_schema(schema)

    def process_cogroup(block: pa.Table, block_entries: pa.Table) -> pa.Table:
        batches = process_block(
            block.to_struct_array()[0], block_entries.sort_by(join_key)
        )
        return pa.Table.from_batches(batches).cast(arrow_schema)

    return (
        blocks.groupBy("block_id")
        .cogroup(entries.groupBy("wanted_by"))
        .applyInArrow(process_cogroup, schema)
    )
