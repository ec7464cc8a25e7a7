"""64-bit SimHash fingerprints and exact Hamming distance search."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.errors import require
from topicloom.llm.batches import groups, mix_bits
from topicloom.llm.storage import broadcast_if_small, stored
from topicloom.runtime import map_batches

BITS = 64
MAX_RADIUS = 12
# Sized so that the pairwise XOR of two tiles fits in the CPU cache.
TILE_ROWS = 256
# Target bucket size, used to choose the key length. Buckets over twice this size are split into parts.
BUCKET_ROWS = 4096
# Up to this many parts, comparing all pairs of parts is cheaper than a second pass.
MAX_ALL_PAIRS_PARTS = 8
# A key with more rows than this is a hot key, with too many pairs to enumerate.
CROWD_ROWS = 256
BUCKET_KEY_COLUMNS = ["mask_no", "bucket"]
LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
MAX_BYTE = 255

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]
# Takes rows and the results so far. Returns the rows with a ``label`` column, and results that make any further
# comparison of rows with the same label redundant. Null labels never match.
ResolveRows = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each run of ``counts`` hashes, or zero for an empty run.

    Each addition counts eight bit positions in separate byte lanes. Runs are chunked so that no lane overflows.
    """
    fingerprints = np.zeros(len(counts), np.uint64)
    non_empty = counts > 0
    if not non_empty.any():
        return fingerprints
    counts = counts[non_empty]
    n_chunks = -(-counts // MAX_BYTE)
    first_chunk = np.cumsum(n_chunks) - n_chunks
    starts = np.repeat(np.cumsum(counts) - counts - first_chunk * MAX_BYTE, n_chunks)
    starts += np.arange(len(starts)) * MAX_BYTE
    bit_counts = np.empty((len(starts), 8, 8), np.uint8)
    for bit in range(8):
        lanes = hashes >> np.uint64(bit)
        lanes &= LOW_BIT_OF_EACH_BYTE
        bit_counts[:, :, bit] = (
            np.add.reduceat(lanes, starts).view(np.uint8).reshape(-1, 8)
        )
    running_totals = np.cumsum(bit_counts.reshape(-1, BITS), axis=0, dtype=np.int32)[
        first_chunk + n_chunks - 1
    ]
    majority = (
        np.diff(running_totals, axis=0, prepend=np.int32(0)) > (counts // 2)[:, None]
    )
    fingerprints[non_empty] = (
        np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()
    )
    return fingerprints


def iter_candidate_tile_pairs(
    popcounts: np.ndarray, radius: int
) -> Iterator[tuple[int, int]]:
    """Yield the start offsets of tile pairs that may contain a match, given ascending ``popcounts``.

    The difference between two fingerprints' popcounts is a lower bound on their Hamming distance.
    """
    for left in range(0, len(popcounts), TILE_ROWS):
        end_row = np.searchsorted(
            popcounts,
            int(popcounts[left : left + TILE_ROWS][-1]) + radius,
            side="right",
        )
        yield from ((left, right) for right in range(left, end_row, TILE_ROWS))


def find_close_pairs(fingerprints: np.ndarray, radius: int) -> Pairs:
    """Yield the indices of each pair within Hamming distance ``radius`` exactly once, batched by tile pair."""
    fingerprints = fingerprints.view(np.uint64)
    popcounts = np.bitwise_count(fingerprints)
    order = np.argsort(popcounts, kind="stable")
    sorted_fps = fingerprints[order]
    for left, right in iter_candidate_tile_pairs(popcounts[order], radius):
        distances = np.bitwise_count(
            sorted_fps[left : left + TILE_ROWS, None]
            ^ sorted_fps[right : right + TILE_ROWS]
        )
        if len(matches := np.flatnonzero(distances <= radius)):
            rows = left + matches // distances.shape[1]
            columns = right + matches % distances.shape[1]
            if (upper_triangle := rows < columns).any():
                yield order[rows[upper_triangle]], order[columns[upper_triangle]]


def find_pairs_in_groups(
    fingerprints: np.ndarray,
    group_ids: np.ndarray,
    radius: int,
    set_aside: Callable[[np.ndarray], None] | None = None,
) -> Pairs:
    """Yield the indices of each same-group pair within ``radius`` bits once, using an in-memory pigeonhole join.

    Blocks are interleaved so that they span the contiguous bit ranges that group members already share.
    If given, ``set_aside`` is called with the row indices of each hot key and must handle the pairs among them.
    """
    fingerprints, row_bits = fingerprints.view(np.uint64), np.uint64(
        len(fingerprints).bit_length()
    )
    blocks = np.array(
        [
            sum(1 << bit for bit in range(i, BITS, radius + 1))
            for i in range(radius + 1)
        ],
        np.uint64,
    )
    seeds = mix_bits(group_ids.astype(np.uint64))
    rows = np.arange(len(fingerprints), dtype=np.uint64)
    for block_index, block in enumerate(blocks):
        entries = np.sort(
            mix_bits(seeds + (fingerprints & block)) >> row_bits << row_bits | rows
        )
        keys = np.append(entries >> row_bits, ~np.uint64(0))
        order = (entries - (keys[:-1] << row_bits)).view(np.int64)
        same_key_as_next = keys[1:] == keys[:-1]
        if set_aside:
            for hot_key in np.unique(
                keys[CROWD_ROWS:][keys[CROWD_ROWS:] == keys[:-CROWD_ROWS]]
            ):
                hot_range = slice(
                    np.searchsorted(keys, hot_key),
                    np.searchsorted(keys, hot_key, side="right"),
                )
                same_key_as_next[hot_range] = False
                set_aside(order[hot_range])
        sorted_fps = fingerprints[order]
        starts = np.flatnonzero(same_key_as_next)
        offset = 1
        while len(starts):
            diff_bits = sorted_fps[starts] ^ sorted_fps[starts + offset]
            matches = np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
            new_matches = starts[
                matches[(diff_bits[matches, None] & blocks[:block_index]).all(axis=1)]
            ]
            left = order[new_matches]
            right = order[new_matches + offset]
            if (same_group := group_ids[left] == group_ids[right]).any():
                yield left[same_group], right[same_group]
            offset += 1
            starts = starts[keys[starts + offset] == keys[starts]]


def find_pairs_across_labels(
    fingerprints: np.ndarray, indices: np.ndarray, labels: np.ndarray, radius: int
) -> Pairs:
    """Yield pairs of ``indices`` within ``radius`` bits whose ``labels`` differ, while the caller merges labels.

    Rows are visited in order of distance from their centroid. Rows that already share the first row's label are
    skipped, since every row with another label is compared against all rows. Unmerged pairs may be yielded twice.
    """
    fingerprints = fingerprints.view(np.uint64)
    centroid = majority_bits(fingerprints[indices], np.array([len(indices)]))
    indices = indices[
        np.argsort(np.bitwise_count(fingerprints[indices] ^ centroid), kind="stable")
    ]
    sorted_fps = fingerprints[indices]
    pivot = indices[0]
    for row in [pivot, *indices[labels[indices] != labels[pivot]]]:
        if row != pivot and labels[row] == labels[pivot]:
            continue
        matches = indices[np.bitwise_count(sorted_fps ^ fingerprints[row]) <= radius]
        batch_size = 1
        while len(matches := matches[labels[matches] != labels[row]]):
            batch = matches[:batch_size]
            matches = matches[batch_size:]
            batch_size = 4 * batch_size
            yield np.full(len(batch), row), batch


def compute_key_bits(n_fingerprints: int, bucket_rows: int) -> int:
    """Return the key length that splits uniformly distributed fingerprints into buckets of at most ``bucket_rows``."""
    require(bucket_rows > 0, "bucket_rows must be positive")
    return math.ceil(math.log2(max(n_fingerprints / bucket_rows, 1)))


def build_pigeonhole_masks(radius: int, key_bits: int) -> list[int]:
    """Build signed masks of ``key_bits`` bits so that fingerprints within ``radius`` bits match under at least one.

    The bits are split into blocks, at most ``radius`` of which can differ. Each combination of the remaining
    blocks gets a mask. Uses the fewest blocks that produce keys of the requested length.
    """
    require(
        0 <= radius <= MAX_RADIUS, f"the bit distance must be from 0 to {MAX_RADIUS}"
    )
    for n_blocks in range(radius + 1, BITS + 1):
        blocks = np.array_split(np.arange(BITS), n_blocks)
        if sum(map(len, blocks[radius:])) >= key_bits:
            break
    keys = (
        np.concatenate(subset)[:key_bits]
        for subset in combinations(blocks, n_blocks - radius)
    )
    return list(dict.fromkeys(int(np.bitwise_or.reduce(1 << bits)) for bits in keys))


def explode_by_mask(rows: DataFrame, masks: Sequence[int]) -> DataFrame:
    """Replicate each row once per mask, adding the mask index as ``mask_no``."""
    return rows.withColumn("mask_no", F.explode(F.lit(list(range(len(masks))))))


def _explode_part_pairs(rows: DataFrame, partner_parts: Column) -> DataFrame:
    """Replicate each row for every other part in ``partner_parts``, adding the part pair id as ``meeting``.

    Rows in unsplit buckets appear once, with a null ``meeting``.
    """
    pair_cols = ["part", "partner"]
    rows = rows.withColumn(
        "partner", F.explode_outer(F.array_remove(partner_parts, F.col("part")))
    )
    return rows.withColumn(
        "meeting", F.least(*pair_cols) * F.col("parts") + F.greatest(*pair_cols)
    )


def _assign_initial_part_pairs(
    rows: DataFrame, skewed_buckets: DataFrame, use_ring: Column
) -> DataFrame:
    """Salt skewed buckets into parts and pair each with all others, or only its ring neighbours if ``use_ring``."""
    part, parts = F.col("part"), F.col("parts")
    ring_neighbours = F.array(F.pmod(part - 1, parts), F.pmod(part + 1, parts))
    salted = rows.join(skewed_buckets, BUCKET_KEY_COLUMNS, "left").withColumn(
        "part", F.pmod(F.xxhash64("node"), parts)
    )
    return _explode_part_pairs(
        salted,
        F.when(use_ring, ring_neighbours).otherwise(F.sequence(F.lit(0), parts - 1)),
    )


def _remaining_meetings(rows: DataFrame, part_rows: int) -> DataFrame:
    """Assign second-pass part pairs covering all row pairs in a bucket except those within its most common ``label``.

    Rows with that label go in the bucket's last parts, which are paired only with the preceding ``open_parts``.
    """
    label_sizes = rows.groupBy(*BUCKET_KEY_COLUMNS, "label").agg(
        F.sum("weight").alias("size")
    )
    most_common = F.max(F.when(F.col("label").isNotNull(), F.struct("size", "label")))
    resolved_size = F.zeroifnull(most_common["size"])
    n_open_parts = F.ceil((F.sum("size") - resolved_size) / part_rows)
    bucket_splits = label_sizes.groupBy(*BUCKET_KEY_COLUMNS).agg(
        most_common["label"].alias("settled_label"),
        n_open_parts.alias("open_parts"),
        (n_open_parts + F.ceil(resolved_size / part_rows)).alias("parts"),
    )
    parts = F.col("parts")
    open_parts = F.col("open_parts")
    node_hash = F.xxhash64("node")
    is_resolved = F.col("label") == F.col("settled_label")
    part = F.when(
        is_resolved, open_parts + F.pmod(node_hash, parts - open_parts)
    ).otherwise(F.pmod(node_hash, open_parts))
    salted = rows.join(
        broadcast_if_small(bucket_splits.filter(open_parts > 0)), BUCKET_KEY_COLUMNS
    ).withColumn("part", part)
    return _explode_part_pairs(
        salted,
        F.sequence(F.lit(0), F.when(is_resolved, open_parts).otherwise(parts) - 1),
    )


def join_buckets(
    rows: DataFrame,
    masks: Sequence[int],
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    *,
    carry: Sequence[str] = (),
    bucket_rows: int = BUCKET_ROWS,
    weight: Column | None = None,
    min_rows: int = 1,
    settle: ResolveRows | None = None,
    wave_rows: float | None = None,
) -> DataFrame:
    """Self-join ``rows`` on ``mask_no`` and the masked ``fingerprint`` without materializing a row per pair.

    ``compare`` receives a bucket's ``mask_no``, ``fingerprint`` and ``carry`` columns. Small buckets are batched to
    reach ``min_rows``, each with its own ``cell`` id. Skewed buckets are salted into parts by ``node``, and each pair
    of parts is compared in its own cell, which can run in any task. This covers all row pairs while limiting a cell
    to about four times ``bucket_rows``, with each row counted by its ``weight``.

    The cost is quadratic in a bucket's part count, which ``settle`` avoids for large near-duplicate clusters. Above
    ``MAX_ALL_PAIRS_PARTS``, parts are first compared only with their ring neighbours. ``settle`` labels the rows from
    those results, and rows with the most common label are then compared only with rows outside that label. With
    ``wave_rows``, cells run in waves of about that many rows, so only one wave's shuffle data is on disk at a time.
    """
    bucket = F.col("fingerprint").bitwiseAND(
        F.array(*(F.lit(mask).cast("bigint") for mask in masks))[F.col("mask_no")]
    )
    columns = ["mask_no", "fingerprint", *carry]
    cell_keys = [F.col("mask_no"), bucket, F.col("meeting")]

    def compare_cells(paired_rows: DataFrame) -> DataFrame:
        cells = paired_rows.select(*columns, "meeting").repartition(*cell_keys)
        cells = cells.select(
            *columns, F.xxhash64(*cell_keys).alias("cell")
        ).sortWithinPartitions("cell")
        return map_batches(
            cells,
            lambda batches: filter(
                len, map(compare, groups(batches, "cell", min_rows))
            ),
            schema,
        )

    def compare_in_waves(paired_rows: DataFrame) -> DataFrame:
        n_waves = (
            math.ceil((paired_rows.agg(F.sum("weight")).first()[0] or 0) / wave_rows)
            if wave_rows
            else 1
        )
        if n_waves <= 1:
            return compare_cells(paired_rows)
        wave = F.pmod(F.xxhash64(*cell_keys), F.lit(n_waves))
        return reduce(
            DataFrame.unionByName,
            (
                stored(compare_cells(paired_rows.filter(wave == i)))
                for i in range(n_waves)
            ),
        )

    rows = rows.withColumns(
        {"bucket": bucket, "weight": F.lit(1) if weight is None else weight}
    )
    part_rows = 2 * bucket_rows
    part_counts = rows.groupBy(*BUCKET_KEY_COLUMNS).agg(
        F.ceil(F.sum("weight") / part_rows).alias("parts")
    )
    skewed_buckets = broadcast_if_small(part_counts.filter(F.col("parts") > 1))
    use_ring = F.col("parts") > MAX_ALL_PAIRS_PARTS if settle else F.lit(False)
    results = compare_in_waves(
        _assign_initial_part_pairs(rows, skewed_buckets, use_ring)
    )
    ring_buckets = skewed_buckets.filter(use_ring)
    if ring_buckets.isEmpty():
        return results
    labelled, results = settle(
        rows.join(ring_buckets, BUCKET_KEY_COLUMNS, "left_semi"), results
    )
    return results.unionByName(
        compare_in_waves(_remaining_meetings(labelled, part_rows))
    )
