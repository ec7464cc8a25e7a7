"""Helpers for processing Arrow batches with NumPy in chunks that fit in the CPU cache."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from topicloom.llm.documents import text_or_empty

CHUNK_BYTES = 2**18


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets, including the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` bytes each. A text is never split."""
    _, offsets = get_utf8_buffers(texts)
    starts = find_run_starts(offsets[:-1] // chunk_bytes).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` for each start and count."""
    indices = np.repeat(starts + counts - np.cumsum(counts), counts)
    indices += np.arange(len(indices))
    return indices


def read_machine_words(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read the machine word at each byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,)).astype(np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply avalanche bit mixing to 64-bit values in place, using the SplitMix64 constants."""
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def map_text_chunks(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to chunks of whole texts in an Arrow UDF, treating nulls as empty strings."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [func(texts[chunk_slice]) for chunk_slice in iter_chunk_slices(texts)]
            )

    return F.arrow_udf(process_batches, result_type)(text_or_empty())


def groups(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key``, splitting at the first key boundary once ``min_rows`` rows are buffered."""
    buffer, n_buffered, last_key = [], 0, None
    for batch in filter(len, batches):
        keys, start = batch[key].to_numpy(), 0
        for boundary in find_run_starts(keys)[int(keys[0] == last_key) :].tolist():
            if n_buffered + boundary - start >= min_rows:
                yield pa.concat_batches([*buffer, batch[start:boundary]])
                buffer, n_buffered, start = [], 0, boundary
        buffer.append(batch[start:])
        n_buffered = n_buffered + len(batch) - start
        last_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)
