"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Uses the algorithm of Bauer, Cox and Rosone (2013), with the LCP extension of Cox, Garofalo, Rosone and
Sciortino (2016). Strings are processed column by column, from last to first. Each step inserts one suffix per
string: it reads the partial BWT sequentially from a spill file and writes the extended BWT for the next step.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
from pyarrow import fs

# Maps Hadoop URI schemes to their PyArrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class StepSpillFiles:
    """Manages the spill file that passes arrays between steps, stored in a dedicated directory."""

    def __init__(self, filesystem: fs.FileSystem, spill_dir: str) -> None:
        self.filesystem = filesystem
        self.path = f"{spill_dir}/partial-transform"
        self.layout: list[tuple[np.dtype, int]] = []

    def write(self, *arrays: np.ndarray) -> None:
        """Write the arrays sequentially to the spill file."""
        self.layout = [(array.dtype, array.nbytes) for array in arrays]
        with self.filesystem.open_output_stream(self.path, compression=None) as stream:
            for array in arrays:
                stream.write(array)

    def take(self) -> list[np.ndarray]:
        """Read the arrays back and delete the spill file."""
        with self.filesystem.open_input_stream(self.path, compression=None) as stream:
            arrays = [
                np.frombuffer(stream.read_buffer(n_bytes), dtype)
                for dtype, n_bytes in self.layout
            ]
        self.filesystem.delete_file(self.path)
        return arrays


def to_arrow_uri(path: str) -> str:
    """Convert an unescaped Spark path to a percent-encoded URI for PyArrow."""
    match = re.fullmatch(
        r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(.*)", path, re.DOTALL
    )
    if match is None:
        return Path(path).absolute().as_uri()
    scheme, authority, uri_path = match.groups("")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(uri_path)}"


@contextmanager
def step_files(parent: str) -> Iterator[StepSpillFiles]:
    """Yield spill files in a new directory under ``parent``, deleted on exit. Each task attempt gets its own."""
    filesystem, path = fs.FileSystem.from_uri(to_arrow_uri(parent))
    spill_dir = f"{path}/transform-{uuid.uuid4().hex}"
    filesystem.create_dir(spill_dir)
    try:
        yield StepSpillFiles(filesystem, spill_dir)
    finally:
        filesystem.delete_dir(spill_dir)


class SuffixArray(NamedTuple):
    """All suffixes of a collection in ascending order, empty suffixes first. Ties are broken by source string."""

    # BWT: the symbol preceding each suffix, or 0 if the suffix is the full string.
    transform: np.ndarray
    # LCP array: the common prefix length of each suffix and its predecessor, up to the cap.
    common: np.ndarray
    # Start offset of each suffix in the concatenated data.
    starts: np.ndarray
    # Index of each suffix's source string.
    strings: np.ndarray


def _range_minima(
    values: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[lower + 1 : upper + 1]`` for each pair of bounds."""
    minima = values[upper]
    wide_ranges = np.flatnonzero(upper - lower > 1)
    # Sort descending so the gaps between ranges are empty and reduceat does not scan them.
    wide_ranges = wide_ranges[np.argsort(lower[wide_ranges])[::-1]]
    bounds = np.column_stack([lower[wide_ranges] + 1, upper[wide_ranges]]).ravel()
    minima[wide_ranges] = np.minimum(
        minima[wide_ranges], np.minimum.reduceat(values, bounds)[::2]
    )
    return minima


def _extend_lcp(
    bwt: np.ndarray,
    lcp: np.ndarray,
    symbol_order: np.ndarray,
    ranks: np.ndarray,
    max_lcp: int,
) -> np.ndarray:
    """Return the LCPs of the non-empty suffixes at ``ranks``: their tails' LCP plus 1, or 0 if first symbols differ."""
    tail_rows = symbol_order[ranks]
    prev_tail_rows = symbol_order[ranks - 1]
    matches = np.flatnonzero((bwt[tail_rows] == bwt[prev_tail_rows]) & (ranks > 0))
    new_lcp = np.zeros(len(ranks), lcp.dtype)
    new_lcp[matches] = (
        np.minimum(
            _range_minima(lcp, prev_tail_rows[matches], tail_rows[matches]), max_lcp - 1
        )
        + 1
    )
    return new_lcp


def _insert_column(
    spill_files: StepSpillFiles,
    rows: np.ndarray,
    string_ids: np.ndarray,
    prev_symbols: np.ndarray,
    max_lcp: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Insert each string's next longer suffix, given the ascending ``rows`` of the current longest suffixes.

    ``prev_symbols`` holds the symbol preceding each string's new suffix. Strings not yet in ``string_ids`` start
    with their empty suffix. Returns the new suffixes' rows, in ascending order, and their string ids.
    """
    bwt, lcp = spill_files.take()
    symbol_order = np.argsort(bwt, kind="stable")
    is_latest = np.zeros(len(bwt), bool)
    is_latest[rows] = True
    ranks = np.flatnonzero(is_latest.take(symbol_order, mode="wrap"))
    new_string_ids = np.arange(len(string_ids), len(prev_symbols))
    string_ids = np.concatenate(
        [new_string_ids, string_ids[np.argsort(bwt[rows], kind="stable")]]
    )
    rows = np.concatenate([new_string_ids, len(prev_symbols) + ranks])

    is_existing = np.ones(len(bwt) + len(prev_symbols), bool)
    is_existing[rows] = False
    new_bwt = np.empty(len(is_existing), bwt.dtype)
    new_lcp = np.zeros(len(is_existing), lcp.dtype)
    new_bwt[is_existing], new_lcp[is_existing] = bwt, lcp
    new_bwt[rows] = prev_symbols[string_ids]
    changed_ranks = np.concatenate([ranks, ranks[ranks + 1 < len(bwt)] + 1])
    new_lcp[len(prev_symbols) + changed_ranks] = _extend_lcp(
        bwt, lcp, symbol_order, changed_ranks, max_lcp
    )
    spill_files.write(new_bwt, new_lcp)
    return rows, string_ids


def _recover_suffix_positions(
    bwt: np.ndarray, full_string_rows: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Recover each suffix's string id and length by following the LF mapping from empty suffixes to full strings."""
    proper_suffix_rows = np.delete(np.arange(len(bwt)), full_string_rows)
    lf_mapping, string_ids, suffix_lengths = np.zeros((3, len(bwt)), np.int64)
    lf_mapping[
        proper_suffix_rows[np.argsort(bwt[proper_suffix_rows], kind="stable")]
    ] = np.arange(len(lengths), len(bwt))
    rows = np.arange(len(lengths))
    for length in range(lengths[0] + 1):
        rows = rows[: np.count_nonzero(lengths >= length)]
        string_ids[rows], suffix_lengths[rows] = np.arange(len(rows)), length
        rows = lf_mapping[rows]
    return string_ids, suffix_lengths


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, max_lcp: int, spill_files: StepSpillFiles
) -> SuffixArray:
    """Sort the suffixes of the strings in ``data``, delimited by ``offsets``. LCPs never cross string boundaries."""
    longest_first = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[longest_first]
    lengths = np.diff(offsets)[longest_first]
    rows = string_ids = np.zeros(0, np.int64)
    spill_files.write(np.zeros(0, data.dtype), np.zeros(0, np.min_scalar_type(max_lcp)))
    for column in range(lengths[0], -1, -1):
        active_starts = starts[: np.count_nonzero(lengths >= column)]
        prev_symbols = (
            data[active_starts + column - 1]
            if column
            else np.zeros(len(active_starts), data.dtype)
        )
        rows, string_ids = _insert_column(
            spill_files, rows, string_ids, prev_symbols, max_lcp
        )
    bwt, lcp = spill_files.take()
    string_ids, suffix_lengths = _recover_suffix_positions(bwt, rows, lengths)
    return SuffixArray(
        bwt,
        lcp,
        (starts + lengths)[string_ids] - suffix_lengths,
        longest_first[string_ids],
    )
