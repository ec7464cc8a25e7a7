"""Bounded Levenshtein distance checks (single-character insertions, deletions and substitutions).

The bit-parallel code uses the standard notation for Myers's algorithm: ``peq`` holds per-character match masks,
``vp``/``vn`` and ``hp``/``hn`` are the positive/negative vertical and horizontal deltas, and ``d0`` marks zero
diagonal deltas.
"""

from __future__ import annotations

import numpy as np

# After a mismatch, greedy alignment searches for RESYNC_CHARS matching characters within the next RESYNC_REACH.
RESYNC_CHARS = 8
RESYNC_REACH = 64
# Number of characters the exact alignment processes before sliding its band of rows.
STRIP_CHARS = 256
WORD_BITS = 64


def _common_prefix_length(left: str, i: int, right: str, j: int) -> int:
    """Return the length of the common prefix of ``left[i:]`` and ``right[j:]``."""
    length = 0
    max_length = min(len(left) - i, len(right) - j)
    step = 256
    while step:
        if length + step <= max_length and right.startswith(
            left[i + length : i + length + step], j + length
        ):
            length += step
        else:
            step //= 2
    return length


def _aligns_quickly(left: str, right: str, limit: int) -> bool:
    """Return whether a greedy alignment needs at most ``limit`` edits. This is a fast path for most near-duplicates."""
    i = j = edits = 0
    while edits <= limit:
        prefix_length = _common_prefix_length(left, i, right, j)
        i, j = i + prefix_length, j + prefix_length
        if edits + max(len(left) - i, len(right) - j) <= limit:
            return True
        for next_i in range(i, min(i + RESYNC_REACH, len(left) - RESYNC_CHARS + 1)):
            if (
                next_j := right.find(
                    left[next_i : next_i + RESYNC_CHARS], j, j + RESYNC_REACH
                )
            ) >= 0:
                i, j, edits = next_i, next_j, edits + max(next_i - i, next_j - j)
                break
        else:
            return False
    return False


def _myers_within_limit(longer: str, shorter: str, limit: int) -> bool:
    """Check the edit distance against ``limit`` using the bit-parallel algorithm of Myers (1999).

    Exits early once the diagonal through the final cell exceeds ``limit``. Stores only the band of rows that an
    alignment within ``limit`` can reach (Ukkonen, 1985).
    """
    length_diff = distance = len(longer) - len(shorter)
    slack = (limit - length_diff) // 2
    peq: dict[str, int] = {}
    vp = vn = top = bottom = 0
    for start in range(0, len(shorter), STRIP_CHARS):
        n_dropped, new_chars = (
            max(start - slack, 0) - top,
            longer[bottom : start + STRIP_CHARS + length_diff + slack],
        )
        top, bottom, n_retained = (
            top + n_dropped,
            bottom + len(new_chars),
            bottom - top - n_dropped,
        )
        peq = {
            char: shifted
            for char, bits in peq.items()
            if (shifted := bits >> n_dropped)
        }
        for position, char in enumerate(new_chars, n_retained):
            peq[char] = peq.get(char, 0) | 1 << position
        band_mask = (1 << (bottom - top)) - 1
        vp = vp >> n_dropped | band_mask >> n_retained << n_retained
        vn = vn >> n_dropped
        for row, char in enumerate(
            shorter[start : start + STRIP_CHARS], start + length_diff - top
        ):
            eq = peq.get(char, 0)
            d0 = (((eq & vp) + vp) ^ vp) | eq | vn
            distance += not d0 >> row & 1
            if distance > limit:
                return False
            hp = (vn | (d0 | vp) ^ band_mask) << 1 | 1
            vp = ((d0 & vp) << 1 | (d0 | hp) ^ band_mask) & band_mask
            vn = d0 & hp & band_mask
    return True


def within_edits(left: str, right: str, limit: int) -> bool:
    """Return whether the Levenshtein distance is at most ``limit``.

    Narrow bands are tried first because they are enough to confirm long near-duplicates.
    """
    shorter, longer = sorted((left, right), key=len)
    if len(longer) - len(shorter) > limit:
        return False
    if _aligns_quickly(longer, shorter, limit):
        return True
    band_limit = len(longer) - len(shorter) + STRIP_CHARS
    while 4 * band_limit <= limit:
        if _myers_within_limit(longer, shorter, band_limit):
            return True
        band_limit *= 4
    return _myers_within_limit(longer, shorter, limit)


def rows_within_edits(
    longer: np.ndarray,
    shorter: np.ndarray,
    length_diffs: np.ndarray,
    limits: np.ndarray,
    few: int = 0,
) -> np.ndarray:
    """Return the indices of rows where two byte matrices are within ``limits`` edits of each other.

    The trailing ``length_diffs`` bytes in each row of ``shorter`` are ignored. The matrix width must be a multiple
    of ``WORD_BITS``. Runs Myers's algorithm one machine word at a time, vectorized across all pairs. Once at most
    ``few`` rows remain, they are returned without being fully verified.
    """
    rows = np.arange(len(longer))
    width = longer.shape[1]
    one = np.uint64(1)
    msb_shift = np.uint64(WORD_BITS - 1)
    columns = np.ascontiguousarray(shorter.T)
    hp_carry, hn_carry = np.ones_like(columns), np.zeros_like(columns)
    for top in range(0, width, WORD_BITS):
        # Store match masks in symbol-major order so that only the few symbols in use occupy the CPU cache.
        bottom = top + WORD_BITS
        pair_indices = np.arange(len(rows))
        n_pairs = np.int64(len(rows))
        peq = np.zeros(256 * n_pairs, np.uint64)
        for bit, symbols in enumerate(longer[rows, top:bottom].T):
            peq[symbols * n_pairs + pair_indices] |= np.uint64(1 << bit)
        vp = np.full(len(rows), ~np.uint64(0))
        vn = np.zeros(len(rows), np.uint64)
        lookbehind = (limits + length_diffs).max() // 2
        lookahead = (limits - length_diffs).max() // 2
        for column in range(max(top - lookbehind, 0), min(bottom + lookahead, width)):
            eq = peq.take(columns[column] * n_pairs + pair_indices)
            xv = eq | vn
            eq |= hn_carry[column]
            xh = (((eq & vp) + vp) ^ vp) | eq
            hp, hn = vn | ~(xh | vp), xh & vp
            hp_shifted = hp << one | hp_carry[column]
            hn_shifted = hn << one | hn_carry[column]
            hp_carry[column], hn_carry[column] = hp >> msb_shift, hn >> msb_shift
            vp = hn_shifted | ~(xv | hp_shifted)
            vn = hp_shifted & xv
        up_to_diagonal = np.arange(bottom)[:, None] < bottom - length_diffs
        deltas = (hp_carry[:bottom] - hn_carry[:bottom]).view(np.int8) * up_to_diagonal
        within_limit = np.flatnonzero(bottom + deltas.sum(axis=0) <= limits)
        rows = rows[within_limit]
        length_diffs = length_diffs[within_limit]
        limits = limits[within_limit]
        if len(rows) <= few:
            break
        if len(rows) < columns.shape[1]:
            columns, hp_carry, hn_carry = (
                matrix.take(within_limit, axis=1)
                for matrix in (columns, hp_carry, hn_carry)
            )
    return rows
