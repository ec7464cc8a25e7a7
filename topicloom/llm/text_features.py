"""Language-agnostic document features that distinguish prose from lists, all-caps text, symbol noise and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from topicloom.llm.batches import (
    find_run_starts,
    mix_bits,
    get_utf8_buffers,
    read_machine_words,
)

# Each class defines one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "beyond_ascii": bytes(range(128, 256)),
    "blanks": b" \t",
    "line_feeds": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "separators": b"|/\\_-=",
    "symbols": b"#$%&*+@^~",
    "brackets": b"<>{}[]()",
}
WORD_FEATURES = (
    "n_words",
    "mean_word_bytes",
    "word_bytes_spread",
    "short_words",
    "long_words",
    "distinct_words",
    "word_concentration",
    "echoed_words",
    "distinct_word_triples",
    "closed_lines",
)
FEATURES = ("n_bytes", "byte_entropy", *BYTE_CLASSES, *WORD_FEATURES)
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20
HASH_BITS = np.uint64(36)


def _byte_features(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    lengths = np.diff(offsets)
    bin_ids = np.repeat(np.arange(len(lengths)) * 256, lengths) + data
    frequencies = (
        np.bincount(bin_ids, minlength=len(lengths) * 256).reshape(-1, 256)
        / np.maximum(lengths, 1)[:, None]
    )
    entropy = -(
        frequencies
        * np.log2(frequencies, out=np.zeros_like(frequencies), where=frequencies > 0)
    ).sum(axis=1)
    return [
        lengths,
        entropy,
        *(
            frequencies[:, list(byte_class)].sum(axis=1)
            for byte_class in BYTE_CLASSES.values()
        ),
    ]


def _word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_word_byte = data > ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


def _count_hashes_per_text(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count for each distinct (text, hash) pair."""
    keys = np.sort(
        text_ids.astype(np.uint64) << HASH_BITS | hashes >> (np.uint64(64) - HASH_BITS)
    )
    run_starts = find_run_starts(keys)
    return (keys[run_starts] >> HASH_BITS).astype(np.int64), np.diff(
        run_starts, append=len(keys)
    )


def _word_features(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    starts, ends = _word_bounds(data, offsets)
    n_words = np.diff(np.searchsorted(starts, offsets))
    text_ids = np.repeat(np.arange(len(n_words)), n_words)
    lengths = ends - starts

    def sum_by_text(ids: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(ids, values, len(n_words))

    def mean_per_word(ids: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return sum_by_text(ids, values) / np.maximum(n_words, 1)

    # Hash each word from its length and its first and last eight bytes.
    machine_words = read_machine_words(data, "<u8")
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    prefix_hashes = mix_bits(
        machine_words[starts] << excess_bits >> excess_bits
    ) + lengths.astype(np.uint64)
    hashes = mix_bits(
        prefix_hashes
        + (machine_words[np.maximum(ends - 8, starts)] << excess_bits >> excess_bits)
    )
    distinct_word_text_ids, counts = _count_hashes_per_text(hashes, text_ids)
    repeats_previous = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    in_same_text = text_ids[2:] == text_ids[:-2]
    trigram_hashes = mix_bits(
        hashes[:-2] * np.uint64(9) + hashes[1:-1] * np.uint64(3) + hashes[2:]
    )
    line_numbers = np.searchsorted(np.flatnonzero(data == ord("\n")), starts)
    line_ends = len(starts) - 1 - find_run_starts(text_ids[::-1], line_numbers[::-1])
    has_terminal_punct = np.isin(data[ends[line_ends] - 1], list(b'.?!"'))
    return [
        n_words,
        mean_per_word(text_ids, lengths),
        mean_per_word(text_ids, lengths**2) - mean_per_word(text_ids, lengths) ** 2,
        mean_per_word(text_ids[lengths <= SHORT_WORD_BYTES]),
        mean_per_word(text_ids[lengths >= LONG_WORD_BYTES]),
        mean_per_word(distinct_word_text_ids),
        mean_per_word(distinct_word_text_ids, counts * (counts - 1))
        / np.maximum(n_words - 1, 1),
        mean_per_word(text_ids[1:][repeats_previous]),
        (
            sum_by_text(
                _count_hashes_per_text(
                    trigram_hashes[in_same_text], text_ids[2:][in_same_text]
                )[0]
            )
            + 2
        )
        / np.maximum(n_words, 2),
        sum_by_text(text_ids[line_ends], has_terminal_punct)
        / np.maximum(sum_by_text(text_ids[line_ends]), 1),
    ]


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. All values are finite, even for empty texts."""
    data, offsets = get_utf8_buffers(texts)
    return np.column_stack(
        [*_byte_features(data, offsets), *_word_features(data, offsets)]
    ).astype(np.float32)
