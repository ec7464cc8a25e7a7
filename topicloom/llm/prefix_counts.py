"""Compute the exact byte-pair encoding (BPE) token count of every prefix of a text by dynamic programming.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of its own text.
So among the pieces that end at a character, exactly one can follow the last token of the preceding prefix:

    last[i] = the piece p that ends at i and can follow last[i - len(p)]
    count[i] = count[i - len(p)] + 1

The tokenizer itself is only called on pairs of pieces, once per pair.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import cached_property, partial
from operator import sub
from typing import Any

import numpy as np
import sentencepiece

from topicloom.errors import require

SPACE_MARK = "▁"
# No piece has a space after a non-space character, so a word's prefix counts don't depend on the surrounding words.
WORDS = re.compile(" *[^ ]+| +")
# Occurs in no piece, so it stops the tokenizer's leading space from merging with the pair being tested.
BARRIER = "\n"
# A task evicts its cached results when they reach roughly this size.
MEMORY_BYTES = 96 * 2**20
ENTRY_BYTES = 100
PROBE_TEXT = "  Two  ﬁne\tlines,\nＡ \U0001f9ff unbelievably 12345 "


class _MemoDict(dict):
    """A dictionary that computes and caches missing values, so cache hits need no function call."""

    __slots__ = ("compute",)

    def __init__(self, compute: Callable[[Any], Any]) -> None:
        self.compute = compute

    def __missing__(self, key: Any) -> Any:
        self[key] = value = self.compute(key)
        return value


class _TokenizerCache:
    """Lazily populated caches for vocabulary pieces, piece pairs and words."""

    def __init__(self, model: bytes) -> None:
        self.tokenizer = tokenizer = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        special_checks = (
            tokenizer.is_byte,
            tokenizer.is_control,
            tokenizer.is_unknown,
            tokenizer.is_unused,
        )
        regular_ids = (
            piece_id
            for piece_id in range(tokenizer.vocab_size())
            if not any(check(piece_id) for check in special_checks)
        )
        self.ids = {
            tokenizer.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in regular_ids
        }
        self.beginnings = {
            piece[:length] for piece in self.ids for length in range(1, len(piece) + 1)
        }
        self.pieces = _MemoDict(
            lambda piece: (
                -len(piece),
                piece,
                _MemoDict(partial(self._can_follow, piece)),
            )
        )
        self.states = _MemoDict(self._state)
        self.words = _MemoDict(self._steps)
        self.word_bytes = self.state_bytes = 0

    def _can_follow(self, piece: str, prev_piece: str) -> bool:
        self.state_bytes += ENTRY_BYTES
        return (
            self.tokenizer.encode(BARRIER + prev_piece + piece)[-1] == self.ids[piece]
        )

    def _state(self, suffix: str) -> tuple[_MemoDict, tuple, int]:
        """Build the automaton state for ``suffix``, the longest suffix read so far that is a prefix of a piece.

        The state holds the transitions by next character, the multi-character pieces that end here (longest
        first), and the token count of the last character alone: one per byte if it is not in the vocabulary.
        """
        candidates = (suffix[start:] for start in range(len(suffix) - 1))
        pieces = tuple(
            self.pieces[candidate] for candidate in candidates if candidate in self.ids
        )
        return (
            _MemoDict(partial(self._advance, suffix)),
            pieces,
            1 if suffix[-1:] in self.ids else len(suffix[-1:].encode()),
        )

    def _advance(self, suffix: str, char: str) -> tuple[_MemoDict, tuple, int]:
        self.state_bytes += ENTRY_BYTES
        suffix += char
        while len(suffix) > 1 and suffix not in self.beginnings:
            suffix = suffix[1:]
        return self.states[suffix]

    def _steps(self, word: str) -> bytes:
        """Return the token count delta at each character of a word, packed as 32-bit integers."""
        self.word_bytes += 2 * ENTRY_BYTES + 8 * len(word)
        if self.word_bytes > MEMORY_BYTES:
            self._forget()
        transitions = self.states[""][0]
        last_pieces = [""]
        counts = [0]
        for char in word:
            transitions, pieces, n_char_tokens = transitions[char]
            for offset, piece, can_follow in pieces:
                if can_follow[last_pieces[offset]]:
                    counts.append(counts[offset] + 1)
                    last_pieces.append(piece)
                    break
            else:
                counts.append(counts[-1] + n_char_tokens)
                last_pieces.append(char)
        return array("i", map(sub, counts[1:], counts)).tobytes()

    def _forget(self) -> None:
        self.words.clear()
        self.word_bytes = 0
        if self.state_bytes > MEMORY_BYTES:
            self.states.clear()
            self.pieces.clear()
            self.state_bytes = 0


class PrefixCounter:
    """Prefix token counter for a SentencePiece BPE model with byte fallback and no normalisation."""

    def __init__(self, model: bytes) -> None:
        self.model = model

    @cached_property
    def _tables(self) -> _TokenizerCache:
        return _TokenizerCache(self.model)

    def check_model(self) -> None:
        """Raise an error if the model doesn't meet the assumptions of the recurrence."""
        tokenizer = self._tables.tokenizer
        piece_ids = self._tables.ids
        pieces_within_words = all(
            WORDS.fullmatch(piece) and BARRIER not in piece for piece in piece_ids
        )
        has_merge_ranks = all(
            tokenizer.get_score(piece_id).is_integer()
            for piece_id in piece_ids.values()
        )
        expected = [
            len(tokenizer.encode(PROBE_TEXT[:length]))
            for length in range(len(PROBE_TEXT) + 1)
        ]
        require(
            pieces_within_words
            and has_merge_ranks
            and self.table(PROBE_TEXT).tolist() == expected,
            "prefix counts need a byte-pair model with byte fallback, a leading space and no normalisation",
        )

    def table(self, text: str) -> np.ndarray:
        """Return an array whose entry i is the token count of the first i code points encoded on their own."""
        deltas = b"".join(
            map(
                self._tables.words.__getitem__,
                WORDS.findall(" " + text.replace(SPACE_MARK, " ")),
            )
        )
        counts = np.cumsum(np.frombuffer(deltas, np.int32), dtype=np.int32)
        counts[0] = 0
        return counts
