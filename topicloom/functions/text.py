"""Tokenizers for text columns."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s is ASCII only, so no-break and ideographic spaces stay inside tokens.
ASCII_WHITESPACE = r"\s+"
# Two or more letters, numbers or underscores.
WORD = r"[\p{L}\p{N}_]{2,}"


class Tokenizer(str, Enum):
    """A tokenization strategy. Call it on a text column to get the tokens in order; null gives an empty array.

    ``WHITESPACE`` lowercases and splits on ASCII whitespace. Use it for pre-tokenized text.
    ``SPACES`` splits on spaces only and preserves case, as used when scoring against vocabulary text files.
    ``WORDS`` lowercases and extracts words from raw text, dropping punctuation.
    """

    WHITESPACE = "whitespace"
    SPACES = "spaces"
    WORDS = "words"

    def __call__(self, text: Column | str) -> Column:
        if self is Tokenizer.WORDS:
            return F.regexp_extract_all(self._cased(text), F.lit(WORD), 0)
        return F.array_remove(
            F.split(
                self._cased(text), " " if self is Tokenizer.SPACES else ASCII_WHITESPACE
            ),
            "",
        )

    def segmented(self, text: Column | str) -> Column:
        """Return the tokens as one string, delimited by spaces for ``SPACES`` and by ASCII whitespace otherwise."""
        return (
            F.array_join(self(text), " ")
            if self is Tokenizer.WORDS
            else self._cased(text)
        )

    def _cased(self, text: Column | str) -> Column:
        text = F.coalesce(text, F.lit(""))
        return text if self is Tokenizer.SPACES else F.lower(text)
