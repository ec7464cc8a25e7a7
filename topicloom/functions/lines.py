"""Column expressions for parsing document lines: an id, one space or tab, and the content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_CONTENT = "no_content"
BAD_ID = "bad_id"
NEGATIVE_ID = "negative_id"
REJECT_REASONS = (NO_CONTENT, BAD_ID, NEGATIVE_ID)

# A space or tab followed by a character that is neither.
START_OF_CONTENT = r"[ \t][^ \t]"
# An integer, optionally surrounded by control characters.
PADDED_INTEGER = r"\A[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*\z"


def _extract_first_field(line: Column) -> Column:
    return F.substring_index(F.substring_index(line, " ", 1), "\t", 1)


def parse_document_id(line: Column) -> Column:
    """Parse the field before the first space or tab as a 64-bit integer, returning null if it is invalid."""
    digits = F.regexp_extract(_extract_first_field(line), PADDED_INTEGER, 1)
    return digits.try_cast("bigint")


def extract_content(line: Column) -> Column:
    """Return everything after the first space or tab, unchanged."""
    return F.substr(line, F.length(_extract_first_field(line)) + 2)


def has_content(line: Column) -> Column:
    """Check whether anything other than spaces and tabs follows the first field. False for a null line."""
    return line.isNotNull() & line.rlike(START_OF_CONTENT)


def get_reject_reason(line: Column) -> Column:
    """Return the reason the line fails validation, or null if it is valid."""
    doc_id = parse_document_id(line)
    return (
        F.when(~has_content(line), NO_CONTENT)
        .when(doc_id.isNull(), BAD_ID)
        .when(doc_id < 0, NEGATIVE_ID)
    )


def parse_valid_document_id(line: Column) -> Column:
    """Return the document id if the line is valid, otherwise null."""
    doc_id = parse_document_id(line)
    return F.when(has_content(line) & (doc_id >= 0), doc_id)
