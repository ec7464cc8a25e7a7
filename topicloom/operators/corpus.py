"""Build documents from raw text lines: parse valid lines, reject invalid ones and resolve duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.errors import DocumentTooLargeError
from topicloom.functions import lines as line_parts

# Placeholder for a null feed or language in reports.
MISSING_NAME = "(none)"
# All lines in a stored document piece fall within one bucket of this many line ids.
LINE_ID_BUCKET_SIZE = 4096
# Spark values are limited to 2 GB, and aggregating a text adds overhead for each piece.
MAX_TEXT_BYTES = 2**31 - 2**20
PIECE_BYTES = 48


def valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid document lines, with ``raw_line`` parsed into ``did`` and ``content``."""
    line = F.col("raw_line")
    return (
        lines.filter(line_parts.has_content(line))
        .withColumns(
            {
                "did": line_parts.parse_document_id(line),
                "content": line_parts.extract_content(line),
            }
        )
        .filter(F.col("did") >= 0)
        .drop("raw_line")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, with a rejection ``reason`` added."""
    return lines.withColumn(
        "reason", line_parts.get_reject_reason(F.col("raw_line"))
    ).dropna(subset="reason")


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by ``line_id``. Rows that share a ``line_id`` are identical."""
    return lines.dropDuplicates(["line_id"])


def find_duplicate_ids(lines: DataFrame) -> DataFrame:
    """Return document ids found on multiple valid lines, with counts of lines, distinct contents and directories.

    Contents are compared by SHA-256 digest, so the text itself is never shuffled.
    """
    return (
        lines.groupBy("did")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct(F.unhex(F.sha2("content", 256))).alias("n_contents"),
            F.count_distinct("corpus_dir").alias("n_dirs"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter(F.col("n_lines") > 1)
    )


def _concat_content_in_order() -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("line_id", "content")))["content"], " "
    )


def document_pieces(lines: DataFrame) -> DataFrame:
    """Concatenate valid lines' ``content`` in ``line_id`` order per ``did`` and bucket, keeping the first ``line_id``.

    A piece never spans more than one line id bucket. Nearly every document is a single piece, while a skewed id
    that appears on a large share of all lines is split into many bounded pieces, built by many tasks.
    """
    buckets = lines.groupBy(
        "did",
        F.expr(f"line_id - pmod(line_id, {LINE_ID_BUCKET_SIZE})").alias("stretch"),
    )
    return buckets.agg(
        F.min("line_id").alias("line_id"), _concat_content_in_order().alias("content")
    ).drop("stretch")


def whole_texts(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one ``content`` per ``did``.

    Raises :class:`DocumentTooLargeError` if a document would exceed Spark's value size limit. Only consumers of
    the full text need this. Training sums count vectors instead, which are bounded by the vocabulary size.
    """
    sizes = pieces.groupBy("did").agg(
        F.sum(F.octet_length("content") + PIECE_BYTES).alias("n_bytes")
    )
    if oversized := sizes.filter(F.col("n_bytes") > MAX_TEXT_BYTES).first():
        raise DocumentTooLargeError(
            f"document {oversized.did} needs {oversized.n_bytes} bytes; read it in pieces"
        )
    return pieces.groupBy("did").agg(_concat_content_in_order().alias("content"))
