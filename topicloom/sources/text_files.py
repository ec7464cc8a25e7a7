"""Read plain-text files as one row per line or one row per file."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.errors import require
from topicloom.operators.ranking import number_rows
from topicloom.operators.stop_words import stop_word_rows
from topicloom.runtime import checkpoint
from topicloom.sources import files
from topicloom.sources.text_formats import parse_vocabulary_lines

# Maximum number of files listed in an error message.
NAMED_FILES = 20


def _input_file_path() -> Column:
    """Return the decoded input file path. Spark reports it as a URI, so ``+`` must not be decoded as a space."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files, directory trees or globs as ``line_id``, ``corpus_dir``, ``file_name`` and ``raw_line``.

    ``line_id`` is unique within a single read; it is not a line number.
    """
    require(len(paths) > 0, "name at least one path to read")
    return spark.read.text(list(paths), recursiveFileLookup=True).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.regexp_replace(_input_file_path(), "/[^/]*$", "").alias("corpus_dir"),
        F.substring_index(_input_file_path(), "/", -1).alias("file_name"),
        F.col("value").alias("raw_line"),
    )


def read_stop_words(spark: SparkSession, path: str | None) -> DataFrame:
    """Return the default stop words plus those in the text file at ``path``, if given."""
    return stop_word_rows(spark, read_lines(spark, [path]) if path else None)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory's files in name order, as ``line_no`` (1-based) and ``raw_line``."""
    lines = spark.read.text(path).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("raw_line"),
    )
    numbered_lines = number_rows(
        lines, ["file_path", "file_block_start", "position"], "line_no"
    )
    return numbered_lines.select((F.col("line_no") + 1).alias("line_no"), "raw_line")


def is_vocabulary_table(spark: SparkSession, path: str) -> bool:
    """Return whether the vocabulary at ``path`` is a Parquet table rather than text."""
    return (
        path.endswith(".parquet") or files.count_matches(spark, path, "*.parquet") > 0
    )


def read_vocabulary(spark: SparkSession, path: str, vocab_size: int) -> DataFrame:
    """Read a vocabulary from Parquet (``term``, ``term_id``) or ``term index`` text; raise if no entry is valid."""
    if is_vocabulary_table(spark, path):
        raw_entries = spark.read.schema("term string, term_id bigint").parquet(path)
        entries = raw_entries.filter(
            F.col("term").isNotNull() & F.col("term_id").between(0, vocab_size - 1)
        )
    else:
        entries = parse_vocabulary_lines(
            read_numbered_lines(spark, path).withColumn("vocab_size", F.lit(vocab_size))
        )
    vocabulary = checkpoint(entries)
    require(not vocabulary.isEmpty(), f"the vocabulary in {path} has no usable entry")
    return vocabulary


def read_whole_files(
    spark: SparkSession, folder: str, skip_hidden: bool = False
) -> DataFrame:
    """Read each file under ``folder`` as one row with ``file_path`` (relative to ``folder``) and ``content``.

    Spark can't read files or directories whose names start with ``_`` or a dot. These raise an error unless
    ``skip_hidden`` is set, in which case they are skipped.
    """
    hidden = (
        []
        if skip_hidden
        else list(islice(files.find_hidden_paths(spark, folder), NAMED_FILES))
    )
    require(
        not hidden,
        f"names that start with _ or a dot can't be read; rename or skip {', '.join(hidden)}",
    )
    relative_path = F.substring(
        _input_file_path(), len(files.qualify_path(spark, folder)) + 2, 2**31 - 1
    )
    file_path = F.coalesce(
        F.nullif(relative_path, F.lit("")),
        F.substring_index(_input_file_path(), "/", -1),
    )
    texts = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return texts.select(file_path.alias("file_path"), F.col("value").alias("content"))
