"""Small-file I/O, directory listing and overwrite helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import combinations, product
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from topicloom.errors import require

TEXT = "text"
PARQUET = "parquet"
# Entries in a Spark output directory: data files, partition directories, markers and checksums.
OUTPUT_ENTRIES_GLOB = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"

# Spark readers skip these names, which include Spark's own marker and checksum files.
HIDDEN_ENTRIES_GLOB = "[_.]*"
MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")
REPORT_FILE = "_report.json"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def _build_glob(folder: str, pattern: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", folder) + "/" + pattern


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def count_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the directory entries that match a glob pattern."""
    return len(_glob_status(spark, _build_glob(folder, pattern)))


def find_last_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last matching path in lexicographic order, or None if nothing matches."""
    matches = _glob_status(spark, _build_glob(folder, pattern))
    return matches[len(matches) - 1].getPath().toString() if matches else None


def find_hidden_paths(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield the paths that Spark readers would skip, excluding markers and checksums."""
    prefix = ""
    while count_matches(spark, folder, f"{prefix}*"):
        paths = (
            status.getPath()
            for status in _glob_status(
                spark, _build_glob(folder, prefix + HIDDEN_ENTRIES_GLOB)
            )
        )
        yield from (
            path.toString()
            for path in paths
            if not MARKER_FILE_PATTERN.fullmatch(path.getName())
        )
        prefix += "*/"


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme and without a trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def _are_nested(*qualified_paths: str) -> bool:
    shorter, longer = sorted(
        (f"{path.rstrip('/')}/" for path in qualified_paths), key=len
    )
    return longer.startswith(shorter)


def paths_overlap(spark: SparkSession, path: str, other: str) -> bool:
    """Return whether two paths are equal or one contains the other."""
    return _are_nested(qualify_path(spark, path), qualify_path(spark, other))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a new, small JSON file to a staging path and then rename it, so it can serve as a completion marker."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    staging_path = spark._jvm.org.apache.hadoop.fs.Path(
        hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(staging_path, False)
    try:
        stream.write(json.dumps(value, indent=2).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
        raise FileExistsError(f"another run has already written {path}")


def publish_table(rows: DataFrame, staging_path: str, path: str) -> None:
    """Write a new table to ``staging_path`` and rename it to ``path`` so that readers never see a partial write."""
    rows.write.parquet(staging_path)
    fs, hadoop_path = _get_fs_and_path(rows.sparkSession, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(rows.sparkSession, staging_path)[1], hadoop_path
    ):
        raise FileExistsError(f"another run has already written {path}")


def _validate_overwrite_target(spark: SparkSession, path: str) -> None:
    """Allow only previous Spark output to be overwritten, to prevent data loss from a mistyped path."""
    require(bool(path), "an output path must not be empty")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        is_spark_output = count_matches(spark, path, "*") == count_matches(
            spark, path, OUTPUT_ENTRIES_GLOB
        )
        require(
            fs.getFileStatus(hadoop_path).isDirectory() and is_spark_output,
            f"{path} is no earlier output",
        )


def _create_overwrite_writer(
    rows: DataFrame, path: str, partition_by: Iterable[str]
) -> DataFrameWriter:
    _validate_overwrite_target(rows.sparkSession, path)
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def overwrite_table(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write a Parquet table, fully overwriting any previous output."""
    _create_overwrite_writer(rows, path, partition_by).parquet(path)


def store_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` with :func:`overwrite_table` and return a DataFrame that reads them back."""
    overwrite_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    paths = [path] if exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths)


def overwrite_text(lines: DataFrame, path: str, *partition_by: str) -> None:
    """Write a string column as UTF-8 text files, overwriting any previous output."""
    _create_overwrite_writer(lines, path, partition_by).text(path)


def validate_paths(
    spark: SparkSession,
    inputs: Iterable[str | None],
    outputs: Iterable[str | None],
    kept: Iterable[str | None] = (),
) -> None:
    """Fail fast on missing inputs and on outputs that overlap an input, a protected (``kept``) path or each other.

    Input globs are expanded to all matching paths.
    """
    inputs, outputs, kept = (
        [path for path in paths if path] for paths in (inputs, outputs, kept)
    )
    for path in inputs:
        require(
            exists(spark, path) or len(_glob_status(spark, path)) > 0,
            f"{path} does not exist",
        )
    expanded_inputs = [
        status.getPath().toString()
        for path in inputs
        for status in _glob_status(spark, path)
    ]
    targets, protected_paths = (
        [qualify_path(spark, path) for path in paths]
        for paths in (outputs, inputs + kept)
    )
    for output, other in (
        *combinations(targets, 2),
        *product(targets, protected_paths + expanded_inputs),
    ):
        require(not _are_nested(output, other), f"the output {output} overlaps {other}")
    for output in outputs:
        _validate_overwrite_target(spark, output)
