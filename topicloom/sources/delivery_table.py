"""A merge-on-read Parquet table that ingests each delivery (input batch) atomically and exactly once.

Rewriting a large table for every small delivery would be too expensive, so each delivery is written as a
separate part. The merge function is applied on read and during compaction, which runs when there are too many
parts. Readers use the latest commit file, which is written last, so an interrupted merge leaves the table unchanged.
Only one writer at a time is supported. The commit log is listed once; later commits are looked up by file name.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.errors import require
from topicloom.sources import files

DEFAULT_MAX_PARTS = 8


def make_sum_merge(
    *keys: str, latest: str | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by ``keys``, takes the maximum of ``latest`` and sums the other columns."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = (name for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(
            *(
                (F.max if name == latest else F.sum)(name).alias(name)
                for name in value_cols
            )
        )

    return merge


class IncrementalTable:
    """An incrementally updated Parquet table with a configurable merge function.

    ``merge`` must return one row per key and preserve the columns. Its result must be independent of row order
    and grouping, as with sums or keeping the latest record. By default, rows are appended.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_parts: int = DEFAULT_MAX_PARTS,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._max_parts = max_parts
        self._seen_version = files.count_matches(spark, f"{path}/commits", "*.json")

    def has(self, delivery_id: str) -> bool:
        """Return whether the delivery has already been applied."""
        require(
            re.fullmatch(r"[\w-]+", delivery_id) is not None,
            f"{delivery_id!r} is no name of letters, digits and dashes",
        )
        return (
            files.exists(self._spark, self._receipt(delivery_id))
            or self._last_commit()["delivery"] == delivery_id
        )

    def version(self) -> int:
        """Return the table version, which is the number of applied deliveries."""
        return self._last_commit()["version"]

    def apply(self, delivery_id: str, df: DataFrame) -> bool:
        """Merge ``df``, which must have one row per key. Return False without writing if already applied."""
        if self.has(delivery_id):
            return False
        commit = self._last_commit()
        parts = [*commit["parts"], self._write_part(df)]
        if len(parts) > self._max_parts:
            parts = self._merge_newest(parts)
        # A commit records only its own delivery ID, so write that delivery's marker before a new commit supersedes it.
        if commit["delivery"] and not files.exists(
            self._spark, marker_path := self._receipt(commit["delivery"])
        ):
            files.publish_json(self._spark, marker_path, commit["version"])
        commit = {
            "version": commit["version"] + 1,
            "delivery": delivery_id,
            "parts": parts,
        }
        files.publish_json(self._spark, self._commit_file(commit["version"]), commit)
        return True

    def read(self) -> DataFrame:
        """Return a snapshot as of the latest commit. It remains valid while later deliveries are applied."""
        parts = self._last_commit()["parts"]
        return self._merge(self._scan(parts)) if len(parts) > 1 else self._scan(parts)

    def folders_in_use(self) -> list[str]:
        """Return the directories used by :meth:`read`. A retention job may delete the others under ``parts``."""
        return self._folders(self._last_commit()["parts"])

    def _commit_file(self, version: int) -> str:
        return f"{self._path}/commits/{version:010d}.json"

    def _receipt(self, delivery_id: str) -> str:
        return f"{self._path}/deliveries/{delivery_id}.json"

    def _last_commit(self) -> dict:
        while files.exists(self._spark, self._commit_file(self._seen_version + 1)):
            self._seen_version += 1
        if not self._seen_version:
            return {"version": 0, "delivery": None, "parts": []}
        return files.read_json(self._spark, self._commit_file(self._seen_version))

    def _folders(self, parts: list[dict]) -> list[str]:
        return [f"{self._path}/parts/{part['name']}" for part in parts]

    def _scan(self, parts: list[dict]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*self._folders(parts))

    def _write_part(self, df: DataFrame) -> dict:
        part = {"name": uuid.uuid4().hex}
        [part_dir] = self._folders([part])
        df.write.parquet(part_dir)
        return part | {"bytes": files.get_size_in_bytes(self._spark, part_dir)}

    def _merge_newest(self, parts: list[dict]) -> list[dict]:
        """Compact the newest parts into one, including an older part only if they total at least half its size."""
        start = len(parts) - 2
        while start > 0 and parts[start - 1]["bytes"] <= 2 * sum(
            part["bytes"] for part in parts[start:]
        ):
            start -= 1
        return [
            *parts[:start],
            self._write_part(self._merge(self._scan(parts[start:]))),
        ]
