"""Helpers for building document keys and joining operator results back to documents.

A document DataFrame has an integer ``doc_id`` and a ``text`` column. Ids may be null or duplicated, so documents
use a composite key of the id and a hash of the text. Rows with the same key get the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DOC_KEY_COLUMNS = ["doc_no", "doc_tag"]
# Sentinel for null ids, chosen so that those documents sort last.
NULL_ID_DOC_NO = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _build_key_columns() -> list[Column]:
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(NULL_ID_DOC_NO)),
        F.xxhash64(doc_id, text_or_empty()),
    ]


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY_COLUMNS``, ``doc_id`` and a non-null ``text``."""
    key_cols = (
        expr.alias(name)
        for expr, name in zip(_build_key_columns(), DOC_KEY_COLUMNS, strict=True)
    )
    return docs.select(
        *key_cols, F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _prepare_key_join(
    docs: DataFrame, results: DataFrame
) -> tuple[DataFrame, DataFrame, list[str]]:
    join_keys = [unique_column_name(docs, name) for name in DOC_KEY_COLUMNS]
    keyed_docs = docs.withColumns(
        dict(zip(join_keys, _build_key_columns(), strict=True))
    )
    return (
        keyed_docs,
        results.withColumnsRenamed(dict(zip(DOC_KEY_COLUMNS, join_keys, strict=True))),
        join_keys,
    )


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` (at most one row per document key) to ``docs``, overwriting columns of the same name."""
    docs, results, join_keys = _prepare_key_join(
        docs.drop(*(name for name in results.columns if name not in DOC_KEY_COLUMNS)),
        results,
    )
    return docs.join(results, join_keys, "left").drop(*join_keys)


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``docs`` to the document keys in ``keys`` and deterministically deduplicate to one row per key."""
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    order_col = unique_column_name(docs, "place")
    docs, keys, join_keys = _prepare_key_join(
        docs.withColumn(order_col, row_hash), keys.select(*DOC_KEY_COLUMNS)
    )
    rank = F.row_number().over(Window.partitionBy(*join_keys).orderBy(order_col))
    return (
        docs.join(keys, join_keys, "left_semi")
        .withColumn(order_col, rank)
        .filter(F.col(order_col) == 1)
        .drop(order_col, *join_keys)
    )


def expand_struct(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct's fields into top-level columns, overwriting columns of the same name."""
    temp_col = unique_column_name(docs, "record")
    docs = docs.withColumn(temp_col, struct_col)
    return docs.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in docs.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
