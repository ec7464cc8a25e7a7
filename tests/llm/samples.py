"""Synthetic test documents and edge-case rows that every operator must handle."""

import random

import pyarrow.parquet as pq

from topicloom.runtime import create_small_dataframe

SYLLABLES = "ba ke li mo nu pra sti vo ze the an or é ñu ßa 語".split()
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r"),
    (None, "a text without an id"),
    (None, None),
    (-4, "the same row comes twice"),
    (-4, "the same row comes twice"),
    (-4, "and its id has another text"),
    (2**62, "😀 İstanbul ǅ K \x00  　 ẞ"),
]
# Names that the operators use for intermediate columns.
CONFLICTING_COLUMN_NAMES = "doc_no doc_tag DOC_NO_ record place node root start end kind token term count source_name".split()


def generate_text(seed, n_words):
    """Generate a deterministic, seed-specific sequence of synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark, rows):
    """Create a multi-partition DataFrame with ``doc_id`` and ``text`` columns."""
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def load_sample_rows(sample_dir, table, *columns):
    """Read the given columns of a sample table as row tuples."""
    rows = pq.read_table(
        f"{sample_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def sort_rows(rows):
    """Return the rows as sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
