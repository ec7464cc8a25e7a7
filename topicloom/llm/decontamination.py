"""Detect benchmark contamination in training documents using a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.errors import require
from topicloom.llm.documents import (
    DOC_KEY_COLUMNS,
    join_results,
    bind_once,
    text_or_empty,
)
from topicloom.llm.postings import (
    build_postings,
    find_phrases,
    normalize_term,
    extract_words,
)
from topicloom.llm.spans import merge_spans
from topicloom.llm.storage import broadcast_if_small, stored

WINDOW_WORDS = 10


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each window's ``item_id``, ``terms`` and ``phrase_id``. Identical windows share a ``phrase_id``."""

    def build_sliding_windows(terms: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(terms) - window_words + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.slice(terms, start, window_words))

    terms = F.transform(
        extract_words(text_or_empty()), lambda word: normalize_term(word)
    )
    windows = benchmark.select(
        "item_id", F.explode(bind_once(terms, build_sliding_windows)).alias("terms")
    ).filter(F.size("terms") > 0)
    return windows.distinct().withColumn(
        "phrase_id", F.unhex(F.sha2(F.array_join("terms", " "), 256)).substr(1, 16)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Annotate ``docs`` with their matches against ``benchmark`` (``item_id``, ``text``).

    Adds ``n_words``, ``hit_spans`` (matched word positions), ``n_hit`` (matched word count) and sorted ``item_ids``.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. Matching
    is case-insensitive for A-Z only. Every word inside a window match counts as a hit. ``slop`` allows that many
    extra words within a match, to catch lightly padded items.

    Null and wordless texts produce no words or windows, and long texts are not truncated. Document ids may be null,
    and duplicate rows produce duplicate results. Duplicate items count once; an item with a null id still matches
    but is omitted from ``item_ids``. Other columns pass through unless a result column overwrites them. An empty
    benchmark produces no hits, and empty ``docs`` produce no rows.
    """
    require(window_words > 0, "window_words must be positive")
    windows = stored(_build_benchmark_windows(benchmark, window_words))
    postings = build_postings(docs, windows.select(F.explode("terms").alias("term")))
    matches = stored(
        find_phrases(postings, windows.select("phrase_id", "terms").distinct(), slop)
    )

    spans = matches.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    items = (
        matches.select(*DOC_KEY_COLUMNS, "phrase_id")
        .distinct()
        .join(broadcast_if_small(windows.drop("terms")), "phrase_id")
    )
    items = items.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    hits = spans.join(items, DOC_KEY_COLUMNS).select(
        *DOC_KEY_COLUMNS, merge_spans(F.col("spans")).alias("hit_spans"), "item_ids"
    )

    docs_with_counts = docs.withColumn(
        "n_words", F.size(extract_words(text_or_empty())).cast("bigint")
    )
    non_null_arrays = {
        name: F.coalesce(name, F.array()) for name in ("hit_spans", "item_ids")
    }
    n_hit = F.aggregate(
        "hit_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return (
        join_results(docs_with_counts, hits)
        .withColumns(non_null_arrays)
        .withColumn("n_hit", n_hit)
    )
