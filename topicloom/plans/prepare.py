"""Build a corpus from raw text: quarantine invalid lines, select the vocabulary and vectorize each document.

The text is read twice, once for the vocabulary and once for the vectors. That is cheaper than caching
its tokens, and neither pass shuffles text. An id-only count runs alongside the first pass to detect skewed ids.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.lines import REJECT_REASONS, parse_valid_document_id
from topicloom.functions.text import Tokenizer
from topicloom.functions.vectors import has_terms, sum_term_counts
from topicloom.operators.corpus import rejected_lines, valid_lines
from topicloom.operators.vectorize import SkewedIds, Vectorizer
from topicloom.operators.vocabulary import choose_vocabulary, count_terms
from topicloom.runtime import (
    Materializer,
    checkpoint,
    run_concurrently,
    materialize_with_metrics,
)
from topicloom.settings import DEFAULT_VOCAB_SIZE
from topicloom.sources.files import (
    REPORT_FILE,
    publish_json,
    overwrite_table,
    store_table,
)

log = logging.getLogger(__name__)


class CorpusTotals(NamedTuple):
    """Size metrics of a training set. ``n_docs`` includes ``empty_docs``, which have no vocabulary terms."""

    n_docs: int
    empty_docs: int
    vocab_size: int
    doc_term_pairs: int
    known_tokens: int


def _vector_totals() -> dict[str, Column]:
    return {
        "n_docs": F.count("*"),
        "empty_docs": F.count_if(~has_terms()),
        "doc_term_pairs": F.sum(F.size("term_ids")),
        "known_tokens": F.sum(sum_term_counts()),
    }


@dataclass(frozen=True)
class Corpus:
    """Vectorized documents, materialized once and ready for training.

    Attributes:
        vectors: A unique key such as ``did``, followed by ``term_ids`` and ``term_counts``.
            Documents with no vocabulary terms have empty arrays.
        vectorizer: Holds the vocabulary and vectorizes new texts against it.
        tokenizer: The tokenizer used to split the texts.
        totals: Size metrics of the corpus.
    """

    vectors: DataFrame
    vectorizer: Vectorizer
    tokenizer: Tokenizer
    totals: CorpusTotals

    @classmethod
    def of(
        cls,
        vectors: DataFrame,
        vectorizer: Vectorizer,
        tokenizer: Tokenizer,
        store: Materializer = checkpoint,
    ) -> Corpus:
        """Materialize the vectors produced by ``vectorizer`` and compute their totals."""
        materialized, totals = materialize_with_metrics(
            vectors.drop("unknown_tokens"), store, **_vector_totals()
        )
        return cls(
            materialized,
            vectorizer,
            tokenizer,
            CorpusTotals(vocab_size=vectorizer.n_terms, **totals),
        )

    @property
    def key(self) -> str:
        """The column that identifies a document."""
        return self.vectors.columns[0]

    @property
    def vocabulary(self) -> DataFrame:
        """The vocabulary, with columns ``term_id``, ``term`` and ``freq``."""
        return self.vectorizer.vocabulary


def quarantine(raw_lines: DataFrame, path: str) -> tuple[DataFrame, dict[str, int]]:
    """Write invalid lines with their reject reasons; return the written table and the line count per reason.

    The counts are also saved as ``_report.json`` in the table's directory.
    """
    count_exprs = {
        reason: F.count_if(F.col("reason") == reason) for reason in REJECT_REASONS
    }
    rejects, reject_counts = materialize_with_metrics(
        rejected_lines(raw_lines), partial(store_table, path=path), **count_exprs
    )
    publish_json(raw_lines.sparkSession, f"{path}/{REPORT_FILE}", reject_counts)
    log.info("quarantined lines in %s: %s", path, reject_counts)
    return rejects, reject_counts


def _fit_vectorizer(
    texts: DataFrame, stop_words: DataFrame, vocab_size: int
) -> Vectorizer:
    return Vectorizer(choose_vocabulary(count_terms(texts, stop_words), vocab_size))


def _document_vectors(
    raw_lines: DataFrame, stop_words: DataFrame, vocab_size: int
) -> tuple[DataFrame, Vectorizer]:
    lines = valid_lines(raw_lines)
    fit_vectorizer = partial(_fit_vectorizer, lines, stop_words, vocab_size)
    vectorizer, skewed_ids = run_concurrently(
        lines.sparkSession, fit_vectorizer, partial(SkewedIds.of, lines)
    )
    return vectorizer.documents(lines, skewed_ids), vectorizer


def corpus_from_documents(
    documents: DataFrame, stop_words: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE
) -> Corpus:
    """Build a corpus from a table of ``did`` and ``content`` with one row per document."""
    vectorizer = _fit_vectorizer(documents, stop_words, vocab_size)
    vectors = vectorizer.transform(
        documents.select("did", "content"), Tokenizer.WHITESPACE
    )
    return Corpus.of(vectors, vectorizer, Tokenizer.WHITESPACE)


def corpus_from_lines(
    raw_lines: DataFrame,
    stop_words: DataFrame,
    vocab_size: int = DEFAULT_VOCAB_SIZE,
    store: Materializer = checkpoint,
) -> Corpus:
    """Build a corpus from ``line_id`` and ``raw_line`` rows. Valid lines that share a document id are merged."""
    return Corpus.of(
        *_document_vectors(raw_lines, stop_words, vocab_size),
        Tokenizer.WHITESPACE,
        store,
    )


def prepare_corpus(
    raw_lines: DataFrame, stop_words: DataFrame, vocab_size: int, output_dir: str
) -> Corpus:
    """Write the ``vectors``, ``vocabulary`` and ``rejects`` tables under ``output_dir``.

    The :class:`CorpusTotals` are written to ``vectors/_report.json``.
    """

    def write_corpus() -> Corpus:
        corpus = corpus_from_lines(
            raw_lines,
            stop_words,
            vocab_size,
            partial(store_table, path=f"{output_dir}/vectors"),
        )
        overwrite_table(corpus.vocabulary, f"{output_dir}/vocabulary")
        publish_json(
            raw_lines.sparkSession,
            f"{output_dir}/vectors/{REPORT_FILE}",
            corpus.totals._asdict(),
        )
        log.info("prepared %s in %s", corpus.totals, output_dir)
        return corpus

    return run_concurrently(
        raw_lines.sparkSession,
        write_corpus,
        lambda: quarantine(raw_lines, f"{output_dir}/rejects"),
    )[0]


def summarize(
    raw_lines: DataFrame, stop_words: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE
) -> DataFrame:
    """Return one row with ``n_lines``, ``valid_lines`` and the :class:`CorpusTotals`, without materializing vectors."""
    vectors, vectorizer = _document_vectors(raw_lines, stop_words, vocab_size)
    n_valid = F.count(parse_valid_document_id(F.col("raw_line")))
    metric_dfs = (
        raw_lines.agg(F.count("*").alias("n_lines"), n_valid.alias("valid_lines")),
        vectors.agg(*(total.alias(name) for name, total in _vector_totals().items())),
        vectorizer.vocabulary.agg(F.count("*").alias("vocab_size")),
    )
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    ).fillna(0)
    return metrics.agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_lines", "valid_lines", *CorpusTotals._fields)
        )
    )
