"""Score count vectors against fixed topics. No shuffle is needed when the model is broadcast."""

from __future__ import annotations

import logging
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from topicloom.errors import require
from topicloom.functions.blocks import Block, lists_to_matrix, matrix_to_lists
from topicloom.functions.inference import (
    log_likelihoods,
    normalize_rows,
    allocate_topic_counts,
    term_affinities,
    term_probabilities,
    variational_fixed_point,
)
from topicloom.functions.text import Tokenizer
from topicloom.functions.vectors import has_terms
from topicloom.matrix.base import TopicMatrix
from topicloom.model import TopicModel
from topicloom.operators.vectorize import PendingVectors, Vectorizer

log = logging.getLogger(__name__)

# A document has converged once no topic weight changes by more than this in an iteration.
SCORING_TOLERANCE = 1e-9

MIXTURE_TYPES = {"known_tokens": LongType(), "weights": ArrayType(DoubleType())}
FIT_TYPES = {"n_tokens": LongType(), "log_likelihood": DoubleType()}


def _output_schema(
    vectors: DataFrame | PendingVectors, **output_types: DataType
) -> StructType:
    passthrough_fields = [
        field
        for field in vectors.schema
        if field.name not in ("term_ids", "term_counts", "topic_counts")
    ]
    return StructType(
        [
            *passthrough_fields,
            *(StructField(name, dtype) for name, dtype in output_types.items()),
        ]
    )


def _mixture_columns(block: Block, mixtures: np.ndarray) -> dict:
    return block.columns | {
        "known_tokens": block.sum_by_document(block.counts),
        "weights": matrix_to_lists(mixtures),
    }


def _fit_columns(block: Block, probabilities: np.ndarray, mixtures: np.ndarray) -> dict:
    doc_log_likelihoods = log_likelihoods(block, probabilities, mixtures)
    return block.columns | {
        "n_tokens": block.sum_by_document(block.counts),
        "log_likelihood": doc_log_likelihoods,
    }


class Scorer:
    """Scores documents with one model. The model is prepared lazily and cached for later calls.

    Methods that take ``vectors`` replace ``term_ids`` and ``term_counts`` with their results and pass all
    other columns through.
    """

    def __init__(self, model: TopicModel) -> None:
        self.model = model
        self._k = model.settings.k
        self._alpha = model.settings.doc_concentration
        self._to_probabilities = partial(
            term_probabilities, smoothing=model.settings.term_smoothing
        )

    @cached_property
    def _vectorizer(self) -> Vectorizer:
        return Vectorizer(self.model.vocabulary)

    @cached_property
    def _affinities(self) -> TopicMatrix:
        return self.model.topics.rescaled(term_affinities)

    @cached_property
    def _probabilities(self) -> TopicMatrix:
        return self.model.topics.rescaled(self._to_probabilities)

    @cached_property
    def _affinities_and_probabilities(self) -> TopicMatrix:
        transforms = (term_affinities, self._to_probabilities)
        return self.model.topics.rescaled(
            lambda *args: np.hstack([fn(*args) for fn in transforms]), 2 * self._k
        )

    def ready(self) -> Scorer:
        """Load the vocabulary eagerly, so that a long-running job fails fast if it can't be read."""
        log.info(
            "scoring with %d topics over %d terms", self._k, self._vectorizer.n_terms
        )
        return self

    def vectorize(
        self, texts: DataFrame, tokenizer: Tokenizer | None = None
    ) -> DataFrame:
        """Convert ``content`` to count vectors over the model's vocabulary, using the model's tokenizer by default."""
        return self._vectorizer.transform(
            texts, tokenizer or self.model.settings.tokenizer
        )

    def vectorize_pending(
        self, texts: DataFrame, tokenizer: Tokenizer | None = None
    ) -> PendingVectors:
        """Like :meth:`vectorize`, but defer counting to the Python worker that consumes the vectors."""
        return self._vectorizer.pending(
            texts, tokenizer or self.model.settings.tokenizer
        )

    def score(self, texts: DataFrame, tokenizer: Tokenizer | None = None) -> DataFrame:
        """Replace ``content`` with ``unknown_tokens``, ``known_tokens`` and the topic ``weights``."""
        return self._mixtures(self.vectorize_pending(texts, tokenizer))

    def mixtures(self, vectors: DataFrame) -> DataFrame:
        """Return ``known_tokens`` and topic ``weights`` from variational inference; empty vectors get zeros."""
        return self._mixtures(PendingVectors.of(vectors))

    def _mixtures(self, vectors: PendingVectors) -> DataFrame:
        alpha = self._alpha

        def process_block(block: Block, affinities: np.ndarray) -> dict:
            gamma = variational_fixed_point(block, affinities, alpha, SCORING_TOLERANCE)
            return _mixture_columns(block, normalize_rows(gamma))

        return self._affinities.map_blocks(
            vectors.rows,
            process_block,
            _output_schema(vectors, **MIXTURE_TYPES),
            vectors.finish,
        )

    def mixtures_with_fit(self, vectors: DataFrame | PendingVectors) -> DataFrame:
        """Like :meth:`mixtures`, but also return each document's ``log_likelihood`` under its mixture."""
        k = self._k
        alpha = self._alpha
        vectors = PendingVectors.of(vectors)

        def process_block(block: Block, stacked_matrix: np.ndarray) -> dict:
            mixtures = normalize_rows(
                variational_fixed_point(
                    block, stacked_matrix[:, :k], alpha, SCORING_TOLERANCE
                )
            )
            return _mixture_columns(block, mixtures) | {
                "log_likelihood": log_likelihoods(
                    block, stacked_matrix[:, k:], mixtures
                )
            }

        schema = _output_schema(vectors, **MIXTURE_TYPES, log_likelihood=DoubleType())
        return self._affinities_and_probabilities.map_blocks(
            vectors.rows, process_block, schema, vectors.finish
        )

    def fit_under_mixtures(self, vectors: DataFrame) -> DataFrame:
        """Compute each vector's ``n_tokens`` and ``log_likelihood`` under its existing ``weights``."""
        k = self._k

        def process_block(block: Block, probabilities: np.ndarray) -> dict:
            return _fit_columns(
                block, probabilities, lists_to_matrix(block.columns["weights"], k)
            )

        return self._probabilities.map_blocks(
            vectors, process_block, _output_schema(vectors, **FIT_TYPES)
        )

    def fold_in(self, vectors: DataFrame, passes: int) -> DataFrame:
        """Infer mixtures by running EM passes with the topics held fixed. Empty vectors are dropped.

        Unlike variational mixtures, these exclude the prior, so they are directly comparable with the
        training documents' mixtures.
        """
        require(self._alpha > 1, "folding in needs a doc_concentration above 1")
        k, alpha = self._k, self._alpha

        def process_block(block: Block, probabilities: np.ndarray) -> dict:
            doc_counts = np.zeros((len(block.lengths), k))
            for _ in range(passes):
                doc_counts = block.sum_by_document(
                    allocate_topic_counts(
                        block, probabilities, doc_counts + (alpha - 1)
                    )[0]
                )
            return _mixture_columns(block, normalize_rows(doc_counts))

        schema = _output_schema(vectors, **MIXTURE_TYPES)
        return self._probabilities.map_blocks(
            vectors.filter(has_terms()), process_block, schema
        )

    def training_fit(self, **extra_cols: Column) -> DataFrame:
        """Return ``n_tokens``, ``log_likelihood`` and any ``extra_cols`` for each training document of an EM model."""
        k = self._k
        alpha = self._alpha
        documents = self.model.training_documents().withColumns(extra_cols)

        def process_block(block: Block, probabilities: np.ndarray) -> dict:
            mixtures = normalize_rows(
                lists_to_matrix(block.columns["topic_counts"], k) + (alpha - 1)
            )
            return _fit_columns(block, probabilities, mixtures)

        return self._probabilities.map_blocks(
            documents, process_block, _output_schema(documents, **FIT_TYPES)
        )

    def term_assignments(self) -> DataFrame:
        """Return count ``n``, most likely ``topic`` and ``topic_share`` per training document and ``term_id``."""
        k = self._k
        alpha = self._alpha
        documents = self.model.training_documents()

        def process_block(block: Block, probabilities: np.ndarray) -> dict:
            doc_counts = lists_to_matrix(block.columns["topic_counts"], k)
            allocated_counts, _ = allocate_topic_counts(
                block, probabilities, doc_counts + (alpha - 1)
            )
            doc_indices = np.repeat(np.arange(len(doc_counts)), block.lengths)
            key_cols = {
                name: column.take(doc_indices)
                for name, column in block.columns.items()
                if name != "topic_counts"
            }
            return key_cols | {
                "term_id": block.terms[block.slots],
                "n": block.counts,
                "topic": allocated_counts.argmax(axis=0).astype(np.int32),
                "topic_share": allocated_counts.max(axis=0) / block.counts,
            }

        output_types = {
            "term_id": LongType(),
            "n": LongType(),
            "topic": IntegerType(),
            "topic_share": DoubleType(),
        }
        return self._probabilities.map_blocks(
            documents, process_block, _output_schema(documents, **output_types)
        )
