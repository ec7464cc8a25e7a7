"""Latent Dirichlet allocation (LDA) inference routines for one block of documents.

Expectation-maximisation follows Asuncion et al., "On smoothing and inference for topic models" (2009);
the variational step follows Hoffman et al., "Online learning for latent Dirichlet allocation" (2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from topicloom.errors import ConvergenceError
from topicloom.functions.blocks import MAX_BLOCK_CELLS, Block

# Prevents counts and probabilities from being exactly zero.
EPSILON = 1e-100
# Well above the iterations normally needed to converge. The task fails if a document exceeds it.
MAX_FIXED_POINT_STEPS = 100_000
# Drop converged documents from the arrays once the active fraction falls below this threshold.
COMPACTION_THRESHOLD = 0.7
# Extrapolate unconverged documents at this interval, or less often with many topics. Each uses the largest step
# count in EXTRAPOLATION_STEPS that keeps every topic's relative change within MAX_EXTRAPOLATION_CHANGE.
LEAP_EVERY = 40
EXTRAPOLATION_STEPS = (0, *(2**power for power in range(3, 14)))
MAX_EXTRAPOLATION_CHANGE = 0.1
# Coefficients of 1/x^2, 1/x^4, ... in the asymptotic series of digamma, and the minimum x for 1e-12 accuracy.
DIGAMMA_SERIES = (1 / 12, -1 / 120, 1 / 252, -1 / 240, 1 / 132, -691 / 32760)
DIGAMMA_SERIES_FROM = 6


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute the logarithmic derivative of the gamma function for non-negative values."""
    x = np.maximum(x, EPSILON)
    result = np.zeros_like(x)
    for _ in range(DIGAMMA_SERIES_FROM - int(x.min(initial=DIGAMMA_SERIES_FROM))):
        result -= 1 / x
        x += 1
    inverse = 1 / x
    inverse_squared = inverse * inverse
    series = np.zeros_like(x)
    for coefficient in reversed(DIGAMMA_SERIES):
        series += coefficient
        series *= inverse_squared
    return result + np.log(x) - 0.5 * inverse - series


def stable_exp(log_values: np.ndarray) -> np.ndarray:
    """Exponentiate after subtracting each row's maximum to avoid underflow for rare terms."""
    return np.exp(log_values - log_values.max(axis=1, keepdims=True))


def normalize_rows(counts: np.ndarray) -> np.ndarray:
    """Normalize each row to sum to 1. All-zero rows are unchanged."""
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), EPSILON)


def term_probabilities(
    counts: np.ndarray,
    totals: np.ndarray,
    vocab_size: np.ndarray,
    smoothing: np.ndarray | float,
) -> np.ndarray:
    """Return the smoothed probability of each term (row) under each topic (column)."""
    return (counts + smoothing) / (totals + vocab_size * smoothing)


def term_affinities(
    counts: np.ndarray, totals: np.ndarray, _vocab_size: np.ndarray
) -> np.ndarray:
    """Return the variational counterpart of :func:`term_probabilities`, up to a per-term scale factor."""
    return stable_exp(digamma(counts) - digamma(totals))


def allocate_topic_counts(
    block: Block, term_weights: np.ndarray, doc_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Allocate each entry's count across topics in proportion to term weight times document weight.

    Returns the expected counts (topics x entries) and each entry's sum of weight products. That sum is the
    probability of the term in the document if both weights are probabilities.
    """
    expected_counts = np.ascontiguousarray(term_weights.T).take(block.slots, axis=1)
    expected_counts *= np.repeat(doc_weights.T, block.lengths, axis=1)
    likelihoods = expected_counts.sum(axis=0) + EPSILON
    expected_counts *= block.counts / likelihoods
    return expected_counts, likelihoods


def log_likelihoods(
    block: Block, probabilities: np.ndarray, mixtures: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood of each document under its topic mixture."""
    _, likelihoods = allocate_topic_counts(block, probabilities, mixtures)
    return block.sum_by_document(block.counts * np.log(likelihoods))


class _PaddedBatch(NamedTuple):
    """Indices, term affinities and term counts of similar-length documents, padded to the same width."""

    members: np.ndarray
    affinities: np.ndarray
    counts: np.ndarray

    def topic_counts(self, doc_weights: np.ndarray) -> np.ndarray:
        """Return each document's expected topic counts, summed over its terms."""
        scaled_counts = self.counts / (
            (self.affinities @ doc_weights[:, :, None])[:, :, 0] + EPSILON
        )
        return doc_weights * (scaled_counts[:, None, :] @ self.affinities)[:, 0, :]

    def covariances(self, doc_weights: np.ndarray) -> np.ndarray:
        """Return each document's Jacobian of :meth:`topic_counts` with respect to its log weights."""
        responsibilities = self.affinities * doc_weights[:, None, :]
        responsibilities /= responsibilities.sum(axis=2, keepdims=True) + EPSILON
        products = (responsibilities * self.counts[:, :, None]).mT @ responsibilities
        return (
            np.eye(responsibilities.shape[2]) * products.sum(axis=2, keepdims=True)
            - products
        )

    def pieces(self, chunk_size: int) -> Iterator[_PaddedBatch]:
        """Yield chunks of at most ``chunk_size`` documents."""
        for start in range(0, len(self.members), chunk_size):
            yield _PaddedBatch(*(values[start : start + chunk_size] for values in self))

    def only(self, mask: np.ndarray) -> _PaddedBatch:
        """Filter the batch using a boolean mask over all documents in the block."""
        return _PaddedBatch(*(values[mask[self.members]] for values in self))


def _extrapolate_gamma(
    documents: _PaddedBatch, gamma: np.ndarray, alpha: float
) -> np.ndarray:
    """Extrapolate ``gamma`` over many iterations, within the range where the update is approximately linear.

    The updates form a geometric series along each eigenvector. Summing it follows the iteration away from
    saddle points, whereas Newton's method would converge to them.
    """
    weights = stable_exp(digamma(gamma))
    step = alpha + documents.topic_counts(weights) - gamma
    low, high = ((gamma + EPSILON**0.5) * factor for factor in (0.9999, 1.0001))
    scales = np.sqrt((digamma(high) - digamma(low)) / (high - low))[:, :, None]
    eigenvalues, eigenvectors = np.linalg.eigh(
        scales * documents.covariances(weights) * scales.mT
    )
    log_eigenvalues = np.log(np.maximum(eigenvalues, EPSILON))[:, :, None] - EPSILON
    series = np.expm1(
        np.minimum(log_eigenvalues * EXTRAPOLATION_STEPS, -np.log(EPSILON))
    ) / np.expm1(log_eigenvalues)
    deltas = (
        eigenvectors
        @ (series * (eigenvectors.mT @ (scales * step[:, :, None])))
        / scales
    )
    within_limit = np.logical_and.accumulate(
        (np.abs(deltas) <= MAX_EXTRAPOLATION_CHANGE * gamma[:, :, None]).all(axis=1),
        axis=1,
    )
    return gamma + deltas[np.arange(len(gamma)), :, within_limit.sum(axis=1) - 1]


def variational_fixed_point(
    block: Block, affinities: np.ndarray, alpha: float, tolerance: float
) -> np.ndarray:
    """Infer each document's Dirichlet topic parameters by fixed-point iteration from uniform initial values.

    Each document converges independently, once no topic proportion changes by more than ``tolerance``, so its
    result doesn't depend on the rest of the block. Documents without terms get zeros.
    """
    k = affinities.shape[1]
    batches = [
        _PaddedBatch(doc_indices, affinities[slots], counts)
        for doc_indices, slots, counts in block.padded_groups()
    ]
    thresholds = tolerance * (alpha * k + block.sum_by_document(block.counts))
    is_active = block.lengths > 0
    gamma = np.outer(is_active, np.ones(k))
    weights = np.zeros_like(gamma)
    topic_counts = np.zeros_like(gamma)
    n_batched_docs = np.count_nonzero(is_active)
    for iteration in range(1, MAX_FIXED_POINT_STEPS + 1):
        active_indices = np.flatnonzero(is_active)
        if len(active_indices) == 0:
            return gamma
        should_extrapolate = iteration % max(LEAP_EVERY, 2 * k) == 0
        if (
            should_extrapolate
            or len(active_indices) < COMPACTION_THRESHOLD * n_batched_docs
        ):
            batches = [
                batch.only(is_active)
                for batch in batches
                if is_active[batch.members].any()
            ]
            n_batched_docs = len(active_indices)
        for batch in batches if should_extrapolate else ():
            for chunk in batch.pieces(MAX_BLOCK_CELLS // k**2 + 1):
                gamma[chunk.members] = _extrapolate_gamma(
                    chunk, gamma[chunk.members], alpha
                )
        prev_gamma = gamma[active_indices]
        weights[active_indices] = stable_exp(digamma(prev_gamma))
        for batch in batches:
            topic_counts[batch.members] = batch.topic_counts(weights[batch.members])
        gamma[active_indices] = new_gamma = alpha + topic_counts[active_indices]
        is_active[active_indices] = (
            np.abs(new_gamma - prev_gamma).max(axis=1) > thresholds[active_indices]
        )
    raise ConvergenceError(
        f"{np.count_nonzero(is_active)} documents did not settle in {MAX_FIXED_POINT_STEPS} steps"
    )
