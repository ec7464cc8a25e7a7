"""Validated training settings and the settings persisted with a model."""

from __future__ import annotations

import math
from dataclasses import dataclass

from topicloom.errors import require
from topicloom.functions.text import Tokenizer

EM = "em"
ONLINE = "online"
AUTO = -1
ALL_TERMS = -1
DEFAULT_VOCAB_SIZE = 10_000
DEFAULT_CHECKPOINT_INTERVAL = 10

# The learning rate for online update t is (offset + t) ** -decay.
DEFAULT_LEARNING_OFFSET = 1024.0
DEFAULT_LEARNING_DECAY = 0.51


def validate_vocab_size(size: int) -> None:
    """Validate that the vocabulary size is positive or ``ALL_TERMS``."""
    require(
        size > 0 or size == ALL_TERMS,
        f"vocab_size must be positive, or -1 for all terms, not {size}",
    )


def _normalize_algorithm_name(name: str) -> str:
    require(
        name.lower() in (EM, ONLINE), f"algorithm must be em or online, not {name!r}"
    )
    return name.lower()


@dataclass(frozen=True)
class ModelSettings:
    """Settings persisted with a model for scoring and further training."""

    algorithm: str
    k: int
    vocab_size: int
    doc_concentration: float
    topic_concentration: float
    iterations: int
    corpus_size: int
    tokenizer: Tokenizer = Tokenizer.WHITESPACE
    learning_offset: float = DEFAULT_LEARNING_OFFSET
    learning_decay: float = DEFAULT_LEARNING_DECAY

    def __post_init__(self) -> None:
        object.__setattr__(self, "algorithm", _normalize_algorithm_name(self.algorithm))
        object.__setattr__(self, "tokenizer", Tokenizer(self.tokenizer))

    @property
    def term_smoothing(self) -> float:
        """Pseudocount added when computing term probabilities. Online counts already include the prior."""
        return self.topic_concentration - 1 if self.algorithm == EM else 0.0


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters and options for a training run.

    Attributes:
        algorithm: ``em`` (expectation-maximisation) or ``online`` (variational Bayes), case-insensitive.
        k: Number of topics.
        vocab_size: Number of most frequent terms to keep, or -1 for all.
        max_iterations: Maximum number of corpus passes (EM) or mini-batches (online).
        doc_concentration: Document-topic prior (alpha), or -1 to derive it from ``k``.
        topic_concentration: Topic-term prior (eta), or -1 for the algorithm's default.
        tolerance: Stop EM early when the relative change in log-likelihood falls below this threshold.
        checkpoint_interval: Iterations between checkpoints.
        seed: Random seed that makes initialization and mini-batches reproducible regardless of input partitioning.
        batch_fraction: Fraction of documents per mini-batch. Defaults to 5% plus one document.
        learning_offset: Offset that downweights early online updates.
        learning_decay: Decay exponent of the online learning rate.
    """

    algorithm: str = EM
    k: int = 20
    vocab_size: int = DEFAULT_VOCAB_SIZE
    max_iterations: int = 10
    doc_concentration: float = 5.0
    topic_concentration: float = 5.0
    tolerance: float | None = None
    checkpoint_interval: int = DEFAULT_CHECKPOINT_INTERVAL
    seed: int = 0
    batch_fraction: float | None = None
    learning_offset: float = DEFAULT_LEARNING_OFFSET
    learning_decay: float = DEFAULT_LEARNING_DECAY

    def __post_init__(self) -> None:
        object.__setattr__(self, "algorithm", _normalize_algorithm_name(self.algorithm))
        validate_vocab_size(self.vocab_size)
        require(self.k >= 2, f"k must be at least 2, not {self.k}")
        require(self.max_iterations >= 0, "max_iterations must not be negative")
        require(self.checkpoint_interval >= 1, "checkpoint_interval must be at least 1")
        require(self.seed >= 0, "seed must not be negative")
        require(
            self.tolerance is None or 0 < self.tolerance < 1,
            "tolerance must lie between 0 and 1",
        )
        require(
            self.tolerance is None or self.algorithm == EM,
            "tolerance applies to em only",
        )
        require(
            self.batch_fraction is None or 0 < self.batch_fraction <= 1,
            "batch_fraction must lie in (0, 1]",
        )
        require(
            0 <= self.learning_offset < math.inf, "learning_offset must not be negative"
        )
        require(0 < self.learning_decay <= 1, "learning_decay must lie in (0, 1]")
        self._check_concentration("doc_concentration", self.doc_concentration)
        self._check_concentration("topic_concentration", self.topic_concentration)

    @classmethod
    def like(cls, model_settings: ModelSettings) -> TrainingSettings:
        """Create training settings from an existing model's hyperparameters, using defaults for the rest."""
        return cls(
            algorithm=model_settings.algorithm,
            k=model_settings.k,
            vocab_size=model_settings.vocab_size,
            doc_concentration=model_settings.doc_concentration,
            topic_concentration=model_settings.topic_concentration,
            learning_offset=model_settings.learning_offset,
            learning_decay=model_settings.learning_decay,
        )

    def _check_concentration(self, name: str, value: float) -> None:
        if self.algorithm == EM:
            require(
                value == AUTO or 1 < value < math.inf,
                f"{name} must be above 1 for em, or -1, not {value}",
            )
        else:
            require(
                value == AUTO or 0 <= value < math.inf,
                f"{name} must be at least 0, or -1, not {value}",
            )

    def for_corpus(
        self, vocab_size: int, corpus_size: int, tokenizer: Tokenizer
    ) -> ModelSettings:
        """Build the settings of an untrained model for the given corpus, resolving ``AUTO`` priors."""
        auto_alpha, auto_eta = (
            (50 / self.k + 1, 1.1) if self.algorithm == EM else (1 / self.k, 1 / self.k)
        )
        return ModelSettings(
            algorithm=self.algorithm,
            k=self.k,
            vocab_size=vocab_size,
            doc_concentration=(
                auto_alpha
                if self.doc_concentration == AUTO
                else float(self.doc_concentration)
            ),
            topic_concentration=(
                auto_eta
                if self.topic_concentration == AUTO
                else float(self.topic_concentration)
            ),
            iterations=0,
            corpus_size=corpus_size,
            tokenizer=tokenizer,
            learning_offset=self.learning_offset,
            learning_decay=self.learning_decay,
        )


# Settings for the standard production run.
PRODUCTION_SETTINGS = TrainingSettings(k=10, vocab_size=64_285, topic_concentration=1.1)
