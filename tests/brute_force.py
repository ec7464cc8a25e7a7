"""Brute-force reference implementations that process one document at a time, independently of the library's logic."""

import re
import unicodedata
from collections import Counter, defaultdict
from dataclasses import dataclass, replace
from functools import cache, cached_property
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq

from topicloom.operators.stop_words import ENGLISH_STOP_WORDS

SPACE_AND_CONTROL_CHARS = "".join(map(chr, range(0x21)))


def parse(line):
    """Return ``(id, content)`` for a valid line, or the rejection reason for an invalid one."""
    if line is None or not re.search("[ \t][^ \t]", line):
        return "no_content"
    raw_id, content = re.split("[ \t]", line, maxsplit=1)
    raw_id = raw_id.strip(SPACE_AND_CONTROL_CHARS)
    if not re.fullmatch("[+-]?[0-9]+", raw_id) or not -(2**63) <= int(raw_id) < 2**63:
        return "bad_id"
    return (int(raw_id), content) if int(raw_id) >= 0 else "negative_id"


def whitespace_tokens(text):
    return re.findall("[^ \t\n\x0b\x0c\r]+", (text or "").lower())


def space_tokens(text):
    return [token for token in (text or "").split(" ") if token]


def word_tokens(text):
    runs = groupby(
        (text or "").lower(),
        lambda char: char == "_" or unicodedata.category(char)[0] in "LN",
    )
    return [
        word
        for word in ("".join(run) for is_word, run in runs if is_word)
        if len(word) > 1
    ]


def get_top_terms(documents, size=None):
    """Sum per-document term counts and return the top terms as ``{term: frequency}``, in term id order."""
    term_counts = Counter()
    for document in documents:
        term_counts.update(document)
    return dict(
        sorted(term_counts.items(), key=lambda entry: (-entry[1], entry[0]))[:size]
    )


def parse_vocabulary_lines(lines, size):
    fields = (
        (row["raw_line"] or "").split(" ")
        for row in sorted(lines, key=lambda row: row["line_no"])
    )
    last_index_by_term = {
        parts[0]: parts[1] for parts in fields if len(parts) > 1 and parts[0]
    }
    term_ids = {
        term: int(index)
        for term, index in last_index_by_term.items()
        if re.fullmatch("[0-9]+", index)
    }
    return {term: index for term, index in term_ids.items() if index < size}


def digamma(x):
    shifted = x + 40
    correction = (1 / (x[..., None] + np.arange(40))).sum(axis=-1)
    return (
        np.log(shifted)
        - 1 / (2 * shifted)
        - 1 / (12 * shifted**2)
        + 1 / (120 * shifted**4)
        - 1 / (252 * shifted**6)
        - correction
    )


def normalize_weights(weights):
    return weights / weights.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class ReferenceModel:
    """Reference LDA model. Each document is represented as a pair of arrays: term ids and term counts."""

    counts: np.ndarray
    vocabulary: dict
    alpha: float
    eta: float
    iterations: int = 0
    corpus_size: int = 0

    @property
    def k(self):
        return self.counts.shape[1]

    @cached_property
    def phi(self):
        return (self.counts + self.eta - 1) / (
            self.counts.sum(axis=0) + len(self.counts) * (self.eta - 1)
        )

    @cached_property
    def expected_logs(self):
        return digamma(np.maximum(self.counts, 1e-100)) - digamma(
            self.counts.sum(axis=0)
        )

    def vector(self, tokens):
        entries = sorted(
            Counter(
                self.vocabulary[token] for token in tokens if token in self.vocabulary
            ).items()
        )
        return np.array([term_id for term_id, _ in entries], int), np.array(
            [count for _, count in entries], int
        )

    def fixed_point(self, term_ids, term_counts):
        """Iterate to convergence and return a document's Dirichlet parameters and per-term topic responsibilities."""
        gamma = np.ones(self.k)
        term_log_probs = self.expected_logs[term_ids]
        term_log_probs = term_log_probs - term_log_probs.max(axis=1, keepdims=True)
        while True:
            logits = term_log_probs + digamma(gamma)
            responsibilities = normalize_weights(
                np.exp(logits - logits.max(axis=1, keepdims=True))
            )
            prev_gamma = gamma
            gamma = self.alpha + term_counts @ responsibilities
            if np.abs(gamma - prev_gamma).max() < 1e-12 * gamma.sum():
                return gamma, responsibilities

    def mixture(self, term_ids, term_counts):
        return (
            normalize_weights(self.fixed_point(term_ids, term_counts)[0])
            if len(term_ids)
            else np.zeros(self.k)
        )

    def em_pass(self, documents, doc_topic_counts):
        """Run one EM iteration and return the updated model and document-topic counts."""
        term_topic_counts = np.zeros_like(self.counts)
        new_doc_topic_counts = []
        for (term_ids, term_counts), topic_counts in zip(
            documents, doc_topic_counts, strict=True
        ):
            expected_counts = term_counts[:, None] * normalize_weights(
                self.phi[term_ids] * (topic_counts + self.alpha - 1)
            )
            term_topic_counts[term_ids] += expected_counts
            new_doc_topic_counts.append(expected_counts.sum(axis=0))
        return replace(self, counts=term_topic_counts), np.array(new_doc_topic_counts)

    def log_likelihood(self, documents, doc_topic_counts):
        mixtures = normalize_weights(doc_topic_counts + self.alpha - 1)
        return sum(
            term_counts @ np.log(self.phi[term_ids] @ mixture)
            for (term_ids, term_counts), mixture in zip(
                documents, mixtures, strict=True
            )
        )

    def online_update(self, documents):
        batch = [
            (term_ids, term_counts)
            for term_ids, term_counts in documents
            if len(term_ids)
        ]
        if not batch:
            return self
        sufficient_stats = np.zeros_like(self.counts)
        for term_ids, term_counts in batch:
            sufficient_stats[term_ids] += (
                term_counts[:, None] * self.fixed_point(term_ids, term_counts)[1]
            )
        rho = (1024 + self.iterations + 1) ** -0.51
        counts = (1 - rho) * self.counts + rho * (
            self.eta + sufficient_stats * self.corpus_size / len(batch)
        )
        return replace(self, counts=counts, iterations=self.iterations + 1)


@dataclass(frozen=True)
class ReferenceDataset:
    """The tables in a data directory, loaded as Python objects."""

    path: str

    @cache
    def rows(self, table):
        return pq.read_table(f"{self.path}/{table}.parquet").to_pylist()

    @cache
    def valid_lines(self, table):
        parsed = ((row, parse(row["raw_line"])) for row in self.rows(table))
        return [
            row | {"did": parts[0], "content": parts[1]}
            for row, parts in parsed
            if isinstance(parts, tuple)
        ]

    def new_lines(self):
        return list(
            {
                line["line_id"]: line for line in self.valid_lines("incoming_lines")
            }.values()
        )

    @cache
    def stop_words(self):
        lines = (
            re.sub(r"\A[\x00-\x20]*\|", "", row["raw_line"] or "")
            for row in self.rows("stopword_lines")
        )
        return {
            *ENGLISH_STOP_WORDS,
            *(word for line in lines for word in whitespace_tokens(line)),
        }

    def terms(self, line):
        stop_words = self.stop_words()
        return [
            token
            for token in whitespace_tokens(line["content"])
            if token not in stop_words
        ]

    @cache
    def documents(self):
        """Return the term counts of each corpus document, keyed by document id."""
        documents = defaultdict(Counter)
        for line in self.valid_lines("corpus_lines"):
            documents[line["did"]].update(self.terms(line))
        return dict(documents)

    def vocabulary(self, size=10_000):
        return get_top_terms(self.documents().values(), size)

    @cache
    def model(self, name="em_current"):
        [metadata], term_rows, vocab_lines = (
            [row for row in self.rows(table) if row["model_name"] == name]
            for table in ("saved_models", "model_terms", "vocab_lines")
        )
        return ReferenceModel(
            np.array(
                [
                    row["topic_counts"]
                    for row in sorted(term_rows, key=lambda row: row["term_index"])
                ]
            ),
            parse_vocabulary_lines(vocab_lines, metadata["vocab_size"]),
            *(
                metadata[name]
                for name in (
                    "doc_concentration",
                    "topic_concentration",
                    "iterations",
                    "corpus_size",
                )
            ),
        )

    def model_docs(self):
        """Return the ids, term vectors and topic counts of the current model's documents."""
        rows = self.rows("model_docs")
        vectors = [
            (np.array(row["term_indices"]), np.array(row["term_counts"]))
            for row in rows
        ]
        return (
            [row["did"] for row in rows],
            vectors,
            np.array([row["topic_counts"] for row in rows]),
        )

    @cache
    def mixture(self, content, name="em_current", tokenizer=space_tokens):
        return self.model(name).mixture(*self.model(name).vector(tokenizer(content)))
