"""Running aggregates over incoming lines.

Each batch is aggregated independently and merged into a stored table. Aggregates are not held in streaming state,
so a line that arrives days late simply updates an existing row.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.text import Tokenizer
from topicloom.functions.times import to_utc_date, truncate_to_utc_hour
from topicloom.functions.vectors import has_terms, sum_term_counts
from topicloom.model import TopicModel
from topicloom.operators.corpus import MISSING_NAME, valid_lines
from topicloom.operators.mixtures import weight_sums
from topicloom.operators.scoring import Scorer
from topicloom.operators.stop_words import drop_stop_words
from topicloom.operators.vectorize import Vectorizer
from topicloom.operators.vocabulary import row_term_statistics
from topicloom.sources.delivery_table import IncrementalTable, make_sum_merge
from topicloom.streaming.ingest import DOCUMENT_SCHEMA
from topicloom.streaming.line_stream import LineStream


class TermCountStream(LineStream):
    """Maintains running term counts so that an up-to-date vocabulary can be built at any time."""

    SCHEMA = "term string, freq bigint, n_lines bigint, last_arrived_at timestamp"

    def __init__(self, stop_words: DataFrame, folder: str) -> None:
        super().__init__(stop_words.sparkSession, folder)
        self._stop_words = stop_words
        merge_fn = make_sum_merge("term", latest="last_arrived_at")
        self._table = IncrementalTable(
            self.spark, f"{folder}/term_counts", self.SCHEMA, merge_fn
        )

    def process(self, raw_lines: DataFrame, batch_id: int) -> None:
        counts = row_term_statistics(
            valid_lines(raw_lines), F.max("arrived_at").alias("last_arrived_at")
        )
        terms = drop_stop_words(counts, self._stop_words).withColumnRenamed(
            "n_rows", "n_lines"
        )
        self._table.apply(f"batch-{batch_id}", terms)

    def term_counts(self) -> DataFrame:
        """Return ``freq``, ``n_lines`` (lines containing the term) and ``last_arrived_at`` for each ``term``."""
        return self._table.read()


class HourlyTopicStream(LineStream):
    """Maintains topic shares per UTC hour of event time (``written_at``).

    Lines with no event time or an arrival delay above ``max_delay`` go to a separate table. Unlike a watermark,
    this check depends only on the line itself and is unaffected by batch boundaries.
    """

    SCHEMA = "window_start timestamp, topic int, n_lines bigint, weight_sum double"

    def __init__(
        self, model: TopicModel, folder: str, max_delay: timedelta = timedelta(hours=24)
    ) -> None:
        super().__init__(model.spark, folder)
        self._scorer = Scorer(model).ready()
        self._max_delay_micros = max_delay // timedelta(microseconds=1)
        self._table = IncrementalTable(
            self.spark,
            f"{folder}/hourly",
            self.SCHEMA,
            make_sum_merge("window_start", "topic"),
        )

    def process(self, raw_lines: DataFrame, batch_id: int) -> None:
        lines = valid_lines(raw_lines)
        delay_micros = F.unix_micros("arrived_at") - F.unix_micros("written_at")
        is_on_time = delay_micros.isNotNull() & (delay_micros <= self._max_delay_micros)
        window_start = truncate_to_utc_hour("written_at").alias("window_start")
        scored = self._scorer.score(
            lines.filter(is_on_time).select(window_start, "content")
        )
        self.append("set_aside", lines.filter(~is_on_time), batch_id)
        self._table.apply(f"batch-{batch_id}", weight_sums(scored, "window_start"))

    def hourly_shares(self) -> DataFrame:
        """Return ``n_lines`` with an in-vocabulary term and their ``mean_weight``, per hourly window and topic."""
        return self._table.read().selectExpr(
            "window_start", "topic", "n_lines", "weight_sum / n_lines AS mean_weight"
        )

    def set_aside(self) -> DataFrame:
        """Return the valid lines excluded for arriving late or having no event time."""
        return self.appended("set_aside", DOCUMENT_SCHEMA)


class UnknownRateStream(LineStream):
    """Tracks the out-of-vocabulary rate per feed and UTC arrival date."""

    SCHEMA = "feed string, utc_day date, n_lines bigint, n_tokens bigint, unknown_tokens bigint, empty_lines bigint"

    def __init__(
        self, vocabulary: DataFrame, tokenizer: Tokenizer, folder: str
    ) -> None:
        super().__init__(vocabulary.sparkSession, folder)
        self._vectorizer = Vectorizer(vocabulary)
        self._tokenizer = tokenizer
        self._table = IncrementalTable(
            self.spark,
            f"{folder}/daily",
            self.SCHEMA,
            make_sum_merge("feed", "utc_day"),
        )

    def process(self, raw_lines: DataFrame, batch_id: int) -> None:
        feed = F.coalesce("feed", F.lit(MISSING_NAME)).alias("feed")
        lines = valid_lines(raw_lines).select(
            feed, to_utc_date("arrived_at").alias("utc_day"), "content"
        )
        daily_counts = (
            self._vectorizer.transform(lines, self._tokenizer)
            .groupBy("feed", "utc_day")
            .agg(
                F.count("*").alias("n_lines"),
                F.sum(sum_term_counts() + F.col("unknown_tokens")).alias("n_tokens"),
                F.sum("unknown_tokens").alias("unknown_tokens"),
                F.count_if(~has_terms()).alias("empty_lines"),
            )
        )
        self._table.apply(f"batch-{batch_id}", daily_counts)

    def daily_rates(self) -> DataFrame:
        """Return the daily counts and ``unknown_rate`` for each feed."""
        return self._table.read().withColumn(
            "unknown_rate", F.try_divide("unknown_tokens", "n_tokens")
        )
