"""Stop-word filtering with a default English list and an optional custom stop-word file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.text import Tokenizer
from topicloom.operators.joins import TermLookup

# The 181 English stop words that Spark 4.1 ships, hard-coded so that an upgrade can't change a vocabulary.
ENGLISH_STOP_WORDS = tuple("""
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers
    herself it its itself they them their theirs themselves what which who whom this that these those am is
    are was were be been being have has had having do does did doing a an the and but if or because as until
    while of at by for with about against between into through during before after above below to from up
    down in out on off over under again further then once here there when where why how all any both each few
    more most other some such no nor not only own same so than too very s t can will just don should now i'll
    you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're
    they're i've we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't
    won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's
    there's what's when's where's who's why's would
    """.split())

# A line in a stop-word file may start with a margin: optional whitespace followed by one pipe.
MARGIN_PATTERN = r"\A[\x00-\x20]*\|"
# Lists up to this size are inlined as an IN predicate; longer lists use an anti join.
MAX_INLINE_WORDS = 5000


def stop_word_rows(
    spark: SparkSession, file_lines: DataFrame | None = None
) -> DataFrame:
    """Return one ``term`` row per stop-word entry, with ``in_custom`` true if it comes from the file.

    Duplicates are kept, since they don't affect filtering; :func:`distinct_stop_words` removes them.
    """
    english = F.explode(F.split(F.lit(" ".join(ENGLISH_STOP_WORDS)), " ")).alias("term")
    defaults = spark.range(1, numPartitions=1).select(
        english, F.lit(False).alias("in_custom")
    )
    if file_lines is None:
        return defaults
    words = Tokenizer.WHITESPACE(F.regexp_replace("raw_line", MARGIN_PATTERN, ""))
    return defaults.unionByName(
        file_lines.select(
            F.explode(words).alias("term"), F.lit(True).alias("in_custom")
        )
    )


def distinct_stop_words(stop_words: DataFrame) -> DataFrame:
    """Deduplicate stop words, flagging their sources with ``in_default`` and ``in_custom``."""
    return stop_words.groupBy("term").agg(
        F.bool_or(~F.col("in_custom")).alias("in_default"),
        F.bool_or("in_custom").alias("in_custom"),
    )


def drop_stop_words(df: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    """Drop rows whose ``term`` is a stop word. Spark broadcasts the list if its file is small."""
    return df if stop_words is None else df.join(stop_words, "term", "left_anti")


class StopWordFilter:
    """Removes stop words from texts, using an inline array filter for small lists and an anti join for large ones."""

    def __init__(self, stop_words: DataFrame) -> None:
        self._lookup = TermLookup.of(stop_words)
        self._other_tokens = None
        if self._lookup.fits_broadcast and self._lookup.n_rows <= MAX_INLINE_WORDS:
            words = self._lookup.table.toArrow()["term"].unique().to_pylist()
            self._other_tokens = F.filter("tokens", lambda token: ~token.isin(words))

    def transform(self, lines: DataFrame) -> DataFrame:
        """Replace ``content`` with ``terms`` (the remaining tokens in their original order) and ``n_removed``.

        Each line must have a unique ``line_id``.
        """
        tokenized = lines.withColumn("tokens", Tokenizer.WHITESPACE("content")).drop(
            "content"
        )
        n_removed = (F.size("tokens") - F.size("terms")).cast("bigint")
        return (
            self._with_terms(tokenized)
            .withColumn("n_removed", n_removed)
            .drop("tokens")
        )

    def _with_terms(self, tokenized: DataFrame) -> DataFrame:
        if self._other_tokens is not None:
            return tokenized.withColumn("terms", self._other_tokens)
        tokens = tokenized.select(
            "line_id", F.posexplode("tokens").alias("position", "term")
        )
        ordered_terms = F.sort_array(F.collect_list(F.struct("position", "term")))[
            "term"
        ]
        filtered = (
            drop_stop_words(tokens, self._lookup.for_join())
            .groupBy("line_id")
            .agg(ordered_terms.alias("terms"))
        )
        return tokenized.join(filtered, "line_id", "left").withColumn(
            "terms", F.coalesce("terms", F.array())
        )
