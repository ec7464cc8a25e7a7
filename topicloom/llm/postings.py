"""A positional inverted index of documents, and phrase and proximity search in it, with built-in functions only."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.errors import require
from topicloom.llm.documents import DOC_KEY_COLUMNS, select_keyed_text
from topicloom.llm.storage import broadcast_if_small, stored

# Runs of ASCII letters and digits and of anything beyond ASCII.
WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def extract_words(text: Column) -> Column:
    """The words of a text as they are written."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def normalize_term(word: Column) -> Column:
    """A word with A-Z, and no other letters, in lower case. ``lower`` is much the faster where it does the same."""
    is_ascii = F.octet_length(word) == F.length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, ascii_uppercase, ascii_lowercase)
    )


def build_postings(docs: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Store ``term``, document key and ``position`` from 0 for every word of ``docs``, as a table in the shared folder.

    With a ``vocabulary``, only its ``term``s get lists, which serves all phrases made of them. Postings stay in
    the partitions of their documents, so the commonest term's list is spread like the corpus.
    """
    words = select_keyed_text(docs).select(
        *DOC_KEY_COLUMNS,
        F.posexplode(extract_words(F.col("text"))).alias("position", "word"),
    )
    postings = words.select(
        F.coalesce(normalize_term(F.col("word")), F.lit("")).alias("term"),
        *DOC_KEY_COLUMNS,
        "position",
    )
    if vocabulary is not None:
        postings = postings.join(
            broadcast_if_small(vocabulary.select("term").distinct()), "term"
        )
    return stored(postings)


def _build_search_plans(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """For each phrase whose terms all occur: its ``rarest`` term, and all its ``slots`` by their ``step`` from that.

    ``second`` is the next rarest term, which stands ``gap`` words after it.
    """
    slots = phrases.select(
        "phrase_id",
        F.size("terms").alias("n_terms"),
        F.posexplode("terms").alias("offset", "term"),
    )
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "term", "offset"))).alias(
        "slots"
    )
    counted = slots.join(
        broadcast_if_small(
            postings.groupBy("term").count().join(slots, "term", "left_semi")
        ),
        "term",
    )
    ranked = (
        counted.groupBy("phrase_id", "n_terms")
        .agg(by_rarity)
        .filter(F.size("slots") == F.col("n_terms"))
    )
    rarest = F.col("slots")[0]
    second = F.coalesce(F.get("slots", 1), rarest)
    steps = F.transform(
        "slots",
        lambda s: F.struct(
            (s.offset - rarest.offset).alias("step"), s.term.alias("term")
        ),
    )
    return ranked.select(
        "phrase_id",
        "n_terms",
        rarest.term.alias("rarest"),
        second.term.alias("second"),
        (second.offset - rarest.offset).alias("gap"),
        steps.alias("slots"),
    )


def _places(step: Column, slop: int) -> Column:
    """Where a term may stand that the phrase has ``step`` words from its ``anchor``; extra words push it outwards."""
    exact = F.col("anchor") + step
    return (
        F.explode(F.sequence(exact, exact + F.signum(step).cast("int") * slop))
        if slop
        else exact
    )


def _find_anchors(postings: DataFrame, plans: DataFrame, slop: int) -> DataFrame:
    """Intersect the lists of the two rarest terms, once for all phrases that share them and their gap."""
    leads = plans.select("rarest", "second", "gap").distinct()
    firsts = postings.withColumnsRenamed({"term": "rarest", "position": "anchor"}).join(
        broadcast_if_small(leads), "rarest"
    )
    seconds = postings.withColumnRenamed("term", "second").join(
        broadcast_if_small(leads.select("second").distinct()), "second"
    )
    shifted = firsts.withColumn("position", _places(F.col("gap"), slop))
    return (
        shifted.join(seconds, [*DOC_KEY_COLUMNS, "position", "second"], "left_semi")
        .drop("position")
        .distinct()
    )


def _find_match_boundary(direction: int) -> Column:
    """Walk outwards from the anchor, taking each next term of the phrase at its nearest place, as far as that goes."""

    def take(last: Column, hit: Column) -> Column:
        follows = (hit.step == last.step + direction) & (
            (hit.position - last.position) * direction > 0
        )
        return F.when(follows, hit).otherwise(last)

    anchor = F.struct(F.lit(0).alias("step"), F.col("anchor").alias("position"))
    return F.aggregate(F.sort_array("hits", asc=direction > 0), anchor, take)


def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Where ``phrases`` (unique ``phrase_id``, ``terms``) occur: document key, ``start`` and exclusive ``end``.

    A match has the terms in order, with at most ``slop`` other words between them in all: 0 asks for the exact
    phrase. Around each occurrence of the rarest term, the tightest match is given. The long lists of common terms
    are consulted only for the documents in which the two rarest terms already meet.
    """
    require(slop >= 0, "slop must not be negative")
    plans = stored(_build_search_plans(postings, phrases))
    anchors = stored(_find_anchors(postings, plans, slop))
    nearby = postings.join(
        broadcast_if_small(anchors.select("doc_no").distinct()), "doc_no", "left_semi"
    )
    candidate = [*DOC_KEY_COLUMNS, "phrase_id", "n_terms", "anchor"]
    slots = anchors.join(broadcast_if_small(plans), ["rarest", "second", "gap"]).select(
        *candidate, F.inline("slots")
    )
    probes = slots.withColumn("position", _places(F.col("step"), slop))
    filled = probes.join(nearby, [*DOC_KEY_COLUMNS, "position", "term"], "left_semi")
    hits = filled.groupBy(*candidate).agg(
        F.collect_list(F.struct("step", "position")).alias("hits")
    )
    first = F.col("first")
    last = F.col("last")
    n_steps = F.col("n_terms") - 1
    return (
        hits.withColumns(
            {"first": _find_match_boundary(-1), "last": _find_match_boundary(1)}
        )
        .filter(
            (last.step - first.step == n_steps)
            & (last.position - first.position <= n_steps + slop)
        )
        .select(
            "phrase_id",
            *DOC_KEY_COLUMNS,
            first.position.alias("start"),
            (last.position + 1).alias("end"),
        )
    )
