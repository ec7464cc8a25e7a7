"""Find credentials by their patterns and by their randomness, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.errors import require
from topicloom.llm.documents import (
    DOC_KEY_COLUMNS,
    join_results,
    select_keyed_text,
    bind_once,
)
from topicloom.llm.randomness import (
    detect_encoding,
    filter_random_tokens,
    with_randomness_tests,
)
from topicloom.llm.spans import FINDINGS_TYPE
from topicloom.llm.storage import stored

PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_CHARS = 6
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]
MIN_TOKEN_CHARS = 20
# No encoding has signs of both these sets. Without either one, a run fits an encoding again.
SEPARATORS = ["[/+]", "[-_]"]
FALSE_DISCOVERY_RATE = 0.01


def _extract_matches(kind: str, pattern: str) -> Column:
    """Each match with its number and the characters from the end of the one before to its own end."""

    def measured(found: Column) -> Column:
        def describe(pair: Column, match_no: Column) -> Column:
            advance = F.length(pair.gap) + F.length(pair.token)
            fields = {
                "kind": F.lit(kind),
                "match_no": match_no,
                "advance": advance,
                "token": pair.token,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        gaps = F.when(
            F.size(found) > 0, F.slice(F.split("text", pattern), 1, F.size(found))
        ).otherwise(found)
        return F.transform(
            F.arrays_zip(gaps.alias("gap"), found.alias("token")), describe
        )

    return bind_once(F.regexp_extract_all("text", F.lit(pattern), 0), measured)


def _locate_matches(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """``kind``, ``start``, ``end`` and ``token`` of all matches. The texts are read once and never shuffled."""
    found = F.concat(
        *(_extract_matches(kind, pattern) for kind, pattern in patterns.items())
    )
    end = F.sum("advance").over(
        Window.partitionBy(*DOC_KEY_COLUMNS, "kind").orderBy("match_no")
    )
    matches = (
        select_keyed_text(docs)
        .select(*DOC_KEY_COLUMNS, F.inline(found))
        .distinct()
        .withColumn("end", end)
    )
    return matches.select(
        *DOC_KEY_COLUMNS,
        "kind",
        (F.col("end") - F.length("token")).alias("start"),
        "end",
        "token",
    )


def _extract_encoded_tokens(runs: DataFrame, min_token_chars: int) -> DataFrame:
    """The runs that fit an encoding, and the long pieces into which each set of ``SEPARATORS`` cuts the others."""
    token = F.col("token")
    fits = detect_encoding(token).isNotNull()
    length = F.length(token)
    mixed = runs.filter(~fits).withColumn(
        "cuts", F.array(*(F.split(token, signs) for signs in SEPARATORS))
    )
    cuts = mixed.select(
        *DOC_KEY_COLUMNS,
        "kind",
        "start",
        F.posexplode("cuts").alias("cut_no", "pieces"),
    )
    pieces = cuts.select(
        *DOC_KEY_COLUMNS,
        "kind",
        "start",
        "cut_no",
        F.posexplode("pieces").alias("piece_no", "token"),
    )
    advance = F.sum(length + 1).over(
        Window.partitionBy(*DOC_KEY_COLUMNS, "start", "cut_no").orderBy("piece_no")
    )
    located = pieces.withColumn("end", F.col("start") + advance - 1).withColumn(
        "start", F.col("end") - length
    )
    return runs.filter(fits).unionByName(
        located.filter(length >= min_token_chars).select(*runs.columns)
    )


def _has_mixed_char_classes(token: Column) -> Column:
    """Words, names and plain numbers aren't keys: a key has letters and digits, or capitals all through it."""
    capitals = F.regexp_count(token, F.lit("[a-z][A-Z]"))
    return (token.rlike("[0-9]") & token.rlike("[A-Za-z]")) | (
        token.rlike("[A-Z]{2}") & (capitals >= 3)
    )


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    min_token_chars: int = MIN_TOKEN_CHARS,
) -> DataFrame:
    """``docs`` with ``secrets``: spans of ``kind``, ``start`` and ``end`` in code points, by start and then kind.

    The ``PATTERNS`` always count, leftmost and not overlapping within a kind. An assignment's span runs from its
    keyword to the end of its value, which needs six characters. Beyond these, each distinct token of
    ``min_token_chars`` or more symbols takes the tests of :mod:`randomness`, and is a span of kind ``random``
    wherever it stands unless they reject it. Of the rejected tokens, at most the ``false_discovery_rate`` are
    expected to be real keys. A run that fits no encoding, such as a key in a path, is cut at ``/`` and ``+``, and
    separately at ``-`` and ``_``; each long piece is a token. Such pieces may overlap, as may spans of different
    kinds; :func:`spans.redacted` masks them.

    Null and empty texts have no spans, and long ones are searched whole. Ids may be null, and repeated rows give
    repeated results. Other columns pass through, but for one named ``secrets``. An empty table gives no rows.
    """
    require(
        0 < false_discovery_rate < 1, "false_discovery_rate must lie between 0 and 1"
    )
    require(min_token_chars > 1, "min_token_chars must be at least 2")
    kind, token = F.col("kind"), F.col("token")
    matches = stored(
        _locate_matches(
            docs, PATTERNS | {RANDOM: rf"(?<![\w+/-])[\w+/-]{{{min_token_chars},}}"}
        )
    )

    assigned = F.length(F.regexp_extract(token, PATTERNS["assign"], 2))
    by_pattern = matches.filter(
        (kind != RANDOM) & ((kind != "assign") | (assigned >= MIN_ASSIGNED_CHARS))
    )
    candidates = _extract_encoded_tokens(
        matches.filter(kind == RANDOM), min_token_chars
    ).filter(_has_mixed_char_classes(token))
    tested = stored(with_randomness_tests(candidates.select("token").distinct()))
    by_chance = candidates.join(
        filter_random_tokens(tested, false_discovery_rate), "token", "left_semi"
    )

    in_order = F.struct(
        "start", F.array_position(F.lit(KINDS), kind).alias("place"), "kind", "end"
    )
    spans = F.transform(
        F.sort_array(F.collect_list(in_order)),
        lambda span: F.struct(span.kind, span.start, span.end),
    )
    found = (
        by_pattern.unionByName(by_chance)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(spans.cast(FINDINGS_TYPE).alias("secrets"))
    )
    return join_results(docs, found).withColumn(
        "secrets", F.coalesce("secrets", F.array())
    )
