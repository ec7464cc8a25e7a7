"""Statistical randomness tests for tokens, implemented as column expressions.

The null hypothesis is a randomly generated key: independent symbols, uniform over the alphabet of its encoding.
It is rejected for identifiers, paths and counters; tokens indistinguishable from random are treated as secrets.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.llm.documents import bind_once

# Order matters: a token is assigned the first encoding whose alphabet contains all its symbols.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
SYMBOL_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")
# Abramowitz and Stegun's approximation 7.1.26 of the error function.
ERF_SCALE = 0.3275911
ERF_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)
MIN_P_VALUE = 2.0**-128
# For ranking, p-values are rounded up to a log-scale grid with this many steps per power of two.
GRID_STEPS = 16
# Long tokens are processed in chunks of this many symbols.
CHUNK_CHARS = 4096


def _two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of a standard normal z-score."""

    def erfc(x: Column) -> Column:
        t = 1 / (1 + ERF_SCALE * x)
        return reduce(
            lambda acc, coeff: (acc + coeff) * t, reversed(ERF_COEFFICIENTS), F.lit(0.0)
        ) * F.exp(-x * x)

    return bind_once(F.abs(z) / math.sqrt(2), erfc)


def _chi_squared_z(statistic: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to a z-score with the Wilson-Hilferty cube root approximation."""
    variance = 2 / (9 * dof)
    return (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance)


def _symbol_uniformity(token: Column, alphabet: Column) -> Column:
    """Run a two-sided chi-squared test on symbol counts. Overly even counts, as in an alphabet string, also fail."""
    n = F.octet_length(token)
    k = F.octet_length(alphabet)
    counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: n - F.octet_length(F.replace(token, symbol)),
    )
    sum_of_squares = F.aggregate(
        counts, F.lit(0.0), lambda acc, count: acc + F.pow(count, 2)
    )
    return _two_sided_p_value(_chi_squared_z(sum_of_squares * k / n - n, k - 1))


def _class_uniformity(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on digit, uppercase, lowercase and punctuation counts, which suits even short tokens."""
    scale = F.octet_length(token) / F.octet_length(alphabet)
    cells = [
        (F.regexp_count(token, F.lit(c)), F.regexp_count(alphabet, F.lit(c)) * scale)
        for c in SYMBOL_CLASSES
    ]
    statistic = reduce(
        add,
        (
            F.zeroifnull(F.try_divide(F.pow(observed - expected, 2), expected))
            for observed, expected in cells
        ),
    )
    dof = reduce(add, (F.signum(expected) for _, expected in cells)) - 1
    return bind_once(
        _chi_squared_z(statistic, dof),
        lambda z: (1 - F.signum(z) * (1 - _two_sided_p_value(z))) / 2,
    )


def _neighbour_products(token: Column, alphabet: Column) -> Column:
    """Return the products of adjacent symbols' alphabet indices, standardised to mean 0 and variance 1."""
    k = F.octet_length(alphabet)
    n_pairs = F.octet_length(token) - 1
    scores = F.transform(
        F.split(token, ""),
        lambda s: (F.instr(alphabet, s) - (k + 1) / 2) / F.sqrt((k * k - 1) / 12),
    )
    return bind_once(
        scores,
        lambda xs: F.zip_with(
            F.slice(xs, 1, n_pairs), F.slice(xs, 2, n_pairs), lambda a, b: a * b
        ),
    )


def _neighbour_sums(token: Column, alphabet: Column) -> Column:
    """Sum the :func:`_neighbour_products` and their signs. Under the null, each term has mean 0 and variance 1.

    The first sum measures serial correlation. The second counts runs of symbols from the same half of the alphabet.
    """

    def accumulate_chunk(sums: Column, products: Column) -> Column:
        return F.aggregate(
            products, sums, lambda acc, x: F.array(acc[0] + x, acc[1] + F.signum(x))
        )

    def sum_chunks(token_bytes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(token_bytes) - 1, F.lit(CHUNK_CHARS))
        chunks = F.transform(
            starts,
            lambda start: token_bytes.substr(start, F.lit(CHUNK_CHARS + 1)).cast(
                "string"
            ),
        )
        return F.aggregate(
            chunks,
            F.lit([0.0, 0.0]),
            lambda acc, x: accumulate_chunk(acc, _neighbour_products(x, alphabet)),
        )

    return bind_once(token.cast("binary"), sum_chunks)


def _fisher_combined_p_value(p_value_cols: list[str]) -> Column:
    half_statistic = -reduce(
        add, (F.log(F.greatest(p, F.lit(MIN_P_VALUE))) for p in p_value_cols)
    )
    return bind_once(
        half_statistic,
        lambda h: F.exp(-h)
        * reduce(
            add, (F.pow(h, i) / math.factorial(i) for i in range(len(p_value_cols)))
        ),
    )


def detect_encoding(token: Column) -> Column:
    """Return the name of the first encoding in ``ALPHABETS`` that contains all the token's symbols, or null."""
    matches = (
        F.when(token.rlike(f"^[{re.escape(symbols)}]+$"), name)
        for name, symbols in ALPHABETS.items()
    )
    return F.coalesce(*matches)


def with_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Add ``encoding``, per-test p-values and the combined ``p_value`` for each ``token`` of two or more symbols.

    Tokens that match no encoding are dropped.
    """
    token = F.col("token")
    alphabet = F.col("alphabet")
    sums = F.col("sums")
    stddev = F.sqrt(F.octet_length(token) - 1)
    alphabets = F.create_map(
        *(F.lit(text) for entry in ALPHABETS.items() for text in entry)
    )
    p_values = {
        "p_symbols": _symbol_uniformity(token, alphabet),
        "p_classes": _class_uniformity(token, alphabet),
        "p_runs": _two_sided_p_value(sums[1] / stddev),
        "p_serial": _two_sided_p_value(sums[0] / stddev),
    }
    return (
        tokens.withColumn("encoding", detect_encoding(token))
        .filter(F.col("encoding").isNotNull())
        .withColumn("alphabet", alphabets[F.col("encoding")])
        .withColumn("sums", _neighbour_sums(token, alphabet))
        .withColumns(p_values)
        .withColumn("p_value", _fisher_combined_p_value(list(p_values)))
        .drop("alphabet", "sums")
    )


def filter_random_tokens(
    tested_tokens: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Keep rows whose ``token`` is not rejected as non-random by the Benjamini-Hochberg procedure on ``p_value``.

    The procedure runs separately for each power-of-two length bucket, so the very small p-values of long tokens
    don't loosen the threshold for short ones. It ranks a histogram of at most 32 length buckets by 2,049 levels,
    and yields one threshold per bucket.
    """
    bucketed = tested_tokens.withColumns(
        {
            "length_class": F.floor(F.log2(F.octet_length("token")) + 1e-12),
            "level": F.ceil(
                F.log2(F.greatest("p_value", F.lit(MIN_P_VALUE))) * GRID_STEPS
            ),
        }
    )
    length_window = Window.partitionBy("length_class")
    cumulative_fraction = F.sum("count").over(length_window.orderBy("level")) / F.sum(
        "count"
    ).over(length_window)
    thresholds = (
        bucketed.groupBy("length_class", "level")
        .count()
        .withColumn("bound", false_discovery_rate * cumulative_fraction)
        .filter(F.pow(2, F.col("level") / GRID_STEPS) <= F.col("bound"))
        .groupBy("length_class")
        .agg(F.max("level").alias("threshold"))
    )
    with_thresholds = bucketed.join(F.broadcast(thresholds), "length_class", "left")
    return with_thresholds.filter(
        F.isnull("threshold") | (F.col("level") > F.col("threshold"))
    ).select(*tested_tokens.columns)
