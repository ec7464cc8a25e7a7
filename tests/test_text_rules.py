"""Test line parsing, tokenization and stop word removal on random text built from edge-case characters."""

import random
from collections import Counter

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover

from tests.brute_force import (
    get_top_terms,
    parse,
    space_tokens,
    whitespace_tokens,
    word_tokens,
)
from tests.compare import assert_same_rows, collect_rows
from topicloom.functions.text import Tokenizer
from topicloom.operators.corpus import rejected_lines, valid_lines
from topicloom.operators.stop_words import (
    ENGLISH_STOP_WORDS,
    StopWordFilter,
    stop_word_rows,
)
from topicloom.operators.vectorize import Vectorizer
from topicloom.runtime import create_small_dataframe

ID_PIECES = [
    "0",
    "7",
    "12",
    "9" * 18,
    "+",
    "-",
    ".",
    "e",
    " ",
    "\t",
    "\x00",
    "\x1f",
    "\x7f",
    "\x85",
    "\u200b",
    "٣",
]
TEXT_PIECES = [*"   \t\x0b\x0c\x1c\x85\u00a0\u2028\u3000,(_-'²\u0301aÉßİ港😀𝐀", "The"]
REFERENCE_TOKENIZERS = {
    Tokenizer.WHITESPACE: whitespace_tokens,
    Tokenizer.SPACES: space_tokens,
    Tokenizer.WORDS: word_tokens,
}


def generate_random_texts(fragments, max_fragments):
    rng = random.Random(max_fragments)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(3000)
    ]


TEXTS = [None, "ΟΔΟΣ ΣΑΣ\r\nΣ", *generate_random_texts(TEXT_PIECES, 12)]


@pytest.fixture(scope="module")
def texts(spark):
    return create_small_dataframe(spark, enumerate(TEXTS), "n bigint, content string")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_every_line_is_valid_or_rejected_with_correct_reason(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    texts = [
        None,
        *map(
            " ".join,
            zip(
                generate_random_texts(ID_PIECES, 3),
                generate_random_texts(TEXT_PIECES, 4),
            ),
        ),
    ]
    lines = create_small_dataframe(
        session, enumerate(texts), "line_id bigint, raw_line string"
    )
    valid = [
        (line_id, (did, content))
        for line_id, did, content in collect_rows(valid_lines(lines))
    ]
    rejected = collect_rows(rejected_lines(lines).drop("raw_line"))
    assert sorted(valid + rejected) == list(enumerate(map(parse, texts)))


@pytest.mark.parametrize("tokenizer", REFERENCE_TOKENIZERS)
def test_tokenizer_matches_reference(texts, tokenizer):
    assert_same_rows(
        texts.select("n", tokenizer("content")),
        enumerate(map(REFERENCE_TOKENIZERS[tokenizer], TEXTS)),
    )


@pytest.mark.parametrize("joined", [False, True])
@pytest.mark.parametrize("tokenizer", REFERENCE_TOKENIZERS)
def test_vectorizer_counts_match_reference(
    spark, texts, tokenizer, forbid_broadcast, joined
):
    tokens = [REFERENCE_TOKENIZERS[tokenizer](text) for text in TEXTS]
    term_ids = {term: n % 50 for n, term in enumerate(get_top_terms(tokens)) if n % 3}
    vectors = [
        Counter(sorted(term_ids[token] for token in doc_tokens if token in term_ids))
        for doc_tokens in tokens
    ]
    expected = [
        (n, [*counts], [*counts.values()], len(tokens[n]) - counts.total())
        for n, counts in enumerate(vectors)
    ]
    if joined:
        forbid_broadcast()
    vectorizer = Vectorizer(
        create_small_dataframe(spark, term_ids.items(), "term string, term_id int")
    )
    assert_same_rows(vectorizer.transform(texts, tokenizer), expected)


def test_stop_word_filter_matches_spark_ml_pipeline(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    lines = create_small_dataframe(
        spark,
        enumerate(generate_random_texts(TEXT_PIECES, 12)),
        "line_id bigint, content string",
    )
    stages = [
        RegexTokenizer(inputCol="content", outputCol="tokens"),
        StopWordsRemover(
            inputCol="tokens",
            outputCol="terms",
            stopWords=[*ENGLISH_STOP_WORDS, "É", "港"],
        ),
    ]
    expected = (
        Pipeline(stages=stages).fit(lines).transform(lines).select("line_id", "terms")
    )
    stop_words = stop_word_rows(
        spark, create_small_dataframe(spark, [("\t |É 港",)], "raw_line string")
    )
    assert_same_rows(
        StopWordFilter(stop_words).transform(lines).select("line_id", "terms"),
        collect_rows(expected),
    )
