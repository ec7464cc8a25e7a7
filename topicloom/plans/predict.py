"""The scoring job: load a saved model and write the topic mixture of every valid line."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from topicloom.errors import require
from topicloom.functions.text import Tokenizer
from topicloom.model import TopicModel
from topicloom.operators.corpus import valid_lines
from topicloom.operators.scoring import Scorer
from topicloom.plans.prepare import quarantine
from topicloom.runtime import run_concurrently
from topicloom.sources.files import PARQUET, TEXT, overwrite_text, store_table
from topicloom.sources.mllib_models import is_mllib_model_dir, load_mllib_model
from topicloom.sources.model_store import load_model
from topicloom.sources.text_files import is_vocabulary_table, read_vocabulary
from topicloom.sources.text_formats import format_mixture_lines, parse_mixture_lines


def load_for_scoring(
    spark: SparkSession, model_dir: str, vocab_dir: str | None = None
) -> TopicModel:
    """Load an EM or online model saved by this library or by ``spark.mllib``; raise if it is incomplete.

    A model directory includes its own vocabulary and tokenizer. If given, ``vocab_dir`` overrides the vocabulary.
    If it contains ``term index`` text rather than a table, texts are split on spaces with case preserved.
    """
    if is_mllib_model_dir(spark, model_dir):
        require(vocab_dir is not None, "a spark.mllib model needs its vocabulary text")
        return load_mllib_model(spark, model_dir, vocab_dir).for_scoring()
    model = load_model(spark, model_dir).for_scoring()
    if vocab_dir is None:
        return model
    vocabulary = read_vocabulary(spark, vocab_dir, model.settings.vocab_size)
    tokenizer = (
        model.settings.tokenizer
        if is_vocabulary_table(spark, vocab_dir)
        else Tokenizer.SPACES
    )
    return replace(
        model,
        vocabulary=vocabulary,
        settings=replace(model.settings, tokenizer=tokenizer),
    )


def predict(
    raw_lines: DataFrame,
    model: TopicModel,
    output_dir: str,
    rejects_dir: str | None = None,
    output_format: str = TEXT,
    tokenizer: Tokenizer | None = None,
) -> DataFrame:
    """Score each valid line independently, overwrite ``output_dir`` with the mixtures and return them as written.

    Text output has one ``id [w0,w1,...]`` line per mixture and is read back as ``did`` and ``weights``. Parquet
    output also includes ``line_id`` and the counts of known and unknown tokens.
    """
    require(output_format in (TEXT, PARQUET), "output_format must be text or parquet")
    spark = raw_lines.sparkSession

    def write_mixtures() -> DataFrame:
        mixtures = Scorer(model).score(
            valid_lines(raw_lines).select("line_id", "did", "content"), tokenizer
        )
        if output_format == PARQUET:
            return store_table(mixtures, output_dir)
        overwrite_text(format_mixture_lines(mixtures), output_dir)
        return parse_mixture_lines(spark.read.text(output_dir))

    if rejects_dir is None:
        return write_mixtures()
    return run_concurrently(
        spark, write_mixtures, lambda: quarantine(raw_lines, rejects_dir)
    )[0]
