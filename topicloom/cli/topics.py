"""Train a topic model on folders of text lines, score such lines with a saved model, or convert a model.

Each line is a document id, a space or tab, and the document's words.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from topicloom.cli.common import print_topics, run_command, managed_spark_session
from topicloom.functions.text import Tokenizer
from topicloom.plans.export import export_to_mllib, import_from_mllib
from topicloom.plans.predict import load_for_scoring, predict
from topicloom.plans.train import TrainingJob, TrainingOutputs, TrainingReport
from topicloom.runtime import new_run_dir, get_shared_dir
from topicloom.settings import TrainingSettings
from topicloom.sources.files import PARQUET, TEXT, validate_paths
from topicloom.sources.model_store import load_model
from topicloom.sources.parallelism import spread
from topicloom.sources.text_files import read_lines, read_stop_words

# Argument type and help text for fields of TrainingSettings and TrainingOutputs.
SETTING_OPTIONS = {
    "algorithm": (str, "em or online, in any case"),
    "k": (int, "number of topics"),
    "vocab_size": (int, "number of most frequent terms to keep; -1 keeps all"),
    "max_iterations": (int, "passes over the corpus (em) or mini-batches (online)"),
    "doc_concentration": (
        float,
        "prior on a document's topics, above 1 for em; -1 is automatic",
    ),
    "topic_concentration": (
        float,
        "prior on a topic's terms, above 1 for em; -1 is automatic",
    ),
    "tolerance": (
        float,
        "stop em once a pass changes the log-likelihood by less than this share",
    ),
    "seed": (int, "fixes the random start and the mini-batches"),
    "batch_fraction": (
        float,
        "share of the documents in a mini-batch, if not 0.05 and one document",
    ),
    "learning_offset": (float, "damps the early online updates"),
    "learning_decay": (float, "how fast the weight of online updates falls"),
    "checkpoint_interval": (int, "iterations between checkpoints"),
}
OUTPUT_OPTIONS = {
    "model_dir": (str, "the model with its vocabulary and settings"),
    "vocab_dir": (str, "the vocabulary on its own"),
    "topic_words_dir": (str, "the top words of each topic, which are also printed"),
    "mixtures_dir": (str, "each document's topic mixture"),
    "top_topics_dir": (str, "each document's heaviest topics"),
    "report_dir": (str, "the figures of the run as JSON"),
    "words_per_topic": (int, "number of top words"),
    "topics_per_document": (int, "number of heaviest topics, held within 1 to k"),
}


def _settings_from_options(settings_cls: type, options: argparse.Namespace):
    """Build a settings dataclass from the CLI options that match its field names."""
    return settings_cls(
        **{field.name: getattr(options, field.name) for field in fields(settings_cls)}
    )


def _read_corpus_lines(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return spread(read_lines(spark, options.corpus_dirs))


def _resolve_rejects_dir(spark: SparkSession, options: argparse.Namespace) -> str:
    return options.rejects_dir or new_run_dir(spark, "rejects")


def _print_report(report: TrainingReport) -> None:
    corpus = report.corpus
    print(f"Documents: {corpus.n_docs} ({corpus.empty_docs} without a vocabulary term)")
    print(f"Terms: {corpus.vocab_size}")
    print(
        f"Tokens: {corpus.known_tokens} ({corpus.doc_term_pairs} distinct pairs of document and term)"
    )
    print(
        "Quarantined lines: "
        + ", ".join(f"{n} {reason}" for reason, n in report.rejected_lines.items())
    )
    print(f"Preparation: {report.preparation_seconds:.1f} s")
    print(
        f"Training: {report.training_seconds:.1f} s for {report.iterations} iterations"
    )
    if report.avg_log_likelihood is not None:
        print(f"Log-likelihood per document: {report.avg_log_likelihood}")


def _train(options: argparse.Namespace) -> None:
    settings = _settings_from_options(TrainingSettings, options)
    outputs = _settings_from_options(TrainingOutputs, options)
    with managed_spark_session("topicloom train") as spark:
        input_paths = [*options.corpus_dirs, options.stop_word_file, options.start_from]
        validate_paths(
            spark, input_paths, outputs.paths(), kept=[options.checkpoint_dir]
        )
        get_shared_dir(spark, fallback=options.checkpoint_dir)
        initial_model = (
            load_for_scoring(spark, options.start_from) if options.start_from else None
        )
        outputs = replace(outputs, rejects_dir=_resolve_rejects_dir(spark, options))
        job = TrainingJob(settings, outputs, options.checkpoint_dir, initial_model)
        results, report = job.on_lines(
            _read_corpus_lines(spark, options),
            read_stop_words(spark, options.stop_word_file),
        )
        _print_report(report)
        if outputs.topic_words_dir:
            print_topics(results.topic_words)


def _predict(options: argparse.Namespace) -> None:
    with managed_spark_session("topicloom predict") as spark:
        input_paths = [*options.corpus_dirs, options.model_dir, options.vocab_dir]
        validate_paths(spark, input_paths, [options.mixtures_dir, options.rejects_dir])
        model = load_for_scoring(spark, options.model_dir, options.vocab_dir)
        lines_df = _read_corpus_lines(spark, options)
        tokenizer = options.tokenizer and Tokenizer(options.tokenizer)
        predict(
            lines_df,
            model,
            options.mixtures_dir,
            _resolve_rejects_dir(spark, options),
            options.output_format,
            tokenizer,
        )


def _import(options: argparse.Namespace) -> None:
    with managed_spark_session("topicloom import") as spark:
        import_from_mllib(
            spark, options.model_dir, options.vocab_dir, options.output_dir
        )


def _export(options: argparse.Namespace) -> None:
    with managed_spark_session("topicloom export") as spark:
        export_to_mllib(
            load_model(spark, options.model_dir), options.output_dir, options.vocab_dir
        )


def _path(text: str) -> str:
    if not text:
        raise argparse.ArgumentTypeError("a path must not be empty")
    return text


def _add_line_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--corpus-dir",
        dest="corpus_dirs",
        metavar="PATHS",
        required=True,
        action="extend",
        type=lambda paths: [_path(path) for path in paths.split(",")],
        help="a folder, file or glob of text lines; repeat the option, or separate several by commas",
    )
    parser.add_argument(
        "--rejects-dir",
        help="table of invalid lines; by default a new one in spark.checkpoint.dir",
    )
    parser.add_argument(
        "--output-format",
        choices=(TEXT, PARQUET),
        default=TEXT,
        help="default: %(default)s",
    )


def _add_field_options(
    parser: argparse.ArgumentParser, title: str, defaults: object, option_specs: dict
) -> None:
    group = parser.add_argument_group(title)
    for name, (arg_type, text) in option_specs.items():
        default = getattr(defaults, name)
        text = text if default is None else f"{text} (default: {default})"
        group.add_argument(
            f"--{name.replace('_', '-')}", type=arg_type, default=default, help=text
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Unknown or abbreviated options are rejected."""
    parser = argparse.ArgumentParser(
        prog="topicloom", description=__doc__, allow_abbrev=False
    )
    subparsers = parser.add_subparsers(dest="mode", required=True)

    train_parser = subparsers.add_parser(
        "train", help="fit a model and write what is asked for", allow_abbrev=False
    )
    train_parser.set_defaults(command=_train)
    _add_line_options(train_parser)
    train_parser.add_argument(
        "--stop-word-file", help="words to drop besides the default English ones"
    )
    train_parser.add_argument(
        "--checkpoint-dir",
        help="keep checkpoints here, from which a stopped run goes on",
    )
    train_parser.add_argument(
        "--start-from",
        metavar="MODEL_DIR",
        help="begin with this model's topics, keeping their order",
    )
    _add_field_options(train_parser, "model", TrainingSettings(), SETTING_OPTIONS)
    _add_field_options(
        train_parser,
        "outputs, each replacing an earlier one",
        TrainingOutputs(),
        OUTPUT_OPTIONS,
    )

    predict_parser = subparsers.add_parser(
        "predict",
        help="write the topic mixture of every valid line",
        allow_abbrev=False,
    )
    predict_parser.set_defaults(command=_predict)
    _add_line_options(predict_parser)
    predict_parser.add_argument(
        "--model-dir",
        required=True,
        type=_path,
        help="a model saved by train or by spark.mllib",
    )
    predict_parser.add_argument(
        "--mixtures-dir",
        required=True,
        type=_path,
        help="the output, which replaces an earlier one",
    )
    predict_parser.add_argument(
        "--vocab-dir",
        help="'term index' text or a table, to use in place of the model's own",
    )
    predict_parser.add_argument(
        "--tokenizer",
        choices=[tokenizer.value for tokenizer in Tokenizer],
        help="how to split text; by default as in training, or at spaces with case kept if --vocab-dir is given",
    )

    for name, command, help_text in (
        (
            "import",
            _import,
            "turn a spark.mllib model and its vocabulary text into a model folder",
        ),
        (
            "export",
            _export,
            "turn a model folder into a spark.mllib model and its vocabulary text",
        ),
    ):
        convert_parser = subparsers.add_parser(name, help=help_text, allow_abbrev=False)
        convert_parser.set_defaults(command=command)
        convert_parser.add_argument(
            "--model-dir", required=True, type=_path, help="the model to read"
        )
        convert_parser.add_argument(
            "--vocab-dir",
            required=True,
            type=_path,
            help="the spark.mllib model's vocabulary text",
        )
        convert_parser.add_argument(
            "--output-dir", required=True, type=_path, help="the model to write"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI."""
    run_command(build_parser(), argv)
