"""End-to-end CLI tests, from input text files to written outputs. The malformed lines are synthetic."""

import gzip
import json
import os
import random
import subprocess
import sys
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.brute_force import (
    ReferenceDataset,
    ReferenceModel,
    parse,
    space_tokens,
    whitespace_tokens,
)
from tests.compare import (
    assert_same_rows,
    collect_term_topic_counts,
    collect_rows,
    read_output_lines,
)
from tests.small_tables import TOPIC_WORDS, generate_topic_text
from topicloom.cli import file_topics, query, topics
from topicloom.plans.prepare import prepare_corpus
from topicloom.queries import corpus, vocabulary
from topicloom.sources.files import REPORT_FILE
from topicloom.sources.model_store import load_model
from topicloom.sources.text_files import read_whole_files

OUTPUTS = (
    "model",
    "vocab",
    "topic-words",
    "mixtures",
    "top-topics",
    "rejects",
    "report",
)


def build_argv(*words, **options):
    return [
        *map(str, words),
        *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
    ]


def build_output_options(output_dir):
    return {f"{name}_dir": output_dir / name for name in OUTPUTS}


def encode_lines(rows, line_ending="\n"):
    return "".join((row["raw_line"] or "") + line_ending for row in rows).encode()


def write_files(root, contents):
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)


def read_mixtures(mixtures_dir):
    return sorted(
        (int(line.split(" ")[0]), json.loads(line.split(" ")[1]))
        for line in read_output_lines(mixtures_dir)
    )


def capture_cli_error(capsys, argv, main=topics.main):
    with pytest.raises(SystemExit) as exc_info:
        main(argv)
    assert exc_info.value.code != 0
    return capsys.readouterr().err


@pytest.fixture(scope="module")
def plain(small_dir):
    return ReferenceDataset(small_dir)


@pytest.fixture(scope="module")
def inputs(spark, plain, tmp_path_factory):
    """Write the small corpus across three directories, one with CRLF line endings and one gzip-compressed."""
    root = tmp_path_factory.mktemp("text")
    rows = plain.rows("corpus_lines")
    contents = {
        "a/1.txt": encode_lines(rows[:40]),
        "b c+d/1.txt": encode_lines(rows[40:80], "\r\n"),
        "e/deeper/1.txt.gz": gzip.compress(encode_lines(rows[80:])),
        "new/1.txt": encode_lines(plain.rows("incoming_lines")),
        "stop.txt": encode_lines(plain.rows("stopword_lines")),
    }
    write_files(root, contents)
    return root


def run_train_command(inputs, **options):
    corpus_args = [
        "--corpus-dir",
        f"{inputs / 'a'},{inputs / 'b c+d'}",
        "--corpus-dir",
        inputs / "e",
    ]
    topics.main(
        build_argv("train", *corpus_args, stop_word_file=inputs / "stop.txt", **options)
    )


@pytest.fixture(scope="module")
def trained(inputs, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("trained")
    run_train_command(
        inputs,
        k=3,
        max_iterations=3,
        vocab_size=-1,
        topics_per_document=9,
        **build_output_options(output_dir),
    )
    return output_dir


@pytest.fixture(scope="module")
def saved(spark, trained):
    model = load_model(spark, str(trained / "model"))
    return ReferenceModel(
        collect_term_topic_counts(model),
        dict(collect_rows(model.vocabulary.select("term", "term_id"))),
        alpha=5,
        eta=5,
    )


def test_train_preserves_all_terms(trained, saved, plain):
    assert sorted(saved.vocabulary, key=saved.vocabulary.get) == list(
        plain.vocabulary()
    )
    assert saved.counts.sum(axis=1) == pytest.approx(list(plain.vocabulary().values()))
    assert f"a b {saved.vocabulary['a,b']}" in read_output_lines(trained / "vocab")


def test_train_writes_mixtures_and_at_most_k_top_topics(trained, plain):
    mixtures = dict(read_mixtures(trained / "mixtures"))
    assert set(mixtures) == {
        doc_id for doc_id, terms in plain.documents().items() if terms
    }
    top_topics = [
        line.split("\t") for line in read_output_lines(trained / "top-topics")
    ]
    assert len(top_topics) == len(mixtures)
    for doc_id, *pairs in top_topics:
        ranked = sorted(enumerate(mixtures[int(doc_id)]), key=lambda pair: -pair[1])
        assert list(zip(map(int, pairs[::2]), map(float, pairs[1::2]))) == ranked


def test_train_writes_one_line_of_words_per_topic(trained, saved):
    lines = read_output_lines(trained / "topic-words")
    assert [line.count("\t") for line in lines] == [9, 9, 9]
    for topic, term, weight in (
        triple.split(" ") for line in lines for triple in line.split("\t")
    ):
        counts = saved.counts[:, int(topic)]
        assert float(weight) == pytest.approx(
            counts[saved.vocabulary[term]] / counts.sum()
        )


def test_train_quarantines_invalid_lines_and_writes_report(
    spark, trained, saved, plain
):
    parse_results = (parse(row["raw_line"]) for row in plain.rows("corpus_lines"))
    reject_counts = Counter(
        result for result in parse_results if isinstance(result, str)
    )
    [report] = map(json.loads, read_output_lines(trained / "report"))
    assert (
        Counter(pq.read_table(trained / "rejects")["reason"].to_pylist())
        == report["rejected_lines"]
        == reject_counts
    )
    assert report["corpus"]["n_docs"] == len(plain.documents())
    _, term_ids, counts, doc_counts = zip(
        *collect_rows(load_model(spark, str(trained / "model")).documents)
    )
    log_likelihood = saved.log_likelihood(
        list(zip(term_ids, map(np.array, counts))), np.array(doc_counts)
    )
    assert report["avg_log_likelihood"] == pytest.approx(
        log_likelihood / len(plain.documents())
    )


def test_rerun_overwrites_all_previous_outputs(spark, inputs, tmp_path, capsys):
    run_train_command(inputs, k=4, max_iterations=1, **build_output_options(tmp_path))
    assert "Log-likelihood per document: -" in capsys.readouterr().out
    previous_files = set(tmp_path.rglob("part-*"))
    options = dict(
        algorithm="ONLINE", k=2, vocab_size=5, max_iterations=2, doc_concentration=-1
    )
    run_train_command(
        inputs, **options, output_format="parquet", **build_output_options(tmp_path)
    )
    stdout = capsys.readouterr().out
    assert "Terms: 5" in stdout and "TOPIC 1" in stdout and "TOPIC 2" not in stdout
    assert not previous_files & set(tmp_path.rglob("part-*"))
    model = load_model(spark, str(tmp_path / "model"))
    assert (
        model.settings.algorithm,
        model.settings.doc_concentration,
        model.documents,
    ) == ("online", 0.5, None)
    assert len(pq.read_table(tmp_path / "mixtures")) == model.settings.corpus_size


def assert_scored(mixtures_dir, model, plain, tokenize):
    lines = plain.valid_lines("incoming_lines")
    expected = sorted(
        (line["did"], list(model.mixture(*model.vector(tokenize(line["content"])))))
        for line in lines
    )
    (actual_ids, actual_mixtures), (expected_ids, expected_mixtures) = zip(
        *read_mixtures(mixtures_dir)
    ), zip(*expected)
    assert actual_ids == expected_ids
    np.testing.assert_allclose(actual_mixtures, expected_mixtures, atol=1e-7)


def test_predict_in_subprocess_with_default_settings_uses_saved_model_only(
    inputs, trained, saved, plain, tmp_path
):
    paths = dict(
        model_dir=trained / "model",
        mixtures_dir=tmp_path / "mixtures",
        rejects_dir=tmp_path / "rejects",
    )
    command = [
        sys.executable,
        "-m",
        "topicloom",
        *build_argv("predict", corpus_dir=inputs / "new", **paths),
    ]
    env = os.environ | {
        "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"
    }
    subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        env=env,
        check=True,
        capture_output=True,
        timeout=300,
    )
    assert_scored(tmp_path / "mixtures", saved, plain, whitespace_tokens)
    n_invalid = len(plain.rows("incoming_lines")) - len(
        plain.valid_lines("incoming_lines")
    )
    assert len(pq.read_table(tmp_path / "rejects")) == n_invalid


def test_predict_with_text_vocabulary_is_case_sensitive_and_keeps_last_duplicate(
    inputs, trained, saved, plain, tmp_path
):
    (tmp_path / "vocab").mkdir()
    (tmp_path / "vocab/part-0").write_text("boat 5\noven 1\nriver 2\n")
    (tmp_path / "vocab/part-1").write_text(
        "Boat 3\nboat 0\nriver x\norbit 999\n" + "padding\n" * 50
    )
    paths = dict(
        model_dir=trained / "model",
        vocab_dir=tmp_path / "vocab",
        mixtures_dir=tmp_path / "mixtures",
    )
    topics.main(build_argv("predict", corpus_dir=inputs / "new", **paths))
    text_vocab_model = ReferenceModel(
        saved.counts, {"boat": 0, "oven": 1, "Boat": 3}, alpha=5, eta=5
    )
    assert_scored(tmp_path / "mixtures", text_vocab_model, plain, space_tokens)


def test_predict_with_vocabulary_table_matches_model_vocabulary(
    spark, inputs, trained, saved, plain, tmp_path, capsys
):
    load_model(spark, str(trained / "model")).vocabulary.write.parquet(
        str(tmp_path / "table")
    )
    (tmp_path / "unusable.txt").write_text("boat\nsail x\n")
    argv = build_argv(
        "predict",
        corpus_dir=inputs / "new",
        model_dir=trained / "model",
        mixtures_dir=tmp_path / "out",
    )
    topics.main([*argv, *build_argv(vocab_dir=tmp_path / "table")])
    assert "no usable entry" in capture_cli_error(
        capsys, [*argv, *build_argv(vocab_dir=tmp_path / "unusable.txt")]
    )
    assert_scored(tmp_path / "out", saved, plain, whitespace_tokens)


def test_exported_model_round_trips_and_matches_reference_predictions(
    spark, inputs, trained, saved, plain, tmp_path
):
    export_paths = dict(model_dir=tmp_path / "mllib", vocab_dir=tmp_path / "vocab")
    topics.main(
        build_argv(
            "export",
            **export_paths
            | dict(model_dir=trained / "model", output_dir=tmp_path / "mllib"),
        )
    )
    assert read_output_lines(tmp_path / "vocab") == read_output_lines(trained / "vocab")
    topics.main(build_argv("import", **export_paths, output_dir=tmp_path / "copy"))
    imported, original = (
        load_model(spark, str(path)) for path in (tmp_path / "copy", trained / "model")
    )
    assert (collect_term_topic_counts(imported) == saved.counts).all()
    assert sorted(collect_rows(imported.documents)) == sorted(
        collect_rows(original.documents)
    )
    topics.main(
        build_argv(
            "predict",
            corpus_dir=inputs / "new",
            **export_paths,
            mixtures_dir=tmp_path / "out",
        )
    )
    text_vocab_model = ReferenceModel(
        saved.counts,
        dict(collect_rows(imported.vocabulary.select("term", "term_id"))),
        alpha=5,
        eta=5,
    )
    assert_scored(tmp_path / "out", text_vocab_model, plain, space_tokens)


@pytest.mark.parametrize("output", ["seg/b", "seg/b/below"])
def test_rejects_output_path_overlapping_input_glob(trained, tmp_path, capsys, output):
    write_files(tmp_path, {"seg/a/part-0": b"1 boat", "seg/b/part-0": b"2 oven"})
    paths = dict(corpus_dir=tmp_path / "seg/*", mixtures_dir=tmp_path / output)
    assert "overlaps" in capture_cli_error(capsys, build_argv("train", **paths))
    assert "overlaps" in capture_cli_error(
        capsys, build_argv("predict", model_dir=trained / "model", **paths)
    )
    assert (tmp_path / "seg/b/part-0").read_bytes() == b"2 oven"


def test_hidden_files_are_rejected_and_listed_in_error(spark, tmp_path, capsys):
    names = ["a.txt", "_SUCCESS", "_index.txt", "_drafts/b.txt", "deep/er/.c.txt"]
    write_files(tmp_path / "tree", dict.fromkeys(names, b"boat"))
    message = capture_cli_error(
        capsys,
        build_argv(input_dir=tmp_path / "tree", listing_dir=tmp_path / "out"),
        file_topics.main,
    )
    assert (
        all(name in message for name in ("_index.txt", "_drafts", "er/.c.txt"))
        and "_SUCCESS" not in message
    )
    assert collect_rows(
        read_whole_files(spark, str(tmp_path / "tree"), skip_hidden=True)
    ) == [("a.txt", "boat")]


def test_prepare_corpus_writes_stats_alongside_tables(small, plain, tmp_path):
    prepare_corpus(small.corpus_lines(), small.stop_words(), 10, str(tmp_path))
    totals, reject_counts = (
        json.loads((tmp_path / table / REPORT_FILE).read_text())
        for table in ("vectors", "rejects")
    )
    assert (totals["n_docs"], totals["vocab_size"]) == (len(plain.documents()), 10)
    assert reject_counts == Counter(
        pq.read_table(tmp_path / "rejects")["reason"].to_pylist()
    )


def test_predict_rejects_incomplete_model_dir(inputs, tmp_path, capsys):
    argv = build_argv(
        "predict",
        corpus_dir=inputs / "new",
        model_dir=inputs / "a",
        mixtures_dir=tmp_path / "out",
    )
    assert "cut short" in capture_cli_error(capsys, argv)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("argv", "message"),
    [
        ([], "required"),
        (["Predict"], "invalid choice"),
        (["train"], "--corpus-dir"),
        (["train", "--corpus-dir=a,"], "must not be empty"),
        (["train", "--corpus-dir=a", "--topics=3"], "unrecognized"),
        (["train", "--corpus-dir=a", "--vocab=3"], "unrecognized"),
        (["train", "--corpus-dir=a", "--k=1"], "at least 2"),
        (["train", "--corpus-dir=a", "--algorithm=gibbs"], "em or online"),
        (["train", "--corpus-dir=a", "--words-per-topic=0"], "positive"),
        (["train", "--corpus-dir=no-such-folder"], "does not exist"),
        (["predict", "--corpus-dir=a", "--model-dir=b"], "--mixtures-dir"),
        (
            ["predict", "--corpus-dir=a", "--model-dir=b", "--mixtures-dir=c", "--k=3"],
            "unrecognized",
        ),
    ],
)
def test_rejects_invalid_arguments(spark, capsys, argv, message):
    assert message in capture_cli_error(capsys, argv)


def test_outputs_do_not_overwrite_inputs_or_unrelated_files(inputs, tmp_path, capsys):
    (tmp_path / "notes.txt").write_text("keep me")
    for message, outputs in (
        ("overlaps", dict(model_dir=inputs)),
        (
            "overlaps",
            dict(model_dir=tmp_path / "out", vocab_dir=tmp_path / "out/vocab"),
        ),
        (
            "overlaps",
            dict(
                model_dir=tmp_path / "out", checkpoint_dir=tmp_path / "out/checkpoints"
            ),
        ),
        ("no earlier output", dict(model_dir=tmp_path)),
        ("no earlier output", dict(model_dir=tmp_path / "notes.txt")),
    ):
        assert message in capture_cli_error(
            capsys, build_argv("train", corpus_dir=inputs / "a", **outputs)
        )
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_train_with_empty_vocabulary_preserves_existing_model(
    spark, trained, tmp_path, capsys
):
    (tmp_path / "1.txt").write_text("1 the of\nno id\n")
    assert "no term" in capture_cli_error(
        capsys, build_argv("train", corpus_dir=tmp_path, model_dir=trained / "model")
    )
    assert load_model(spark, str(trained / "model")).settings.k == 3


def test_file_topics_reads_whole_files_and_is_deterministic(spark, tmp_path, capsys):
    rng = random.Random(1)
    input_dir = tmp_path / "my files+1"
    texts = {
        f"shelf {n % 3}/x={n}/100% é.txt": generate_topic_text(rng, n % 2, 0).replace(
            " ", ",\r\n"
        )
        for n in range(30)
    }
    write_files(input_dir, {name: text.encode() for name, text in texts.items()})
    assert dict(collect_rows(read_whole_files(spark, str(input_dir)))) == texts
    listings = []
    for _ in range(2):
        file_topics.main(
            build_argv(
                input_dir=input_dir,
                listing_dir=tmp_path / "listing",
                k=2,
                passes=4,
                words_per_topic=3,
            )
        )
        listings.append(capsys.readouterr().out.splitlines())
    assert listings[0] == listings[1] == sorted(read_output_lines(tmp_path / "listing"))
    assert [line.split(": ")[0] for line in listings[0]] == ["Topic #0", "Topic #1"]
    assert all(
        len(set(line.split(" ")) & {*TOPIC_WORDS[0], *TOPIC_WORDS[1]}) == 3
        for line in listings[0]
    )


def test_query_runs_by_name_without_stopping_existing_session(
    spark, small_dir, plain, tmp_path, capsys
):
    with ThreadPoolExecutor() as pool:
        pool.submit(
            query.main,
            build_argv("stop_word_list", data_dir=small_dir, output_dir=tmp_path),
        ).result()
    assert {
        row.term for row in spark.read.parquet(str(tmp_path)).collect()
    } == plain.stop_words()
    assert "invalid choice" in capture_cli_error(
        capsys, ["counts_by_index"], query.main
    )


def test_queries_read_plain_text_data_dir(spark, small_dir, plain, tmp_path):
    assert (
        corpus.stop_word_list(spark, str(tmp_path))
        .filter("in_default AND NOT in_custom")
        .count()
        == 181
    )
    contents = {
        f"corpus_lines/{n}/1.txt": encode_lines(plain.rows("corpus_lines")[n::2])
        for n in range(2)
    }
    contents |= {
        f"text_files/{row['file_path']}": (row["content"] or "").encode()
        for row in plain.rows("text_files")
    }
    write_files(
        tmp_path,
        contents | {"stopword_lines.txt": encode_lines(plain.rows("stopword_lines"))},
    )
    for query_fn in (corpus.prepare_corpus, vocabulary.file_word_counts):
        assert_same_rows(
            query_fn(spark, str(tmp_path)), collect_rows(query_fn(spark, small_dir))
        )


@pytest.mark.parametrize(
    ("main", "argv"),
    [(topics.main, ["train"]), (file_topics.main, []), (query.main, [])],
)
def test_help_is_printed(capsys, main, argv):
    with pytest.raises(SystemExit, match="0"):
        main([*argv, "--help"])
    assert "usage: topicloom" in capsys.readouterr().out
