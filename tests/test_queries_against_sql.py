"""Check that every query with a SQL equivalent returns the same rows and column types as DuckDB."""

from pathlib import Path

import duckdb
import pytest

from tests.compare import assert_columns, assert_same_rows
from topicloom.queries import (
    arrivals,
    arrivals_sql,
    corpus,
    corpus_sql,
    models,
    models_sql,
    scoring,
    scoring_sql,
    vocabulary,
    vocabulary_sql,
)

SQL = {
    corpus.corpus_parse: corpus_sql.VALID_CORPUS_LINES,
    corpus.corpus_rejects: corpus_sql.REJECTED_CORPUS_LINES,
    corpus.corpus_repeated_ids: corpus_sql.REPEATED_IDS,
    corpus.corpus_tokens: corpus_sql.LINE_TOKENS,
    corpus.prepare_corpus: corpus_sql.DOCUMENT_VECTORS,
    corpus.corpus_summary: corpus_sql.CORPUS_SUMMARY,
    corpus.corpus_folder_profile: corpus_sql.FOLDER_PROFILE,
    corpus.stop_word_list: corpus_sql.STOP_WORDS,
    corpus.stop_word_removal: corpus_sql.LINE_TERMS,
    corpus.stop_word_impact: corpus_sql.STOP_WORD_IMPACT,
    corpus.stop_word_candidates: corpus_sql.STOP_WORD_CANDIDATES,
    vocabulary.term_frequencies: vocabulary_sql.TERM_FREQUENCIES_SQL,
    vocabulary.vocabulary_build: vocabulary_sql.VOCABULARY_SQL,
    vocabulary.vocabulary_uncapped: vocabulary_sql.UNCAPPED_VOCABULARY_SQL,
    vocabulary.vocabulary_export: vocabulary_sql.VOCABULARY_TEXT_SQL,
    vocabulary.vocabulary_export_losses: vocabulary_sql.VOCABULARY_TEXT_LOSSES_SQL,
    vocabulary.vocabulary_load: corpus_sql.SAVED_VOCABULARIES,
    vocabulary.vocabulary_coverage: vocabulary_sql.VOCABULARY_COVERAGE_SQL,
    vocabulary.vocabulary_drift: vocabulary_sql.VOCABULARY_DRIFT_SQL,
    vocabulary.unknown_terms: vocabulary_sql.UNKNOWN_TERMS_SQL,
    vocabulary.tokenizer_mismatch: vocabulary_sql.TOKENIZER_MISMATCH_SQL,
    vocabulary.file_vocabulary: vocabulary_sql.FILE_VOCABULARY_SQL,
    vocabulary.file_word_counts: vocabulary_sql.FILE_WORD_COUNTS_SQL,
    scoring.scoring_vectors: scoring_sql.SCORING_VECTORS_SQL,
    models.model_validation: models_sql.MODEL_VALIDATION_SQL,
    models.model_export_for_scoring: models_sql.EXPORTED_TERM_WEIGHTS_SQL,
    models.export_mllib_model: models_sql.MLLIB_MODEL_VALUES_SQL,
    models.topic_words: models_sql.TOPIC_WORDS_SQL,
    models.topic_listing: models_sql.TOPIC_LISTING_SQL,
    models.topic_coherence: models_sql.TOPIC_COHERENCE_SQL,
    models.topic_alignment: models_sql.TOPIC_ALIGNMENT_SQL,
    models.doc_topic_mixtures: models_sql.DOCUMENT_MIXTURES_SQL,
    models.top_topics_per_doc: models_sql.TOP_TOPICS_SQL,
    models.top_docs_per_topic: models_sql.TOP_DOCUMENTS_SQL,
    models.topic_sizes: models_sql.TOPIC_SIZES_SQL,
    models.topic_pairs: models_sql.TOPIC_PAIRS_SQL,
    models.training_log_likelihood: models_sql.TRAINING_LOG_LIKELIHOOD_SQL,
    models.worst_fit_documents: models_sql.WORST_FIT_DOCUMENTS_SQL,
    models.term_topic_assignments: models_sql.TERM_TOPIC_ASSIGNMENTS_SQL,
    arrivals.corpus_upsert: arrivals_sql.MERGED_DOCUMENTS,
    arrivals.prepare_merged_corpus: arrivals_sql.MERGED_DOCUMENT_VECTORS,
    arrivals.vocabulary_refresh: arrivals_sql.RENEWED_VOCABULARY,
    arrivals.stream_ingest: arrivals_sql.INGESTED_LINES,
    arrivals.stream_term_frequencies: arrivals_sql.ARRIVED_TERM_COUNTS,
    arrivals.stream_unknown_rate: arrivals_sql.DAILY_UNKNOWN_RATES,
}
QUERIES_WITH_LOOKUP_TABLES = [
    corpus.prepare_corpus,
    corpus.stop_word_removal,
    vocabulary.file_word_counts,
    vocabulary.tokenizer_mismatch,
    scoring.scoring_vectors,
    models.model_export_for_scoring,
    models.topic_coherence,
    models.training_log_likelihood,
    models.term_topic_assignments,
]


def to_spark_type(duckdb_type):
    if duckdb_type.endswith("[]"):
        return f"array<{to_spark_type(duckdb_type[:-2])}>"
    return {"VARCHAR": "string", "INTEGER": "int"}.get(duckdb_type, duckdb_type.lower())


def assert_query_matches_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
            )
        expected = connection.execute(SQL[query]).fetchall()
        schema = ", ".join(
            f"{name} {to_spark_type(str(dtype))}"
            for name, dtype, *_ in connection.description
        )
    result_df = query(spark, data_dir)
    assert_columns(result_df, schema)
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("query", SQL)
def test_query_matches_sql(spark, data_dir, query):
    assert_query_matches_sql(spark, data_dir, query)


@pytest.mark.parametrize("query", SQL)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_query_matches_sql(spark, empty_dir, query)


@pytest.mark.parametrize("query", QUERIES_WITH_LOOKUP_TABLES)
def test_query_matches_sql_with_broadcast_disabled(
    spark, small_dir, forbid_broadcast, query
):
    forbid_broadcast()
    assert_query_matches_sql(spark, small_dir, query)
