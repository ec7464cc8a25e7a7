"""DuckDB reference SQL for the corpus queries."""

from topicloom.operators.stop_words import ENGLISH_STOP_WORDS
from topicloom.queries.text_sql import classify_lines_sql, whitespace_tokens_sql

CLASSIFIED_CORPUS_LINES = classify_lines_sql("corpus_lines")

VALID_CORPUS_LINES = f"SELECT line_id, corpus_dir, did, content FROM ({CLASSIFIED_CORPUS_LINES}) WHERE reason IS NULL"

REJECTED_CORPUS_LINES = f"""
    SELECT line_id, corpus_dir, file_name, raw_line, reason FROM ({CLASSIFIED_CORPUS_LINES}) WHERE reason IS NOT NULL
"""

REPEATED_IDS = f"""
    SELECT did, count(*) AS n_lines, count(DISTINCT content) AS n_contents, count(DISTINCT corpus_dir) AS n_dirs,
           min(line_id) AS first_line_id
    FROM ({VALID_CORPUS_LINES}) GROUP BY did HAVING count(*) > 1
"""

LINE_TOKENS = f"SELECT line_id, did, {whitespace_tokens_sql('content')} AS tokens FROM ({VALID_CORPUS_LINES})"

STOP_WORDS = rf"""
    SELECT term, bool_or(NOT is_custom) AS in_default, bool_or(is_custom) AS in_custom
    FROM (
        SELECT unnest(string_split($${" ".join(ENGLISH_STOP_WORDS)}$$, ' ')) AS term, false AS is_custom
        UNION ALL
        SELECT unnest({whitespace_tokens_sql("words")}), true
        FROM (SELECT regexp_replace(raw_line, '^[\x00-\x20]*\|', '') AS words FROM stopword_lines)
    )
    GROUP BY term
"""

# Defines the CTEs ``lines``, ``stop_words``, ``tokens`` and ``terms``.
CORPUS_TERMS = f"""
    lines AS ({VALID_CORPUS_LINES}),
    stop_words AS ({STOP_WORDS}),
    tokens AS (SELECT line_id, corpus_dir, did, unnest({whitespace_tokens_sql("content")}) AS term FROM lines),
    terms AS (SELECT * FROM tokens ANTI JOIN stop_words USING (term))
"""

LINE_TERMS = f"""
    WITH lines AS ({LINE_TOKENS}),
    tokens AS (SELECT line_id, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS place FROM lines),
    kept AS (
        SELECT line_id, list(term ORDER BY place) AS terms
        FROM tokens ANTI JOIN ({STOP_WORDS}) USING (term) GROUP BY line_id
    )
    SELECT line_id, did, coalesce(terms, []) AS terms, len(tokens) - coalesce(len(terms), 0) AS n_removed
    FROM lines LEFT JOIN kept USING (line_id)
"""

STOP_WORD_IMPACT = f"""
    WITH {CORPUS_TERMS}
    SELECT term, in_custom, count(did) AS n_removed, count(DISTINCT did) AS n_docs
    FROM stop_words LEFT JOIN tokens USING (term) GROUP BY term, in_custom
"""

# Extends CORPUS_TERMS with the CTE ``ranked``: all terms, indexed in vocabulary order.
RANKED_TERMS = f"""
    {CORPUS_TERMS},
    ranked AS (
        SELECT row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS term_id, term, count(*) AS freq
        FROM terms GROUP BY term
    )
"""

DOCUMENT_VECTORS = f"""
    WITH {RANKED_TERMS},
    entries AS (
        SELECT did, term_id, count(*) AS n FROM terms JOIN ranked USING (term) WHERE term_id < 10000 GROUP BY ALL
    ),
    vectors AS (
        SELECT did, list(term_id ORDER BY term_id) AS term_ids, list(n ORDER BY term_id) AS term_counts
        FROM entries GROUP BY did
    )
    SELECT did, coalesce(term_ids, []) AS term_ids, coalesce(term_counts, []) AS term_counts
    FROM (SELECT DISTINCT did FROM lines) LEFT JOIN vectors USING (did)
"""

CORPUS_SUMMARY = f"""
    WITH documents AS ({DOCUMENT_VECTORS})
    SELECT (SELECT count(*) FROM corpus_lines) AS n_lines,
           (SELECT count(*) FROM ({VALID_CORPUS_LINES})) AS valid_lines,
           count(*) AS n_docs,
           count(*) FILTER (len(term_ids) = 0) AS empty_docs,
           (SELECT count(DISTINCT term_id) FROM (SELECT unnest(term_ids) AS term_id FROM documents)) AS vocab_size,
           coalesce(sum(len(term_ids)), 0)::BIGINT AS doc_term_pairs,
           coalesce(sum(list_sum(term_counts)), 0)::BIGINT AS known_tokens
    FROM documents
"""

FOLDER_PROFILE = f"""
    WITH {CORPUS_TERMS},
    by_line AS (
        SELECT corpus_dir, count(DISTINCT file_name) AS n_files, count(*) AS n_lines, count(did) AS valid_lines,
               count(DISTINCT did) AS n_docs
        FROM corpus_lines LEFT JOIN lines USING (line_id, corpus_dir) GROUP BY corpus_dir
    ),
    by_term AS (
        SELECT corpus_dir, sum(freq) AS n_tokens, count(*) AS n_terms, first(term ORDER BY freq DESC, term) AS top_term
        FROM (SELECT corpus_dir, term, count(*) AS freq FROM terms GROUP BY ALL) GROUP BY corpus_dir
    )
    SELECT by_line.*, coalesce(n_tokens, 0)::BIGINT AS n_tokens, coalesce(n_terms, 0) AS n_terms, top_term
    FROM by_line LEFT JOIN by_term USING (corpus_dir)
"""

SAVED_VOCABULARIES = """
    WITH fields AS (
        SELECT model_name, line_no, split_part(raw_line, ' ', 1) AS term, split_part(raw_line, ' ', 2) AS index_text
        FROM vocab_lines WHERE instr(raw_line, ' ') > 1
    ),
    winners AS (SELECT * FROM fields QUALIFY line_no = max(line_no) OVER (PARTITION BY model_name, term))
    SELECT model_name, term, TRY_CAST(index_text AS INTEGER) AS term_index, line_no
    FROM winners JOIN saved_models USING (model_name)
    WHERE regexp_full_match(index_text, '[0-9]+') AND TRY_CAST(index_text AS INTEGER) < vocab_size
"""

CURRENT_VOCABULARY = f"SELECT term, term_index FROM ({SAVED_VOCABULARIES}) WHERE model_name = 'em_current'"

STOP_WORD_CANDIDATES = f"""
    WITH {CORPUS_TERMS},
    widespread AS (
        SELECT term, count(DISTINCT did) AS doc_freq FROM terms GROUP BY term
        HAVING 100 * doc_freq >= (SELECT count(DISTINCT did) FROM lines)
    ),
    shares AS (
        SELECT term, unnest(topic_counts) / list_sum(topic_counts) AS p
        FROM ({CURRENT_VOCABULARY}) JOIN model_terms USING (term_index) WHERE model_name = 'em_current'
    )
    SELECT term, doc_freq, topic_spread
    FROM widespread
    LEFT JOIN (SELECT term, -sum(p * ln(p)) / ln(count(*)) AS topic_spread FROM shares GROUP BY term) USING (term)
"""
