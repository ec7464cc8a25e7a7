"""DuckDB reference SQL for the vocabulary queries."""

from topicloom.queries.corpus_sql import (
    CORPUS_TERMS,
    CURRENT_VOCABULARY,
    RANKED_TERMS,
    STOP_WORDS,
)
from topicloom.queries.scoring_sql import VALID_NEW_LINES_SQL
from topicloom.queries.text_sql import (
    space_tokens_sql,
    to_utc_sql,
    whitespace_tokens_sql,
    word_tokens_sql,
)

TERM_FREQUENCIES_SQL = f"""
    WITH {CORPUS_TERMS} SELECT term, count(*) AS freq, count(DISTINCT did) AS doc_freq FROM terms GROUP BY term
"""

VOCABULARY_SQL = f"WITH {RANKED_TERMS} SELECT * FROM ranked WHERE term_id < 10000"

UNCAPPED_VOCABULARY_SQL = f"""
    WITH {RANKED_TERMS} SELECT *, (sum(freq) OVER (ORDER BY term_id))::BIGINT AS cum_freq FROM ranked
"""

VOCABULARY_TEXT_SQL = f"""
    SELECT term_id, replace(regexp_replace(term, '[()]', '', 'g'), ',', ' ') || ' ' || term_id AS text_line
    FROM ({VOCABULARY_SQL})
"""

VOCABULARY_TEXT_LOSSES_SQL = f"""
    WITH written AS ({VOCABULARY_TEXT_SQL}),
    last_lines AS (
        SELECT split_part(text_line, ' ', 1) AS term, arg_max(split_part(text_line, ' ', 2), term_id) AS index_text
        FROM written GROUP BY term
    ),
    read_back AS (
        SELECT term, TRY_CAST(index_text AS BIGINT) AS read_index FROM last_lines
        WHERE regexp_full_match(index_text, '[0-9]+') AND read_index < (SELECT count(*) FROM written)
    )
    SELECT term_id, term, freq, read_index, if(read_index IS NULL, 'lost', 'moved') AS outcome
    FROM ({VOCABULARY_SQL}) LEFT JOIN read_back USING (term) WHERE read_index IS DISTINCT FROM term_id
"""

VOCABULARY_COVERAGE_SQL = f"""
    WITH {RANKED_TERMS},
    entries AS (SELECT did, term_id, count(*) AS n FROM terms JOIN ranked USING (term) GROUP BY ALL)
    SELECT size_limit, count(DISTINCT term_id) AS vocab_size, coalesce(sum(n), 0)::BIGINT AS known_tokens,
           sum(n) / (SELECT count(*) FROM terms) AS token_share, count(term_id) AS doc_term_pairs,
           (SELECT count(DISTINCT did) FROM lines) - count(DISTINCT did) AS empty_docs
    FROM (VALUES (1000), (10000), (64285)) AS limits (size_limit) LEFT JOIN entries ON term_id < size_limit
    GROUP BY size_limit
"""

VOCABULARY_DRIFT_SQL = f"""
    WITH {RANKED_TERMS}
    SELECT term, term_index AS old_index, if(ranked.term_id < 10000, ranked.term_id, NULL) AS term_id,
           coalesce(freq, 0) AS freq,
           CASE WHEN term_index IS NULL THEN 'added'
                WHEN ranked.term_id < 10000 THEN 'kept' ELSE 'dropped' END AS outcome
    FROM ranked FULL JOIN ({CURRENT_VOCABULARY}) USING (term) WHERE ranked.term_id < 10000 OR term_index IS NOT NULL
"""

NEW_TERMS_SQL = f"""
    SELECT * FROM (SELECT line_id, arrived_at, unnest({whitespace_tokens_sql("content")}) AS term FROM ({VALID_NEW_LINES_SQL}))
    ANTI JOIN ({STOP_WORDS}) USING (term)
"""

UNKNOWN_TERMS_SQL = f"""
    SELECT term, count(*) AS freq, count(DISTINCT line_id) AS n_lines, {to_utc_sql("min(arrived_at)")} AS first_arrived_at
    FROM ({NEW_TERMS_SQL}) ANTI JOIN ({CURRENT_VOCABULARY}) USING (term) GROUP BY term
"""

TOKENIZER_MISMATCH_SQL = f"""
    WITH lines AS ({VALID_NEW_LINES_SQL}),
    tokens AS (
        SELECT line_id, unnest({space_tokens_sql("content")}) AS term, 1 AS scoring, 0 AS training FROM lines
        UNION ALL
        SELECT line_id, unnest({whitespace_tokens_sql("content")}), 0, 1 FROM lines
    ),
    entries AS (
        SELECT line_id, term_index, sum(scoring) AS scoring, sum(training) AS training
        FROM tokens JOIN ({CURRENT_VOCABULARY}) USING (term) GROUP BY line_id, term_index
    )
    SELECT coalesce(feed, '(none)') AS feed, count(DISTINCT line_id) AS n_lines,
           coalesce(sum(scoring), 0)::BIGINT AS known_scoring, coalesce(sum(training), 0)::BIGINT AS known_training,
           count(DISTINCT line_id) FILTER (scoring <> training) AS changed_lines
    FROM lines LEFT JOIN entries USING (line_id) GROUP BY 1
"""

FILE_WORDS_SQL = (
    f"SELECT file_path, unnest({word_tokens_sql('content')}) AS term FROM text_files"
)

FILE_VOCABULARY_SQL = f"""
    SELECT row_number() OVER (ORDER BY term) - 1 AS term_id, term,
           count(*) AS freq, count(DISTINCT file_path) AS n_files
    FROM ({FILE_WORDS_SQL}) GROUP BY term
"""

FILE_WORD_COUNTS_SQL = f"""
    SELECT file_path, term_id, count(*) AS n FROM ({FILE_WORDS_SQL}) JOIN ({FILE_VOCABULARY_SQL}) USING (term) GROUP BY ALL
"""
