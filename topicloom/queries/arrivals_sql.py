"""DuckDB reference queries that compute each incremental table's final state in a single batch."""

from topicloom.queries.corpus_sql import (
    DOCUMENT_VECTORS,
    RANKED_TERMS,
    VALID_CORPUS_LINES,
)
from topicloom.queries.scoring_sql import (
    CLASSIFIED_NEW_LINES_SQL,
    SCORING_VECTORS_SQL,
    VALID_NEW_LINES_SQL,
)
from topicloom.queries.text_sql import to_utc_sql
from topicloom.queries.vocabulary_sql import NEW_TERMS_SQL

MERGED_DOCUMENTS = f"""
    WITH stored AS (
        SELECT did, string_agg(content, ' ' ORDER BY line_id) AS content FROM ({VALID_CORPUS_LINES}) GROUP BY did
    ),
    newest AS (
        SELECT did, content, {to_utc_sql("coalesce(written_at, arrived_at)")} AS version_at FROM ({VALID_NEW_LINES_SQL})
        QUALIFY row_number() OVER (PARTITION BY did ORDER BY version_at DESC, line_id DESC) = 1
    )
    SELECT did, coalesce(newest.content, stored.content) AS content, version_at,
           CASE WHEN newest.content IS NULL THEN 'kept'
                WHEN stored.content IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM stored FULL JOIN newest USING (did)
"""

MERGED_DOCUMENT_VECTORS = f"""
    WITH merged AS ({MERGED_DOCUMENTS}),
    corpus_lines AS (SELECT did AS line_id, '' AS corpus_dir, did || ' ' || content AS raw_line FROM merged)
    SELECT * FROM ({DOCUMENT_VECTORS})
"""

RENEWED_VOCABULARY = f"""
    WITH {RANKED_TERMS},
    renewed AS (
        SELECT row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS term_id, term, count(*) AS freq
        FROM (SELECT term FROM terms UNION ALL SELECT term FROM ({NEW_TERMS_SQL})) GROUP BY term
    )
    SELECT renewed.*, if(ranked.term_id < 10000, ranked.term_id, NULL) AS previous_id
    FROM renewed LEFT JOIN ranked USING (term) WHERE renewed.term_id < 10000
"""

INGESTED_LINES = f"""
    SELECT line_id, {to_utc_sql("arrived_at")} AS arrived_at, if(reason IS NULL, did, NULL) AS did,
           if(reason IS NULL, content, NULL) AS content, reason
    FROM ({CLASSIFIED_NEW_LINES_SQL})
"""

ARRIVED_TERM_COUNTS = f"""
    SELECT term, count(*) AS freq, count(DISTINCT line_id) AS n_lines, {to_utc_sql("max(arrived_at)")} AS last_arrived_at
    FROM ({NEW_TERMS_SQL}) GROUP BY term
"""

DAILY_UNKNOWN_RATES = f"""
    WITH lines AS (
        SELECT coalesce(feed, '(none)') AS feed, {to_utc_sql("arrived_at")}::DATE AS utc_day,
               coalesce(list_sum(term_counts), 0) AS n_known, unknown_tokens AS n_unknown
        FROM ({VALID_NEW_LINES_SQL}) JOIN ({SCORING_VECTORS_SQL}) USING (line_id)
    )
    SELECT feed, utc_day, count(*) AS n_lines, sum(n_known + n_unknown)::BIGINT AS n_tokens,
           sum(n_unknown)::BIGINT AS unknown_tokens, count(*) FILTER (n_known = 0) AS empty_lines,
           unknown_tokens / n_tokens AS unknown_rate
    FROM lines GROUP BY feed, utc_day
"""
