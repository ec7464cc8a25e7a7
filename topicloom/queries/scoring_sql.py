"""DuckDB reference SQL for the scoring inputs.

The scores themselves require fixed-point iteration, so they have no SQL equivalent.
"""

from topicloom.queries.corpus_sql import CURRENT_VOCABULARY
from topicloom.queries.text_sql import classify_lines_sql, space_tokens_sql

CLASSIFIED_NEW_LINES_SQL = classify_lines_sql("(SELECT DISTINCT * FROM incoming_lines)")

VALID_NEW_LINES_SQL = f"SELECT * FROM ({CLASSIFIED_NEW_LINES_SQL}) WHERE reason IS NULL"

SCORING_VECTORS_SQL = f"""
    WITH pieces AS (SELECT line_id, did, unnest({space_tokens_sql("content")}) AS term FROM ({VALID_NEW_LINES_SQL})),
    entries AS (
        SELECT line_id, did, term_index, count(*) AS n
        FROM pieces LEFT JOIN ({CURRENT_VOCABULARY}) USING (term) GROUP BY ALL
    )
    SELECT line_id, did,
           coalesce(list(term_index ORDER BY term_index) FILTER (term_index IS NOT NULL), []) AS term_indices,
           coalesce(list(n ORDER BY term_index) FILTER (term_index IS NOT NULL), []) AS term_counts,
           coalesce(sum(n) FILTER (term_index IS NULL), 0)::BIGINT AS unknown_tokens
    FROM entries GROUP BY line_id, did
"""
