"""DuckDB reference SQL for the saved model queries."""

from topicloom.queries.corpus_sql import LINE_TOKENS, SAVED_VOCABULARIES

MODEL_VALIDATION_SQL = f"""
    WITH names AS (SELECT model_name, term_index, count(*) AS n_names FROM ({SAVED_VOCABULARIES}) GROUP BY ALL),
    indices AS (
        SELECT model_name, lower(algorithm) AS algorithm, unnest(range(vocab_size)) AS term_index FROM saved_models
    ),
    files AS (SELECT model_name, count(*) AS n_lines FROM vocab_lines GROUP BY model_name)
    SELECT model_name, algorithm,
           count(*) FILTER (topic_counts IS NULL) AS missing_indices,
           count(*) FILTER (n_names IS NULL) AS unnamed_indices,
           count(*) FILTER (n_names > 1) AS shared_indices,
           (coalesce(max(n_lines), 0) - coalesce(sum(n_names), 0))::BIGINT AS unused_lines,
           algorithm IN ('em', 'online') AND missing_indices = 0 AS usable
    FROM indices
    LEFT JOIN model_terms USING (model_name, term_index)
    LEFT JOIN names USING (model_name, term_index)
    LEFT JOIN files USING (model_name)
    GROUP BY model_name, algorithm
"""

TERM_TOPIC_COUNTS_SQL = """
    SELECT *, sum(n_wk) OVER (PARTITION BY model_name, topic) AS n_k
    FROM (
        SELECT model_name, term_index, (generate_subscripts(topic_counts, 1) - 1)::INTEGER AS topic,
               unnest(topic_counts) AS n_wk
        FROM model_terms SEMI JOIN saved_models USING (model_name)
    )
"""

RANKED_TERM_WEIGHTS_SQL = f"""
    SELECT model_name, topic,
           (row_number() OVER (PARTITION BY model_name, topic ORDER BY n_wk DESC, term_index))::INTEGER AS rank,
           term_index, term, n_wk / n_k AS weight
    FROM ({TERM_TOPIC_COUNTS_SQL})
    LEFT JOIN (
        SELECT model_name, term_index, arg_min(term, line_no) AS term FROM ({SAVED_VOCABULARIES}) GROUP BY ALL
    ) USING (model_name, term_index)
"""

EXPORTED_TERM_WEIGHTS_SQL = f"""
    SELECT model_name, term_index, topic, term, weight
    FROM ({RANKED_TERM_WEIGHTS_SQL}) WHERE model_name IN ('em_current', 'online_current')
"""

TOPIC_WORDS_SQL = f"SELECT * FROM ({RANKED_TERM_WEIGHTS_SQL}) WHERE rank <= 200"

TOPIC_LISTING_SQL = f"""
    SELECT model_name, topic,
           'Topic #' || topic || ': ' || string_agg(coalesce(term, '?'), ' ' ORDER BY rank) AS listing
    FROM ({RANKED_TERM_WEIGHTS_SQL}) WHERE rank <= 20 GROUP BY model_name, topic
"""

TOPIC_COHERENCE_SQL = f"""
    WITH words AS (SELECT model_name, topic, rank, term_index FROM ({RANKED_TERM_WEIGHTS_SQL}) WHERE rank <= 10),
    held AS (
        SELECT DISTINCT model_name, topic, rank, did
        FROM (SELECT did, unnest(tokens) AS term FROM ({LINE_TOKENS}))
        JOIN ({SAVED_VOCABULARIES}) USING (term) JOIN words USING (model_name, term_index)
    ),
    holders AS (
        SELECT model_name, topic, rank, coalesce(list(did) FILTER (did IS NOT NULL), []) AS dids
        FROM words LEFT JOIN held USING (model_name, topic, rank) GROUP BY model_name, topic, rank
    ),
    scores AS (
        SELECT b.model_name, b.topic, ln((len(list_intersect(a.dids, b.dids)) + 1) / len(a.dids)) AS score
        FROM holders AS b LEFT JOIN holders AS a
            ON a.model_name = b.model_name AND a.topic = b.topic AND a.rank < b.rank AND len(a.dids) > 0
    )
    SELECT model_name, topic, count(score) AS n_pairs, avg(score) AS coherence FROM scores GROUP BY model_name, topic
"""

TOPIC_ALIGNMENT_SQL = f"""
    WITH unit_vectors AS (
        SELECT model_name, topic, term, n_wk / sqrt(sum(n_wk * n_wk) OVER (PARTITION BY model_name, topic)) AS x
        FROM ({TERM_TOPIC_COUNTS_SQL}) JOIN ({SAVED_VOCABULARIES}) USING (model_name, term_index)
    ),
    cosines AS (
        SELECT a.topic AS old_topic, b.topic AS new_topic, sum(a.x * b.x) AS cosine
        FROM unit_vectors AS a JOIN unit_vectors AS b USING (term)
        WHERE a.model_name = 'em_previous' AND b.model_name = 'em_current' GROUP BY ALL
    ),
    pairs AS (
        SELECT old_topic,
               unnest(range((SELECT k FROM saved_models WHERE model_name = 'em_current')))::INTEGER AS new_topic
        FROM (SELECT unnest(range(k))::INTEGER AS old_topic FROM saved_models WHERE model_name = 'em_previous')
    )
    SELECT old_topic, new_topic, coalesce(cosine, 0) AS similarity,
           row_number() OVER (PARTITION BY old_topic ORDER BY coalesce(cosine, 0) DESC, new_topic) = 1 AS best_match
    FROM pairs LEFT JOIN cosines USING (old_topic, new_topic)
"""

DOCUMENT_TOPIC_COUNTS_SQL = """
    SELECT *, n_jk / n_j AS weight, (row_number() OVER (PARTITION BY did ORDER BY n_jk DESC, topic))::INTEGER AS place
    FROM (
        SELECT did, (generate_subscripts(topic_counts, 1) - 1)::INTEGER AS topic, unnest(topic_counts) AS n_jk,
               list_sum(topic_counts) AS n_j, list_sum(term_counts)::BIGINT AS n_tokens
        FROM model_docs
    )
"""

DOCUMENT_MIXTURES_SQL = f"SELECT did, topic, weight FROM ({DOCUMENT_TOPIC_COUNTS_SQL})"

TOP_TOPICS_SQL = f"SELECT did, place AS rank, topic, weight FROM ({DOCUMENT_TOPIC_COUNTS_SQL}) WHERE place <= 3"

TOP_DOCUMENTS_SQL = f"""
    SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY weight DESC, did))::INTEGER AS rank,
           did, weight, n_tokens
    FROM ({DOCUMENT_TOPIC_COUNTS_SQL}) QUALIFY rank <= 10
"""

TOPIC_SIZES_SQL = f"""
    SELECT topic, count(*) FILTER (place = 1) AS top_docs, avg(weight) AS mean_weight, sum(n_jk) AS topic_tokens
    FROM ({DOCUMENT_TOPIC_COUNTS_SQL}) GROUP BY topic
"""

TOPIC_PAIRS_SQL = f"""
    WITH cells AS ({DOCUMENT_TOPIC_COUNTS_SQL})
    SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) FILTER (a.place <= 2 AND b.place <= 2) AS n_docs,
           CASE WHEN min(a.weight) < max(a.weight) AND min(b.weight) < max(b.weight)
                THEN corr(a.weight, b.weight) END AS correlation
    FROM cells AS a JOIN cells AS b ON a.did = b.did AND a.topic < b.topic GROUP BY a.topic, b.topic
"""

# Joint probability P(topic, term | document) under the current model, with one row per document, term and topic.
JOINT_PROBABILITIES_SQL = f"""
    SELECT did, term_index, n, topic,
           (n_wk + topic_concentration - 1) / (n_k + vocab_size * (topic_concentration - 1))
           * (n_jk + doc_concentration - 1) / (n_j + k * (doc_concentration - 1)) AS p
    FROM (SELECT did, unnest(term_indices) AS term_index, unnest(term_counts) AS n FROM model_docs)
    JOIN ({DOCUMENT_TOPIC_COUNTS_SQL}) USING (did)
    JOIN ({TERM_TOPIC_COUNTS_SQL}) USING (term_index, topic)
    JOIN saved_models USING (model_name)
    WHERE model_name = 'em_current'
"""

DOCUMENT_LOG_LIKELIHOODS_SQL = f"""
    SELECT did, sum(n)::BIGINT AS n_tokens, sum(n * ln(p) ORDER BY term_index) AS log_likelihood
    FROM (SELECT did, term_index, n, sum(p ORDER BY topic) AS p FROM ({JOINT_PROBABILITIES_SQL}) GROUP BY ALL)
    GROUP BY did
"""

TRAINING_LOG_LIKELIHOOD_SQL = f"""
    SELECT count(*) AS n_docs, coalesce(sum(fit.n_tokens), 0)::BIGINT AS n_tokens,
           coalesce(sum(fit.log_likelihood), 0) AS log_likelihood, avg(fit.log_likelihood) AS avg_log_likelihood
    FROM ({DOCUMENT_LOG_LIKELIHOODS_SQL}) AS fit
"""

WORST_FIT_DOCUMENTS_SQL = f"""
    SELECT did, n_tokens, log_likelihood / n_tokens AS token_log_likelihood
    FROM ({DOCUMENT_LOG_LIKELIHOODS_SQL}) ORDER BY token_log_likelihood, did LIMIT 100
"""

TERM_TOPIC_ASSIGNMENTS_SQL = f"""
    SELECT did, term_index, n, first(topic ORDER BY p DESC, topic) AS topic, max(p) / sum(p) AS topic_share
    FROM ({JOINT_PROBABILITIES_SQL}) GROUP BY did, term_index, n
"""

MLLIB_MODEL_VALUES_SQL = """
WITH exported AS (SELECT * FROM saved_models WHERE model_name IN ('em_current', 'online_current')),
term_cells AS (
    SELECT model_name, term_index, generate_subscripts(topic_counts, 1) - 1 AS topic, unnest(topic_counts) AS n
    FROM model_terms
),
numbers(model_name, field, row_id, col_id, stored_value) AS (
    SELECT model_name, 'topicConcentration', 0, 0, topic_concentration FROM exported
    UNION ALL SELECT model_name, 'k', 0, 0, k FROM exported
    UNION ALL SELECT model_name, 'vocabSize', 0, 0, vocab_size FROM exported
    UNION ALL SELECT model_name, 'docConcentration', 0, unnest(range(k)), doc_concentration FROM exported
    UNION ALL SELECT model_name, 'topic', topic, term_index, n FROM term_cells WHERE model_name = 'online_current'
    UNION ALL
    SELECT model_name, 'topicWeights', -1 - term_index, topic, n FROM term_cells WHERE model_name = 'em_current'
    UNION ALL
    SELECT model_name, 'globalTopicTotals', 0, topic, sum(n) FROM term_cells WHERE model_name = 'em_current'
    GROUP BY model_name, topic
    UNION ALL
    SELECT 'em_current', 'topicWeights', did, generate_subscripts(topic_counts, 1) - 1, unnest(topic_counts)
    FROM model_docs
    UNION ALL SELECT 'em_current', 'tokenCounts', did, -1 - unnest(term_indices), unnest(term_counts) FROM model_docs
)
SELECT model_name, field, row_id::BIGINT AS row_id, col_id::BIGINT AS col_id, stored_value::DOUBLE AS stored_value
FROM numbers
"""
