"""DuckDB reference queries for the news jobs with exact results, run against views named after the inputs."""

from siftmill.plans.tweets.sql import cleaned_words_sql, terms, with_stop_list

LOADED_ARTICLES = """
SELECT article_id, source_file, nullif(text, '') AS text, IF(source_file = 'test', NULL, nullif(label, '')) AS label
FROM news"""

DISTINCT_ARTICLES = """
SELECT min(article_id) AS article_id, source_file, text, label, count(*) AS n_copies FROM news GROUP BY ALL"""

LABEL_DISTRIBUTION = """
SELECT source_file, label, count(*) AS n, 100 * count(*) / sum(count(*)) OVER (PARTITION BY source_file) AS pct
FROM news WHERE label IS NOT NULL GROUP BY source_file, label"""

LABEL_ENCODING = """
SELECT article_id, label IS NOT DISTINCT FROM 'real' AS is_real, label IS NOT DISTINCT FROM 'fake' AS is_fake,
       (NOT is_real)::INT AS label_code
FROM news WHERE source_file IN ('train', 'val')"""

LETTERS_ONLY_TEXTS = f"""
SELECT article_id,
       CASE WHEN text IS NOT NULL THEN coalesce(array_to_string({cleaned_words_sql("text", 4, True)}, ' '), '') END
           AS clean_text
FROM {with_stop_list("news")}"""

DOCUMENT_VECTORS = f"""
WITH cleaned AS (SELECT article_id, coalesce({cleaned_words_sql("text")}, []) AS words FROM {with_stop_list("news")}),
sums AS (
    SELECT article_id, dimension, count(*) AS n, sum(x) AS total
    FROM (SELECT article_id, generate_subscripts(vector, 1) AS dimension, unnest(vector)::DOUBLE AS x
          FROM (SELECT article_id, unnest(words) AS token FROM cleaned) JOIN word_vectors USING (token))
    GROUP BY ALL
)
SELECT article_id, n_words, coalesce(max(n), 0)::INT AS n_known,
       list_resize(list(coalesce(total / n_words, 0) ORDER BY dimension), 64, 0) AS vector
FROM (SELECT article_id, len(words)::INT AS n_words FROM cleaned) LEFT JOIN sums USING (article_id)
GROUP BY article_id, n_words"""

ENCODED_ARTICLES = f"""
WITH articles AS (
    SELECT article_id, source_file, label, source_file = 'train' AND label IN ('real', 'fake') AS training,
           {terms(cleaned_words_sql("text", 1))} AS tokens
    FROM {with_stop_list("news")}
),
occurrences AS (
    SELECT article_id, training, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM articles
),
vocabulary AS (
    SELECT token, 1 + row_number() OVER (ORDER BY count(*) DESC, min((article_id, place))) AS token_id
    FROM occurrences WHERE training GROUP BY token QUALIFY token_id < 1000
),
encoded AS (
    SELECT article_id, list(coalesce(token_id, 1) ORDER BY place) AS found
    FROM occurrences LEFT JOIN vocabulary USING (token) GROUP BY article_id
)
SELECT article_id, source_file, list_resize(coalesce(found, []), 25, 0)::INT[] AS ids,
       CASE WHEN source_file <> 'test' THEN (label IS DISTINCT FROM 'real')::INT END AS label_code,
       CASE WHEN training
            THEN count(*) OVER (PARTITION BY training) / (2 * count(*) OVER (PARTITION BY training, label))
       END AS weight
FROM articles LEFT JOIN encoded USING (article_id)"""

NUMBERED_ARTICLES = """
SELECT row_number() OVER (ORDER BY article_id) AS record_no, nullif(text, '') AS text, nullif(label, '') AS label
FROM news
"""
