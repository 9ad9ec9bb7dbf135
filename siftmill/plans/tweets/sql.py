"""DuckDB reference queries for the tweet jobs with exactly specified results, over views named after the inputs."""


def cleaned_words_sql(
    text: str, min_length: int = 4, letters_only: bool = False
) -> str:
    """Build a SQL expression that cleans ``text`` and splits it into a list of words."""
    normalized = (
        rf"replace(regexp_replace({text}, '@[\pL\pN_]*', '', 'g'), '&amp;', '')"
    )
    normalized = rf"lower(regexp_replace(regexp_replace({normalized}, '[?!.;:,#@-]', '', 'g'), '[^\x00-\x7F]', '', 'g'))"
    words = rf"regexp_extract_all({normalized}, '[^\x09-\x0D\x1C-\x20]+')"
    if letters_only:
        words = f"[regexp_replace(w, '[^a-z]', '', 'g') FOR w IN {words}]"
    return f"[w FOR w IN {words} IF length(w) >= {min_length} AND NOT list_contains(stop_list, w)]"


def with_stop_list(table: str) -> str:
    """Build a subquery that adds the ``stop_list`` column required by ``cleaned_words_sql`` to ``table``."""
    return f"(SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list FROM {table})"


def raw_words_sql(text: str) -> str:
    """Build a SQL expression that splits ``text`` on whitespace without cleaning it."""
    return rf"regexp_extract_all({text}, '[^\x09-\x0D\x1C-\x20\x85\pZ]+')"


def terms(words: str) -> str:
    """Build a SQL expression that splits a list of words into terms on ASCII punctuation, except apostrophes."""
    return f"flatten([regexp_extract_all(w, '(?:[^[:punct:]]|'')+') FOR w IN {words}])"


_SPLIT_PUNCTUATION = r"""flatten([regexp_extract_all(w, '[][(){}<>"$%&*]|[^][(){}<>"$%&*]+') FOR w IN words])"""
_SPLIT_CONTRACTIONS = (
    r"regexp_replace(piece, '^(.+?)(n''t|''ll|''re|''ve|''s|''m|''d|'')$', '\1 \2')"
)

_CLEANED = f"""
cleaned AS (
    SELECT id, label, tweet, {cleaned_words_sql("tweet")} AS words, {cleaned_words_sql("tweet", 1)} AS all_words
    FROM {with_stop_list("tweets")}
),
tokenized AS (
    SELECT *, flatten([string_split({_SPLIT_CONTRACTIONS}, ' ') FOR piece IN {_SPLIT_PUNCTUATION}]) AS tokens FROM cleaned
)"""

_LENGTHS = f"""{_CLEANED},
lengths AS (
    SELECT 'words' AS unit, 10 AS k, len(all_words) AS x FROM tokenized WHERE tweet IS NOT NULL
    UNION ALL
    SELECT 'tokens', 20, len(tokens) FROM tokenized WHERE tweet IS NOT NULL
)"""

_WORD_INDEX = f"""{_CLEANED},
termed AS (SELECT id, {terms("all_words")} AS terms FROM cleaned WHERE tweet IS NOT NULL),
occurrences AS (SELECT id, unnest(terms) AS token, generate_subscripts(terms, 1) AS place FROM termed),
word_index AS (
    SELECT token, 1 + row_number() OVER (ORDER BY count(*) DESC, min((id, place))) AS token_id, count(*) AS n
    FROM occurrences GROUP BY token
    UNION ALL
    SELECT '<OOV>', 1, 0
)"""

_SUBWORDS = f"""{_CLEANED},
word_counts AS (SELECT word, count(*) AS n FROM (SELECT unnest(all_words) AS word FROM cleaned) GROUP BY word),
substrings AS (
    SELECT n, unnest(flatten([[word[i:i + k] FOR i IN range(1, length(word) - k + 1)] FOR k IN range(1, 5)])) AS piece
    FROM word_counts
),
pieces AS (
    SELECT piece, row_number() OVER (ORDER BY sum(n) DESC, piece)::INT AS piece_id, sum(n)::BIGINT AS n
    FROM substrings GROUP BY piece QUALIFY piece_id <= 743
)"""

RECORDS = r"""
lines AS (
    SELECT file_name, exported_at, regexp_extract_all(content, '(?:[^"\r\n]|"[^"]*")+')[2:] AS raws FROM tweet_files
),
matched AS (
    SELECT file_name, exported_at, generate_subscripts(raws, 1) AS record_no,
           regexp_extract(unnest(raws), '^"?([0-9]+)"?,(?:([01]?)|"([01]?)"),(?:([^",]*)|"((?:[^"]|"")*)")$',
                          ['id', 'label', 'quoted_label', 'tweet', 'quoted_tweet']) AS f
    FROM lines
),
records AS (
    SELECT file_name, exported_at, record_no, try_cast(f.id AS BIGINT) AS id,
           CASE WHEN id IS NOT NULL THEN try_cast(f.label || f.quoted_label AS INT) END AS label,
           CASE WHEN id IS NOT NULL THEN nullif(f.tweet || replace(f.quoted_tweet, '""', '"'), '') END AS tweet
    FROM matched
)"""

FIRST_ROWS = "SELECT *, row_number() OVER (ORDER BY id)::INT AS row_no FROM tweets QUALIFY row_no <= 5000"

DISTINCT_TWEETS = "SELECT min(id) AS id, label, tweet, count(*) AS n_copies FROM tweets GROUP BY label, tweet"

CLASS_BALANCE = """
SELECT count(*) FILTER (label = 0) AS n_negative, count(*) FILTER (label = 1) AS n_positive,
       n_negative / nullif(n_positive, 0) AS imbalance_ratio,
       ln(nullif(n_positive, 0) / nullif(n_negative, 0)) AS prior_log_odds,
       (n_negative + n_positive) / nullif(2 * n_negative, 0) AS weight_0,
       (n_negative + n_positive) / nullif(2 * n_positive, 0) AS weight_1
FROM tweets"""

CLEAN_TEXTS = f"""
WITH {_CLEANED}
SELECT id, CASE WHEN tweet IS NOT NULL THEN coalesce(array_to_string(words, ' '), '') END AS clean_text FROM cleaned"""

WORDS_INCLUDING_SHORT = f"WITH {_CLEANED} SELECT id, all_words AS words, len(all_words)::INT AS n_words FROM cleaned"

TOKENS = f"WITH {_CLEANED} SELECT id, tokens FROM tokenized"

LEMMAS = f"""
WITH {_CLEANED},
nouns AS (
    SELECT form, first(lemma ORDER BY length(lemma), lemma) AS lemma FROM lemmas WHERE word_class = 'noun' GROUP BY form
),
replaced AS (
    SELECT id, list(coalesce(lemma, form) ORDER BY place) AS found
    FROM (SELECT id, unnest(tokens) AS form, generate_subscripts(tokens, 1) AS place FROM tokenized)
    LEFT JOIN nouns USING (form) GROUP BY id
)
SELECT id, coalesce(found, tokens) AS lemmas FROM tokenized LEFT JOIN replaced USING (id)"""

WORD_FREQUENCIES = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({raw_words_sql("tweet")}) AS word FROM tweets) GROUP BY word"""

TOP_WORDS = f"""
SELECT word, row_number() OVER (ORDER BY n DESC, word)::INT AS place, n, n / max(n) OVER () AS weight
FROM ({WORD_FREQUENCIES}) QUALIFY place <= 100"""

CORPUS_WORD_WEIGHTS = f"""
WITH {_CLEANED}
SELECT word, row_number() OVER (ORDER BY count(*) DESC, word)::INT AS place, count(*) AS n, n / max(n) OVER () AS weight
FROM (SELECT unnest(all_words) AS word FROM cleaned) GROUP BY word QUALIFY place <= 200"""

CLASS_WORD_COUNTS = f"""
WITH {_CLEANED}
SELECT label, word, count(*) AS n FROM (SELECT label, unnest(words) AS word FROM cleaned WHERE label IN (0, 1))
GROUP BY label, word"""

CLASS_WORD_WEIGHTS = f"""
SELECT label, word, row_number() OVER (PARTITION BY label ORDER BY n DESC, word)::INT AS place, n,
       n / max(n) OVER (PARTITION BY label) AS weight
FROM ({CLASS_WORD_COUNTS}) QUALIFY place <= 200"""

LENGTH_STATS = f"""
WITH {_LENGTHS}
SELECT unit, count(x) AS n_tweets, coalesce(sum(x), 0)::BIGINT AS total_length, max(x)::INT AS max_length,
       avg(x) AS mean_length
FROM (VALUES ('words'), ('tokens')) units(unit) LEFT JOIN lengths USING (unit) GROUP BY unit"""

LENGTH_HISTOGRAM = f"""
WITH {_LENGTHS},
ranges AS (
    SELECT unit, k, min(x) - (min(x) = max(x))::INT / 2 AS lo, max(x) + (min(x) = max(x))::INT / 2 AS hi
    FROM lengths GROUP BY unit, k
),
counts AS (
    SELECT unit, least(floor(k * (x - lo) / (hi - lo)), k - 1) AS bin_no, count(*) AS n
    FROM lengths JOIN ranges USING (unit, k) GROUP BY ALL
)
SELECT unit, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / k AS lower_edge,
       lo + (bin_no + 1) * (hi - lo) / k AS upper_edge, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(k)) AS bin_no FROM ranges) LEFT JOIN counts USING (unit, bin_no)"""

WORD_INDEX = f"WITH {_WORD_INDEX} SELECT *, token_id < 1000 AS in_use FROM word_index"

PADDED_SEQUENCES = f"""
WITH {_WORD_INDEX},
encoded AS (
    SELECT id, list(IF(token_id < 1000, token_id, 1) ORDER BY place) AS found
    FROM occurrences JOIN word_index USING (token) GROUP BY id
)
SELECT id, len(terms)::INT AS n_tokens, list_resize(coalesce(found, []), 25, 0)::INT[] AS ids
FROM termed LEFT JOIN encoded USING (id)"""

EXPORTED_EMBEDDINGS = f"""
WITH {_WORD_INDEX}
SELECT token_id::INT AS line_no, token, coalesce(vector::DOUBLE[], [0::DOUBLE FOR i IN range(64)]) AS vector
FROM word_index LEFT JOIN word_vectors USING (token) WHERE token_id < 1000"""

SUBWORD_VOCABULARY = f"WITH {_SUBWORDS} SELECT * FROM pieces"

SUBWORD_SEQUENCES = f"""
WITH {_SUBWORDS},
segmented AS (
    SELECT word, regexp_extract_all(
        word, (SELECT concat_ws('|', string_agg(regexp_escape(piece), '|' ORDER BY length(piece) DESC), '.')
               FROM pieces WHERE contains(word, piece))
    ) || [' '] AS parts
    FROM word_counts
),
spelled AS (
    SELECT word, list(coalesce(piece_id, (SELECT count(*) FROM pieces) + 1 + ascii(piece)) ORDER BY place) AS ids
    FROM (SELECT word, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place FROM segmented)
    LEFT JOIN pieces USING (piece) GROUP BY word
),
encoded AS (
    SELECT id, flatten(list(ids ORDER BY place))[:-2] AS found
    FROM (SELECT id, unnest(all_words) AS word, generate_subscripts(all_words, 1) AS place FROM cleaned)
    JOIN spelled USING (word) GROUP BY id
)
SELECT id, coalesce(len(found), 0)::INT AS n_ids, list_resize(coalesce(found, []), 25, 0)::INT[] AS ids
FROM tweets LEFT JOIN encoded USING (id) WHERE tweet IS NOT NULL"""

WORD_PRESENCE = f"""
WITH {_CLEANED},
held AS (SELECT DISTINCT id, label, unnest(words) AS word FROM cleaned),
vocabulary AS (SELECT DISTINCT word FROM held WHERE label IN (0, 1)),
known AS (SELECT id, list(word ORDER BY word) AS found FROM held JOIN vocabulary USING (word) GROUP BY id)
SELECT id, coalesce(found, []) AS present, (SELECT count(*) FROM vocabulary) AS n_features
FROM tweets LEFT JOIN known USING (id) WHERE tweet IS NOT NULL"""

MEAN_VECTORS = f"""
WITH {_CLEANED},
means AS (
    SELECT id, dimension, count(*) AS n, avg(x) AS x
    FROM (SELECT id, generate_subscripts(vector, 1) AS dimension, unnest(vector)::DOUBLE AS x
          FROM (SELECT id, unnest(words) AS token FROM cleaned) JOIN word_vectors USING (token))
    GROUP BY ALL
)
SELECT id, coalesce(max(n), 0)::INT AS n_known, list_resize(list(coalesce(x, 0) ORDER BY dimension), 64, 0) AS vector
FROM tweets LEFT JOIN means USING (id) GROUP BY id"""

UPSERTED_TWEETS = f"""
WITH {RECORDS},
winners AS (
    SELECT id, label, tweet, file_name FROM records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, file_name DESC, record_no DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT id, label, tweet, NULL FROM tweets ANTI JOIN winners USING (id)"""
