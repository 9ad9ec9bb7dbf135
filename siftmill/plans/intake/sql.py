"""DuckDB reference queries for the intake jobs, over views named after the inputs."""

from siftmill.plans.tweets.sql import RECORDS

NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, n_rows, count(*) OVER ()::INT AS n_columns,
           n_rows - n_values AS n_null, 100 * n_null / nullif(n_rows, 0) AS null_pct
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM {table})
    UNPIVOT (n_values FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
    """ for table in ("tweets", "news", "food_manifest"))

VALIDATED_RECORDS = f"""
WITH {RECORDS}
SELECT file_name, IF(id IS NULL, 'bad', 'good') AS status, id, label, tweet FROM records"""

LABELLED_DOCUMENTS = """
SELECT doc_id, text, toxic AS label FROM documents JOIN labels USING (doc_id) WHERE toxic IN (0, 1)"""
