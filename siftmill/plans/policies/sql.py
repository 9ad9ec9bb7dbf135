"""DuckDB reference queries for the policy jobs with exact results, run against a view named ``policies``."""

_COLUMNS = """
table_columns AS (
    SELECT name AS feature, cid AS place,
           CASE WHEN name = 'target' THEN 'target' WHEN contains(name, 'bin') THEN 'binary'
                WHEN contains(name, 'cat') THEN 'categorical' ELSE 'numeric' END AS role
    FROM pragma_table_info('policies')
)"""

_CELLS = f"""{_COLUMNS},
cells AS (
    SELECT *, CASE WHEN raw <> -1 AND NOT isnan(raw) THEN raw END AS x
    FROM (SELECT DISTINCT id, nullif(target, -1) AS label, COLUMNS(* EXCLUDE (id))::DOUBLE FROM policies)
    UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (id, label))))
    JOIN table_columns USING (feature)
),
profile AS (
    SELECT feature, place, role, avg(x) AS mean, 100 * (count(*) - count(x)) > 60 * count(*) AS sparse
    FROM cells WHERE role <> 'target' GROUP BY ALL
)"""

_MODES = """
modes AS (
    SELECT feature, first(x ORDER BY n DESC, x)::INT AS top_code, 100 * max(n) / sum(n) AS top_pct
    FROM (SELECT feature, x, count(*) AS n FROM cells WHERE role <> 'numeric' AND x IS NOT NULL GROUP BY ALL)
    GROUP BY feature
)"""

_VARIANCES = """
variances AS (
    SELECT feature, var_samp(IF(norm = 0, 0, filled / norm)) AS scaled_variance
    FROM (SELECT feature, coalesce(x, mean) AS filled, sqrt(sum(filled * filled) OVER (PARTITION BY id)) AS norm
          FROM cells JOIN profile USING (feature, role) WHERE role = 'numeric' AND NOT sparse)
    GROUP BY feature
)"""

_CORRELATIONS = """
correlations AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.place > b.place AS is_later, count(a.x + b.x) AS n_pairs,
           CASE WHEN min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x)
                THEN corr(a.x, b.x) END AS correlation
    FROM cells a JOIN cells b USING (id, role) WHERE role = 'numeric' GROUP BY ALL
)"""

INFERRED_TYPES = f"""
WITH {_COLUMNS},
fields AS (
    SELECT feature, CASE WHEN NOT isnan(raw) THEN raw END AS x
    FROM (SELECT COLUMNS(*)::DOUBLE FROM policies) UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(*)))
)
SELECT feature AS column_name, (place + 1)::INT AS column_no,
       CASE WHEN count(x) = 0 THEN 'empty' WHEN bool_and(x = floor(x)) THEN 'integer' ELSE 'float' END AS kind,
       count(x) AS n_values, min(x) AS min_value, max(x) AS max_value
FROM table_columns LEFT JOIN fields USING (feature) GROUP BY feature, place"""

MISSING_PROFILE = f"""
WITH {_CELLS}
SELECT feature AS column_name, role, count(*) AS n_rows, count(*) FILTER (raw = -1) AS n_sentinel,
       count(*) - count(x) AS n_missing, 100 * n_missing / n_rows AS missing_pct,
       100 * n_missing > 60 * n_rows AS sparse
FROM cells GROUP BY feature, role"""

VALUE_DISTRIBUTION = f"""
WITH {_CELLS}
SELECT feature AS column_name, x::INT AS code, count(*) AS n,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY feature) AS pct
FROM cells WHERE role <> 'numeric' AND x IS NOT NULL GROUP BY feature, x"""

HISTOGRAMS = f"""
WITH {_CELLS},
present AS (SELECT feature, x FROM cells WHERE role = 'numeric' AND x IS NOT NULL),
ranges AS (
    SELECT feature, min(x) - (min(x) = max(x))::INT / 2 AS lo, max(x) + (min(x) = max(x))::INT / 2 AS hi
    FROM present GROUP BY feature
),
counts AS (
    SELECT feature, least(floor(10 * (x - lo) / (hi - lo)), 9) AS bin_no, count(*) AS n
    FROM present JOIN ranges USING (feature) GROUP BY ALL
)
SELECT feature, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 10 AS lower_edge,
       lo + (bin_no + 1) * (hi - lo) / 10 AS upper_edge, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(10)) AS bin_no FROM ranges) LEFT JOIN counts USING (feature, bin_no)"""

CORRELATION_MATRIX = (
    f"WITH {_CELLS}, {_CORRELATIONS} SELECT * EXCLUDE (is_later) FROM correlations"
)

CORRELATED_PAIRS = f"""
WITH {_CELLS}, {_CORRELATIONS}
SELECT feature_a AS dropped_feature, feature_b AS partner, correlation,
       IF(correlation > 0, 'positive', 'negative') AS direction
FROM correlations WHERE is_later AND abs(correlation) > 0.5"""

CLEAN_TABLE = f"""
WITH {_CELLS}
SELECT id, label AS target, list(x ORDER BY place) AS features
FROM cells JOIN profile USING (feature, place) WHERE NOT sparse GROUP BY id, label"""

NEAR_CONSTANT_COLUMNS = f"""
WITH {_CELLS}, {_MODES}
SELECT feature, top_code, top_pct, coalesce(top_pct > 90, false) AS dropped
FROM profile LEFT JOIN modes USING (feature) WHERE role <> 'numeric'"""

SCALED_VARIANCES = f"""
WITH {_CELLS}, {_VARIANCES}
SELECT *, coalesce(scaled_variance <= 0.006, false) AS dropped FROM variances"""

FILTER_OUTCOMES = f"""
WITH {_CELLS}, {_MODES}, {_VARIANCES}, {_CORRELATIONS},
flat AS (SELECT feature FROM variances WHERE scaled_variance <= 0.006),
redundant AS (
    SELECT feature_a FROM correlations WHERE is_later AND abs(correlation) > 0.5
    AND feature_b IN (SELECT feature FROM variances EXCEPT SELECT feature FROM flat)
)
SELECT feature, role,
       CASE WHEN sparse THEN 'sparse' WHEN top_pct > 90 THEN 'dominated' WHEN feature IN (FROM flat) THEN 'low_variance'
            WHEN feature IN (FROM redundant) THEN 'correlated' ELSE 'kept' END AS outcome
FROM profile LEFT JOIN modes USING (feature)"""

IMPUTED_POLICIES = f"""
WITH {_CELLS},
training AS (SELECT * FROM cells WHERE label IN (0, 1) AND x IS NOT NULL),
fills AS (
    SELECT feature, avg(x) AS fill FROM training WHERE role = 'numeric' GROUP BY feature
    UNION ALL
    SELECT feature, first(x ORDER BY n DESC, x)
    FROM (SELECT feature, x, count(*) AS n FROM training WHERE role = 'categorical' GROUP BY ALL) GROUP BY feature
)
SELECT id, list(coalesce(x, fill) ORDER BY place) AS features, count(fill) FILTER (x IS NULL)::INT AS n_filled
FROM cells LEFT JOIN fills USING (feature) WHERE role <> 'target' GROUP BY id"""

NORMALIZED_ROWS = f"""
WITH {_CELLS}
SELECT id, norm, [IF(norm = 0, 0, x / norm) FOR x IN filled] AS features
FROM (SELECT id, list(coalesce(x, mean, 0) ORDER BY place) AS filled, sqrt(sum(coalesce(x, mean, 0) ** 2)) AS norm
      FROM cells JOIN profile USING (feature, place, role) WHERE role = 'numeric' GROUP BY id)"""

MINMAX_SCALED = f"""
WITH {_CELLS},
bounds AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM cells WHERE label IN (0, 1) GROUP BY feature)
SELECT id, list((x - lo) / IF(hi = lo, 1, hi - lo) ORDER BY place) AS features
FROM cells LEFT JOIN bounds USING (feature) WHERE role = 'numeric' GROUP BY id"""
