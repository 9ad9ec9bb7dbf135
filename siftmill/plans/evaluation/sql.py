"""DuckDB reference queries for the evaluation jobs with exact results, over views named after the inputs."""

from siftmill.plans.photos.sql import DISH_CODES

# Parquet statistics ignore NaN, so DuckDB may optimize away a range predicate that only NaN would fail.
_IS_PROBABILITY = "score BETWEEN 0 AND 1 AND NOT isnan(score)"

_BINARY_CASES = f"""
cases AS (
    SELECT run_id, label, score, (score > 0.5)::INT AS prediction
    FROM scored_cases WHERE label IN (0, 1) AND {_IS_PROBABILITY}
)"""

_ARGMAX = """
judged AS (
    SELECT *, len(class_scores) > 0 AND len([x FOR x IN class_scores IF x IS NULL OR isnan(x)]) = 0 AS usable,
           list_position(class_scores, list_max(class_scores)) - 1 AS class_code
    FROM scored_cases
)"""

_LATEST_EPOCHS = """
epochs AS (
    SELECT * FROM epoch_logs QUALIFY row_number() OVER (PARTITION BY trial_id, epoch ORDER BY logged_at DESC) = 1
)"""

BINARY_METRICS = f"""
WITH {_BINARY_CASES}
SELECT run_id, count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label < prediction) AS fp,
       count(*) FILTER (label > prediction) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn,
       (tp + tn) / count(*) AS accuracy, IF(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM cases GROUP BY run_id"""

LOG_LOSS = f"""
WITH {_BINARY_CASES}
SELECT run_id, count(*) AS n_cases,
       avg(-ln(least(greatest(IF(label = 1, score, 1 - score), 1e-7), 1 - 1e-7))) AS log_loss
FROM cases GROUP BY run_id"""

ROC_CURVES = f"""
WITH {_BINARY_CASES},
points AS (
    SELECT DISTINCT run_id, dense_rank() OVER downward AS point_no, score AS threshold,
           sum(1 - label) OVER downward / sum(1 - label) OVER run AS fpr,
           sum(label) OVER downward / sum(label) OVER run AS tpr
    FROM cases
    WINDOW run AS (PARTITION BY run_id), downward AS (PARTITION BY run_id ORDER BY score DESC)
    QUALIFY min(label) OVER run < max(label) OVER run
)
SELECT * FROM points UNION ALL SELECT DISTINCT run_id, 0, NULL, 0, 0 FROM points"""

PRECISION_RECALL_CURVES = f"""
WITH {_BINARY_CASES},
points AS (
    SELECT DISTINCT run_id, score AS threshold, avg(label) OVER downward AS precision_value,
           sum(label) OVER downward / sum(label) OVER run AS recall_value
    FROM cases
    WINDOW run AS (PARTITION BY run_id), downward AS (PARTITION BY run_id ORDER BY score DESC)
    QUALIFY max(label) OVER run = 1
)
SELECT *, IF(recall_value = 0, 0, 2 / (1 / precision_value + 1 / recall_value)) AS f1 FROM points"""

ROC_AUC = f"""
WITH {_BINARY_CASES},
ranked AS (
    SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank
    FROM cases WINDOW upward AS (PARTITION BY run_id ORDER BY score)
)
SELECT run_id, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (avg(mid_rank) FILTER (label = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc_scores,
       (avg(prediction) FILTER (label = 1) + avg(1 - prediction) FILTER (label = 0)) / 2 AS auc_predictions
FROM ranked GROUP BY run_id"""

AVERAGE_PRECISION = f"""
WITH {_BINARY_CASES},
precisions AS (
    SELECT *, avg(label) OVER (PARTITION BY run_id ORDER BY score DESC) AS by_score,
           avg(label) OVER (PARTITION BY run_id ORDER BY prediction DESC) AS by_prediction
    FROM cases
)
SELECT run_id, count(*) FILTER (label = 1) AS n_positive, avg(by_score) FILTER (label = 1) AS ap_scores,
       avg(by_prediction) FILTER (label = 1) AS ap_predictions
FROM precisions GROUP BY run_id"""

MULTICLASS_METRICS = f"""
WITH {_ARGMAX}
SELECT run_id, count(*) AS n_cases, avg((class_code = label)::INT) AS accuracy,
       avg(-ln(least(greatest(class_scores[label + 1], 1e-7), 1 - 1e-7))) AS log_loss
FROM judged WHERE usable AND label >= 0 AND label < len(class_scores) GROUP BY run_id"""

_PREDICTED_CASES = f"""{_ARGMAX},
cases AS (
    SELECT run_id, label,
           CASE WHEN usable THEN class_code WHEN {_IS_PROBABILITY} THEN (score > 0.5)::INT END AS prediction
    FROM judged WHERE label >= 0 AND prediction IS NOT NULL
)"""

CONFUSION_MATRIX = f"""
WITH {_PREDICTED_CASES}
SELECT DISTINCT run_id, label, prediction, count(*) OVER (PARTITION BY run_id, label, prediction) AS n,
       n / count(*) OVER (PARTITION BY run_id, label) AS share
FROM cases"""

CLASSIFICATION_REPORT = f"""
WITH {_PREDICTED_CASES},
actual AS (SELECT run_id, label AS code, count(*) AS n, avg((label = prediction)::INT) AS r FROM cases GROUP BY ALL),
predicted AS (SELECT run_id, prediction AS code, avg((label = prediction)::INT) AS p FROM cases GROUP BY ALL),
classes AS (
    SELECT run_id, code::VARCHAR AS entry, coalesce(p, 0) AS precision_value, coalesce(r, 0) AS recall_value,
           IF(p * r > 0, 2 * p * r / (p + r), 0) AS f1, coalesce(n, 0) AS support
    FROM actual FULL JOIN predicted USING (run_id, code)
)
SELECT * FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg(precision_value), avg(recall_value), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', weighted_avg(precision_value, support), weighted_avg(recall_value, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy', avg(hit), avg(hit), avg(hit), count(*)
FROM (SELECT run_id, (label = prediction)::INT AS hit FROM cases) GROUP BY run_id"""

DECODED_CLASSES = f"""
WITH {_ARGMAX}
SELECT case_id, class_code, list_max(class_scores) AS top_score,
       IF(len(class_scores) = 2, ['real', 'fake'][class_code + 1], dishes.class_name) AS class_name
FROM judged LEFT JOIN ({DISH_CODES}) dishes USING (class_code) WHERE usable"""

SUBMISSION_LINES = f"""
WITH {_ARGMAX}
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY case_id) AS line_no,
       IF(class_scores[2] > class_scores[1], 'fake', 'real') AS label
FROM judged WHERE usable AND len(class_scores) = 2"""

EARLY_STOPS = f"""
WITH {_LATEST_EPOCHS},
marked AS (
    SELECT trial_id, epoch, val_auc, NOT isnan(val_auc) AND NOT EXISTS (
        FROM epochs e WHERE e.trial_id = t.trial_id AND e.epoch < t.epoch AND e.val_auc >= t.val_auc
        AND NOT isnan(e.val_auc)
    ) AS improves
    FROM epochs t WHERE val_auc IS NOT NULL
),
stalled AS (
    SELECT trial_id, epoch FROM marked
    QUALIFY sum((NOT improves)::INT) OVER (PARTITION BY trial_id ORDER BY epoch ROWS 9 PRECEDING) = 10
),
stops AS (
    SELECT trial_id, min(stalled.epoch) AS stop_epoch FROM epochs LEFT JOIN stalled USING (trial_id) GROUP BY trial_id
)
SELECT s.trial_id, stop_epoch, max(epoch) AS best_epoch, arg_max(val_auc, epoch) AS best_val_auc
FROM stops s LEFT JOIN marked m ON s.trial_id = m.trial_id AND improves AND epoch <= coalesce(stop_epoch, epoch)
GROUP BY ALL"""

SAVED_CHECKPOINTS = f"""
WITH {_LATEST_EPOCHS},
usable AS (SELECT * FROM epochs WHERE isfinite(val_loss))
SELECT trial_id, epoch, val_loss, epoch = max(epoch) OVER (PARTITION BY trial_id) AS kept
FROM usable t
WHERE NOT EXISTS (FROM usable e WHERE e.trial_id = t.trial_id AND e.epoch < t.epoch AND e.val_loss <= t.val_loss)"""

BEST_LEARNING_RATES = f"""
WITH {_LATEST_EPOCHS}
SELECT trial_id, count(*)::INT AS n_epochs, first(epoch ORDER BY loss, epoch) AS best_epoch,
       first(learning_rate ORDER BY loss, epoch) AS best_rate, min(loss) AS best_loss
FROM epochs WHERE isfinite(learning_rate) AND isfinite(loss)
GROUP BY trial_id HAVING count(DISTINCT learning_rate) > 1"""
