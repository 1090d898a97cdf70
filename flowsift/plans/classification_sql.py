"""DuckDB SQL equivalents of the classification queries."""

_VALID_PREDICTIONS_CTE = """
used AS (
    SELECT sample_id, run_id, class_no, logits, list_max(logits) AS top,
        class_names[class_no + 1] AS true_class,
        class_names[list_position(logits, top)] AS predicted_class,
        true_class = predicted_class AS correct,
        list_sum([exp(logit - top) FOR logit IN logits]) AS total
    FROM classifier_logits JOIN training_runs USING (run_id)
    WHERE class_no BETWEEN 0 AND len(class_names) - 1
        AND len(logits) = len(class_names)
        AND len([logit FOR logit IN logits IF isfinite(logit)]) = len(class_names)
)"""

_CLASSES_CTE = """
classes AS (
    SELECT run_id, true_class AS name FROM used UNION SELECT run_id, predicted_class FROM used
)"""

CLASS_PREDICTIONS = f"""
WITH {_VALID_PREDICTIONS_CTE}
SELECT sample_id, run_id, true_class, predicted_class, correct, 1 / total AS confidence,
    [if(p < 1e-300, 0, p) FOR p IN [exp(logit - top) / total FOR logit IN logits]] AS probabilities
FROM used"""

CLASSIFIER_ACCURACY_LOSS = f"""
WITH {_VALID_PREDICTIONS_CTE}
SELECT run_id, count(*) AS n_samples,
    (SELECT count(*) FROM classifier_logits l WHERE l.run_id = used.run_id) - count(*)
        AS skipped_rows,
    avg(correct::INT) AS accuracy,
    avg(top - logits[class_no + 1] + ln(total)) AS loss
FROM used GROUP BY run_id"""

# Expects a `used` table with columns run_id, true_class, predicted_class and correct.
CLASSIFICATION_REPORT_BODY = f"""{_CLASSES_CTE},
measured AS (
    SELECT run_id, 'class' AS kind, name,
        coalesce(avg(correct::INT) FILTER (predicted_class = name), 0) AS prec,
        coalesce(avg(correct::INT) FILTER (true_class = name), 0) AS recall,
        coalesce(2 * prec * recall / nullif(prec + recall, 0), 0) AS f1,
        count(*) FILTER (true_class = name) AS support
    FROM classes JOIN used USING (run_id) GROUP BY run_id, name
)
SELECT * FROM measured
UNION ALL
SELECT run_id, 'summary', 'accuracy',
    avg(correct::INT), avg(correct::INT), avg(correct::INT), count(*)
FROM used GROUP BY run_id
UNION ALL
SELECT run_id, 'summary', 'macro avg', avg(prec), avg(recall), avg(f1), sum(support)::BIGINT
FROM measured GROUP BY run_id
UNION ALL
SELECT run_id, 'summary', 'weighted avg', weighted_avg(prec, support),
    weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM measured GROUP BY run_id"""

CLASSIFICATION_REPORT = f"WITH {_VALID_PREDICTIONS_CTE}, {CLASSIFICATION_REPORT_BODY}"

CLASS_CONFUSION_MATRIX = f"""
WITH {_VALID_PREDICTIONS_CTE}, {_CLASSES_CTE},
cells AS (
    SELECT run_id, a.name AS true_class, b.name AS predicted_class
    FROM classes a JOIN classes b USING (run_id)
)
SELECT *, n_samples / nullif(sum(n_samples) OVER (PARTITION BY run_id, true_class), 0) AS row_share
FROM (
    SELECT run_id, true_class, predicted_class, count(sample_id) AS n_samples
    FROM cells LEFT JOIN used USING (run_id, true_class, predicted_class) GROUP BY ALL
)"""

PER_CLASS_ACCURACY = f"""
WITH {_VALID_PREDICTIONS_CTE}
SELECT run_id, class_no, true_class AS class_name, count(*) AS n_samples,
    count(*) FILTER (correct) AS n_correct, n_correct / n_samples AS accuracy,
    CASE WHEN accuracy < 0.5 THEN 'red' WHEN accuracy < 0.8 THEN 'orange' ELSE 'green' END AS band
FROM used GROUP BY run_id, class_no, true_class"""
