"""DuckDB SQL equivalents of the model evaluation queries."""

from __future__ import annotations

from staycast.queries.common_sql import (
    AUC,
    EXPORT,
    F1,
    ROW_LOSS,
    USABLE_EXPORT,
    count,
    score_rows_sql,
    strip,
    midrank_sql,
)

_EVALUATION_KEY = "run_id, epoch_no, split_name"
_VALID_SCORES = f"""(
    SELECT {_EVALUATION_KEY}, customer_id, true_label AS label, logit + 0.0 AS logit
    FROM eval_logits WHERE true_label IN (0, 1) AND isfinite(logit))"""
_TEST_SCORES = f"(SELECT * FROM {_VALID_SCORES} WHERE split_name = 'test')"
_VAL_SCORES = f"(SELECT * FROM {_VALID_SCORES} WHERE split_name = 'val')"
_COUNT_AGGREGATES = f"count(*) AS n_rows, {count('label = 1')} AS n_positive"
_PROBABILITY = "CASE WHEN logit < -700 THEN 0 ELSE 1 / (1 + exp(-logit)) END"

PREDICT_LABELS = f"""
    SELECT {_EVALUATION_KEY}, customer_id,
           CASE WHEN NOT isnan(logit) THEN {_PROBABILITY} END AS probability,
           CASE WHEN NOT isnan(logit) THEN (logit >= 0)::INT END AS prediction
    FROM eval_logits"""

EVALUATE_SCORES = f"""
    SELECT {_EVALUATION_KEY}, {_COUNT_AGGREGATES}, avg((label * pos_weight + 1 - label) * {ROW_LOSS}) AS loss,
           {AUC} AS auc, {F1} AS f1
    FROM {midrank_sql(_VALID_SCORES, _EVALUATION_KEY)} LEFT JOIN training_runs USING (run_id)
    GROUP BY {_EVALUATION_KEY}"""

PR_AUC = f"""
    SELECT {_EVALUATION_KEY}, count(*) AS n_rows, avg(label) AS positive_share,
           avg(share_above) FILTER (WHERE label = 1) AS average_precision
    FROM (
        SELECT *, avg(label) OVER (PARTITION BY {_EVALUATION_KEY} ORDER BY logit DESC) AS share_above
        FROM {_VALID_SCORES})
    GROUP BY {_EVALUATION_KEY}"""

CLASS_REPORT = f"""
    WITH counts AS (
        SELECT run_id, class, {count("label = class")} AS support,
               {count("(logit >= 0)::INT = class")} AS called,
               {count("label = class AND (logit >= 0)::INT = class")} AS hits
        FROM (SELECT *, unnest([0, 1]) AS class FROM {_TEST_SCORES}) GROUP BY run_id, class),
    classes AS (
        SELECT *, coalesce(hits / nullif(called, 0), 0) AS p,
               coalesce(hits / nullif(support, 0), 0) AS r,
               coalesce(2 * hits / nullif(called + support, 0), 0) AS f
        FROM counts)
    SELECT run_id, ['No Churn', 'Churn'][class + 1] AS row_name,
           p AS "precision", r AS recall, f AS f1, support
    FROM classes
    UNION ALL SELECT run_id, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY run_id
    UNION ALL SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
    FROM classes GROUP BY run_id
    UNION ALL SELECT run_id, 'weighted avg', sum(p * support) / sum(support),
                     sum(r * support) / sum(support), sum(f * support) / sum(support),
                     sum(support)::BIGINT
    FROM classes GROUP BY run_id"""

ROC_CURVE = f"""
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY logit DESC) AS point_no,
           logit AS threshold, tp, fp, tp / nullif(positives, 0) AS tpr,
           fp / nullif(negatives, 0) AS fpr, tp / (tp + fp) AS "precision"
    FROM (
        SELECT DISTINCT run_id, logit,
               (sum(label) OVER above)::BIGINT AS tp, (sum(1 - label) OVER above)::BIGINT AS fp,
               sum(label) OVER run AS positives, sum(1 - label) OVER run AS negatives
        FROM {_TEST_SCORES}
        WINDOW run AS (PARTITION BY run_id), above AS (PARTITION BY run_id ORDER BY logit DESC))"""

CALIBRATION_BINS = f"""
    SELECT run_id, least(floor(10 * probability), 9)::INT AS bin, {_COUNT_AGGREGATES},
           avg(probability) AS mean_probability, avg(label) AS observed_rate
    FROM (SELECT *, {_PROBABILITY} AS probability FROM {_TEST_SCORES})
    GROUP BY ALL"""

BEST_F1_THRESHOLD = f"""
    WITH last_val AS (
        SELECT * FROM {_VAL_SCORES} QUALIFY epoch_no = max(epoch_no) OVER (PARTITION BY run_id)),
    cuts AS (
        SELECT run_id, epoch_no, logit AS logit_cut,
               2 * sum(label) OVER above
                   / (count(*) OVER above + sum(label) OVER (PARTITION BY run_id)) AS val_f1
        FROM last_val WINDOW above AS (PARTITION BY run_id ORDER BY logit DESC)),
    chosen AS (
        SELECT * FROM cuts
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_f1 DESC, logit_cut DESC) = 1),
    tested AS (
        SELECT run_id, {F1} AS test_f1_default,
               coalesce(2 * {count("label = 1 AND logit >= logit_cut")}
                   / nullif({count("label = 1")} + {count("logit >= logit_cut")}, 0), 0) AS test_f1
        FROM {_TEST_SCORES} JOIN chosen USING (run_id) GROUP BY run_id)
    SELECT chosen.*, test_f1, test_f1_default FROM chosen LEFT JOIN tested USING (run_id)"""

METRICS_BY_SEGMENT = f"""
    WITH contracts AS (
        SELECT customer_id AS account, min(contract) AS contract FROM {EXPORT}
        WHERE customer_id <> '' GROUP BY customer_id HAVING count(DISTINCT contract) = 1),
    matched AS (SELECT * FROM {_TEST_SCORES} LEFT JOIN contracts ON account = {strip("customer_id")})
    SELECT run_id, contract, {_COUNT_AGGREGATES}, {AUC} AS auc, {F1} AS f1
    FROM {midrank_sql("matched", "run_id, contract")} GROUP BY run_id, contract"""

SELECT_BEST_EPOCH = f"""
    WITH RECURSIVE epochs AS MATERIALIZED (
        SELECT run_id, epoch_no, {AUC} AS auc,
               row_number() OVER (PARTITION BY run_id ORDER BY epoch_no) AS step
        FROM {midrank_sql(_VAL_SCORES, "run_id, epoch_no")} GROUP BY run_id, epoch_no),
    walk AS (
        SELECT run_id, 0::BIGINT AS step, NULL::INT AS best_epoch, NULL::DOUBLE AS best_auc,
               NULL::INT AS stop_epoch, 0 AS waited
        FROM training_runs
        UNION ALL
        SELECT run_id, step, if(gains, epoch_no, best_epoch), if(gains, auc, best_auc), epoch_no,
               if(gains, 0, waited + 1)
        FROM (
            SELECT epochs.*, best_epoch, best_auc, waited, auc > coalesce(best_auc, -1) AS gains
            FROM walk JOIN epochs ON epochs.run_id = walk.run_id AND epochs.step = walk.step + 1
            WHERE waited < 15))
    SELECT run_id, learning_rate, dropout, best_epoch, best_auc, stop_epoch,
           waited = 15 AS stopped_early
    FROM walk JOIN training_runs USING (run_id)
    QUALIFY step = max(step) OVER (PARTITION BY run_id)"""

COMPARE_SAVED_MODELS = f"""
    SELECT *, row_number() OVER (ORDER BY auc DESC NULLS LAST, model_id)::INT AS position
    FROM (
        SELECT model_id, count(*) AS n_rows,
               (sum(1 - label) / nullif(sum(label), 0) * sum(label * {ROW_LOSS})
                   + sum((1 - label) * {ROW_LOSS})) / count(*) AS loss,
               {AUC} AS auc, {F1} AS f1
        FROM {midrank_sql(score_rows_sql(USABLE_EXPORT, "saved_models"), "model_id")} GROUP BY model_id)"""
