"""DuckDB reference queries for the evaluation jobs."""

from flowsift.queries.shared_sql import SCORE_TABLES


def _class_report_sql(predictions_table: str) -> str:
    return f"""(
        SELECT model, class_name,
               count(*) FILTER (label = class_name) AS support,
               count(*) FILTER (predicted = class_name) AS predicted_rows,
               count(*) FILTER (label = predicted) AS correct_rows,
               coalesce(correct_rows / nullif(predicted_rows, 0), 0) AS precision_score,
               coalesce(correct_rows / nullif(support, 0), 0) AS recall_score,
               2 * correct_rows / (support + predicted_rows) AS f1_score
        FROM (SELECT *, unnest(list_distinct([label, predicted])) AS class_name FROM {predictions_table})
        GROUP BY model, class_name
    )"""


def _summary_metrics_sql(predictions_table: str) -> str:
    return f"""(
        SELECT model, sum(support)::BIGINT AS samples, sum(correct_rows) / samples AS accuracy,
               avg(precision_score) AS precision_macro, avg(recall_score) AS recall_macro, avg(f1_score) AS f1_macro,
               sum(precision_score * support) / samples AS precision_weighted,
               sum(recall_score * support) / samples AS recall_weighted,
               sum(f1_score * support) / samples AS f1_weighted,
               1 - (1 - accuracy) / nullif(1 - sum(support * predicted_rows) / samples ** 2, 0) AS kappa
        FROM {_class_report_sql(predictions_table)} GROUP BY model
    )"""


# Adds the aligned CTE: score rows cross joined with all classes, with a null score for classes a row omits.
_ALIGNED_SCORE_CTES = f"""{SCORE_TABLES},
    aligned AS (
        SELECT sample_id, model, class_name, score
        FROM test_scores JOIN all_classes ON true LEFT JOIN listed USING (sample_id, model, class_name)
    )
"""

_CURVE_CTES = f"""{_ALIGNED_SCORE_CTES},
    outcomes AS (
        SELECT model, class_name, coalesce(score, 0) AS threshold, (label = class_name)::INT AS hit
        FROM aligned JOIN test_labels USING (sample_id) WHERE label IS NOT NULL
    ),
    points AS (
        SELECT DISTINCT model, scope, class_name, threshold,
               (sum(hit) OVER down)::BIGINT AS tp, (sum(1 - hit) OVER down)::BIGINT AS fp,
               (sum(hit) OVER curve)::BIGINT AS positives, (sum(1 - hit) OVER curve)::BIGINT AS negatives
        FROM (
            SELECT *, 'class' AS scope FROM outcomes
            UNION ALL SELECT * REPLACE ('*' AS class_name), 'micro' FROM outcomes
        )
        WINDOW curve AS (PARTITION BY model, scope, class_name), down AS (curve ORDER BY threshold DESC)
        QUALIFY positives > 0
    ),
    areas AS (
        SELECT model, scope, class_name, positives, negatives, sum(roc_strip) AS roc_auc, sum(pr_strip) AS pr_auc
        FROM (
            SELECT *,
                   (fp - lag(fp, 1, 0) OVER down) / nullif(negatives, 0)
                       * (tp + lag(tp, 1, 0) OVER down) / positives / 2 AS roc_strip,
                   (tp - lag(tp, 1, 0) OVER down) / positives
                       * (tp / (tp + fp) + lag(tp / (tp + fp), 1, 1) OVER down) / 2 AS pr_strip
            FROM points WINDOW down AS (PARTITION BY model, scope, class_name ORDER BY threshold DESC)
        ) GROUP BY ALL
    )
"""

_VOTE_CTES = f"""{_ALIGNED_SCORE_CTES},
    votes AS (
        SELECT sample_id, members, list(mean ORDER BY class_name) AS probabilities,
               first(class_name ORDER BY mean DESC, class_name) AS predicted_attack_type, max(mean) AS confidence
        FROM (
            SELECT sample_id, class_name, count(*) AS members, sum(coalesce(score, 0)) / count(*) AS mean
            FROM aligned SEMI JOIN listed USING (class_name) GROUP BY ALL
        ) WHERE members >= 2 GROUP BY ALL
    )
"""

PREDICTED_CLASSES = f"""
WITH {SCORE_TABLES} SELECT sample_id, model, predicted AS predicted_attack_type, confidence FROM verdicts
"""

PADDED_PROBABILITIES = f"""
WITH {_ALIGNED_SCORE_CTES}
SELECT sample_id, model, list(coalesce(scaled, 0) ORDER BY class_name) AS probabilities
FROM (
    SELECT *, coalesce(score, 1e-9) AS padded,
           padded / nullif(sum(padded) OVER (PARTITION BY sample_id, model), 0) AS scaled
    FROM aligned
) GROUP BY ALL
"""

SOFT_VOTE = f"WITH {_VOTE_CTES} SELECT * FROM votes"

ENSEMBLE_VERSUS_MEMBERS = f"""
WITH {_VOTE_CTES},
    alone AS (SELECT model, label, predicted, predicted_attack_type AS vote FROM known JOIN votes USING (sample_id)),
    together AS (SELECT model, label, vote AS predicted FROM alone)
SELECT model, own.samples, own.accuracy, own.f1_macro,
       ensemble.accuracy AS ensemble_accuracy, ensemble.f1_macro AS ensemble_f1_macro,
       count(*) FILTER (predicted <> label AND vote = label) AS corrected,
       count(*) FILTER (predicted = label AND vote <> label) AS spoiled
FROM alone JOIN {_summary_metrics_sql("alone")} own USING (model) JOIN {_summary_metrics_sql("together")} ensemble USING (model) GROUP BY ALL
"""

CLASSIFICATION_REPORT = (
    f"WITH {SCORE_TABLES} SELECT * FROM {_class_report_sql('known')}"
)

CONFUSION_MATRIX = f"""
WITH {SCORE_TABLES},
    cells AS (
        SELECT model, label AS actual, predicted, count(sample_id) AS samples
        FROM (SELECT DISTINCT model FROM known) JOIN all_classes a(label) ON true JOIN all_classes p(predicted) ON true
        LEFT JOIN known USING (model, label, predicted) GROUP BY ALL
    )
SELECT *, coalesce(samples / nullif(sum(samples) OVER (PARTITION BY model, actual), 0), 0) AS actual_share FROM cells
"""

ROC_CURVES = f"""
WITH {_CURVE_CTES}
SELECT model, class_name, threshold, tp AS true_positives, fp AS false_positives,
       tp / positives AS true_positive_rate, fp / nullif(negatives, 0) AS false_positive_rate
FROM points WHERE scope = 'class'
"""

PRECISION_RECALL_CURVES = f"""
WITH {_CURVE_CTES}
SELECT model, scope, class_name, threshold, tp / (tp + fp) AS precision_score, tp / positives AS recall_score
FROM points
"""

CURVE_AREAS_BY_CLASS = (
    f"WITH {_CURVE_CTES} SELECT * EXCLUDE (scope) FROM areas WHERE scope = 'class'"
)

CONFIDENCE_THRESHOLD_SWEEP = f"""
WITH {SCORE_TABLES}
SELECT model, step_no, step_no / 20 AS threshold,
       count(*) FILTER (is_alert AND label <> 'BENIGN') AS true_alerts,
       count(*) FILTER (is_alert AND label = 'BENIGN') AS false_alerts,
       count(*) FILTER (NOT is_alert AND label <> 'BENIGN') AS missed_attacks,
       coalesce(true_alerts / nullif(true_alerts + false_alerts, 0), 0) AS alert_precision,
       coalesce(true_alerts / nullif(true_alerts + missed_attacks, 0), 0) AS attack_recall
FROM (
    SELECT *, predicted <> 'BENIGN' AND confidence >= step_no / 20 AS is_alert
    FROM known JOIN range(21) steps(step_no) ON true
) GROUP BY model, step_no
"""

_RANKING_METRICS = ("accuracy", "f1_macro", "precision_macro", "recall_macro")
_SCALED_SUM = " + ".join(
    f"coalesce(({metric} - min({metric}) OVER ()) / nullif(max({metric}) OVER () - min({metric}) OVER (), 0), 0)"
    for metric in _RANKING_METRICS
)
_RANKING = f"""(
    SELECT *, row_number() OVER (ORDER BY overall_score DESC, model) AS place, place = 1 AS is_recommended
    FROM (SELECT model, {", ".join(_RANKING_METRICS)}, ({_SCALED_SUM}) / 4 AS overall_score FROM {_summary_metrics_sql("known")})
)"""

MODEL_RANKING = f"WITH {SCORE_TABLES} SELECT * FROM {_RANKING}"

MODEL_COMPARISON = f"""
WITH {SCORE_TABLES}
SELECT model, metric, score, score = max(score) OVER (PARTITION BY metric) AS is_best
FROM {_summary_metrics_sql("known")} UNPIVOT (score FOR metric IN ({", ".join(_RANKING_METRICS)}))
WHERE model IN ('forest', 'boosted', 'boosted_balanced')
"""

RECOMMENDED_MODEL_ERRORS = f"""
WITH {SCORE_TABLES}
SELECT model, label AS actual, predicted, count(*) AS errors,
       row_number() OVER (ORDER BY count(*) DESC, label, predicted) AS place
FROM known JOIN {_RANKING} USING (model) WHERE is_recommended AND label <> predicted GROUP BY model, label, predicted
"""

PERFORMANCE_SUMMARY = f"""
WITH {_CURVE_CTES},
    losses AS (
        SELECT model, avg(-ln(greatest(chance, 1e-15))) AS log_loss
        FROM (
            SELECT model,
                   sum(coalesce(score, 1e-9)) FILTER (class_name = label)
                       / nullif(sum(coalesce(score, 1e-9)), 0) AS chance
            FROM aligned JOIN test_labels USING (sample_id) WHERE label IS NOT NULL GROUP BY model, sample_id
        ) GROUP BY model
    ),
    mean_areas AS (
        SELECT model, avg(roc_auc) FILTER (scope = 'class') AS roc_auc_macro,
               avg(pr_auc) FILTER (scope = 'class') AS pr_auc_macro,
               avg(pr_auc) FILTER (scope = 'micro') AS pr_auc_micro
        FROM areas GROUP BY model
    )
SELECT * FROM {_summary_metrics_sql("known")} JOIN losses USING (model) JOIN mean_areas USING (model)
"""

REPORT_FIGURES = f"""
WITH {SCORE_TABLES}, summary AS {_summary_metrics_sql("known")}
SELECT 'volume' AS section, 'rows' AS item, count(*)::DOUBLE AS figure FROM flows
UNION ALL SELECT 'volume', 'columns', count(*) FROM flow_columns
UNION ALL (
    SELECT 'label_share', label, count(*) / sum(count(*)) OVER () FROM flows WHERE label IS NOT NULL
    GROUP BY label ORDER BY count(*) DESC, label LIMIT 5
)
UNION ALL SELECT 'accuracy', model, accuracy FROM summary
UNION ALL SELECT 'f1_macro', model, f1_macro FROM summary
UNION ALL (SELECT 'best_model', model, f1_macro FROM summary ORDER BY f1_macro DESC, model LIMIT 1)
"""
