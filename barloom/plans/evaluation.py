"""Jobs scoring logged forecast runs: metrics, direction calls, coverage, leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import evaluation as ev
from barloom.session import materialize
from barloom.sources import landed


def _preds(spark: SparkSession, folder: str) -> DataFrame:
    return landed.read_table(spark, folder, landed.RUN_PREDICTIONS)


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return landed.read_table(spark, folder, landed.TRACKING_RUNS)


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return ev.test_pairs(_preds(spark, folder), _runs(spark, folder))


def align_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return _pairs(spark, folder)


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return ev.regression_metrics(_pairs(spark, folder))


def direction_labels(spark: SparkSession, folder: str) -> DataFrame:
    last = ev.last_train_actual(_preds(spark, folder), _runs(spark, folder))
    return ev.direction_labels(_pairs(spark, folder), last)


def direction_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return ev.direction_metrics(direction_labels(spark, folder))


def direction_report(spark: SparkSession, folder: str) -> DataFrame:
    return ev.direction_report(_pairs(spark, folder))


def evaluate_all_models(spark: SparkSession, folder: str) -> DataFrame:
    return ev.evaluate_all_models(regression_metrics(spark, folder),
                                  direction_metrics(spark, folder), _runs(spark, folder))


def interval_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """How often actual prices fell inside the logged 80% and 95% intervals."""
    return ev.interval_calibration(_preds(spark, folder), _runs(spark, folder))


def prediction_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return ev.prediction_coverage(_preds(spark, folder), _runs(spark, folder),
                                  _pairs(spark, folder))


def prediction_scale_check(spark: SparkSession, folder: str) -> DataFrame:
    return ev.prediction_scale_check(_pairs(spark, folder))


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    # Scored once: the overall best is found by its exact error.
    return ev.best_model(materialize(regression_metrics(spark, folder)))


def latest_runs(spark: SparkSession, folder: str) -> DataFrame:
    return ev.latest_runs(_runs(spark, folder))


def metric_records(spark: SparkSession, folder: str) -> DataFrame:
    return ev.metric_records(regression_metrics(spark, folder))


def union_results(spark: SparkSession, folder: str) -> DataFrame:
    return ev.union_results(regression_metrics(spark, folder), direction_metrics(spark, folder),
                            _runs(spark, folder))


# DuckDB statements of the scoring jobs, used as oracles by the tests.
_EVAL_CTES = """WITH fin AS (
  SELECT p.* FROM run_predictions p WHERE run_id IN (SELECT run_id FROM tracking_runs WHERE status = 'FINISHED')
), pairs AS (
  SELECT run_id, unique_id, ds, model, any_value(y) AS y, any_value(yhat) AS yhat
  FROM (SELECT DISTINCT * FROM fin WHERE split = 'test') GROUP BY ALL
), lt AS (
  SELECT run_id, unique_id, model, arg_max(y, ds) AS last_train_y FROM fin WHERE split = 'train' GROUP BY ALL
), reg AS (
  SELECT run_id, unique_id, model, avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) ^ 2)) AS rmse,
    100 * avg(abs((y - yhat) / y)) FILTER (WHERE y != 0) AS mape,
    CASE WHEN count(*) >= 2 AND var_pop(y) * count(*) != 0
         THEN 1 - sum((y - yhat) ^ 2) / (var_pop(y) * count(*)) END AS r2,
    count(*) AS rows
  FROM pairs WHERE y IS NOT NULL AND yhat IS NOT NULL GROUP BY ALL
), lab AS (
  SELECT p.run_id, p.unique_id, p.model, p.ds,
    coalesce(p.y > coalesce(lag(p.y) OVER w, CASE WHEN row_number() OVER w = 1 THEN l.last_train_y END), false) AS actual_long,
    coalesce(p.yhat > coalesce(lag(p.y) OVER w, CASE WHEN row_number() OVER w = 1 THEN l.last_train_y END), false) AS predicted_long
  FROM pairs p LEFT JOIN lt l USING (run_id, unique_id, model)
  WINDOW w AS (PARTITION BY p.run_id, p.unique_id, p.model ORDER BY p.ds)
), dm AS (
  SELECT run_id, unique_id, model,
    count(*) FILTER (WHERE actual_long = predicted_long) / count(*) AS long_accuracy,
    coalesce(count(*) FILTER (WHERE actual_long AND predicted_long) / nullif(count(*) FILTER (WHERE predicted_long), 0), 0) AS long_precision,
    coalesce(count(*) FILTER (WHERE actual_long AND predicted_long) / nullif(count(*) FILTER (WHERE actual_long), 0), 0) AS long_recall,
    count(*) FILTER (WHERE predicted_long) / count(*) AS long_signal_rate,
    count(*) AS rows
  FROM lab GROUP BY ALL
), tags AS (
  SELECT run_id, json_extract_string(params, '$.tier') AS tier, json_extract_string(params, '$.family') AS family
  FROM tracking_runs
)"""

ALIGN_BY_DATE_SQL = _EVAL_CTES + "\nSELECT * FROM pairs"
REGRESSION_METRICS_SQL = _EVAL_CTES + "\nSELECT * FROM reg"
DIRECTION_LABELS_SQL = _EVAL_CTES + "\nSELECT * FROM lab"
DIRECTION_METRICS_SQL = _EVAL_CTES + "\nSELECT * FROM dm"
DIRECTION_REPORT_SQL = _EVAL_CTES + """, k AS (
  SELECT run_id, model, y > prev AS a, yhat > prev AS p FROM (
    SELECT *, lag(y) OVER (PARTITION BY run_id, unique_id, model ORDER BY ds) AS prev
    FROM pairs WHERE y IS NOT NULL AND yhat IS NOT NULL) WHERE prev IS NOT NULL
), c AS (
  SELECT run_id, model, 'long' AS class, count(*) FILTER (WHERE a AND p) AS tp,
    count(*) FILTER (WHERE NOT a AND p) AS fp, count(*) FILTER (WHERE a AND NOT p) AS fn,
    count(*) FILTER (WHERE a) AS support FROM k GROUP BY ALL
  UNION ALL
  SELECT run_id, model, 'not_long', count(*) FILTER (WHERE NOT a AND NOT p),
    count(*) FILTER (WHERE a AND NOT p), count(*) FILTER (WHERE NOT a AND p),
    count(*) FILTER (WHERE NOT a) FROM k GROUP BY ALL
), s AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM c
)
SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM s"""
EVALUATE_ALL_MODELS_SQL = _EVAL_CTES + """
SELECT run_id, t.tier, t.family, unique_id, model, r.rmse, d.long_accuracy
FROM reg r FULL OUTER JOIN dm d USING (run_id, unique_id, model) LEFT JOIN tags t USING (run_id)"""
PREDICTION_COVERAGE_SQL = _EVAL_CTES + """, sz AS (
  SELECT run_id, unique_id, count(DISTINCT ds) FILTER (WHERE split = 'train') AS train_rows,
    count(DISTINCT ds) FILTER (WHERE split = 'test') AS test_rows,
    min(ds) FILTER (WHERE split = 'test') AS test_start, max(ds) FILTER (WHERE split = 'test') AS test_end
  FROM fin GROUP BY ALL
), miss AS (
  SELECT run_id, unique_id, count(*) FILTER (WHERE NOT has) AS missing FROM (
    SELECT run_id, unique_id, ds, bool_or(yhat IS NOT NULL) AS has FROM pairs GROUP BY ALL) GROUP BY ALL
)
SELECT sz.*, coalesce(miss.missing, 0) AS missing FROM sz LEFT JOIN miss USING (run_id, unique_id)"""
PREDICTION_SCALE_CHECK_SQL = _EVAL_CTES + """
SELECT run_id, unique_id, model, min(y) AS y_min, max(y) AS y_max, min(yhat) AS yhat_min,
  max(yhat) AS yhat_max, median(abs(y)) AS y_abs_median, median(abs(yhat)) AS yhat_abs_median,
  coalesce(median(abs(y)) > 20 AND median(abs(yhat)) < median(abs(y)) / 10, false) AS rescale_flag
FROM pairs GROUP BY ALL"""
BEST_MODEL_SQL = _EVAL_CTES + """
SELECT run_id, unique_id, model, rmse,
  CAST(dense_rank() OVER (PARTITION BY unique_id ORDER BY rmse) AS INTEGER) AS rank_in_series,
  rmse = (SELECT min(rmse) FROM reg) AS overall_best
FROM reg"""
LATEST_RUNS_SQL = """
SELECT run_name, arg_max(run_id, (start_time, run_id)) AS run_id, max(start_time) AS start_time,
  arg_max(end_time, (start_time, run_id)) AS end_time
FROM tracking_runs WHERE status = 'FINISHED' GROUP BY run_name"""
METRIC_RECORDS_SQL = _EVAL_CTES + """, m AS (
  SELECT run_id, unique_id, model, unnest(['mae', 'rmse', 'mape', 'r2']) AS metric,
    unnest([mae, rmse, mape, r2]) AS value FROM reg
), s AS (
  SELECT run_id, value, list_transform([unique_id, model, metric], lambda x:
    coalesce(nullif(regexp_replace(regexp_replace(x, '[^A-Za-z0-9_-]+', '_', 'g'), '^_+|_+$', '', 'g'), ''), 'unknown')) AS parts
  FROM m WHERE value IS NOT NULL
)
SELECT run_id, array_to_string(parts, '.') AS name, value FROM s"""
UNION_RESULTS_SQL = _EVAL_CTES + """
SELECT 'regression' AS kind, run_id, t.tier, t.family, unique_id, model, mae, rmse, mape, r2, rows,
  NULL::DOUBLE AS long_accuracy, NULL::DOUBLE AS long_precision, NULL::DOUBLE AS long_recall,
  NULL::DOUBLE AS long_signal_rate
FROM reg LEFT JOIN tags t USING (run_id)
UNION ALL
SELECT 'direction', run_id, t.tier, t.family, unique_id, model, NULL, NULL, NULL, NULL, rows,
  long_accuracy, long_precision, long_recall, long_signal_rate
FROM dm LEFT JOIN tags t USING (run_id)"""

INTERVAL_CALIBRATION_SQL = """WITH one AS (
  SELECT DISTINCT ON (run_id, unique_id, ds, model) * FROM run_predictions WHERE split = 'test'
  AND run_id IN (SELECT run_id FROM tracking_runs WHERE status = 'FINISHED')
), levels AS (
  SELECT run_id, unique_id, model, 80 AS level, y, lo_80 AS lo, hi_80 AS hi FROM one
  UNION ALL SELECT run_id, unique_id, model, 95, y, lo_95, hi_95 FROM one
)
SELECT run_id, unique_id, model, level, count(*) AS rows,
  avg(CASE WHEN y BETWEEN lo AND hi THEN 1.0 ELSE 0.0 END) AS coverage, avg(hi - lo) AS mean_width
FROM levels WHERE y + lo + hi IS NOT NULL GROUP BY ALL"""
