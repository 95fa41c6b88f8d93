"""Jobs over both risk models: gated training and threshold curves."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rupeeline.jobs import delinquency, fraud
from rupeeline.jobs.quality import run_data_tests
from rupeeline.ml.boosting import tested_rows
from rupeeline.operators.ranking import evaluate_scores, threshold_curve
from rupeeline.sources.tables import release_version

MODELS = ("fraud", "delinquency")


def train_models(spark: SparkSession, root: str) -> DataFrame:
    """Train both risk models if no data test of error severity fails, and put both into use together.

    One row per model: error_tests_failed, status ('trained' or 'blocked') and the ROC AUC on its own
    test rows, NULL when blocked. Neither model is released before both are complete, so a failure
    on the way leaves both earlier models in use.
    """
    failed = run_data_tests(spark, root).where("status = 'error'").count()
    areas = dict.fromkeys(MODELS)
    if not failed:
        # Side by side, each model uses the cores that the other leaves idle between its many short jobs.
        with ThreadPoolExecutor(2) as pool:
            trained = list(pool.map(lambda fit: fit(spark, root, release=False), (fraud.fit_fraud_model, delinquency.fit_delinquency_model)))
        for name, (scores, _), columns in zip(MODELS, trained, (("fraud_probability", "is_fraud"), ("escalation_probability", delinquency.LABEL))):
            areas[name] = evaluate_scores(scores, *columns).first().roc_auc
        for _, version in trained:
            release_version(spark, version)
    rows = [(name, failed, "blocked" if failed else "trained", area) for name, area in areas.items()]
    return spark.createDataFrame(rows, "model string, error_tests_failed long, status string, roc_auc double")


def model_threshold_curves(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and false-positive rate of both saved models at each score of their test rows."""
    scores = (fraud.fraud_test_scores(tested_rows(spark, fraud.saved_fraud_model(spark, root)[1])),
              delinquency.delinquency_test_scores(tested_rows(spark, delinquency.saved_model(spark, root)[1])))
    curves = [threshold_curve(rows, *columns).select(F.lit(name).alias("model"), "*") for name, rows, columns in
              zip(MODELS, scores, (("fraud_probability", "is_fraud"), ("escalation_probability", delinquency.LABEL)))]
    return curves[0].unionByName(curves[1])
