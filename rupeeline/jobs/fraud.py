"""Fraud jobs: KPIs and profiles, split and sample, model training, tuning, scoring and lookups."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rupeeline.jobs.transactions import transaction_facts
from rupeeline.jobs.quality import run_data_tests
from rupeeline.ml import boosting as gb
from rupeeline.ml.attribution import attribution_ranking, feature_attributions, long_attributions, shapley_values
from rupeeline.operators.quality import enforce_error_tests
from rupeeline.operators.ranking import date_cut_exact, assign_split, evaluate_scores
from rupeeline.plans import fraud
from rupeeline.plans.staging import stg_transactions
from rupeeline.session import checkpoint_dir, ensure_utc, table_path
from rupeeline.sources.tables import current_version, read_landing, write_table

FRAUD_SPEC = gb.FeatureSpec(fraud.FRAUD_NUMERIC, fraud.FRAUD_BOOLEAN, fraud.FRAUD_CATEGORICAL)

# Random-search space of the fraud model (ranges are inclusive).
FRAUD_SEARCH_SPACE = {
    "max_depth": (3, 10), "step_size": (0.01, 0.3), "max_iter": (100, 500), "subsampling_rate": (0.6, 1.0),
    "feature_fraction": (0.6, 1.0), "min_instances": (1, 10), "min_info_gain": (0.001, 5.0),
}
DEFAULT_TRIALS = 50
SEARCH_SEED = 2024
SCORING_WINDOW_DAYS = 30
FLAG_THRESHOLD = 0.5


def _txns(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return stg_transactions(read_landing(spark, root, "transactions"))


def kpi_fraud_incidence(spark: SparkSession, root: str) -> DataFrame:
    kpi = write_table(fraud.kpi_fraud_incidence(_txns(spark, root)), "kpi_fraud_incidence", root)
    return kpi.orderBy(F.col("fraud_transactions").desc(), F.col("fraud_type").asc_nulls_last())


def fraud_by_channel_month(spark: SparkSession, root: str) -> DataFrame:
    return fraud.fraud_by_channel_month(_txns(spark, root))


def fraud_class_balance(spark: SparkSession, root: str) -> DataFrame:
    return fraud.class_balance(_txns(spark, root), "is_fraud")


def channel_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return fraud.profile_column(_txns(spark, root), "channel")


def fraud_signal_curve(spark: SparkSession, root: str) -> DataFrame:
    return fraud.fraud_signal_curve(read_landing(spark, root, "transactions"))


def fraud_signal_metrics(spark: SparkSession, root: str) -> DataFrame:
    return fraud.fraud_signal_metrics(read_landing(spark, root, "transactions"))


def fraud_split_cut_date(spark: SparkSession, root: str) -> DataFrame:
    return fraud.fraud_split_cut_date(_txns(spark, root))


def fraud_temporal_split(spark: SparkSession, root: str) -> DataFrame:
    return fraud.fraud_temporal_split(_txns(spark, root))


def fraud_training_sample(spark: SparkSession, root: str) -> DataFrame:
    txns = _txns(spark, root)
    return fraud.fraud_training_sample(txns, txns.count())


# ---------------------------------------------------------------- model inputs

def _split_features(spark: SparkSession, root: str) -> DataFrame:
    """Transaction features with their temporal split, labelled rows only."""
    fct = transaction_facts(spark, root)
    split = assign_split(fct, "transaction_date", date_cut_exact(fct, "transaction_date"))
    return split.filter(F.col("is_fraud").isNotNull() & F.col("split").isNotNull())


def fraud_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs of every labelled transaction, categories coded from the training period."""
    from pyspark.ml.feature import StringIndexer
    rows = fraud.model_inputs(_split_features(spark, root))
    indexer = StringIndexer(inputCols=list(fraud.FRAUD_CATEGORICAL),
                            outputCols=[f"{c}_code" for c in fraud.FRAUD_CATEGORICAL],
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    coded = indexer.fit(rows.filter(F.col("split") == "train")).transform(rows)
    return coded.select("transaction_id", "split", "label", *fraud.FRAUD_NUMERIC, *fraud.FRAUD_BOOLEAN,
                        *[F.col(f"{c}_code").cast("int").alias(f"{c}_code") for c in fraud.FRAUD_CATEGORICAL])


def _training_rows(spark: SparkSession, root: str) -> DataFrame:
    """The undersampled train and test rows with model inputs, written once for the fits."""
    sample = fraud.training_sample(_split_features(spark, root), transaction_facts(spark, root).count())
    return write_table(fraud.model_inputs(sample), "fraud_training_rows", root)


def tune_fraud_model(spark: SparkSession, root: str, trials: int = DEFAULT_TRIALS) -> DataFrame:
    """Compare random settings by average precision on a later slice of the training period."""
    train = _training_rows(spark, root).filter(F.col("split") == "train")
    inner = assign_split(train.drop("split"), "transaction_date", date_cut_exact(train, "transaction_date"), "part")
    fitted = gb.with_class_weight(inner.filter(F.col("part") == "train"))
    prepare, bins = gb.fit_preparation(fitted, FRAUD_SPEC), gb.bins_for(train, FRAUD_SPEC)
    rows = gb.prepared_rows(prepare, fitted, FRAUD_SPEC)
    val = prepare.transform(inner.filter(F.col("part") == "test")).select("features", "label").persist()

    def score(params: gb.TreeParams) -> float | None:
        scored = gb.positive_probability(gb.booster(params, max_bins=bins).fit(rows), val, "_score")
        return evaluate_scores(scored, "_score", "label").first().average_precision

    checkpoint_dir(spark)
    results = gb.search_by_halving(spark, gb.draw_params(trials, SEARCH_SEED, FRAUD_SEARCH_SPACE), score,
                                   table_path(spark, root, "_searches/fraud_model"), "val_average_precision", at_once=gb.fits_side_by_side(rows))
    rows.unpersist()
    val.unpersist()
    return write_table(results.drop("trees"), "fraud_tuning_trials", root).orderBy("trial")


def model_path(spark: SparkSession, root: str, name: str) -> str:
    return table_path(spark, root, f"_models/{name}")


def train_fraud_model(spark: SparkSession, root: str, trials: int = 0) -> DataFrame:
    """Fit on the train sample (tuned settings when ``trials`` > 0), save, score the test sample.

    Raises when an error-severity data test fails; saved models then stay as they are.
    """
    enforce_error_tests(run_data_tests(spark, root))
    return fit_fraud_model(spark, root, trials)[0]


def fit_fraud_model(spark: SparkSession, root: str, trials: int = 0, release: bool = True) -> tuple[DataFrame, str]:
    """Fit, save and evaluate the model: its test scores and its folder."""
    rows = _training_rows(spark, root)
    params = gb.TreeParams()
    if trials > 0:
        params = gb.best_trial(tune_fraud_model(spark, root, trials), "val_average_precision")
    model = gb.fit(rows.filter(F.col("split") == "train"), FRAUD_SPEC, params)
    test = gb.positive_probability(model, rows.filter(F.col("split") == "test"), "fraud_probability")
    version = gb.save_model(model, model_path(spark, root, "fraud_model"), test, release)
    out = fraud_test_scores(gb.tested_rows(spark, version))
    write_table(evaluate_scores(out, "fraud_probability", "is_fraud"), "fraud_model_metrics", root)
    return out, version


def fraud_test_scores(tested: DataFrame) -> DataFrame:
    return tested.select("transaction_id", F.col("label").cast("boolean").alias("is_fraud"), "fraud_probability")


def saved_fraud_model(spark: SparkSession, root: str) -> tuple[PipelineModel, str]:
    """The newest fraud model and its folder, trained first if there is none."""
    base = model_path(spark, root, "fraud_model")
    if current_version(spark, base) is None:
        train_fraud_model(spark, root)
    version = current_version(spark, base)
    return PipelineModel.load(version), version


def fraud_model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Holdout metrics of the fraud model and precision / recall at the 0.5 threshold."""
    scored = fraud_test_scores(gb.tested_rows(spark, saved_fraud_model(spark, root)[1]))
    metrics = evaluate_scores(scored, "fraud_probability", "is_fraud")
    flagged = scored.agg(
        F.count_if(F.col("fraud_probability") >= FLAG_THRESHOLD).alias("flagged"),
        F.count_if((F.col("fraud_probability") >= FLAG_THRESHOLD) & F.col("is_fraud")).alias("_tp"),
        F.count_if(F.col("is_fraud")).alias("_p"))
    return (metrics.crossJoin(flagged)
            .select("rows", "positives", "roc_auc", "ks", "average_precision", F.col("flagged").cast("bigint"),
                    F.try_divide(F.col("_tp").cast("double"), F.col("flagged").cast("double")).alias("precision_at_half"),
                    F.try_divide(F.col("_tp").cast("double"), F.col("_p").cast("double")).alias("recall_at_half")))


def scoring_window(fct: DataFrame, days: int = SCORING_WINDOW_DAYS) -> DataFrame:
    """Rows dated within ``days`` of the newest transaction date.

    The newest date is read first, so that the filter is a constant which reaches the Parquet reader.
    """
    newest = fct.agg(F.max("transaction_date")).first()[0]
    return fct.filter(F.col("transaction_date") >= F.date_sub(F.lit(newest).cast("date"), days))


def build_fraud_predictions(spark: SparkSession, root: str, model: PipelineModel | None = None) -> DataFrame:
    fct = transaction_facts(spark, root)
    model = model or saved_fraud_model(spark, root)[0]
    window = fraud.model_inputs(scoring_window(fct)).withColumn("is_fraud", F.col("label").cast("boolean"))
    scored = gb.positive_probability(model, window, "fraud_probability")
    return scored.select("transaction_id", "customer_id", "transaction_date", "amount", "is_fraud",
                         "fraud_probability", (F.col("fraud_probability") >= FLAG_THRESHOLD).alias("fraud_flag_predicted"))


def score_fraud(spark: SparkSession, root: str) -> DataFrame:
    """Publish fraud predictions for the most recent 31 calendar days of transactions."""
    return write_table(build_fraud_predictions(spark, root), "fraud_predictions", root)


def top_risk_transaction(spark: SparkSession, root: str) -> DataFrame:
    scores = score_fraud(spark, root)
    return (scores.orderBy(F.col("fraud_probability").desc(), F.col("transaction_id").asc())
            .limit(1).select("transaction_id", "amount", "fraud_probability", "is_fraud"))


def fraud_feature_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Per-transaction attributions of the fraud model's margin over the scoring window (published),
    returned as the ranking of features by mean absolute attribution."""
    model, folder = saved_fraud_model(spark, root)
    window = fraud.model_inputs(scoring_window(transaction_facts(spark, root)))
    per_row = write_table(feature_attributions(model, folder, window,
                                               ["transaction_id"], FRAUD_SPEC), "fraud_feature_attributions", root)
    return attribution_ranking(per_row)


def fraud_feature_attribution_shap(spark: SparkSession, root: str) -> DataFrame:
    """Shapley values of the twelve features for every test transaction of the saved fraud model.

    Publishes the features ranked by mean absolute Shapley value, beside their rank in the path decomposition.
    """
    model, folder = saved_fraud_model(spark, root)
    tested = gb.tested_rows(spark, folder)
    values = write_table(shapley_values(model, folder, tested, FRAUD_SPEC, ["transaction_id", "fraud_probability"]), "fraud_shapley_values", root)
    rank = lambda rows, name: attribution_ranking(rows).select(
        "feature", F.col("mean_abs_attribution").alias(f"mean_abs_{name}"),
        F.row_number().over(Window.orderBy(F.desc("mean_abs_attribution"), "feature")).alias(f"{name}_rank"))
    by_path = feature_attributions(model, folder, tested, ["transaction_id"], FRAUD_SPEC)
    write_table(rank(long_attributions(values, FRAUD_SPEC), "shapley").join(rank(by_path, "path"), "feature"), "fraud_feature_ranking", root)
    return values
