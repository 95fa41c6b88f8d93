"""Weighted boosted-tree classifiers as MLlib pipelines, random search and scoring.

Preprocessing lives inside the saved ``PipelineModel``: NULL numbers become
0 with a missing-flag column, NULL flags become false, and categories are
coded by a ``StringIndexer`` fitted on the training rows (alphabetical codes,
unseen values and NULL share one extra code).  Training data never leaves the
executors; only parameters and one-row metric summaries reach the driver.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rupeeline.session import checkpoint_dir
from rupeeline.sources.tables import current_version, new_version, release_version


@dataclass(frozen=True)
class TreeParams:
    max_depth: int = 5
    step_size: float = 0.1
    max_iter: int = 100
    subsampling_rate: float = 1.0
    feature_fraction: float = 1.0
    min_instances: int = 1
    min_info_gain: float = 0.0


@dataclass(frozen=True)
class FeatureSpec:
    numeric: Sequence[str]
    boolean: Sequence[str]
    categorical: Sequence[str]

    def code_column(self, c: str) -> str:
        return f"{c}_code"

    def assembled(self) -> list[str]:
        cols = []
        for c in self.numeric:
            cols += [f"{c}__value", f"{c}__missing"]
        cols += [f"{c}__flag" for c in self.boolean]
        cols += [self.code_column(c) for c in self.categorical]
        return cols


def _prepare_statement(spec: FeatureSpec) -> str:
    parts = ["*"]
    for c in spec.numeric:
        parts.append(f"coalesce(CAST(`{c}` AS DOUBLE), 0D) AS `{c}__value`")
        parts.append(f"CAST(`{c}` IS NULL AS DOUBLE) AS `{c}__missing`")
    for c in spec.boolean:
        parts.append(f"CAST(coalesce(`{c}`, false) AS DOUBLE) AS `{c}__flag`")
    return f"SELECT {', '.join(parts)} FROM __THIS__"


def fit_preparation(train: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """The steps from raw columns to a feature vector, with categories coded from ``train``."""
    indexer = StringIndexer(inputCols=list(spec.categorical),
                            outputCols=[spec.code_column(c) for c in spec.categorical],
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    prepare = SQLTransformer(statement=_prepare_statement(spec))
    assembler = VectorAssembler(inputCols=spec.assembled(), outputCol="features")
    return Pipeline(stages=[indexer, prepare, assembler]).fit(train)


def booster(params: TreeParams, label: str = "label", weight: str = "weight", seed: int = 7, max_bins: int = 64) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol=label, weightCol=weight, maxDepth=params.max_depth,
                         stepSize=params.step_size, maxIter=params.max_iter,
                         subsamplingRate=params.subsampling_rate,
                         featureSubsetStrategy=str(params.feature_fraction) if params.feature_fraction < 1 else "all",
                         minInstancesPerNode=params.min_instances, minInfoGain=params.min_info_gain,
                         maxBins=max_bins, seed=seed, checkpointInterval=10)


def bins_for(df: DataFrame, spec: FeatureSpec, least: int = 64) -> int:
    """Histogram bins that hold every category of ``df``, NULL and unseen values."""
    counts = df.agg(*[F.count_distinct(c) for c in spec.categorical]).first() if spec.categorical else []
    return max([least, *(n + 2 for n in counts)])


def with_class_weight(df: DataFrame, label: str = "label", weight: str = "weight") -> DataFrame:
    """Weight positives by negatives over positives of ``df`` (one-row aggregate, broadcast)."""
    counts = df.agg(F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_n"))
    w = F.coalesce(F.try_divide(F.col("_n").cast("double"), F.col("_p").cast("double")), F.lit(1.0))
    return (df.crossJoin(F.broadcast(counts))
            .withColumn(weight, F.when(F.col(label) == 1, w).otherwise(F.lit(1.0)))
            .drop("_p", "_n"))


# Session setting: least partitions of the training rows. The same rows and setting give the same model, however they are stored.
TRAINING_PARTITIONS = "spark.rupeeline.training.partitions"
ROWS_PER_PARTITION = 100_000


def sized_for_training(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Training rows in as many partitions as the session sets for it, 8 by default, and in more if those would be large.

    Boosting runs several jobs per tree, so on small data the number of tasks sets the cost.
    On large data it is the rows of each task, so their number is bounded. Rows are dealt out and ordered by a
    hash of all their columns, of which only ``keep`` go on: no task has to sort what it reads from one file.
    """
    least = int(df.sparkSession.conf.get(TRAINING_PARTITIONS, "8"))
    partitions = max(least, -(-df.count() // ROWS_PER_PARTITION))
    dealt = df.select(*(keep or df.columns), F.xxhash64(*df.columns).alias("_row")).repartition(partitions, "_row")
    return dealt.sortWithinPartitions("_row").drop("_row")


def prepared_rows(prepare: PipelineModel, rows: DataFrame, spec: FeatureSpec, label: str = "label", weight: str = "weight") -> DataFrame:
    """Feature vectors, labels and weights of the training rows, kept on the executors' disks until ``unpersist``.

    Boosting reads its input several times before it has bins of its own, and a search does so for every setting.
    """
    sized = sized_for_training(rows, [*spec.numeric, *spec.boolean, *spec.categorical, label, weight])
    return prepare.transform(sized).select("features", label, weight).persist(StorageLevel.DISK_ONLY)


def fits_side_by_side(rows: DataFrame, most: int = 4) -> int:
    """How many models to fit on ``rows`` at the same time.

    Small fits leave cores idle between their jobs. A large one keeps them busy alone, and each holds a binned copy of the rows.
    """
    return min(most, max(1, 8 * rows.sparkSession.sparkContext.defaultParallelism // rows.rdd.getNumPartitions()))


def _boosted(prepare: PipelineModel, rows: DataFrame, spec: FeatureSpec, params: TreeParams, label: str, max_bins: int) -> GBTClassificationModel:
    prepared = prepared_rows(prepare, rows, spec, label)
    try:
        return booster(params, label, max_bins=max_bins).fit(prepared)
    finally:
        prepared.unpersist()


def fit(train: DataFrame, spec: FeatureSpec, params: TreeParams, label: str = "label") -> PipelineModel:
    checkpoint_dir(train.sparkSession)
    prepare = fit_preparation(train, spec)
    return PipelineModel([*prepare.stages, _boosted(prepare, with_class_weight(train, label), spec, params, label, bins_for(train, spec))])


def save_model(model: PipelineModel, base: str, tested: DataFrame | None = None, release: bool = True) -> str:
    """Save a model as a new version below ``base`` and return its folder; earlier versions stay readable.

    ``tested`` holds its test rows with their scores; they are kept with the model, so that
    reports never mix two models. Without ``release`` it isn't the current version yet.
    """
    version = new_version(base)
    model.write().save(version)
    if tested is not None:
        tested.write.parquet(f"{version}/tested")
    if release:
        release_version(SparkSession.active(), version)
    return version


def tested_rows(spark: SparkSession, version: str) -> DataFrame:
    """The test rows that were saved with a model, with their scores."""
    return spark.read.parquet(f"{version}/tested")


def fit_best_length(train: DataFrame, val: DataFrame, spec: FeatureSpec, params: TreeParams, label: str = "label") -> PipelineModel:
    """Trees fitted on ``train`` and refitted on both parts with the number of trees that is best on ``val``.

    Categories are coded from ``train`` alone. Both parts need the ``weight`` column.
    """
    checkpoint_dir(train.sparkSession)
    prepare, bins = fit_preparation(train, spec), bins_for(train, spec)
    model = _boosted(prepare, train, spec, params, label, bins)
    losses = model.evaluateEachIteration(prepare.transform(val.withColumn(label, F.col(label).cast("double"))))
    trees = int(np.argmin(losses)) + 1 if len(losses) and not np.isnan(losses).all() else params.max_iter
    return PipelineModel([*prepare.stages, _boosted(prepare, train.unionByName(val), spec, replace(params, max_iter=trees), label, bins)])


def positive_probability(model: PipelineModel | GBTClassificationModel, df: DataFrame, out: str) -> DataFrame:
    """Rows of ``df`` with the positive-class probability; helper columns dropped."""
    scored = model.transform(df)
    keep = [c for c in df.columns]
    return scored.select(*keep, vector_to_array("probability")[1].alias(out))


def draw_params(trials: int, seed: int, space: dict) -> list[TreeParams]:
    """Seeded random draws of tree settings (log scale for the learning rate)."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(trials):
        lo, hi = space["step_size"]
        out.append(TreeParams(
            max_depth=int(rng.integers(space["max_depth"][0], space["max_depth"][1] + 1)),
            step_size=float(math.exp(rng.uniform(math.log(lo), math.log(hi)))),
            max_iter=int(rng.integers(space["max_iter"][0], space["max_iter"][1] + 1)),
            subsampling_rate=float(rng.uniform(*space["subsampling_rate"])),
            feature_fraction=float(rng.uniform(*space["feature_fraction"])),
            min_instances=int(rng.integers(space["min_instances"][0], space["min_instances"][1] + 1)),
            min_info_gain=float(rng.uniform(*space["min_info_gain"])) if "min_info_gain" in space else 0.0,
        ))
    return out


def search_by_halving(spark: SparkSession, settings: Sequence[TreeParams], score: Callable[[TreeParams], float | None], store: str, metric: str,
                      first_trees: int = 2, keep: int = 5, rounds: int = 3, at_once: int = 4) -> DataFrame:
    """Compare many settings by successive halving: all with few trees, then the best with more.

    Every round keeps one of ``keep`` settings and gives it ``keep`` times the trees, up to its own ``max_iter``.
    ``score`` fits a model and measures it on validation rows; ``at_once`` of them run side by side. Scores
    are stored below ``store`` as soon as a round is complete, and a search that is started again goes on from there.
    Returns one row per setting: trial (its number), the settings, ``metric``, the best score of its rounds, and
    ``trees``, the number it was last tried with. No setting that was dropped has a higher score than the winner.
    """
    scores: dict[int, float | None] = {}
    trees: dict[int, int] = {}
    left = list(range(len(settings)))
    identity = hashlib.sha1(repr((settings, first_trees, keep)).encode()).hexdigest()[:12]
    for number in range(rounds):
        trees |= {i: min(settings[i].max_iter, first_trees * keep ** number) for i in left}
        place = f"{store}/{identity}/round_{number}"
        if current_version(spark, place) is None:
            with ThreadPoolExecutor(at_once) as pool:
                values = list(pool.map(lambda i: score(replace(settings[i], max_iter=trees[i])), left))
            version = new_version(place)
            spark.createDataFrame(list(zip(left, values)), "trial int, value double").coalesce(1).write.parquet(version)
            release_version(spark, version)
        for r in spark.read.parquet(current_version(spark, place)).collect():
            scores[r.trial] = max((v for v in (r.value, scores.get(r.trial)) if v is not None), default=None)
        best = sorted(left, key=lambda i: (scores[i] is None, -(scores[i] or 0), i))
        left = sorted(best[:-(-len(left) // keep)])
    rows = [(i, *asdict(p).values(), scores[i], trees[i]) for i, p in enumerate(settings)]
    kinds = ", ".join(f"{name} {'double' if isinstance(value, float) else 'int'}" for name, value in asdict(TreeParams()).items())
    return spark.createDataFrame(rows, f"trial int, {kinds}, {metric} double, trees int")


def best_trial(results: DataFrame, metric_col: str) -> TreeParams:
    """Highest metric, ties to the lowest trial number."""
    r = results.orderBy(F.col(metric_col).desc_nulls_last(), "trial").first()
    return TreeParams(**{k: r[k] for k in TreeParams.__dataclass_fields__ if k in r})
