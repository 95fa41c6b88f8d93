"""Additive per-feature attributions of a boosted-tree model's margin.

For every tree, a row's path from the root to its leaf is decomposed into
steps; each step adds ``value(child) - value(parent)`` (times the tree's
weight) to the feature the parent splits on.  Summed over trees, the
attributions plus the model's base value (the weighted root values) equal
the margin exactly.  This is the path decomposition of the ensemble, a
cheaper relative of TreeSHAP that is also exactly additive.

The trees are read from the saved model's own Parquet data (bounded by the
model's size, never by the data), broadcast, and applied batch by batch in
``mapInPandas`` with vectorised NumPy traversal.  Attributions of the helper
columns a raw feature expands to (its value and its missing flag) are summed
back onto the raw feature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rupeeline.ml.boosting import FeatureSpec


def tree_tables(model: PipelineModel, model_path: str) -> dict:
    """Node arrays of every tree of the saved model's boosted-tree stage."""
    session = SparkSession.getActiveSession()
    gbt = model.stages[-1]
    index = len(model.stages) - 1
    nodes = session.read.parquet(f"{model_path.rstrip('/')}/stages/{index}_{gbt.uid}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.rawCount", "nodeData.leftChild", "nodeData.rightChild",
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("cut"),
        F.col("nodeData.split.numCategories").alias("categories")).toPandas()
    trees = []
    for tree_id, group in nodes.groupby("treeID"):
        g = group.sort_values("id")
        size = int(g["id"].max()) + 1
        arrays = {k: np.full(size, -1, dtype=np.int64) for k in ("left", "right", "feature")}
        value, reached = np.zeros(size), np.zeros(size)
        threshold = np.zeros(size)
        # Categorical splits send the listed categories left; codes stay below
        # maxBins (64), so the set fits in a 64-bit mask.
        left_mask = np.zeros(size, dtype=np.uint64)
        categorical = np.zeros(size, dtype=bool)
        ids = g["id"].to_numpy()
        arrays["left"][ids] = g["leftChild"].to_numpy()
        arrays["right"][ids] = g["rightChild"].to_numpy()
        arrays["feature"][ids] = g["feature"].fillna(-1).to_numpy()
        value[ids], reached[ids] = g["prediction"].to_numpy(), g["rawCount"].to_numpy()
        for node_id, cut, cats in zip(ids, g["cut"], g["categories"]):
            if cut is None or len(cut) == 0:
                continue
            if cats is not None and cats > 0:
                categorical[node_id] = True
                mask = 0
                for c in cut:
                    mask |= 1 << int(c)
                left_mask[node_id] = np.uint64(mask)
            else:
                threshold[node_id] = float(cut[0])
        trees.append((int(tree_id), arrays["left"], arrays["right"], arrays["feature"], value, threshold,
                      categorical, left_mask, reached))
    trees.sort(key=lambda t: t[0])
    return {"trees": trees, "weights": list(gbt.treeWeights), "n_features": gbt.numFeatures}


def _goes_left(v: np.ndarray, threshold: np.ndarray, categorical: np.ndarray, left_mask: np.ndarray) -> np.ndarray:
    codes = np.clip(v, 0, 63).astype(np.uint64)
    return np.where(categorical, ((left_mask >> codes) & np.uint64(1)).astype(bool), v <= threshold)


def _attribute(x: np.ndarray, tables: dict) -> tuple[np.ndarray, np.ndarray]:
    n = x.shape[0]
    contrib = np.zeros((n, tables["n_features"]))
    base = 0.0
    rows = np.arange(n)
    for (_, left, right, feature, value, threshold, categorical, left_mask, _), w in zip(tables["trees"],
                                                                                        tables["weights"]):
        root = 0
        base += w * value[root]
        node = np.zeros(n, dtype=np.int64)
        while True:
            internal = left[node] >= 0
            if not internal.any():
                break
            r = rows[internal]
            nd = node[internal]
            f = feature[nd]
            go_left = _goes_left(x[r, f], threshold[nd], categorical[nd], left_mask[nd])
            child = np.where(go_left, left[nd], right[nd])
            np.add.at(contrib, (r, f), w * (value[child] - value[nd]))
            node[internal] = child
    return contrib, np.full(n, base)


def raw_features(spec: FeatureSpec) -> tuple[list[str], np.ndarray]:
    """Names of the raw features, and which of them each model input is derived from."""
    raw_of = []
    for name in spec.assembled():
        raw = name.split("__")[0]
        raw_of.append(raw[:-5] if raw.endswith("_code") and raw[:-5] in spec.categorical else raw)
    raw_names = list(dict.fromkeys(raw_of))
    return raw_names, np.array([raw_names.index(r) for r in raw_of])


def feature_attributions(model: PipelineModel, model_path: str, df: DataFrame, key: Sequence[str],
                         spec: FeatureSpec) -> DataFrame:
    """Long table: ``key``, ``feature``, ``attribution``, plus each row's ``base_value`` and ``margin``."""
    tables = tree_tables(model, model_path)
    raw_names, group = raw_features(spec)
    bc = df.sparkSession.sparkContext.broadcast((tables, group, raw_names))
    prepared = PipelineModel(stages=model.stages[:-1]).transform(df)
    vectors = prepared.select(*key, vector_to_array("features").alias("_x"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        t, grp, names = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["_x"].to_numpy())
            contrib, base = _attribute(x, t)
            per_raw = np.zeros((len(pdf), len(names)))
            np.add.at(per_raw.T, grp, contrib.T)
            margin = base + contrib.sum(axis=1)
            out = pdf[list(key)].loc[pdf.index.repeat(len(names))].reset_index(drop=True)
            out["feature"] = np.tile(names, len(pdf))
            out["attribution"] = per_raw.reshape(-1)
            out["base_value"] = np.repeat(base, len(names))
            out["margin"] = np.repeat(margin, len(names))
            yield out

    key_fields = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in key)
    schema = f"{key_fields}, feature string, attribution double, base_value double, margin double"
    return vectors.mapInPandas(run, schema)


def attribution_ranking(attributions: DataFrame) -> DataFrame:
    """Features ranked by mean absolute attribution (one row per feature)."""
    return (attributions.groupBy("feature")
            .agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"), F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("mean_abs_attribution").desc(), "feature"))


def _leaves(tree: tuple) -> list[tuple[float, list[tuple[int, bool]]]]:
    """(value, path) of each leaf; the path lists the nodes that split above it and whether it lies on their left."""
    _, left, right, _, value, *_ = tree
    found, stack = [], [(0, [])]
    while stack:
        node, path = stack.pop()
        if left[node] < 0:
            found.append((value[node], path))
        else:
            stack += [(left[node], [*path, (node, True)]), (right[node], [*path, (node, False)])]
    return found


def _shares(follows: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Shapley values of the players of one leaf worth 1, for each row of ``follows``.

    A player who is known counts 1 or 0, as the row follows the leaf's path in all their splits or not;
    one who isn't counts ``chance``. The coalitions of the other players are summed up by size:
    each player in turn multiplies the sums by their two possible counts.
    """
    n, players = follows.shape
    size = np.arange(players)
    order = np.array([math.factorial(k) * math.factorial(players - 1 - k) for k in size]) / math.factorial(players)
    out = np.empty((n, players))
    for one in range(players):
        sums = np.zeros((n, players))
        sums[:, 0] = 1
        for other in range(players):
            if other != one:
                joined = sums * follows[:, [other]]
                sums *= chance[other]
                sums[:, 1:] += joined[:, :-1]
        out[:, one] = sums @ order * (follows[:, one] - chance[one])
    return out


def shapley_of_trees(x: np.ndarray, tables: dict, player: np.ndarray) -> tuple[np.ndarray, float]:
    """(values, base) of the rows ``x``: a column for each player, and the value when nothing is known.

    ``player`` tells whom each model input belongs to. A set of players is worth the expected margin when
    only their inputs are known; other splits average both branches by the training rows that reached them.
    """
    values, base = np.zeros((len(x), player.max() + 1)), 0.0
    for tree, weight in zip(tables["trees"], tables["weights"]):
        _, left, right, feature, _, threshold, categorical, left_mask, reached = tree
        splits = np.flatnonzero(left >= 0)
        goes_left = np.zeros((len(left), len(x)), bool)
        goes_left[splits] = _goes_left(x[:, feature[splits]], threshold[splits], categorical[splits], left_mask[splits]).T
        for value, path in _leaves(tree):
            chance, follows = {}, {}
            for node, on_left in path:
                who = int(player[feature[node]])
                child = left[node] if on_left else right[node]
                chance[who] = chance.get(who, 1.0) * reached[child] / reached[node]
                follows[who] = follows.get(who, True) & (goes_left[node] == on_left)
            base += weight * value * math.prod(chance.values())
            if path:
                # Rows that follow the path in the same players' splits have equal values.
                kinds, kind = np.unique(sum(f.astype(np.int64) << i for i, f in enumerate(follows.values())), return_inverse=True)
                known = (kinds[:, None] >> np.arange(len(follows)) & 1).astype(float)
                values[:, list(follows)] += weight * value * _shares(known, np.array(list(chance.values())))[kind]
    return values, base


def shapley_values(model: PipelineModel, model_path: str, df: DataFrame, spec: FeatureSpec, keep: Sequence[str]) -> DataFrame:
    """``keep`` of every row, with the model's ``margin``, ``base_value`` and ``shap_<feature>`` for each raw feature.

    The base value and the features' values add up to the margin.
    """
    names, player = raw_features(spec)
    sent = df.sparkSession.sparkContext.broadcast((tree_tables(model, model_path), player))
    vectors = PipelineModel(stages=model.stages[:-1]).transform(df).select(*keep, vector_to_array("features").alias("_x"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables, players = sent.value
        for rows in batches:
            if len(rows):
                x = np.vstack(rows["_x"].to_numpy())
                values, base = shapley_of_trees(x, tables, players)
                contributions, roots = _attribute(x, tables)
                out = rows[list(keep)].copy()
                out["margin"], out["base_value"] = roots + contributions.sum(axis=1), base
                yield pd.concat([out, pd.DataFrame(values, columns=[f"shap_{n}" for n in names], index=out.index)], axis=1)

    fields = [f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keep]
    return vectors.mapInPandas(run, ", ".join([*fields, "margin double", "base_value double", *[f"shap_{n} double" for n in names]]))


def long_attributions(values: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Shapley values with one row per feature, as ``attribution_ranking`` takes them."""
    return (values.unpivot([], [f"shap_{n}" for n in raw_features(spec)[0]], "feature", "attribution")
            .withColumn("feature", F.expr("substring(feature, 6)")))
