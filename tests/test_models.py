"""Model jobs: probabilities in range, and attributions that add up to the model's margin."""

from __future__ import annotations

from functools import reduce
from itertools import permutations, product

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from rupeeline.jobs import fraud
from rupeeline.jobs.models import model_threshold_curves
from rupeeline.jobs.transactions import transaction_facts
from rupeeline.ml.attribution import _goes_left, feature_attributions, shapley_of_trees
from rupeeline.plans.fraud import model_inputs
from rupeeline.sources.tables import read_table


def test_fraud_scores_and_attributions(spark, root):
    scored = fraud.train_fraud_model(spark, root)
    bounds = scored.agg(F.min("fraud_probability"), F.max("fraud_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    model, folder = fraud.saved_fraud_model(spark, root)
    window = model_inputs(fraud.scoring_window(transaction_facts(spark, root)))
    once = window.groupBy("transaction_id").count().filter("count = 1").select("transaction_id")
    rows = window.join(once, "transaction_id")
    att = feature_attributions(model, folder, rows, ["transaction_id"],
                               fraud.FRAUD_SPEC)
    per_row = att.groupBy("transaction_id", "base_value", "margin").agg(F.sum("attribution").alias("total"))
    raw = model.transform(rows).select("transaction_id", vector_to_array("rawPrediction")[1].alias("raw"))
    worst = per_row.join(raw, "transaction_id").agg(
        F.max(F.abs(F.col("total") + F.col("base_value") - F.col("margin"))).alias("additivity"),
        F.max(F.abs(F.col("margin") - F.col("raw"))).alias("margin_error")).first()
    assert worst.additivity < 1e-9 and worst.margin_error < 1e-9
    assert att.select("feature").distinct().count() == 12


def test_shapley_values_match_all_feature_subsets():
    """Two small trees over four inputs of three players, against the definition."""
    # (id, left, right, feature, value, threshold, categorical, categories on the left, training rows)
    trees = [(0, [1, 3, 5, -1, -1, -1, -1], [2, 4, 6, -1, -1, -1, -1], [0, 1, 2, -1, -1, -1, -1], [0, 0, 0, 1.0, -2, 3, 0.5],
              [0.5, 0.5, 0, 0, 0, 0, 0], [False, False, True, False, False, False, False], [0, 0, 0b101, 0, 0, 0, 0], [10, 6, 4, 1, 5, 3, 1]),
             (1, [1, -1, 3, -1, -1], [2, -1, 4, -1, -1], [3, -1, 0, -1, -1], [0, 2.0, 0, -1, 4], [0.2, 0, 0.7, 0, 0], [False] * 5, [0] * 5, [9, 2, 7, 3, 4])]
    trees = [tuple(x if i == 0 else np.array(x, np.uint64 if i == 7 else None) for i, x in enumerate(t)) for t in trees]
    tables, player = {"trees": trees, "weights": [1.0, 0.3], "n_features": 4}, np.array([0, 1, 2, 0])
    rows = np.array(list(product([0.1, 0.6, 0.9], [0, 1], [0, 1, 2], [0, 1])), float)

    def worth(row, known, tree, node=0):
        _, left, right, feature, value, *_, reached = tree
        if left[node] < 0:
            return value[node]
        sides = [(child, reached[child] / reached[node]) for child in (left[node], right[node])]
        if player[feature[node]] in known:
            goes_left = _goes_left(row[feature[node]], *(a[node] for a in tree[5:8]))
            sides = [(left[node] if goes_left else right[node], 1)]
        return sum(worth(row, known, tree, child) * share for child, share in sides)

    values, base = shapley_of_trees(rows, tables, player)
    total = lambda row, known: sum(w * worth(row, known, t) for t, w in zip(trees, tables["weights"]))
    for row, got in zip(rows, values):
        gains = [[total(row, order[:order.index(p) + 1]) - total(row, order[:order.index(p)]) for order in permutations(range(3))] for p in range(3)]
        assert np.allclose(got, np.mean(gains, axis=1)) and np.isclose(base, total(row, ()))


def test_reports_of_a_saved_model(spark, root):
    shap = fraud.fraud_feature_attribution_shap(spark, root)
    sums = reduce(Column.__add__, [F.col(c) for c in shap.columns if c.startswith("shap_")], F.col("base_value"))
    checked = shap.agg(F.max(F.abs(sums - F.col("margin")) / (1 + F.abs("margin"))), F.count_distinct("base_value"), F.count("*"),
                       F.max(F.abs(F.col("fraud_probability") - 1 / (1 + F.exp(-2 * F.col("margin")))))).first()
    assert len(shap.columns) == 16 and checked[0] < 1e-6 and checked[1] == 1 and checked[3] < 1e-9
    assert fraud.fraud_model_evaluation(spark, root).first().rows == checked[2]
    assert read_table(spark, "fraud_feature_ranking", root).count() == 12
