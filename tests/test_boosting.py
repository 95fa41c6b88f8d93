"""The refitted model has as many trees as its validation rows ask for, and knows only training categories."""

from __future__ import annotations

from pyspark.sql import functions as F

from rupeeline.ml import boosting as gb


def test_best_length_and_training_categories(spark):
    rows = (spark.range(600).withColumn("x", F.rand(3)).withColumn("c", F.when(F.col("id") % 2 == 0, "a").otherwise("b"))
            .withColumn("label", ((F.col("x") > 0.6) == (F.col("c") == "a")).cast("int")).withColumn("weight", F.lit(1.0)))
    train, val = rows.where("id < 400"), rows.where("id >= 400").withColumn("c", F.when(F.col("id") == 599, "z").otherwise(F.col("c")))
    spec = gb.FeatureSpec(["x"], [], ["c"])
    model = gb.fit_best_length(train, val, spec, gb.TreeParams(max_iter=8, max_depth=2))
    assert 1 < model.stages[-1].getNumTrees <= 8
    assert list(model.stages[0].labelsArray[0]) == ["a", "b"]
    folder = gb.save_model(model, spark.conf.get("spark.sql.warehouse.dir") + "/made_up_model")
    assert folder != gb.save_model(model, spark.conf.get("spark.sql.warehouse.dir") + "/made_up_model")


def test_search_by_halving(spark, tmp_path):
    """Twenty settings with a made-up score: the best is found with few trees spent, and a second run reads the stored rounds."""
    settings = gb.draw_params(20, 1, {"max_depth": (3, 10), "step_size": (0.01, 0.3), "max_iter": (10, 100), "subsampling_rate": (0.6, 1.0),
                                      "feature_fraction": (0.6, 1.0), "min_instances": (1, 10)})
    asked = []

    def score(p):
        asked.append(p.max_iter)
        return None if p.max_depth == 3 else p.step_size * (1 - 1 / (1 + p.max_iter))

    rows = gb.search_by_halving(spark, settings, score, str(tmp_path), "val", keep=4).orderBy("trial").collect()
    best = max((p for p in settings if p.max_depth > 3), key=lambda p: p.step_size)
    assert len(asked) == 20 + 5 + 2 and len(rows) == 20 and [r.val is None for r in rows] == [p.max_depth == 3 for p in settings]
    again = gb.search_by_halving(spark, settings, score, str(tmp_path), "val", keep=4)
    assert len(asked) == 27 and again.orderBy("trial").collect() == rows and gb.best_trial(again, "val") == best


def test_training_partitions_follow_the_rows(spark):
    assert gb.sized_for_training(spark.range(500)).rdd.getNumPartitions() == 8
    assert gb.sized_for_training(spark.range(2_000_001)).rdd.getNumPartitions() == 21


def test_training_rows_are_dealt_alike_however_they_are_stored(spark):
    rows = spark.range(1000).withColumn("x", F.col("id") * 2)
    stored_apart = [gb.sized_for_training(rows.repartition(files), ["x"]).rdd.glom().collect() for files in (1, 7)]
    assert stored_apart[0] == stored_apart[1] and len(stored_apart[0]) == 8 and stored_apart[0][0][0].asDict().keys() == {"x"}


def test_large_fits_run_one_at_a_time(spark):
    """On the four cores of this session."""
    assert [gb.fits_side_by_side(spark.range(0, 1000, 1, parts)) for parts in (8, 16, 100)] == [4, 2, 1]
