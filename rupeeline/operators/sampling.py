"""Repeatable sampling and ordered splits, computed on the executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rupeeline.operators.windows import spread

_MANTISSA = (1 << 53) - 1


def hash_uniform(seed: int, *cols: str | Column) -> Column:
    """A uniform number in ``[0, 1)`` from a seeded hash of the given columns.

    Unlike ``rand``, it does not depend on how rows are laid out in files or
    partitions, so a rerun or a recomputed partition decides every row alike.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (h.bitwiseAND(F.lit(_MANTISSA))).cast("double") / F.lit(float(1 << 53))


def occurrence_index(df: DataFrame, identity: Sequence[str], name: str = "_occurrence") -> DataFrame:
    """Number the copies of rows that share ``identity`` (1, 2, ...), so copies are told apart."""
    w = Window.partitionBy(*identity).orderBy(*[F.col(c) for c in identity])
    return df.withColumn(name, F.row_number().over(w))


def undersample(df: DataFrame, label: str, split: str, rates: dict[str, tuple[str, float]], seed: int,
                identity: Sequence[str], expected_rows: int = 0) -> DataFrame:
    """Keep every positive row and each negative row with a per-split probability.

    ``rates`` maps a split value to ``("ratio", r)`` for ``p = min(1, r * P / N)``
    or ``("cap", c)`` for ``p = min(1, c / N)``; ``p = 1`` when ``N`` is 0.
    Rows with a NULL label or split drop out.  The draw is a seeded hash of
    the row identity and its copy number, so reruns keep the same rows.
    With ``expected_rows``, their number bounds what one task sorts to number the copies.
    """
    rows = df.filter(F.col(label).isNotNull() & F.col(split).isNotNull())
    counts = rows.groupBy(split).agg(F.count_if(F.col(label)).alias("_P"), F.count_if(~F.col(label)).alias("_N"))
    prob = F.lit(1.0)
    for value, (kind, amount) in reversed(list(rates.items())):
        target = F.col("_P") * F.lit(float(amount)) if kind == "ratio" else F.lit(float(amount))
        prob = F.when(F.col(split) == value,
                      F.when(F.col("_N") == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), target / F.col("_N")))
                      ).otherwise(prob)
    # Windows normalize floating-point keys, so rows dealt out by such a key would be shuffled again.
    exact = [name for name, kind in rows.select(*identity).dtypes if kind not in ("float", "double")]
    numbered = occurrence_index(spread(rows, expected_rows, *exact) if exact else rows, identity)
    u = hash_uniform(seed, *identity, "_occurrence")
    # One row per split value: the broadcast is bounded by the number of splits.
    return (numbered.join(F.broadcast(counts), split)
            .filter(F.col(label) | (u < prob))
            .drop("_P", "_N", "_occurrence"))


def cohort_split(df: DataFrame, key: str, date_col: str, fractions: tuple[float, float] = (0.70, 0.85),
                 names: tuple[str, str, str] = ("train", "val", "test")) -> DataFrame:
    """Assign each key to a split by its position in (earliest date, key) order.

    Positions ``1..floor(n*f1)`` get the first name, up to ``floor(n*f2)`` the
    second, the rest the third.  Positions come from per-date counts
    accumulated in date order (one row per date) plus a row number within
    the date, so no task sorts all keys.  Returns ``key, split``.
    """
    first = df.groupBy(key).agg(F.min(date_col).alias("_first"))
    per_date = first.groupBy("_first").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_date.select("_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
                              F.sum("_cnt").over(Window.partitionBy()).alias("_n"))
    within = Window.partitionBy("_first").orderBy(F.col(key))
    ranked = first.join(offsets, "_first").withColumn("_pos", F.col("_offset") + F.row_number().over(within))
    n = F.col("_n").cast("double")
    cut1, cut2 = F.floor(n * F.lit(fractions[0])), F.floor(n * F.lit(fractions[1]))
    split = F.when(F.col("_pos") <= cut1, names[0]).when(F.col("_pos") <= cut2, names[1]).otherwise(names[2])
    return ranked.select(key, split.alias("split"))
