"""Generic data-quality building blocks: grouped duplicate finders and declared tests.

Declared tests follow the usual semantics of column tests: ``not_null``
counts NULL rows, ``unique`` counts distinct non-NULL values that repeat,
``expression`` counts rows where the predicate is false (NULL passes) and
``relationship`` counts non-NULL keys without a parent.  All tests on one
table are answered by a single aggregation over that table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: str, latest: str, distinct_of: str | None = None,
                   member: str | None = None) -> DataFrame:
    """Keys held by more than one row, with row count, latest time and one member id.

    Partial aggregation on the key makes a key with very many rows cheap to
    count: only one partial row per key and task is shuffled.
    """
    aggs = [F.count(F.lit(1)).alias("rows"), F.max(latest).alias("latest")]
    if distinct_of:
        aggs.append(F.count_distinct(distinct_of).alias("distinct_values"))
    if member:
        aggs.append(F.min(member).alias("member"))
    return df.groupBy(key).agg(*aggs).filter(F.col("rows") > 1)


@dataclass(frozen=True)
class DataTest:
    """One declared test of a column."""

    table: str
    column: str
    test: str                       # not_null | unique | expression | relationship
    severity: str = "error"         # error | warn
    predicate: Column | None = None  # for expression tests
    parent_table: str | None = None  # for relationship tests
    parent_column: str | None = None


def _failures_by_table(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    aggs = []
    for i, t in enumerate(tests):
        bad = F.col(t.column).isNull() if t.test == "not_null" else ~F.coalesce(t.predicate, F.lit(True))
        aggs.append(F.count_if(bad).alias(f"f{i}"))
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(i).alias("i"), F.col(f"f{i}").alias("failures")) for i in range(len(tests))]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.i", "e.failures")


def run_checks(tables: dict[str, DataFrame], tests: Sequence[DataTest]) -> DataFrame:
    """Failures and pass / warn / error status of every declared test, as one DataFrame."""
    by_table: dict[str, list[tuple[int, DataTest]]] = defaultdict(list)
    parts = []
    for idx, t in enumerate(tests):
        if t.test in ("not_null", "expression"):
            by_table[t.table].append((idx, t))
        elif t.test == "unique":
            df = tables[t.table]
            n = (df.filter(F.col(t.column).isNotNull()).groupBy(t.column).count()
                 .filter(F.col("count") > 1).agg(F.count(F.lit(1)).alias("failures")))
            parts.append(n.select(F.lit(idx).alias("i"), "failures"))
        elif t.test == "relationship":
            child = tables[t.table].select(F.col(t.column).alias("_k")).filter(F.col("_k").isNotNull())
            parent = tables[t.parent_table].select(F.col(t.parent_column).alias("_k"))
            n = child.join(parent, "_k", "left_anti").agg(F.count(F.lit(1)).alias("failures"))
            parts.append(n.select(F.lit(idx).alias("i"), "failures"))
        else:
            raise ValueError(f"unknown test {t.test}")
    for table, items in by_table.items():
        local = _failures_by_table(tables[table], [t for _, t in items])
        mapping = F.create_map(*[x for j, (idx, _) in enumerate(items) for x in (F.lit(j), F.lit(idx))])
        parts.append(local.select(mapping[F.col("i")].alias("i"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    meta = out.sparkSession.createDataFrame(
        [(i, t.table, t.column, t.test, t.severity) for i, t in enumerate(tests)],
        "i int, table_name string, column_name string, test string, severity string")
    return (out.join(F.broadcast(meta), "i")
            .select("table_name", "column_name", "test", F.col("failures").cast("bigint").alias("failures"),
                    "severity",
                    F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity")).alias("status"))
            .orderBy("i"))


class DataTestFailure(RuntimeError):
    """Raised when an error-severity data test fails; downstream training must stop."""


def enforce_error_tests(results: DataFrame) -> None:
    """Stop the caller when any error-severity test failed.

    Only the failing test rows (at most one per declared test) reach the driver.
    """
    failed = results.filter(F.col("status") == "error").select("table_name", "column_name", "test", "failures").collect()
    if failed:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.test} ({r.failures})" for r in failed)
        raise DataTestFailure(f"error-severity data tests failed: {detail}")


def accepted_values(df: DataFrame, table: str, column: str, values: Iterable[str]) -> DataFrame:
    """Values outside an enumeration with their row counts; NULL passes."""
    c = F.col(f"`{column}`")
    return (df.filter(c.isNotNull() & ~c.isin(*values)).groupBy(c.alias("value")).count()
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value",
                    F.col("count").alias("rows")))


def freshness(df: DataFrame, table: str, ts_col: str, as_of: Column) -> DataFrame:
    """Newest timestamp of a table and its age in hours at ``as_of``."""
    newest = df.agg(F.max(ts_col).alias("newest_at"))
    age = (F.unix_micros(as_of) - F.unix_micros("newest_at")) / F.lit(3_600_000_000.0)
    return newest.select(F.lit(table).alias("table_name"), "newest_at", age.cast("double").alias("age_hours"))
