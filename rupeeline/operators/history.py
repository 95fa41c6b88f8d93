"""Type-2 history: versions from change logs and from successive snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedupe_copies(df: DataFrame, key: Sequence[str], copy_id: str, order: Sequence[str]) -> DataFrame:
    """Drop repeated rows of ``copy_id`` while the data is clustered by ``key``.

    Copies share their key, so the rank runs inside the partitioning that the
    following per-key window needs and no extra exchange is planned.
    """
    w = Window.partitionBy(*key, copy_id).orderBy(*[F.col(c) for c in order])
    return (df.withColumn("_copy_rank", F.row_number().over(w))
            .filter(F.col("_copy_rank") == 1).drop("_copy_rank"))


def scd2_from_cdc(cdc: DataFrame, key: str = "loan_account_id", ts: str = "commit_timestamp",
                  seq: str = "sequence_number", event_id: str = "cdc_event_id") -> DataFrame:
    """One version per distinct change event, valid until the key's next change.

    Adds ``valid_from`` (commit time), ``valid_to`` (the next event's commit
    time, NULL for the last) and ``is_current``.  Equal commit times give
    zero-length versions; no-op changes are kept.  Events are ordered by
    ``(ts, seq, event_id)`` so that ties are resolved the same way every run.
    """
    clustered = cdc.repartition(key)
    unique = dedupe_copies(clustered, [key], event_id, [ts, seq])
    w = Window.partitionBy(key).orderBy(F.col(ts), F.col(seq), F.col(event_id))
    nxt = F.lead(F.struct(F.col(ts).alias("t"), F.lit(True).alias("present"))).over(w)
    return (unique.withColumn("_next", nxt)
            .withColumn("valid_from", F.col(ts))
            .withColumn("valid_to", F.col("_next.t"))
            .withColumn("is_current", F.col("_next").isNull())
            .drop("_next"))


def current_rows(history: DataFrame) -> DataFrame:
    """The open version of every key."""
    return history.filter(F.col("is_current"))


def as_of(history: DataFrame, ts: Column) -> DataFrame:
    """Versions in force at instant ``ts``: ``valid_from <= ts < valid_to``."""
    return history.filter((F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (F.col("valid_to") > ts)))


def latest_per_key(df: DataFrame, key: Sequence[str] | str, order: str | Column) -> DataFrame:
    """One row per key: the one with the largest ``order`` value.

    Written as a ``max_by`` aggregate so that partial aggregation collapses
    busy keys on the map side before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    packed = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order) if isinstance(order, str) else order)
    return df.groupBy(*keys).agg(packed.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def _changed(old: str, new: str, check_cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in check_cols:
        cond = cond | ~F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}"))
    return cond


def scd2_snapshot(history: DataFrame | None, snapshot: DataFrame, key: str,
                  check_cols: Sequence[str], run_at: Column) -> DataFrame:
    """Merge one snapshot into a type-2 history (check strategy).

    ``snapshot`` must hold one row per key.  A new key opens a version at
    ``run_at``.  When any checked column differs (NULL-safe, exact) from the
    open version, that version is closed at ``run_at`` and a new one opens.
    Keys missing from the snapshot stay open.  Output: the snapshot's columns
    plus ``valid_from``, ``valid_to`` and ``is_current``.
    """
    data_cols = snapshot.columns

    def fresh(prefix: str) -> Column:
        return F.struct(*[F.col(f"{prefix}.{c}").alias(c) for c in data_cols],
                        run_at.alias("valid_from"),
                        F.lit(None).cast("timestamp").alias("valid_to"),
                        F.lit(True).alias("is_current"))

    if history is None:
        return snapshot.alias("n").select(fresh("n").alias("v")).select("v.*")

    closed = history.filter(F.col("valid_to").isNotNull()).select(*data_cols, "valid_from", "valid_to", "is_current")
    open_ = history.filter(F.col("valid_to").isNull()).select(*data_cols, "valid_from")
    joined = open_.alias("o").join(snapshot.alias("n"), F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")

    kept = F.struct(*[F.col(f"o.{c}").alias(c) for c in data_cols], F.col("o.valid_from").alias("valid_from"),
                    F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"))
    retired = F.struct(*[F.col(f"o.{c}").alias(c) for c in data_cols], F.col("o.valid_from").alias("valid_from"),
                       run_at.alias("valid_to"), F.lit(False).alias("is_current"))
    old_missing = F.col(f"o.{key}").isNull()
    new_missing = F.col(f"n.{key}").isNull()
    versions = (F.when(old_missing, F.array(fresh("n")))
                .when(new_missing, F.array(kept))
                .when(_changed("o", "n", check_cols), F.array(retired, fresh("n")))
                .otherwise(F.array(kept)))
    merged = joined.select(F.explode(versions).alias("v")).select("v.*")
    return closed.unionByName(merged)


def changed_since(log: DataFrame | None, snapshot: DataFrame, key: str, check_cols: Sequence[str], run_at: Column) -> DataFrame:
    """The versions that one snapshot opens at ``run_at``: rows of new keys, and of those that differ in a checked column.

    ``log`` holds the versions opened so far, each with ``valid_from``. As a version ends where the next one
    of its key begins, nothing stored has to be changed: a run only appends its own versions.
    """
    opened = snapshot.withColumn("valid_from", run_at)
    if log is None:
        return opened
    latest = latest_per_key(log.select(key, "valid_from", *check_cols), key, "valid_from")
    joined = opened.alias("n").join(latest.alias("o"), F.col(f"n.{key}") == F.col(f"o.{key}"), "left")
    return joined.where(F.col(f"o.{key}").isNull() | _changed("o", "n", check_cols)).select("n.*")


def versions_of(log: DataFrame, key: str) -> DataFrame:
    """All versions of a log with their end, NULL for the one in force, and each key's number of versions."""
    by_time = Window.partitionBy(key).orderBy("valid_from")
    return (log.withColumn("valid_to", F.lead("valid_from").over(by_time))
            .withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy(key))))


def flag_state_jumps(cdc: DataFrame, transitions: Mapping[str, Sequence[str]],
                     before: str = "before_loan_status", after: str = "after_loan_status") -> Column:
    """True when a change breaks the allowed transition table.

    A NULL before-state is never a jump; an unknown before-state, a NULL
    after-state or a pair outside the table is.  The table is small and fixed,
    so it compiles to one CASE expression instead of a join.
    """
    b, a = F.col(before), F.col(after)
    allowed = F.lit(False)
    for state, targets in transitions.items():
        allowed = allowed | ((b == F.lit(state)) & a.isin(*targets))
    return F.when(b.isNull(), F.lit(False)).otherwise(~F.coalesce(allowed, F.lit(False)))
