"""Incremental, restartable ingestion of landing Parquet files into bronze tables.

A Structured Streaming query lists new files (the ``binaryFile`` source,
reading only paths, never contents) with ``trigger(availableNow=True)`` and a
checkpoint, so every file is processed once and a rerun with no new files
appends nothing.  Each micro-batch reads its files, conforms them to the
schema stored at the first run and writes them into a folder named after
the batch id with overwrite semantics: a batch replayed after a failure
replaces its own partial output instead of duplicating rows.

Values that do not fit the stored schema, and columns it does not know, are
kept in ``_rescued_data`` as a JSON object keyed by column name.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

RESCUED = "_rescued_data"
MAX_FILES_PER_BATCH = 1000
# Fixed schema of Spark's binary-file source; only ``path`` is selected, so
# file contents are never read.
BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def _schema_file(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/_landing_schema"


def stored_schema(spark: SparkSession, checkpoint: str) -> StructType | None:
    try:
        text = spark.read.text(_schema_file(checkpoint)).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return StructType.fromJson(json.loads(text[0])) if text else None


def infer_landing_schema(spark: SparkSession, src: str, glob: str, checkpoint: str,
                         recursive: bool = False) -> StructType:
    """The landing schema: read once from the files' footers, then stored and reused."""
    existing = stored_schema(spark, checkpoint)
    if existing is not None:
        return existing
    reader = spark.read.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return store_schema(spark, checkpoint, reader.parquet(src).schema)


def store_schema(spark: SparkSession, checkpoint: str, schema: StructType) -> StructType:
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode("overwrite").text(_schema_file(checkpoint))
    return schema


def rescue_drift(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema``; misfit values and unknown columns go to ``_rescued_data``.

    Known columns are cast; a non-NULL value that the cast cannot hold without loss
    is kept as text in the rescue column.  Missing columns become NULL.
    """
    present = {f.name: f for f in df.schema.fields}
    out: list[Column] = []
    rescued: list[Column] = []
    for field in schema.fields:
        if field.name not in present:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = F.col(f"`{field.name}`")
        if present[field.name].dataType == field.dataType:
            out.append(src.alias(field.name))
            continue
        given = present[field.name].dataType
        if not _castable(given, field.dataType):
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            rescued.append(src.cast(StringType()).alias(field.name))
            continue
        # A value fits only if casting it back gives the same value: 1.5 must not become 1.
        cast = src.try_cast(field.dataType)
        fits = cast.try_cast(given).eqNullSafe(src) if given != StringType() else cast.isNotNull()
        out.append(F.when(fits, cast).alias(field.name))
        rescued.append(F.when(src.isNotNull() & ~fits, src.cast(StringType())).alias(field.name))
    for name, f in present.items():
        if name not in schema.fieldNames() and name != RESCUED:
            rescued.append(F.col(f"`{name}`").cast(StringType()).alias(name))
    if rescued:
        text = F.to_json(F.struct(*rescued))
        rescue = F.when(text == F.lit("{}"), F.lit(None).cast("string")).otherwise(text)
    else:
        rescue = F.lit(None).cast("string")
    return df.select(*out, rescue.alias(RESCUED))


def _castable(given: DataType, wanted: DataType) -> bool:
    """Nested values only fit a column of their own type; text can take neither place."""
    nested = (ArrayType, MapType, StructType)
    return not isinstance(given, nested) and not isinstance(wanted, nested)


def ingest_files(spark: SparkSession, src: str, target: str, checkpoint: str, glob: str = "*.parquet",
                 recursive: bool = False, max_files: int = MAX_FILES_PER_BATCH) -> None:
    """Append every new landing file matching ``glob`` under ``src`` to the bronze table ``target``."""
    schema = infer_landing_schema(spark, src, glob, checkpoint, recursive)

    def write_batch(paths: list[str], batch_id: int) -> None:
        append_files(spark, paths, schema, target, batch_id)

    _for_new_files(spark, src, checkpoint, write_batch, glob, recursive, max_files)


def append_files(spark: SparkSession, paths: list[str], schema: StructType, target: str, batch_id: int) -> None:
    """Write the rows of a batch's files to its folder of the bronze table; a batch that runs again replaces its own."""
    # Files of one schema are read in one scan.
    alike: dict[str, list[str]] = {}
    for path in paths:
        alike.setdefault(spark.read.parquet(path).schema.json(), []).append(path)
    parts = [rescue_drift(spark.read.parquet(*group), schema) for group in alike.values()]
    reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch_{batch_id:09d}")


def _for_new_files(spark: SparkSession, src: str, checkpoint: str, handle: Callable[[list[str], int], None], glob: str,
                   recursive: bool, max_files: int) -> None:
    """Call ``handle`` with the paths and number of each batch of files that are new since the last run."""
    def run(batch: DataFrame, batch_id: int) -> None:
        # One path per file of this micro-batch: bounded by max_files.
        paths = sorted(r.path for r in batch.select("path").collect())
        if paths:
            handle(paths, batch_id)

    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", glob)
              .option("maxFilesPerTrigger", max_files))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    query = (reader.load(src).select("path").writeStream
             .foreachBatch(run)
             .option("checkpointLocation", f"{checkpoint.rstrip('/')}/stream")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def ingest_by_path(spark: SparkSession, src: str, routes: Mapping[str, str], targets: Mapping[str, str], checkpoint: str,
                   max_files: int = MAX_FILES_PER_BATCH) -> dict[str, DataFrame]:
    """Append the new files anywhere below ``src`` to the bronze tables whose routes they match, in one stream.

    A route is a regular expression for the whole path below ``src``. Files without a route are left alone;
    one with several is an error, as its rows would land twice. Returns the tables that have rows.
    """
    patterns = {name: re.compile(f".*/{pattern}") for name, pattern in routes.items()}

    def write_batch(paths: list[str], batch_id: int) -> None:
        found: dict[str, list[str]] = {}
        for path in paths:
            names = [name for name, pattern in patterns.items() if pattern.fullmatch(unquote(path))]
            if len(names) > 1:
                raise ValueError(f"{path} fits the routes of {', '.join(names)}")
            for name in names:
                found.setdefault(name, []).append(path)
        for name, files in found.items():
            place = f"{checkpoint.rstrip('/')}/{name}"
            schema = stored_schema(spark, place) or store_schema(spark, place, spark.read.parquet(*files).schema)
            append_files(spark, files, schema, targets[name], batch_id)

    _for_new_files(spark, src, checkpoint, write_batch, "*.parquet", True, max_files)
    return {name: read_bronze(spark, targets[name]) for name in routes if stored_schema(spark, f"{checkpoint.rstrip('/')}/{name}")}


def read_bronze(spark: SparkSession, target: str) -> DataFrame:
    """Scan a bronze table written by :func:`ingest_files` (all batch folders)."""
    return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(target)


def ingest_by_glob(spark: SparkSession, src: str, routes: Mapping[str, str], targets: Mapping[str, str],
                   checkpoints: Mapping[str, str]) -> dict[str, DataFrame]:
    """Route what lies in one folder to bronze tables by name pattern, one stream per route.

    A match is a file, or a folder that holds files of the table, as Spark writes them.
    """
    out = {}
    for name, glob in routes.items():
        ingest_files(spark, f"{src.rstrip('/')}/{glob}", targets[name], checkpoints[name], "*")
        out[name] = read_bronze(spark, targets[name])
    return out


def rescued_rows(bronze: DataFrame, key: str) -> DataFrame:
    """Bronze rows whose landing file drifted, with the sorted names of their rescued columns."""
    names = F.array_sort(F.map_keys(F.from_json(F.col(RESCUED), "map<string,string>")))
    return bronze.filter(F.col(RESCUED).isNotNull()).select(key, names.alias("rescued_columns"))
