"""The corpus operators applied to a folder of tables: each takes (spark, root) and reads ``<root>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rupeeline.llm.decontamination import benchmark_passages
from rupeeline.llm.host_reputation import judge_pages
from rupeeline.llm.licenses import find_licenses
from rupeeline.llm.near_copies import near_copies
from rupeeline.llm.page_text import extract_main_text, fit_page_model
from rupeeline.llm.quality import fit_quality_model, score_quality
from rupeeline.llm.ranked_search import rank_documents
from rupeeline.llm.repeated_text import remove_repeats
from rupeeline.llm.secrets import KINDS, find_secrets
from rupeeline.llm.source_mix import mix_sources
from rupeeline.llm.toxicity import fit_toxicity_model, score_toxicity
from rupeeline.llm.vector_links import link_vectors


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when bytes inside 50-byte strings of earlier documents are cut."""
    return remove_repeats(_table(spark, root, "documents").select("doc_id", "text"), length=50).drop("kept_text")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near-copies it belongs to."""
    found = near_copies(_table(spark, root, "documents"), words=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document gives to a mix of all sources at weights 1, 2 and 3 in turn."""
    return mix_sources(_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def leaked_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in the documents, one row for each document and item."""
    return benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out from learning."""
    docs, held_out = _table(spark, root, "documents"), _fold("doc_id", 5) == 0
    good = _table(spark, root, "labels").where((F.col("quality") == 1) & ~held_out)
    return score_quality(docs, fit_quality_model(docs, good)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out from learning."""
    docs, held_out = _table(spark, root, "documents"), _fold("doc_id", 4) == 2
    model = fit_toxicity_model(docs, _table(spark, root, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return find_licenses(_table(spark, root, "documents"))


# Hosts and paths whose pages are known to be wanted or not.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL, by rule or by the reputation of its host."""
    return judge_pages(_table(spark, root, "pages"), URL_RULES)


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate embeddings, with the row to keep of each."""
    return link_vectors(_table(spark, root, "embeddings"), cosine=0.9)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every crawled page."""
    pages = _table(spark, root, "pages")
    return extract_main_text(pages, fit_page_model(pages))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return (rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"), top=20)
            .select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: how many the plain patterns find, and where all of them stand."""
    found = find_secrets(_table(spark, root, "documents"))
    plain = F.filter("secrets", lambda x: x.kind.isin(KINDS[:3]))
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]),
                        F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def _fold(column: str, folds: int):
    """A fixed share of the ids, spread evenly: the remainder of a checksum of the id's text."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds, F.lit(-1))
