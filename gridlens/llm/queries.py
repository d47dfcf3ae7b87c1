"""The text operators over a folder of tables; each function takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import (
    benchmark_index, conversations, curve_shards, language_id, line_frequency, merkle_manifest, mixing, secret_scan,
    sketch_dedup, term_search, toxicity, vector_dedup,
)


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition measures of every document, and whether the quality rules keep it."""
    return line_frequency.quality_report(read(spark, base_dir, "documents")).drop("frequent")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    return mixing.mix_documents(read(spark, base_dir, "documents"))


def curve_sharding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document along a Hilbert curve over source, language and size."""
    rows = curve_shards.shard_documents(read(spark, base_dir, "documents"))
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "cell"
    )


def chat_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversations that no longer snapshot contains, rendered with a chat template."""
    return conversations.render_conversations(read(spark, base_dir, "conversations"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document and whether it is the one to keep."""
    return sketch_dedup.near_duplicates(read(spark, base_dir, "documents"))


def benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in every document, and whether it counts as contaminated."""
    rows = benchmark_index.benchmark_spans(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return rows.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        benchmark_index.contaminated().alias("contaminated"), "spans",
    )


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from training."""
    docs = read(spark, base_dir, "documents")
    held_out = language_id.in_fold(5, 0)
    found = language_id.identify(docs, docs.where(~held_out))
    return found.withColumn("held_out", held_out)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calibrated toxicity of every document; a third of the documents is held out from training."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    held_out = language_id.in_fold(3, 1)
    return toxicity.score_toxicity(docs, labels.where(~held_out)).withColumn("held_out", held_out)


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts per pattern, all spans, and a digest of the pattern spans."""
    rows = secret_scan.find_secrets(read(spark, base_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return rows.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        listed("spans").alias("spans"), count("novel").alias("n_novel"),
    )


def near_vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding, how many others it is linked with, and whether it is the one to keep."""
    return vector_dedup.near_vectors(read(spark, base_dir, "embeddings"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match every benchmark item best."""
    return term_search.search_documents(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def manifest_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proof of every document against the manifest's root, after half of them lost their line breaks on the way."""
    altered = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(2)) == 0
    received = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return merkle_manifest.verify_documents(read(spark, base_dir, "documents"), received)
