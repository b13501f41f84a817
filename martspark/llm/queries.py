"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from martspark.llm import neighbours, warc
from martspark.llm.decontamination import find_contamination
from martspark.llm.jaccard_join import jaccard_join
from martspark.llm.packing import pack_documents
from martspark.llm.secrets import STRONG_DETECTORS, scan_secrets
from martspark.llm.sharding import assign_shards
from martspark.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from martspark.llm.url_filter import Rule, apply_rules, filter_urls, fit_reputation
from martspark.runtime import new_temp_path

NUM_SHARDS = 8
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of document IDs whose labels are held out from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard threshold 0.8 on 5-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, label at the default threshold, and decision at its language threshold."""
    scored_df = classify_toxicity(
        read_table(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "rejected",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards whose row counts differ by at most one."""
    return assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS).select(
        "doc_id",
        (col("text_bytes") + 1).alias("size"),
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "overflowed",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page, using the pages that match a rule as training labels for the reputation model."""
    pages_df = read_table(spark, data_dir, "pages")
    labels_df = apply_rules(pages_df, URL_RULES).select(
        "url", (col("verdict") == "block").alias("is_bad")
    )
    return filter_urls(pages_df, fit_reputation(labels_df), URL_RULES).drop("url")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and a digest of each document's strong findings, plus the spans of all its findings."""

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings,
                lambda finding: concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("findings", lambda finding: finding.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings(detector.kind) for detector in STRONG_DETECTORS),
        sha2(
            format_findings(F.filter("findings", lambda finding: ~finding.is_weak)), 256
        ).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece with a checksum of its token IDs."""
    pieces_df = pack_documents(
        read_table(spark, data_dir, "documents"), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return pieces_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives on shared storage, then read them back and return the records."""
    archive_dir = new_temp_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records_df = warc.resolve_revisits(warc.read_archives(spark, archive_dir))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping the benchmark, and a count and digest of the matched items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each vector whose ID is divisible by 20, excluding the vector itself."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    queries_df = vectors_df.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.search(
        neighbours.build_index(vectors_df), queries_df, NUM_NEIGHBOURS
    )
