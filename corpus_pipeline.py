"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes the session, the output of the previous stage, and the directory of the auxiliary tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from martspark.llm.decontamination import find_contamination
from martspark.llm.jaccard_join import jaccard_join, deduplicate_by_class
from martspark.llm.packing import pack_documents
from martspark.llm.queries import (
    EOS_TOKEN_ID,
    SEQUENCE_TOKENS,
    read_table,
    read_training_labels,
)
from martspark.llm.rows import KeySet, row_key
from martspark.llm.secrets import redact_secrets, scan_secrets
from martspark.llm.toxicity import classify_toxicity
from martspark.runtime import new_temp_path, releasing_copies


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the toxicity classifier rejects at their language's threshold."""
    classified_df = classify_toxicity(docs, read_training_labels(spark, sf_dir))
    return KeySet(classified_df.filter("rejected")).others(
        docs, row_key("doc_id", "text")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return deduplicate_by_class(docs, jaccard_join(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents in which at least 5% of the words belong to a benchmark passage."""
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return KeySet(contamination_df.filter("contaminated")).others(
        docs, row_key("doc_id", "text")
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret and its linked parts with a placeholder. No documents are removed."""
    return redact_secrets(docs, scan_secrets(docs), length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences; return one row per segment, with its token ids and their checksum."""
    return pack_documents(docs, SEQUENCE_TOKENS, EOS_TOKEN_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_temp_path(spark, name)
        with releasing_copies(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs
