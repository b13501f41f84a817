"""Toxicity filtering with a convolutional classifier trained on a bounded sample and per-language thresholds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    octet_length,
    row_number,
    sequence,
    when,
    xxhash64,
)

from martspark.llm.batches import rebatch_by_bytes, map_large_rows
from martspark.llm.convnet import ConvNet, ConvNetConfig, train
from martspark.llm.rows import ROW_KEY, bounded_sample, row_key
from martspark.operators.joins import lookup_join
from martspark.runtime import literal_table, materialize

DEFAULT_THRESHOLD = 0.3
THRESHOLD_STEPS = 100
_BATCH_BYTES = 1 << 20


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_documents: int = 10_000,
    sample_bytes: int = 32 << 20,
    design: ConvNetConfig = ConvNetConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ConvNet:
    """Train the classifier on the full text of a sample of labelled documents.

    Documents are sampled by id hash. The sample is capped at ``sample_documents`` documents, half per class,
    and at ``sample_bytes`` of text. Labels with a null id or a value other than 0 or 1 are ignored, and an id
    with conflicting labels is treated as toxic. If either class is missing, the model predicts the smoothed
    toxic rate for every text, which is below the default threshold when there are no labels.
    """
    valid_labels = _clean_labels(labels, id_column, label_column)
    [(num_labels, num_toxic)] = valid_labels.agg(
        count("*"), count_if(col("label") == 1)
    ).collect()

    hashed_labels = valid_labels.withColumn("draw", xxhash64("id"))
    class_samples = [
        bounded_sample(
            hashed_labels.filter(col("label") == label),
            col("draw"),
            sample_documents // 2,
            class_size,
        )
        for label, class_size in enumerate((num_labels - num_toxic, num_toxic))
    ]
    texts_df = documents.select(
        col(id_column).alias("id"), coalesce(text_column, lit("")).alias("text")
    )
    grouped = texts_df.join(
        broadcast(class_samples[0].union(class_samples[1])), "id"
    ).groupBy("draw", "label")
    sample_df = materialize(
        grouped.agg(F.min("text").alias("text")), "toxicity-sample"
    ).rows

    selected_hashes = []
    remaining_bytes = sample_bytes
    for id_hash, text_bytes in sorted(
        sample_df.select("draw", octet_length("text")).collect()
    ):
        if text_bytes <= remaining_bytes:
            selected_hashes.append((id_hash,))
            remaining_bytes -= text_bytes
    selected_df = literal_table(documents.sparkSession, selected_hashes, "draw long")
    table = sample_df.join(broadcast(selected_df), "draw").toArrow().sort_by("draw")
    train_texts = table["text"].combine_chunks()
    train_labels = table["label"].to_numpy()
    del table
    pa.default_memory_pool().release_unused()
    return train(
        train_texts, train_labels, (num_toxic + 0.1) / (num_labels + 1), design
    )


def score_documents(
    documents: DataFrame,
    classifier: ConvNet,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``row_key`` and a toxicity ``score`` for each row.

    The score depends only on the row's full text. Null text is scored as an empty string.
    """
    config = classifier.design
    embeddings = classifier.embeddings.astype("float16")
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(
        [embeddings, *classifier.dense_weights()]
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ConvNet(config, *broadcast_weights.value)
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            yield batch.drop_columns("text").append_column(
                "score", pa.array(model.score(batch["text"]))
            )

    texts_df = documents.select(
        col(id_column).alias("doc_id"),
        col(language_column).alias("lang"),
        row_key(id_column, text_column).alias(ROW_KEY),
        coalesce(text_column, lit("")).alias("text"),
    )
    return map_large_rows(
        texts_df, score_batches, f"{texts_df.drop('text').schema.toDDL()}, score double"
    )


def calibrate_thresholds(
    labelled_scores: DataFrame, default: float, regularization: float
) -> DataFrame:
    """Return one ``threshold`` per ``language``, given rows of ``language``, ``score`` and ``label``.

    A grid search in steps of 0.01 minimizes the number of misclassified rows plus ``regularization`` times the
    distance from ``default``. The penalty keeps languages with few labels close to the default.
    """
    score_bin = floor(col("score") * THRESHOLD_STEPS).alias("step")
    histogram = labelled_scores.groupBy("language", "label", score_bin).count()
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    )
    is_misclassified = (col("step") >= col("cut")) != (col("label") == 1)
    error_counts = candidates.groupBy(
        "language", (col("cut") / THRESHOLD_STEPS).alias("threshold")
    ).agg(F.sum(when(is_misclassified, col("count")).otherwise(0)).alias("errors"))
    cost = col("errors") + regularization * F.abs(col("threshold") - default)
    rank = row_number().over(Window.partitionBy("language").orderBy(cost, "threshold"))
    return (
        error_counts.withColumn("place", rank)
        .filter("place = 1")
        .select("language", "threshold")
    )


def classify_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    classifier: ConvNet | None = None,
    default_threshold: float = DEFAULT_THRESHOLD,
    regularization: float = 10.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    label_column: str = "toxic",
) -> DataFrame:
    """Score every row and flag it as rejected if the score is at or above its language's threshold.

    Returns ``doc_id``, ``lang``, ``row_key``, ``score``, ``threshold`` and ``rejected`` per input row, including
    duplicates and null ids; other columns are ignored. Thresholds are calibrated on all labelled documents.
    Null and empty languages share their own group, and languages without labels use ``default_threshold``.
    If no ``classifier`` is given, one is trained with :func:`fit_classifier`.
    """
    column_kwargs = {"id_column": id_column, "text_column": text_column}
    classifier = classifier or fit_classifier(
        documents, labels, label_column=label_column, **column_kwargs
    )
    scored_df = score_documents(
        documents, classifier, language_column=language_column, **column_kwargs
    )
    scores = materialize(scored_df, "toxicity-scores").rows.withColumn(
        "language", coalesce("lang", lit(""))
    )

    valid_labels = _clean_labels(labels, id_column, label_column).withColumnRenamed(
        "id", "doc_id"
    )
    thresholds = calibrate_thresholds(
        lookup_join(scores, valid_labels, ["doc_id"], "inner"),
        default_threshold,
        regularization,
    )
    threshold = coalesce("threshold", lit(default_threshold))
    return lookup_join(scores, thresholds, ["language"]).select(
        *scored_df.columns,
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
    )


def _clean_labels(labels: DataFrame, id_column: str, label_column: str) -> DataFrame:
    raw_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    )
    return (
        raw_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
