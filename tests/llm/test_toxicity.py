"""Tests for toxicity classification. The toxic terms are made-up words."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, when

from martspark.llm import toxicity
from martspark.llm.convnet import ConvNetConfig, compute_embedding_indices, train
from martspark.llm.queries import is_held_out, read_table, toxicity_scores
from martspark.llm.toxicity import (
    calibrate_thresholds,
    fit_classifier,
    classify_toxicity,
)
from tests.helpers import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text

SMALL_DESIGN = ConvNetConfig(hash_bits=14, steps=200)
WITH_LANGUAGE = "doc_id long, text string, lang string"
LABELS = "doc_id long, toxic int"


def example(seed):
    return f"{generate_text(seed, 20)} {'grblx' * (seed % 4 == 0)} {generate_text(-seed - 1, 20)}"


def train_model(texts, labels, config=SMALL_DESIGN):
    return train(pa.array(texts), np.array(labels, int), np.mean(labels), config)


@pytest.fixture(scope="module")
def net():
    return train_model(
        list(map(example, range(200))), [seed % 4 == 0 for seed in range(200)]
    )


def test_detects_toxic_term_at_any_position_in_long_text(net):
    filler = ["calm"] * 30_000
    texts = [
        " ".join([*filler[:position], "GRBLX", *filler[position:]])
        for position in (0, 8190, 8191, 8192, 30_000)
    ]
    scores = net.score(pa.array([*texts, " ".join(filler), ""]))
    assert (scores[:-2] > 0.9).all() and (scores[-2:] < 0.1).all()
    assert scores[1:3] == pytest.approx(
        [net.score(pa.array([text]))[0] for text in texts[1:3]]
    )


def test_wide_filters_learn_toxic_phrase_of_benign_words():
    def make_text(seed):
        return f"{generate_text(seed, 6, 20)} {'zork blat' if seed % 2 else 'blat zork'} {generate_text(-seed - 1, 6, 20)}"

    model = train_model(
        list(map(make_text, range(400))),
        [seed % 2 for seed in range(400)],
        replace(SMALL_DESIGN, steps=600),
    )
    scores = model.score(pa.array(list(map(make_text, range(400, 500)))))
    assert scores[1::2].min() > scores[::2].max()


def test_gradients_match_finite_differences():
    texts = ["a b c d", "d c", "", "b b a"]
    labels = np.array([1, 0, 0, 1])
    model = train_model(texts, labels, replace(SMALL_DESIGN, steps=5))
    dense_grads, embedding_indices, embedding_grads = model.gradients(
        *compute_embedding_indices(pa.array(texts), SMALL_DESIGN.hash_bits), labels
    )

    def estimate_gradient(weights, index):
        losses = []
        for delta in (1e-3, -1e-3):
            weights[index] += delta
            scores = model.score(pa.array(texts))
            losses.append(-np.log(np.where(labels, scores, 1 - scores)).mean())
            weights[index] -= delta
        return (losses[0] - losses[1]) / 2e-3

    for weights, gradient in zip(model.dense_weights(), dense_grads):
        max_grad_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        assert estimate_gradient(weights, max_grad_index) == pytest.approx(
            gradient[max_grad_index], rel=0.02
        )
    assert estimate_gradient(
        model.embeddings, (embedding_indices[0], 0)
    ) == pytest.approx(
        embedding_grads[embedding_indices == embedding_indices[0], 0].sum(), rel=0.02
    )


def test_calibrates_threshold_per_language(frame):
    high_score_rows = [("high", 0.55, 0), ("high", 0.9, 1)] * 10
    low_score_rows = [("low", 0.02, 0), ("low", 0.125, 1)] * 10
    scores_df = frame(
        [*high_score_rows, *low_score_rows, ("rare", 0.95, 0)],
        "language string, score double, label int",
    )
    assert collect_sorted_rows(calibrate_thresholds(scores_df, 0.3, 10.0)) == [
        ("high", 0.56),
        ("low", 0.12),
        ("rare", 0.3),
    ]


def test_classifies_all_rows_including_edge_cases(table):
    rows = [
        *((seed, example(seed)) for seed in range(120)),
        *EDGE_CASE_DOCUMENTS,
        (None, "grblx"),
    ]
    documents = table(
        [(*row, [None, "en", "de"][i % 3]) for i, row in enumerate(rows)], WITH_LANGUAGE
    )
    labels = table(
        [(seed, int(seed % 4 == 0)) for seed in range(100)]
        + [(0, 0), (None, 1), (1, None), (2, 7)],
        LABELS,
    )
    classified_df = classify_toxicity(
        documents,
        labels,
        classifier=fit_classifier(documents, labels, design=SMALL_DESIGN),
    )
    assert classified_df.filter("score BETWEEN 0 AND 1").count() == len(rows)
    rejected_df = classified_df.filter(
        "rejected AND NOT doc_id <=> 4611686018427387904"
    )
    assert collect_sorted_rows(rejected_df, "doc_id") == [
        (None,),
        *((seed,) for seed in range(0, 120, 4)),
    ]
    assert (
        len(
            set(
                collect_sorted_rows(
                    classified_df.filter("doc_id BETWEEN -5 AND -2"), "score"
                )
            )
        )
        == 1
    )


def test_training_sample_respects_document_and_byte_limits(table, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda texts, labels, *_: labels.tolist())
    documents = table([(doc_id, "ten bytes.") for doc_id in range(50)] * 2)
    labels = table([(doc_id, doc_id % 2) for doc_id in range(50)], LABELS)
    assert sorted(fit_classifier(documents, labels, sample_documents=4)) == [0, 0, 1, 1]
    assert len(fit_classifier(documents, labels, sample_bytes=35)) == 3


@pytest.mark.parametrize("rows", [[], [(1, "text", "en")]])
def test_rejects_no_documents_without_labels(table, rows):
    classified_df = classify_toxicity(table(rows, WITH_LANGUAGE), table([], LABELS))
    assert collect_sorted_rows(classified_df, "rejected") == [(False,)] * len(rows)


def test_held_out_precision_and_recall_exceed_90_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    predicted, toxic = (
        np.array(collect_sorted_rows(scored_df, "predicted", "toxic")).T == 1
    )
    assert predicted[toxic].mean() > 0.9 and toxic[predicted].mean() > 0.9


def test_scores_are_independent_of_held_out_labels_and_metadata(
    spark, sample_dir, tmp_path
):
    labels = read_table(spark, sample_dir, "labels")
    flipped_labels = labels.withColumn(
        "toxic", when(is_held_out(), 1 - labels.toxic).otherwise(labels.toxic)
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    documents = read_table(spark, sample_dir, "documents").withColumns(
        {"lang": lit("xx"), "source": lit("x")}
    )
    documents.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        collect_sorted_rows(toxicity_scores(spark, data_dir), "doc_id", "score")
        for data_dir in (sample_dir, tmp_path)
    )
    assert dict(before) == pytest.approx(dict(after), abs=1e-5)
