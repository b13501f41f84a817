"""Tests for the corpus pipeline. The documents, toxic term and credential are synthetic."""

import corpus_pipeline
from martspark.runtime import materialize
from tests.helpers import collect_sorted_rows
from tests.llm.samples import apply_random_edits, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(5000, 20)


def write_tables(table, data_dir, texts):
    documents = [
        (doc_id, text, "en", None, text and len(text) or 0) for doc_id, text in texts
    ]
    labels = [(doc_id, int("grblx" in text)) for doc_id, text in texts[:100]]
    table(documents, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(labels, "doc_id long, toxic int").write.parquet(f"{data_dir}/labels.parquet")
    table([(1, PASSAGE)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, table, tmp_path):
    texts = [
        (
            seed,
            generate_text(seed, 150, vocabulary=300) + " grblx" * 3 * (seed % 4 == 0),
        )
        for seed in range(120)
    ]
    texts += [
        (200, texts[1][1]),
        (201, apply_random_edits(texts[2][1], 0, 1)),
        texts[3],
        (202, f"{generate_text(202, 50, 300)} {PASSAGE}"),
    ]
    texts += [
        (203, "log in with password=made-up-value today"),
        (204, None),
        (205, ""),
        (None, "no id"),
    ]
    data_dir = write_tables(table, tmp_path, texts)

    original_df = docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = (
            docs_df,
            materialize(stage(spark, docs_df, data_dir), name).rows,
        )
        assert docs_df.dtypes == original_df.dtypes
        removed_ids_by_stage[name] = [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                previous_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
            )
        ]
    assert removed_ids_by_stage == {
        "toxicity": list(range(0, 120, 4)),
        "near_duplicates": [3, 200, 201, 205],
        "decontamination": [202],
        "secrets": [],
    }
    assert collect_sorted_rows(
        docs_df.exceptAll(original_df), "doc_id", "text", "n_chars"
    ) == [(203, "log in with [REDACTED] today", 28)]
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_rows(corpus_pipeline.pack(spark, docs_df, data_dir))


def test_empty_corpus_returns_empty_output(spark, table, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(table, tmp_path, [])).isEmpty()
