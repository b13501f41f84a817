"""Tests for token counting. All token files, including the truncated one, are synthetic."""

import numpy as np
import pytest

from martspark.llm.token_counts import count_tokens
from tests.helpers import collect_sorted_rows

END_TOKEN_ID = 258


def split_documents_sequentially(ids):
    documents, start = [], 0
    for position, token_id in enumerate(ids):
        if token_id == END_TOKEN_ID:
            documents.append((len(documents), start, position - start, True))
            start = position + 1
    return documents + [(len(documents), start, len(ids) - start, False)] * (
        start < len(ids)
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u2", 1 << 22)]
)
def test_counts_documents_across_block_boundaries(spark, tmp_path, dtype, block_tokens):
    ids_by_file = {
        "mixed": np.random.default_rng(0)
        .choice([END_TOKEN_ID, 0x0200, 0x0001, 9], 300)
        .tolist(),
        "one long 100%": [5] * 400 + [END_TOKEN_ID, 5],
        "only-separators": [END_TOKEN_ID] * 3,
        "no-separator": [5] * 14,
        "empty": [],
    }
    for name, ids in ids_by_file.items():
        np.array(ids, dtype).tofile(tmp_path / f"{name}.bin")
    (tmp_path / "notes.txt").write_text("not a token file")
    counts_df = count_tokens(
        spark, str(tmp_path), END_TOKEN_ID, dtype=dtype, block_tokens=block_tokens
    )
    expected = [
        (f"file:{tmp_path}/{name}.bin", *document)
        for name, ids in ids_by_file.items()
        for document in split_documents_sequentially(ids)
    ]
    assert collect_sorted_rows(counts_df) == sorted(expected)


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), END_TOKEN_ID).isEmpty()


def test_rejects_file_with_truncated_token_id(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(bytes(3))
    with pytest.raises(Exception, match="cut.bin does not consist of whole 2-byte ids"):
        count_tokens(spark, str(tmp_path), END_TOKEN_ID)
