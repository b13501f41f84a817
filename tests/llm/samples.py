"""Synthetic texts and pure-Python reference implementations for the operator tests."""

from __future__ import annotations

import random
import re

from martspark.llm.words import WORD_PATTERN

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row_key",
    "ROW_KEY_",
    "words",
    "spans",
    "wide",
    "score",
    "shard",
    "slot",
    "ids",
    "digest",
    "host",
    "path",
    "rule",
    "payload",
    "id",
    "vector",
    "node",
    "start",
    "end",
    "position",
    "matches",
    "count",
    "_key0",
]


def generate_text(seed: int, length: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        WORD_PATTERN, re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )


# Covers null and duplicate ids; null, empty, tokenless and very long texts; and exact duplicate rows.
EDGE_CASE_DOCUMENTS = [
    (-5, None),
    (-4, ""),
    (-3, " \n\t"),
    (-2, "?!"),
    (-1, "Ünï 😀 日本\x00語\ufeff"),
    (None, None),
    (None, generate_text(900, 30)),
    (2**62, generate_text(901, 60_000)),
    (9001, generate_text(902, 20)),
    (9001, generate_text(902, 20)),
    (9001, generate_text(903, 20)),
]
