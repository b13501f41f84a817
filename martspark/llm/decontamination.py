"""Finding benchmark passages in training documents by winnowing. Built-in functions only.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the least k-gram hash of every w consecutive ones. Two texts
that share ``w + k - 1`` words thus keep the same k-gram of them, so joining the kept fingerprints misses no such
span. Each hit is then extended word by word in both directions, which also rules out hash collisions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    lit,
    shiftright,
    size,
    sort_array,
    when,
)

from martspark.llm.rows import ROW_KEY, merge_spans, row_key
from martspark.llm.words import extract_words
from martspark.operators.joins import lookup_join
from martspark.runtime import materialize

WINDOW_WORDS = 13
_SEGMENT_WORDS = 512
# The filter in front of the join has at most this many rows of 64 bits, however large the benchmark is.
_BIT_FILTER_SIZE = 1 << 21


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    one_word_in: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Find where ``window`` consecutive words of an item, or all words of a shorter one, occur in a document.

    Returns per input row ``doc_id``, ``row_key``, ``n_words``, ``spans`` (the hit words, from 0, ends exclusive),
    ``n_hit``, the sorted distinct ``item_ids``, and ``contaminated``: whether at least one word in ``one_word_in``
    is hit. Null and empty texts have no words. Repeated rows and null document ids stay; an item without an id
    hits words but is not listed. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    items = benchmark.select(
        col(item_id_column).alias("item_id"),
        extract_words(item_text_column).alias("words"),
    )
    items = items.withColumn("needed", F.least(size("words"), lit(window))).filter(
        "needed > 0"
    )
    lengths = {needed for (needed,) in items.select("needed").distinct().collect()} or {
        window
    }
    guarantees = sorted({_guarantee_threshold(needed, window) for needed in lengths})

    def item_prints(guarantee: int) -> DataFrame:
        served = [
            needed
            for needed in lengths
            if _guarantee_threshold(needed, window) == guarantee
        ]
        prints = winnow(items.filter(col("needed").isin(served)), guarantee, window)
        return prints.filter("fingerprint IS NOT NULL").drop("is_opening", "position")

    tests = materialize(
        reduce(DataFrame.union, map(item_prints, guarantees)).distinct(), "item-prints"
    ).rows
    texts = documents.select(
        col(id_column).alias("doc_id"),
        row_key(id_column, text_column).alias(ROW_KEY),
        extract_words(text_column).alias("words"),
    ).withColumn("n_words", size("words").cast("long"))
    screened = [
        _prefilter_fingerprints(
            winnow(texts, guarantee, window),
            tests,
            keep_openings=guarantee == guarantees[0],
        )
        for guarantee in guarantees
    ]
    seeds = materialize(reduce(DataFrame.union, screened), "seeds").rows

    likely = (
        seeds.filter("is_likely")
        .select(ROW_KEY, "fingerprint", "position", "before", "onward")
        .distinct()
    )
    hits = materialize(_extend_seeds(likely, tests), "hits").rows
    named = hits.groupBy(ROW_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    found = merge_spans(hits.select(ROW_KEY, "start", "end").distinct()).join(
        named, ROW_KEY
    )

    listed = lookup_join(
        seeds.filter("is_opening").select("doc_id", ROW_KEY, "n_words"),
        found,
        [ROW_KEY],
    )
    filled = listed.withColumns(
        {name: coalesce(name, array()) for name in ("spans", "item_ids")}
    )
    counted = filled.withColumn(
        "n_hit",
        expr("aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start)"),
    )
    return counted.withColumn(
        "contaminated", expr(f"n_hit > 0 AND {one_word_in} * n_hit >= n_words")
    )


def winnow(texts: DataFrame, guarantee: int, context: int) -> DataFrame:
    """Replace the column ``words`` by one row per fingerprint, such that any ``guarantee`` shared words share one.

    A row has the k-gram's ``fingerprint`` and ``position``, the words ``before`` it (nearest first) and those from it
    ``onward``, enough for any span of ``context`` words. Each text's first row ``is_opening``; a text that is too
    short has that row alone, with a null fingerprint. Texts are handled in overlapping segments, so the cost of a
    row does not grow with its text.
    """
    gram = guarantee // 2 + 1
    width = guarantee - gram + 1
    carried = texts.drop("words").columns
    segments = texts.selectExpr(
        "*",
        f"explode_outer(sequence(0, greatest(size(words) - {context}, 0), {_SEGMENT_WORDS})) AS base",
    ).withColumn(
        "words", F.slice("words", col("base") + 1, _SEGMENT_WORDS + context - 1)
    )

    gram_words = ", ".join(f"words[at + {place}]" for place in range(gram))
    hashes = (
        f"transform(sequence(0, size(words) - {gram}), at -> xxhash64({gram_words}))"
    )
    hashed = segments.selectExpr(
        "*", f"if(size(words) >= {guarantee}, {hashes}, NULL) AS hashes"
    )
    windows = hashed.selectExpr(
        "*", f"explode_outer(sequence(0, array_size(hashes) - {width})) AS at"
    )

    # Of equal hashes the rightmost is kept. It is a new one if it has just entered, or if a lesser one has just left.
    values = [get("hashes", col("at") + place) for place in range(width)]
    least = windows.withColumn("fingerprint", F.least(*values, values[0]))
    fingerprint = col("fingerprint")
    at = coalesce("at", lit(0))
    chosen = least.filter(
        (at == 0) | (values[-1] == fingerprint) | (get("hashes", at - 1) < fingerprint)
    )
    place = at + coalesce(
        *(when(values[place] == fingerprint, place) for place in reversed(range(width)))
    )
    return chosen.withColumn("place", place).select(
        *carried,
        "fingerprint",
        (col("base") + at == 0).alias("is_opening"),
        expr("base + place AS position"),
        expr(
            f"reverse(slice(words, greatest(place - {context - 2}, 1), least(place, {context - 1}))) AS before"
        ),
        expr(f"slice(words, place + 1, {context}) AS onward"),
    )


def _guarantee_threshold(needed: int, window: int) -> int:
    """The window, halved until it fits into ``needed`` words. Short items of all lengths thus share a few passes."""
    while window > needed:
        window //= 2
    return window


def _prefilter_fingerprints(
    prints: DataFrame, tests: DataFrame, keep_openings: bool
) -> DataFrame:
    """Drop fingerprints that a fixed-size bit filter of the benchmark rules out, before anything is shuffled."""
    cell = shiftright("fingerprint", 6).bitwiseAND(_BIT_FILTER_SIZE - 1).alias("cell")
    bit = expr("shiftleft(1L, int(fingerprint & 63))")
    cells = tests.groupBy(cell).agg(bit_or(bit).alias("bits"))
    probed = (
        prints.select("*", cell)
        .join(broadcast(cells), "cell", "left")
        .withColumns(
            {
                "is_likely": coalesce(col("bits").bitwiseAND(bit) != 0, lit(False)),
                "is_opening": col("is_opening") & keep_openings,
            }
        )
    )
    return probed.filter("is_likely OR is_opening").drop("cell", "bits")


def _extend_seeds(seeds: DataFrame, tests: DataFrame) -> DataFrame:
    """The span of words that each hit's document and item share around it, if that is long enough."""

    def agreeing(side: str) -> str:
        same = f"zip_with({side}, item_{side}, (ours, theirs) -> coalesce(ours = theirs, false))"
        return f"(array_position(array_append({same}, false), false) - 1)"

    paired = seeds.join(
        tests.withColumnsRenamed({"before": "item_before", "onward": "item_onward"}),
        "fingerprint",
    )
    bounds = (
        f"position - {agreeing('before')} AS start",
        f"position + {agreeing('onward')} AS end",
    )
    return (
        paired.selectExpr(ROW_KEY, "item_id", "needed", *bounds)
        .filter("end - start >= needed")
        .drop("needed")
    )
