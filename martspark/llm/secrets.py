"""Finding and redacting credentials, including those that come in several parts. Built-in functions only.

Some patterns are evidence by themselves. Others, such as a user name, a random-looking string or a server
address, are everywhere, and matter only near the part that completes them: a secret is completed by an
identifier or an endpoint, and those two by a secret.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from string import digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    encode,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from martspark.functions.columns import any_of, alias_columns
from martspark.llm.rows import ROW_KEY, KeySet, merge_spans, row_key, unique_column_name
from martspark.operators.joins import lookup_join
from martspark.runtime import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


class Detector(NamedTuple):
    """Leftmost, non-overlapping matches of ``pattern``; those that do not also contain ``check`` are dropped.

    Every match must hold one of the ``clues``, if there are any. A text without them is spared the pattern.
    """

    kind: str
    role: str
    pattern: str
    clues: tuple[str, ...] = ()
    check: str = ""
    is_weak: bool = False

    def occurs_in(self, text: Column) -> Column:
        return any_of(text.contains(clue) for clue in self.clues or [""]) & text.rlike(
            self.pattern
        )


_ASSIGNMENT_OPERATORS = (":", "=")
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
_NAMED_SECRET_PATTERN = f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}"
_weak_detector = partial(Detector, is_weak=True)

STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        f"{_NAMED_SECRET_PATTERN}+",
        _ASSIGNMENT_OPERATORS,
        check=f"^{_NAMED_SECRET_PATTERN}{{6}}",
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", ("AKIA",)),
    Detector("hex", SECRET, "[0-9a-f]{24,}"),
)
WEAK_DETECTORS = (
    _weak_detector(
        "random",
        SECRET,
        "[A-Za-z0-9+/]{24,}={0,2}",
        tuple(digits),
        check="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    _weak_detector(
        "pass",
        SECRET,
        rf"\b(?i:pwd|pass|pin|secret_?access_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{4,}}",
        _ASSIGNMENT_OPERATORS,
    ),
    _weak_detector(
        "url_login", SECRET, r"(?<=://)[^\s/:@]{1,128}:[^\s/@]{1,128}(?=@)", ("://",)
    ),
    _weak_detector(
        "account",
        IDENTIFIER,
        rf"(?i:user(?:_?name)?|login|(?:client|account|key)_?id){_ASSIGNMENT_PATTERN}[\w.@-]+",
        _ASSIGNMENT_OPERATORS,
    ),
    _weak_detector(
        "host",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]++(?::\d+)?(?!:/)",
        _ASSIGNMENT_OPERATORS,
    ),
    _weak_detector(
        "url_host",
        ENDPOINT,
        r"(?<=[/@])(?<=://|://[^\s/@]{1,257}@)[\w.-]++(?::\d+)?(?![^\s/]{0,257}@)",
        ("://",),
    ),
    _weak_detector("address", ENDPOINT, r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?\b"),
)
# A scope ends at a blank line or before a section heading such as [profile].
_SCOPE_BREAK = Detector("break", "", r"\n[\t\r\x20]*(?:\n|\[[^\]\n]{1,80}\])")
MAX_LINK_DISTANCE = 256


def scan_secrets(
    documents: DataFrame,
    *,
    detectors: Sequence[Detector] = STRONG_DETECTORS + WEAK_DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per input row ``doc_id``, ``row_key`` and its ``findings``, by start and then in the order of ``detectors``.

    A finding has ``start`` and ``end`` (code points from 0, the end exclusive), ``kind``, ``role``, ``is_weak`` and
    ``is_linked``: whether a complementary part lies in its scope, within ``reach`` characters and without
    overlapping it. Weak matches are reported only if linked. Null and empty texts have no findings, repeated
    rows and null ids stay, and other columns are ignored.
    """
    texts = documents.select(
        col(id_column).alias("doc_id"),
        row_key(id_column, text_column).alias(ROW_KEY),
        coalesce(text_column, lit("")).alias("text"),
    )
    # Without a strong match or a secret nothing can be reported, so most texts are spared the other patterns.
    telling = [
        detector
        for detector in detectors
        if not detector.is_weak or detector.role == SECRET
    ]
    is_suspect = any_of(detector.occurs_in(col("text")) for detector in telling)
    found = [
        _find_matches(rank, detector)
        for rank, detector in enumerate([_SCOPE_BREAK, *detectors], -1)
    ]
    matches = when(is_suspect, concat(*found))
    scanned = materialize(
        texts.select("doc_id", ROW_KEY, matches.alias("matches")), "matches"
    ).rows

    parts = _explode_matches(
        scanned.filter("matches IS NOT NULL").select(ROW_KEY, "matches").distinct(),
        detectors,
    )
    reported = _flag_linked_matches(materialize(parts, "parts").rows, reach).filter(
        "is_linked OR NOT is_weak"
    )
    finding = struct("start", "rank", "end", "kind", "role", "is_weak", "is_linked")
    in_order = transform(
        sort_array(collect_list(finding)), lambda one: one.dropFields("rank")
    )
    findings = reported.groupBy(ROW_KEY).agg(in_order.alias("findings"))
    listed = lookup_join(scanned.drop("matches"), findings, [ROW_KEY])
    return listed.withColumn("findings", coalesce("findings", array()))


def redact_secrets(
    documents: DataFrame,
    scanned: DataFrame,
    *,
    placeholder: str = "[REDACTED]",
    id_column: str = "doc_id",
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """``documents`` with each stretch of findings from :func:`scan_secrets` replaced by ``placeholder``.

    All rows and all other columns stay, except that ``length_column`` follows the texts that change.
    """
    findings = (
        scanned.select(ROW_KEY, inline("findings"))
        .select(ROW_KEY, "start", "end")
        .distinct()
    )
    listed, spans, wide = (
        unique_column_name(documents, name) for name in (ROW_KEY, "spans", "wide")
    )
    merged = materialize(merge_spans(findings), "secret-spans").rows
    affected = KeySet(merged)
    key = row_key(id_column, text_column)

    # In UTF-32 a character's place is known without walking there, so a text with many findings takes linear time.
    # Each piece is decoded behind a byte order mark, lest one of the text's own be taken for it.
    kept_pieces = expr(
        f"""
        zip_with(array_prepend({spans}.end, 0L), array_append({spans}.start, length({wide}) div 4), (start, end) ->
            decode(concat(X'0000FEFF', substring({wide}, int(4 * start + 1), int(4 * (end - start)))), 'UTF-32'))"""
    )
    with_spans = affected.only(documents, key).join(
        merged.toDF(listed, spans), key == col(listed)
    )
    redacted = with_spans.withColumn(wide, encode(text_column, "UTF-32")).withColumn(
        text_column, array_join(kept_pieces, placeholder)
    )
    if length_column:
        redacted = redacted.withColumn(length_column, F.length(text_column))
    return affected.others(documents, key).unionByName(
        redacted.drop(listed, spans, wide)
    )


def _find_matches(rank: int, detector: Detector) -> Column:
    """Each match as its ``length`` and the ``advance`` from the end of the previous one to its own."""

    def measured(match: Column, gap: Column) -> Column:
        length = F.length(match)
        measures = {
            "length": length,
            "advance": F.length(gap) + length,
            "ok": match.rlike(detector.check),
        }
        return struct(*alias_columns(measures))

    text, pattern = col("text"), detector.pattern
    pairs = zip_with(
        regexp_extract_all(text, lit(pattern), 0), split(text, pattern), measured
    )
    numbered = transform(
        F.filter(pairs, lambda pair: pair["length"].isNotNull()),
        lambda pair, place: pair.withField("rank", lit(rank)).withField("place", place),
    )
    return when(detector.occurs_in(text), numbered).otherwise(array())


def _explode_matches(suspects: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """One row per valid match, with its position, its detector's description and the number of its scope."""
    by_detector = Window.partitionBy(ROW_KEY, "rank").orderBy("place")
    placed = (
        suspects.repartition(ROW_KEY)
        .select(ROW_KEY, inline("matches"))
        .withColumn("end", F.sum("advance").over(by_detector))
        .withColumn("start", col("end") - col("length"))
        .withColumn(
            "scope",
            count_if(col("rank") < 0).over(
                Window.partitionBy(ROW_KEY).orderBy("start")
            ),
        )
    )
    described = [
        get(lit([getattr(detector, name) for detector in detectors]), "rank").alias(
            name
        )
        for name in ("kind", "role", "is_weak")
    ]
    return placed.filter("ok AND rank >= 0").select(
        ROW_KEY, "scope", "start", "end", "rank", *described
    )


def _flag_linked_matches(parts: DataFrame, reach: int) -> DataFrame:
    """Add ``is_linked`` by an interval join.

    Parts are filed under the cells of ``reach`` characters in which they start and end, and each looks into the
    cells around its own two ends. A cell holds few parts, however many a document has.
    """

    def cells(*positions: Column) -> Column:
        return explode(
            array_distinct(array(*(floor(at / max(reach, 1)) for at in positions)))
        ).alias("cell")

    start = col("start")
    end = col("end")
    is_secret = col("role") == SECRET
    offered = parts.select(
        ROW_KEY,
        "scope",
        is_secret.alias("side"),
        start.alias("other_start"),
        end.alias("other_end"),
        cells(start, end),
    )
    seeking = parts.select(
        "*", (~is_secret).alias("side"), cells(start - reach, start, end, end + reach)
    )
    gap = greatest(col("other_start") - end, start - col("other_end"))
    compared = seeking.join(offered, [ROW_KEY, "scope", "side", "cell"], "left")
    return compared.groupBy(*parts.columns).agg(
        (count_if(gap.between(0, reach)) > 0).alias("is_linked")
    )
