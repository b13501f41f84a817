"""URL filtering by explicit rules and by an empirical-Bayes reputation of hosts. Built-in functions only."""

from __future__ import annotations

import string
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sin,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from martspark.operators.joins import lookup_join
from martspark.runtime import materialize

# Common public suffixes of two labels. Every last label is a suffix as well.
TWO_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)
LEVELS = ("suffix", "domain", "site")
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


class Rule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains wherever the path starts with ``path``."""

    verdict: str
    host: str
    path: str


class Reputation(NamedTuple):
    """The overall rate of bad pages, each level's prior strength, and each level's table of posteriors."""

    overall_rate: float
    strengths: dict[str, float]
    posteriors: dict[str, DataFrame]
    suffixes: Sequence[str]


def apply_rules(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Per row ``page_id``, ``url``, ``host``, ``path``, and the longest fitting ``rule`` with its ``verdict``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; the path goes on to
    ``?`` or ``#``. Both are empty for a null URL and for one without ``://``. Of equally long rules the first wins.
    """
    urls = pages.select(col(id_column).alias("page_id"), col(url_column).alias("url"))
    host, path = col("host"), col("path")
    fitting = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    ruling = coalesce(*fitting, lit(None).cast("struct<rule: string, verdict: string>"))
    parsed = urls.withColumns(
        {"host": _extract_host("url"), "path": _extract_url_part("url", 2)}
    )
    return parsed.select(
        "*", ruling["rule"].alias("rule"), ruling["verdict"].alias("verdict")
    )


def fit_reputation(
    outcomes: DataFrame,
    *,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
    url_column: str = "url",
    bad_column: str = "is_bad",
) -> Reputation:
    """Fit beta-binomial posteriors of the rate of bad pages for every suffix, registered domain and site.

    A site is a host without user, port and final dot. Its prior is centred on its domain's posterior, a domain's
    on its suffix's, and a suffix's on the overall rate. The strength of each level's prior comes from the data,
    by the method of moments. Every row is one observation; those without an outcome or a host are ignored.
    """
    observed = outcomes.select(
        _extract_host(url_column).alias("host"),
        col(bad_column).cast("boolean").alias("is_bad"),
    )
    sites = _add_domain_levels(observed.filter("is_bad IS NOT NULL"), suffixes).groupBy(
        *LEVELS
    )
    tallied = sites.agg(F.count("*").alias("pages"), count_if("is_bad").alias("bad"))
    counts = materialize(tallied, "site-outcomes").rows.filter("site <> ''")
    [(pages, bad)] = counts.agg(F.sum("pages"), F.sum("bad")).fillna(0).collect()

    reputation = Reputation((bad + 0.5) / (pages + 1), {}, {}, suffixes)
    for depth, level in enumerate(LEVELS):
        members = counts.groupBy(*LEVELS[: depth + 1]).agg(
            F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
        )
        strength = reputation.strengths[level] = _estimate_prior_strength(
            members, LEVELS[:depth]
        )
        prior = lit(reputation.overall_rate)
        if depth:
            parent = LEVELS[depth - 1]
            members = lookup_join(members, reputation.posteriors[parent], [parent])
            prior = col(f"{parent}_rate")
        rate = (col("bad") + strength * prior) / (col("pages") + strength)
        posterior = members.select(
            level, rate.alias(f"{level}_rate"), col("pages").alias(f"{level}_pages")
        )
        reputation.posteriors[level] = materialize(
            posterior, f"{level}-reputation"
        ).rows
    return reputation


def filter_urls(
    pages: DataFrame,
    reputation: Reputation,
    rules: Sequence[Rule] = (),
    *,
    tolerated_rate: float = 1 / 3,
    confidence: float = 0.95,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """The columns of :func:`apply_rules`, with a ``verdict`` for every row, ``bad_rate`` and ``bad_rate_bound``.

    Where no rule fits, a page is blocked if its host's rate of bad pages exceeds ``tolerated_rate`` with posterior
    probability ``confidence``. A host without outcomes inherits the rate of its nearest known ancestor, held as
    loosely as the priors in between allow. Rows without a host are allowed. Repeated rows and null ids stay, and
    other columns are ignored.
    """
    ruled = apply_rules(pages, rules, id_column=id_column, url_column=url_column)
    judged = _add_domain_levels(ruled, reputation.suffixes)
    rate = lit(reputation.overall_rate)
    weight = lit(_WEAKEST_PRIOR)
    for level in LEVELS:
        judged = lookup_join(judged, reputation.posteriors[level], [level])
        strength = reputation.strengths[level]
        rate = coalesce(f"{level}_rate", rate)
        weight = coalesce(
            col(f"{level}_pages") + strength, 1 / (1 / weight + 1 / strength)
        )
    bound = beta_lower_bound(rate, weight, confidence)
    is_blocked = (bound > tolerated_rate) & (col("site") != "")
    return judged.select(
        *ruled.drop("verdict").columns,
        coalesce("verdict", when(is_blocked, "block").otherwise("allow")).alias(
            "verdict"
        ),
        rate.alias("bad_rate"),
        bound.alias("bad_rate_bound"),
    )


def beta_lower_bound(mean: Column, weight: Column, confidence: float) -> Column:
    """The value that a beta variable with ``alpha + beta = weight`` exceeds with probability ``confidence``.

    The variable is taken as normal on the arcsine scale, where its variance does not depend on its mean.
    """
    angle = asin(sqrt(mean)) - NormalDist().inv_cdf(confidence) / (2 * sqrt(weight))
    return F.pow(sin(greatest(angle, lit(0.0))), 2)


def _estimate_prior_strength(members: DataFrame, parents: Sequence[str]) -> float:
    """``alpha + beta`` from how much more siblings differ than binomial noise explains (Kleinman, 1973)."""
    families = members.groupBy(*parents).agg(
        expr("count(*) - 1 AS freedom"),
        expr("sum(pages) AS pages"),
        expr("sum(bad) / sum(pages) AS rate"),
        expr("sum(bad / pages * bad) AS squares"),
        expr("sum(double(pages) * pages) AS page_squares"),
    )
    [(excess, scale)] = families.selectExpr(
        "sum(squares - pages * rate * rate - freedom * rate * (1 - rate))",
        "sum(rate * (1 - rate) * (pages - page_squares / pages - freedom))",
    ).collect()
    if not scale or scale < 1e-9:
        return _WEAKEST_PRIOR
    correlation = max(excess / scale, 1 / (1 + _STRONGEST_PRIOR))
    return round(max(1 / correlation - 1, _WEAKEST_PRIOR), 6)


def _extract_url_part(url: str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)


def _extract_host(url: str) -> Column:
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def _add_domain_levels(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``site``, ``domain`` and ``suffix``. A numeric address is its own domain, under the empty suffix."""
    site = col("site")
    is_address = site.rlike(r"^(\d+(\.\d+){3}|\[.*\])$")
    is_compound = substring_index(site, ".", -2).isin(list(suffixes))

    def last_labels(count: int) -> Column:
        return when(is_compound, substring_index(site, ".", -count - 1)).otherwise(
            substring_index(site, ".", -count)
        )

    return hosts.withColumn(
        "site", regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    ).withColumns(
        {
            "domain": when(is_address, site).otherwise(last_labels(2)),
            "suffix": when(is_address, "").otherwise(last_labels(1)),
        }
    )
