"""Tests for URL filtering. All URLs are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from martspark.llm.queries import URL_RULES, read_table, url_verdicts
from martspark.llm.url_filter import (
    Rule,
    apply_rules,
    beta_lower_bound,
    filter_urls,
    fit_reputation,
)
from tests.helpers import get_physical_plan, collect_sorted_rows

PAGES = "page_id long, url string"
OUTCOMES = "url string, is_bad boolean"


def make_labeled_urls(**counts_by_host):
    return [
        (f"http://{host.replace('_', '.')}/", is_bad)
        for host, (bad_count, good_count) in counts_by_host.items()
        for is_bad in [True] * bad_count + [False] * good_count
    ]


def test_parses_urls_and_applies_longest_matching_rule(table):
    expected = {
        "HTTP://A.Example.ORG/en/12?x=/#y": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/es/": ("example.org", "/es/", "example.org/es/", "block"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
        "x://com/de/a://b\n": ("com", "/de/a://b\n", "com/de/", "block"),
        "://É.telecom/de/": ("É.telecom", "/de/", None, None),
        **dict.fromkeys(["example.org/es/", "", None, "://"], ("", "", None, None)),
    }
    result_df = apply_rules(table([(None, url) for url in expected], PAGES), URL_RULES)
    assert {row.url: row[2:] for row in result_df.collect()} == expected


def test_reputation_is_pooled_by_domain_and_host_evidence_can_override_it(table):
    labeled_urls = make_labeled_urls(
        a_spam_co_uk=(30, 1),
        b_spam_co_uk=(25, 2),
        c_spam_co_uk=(28, 0),
        d_spam_co_uk=(0, 40),
        e_spam_co_uk=(99, 1),
        a_farm_test=(40, 0),
        b_farm_test=(40, 0),
        a_news_co_uk=(1, 90),
        b_news_co_uk=(1, 0),
        a_shop_test=(2, 300),
    )
    reputation = fit_reputation(
        table([*labeled_urls, (None, True), ("http://a.news.co.uk/", None)], OUTCOMES)
    )
    expected = {
        "http://a.spam.co.uk/": "block",
        "http://me@A.spam.co.uk.:8080/": "block",
        "http://d.spam.co.uk/": "allow",
        "http://unseen.farm.test/": "block",
        "http://a.farm.test/vetted": "allow",
        "http://b.news.co.uk/": "allow",
        "http://unseen.invalid/": "allow",
        "http://192.0.2.1/": "allow",
        f"http://{'long' * 100_000}/": "allow",
        None: "allow",
    }
    pages = table([(1, url) for url in expected] * 2, PAGES)
    verdicts_df = filter_urls(
        pages, reputation, [Rule("allow", "farm.test", "/vetted")]
    )
    assert dict(
        collect_sorted_rows(verdicts_df, "url", "verdict")
    ) == expected and verdicts_df.count() == 2 * len(expected)


def test_posterior_applies_shrinkage_at_all_three_levels(table):
    reputation = fit_reputation(table(make_labeled_urls(a_one_test=(3, 1)), OUTCOMES))
    expected_rate = 3.5 / 5
    for _ in range(3):
        expected_rate = (3 + 2 * expected_rate) / (4 + 2)
    assert filter_urls(
        table([(1, "http://a.one.test")], PAGES), reputation
    ).first().bad_rate == pytest.approx(expected_rate)


def test_recovers_known_prior_strength(table):
    rng = np.random.default_rng(0)
    bad_counts = rng.binomial(30, rng.beta(3, 7, 600)).tolist()
    labeled_urls = make_labeled_urls(
        **{f"h{i}_one_test": (count, 30 - count) for i, count in enumerate(bad_counts)}
    )
    assert fit_reputation(table(labeled_urls, OUTCOMES)).strengths[
        "site"
    ] == pytest.approx(10, rel=0.2)


@pytest.mark.parametrize(("alpha", "beta"), [(2, 8), (8, 2), (30, 30), (500, 20)])
def test_lower_bound_approximates_beta_quantile(spark, alpha, beta):
    bound_df = spark.range(1).select(
        beta_lower_bound(lit(alpha / (alpha + beta)), lit(alpha + beta), 0.95)
    )
    samples = np.random.default_rng(0).beta(alpha, beta, 200_000)
    assert bound_df.first()[0] == pytest.approx(np.quantile(samples, 0.05), abs=0.015)


def test_handles_empty_inputs(table):
    reputation = fit_reputation(table([], OUTCOMES))
    assert filter_urls(table([], PAGES), reputation).isEmpty()
    assert (
        filter_urls(table([(1, "http://a.test")], PAGES), reputation).first().verdict
        == "allow"
    )


def test_assigns_verdicts_to_all_sample_pages_without_python_udfs(spark, sample_dir):
    verdicts_df = url_verdicts(spark, sample_dir)
    assert (
        verdicts_df.filter("verdict IN ('allow', 'block')").count()
        == read_table(spark, sample_dir, "pages").count()
    )
    assert "Python" not in get_physical_plan(
        verdicts_df
    ) and "Arrow" not in get_physical_plan(verdicts_df)
