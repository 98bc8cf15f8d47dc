"""Tests for URL filtering. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowtide.llm import queries, url_filter
from rowtide.llm.corpus import PAGES, create_literal_df
from rowtide.sources.literals import create_local_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset, get_physical_plan


def judge(spark, pages, rules=queries.URL_RULES, **options):
    rules = create_literal_df(spark, rules, "action", "host", "path")
    return url_filter.classify_urls(
        with_conflicting_columns(create_local_df(spark, pages, PAGES.schema)),
        rules,
        **options,
    )


def html_with_links(*hosts: str) -> str:
    return "".join(
        f'<A class="x" HREF="https://{host}/page">link</a>' for host in hosts
    )


def test_parses_urls_and_applies_longest_matching_rule(unforgiving):
    cases = {
        "https://WWW.Example.NET/en/x?q=/de/#f": (
            "www.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://a.net?to=http://b.org/fr/": ("a.net", "", None, "block"),
        "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "ftp://É.org/fr/\nx#y": ("É.org", "/fr/\nx", "org/fr/", "allow"),
        "http://a.internet/": ("a.internet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://big-casino.com/": ("big-casino.com", "/", None, "allow"),
        "http://roads.com/"
        + "x" * 100_000: ("roads.com", "/" + "x" * 100_000, None, "allow"),
        "a.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(n or None, url, None) for n, url in enumerate(cases)] * 2
    verdicts_df = judge(unforgiving, pages)
    assert "Python" not in get_physical_plan(verdicts_df)
    expected = [(n or None, *result) for n, result in enumerate(cases.values())] * 2
    assert to_multiset(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    ) == to_multiset(expected)


def test_handles_tied_and_invalid_rules(spark):
    rules = [
        ("allow", "a.org", "/x"),
        ("BLOCK", "A.org", "/x"),
        ("block", "org", "/y/z"),
        ("allow", "a.org", "/y"),
    ]
    rules += [("block", None, "/"), (None, "org", "/")]
    verdicts_df = judge(
        spark,
        [
            (1, "http://a.org/x", ""),
            (2, "http://a.org/y/z", ""),
            (3, "http://b.org/", ""),
        ],
        rules,
    )
    assert to_multiset(verdicts_df, "page_id", "verdict") == to_multiset(
        [(1, "block"), (2, "allow"), (3, "allow")]
    )


def test_distrust_propagates_backward_and_trust_forward_along_links(spark):
    html_by_host = {
        "feeder.com": html_with_links("bad.net")
        + '<a href="/own">x</a><a href=//feeder.com>x</a>',
        "feeds-feeder.com": html_with_links("feeder.com"),
        "bad.net": html_with_links("victim.com"),
        "victim.com": '<img src="http://bad.net/x"><a data-href="http://bad.net">',
        "good.org": html_with_links("vouched.com"),
        "vouched.com": html_with_links("other.net"),
        "careless.com": html_with_links("other.net"),
    }
    verdicts_df = judge(
        spark,
        [
            (n, f"http://{host}/", html)
            for n, (host, html) in enumerate(html_by_host.items())
        ]
        * 2,
    )
    blocked = {row.host for row in verdicts_df.filter("verdict = 'block'").collect()}
    assert blocked == {"feeder.com", "feeds-feeder.com", "bad.net", "careless.com"}


def test_mirror_host_inherits_distrust_from_source(spark):
    def html_with_title(title: str) -> str:
        return f"<html><TITLE lang=en>{title}</title>"

    long_title_html = html_with_title(
        "A title that is far too long to be shared by chance"
    )
    pages = {
        "bad.net": long_title_html,
        "mirror.com": long_title_html,
        "worse.net": html_with_title("Home"),
        "plain.com": html_with_title("Home"),
    }
    pages |= {
        "robbed.com": html_with_title("x" * 40),
        "thief.net": html_with_title("x" * 40),
    }
    verdicts_df = judge(
        spark,
        [(n, f"http://{host}/", html) for n, (host, html) in enumerate(pages.items())],
    )
    assert to_multiset(
        verdicts_df.filter("rule IS NULL AND verdict = 'block'"), "host"
    ) == {("mirror.com",): 1}


@pytest.mark.parametrize(
    ("hosts", "links", "damping"), [(12, 30, 0.3), (60, 130, url_filter.DAMPING)]
)
def test_propagation_matches_exact_pagerank_solution(
    unforgiving, monkeypatch, hosts, links, damping
):
    monkeypatch.setattr(url_filter, "LINKS_PER_PIECE", 2)
    rng = random.Random(1)
    edges = sorted({tuple(rng.sample(range(hosts), 2)) for _ in range(links)})
    matrix = np.zeros((hosts, hosts))
    matrix[tuple(zip(*edges, strict=True))] = 1
    seeds_df = create_local_df(
        unforgiving,
        [("0", 1.0, 0.0), ("5", 0.0, 1.0)],
        "host string, trust double, distrust double",
    )
    edges_df = create_local_df(
        unforgiving, [(str(a), str(b)) for a, b in edges], "host string, to string"
    )
    actual = {
        int(row.host): row
        for row in url_filter.propagate_trust(seeds_df, edges_df, damping).collect()
    }
    for column, seed, adjacency in (("trust", 0, matrix), ("distrust", 5, matrix.T)):
        transitions = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(hosts) - damping * transitions.T, np.eye(hosts)[seed]
        )
        assert (
            np.abs(
                [actual[n][column] if n in actual else 0 for n in range(hosts)]
                - expected
            ).sum()
            < url_filter.TOLERANCE
        )


@pytest.mark.parametrize("width", [1000, 100_000])
def test_distrust_reaches_hub_regardless_of_fan_out(spark, width):
    feeders_df = spark.range(width).select(
        F.concat(F.lit("feeder"), "id").alias("host")
    )
    links_df = feeders_df.withColumn("to", F.lit("bad.net")).union(
        feeders_df.select(F.lit("hub.com"), "host")
    )
    rules_df = create_literal_df(spark, queries.URL_RULES, "action", "host", "path")
    hub = (
        url_filter.classify_hosts(links_df, rules_df).filter("host = 'hub.com'").first()
    )
    assert hub.blocked and hub.distrust == pytest.approx(url_filter.DAMPING**2)


def test_handles_empty_pages_and_empty_rules(spark):
    assert judge(spark, []).isEmpty()
    assert to_multiset(
        judge(spark, [(1, "http://casino.net/", None)], []), "verdict"
    ) == {("allow",): 1}


def test_query_classifies_every_sample_page_and_blocks_some_by_propagation_alone(
    spark, sample_dir
):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert to_multiset(verdicts_df, "page_id") == to_multiset(
        PAGES.load(spark, sample_dir), "page_id"
    )
    assert set(
        to_multiset(verdicts_df.filter("rule IS NULL AND host LIKE '%.com'"), "verdict")
    ) == {("allow",), ("block",)}
    assert verdicts_df.filter(
        "rule = 'net/' AND verdict <> 'block' OR rule = 'org/fr/' AND verdict <> 'allow'"
    ).isEmpty()
