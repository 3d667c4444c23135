"""Test URL rules against hand-written cases, and trust propagation against a linear solver.

All URLs are fictitious.
"""

import numpy as np
import pytest

from matchcast.errors import InputError
from matchcast.llm.link_graph import SIGNALS, PropagationSettings, propagate_trust
from matchcast.llm.queries import URL_RULES
from matchcast.llm.url_filter import extract_host_links, classify_urls, build_rule_table
from matchcast.sources.scratch import materialize
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, rows_of

SCHEMA = "url string, html string"


def make_html_links(*hosts):
    return "".join(f'<a href="https://{host}/">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark, either_route):
    long_host = "a." * 5_000 + "example.com"
    expected = [
        (
            "https://A.Example.COM/en/x?q",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/#/en/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
        ("://net/es/\n://com/", "net", "/es/\n://com/", "net/es/", "block"),
        (f"http://{long_host}/en/", long_host, "/en/", "example.com/en/", "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages = spark.createDataFrame([(row[0], None) for row in expected], SCHEMA)
    pages = with_conflicting_columns(
        pages, "host", "verdict", "rules", "trust", "_salt"
    )
    classified_df = classify_urls(pages, build_rule_table(spark, URL_RULES))
    assert_same_rows(
        rows_of(classified_df, "url", "host", "path", "rule", "verdict"), expected
    )
    assert set(rows_of(classified_df, "rules", "_salt", "`odd.name`")) == {
        ("mine",) * 3
    }


def test_falls_back_to_link_graph_when_no_rule_matches(spark):
    links = {
        "good.test": ["library.test"],
        "library.test": ["spam.test"],
        "doorway.test": ["spam.test"],
        "feeder.test": ["doorway.test"],
        "spam.test": ["victim.test"],
        "victim.test": [],
        "hermit.test": ["hermit.test"],
    }
    pages = [
        (f"http://{host}/", make_html_links(*targets))
        for host, targets in links.items()
    ]
    rules = [("allow", "good.test"), ("block", "SPAM.test"), ("allow", "spam.test")]
    classified_df = classify_urls(
        spark.createDataFrame(pages, SCHEMA), build_rule_table(spark, rules)
    )
    blocked = rows_of(classified_df.where("verdict = 'block'"), "host", "rule")
    assert blocked == [
        ("doorway.test", None),
        ("feeder.test", None),
        ("spam.test", "spam.test"),
    ]


def test_skewed_url_is_spread_across_partitions(spark, as_on_a_cluster):
    pages = spark.createDataFrame([("http://a.test/", None)], SCHEMA)
    pages = materialize(pages.selectExpr("*", "explode(sequence(1, 8000)) AS visit"))
    classified_df = classify_urls(
        pages, build_rule_table(spark, [("block", "a.test/")]), key="visit"
    )
    rows = classified_df.selectExpr(
        "verdict", "spark_partition_id() AS task"
    ).toPandas()
    assert (
        rows.verdict.tolist() == ["block"] * 8_000
        and rows.task.value_counts().max() < 4_000
    )


def test_extracts_only_anchor_links_to_external_hosts(spark):
    html = """<A class=x HREF='HTTP://One.test/a'><a href=//two.test><a href="/local">
        <a data-href="http://no.test"><img src="http://no.test"><a href="http://own.test/">"""
    pages = spark.createDataFrame([("http://own.test", html + "<a " * 100_000)], SCHEMA)
    assert rows_of(extract_host_links(pages), "target") == [
        ("one.test",),
        ("two.test",),
    ]


def test_scores_match_exact_pagerank_solution(spark, as_on_a_cluster):
    rng = np.random.default_rng(0)
    num_hosts = 300
    damping = 0.5
    adjacency = rng.random((num_hosts, num_hosts)) < 0.005
    adjacency[:, 0] = adjacency[0, ::2] = True
    links = [(str(a), str(b)) for a, b in np.argwhere(adjacency)] * 2 + [
        (None, "1"),
        ("1", None),
    ]
    seed_scores = (rng.random((num_hosts, 2)) < 0.05).astype(float)
    seeds = [(str(host), *scores) for host, scores in enumerate(seed_scores.tolist())]
    seeds.append(("5", None, None))
    result = propagate_trust(
        spark.createDataFrame(links, "host string, target string"),
        spark.createDataFrame(seeds, "host string, trust float, distrust float"),
        PropagationSettings(damping, tolerance=1e-4),
    ).toPandas()

    np.fill_diagonal(adjacency, False)
    for signal, edges, seed_vector in zip(
        SIGNALS, (adjacency, adjacency.T), seed_scores.T, strict=True
    ):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T,
            (1 - damping) * seed_vector,
        )
        actual = np.bincount(result.host.astype(int), result[signal], num_hosts)
        assert actual == pytest.approx(expected, abs=2e-4)


def test_handles_empty_input_and_rejects_invalid_verdict(spark):
    assert classify_urls(
        spark.createDataFrame([], SCHEMA), build_rule_table(spark, [])
    ).isEmpty()
    with pytest.raises(InputError, match="not allow or block"):
        build_rule_table(spark, [("ban", "spam.test/")])
