"""Tests URL rules, link extraction and host reputations against reference implementations. All hosts and pages are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from duecast.llm import link_graph, queries
from duecast.llm.link_graph import propagate_trust
from duecast.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    ReputationThresholds,
    extract_host_links,
    compute_host_reputations,
    classify_urls,
    filter_allowed_urls,
)
from duecast.sources import files
from duecast.sources.metadata import create_small_df
from duecast.sources.scratch import scratch_root, staged
from tests.helpers import get_physical_plan, recorded_plans, collect_sorted, settings
from tests.llm.samples import (
    LARGE_DATA_CONF,
    collect_sorted_dicts,
    read_lake_table,
    write_lake,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
RULES_SCHEMA = "verdict string, host string, path string"
REPUTATIONS_SCHEMA = "host string, trust double, distrust double"


def reference_pagerank(
    hosts: list, links: set, seeds: set, damping: float, rounds: int | None = None
) -> dict:
    """Return dense personalised PageRank scaled by the seed count: exact, or over walks of at most `rounds` steps."""
    transitions = np.array(
        [
            [(source, target) in links and source != target for source in hosts]
            for target in hosts
        ],
        float,
    )
    seed_vector = np.array([host in seeds for host in hosts]) / max(len(seeds), 1)
    is_dangling, transitions = ~transitions.any(axis=0), transitions / np.maximum(
        transitions.sum(axis=0), 1
    )
    if rounds is None:
        ranks = np.linalg.solve(
            np.eye(len(hosts))
            - damping * (transitions + np.outer(seed_vector, is_dangling)),
            seed_vector,
        )
    else:
        ranks = sum(
            np.linalg.matrix_power(damping * transitions, length) @ seed_vector
            for length in range(rounds + 1)
        )
    return dict(zip(hosts, len(seeds) * ranks / (ranks.sum() or 1)))


def reference_rule_match(url: str | None) -> tuple:
    host_and_path = (url or "").partition("://")[2].split("#")[0].split("?")[0]
    host = host_and_path.split("/")[0]
    host, path = host.encode().lower().decode(), host_and_path[len(host) :]
    matching_rules = [
        r
        for r in queries.URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    longest_match = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        longest_match and longest_match.host + longest_match.path,
        longest_match and longest_match.verdict,
    )


def reference_verdicts(pages: list[dict]) -> list[tuple]:
    rule_matches = [reference_rule_match(page["url"]) for page in pages]
    link_targets = [
        re.findall(r'<a href="https?://([^/"]+)', page["html"] or "") for page in pages
    ]
    links = {
        (row[0], target)
        for row, targets in zip(rule_matches, link_targets)
        for target in targets
        if row[0]
    }
    hosts = sorted({row[0] for row in rule_matches} | {target for _, target in links})
    rule_verdicts = {
        host: [row[3] for row in rule_matches if row[0] == host] for host in hosts
    }
    trusted_seeds, blocked_seeds = (
        {
            h
            for h, verdicts in rule_verdicts.items()
            if 2 * verdicts.count(verdict) > len(verdicts)
        }
        for verdict in (ALLOW, BLOCK)
    )
    trust = reference_pagerank(hosts, links, trusted_seeds, 0.85, 20)
    distrust = reference_pagerank(
        hosts, {link[::-1] for link in links}, blocked_seeds, 0.85, 20
    )
    verdict_by_host = {
        host: (
            BLOCK if distrust[host] >= 0.05 and distrust[host] > trust[host] else ALLOW
        )
        for host in hosts
    }
    return sorted(
        (page["page_id"], *row[:3], row[3] or verdict_by_host[row[0]])
        for page, row in zip(pages, rule_matches)
    )


def make_hosts_df(spark, *hosts):
    return create_small_df(spark, [(host,) for host in hosts], "host string")


def make_anchor_tags(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/x">link</a>' for host in hosts)


@pytest.mark.parametrize("options", [{}, LARGE_DATA_CONF])
def test_trust_and_distrust_match_exact_pagerank_on_skewed_graph(
    spark, options, monkeypatch
):
    monkeypatch.setattr(link_graph, "ARCS_PER_LIST", 3)
    rng = random.Random(1)
    hosts = [f"h{n}" for n in range(300)]
    links = [tuple(rng.sample(hosts, 2)) for _ in range(400)] + [
        (host, "h0") for host in hosts[:250]
    ]
    dirty_links_df = create_small_df(
        spark,
        links + links[:50] + [(None, "h1"), ("h1", None)],
        "source string, target string",
    )
    trusted_df = make_hosts_df(spark, "h1", "h1", "h2", "alone", None)
    blocked_df = make_hosts_df(spark, "h0", "h2")
    with settings(spark, options):
        scores = {
            row.host: row
            for row in propagate_trust(
                dirty_links_df, trusted_df, blocked_df, damping=0.2, rounds=9
            ).collect()
        }
    trust = reference_pagerank(
        [*hosts, "alone"], set(links), {"h1", "h2", "alone"}, 0.2
    )
    distrust = reference_pagerank(
        [*hosts, "alone"], {link[::-1] for link in links}, {"h0", "h2"}, 0.2
    )
    assert scores.keys() <= trust.keys()
    for host in trust:
        assert scores.get(host, (host, 0, 0))[1:] == pytest.approx(
            (trust[host], distrust[host]), abs=1e-6
        )
    assert not [
        name for name in files.list_dir(spark, scratch_root(spark)) if "waves" in name
    ]


def test_large_graph_is_not_reshuffled_and_survives_cache_eviction(spark, monkeypatch):
    plans = []
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_cached_rdds())

    def evict_cache_and_stage(df, path):
        plans.append(get_physical_plan(df))
        for rdd_id in set(get_cached_rdds()) - initial_rdd_ids:
            spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                rdd_id, True
            )
        return staged(df, path)

    monkeypatch.setattr(link_graph, "staged", evict_cache_and_stage)
    links_df = spark.range(6000).selectExpr(
        "stack(2, 'hub', 'h' || id, 'h' || id, 'hub') AS (source, target)"
    )
    with settings(spark, LARGE_DATA_CONF):
        scores_df = propagate_trust(
            links_df,
            make_hosts_df(spark, "hub"),
            make_hosts_df(spark),
            damping=0.5,
            rounds=3,
        )
    trust_counts = collect_sorted(scores_df.groupBy("trust").count())
    assert trust_counts == [
        (pytest.approx(1 / 18_000, abs=1e-9), 6000),
        (pytest.approx(2 / 3), 1),
    ]
    # Each iteration shuffles only the rank mass on the adjacency list key, not the lists themselves.
    assert [
        len(re.findall(r"Exchange .*list_no.*ENSURE_REQUIREMENTS", plan))
        for plan in plans
    ] == [1, 1, 1]
    assert set(get_cached_rdds()) <= initial_rdd_ids


def test_extracts_only_followable_links_to_other_hosts(spark):
    html = """<A title="a > b" HREF = 'HTTP://One.Test?x'>1</A> <a href=//two.test/>2</a> <a href="/local">3</a>
        <a href="https://own.test/">4</a> <!-- <a href="http://comment.test"> --> <abbr href="http://abbr.test">
        <script>s = '<a href="http://script.test">'</script> <a rel="noopener nofollow" href="http://paid.test">
        <a href="mailto:x@mail.test"> <a data-href="http://data.test"> <a href="/go?to=http://query.test">
        <a rel=ugc href="http://forum.test"> <a\nrel="me" href="http://three.test#nofollow">"""
    unclosed_tags_html = (
        "<a " * 200_000 + make_anchor_tags("last.test") + "<!--" * 200_000
    )
    pages = [
        (1, "http://Own.test", html),
        (2, None, html),
        (3, "http://a.test", None),
        (4, "http://b.test", unclosed_tags_html),
    ]
    assert collect_sorted(
        extract_host_links(create_small_df(spark, pages, PAGES_SCHEMA))
    ) == [
        ("b.test", "last.test"),
        ("own.test", "one.test"),
        ("own.test", "three.test"),
        ("own.test", "two.test"),
    ]


def test_blocks_hosts_linking_to_blocked_host_unless_trust_is_higher(spark):
    links = {
        "farm.test": ["scam.test"],
        "feeder.test": ["farm.test"],
        "scam.test": ["victim.test"],
        "library.test": ["news.test"],
        "news.test": ["scam.test", *[f"n{n}.test" for n in range(9)]],
        "victim.test": [],
        "unknown.test": [],
    }
    rows = [
        (n, f"http://{host}/", make_anchor_tags(*targets))
        for n, (host, targets) in enumerate(links.items())
    ]
    pages_df = create_small_df(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "'own' AS verdict"
    )
    with recorded_plans() as plans:
        seeds = {
            "trusted": make_hosts_df(spark, "Library.test"),
            "blocked": make_hosts_df(spark, "scam.test", ""),
        }
        reputations_df = compute_host_reputations(pages_df, **seeds)
        classified_df = classify_urls(pages_df, [], reputations_df)
    blocked_df = classified_df.filter(F.col("verdict") == BLOCK)
    assert collect_sorted(blocked_df, "host") == [
        ("farm.test",),
        ("feeder.test",),
        ("scam.test",),
    ]
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(classified_df)]),
    )

    allowed_df = filter_allowed_urls(
        pages_df,
        [Rule(ALLOW, "farm.test")],
        reputations_df,
        ReputationThresholds(trust=0.001),
    )
    assert allowed_df.columns == pages_df.columns
    assert collect_sorted(allowed_df, "page_id", "verdict") == [
        (0, "own"),
        (3, "own"),
        (4, "own"),
        (5, "own"),
    ]


def test_block_rule_wins_length_ties_and_invalid_rules_are_rejected(spark):
    pages_df = create_small_df(
        spark,
        [(1, "http://a.b.test/xy", None), (2, "http://b.test/xy", None)],
        PAGES_SCHEMA,
    )
    empty_reputations_df = create_small_df(spark, [], REPUTATIONS_SCHEMA)
    rules = [Rule(ALLOW, "B.test", "/xy"), Rule(BLOCK, "a.b.test", "/")]
    classified_rows = collect_sorted_dicts(
        classify_urls(pages_df, rules, empty_reputations_df), "page_id"
    )
    assert [(row["rule"], row["verdict"]) for row in classified_rows] == [
        ("a.b.test/", BLOCK),
        ("b.test/xy", ALLOW),
    ]
    for invalid_rule in (
        Rule("deny", "test"),
        Rule(None, "test"),
        Rule(BLOCK, ""),
        Rule(BLOCK, None),
    ):
        for rules in [invalid_rule], create_small_df(
            spark, [invalid_rule], RULES_SCHEMA
        ):
            with pytest.raises(ValueError, match="verdict"):
                classify_urls(pages_df, rules, empty_reputations_df)


@pytest.mark.parametrize("options", [{}, LARGE_DATA_CONF])
def test_rules_dataframe_and_rules_list_give_same_verdicts(spark, options):
    rng = random.Random(3)

    def random_host_and_path(max_segments):
        host = ".".join(
            rng.choices(["a", "B", "ab", "Ä"], k=rng.randint(1, max_segments))
        )
        return host, "/".join(
            ["", *rng.choices(["x", "X", "🙂"], k=rng.randint(0, max_segments))]
        )

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), *random_host_and_path(2)) for _ in range(40)
    ]
    rules += [Rule(verdict, "both.test") for verdict in (ALLOW, BLOCK)]
    urls = [
        None,
        "",
        "://",
        "x://.a/",
        "x://a./",
        "x://both.test",
        "x://" + "a." * 200_000 + "a" + "/x" * 200_000,
    ]
    urls += ["x://" + "".join(random_host_and_path(4)) for _ in range(400)] + [
        "x://a.b/x/x"
    ] * 200
    pages_df = create_small_df(
        spark, enumerate(urls), "page_id bigint, url string"
    ).selectExpr("*", "7 suffix", "8 rule")
    rules_df = create_small_df(
        spark,
        [(verdict, host, path or None) for verdict, host, path in rules * 2],
        RULES_SCHEMA,
    )
    reputations_df = create_small_df(spark, [("a", 0.0, 1.0)], REPUTATIONS_SCHEMA)
    expected = collect_sorted(classify_urls(pages_df, rules, reputations_df))
    with settings(spark, options), recorded_plans() as plans:
        assert (
            collect_sorted(classify_urls(pages_df, rules_df, reputations_df))
            == expected
        )
    assert len({row[3] for row in expected}) > 15
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_host_with_many_rules_and_pages_avoids_join_explosion(spark):
    pages_df = spark.range(60_000).selectExpr(
        "id AS page_id", "concat('http://big.test/user/', id, '/post') AS url"
    )
    rules_df = spark.range(0, 60_000, 2).selectExpr(
        "'block' verdict", "'big.test' host", "concat('/user/', id, '/') path"
    )
    empty_reputations_df = create_small_df(spark, [], REPUTATIONS_SCHEMA)
    allowed_df = filter_allowed_urls(pages_df, rules_df, empty_reputations_df)
    assert (
        collect_sorted(allowed_df.groupBy(F.expr("page_id % 2")).count())
        == [(1, 30_000)]
        and allowed_df.columns == pages_df.columns
    )
    assert (
        filter_allowed_urls(pages_df, rules_df.limit(0), empty_reputations_df).count()
        == 60_000
    )
    assert (
        filter_allowed_urls(pages_df.limit(0), rules_df, empty_reputations_df).count()
        == 0
    )


def test_query_matches_reference_on_sample_data(spark, medium_dir):
    actual = collect_sorted(
        queries.url_verdicts(spark, medium_dir).drop("trust", "distrust")
    )
    assert actual == reference_verdicts(read_lake_table(medium_dir, "pages"))


def test_query_matches_reference_on_edge_case_urls_and_linked_hosts(spark, tmp_path):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "http://xorg/",
        "HTTP://ÄB.Example.ORG/es/1",
        "http://example.org/ES/",
        "http://notexample.org/es/",
        "http://example.org/en/10?x#y",
        "http://example.org/en/2",
        "a://b\n.com/fr/\n",
        "http://a.com?/de/",
        "http://a.com#/de/",
        "http://u@a.com:80/de/",
        "x://a.net/://b.com/de/",
    ]
    rng = random.Random(2)
    hosts = [f"s{n}.{['com', 'net', 'org', 'net'][n % 4]}" for n in range(60)]
    urls += [
        f"http://{host}/{rng.choice(['de', 'de', 'fr', 'en'])}/"
        for host in hosts * 2 + hosts[1:2] * 70
    ]
    rows = [
        (n, url, make_anchor_tags(*rng.sample(hosts, n % 3 % 2)) or None)
        for n, url in enumerate(urls)
    ]
    lake_dir = write_lake(
        tmp_path, pages=create_small_df(spark, rows + rows[-3:], PAGES_SCHEMA)
    )
    with settings(spark, LARGE_DATA_CONF):
        actual = collect_sorted(
            queries.url_verdicts(spark, lake_dir).drop("trust", "distrust")
        )
    assert actual == reference_verdicts(read_lake_table(lake_dir, "pages"))
    assert {verdict for _, host, _, _, verdict in actual if host.endswith(".net")} == {
        ALLOW,
        BLOCK,
    }
