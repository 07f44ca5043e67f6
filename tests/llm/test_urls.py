"""Tests for URL rule matching against a brute-force reference. All URLs are fictitious."""

import random
import re

import pytest
from pyspark.sql import functions as F

from linkrank.errors import BadInputError
from linkrank.llm.urls import sweep
from linkrank.llm.urls.rules import VERDICTS, apply_url_rules, parse_rule_strings
from tests.llm.support import get_executed_plan, with_conflicting_columns
from tests.support import make_df, collect_sorted

RULE_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.net/no/scheme",
    "://",
    "http://net",
    "http://net/",
    "http://a.net?x=/a",
    "http://a.net#/a",
    "http://anet/a",
    "http://a.net.b/a",
    "http://a.net./a",
    "http://a..net/a",
    "HTTP://Ä.A.NET/A?b=http://b.org/",
    "http://user@a.net:80/a",
    "http://a.net/a\nb/\U0010ffff\x00",
    "http://a.net/" + "a/" * 40_000,
    "http://" + "a." * 5_000 + "net/a",
]


def brute_force_verdict(url, rules, default="allow"):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), rule_host + path_prefix, verdict)
        for rule_host, path_prefix, verdict in rules
        if (host == rule_host or host.endswith(f".{rule_host}"))
        and path.startswith(path_prefix)
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, default))


def collect_verdicts(spark, urls, rules, **options):
    pages = make_df(spark, enumerate(urls), "page_id long, url string").repartition(3)
    result = apply_url_rules(pages, make_df(spark, rules, RULE_SCHEMA), **options)
    return [row[2:] for row in collect_sorted(result)]


def random_host_and_path(rng):
    labels = rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randrange(4))
    segments = rng.choices(["/", "/a", "/ab", "/é", "/!"], k=rng.randrange(4))
    return ".".join([*labels, rng.choice(["net", "org"])]), "".join(segments)


@pytest.mark.parametrize("seed", [0, 1])
def test_nested_rules_across_bins_match_brute_force(spark, as_if_large, seed):
    rng = random.Random(seed)
    rules = [
        (*random_host_and_path(rng), rng.choice(VERDICTS))
        for _ in range(20 + 400 * seed)
    ]
    urls = ["https://{}{}?q".format(*random_host_and_path(rng)) for _ in range(1500)]
    urls += EDGE_CASE_URLS * 2 + ["http://a.net/a"] * 700
    assert collect_verdicts(spark, urls, rules) == [
        brute_force_verdict(url, rules) for url in urls
    ]


def test_precedence_is_longest_rule_then_longest_host_then_block(spark):
    rules = [
        ("net", "/a/very/long/", "block"),
        ("B.net", None, "allow"),
        ("net", "/cd", "block"),
        ("c.net", "/", "allow"),
        *[("org", "/", verdict) for verdict in ("allow", "block", "allow")],
    ]
    urls = [
        "x://b.net/a/very/long/1",
        "x://b.net",
        "x://c.net/cd",
        "x://org/",
        "x://org",
    ]
    assert [
        row[2:] for row in collect_verdicts(spark, urls, rules, default="block")
    ] == [
        ("net/a/very/long/", "block"),
        ("b.net", "allow"),
        ("c.net/", "allow"),
        ("org/", "block"),
        (None, "block"),
    ]


def test_bare_hosts_option_prevents_rule_bypass(spark):
    urls = [
        "http://me:pw@A.net:8080/x",
        "http://a.net./x",
        "http://a.net:/x",
        "http://a.net/x",
    ]
    actual = collect_verdicts(spark, urls, [("a.net", "/", "block")], bare_hosts=True)
    assert actual == [("a.net", "/x", "a.net/", "block")] * 4


def test_handles_empty_pages_and_rules(spark):
    assert (
        collect_verdicts(spark, [], [("net", "/", "block")])
        == collect_verdicts(spark, [], [])
        == []
    )
    assert collect_verdicts(spark, EDGE_CASE_URLS, []) == [
        brute_force_verdict(url, []) for url in EDGE_CASE_URLS
    ]


def test_preserves_input_columns_with_conflicting_names(spark, as_if_large):
    pages = with_conflicting_columns(
        make_df(spark, [("http://a.net/",)] * 9, "url string")
    )
    pages = pages.withColumns(
        {
            name: F.lit("mine")
            for name in ("address", "page", "key", "key_slice", "a`b.c", "rule")
        }
    ).withColumn("headers", F.create_map(F.lit("k"), F.lit("v")))
    result = apply_url_rules(pages, parse_rule_strings(spark, ["block net/"]))
    expected = [
        (*row, "a.net", "/", "net/", "block") for row in pages.drop("rule").collect()
    ]
    assert list(map(tuple, result.collect())) == expected


def test_parses_rule_strings(spark):
    lines = ["# a comment", " ", "block net/", "  allow\ta.net/b c/ ", "block org"]
    assert collect_sorted(parse_rule_strings(spark, lines)) == [
        ("allow", "a.net", "/b c/"),
        ("block", "net", "/"),
        ("block", "org", ""),
    ]


@pytest.mark.parametrize(
    "rule",
    [
        (None, "/", "block"),
        ("a", "b", "block"),
        ("a", "/?b", "allow"),
        ("a", "/", None),
    ],
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(BadInputError):
        collect_verdicts(spark, [], [rule])


def test_hot_host_is_split_across_bins_without_python_udfs(spark):
    probes = spark.range(20_000).selectExpr("id", "concat('net.hot.#/', id) AS key")
    joiner = sweep.PrefixJoiner(
        probes, spark.range(1).selectExpr("'net.' AS key", "1 AS rule")
    )
    bin_sizes = joiner._swept().groupBy("bin").count()
    assert bin_sizes.agg(F.max("count")).first()[0] < 20_000 / 10
    assert joiner.stacks().count() == joiner.innermost().count() == 20_000
    assert not re.search("Python|Arrow|Pandas|Join", get_executed_plan(joiner.stacks()))
