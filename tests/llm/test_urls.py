"""Tests for sweep-based URL rule matching against a brute-force reference. All URLs are fake."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import add_conflicting_columns, table
from tillhouse.llm.urls import apply_url_rules, build_rule_table

RULE_SCHEMA = dict.fromkeys(("host", "path", "verdict"), pa.string())


def pages(spark, urls, ids=None):
    rows = zip(ids or range(len(urls)), urls)
    return table(spark, {"page_id": pa.int64(), "url": pa.string()}, rows)


def brute_force_verdict(url, rules):
    parsed = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (parsed[1].encode().lower().decode(), parsed[2]) if parsed else ("", "")
    )
    matches = [
        (
            len(rule_host + prefix),
            len(rule_host),
            verdict == "block",
            rule_host + prefix,
            verdict,
        )
        for rule_host, prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    return (host, path, *max(matches, default=(None, "allow"))[-2:])


@pytest.mark.parametrize(("ranges", "held"), [("1", 1000), ("13", 1000), ("13", 1)])
def test_verdicts_match_brute_force(spark, setting, ranges, held):
    rng = random.Random(0)

    def random_host():
        return ".".join(rng.choices(["a", "ab", "a-b", "b", "é"], k=rng.randint(1, 3)))

    def random_path():
        return "".join(rng.choices(["/", "/x", "/xy", "/y"], k=rng.randrange(4)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(120)
    ]
    suffixes = ["", "?to=http://a/", "#/x"]
    urls = [
        f"http://{random_host()}{random_path()}{rng.choice(suffixes)}"
        for _ in range(900)
    ]
    urls += [f"https://A.B{random_path()}" for _ in range(500)]
    urls += [
        None,
        "",
        "a.b/x",
        "://",
        "x://a?/x",
        "http://a.b:80/",
        "http://É/",
        "ftp://.a/\n",
    ]
    with setting("spark.sql.shuffle.partitions", ranges):
        inputs = pages(spark, urls), table(spark, RULE_SCHEMA, rules)
        result_df = apply_url_rules(*inputs, literal_hosts=True, rules_per_host=held)
        actual = sorted(map(tuple, result_df.collect()))
    assert actual == [
        (page_id, *brute_force_verdict(url, rules)) for page_id, url in enumerate(urls)
    ]


def test_userinfo_ports_and_trailing_dots_do_not_bypass_rules(spark):
    urls = [
        "http://me@bad.test/",
        "http://bad.test.:81/a",
        "http://bad.test@good.test/",
    ]
    result_df = apply_url_rules(
        pages(spark, urls), build_rule_table(spark, [("block", "BAD.test/")])
    )
    assert [row.verdict for row in sorted(result_df.collect())] == [
        "block",
        "block",
        "allow",
    ]


def test_hot_url_is_spread_across_partitions(spark):
    pages_df = pages(spark, ["http://hot.test/"] * 4000)
    result_df = apply_url_rules(pages_df, build_rule_table(spark, [("block", "test")]))
    rows = result_df.selectExpr("spark_partition_id() AS task", "verdict").collect()
    assert {row.verdict for row in rows} == {"block"}
    assert max(Counter(row.task for row in rows).values()) < 1400


def test_rule_precedence_holds_when_host_exceeds_rule_limit(spark):
    rules = [("big.test", f"/{n}", "block" if n % 3 else "allow") for n in range(3000)]
    rules += [("test", "/12/long/path", "allow"), ("www.big.test", "/1", "allow")]
    urls = [
        f"http://{sub}big.test/{n}/x"
        for n in range(0, 4000, 7)
        for sub in ("", "www.", "a")
    ]
    urls += [
        "http://big.test/12/long/path",
        "http://big.test/7\U0010ffff",
        "http://big.test",
        None,
    ]
    result_df = apply_url_rules(
        pages(spark, urls), table(spark, RULE_SCHEMA, rules), rules_per_host=100
    )
    expected = [
        (page_id, *brute_force_verdict(url, rules)) for page_id, url in enumerate(urls)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_handles_edge_case_rows_and_rules(spark):
    long_url = "http://a.test/" + "x" * 300_000
    pages_df = pages(
        spark, ["http://a.test/", "http://a.test/", long_url, None], [1, 1, 2, None]
    )
    rules = [("a.test", None, "allow"), ("a.test", "", "block"), ("a.test", "/", None)]
    rules += [(None, "/", "allow"), ("", "", "allow")]
    conflicting_cols = ("host", "key", "salt", "range", "verdict", "id")
    result_df = apply_url_rules(
        add_conflicting_columns(pages_df, *conflicting_cols),
        table(spark, RULE_SCHEMA, rules * 2),
        default="ask",
    )
    actual = Counter(
        (row.page_id, row.rule, row.verdict) for row in result_df.collect()
    )
    assert actual == {
        (1, "a.test", "block"): 2,
        (2, "a.test", "block"): 1,
        (None, None, "ask"): 1,
    }


def test_either_table_may_be_empty(spark):
    assert (
        apply_url_rules(
            pages(spark, []), build_rule_table(spark, [("block", "test/")])
        ).collect()
        == []
    )
    (row,) = apply_url_rules(
        pages(spark, ["http://a.test/"]), build_rule_table(spark, [])
    ).collect()
    assert (row.rule, row.verdict) == (None, "allow")
