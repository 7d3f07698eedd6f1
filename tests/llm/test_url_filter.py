"""Tests for Bloom filter cascades and the URL rule matching built on them."""

from __future__ import annotations

import random
import re

import duckdb
import pytest
from pyspark.sql.functions import col

from riskloom.catalogue import equivalent_sql
from riskloom.llm import bloom
from riskloom.llm.bloom import BloomFilterCascade
from riskloom.llm.queries import URL_RULES, url_verdicts
from riskloom.llm.url_filter import apply_url_rules
from tests.llm.corpora import CLASHING_NAMES, sorted_rows, with_clashing_columns
from tests.support import assert_same_rows, get_final_plan, table

RULE_SCHEMA = "host string, path string, action string"


def get_url_verdicts(spark, urls: list, rules, **options) -> list[tuple]:
    pages = table(spark, list(enumerate(urls)), "page_id bigint, url string")
    verdicts = apply_url_rules(
        pages, table(spark, list(rules), RULE_SCHEMA), **options
    ).orderBy("page_id")
    return [tuple(row[2:]) for row in verdicts.collect()]


def test_cascade_eliminates_first_level_false_positives(spark):
    universe = spark.range(200_000).select("id", col("id").cast("string").alias("key"))
    cascade = BloomFilterCascade.build(
        universe.filter("id % 100 = 0"), universe.union(universe)
    )
    assert len(cascade.levels) >= 4
    assert sum(64 * len(level.words) for level in cascade.levels) < 25 * 2000
    assert universe.filter(cascade.levels[0].may_contain(col("key"))).count() > 3000
    assert (
        universe.filter(cascade.contains(col("key")) != (col("id") % 100 == 0)).count()
        == 0
    )


def test_rejects_filter_exceeding_max_size(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_FILTER_BITS", 64)
    with pytest.raises(ValueError, match="too large"):
        BloomFilterCascade.build(
            spark.range(100).toDF("key"), spark.range(1000).toDF("key")
        )


def test_matches_brute_force_on_large_rule_set(spark):
    rng = random.Random(0)

    def make_host_path(n_labels: int, path_length: int) -> tuple[str, str]:
        return ".".join(
            rng.choices(["a", "b", "ab", "c", "d"], k=n_labels)
        ), "/" + "".join(rng.choices("xy/", k=path_length))

    rules = {
        make_host_path(rng.randint(2, 4), rng.randint(0, 4)): rng.choice(
            ["allow", "block"]
        )
        for _ in range(300)
    }
    host_paths = [
        make_host_path(rng.randint(1, 5), rng.randint(0, 6)) for _ in range(3000)
    ]
    expected = []
    for host, path in host_paths:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                host,
                path,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "allow"),
            )
        )
    urls = [f"https://{host}{path}" for host, path in host_paths]
    assert (
        get_url_verdicts(
            spark, urls, [(*rule, action) for rule, action in rules.items()]
        )
        == expected
    )


def test_handles_edge_case_urls(spark):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://WWW.Example.NET/en/A?x=/y#z": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?u=ftp://a.net/": ("example.net", "", None, "allow"),
        "http://É.net/\n"
        + "x" * 100_000: ("É.net", "/\n" + "x" * 100_000, "net/", "block"),
        "file:///de/": ("", "/de/", None, "allow"),
    }
    assert get_url_verdicts(spark, [*cases, *cases], URL_RULES) == [
        *cases.values(),
        *cases.values(),
    ]


def test_handles_edge_case_rules(spark):
    rules = [
        ("A.org", None, "allow"),
        ("b.org", "/", "allow"),
        ("b.org", "/", "block"),
        (None, "/", "allow"),
    ]
    rules += [("c.or", "g/", "allow"), ("c.org", "/", None)]
    verdicts = get_url_verdicts(
        spark,
        ["http://a.org", "http://b.org/", "http://c.org/"],
        rules,
        default="block",
    )
    assert [row[2:] for row in verdicts] == [
        ("a.org", "allow"),
        ("b.org/", "block"),
        (None, "block"),
    ]


def test_handles_empty_pages_or_rules(spark):
    assert get_url_verdicts(spark, [], URL_RULES) == []
    assert get_url_verdicts(spark, ["http://a.net/"], []) == [
        ("a.net", "/", None, "allow")
    ]


def test_preserves_extra_columns_and_overwrites_existing_output_columns(spark):
    pages = with_clashing_columns(
        table(spark, [(None, "http://a.net/")], "page_id bigint, url string"),
        "host",
        "rule",
    )
    verdicts = apply_url_rules(pages, table(spark, list(URL_RULES), RULE_SCHEMA))
    passthrough_values = [f"my {name}" for name in CLASHING_NAMES]
    assert sorted_rows(verdicts) == [
        (None, "http://a.net/", *passthrough_values, "a.net", "net/", "/", "block")
    ]


def test_query_matches_equivalent_sql_without_join_shuffle_or_python_udf(
    spark, table_sets
):
    verdicts = url_verdicts(spark, table_sets["medium"])
    with duckdb.connect() as connection:
        connection.read_parquet(f"{table_sets['medium']}/pages.parquet").create_view(
            "pages"
        )
        assert_same_rows(
            verdicts, connection.sql(equivalent_sql(url_verdicts)).to_arrow_table()
        )
    assert not re.search("Join|Exchange|Python|Arrow", get_final_plan(verdicts))
