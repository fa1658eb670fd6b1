"""Tests that the filter cascade is exact over its key universe and URL verdicts match brute-force rule evaluation."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import url_filter
from footfall.llm.url_filter import (
    DEFAULT_RULES,
    RULES_SCHEMA,
    build_cascade,
    apply_url_rules,
    url_verdicts,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    get_reference_rows,
    create_stored_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_dir


def test_cascade_is_exact_despite_high_false_positive_rate(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "FIRST_LEVEL", (3, 1))
    keys_df = spark.range(30_000).select(
        "id", F.xxhash64("id").alias("high"), F.xxhash64("id", "id").alias("low")
    )
    cascade = build_cascade(keys_df.where("id < 2000").drop("id"), keys_df.drop("id"))
    assert len(cascade.levels) >= 3
    table = keys_df.toArrow()
    assert np.array_equal(
        cascade.members(table["high"].to_numpy(), table["low"].to_numpy()),
        np.arange(2000),
    )


def test_default_rules_handle_edge_case_urls(spark):
    long_path = "/en/" + "a" * 100_000
    expected = [
        (
            "https://Example.COM/en/a?x=/y#z",
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("x://net/fr/://com/", "net", "/fr/://com/", "net/fr/", "block"),
        ("http://Ä.NET/es/\né", "Ä.net", "/es/\né", "net/es/", "block"),
        (
            "http://example.com" + long_path,
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages_df = add_conflicting_columns(
        create_stored_df(spark, [row[:1] for row in expected], "url string")
    )
    verdicts_df = apply_url_rules(
        pages_df, create_stored_df(spark, DEFAULT_RULES, RULES_SCHEMA)
    )
    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict").collect(), expected
    )
    assert_conflicting_columns_preserved(verdicts_df, "host")
    assert "Join" not in verdicts_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rules_per_cascade", [1000, 60])
def test_large_rule_set_matches_brute_force(spark, rules_per_cascade):
    rng = random.Random(8)

    def generate_host_and_path() -> tuple[str, str]:
        host_labels, path_chars = (
            rng.choices("abc", k=rng.randint(min_length, 4)) for min_length in (1, 0)
        )
        return ".".join(host_labels), "/" + "".join(path_chars)

    def evaluate_rules(host: str, path: str) -> tuple:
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
        return (
            f"http://{host}{path}",
            host,
            path,
            longest_match and "".join(longest_match),
            rules.get(longest_match, "allow"),
        )

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(120)
    }
    expected = [evaluate_rules(*generate_host_and_path()) for _ in range(500)]
    rules_df = create_stored_df(
        spark, [(verdict, *rule) for rule, verdict in rules.items()], RULES_SCHEMA
    )
    pages_df = create_stored_df(spark, [row[:1] for row in expected], "url string")
    assert_same_rows(
        apply_url_rules(
            pages_df, rules_df, rules_per_cascade=rules_per_cascade
        ).collect(),
        expected,
    )


def test_handles_edge_case_rules_and_empty_input(spark):
    edge_case_rules = [
        ("allow", "A.org", None),
        ("block", "a.org", ""),
        ("block", "b.org", "x"),
        ("block", None, "/"),
    ]
    rules_df = create_stored_df(
        spark,
        [*edge_case_rules, (None, "org", "/"), ("maybe", "org", "/")],
        RULES_SCHEMA,
    )
    pages_df = create_stored_df(
        spark,
        [("http://a.org/",), ("http://b.org/xy",), ("http://c.org/",), ("http:///",)],
        "url string",
    )
    verdicts = apply_url_rules(pages_df, rules_df).select("rule", "verdict").collect()
    assert_same_rows(
        verdicts,
        [("a.org/", "block"), ("b.org/x", "block"), (None, "allow"), (None, "allow")],
    )
    assert {
        row.verdict for row in apply_url_rules(pages_df, rules_df.limit(0)).collect()
    } == {"allow"}
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []


def test_url_verdicts_match_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert_same_rows(
        url_verdicts(spark, data_dir).collect(),
        get_reference_rows("url_verdicts", data_dir),
    )
