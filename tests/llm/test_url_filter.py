"""Tests for URL rule mining and classification. All URLs in this file are synthetic."""

import itertools
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from saldo.llm.recipe import URL_OVERRIDES
from saldo.llm.url_filter import MiningConfig, classify_urls, mine_rules
from tests.builders import collect_sorted_rows
from tests.compare import in_order


def make_labelled_df(spark, rows):
    schema = pa.schema({"url": "string", "blocked": "bool"})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def pages(spark, urls):
    columns = {
        "page_id": pa.array(range(len(urls)), "int64"),
        "url": pa.array(urls, "string"),
    }
    conflicting_columns = dict.fromkeys(
        ("row", "piece", "tokens", "host"), columns["page_id"]
    )
    return spark.createDataFrame(pa.table(columns | conflicting_columns))


@pytest.fixture(scope="module")
def no_rules(spark):
    return mine_rules(make_labelled_df(spark, []))


def test_mined_rules_and_verdicts_match_brute_force_reference(spark):
    rng, examples = random.Random(1), {}
    for i in range(600):
        domain = rng.choice(["casino", "free", "news", "shop"])
        tld = rng.choice(["test", "invalid"])
        segment = rng.choice(["pills", "docs", "blog"])
        query = rng.choice(["buy", "read"])
        is_blocked = domain == "casino" or (domain, segment) == ("free", "pills")
        is_blocked |= (domain, tld, query) == ("shop", "test", "buy")
        is_blocked ^= rng.random() < 0.02
        tokens = {
            f"host:{domain}",
            f"host:{tld}",
            f"path:{segment}",
            "path:0",
            f"query:{query}",
        }
        examples[f"https://{domain.upper()}.{tld}/{segment}/{i}?{query}#top"] = (
            tokens,
            is_blocked,
        )

    expected_rules = {}
    for size in (1, 2, 3):
        for rule in {
            rule
            for tokens, _ in examples.values()
            for rule in itertools.combinations(sorted(tokens), size)
        }:
            labels = [
                blocked
                for tokens, blocked in examples.values()
                if tokens.issuperset(rule)
            ]
            is_minimal = not any(
                set(shorter_rule) < set(rule) for shorter_rule in expected_rules
            )
            if is_minimal and sum(labels) >= max(10, 0.9 * len(labels)):
                expected_rules[rule] = sum(labels)
    assert set(map(len, expected_rules)) == {1, 2, 3}

    rows = [(url, blocked) for url, (_, blocked) in examples.items()]
    rules = mine_rules(
        make_labelled_df(spark, rows + rows[:50] + [(None, True), (rows[0][0], None)])
    )
    assert {
        tuple(rule): support
        for rule, support in collect_sorted_rows(rules, "antecedent", "support")
    } == expected_rules
    expected_verdicts = [
        (url, any(map(tokens.issuperset, expected_rules)))
        for url, (tokens, _) in examples.items()
    ]
    duplicated_df = pages(spark, list(examples)).union(pages(spark, list(examples)))
    classified_df = classify_urls(duplicated_df, rules)
    assert collect_sorted_rows(
        classified_df, "url", classified_df.verdict == "block"
    ) == sorted(expected_verdicts * 2)


@pytest.mark.parametrize(
    "long_share, max_length", [(1, 3), (0.5, 3), (0.01, 3), (0.5, 4)]
)
def test_mines_all_rules_from_urls_with_many_frequent_tokens(
    spark, long_share, max_length
):
    """The rule tokens are also common in allowed URLs, so each alone is less predictive than any template token."""
    rng, examples = random.Random(2), {}
    template = [f"t{letter}" for letter in "abcdefghijklmnop"]
    for i in range(500):
        words = set(rng.sample(["free", "pills", "win", "cash", "now", "docs"], 3))
        is_blocked = words >= {"free", "pills"} or words == {"win", "cash", "now"}
        is_long = rng.random() < long_share * (1 if is_blocked else 0.25)
        path = [*sorted(words), *rng.sample(template, 14 * is_long)]
        tokens = {
            "host:shop",
            "host:test",
            "path:0",
            *(f"path:{word}" for word in path),
        }
        examples[f"https://shop.test/{'/'.join(path)}/{i}"] = (tokens, is_blocked)

    expected_rules = {}
    for size in range(1, max_length + 1):
        labels_by_rule = defaultdict(list)
        for tokens, blocked in examples.values():
            for rule in itertools.combinations(sorted(tokens), size):
                labels_by_rule[rule].append(blocked)
        for rule, labels in labels_by_rule.items():
            if (
                sum(labels) >= 10
                and sum(labels) / len(labels) >= 0.9
                and not any(map(set(rule).issuperset, expected_rules))
            ):
                expected_rules[rule] = (sum(labels), sum(labels) / len(labels))
    assert {("path:free", "path:pills"), ("path:cash", "path:now", "path:win")} <= set(
        expected_rules
    )

    rows = [(url, blocked) for url, (_, blocked) in examples.items()]
    rules = mine_rules(
        make_labelled_df(spark, rows), MiningConfig(max_length=max_length)
    ).collect()
    assert {
        tuple(rule.antecedent): (rule.support, rule.confidence) for rule in rules
    } == expected_rules


def test_support_is_summed_across_short_and_long_urls(spark):
    template = "/".join(f"t{letter}" for letter in "abcdefghijklmn")
    rows = []
    expected = []
    for support, prefix in ((9, "rare"), (10, "frequent")):
        for n_long_urls, letter in enumerate("abcdefghijk"[: support + 1]):
            word_x, word_y = f"{prefix}{letter}x", f"{prefix}{letter}y"
            rows += [
                (
                    f"http://a.test/{word_x}/{word_y}/{n}/{template * (n < n_long_urls)}",
                    True,
                )
                for n in range(support)
            ]
            rows += [
                (f"http://a.test/{word}/{n}/{template}", n == 0)
                for word in (word_x, word_y)
                for n in range(9)
            ]
            expected += [([f"path:{word_x}", f"path:{word_y}"], 10)] * (support == 10)
    rules = mine_rules(make_labelled_df(spark, rows)).collect()
    assert sorted((rule.antecedent, rule.support) for rule in rules) == expected


def test_longest_matching_override_takes_precedence(spark, no_rules):
    cases = [
        (
            "https://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://example.org?/es/", "example.org", "", None, "allow"),
        (
            "x://É.example.com/de/\n://y",
            "É.example.com",
            "/de/\n://y",
            "com/de/",
            "block",
        ),
        ("https://example.com:8080/de/", "example.com:8080", "/de/", None, "allow"),
        (
            "https://example.com/fr/" + "a/" * 50_000,
            "example.com",
            "/fr/" + "a/" * 50_000,
            "com/fr/",
            "allow",
        ),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(
        pages(spark, [case[0] for case in cases]), no_rules, URL_OVERRIDES
    )
    assert collect_sorted_rows(
        classified_df.where("row = page_id"), "url", "host", "path", "rule", "verdict"
    ) == in_order(cases)
    assert collect_sorted_rows(classify_urls(pages(spark, []), no_rules)) == []


def test_long_urls_avoid_combinatorial_explosion_and_overrides_take_precedence(spark):
    path = "/".join(a + b for a, b in itertools.product("abcdefgh", repeat=2))
    rows = [(f"http://spam.test/{path}/{i}", True) for i in range(30)]
    rules = mine_rules(make_labelled_df(spark, rows))
    urls = [f"http://example.{tld}/{path}" for tld in ("net", "org")]
    classified_df = classify_urls(pages(spark, urls), rules, URL_OVERRIDES)
    assert collect_sorted_rows(classified_df, "page_id", "verdict") == [
        (0, "block"),
        (1, "allow"),
    ]
