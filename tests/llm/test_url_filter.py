"""Tests that allow/block list rules take precedence and mined rules match brute-force itemset counts. URLs are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from riskloom.llm import queries
from riskloom.llm.url_filter import classify_urls, mine_rules
from tests.building import make_df
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.texts import with_clashing_columns

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES_SCHEMA = (
    "tokens array<string>, rarest_token string, support double, confidence double"
)


def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(spark):
    rng = random.Random(7)
    rows = []
    url_counts = Counter()
    blocked_counts = Counter()
    for _ in range(600):
        host, first, second = (
            rng.choice(words.split())
            for words in ("bets news shop", "free fine", "pills tea gin")
        )
        blocked = rng.random() < (
            0.95 if host == "bets" or (first, second) == ("free", "pills") else 0.05
        )
        rows.append((f"http://{host}/{first}-{second}", blocked))
        basket = sorted([f"host:{host}", f"path:{first}", f"path:{second}"])
        for tokens in (
            tokens for size in (1, 2, 3) for tokens in combinations(basket, size)
        ):
            url_counts[tokens] += 1
            blocked_counts[tokens] += blocked
    candidates = [
        tokens
        for tokens, n in blocked_counts.items()
        if n >= 12 and n / url_counts[tokens] >= 0.8
    ]
    minimal_itemsets = sorted(
        tokens
        for tokens in candidates
        if not any(set(other) < set(tokens) for other in candidates)
    )
    assert minimal_itemsets == [("host:bets",), ("path:free", "path:pills")]

    rules_df = mine_rules(
        with_clashing_columns(
            make_df(spark, LABELLED_URLS_SCHEMA, [*rows, ("http://bets/", None)])
        ),
        min_support=0.02,
    )
    expected = [
        (
            list(tokens),
            blocked_counts[tokens] / 600,
            blocked_counts[tokens] / url_counts[tokens],
        )
        for tokens in minimal_itemsets
    ]
    assert_same_rows(rules_df.drop("rarest_token"), expected)


def test_mining_stays_tractable_for_frequent_url_with_many_tokens(spark):
    rows = [("http://a/" + "/".join(map(str, range(60))), True)] * 30 + [
        ("http://a/0", False),
        (None, True),
    ] * 30
    rules = mine_rules(
        make_df(spark, LABELLED_URLS_SCHEMA, rows), max_tokens=6
    ).collect()
    assert len(rules) == 59 and all(
        len(rule.tokens) == 1 and rule.confidence == 1 for rule in rules
    )
    assert {rule.rarest_token for rule in rules} == {f"path:{n}" for n in range(1, 60)}


def test_mines_all_cross_pairs_for_long_templates_blocked_only_together(spark):
    first, second = ("/".join(map(str, range(start, start + 20))) for start in (10, 30))
    rows = [
        (f"http://a/{first}/{second}", True),
        (f"http://a/{first}", False),
        (f"http://a/{second}", False),
    ] * 10
    rules_df = mine_rules(make_df(spark, LABELLED_URLS_SCHEMA, rows))
    pairs = [[f"path:{a}", f"path:{b}"] for a in range(10, 30) for b in range(30, 50)]
    assert_same_rows(rules_df, [(pair, pair[0], 1 / 3, 1.0) for pair in pairs])

    expected_verdicts = [("http://b/10/30", "block"), ("http://b/10/11", "allow")]
    classified_df = classify_urls(
        make_df(spark, "url string", [row[:1] for row in expected_verdicts]), rules_df
    )
    assert_same_rows(classified_df.select("url", "verdict"), expected_verdicts)


def test_mines_all_pairs_for_long_url_with_individually_allowed_tokens(spark):
    rows = [
        ("http://a/" + "/".join(map(str, range(10, 70))), True),
        *((f"http://a/{n}", False) for n in range(10, 70)),
    ]
    pairs = [([f"path:{a}", f"path:{b}"],) for a, b in combinations(range(10, 70), 2)]
    assert_same_rows(
        mine_rules(make_df(spark, LABELLED_URLS_SCHEMA, rows * 5)).select("tokens"),
        pairs,
    )


@pytest.mark.parametrize("max_tokens", [0, 5, 12])
def test_mined_rules_are_independent_of_long_basket_threshold(
    spark, no_broadcasts, max_tokens
):
    rng = random.Random(3)
    rows = []
    url_counts = Counter()
    blocked_counts = Counter()
    paths = [
        ("/".join(words), size == 4)
        for size in (3, 4)
        for words in combinations("wxyz", size)
    ] * 5
    while len(paths) < 300:
        path = "/".join(
            word
            for word in ["a", "b/c", "d", "e", "f", "g", "h"]
            if rng.random() < 0.55
        )
        paths.append(
            (path, rng.random() < (0.9 if "a/b" in path or "e/f/g" in path else 0.45))
        )
    for path, blocked in paths:
        rows.append((f"http://site/{path}", blocked))
        basket = ["host:site", *(f"path:{word}" for word in path.split("/") if word)]
        for tokens in (
            tokens
            for size in range(len(basket))
            for tokens in combinations(basket, size + 1)
        ):
            url_counts[tokens] += 1
            blocked_counts[tokens] += blocked
    candidates = [
        tokens
        for tokens, n in blocked_counts.items()
        if n >= 5 and n / url_counts[tokens] >= 0.8
    ]
    minimal_itemsets = [
        tokens
        for tokens in candidates
        if not any(set(other) < set(tokens) for other in candidates)
    ]
    assert {2, 3, 4} <= set(map(len, minimal_itemsets))

    rules_df = mine_rules(
        make_df(spark, LABELLED_URLS_SCHEMA, rows), max_tokens=max_tokens
    )
    expected = [
        (
            list(tokens),
            blocked_counts[tokens] / 300,
            blocked_counts[tokens] / url_counts[tokens],
        )
        for tokens in minimal_itemsets
    ]
    assert_same_rows(rules_df.drop("rarest_token"), expected)


def test_applies_longest_listed_rule_and_falls_back_to_mined_rules(
    spark, no_broadcasts
):
    rules_df = make_df(
        spark, RULES_SCHEMA, [(["host:bets", "path:en"], "host:bets", 0.1, 0.9)]
    )
    long_path = "/" + "en/" * 100_000
    expected = [
        (
            "HTTP://Blog.Example.COM/en/1?q#f",
            "blog.example.com",
            "/en/1",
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
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://bets.com/en/", "bets.com", "/en/", "com/", "allow"),
        ("http://bets.org/fr/", "bets.org", "/fr/", None, "allow"),
        *[(f"http://bets.org{long_path}", "bets.org", long_path, None, "block")] * 2,
        ("a://É.net/es/b://c\n", "É.net", "/es/b://c\n", "net/es/", "block"),
        ("bets.net/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_clashing_columns(
        make_df(spark, "url string, verdict int", [(row[0], 1) for row in expected])
    )
    classified_df = classify_urls(pages_df, rules_df, queries.LISTED_RULES)
    assert_same_rows(
        classified_df.where("key = 'mine'").select(
            "url", "host", "path", "rule", "verdict"
        ),
        expected,
    )


def test_empty_tables(spark):
    empty_df = make_df(spark, LABELLED_URLS_SCHEMA, [])
    assert classify_urls(empty_df, mine_rules(empty_df)).collect() == []


@pytest.mark.slow
def test_listed_rule_verdicts_match_reference_sql(spark, data_dir):
    classified_df = queries.url_verdicts(spark, data_dir)
    listed_df = classified_df.selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL) AS verdict"
    )
    assert_matches_sql(listed_df, queries.LISTED_VERDICTS_SQL, data_dir)
