"""Test URL filtering. All URLs are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from barsmith.llm.queries import URL_RULES
from barsmith.llm.url_filter import (
    ALLOW,
    BLOCK,
    MarkovModel,
    filter_urls,
    fit_url_model,
    match_rules,
)
from tests.llm.corpus import table

URL_RULE_CASES = {
    "https://A.Example.COM/en/Page?x=/1": (
        "a.example.com",
        "/en/Page",
        "example.com/en/",
        BLOCK,
    ),
    "http://www.example.com/en/#top": (
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://net/es/a\nb": ("net", "/es/a\nb", "net/es/", BLOCK),
    "http://example.com?to=http://a.net/fr/": ("example.com", "", None, None),
    "http://É.example.com:80/": ("É.example.com:80", "/", None, None),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def test_longest_matching_rule_takes_precedence(spark):
    matched_df = match_rules(
        table(spark, [(url,) for url in URL_RULE_CASES], "url string"), URL_RULES
    )
    assert {row.url: tuple(row[1:]) for row in matched_df.collect()} == URL_RULE_CASES


def test_markov_model_matches_witten_bell_reference():
    training_urls = ["abab", "abc", "", "bcé", "abcab"]
    order = 3

    def iter_transitions(url: str):
        symbols = ("^", *url, "$")
        for i in range(1, len(symbols)):
            yield [
                symbols[i - context_len : i] for context_len in range(min(order, i) + 1)
            ], symbols[i]

    transition_counts = defaultdict(Counter)
    for contexts, symbol in (
        transition for url in training_urls for transition in iter_transitions(url)
    ):
        for context in contexts:
            transition_counts[context][symbol] += 1

    def mean_log_likelihood(url: str) -> float:
        total = 0.0
        for contexts, symbol in iter_transitions(url):
            probability = 1 / 0x110001
            for counts in (
                transition_counts[context]
                for context in contexts
                if transition_counts[context].total() >= 2
            ):
                probability = (counts[symbol] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
            total += math.log(probability)
        return total / (len(url) + 1)

    urls = [*training_urls, "ababababc", "z😀"]
    actual = MarkovModel.fit(pa.array(training_urls), order, 2).mean_log_likelihood(
        pa.array(urls)
    )
    assert actual.tolist() == pytest.approx(list(map(mean_log_likelihood, urls)))


def test_model_classifies_held_out_urls_unless_rule_matches(spark):
    rng = random.Random(7)
    words = {
        ALLOW: ["library", "museum", "garden"],
        BLOCK: ["jackpot", "pills", "xx-win"],
    }
    rows = [
        (
            f"http://{'-'.join(rng.choices(words[verdict], k=2))}.example.org/{i}",
            verdict,
        )
        for i, verdict in enumerate([ALLOW, ALLOW, BLOCK] * 100)
    ]
    model = fit_url_model(table(spark, rows[:200], "url string, verdict string"))
    held_out = [*rows[200:], ("http://jackpot-pills.example.com/1", ALLOW)]
    classified_df = filter_urls(
        table(spark, [row[:1] for row in held_out], "url string"), URL_RULES, model
    )
    assert [(row.url, row.verdict) for row in classified_df.collect()] == held_out


def test_handles_edge_case_rows_without_training_data(spark):
    empty_df = match_rules(table(spark, [], "url string"), [])
    model = fit_url_model(empty_df)
    assert filter_urls(empty_df, [], model).collect() == []
    rows = [(url, 1, 2) for url in [None, "", "x://" + "y" * 300_000] * 2]
    classified_rows = filter_urls(
        table(spark, rows, "url string, host int, ratio int"), [], model
    ).collect()
    assert [(row.verdict, row.probability) for row in classified_rows] == [
        (ALLOW, 0.5)
    ] * 6
