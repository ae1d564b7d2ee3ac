"""Tests for URL rule matching and the character n-gram models.

The models are checked against a pure Python reference and on unseen hosts. All URLs are synthetic.
"""

import random
from collections import Counter

import pytest

from orderloom.llm.jobs import URL_RULES
from orderloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    compute_ngram_probabilities,
    classify_urls,
)
from tests.llm.support import with_extra_columns
from tests.support import assert_rows_equal


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_parses_host_and_path_and_matches_longest_rule(spark):
    expected = [
        (
            "https://WWW.Example.NET/en/Page?x=/de/#top",
            "www.example.net",
            "/en/Page",
            "example.net/en/",
        ),
        ("http://example.net/en", "example.net", "/en", "net/"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/"),
        ("http://net/", "net", "/", "net/"),
        ("http://example.net?next=/en/", "example.net", "", None),
        ("http://planet/", "planet", "/", None),
        ("http://example.net:80/en/", "example.net:80", "/en/", None),
        ("http://É.Org/fr/a://b\nc", "É.org", "/fr/a://b\nc", "org/fr/"),
        ("a?b://m.example.com/de/#", "m.example.com", "/de/", "example.com/de/"),
        ("http://example.com/DE/", "example.com", "/DE/", None),
        ("example.net/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    rows = classify_urls(
        make_urls_df(spark, [row[0] for row in expected]), URL_RULES
    ).collect()
    assert_rows_equal([row[:4] for row in rows], expected)
    verdicts = {rule.name: {rule.verdict} for rule in URL_RULES}
    assert all(row.verdict in verdicts.get(row.rule, {ALLOW, BLOCK}) for row in rows)


def test_block_rule_takes_precedence_on_length_tie(spark):
    result = classify_urls(
        make_urls_df(spark, ["x://a.org/b/"]),
        [Rule(ALLOW, "a.org"), Rule(BLOCK, "org", "/b/")],
    )
    assert_rows_equal(result.select("rule", "verdict"), [("org/b/", BLOCK)])


def test_smoothing_matches_recursive_definition(spark):
    rng = random.Random(0)
    counts = [
        ("".join(rng.choices("abc🙂", k=3)), rng.randrange(3), rng.randrange(2))
        for _ in range(40)
    ]
    counts = list({row[0]: row for row in counts}.values())

    def probability(model: int, gram: str) -> float:
        if not gram:
            return 1 / 256
        next_chars = sum(
            (
                Counter({row[0][-1]: row[model]})
                for row in counts
                if row[0][:-1].endswith(gram[:-1])
            ),
            Counter(),
        )
        lower_order_prob = probability(model, gram[1:])
        return (
            (next_chars[gram[-1]] + len(next_chars) * lower_order_prob)
            / (next_chars.total() + len(next_chars))
            if next_chars
            else lower_order_prob
        )

    result = compute_ngram_probabilities(
        spark.createDataFrame(counts, ["gram", ALLOW, BLOCK]), 3
    )
    assert_rows_equal(
        result,
        [(gram, probability(1, gram), probability(2, gram)) for gram, _, _ in counts],
    )


def test_classifier_generalises_to_unseen_hosts(spark, as_if_large):
    rng = random.Random(0)
    vocabulary = {
        ALLOW: "news science history article library".split(),
        BLOCK: "casino bonus win free pills".split(),
    }

    def make_url(host: str, label: str) -> str:
        return f"https://{host}.test/{'-'.join(rng.choices(vocabulary[label], k=5))}/{rng.randrange(999)}"

    training_urls = [
        make_url(f"{label}{i % 5}", label) for label in vocabulary for i in range(150)
    ]
    unseen = [
        (make_url(f"site{i}", label), label) for label in vocabulary for i in range(50)
    ]
    rules = [Rule(label, f"{label}{i}.test") for label in vocabulary for i in range(5)]
    result = classify_urls(
        make_urls_df(spark, training_urls + [row[0] for row in unseen]), rules
    )
    assert_rows_equal(result.filter("rule IS NULL").select("url", "verdict"), unseen)


def test_handles_long_urls_duplicates_and_column_name_collisions(spark):
    urls = [
        "x://a.org/fr/" + "ab" * 100_000,
        "x://b.org/fr/",
        "x://a.net/",
        "x://b.net/",
        "x://c.com/",
        None,
    ]
    colliding_columns = ["host", "verdict", "page", "gram", "ruling"]
    baseline = {
        row.url: row.log_odds
        for row in classify_urls(make_urls_df(spark, urls), URL_RULES).collect()
    }
    result = classify_urls(
        with_extra_columns(
            make_urls_df(spark, urls + urls[2:] * 30), colliding_columns
        ),
        URL_RULES,
    )
    assert_rows_equal(
        result.select("url", "log_odds", "gram"),
        [(url, baseline[url], "mine") for url in urls + urls[2:] * 30],
    )


@pytest.mark.parametrize("rules", [[], [Rule(BLOCK, "net")]])
def test_allows_unmatched_urls_when_a_class_has_no_examples(spark, rules):
    result = classify_urls(make_urls_df(spark, ["x://a.net/", "x://a.nett/"]), rules)
    assert_rows_equal(
        result.filter("host = 'a.nett'").select("log_odds", "verdict"), [(0.0, ALLOW)]
    )


def test_empty_input(spark):
    assert classify_urls(make_urls_df(spark, []), URL_RULES).collect() == []
