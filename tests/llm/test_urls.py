"""Tests for URL rules (hand-computed cases) and the tree model (held-out URLs). All URLs are synthetic."""

from __future__ import annotations

import random
import string
from statistics import mean

import pytest
from pyspark.sql.functions import lit

from candlelake.llm import urls
from tests.llm.texts import make_random_text

LABELLED_URL_SCHEMA = "url string, is_blocked boolean"
RULE_SCHEMA = "rule string, verdict string"
RULES = {
    "test/": "allow",
    "shop.test/en/": "block",
    "www.shop.test/en/": "allow",
    "bad": "block",
}


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate ``(url, is_blocked)`` pairs. Each blocked URL has one of four suspicious patterns."""
    rng = random.Random(seed)

    def make_url(pattern: int) -> str:
        noise = "".join(rng.choices(string.ascii_lowercase + string.digits, k=12))
        domain = noise if pattern == 1 else make_random_text(rng, 1)
        tld = "invalid" if pattern == 2 else rng.choice(["example", "test"])
        path = make_random_text(rng, 7 if pattern == 3 else rng.randint(1, 3)).replace(
            " ", "/"
        )
        query = "&".join(["k=1"] * (6 if pattern == 4 else rng.randint(0, 2)))
        return f"https://{domain}.{tld}/{path}?{query}"

    return [
        (make_url(pattern), pattern > 0)
        for pattern in rng.choices([0, 0, 0, 0, 1, 2, 3, 4], k=count)
    ]


@pytest.fixture(scope="module")
def model(spark) -> urls.UrlModel:
    rows = [
        *make_labelled_urls(11, 3000),
        (None, False),
        ("", True),
        ("http://a.test", None),
    ]
    return urls.fit_url_model(
        spark.createDataFrame(rows, LABELLED_URL_SCHEMA), max_examples=1500, trees=8
    )


def test_model_is_accurate_on_held_out_urls(spark, model):
    classified_df = urls.classify_urls(
        spark.createDataFrame(make_labelled_urls(12, 800), LABELLED_URL_SCHEMA),
        {},
        model,
    )
    assert (
        mean(
            row.is_blocked == (row.verdict == "block")
            for row in classified_df.collect()
        )
        > 0.97
    )


@pytest.mark.parametrize("as_table", [False, True])
def test_longest_matching_rule_takes_precedence(spark, model, as_table):
    cases = [
        ("http://A.Shop.TEST/en/X?q=/#f", "a.shop.test", "/en/X", "shop.test/en/"),
        ("http://m.www.shop.test/en/", "m.www.shop.test", "/en/", "www.shop.test/en/"),
        ("http://shop.test/EN/", "shop.test", "/EN/", "test/"),
        ("http://myshop.test/en/", "myshop.test", "/en/", "test/"),
        ("http://shop.test?/en/", "shop.test", "", None),
        ("http://shop.test:80/en/", "shop.test:80", "/en/", None),
        ("x://É.bad#/a://test/", "É.bad", "", "bad"),
        ("http://a\nb/" + "c" * 50_000, "a\nb", "/" + "c" * 50_000, None),
        ("shop.test/en/", "", "", None),
        (None, "", "", None),
    ] * 2
    pages_df = spark.createDataFrame(
        [(n, case[0]) for n, case in enumerate(cases)], ["n", "url"]
    )
    pages_df = pages_df.withColumns(
        {name: lit(name) for name in ("host", "features", "row")}
    )
    rules = (
        spark.createDataFrame(list(RULES.items()), RULE_SCHEMA) if as_table else RULES
    )
    results = urls.classify_urls(pages_df, rules, model).sort("n").collect()
    for row, case in zip(results, cases, strict=True):
        model_verdict = "block" if row.block_probability >= 0.5 else "allow"
        assert (row.url, row.host, row.path, row.rule) == case
        assert (
            row.verdict == RULES.get(row.rule, model_verdict)
            and row.features == "features"
        )


@pytest.mark.parametrize(("count", "as_table"), [(40, False), (40, True), (400, True)])
def test_overlapping_rules_match_brute_force(spark, count, as_table):
    rng = random.Random(count)

    def make_location() -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab"], k=rng.randint(1, 4))
        return ".".join(labels), "".join(
            rng.choices(["/", "/a", "/é"], k=rng.randint(0, 4))
        )

    def find_expected_rule(host: str, path: str) -> str | None:
        matches = [
            (d, p)
            for d, p in rule_parts
            if f".{host}".endswith(f".{d}") and path.startswith(p)
        ]
        return max(((len(d + p), len(d), d + p) for d, p in matches), default=[None])[
            -1
        ]

    rule_parts = [make_location() for _ in range(count)]
    url_parts = [make_location() for _ in range(600)]
    verdicts = {
        domain + prefix: rng.choice(urls.VERDICTS) for domain, prefix in rule_parts
    }
    rules = (
        spark.createDataFrame(list(verdicts.items()), RULE_SCHEMA)
        if as_table
        else verdicts
    )
    pages_df = spark.createDataFrame(
        [(f"x://{host}{path}",) for host, path in url_parts], "url string"
    )
    results = urls.classify_urls(
        pages_df, rules, urls.UrlModel(None, {}, 0.0)
    ).collect()
    assert sorted((row.host, row.path) for row in results) == sorted(url_parts)
    for row in results:
        assert row.rule == find_expected_rule(row.host, row.path)
        assert row.verdict == verdicts.get(row.rule, "allow")


def test_rule_table_edge_cases(spark):
    def get_verdict(*rules: tuple[str | None, str | None]) -> str:
        pages_df = spark.createDataFrame([("x://a.test/",)], "url string")
        rules_df = spark.createDataFrame(list(rules), RULE_SCHEMA)
        (row,) = urls.classify_urls(
            pages_df, rules_df, urls.UrlModel(None, {}, 0.0)
        ).collect()
        return row.verdict

    assert get_verdict() == get_verdict((None, "block"), ("a.test/", None)) == "allow"
    assert (
        get_verdict(("test", "allow"), ("test", "block"), ("test", "allow")) == "block"
    )
    with pytest.raises(ValueError, match="allow or block"):
        get_verdict(("test", "maybe"))


def test_extracts_url_features(spark, model):
    row = model.with_features(
        spark.createDataFrame([("x://aa-1/b/c?d&e",)], "url string")
    ).first()
    lengths, counts = [16, 4, 4, 4], [2, 2, 1, 1, 0]
    digit_ratios = [1 / 16, 1 / 4]
    entropies = [3.375, 1.5]
    assert list(row.features[:13]) == pytest.approx(
        [*lengths, *digit_ratios, *entropies, *counts]
    )


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], "allow"), ([("a://b", True)], "block")]
)
def test_empty_or_single_class_training_set_gives_constant_verdict(
    spark, model, rows, verdict
):
    constant_model = urls.fit_url_model(
        spark.createDataFrame(rows, LABELLED_URL_SCHEMA)
    )
    pages_df = spark.createDataFrame([("a://c",)], "url string")
    assert (
        urls.classify_urls(pages_df, RULES, constant_model).first().verdict == verdict
    )
    assert urls.classify_urls(pages_df.limit(0), RULES, model).collect() == []
