"""Test the sweep-based URL filter against brute-force rule matching, using synthetic hosts and rules."""

import random

import pytest
from pyspark.sql import functions as F

from hooplake.errors import InvalidDefinitionError
from hooplake.llm.url_filter import (
    CRAWL_RULES,
    RULES_SCHEMA,
    apply_url_rules,
    page_verdicts,
)
from tests.llm.support import run_reference_sql, with_clashing_columns
from tests.support import assert_same_rows


def run_url_filter(spark, pages: list[tuple], rules: list[tuple], **options):
    pages_df = with_clashing_columns(
        spark.createDataFrame(pages, "page_id bigint, url string")
    )
    return apply_url_rules(
        pages_df,
        with_clashing_columns(spark.createDataFrame(rules, RULES_SCHEMA)),
        **options,
    )


def winner(host: str, path: str, rules: list[tuple]) -> tuple:
    matches = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best = max(
        matches,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (best[0] + best[1], best[2]) if best else (None, "allow")


def test_parses_urls_and_applies_rules(spark):
    cases = [
        (
            "HTTPS://WWW.Example.ORG/es/A?x=/en/1#y",
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "unlisted"),
        ("http://a.com?b://c.com/de/", "a.com", "", None, "unlisted"),
        ("http://É.com:80/de/\n", "É.com:80", "/de/\n", None, "unlisted"),
        ("://com/de/", "com", "/de/", "com/de/", "block"),
        ("x://" + "a." * 20_000 + "org/", "a." * 20_000 + "org", "/", "org/", "allow"),
        *[
            (url, "", "", None, "unlisted")
            for url in ("example.org/es/", "", None, None)
        ],
    ]
    pages = [(None if url is None else i, url) for i, (url, *_) in enumerate(cases)]
    expected = [
        (page_id, *outcome) for (page_id, _), (_, *outcome) in zip(pages, cases)
    ]
    assert_same_rows(
        run_url_filter(spark, pages, CRAWL_RULES, default="unlisted"), expected
    )


def test_nested_rules_apply_across_range_partitions(at_scale):
    rng = random.Random(7)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "a-", "ab", "b", "é"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 3)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    url_parts = [random_host_and_path() for _ in range(2_000)]
    result_df = run_url_filter(
        at_scale,
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(url_parts)],
        rules,
        ranges=60,
    )
    assert_same_rows(
        result_df,
        [
            (n, host, path, *winner(host, path, rules))
            for n, (host, path) in enumerate(url_parts)
        ],
    )


def test_skewed_url_is_distributed_across_partitions(at_scale):
    result_df = run_url_filter(
        at_scale,
        [(page_id, "http://example.org/es/") for page_id in range(3_000)],
        CRAWL_RULES,
        ranges=40,
    )
    partition_counts = (
        result_df.groupBy(F.spark_partition_id(), "verdict").count().collect()
    )
    assert {row.verdict for row in partition_counts} == {"block"} and max(
        row["count"] for row in partition_counts
    ) < 150
    assert len(partition_counts) >= 40


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, [], CRAWL_RULES).isEmpty()
    assert_same_rows(
        run_url_filter(spark, [(1, "x://a/")], []), [(1, "a", "/", None, "allow")]
    )


@pytest.mark.parametrize(
    "rule", [(None, "/", "block"), ("org", "/", "deny"), ("org", None, None)]
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(InvalidDefinitionError):
        run_url_filter(spark, [], [rule])


def test_page_verdicts_match_reference_sql(spark, folders):
    assert_same_rows(
        page_verdicts(spark, folders["medium"]),
        run_reference_sql(folders["medium"], "page_verdicts"),
    )
