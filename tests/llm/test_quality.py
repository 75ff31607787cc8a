"""Test quality rules on synthetic texts, some with injected defects."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from hooplake.llm.quality import Rule, assess, document_quality, filter_by_quality
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    run_reference_sql,
)
from tests.support import assert_same_rows, get_physical_plan

LINES = [generate_text(12, seed) for seed in range(10)]
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(49, seed=1),
    "repeated_phrases": " ".join(LINES[:3] * 2),
    "word_length": " ".join(LINES) + " " + "x" * 1_000,
    "symbols": " ".join(LINES).replace(" ", "# ", 13),
    "few_letters": " ".join([*LINES, *map(str, range(1000, 1060))]),
    "few_stop_words": generate_text(120, seed=1, lang="ru"),
    "repeated_lines": "\n".join([" ".join(LINES), *["home"] * 4]),
    "bullet_lines": "\n".join(f"- {line}" for line in LINES),
    "ellipsis_lines": "...\n".join(LINES),
}


def reference_quality_counts(text: str) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_each_rule_flags_only_its_target_defect(spark):
    actual = assess(
        documents(
            spark,
            enumerate(
                [
                    *LOW_QUALITY_TEXTS.values(),
                    generate_text(50, seed=1),
                    "\n".join(LINES),
                ]
            ),
        )
    )
    expected = [([name], False) for name in LOW_QUALITY_TEXTS] + [([], True)] * 2
    assert actual.orderBy("doc_id").select("broken_rules", "kept").collect() == expected


def test_counts_match_brute_force_on_edge_cases(spark):
    rng = random.Random(2)
    fragments = [
        "a ",
        "a ",
        "a\x01 ",
        "ab ",
        "1 ",
        "\n",
        "\r\n",
        "\x1f",
        "😀",
        "<",
        "\u00a0",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (doc_id, "".join(rng.choices(fragments, k=doc_id % 40)))
            for doc_id in range(100, 500)
        ],
    ]
    actual = assess(documents(spark, rows)).collect()
    assert_same_rows(
        [row[:6] for row in actual],
        [(doc_id, *reference_quality_counts(text or "")) for doc_id, text in rows],
    )


def test_custom_rules_have_inclusive_bounds(spark):
    rules = [
        Rule("articles", "n_stop_words", per="n_words", at_least=0.25, at_most=0.5)
    ]
    docs = documents(
        spark, enumerate(["Il x x x", "IL il x x", "il x x x x", "il il x", None])
    )
    assert_same_rows(
        filter_by_quality(docs, rules, stop_words=["il"]),
        docs.filter(F.col("doc_id").isin(0, 1, 4)),
    )
    assert filter_by_quality(docs, rules=[]).count() == 5
    assert filter_by_quality(documents(spark, [])).isEmpty()


def test_physical_plan_has_no_shuffle_or_python_udf(spark, folders):
    docs = spark.read.parquet(f"{folders['small']}/documents.parquet")
    for plan in (
        get_physical_plan(assess(docs)),
        get_physical_plan(filter_by_quality(docs)),
    ):
        assert (
            not re.search("Exchange|Python|Generate", plan)
            and plan.count("sort_array") == 1
        )


def test_document_quality_matches_reference_sql(spark, folders):
    assert_same_rows(
        document_quality(spark, folders["small"]),
        run_reference_sql(folders["small"], "document_quality"),
    )


def test_filter_decisions_match_quality_labels(spark, folders):
    labels = spark.read.parquet(f"{folders['medium']}/labels.parquet")
    assessed_rows = (
        document_quality(spark, folders["medium"]).join(labels, "doc_id").collect()
    )
    assert all(
        row.kept == (row.quality == 1) for row in assessed_rows if not row.base_failed
    )
