"""Detect and redact credentials in documents. Rows are scanned independently, without a shuffle."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.llm.corpus import read_corpus, sanitize_text
from hooplake.llm.secret_lexer import (
    ASSIGNMENT_MARK,
    LEAST_SCORE,
    LITERAL_KIND,
    SHAPES,
    Span,
    find_secrets,
)

MASK = "<SECRET>"
SPANS_SQL = "array<struct<kind: string, start: long, end: long, name: string, score: double, value_start: long>>"
SPANS_ARROW = pa.list_(
    pa.struct(
        zip(
            Span._fields,
            [
                pa.string(),
                pa.int64(),
                pa.int64(),
                pa.string(),
                pa.float64(),
                pa.int64(),
            ],
        )
    )
)
# Prefilter that matches every text containing a secret. Arrow's regex matching is much faster than the lexer.
CANDIDATE_PATTERN = "|".join(
    [ASSIGNMENT_MARK, *[pattern for kind, pattern, _ in SHAPES if kind != "assign"]]
)


def _find_spans_by_row(texts: pa.Array, least_score: float) -> list[list[Span]]:
    candidate_flags = pc.match_substring_regex(texts, CANDIDATE_PATTERN).to_pylist()
    return [
        find_secrets(texts[i].as_py(), least_score) if matched else []
        for i, matched in enumerate(candidate_flags)
    ]


def detect_secret_spans(
    column: str = "text", least_score: float = LEAST_SCORE
) -> Column:
    """Return an array of secret spans (``kind, start, end, name, score, value_start``), sorted by start, then kind.

    Spans of different kinds may overlap. Null and empty texts yield an empty array. Long texts are not truncated.
    """

    @F.arrow_udf(SPANS_SQL)
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_find_spans_by_row(texts, least_score), SPANS_ARROW)

    return scan_batch(sanitize_text(column))


def scan(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Return ``doc_id`` and the detected ``secrets`` for each input row, including duplicates and null IDs."""
    return docs.select(
        "doc_id", detect_secret_spans(least_score=least_score).alias("secrets")
    )


def redact(
    docs: DataFrame, mask: str = MASK, least_score: float = LEAST_SCORE
) -> DataFrame:
    """Replace secret values in ``text`` with ``mask``, merging overlapping values into a single mask.

    All rows and columns are preserved. Texts without secrets are unchanged.
    """

    @F.arrow_udf("string")
    def mask_batch(texts: pa.Array) -> pa.Array:
        rows = enumerate(_find_spans_by_row(texts, least_score))
        return pa.array(
            [
                _mask_spans(texts[i].as_py(), spans, mask) if spans else None
                for i, spans in rows
            ],
            "string",
        )

    return docs.withColumn("text", F.coalesce(mask_batch(sanitize_text()), "text"))


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, position = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= position:
            parts += [text[position:start], mask]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secret counts and span offsets for each document without exposing the secret values."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_matches = F.filter("secrets", lambda span: span.kind != LITERAL_KIND)
    return scan(read_corpus(spark, data_dir)).select(
        "doc_id",
        *[count_spans(kind) for kind, _, _ in SHAPES],
        F.sha2(serialize_spans(pattern_matches), 256).alias("base_sha256"),
        serialize_spans(F.col("secrets")).alias("spans"),
    )
