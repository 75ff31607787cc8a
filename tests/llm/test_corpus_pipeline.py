"""Test the pipeline on synthetic documents with one injected defect per stage. The credential is fake."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hooplake.llm.packing import build_packing_plan
from hooplake.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows

LANGUAGES = ["en", "de", "ru"]
CLEAN_DOCS = [
    (doc_id, generate_text(120, doc_id, lang) + " of the a", lang)
    for doc_id, lang in enumerate(LANGUAGES * 8, 100)
]
LOW_QUALITY_DOC = (200, generate_text(120, 200).replace(" ", " | "), "en")
MIXED_LANGUAGE_DOC = (
    201,
    " ".join(generate_text(60, 201, lang) for lang in LANGUAGES),
    None,
)
DUPLICATE_DOCS = [
    (202, *CLEAN_DOCS[0][1:]),
    (203, CLEAN_DOCS[1][1] + " und ende", "de"),
]
LEAKED_SECRET_DOC = (204, generate_text(120, 204) + ' db_pass = "Zq7!xR2@mK9w"', "en")
LONG_DOC = EDGE_CASE_ROWS[9]


def corpus(spark, rows: list[tuple]):
    return documents(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))


def test_each_stage_removes_only_its_target_defect(spark, tmp_path):
    redacted_doc = (
        LEAKED_SECRET_DOC[0],
        LEAKED_SECRET_DOC[1].replace("Zq7!xR2@mK9w", "<SECRET>"),
        "en",
    )
    remaining_by_stage = [
        [MIXED_LANGUAGE_DOC, *DUPLICATE_DOCS, LEAKED_SECRET_DOC],
        [*DUPLICATE_DOCS, LEAKED_SECRET_DOC],
        [LEAKED_SECRET_DOC],
        [redacted_doc],
    ]
    docs = corpus(
        spark,
        [
            *EDGE_CASE_ROWS,
            *CLEAN_DOCS,
            LOW_QUALITY_DOC,
            MIXED_LANGUAGE_DOC,
            *DUPLICATE_DOCS,
            LEAKED_SECRET_DOC,
        ],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for (_, stage), remaining in zip(corpus_pipeline.STAGES, remaining_by_stage):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        expected = corpus(spark, [LONG_DOC, *CLEAN_DOCS, *remaining])
        assert docs.dtypes == expected.dtypes
        assert_same_rows(docs, expected)
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path)), build_packing_plan(docs)
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["empty", "all null"])
def test_empty_or_null_input_produces_no_sequences(spark, tmp_path, rows):
    corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
