"""Test that incrementally maintained token counts match a full recomputation."""

from collections import defaultdict

import numpy as np
import pytest

from hooplake.errors import Refusal
from hooplake.llm.corpus import resolve_tokenizer_path
from hooplake.llm.token_counts import (
    TokenCountStore,
    deleted,
    inserted,
    compute_count_corrections,
    get_tokenizer_version,
)
from tests.crashes import SimulatedCrash, stopping_at
from tests.llm.support import EDGE_CASE_ROWS, documents, reference_token_ids
from tests.support import assert_same_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
ROWS = [
    (*row, ["en", "de", None][i % 3], ["web", None][i % 2])
    for i, row in enumerate(EDGE_CASE_ROWS)
]
FEW_ROWS = [
    (1, "one two", "en", "web"),
    (2, "eins", "de", "web"),
    (3, "three", "en", None),
]


def reference_token_counts(
    rows: list[tuple], tokenizer_name: str = BYTES
) -> list[tuple]:
    totals = defaultdict(lambda: np.zeros(3, int))
    for (_, text, lang, source), ids in zip(
        rows, reference_token_ids(tokenizer_name, [row[1] for row in rows])
    ):
        totals[source, lang] += [1, len(ids), len((text or "").encode())]
    return [
        (
            *key,
            get_tokenizer_version(resolve_tokenizer_path(tokenizer_name)),
            *sums.tolist(),
        )
        for key, sums in totals.items()
    ]


@pytest.fixture
def ledger(warehouse) -> TokenCountStore:
    return TokenCountStore(warehouse.table("corpus.tokens"))


def test_totals_match_recomputation_after_inserts_deletes_and_updates(spark, ledger):
    tokenizer_path = resolve_tokenizer_path(BYTES)
    deleted_rows = [ROWS[0], ROWS[6], ROWS[10]]
    old_rows = ROWS[3:5]
    new_rows = [(29, "one, now longer", "en", None), (22, None, "fr", "books")]
    ledger.commit(1, inserted(documents(spark, ROWS), tokenizer_path))
    assert_same_rows(ledger.totals(), reference_token_counts(ROWS))

    corrections = compute_count_corrections(
        documents(spark, old_rows), documents(spark, new_rows), tokenizer_path
    )
    ledger.commit(
        2, deleted(documents(spark, deleted_rows), tokenizer_path), corrections
    )
    assert_same_rows(
        ledger.totals(),
        reference_token_counts(
            [row for row in ROWS if row not in deleted_rows + old_rows] + new_rows
        ),
    )


def test_commit_is_idempotent_across_crashes_and_replays(spark, warehouse, ledger):
    batch = inserted(documents(spark, FEW_ROWS), resolve_tokenizer_path(BYTES))
    with stopping_at(warehouse.table("corpus.tokens")), pytest.raises(SimulatedCrash):
        ledger.commit("b", batch)
    assert ledger.totals().isEmpty()
    assert [ledger.commit(batch_id, batch) for batch_id in "baba"] == [
        True,
        True,
        False,
        False,
    ]
    assert_same_rows(ledger.totals(), reference_token_counts(FEW_ROWS * 2))


def test_rejects_deletes_of_uncounted_documents(spark, ledger):
    assert ledger.commit(
        "nothing", inserted(documents(spark, []), resolve_tokenizer_path(BYTES))
    )
    with pytest.raises(Refusal, match="3 totals"):
        ledger.commit(
            "stray", deleted(documents(spark, FEW_ROWS), resolve_tokenizer_path(BYTES))
        )
    assert not ledger.has_committed("stray") and ledger.rollup().isEmpty()


def test_rollup_separates_tokenizer_versions_and_distinguishes_nulls_from_subtotals(
    spark, ledger
):
    ledger.commit(
        1,
        *[
            inserted(documents(spark, FEW_ROWS), resolve_tokenizer_path(name))
            for name in (BYTES, WORDS)
        ]
    )
    assert_same_rows(
        ledger.totals(),
        reference_token_counts(FEW_ROWS) + reference_token_counts(FEW_ROWS, WORDS),
    )
    by_source = ledger.rollup().filter("all_langs AND tokenizer LIKE 'word%'")
    expected = [("web", False, 2), (None, False, 1), (None, True, 3)]
    assert_same_rows(by_source.select("source", "all_sources", "n_documents"), expected)
