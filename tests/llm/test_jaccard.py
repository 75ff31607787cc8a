"""Test the Jaccard join against a brute-force all-pairs comparison on synthetic texts and their near-duplicates."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from hooplake.errors import InvalidDefinitionError
from hooplake.llm.jaccard import JaccardJoin, deduplicate_documents, similar_documents
from hooplake.llm.set_trie import SetTrie
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    run_reference_sql,
)
from tests.support import assert_same_rows


def build_shingle_set(text: str | None, width: int) -> frozenset:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = tuple(re.findall(r"[^\x20\x09-\x0D]+", lowercased))
    return frozenset(
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_jaccard(
    texts: dict[int, str], width: int, threshold: float
) -> tuple[list[tuple], list[tuple]]:
    """Return edges between representatives (lowest ID per shingle set) and each document's set size and component."""
    shingle_sets = {
        doc_id: build_shingle_set(text, width) for doc_id, text in sorted(texts.items())
    }
    representatives = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }.values()
    edges, components = [], {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and Fraction(len(left & right), len(left | right)) >= Fraction(
            str(threshold)
        ):
            edges.append((left_id, right_id, len(left & right) / len(left | right)))
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    representative_edges = [
        edge
        for edge in edges
        if edge[0] in representatives and edge[1] in representatives
    ]
    return representative_edges, [
        (doc_id, len(shingle_sets[doc_id]), min(members))
        for doc_id, members in components.items()
    ]


def mutate_text(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"edit{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def generate_near_duplicates(seed: int) -> dict[int, str]:
    """Generate texts by repeatedly mutating earlier ones, so many pairs are near the threshold and edges form chains."""
    rng = random.Random(seed)
    footer = generate_text(30, seed=99)
    texts = [
        generate_text(length, i) + " " + footer
        for i, length in enumerate([2, 3, 40, 90, 200])
    ]
    for _ in range(150):
        texts.append(mutate_text(rng.choice(texts), rng.randint(0, 4), rng))
    return dict(zip(rng.sample(range(-100, 900), len(texts)), texts))


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(17, 20), Fraction(1)], ids=str
)
def test_trie_similarity_search_matches_brute_force(threshold):
    rng = np.random.default_rng(3)
    paths = [
        np.flatnonzero(rng.random(length) < 0.93)
        for length in rng.choice([4, 12, 300], 120)
    ]
    paths = [path for path in [*paths, *paths[:5], paths[0][:-1]] if len(path)]
    sizes = np.array([len(path) for path in paths]) + rng.choice([0, 0, 3], len(paths))
    trie = SetTrie(paths, sizes)
    actual = [
        (row, *pair)
        for row, *pairs in trie.similar(paths[:60], sizes[:60], threshold)
        for pair in zip(*pairs)
    ]
    overlaps = [
        (row, probe, len({*path} & {*paths[probe]}))
        for row, path in enumerate(paths)
        for probe in range(60)
    ]
    expected = [
        (a, b, overlap)
        for a, b, overlap in overlaps
        if overlap >= threshold * int(sizes[a] + sizes[b] - overlap)
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize(
    "session, width, threshold, tile_shingles",
    [("spark", 4, 0.85, 100_000), ("at_scale", 2, 0.7, 3_000)],
)
def test_edges_and_components_match_brute_force(
    request, session, width, threshold, tile_shingles
):
    texts = generate_near_duplicates(seed=width)
    join = JaccardJoin(
        documents(request.getfixturevalue(session), texts.items()),
        width,
        threshold,
        tile_shingles,
    )
    expected_edges, expected_components = brute_force_jaccard(texts, width, threshold)
    assert_same_rows(join.links(), expected_edges)
    assert_same_rows(join.components(), expected_components)


def test_finds_sparse_edges_across_tiles_in_large_group(spark):
    rng = random.Random(8)
    base_text = generate_text(100, seed=8)
    texts = [mutate_text(base_text, 5, rng) for _ in range(150)]
    texts = dict(enumerate([*texts, *[f"{text} more" for text in texts[:20]]]))
    actual = JaccardJoin(
        documents(spark, texts.items()), 4, 0.85, tile_shingles=4_000
    ).components()
    assert_same_rows(actual, brute_force_jaccard(texts, 4, 0.85)[1])


def test_star_shaped_component_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(9)
    original = generate_text(100, seed=9).split()

    def make_variant(variant_id: int) -> str:
        edit_positions = rng.sample(range(5, 95, 5), 2)
        return " ".join(
            f"own{variant_id}" if i in edit_positions else word
            for i, word in enumerate(original)
        )

    monkeypatch.delattr(JaccardJoin, "_crossed_tiles")
    docs = documents(
        spark, enumerate([*map(make_variant, range(600)), " ".join(original)])
    )
    assert {
        row.component_id
        for row in JaccardJoin(docs, tile_shingles=10_000).components().collect()
    } == {0}


def test_handles_edge_cases_and_similarity_at_threshold(spark):
    words = [f"w{i}" for i in range(24)]
    long_text = EDGE_CASE_ROWS[9][1]
    extra_texts = [
        "ONE",
        "one\ttwo",
        " one  two",
        "é",
        "É",
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[5:]),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate([*extra_texts, long_text[500:], None, ""], 100)]
    actual = (
        JaccardJoin(documents(spark, [*rows, (105, "a smaller set")]))
        .components()
        .collect()
    )
    assert_same_rows(
        actual,
        brute_force_jaccard(
            {doc_id: text for doc_id, text in rows if doc_id is not None}, 5, 0.8
        )[1],
    )
    assert {row.doc_id for row in actual if row.doc_id != row.component_id} == {
        100,
        102,
        106,
        108,
    }


def test_deduplicate_keeps_one_document_per_component_and_preserves_columns(spark):
    text = generate_text(100, seed=1)
    expected = [(3, f"{text} more"), (5, None), (6, None), (None, text)]
    duplicates = [(7, text), (9, text), (9, text), (3, "shorter"), *expected[:2]]
    assert_same_rows(
        deduplicate_documents(documents(spark, duplicates + expected)),
        documents(spark, expected),
    )
    assert deduplicate_documents(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("width, threshold", [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_parameters(spark, width, threshold):
    with pytest.raises(InvalidDefinitionError):
        JaccardJoin(documents(spark, []), width, threshold)


def test_similar_documents_matches_reference_sql(spark, folders):
    assert_same_rows(
        similar_documents(spark, folders["medium"]),
        run_reference_sql(folders["medium"], "similar_documents"),
    )
