"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from cohortsmith.llm import common_hashes, jaccard
from cohortsmith.llm.components import connected_components
from cohortsmith.llm.count_tree import CountTree
from cohortsmith.llm.execution import working_tables
from cohortsmith.llm.jaccard import drop_near_duplicates, similarity_classes
from cohortsmith.llm.queries import near_duplicate_classes
from cohortsmith.llm.words import shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    assert_columns_preserved,
    apply_random_edits,
    frame,
    sort_rows,
    generate_text,
    read_corpus,
    add_conflicting_columns,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_neighbours(texts):
    doc_shingles = [shingles(text) for text in texts]
    return [
        [
            j
            for j, right in enumerate(doc_shingles)
            if left and j != i and 7 * len(left & right) >= 3 * (len(left) + len(right))
        ]
        for i, left in enumerate(doc_shingles)
    ]


def brute_force_classes(rows):
    """Yield each row's document ID, shingle count, component ID and neighbour count."""
    neighbours = brute_force_neighbours([text for _, text in rows])
    for i, (doc_id, text) in enumerate(rows):
        visited, frontier = {i}, [i]
        while frontier:
            unvisited = set(neighbours[frontier.pop()]) - visited
            visited |= unvisited
            frontier += unvisited
        ids = [rows[j][0] for j in visited if rows[j][0] is not None]
        yield doc_id, len(shingles(text)), min(ids, default=None), len(neighbours[i])


def generate_near_duplicate_groups():
    """Generate groups with similarities above and below the threshold, plus a transitive chain."""
    texts = [
        apply_random_edits(generate_text(i % 3, 90 + 20 * (i % 3)), i, i % 5)
        for i in range(150)
    ]
    chain_words = generate_text("road", 300).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 10)]
    texts += ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    ids = np.random.default_rng(0).permutation(len(texts)) + 100
    return list(zip(ids.tolist(), texts))


@pytest.fixture
def tiny_tiles(monkeypatch):
    """Lower thresholds so small inputs hit the large-neighbourhood and frequent-shingle paths."""
    monkeypatch.setattr(jaccard, "SCOUT_WEIGHT", 6)
    monkeypatch.setattr(jaccard, "SIDE_WEIGHT", 12)
    monkeypatch.setattr(common_hashes, "SAMPLE_ONE_IN", 6)


def test_count_tree_prunes_candidates_without_false_negatives():
    texts = [text for _, text in generate_near_duplicate_groups()] + [
        generate_text(f"x{i}", 100) for i in range(200)
    ]
    tree = CountTree(*shingle_sets(pa.array(texts), 5), 75)
    for i, expected in enumerate(brute_force_neighbours(texts)):
        assert sorted(tree.verified(i, tree.candidates(i))) == sorted([i, *expected])
    assert (
        sum(len(tree.candidates(i)) for i in range(len(texts) - 200, len(texts))) < 400
    )


def test_similarity_classes_match_brute_force(spark, tiny_tiles):
    rows = EDGE_CASE_ROWS + generate_near_duplicate_groups()
    result = similarity_classes(add_conflicting_columns(frame(spark, rows)))
    actual = result.select("doc_id", "n_shingles", "component_id").collect()
    assert sort_rows(actual) == sort_rows(row[:3] for row in brute_force_classes(rows))
    assert_columns_preserved(result, {"component_id"})


def test_link_counts_match_brute_force(spark, tiny_tiles):
    rows = EDGE_CASE_ROWS + generate_near_duplicate_groups()
    actual = (
        similarity_classes(frame(spark, rows), count_links=True).drop("text").collect()
    )
    assert sort_rows(actual) == sort_rows(brute_force_classes(rows))


def test_near_duplicate_report_matches_brute_force(spark, small):
    expected = brute_force_classes(read_corpus(small))
    assert sort_rows(near_duplicate_classes(spark, small).collect()) == sort_rows(
        expected
    )


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    duplicates = [
        (3, SHARED_TEXT),
        (2, f"{SHARED_TEXT} more"),
        (2, f"{SHARED_TEXT} more"),
        (None, SHARED_TEXT),
    ]
    singletons = [
        (4, None),
        (5, ""),
        (5, ""),
        (None, "no name"),
        (6, generate_text(6, 50)),
    ]
    actual = drop_near_duplicates(frame(spark, duplicates + singletons)).collect()
    assert sort_rows(actual) == sort_rows([duplicates[1], *singletons])


def test_connected_components_on_long_shuffled_path(spark):
    nodes = np.random.default_rng(1).permutation(40).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(101, 100)]
    with working_tables(spark) as materialize:
        components = connected_components(
            spark.createDataFrame(edges, "node long, parent long"), materialize
        )
        assert dict(components.collect()) == {
            **dict.fromkeys(range(1, 40), 0),
            101: 100,
        }


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert similarity_classes(frame(spark, [])).collect() == []
    with pytest.raises(ValueError, match="percent"):
        similarity_classes(frame(spark, []), percent=0)
