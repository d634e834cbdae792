"""Tests comparing near-duplicate grouping and connected components with brute-force reference implementations."""

import itertools
import random

import pytest

from kerbsight.llm import queries
from kerbsight.llm.components import connected_components
from kerbsight.llm.minhash import MinHash
from kerbsight.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from kerbsight.storage import scratch_tables
from tests.llm.corpus import (
    documents,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, rows


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(
    texts: dict[int, str], shingle_words: int
) -> list[tuple]:
    def build_shingles(words: list[bytes]) -> set:
        return {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }

    def meets_jaccard_threshold(a: set, b: set) -> bool:
        n_shared = len(a & b)
        return n_shared > 0 and 100 * n_shared >= 80 * (len(a) + len(b) - n_shared)

    shingles = {
        doc_id: build_shingles(text.encode().lower().split())
        for doc_id, text in texts.items()
    }
    labels = find_connected_components(
        shingles,
        (
            (a, b)
            for a, b in itertools.combinations(shingles, 2)
            if meets_jaccard_threshold(shingles[a], shingles[b])
        ),
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    )


def generate_near_duplicate_texts() -> list[str]:
    """Generate texts that cover near-duplicate edge cases.

    Includes edits near the similarity threshold, a transitive chain of overlapping texts, a shared passage,
    exact duplicates and very short texts.
    """
    rng = random.Random(2)
    base_words = random_text(0, 120).split()
    passage = random_text(1, 60)
    edited = [
        " ".join(
            f"edit{rng.randrange(3)}" if rng.random() < edit_rate else word
            for word in base_words
        )
        for edit_rate in [0.01, 0.02, 0.03] * 50
    ]
    chain = [
        " ".join(f"w{n}" for n in range(start, start + 93))
        for start in range(0, 150, 10)
    ]
    shared_prefix_texts = [
        f"{passage} {random_text(100 + n, n % 25)}" for n in range(70)
    ]
    texts = (
        edited
        + chain
        + shared_prefix_texts
        + [
            passage.upper(),
            *[random_text(3, 30)] * 40,
            "a b",
            "A\tb",
            "a b c",
            "",
            " \n",
        ]
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("tile_load", [500_000, 3000])
def test_groups_match_brute_force_regardless_of_tile_size(spark, tile_load):
    texts = generate_near_duplicate_texts()
    groups = find_near_duplicate_groups(
        create_documents_df(spark, texts), MinHash(shingle_words=4), tile_load
    )
    assert rows(groups) == brute_force_near_duplicates(dict(enumerate(texts)), 4)


def test_duplicate_groups_query_matches_brute_force_on_sample_data(spark):
    data_dir = get_data_dir("sf0.001")
    texts = dict(rows(queries.read_corpus(spark, data_dir), "doc_id", "text"))
    assert rows(
        queries.duplicate_groups(spark, data_dir)
    ) == brute_force_near_duplicates(texts, 4)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = random.Random(4).sample(range(40), 40)
    edges = [
        *itertools.pairwise(path),
        *((999, leaf) for leaf in range(100, 200)),
        (7, 7),
        (path[1], path[0]),
    ]
    edges += [
        (rng.randrange(-300, -100), rng.randrange(-300, -100)) for _ in range(120)
    ]
    labels = find_connected_components({node for edge in edges for node in edge}, edges)
    with scratch_tables(spark, "test") as store:
        actual = rows(
            connected_components(
                spark.createDataFrame(edges, "a BIGINT, b BIGINT"), store
            )
        )
    assert actual == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(5, 150_000)
    texts = [
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
        (None, long_text),
        (5, long_text),
        (5, long_text),
        (6, f"{long_text} more"),
    ]
    texts += [(7, long_text[:100_000]), (8, "one text"), (8, "another text")]
    docs = with_conflicting_columns(
        documents(spark, texts), "kept", "node", "size", "component_id"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (1, 2, 3, 4, 5, 7, 8)
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
