import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arpent.frames import create_small_df
from arpent.llm import block_search, shingles
from arpent.llm.divide_skip import divide_skip
from arpent.llm.jaccard import JaccardJoin, drop_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SPACED_WORD,
    make_corpus,
    random_texts,
    ascii_lower,
    numbered_words,
    records,
)
from tests.support import nothing_is_small, rows


def shingle_set(text: str | None, width: int = 5) -> frozenset:
    words = SPACED_WORD.findall(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force(texts, width: int, threshold: Fraction) -> tuple[list, list]:
    sets = [shingle_set(text, width) for text in texts]
    labels, links = list(range(len(sets))), []
    for (id_a, set_a), (id_b, set_b) in combinations(enumerate(sets), 2):
        if set_a and (overlap := len(set_a & set_b)) >= threshold * (
            len(set_a) + len(set_b) - overlap
        ):
            merged = {labels[id_a], labels[id_b]}
            labels = [min(merged) if label in merged else label for label in labels]
            if (id_a, id_b) == (sets.index(set_a), sets.index(set_b)):
                links.append((id_a, id_b, overlap))
    return [
        (doc_id, len(sets[doc_id]), label, labels.count(label))
        for doc_id, label in enumerate(labels)
    ], links


def near_duplicate_texts() -> list[str]:
    """Generate chains of near duplicates by successive small edits, with many pairs close to the threshold."""
    rng, texts = random.Random(1), []
    for cluster_id, length in enumerate([6, 12, 30, 60, 90, 150]):
        variants = [
            numbered_words(f"f{cluster_id}w", length) + numbered_words("footer", 8)
        ]
        for _ in range(35):
            words = list(rng.choice(variants))
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = rng.choices(
                ["the", "OF", "of", "é"], k=rng.randrange(3)
            )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    long_words = numbered_words("a-rather-long-word-", 20_000)
    texts += [" ".join(long_words), " ".join(long_words[900:])]
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts(["a", "b"], 60, 14),
    ]


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower the limits so a small corpus spans many buckets and blocks, and its top shingles count as frequent."""
    for name, value in {
        "POSTINGS_PER_BUCKET": 5_000,
        "SAMPLING_PERIOD": 2,
        "MIN_FREQUENT_SAMPLES": 12,
    }.items():
        monkeypatch.setattr(shingles, name, value)
    monkeypatch.setattr(block_search, "BLOCK_LOAD", 700)
    monkeypatch.setattr(block_search, "VISITORS_PER_TASK", 8)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 11), min_size=1).map(sorted), st.integers(1, 4)
        ),
        max_size=9,
    ),
    st.lists(st.tuples(st.integers(1, 12), st.booleans()), min_size=12, max_size=12),
)
def test_divide_skip_matches_brute_force(posting_lists, constraints):
    min_overlap, is_candidate = zip(*constraints)
    weights = [
        sum(weight for postings, weight in posting_lists if record_id in postings)
        for record_id in range(12)
    ]
    expected = [
        (i, weight)
        for i, weight in enumerate(weights)
        if is_candidate[i] and weight >= min_overlap[i]
    ]
    assert (
        list(divide_skip(posting_lists, np.array(min_overlap), bytearray(is_candidate)))
        == expected
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aA\x00é \n", max_size=40), min_size=1, max_size=8),
    st.integers(1, 5),
)
def test_hashed_shingle_sets_match_exact_cardinalities(texts, width):
    hashed = shingles.build_shingle_sets(pa.array(texts), width)
    exact = [shingle_set(text, width) for text in texts]
    assert hashed.sizes.tolist() == list(map(len, exact))
    assert len(set(hashed.shingles)) == len(frozenset().union(*exact))
    assert len(set(hashed.ids)) == len(set(exact))


def test_components_and_links_match_brute_force(spark):
    components, links = brute_force(near_duplicate_texts(), 5, Fraction(4, 5))
    join = JaccardJoin(make_corpus(spark, near_duplicate_texts()))
    assert rows(join.components()) == components
    assert rows(join.links(), "class_a", "class_b", "overlap") == links


def test_results_match_brute_force_with_forced_splitting_and_salting(
    spark, tiny_limits
):
    components, links = brute_force(near_duplicate_texts(), 4, Fraction(17, 20))
    with nothing_is_small(spark):
        join = JaccardJoin(
            make_corpus(spark, near_duplicate_texts()), width=4, threshold=0.85, waves=3
        )
        assert rows(join.links(), "class_a", "class_b", "overlap") == links
    assert rows(join.components()) == components


def test_links_are_counted_once_across_blocks_and_tasks(spark, tiny_limits):
    sets = [shingle_set(text) for text in near_duplicate_texts()]
    expected_counts = [
        sum(5 * len(a & b) >= 4 * len(a | b) for b in sets) - 1 if a else 0
        for a in sets
    ]
    assert rows(
        JaccardJoin(make_corpus(spark, near_duplicate_texts())).link_counts()
    ) == list(enumerate(expected_counts))


def test_large_near_duplicate_cluster_is_connected_without_all_pairs_comparison(
    spark, tiny_limits, monkeypatch
):
    probe_counts = []
    original_search = block_search.search

    def search_spy(sets, probes_df, *args, **kwargs):
        probe_counts.append(probes_df.distinct().count())
        return original_search(sets, probes_df, *args, **kwargs)

    monkeypatch.setattr(block_search, "search", search_spy)
    texts = [" ".join([*numbered_words("w", 60), f"visitor{i}"]) for i in range(1_500)]
    assert set(
        rows(
            JaccardJoin(make_corpus(spark, texts)).components(),
            "component_id",
            "component_size",
        )
    ) == {(0, 1_500)}
    assert sum(probe_counts) < len(texts)


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_preserved(spark):
    text_a, at_threshold = (" ".join(numbered_words("w", count)) for count in (104, 84))
    text_b, below_threshold = (
        " ".join(numbered_words("v", count)) for count in (104, 83)
    )
    pairs = [
        (None, text_a),
        (5, at_threshold),
        (5, at_threshold),
        (5, text_b),
        (None, below_threshold),
        (9, None),
    ]
    join = JaccardJoin(records(spark, pairs))
    expected = [
        (None, 79, None, 1),
        (None, 100, 5, 3),
        (5, 80, 5, 3),
        (5, 80, 5, 3),
        (5, 100, 5, 1),
        (9, 0, 9, 1),
    ]
    assert rows(join.components()) == expected
    classes = rows(join.membership(), "n_shingles", "class_id")
    assert classes == [(0, 9), (79, None), *[(80, 5)] * 2, (100, None), (100, 5)]
    assert rows(join.link_counts()) == [
        (None, 0),
        (None, 2),
        (5, 0),
        (5, 2),
        (5, 2),
        (9, 0),
    ]


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = " ".join(numbered_words("w", 50))
    expected = [
        (None, "alone", "x"),
        (2, text, "x"),
        (6, None, "x"),
        (6, None, "x"),
        (7, "", "x"),
        (8, "", "x"),
    ]
    duplicates = [
        (None, text, "y"),
        (2, text, "x"),
        (3, text.upper(), "y"),
        (4, f"{text} more", "y"),
    ]
    result_df = drop_near_duplicates(
        create_small_df(
            spark, duplicates + expected, "doc_id bigint, text string, text_hash string"
        )
    )
    assert result_df.columns == ["doc_id", "text", "text_hash"]
    assert rows(result_df) == expected


def test_empty_input_has_no_components(spark):
    assert rows(JaccardJoin(make_corpus(spark, [])).components()) == []
