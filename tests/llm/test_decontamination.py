import numpy as np
import pyarrow as pa
import pytest

from arpent.frames import create_small_df
from arpent.llm import wu_manber
from arpent.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from arpent.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PLAIN_WORD,
    make_corpus,
    collect_sorted_by_id,
    random_texts,
    ascii_lower,
    numbered_words,
)

QUESTION = numbered_words("q", 14)


def items(spark, pairs):
    return create_small_df(spark, pairs, "item_id bigint, text string")


def brute_force(text, benchmark) -> tuple:
    words = PLAIN_WORD.findall(ascii_lower(text))
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in benchmark:
        item_words = PLAIN_WORD.findall(ascii_lower(item_text))
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 300], ids=["one block", "several blocks"]
)
def test_hits_match_brute_force(spark, block_bytes):
    long_items = random_texts(["a", "B,", "a.b", "b a b a"], 12, 12, " a ")
    edge_case_items = [
        (None, "é é é"),
        (30, None),
        (31, "?!"),
        (32, "ÉCOLE"),
        (32, "astral 𝔘𝔫𝔦"),
        (33, "w" * 70_000),
    ]
    benchmark = [
        *enumerate(long_items),
        (2, long_items[2]),
        (20, long_items[2]),
        *edge_case_items,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(["A", "a", "a", "b", "b\n", "é"], 150, 70),
        "z " * 50_000 + long_items[0],
    ]
    result_df = find_contamination(
        make_corpus(spark, texts), items(spark, benchmark), block_bytes=block_bytes
    )
    for text, row in zip(texts, collect_sorted_by_id(result_df), strict=True):
        hit_positions = [
            position for span in row.hit_spans for position in range(*span)
        ]
        assert (
            row.n_words,
            row.n_hit,
            hit_positions,
            row.item_ids,
            row.contaminated,
        ) == brute_force(text, benchmark)


def test_contamination_requires_ten_word_match_within_one_document(spark):
    texts = [
        " ".join(words)
        for words in (QUESTION[:9], QUESTION[9:], ["x", *QUESTION[1:12], "y"])
    ]
    docs = make_corpus(spark, texts).coalesce(1)
    benchmark = items(spark, [(7, " ".join(QUESTION))])
    assert [
        row.hit_spans
        for row in collect_sorted_by_id(find_contamination(docs, benchmark))
    ] == [[], [], [(1, 12)]]
    assert [
        tuple(row) for row in collect_sorted_by_id(drop_contaminated(docs, benchmark))
    ] == list(enumerate(texts[:2]))


def test_empty_benchmark_produces_no_hits(spark):
    (row,) = find_contamination(make_corpus(spark, ["a b"]), items(spark, [])).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)


def test_shift_table_skips_most_positions(monkeypatch):
    vocabulary = pa.array(QUESTION, pa.large_string())
    patterns = wu_manber.PatternSet(
        np.arange(10)[None], vocabulary, Words(vocabulary).hashes()
    )
    probed, original_slots = [], patterns._slots
    monkeypatch.setattr(
        patterns,
        "_slots",
        lambda symbols, blocks: probed.extend(blocks)
        or original_slots(symbols, blocks),
    )
    text = " ".join(
        [*numbered_words("x", 5_000), *QUESTION, *numbered_words("y", 3_000)]
    )
    assert 5_000 in patterns.unskipped(Words(pa.array([text])).hashes())
    assert len(probed) < 8_000 / 7


def test_hash_collisions_cause_no_false_positives(monkeypatch):
    monkeypatch.setattr(
        wu_manber,
        "hash_runs",
        lambda symbols, starts, length: np.zeros(len(starts), np.uint64),
    )
    index = BenchmarkIndex(pa.array(["1"]), pa.array([" ".join(QUESTION)]), 10)
    results = index.search(
        pa.array([" ".join(QUESTION[::-1]), " ".join(QUESTION[2:12])])
    ).to_pylist()
    assert [row["item_ids"] for row in results] == [[], ["1"]]
