from arpent.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted_by_id,
    random_texts,
    numbered_words,
    records,
)
from tests.support import nothing_is_small, rows


def brute_force(texts) -> list[tuple]:
    seen, results = set(), []
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            window = tuple(lines[i].strip() for i in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append((deduplicated_text if removed else text, len(removed)))
    return results


def test_removes_later_duplicates_as_merged_spans(spark):
    texts = {
        7: "a\nb\nc\nd\nmine\n  b\r\n\nc\nd\n",
        3: "a\nb\nc\nd",
        8: "a\nb\nx\nc\nd",
        9: "a\nb\nc",
    }
    actual = collect_sorted_by_id(remove_repeated_lines(make_corpus(spark, texts)))
    assert [(row.text, row.removed_spans) for row in actual] == [
        (texts[3], []),
        ("mine\n", [(0, 4), (5, 9)]),
        (texts[8], []),
        ("", [(0, 3)]),
    ]


def test_matches_brute_force_with_skewed_key_and_long_text(spark):
    long_text = "\n".join(numbered_words("line ", 20_000) * 2)
    footers = [f"page {i}\nhot\nhotter\nhottest" for i in range(10_000)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(["a", "b ", "b", "c", "d", "é", "", "\t"], 300, 14, "\n"),
        long_text,
        *footers,
    ]
    with nothing_is_small(spark):
        actual = collect_sorted_by_id(remove_repeated_lines(make_corpus(spark, texts)))
    assert [(row.text, row.n_removed) for row in actual] == brute_force(texts)


def test_null_ids_sort_last_and_identical_rows_count_as_one_document(spark):
    pairs = [
        (None, "a\nb\nc\nnull"),
        (4, "a\nb\nc"),
        (4, "a\nb\nc"),
        (6, "x\ny\nz\none"),
        (6, "x\ny\nz\ntwo"),
    ]
    result_df = remove_repeated_lines(records(spark, pairs))
    assert rows(result_df, "doc_id", "n_removed") == [
        (None, 3),
        (4, 0),
        (4, 0),
        (6, 0),
        (6, 3),
    ]
