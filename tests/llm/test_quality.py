from collections import Counter

from arpent.llm import queries
from arpent.llm.quality import QualityRules, apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SPACED_WORD,
    make_corpus,
    collect_sorted_by_id,
    random_texts,
    numbered_words,
    sample_rows,
)

PROSE = "The river rose through the night, and by morning the lower meadow had become a lake with hedges in it."


def measures(text: str | None) -> tuple:
    words = SPACED_WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if SPACED_WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_quality_metrics_match_brute_force(spark, sample_dir):
    long_text = " ".join(numbered_words("w", 100_000) + numbered_words("w", 30))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        *random_texts(["a", "b", "c#", "\n", "\r\n"], 200, 60),
    ]
    texts += [row["text"] for row in sample_rows(sample_dir)]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = collect_sorted_by_id(
        apply_quality_rules(make_corpus(spark, texts)).select(
            *columns, "kept", "doc_id"
        )
    )
    assert [row[:6] for row in actual] == list(map(measures, texts))
    assert not any(row.kept for row in actual if row.base_failed)


def test_each_rule_removes_matching_lines_and_keeps_prose(spark):
    navigation = [
        "Home | News | Sport | Contact us",
        "Read more »",
        "Garden > Tools > Spades",
    ]
    boilerplate = [
        "© 2020 Meadow Press. All rights reserved.",
        "This site uses cookies.",
    ]
    punctuation = [
        "a heading without an end",
        "BUY!! NOW!! CHEAP!!",
        "win$$$ big### today***.",
    ]
    clean_lines = [
        PROSE,
        "",
        "“Is it deep?”",
        f"{PROSE} Ask ann@example.com",
        "川があふれた。",
        f"Our privacy policy: {PROSE * 2}",
    ]
    text = "\n".join(
        [*navigation, *clean_lines[:3], *boilerplate, *punctuation, *clean_lines[3:]]
    )
    (row,) = apply_quality_rules(make_corpus(spark, [text])).collect()
    assert (row.n_navigation, row.n_boilerplate, row.n_punctuation) == (3, 2, 3)
    assert row.clean_text == "\n".join(clean_lines)


def test_rejects_document_exceeding_max_lost_share(spark):
    sentence = "One two three four five six seven eight nine ten eleven end."
    texts = [f"{sentence}\n{'x' * removed_chars}" for removed_chars in (0, 40, 41)]
    actual = collect_sorted_by_id(apply_quality_rules(make_corpus(spark, texts)))
    assert [(row.lost_share, row.kept) for row in actual] == [
        (0, True),
        (0.4, True),
        (41 / 101, False),
    ]
    lenient_rules = QualityRules(
        max_lost_share=0.5, menu_labels=(), boilerplate_phrases=()
    )
    assert all(
        row.kept
        for row in apply_quality_rules(
            make_corpus(spark, texts), lenient_rules
        ).collect()
    )


def test_null_text_is_treated_as_empty_and_rejected(spark):
    (row,) = apply_quality_rules(make_corpus(spark, [None])).collect()
    assert (row.text, row.clean_text, row.n_words, row.lost_share, row.kept) == (
        None,
        "",
        0,
        0,
        False,
    )


def test_keeps_documents_labelled_good_and_rejects_symbol_heavy_text(spark, sample_dir):
    results_by_id = {
        row.doc_id: row for row in queries.document_quality(spark, sample_dir).collect()
    }
    labelled = [
        (label["quality"], results_by_id[label["doc_id"]])
        for label in sample_rows(sample_dir, "labels")
    ]
    kept_flags = [
        row.kept for quality, row in labelled if quality and not row.base_failed
    ]
    assert sum(kept_flags) > 0.97 * len(kept_flags)
    assert not any(
        row.kept for row in results_by_id.values() if row.n_symbols > 0.7 * row.n_words
    )
