from itertools import product

import numpy as np
import pytest

from arpent.errors import InvalidOptionError
from arpent.frames import create_small_df
from arpent.llm import language, queries
from arpent.llm.crf import forward_backward
from arpent.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted_by_id,
    random_texts,
    sample_rows,
)

# Syllables for three synthetic test languages.
SYLLABLES = {
    "ka": ["ka", "ki", "tu", "ta"],
    "lo": ["lö", "ler", "mön", "ren"],
    "zu": ["жу", "за", "вы", "до"],
}
WORDS = {
    lang: random_texts(syllables, 300, 4, "") for lang, syllables in SYLLABLES.items()
}


def make_labelled_corpus(spark, pairs):
    records = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    return create_small_df(spark, records, "doc_id long, text string, lang string")


def make_text(lang: str, num_words: int) -> str:
    return " ".join(WORDS[lang][-num_words:])


@pytest.fixture(scope="module")
def examples(spark):
    pairs = [
        (text, lang)
        for lang, words in WORDS.items()
        for text in random_texts([*words[:250], "ok"], 60, 40)
    ]
    return make_labelled_corpus(
        spark, [*pairs, (None, "xx"), ("123", "xx"), ("kakaki", None), *pairs[:3]]
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_language_model(examples)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 2])
    potentials = rng.random((lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = []
    transition_counts = np.zeros((3, 3))
    for chain in filter(len, np.split(potentials, lengths.cumsum())):
        paths, steps = np.array(list(product(range(3), repeat=len(chain)))), np.arange(
            len(chain)
        )
        weights = chain[steps, paths].prod(1) * np.exp(
            transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        weights /= weights.sum()
        marginals += [np.bincount(paths[:, step], weights) for step in steps]
        np.add.at(transition_counts, (paths[:, :-1], paths[:, 1:]), weights[:, None])
    actual = forward_backward(potentials, lengths, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_code_switched_text_is_labelled_in_spans(spark, model):
    parts = [make_text("lo", 12), make_text("zu", 4), make_text("ka", 4)]
    text = "😀 " + " – ".join(parts)
    (row,) = identify_languages(make_corpus(spark, [text]), model).collect()
    assert [
        (span.lang, text[span.start : span.end]) for span in row.lang_spans
    ] == list(zip(["lo", "zu", "ka"], parts))
    assert (row.lang_pred, row.score) == ("lo", pytest.approx(0.6, abs=0.02))


def test_ambiguous_word_is_labelled_from_context(spark, model):
    actual = collect_sorted_by_id(
        identify_languages(
            make_corpus(
                spark,
                [f"{make_text(lang, 3)} ok {make_text(lang, 3)}" for lang in WORDS],
            ),
            model,
        )
    )
    assert [[span.lang for span in row.lang_spans] for row in actual] == [
        [lang] for lang in WORDS
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join([make_text("ka", 10), *[make_text("zu", 300)] * 70]),
    ]
    actual = collect_sorted_by_id(identify_languages(make_corpus(spark, texts), model))
    assert model.languages == list(WORDS)
    for text, row in zip(texts, actual, strict=True):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in WORDS and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.lang_spans) == ("und", 0, [])
    assert actual[-1].lang_pred == "zu"


def test_filter_drops_texts_without_dominant_language(spark, model):
    texts = [
        make_text("ka", 9),
        " ".join(make_text(lang, 9) for lang in WORDS),
        "42",
        None,
    ]
    assert [
        tuple(row)
        for row in filter_by_language_score(make_corpus(spark, texts), model).collect()
    ] == [(0, texts[0])]


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = make_labelled_corpus(spark, [("kaki", None), ("7", None)])
    empty_model = train_language_model(docs)
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(docs, empty_model).collect()
    } == {("und", 0)}
    assert [
        row.text for row in filter_by_language_score(docs, empty_model).collect()
    ] == ["kaki"]


def test_trains_on_single_labelled_word(spark):
    docs = make_labelled_corpus(spark, [("kaki", "ka")])
    assert identify_languages(docs, train_language_model(docs)).select(
        "lang_pred", "score"
    ).first() == ("ka", 1)


def test_sample_is_bounded_and_independent_of_partitioning(examples):
    sample = language._sample_passages(examples, 30, 0)
    assert [lang for lang, _ in sample] == [lang for lang in WORDS for _ in range(10)]
    assert language._sample_passages(examples.repartition(5), 30, 0) == sample


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(InvalidOptionError):
        train_language_model(
            make_labelled_corpus(spark, [("a", str(i)) for i in range(300)])
        )


def test_held_out_accuracy(spark, sample_dir):
    predictions = collect_sorted_by_id(queries.document_languages(spark, sample_dir))
    is_correct = [
        row.lang_pred == doc["lang"]
        for row, doc in zip(predictions, sample_rows(sample_dir))
        if row.held_out
    ]
    assert 0.2 < len(is_correct) / len(predictions) < 0.3
    assert sum(is_correct) > 0.98 * len(is_correct)
