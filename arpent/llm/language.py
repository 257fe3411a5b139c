"""Word-level language identification, with span labels for code-switched text.

A conditional random field is fitted on a bounded sample and then applied to every word of every text without a
shuffle. Labels are document-level, so code-switched training sequences are synthesised by splicing text segments.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, row_number

from arpent.errors import InvalidOptionError
from arpent.frames import aliased_exprs, create_small_df
from arpent.llm.arrays import build_list_array, run_starts, build_struct_array
from arpent.llm.columns import PassthroughColumns, require_positive
from arpent.llm.crf import WordCRF
from arpent.llm.tasks import VALID_TEXT, map_slices, share
from arpent.llm.words import Words

UNDETERMINED = "und"
# Limits the size of the broadcast model, which has half a megabyte of weights per language.
MAX_LANGUAGES = 256

_PASSAGE_LENGTH = 300
_MEAN_SPLICED_WORDS = 10
_TRAINING_CHAIN_WORDS = 40
# Batch size limit for prediction, measured as text bytes times the number of languages.
_MAX_CELLS_PER_BATCH = 8 * 1024 * 1024
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, lang_spans: array<struct<lang: string, start: int, end: int>>>"


class LanguageModel(NamedTuple):
    """Language labels and the CRF that predicts them. Without training data, they are empty and None respectively."""

    languages: list[str]
    crf: WordCRF | None


def train_language_model(
    labelled_docs: DataFrame, sample_rows: int = 4_000, seed: int = 0
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `sample_rows` rows, stratified equally by language.

    Each sampled row contributes one passage of up to 300 characters from a random offset, which also bounds the sample
    in bytes. Every language gets at least one row. Rows with a null `lang` or no letters are ignored.
    `doc_id` is used only for sampling, which is independent of row order and partitioning.
    """
    require_positive(sample_rows=sample_rows)
    sample = _sample_passages(labelled_docs, sample_rows, seed)
    words = Words(pa.array([passage for _, passage in sample], pa.string()))
    vocab, word_ids, word_positions = _extract_word_forms(words)
    if not len(word_positions):
        return LanguageModel([], None)
    passage_indices = words.text_of(word_positions)
    languages, labels = np.unique(
        np.array([lang for lang, _ in sample], object)[passage_indices],
        return_inverse=True,
    )

    rng = np.random.default_rng(seed)
    segment_ids = (
        np.cumsum(rng.random(len(labels)) < 1 / _MEAN_SPLICED_WORDS) + passage_indices
    )
    splice_order = np.argsort(
        rng.permutation(segment_ids[-1] + 1)[segment_ids], kind="stable"
    )
    lengths = np.bincount(np.arange(len(labels)) // _TRAINING_CHAIN_WORDS)
    return LanguageModel(
        languages.tolist(),
        WordCRF.fit(vocab, word_ids[splice_order], labels[splice_order], lengths),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word in `text` that contains a letter, treating each line as one sequence.

    Adds `lang_pred`, the language with the highest expected word count, and `score`, its expected fraction of the
    words; ties are broken alphabetically. Also adds `lang_spans`, the runs of words with the same most likely
    language, with `start` and exclusive `end` character offsets.

    Texts that are null or have no letters get `und`, a score of 0 and no spans, as do all texts if the model has no
    languages. Duplicate rows get identical results.
    """
    passthrough = PassthroughColumns(docs, "text")
    broadcast_model = share(docs.sparkSession, model)
    max_batch_bytes = _MAX_CELLS_PER_BATCH // max(len(model.languages), 4)
    prediction_col = map_slices(
        lambda texts: _predict_languages(texts, broadcast_model.value),
        _PREDICTION_SCHEMA,
        limit=max_batch_bytes,
    )
    return passthrough.restore_fields(
        passthrough.rows.withColumn("found", prediction_col), "found"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the unmodified rows in which one language accounts for at least `min_score` of the words.

    Texts that are null or have no letters are dropped. If the model has no languages, all other rows are kept.
    """
    passthrough = PassthroughColumns(docs, "text")
    if not model.languages:
        return passthrough.restore(
            passthrough.rows.filter(rf"{VALID_TEXT} RLIKE r'\p{{L}}'")
        )
    scored_df = identify_languages(passthrough.rows, model)
    return passthrough.restore(
        scored_df.filter((col("score") > 0) & (col("score") >= min_score))
    )


def _sample_passages(
    labelled_docs: DataFrame, sample_rows: int, seed: int
) -> list[tuple[str, str]]:
    """Sample (language, passage) pairs. Rows are downsampled by hash first so that no task ranks an entire language."""
    df = PassthroughColumns(labelled_docs, "doc_id", "text", "lang").rows.select(
        "doc_id", "text", *aliased_exprs(lang="string(lang)")
    )
    df = df.filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'")
    lang_counts = df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise InvalidOptionError(
            f"The column lang holds more than {MAX_LANGUAGES} languages."
        )
    rows_per_lang = max(sample_rows // max(len(lang_counts), 1), 1)
    sampling_rates = [
        (lang, (1.2 * rows_per_lang + 30) / count) for lang, count in lang_counts
    ]

    start_expr = (
        f"1 + pmod(xxhash64(lot), greatest(length(text) - {_PASSAGE_LENGTH - 1}, 1))"
    )
    sampled_df = (
        df.withColumn(
            "lot",
            expr(f"shiftrightunsigned(xxhash64({seed}, doc_id, text), 1) / pow(2, 63)"),
        )
        .join(
            broadcast(
                create_small_df(
                    df.sparkSession, sampling_rates, "lang string, rate double"
                )
            ),
            "lang",
        )
        .filter("lot < rate")
        .select(
            "lang",
            "lot",
            *aliased_exprs(
                passage=f"substr({VALID_TEXT}, {start_expr}, {_PASSAGE_LENGTH})"
            ),
        )
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
    )
    return sorted(
        map(
            tuple,
            sampled_df.filter(col("place") <= rows_per_lang)
            .select("lang", "passage")
            .collect(),
        )
    )


def _extract_word_forms(words: Words) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased, letters-only vocabulary and the vocabulary ids and positions of words with letters."""
    raw_words = words.spelled().dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw_words.dictionary), r"[^\p{L}\p{M}]+", ""
    )
    encoded = pc.if_else(
        pc.match_substring_regex(normalized, r"\p{L}"), normalized, None
    ).dictionary_encode()
    word_ids = encoded.indices.fill_null(-1).to_numpy()[raw_words.indices.to_numpy()]
    word_positions = np.flatnonzero(word_ids >= 0)
    return encoded.dictionary, word_ids[word_positions], word_positions


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    words = Words(texts if model.languages else pa.repeat("", len(texts)))
    vocab, word_ids, word_positions = _extract_word_forms(words)
    doc_indices = words.text_of(word_positions)
    marginals = np.zeros((0, 1))
    if len(word_positions):
        line_ends = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
        line_lengths = np.diff(
            np.searchsorted(words.starts[word_positions], line_ends), prepend=0
        )
        marginals = model.crf.marginals(vocab, word_ids, line_lengths)

    label_names = pa.array([*model.languages, UNDETERMINED])
    word_counts = np.bincount(doc_indices, minlength=len(texts))
    lang_scores = np.array(
        [np.bincount(doc_indices, column, len(texts)) for column in marginals.T]
    ) / np.maximum(word_counts, 1)

    pred_labels = marginals.argmax(1)
    first_words = run_starts(doc_indices, pred_labels)
    last_words = np.append(first_words, len(doc_indices))[1:] - 1
    byte_offsets = np.array(
        [
            words.text_starts[doc_indices[first_words]],
            words.starts[word_positions[first_words]],
            words.ends[word_positions[last_words]],
        ]
    )
    doc_start, start, end = words.characters_before(byte_offsets)
    spans = build_struct_array(
        lang=label_names.take(pred_labels[first_words]),
        start=start - doc_start,
        end=end - doc_start,
    )
    return build_struct_array(
        lang_pred=label_names.take(
            np.where(word_counts, lang_scores.argmax(0), len(model.languages))
        ),
        score=lang_scores.max(0).round(4).clip(0, 1),
        lang_spans=build_list_array(spans, doc_indices[first_words], len(texts)),
    )
