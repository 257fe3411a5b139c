"""Benchmark decontamination: detect passages from benchmark items in a corpus.

Each text is searched for the items' word n-grams with Wu-Manber, which avoids shuffling the corpus. The benchmark
is broadcast in blocks of bounded size, and each additional block costs one more scan.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set

from arpent.frames import aliased_exprs, union_all, with_columns
from arpent.llm.arrays import (
    lengths_to_offsets,
    build_list_array,
    run_starts,
    build_struct_array,
    expand_run_lengths,
)
from arpent.llm.columns import (
    ASCII_NON_ALPHANUMERIC,
    TEXT,
    PassthroughColumns,
    merge_spans,
    require_positive,
    struct_sql,
)
from arpent.llm.tasks import VALID_TEXT, map_slices, share
from arpent.llm.words import Words
from arpent.llm.wu_manber import PatternSet
from arpent.operators.joins import lookup_join
from arpent.operators.numbering import running_total
from arpent.sources.scratch import materialise

WINDOW_WORDS = 10
BLOCK_BYTES = 16 * 1024 * 1024

_MATCH_SCHEMA = (
    "struct<n_words: bigint, hit_words: array<int>, item_ids: array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find where each `text` matches `window` consecutive words of a benchmark item (`item_id`, `text`).

    Matching ignores ASCII case, whitespace and punctuation. Shorter items are matched whole. Adds `n_words`;
    `n_hit`, the number of matched words; `hit_spans`, the zero-based ranges of those words, with an exclusive
    `end`; `item_ids`, the matched items, sorted as strings; and `contaminated`.

    Documents and items with null or empty text have no words. Items with a null id still match but are omitted from
    `item_ids`. Duplicate items count once, and duplicate documents get identical results. `block_bytes` limits the
    text indexed at once and may be exceeded by one item; the index is about twelve times that size.
    """
    require_positive(window=window, block_bytes=block_bytes)
    passthrough = PassthroughColumns(docs, "text")
    result_df = _apply_searches(
        passthrough.rows, _build_block_searches(benchmark, window, block_bytes)
    )
    return passthrough.restore(
        result_df,
        "n_words",
        n_hit="bigint(size(hit_words))",
        hit_spans=merge_spans(
            f"transform(sort_array(hit_words), it -> {struct_sql(start='it', end='it + 1')})"
        ),
        item_ids="sort_array(item_ids)",
        contaminated="size(hit_words) > 0",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore(
        find_contamination(passthrough.rows, benchmark, window).filter(
            "NOT contaminated"
        )
    )


class BenchmarkIndex:
    """Index of distinct item n-grams. Uses one pattern set per length so short items don't reduce Wu-Manber shifts."""

    def __init__(self, ids: pa.Array, texts: pa.Array, window: int):
        words = Words(texts, ASCII_NON_ALPHANUMERIC)
        encoded = words.spelled().dictionary_encode()
        hashes = Words(encoded.dictionary).hashes()
        word_ids = encoded.indices.to_numpy()
        lengths = np.minimum(words.counts, window)

        self._ids = ids
        self._sets = []
        self._first_numbers = [0]
        item_indices = [np.zeros(0, int)]
        pattern_ids = [np.zeros(0, int)]
        for length in np.unique(lengths[lengths > 0]).tolist():
            ngram_items, offsets = expand_run_lengths(
                np.where(lengths == length, words.counts - length + 1, 0)
            )
            ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)[
                words.bounds[ngram_items] + offsets
            ]
            unique_ngrams, inverse = np.unique(ngrams, axis=0, return_inverse=True)
            item_indices.append(ngram_items)
            pattern_ids.append(inverse.ravel() + self._first_numbers[-1])
            self._sets.append(PatternSet(unique_ngrams, encoded.dictionary, hashes))
            self._first_numbers.append(self._first_numbers[-1] + len(unique_ngrams))
        pattern_ids = np.concatenate(pattern_ids)
        self._items = np.concatenate(item_indices)[np.argsort(pattern_ids)].astype(
            np.int32
        )
        self._item_bounds = lengths_to_offsets(np.bincount(pattern_ids))

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = Words(texts, ASCII_NON_ALPHANUMERIC)
        word_hashes = words.hashes()
        is_hit = np.zeros(len(words), bool)
        item_ids = [set() for _ in range(len(texts))]
        for patterns, id_offset in zip(self._sets, self._first_numbers):
            starts, pattern_ids = patterns.find(words, word_hashes)
            for offset in range(patterns.length):
                is_hit[starts + offset] = True
            doc_indices = words.text_of(starts)
            group_starts = run_starts(doc_indices)
            for doc_index, doc_pattern_ids in zip(
                doc_indices[group_starts],
                np.split(pattern_ids + id_offset, group_starts[1:]),
            ):
                item_ids[doc_index].update(self._items_with(np.unique(doc_pattern_ids)))
        hit_indices = np.flatnonzero(is_hit)
        doc_indices = words.text_of(hit_indices)
        return build_struct_array(
            n_words=words.counts,
            hit_words=build_list_array(
                hit_indices - words.bounds[doc_indices], doc_indices, len(texts)
            ),
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
        )

    def _items_with(self, pattern_ids: np.ndarray) -> list[str]:
        starts = self._item_bounds[pattern_ids]
        pattern_indices, offsets = expand_run_lengths(
            self._item_bounds[pattern_ids + 1] - starts
        )
        return (
            self._ids.take(np.unique(self._items[starts[pattern_indices] + offsets]))
            .drop_null()
            .to_pylist()
        )


def _build_block_searches(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Column]:
    """Yield one search expression over the `text` column per benchmark block. Always yields at least one."""
    items_df = PassthroughColumns(benchmark, "item_id", "text").rows.select(
        *aliased_exprs(item_id="string(item_id)", text=VALID_TEXT)
    )
    size_expr = "octet_length(concat_ws(' ', item_id, text)) + 16"
    items_df = running_total(
        materialise(items_df.distinct()),
        "filled",
        size_expr,
        ["xxhash64(item_id, text)"],
    )
    items_df = materialise(
        with_columns(items_df, block=f"(filled - ({size_expr})) div {block_bytes}")
    )
    for block in sorted(items_df.agg(collect_set("block")).first()[0]) or [0]:
        table = (
            items_df.filter(col("block") == block).select("item_id", "text").toArrow()
        )
        broadcast_index = share(
            items_df.sparkSession,
            BenchmarkIndex(
                *(column.combine_chunks() for column in table.columns), window
            ),
        )
        yield map_slices(
            lambda texts, index=broadcast_index: index.value.search(texts),
            _MATCH_SCHEMA,
        )


def _apply_searches(df: DataFrame, searches: Iterator[Column]) -> DataFrame:
    """Add the merged search results. All searches but the last run eagerly and materialise only their matches."""
    keyed_df = with_columns(df, digest=f"unhex(sha2({TEXT}, 256))")
    search, match_dfs = next(searches), []
    for next_search in searches:
        result_df = keyed_df.select("digest", search.alias("found")).select(
            "digest", "found.*"
        )
        match_dfs.append(
            materialise(result_df.filter("size(hit_words) > 0").distinct())
        )
        search = next_search
    if not match_dfs:
        return df.withColumn("found", search).select("*", "found.*")

    agg_exprs = aliased_exprs(
        more_words="flatten(collect_list(hit_words))",
        more_items="flatten(collect_list(item_ids))",
    )
    merged_df = materialise(union_all(match_dfs).groupBy("digest").agg(*agg_exprs))
    return with_columns(
        lookup_join(keyed_df, merged_df, ["digest"], "left")
        .withColumn("found", search)
        .select("*", "found.*"),
        hit_words="array_union(hit_words, coalesce(more_words, array()))",
        item_ids="array_union(item_ids, coalesce(more_items, array()))",
    )
