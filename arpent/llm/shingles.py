"""A corpus-wide inverted index of word shingles, pruned and compacted for a set similarity join.

Shingles and shingle sets are identified by 64-bit hashes. A shingle that occurs in only one set can't contribute to
any overlap, and is dropped. Shingles that occur in exactly the same sets are merged into one *passage*, weighted by
its shingle count. A set whose total passage weight is too low to reach the similarity threshold is also dropped.

Postings are packed into binary rows for the shuffle, and a task processes one bucket of about a million at a time.
A shingle whose posting list would overflow a bucket is salted across buckets: it is already known to be shared, and
becomes its own passage.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arpent.frames import union_all
from arpent.llm.arrays import (
    lengths_to_offsets,
    hash_runs,
    isin_sorted,
    build_list_array,
    mix64,
    run_starts,
    build_struct_array,
    expand_run_lengths,
)
from arpent.llm.tasks import (
    VALID_TEXT,
    call_and_release_memory,
    map_slices,
    share,
    iter_slices,
)
from arpent.llm.words import Words
from arpent.sources.scratch import discard, materialise, shuffles_released

POSTINGS_PER_BUCKET = 1_000_000
# Sample one in SAMPLING_PERIOD postings. A shingle is frequent at MIN_FREQUENT_SAMPLES samples (about 130,000 sets).
SAMPLING_PERIOD = 4096
MIN_FREQUENT_SAMPLES = 32
# Cap on the broadcast of frequent shingles. Any beyond it are grouped without salting, which gives the same result.
MAX_FREQUENT_SHINGLES = 1 << 20

_MAX_SEEN_SETS = 500_000
_FREQUENT_SENTINEL = np.iinfo(np.int64).max
_POSTINGS_SCHEMA = "bucket int, shingles binary, owners binary"
_SHARED_POSTINGS_SCHEMA = "bucket int, owners binary, passages binary, holders binary"
_PROFILES_SCHEMA = (
    "set_id bigint, size bigint, n_rows bigint, passages array<bigint>, weights array<bigint>, n_unique bigint, "
    "n_prefix int, n_short_prefix int, anchor bigint"
)


class ShingleSets(NamedTuple):
    """Each text's distinct `shingles`, the source `text` index of each shingle, and the ID and size of each set."""

    shingles: np.ndarray
    text: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of ASCII-lowercased `width`-word shingles. The words of a shorter text form one shingle."""
    words = Words(texts)
    # Zero-pad each text so that a short text still produces one full-width shingle.
    padded_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    shingle_counts = np.where(words.counts, np.maximum(words.counts - width + 1, 1), 0)
    text_indices, word_offsets = expand_run_lengths(shingle_counts)
    shingles = hash_runs(
        padded_hashes,
        lengths_to_offsets(words.counts + width - 1)[text_indices] + word_offsets,
        width,
    )
    for text_shingles in np.split(shingles, np.cumsum(shingle_counts)):
        text_shingles.sort()
    distinct_indices = run_starts(text_indices, shingles)
    shingles = shingles[distinct_indices]
    text_indices = text_indices[distinct_indices]
    sizes = np.bincount(text_indices, minlength=len(texts))
    hash_sums = np.diff(
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])[
            lengths_to_offsets(sizes)
        ]
    )
    return ShingleSets(
        shingles.view(np.int64), text_indices, mix64(hash_sums).view(np.int64), sizes
    )


def summarize_shingle_set(width: int) -> Column:
    """Summarize the shingle set of `text` as a struct of `set_id` (null if empty), `size` and `sampled` shingles."""
    sampling_period = SAMPLING_PERIOD

    def summarize(texts: pa.Array) -> pa.StructArray:
        sets = build_shingle_sets(texts, width)
        sampled_indices = np.flatnonzero(
            (sets.shingles ^ sets.ids[sets.text]) & (sampling_period - 1) == 0
        )
        return build_struct_array(
            set_id=pa.array(sets.ids, mask=sets.sizes == 0),
            size=sets.sizes,
            sampled=build_list_array(
                sets.shingles[sampled_indices], sets.text[sampled_indices], len(texts)
            ),
        )

    return map_slices(
        summarize, "struct<set_id: bigint, size: bigint, sampled: array<bigint>>"
    )


def profile_sets(
    docs: DataFrame, sets_df: DataFrame, width: int, threshold: Fraction, waves: int
) -> DataFrame:
    """Return a profile row for each distinct shingle set in `sets_df` with enough shared shingles to reach `threshold`.

    `passages` and their `weights` follow one global order, rarest first, and `n_unique` counts the shingles in no
    passage. For prefix filtering, the first passage that two matching sets share is within the first `n_prefix` of
    both, and within the first `n_short_prefix` of the smaller set. Similar sets are likely to have the same `anchor`.

    The index is built in `waves` passes to reduce peak disk usage. Each rereads the texts and indexes one hash
    partition of the shingles.
    """
    buckets = ceil((sets_df.agg(F.sum("size")).first()[0] or 1) / POSTINGS_PER_BUCKET)
    frequent = share(docs.sparkSession, _collect_frequent_shingles(sets_df))
    schema = to_arrow_schema(StructType.fromDDL(_PROFILES_SCHEMA))

    def build_wave_index(wave: int) -> DataFrame:
        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _generate_postings(
                batches, width, frequent, wave, waves, ceil(buckets / waves)
            )

        def find_shared_postings(bucket: pa.Table) -> pa.Table:
            return call_and_release_memory(_shared, bucket, frequent.value, buckets)

        grouped_postings = (
            docs.selectExpr(VALID_TEXT)
            .mapInArrow(emit_postings, _POSTINGS_SCHEMA)
            .groupBy("bucket")
        )
        return grouped_postings.applyInArrow(
            find_shared_postings, _SHARED_POSTINGS_SCHEMA
        )

    with shuffles_released(docs.sparkSession):
        shared_posting_dfs = [
            materialise(build_wave_index(wave)) for wave in range(waves)
        ]
        sizes_df = sets_df.select(
            pmod("set_id", lit(buckets)).cast("int").alias("bucket"),
            "set_id",
            "size",
            "n_rows",
        )
        cogrouped = (
            union_all(shared_posting_dfs)
            .groupBy("bucket")
            .cogroup(sizes_df.groupBy("bucket"))
        )
        profiles_df = materialise(
            cogrouped.applyInArrow(
                lambda left, right: pa.Table.from_pylist(
                    list(_generate_profiles(left, right, threshold)), schema
                ),
                _PROFILES_SCHEMA,
            )
        )
    discard(*shared_posting_dfs)
    return profiles_df


def _collect_frequent_shingles(sets_df: DataFrame) -> np.ndarray:
    counts_df = (
        sets_df.select(explode("sampled").alias("shingle")).groupBy("shingle").count()
    )
    frequent_df = counts_df.where(col("count") >= MIN_FREQUENT_SAMPLES).orderBy(
        desc("count"), "shingle"
    )
    return np.sort(
        frequent_df.limit(MAX_FREQUENT_SHINGLES).toArrow()["shingle"].to_numpy()
    )


def _generate_postings(
    batches: Iterator[pa.RecordBatch],
    width: int,
    frequent: Broadcast,
    wave: int,
    waves: int,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one wave's postings by bucket. Sets are deduplicated per task so that duplicate texts don't skew a bucket."""
    seen_set_ids = set()
    for texts in (
        text_slice for batch in batches for text_slice in iter_slices(batch.column(0))
    ):
        sets = build_shingle_sets(texts, width)
        if len(seen_set_ids) > _MAX_SEEN_SETS:
            seen_set_ids.clear()
        is_new = np.zeros(len(texts), bool)
        for text_index, set_id in enumerate(sets.ids.tolist()):
            is_new[text_index] = set_id not in seen_set_ids
            seen_set_ids.add(set_id)
        selected_indices = np.flatnonzero(
            is_new[sets.text] & (_part(sets.shingles >> 32, waves) == wave)
        )
        shingles = sets.shingles[selected_indices]
        set_ids = sets.ids[sets.text[selected_indices]]
        salted_keys = np.where(
            isin_sorted(shingles, frequent.value), shingles ^ set_ids, shingles
        )
        yield _pack_by_bucket(
            _part(salted_keys, buckets), shingles=shingles, owners=set_ids
        )


def _shared(bucket: pa.Table, frequent: np.ndarray, buckets: int) -> pa.Table:
    """Return the postings of shared shingles, bucketed by set ID, each with its passage and its shingle's set count."""
    shingles, set_ids = _unpack_columns(bucket, "shingles", "owners")
    order = np.argsort(shingles)
    shingles = shingles[order]
    is_shared = isin_sorted(shingles, frequent)
    equals_next = shingles[:-1] == shingles[1:]
    is_shared[:-1] |= equals_next
    is_shared[1:] |= equals_next
    shingles, set_ids, _ = _unique_rows_with_counts(
        shingles[is_shared], set_ids[order[is_shared]]
    )

    group_starts = run_starts(shingles)
    set_counts = np.diff(group_starts, append=len(shingles))
    is_frequent = isin_sorted(shingles[group_starts], frequent)
    passages = np.where(
        is_frequent, shingles[group_starts], np.add.reduceat(set_ids, group_starts)
    )
    passages = np.repeat(passages, set_counts)
    set_counts = np.repeat(
        np.where(is_frequent, _FREQUENT_SENTINEL, set_counts), set_counts
    )
    shared_indices = np.flatnonzero(set_counts > 1)
    shared_indices = shared_indices[np.argsort(set_ids[shared_indices])]
    batch = _pack_by_bucket(
        set_ids[shared_indices] % buckets,
        owners=set_ids[shared_indices],
        passages=passages[shared_indices],
        holders=set_counts[shared_indices],
    )
    return pa.Table.from_batches([batch])


def _generate_profiles(
    shared_postings: pa.Table, set_stats: pa.Table, threshold: Fraction
) -> Iterator[dict]:
    set_ids, _, passages, weights = _unique_rows_with_counts(
        *_unpack_columns(shared_postings, "owners", "holders", "passages")
    )
    all_set_ids = set_stats["set_id"].to_numpy().tolist()
    sizes, row_counts = (
        dict(zip(all_set_ids, set_stats[name].to_numpy().tolist()))
        for name in ("size", "n_rows")
    )
    group_starts = run_starts(set_ids)
    spans = zip(group_starts.tolist(), [*group_starts[1:].tolist(), len(set_ids)])
    for set_id, total_weight, span in zip(
        set_ids[group_starts].tolist(),
        np.add.reduceat(weights, group_starts).tolist(),
        spans,
    ):
        if total_weight * threshold.denominator >= sizes[set_id] * threshold.numerator:
            profile = _build_profile(
                sizes[set_id], passages[slice(*span)], weights[slice(*span)], threshold
            )
            yield {"set_id": set_id, "n_rows": row_counts[set_id], **profile}


def _build_profile(
    size: int, passages: np.ndarray, weights: np.ndarray, threshold: Fraction
) -> dict:
    suffix_weights = np.cumsum(weights[::-1])[::-1]
    n_prefix = np.count_nonzero(suffix_weights >= ceil(threshold * size))
    # The anchor is a weighted MinHash that excludes the rarest passages, where near-duplicates differ most.
    uniform_draws = ((passages[n_prefix - 1 :] & 0xFFFFFFFF) + 1) / 2**32
    return {
        "size": size,
        "passages": passages,
        "weights": weights,
        "n_unique": size - suffix_weights[0],
        "n_prefix": n_prefix,
        "n_short_prefix": np.count_nonzero(
            suffix_weights >= ceil(2 * threshold / (1 + threshold) * size)
        ),
        "anchor": passages[
            n_prefix - 1 + np.argmax(np.log(uniform_draws) / weights[n_prefix - 1 :])
        ],
    }


def _part(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Map the low 32 bits of each hash to a partition ID in `[0, num_partitions)`."""
    return (hashes & 0xFFFFFFFF) * num_partitions >> 32


def _unique_rows_with_counts(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the columns with their rows sorted and deduplicated, followed by each row's occurrence count."""
    order = np.lexsort(columns[::-1])
    group_starts = run_starts(*(column[order] for column in columns))
    return *(column[order[group_starts]] for column in columns), np.diff(
        group_starts, append=len(order)
    )


def _pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with each column's 64-bit values packed into a binary field."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    group_starts = run_starts(buckets[order])
    offsets = pa.py_buffer((8 * np.append(group_starts, len(order))).astype(np.int32))
    packed = {
        name: pa.Array.from_buffers(
            pa.binary(), len(group_starts), [None, offsets, pa.py_buffer(values[order])]
        )
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[group_starts]].astype(np.int32), **packed}
    )


def _unpack_columns(rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(rows[name].to_numpy()), np.int64) for name in names]
