"""Set similarity join over set profiles, partitioned into blocks of bounded size.

Each set is indexed in one block and compared with the other sets indexed there. It also probes other blocks that
contain a set sharing one of its prefix passages, so no match is missed regardless of block assignment. Blocks are
assigned by MinHash, which co-locates near-duplicates and reduces cross-block probes.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import batched, chain, groupby, starmap
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from arpent.frames import aliased_exprs, with_columns
from arpent.llm.divide_skip import BlockIndex, Entry, Link
from arpent.operators.joins import lookup_join, many_to_many_join
from arpent.sources.scratch import materialise

# Target number of passages indexed per block. A fixed overhead per set also bounds the number of sets.
BLOCK_LOAD = 400_000
_PER_SET_OVERHEAD = 40
# A block with more probes than this is replicated across tasks, each handling a subset of the probes.
VISITORS_PER_TASK = 20_000

_ROWS_PER_BATCH = 10_000
_HAS_HIGHER_RANKED_SET = "rank < if(is_short, top, top_short)"

SubBlockHandler = Callable[[list[Entry], Iterator[Entry], bool], Iterator[tuple]]


def settle(profiles: DataFrame) -> DataFrame:
    """Assign each set a `block` from its anchor's `n_blocks` blocks and initialise its `label` to its `set_id`.

    Across blocks, the set with the lower `rank` (from the smaller anchor group) probes the other set's block.
    """
    anchor_loads = materialise(
        profiles.groupBy("anchor").agg(
            *aliased_exprs(crowd=f"sum(size(passages) + {_PER_SET_OVERHEAD})")
        )
    )
    sets = with_columns(
        lookup_join(profiles, anchor_loads, ["anchor"]),
        n_blocks=f"ceil(crowd / {BLOCK_LOAD})",
        label="set_id",
    )
    sets = with_columns(sets, block="xxhash64(anchor, pmod(set_id, n_blocks))")
    return with_columns(sets, rank="struct(crowd, block AS team)").drop(
        "anchor", "crowd"
    )


def find_candidate_probes(sets: DataFrame) -> DataFrame:
    """Pair each `set_id` with every other block (`host`) that may contain a higher-ranked matching set."""
    prefixes = _explode_prefixes(sets)
    max_rank_exprs = aliased_exprs(
        top="max(rank)", top_short="max(if(is_short, rank, NULL))"
    )
    block_ranks = materialise(
        prefixes.groupBy("passage", *aliased_exprs(host="block")).agg(*max_rank_exprs)
    )
    # Filter out top-ranked sets first, or each set in an anchor group would join with every block of that group.
    passage_stats = block_ranks.groupBy("passage").agg(
        *aliased_exprs(top="max(top)", top_short="max(top_short)", n_hosts="count(*)")
    )
    probe_prefixes = lookup_join(
        prefixes, materialise(passage_stats.filter("n_hosts > 1")), ["passage"]
    ).filter(_HAS_HIGHER_RANKED_SET)
    candidates = many_to_many_join(
        probe_prefixes.select(*prefixes.columns), block_ranks, ["passage"]
    )
    return candidates.filter(f"host <> block AND {_HAS_HIGHER_RANKED_SET}").select(
        "set_id", "host"
    )


def find_representative_probes(sets: DataFrame) -> DataFrame:
    """Pair one representative set per prefix passage with every block containing that passage.

    These probes connect anchor groups that were split across blocks.
    """
    prefixes = _explode_prefixes(sets)
    representatives = prefixes.groupBy("passage").agg(
        *aliased_exprs(set_id="min(struct(NOT is_short, n_unique, set_id)).set_id")
    )
    passage_blocks = materialise(
        prefixes.select("passage", *aliased_exprs(host="block")).distinct()
    )
    return lookup_join(
        passage_blocks, materialise(representatives), ["passage"]
    ).select("set_id", "host")


def search(
    sets: DataFrame, visits: DataFrame, threshold: Fraction, every_link: bool
) -> DataFrame:
    """Return the labels (`a`, `b`) and `overlap` of matching sets, found within blocks or by the probes in `visits`.

    If `every_link` is false, return only enough pairs to preserve the connected components.
    """

    def find_links(
        indexed_sets: list[Entry], probe_sets: Iterator[Entry], is_first_sub_block: bool
    ) -> Iterator[Link]:
        index = BlockIndex(indexed_sets, threshold, every_link)
        if is_first_sub_block:
            yield from index.inner_links()
        yield from chain.from_iterable(map(index.visit, probe_sets))

    return _map_sub_blocks(sets, visits, find_links, ["a", "b", "overlap"])


def count_links(sets: DataFrame, visits: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each matched `set_id` with `n_reached`, the total row count of the other sets it matches."""

    def count_matches(
        indexed_sets: list[Entry], probe_sets: Iterator[Entry], is_first_sub_block: bool
    ) -> Iterator[tuple[int, int]]:
        return BlockIndex(indexed_sets, threshold, every_link=True).tallies(
            probe_sets, is_first_sub_block
        )

    partial_counts = _map_sub_blocks(sets, visits, count_matches, ["set_id", "n_rows"])
    return partial_counts.groupBy("set_id").agg(*aliased_exprs(n_reached="sum(n_rows)"))


def _map_sub_blocks(
    sets: DataFrame, visits: DataFrame, handler: SubBlockHandler, columns: list[str]
) -> DataFrame:
    """Apply `handler` to each sub-block and return its output as bigint `columns`.

    A sub-block (`lane`) contains all of a block's indexed sets and a subset of its probe sets.
    """
    visits = materialise(visits.distinct())
    sub_block_counts = (
        visits.groupBy("host")
        .agg(*aliased_exprs(n_lanes=f"ceil(count(*) / {VISITORS_PER_TASK})"))
        .filter("n_lanes > 1")
    )
    indexed_sets = with_columns(sets, host="block", is_visitor="false")
    probe_sets = with_columns(
        lookup_join(visits, sets, ["set_id"]), is_visitor="true"
    ).filter("host <> block")
    all_sets = lookup_join(
        indexed_sets.unionByName(probe_sets),
        materialise(sub_block_counts),
        ["host"],
        "left",
    ).fillna({"n_lanes": 1})
    salt_expr = "explode(if(is_visitor, array(pmod(xxhash64(set_id), n_lanes)), sequence(0, n_lanes - 1)))"
    # Sort the most representative sets first, since other sets are most likely to match them.
    partitioned_sets = (
        with_columns(all_sets, lane=salt_expr)
        .repartition(
            int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "host",
            "lane",
        )
        .sortWithinPartitions("host", "lane", "is_visitor", "n_unique", "set_id")
        .select("host", "lane", "is_visitor", *Entry._fields)
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            chain.from_iterable(starmap(handler, _iter_sub_blocks(batches))),
            _ROWS_PER_BATCH,
        ):
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*rows)], columns
            )

    return partitioned_sets.mapInArrow(
        process_partition, ", ".join(f"{name} bigint" for name in columns)
    )


def _explode_prefixes(sets: DataFrame) -> DataFrame:
    passthrough_cols = ["set_id", "block", "rank", "n_unique"]
    exploded = sets.selectExpr(
        *passthrough_cols,
        "n_short_prefix",
        "posexplode(slice(passages, 1, n_prefix)) AS (place, passage)",
    )
    return exploded.select(
        *passthrough_cols, "passage", *aliased_exprs(is_short="place < n_short_prefix")
    )


def _iter_sub_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[Entry], Iterator[Entry], bool]]:
    """Yield each sub-block's indexed sets, a lazy iterator of its probe sets, and whether it is first in its block."""
    for (_, sub_block_id), rows in groupby(_entries(batches), itemgetter(0, 1)):
        groups = (
            map(itemgetter(3), group) for _, group in groupby(rows, itemgetter(2))
        )
        yield list(next(groups)), chain.from_iterable(groups), sub_block_id == 0


def _entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, bool, Entry]]:
    for batch in batches:
        for *keys, label, size, n_rows, passages, weights in zip(
            *(column.to_numpy(False) for column in batch.columns)
        ):
            yield *keys, Entry(
                int(label), int(size), int(n_rows), passages.tolist(), weights.tolist()
            )
