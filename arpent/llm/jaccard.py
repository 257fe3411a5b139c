"""Exact Jaccard similarity self-join on documents' word shingles, and near-duplicate removal.

Documents with identical shingle sets form an equivalence *class* and are searched once. `shingles` finds the shingles
shared between classes, `block_search` co-locates candidates, and `divide_skip` finds those with the required overlap.
Nothing is approximated: the only source of error is a 64-bit hash collision between two shingles or two sets.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from arpent.errors import InvalidOptionError
from arpent.frames import aliased_exprs, with_columns
from arpent.llm import block_search
from arpent.llm.columns import (
    DOCUMENT_KEY,
    DOCUMENT_ORDER,
    PassthroughColumns,
    require_positive,
)
from arpent.llm.shingles import summarize_shingle_set, profile_sets
from arpent.operators.graph import connected_components
from arpent.operators.joins import lookup_join
from arpent.sources.scratch import discard, materialise_with_cleanup, materialise

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Up to this many blocks, probing all of them with every member of a cluster is cheaper than a two-pass search.
_SMALL_BLOCK_COUNT = 4


class JaccardJoin:
    """Links documents (`doc_id`, `text`) whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `width` words is a single shingle.
    Null or blank texts have no shingles and never match, even each other. Every row is treated as a separate document,
    including duplicate rows and rows with a null or shared id; null ids sort last. Results contain only the documented
    columns. Increasing `waves` reduces peak disk usage at the cost of one more scan of the texts per wave.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        waves: int = 2,
    ):
        require_positive(width=width, waves=waves)
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        if not 0 < self._threshold <= 1:
            raise InvalidOptionError(
                f"threshold must be above 0 and at most 1, not {threshold}."
            )
        df = PassthroughColumns(docs, "doc_id", "text").rows
        summary_df = df.select(
            "doc_id",
            *aliased_exprs(**DOCUMENT_KEY),
            summarize_shingle_set(width).alias("found"),
        )
        self._members = materialise(
            summary_df.select("doc_id", *DOCUMENT_KEY, "found.*")
        )
        agg_exprs = aliased_exprs(
            size="max(size)",
            sampled="first(sampled)",
            head=f"min({DOCUMENT_ORDER})",
            n_rows="count(*)",
        )
        self._classes = materialise(
            self._members.filter("size > 0").groupBy("set_id").agg(*agg_exprs)
        )
        profiles_df = profile_sets(df, self._classes, width, self._threshold, waves)
        self._sets = materialise_with_cleanup(block_search.settle, profiles_df)
        discard(profiles_df)

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest connected id) and `component_size`.

        The cost is linear rather than quadratic in the size of a near-duplicate cluster, because sets already known
        to be connected aren't compared.
        """
        return self._grouped_members().select(
            "doc_id",
            *aliased_exprs(
                n_shingles="size",
                component_id="if(head IS NULL, doc_id, head.doc_id)",
                component_size="coalesce(n_rows, 1)",
            ),
        )

    def membership(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `class_id` (the smallest id with the same non-empty set)."""
        members_df = lookup_join(
            self._members, self._classes.select("set_id", "head"), ["set_id"], "left"
        )
        return members_df.select(
            "doc_id",
            *aliased_exprs(
                n_shingles="size", class_id="if(head IS NULL, doc_id, head.doc_id)"
            ),
        )

    def links(self) -> DataFrame:
        """Return one row per linked pair of classes: `class_a`, `class_b` (which sorts later), `overlap`, `similarity`.

        A cluster of distinct near-duplicates produces a link for every pair; `components` avoids enumerating them.
        """
        probes_df = block_search.find_candidate_probes(self._sets)
        links_df = materialise(
            block_search.search(self._sets, probes_df, self._threshold, every_link=True)
        )
        for side in "ab":
            classes_df = self._classes.select("set_id", "size", "head").toDF(
                side, f"size_{side}", f"head_{side}"
            )
            links_df = lookup_join(links_df, classes_df, [side])
        pair_cols = aliased_exprs(
            class_a="least(head_a, head_b).doc_id",
            class_b="greatest(head_a, head_b).doc_id",
        )
        return links_df.select(
            *pair_cols,
            "overlap",
            *aliased_exprs(similarity="overlap / (size_a + size_b - overlap)"),
        )

    def link_counts(self) -> DataFrame:
        """Return each row's `doc_id` and `n_links`, the number of other rows it matches, including exact duplicates.

        Links are counted locally, so pairs are never stored or shuffled. Every pair is still compared, so the runtime
        is quadratic in the size of a cluster of distinct near-duplicates.
        """
        link_counts_df = block_search.count_links(
            self._sets, block_search.find_candidate_probes(self._sets), self._threshold
        )
        class_counts_df = lookup_join(
            self._classes.select("set_id", "n_rows"),
            materialise(link_counts_df),
            ["set_id"],
            "left",
        )
        doc_counts_df = lookup_join(
            self._members, materialise(class_counts_df), ["set_id"], "left"
        )
        return doc_counts_df.select(
            "doc_id",
            *aliased_exprs(n_links="coalesce(n_rows - 1, 0) + coalesce(n_reached, 0)"),
        )

    def surplus(self) -> DataFrame:
        """Return the keys of non-representative documents and of duplicated component representatives (`is_head`)."""
        grouped = (
            self._grouped_members().filter("head IS NOT NULL").groupBy(*DOCUMENT_KEY)
        )
        key_counts_df = grouped.agg(
            *aliased_exprs(is_head=f"any({DOCUMENT_ORDER} = head)", times="count(*)")
        )
        return key_counts_df.filter("NOT is_head OR times > 1").drop("times")

    def _grouped_members(self) -> DataFrame:
        """Join each row to its component's representative (`head`) and size (`n_rows`); both are null for singletons."""
        labels_df = materialise_with_cleanup(self._labels).toDF("set_id", "label")
        classes_df = lookup_join(
            self._classes.drop("sampled"), labels_df, ["set_id"], "left"
        )
        classes_df = with_columns(
            classes_df.filter("label IS NOT NULL OR n_rows > 1"),
            label="coalesce(label, set_id)",
        )
        classes_df = materialise(classes_df)
        components_df = materialise(
            classes_df.groupBy("label").agg(
                *aliased_exprs(head="min(head)", n_rows="sum(n_rows)")
            )
        )
        set_components_df = lookup_join(
            classes_df.select("set_id", "label"), components_df, ["label"]
        ).drop("label")
        return lookup_join(
            self._members, materialise(set_components_df), ["set_id"], "left"
        )

    def _labels(self) -> DataFrame:
        """Return the connected `component` of each `node` (a set with at least one link).

        When a cluster spans many blocks, a first pass with few probes connects most of it. Sets are then ranked by
        component, so the full search never probes a block that contains only the probing set's own component.
        """

        def find_links(sets_df: DataFrame, probes_df: DataFrame) -> DataFrame:
            return block_search.search(
                sets_df, probes_df, self._threshold, every_link=False
            ).select("a", "b")

        sets_df = self._sets
        if sets_df.filter(f"n_blocks > {_SMALL_BLOCK_COUNT}").isEmpty():
            return connected_components(
                find_links(sets_df, block_search.find_candidate_probes(sets_df))
            )
        first_pass_df = materialise_with_cleanup(
            lambda: connected_components(
                find_links(sets_df, block_search.find_representative_probes(sets_df))
            )
        )
        sizes_df = materialise(first_pass_df.groupBy("component").count())
        set_components_df = materialise(
            lookup_join(first_pass_df, sizes_df, ["component"]).withColumnRenamed(
                "node", "set_id"
            )
        )
        sets_df = with_columns(
            lookup_join(sets_df, set_components_df, ["set_id"], "left"),
            label="coalesce(component, set_id)",
        )
        sets_df = materialise(
            with_columns(
                sets_df, rank="struct(coalesce(count, 1) AS crowd, label AS team)"
            )
        )
        return connected_components(
            find_links(sets_df, block_search.find_candidate_probes(sets_df)).union(
                first_pass_df
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest `doc_id` in each connected component unchanged.

    Ties are broken by the hash of the text and then of the other columns; only one of several identical rows is
    kept. Rows with null or blank text belong to no component and are always kept.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    duplicate_keys_df = materialise_with_cleanup(
        lambda: JaccardJoin(passthrough.rows, width, threshold).surplus()
    )
    keyed_df = with_columns(passthrough.rows, **DOCUMENT_KEY)
    join_keys = list(DOCUMENT_KEY)
    deduped_df = lookup_join(
        keyed_df, duplicate_keys_df.select(*join_keys), join_keys, "left_anti"
    ).drop(*join_keys)
    tied_keys_df = duplicate_keys_df.filter("is_head").select(*join_keys)
    if not tied_keys_df.isEmpty():
        row_struct = f"struct({', '.join(passthrough.rows.columns)})"
        tied_groups = lookup_join(
            keyed_df, materialise(tied_keys_df), join_keys, "left_semi"
        ).groupBy(*join_keys)
        deduped_df = deduped_df.unionByName(
            tied_groups.agg(
                *aliased_exprs(
                    row=f"min_by({row_struct}, xxhash64(string({row_struct})))"
                )
            ).select("row.*")
        )
    return passthrough.restore(deduped_df)
