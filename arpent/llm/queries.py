"""Corpus processing jobs. Each applies one operator to a table in a data directory and returns per-row results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from arpent.frames import aliased_exprs, repartition_if_needed, with_columns
from arpent.functions.text import literal
from arpent.llm import bpe, decontamination, jaccard, language, line_dedup, url_filter
from arpent.llm.columns import TEXT
from arpent.llm.license_signatures import PLAIN_NAMES, SIGNATURES
from arpent.llm.licenses import scan_licenses
from arpent.llm.quality import apply_quality_rules
from arpent.llm.secret_rules import GENERIC_RULES
from arpent.llm.secret_scan import scan_secrets
from arpent.llm.sharding import shuffle_into_shards
from arpent.sources.tables import has_table, read_table

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")

# Hold out a quarter of the documents from training to evaluate the language model's accuracy.
_IS_HOLDOUT = "coalesce(crc32(binary(string(doc_id))) % 4 = 2, false)"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and whether it passes the quality filter."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    removal_columns = ["n_navigation", "n_boilerplate", "n_punctuation", "lost_share"]
    quality_df = apply_quality_rules(_load_repartitioned_documents(spark, data_dir))
    return quality_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", *removal_columns
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identification model on three quarters of the documents and apply it to all of them."""
    docs = with_columns(
        _load_repartitioned_documents(spark, data_dir), held_out=_IS_HOLDOUT
    )
    model = language.train_language_model(
        read_table(spark, data_dir, "documents").filter(f"NOT {_IS_HOLDOUT}")
    )
    predictions_df = language.identify_languages(docs, model)
    return predictions_df.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        *aliased_exprs(n_spans="bigint(size(lang_spans))"),
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = decontamination.WINDOW_WORDS
) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and the benchmark items they match."""
    docs = _load_repartitioned_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    item_columns = aliased_exprs(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
    )
    contamination_df = decontamination.find_contamination(docs, benchmark, window)
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest for the generic secret kinds."""

    def format_findings(findings: str) -> str:
        return f"array_join(transform({findings}, it -> concat_ws(':', it.kind, it.start, it.end)), ',')"

    kinds = [rule.kind for rule in GENERIC_RULES]
    generic_findings = (
        f"filter(secrets, it -> it.kind IN ({', '.join(map(literal, kinds))}))"
    )
    counts = {
        f"n_{kind}": f"bigint(size(filter(secrets, it -> it.kind = '{kind}')))"
        for kind in kinds
    }
    summary_columns = aliased_exprs(
        **counts,
        base_sha256=f"sha2({format_findings(generic_findings)}, 256)",
        spans=format_findings("secrets"),
    )
    return scan_secrets(_load_repartitioned_documents(spark, data_dir)).select(
        "doc_id", *summary_columns
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and the positions of `PLAIN_NAMES` matches, even inside longer matches."""
    priorities = ", ".join(
        str(SIGNATURES.index(signature)) for signature in PLAIN_NAMES
    )
    licenses_df = scan_licenses(_load_repartitioned_documents(spark, data_dir))
    return with_columns(
        licenses_df, base=f"filter(detections, it -> it.priority IN ({priorities}))"
    ).select(
        "doc_id",
        "n_words",
        *aliased_exprs(
            n_base="bigint(size(base))",
            first_word="bigint(array_min(base.start))",
            last_word="bigint(array_max(base.start))",
            base_labels="array_join(sort_array(array_distinct(base.label)), ',')",
            labels="array_join(sort_array(array_union(base.label, licenses)), ',')",
        ),
        "score",
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = jaccard.THRESHOLD
) -> DataFrame:
    """Label each document with the smallest ID in its connected component of near-duplicates."""
    return jaccard.JaccardJoin(
        read_table(spark, data_dir, "documents"), threshold=threshold
    ).components()


def deduplicated_lines(
    spark: SparkSession, data_dir: str, window: int = line_dedup.WINDOW_LINES
) -> DataFrame:
    """Return each document's text after removing runs of lines that occur earlier in the corpus."""
    deduplicated_df = line_dedup.remove_repeated_lines(
        read_table(spark, data_dir, "documents"), window
    )
    return deduplicated_df.select("doc_id", "text", "n_removed")


def shuffled_shards(
    spark: SparkSession, data_dir: str, shards: int = 24, seed: int = 0
) -> DataFrame:
    """Shuffle the documents into shards with equal row counts and return each document's shard and slot."""
    return shuffle_into_shards(
        read_table(spark, data_dir, "documents"), shards, seed
    ).select(
        "doc_id",
        *aliased_exprs(
            size=f"octet_length({TEXT}) + 8L",
            text_crc32=f"crc32(binary({TEXT}))",
            law="'rows'",
        ),
        "shard",
        "slot",
        *aliased_exprs(grown_shard="int(NULL)"),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    allow: Sequence[str] = ALLOWED_URLS,
    block: Sequence[str] = BLOCKED_URLS,
) -> DataFrame:
    """Allow or block each page based on its URL and aliases, including any from the optional `redirects` table."""
    redirects = (
        read_table(spark, data_dir, "redirects")
        if has_table(spark, data_dir, "redirects")
        else None
    )
    return build_url_verdict_report(
        read_table(spark, data_dir, "pages"), redirects, allow, block
    )


def build_url_verdict_report(
    pages: DataFrame,
    redirects: DataFrame | None,
    allow: Sequence[str] = ALLOWED_URLS,
    block: Sequence[str] = BLOCKED_URLS,
) -> DataFrame:
    """Build the `url_verdicts` report from the given page and redirect DataFrames."""
    rules_df = url_filter.create_rules_df(pages.sparkSession, allow, block)
    verdicts_df = url_filter.evaluate_url_rules(
        pages.select("page_id", "url", "html"), rules_df, redirects
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_through"
    )


def document_tokens(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    tokenized_df = bpe.tokenize(
        _load_repartitioned_documents(spark, data_dir),
        bpe.load_tokenizer(spark, vocabulary),
    )
    return tokenized_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def _load_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load documents for expensive per-row processing, repartitioning if there are too few files to use all cores."""
    return repartition_if_needed(
        read_table(spark, data_dir, "documents"), "doc_id"
    ).select("doc_id", "text")


JOBS = (
    document_quality,
    document_languages,
    benchmark_overlap,
    document_secrets,
    document_licenses,
    near_duplicate_groups,
    deduplicated_lines,
    shuffled_shards,
    url_verdicts,
    document_tokens,
)
