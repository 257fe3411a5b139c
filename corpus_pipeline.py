"""Corpus pipeline: language filtering, line and document deduplication, decontamination and tokenisation.

Each stage takes a session, the previous stage's output and the data directory. All but the last preserve
their input columns, regardless of name. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from arpent.functions.text import has_text
from arpent.llm import bpe, language
from arpent.llm.columns import PassthroughColumns
from arpent.llm.decontamination import drop_contaminated
from arpent.llm.jaccard import drop_near_duplicates
from arpent.llm.line_dedup import remove_repeated_lines
from arpent.sources.scratch import discard, materialise_with_cleanup
from arpent.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labels and keep documents with at least half their words in one language.

    Texts that are null or have no letters are dropped. Labels may be null; if all are, every other text is kept.
    """
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans and drop the documents left empty as a result.

    `n_chars` is recomputed for modified texts. Null texts, empty texts and duplicate rows pass through unchanged.
    """
    length_columns = ["n_chars"] if "n_chars" in docs.columns else []
    passthrough = PassthroughColumns(docs, "doc_id", "text", *length_columns)
    cleaned_df = remove_repeated_lines(passthrough.rows).filter(
        f"n_removed = 0 OR {has_text('text')}"
    )
    return passthrough.restore(
        cleaned_df,
        **dict.fromkeys(length_columns, "if(n_removed = 0, n_chars, length(text))"),
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per group of exact or near duplicates. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark table. Texts with no words are all kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with token IDs and digests of the IDs and decoded text. Null text is treated as empty."""
    return bpe.tokenize(docs, bpe.load_tokenizer(spark)).drop("text")


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materialising each output as Parquet in the shared directory.

    Each output is deleted once the next is written, so the directory holds at most two versions of the corpus.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result_df = materialise_with_cleanup(stage, spark, docs, sf_dir)
        discard(docs)
        docs = result_df
    return docs
