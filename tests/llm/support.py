"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from arpent.frames import create_small_df

SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n\n",
    "x",
    "12 34 -- !!",
    "nul\x00byte\x1c and\x85odd spaces here",
    "ÉCOLE İstanbul Kelvin ſtraße é",
    "😀 astral 𝔘𝔫𝔦 😀😀",
    "漢字だけの文章です。",
    "w" * 70_000,
]


def make_corpus(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[str | None]
) -> DataFrame:
    """Create a documents DataFrame, using the mapping's keys as IDs or else numbering the texts from 0."""
    return records(
        spark, texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    )


def records(spark: SparkSession, pairs: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, pairs, "doc_id bigint, text string")


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def numbered_words(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(count)]


def random_texts(
    vocabulary: list[str], count: int, max_tokens: int, separator: str = " "
) -> list[str]:
    """Generate seeded random texts. A small vocabulary produces a wide range of overlaps and repetitions."""
    rng = random.Random(0)
    return [
        separator.join(rng.choices(vocabulary, k=rng.randint(1, max_tokens)))
        for _ in range(count)
    ]


def sample_rows(sample_dir: str, table: str = "documents") -> list[dict]:
    arrow_table = pq.read_table(f"{sample_dir}/{table}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def write_documents(
    spark: SparkSession, data_dir: str, texts: Iterable[str | None]
) -> str:
    make_corpus(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    return data_dir
