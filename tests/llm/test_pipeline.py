import hashlib

import corpus_pipeline
from arpent.frames import create_small_df
from tests.llm.support import random_texts
from tests.support import intermediate_tables, rows

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, n_removed string"
WORDS = sorted(set(random_texts(["ka", "ki", "tu", "ta", "mo", "ne"], 3_000, 6, "")))


def line(number: int) -> str:
    return " ".join(WORDS[40 * number : 40 * number + 40]) + "."


def lines(*numbers: int) -> str:
    return "\n".join(map(line, numbers))


def write_folder(spark, data_dir: str, documents: list[tuple]) -> str:
    records = [
        (doc_id, text, lang, None, len(text or ""), "mine", "mine")
        for doc_id, text, lang in documents
    ]
    create_small_df(spark, records, COLUMNS).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_df(spark, [(1, line(9))], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return data_dir


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, data):
    long_text = " ".join([line(11)] * 1_000)
    documents = [
        (1, lines(0, 1, 2), "ka"),
        (1, lines(0, 1, 2), "ka"),
        (2, "12 34 56", "ka"),
        (3, None, None),
        (4, lines(0, 1, 2, 3), "ka"),
        (5, lines(0, 1, 2), "ka"),
        (6, lines(4, 5), None),
        (7, lines(4, 5) + " kaka", "ka"),
        (8, lines(6, 9), "ka"),
        (9, "", "ka"),
        (10, long_text, "ka"),
        (None, line(10), "ka"),
    ]
    expected = {
        None: line(10),
        1: lines(0, 1, 2),
        4: line(3),
        6: lines(4, 5),
        10: long_text,
    }
    tables_before = intermediate_tables(spark)
    result_df = corpus_pipeline.run(spark, write_folder(spark, data, documents))
    assert len(intermediate_tables(spark) - tables_before) == 1
    assert spark.read.parquet(f"{data}/documents.parquet").count() == len(documents)
    assert rows(
        result_df, "doc_id", "n_chars", "decoded_sha256", "score", "n_removed"
    ) == [
        (doc_id, len(text), hashlib.sha256(text.encode()).hexdigest(), "mine", "mine")
        for doc_id, text in expected.items()
    ]


def test_stages_preserve_schema_on_empty_input(spark, data):
    docs = spark.read.parquet(f"{write_folder(spark, data, [])}/documents.parquet")
    results = [stage(spark, docs, data) for _, stage in corpus_pipeline.STAGES]
    assert all(df.isEmpty() for df in results)
    assert all(df.dtypes == docs.dtypes for df in results[:-1])
