"""Contract tests shared by all operators that return one row per document."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import expr, lit

from arpent.cli import main
from arpent.frames import create_small_df
from arpent.llm import bpe, queries, queries_sql
from arpent.llm.decontamination import find_contamination
from arpent.llm.language import identify_languages, train_language_model
from arpent.llm.licenses import scan_licenses
from arpent.llm.line_dedup import remove_repeated_lines
from arpent.llm.quality import apply_quality_rules
from arpent.llm.secret_rules import SECRET_RULES
from arpent.llm.secret_scan import SecretScanner, scan_secrets
from arpent.llm.sharding import shuffle_into_shards
from tests.llm.support import make_corpus, records
from tests.support import connect_duckdb, in_order, rows

TEXT = "One line under the MIT License.\nA second line follows it.\nThe third ends the text."
# Names that collide with the operators' output columns, intermediate columns and lambda variables.
CONFLICTING_COLUMNS = "Kept score n_words found words it line position shard id_hash _metadata a.b`".split()


def languages(docs):
    training_df = make_corpus(docs.sparkSession, [TEXT]).withColumn("lang", lit("en"))
    return identify_languages(docs, train_language_model(training_df))


def contamination(docs):
    return find_contamination(
        docs,
        create_small_df(docs.sparkSession, [(1, TEXT)], "item_id int, text string"),
    )


def shards(docs):
    return shuffle_into_shards(docs, 1).drop("slot")


def tokens(docs):
    return bpe.tokenize(
        docs, bpe.Tokenizer({bytes([byte]): byte for byte in range(256)})
    )


@pytest.mark.parametrize(
    "operator",
    [
        apply_quality_rules,
        languages,
        contamination,
        scan_secrets,
        scan_licenses,
        remove_repeated_lines,
        shards,
        tokens,
    ],
)
def test_handles_edge_case_rows_column_conflicts_and_empty_input(spark, operator):
    docs = records(
        spark,
        [(1, TEXT), (1, TEXT), (None, "No id."), (2, None), (3, ""), (4, "damaged")],
    )
    # Replace the last text with invalid UTF-8.
    docs = docs.withColumn("text", expr("if(doc_id <=> 4, string(X'61FF62'), text)"))
    baseline_df = operator(docs)
    expected = sorted(map(repr, baseline_df.collect()))
    assert len(expected) == 6 and len(set(expected)) == 5

    conflicting_df = operator(
        docs.select(
            "*",
            *(
                lit("mine").alias(name)
                for name in [*CONFLICTING_COLUMNS, "twice", "twice"]
            ),
        )
    )
    passthrough_columns = [
        name
        for name in [*CONFLICTING_COLUMNS, "twice", "twice"]
        if name.lower() not in baseline_df.columns
    ]
    assert sorted(conflicting_df.columns) == sorted(
        baseline_df.columns + passthrough_columns
    )
    assert (
        sorted(map(repr, conflicting_df.select(*baseline_df.columns).collect()))
        == expected
    )
    assert set(conflicting_df.drop(*baseline_df.columns).first()) == {"mine"}

    empty_df = operator(records(spark, []))
    assert empty_df.dtypes == baseline_df.dtypes and empty_df.collect() == []


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_match_reference_sql(spark, sample_dir, job, statement):
    actual = job(spark, sample_dir)
    expected = connect_duckdb(sample_dir).sql(statement)
    assert actual.columns == expected.columns
    assert rows(actual) == in_order(expected.fetchall())


@pytest.mark.parametrize(
    "job, absent",
    [
        (queries.document_quality, "Exchange|Python|Arrow"),
        (queries.document_licenses, "Exchange|EvalPython|InArrow|from_json"),
        (queries.deduplicated_lines, "Python|Arrow|RDD"),
        (queries.shuffled_shards, "Python|Arrow|RDD"),
        (queries.document_secrets, "Exchange"),
        (queries.benchmark_overlap, "Exchange"),
        (queries.document_tokens, "Exchange"),
    ],
)
def test_query_plans_avoid_unnecessary_shuffles_and_python_udfs(
    spark, sample_dir, capsys, job, absent
):
    job(spark, sample_dir).explain()
    assert not re.search(f"{absent}|Cartesian|NestedLoop", capsys.readouterr().out)


def test_models_unpickle_without_package_installed(tmp_path):
    models = SecretScanner(SECRET_RULES), bpe.Tokenizer(
        {bytes([byte]): byte for byte in range(256)}
    )
    script = "import pickle, sys; sys.modules['arpent'] = None; assert pickle.load(sys.stdin.buffer)[0].scan('f' * 24)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(models),
        cwd=tmp_path,
        check=True,
    )


def test_cli_runs_corpus_jobs(spark, sample_dir, out):
    jobs_by_name = {job.__name__: job for job in queries.JOBS}
    assert (
        main(
            ["shuffled_shards", sample_dir, "--shards", "2", "--save", out],
            jobs_by_name,
        )
        == 0
    )
    assert rows(spark.read.parquet(out).select("shard").distinct()) == [(0,), (1,)]
