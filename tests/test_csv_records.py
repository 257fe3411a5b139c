"""Test CSV record boundary detection against Python's CSV writer. The edge-case inputs are synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest

from arpent.sources import csv_files, csv_records
from arpent.sources.scratch import materialise
from tests.support import rows, settings, count_shuffled_rows


def to_csv_record(fields: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


@pytest.fixture(params=["128m", "40"], ids=["whole files", "chunks of 40 bytes"])
def read(request, spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield lambda folder: rows(
            csv_files.read_records(spark, folder), "file_name", "line_no", "record_text"
        )


def test_reads_records_with_embedded_quotes_and_newlines(read, data):
    rng, expected = random.Random(3), []
    tokens = [
        '"',
        '"',
        ";",
        ";",
        "\n",
        "\n",
        "\r\n",
        "é",
        "a long stretch without any quote\n" * 2,
    ]
    for name, line_end in (("a.csv", "\n"), ("b.csv", "\r\n"), ("c.csv", "\n\n")):
        fields = ["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(80)]
        records = [
            "left;right",
            *(to_csv_record(fields[i : i + 2]) for i in range(0, 80, 2)),
        ]
        Path(data, name).write_bytes(line_end.join(records).encode())
        expected += [
            (name, line_no, record) for line_no, record in enumerate(records, 1)
        ]
    assert read(data) == expected


def test_malformed_quotes_do_not_corrupt_other_records(read, data):
    unquoted = [f"{i};plain" for i in range(10)]
    edge_cases = [
        '1;a 5" pipe',
        '1;"LES" PINS;"x\ny"',
        '2;"never closed',
        *unquoted,
        '3;"quoted";"a\n\nb"',
        '4;"nor this',
    ]
    records = ["left;right", *edge_cases, *unquoted, '""']
    Path(data, "a.csv").write_text("\n".join(records) + "\n")
    assert [row[1:] for row in read(data)] == list(enumerate(records, 1))


def test_reads_very_wide_records(spark, data):
    Path(data, "a.csv").write_text("left;right\n" + "x;" * 21_000)
    assert rows(csv_files.read_records(spark, data), "length(record_text)") == [
        (10,),
        (42_000,),
    ]


def test_shuffles_only_lines_near_multiline_records(spark, data, monkeypatch):
    shuffled_row_counts = []

    def materialise_spy(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialise(df)

    monkeypatch.setattr(csv_records, "materialise", materialise_spy)
    records = [f'{i};"a;b"' if i % 5000 else f'{i};"a\nb"' for i in range(20_000)]
    Path(data, "a.csv").write_text("\n".join(records))
    assert rows(csv_files.read_records(spark, data), "line_no", "record_text") == list(
        enumerate(records, 1)
    )
    assert 0 < sum(shuffled_row_counts) < len(records) / 10


def test_multiline_field_can_span_chunks_without_quotes(read, data, monkeypatch):
    monkeypatch.setattr(csv_records, "_PIECE_BITS", 1)
    monkeypatch.setattr(csv_records, "_CHUNK_BITS", 4)
    rng, expected = random.Random(5), []
    cells = ["plain"] * 12 + ["x\n" * 40, "a\nb", '"\n\n"', ";", 'a "b"']
    for name, line_end in (("a.csv", "\n"), ("b.csv", "\r\n")):
        records = [to_csv_record(rng.choices(cells, k=2)) for _ in range(60)]
        Path(data, name).write_bytes(("\n\n\n" + line_end.join(records)).encode())
        expected += [
            (name, line_no, record) for line_no, record in enumerate(records, 1)
        ]
    assert read(data) == expected
