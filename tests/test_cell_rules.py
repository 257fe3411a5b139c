"""Test cleaning and parsing rules on known cases and fuzz them against plain Python. All test data is synthetic."""

import csv
import io
import math
import random
import re
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from arpent.frames import create_small_df
from arpent.functions import dates, numbers, ratios, records, text
from arpent.model import PRICE
from tests.support import settings

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def apply(spark, request):
    def evaluate(expr: str, cells) -> dict:
        with settings(spark, {"spark.sql.ansi.enabled": request.param}):
            # The shuffle prevents constant folding, so the test exercises Spark's generated code.
            df = create_small_df(
                spark, [(cell,) for cell in cells], "cell string"
            ).repartition(1)
            return dict(df.selectExpr("cell", expr).collect())

    return evaluate


def random_strings(tokens: list[str], count: int = 4000) -> set[str]:
    rng = random.Random(1)
    return {"".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(count)}


def to_cents(value: Fraction) -> Decimal:
    return Decimal(
        f"{'-' if value < 0 else ''}{math.floor(abs(value) * 100 + Fraction(1, 2))}e-2"
    )


def parse_exact_number(cell: str) -> Fraction | None:
    number = cell.strip().replace(" ", "").replace(",", ".")
    return (
        Fraction(number)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", number)
        else None
    )


def test_clean_text(apply):
    cases = {
        " RUE ": "RUE",
        f"\t{NO_BREAK_SPACE}Rue  de l'Été{WIDE_SPACE}\r\n": "Rue  de l'Été",
        "12.0": "12",
        " 012.0\n": "012",
        **{
            cell: cell
            for cell in (
                "12.00",
                "-3.0",
                ".0",
                "1.2.0",
                "NA",
                "NULL",
                "nano",
                "N",
                "a\nb",
                "x" * 9000,
            )
        },
        **dict.fromkeys([None, "", " ", "NaN", " nan ", "None", "NONE", "NaT"]),
    }
    assert apply(text.clean_text("cell"), cases) == cases


def test_blank_to_null_keeps_number_suffixes(apply):
    cases = {
        " x ": "x",
        "12.0": "12.0",
        "NA": "NA",
        "  ": None,
        "nan": None,
        None: None,
    }
    assert apply(text.blank_to_null("cell"), cases) == cases


def test_clean_text_trims_all_unicode_whitespace_and_nothing_else(apply):
    characters = [chr(code_point) for code_point in range(1, 0x3100)]
    cleaned = apply(
        text.clean_text("cell"),
        [f"{character}x{character}" for character in characters],
    )
    spaces = {
        character
        for character in characters
        if character.isspace() and not "\x1c" <= character <= "\x1f"
    }
    assert {cell[0] for cell, result in cleaned.items() if result != cell} == spaces


def test_pad_code(apply):
    cases = {
        "6": "06",
        "6.0": "06",
        " 6\t": "06",
        "971": "971",
        "971.0": "971",
        "2a": "2a",
        "A": "A",
        "٦": "٦",
    }
    cases |= dict.fromkeys([None, "", "nan"])
    assert apply(text.pad_code("cell", 2), cases) == cases


def test_to_integer(apply):
    cases = {
        "1 234": 1234,
        "3,9": 3,
        "-1.5": -1,
        "+7": 7,
        "000001": 1,
        "1e3": 1000,
        "0." + "9" * 60: 0,
        "0e999999999999": 0,
        "1e-999999999999": 0,
        "1" + "0" * 50 + "e-48": 100,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            [
                None,
                "12d",
                "4-6",
                "T3",
                "inf",
                ".",
                f"1{NO_BREAK_SPACE}234",
                "9223372036854775808",
                "1e400",
            ]
        ),
    }
    assert apply(numbers.to_integer("cell"), cases) == cases


def test_to_decimal(apply):
    cases = {
        "165 000,50": "165000.50",
        "1,234": "1.23",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.157e+05": "115700",
    }
    cases = {cell: Decimal(value) for cell, value in cases.items()}
    cases |= dict.fromkeys(
        [
            None,
            "1.234,56",
            "90 €",
            "inf",
            "NaN",
            "1e12",
            "999999999999.995",
            f"1{NO_BREAK_SPACE}000",
        ]
    )
    assert apply(numbers.to_decimal("cell", PRICE), cases) == cases


def test_numeric_parsing_matches_exact_arithmetic(apply):
    cells = random_strings(
        [
            "0",
            "1",
            "5",
            "49",
            "999999",
            "00",
            ".",
            ",",
            " ",
            "-",
            "+",
            "e",
            "E-",
            "\t",
            "x",
        ]
    )
    exact = {
        cell: parse_exact_number(cell)
        for cell in cells
        if not re.search(r"[eE][-+ ]*[\d ]{4}", cell)
    }
    valid = {cell: value for cell, value in exact.items() if value is not None}
    integers = {cell: int(value) for cell, value in valid.items() if abs(value) < 2**63}
    decimals = {
        cell: to_cents(value)
        for cell, value in valid.items()
        if abs(to_cents(value)) < 10**12
    }
    assert apply(numbers.to_integer("cell"), exact) == dict.fromkeys(exact) | integers
    assert (
        apply(numbers.to_decimal("cell", PRICE), exact)
        == dict.fromkeys(exact) | decimals
    )


def test_strict_parsers_reject_lenient_formats(apply):
    assert apply(numbers.parse_integer("cell"), ["+012", "12.0", "1 2"]) == {
        "+012": 12,
        "12.0": None,
        "1 2": None,
    }
    assert apply(numbers.parse_decimal("cell", PRICE), ["5e-3", "1,5"]) == {
        "5e-3": Decimal("0.01"),
        "1,5": None,
    }
    cases = {
        "2020-02-29": date(2020, 2, 29),
        "2020-2-29": None,
        "2021-02-29": None,
        "2020-02-29 00:00": None,
    }
    assert apply(dates.parse_date("cell"), cases) == cases


def test_to_date(apply):
    cases = {
        **dict.fromkeys(
            ["2020-01-02 00:00:00", "2020-1-2T23:59", " 2020/01/02\t"], "2020-01-02"
        ),
        **dict.fromkeys(["20200102", "20200102.0"], "2020-01-02"),
        "03/04/2020": "2020-03-04",
        "13/04/2020 09:15": "2020-04-13",
        "0001-01-01": "0001-01-01",
        "1582-10-10": "1582-10-10",
        **dict.fromkeys(
            [
                None,
                "2020-02-30",
                "43832",
                "2020",
                "2020-01",
                "0000-01-01",
                "31/04/2020",
                "1/2/20",
                "NaT",
            ]
        ),
        **dict.fromkeys(
            ["2020-01/02", "20201301", "2020-01-02x", "2020-01-002", "20200102.0 10:00"]
        ),
    }
    assert apply(f"string({dates.to_date('cell')})", cases) == cases


def test_to_date_supports_day_first_format(apply):
    assert apply(
        dates.to_date("cell", (dates.DAY_FIRST,)), ["03/04/2020", "2020-03-04"]
    ) == {
        "03/04/2020": date(2020, 4, 3),
        "2020-03-04": None,
    }


def test_ambiguous_dates(apply):
    cases = {"03/04/2020": True, " 3/4/2020 10:00": True}
    cases |= dict.fromkeys(["04/04/2020", "13/04/2020", "2020/03/04", "x", None], False)
    assert apply(dates.is_ambiguous_date("cell"), cases) == cases


def test_split_fields_round_trips_csv_writer_output(apply):
    rng = random.Random(2)
    values = sorted(random_strings(["a", "é", ";", '"', "\n", "\r", "\\", " "], 300))
    cases = {}
    for fields in [
        *(rng.choices(["", *values], k=3) for _ in range(1000)),
        ["x", 'y";' * 20_000],
    ]:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";").writerow(fields)
        cases[buffer.getvalue().removesuffix("\r\n")] = fields
    assert apply(records.split_fields("cell"), cases) == cases


def test_split_fields_tolerates_malformed_quotes(apply):
    assert all(
        apply(
            records.split_fields("cell"), random_strings(["a", ";", '"', '""', "\n"])
        ).values()
    )


def test_fingerprint_distinguishes_nulls_and_field_boundaries(spark):
    pairs = [
        ("a", "b"),
        ("ab", None),
        (None, "ab"),
        ("ab", ""),
        ('a","b', None),
        ("null", None),
        (None, None),
    ]
    df = create_small_df(spark, pairs, "one string, other string")
    assert df.selectExpr(text.fingerprint(df.columns)).distinct().count() == len(pairs)


def test_safe_divide_avoids_double_rounding(spark):
    rng = random.Random(3)
    pairs = [
        (1, 200),
        (-1, 200),
        (1, -200),
        (4_999_999_999, 10**12),
        (10**25 + 1, 3 * 10**9),
        (5, 0),
    ]
    for _ in range(500):
        pairs.append(
            (rng.randint(-(10**14), 10**14), rng.randint(1, 10 ** rng.randint(1, 14)))
        )
    df = create_small_df(
        spark,
        [tuple(map(Decimal, pair)) for pair in pairs],
        "a decimal(38, 2), b decimal(38, 2)",
    )
    actual = [
        value for (value,) in df.selectExpr(ratios.safe_divide("a", "b")).collect()
    ]
    assert actual == [to_cents(Fraction(a, b)) if b else None for a, b in pairs]
