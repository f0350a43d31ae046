"""Test cell-level functions against fixed examples and Python reference rules. Malformed cells are synthetic."""

from __future__ import annotations

import math
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col

from tests import plain_rules
from tests.awkward_tables import AMOUNT_CELLS, DATE_FORMATS
from tests.support import create_df
from tieout.functions import amounts, dates, text
from tieout.functions.worded_dates import normalize_worded_date


def parse_worded_date(cell):
    return dates.parse_date(normalize_worded_date(cell))


EXAMPLES = {
    dates.parse_date: {
        "03/04/2024": "2024-03-04",
        "13/02/2024": "2024-02-13",
        "1.2.2024": "2024-01-02",
        "jAN 5, 2024": "2024-01-05",
        "01-Feb-99": "2099-02-01",
        "2024-7": "2024-07-01",
        "2024": "2024-01-01",
        "\u30002024-01-31T23:59:59-05:00\n": "2024-01-31",
        "2024-01-05 10:00 in March": "2024-01-05",
        "1677-09-22": "1677-09-22",
        "2262-04-11": "2262-04-11",
        **dict.fromkeys(
            [
                "1677-09-21",
                "2262-04-12",
                "2024-02-30",
                "45000",
                "12:30",
                "1-Feb-24",
                "",
                None,
            ]
        ),
    },
    parse_worded_date: {
        "March 3rd, 2024": "2024-03-03",
        "Sunday, the 3rd of March 2024": "2024-03-03",
        "Sept. 21 2024 at 9:30 pm": "2024-09-21",
        "2024 August 1st": "2024-08-01",
        "May 2024": "2024-05-01",
        "Fri, 2024.01.05": "2024-01-05",
        "5-January-2024": "2024-01-05",
        **dict.fromkeys(
            ["February 30th, 2024", "March 3rd", "Total for March 2024", "n/a", None]
        ),
    },
    dates.date_of_number: {
        "45000": "1970-01-01",
        "-1": "1969-12-31",
        "1.7e18": "2023-11-14",
        "86399999999999": "1970-01-01",
        "1e19": None,
    },
    dates.calendar_day: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(["2023-02-29", "2024-2-9", "2024-02-09 "]),
    },
    amounts.parse_amount: {
        " 1,234.50 ": 1234.5,
        "1,2,3": 123.0,
        "1_000": 1000.0,
        ".5": 0.5,
        "12.": 12.0,
        "1e400": math.inf,
        "-INFINITY": -math.inf,
        **dict.fromkeys(
            ["(100)", "$5", "5-", "5d", "0x10", "1__0", "nan", ", 1", "", None]
        ),
    },
    amounts.parse_plain_amount: {
        "+7": 7.0,
        "\x0b1e5\t": 1e5,
        "inf": math.inf,
        **dict.fromkeys(["1,234.50", "1_000", "1e400", "\xa07", "\x1f7", None]),
    },
    text.required_text: {
        "\xa0 a  b\u3000\x1c": "a  b",
        "\t": "",
        None: "nan",
        "\u200ba": "\u200ba",
    },
    text.optional_text: {" a ": "a", "\t": None, None: "nan"},
    text.words: {
        "Wire: ACME_Öl, x1": ["wire", "acme", "öl", "x1"],
        "--": [],
        "nan": [],
        None: [],
    },
    text.wording: {
        "Card *1111 Straße & Co T5A7BB x1y": "CARD STRASSE CO",
        "nan": "",
        None: "",
    },
}


def evaluate(spark, function, values, value_type="string") -> dict:
    cells_df = create_df(
        spark, [(value,) for value in values], f"cell {value_type}"
    ).repartition(1)
    return dict(cells_df.select("cell", function(col("cell"))).collect())


def mutate_cell(rng: Random, cell: str) -> str:
    """Randomly insert, delete or replace up to two characters in the cell."""
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        pos = rng.randint(0, len(cell))
        cell = (
            cell[:pos]
            + rng.choice(["", *"0123_,.-/:+eT \t\xa0٣"])
            + cell[pos + rng.randint(0, 1) :]
        )
    return cell


def random_date_cell(rng: Random, date_format: str) -> str:
    return mutate_cell(
        rng, date_format.format(date(2023, 12, 1) + timedelta(rng.randint(0, 120)))
    )


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_examples(spark, function):
    assert evaluate(spark, function, EXAMPLES[function]) == EXAMPLES[function]


def test_parse_date_matches_reference(spark):
    rng = Random(1)
    cells = {random_date_cell(rng, rng.choice(DATE_FORMATS)) for _ in range(6000)}
    assert evaluate(spark, dates.parse_date, cells) == {
        cell: plain_rules.read_date(cell) for cell in cells
    }


def test_parse_date_in_first_cell_format_matches_reference(spark):
    rng = Random(2)
    format_pairs = [
        (first_format, rng.choice([first_format, *rng.sample(DATE_FORMATS, 1)]))
        for first_format in DATE_FORMATS * 300
    ]
    cell_pairs = {
        (random_date_cell(rng, first_format), random_date_cell(rng, cell_format))
        for first_format, cell_format in format_pairs
    }
    cells_df = create_df(spark, cell_pairs, "first string, cell string").repartition(1)
    parsed_df = cells_df.withColumn(
        "day",
        dates.parse_date_in_style(col("cell"), dates.detect_date_style(col("first"))),
    )
    assert [
        row
        for row in parsed_df.collect()
        if row.day != plain_rules.read_date_in_first_format(row.cell, row.first)
    ] == []


@pytest.mark.parametrize(
    "function, plain",
    [
        (amounts.parse_amount, plain_rules.read_amount),
        (amounts.parse_plain_amount, plain_rules.read_plain_amount),
    ],
)
def test_amount_parsers_match_reference(spark, function, plain):
    rng = Random(3)
    cells = {mutate_cell(rng, rng.choice(AMOUNT_CELLS) or "") for _ in range(8000)}
    assert evaluate(spark, function, cells) == {cell: plain(cell) for cell in cells}


def test_whitespace_handling_matches_python(spark):
    cells = [f"{chr(code)}X{chr(code)}" for code in [*range(0x3100), 0xFEFF]]
    assert evaluate(spark, text.strip, cells) == {cell: cell.strip() for cell in cells}
    assert evaluate(spark, lambda cell: cell.rlike(text.WHITESPACE_PATTERN), cells) == {
        cell: cell[0].isspace() for cell in cells
    }


def test_long_cells_are_parsed_without_truncation(spark):
    padding = " " * 200_000
    digits = "1_" * 100_000 + "1"
    assert list(
        evaluate(spark, dates.parse_date, [f"{padding}2024-01-05{padding}"]).values()
    ) == ["2024-01-05"]
    assert list(evaluate(spark, amounts.parse_amount, [digits]).values()) == [math.inf]
    assert list(evaluate(spark, text.wording, [f"a {digits}{padding}z"]).values()) == [
        "A Z"
    ]


def test_column_names(spark):
    headers_df = create_df(
        spark,
        [(["Amount (USD)", "__Date__", "Été/№1", "%%", None],)],
        "cells array<string>",
    )
    names = headers_df.select(text.column_names(col("cells"))).first()[0]
    assert names == ["amount_usd", "date", "été_1", "", "unnamed_4"]


def test_cents_round_half_away_from_zero(spark):
    expected = {
        0.005: 1,
        -0.005: -1,
        0.125: 13,
        1.005: 100,
        999999999999.99: 99999999999999,
        1e12: None,
        None: None,
    }
    assert evaluate(spark, amounts.cents, expected, "double") == expected
