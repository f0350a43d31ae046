"""Small input tables full of edge cases: ties, duplicates, unusual text and a hot key on a third of the rows.

All values, including the deliberately corrupted ones, are synthetic test data.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import CLOSE, OPEN, write_tables

HOT_KEY_LINE = ("2024-06-30", "CARD SCHEME FEE", -0.25)

DAYS = [str(date(2024, 6, 22) + timedelta(days)) for days in range(18)] + [
    "2024-09-30",
    "2024-10-31",
    "2024-11-02",
]
EDGE_CASE_DATES = [
    "2024-02-30",
    "1970-01-01",
    "2042-01-01",
    "not a date at all",
    "2024-7-1  ",
    "0000-01-01",
    "2024/06/30",
]
WORDS = [
    "WIRE",
    "Wire",
    "ACME",
    "acme",
    "Straße",
    "Öl",
    "İz",
    "ΟΔΟΣ",
    "東京",
    "Ltd",
    "fee",
    "&",
    "x1",
    "nan",
    "😀",
]
INVOICES = ["000000000", "0000001", *(f"INV-10000{number:02d}" for number in range(40))]
AMOUNTS = [10.0, 10.0, 10.0, -10.0, 20.0, 30.0, -30.0, 10.004, 12.5, -0.25]
EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    0.0,
    -0.0,
    math.inf,
    -math.inf,
    1e12,
    0.005,
    -0.005,
    0.285,
    1.005,
    98765.43,
]
CODINGS = ["4000 Sales", "4000 Sales", "6400 Office", "nan", "", None]
NAMES = [
    "Acme",
    "Acme",
    "Acme",
    "ACME",
    "Acne",
    "Acnes",
    "A.c.m",
    "Globex",
    "Glöbex",
    "𝒳y",
    "y",
    "--",
    "nan",
    "",
    None,
]

DATE_FORMATS = [
    "{0:%Y-%m-%d}",
    "{0.year}-{0.month}-{0.day} 9:05",
    "{0:%Y-%m-%d}T23:30:00-05:00",
    "{0:%Y-%m}",
    "{0:%Y}",
    "{0:%Y/%m/%d}",
    "{0.month}/{0.day}/{0.year}",
    "{0:%d/%m/%Y}",
    "{0:%m-%d-%Y}",
    "{0:%d.%m.%Y} 10:00",
    "{0.day} {0:%b %Y}",
    "{0:%b} {0.day}, {0.year}",
    "{0:%d-%b-%y}",
    "{0:%Y%m%d}",
]
BAD_DATE_CELLS = [
    None,
    "",
    "2024-02-30",
    "45000",
    "2500-01-01",
    "12:30",
    "March 3rd, 2024",
    "31/31/2024",
    "２０２４",
]
AMOUNT_CELLS = [
    *"10 10.00 -0.25 1,234.50 1_000 1e5 1e400 -inf nan (100) 5d -0.00".split(),
    None,
]
PADDING = ["", "", "", "", "", "", "", "", " ", "\t", "\xa0", "\u3000", "\x1f", "\n"]
HEADERS = {
    "date": ["Date", " DATE ", "__date__"],
    "description": ["Description", "description:"],
    "amount": ["Amount", "(amount)"],
    "coding": ["Counterpart Coding", "counterpart-coding"],
    "name": ["Talos Name", "TALOS_NAME"],
    "other": ["Amount (USD)", "%%", None, "Été/№1"],
}
COLUMN_LISTS = [
    *[["date", "unnamed1", "transaction", "amount"]] * 6,
    ["date", "transaction", "unnamed1", "amount"],
    ["date", "unnamed1", "transaction", "amount", "description"],
    ["date", "date", "transaction", "amount"],
    ["date", None, "transaction", "amount"],
    ["date", "unnamed1", "description", "amount"],
    None,
]


class EdgeCaseTableGenerator(Random):
    """Generates random rows for the input tables. Output is deterministic for a given seed."""

    def rarely(self, rare_values: list, default, probability: float = 0.12):
        return self.choice(rare_values) if self.random() < probability else default

    def ids(self, count: int) -> list[int]:
        """Return unique ids in random order, some negative and some too large to distinguish as doubles."""
        return [
            self.choice([-5000, 0, 2**60]) + offset
            for offset in self.sample(range(4 * count), count)
        ]

    def description(self) -> str:
        parts = self.choices(WORDS, k=self.randint(1, 4)) + self.choices(
            INVOICES, k=self.choice([0, 0, 0, 1, 1])
        )
        text = self.choice([" ", " ", "  ", "\xa0"]).join(
            parts + self.rarely([self.sample(INVOICES, 2)], [], 0.02)
        )
        return self.rarely(["nan", "", "ACME Ltd", "acme ltd", "ACMELtd"], text, 0.4)

    def line(self) -> tuple:
        if self.random() < 1 / 3:
            return HOT_KEY_LINE
        day = self.rarely(EDGE_CASE_DATES, self.choice(DAYS))
        amount = self.rarely(EDGE_CASE_AMOUNTS, self.choice(AMOUNTS), 0.25)
        return day, self.description(), amount

    def labels(self, side: str) -> tuple:
        return (self.choice(CODINGS), self.choice(NAMES)) if side == "client" else ()

    def stored_rows(self, side: str, count: int) -> list[tuple]:
        short_date_line = ("NaT", "ACME Ltd", 10.0)
        return [
            (
                id_,
                *self.rarely([short_date_line], self.line(), 0.01),
                *self.labels(side),
            )
            for id_ in self.ids(count)
        ]

    def account_rows(self, side: str) -> list[tuple]:
        """Generate stored rows across several accounts, plus round amounts that are candidate transfers between them."""
        transfer_lines = [
            (
                self.choice(DAYS),
                "SWEEP",
                self.choice([-100.0, 100.0]) * self.randint(1, 12),
            )
            for _ in range(80)
        ]
        rows = self.stored_rows(side, 500) + [
            (10**6 + index, *line) for index, line in enumerate(transfer_lines)
        ]
        return [(id_, self.choice([1, 1, 2, 3]), *line) for id_, *line in rows]

    def batch_rows(self, side: str) -> list[tuple]:
        rows = []
        for index, batch_id in enumerate(self.ids(24)):
            batch_start = datetime(2024, 10, 25) + timedelta(days=self.randint(0, 40))
            for row_pos in range(1, 90 if index == 0 else self.randint(2, 14)):
                day, *values = self.line()
                day = (
                    day
                    if index == 0
                    else self.rarely([None, "NaT", "2024-1-1"], day, 0.03)
                )
                received_at = batch_start + timedelta(hours=self.choice([0, 0, 0, 30]))
                rows.append(
                    (
                        batch_id,
                        500 * row_pos,
                        received_at,
                        day,
                        *values,
                        *self.labels(side),
                    )
                )
        return self.shuffled(rows + self.choices(rows, k=40))

    def shuffled(self, rows: list) -> list:
        return self.sample(rows, len(rows))

    def padded(self, cell: str | None) -> str | None:
        return (
            None if cell is None else self.choice(PADDING) + cell + self.choice(PADDING)
        )

    def sheet_lines(self, count: int) -> list[dict]:
        """Generate lines keyed by column type. Long sheets use a single parseable date format so that they load."""
        date_format = self.choice(DATE_FORMATS)
        noise_rate = 0.04 if count < 20 else 0

        def random_date_cell() -> str | None:
            date_str = self.rarely(DATE_FORMATS, date_format, noise_rate).format(
                date.fromisoformat(self.choice(DAYS))
            )
            return self.rarely(
                BAD_DATE_CELLS,
                self.rarely([f" {date_str}", f"{date_str}\xa0"], date_str, noise_rate),
                noise_rate,
            )

        return [
            {
                "date": random_date_cell(),
                "description": self.padded(self.rarely([None], self.line()[1])),
                "amount": self.padded(self.choice(AMOUNT_CELLS)),
                "coding": self.padded(self.choice(CODINGS)),
                "name": self.padded(self.choice(NAMES)),
                "other": self.choice([None, "Y", "7"]),
            }
            for _ in range(count)
        ]

    def bank_grid(self, count: int) -> list[list]:
        extra_cells = self.rarely([["note"], [None]], [])
        lines = [
            [line["date"], None, line["description"], line["amount"], *extra_cells]
            for line in self.sheet_lines(count)
        ]
        opening_marker = self.rarely([CLOSE, OPEN.lower(), f" {OPEN}"], OPEN)
        closing_row = [
            self.rarely([OPEN, "Total"], CLOSE),
            None,
            None,
            self.choice(AMOUNT_CELLS),
        ]
        trailing_rows = self.rarely(
            [[[OPEN], ["2024-01-01", None, "after", "1"], [CLOSE]], [[]]], [], 0.3
        )
        return [
            [self.rarely([OPEN], "Date"), None, "Text"],
            ["Balance"],
            [opening_marker],
            *lines,
            closing_row,
            *trailing_rows,
        ]

    def client_grid(self, count: int) -> list[list]:
        columns = [column for column in HEADERS if count >= 20 or self.random() > 0.06]
        columns = self.rarely(
            [self.shuffled(columns), [*columns, self.choice(columns)]], columns, 0.5
        )
        lines = [
            [line[column] for column in columns][: self.rarely([-1], None, 0.05)]
            for line in self.sheet_lines(count)
        ]
        return [
            [self.choice(HEADERS[column]) for column in columns],
            *lines,
            *self.rarely([[[]]], [], 0.05),
        ]

    def sheet_rows(self, side: str, sheet_ids: list[int]) -> list[tuple]:
        """Generate sheet rows, including resent sheets (whole or missing a row), position gaps and missing headers."""
        generate_grid = self.bank_grid if side == "bank" else self.client_grid
        grids = []
        rows = []
        for index, sheet_id in enumerate(sheet_ids):
            grid = generate_grid(100 if index == 0 else self.randint(0, 12))
            if index > 3 and self.random() < 0.3:
                grid = self.choice(grids[1:])
                grid = self.rarely([grid[:4] + grid[5:]], grid, 0.5)
            grids.append(grid)
            step, start_row = self.choice([1, 1, 700]), self.rarely([1], 0, 0.04)
            rows += [
                (sheet_id, step * row_pos, cells) for row_pos, cells in enumerate(grid)
            ][start_row:]
        return self.shuffled(rows)

    def sheet_load(self, sheet_id: int, side: str) -> tuple:
        account = self.choice(["A", "A", "A", "a", "B", None])
        received_at = datetime(2024, 10, 1) + timedelta(days=self.randint(0, 60))
        return (
            sheet_id,
            side,
            account,
            "sheet.xlsx",
            "Sheet1",
            self.choice(COLUMN_LISTS),
            received_at,
        )

    def tables(self) -> dict[str, list[tuple]]:
        tables = {"sheet_loads": [], "clientrawstg": self.stored_rows("client", 150)}
        sheet_ids = self.ids(120)
        for side, side_sheet_ids in (
            ("bank", sheet_ids[:60]),
            ("client", sheet_ids[60:]),
        ):
            tables[f"{side}raw"] = self.stored_rows(side, 700)
            tables[f"{side}_batches"] = self.batch_rows(side)
            tables[f"{side}_sheet_rows"] = self.sheet_rows(side, side_sheet_ids)
            tables["sheet_loads"] += [
                self.sheet_load(sheet_id, side) for sheet_id in side_sheet_ids[:-3]
            ]
        bank_ids, client_ids = (
            [row[0] for row in tables[name]] + [-1] for name in ("bankraw", "clientraw")
        )
        tables["match_reviews"] = [
            (
                review_id,
                self.rarely(bank_ids[:1], self.choice(bank_ids), 1 / 3),
                self.choice(client_ids),
                verdict,
            )
            for review_id, verdict in enumerate(self.choices([True, False], k=200))
        ]
        for side in ("bank", "client"):
            tables[f"account_{side}_lines"] = self.account_rows(side)
        return tables


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    return write_tables(folder, **EdgeCaseTableGenerator(seed).tables())
