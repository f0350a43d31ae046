"""A small, fully synthetic test ledger with known ground truth for codings, names, matched pairs and columns."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import sheet, write_tables

CODING_BY_INDUSTRY = {
    "Bakery": "6310 Meals",
    "Freight": "5100 Freight",
    "Print": "6400 Office",
}
COUNTERPARTIES = [
    f"{stem}{industry[:2].lower()} {industry} Ltd"
    for stem in ("Acme", "Glöb", "Weiß")
    for industry in CODING_BY_INDUSTRY
]
HEADERS = (
    "date",
    "description",
    "amount",
    "counterpart_coding",
    "talos_name",
    "approved",
)
NUM_PAYMENTS = 400


def get_counterparty(payment_id: int) -> str:
    """Return the counterparty for a payment ID. A payment has the same ID in the bank and client tables."""
    return COUNTERPARTIES[payment_id % len(COUNTERPARTIES)]


def get_coding(payment_id: int) -> str:
    return CODING_BY_INDUSTRY[get_counterparty(payment_id).split()[1]]


def get_sheet_headers(sheet_id: int) -> list[str]:
    return Random(sheet_id).sample(HEADERS, len(HEADERS))


def write_synthetic_ledger(folder: Path) -> str:
    """Write the ledger's input tables, with about 5% of the values in selected fields missing or invalid."""
    rng, bank_rows, client_rows = Random(1), [], []

    def maybe_corrupt(value, *invalid_values):
        return rng.choice(invalid_values) if rng.random() < 0.05 else value

    for payment_id in range(NUM_PAYMENTS):
        payment_date = date(2024, 1, 1) + timedelta(rng.randint(0, 270))
        amount = -rng.randint(100, 90_000) / 100
        name, invoice = get_counterparty(payment_id), 1_000_000_000 + payment_id
        bank_rows.append(
            (
                payment_id,
                str(payment_date),
                f"WIRE {name.upper()[:12]} INV-{invoice}",
                maybe_corrupt(amount, None, math.inf),
            )
        )
        booking_fields = str(
            payment_date + timedelta(rng.randint(0, 3))
        ), maybe_corrupt(f"{name} inv {invoice}", "nan", "")
        labels = maybe_corrupt(
            get_coding(payment_id), None, "nan", "9999 Suspense"
        ), maybe_corrupt(name, None, "nan")
        client_rows.append(
            (
                payment_id,
                *booking_fields,
                maybe_corrupt(amount, math.nan, -0.0),
                *labels,
            )
        )

    candidate_ids = [
        rng.choice([payment_id, rng.randrange(NUM_PAYMENTS)])
        for payment_id in range(NUM_PAYMENTS)
    ]
    reviews = [
        (payment_id, payment_id, candidate_id, payment_id == candidate_id)
        for payment_id, candidate_id in enumerate(candidate_ids)
    ]

    sheet_rows, loads = [], []
    for sheet_id in range(40):
        lines = [
            dict(zip(HEADERS, [*line[1:], "Y"])) for line in rng.sample(client_rows, 8)
        ]
        grid = [
            [
                str(line[name]) if line[name] else None
                for name in get_sheet_headers(sheet_id)
            ]
            for line in lines
        ]
        sheet_rows += sheet(
            sheet_id,
            get_sheet_headers(sheet_id),
            *(maybe_corrupt(cells, [], cells[:2]) for cells in grid),
        )
        loads.append(
            (
                sheet_id,
                "client",
                "A",
                "books.xlsx",
                "Sheet1",
                None,
                datetime(2024, 9 + sheet_id % 3, 15),
            )
        )
    return write_tables(
        folder,
        bankraw=bank_rows,
        clientraw=client_rows,
        match_reviews=reviews,
        client_sheet_rows=sheet_rows,
        sheet_loads=loads,
    )
