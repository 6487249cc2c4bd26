"""The edge-case dataset plus well-formed synthetic borrowers whose balances predict default."""

from __future__ import annotations

import random
from datetime import date, timedelta

from creditforge.sources import codes, layouts
from creditforge.sources.layouts import Layout
from tests.odd_bank import generate_edge_case_tables, pack_date

LEARNABLE_IDS = range(10_000, 11_200)


def generate_learnable_tables(seed: int = 1) -> dict[Layout, list[tuple]]:
    """Generate the edge-case tables plus an account, client, disposition and loan per learnable ID.

    About 10% of the added loans have a null status.
    """
    rng = random.Random(seed)
    tables = generate_edge_case_tables()
    for borrower_id in LEARNABLE_IDS:
        is_bad_loan = rng.random() < 0.3
        status = (
            None if rng.random() < 0.1 else rng.choice("BD" if is_bad_loan else "AC")
        )
        loan_date = date(1996, 1, 1) + timedelta(rng.randrange(1_000))
        open_date = pack_date(loan_date - timedelta(rng.randrange(200, 900)))
        birth_number = pack_date(
            date(1940, 1, 1) + timedelta(rng.randrange(12_000))
        ) + rng.choice((0, 5000))
        months = rng.randrange(1, 6) * 12
        payment = rng.randrange(300, 9_000)
        loan_terms = (months * payment, months, payment)
        tables[layouts.ACCOUNT].append(
            (borrower_id, 1, rng.choice(list(codes.FREQUENCIES)), open_date)
        )
        tables[layouts.CLIENT].append((borrower_id, str(birth_number), 1))
        tables[layouts.DISPOSITION].append(
            (borrower_id, borrower_id, borrower_id, "OWNER")
        )
        tables[layouts.LOAN].append(
            (borrower_id, borrower_id, pack_date(loan_date), *loan_terms, status)
        )
        for days_before in range(0, 180, 45):
            key_fields = (
                borrower_id * 1_000 + days_before,
                borrower_id,
                pack_date(loan_date - timedelta(days_before)),
            )
            balance = f"{rng.gauss(0 if is_bad_loan else 30_000, 9_000):.2f}"
            detail_fields = ("PRIJEM", "VKLAD", 100.0, balance, None, None, None)
            tables[layouts.TRANSACTION].append(key_fields + detail_fields)
    return tables
