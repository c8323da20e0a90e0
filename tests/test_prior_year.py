"""Year-to-date totals beside the prior year's, checked against a brute-force computation."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from ledgerflow.plans.reports import category_prior_year
from ledgerflow.schemas import LEDGER_SCHEMA

PNL = "Compte de résultats"
DEBT = "Dette cumulée"


def _row(date, balance, statement=PNL, category="Produits", version="Actuals"):
    return ("1", date, "line", 1, "acct", "70", None, None, balance, statement, category, None, None, version)


# Small hand-made ledger with odd rows: a NULL category, a NULL date, a row of
# no published statement, a repeated row, a year with no rows between two years
# that have some, and Budget rows beside Actuals rows of the same category.
ROWS = [
    _row(dt.date(2021, 1, 5), 10.0),
    _row(dt.date(2021, 2, 7), 5.0),
    _row(dt.date(2021, 2, 9), 1.5),
    _row(dt.date(2022, 1, 3), 20.0),
    _row(dt.date(2022, 3, 1), 4.0),
    _row(dt.date(2022, 3, 1), 4.0),
    _row(dt.date(2022, 2, 28), -2.0, version="Budget"),
    _row(dt.date(2021, 2, 1), 7.0, version="Budget"),
    _row(dt.date(2020, 6, 30), 1.0, category=None),
    _row(dt.date(2021, 6, 1), 2.0, category=None),
    _row(dt.date(2019, 12, 31), 3.0, statement=DEBT, category="Emprunts"),
    _row(dt.date(2021, 12, 1), 8.0, statement=DEBT, category="Emprunts"),
    _row(None, 100.0),
    _row(dt.date(2022, 1, 1), 50.0, statement="Hors bilan"),
]


def _brute_force(rows):
    published = {PNL, DEBT, "Trésorerie", "Bilan"}
    months = defaultdict(float)
    for r in rows:
        date, balance, statement, category, version = r[1], r[8], r[9], r[10], r[13]
        if date is None or statement not in published:
            continue
        months[(statement, category, version, date.replace(day=1))] += balance
    ytd = {}
    for (s, c, v, m), _ in months.items():
        ytd[(s, c, v, m)] = sum(t for (s2, c2, v2, m2), t in months.items() if (s2, c2, v2) == (s, c, v) and m2.year == m.year and m2 <= m)
    out = set()
    for key, total in months.items():
        s, c, v, m = key
        last_year = [t for (s2, c2, v2, m2), t in months.items() if (s2, c2, v2, m2.year) == (s, c, v, m.year - 1) and m2.month <= m.month]
        prior = sum(last_year) if last_year else None
        change = None if prior is None else ytd[key] - prior
        out.add((s, c, v, m, round(total, 6), round(ytd[key], 6), prior and round(prior, 6), change and round(change, 6)))
    return out


def test_prior_year_matches_brute_force(spark):
    ledger = spark.createDataFrame(ROWS, LEDGER_SCHEMA)
    got = category_prior_year(ledger).collect()
    assert category_prior_year(ledger).columns == [
        "statement",
        "category",
        "version",
        "month",
        "month_total",
        "year_to_date",
        "prior_year_to_date",
        "year_to_date_change",
    ]

    def _r(x):
        return None if x is None else round(x, 6)

    assert {tuple(r[:4]) + tuple(_r(x) for x in r[4:]) for r in got} == _brute_force(ROWS)


@pytest.mark.parametrize(
    ("category", "month", "prior"),
    [
        ("Produits", dt.date(2022, 1, 1), 10.0),
        ("Produits", dt.date(2022, 3, 1), 16.5),
        (None, dt.date(2021, 6, 1), 1.0),
    ],
)
def test_prior_year_is_the_total_up_to_the_same_calendar_month(spark, category, month, prior):
    ledger = spark.createDataFrame(ROWS, LEDGER_SCHEMA)
    rows = [
        r
        for r in category_prior_year(ledger).collect()
        if r["statement"] == PNL and r["category"] == category and r["version"] == "Actuals" and r["month"] == month
    ]
    assert len(rows) == 1
    assert rows[0]["prior_year_to_date"] == prior
