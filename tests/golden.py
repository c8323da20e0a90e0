"""A small hand-worked accounting case: chart, accounts, journal lines and plans.

Every row is made up for the tests. Expected values were worked out by hand.
"""

from __future__ import annotations

import datetime as dt

from ledgerflow.schemas import ACCOUNTS_SCHEMA, CHART_SCHEMA, MOVE_LINES_SCHEMA

CHART = [
    (16, "Dette cumulée", "Emprunts", "Banques", "Emprunts", "1"),
    (21, "Bilan", "Immobilisations", "Corporelles", "Matériel", "2"),
    (51, "Trésorerie", "Banques", "Comptes courants", "Banque", "3"),
    (60, "Compte de résultats", "Achats", "Divers", "Achats", "4"),
    (606, None, None, "Fournitures", "Non stockés", "5"),
    (6061, None, "Énergie", None, None, "6"),
    (60611, None, "", None, "Électricité", "7"),
    (66, "Compte de résultats", "Charges financières", "Maintenance", "Frais financiers", "8"),
    (70, "Compte de résultats", "Ventes", "Part bénéficiaire", "Ventes", "9"),
    (80, "Hors bilan", "Engagements", "Cautions", "Cautions", "10"),
]

# (line id, date text, account code, debit, credit, balance)
LINES = [
    (1, "2024-01-10", "606110", 100.0, 0.0, 100.0),
    (2, "2024-01-11", "606300", 40.0, 0.0, 40.0),
    (3, "2024-01-12", "706000", 0.0, 500.0, -500.0),
    (4, "2024-01-13", "512000", 360.0, 0.0, 360.0),
    (5, "2024-02-01", "164000", 0.0, 1000.0, -1000.0),
    (6, "n/a", "218000", 990.0, 0.0, 990.0),
    (7, "2024-02-03", "661000", 10.0, 0.0, 10.0),
    (8, "2024-02-04", "999999", 5.0, 0.0, 5.0),
    (9, "2024-02-05", None, 0.0, 5.0, -5.0),
    (10, "2024-02-06", "60", 0.0, 0.0, 0.0),
    (11, "2024-02-07", "801000", 7.0, 0.0, 7.0),
]

# (id, statement, category, sub_category, description, balance) after classification.
CLASSIFIED = {
    "1": ("Compte de résultats", "Énergie", "Fournitures", "Électricité", -100.0),
    "2": ("Compte de résultats", "Achats", "Fournitures", "Non stockés", -40.0),
    "3": ("Compte de résultats", "Ventes", "Part bénéficiaire", "Ventes", 500.0),
    "4": ("Trésorerie", "Banques", "Comptes courants", "Banque", -360.0),
    "5": ("Dette cumulée", "Emprunts", "Banques", "Emprunts", 1000.0),
    "6": ("Bilan", "Immobilisations", "Corporelles", "Matériel", -990.0),
    "7": ("Compte de résultats", "Charges financières", "Maintenance", "Frais financiers", -10.0),
    "8": ("", "", "", "", -5.0),
    "9": ("", "", "", "", 5.0),
    "10": ("Compte de résultats", "Achats", "Divers", "Achats", 0.0),
    "11": ("Hors bilan", "Engagements", "Cautions", "Cautions", -7.0),
}

PLAN_COLUMNS = "id string, statement string, account_number_pcg bigint, description string, m2024_01 double, m2024_02 double"
FORECAST = [
    ("FC1", "Bilan", 70, "Ventes prévues", 450.0, 470.126),
    ("FC2", "Bilan", 606, "Fournitures", -30.0, -35.0),
    ("FC3", "Bilan", 706000, "Services", 1.0, 2.0),
]
BUDGET = [
    ("B1", "Compte de résultats", 60, "Achats", -120.0, None),
    ("B2", "Trésorerie", 51, "Banque", 300.0, 310.0),
]

WRITTEN = dt.datetime(2024, 3, 1, 12, 0, 0)


def frames(spark, lines=LINES, chart=CHART):
    """The golden case as DataFrames: chart, accounts, journal, forecast, budget."""
    accounts = [(100 + i, code, f"Compte {i}", "expense", 1, False) for i, (_, _, code, *_rest) in enumerate(lines)]
    journal = [
        (line_id, date, f"JE-{line_id}", 100 + i, 1, "posted", debit, credit, balance, WRITTEN)
        for i, (line_id, date, _code, debit, credit, balance) in enumerate(lines)
    ]
    return (
        spark.createDataFrame(chart, CHART_SCHEMA),
        spark.createDataFrame(accounts, ACCOUNTS_SCHEMA),
        spark.createDataFrame(journal, MOVE_LINES_SCHEMA),
        spark.createDataFrame(FORECAST, PLAN_COLUMNS),
        spark.createDataFrame(BUDGET, PLAN_COLUMNS),
    )
