"""Properties checked against brute-force Python on generated inputs.

Each example set is evaluated in one Spark job: Hypothesis draws a list of
values and the Spark result for the whole list is compared with Python's.
"""

from __future__ import annotations

import decimal
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import flip_sign, round_amount
from ledgerflow.functions.codes import code_prefix
from ledgerflow.functions.labels import first_non_empty, legacy_label_text, replace_literal
from ledgerflow.operators.reshape import unpivot_periods
from ledgerflow.plans.actuals import classify_actuals
from ledgerflow.plans.ledger import build_ledger
from ledgerflow.plans.statements import statements, unrouted
from tests import golden

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

codes = st.one_of(st.none(), st.text(alphabet="0123456789A -", max_size=9))
labels = st.one_of(st.none(), st.sampled_from(["", " ", "nan", "Maintenance", "bénéficiaire", "Fici", "fici", "x"]))


def _python_prefix(code, n):
    if code is None:
        return None
    head = code[:n]
    return int(head) if head and all(c in "0123456789" for c in head) else None


@SETTINGS
@given(st.lists(codes, min_size=1, max_size=30))
def test_code_prefix_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "code string")
    got = df.select(*[code_prefix("code", n, on_error="null") for n in (2, 3, 4, 5)]).collect()
    for value, row in zip(values, got):
        assert tuple(row) == tuple(_python_prefix(value, n) for n in (2, 3, 4, 5))


@SETTINGS
@given(st.lists(st.tuples(labels, labels, labels, labels), min_size=1, max_size=30))
def test_first_non_empty_and_legacy_text_match_python(spark, values):
    df = spark.createDataFrame(values, "a string, b string, c string, d string")
    got = df.select(
        first_non_empty("a", "b", "c", "d"),
        legacy_label_text("a"),
        replace_literal("b", "fici", "financi"),
    ).collect()
    for value, row in zip(values, got):
        assert row[0] == next((v for v in value if v not in (None, "")), "")
        assert row[1] == ("nan" if value[0] is None else value[0]).replace("nan", "")
        assert row[2] == (None if value[1] is None else value[1].replace("fici", "financi"))


amounts = st.floats(min_value=-1e12, max_value=1e12, allow_nan=False).map(lambda x: float(f"{x:.3f}"))


@SETTINGS
@given(st.lists(st.one_of(st.none(), amounts, st.sampled_from([0.0, -0.0, 2.675, 2.665, -0.125, 0.005])), min_size=1, max_size=40))
def test_round_and_flip_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(round_amount("x", 2), flip_sign("x")).collect()
    for value, row in zip(values, got):
        if value is None:
            assert row[0] is None and row[1] is None
            continue
        want = float(decimal.Decimal(repr(value)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_EVEN))
        assert row[0] == want
        assert row[1] == 0.0 - value and math.copysign(1.0, row[1]) == math.copysign(1.0, 0.0 - value)


@SETTINGS
@given(st.lists(st.tuples(st.text(max_size=4), st.one_of(st.none(), amounts, st.just(math.nan))), min_size=1, max_size=20))
def test_unpivot_gives_rows_times_months(spark, values):
    rows = [(i, v, v, v) for i, v in values]
    wide = spark.createDataFrame(rows, "id string, m2025_01 double, m2025_02 double, m2025_03 double")
    long = unpivot_periods(wide, ["id"]).collect()
    assert len(long) == 3 * len(values)
    assert all(r["balance"] is None or not math.isnan(r["balance"]) for r in long)
    assert {r["date"] for r in long} == {"2025-01-01", "2025-02-01", "2025-03-01"}


line_rows = st.lists(
    st.tuples(
        st.sampled_from(["606110", "606300", "706000", "512000", "164000", "218000", "661000", "999999", None, "60", "801000"]),
        st.sampled_from(["2024-01-10", "n/a", None, "2024-02-30", "2024-03-01 00:00:00"]),
        amounts,
    ),
    min_size=0,
    max_size=25,
)


def _lines(values):
    return [(i + 1, date, code, max(b, 0.0), max(-b, 0.0), b) for i, (code, date, b) in enumerate(values)]


@SETTINGS
@given(line_rows)
def test_classification_keeps_rows_and_negates_total(spark, values):
    chart, accounts, journal, _, _ = golden.frames(spark, lines=_lines(values))
    out = classify_actuals(journal, accounts, chart)
    got = out.agg(F.count(F.lit(1)), F.sum(F.col("balance").cast("decimal(30,6)"))).first()
    assert got[0] == len(values)
    want = -sum(decimal.Decimal(repr(b)) for _, _, b in values)
    assert (got[1] or 0) == want


@SETTINGS
@given(line_rows)
def test_statements_and_unrouted_rows_partition_the_ledger(spark, values):
    chart, accounts, journal, forecast, budget = golden.frames(spark, lines=_lines(values))
    ledger = build_ledger(journal, accounts, forecast, budget, chart)
    total = ledger.count()
    parts = sum(df.count() for df in statements(ledger).values()) + unrouted(ledger).count()
    assert parts == total == len(values) + 6


def test_repartitioning_changes_nothing(spark):
    chart, accounts, journal, forecast, budget = golden.frames(spark)
    one = build_ledger(journal, accounts, forecast, budget, chart)
    many = build_ledger(journal.repartition(7), accounts.repartition(3), forecast, budget, chart)
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr)


date_texts = st.one_of(
    st.none(),
    st.dates().map(lambda d: d.isoformat()),
    st.builds(
        lambda y, m, d, t: f"{y:04d}-{m:02d}-{d:02d}{t}",
        st.integers(0, 9999),
        st.integers(0, 14),
        st.integers(0, 33),
        st.sampled_from(["", " 00:00:00", " 23:59:59", " 24:00:00", " 12:60:00", "T00:00:00", " ", "x"]),
    ),
    st.text(alphabet="0123456789-/: an", max_size=20),
)


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=40))
def test_iso_date_parse_matches_the_formatter(spark, values):
    from ledgerflow.functions.dates import ISO_DATE, parse_date

    df = spark.createDataFrame([(v,) for v in values], "d string")
    # Compared inside Spark: year 0 is a valid Spark date but not a Python one.
    same = df.select(parse_date("d").eqNullSafe(F.try_to_date("d", ISO_DATE))).collect()
    for value, row in zip(values, same):
        assert row[0], value
