"""Streams over a landing folder: exactly once, whatever the batching or restarts."""

from __future__ import annotations

import datetime as dt
import os
import random

from ledgerflow.operators.current import latest_versions
from ledgerflow.plans.actuals import classify_actuals
from ledgerflow.plans.reports import statement_monthly_totals
from ledgerflow.schemas import LEDGER_SCHEMA, MOVE_LINES_SCHEMA
from ledgerflow.sinks.versions import VersionedFolder
from ledgerflow.streaming.classify import classify_stream, read_lines_stream, start_classify_stream
from ledgerflow.streaming.totals import live_totals, start_totals_stream
from ledgerflow.streaming.upsert import merge_batch, read_current, start_upsert_stream
from tests import golden
from tests.compare import normalized


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _land(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, MOVE_LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"batch-{i:03d}"))
    return folder


def _line(line_id, balance, written, date="2024-01-10", account=100):
    return (line_id, date, f"JE-{line_id}", account, 1, "posted", max(balance, 0.0), max(-balance, 0.0), balance, written)


T0 = dt.datetime(2024, 1, 1)


def test_classify_stream_writes_each_line_once(spark, scratch):
    chart, accounts, _, _, _ = golden.frames(spark)
    landing = os.path.join(scratch, "landing")
    batches = [[_line(1, 10.0, T0), _line(2, -5.0, T0)], [_line(1, 12.0, T0 + dt.timedelta(days=1)), _line(2, -5.0, T0)], [_line(3, 0.0, T0, account=None)]]
    _land(spark, landing, batches)
    target, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "ck")

    def run():
        lines = read_lines_stream(spark, landing + "/*", max_files_per_trigger=1)
        start_classify_stream(classify_stream(lines, accounts, chart), target, checkpoint).awaitTermination()
        return spark.read.schema(LEDGER_SCHEMA).parquet(target)

    first = run()
    expected = classify_actuals(spark.createDataFrame([r for b in batches for r in b], MOVE_LINES_SCHEMA), accounts, chart)
    assert _rows(first) == _rows(expected)
    assert _rows(run()) == _rows(expected), "a restart must not repeat rows"


def test_upsert_keeps_latest_version_whatever_the_batching(spark, scratch):
    late = T0 + dt.timedelta(days=150)
    batches = [
        [_line(1, 10.0, T0), _line(2, 5.0, T0 + dt.timedelta(days=2))],
        [_line(1, 11.0, late), _line(2, 4.0, T0), _line(2, 5.0, T0 + dt.timedelta(days=2))],
        [_line(1, 9.0, T0 + dt.timedelta(days=1)), _line(3, 1.0, T0)],
    ]
    landing = _land(spark, os.path.join(scratch, "landing"), batches)
    table, checkpoint = os.path.join(scratch, "current"), os.path.join(scratch, "ck")
    lines = read_lines_stream(spark, landing + "/*", max_files_per_trigger=1)
    start_upsert_stream(lines, table, checkpoint).awaitTermination()
    every = spark.createDataFrame([r for b in batches for r in b], MOVE_LINES_SCHEMA)
    expected = _rows(latest_versions(every))
    assert _rows(read_current(spark, table)) == expected
    assert {r["id"]: r["balance"] for r in read_current(spark, table).collect()} == {1: 11.0, 2: 5.0, 3: 1.0}

    # Merging a batch that was already merged changes nothing.
    merge_batch(spark.createDataFrame(batches[1], MOVE_LINES_SCHEMA), table)
    assert _rows(read_current(spark, table)) == expected

    # A restarted stream finds nothing new and leaves the table as it is.
    lines = read_lines_stream(spark, landing + "/*", max_files_per_trigger=2)
    start_upsert_stream(lines, table, checkpoint).awaitTermination()
    assert _rows(read_current(spark, table)) == expected

    # A stream that lost its checkpoint reads everything again and changes nothing either.
    lines = read_lines_stream(spark, landing + "/*")
    start_upsert_stream(lines, table, checkpoint + "-new").awaitTermination()
    assert _rows(read_current(spark, table)) == expected


def test_live_totals_after_each_batch_and_restart(spark, scratch):
    chart, accounts, _, _, _ = golden.frames(spark)
    codes = [r["id"] for r in accounts.where("code is not null and code rlike '^[0-9]{5}'").collect()]
    rng = random.Random(5)
    lines = [_line(rng.randrange(40), rng.choice([0.1, 1e9, -3.25]), T0 + dt.timedelta(hours=i), rng.choice(["2024-01-10", "2024-02-10", "n/a"]), rng.choice([None, *codes])) for i in range(90)]
    rng.shuffle(lines)
    landing = os.path.join(scratch, "landing")
    totals = VersionedFolder(spark, os.path.join(scratch, "totals"))
    none = classify_actuals(spark.createDataFrame([], MOVE_LINES_SCHEMA), accounts, chart)
    assert live_totals(totals, none).count() == 0
    for n in range(0, 90, 30):
        spark.createDataFrame(lines[n : n + 30], MOVE_LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"batch-{n:03d}"))
        arrived = spark.createDataFrame(lines[: n + 30], MOVE_LINES_SCHEMA)
        expected = normalized(statement_monthly_totals(classify_actuals(latest_versions(arrived), accounts, chart)).collect())
        # The last start has lost its checkpoint and reads everything again.
        checkpoint = os.path.join(scratch, "ck" if n < 60 else "new")
        stream = read_lines_stream(spark, landing + "/*", max_files_per_trigger=1)
        start_totals_stream(stream, totals, accounts, chart, checkpoint, lines_per_part=10).awaitTermination()
        assert expected and normalized(live_totals(totals, none).collect()) == expected
