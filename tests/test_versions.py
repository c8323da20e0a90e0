"""Tables that change for readers all at once; all rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans.publication import publish_snapshot
from ledgerflow.plans.run import PUBLISHED
from ledgerflow.sinks.targets import FolderTarget
from ledgerflow.sinks.versions import Version, VersionConflict, VersionedFolder
from tests import golden
from tests.test_sinks import _templates


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_only_published_tables_are_seen(spark, scratch):
    folder = VersionedFolder(spark, scratch)
    assert folder.latest() == Version()
    one = folder.publish(folder.latest(), {"a": folder.write(spark.range(3), "a"), "b": folder.write(spark.range(0), "b")})
    written = folder.write(spark.range(9), "a")
    assert folder.latest() == one and folder.read("a").count() == 3 and folder.read("b").columns == ["id"]
    two = folder.publish(one, {"a": written})
    assert folder.read("a").count() == 9 and folder.read("a", one).count() == 3 and folder.latest() == two
    assert folder.read("b").count() == 0


def test_the_later_of_two_writers_fails_and_changes_nothing(spark, scratch):
    folder = VersionedFolder(spark, scratch)
    base = folder.latest()
    folder.publish(base, {"a": folder.write(spark.range(1), "a")})
    with pytest.raises(VersionConflict):
        folder.publish(base, {"a": folder.write(spark.range(2), "a")})
    assert folder.read("a").count() == 1 and folder.latest().number == 1


def test_parts_are_replaced_one_by_one(spark, scratch):
    folder = VersionedFolder(spark, scratch)
    rows = spark.range(10).withColumn("part", F.col("id") % 3)
    table = folder.write(rows, "t", "part")
    base = folder.publish(folder.latest(), {"t": table})
    assert sorted(table.parts) == ["0", "1", "2"] and _rows(folder.read("t", parts={"1", "7"})) == [(1,), (4,), (7,)]
    folder.publish(base, {"t": table.replacing(folder.write(rows.where("id = 1"), "t", "part").parts, gone={"2"})})
    assert _rows(folder.read("t")) == [(0,), (1,), (3,), (6,), (9,)]


@pytest.mark.parametrize("stop", PUBLISHED)
def test_a_stop_at_any_table_leaves_the_last_publication(spark, scratch, stop):
    class Stopping(VersionedFolder):
        def new_target(self):
            class Target(FolderTarget):
                def write(self, df, name, partition_by=()):
                    if name == stop:
                        raise InterruptedError(name)
                    super().write(df, name, partition_by)

            return Target(super().new_target().root)

    chart, accounts, journal, forecast, budget = golden.frames(spark)
    inputs = dict(chart=chart, accounts=accounts, forecast=forecast, budget=budget, templates=_templates(spark))
    folder = VersionedFolder(spark, scratch)
    publish_snapshot(folder, journal=journal.limit(0), **inputs)
    counts = lambda: {name: folder.read(name).count() for name in PUBLISHED}
    before = counts()
    with pytest.raises(InterruptedError):
        publish_snapshot(Stopping(spark, scratch), journal=journal, **inputs)
    assert counts() == before
    if stop == PUBLISHED[-1]:
        publish_snapshot(folder, journal=journal, **inputs)
        assert counts() == {"accounts": 2, "ledger": 17, "profit_and_loss": 9, "cash_flow": 3, "cumulative_debt": 1, "balance_sheet": 1}
