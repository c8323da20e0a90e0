"""Runs of repeated words, compared with a search of every period; all texts are made up."""

from __future__ import annotations

import random

from ledgerflow.llm.runs import find_runs, measure


def every_run(words: list[str], min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """(start, period, length) of each run, by trying every period from the smallest on."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_length, min_repeats * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, period, length) for (start, length), period in found.items())


def test_runs_match_a_search_of_every_period():
    rng = random.Random(3)
    for _ in range(300):
        texts = []
        for _ in range(rng.randint(1, 5)):
            units = [rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 6)) * rng.randint(1, 9) for _ in range(rng.randint(0, 6))]
            texts.append(" ".join(sum(units, [])))
        for limits in ((24, 3), (5, 2)):
            got = measure(texts, *limits)["runs"]
            assert [[(r["start"], r["period"], r["length"]) for r in runs] for runs in got] == [every_run(t.split(), *limits) for t in texts]


def test_repetitions_are_taken_out(spark):
    texts = ["x " + "a b c " * 8 + "a y", "say " * 23, "say\t" * 24, "a b " * 50000 + "end", None, "", " \n", "say " * 24]
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in find_runs(rows).collect()}
    assert (got[0]["source"], got[0]["n_words"], got[0]["collapsed"]) == ("kept", 27, "x a b c y")
    assert tuple(got[0]["strongest"]) == (1, 25, 3)
    assert got[1]["runs"] == [] and got[1]["strongest"] is None and got[2]["collapsed"] == "say" == got[7]["collapsed"]
    assert tuple(got[3]["strongest"]) == (0, 100000, 2) and got[3]["collapsed"] == "a b end"
    assert [got[i]["collapsed"] for i in (4, 5, 6)] == [None, "", ""]
    assert find_runs(rows.limit(0)).count() == 0


def test_the_first_of_equally_strong_runs_counts(spark):
    rows = spark.createDataFrame([("c d " * 12 + "x " + "a b " * 12,)], "text string")
    row = find_runs(rows).first()
    assert len(row["runs"]) == 2 and tuple(row["strongest"]) == (0, 24, 2)
