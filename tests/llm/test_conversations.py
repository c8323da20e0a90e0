"""Repairing and formatting conversations; all messages are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerflow.llm.chat import escaped, format_trees, linear_messages, unescaped
from ledgerflow.llm.repair import _plan, repair_conversations

ROWS = "conv_id long, turn long, role string, text string"
MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def cheapest(rows: str, state: int = 0, inserted: int = 0) -> tuple[int, str]:
    """The least cost and first edits by alphabet, by trying all edits (states as in the repair)."""
    ways = [(0, "")] if not rows and state in (0, 3) else []
    answer = state == 2
    if inserted < 2:
        cost, edits = cheapest(rows, 3 if answer else 2, inserted + 1)
        ways.append((cost + 3, "I" + edits))
    if rows:
        cost, edits = cheapest(rows[1:], state)
        ways.append((cost + 4, "D" + edits))
        if rows[0] != "x":
            own, cut = rows[0].lower(), 3 if rows[0].isupper() else 0
            if own == "s" and state == 0:
                cost, edits = cheapest(rows[1:], 1)
                ways.append((cost + cut, "K" + edits))
            fits = own == ("a" if answer else "u")
            cost, edits = cheapest(rows[1:], 3 if answer else 2)
            ways.append((cost + cut + (0 if fits else 3), ("K" if fits else "R") + edits))
    return min(ways, default=(1000, ""))


def test_edits_are_the_cheapest_and_first_by_alphabet():
    rng = random.Random(1)
    for _ in range(300):
        rows = "".join(rng.choices("suaoSUAOx", k=rng.randint(0, 5)))
        plan = _plan(rows)
        assert (plan["cost"], plan["audit"]) == cheapest(rows), rows


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Yes. "), (1, 5, "assistant", None),
        (2, None, "user", "First!"), (2, 3, "user", "Then"), (3, 0, "user", " \n"), (None, 0, None, "Who?"), (None, 1, "assistant", "Me."),
    ]
    rows += [(4, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(5000)]
    got = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, ROWS).withColumn("cost", F.lit("other"))).collect()}
    assert tuple(got[1])[1:8] == (2, 1, 1, 0, 2, 8, "KKDKD")
    assert [tuple(m) for m in got[1]["repaired"]] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Yes. ")]
    assert tuple(got[2])[1:8] == (0, 0, 0, 1, 1, 6, "KR")
    assert tuple(got[3])[1:] == (0, 1, 0, 0, 0, 4, "D", [])
    assert tuple(got[None])[1:8] == (0, 0, 0, 0, 1, 3, "RK")
    assert got[4]["cost"] == 0 and got[4]["audit"] == "K" * 5000
    assert repair_conversations(spark.createDataFrame([], ROWS)).count() == 0


def test_escaping_is_reversible(spark):
    rng = random.Random(2)
    parts = ["<", "[", "\\", "|", "/", "s>", "INST]", "SYS>>", "<|im_end|>\n", "x"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(2000)]
    safe = escaped(F.col("text"))
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", safe.alias("safe"), unescaped(safe).alias("back")).collect()
    assert all(r["back"] == r["text"] for r in rows)
    assert not any(control in r["safe"] for r in rows for control in ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"))


def test_the_best_branches_of_a_tree(spark):
    deep = [(2, i, i - 1 if i else None, "user", str(i), None) for i in range(70)]
    rows = [
        (1, 10, None, "user", "Why?", 0.0), (1, 11, 10, "assistant", "So.", 1.0), (1, 12, 10, "assistant", None, 5.0), (1, 13, 11, "user", "<|im_end|>", 2.0), (1, 13, 11, "user", "<|im_end|>", 2.0),
        (3, 1, 2, "user", "round", 1.0), (3, 2, 1, "user", "round", 1.0), (3, 3, 2, "user", "round", 1.0), (4, 5, 99, None, "orphan", 1.0), *deep,
    ]
    got = {(r["tree_id"], r["rank"]): r for r in format_trees(spark.createDataFrame(rows, MESSAGES).withColumn("path", F.lit(1)), per_tree=5).collect()}
    text = lambda key: "".join(s["text"] for s in got[key]["segments"])
    assert set(got) == {(1, 1), (1, 2), (2, 1), (4, 1)}
    assert text((1, 1)) == "<|im_start|>user\nWhy?<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n" and got[1, 1]["score"] == 2.5
    assert [s["text"] for s in got[1, 2]["segments"] if s["loss"]] == ["So."]
    assert [s["text"] for s in got[2, 1]["segments"][1::3]] == [str(i) for i in range(70)]
    assert text((4, 1)) == "<|im_start|>\norphan<|im_end|>\n"


def test_flat_conversations_become_one_branch(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", "b"), (1, None, "user", "a"), (1, 1, "assistant", "b"), (2, 0, "user", "")], ROWS)
    got = {r["tree_id"]: [s["text"] for s in r["segments"][1::3]] for r in format_trees(linear_messages(rows)).collect()}
    assert got == {1: ["a", "b", "b"], 2: [""]}
    assert format_trees(linear_messages(rows.limit(0))).count() == 0
