"""Groups of near-duplicate texts, from bottom-k sketches.

A text's sketch is the ``SKETCH`` smallest hashes of its shingles, under one hash function.
Texts with equal shingle sets are joined into one class first. Lists of the classes that hold
a sketch value then give candidate pairs, the union of two sketches estimates their similarity,
and the full sets confirm it.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.shingles import shingle_set, similarity_at_least
from ledgerflow.llm.texts import map_texts, written
from ledgerflow.operators.lookup import fits_broadcast

SKETCH = 32
# Of the values in a sketch, the share that two similar texts have in common at the least. At a
# similarity of 0.75 the chance of fewer than a third of 32 is below one in a million.
LEAST_COMMON = 1 / 3
# Inverted lists up to this length may be expanded into pairs.
SHORT_LIST = 16


def _sketches(texts: list) -> dict[str, list]:
    sets = [shingle_set(t) for t in texts]
    return {
        "n_shingles": [len(s) for s in sets],
        "set_id": [xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
        "sketch": [s[:SKETCH].view(np.int64) for s in sets],
    }


def _lists(classes: DataFrame) -> DataFrame:
    """Inverted lists (value, id) of the sketch values by which a similar text can be found.

    Values are ranked from the rarest to the most frequent. Two sketches with at least m values in
    common share one outside the last m - 1 of either, so those are left out: a passage that many
    texts share brings no two texts together that differ in the rest.
    """
    values = classes.select("id", F.explode("sketch").alias("value"))
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    ranked = values.join(counts, "value").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("ranked"))
    found = F.expr(f"slice(ranked, 1, size(ranked) - cast(ceil(size(ranked) * {LEAST_COMMON}) as int) + 1)")
    return ranked.select("id", F.explode(found).alias("v")).where("v.n > 1").select("v.value", "id")


def _confirmed(pairs: DataFrame, classes: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    sketch = lambda side: classes.select(F.col("id").alias(side), F.col("sketch").alias(f"sketch_{side}"), F.col("n_shingles").alias(f"n_{side}"))
    # The smallest values of both sketches together are a sketch of the union. Flipping the first
    # bit makes Spark's signed numbers sort as the unsigned ones that the sketches were cut by.
    union = F.slice(F.array_sort(F.array_union("unsigned_a", "unsigned_b")), 1, SKETCH)
    unsigned = lambda side: F.transform(f"sketch_{side}", lambda v: v.bitwiseXOR(F.lit(-(2**63))))
    likely = (
        pairs.join(sketch("a"), "a").join(sketch("b"), "b")
        .where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
        .withColumn("unsigned_a", unsigned("a")).withColumn("unsigned_b", unsigned("b"))
        .withColumn("union", union)
        .withColumn("common", F.size(F.array_intersect("union", F.array_intersect("unsigned_a", "unsigned_b"))))
        .where(F.col("common") >= F.size("union") * LEAST_COMMON)
        .select("a", "b")
    )
    likely = written(likely, "likely-pairs")
    needed = likely.select(F.col("a").alias("id")).unionByName(likely.select(F.col("b").alias("id"))).distinct()
    if fits_broadcast(needed):  # else the texts have to be shuffled
        needed = F.broadcast(needed)
    sets = map_texts(documents.join(needed, "id", "left_semi"), lambda texts: {"shingles": [shingle_set(t).tobytes() for t in texts]}, "shingles binary")
    sets = written(sets, "shingle-sets")
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = likely.join(side("a"), "a").join(side("b"), "b").select("a", "b", F.struct("set_a", "set_b").alias("sets"))

    def compare(pairs: list) -> dict[str, list]:
        read = lambda data: np.frombuffer(data, np.uint64)
        return {"similar": [similarity_at_least(read(p["set_a"]), read(p["set_b"]), percent) for p in pairs]}

    return map_texts(both, compare, "similar boolean", text="sets").where("similar").select("a", "b")


def _across(pairs: DataFrame) -> DataFrame:
    """The distinct pairs (a, b), smaller id first, whose members are not yet in one group."""
    return pairs.where("of_a <> of_b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _apart(lists: DataFrame, groups: DataFrame) -> tuple[DataFrame, float]:
    """The lists with members of several groups, with each member's group, and how many pairs are apart in them."""
    placed = lists.join(groups, lists["id"] == groups["node"], "left").select("value", "id", F.coalesce("component", "id").alias("component"))
    sizes = placed.groupBy("value", "component").agg(F.count(F.lit(1)).cast("double").alias("n")).groupBy("value")
    sizes = sizes.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("together")).where("n * n > together")
    placed = written(placed.join(sizes, "value").select("value", "id", "component", "n", "together"), "lists-apart")
    return placed.drop("together"), placed.agg(F.sum((F.col("n") - F.col("together") / F.col("n")) / 2)).first()[0] or 0


def _by_rarest_shingles(members: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of ``members`` (id, component) from different components that may be similar enough.

    Two similar sets share one of the shingles that are rarest among the members, within the first
    hundredths that ``percent`` leaves of either. The places of that shingle bound what the sets can
    have in common, so a text that has too many shingles of its own meets no other.
    """
    texts = documents.join(F.broadcast(members) if fits_broadcast(members) else members, "id")
    sets = map_texts(texts, lambda texts: {"shingles": [shingle_set(t).view(np.int64) for t in texts]}, "shingles array<long>")
    values = written(sets, "crowded-sets").select("id", "component", F.explode("shingles").alias("value"))
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    ranked = values.join(counts, "value").groupBy("id", "component").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("all"))
    rarest = ranked.withColumn("size", F.size("all")).select(
        "id", "component", "size", F.posexplode(F.expr(f"slice(all, 1, size - cast(ceil(size * {percent} / 100) as int) + 1)")).alias("place", "v")
    )
    rarest = written(rarest.where("v.n > 1").select("v.value", "id", "component", "size", "place"), "rarest-shingles")
    side = lambda x: rarest.select("value", F.col("id").alias(x), F.col("component").alias(f"of_{x}"), F.col("size").alias(f"size_{x}"), F.col("place").alias(f"place_{x}"))
    pairs = side("a").join(side("b"), "value").where("a < b and of_a <> of_b").where(
        f"least(size_a - place_a, size_b - place_b) * {100 + percent} >= {percent} * (size_a + size_b)"
    )
    return _across(pairs)


def near_duplicate_groups(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Group the texts that are linked, directly or through others, by similar shingle sets.

    Two texts are linked if their sets of five-word shingles (A to Z in lower case) have a Jaccard
    similarity of ``percent`` or more. Returns ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (the smallest id of the group) and ``kept`` (true for that document). Texts
    that are null or have no word are linked with nothing. Ids must be unique and not null.

    Every candidate pair is either compared or already in one group by other links, so a large group
    of near copies is found whole without expanding it into all its pairs.
    """
    documents = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    signed = written(map_texts(documents, _sketches, "n_shingles long, set_id binary, sketch array<long>"), "sketches")
    classes = signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("id").alias("id"), F.min("n_shingles").alias("n_shingles"), F.min("sketch").alias("sketch")
    )
    classes = written(classes, "copies")
    lists = written(_lists(classes), "sketch-lists")
    rows = lists.count()

    # Every list's members are compared with one of them, each time another one, while that joins groups.
    links = lists.sparkSession.createDataFrame([], "a long, b long")
    placed, apart, turn = lists.withColumn("component", F.col("id")), math.inf, 0
    while True:
        order = F.xxhash64(F.lit(turn), "id", "value") if turn else F.col("id")
        pivot = F.min_by(F.struct(F.col("id").alias("a"), F.col("component").alias("of_a")), order)
        star = placed.join(placed.groupBy("value").agg(pivot.alias("pivot")), "value").select("pivot.*", F.col("id").alias("b"), F.col("component").alias("of_b"))
        links = links.unionByName(_confirmed(_across(star), classes, documents, percent))
        groups = written(connected_components(links), "groups")
        placed, left = _apart(lists, groups)
        if left <= rows or left > 0.9 * apart:
            break
        links, apart, turn = groups.select(F.col("node").alias("a"), F.col("component").alias("b")), left, turn + 1
    # What no comparison has joined is compared with all others of a short list, and by its rarest
    # shingles where a list is long.
    one = placed.where(f"n <= {SHORT_LIST}").select("value", F.col("id").alias("a"), F.col("component").alias("of_a"))
    other = placed.select("value", F.col("id").alias("b"), F.col("component").alias("of_b"))
    crowded = placed.where(f"n > {SHORT_LIST}").select("id", "component").distinct()
    rest = _across(one.join(other, "value").where("a < b")).unionByName(_by_rarest_shingles(crowded, documents, percent)).distinct()
    rest = _confirmed(rest, classes, documents, percent)
    links = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(rest)

    groups = connected_components(links).withColumnRenamed("node", "id")
    members = classes.select("set_id", "id").join(groups, "id", "left").select("set_id", F.coalesce("component", "id").alias("component_id"))
    return (
        signed.select("id", "n_shingles", "set_id").join(members, "set_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
    )


def without_near_duplicates(documents: DataFrame, *, doc_id: str = "doc_id", **settings) -> DataFrame:
    """The documents without those that near duplicates of a smaller id stand for, unchanged.

    Settings are those of :func:`near_duplicate_groups`. Documents with a null id are kept.
    """
    groups = near_duplicate_groups(documents.where(F.col(doc_id).isNotNull()), doc_id=doc_id, **settings)
    extra = written(groups.where("not kept").select(F.col("doc_id").alias(doc_id)), "near-duplicates")
    return documents.join(F.broadcast(extra) if fits_broadcast(extra) else extra, doc_id, "left_anti").select(*documents.columns)
