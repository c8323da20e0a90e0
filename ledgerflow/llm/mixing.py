"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are put in a shuffled order and read as a stream of words, cut into
blocks of equal length. The slots of the mix are dealt to the sources by golden-ratio points
mapped through the cumulative target shares, so that every stretch of the mix holds the
sources near their shares. A source's n-th slot takes its n-th block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.texts import WORD, written

GOLDEN = 0.6180339887498949
# Cells of the unit interval in which a point looks for its source.
_CELLS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, max_repeats: float) -> DataFrame:
    """Words to take from each source: one row per source of ``sizes`` (source, size).

    Sources in the order of their names, null last, get the weights in turn, repeating. They share
    ``total_share`` times all words by weight. No target exceeds ``max_repeats`` times its source's
    size; what is cut off goes to the others by weight. Works on one row per source.
    """
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy(F.lit(0))
    before = Window.orderBy("level", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("rank", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("rank") - 1) % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * max_repeats)
        .withColumn("level", F.col("most") / F.col("weight"))
        # The words per weight that are left if every source with a lower limit takes its limit.
        .withColumn("left", F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("unit", F.col("left") / F.col("open"))
        .withColumn("unit", F.min(F.when(F.col("unit") < F.col("level"), F.struct("level", "rank", "unit"))).over(everything)["unit"])
        .select("source", "source_size", F.col("rank").alias("source_no"), F.least("most", F.coalesce(F.col("unit") * F.col("weight"), F.col("most"))).alias("target"))
    )


def running_sum(rows: DataFrame, group: str, order: Column, value: str, parts: int) -> DataFrame:
    """Add ``before``: the sum of ``value`` over earlier rows of the group, in a shuffled order.

    ``order`` is a 64-bit hash. Each group is cut into ``parts`` ranges of it, summed on their own,
    so no task needs to hold or sort a whole group.
    """
    rows = rows.withColumn("_order", order).withColumn("_part", F.floor((F.col("_order") / 2.0**64 + 0.5) * parts))
    own = Window.partitionBy(group, "_part").orderBy("_order", "row").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(group, "_part").agg(F.sum(value).alias("_sum"))
    offsets = offsets.select(group, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    rows = rows.withColumn("_own", F.coalesce(F.sum(value).over(own), F.lit(0)))
    return rows.join(offsets, [group, "_part"]).withColumn("before", F.col("_own") + F.col("_offset")).drop("_order", "_part", "_own", "_offset")


def schedule(quotas: DataFrame, slots: int, parts: int) -> DataFrame:
    """Deal the slots of the mix: (source_no, block, slot), ``quota`` slots to each source.

    Slot i belongs to the source whose stretch of the unit interval, as long as its share of all
    slots, holds the i-th multiple of the golden ratio modulo 1. Sources that the points leave a
    few slots short get them at the end.
    """
    spark = quotas.sparkSession
    up_to = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = quotas.withColumn("high", F.sum("quota").over(up_to) / slots).withColumn("low", F.col("high") - F.col("quota") / slots)
    cells = shares.where("quota > 0").withColumn("cell", F.explode(F.expr(f"sequence(cast(floor(low * {_CELLS}) as int), cast(floor(high * {_CELLS}) as int))")))
    points = spark.range(slots).select(F.col("id").alias("slot"), F.expr(f"id * {GOLDEN}D - floor(id * {GOLDEN}D)").alias("point"))
    dealt = (
        points.withColumn("cell", F.floor(F.col("point") * _CELLS).cast("int"))
        .join(F.broadcast(cells), "cell")  # at most a row per cell and one per source
        .where("point >= low and point < high")
        .select("source_no", "quota", "slot", F.floor(F.col("slot") * parts / slots).alias("part"))
    )
    own = Window.partitionBy("source_no", "part").orderBy("slot")
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("source_no", "part").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select("source_no", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    ranked = (
        dealt.withColumn("own", F.row_number().over(own) - 1)
        .join(offsets, ["source_no", "part"])
        .select("source_no", (F.col("own") + F.col("offset")).alias("block"), "slot", "quota")
        .where("block < quota")
        .drop("quota")
    )
    missing = (
        quotas.join(counts.groupBy("source_no").agg(F.sum("n").alias("n")), "source_no", "left")
        .where("quota > coalesce(n, 0)")
        .select("source_no", F.explode(F.expr("sequence(coalesce(n, 0), quota - 1)")).alias("block"))
        .withColumn("slot", F.lit(slots) + F.col("block"))
    )
    return ranked.unionByName(missing)


def mix_sources(
    documents: DataFrame,
    *,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: tuple[float, ...] = (3, 1, 2),
    total_share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 2048,
    rows_per_part: int = 5_000,
    seed: int = 0,
) -> DataFrame:
    """Decide how many words of each document the mix takes.

    Returns per row of ``documents``: ``doc_id``; ``size``, its words (0 if null); ``source_size``;
    ``target``, the words to take from its source (see :func:`source_targets`); ``taken``, the
    words taken, repeats counted, at most ``max_repeats`` times its size; and ``slot``, the first
    place in the mix that takes from it (null if none does). The same rows always give the same mix.
    Null sources are a source of their own, and documents without words are never taken.
    """
    sized = documents.select(
        F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    sized = written(sized.withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    targets = written(source_targets(sized, weights, total_share, max_repeats), "mix-targets")
    rows = sized.count()
    parts = max(1, rows // rows_per_part)
    quotas = targets.select("source_no", F.ceil(F.col("target") / block_words).alias("quota"))
    slots = quotas.agg(F.sum("quota")).first()[0] or 0

    sized = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size"))
    placed = running_sum(sized, "source_no", order, "size", parts)
    # Where each pass over the source finds the document's words in the source's stream, and which blocks hold them.
    passes = placed.where("size > 0").select(
        "row", "source_no", "target", "size", F.explode(F.expr(f"transform(sequence(0, {max_repeats - 1}), p -> before + p * source_size)")).alias("start")
    )
    pieces = passes.where("start < target").withColumn(
        "block", F.explode(F.expr(f"sequence(start div {block_words}, (least(start + size, cast(ceil(target) as long)) - 1) div {block_words})"))
    )
    first, last = F.greatest("start", F.col("block") * block_words), F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words, F.round("target").cast("long"))
    taken = (
        pieces.join(schedule(quotas, slots, parts), ["source_no", "block"])
        .groupBy("row")
        .agg(F.sum(F.greatest(last - first, F.lit(0))).alias("taken"), F.min("slot").alias("slot"))
    )
    return placed.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), F.when(F.col("taken") > 0, F.col("slot")).alias("slot")
    )


def mixed_documents(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The documents of the mix, with the columns of ``documents``.

    A document taken more than once is repeated. Copies are whole: the last one of a document that is
    taken in part is there if at least half of it is. That concerns one document of each source, where
    its target ends. Documents that share an id are taken alike. Settings are those of :func:`mix_sources`.
    """
    plan = mix_sources(documents, doc_id=doc_id, text=text, **settings)
    plan = plan.where("taken > 0").groupBy(F.col("doc_id").alias("_id")).agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("_copies"))
    copies = plan.where("_copies > 0").select("_id", F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
    return documents.join(copies, documents[doc_id].eqNullSafe(copies["_id"])).select(*documents.columns)
