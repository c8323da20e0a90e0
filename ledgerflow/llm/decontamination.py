"""Finding benchmark items in a corpus, with Spark's own functions alone.

Where a text shares a shingle with an item, the window of the item's size that lines the two up
is fingerprinted by SimHash. A multi-index over the fingerprints' blocks returns every item
within a Hamming radius, and a weighted similarity of the shingles confirms it.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.texts import WORD, written
from ledgerflow.operators.lookup import fits_broadcast

SHINGLE_WORDS = 5
BLOCKS, BLOCK_BITS = 8, 8
# Fingerprints with up to 8 * 3 - 1 different bits have a block in which at most two differ.
BLOCK_ERRORS = 2
RADIUS = BLOCKS * (BLOCK_ERRORS + 1) - 1


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _shingles(words: str) -> Column:
    """The hash of the five words from each word on; none for shorter texts."""
    parts = ", ".join(f"{words}[i + {k}]" for k in range(SHINGLE_WORDS))
    last = f"size({words}) - {SHINGLE_WORDS}"
    return F.expr(f"if({last} >= 0, transform(sequence(0, greatest({last}, 0)), i -> xxhash64({parts})), array())").cast("array<long>")


def fingerprints(windows: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of each window's words: ``keys`` and ``print``. Bit b is set if most words' hashes have it set."""
    votes = windows.select(*keys, F.explode("words").alias("word")).select(*keys, F.xxhash64("word").alias("h"))
    votes = votes.groupBy(*keys).agg(*[F.expr(f"sum(((h >> {b}) & 1) * 2 - 1)").alias(f"b{b}") for b in range(64)])
    return votes.select(*keys, F.expr(" | ".join(f"if(b{b} > 0, {1 << b if b < 63 else -(1 << 63) + 1}L{' - 1L' if b == 63 else ''}, 0L)" for b in range(64))).alias("print"))


def _blocks(flips: tuple[int, ...] = (0,)) -> Column:
    """Keys of a fingerprint's blocks, each as it is and with the bits of ``flips`` turned over."""
    return F.expr(
        f"flatten(transform(sequence(0, {BLOCKS - 1}), k -> transform(array({', '.join(map(str, flips))}), "
        f"f -> struct(k as block, cast((shiftrightunsigned(print, k * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1}) ^ f as int) as bits))))"
    )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", similarity: float = 0.75
) -> DataFrame:
    """Find the benchmark items that whole texts contain, exactly or nearly.

    Returns one row per document and item: ``doc_id``, ``item_id``, ``start`` (the first word of the
    passage most like the item, counted from 0), ``n_words`` and ``similarity``: the weight of the
    five-word shingles that passage and item share over the weight of all they have. Shingles weigh
    more the fewer items have them. Items or texts that are null or have fewer than five words are
    in nothing and contain nothing. Rows with equal ids and texts count once.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), _words(item_text).alias("words")).where(f"size(words) >= {SHINGLE_WORDS}").distinct()
    items = written(items.withColumn("n_words", F.size("words")).withColumn("item", F.monotonically_increasing_id()), "benchmark-items")
    places = items.select("item", "n_words", F.posexplode(_shingles("words")).alias("place", "shingle"))
    n_items = items.count()
    rarity = places.groupBy("shingle").agg(F.log1p(n_items / F.count_distinct("item")).alias("weight"))
    small = lambda df: F.broadcast(df) if fits_broadcast(df) else df

    shared = places.select("shingle", "place", "n_words").distinct()
    # Only ids and places leave the first pass over the texts. Carrying a text's words along with each of
    # them would take time by the square of its length.
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    places = (
        texts.select("doc_id", _words("text").alias("all"))
        .select("doc_id", F.posexplode(_shingles("all")).alias("at", "shingle"))
        .join(small(shared), "shingle")
        .select(F.col("doc_id").alias("in_doc"), F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start"), "n_words")
        .groupBy("in_doc")
        .agg(F.collect_set(F.struct("start", "n_words")).alias("places"))
    )
    places = written(places, "leak-places")
    windows = (
        texts.join(small(places), F.col("doc_id").eqNullSafe(F.col("in_doc")))
        .select("doc_id", "places", _words("text").alias("all"))
        .select("doc_id", F.expr("inline(transform(places, p -> struct(p.start as start, p.n_words as n_words, slice(all, p.start + 1, p.n_words) as words)))"))
        .distinct()
        .withColumn("window", F.monotonically_increasing_id())
    )
    windows = written(windows, "leak-windows")

    flips = [sum(1 << b for b in chosen) for n in range(BLOCK_ERRORS + 1) for chosen in combinations(range(BLOCK_BITS), n)]
    index = fingerprints(items, ["item", "n_words"]).select("item", "n_words", F.col("print").alias("item_print"), F.explode(_blocks(tuple(flips))).alias("key"))
    queries = fingerprints(windows, ["window", "n_words"]).select("window", "n_words", "print", F.explode(_blocks()).alias("key"))
    near = (
        queries.join(small(index), ["n_words", "key"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select("window", "item")
        .distinct()
    )

    rare = F.lit(1.0 * n_items)
    weighed = lambda df, key: df.select(key, F.explode(F.array_distinct(_shingles("words"))).alias("shingle")).join(small(rarity), "shingle", "left").withColumn("weight", F.coalesce("weight", F.log1p(rare)))
    in_window, in_item = weighed(windows, "window"), weighed(items, "item")
    total = lambda df, key: df.groupBy(key).agg(F.sum("weight").alias(f"of_{key}"))
    common = near.join(in_window, "window").join(in_item.select("item", "shingle"), ["item", "shingle"]).groupBy("window", "item").agg(F.sum("weight").alias("common"))
    alike = F.col("common") / (F.col("of_window") + F.col("of_item") - F.col("common"))
    return (
        common.join(total(in_window, "window"), "window").join(total(in_item, "item"), "item")
        .withColumn("similarity", F.round(alike, 9)).where(F.col("similarity") >= similarity)
        .join(windows.select("window", "doc_id", "start"), "window").join(items.select("item", "item_id", "n_words"), "item")
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", -F.col("start"), "n_words")).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.col2")).alias("start"), "best.n_words", "best.similarity")
    )


def without_leaks(documents: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", **settings) -> DataFrame:
    """The documents that contain no benchmark item, unchanged. Settings are those of :func:`find_leaks`."""
    leaks = find_leaks(documents, benchmark, doc_id=doc_id, **settings).select(F.col("doc_id").alias(doc_id)).distinct()
    return documents.join(leaks, doc_id, "left_anti").select(*documents.columns)
