"""Formatting reply trees as training conversations, with Spark's own functions alone.

Messages reply to each other and so form trees. Every branch from a root to a last reply is a possible
conversation. Iterated self-joins follow the replies, each time twice as far, so a tree as deep as a
thousand messages takes ten joins; the best branches are then written in the training format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.texts import written

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

# Strings that chat templates in common use treat as control tokens. Each bracket that starts one is
# followed by one backslash more than in the original text, so that texts can't contain any.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    """The text without control strings; :func:`unescaped` gives the original back."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Flat conversations (conv_id, turn, role, text) as trees of one branch, for :func:`format_trees`.

    Each row replies to the one before it by turn (null first), then role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", F.xxhash64("text"))
    place = F.row_number().over(order)
    return conversations.select(
        F.col("conv_id").alias("tree_id"), place.alias("message_id"), F.when(place > 1, place - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score")
    )


def branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The best branches of each tree: tree_id, rank, score and path.

    ``path`` holds the places of the branch's messages, root first, among all of the tree's rows ordered by
    message_id, role and text. See :func:`format_trees`.
    """
    tree = Window.partitionBy("tree_id").orderBy("message_id", "role", F.xxhash64("text"))
    placed = messages.select("tree_id", "message_id", "parent_id", "score", F.row_number().over(tree).alias("id"), F.lag("message_id").over(tree).alias("last"))
    placed = written(placed.where("not message_id <=> last"), "messages")
    parents = placed.select("tree_id", F.col("message_id").alias("parent_id"), F.col("id").alias("up"))
    # Each level links messages with those 1, 2, 4, ... replies above them; who has none there drops out.
    levels = [written(placed.join(parents, ["tree_id", "parent_id"]).select("tree_id", "id", "up"), "replies")]
    left = levels[-1].count()
    while left:
        links = levels[-1]
        further = links.join(links.select("tree_id", F.col("id").alias("up"), F.col("up").alias("next")), ["tree_id", "up"])
        levels.append(written(further.select("tree_id", "id", F.col("next").alias("up")), "replies"))
        before, left = left, levels[-1].count()
        if left == before:
            # On every way to a root some message drops out each time, so these lead into a circle.
            break
    ends = placed.join(placed.select("tree_id", F.col("parent_id").alias("message_id")), ["tree_id", "message_id"], "left_anti")
    ends = ends.join(levels.pop(), ["tree_id", "id"], "left_anti") if left else ends
    # From the last replies up, the longest steps first: each message found leads to one more above it.
    found = ends.select("tree_id", F.col("id").alias("leaf"), "id", F.lit(0).alias("height"))
    for k, level in reversed(list(enumerate(levels))):
        pair = F.array(F.struct("id", "height"), F.struct(F.col("up").alias("id"), (F.col("height") + (1 << k)).alias("height")))
        found = found.join(level, ["tree_id", "id"], "left").select("tree_id", "leaf", F.inline(F.filter(pair, lambda p: p["id"].isNotNull())))
    path = F.sort_array(F.collect_list(F.struct((-F.col("height")).alias("order"), "id")))["id"]
    scored = found.join(placed.select("tree_id", "id", F.coalesce("score", F.lit(0.0)).alias("score")), ["tree_id", "id"])
    paths = scored.groupBy("tree_id", "leaf").agg(F.avg("score").alias("score"), path.alias("path"))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf"))
    return paths.withColumn("rank", rank).where(F.col("rank") <= per_tree).drop("leaf")


def format_trees(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Format the best branches of reply trees as conversations.

    ``messages`` has tree_id, message_id (unique within its tree), parent_id (null for a root), role, text and
    score. A branch scores the mean of its messages (null: 0); ``per_tree`` branches of each tree are taken, the
    earlier last reply first among equals. Returns tree_id, rank, score and ``segments``, an array of (text,
    loss): put together, their texts are the formatted conversation, and ``loss`` marks what a model is to
    learn, the texts of the assistant. Control strings within roles and texts are escaped, see :func:`escaped`.

    A null role or text is empty, and line feeds in roles become blanks. A message whose parent is missing
    is a root. Of several rows with one message_id the same one counts on every run. Messages that reply to
    each other in a circle are left out.
    A tree's messages are put together in one row, so a tree must fit into one.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\n", " ")
    segments = F.array(
        F.struct(F.concat(F.lit(OPEN), escaped(role), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escaped(F.coalesce("text", F.lit(""))).alias("text"), (role == "assistant").alias("loss")),
        F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss")),
    )
    message = F.struct("message_id", "role", F.xxhash64("text").alias("hash"), segments.alias("segments"))
    trees = messages.groupBy("tree_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))
    return branches(messages, per_tree).join(trees, "tree_id").select(
        "tree_id", "rank", "score", F.expr("flatten(transform(path, i -> messages[i - 1].segments))").alias("segments")
    )
