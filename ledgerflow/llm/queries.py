"""Each text operator applied, with its production settings, to a folder of landed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import credentials, language, mixing, repetition, tag_paths
from ledgerflow.llm.chat import CLOSE, OPEN, format_trees, linear_messages, unescaped
from ledgerflow.llm.decontamination import find_leaks
from ledgerflow.llm.near_duplicates import near_duplicate_groups
from ledgerflow.llm.repair import repair_conversations
from ledgerflow.llm.repeats import remove_repeats
from ledgerflow.llm.runs import find_runs
from ledgerflow.llm.texts import scratch_path
from ledgerflow.llm.token_files import token_index, write_token_files
from ledgerflow.sources.landed import read_table


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's repetition figures, and whether the quality rules keep it."""
    return repetition.repetition_quality(read_table(spark, folder, "documents").select("doc_id", "text"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the labelled documents."""
    documents = read_table(spark, folder, "documents")
    model = language.learn_languages(documents.where(~language.held_out()))
    rows = documents.select("doc_id", language.held_out().alias("held_out"), "text")
    return language.identify_language(rows, model)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts per kind and all spans."""
    return credentials.scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's main text."""
    return tag_paths.extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in the token files written from all documents."""
    return tokenized(read_table(spark, folder, "documents"))


def tokenized(documents: DataFrame) -> DataFrame:
    """Write the token files of ``documents`` to the shared folder and index them."""
    spark = documents.sparkSession
    path = scratch_path(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(documents, path, tokenizer)
    return token_index(spark, path)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, and which one of each group to keep."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents contain, exactly or nearly."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur elsewhere too."""
    return remove_repeats(read_table(spark, folder, "documents"), keep_bytes=False)


def run_digests(documents: DataFrame) -> DataFrame:
    """Every document's runs of repeated words: their number, the strongest one, and checksums of all
    runs and of the text without their repetitions."""
    found = find_runs(documents.select("doc_id", "text"))
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256"),
    )


def repair_digests(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """What was wrong with every conversation of ``conv_ids``, the cheapest edits that repair it, and a
    checksum of the repaired messages. A conversation without rows has nothing wrong and stays empty."""
    repaired = repair_conversations(conversations)
    messages = F.expr("array_join(transform(repaired, m -> m.role || ':' || m.text), '\\n')")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return conv_ids.distinct().join(repaired, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce(messages, F.lit("")), 256).alias("repaired_sha256"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation in the training format, read back: its turns and what a model learns from it."""
    formatted = format_trees(linear_messages(conversations)).select(
        "tree_id", F.array_join("segments.text", "").alias("formatted"), F.expr("array_join(filter(segments, s -> s.loss).text, '')").alias("learned")
    )
    learned, ends = unescaped(F.col("learned")), F.split("formatted", CLOSE.replace("|", r"\|"))
    turns = F.transform(F.slice(ends, 1, F.size(ends) - 1), lambda turn: F.concat(unescaped(F.substring(turn, len(OPEN) + 1, 1 << 30)), F.lit("\n")))
    return formatted.select(
        F.col("tree_id").alias("conv_id"), (F.size(ends) - 1).cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
