"""Texts as files of Huffman-coded token ids.

Every document is a block that can be decoded on its own: its ids, the end id included, coded
with one canonical Huffman code for the whole corpus, and the bit offset of every 512th id, from
which a reader may start. Blocks lie in the order of their document ids. The code's lengths are
written beside them.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.huffman import HuffmanCode, code_lengths
from ledgerflow.llm.texts import map_texts, written

CHECKPOINT_IDS = 512
# A blank between white space: splitting there could change how a run of blanks is encoded.
_IN_RUN = re.compile(r"(?<=\s) (?=\s|\Z)")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class Encoder:
    """Token ids of texts by a tokenizer file.

    A byte-level tokenizer treats a blank and the word after it apart from all that comes before,
    so each distinct word is encoded once and remembered. Other tokenizers get whole texts, and so
    do texts that contain the string of a special or added token, which becomes that token. With
    ``special_tokens=False`` strings of special tokens count as ordinary text.
    """

    def __init__(self, path: str, end_id: int, max_remembered: int = 1_000_000, special_tokens: bool = True):
        # Spark runs a worker for each core; threads of the tokenizer would only get in their way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special_tokens
        self.dtype = id_type(path)
        self.end = np.array([end_id], self.dtype).tobytes()
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        added = [re.escape(t["content"]) for t in settings.get("added_tokens", []) if special_tokens or not t["special"]]
        self.added = re.compile("|".join(added) or r"(?!)")
        split = settings.get("pre_tokenizer") or {}
        self.by_word = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not settings.get("normalizer") and settings["model"]["type"] == "BPE"
        )
        if self.by_word:  # each word comes once, so the tokenizer's own memory of words would only cost time
            self.tokenizer.model._resize_cache(0)
        self.max_remembered = max_remembered
        # Columns take a tenth of the memory of a dictionary, which every Python worker would hold.
        self.words, self.word_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        # The bytes of each token: byte-level vocabularies spell a byte as one character.
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.token_bytes[i] = len(token)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str], lot: int = 100) -> list[bytes]:
        """The ids of each word with a blank before it. Lots of words are encoded as one text and parted by
        the bytes that their tokens stand for, since every call of the tokenizer costs more than a word.
        Letters alone are never parted before they are merged into tokens, so such words go to the model at once."""
        letters, out = [w for w in words if w.isascii() and w.isalpha()], {}
        for i in range(0, len(letters), lot):
            own = letters[i : i + lot]
            tokens = [self.tokenizer.model.tokenize(f"Ġ{w}") for w in own]
            ids = np.array([t.id for t in chain.from_iterable(tokens)], self.dtype).tobytes()
            out.update(zip(own, self._parted(ids, np.cumsum([len(t) for t in tokens])), strict=True))
        others = [w for w in words if w not in out]
        lots = [others[i : i + lot] for i in range(0, len(others), lot)]
        for own, ids in zip(lots, self._ids([" " + " ".join(own) for own in lots]), strict=True):
            ends = np.cumsum(np.fromiter(map(len, map(str.encode, own)), np.int64, len(own)) + 1)
            covered = np.cumsum(self.token_bytes[np.frombuffer(ids, self.dtype)])
            last = np.searchsorted(covered, ends)
            if covered[-1] != ends[-1] or (covered[last] != ends).any():  # a token reaches over a word's end
                out.update(zip(own, self._ids([f" {w}" for w in own]), strict=True))
            else:
                out.update(zip(own, self._parted(ids, last + 1), strict=True))
        return [out[w] for w in words]

    def _parted(self, ids: bytes, ends: np.ndarray) -> list[bytes]:
        """The ids up to each of ``ends``, from the one before it on."""
        cuts = [0, *(ends * np.dtype(self.dtype).itemsize).tolist()]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list) -> list[bytes]:
        """Each text's ids as little-endian numbers of ``dtype``, closed by the end id; null counts as empty."""
        texts = [t or "" for t in texts]
        whole = [i for i, t in enumerate(texts) if not self.by_word or self.added.search(t)]
        if whole:
            out = self.encode(["" if i in set(whole) else t for i, t in enumerate(texts)]) if len(whole) < len(texts) else [b""] * len(texts)
            for i, ids in zip(whole, self._ids([texts[i] for i in whole]), strict=True):
                out[i] = ids + self.end
            return out
        if not texts:
            return []
        firsts, starts, rest = self._split(pc.split_pattern(pa.array(texts, pa.large_string()), " "))
        # Only a word that is empty or begins with white space can be part of a run of blanks.
        trimmed = pc.utf8_ltrim_whitespace(rest.dictionary)
        if pc.any(pc.or_(pc.equal(trimmed, ""), pc.not_equal(trimmed, rest.dictionary))).as_py():
            split = [_BETWEEN_WORDS.split(t) if _IN_RUN.search(t) else t.split(" ") for t in texts]
            firsts, starts, rest = self._split(pa.array(split, pa.large_list(pa.large_string())))
        # Remembered words are looked up among those of the texts, not the other way round: an index of the fewer words is quicker to build.
        known = pc.index_in(self.words, value_set=rest.dictionary)
        places, remembered = np.full(len(rest.dictionary), -1), np.flatnonzero(known.is_valid())
        places[known.drop_null().to_numpy()] = remembered
        unknown = places < 0
        new = rest.dictionary.filter(pa.array(unknown))
        ids = pa.concat_arrays([self.word_ids, pa.array(self._word_ids(new.to_pylist()), pa.large_binary())])
        places[unknown] = np.arange(len(self.words), len(ids))
        room = self.max_remembered - len(self.words)
        if room > 0:  # frequent words come early and stay; rare ones are encoded when they come
            self.words, self.word_ids = pa.concat_arrays([self.words, new[:room]]), ids[: self.max_remembered]
        # The ids of all words of all texts, one after the other.
        joined = ids.take(pa.array(places[rest.indices.to_numpy()]))
        _, ends, data = joined.buffers()
        cuts = np.frombuffer(ends, np.int64, len(joined) + 1)[starts].tolist() if len(joined) else [0] * len(starts)
        data = memoryview(data or b"")
        out = [b"".join([first, data[a:b], self.end]) for first, a, b in zip(self._ids(firsts), cuts, cuts[1:], strict=False)]
        # Python workers outlive a task, and so would the memory that Arrow keeps for later.
        del firsts, rest, trimmed, known, new, ids, joined, ends, data
        pa.default_memory_pool().release_unused()
        return out

    @staticmethod
    def _split(words: pa.Array) -> tuple[list[str], np.ndarray, pa.DictionaryArray]:
        """Each text's first word, which has no blank before it; where its others start, and all others."""
        starts = words.offsets.to_numpy().astype(np.int64)
        words, later = words.flatten(), np.ones(starts[-1], bool)
        later[starts[:-1]] = False
        return words.take(pa.array(starts[:-1])).to_pylist(), starts - np.arange(len(starts)), words.filter(pa.array(later)).dictionary_encode()


@cache
def id_type(path: str) -> type:
    """The smallest type that holds every id of a tokenizer file."""
    from tokenizers import Tokenizer

    return np.uint16 if max(Tokenizer.from_file(path).get_vocab().values(), default=0) < 1 << 16 else np.uint32


@cache
def _encoder(path: str, end_id: int) -> Encoder:
    """One encoder for each Python worker, so that words stay remembered from task to task."""
    return Encoder(path, end_id)


def _count_ids(tokens: DataFrame, dtype: type) -> np.ndarray:
    """How often each id occurs: one small table for each task, summed by Spark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype), minlength=len(total))
            found[: len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(total[ids], pa.int64())], names=["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r["id"]] = r["n"]
    return counts


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, *, end_id: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text and write the blocks to ``path``/blocks and the code to ``path``/code.

    Null texts count as empty and hold the end id alone. Rows that share an id all get a block, in
    any order; null ids come first.
    """
    dtype = id_type(tokenizer)

    def encode(texts: list) -> dict[str, list]:
        return {"ids": _encoder(tokenizer, end_id).encode(texts)}

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    # Large lots of text repeat more of their words.
    tokens = written(map_texts(rows, encode, "ids binary", max_bytes=8_000_000), "token-ids")
    lengths = code_lengths(_count_ids(tokens, dtype))
    code = documents.sparkSession.sparkContext.broadcast(HuffmanCode(lengths))

    def pack(ids: list) -> dict[str, list]:
        n_ids = np.array([len(x) // np.dtype(dtype).itemsize for x in ids], np.int64)
        bits, checkpoints = code.value.encode(np.frombuffer(b"".join(ids), dtype), n_ids, CHECKPOINT_IDS)
        return {"n_tokens": n_ids, "bits": bits, "checkpoints": checkpoints}

    # In order first: finding the ranges reads the rows once more, which must not pack them twice.
    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        map_texts(ordered, pack, "n_tokens long, bits binary, checkpoints array<long>", text="ids")
        .withColumn("part", F.spark_partition_id())
        .withColumn("place", F.monotonically_increasing_id())
        .write.parquet(f"{path}/blocks")
    )
    used = [(i, int(n)) for i, n in enumerate(lengths) if n]
    documents.sparkSession.createDataFrame(used, "id int, bits int").coalesce(1).write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str, measure, schema: str) -> DataFrame:
    """Decode the files at ``path``; ``measure`` turns a list of id arrays, one for each document, into columns.

    Returns ``doc_id``, ``part`` and ``place`` (the order of the blocks), ``n_tokens`` and the new columns.
    """
    rows = spark.read.parquet(f"{path}/code").collect()
    lengths = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.uint8)
    for r in rows:
        lengths[r["id"]] = r["bits"]
    code = spark.sparkContext.broadcast(HuffmanCode(lengths))

    def unpack(blocks: list) -> dict[str, list]:
        n_ids = np.array([b["n_tokens"] for b in blocks], np.int64)
        ids = code.value.decode([b["bits"] for b in blocks], [b["checkpoints"] for b in blocks], n_ids, CHECKPOINT_IDS)
        return measure(np.split(ids, np.cumsum(n_ids)[:-1]))

    blocks = spark.read.parquet(f"{path}/blocks")
    packed = blocks.select("doc_id", "part", "place", "n_tokens", F.struct("n_tokens", "bits", "checkpoints").alias("block"))
    return map_texts(packed, unpack, schema, text="block")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """What the files at ``path`` hold of each document.

    Returns ``doc_id``; ``start``, the ids of all documents before it; ``n_tokens``; and ``ids_crc32``, the
    checksum of its ids as little-endian 32-bit numbers.
    """
    checksum = lambda texts: {"ids_crc32": [zlib.crc32(ids.astype("<u4").tobytes()) for ids in texts]}
    read = read_token_files(spark, path, checksum, "ids_crc32 long")
    # Sums of whole parts first, so that no task has to see every document.
    parts = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    earlier = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (
        read.withColumn("own", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
        .join(offsets, "part")
        .select("doc_id", (F.col("own") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
    )
