"""Removing long byte strings that occur more than once in a corpus.

Prefix-free parsing: texts are cut where the rolling hash of eight bytes is smallest within a
window, so equal strings are cut at equal places. A string of ``LENGTH`` bytes always holds a
cut with the next ``CORE`` bytes in it. Cuts are grouped by those bytes, which is the order of the
suffixes that begin at cuts; most groups have one member and are done. Within the others,
equal surroundings (the dictionary's entries) are joined, and only entries that occur once are
compared byte by byte with their neighbours of the same group. Large groups are not gathered: the
hashes of their strings are counted instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.shingles import mixed
from ledgerflow.llm.texts import bucketed, map_texts, written
from ledgerflow.operators.lookup import fits_broadcast

LENGTH = 200
# Cuts are at most this many bytes apart.
WINDOW = 93
CORE = LENGTH - WINDOW + 1
# Entries of a group that one task may hold, at several KB each.
GROUP_ENTRIES = 10_000
# Bytes of text, and entries, whose hashes are computed at once; each byte takes over a hundred meanwhile.
PIECE_BYTES = 250_000
PIECE_ENTRIES = 1_000
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


@cache
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Parse:
    """The cuts of several byte strings: their string (``doc``), place (``at``) and hashes.

    ``core`` is the hash of the ``CORE`` bytes from the cut on; ``around`` that of all strings of
    ``LENGTH`` bytes through the cut. These begin ``low`` to ``high`` bytes before it.
    """

    def __init__(self, texts: list[bytes]):
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(sizes)
        data = b"".join(texts)
        n = len(data)
        owner = np.repeat(np.arange(len(texts)), sizes)
        starts = np.flatnonzero(np.arange(n) + LENGTH <= ends[owner]) if n else np.zeros(0, np.int64)
        if len(starts):
            eight = np.ndarray((n,), "<u8", data + b"\0" * 8, strides=(1,))
            least = (mixed(eight) & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
            span = 1
            while span < WINDOW:
                step = min(span, WINDOW - span)
                least = np.minimum(least[:-step], least[step:])
                span += step
            at = np.unique(least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        else:
            at = starts
        size = 1 << max(10, int(n).bit_length())
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTES[np.frombuffer(data, np.uint8)] * _powers(size, _BASE)[:n], out=sums[1:])
        inverse = _powers(size, pow(_BASE, -1, 1 << 64))
        self.doc = owner[at]
        begin = (ends - sizes)[self.doc]
        left, right = np.minimum(at - begin, WINDOW - 1), np.minimum(ends[self.doc] - at, LENGTH)
        self.low, self.high = LENGTH - right, left
        hashed = lambda i, j: mixed((sums[j] - sums[i]) * inverse[i])
        self.core = hashed(at, at + CORE)
        self.around = mixed(hashed(at - left, at + right) + (left * 1000 + right).astype(np.uint64) * _MIX)
        self.at = at - begin


_CUT = "struct<at: int, core: long, around: long, low: int, high: int>"


def _bytes(texts: list) -> list[bytes]:
    return [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]


def _cuts(texts: list) -> dict[str, list]:
    p = Parse(_bytes(texts))
    columns = [p.at, p.core.view(np.int64), p.around.view(np.int64), p.low, p.high]
    names, kinds = ["at", "core", "around", "low", "high"], [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    cuts = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], fields=[pa.field(n, k) for n, k in zip(names, kinds, strict=True)])
    return {"cuts": pa.ListArray.from_arrays(pa.array(np.searchsorted(p.doc, np.arange(len(texts) + 1)), pa.int32()), cuts)}


def _string_hashes(texts: pa.Array) -> np.ndarray:
    """The hash of each entry's string at every offset; all surroundings are of one length, with the cut at the same place."""
    out = np.empty((len(texts), WINDOW), np.uint64)
    for i in range(0, len(texts), PIECE_ENTRIES):
        piece = texts.slice(i, PIECE_ENTRIES).to_pylist()
        grid = np.frombuffer(b"".join(piece), np.uint8).reshape(len(piece), -1)
        sums = np.zeros((len(piece), grid.shape[1] + 1), np.uint64)
        np.cumsum(_BYTES[grid] * _powers(512, _BASE)[: grid.shape[1]], axis=1, out=sums[:, 1:])
        out[i : i + len(piece)] = (sums[:, LENGTH : LENGTH + WINDOW] - sums[:, :WINDOW])[:, ::-1]
    return out


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each entry's string at every offset."""
    for batch in batches:
        core, around, low, high = (batch[c].to_numpy() for c in ("core", "around", "low", "high"))
        strings = _string_hashes(batch["text"])
        for a in range(WINDOW if len(batch) else 0):
            rows = np.flatnonzero((low <= a) & (a <= high))
            columns = [pa.array(core[rows]), pa.array(around[rows]), pa.array(np.full(len(rows), a, np.int32)), pa.array(strings[rows, a].view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["core", "around", "offset", "string"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows in the order of their core: the first and last offset at which an entry's string occurs in another one."""

    def settle(core: np.ndarray, around: np.ndarray, low: np.ndarray, high: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
        strings = _string_hashes(texts)
        first, last = np.full(len(texts), LENGTH), np.full(len(texts), -1)
        for a in range(WINDOW):
            rows = np.flatnonzero((low <= a) & (a <= high))
            keys = strings[rows, a] ^ mixed(core[rows].view(np.uint64))
            order = np.argsort(keys)
            same = keys[order][1:] == keys[order][:-1]
            found = rows[np.union1d(order[1:][same], order[:-1][same])]
            first[found], last[found] = np.minimum(first[found], a), a
        return pa.RecordBatch.from_arrays([pa.array(around), pa.array(first, pa.int32()), pa.array(last, pa.int32())], names=["around", "first", "last"])

    held: list = []
    for batch in batches:
        held.append(batch)
        table = pa.Table.from_batches(held).combine_chunks()
        core = table["core"].to_numpy()
        whole = np.searchsorted(core, core[-1]) if len(core) else 0  # the last group may go on
        if whole:
            part = table.slice(0, whole)
            yield settle(*[part[c].to_numpy() for c in ("core", "around", "low", "high")], part["text"])
        held = table.slice(whole).to_batches()
    if held and sum(map(len, held)):
        table = pa.Table.from_batches(held)
        yield settle(*[table[c].to_numpy() for c in ("core", "around", "low", "high")], table["text"])


def remove_repeats(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", group_entries: int = GROUP_ENTRIES, keep_bytes: bool = True) -> DataFrame:
    """Remove every byte covered by a ``LENGTH``-byte string that also starts anywhere else in the corpus.

    Texts are their UTF-8 bytes, null ones empty; strings do not reach over the end of a text, and
    may overlap, also with their own other copy. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (runs removed), ``kept_sha256`` and, with ``keep_bytes``, ``kept``, the bytes that are left. Rows are
    judged one by one, so ids may be null or repeat. Equal strings are recognised by 64-bit hashes. No task
    gathers more than ``group_entries`` surroundings of one string. Texts are shuffled once, into buckets;
    after that only places and hashes move.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("id"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    texts = bucketed(rows, "id", "texts")
    documents = texts.select("id", "text")
    cuts = map_texts(documents, _cuts, f"cuts array<{_CUT}>", max_bytes=PIECE_BYTES).select("id", F.inline("cuts"))
    cores = written(cuts.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core"), "repeated-cores")
    cuts = written(cuts.join(F.broadcast(cores) if fits_broadcast(cores, max_rows=8_000_000) else cores, "core"), "repeated-cuts")

    entries = cuts.groupBy("core", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "at", "low", "high")).alias("one")
    )
    group = entries.groupBy("core").agg(F.count(F.lit(1)).alias("entries"), F.min("n").alias("least")).where("entries > 1 and least = 1")
    open_ = written(entries.join(group.select("core", (F.col("entries") > group_entries).alias("large")), "core").select("core", "around", "one.*", "large"), "open-entries")

    def surroundings(rows: list) -> dict[str, list]:
        out = []
        for row in rows:
            padded = b"\0" * (WINDOW - 1) + _bytes([row["text"]])[0] + b"\0" * LENGTH
            out.append([{**w, "text": padded[w["at"] : w["at"] + WINDOW - 1 + LENGTH]} for w in row["wanted"]])
        return {"found": out}

    def with_text(rows: DataFrame) -> DataFrame:
        wanted = rows.groupBy("id").agg(F.collect_list(F.struct("at", "core", "around", "low", "high")).alias("wanted"))
        chosen = documents.join(wanted, "id").select("id", F.struct("text", "wanted").alias("row"))
        found = map_texts(chosen, surroundings, "found array<struct<core: long, around: long, low: int, high: int, text: binary>>", text="row", max_bytes=PIECE_BYTES)
        return found.select(F.inline("found"))

    found = with_text(open_.where("not large")).repartition("core").sortWithinPartitions("core")
    compared = found.mapInArrow(_compare, "around long, first int, last int").where("last >= 0")
    large = open_.where("large")
    if not large.isEmpty():
        strings = with_text(large).mapInArrow(_strings, "core long, around long, offset int, string long")
        key = ["core", "offset", "string"]
        twice = strings.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*key)
        compared = compared.unionByName(strings.join(twice, key).groupBy("around").agg(F.min("offset").alias("first"), F.max("offset").alias("last")))
    compared = written(compared, "compared-entries")

    repeated = entries.where("n > 1").select("around")
    whole = cuts.join(repeated, "around").select("id", (F.col("at") - F.col("high")).alias("start"), (F.col("at") - F.col("low") + LENGTH).alias("end"))
    partly = cuts.join(compared, "around").select("id", (F.col("at") - F.col("last")).alias("start"), (F.col("at") - F.col("first") + LENGTH).alias("end"))
    spans = whole.unionByName(partly).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut_out(rows: list) -> dict[str, list]:
        out: dict[str, list] = {c: [] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")[: 5 if keep_bytes else 4]}
        for row in rows:
            data, parts, at, removed, n = _bytes([row["text"]])[0], [], 0, 0, 0
            for s in sorted((s["start"], s["end"]) for s in row["spans"] or ()):
                if s[0] > at or not n:
                    parts.append(data[at : s[0]])
                    n, at = n + 1, s[0]
                removed += max(0, s[1] - at)
                at = max(at, s[1])
            kept = b"".join([*parts, data[at:]])
            for c, v in zip(out, (len(data), removed, n, hashlib.sha256(kept).hexdigest(), kept), strict=False):
                out[c].append(v)
        return out

    judged = texts.join(spans, "id", "left").select("doc_id", F.struct("text", "spans").alias("row"))
    schema = "n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_bytes
    return map_texts(judged, cut_out, schema, text="row")
