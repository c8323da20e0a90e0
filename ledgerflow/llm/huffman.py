"""Canonical length-limited Huffman codes over token ids, encoded and decoded in numpy."""

from __future__ import annotations

import numpy as np

# Bits a code may have; the decoding table has two to this power entries.
MAX_BITS = 20


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits per id of the best prefix code for ``counts`` with no code over ``max_bits`` (package-merge).

    Ids that never occur get none. A single id that does gets one bit.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids do not fit into codes of {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    items, from_leaf = leaves, []
    for _ in range(max_bits):
        from_leaf.append(np.ones(len(leaves), bool) if not from_leaf else is_leaf)
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, pairs])
        order = np.argsort(merged, kind="stable")
        items, is_leaf = merged[order], order < len(leaves)
    take = 2 * len(leaves) - 2
    for level in reversed(from_leaf):
        n = int(level[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


class HuffmanCode:
    """The canonical code given by the lengths: shorter codes first, equal lengths by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        self.bits = max(1, int(lengths.max(initial=0)))
        # Each code covers as many entries of the decoding table as there are ways to go on.
        spans = np.int64(1) << (self.bits - self.lengths[order])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (np.cumsum(spans) - spans) >> (self.bits - self.lengths[order])
        self.symbols = np.zeros(1 << self.bits, np.int32)
        self.symbols[: spans.sum()] = np.repeat(order, spans)
        self.widths = self.lengths[self.symbols].astype(np.int32)

    def encode(self, ids: np.ndarray, n_ids: np.ndarray, every: int) -> tuple[list[bytes], list[np.ndarray]]:
        """Code blocks of ids laid end to end, ``n_ids`` in each.

        Returns per block its bytes and its checkpoints: the bit offset of every ``every``-th id.
        """
        width = self.lengths[ids]
        ends = np.cumsum(width)
        last = np.cumsum(n_ids)
        block_end = np.where(last > 0, ends[last - 1] if len(ends) else 0, 0)
        bits = np.diff(block_end, prepend=0)
        n_bytes = -(-bits // 8)
        begin = np.cumsum(n_bytes) - n_bytes
        at = ends - width + np.repeat(begin * 8 - (block_end - bits), n_ids)
        out = np.zeros(int(n_bytes.sum()) // 4 + 3, np.uint32)
        if len(ids):
            word = at >> 5
            pieces = self.codes[ids] << (64 - width - (at & 31)).astype(np.uint64)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            sums = np.add.reduceat(pieces, first)
            out[word[first]] |= (sums >> np.uint64(32)).astype(np.uint32)
            out[word[first] + 1] |= (sums & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        data = out.astype(">u4").tobytes()
        blocks, checkpoints = [], []
        for b, size, start, n in zip(begin.tolist(), n_bytes.tolist(), (last - n_ids).tolist(), n_ids.tolist(), strict=True):
            blocks.append(data[b : b + size])
            checkpoints.append(at[start : start + n : every] - b * 8)
        return blocks, checkpoints

    def decode(self, blocks: list[bytes], checkpoints: list, n_ids: np.ndarray, every: int) -> np.ndarray:
        """The ids of all blocks, end to end. All checkpoints are decoded side by side."""
        out = np.zeros(int(n_ids.sum()), np.int32)
        if not len(out):
            return out
        data = b"".join(blocks) + b"\0" * 4
        windows = np.ndarray((len(data) - 3,), ">u4", data, strides=(1,))
        sizes = np.fromiter(map(len, blocks), np.int64, len(blocks))
        lanes = np.fromiter(map(len, checkpoints), np.int64, len(blocks))
        number = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = np.concatenate([np.asarray(c, np.int64) for c in checkpoints]) + np.repeat((np.cumsum(sizes) - sizes) * 8, lanes)
        to = np.repeat(np.cumsum(n_ids) - n_ids, lanes) + number * every
        left = np.minimum(np.repeat(n_ids, lanes) - number * every, every)
        order = np.argsort(-left, kind="stable")
        at, to, left = at[order], to[order], left[order]
        active = len(left) - np.searchsorted(left[::-1], np.arange(left[0]), side="right")
        mask = (1 << self.bits) - 1
        for step, n in enumerate(active.tolist()):
            here = at[:n]
            entry = (windows[here >> 3].astype(np.int64) >> (32 - self.bits - (here & 7))) & mask
            out[to[:n] + step] = self.symbols[entry]
            at[:n] += self.widths[entry]
        return out
