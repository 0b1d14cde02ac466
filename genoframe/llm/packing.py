"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised in one pass that keeps only the length and checksum of
each piece. The pieces are dealt to groups of about ``GROUP_PIECES`` by a hash,
and each group is packed on its own: best fit first, then a local search that
moves and exchanges pieces between bins with room, always making fuller bins
fuller, until bins empty. A group wastes less than about one sequence, so many
groups cost next to nothing and no task ever sees the whole corpus.
"""

from __future__ import annotations

import base64
import itertools
import json
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.llm.bytetext import Block, blocks, map_batches

SEQUENCE_TOKENS = 2048
#: The token that ends every document.
END_ID = 0
GROUP_PIECES = 10_000
#: Places in the word cache that each worker keeps.
CACHED_WORDS = 1 << 18

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BYTES = np.arange(256)
_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)) | ((_BYTES >= 0x1C) & (_BYTES <= 0x1F))
_LETTER = ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
_STOP = (_BYTES == 0x2E) | (_BYTES == 0x2C)


class Encoder:
    """Token ids of texts, from a cache of their words.

    The split pattern never joins text across a single space in front of a word,
    across a single line feed, or from a letter to a stop or comma. Texts are cut
    there, and the ids of each cut piece are looked up by its hash in arrays of a
    fixed size, or worked out once per block. So the cost follows the number of
    distinct words rather than the length of the corpus.

    Special tokens, written out in a text, count as such. They are read from the
    tokenizer's description, the ``.json`` file beside the ranks.
    """

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        description = os.path.splitext(rank_file)[0] + ".json"
        special = {}
        if os.path.exists(description):
            with open(description, encoding="utf-8") as file:
                special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"] if token["special"]}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.keys = np.zeros(CACHED_WORDS, np.uint64)
        self.starts = np.zeros(CACHED_WORDS, np.int64)
        self.sizes = np.zeros(CACHED_WORDS, np.int64)
        self.ids = np.zeros(4 * CACHED_WORDS, np.uint32)
        self.used = 0

    def _store(self, ids: list[int]) -> int:
        """Append ids and return where they begin."""
        start, self.used = self.used, self.used + len(ids)
        if self.used > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)))
        self.ids[start : self.used] = ids
        return start

    def _cuts(self, block: Block) -> np.ndarray:
        """Where the pieces of a block begin."""
        data, n = block.data, len(block.data)
        before = np.concatenate((np.zeros(3, np.uint8), data))
        one, two, three = before[2 : n + 2], before[1 : n + 1], before[:n]
        after = np.concatenate((data[1:], np.zeros(1, np.uint8)))
        space = data == 0x20
        feed = (data == 0x0A) & ~_SPACE[one] & ~_SPACE[after]
        cut = space | feed | (_STOP[data] & _LETTER[one])
        cut[1:] |= feed[:-1]
        # A space after other white space joins it, so such a text stays whole. Beyond ASCII any
        # character of a range that holds white space counts.
        joined = space & (_SPACE[one] | ((one >= 0x80) & ((two == 0xC2) | ((three >= 0xE1) & (three <= 0xE3)))))
        for i in np.unique(np.searchsorted(block.bounds, np.flatnonzero(joined), "right") - 1):
            cut[block.bounds[i] : block.bounds[i + 1]] = False
        cut = np.concatenate((cut, [False]))
        cut[block.bounds] = True
        return np.flatnonzero(cut[:-1])

    def __call__(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, and where those of each text begin."""
        if self.used > 4 * CACHED_WORDS:
            self.keys[:] = 0
            self.used = 0
        begins = self._cuts(block)
        ends = np.concatenate((begins[1:], [len(block.data)]))
        hashes = block.hashes(begins, ends)
        slots = (hashes % np.uint64(CACHED_WORDS)).astype(np.int64)
        starts, sizes = self.starts[slots], self.sizes[slots]
        missing = np.flatnonzero(self.keys[slots] != hashes)
        _, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
        raw = block.data.tobytes()
        encoded = [
            self.encoding.encode(raw[a:b].decode("utf-8", "replace"), allowed_special="all")
            for a, b in zip(begins[missing[first]].tolist(), ends[missing[first]].tolist(), strict=True)
        ]
        new_starts = np.array([self._store(ids) for ids in encoded], np.int64)
        new_sizes = np.array([len(ids) for ids in encoded], np.int64)
        if len(missing):
            starts[missing], sizes[missing] = new_starts[which], new_sizes[which]
            # Where two new words share a slot, one of them gets it: key and values go together.
            own = np.unique(slots[missing[first]], return_index=True)[1]
            at = slots[missing[first]][own]
            self.keys[at], self.starts[at], self.sizes[at] = hashes[missing[first]][own], new_starts[own], new_sizes[own]
        total = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(starts - total[:-1], sizes) + np.arange(total[-1])]
        return ids.astype("<u4", copy=False), total[np.searchsorted(begins, block.bounds)]


@cache
def encoder(rank_file: str) -> Encoder:
    """The encoder of this worker process, kept from batch to batch."""
    return Encoder(rank_file)


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of every document: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is its text's ids and ``END_ID``. One longer than ``capacity`` is
    cut so that every piece but the first is full. Null text counts as empty.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows: list[tuple] = []
        row = 0
        for block in blocks(batch.column("text")):
            ids, bounds = encoder(tokenizer)(block)
            for low, high in itertools.pairwise(bounds.tolist()):
                total = high - low + 1
                start, stop, piece = 0, (total - 1) % capacity + 1, 0
                while start < total:
                    crc = zlib.crc32(ids[low + start : min(low + stop, high)])
                    rows.append((row, piece, start, stop - start, zlib.crc32(end, crc) if stop == total else crc))
                    start, stop, piece = stop, stop + capacity, piece + 1
                row += 1
        row_of, piece, start, length, crc = (np.array(x, np.int64) for x in zip(*rows, strict=True))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()).take(pa.array(row_of)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
            names=["doc_id", "piece", "start", "length", "ids_crc32"],
        )

    return map_batches(documents.select("doc_id", "text"), work, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest items first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if some bin has room r
    for item in np.argsort(-np.asarray(lengths), kind="stable").tolist():
        size = lengths[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        if left := room - size:
            by_room[left].append(at)
            rooms |= 1 << left
    return bins


def _offers(sizes: list[int], capacity: int) -> tuple[np.ndarray, dict[int, tuple[int, ...]]]:
    """What a bin can give away, one item or two: the largest total up to each size, and the item sizes of each total."""
    few = [size for size, n in Counter(sizes).items() for _ in range(min(n, 2))]
    offers = {a + b: (a, b) for a, b in itertools.combinations(few, 2)} | {size: (size,) for size in few}
    largest = np.zeros(capacity + 1, np.int64)
    totals = np.fromiter(offers, np.int64)
    largest[totals] = totals
    return np.maximum.accumulate(largest), offers


def pack(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into few bins: best fit, then local search.

    A bin gives one item or two to another, for none or one in return, where that
    raises the sum of squared fills. The emptiest bins give first. The search ends at
    the fewest possible bins, or when no bin has such an exchange left.
    """
    bins = best_fit(lengths, capacity)
    fewest = -(-sum(lengths) // capacity)
    if len(bins) <= fewest:
        return bins
    n = len(lengths)
    # Each bin also has an item of size 0, to give in return for nothing.
    sizes = np.concatenate((np.asarray(lengths, np.int64), np.zeros(len(bins), np.int64)))
    where = np.concatenate((np.zeros(n, np.int64), np.arange(len(bins))))
    for number, items in enumerate(bins):
        where[items] = number
    fills = np.bincount(where, sizes, len(bins)).astype(np.int64)
    used, changed = len(bins), True
    while changed and used > fewest:
        changed = False
        for poor in np.argsort(fills, kind="stable").tolist():
            while used > fewest and 0 < fills[poor] < capacity:
                largest, offers = _offers([lengths[i] for i in bins[poor]], capacity)
                open_items = np.flatnonzero(((fills < capacity) & (fills > 0))[where])
                owner, size = where[open_items], sizes[open_items]
                more = largest[size + capacity - fills[owner]] - size
                gain = np.where((more > 0) & (owner != poor), more * (fills[owner] - fills[poor] + more), 0)
                best = int(np.argmax(gain))
                if gain[best] <= 0:
                    break
                changed = True
                item, other = int(open_items[best]), int(owner[best])
                for wanted in offers[int(size[best] + more[best])]:
                    given = next(i for i in bins[poor] if lengths[i] == wanted)
                    bins[poor].remove(given)
                    bins[other].append(given)
                    where[given] = other
                if item < n:
                    bins[other].remove(item)
                    bins[poor].append(item)
                    where[item] = poor
                fills[other] += more[best]
                fills[poor] -= more[best]
                used -= not bins[poor]
    return [items for items in bins if items]


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns the pieces of :func:`token_pieces` with ``sequence_id`` and
    ``offset``, their place in it. The pieces of a sequence follow each other
    without gaps. Repeated rows are packed like any others; no documents give
    no sequences.
    """
    # A token has at least one byte, so this is no fewer than there are pieces.
    most = documents.agg(F.sum(1 + F.coalesce(F.octet_length("text"), F.lit(0)) / capacity)).first()[0] or 0
    groups = max(1, round(most / GROUP_PIECES))
    pieces = token_pieces(documents, tokenizer, capacity)
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        lengths = rows.length.tolist()
        sequence, offset = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
        for number, items in enumerate(pack(lengths, capacity)):
            at = 0
            for item in items:
                sequence[item], offset[item] = number, at
                at += lengths[item]
        rows["sequence_id"] = rows.pop("pack_group") * 2**32 + sequence
        rows["offset"] = offset
        return rows

    return (
        pieces.withColumn("pack_group", group)
        .groupBy("pack_group")
        .applyInPandas(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    )
