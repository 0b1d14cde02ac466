"""Byte-level BPE: texts to token ids, and token ids back to bytes.

Where tokens may not join is settled for whole blocks of texts at once. Every
character gets a class, and every class is a function from the state of the
piece before it to the state after it. Such functions can be composed in any
grouping, so a block is cut into rows that are composed side by side, then the
rows are chained, and a last sweep marks where pieces begin. No regular
expression runs. The distinct pieces of a block that are not in the worker's
small cache are merged side by side, one pair of each at a time.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from genoframe.llm.bytetext import Block, blocks

#: Distinct pieces that a worker remembers.
CACHED_PIECES = 1 << 17
#: Tokens that are decoded at once.
RUN_TOKENS = 1 << 18
#: Longer pieces are merged one by one and not remembered.
LONG_PIECE = 64
#: Characters of a row of the scan.
ROW = 128
#: Above every rank.
NO_RANK = np.int64(1 << 30)

# Classes of characters. White space is "last" in front of anything else; a quote is
# told apart by how many letters of a contraction follow it.
WHITE, LAST_SPACE, LAST_WHITE, LETTER, DIGIT, MARK, QUOTE_1, QUOTE_2 = range(8)
# States: what the current piece is, or how many letters it still takes.
DONE, BLANK, JOINING, LETTERS, DIGITS, MARKS, ONE_MORE, TWO_MORE = range(8)
N = 8

#: Characters that count as white space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: What follows the quote of a contraction, by its number of letters.
ENDINGS_1 = "stmd"
ENDINGS_2 = ("re", "ve", "ll")


def _machine() -> tuple[np.ndarray, np.ndarray]:
    """The state after each (class, state), and whether a piece begins there.

    The second half of the classes is for the first character of a text, which
    always begins a piece.
    """
    after = np.empty((2 * N, N), np.uint8)
    begins = np.ones((2 * N, N), bool)
    fresh = {WHITE: BLANK, LAST_SPACE: JOINING, LAST_WHITE: DONE, LETTER: LETTERS, DIGIT: DIGITS, MARK: MARKS, QUOTE_1: ONE_MORE, QUOTE_2: TWO_MORE}
    for kind, state in fresh.items():
        after[[kind, kind + N]] = state
    going_on = [(WHITE, BLANK, BLANK), (LETTER, ONE_MORE, DONE), (LETTER, TWO_MORE, ONE_MORE)]
    for kind, run in ((LETTER, LETTERS), (DIGIT, DIGITS), (MARK, MARKS), (QUOTE_1, MARKS), (QUOTE_2, MARKS)):
        going_on += [(kind, run, run), (kind, JOINING, run)]
    for kind, state, then in going_on:
        after[kind, state], begins[kind, state] = then, False
    return after.ravel(), begins.ravel()


AFTER, BEGINS = _machine()


@cache
def character_classes() -> np.ndarray:
    """WHITE, LETTER, DIGIT or MARK for every code point."""
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], MARK) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = WHITE
    return table


def code_points(data: np.ndarray, leads: np.ndarray) -> np.ndarray:
    """Characters of UTF-8 text, where ``leads`` are the places of their first bytes."""
    first = data[leads].astype(np.uint32)
    wide = np.flatnonzero(first >= 0x80)
    if len(wide):
        at = leads[wide]
        padded = np.concatenate((data, np.zeros(3, np.uint8)))
        one, two, three = (padded[at + k].astype(np.uint32) & 0x3F for k in (1, 2, 3))
        head = first[wide]
        first[wide] = np.select(
            [head < 0xE0, head < 0xF0],
            [(head & 0x1F) << 6 | one, (head & 0x0F) << 12 | one << 6 | two],
            (head & 0x07) << 18 | one << 12 | two << 6 | three,
        )
    return np.minimum(first, 0x10FFFF)


def _classes(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Class of each character; ``firsts`` are the first characters of the texts."""
    kinds = character_classes()[points]
    last = np.zeros(len(points) + 2, bool)
    last[firsts] = True
    last[len(points) :] = True
    last = last[1:]  # nothing follows the last character of a text
    white = np.flatnonzero((kinds == WHITE) & ~last[:-1])
    white = white[kinds[white + 1] != WHITE]
    quotes = np.flatnonzero((points == ord("'")) & ~last[:-1])
    follows = points[quotes + 1]
    one = quotes[np.isin(follows, [ord(c) for c in ENDINGS_1])]
    quotes = quotes[~last[quotes + 1]]
    two = [quotes[(points[quotes + 1] == ord(a)) & (points[quotes + 2] == ord(b))] for a, b in ENDINGS_2]
    kinds[white] = np.where(points[white] == 0x20, LAST_SPACE, LAST_WHITE)
    kinds[one] = QUOTE_1
    kinds[np.concatenate(two)] = QUOTE_2
    kinds[firsts] += N
    return kinds


def piece_begins(kinds: np.ndarray) -> np.ndarray:
    """Where a piece begins, by scanning the functions of the classes."""
    rows = -(-len(kinds) // ROW)
    columns = np.zeros(rows * ROW, np.intp)
    columns[: len(kinds)] = kinds
    columns = np.ascontiguousarray(columns.reshape(rows, ROW).T) * N
    # What each row makes of every state that it may start in.
    whole = np.tile(np.arange(N, dtype=np.uint8), (rows, 1))
    for column in columns:
        whole = AFTER[column[:, None] + whole]
    step = 1
    while step < rows:
        whole[step:] = np.take_along_axis(whole[step:], whole[:-step].astype(np.intp), 1)
        step *= 2
    state = np.concatenate(([DONE], whole[:-1, DONE])).astype(np.uint8)
    begins = np.empty(columns.shape, bool)
    for column, out in zip(columns, begins, strict=True):
        at = column + state
        out[:] = BEGINS[at]
        state = AFTER[at]
    return begins.T.ravel()[: len(kinds)]


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: neighbours of the lowest rank merge first, from the left."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    open_pairs = [(ranks[pair], i, i + 1, i + 2) for i in range(n - 1) if (pair := piece[i : i + 2]) in ranks]
    heapq.heapify(open_pairs)
    while open_pairs:
        _, start, middle, end = heapq.heappop(open_pairs)
        if after[start] != middle or after[middle] != end:
            continue  # one of the two has merged with another neighbour
        after[start], after[middle] = end, -1
        pairs = [(before[start], start, end)] if start else []
        if end < n:
            before[end] = start
            pairs.append((start, end, after[end]))
        for low, cut, high in pairs:
            if (rank := ranks.get(piece[low:high])) is not None:
                heapq.heappush(open_pairs, (rank, low, cut, high))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


class Vocabulary:
    """A rank file: byte strings and their ids."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(token) for token in tokens], np.int64)
        self.places = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        # A token may come from any two tokens that it is made of.
        joins = [
            (self.ranks[token[:cut]] << 32 | self.ranks[token[cut:]], rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        ]
        self.pairs, self.joined = (np.array(column, np.int64) for column in zip(*sorted(joins), strict=True))
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        whole = Block(0, self.bytes, np.array([0, len(self.bytes)])).hashes(self.places, self.places + self.sizes)
        self.whole = dict(zip(whole.tolist(), ([rank] for rank in range(len(tokens))), strict=True))
        self.known: dict[int, list[int]] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of what each pair of tokens makes, or NO_RANK."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.joined[at], NO_RANK)

    def merge(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> list[list[int]]:
        """Ids of many pieces of ``data``. Each round merges the first pair of lowest rank of every piece."""
        sizes = ends - begins
        heads = np.cumsum(sizes) - sizes
        ids = self.byte_ids[data[np.repeat(begins - heads, sizes) + np.arange(sizes.sum())]]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        out: list[list[int]] = [[]] * len(sizes)
        ranks = np.full(len(ids), NO_RANK)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        ranks[inner] = self._rank(ids[inner], ids[inner + 1])
        while len(ids):
            heads = np.flatnonzero(np.diff(owner, prepend=-1))
            least = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), heads)
            ready = least >> 32 == NO_RANK
            if ready.any():
                counts = np.diff(np.append(heads, len(ids)))
                flat = ids[np.repeat(ready, counts)].tolist()
                low = 0
                for piece, n in zip(owner[heads[ready]].tolist(), counts[ready].tolist(), strict=True):
                    out[piece] = flat[low : low + n]
                    low += n
            at = least[~ready] & 0xFFFFFFFF
            ids[at] = ranks[at]
            keep = np.repeat(~ready, np.diff(np.append(heads, len(ids))))
            keep[at + 1] = False
            places = np.cumsum(keep) - 1
            ids, owner, ranks, at = ids[keep], owner[keep], ranks[keep], places[at]
            # Only the pairs on both sides of a merged token are new.
            for pair in (at[at > 0] - 1, at):
                inside = pair + 1 < len(ids)
                pair = pair[inside]
                same = owner[pair] == owner[np.minimum(pair + 1, len(ids) - 1)]
                ranks[pair[same]] = self._rank(ids[pair[same]], ids[pair[same] + 1])
                ranks[pair[~same]] = NO_RANK
            if len(ids):
                ranks[-1] = NO_RANK
        return out

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, and where those of each text begin."""
        if not len(block.data):
            return np.zeros(0, np.int32), np.zeros(block.n_texts + 1, np.int64)
        lead = (block.data & 0xC0) != 0x80
        lead[block.bounds[:-1][np.diff(block.bounds) > 0]] = True
        leads = np.flatnonzero(lead)
        firsts = np.searchsorted(leads, np.unique(block.bounds[:-1][np.diff(block.bounds) > 0]))
        begins = leads[piece_begins(_classes(code_points(block.data, leads), firsts))]
        ends = np.append(begins[1:], len(block.data))
        hashes, sample, which = np.unique(block.hashes(begins, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        pieces = [self.known.get(key) or self.whole.get(key) for key in hashes.tolist()]
        missing = np.array([i for i, ids in enumerate(pieces) if ids is None], np.int64)
        low, high = begins[sample[missing]], ends[sample[missing]]
        short = high - low < LONG_PIECE
        for i, ids in zip(missing[short].tolist(), self.merge(block.data, low[short], high[short]), strict=True):
            pieces[i] = self.known[int(hashes[i])] = ids
        for i, a, b in zip(missing[~short].tolist(), low[~short].tolist(), high[~short].tolist(), strict=True):
            pieces[i] = merge_pairs(block.data[a:b].tobytes(), self.ranks)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = np.fromiter(itertools.chain.from_iterable(pieces), np.int32, int(sizes.sum()))
        starts, counts = (np.cumsum(sizes) - sizes)[which], sizes[which]
        total = np.concatenate(([0], np.cumsum(counts)))
        ids = flat[np.repeat(starts - total[:-1], counts) + np.arange(total[-1])]
        return ids, total[np.searchsorted(begins, block.bounds)]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Bytes of tokens, where ``ends`` are the places at which the bytes of each end."""
        sizes = self.sizes[ids]
        return self.bytes[np.repeat(self.places[ids] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


@cache
def vocabulary(rank_file: str) -> Vocabulary:
    """The vocabulary of this worker process, kept from batch to batch."""
    return Vocabulary(rank_file)


def encode_texts(documents: DataFrame, rank_file: str) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``ids`` and ``ends``.

    ``ends`` holds the place in the text's bytes where each token ends, so any run
    of tokens can be traced to its bytes. A null text counts as empty and has no
    tokens. Repeated rows stay. No text is cut, whatever its length.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(rank_file)
        for batch in batches:
            doc_id = batch.column("doc_id").cast(pa.int64())
            for block in blocks(batch.column("text")):
                ids, bounds = words.encode(block)
                total = np.concatenate(([0], np.cumsum(words.sizes[ids])))
                ends = total[1:] - np.repeat(total[bounds[:-1]], np.diff(bounds))
                lists = [pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(x.astype(np.int32))) for x in (ids, ends)]
                yield pa.RecordBatch.from_arrays([doc_id.slice(block.first, block.n_texts), *lists], names=["doc_id", "ids", "ends"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, ends array<int>")


def _token_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with at most ``RUN_TOKENS`` tokens, or a single row."""
    before = batch.column("ids").offsets.to_numpy()
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(before, before[first] + RUN_TOKENS, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def decode_texts(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Bytes of every row of :func:`encode_texts`: its columns and ``decoded``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(rank_file)
        for batch in itertools.chain.from_iterable(map(_token_runs, batches)):
            ids, ends = batch.column("ids"), batch.column("ends").flatten().to_numpy()
            bounds = ids.offsets.to_numpy().astype(np.int64) - ids.offsets[0].as_py()
            sizes = np.diff(np.concatenate(([0], np.append(ends, 0)[np.maximum(bounds[1:] - 1, 0)] * (np.diff(bounds) > 0))).cumsum())
            before = np.cumsum(sizes) - sizes
            data = words.decode(ids.flatten().to_numpy(), ends + np.repeat(before, np.diff(bounds)))
            offsets = np.append(before, len(data)).astype(np.int64)
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.binary())], names=["doc_id", "ids", "ends", "decoded"])

    return encoded.mapInArrow(decode, "doc_id long, ids array<int>, ends array<int>, decoded binary")
