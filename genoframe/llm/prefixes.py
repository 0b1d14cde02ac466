"""The prefix tree of chats: which openings are shared, by how many, and what that saves.

Chats with equal turns become one path of turn hashes. The sorted paths are cut
into shards, and each shard writes its part of the tree as balanced parentheses:
one opens where a turn is first seen and closes behind everything that follows
it. The close of every node delimits its subtree, so sums over subtrees are
differences of running totals. Only nodes on the first or last path of a shard
can have more of their subtree elsewhere. These spines form a small tree of their
own, which is solved in the same way with the totals that hang from it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoframe.llm.storage import stored

#: Turns of a shard.
SHARD_TURNS = 1 << 19
#: Parentheses of a block of the range-minimum search.
BLOCK = 32

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_SUMS = ("n_convs", "n_leaves", "saved_tokens")
NOBODY = hashlib.sha256(b"").hexdigest()
_NO_ID = np.iinfo(np.int64).max


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Place of the parenthesis that closes each of ``opens``.

    ``excess`` is the depth after each parenthesis. A node closes at the first place
    behind it where the depth falls below its own. A tree of block minima leads
    there: up until a block further right is low enough, then down to it.
    """
    n_blocks = 1 << max(0, int(np.ceil(np.log2(max(1, -(-len(excess) // BLOCK))))))
    padded = np.full(n_blocks * BLOCK, -1, excess.dtype)
    padded[: len(excess)] = excess
    rows = padded.reshape(-1, BLOCK)
    least = np.empty(2 * n_blocks, excess.dtype)
    least[n_blocks:] = rows.min(axis=1)
    for level in range(n_blocks.bit_length() - 2, -1, -1):
        low = 1 << level
        least[low : 2 * low] = np.minimum(least[2 * low : 4 * low : 2], least[2 * low + 1 : 4 * low : 2])

    closes = np.full(len(opens), -1, np.int64)
    for at in range(0, len(opens), 1 << 16):
        mine = opens[at : at + (1 << 16)]
        own = excess[mine]
        inside = (rows[mine // BLOCK] < own[:, None]) & (np.arange(BLOCK) > (mine % BLOCK)[:, None])
        found = inside.any(axis=1)
        node = mine // BLOCK + n_blocks
        rest = np.flatnonzero(~found)
        climbing = rest
        while len(climbing):
            here = node[climbing]
            right = (here % 2 == 0) & (least[np.minimum(here + 1, len(least) - 1)] < own[climbing])
            node[climbing] = np.where(right, here + 1, here // 2)
            climbing = climbing[~right]
        going = rest[node[rest] < n_blocks]
        while len(going):
            left = 2 * node[going]
            node[going] = left + (least[left] >= own[going])
            going = going[node[going] < n_blocks]
        block = node - n_blocks
        low = rows[block[rest]] < own[rest][:, None]
        closes[at : at + len(mine)] = mine // BLOCK * BLOCK + inside.argmax(axis=1)
        closes[at + rest] = block[rest] * BLOCK + low.argmax(axis=1)
    return closes


class Tree:
    """The prefix tree of sorted paths, in the order in which its nodes open. Node 0 is the root.

    ``keys`` holds the turns of all paths, ``bounds`` where each path begins. Equal
    neighbours share all their nodes.
    """

    def __init__(self, keys: np.ndarray, bounds: np.ndarray):
        sizes = np.diff(bounds)
        n = len(sizes)
        common = np.minimum(sizes[1:], sizes[:-1])
        total = np.concatenate(([0], np.cumsum(common)))
        place = np.arange(total[-1]) - np.repeat(total[:-1], common)
        differs = keys[np.repeat(bounds[:-2], common) + place] != keys[np.repeat(bounds[1:-1], common) + place]
        first = np.append(np.flatnonzero(differs), total[-1])
        #: Turns that each path shares with the one before.
        self.shared = np.concatenate(([0], np.minimum(first[np.searchsorted(first, total[:-1])] - total[:-1], common))).astype(np.int64)
        new = sizes - self.shared
        #: Nodes before each path's own ones.
        self.before = np.cumsum(new) - new + 1
        self.path = np.append(0, np.repeat(np.arange(n), new))
        self.depth = np.append(0, np.arange(new.sum()) - np.repeat(self.before - 1, new) + np.repeat(self.shared, new) + 1)
        #: Where the last turn of each node stands in ``keys``; -1 for the root.
        self.turn = np.append(-1, bounds[self.path[1:]] + self.depth[1:] - 1)
        shut = np.append(sizes[:-1] - self.shared[1:], sizes[-1] + 1)
        moves = np.column_stack((new, shut)).ravel()
        moves[0] += 1
        parens = np.repeat(np.tile(np.array([1, -1], np.int64), n), moves)
        opens = np.flatnonzero(parens > 0)
        closes = find_close(np.cumsum(parens), opens)
        # As many nodes open before a close as its rank among the opening ones.
        rank = np.cumsum(parens > 0)
        self.end = rank[closes]
        #: A node that closes at once has nothing below it.
        self.leaf = closes == opens + 1
        self.by_depth = np.argsort(self.depth, kind="stable")
        self.ranked = self.depth[self.by_depth] * len(self.depth) + self.by_depth
        #: The node above. Mostly the one before; the first new node of a path may hang from a path further up.
        self.parent = np.arange(len(self.depth)) - 1
        heads = np.flatnonzero(self.depth[1:] != self.depth[:-1] + 1) + 1
        self.parent[heads] = self._latest(self.depth[heads] - 1, heads)
        #: The node at which each path ends.
        self.last = self.nodes_at(np.arange(n), sizes)

    def _latest(self, depths: np.ndarray, behind: np.ndarray) -> np.ndarray:
        """The latest node of a depth that opens in front of node ``behind``."""
        return self.by_depth[np.searchsorted(self.ranked, depths * len(self.depth) + behind) - 1]

    def nodes_at(self, paths: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """The node at a depth of a path."""
        return self._latest(depths, np.append(self.before[1:], len(self.depth))[paths])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of ``values`` over every node's subtree, itself included."""
        total = np.concatenate(([0], np.cumsum(values)))
        return total[self.end] - total[:-1]

    def least(self, values: np.ndarray) -> np.ndarray:
        """Least of ``values`` in every node's subtree: children settle before their parents."""
        out = values.copy()
        cuts = np.flatnonzero(np.diff(self.depth[self.by_depth])) + 1
        for level in np.split(self.by_depth, cuts)[:0:-1]:
            np.minimum.at(out, self.parent[level], out[level])
        return out


def _solve(tree: Tree, values: dict[str, np.ndarray], words: np.ndarray, open_nodes: np.ndarray) -> dict[str, np.ndarray]:
    """Columns of every node, from what ends or hangs at each.

    Nodes in ``open_nodes`` have more of their subtree elsewhere: they count neither as
    leaves nor with savings of their own.
    """
    n_convs = tree.sums(values["n_convs"])
    children = values["n_children"] + np.bincount(tree.parent[1:], minlength=len(words))
    own = np.where(open_nodes, 0, (n_convs - 1) * words)
    return {
        "conv_id": tree.least(values["conv_id"]),
        "n_convs": n_convs,
        "n_children": children,
        "n_leaves": tree.sums(values["n_leaves"] + (tree.leaf & (children == 0) & ~open_nodes)),
        "saved_tokens": tree.sums(values["saved_tokens"] + own),
    }


def _at_ends(tree: Tree, paths: pa.Table) -> dict[str, np.ndarray]:
    """What the chats that end at each node bring to it."""
    zeros = np.zeros(len(tree.depth), np.int64)
    ends = {name: zeros.copy() for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    ends["n_convs"][tree.last] = paths["n"].to_numpy()
    ends["conv_id"] = np.full(len(zeros), _NO_ID)
    ends["conv_id"][tree.last] = paths["conv_id"].to_numpy()
    return ends


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column, and where those of each row begin."""
    whole = column.combine_chunks()
    return whole.flatten().to_numpy(), whole.offsets.to_numpy().astype(np.int64) - whole.offsets[0].as_py()


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one shard. Those of its spines, marked by ``side``, come with what hangs from them."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    paths = pa.Table.from_batches(held)
    keys, bounds = _lists(paths["path"])
    words = _lists(paths["words"])[0]
    tree = Tree(keys, bounds)
    n = len(tree.depth)
    words = np.append(words, 0)[tree.turn]
    sides = [tree.nodes_at(np.full(size + 1, row), np.arange(size + 1)) for row, size in ((0, bounds[1]), (len(bounds) - 2, bounds[-1] - bounds[-2]))]
    spine = np.zeros(n, bool)
    spine[np.concatenate(sides)] = True
    ends = _at_ends(tree, paths)
    solved = _solve(tree, ends, words, spine)
    digests = np.full(n, NOBODY, object)
    digests[tree.last] = paths["ends_sha256"].to_pylist()

    # Whole subtrees hang from the spines by their topmost nodes.
    tops = np.flatnonzero(~spine[1:] & spine[tree.parent[1:]]) + 1
    hanging = {name: ends[name].copy() for name in ends}
    for name in _SUMS:
        np.add.at(hanging[name], tree.parent[tops], solved[name][tops])
    np.add.at(hanging["n_children"], tree.parent[tops], 1)
    np.minimum.at(hanging["conv_id"], tree.parent[tops], solved["conv_id"][tops])

    shard = int(paths["shard"][0].as_py())
    place = np.zeros(n, np.int64)
    place[sides[1]], place[sides[0]] = 2 * np.arange(len(sides[1])) + 1, 2 * np.arange(len(sides[0]))

    def rows(nodes: np.ndarray, columns: dict[str, np.ndarray], side: int | None, parent_conv_id: pa.Array, spot: pa.Array) -> pa.RecordBatch:
        turn = tree.turn[nodes]
        return pa.RecordBatch.from_pydict({
            "shard": pa.array(np.full(len(nodes), shard)), "side": pa.array([side] * len(nodes), pa.int32()), "spot": spot,
            "key": pa.array(np.append(keys, 0)[turn]), "words": pa.array(words[nodes]),
            "depth": pa.array(tree.depth[nodes]), "parent_conv_id": parent_conv_id,
            **{name: pa.array(columns[name][nodes]) for name in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")},
            "ends_sha256": pa.array(digests[nodes], pa.string()),
        })

    inner = np.flatnonzero(~spine)
    for at in range(0, len(inner), 1 << 16):
        nodes = inner[at : at + (1 << 16)]
        parent = tree.parent[nodes]
        on_spine = spine[parent]
        yield rows(nodes, solved, None, pa.array(solved["conv_id"][parent], mask=on_spine), pa.array(place[parent], mask=~on_spine))
    for side, nodes in enumerate(sides):
        if side:  # what the first path has said already is not said again
            for name in hanging:
                hanging[name][sides[0]] = _NO_ID if name == "conv_id" else 0
            digests[sides[0]] = NOBODY
        none = pa.nulls(len(nodes), pa.int64())
        yield rows(nodes, hanging, side, none, pa.array(2 * np.arange(len(nodes)) + side))


_SHARD = "shard long, side int, spot long, key long, words long, depth long, parent_conv_id long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _merge_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tree of all spines, in order, with what hangs from them."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    rows = pa.Table.from_batches(held)
    depth = rows["depth"].to_numpy()
    starts = np.flatnonzero(depth == 0)
    turns = depth > 0
    sizes = np.diff(np.append(starts, len(depth))) - 1
    tree = Tree(rows["key"].to_numpy()[turns], np.concatenate(([0], np.cumsum(sizes))))
    node = tree.nodes_at(np.repeat(np.arange(len(sizes)), sizes + 1), depth)
    n = len(tree.depth)
    values = {name: np.zeros(n, np.int64) for name in (*_SUMS, "n_children")}
    for name, total in values.items():
        np.add.at(total, node, rows[name].to_numpy())
    values["conv_id"] = np.full(n, _NO_ID)
    np.minimum.at(values["conv_id"], node, rows["conv_id"].to_numpy())
    words = np.zeros(n, np.int64)
    words[node] = rows["words"].to_numpy()
    solved = _solve(tree, values, words, np.zeros(n, bool))
    digests = np.full(n, NOBODY, object)
    said = rows["ends_sha256"].to_numpy(zero_copy_only=False)
    some = said != NOBODY
    digests[node[some]] = said[some]
    # Every spine row learns its node; the first of each node stands for it in the result.
    first = np.zeros(len(node), bool)
    first[np.unique(node, return_index=True)[1]] = True
    parent = tree.parent[node]
    yield pa.RecordBatch.from_pydict({
        "shard": rows["shard"].combine_chunks(), "spot": rows["spot"].combine_chunks(), "first": pa.array(first),
        "conv_id": pa.array(solved["conv_id"][node]), "depth": pa.array(depth),
        "parent_conv_id": pa.array(solved["conv_id"][parent], mask=parent < 0),
        **{name: pa.array(solved[name][node]) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")},
        "ends_sha256": pa.array(digests[node], pa.string()),
    })


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the conv_ids of each group of equal chats, from rows sorted by group and conv_id."""
    group, digest, first, n = None, None, 0, 0
    done: list[tuple] = []
    for batch in batches:
        for key, conv_id in zip(batch.column("same").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
            if digest is None or key != group:
                if digest is not None:
                    done.append((first, n, digest.hexdigest()))
                group, digest, first, n = key, hashlib.sha256(str(conv_id).encode()), conv_id, 1
            else:
                digest.update(b",%d" % conv_id)
                n += 1
        yield _groups(done)
        done = []
    if digest is not None:
        yield _groups([(first, n, digest.hexdigest())])


def _groups(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64(), "n": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each chat as ``conv_id``, ``path`` (a hash of every turn's role and text) and ``words`` of every turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    key: Column = F.xxhash64(role, F.lit("\x00"), text)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")
    # Null turns come first, and equal turns in the order of their hashes.
    step = F.struct(F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), key.alias("key"), words)
    lists = turns.select("conv_id", step.alias("step")).groupBy("conv_id").agg(F.array_sort(F.collect_list("step")).alias("steps"))
    if conversations is not None:
        lists = conversations.select("conv_id").distinct().join(lists, "conv_id", "left")
    none = F.array().cast("array<long>")
    return lists.select("conv_id", *[F.coalesce(F.col("steps")[field], none).alias(name) for field, name in (("key", "path"), ("words", "words"))])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct opening of the chats in ``turns`` (conv_id, turn, role, text).

    One row per node: the smallest ``conv_id`` among its members, ``depth`` in turns,
    ``parent_conv_id`` (null for the root), ``n_convs`` that begin with it,
    ``n_children``, ``n_leaves`` below it or itself, ``saved_tokens`` (words that are
    stored once instead of for each chat, over its subtree) and ``ends_sha256``, a
    digest of the members that end there. ``conversations`` names further chats, which
    may have no turns; these end at the root. Null roles and texts count as empty.
    Without any chat there is only the root, with null ``conv_id`` and no members.
    """
    chats = stored(conversation_paths(turns, conversations), "paths")
    same = F.xxhash64("path", F.size("path"))
    order = chats.select(same.alias("same"), "conv_id").repartition("same").sortWithinPartitions("same", "conv_id")
    members = order.mapInArrow(_members, "conv_id long, n long, ends_sha256 string")
    distinct = stored(members.join(chats, "conv_id"), "paths")
    total = distinct.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    sorted_paths = distinct.repartitionByRange(max(1, -(-total // shard_turns)), "path").sortWithinPartitions("path")
    nodes = stored(sorted_paths.withColumn("shard", F.spark_partition_id().cast("long")).mapInArrow(_shard_nodes, _SHARD), "nodes")
    spines = nodes.where("side IS NOT NULL").repartition(1).sortWithinPartitions("shard", "side", "depth")
    merged = stored(
        spines.mapInArrow(_merge_spines, "shard long, spot long, first boolean, " + NODE), "spines"
    )
    names = [field.split()[0] for field in NODE.split(", ")]
    parents = merged.select("shard", "spot", F.col("conv_id").alias("spine_conv_id"))
    inner = nodes.where("side IS NULL").join(parents, ["shard", "spot"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "spine_conv_id"))
    found = inner.select(names).union(merged.where("first").select(names))
    if total:
        return found
    return turns.sparkSession.createDataFrame([(None, 0, None, 0, 0, 1, 0, NOBODY)], NODE)
