"""The trie of conversations that begin alike, built from sorted neighbours.

A conversation is a path of turn digests. Sorted by path, conversations that share their first turns
stand together, and each pair of neighbours is an edge as deep as the turns they share. Taking the
edges from the deepest up, union-find joins neighbours into components: those of one depth are the
nodes of that depth, and where components merge, the trie branches.

Tasks hold runs of the sorted conversations and build a forest for each. Only the nodes along a run's
first and last path can go on in another run. They are contracted to two paths that carry the counts
of all that hangs from them; these are sorted and joined again, until one run is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.storage import stored

#: Bytes of a turn's digest.
DIGEST = 16
#: A run holds at least so many turns, and so many paths, if its task has them.
RUN_TURNS, RUN_PATHS = 1 << 19, 100
NO_ENDS = hashlib.sha256(b"").hexdigest()
NONE = np.iinfo(np.int64).max

#: Counts of what hangs from a contracted path: at which depth, and how much.
PARTS = ["at", "members", "lowest", "children", "leaves", "saved"]
NODE = ["depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
SCHEMA = ", ".join([
    *(f"{c} long" for c in NODE), "parent_conv_id long", "ends_sha256 string", "key binary", "parent_key binary",
    "path binary", "sizes array<int>", *(f"{c} array<long>" for c in PARTS), "ids string",
])


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row for each conv_id with its turns, an array of (role, text), from one row for each turn.

    Turns are in order of `turn`, null first, and where that is equal by role and text. A null
    role or text becomes empty.
    """
    turn = F.struct("turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    ordered = F.array_sort(F.collect_list(turn))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


class Run:
    """Neighbouring paths in sorted order, and the counts that each brings along."""

    def __init__(self, batch: pa.Table):
        self.path, self.sizes = batch["path"].to_pylist(), _flat(batch["sizes"])
        self.depth = np.fromiter(map(len, self.path), np.int64, len(self.path)) // DIGEST
        self.start = np.cumsum(self.depth) - self.depth
        self.ids = batch["conv_id"].to_numpy() if "conv_id" in batch.column_names else None
        if self.ids is None:
            owner = np.repeat(np.arange(len(self.path)), [len(x) for x in batch["at"]])
            self.parts = np.stack([owner, *(_flat(batch[c]) for c in PARTS)])
        else:
            none = np.zeros_like(self.ids)
            self.parts = np.stack([np.arange(len(self.ids)), self.depth, none + 1, self.ids, none, none, none])
        self.parts = self.parts[:, np.argsort(self.parts[1], kind="stable")]

    def shared(self) -> np.ndarray:
        """How many turns each path shares with the one before it; -1 for the first."""
        turns = np.frombuffer(b"".join(self.path), np.uint64).reshape(-1, 2)
        shared, row, depth = np.zeros(len(self.path), np.int64), np.arange(1, len(self.path)), 0
        while len(row):
            row = row[np.minimum(self.depth[row], self.depth[row - 1]) > depth]
            row = row[(turns[self.start[row] + depth] == turns[self.start[row - 1] + depth]).all(axis=1)]
            depth += 1
            shared[row] = depth
        shared[0] = -1
        return shared

    def key(self, row: int, depth: int) -> bytes:
        """What names the node at the given depth of a path."""
        return hashlib.md5(self.path[row][: DIGEST * depth]).digest()


def _flat(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def _rows(many: int, **columns) -> pa.RecordBatch:
    """A batch of `SCHEMA` with nulls in the columns that are not given."""
    kinds = {"ends_sha256": pa.string(), "key": pa.binary(), "parent_key": pa.binary(), "path": pa.binary(), "sizes": pa.list_(pa.int32()), "ids": pa.string(), **{c: pa.list_(pa.int64()) for c in PARTS}}
    names = [c.split(" ")[0] for c in SCHEMA.split(", ")]
    return pa.record_batch([pa.array(columns[c], kinds.get(c, pa.int64())) if c in columns else pa.nulls(many, kinds.get(c, pa.int64())) for c in names], names=names)


def join_run(run: Run, last: bool) -> Iterator[pa.RecordBatch]:
    """The finished nodes of a run, the ids that end at unfinished ones, and the contracted paths.

    With `last` there are no other runs, so every node is finished.
    """
    many, shared = len(run.path), run.shared()
    first = np.arange(many)  # leads each path to the first one of its component
    edges, ending = np.argsort(shared, kind="stable"), np.argsort(run.depth, kind="stable")
    edge_depth, end_depth = shared[edges], run.depth[ending]
    contracted = {0: [], many - 1: []}

    def find(row: np.ndarray) -> np.ndarray:
        while len(row) and (first[first[row]] != first[row]).any():
            first[row] = first[first[row]]
        return first[row]

    def of_depth(order: np.ndarray, by: np.ndarray, depth: int) -> np.ndarray:
        return order[np.searchsorted(by, depth) : np.searchsorted(by, depth, "right")]

    nodes, above = [], []
    row, done = np.empty(0, np.int64), np.empty(0, bool)  # components one level deeper, and whether they are finished
    value = np.empty((4, 0), np.int64)  # their members, lowest, leaves and saved
    for depth in range(int(run.depth.max()), -1, -1):
        merged = of_depth(edges, edge_depth, depth)
        first[merged] = merged - 1
        find(merged)
        ends = np.sort(of_depth(ending, end_depth, depth))
        root = np.unique(np.concatenate([find(row), find(ends)]))
        child = np.searchsorted(root, find(row))
        part = run.parts[:, np.searchsorted(run.parts[1], depth) : np.searchsorted(run.parts[1], depth, "right")]
        into = np.searchsorted(root, find(part[0]))

        total = np.zeros((5, len(root)), np.int64)  # members, lowest, children, leaves, saved
        total[1] = NONE
        for to, given in ((into, part[2:]), (child[done], np.insert(value[:, done], 2, 1, axis=0))):
            np.minimum.at(total[1], to, given[1])
            for k in (0, 2, 3, 4):
                np.add.at(total[k], to, given[k])

        finished = np.full(len(root), last)
        if not last:
            finished[:] = (root != 0) & (root != (find(np.array([many - 1]))[0] if run.depth[-1] >= depth else -1))
            for r in np.flatnonzero(~finished):
                contracted[0 if root[r] == 0 else many - 1].append([depth, *total[:, r]])
        # Now the parents of the level below are known.
        keys = {r: run.key(root[r], depth) for r in np.flatnonzero(~finished)}
        of = child[done]
        above.append((np.where(finished[of], total[1][of], NONE), [keys.get(r) for r in of.tolist()] if keys else [None] * len(of)))

        total[3] = np.where(total[2] == 0, 1, total[3])
        size = run.sizes[run.start[root] + depth - 1] if depth else np.zeros(len(root), np.int64)
        total[4] += (total[0] - 1) * size
        digests = [NO_ENDS] * len(root)
        if run.ids is not None and len(ends):
            where = np.searchsorted(root, first[ends])
            cuts = np.flatnonzero(np.diff(where, prepend=-1, append=len(root)))
            for a, b in zip(cuts, cuts[1:]):
                r, ids = int(where[a]), ",".join(map(str, run.ids[ends[a:b]].tolist()))
                if finished[r]:
                    digests[r] = hashlib.sha256(ids.encode()).hexdigest()
                else:
                    yield _rows(1, conv_id=[run.ids[ends[a]]], key=[keys[r]], ids=[ids])
        own = np.flatnonzero(finished)
        node_keys = [None] * len(own) if run.ids is not None else [run.key(r, depth) for r in root[own].tolist()]
        nodes.append((np.full(len(own), depth), total[:, own], [digests[r] for r in own], node_keys))
        row, done, value = root, finished, total[[0, 1, 3, 4]]

    above = above[1:] + [(np.full(len(nodes[-1][3]), NONE), [None] * len(nodes[-1][3]))]
    members, lowest, children, leaves, saved = np.concatenate([n[1] for n in nodes], axis=1)
    parent = np.concatenate([a for a, _ in above])
    yield _rows(
        len(members), depth=np.concatenate([n[0] for n in nodes]), conv_id=lowest, n_convs=members, n_children=children, n_leaves=leaves, saved_tokens=saved,
        parent_conv_id=pa.array(parent, mask=parent == NONE), parent_key=[k for _, keys in above for k in keys],
        ends_sha256=[x for n in nodes for x in n[2]], key=[x for n in nodes for x in n[3]],
    )
    for r, parts in contracted.items():
        if parts:
            size = run.sizes[run.start[r] : run.start[r] + run.depth[r]]
            yield _rows(1, path=[run.path[r]], sizes=[size], **{c: [x] for c, x in zip(PARTS, np.array(parts).T)})


def join_runs(paths: DataFrame, run_turns: int, run_paths: int, last: bool = False) -> DataFrame:
    """Join the runs that the tasks of sorted `paths` hold. With `last`, all paths are one run."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns, rows = [], 0, 0
        for batch in batches:
            held.append(batch)
            turns, rows = turns + len(batch["sizes"].flatten()), rows + batch.num_rows
            if not last and turns >= run_turns and rows >= run_paths:
                yield from join_run(Run(pa.Table.from_batches(held)), last)
                held, turns, rows = [], 0, 0
        if rows:
            yield from join_run(Run(pa.Table.from_batches(held)), last)

    return paths.mapInArrow(join, SCHEMA)


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """(key, ends_sha256) from parts of lists of ids, in the order of their first id.

    A digest can only be taken in order, so one task reads all of a node's ids; it keeps none.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            for next_key, ids in zip(batch["key"].to_pylist(), batch["ids"]):
                if next_key == key:
                    state.update(b",")
                else:
                    if state:
                        yield pa.record_batch([pa.array([key]), pa.array([state.hexdigest()])], names=["key", "ends_sha256"])
                    key, state = next_key, hashlib.sha256()
                state.update(ids.as_py().encode())
        if state:
            yield pa.record_batch([pa.array([key]), pa.array([state.hexdigest()])], names=["key", "ends_sha256"])

    return ends.repartition("key").sortWithinPartitions("key", "conv_id").select("key", "ids").mapInArrow(digest, "key binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame, run_turns: int = RUN_TURNS, run_paths: int = RUN_PATHS) -> DataFrame:
    """Every node of the trie over conversations: rows (conv_id long, turns array<struct<role, text>>).

    A node stands for the conversations whose first `depth` turns are the same; the root, at depth
    0, for all. Returns for each node: conv_id, the lowest among its conversations; depth;
    parent_conv_id, that of its parent; n_convs, its conversations; n_children; n_leaves, the
    childless nodes from it down; saved_tokens, the bytes of text that need no second reading from
    it down, as all conversations of a node share its last text; ends_sha256, a digest of the ids,
    in order and joined by commas, of the conversations that end there.

    Null roles and texts count as empty, and null `turns` as none. Conversations without id are
    left out; an id that comes twice counts twice. Without conversations there are no nodes.
    Further columns are ignored.

    A task joins its paths in runs of at least `run_turns` turns and `run_paths` paths, which bounds
    its memory unless a single conversation is larger.
    """
    role, text = (lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
    turns = F.coalesce(F.col("turns"), F.array())
    digest = F.transform(turns, lambda t: F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t))))
    sizes = F.transform(turns, lambda t: F.octet_length(text(t)))
    paths = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.unhex(F.array_join(digest, "")).alias("path"), sizes.alias("sizes"))
    paths = stored(paths, "conversation_paths")
    found = stored(join_runs(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"), run_turns, run_paths), "trie_runs")
    levels, ends = [found], found.where("ids IS NOT NULL")
    while True:
        open_paths = levels[-1].where("path IS NOT NULL").select("path", "sizes", *PARTS)
        size = open_paths.agg(F.count(F.lit(1)).alias("paths"), F.coalesce(F.sum(F.size("sizes")), F.lit(0)).alias("turns")).first()
        last = size["paths"] <= run_paths or size["turns"] <= run_turns
        if last:
            dealt = open_paths.repartition(1)
        else:
            dealt = open_paths.repartitionByRange(min(-(-size["turns"] // run_turns), size["paths"] // run_paths + 1), "path")
        levels.append(stored(join_runs(dealt.sortWithinPartitions("path"), run_turns, run_paths, last), "trie_runs"))
        if last:
            break

    columns = [*NODE, "parent_conv_id", "ends_sha256", "key", "parent_key"]
    across = levels[1].select(*columns)
    for level in levels[2:]:
        across = across.unionByName(level.select(*columns))
    across = across.where("depth IS NOT NULL").drop("ends_sha256").join(digests_of_ends(ends), "key", "left").fillna(NO_ENDS, "ends_sha256")
    across = stored(across.select(*columns), "trie_nodes")
    nodes = found.where("depth IS NOT NULL").select(*columns).unionByName(across)
    parents = across.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    below = nodes.where("parent_key IS NOT NULL").drop("parent_conv_id").join(parents, "parent_key").withColumnRenamed("found", "parent_conv_id")
    return nodes.where("parent_key IS NULL").select(*result).unionByName(below.select(*result))
