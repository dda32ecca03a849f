"""Score documents by how well a small language model predicts each token from both sides.

Texts are read as the tokenizer's pieces of words, so every word is spelled out in full, rare and
unknown ones too. A window network sees the two tokens before and after a place, never the token
itself. It is trained on the whole corpus where the documents lie: each task starts from the same
network and learns from its own documents, and the changes are averaged. A document's score is the
sum of the log-probabilities of all of its tokens (pseudo-likelihood).
"""

from __future__ import annotations

import copy
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag.llm.storage import stored
from skylag.llm.tokens import word_ids

#: A token's probability is the product of the choices on its way down a tree with so many branches a node.
BRANCHES = 32
#: Places of context around a token, and the size of the hidden layer.
CONTEXT = (-2, -1, 1, 2)
HIDDEN = BRANCHES
#: Each round learns its share of the tokens of every text; all rounds together learn each once.
ROUNDS = 2
#: Tokens learned at a time: few at first, more as the network settles.
FIRST_BATCH, BATCH = 256, 4096
#: Nodes of the tree that so few tokens of a batch pass are handled together, and long sums over tokens in such pieces.
FEW, PIECE = 16, 512
#: Texts that a task looks at together, and tokens scored at a time.
TEXTS = 1000
CHUNK = 1 << 13
#: The network's weights travel as rows of so many columns.
VALUES = [f"v{k}" for k in range(HIDDEN)]


def with_token_ids(docs: DataFrame, text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """`docs` with the texts replaced by their token ids (little-endian unsigned 32-bit integers)."""
    schema = T.StructType([T.StructField(f.name, T.BinaryType()) if f.name == text_col else f for f in docs.schema.fields])
    at = docs.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_ids(tokenizer)
        for batch in batches:
            ids = pa.array((cache.text_ids(x.as_py()) for x in batch.column(at)), pa.binary())
            yield pa.record_batch([ids if k == at else c for k, c in enumerate(batch.columns)], names=schema.names)

    return docs.mapInArrow(encode, schema)


def token_counts(tokens: DataFrame, vocabulary: int, ids_col: str) -> np.ndarray:
    """How often each id of the vocabulary occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, TEXTS) for b in batches for k in range(0, b.num_rows, TEXTS)):
            counts = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), minlength=vocabulary)
            used = np.flatnonzero(counts)
            yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["id", "n"])

    counts = np.zeros(vocabulary, np.int64)
    for r in tokens.select(ids_col).mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[r["id"]] = r["n"]
    return counts


def token_tree(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A Huffman tree over all ids: the more frequent a token, the fewer choices lead to it.

    Returns (ids in the tree's order, in which those below any node stand side by side; where each
    node's ids start and end in it, by level; branches taken to them, by level; branches of each
    node). The top node comes first.
    """
    many = len(counts)
    heap = [(int(n), i) for i, n in enumerate(counts)]
    heapq.heapify(heap)
    above, branch, sizes = {}, {}, []
    take = 2 + (many - 2) % (BRANCHES - 1)  # then all other nodes are full
    while len(heap) > 1:
        node = many + len(sizes)
        lowest = [heapq.heappop(heap) for _ in range(take)]
        # Tokens come before nodes, so that frequent ones lie close together.
        for k, (_, i) in enumerate(sorted(lowest, key=lambda x: x[1] >= many)):
            above[i], branch[i] = node, k
        sizes.append(take)
        heapq.heappush(heap, (sum(n for n, _ in lowest), node))
        take = BRANCHES
    top, paths = many + len(sizes) - 1, []
    for i in range(many):
        path = []
        while i in above:
            path.append((top - above[i], branch[i]))
            i = above[i]
        paths.append(path[::-1])
    depth = max(map(len, paths))
    nodes, branches = np.full((depth, many), len(sizes)), np.zeros((depth, many), np.uint8)
    for i, path in enumerate(paths):
        nodes[: len(path), i], branches[: len(path), i] = np.array(path).T
    order = np.lexsort(branches[::-1])
    _, start, size = np.unique(nodes[:, order], return_index=True, return_counts=True)
    spans = np.stack([start, start + size])[:, : len(sizes)]
    return order, spans, branches[:, order], np.array(sizes[::-1])


def sum_of_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`a.T @ b` for arrays with many rows, which stay in the processor's cache piece by piece."""
    whole = len(a) // PIECE * PIECE
    total = a[whole:].T @ b[whole:]
    if whole:
        total += (a[:whole].reshape(-1, PIECE, a.shape[1]).transpose(0, 2, 1) @ b[:whole].reshape(-1, PIECE, b.shape[1])).sum(axis=0)
    return total


class WindowNetwork:
    """Two tokens on each side, one hidden layer, and a softmax at each node of a tree of all tokens."""

    def __init__(self, counts: np.ndarray):
        order, spans, branches, sizes = token_tree(counts)
        self.branches = np.ascontiguousarray(branches)
        # The network numbers tokens in the tree's order; `outside` stands for what lies outside a document.
        self.outside = len(counts)
        kind = np.uint16 if self.outside < 1 << 16 else np.uint32  # short numbers sort faster
        self.number = np.empty(len(counts), kind)
        self.number[order] = np.arange(len(counts))
        self.level = spans[0] // len(counts)
        self.first, self.end = (spans - self.level * len(counts)).astype(kind)
        self.inputs = np.random.default_rng(1).normal(0, 0.1, (len(CONTEXT), self.outside + 1, HIDDEN)).astype(np.float32)
        self.inputs[:, :-1] = self.inputs[:, order]
        self.choices = np.zeros((len(sizes), HIDDEN + 1, BRANCHES), np.float32)
        self.choices[:, HIDDEN][np.arange(BRANCHES) >= sizes[:, None]] = -1e4  # branches that lead nowhere

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.choices]

    def rows(self) -> np.ndarray:
        return np.concatenate([w.reshape(-1, HIDDEN) for w in self.weights])

    def add(self, row: np.ndarray, change: np.ndarray) -> None:
        """Add to some of the `rows`."""
        at = 0
        for w in (w.reshape(-1, HIDDEN) for w in self.weights):
            own = (row >= at) & (row < at + len(w))
            w[row[own] - at] += change[own]
            at += len(w)

    def windows(self, texts: Iterator[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(token numbers with margins around each text, places of the tokens in them, tokens of each text)."""
        margin, parts, sizes = np.full(2, self.outside, self.number.dtype), [], []
        for text in texts:
            ids = np.frombuffer(text, "<u4")
            parts += [margin, self.number.take(ids)]
            sizes.append(len(ids))
        sizes = np.array(sizes, np.int64)
        places = np.arange(sizes.sum()) + 2 * np.repeat(np.arange(1, len(sizes) + 1), sizes)
        return np.concatenate([*parts, margin]), places, sizes

    def hidden(self, near: list[np.ndarray]) -> np.ndarray:
        """The hidden layer, and a column of ones, for the tokens at each place of the context."""
        total = self.inputs[0].take(near[0], axis=0)
        for table, tokens in zip(self.inputs[1:], near[1:]):
            total += table.take(tokens, axis=0)
        out = np.ones((len(total), HIDDEN + 1), np.float32)
        out[:, :HIDDEN] = np.tanh(total, out=total)
        return out

    def scores(self, hidden: np.ndarray, target: np.ndarray) -> tuple[list[tuple[int, slice, slice]], np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """The choices on the ways to `target`, tokens in ascending order.

        Returns ((node, its tokens, its choices) for each node on a way, the scores of all branches
        at each choice, where the branches taken stand in the flat scores, (hidden layers, which of
        them count) for the nodes with few tokens). Those nodes come last.
        """
        first, end = np.searchsorted(target, self.first), np.searchsorted(target, self.end)
        size = end - first
        nodes = np.concatenate([np.flatnonzero(size > FEW), np.flatnonzero((size > 0) & (size <= FEW))])
        first, end, size = first[nodes], end[nodes], size[nodes]
        done = np.cumsum(size)
        token = target.take(np.arange(done[-1]) + np.repeat(end - done, size))
        taken = self.branches.take(token + np.repeat(self.level[nodes] * self.outside, size))
        ways = list(zip(nodes.tolist(), map(slice, first.tolist(), end.tolist()), map(slice, (done - size).tolist(), done.tolist())))
        scores = np.empty((len(taken), BRANCHES), np.float32)
        many = np.count_nonzero(size > FEW)
        for node, rows, choices in ways[:many]:
            np.matmul(hidden[rows], self.choices[node], out=scores[choices])
        rows = first[many:, None] + np.arange(FEW)
        used = rows < end[many:, None]
        group = hidden.take(rows, axis=0, mode="clip")
        scores[len(scores) - np.count_nonzero(used) :] = (group @ self.choices.take(nodes[many:], axis=0))[used]
        return ways, scores, np.arange(0, scores.size, BRANCHES) + taken, (group, used)

    def log_chances(self, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Log-probability of the token at each place, given its neighbours."""
        result = np.zeros(len(places), np.float32)
        if len(places):
            target = ids.take(places)
            order = np.argsort(target, kind="stable")
            places = places.take(order)
            ways, scores, taken, _ = self.scores(self.hidden([ids.take(places + k) for k in CONTEXT]), target.take(order))
            chances = scores.take(taken)
            chances -= np.log(np.exp(scores, out=scores) @ np.ones(BRANCHES, np.float32))
            total = np.zeros_like(result)
            for _, rows, choices in ways:
                total[rows] += chances[choices]
            result[order] = total
        return result

    def learn(self, ids: np.ndarray, places: np.ndarray, squares: list[np.ndarray], rate: float = 0.1) -> None:
        """One step of gradient descent (Adagrad) on a batch of places."""
        target = ids.take(places)
        order = np.argsort(target, kind="stable")
        places = places.take(order)
        near = [ids.take(places + k) for k in CONTEXT]
        hidden = self.hidden(near)
        ways, off, taken, (group, used) = self.scores(hidden, target.take(order))
        np.exp(off, out=off)
        off *= (1 / (len(places) * (off @ np.ones(BRANCHES, np.float32))))[:, None]
        off.reshape(-1)[taken] -= np.float32(1 / len(places))
        nodes, many = np.array([node for node, _, _ in ways]), len(ways) - len(group)
        choices, back = self.choices.take(nodes, axis=0), np.zeros((len(places), HIDDEN), np.float32)
        slope = np.empty_like(choices)
        for k, (_, rows, own) in enumerate(ways[:many]):
            slope[k] = sum_of_products(hidden[rows], off[own])
            back[rows] += off[own] @ choices[k, :HIDDEN].T
        few = np.zeros((*used.shape, BRANCHES), np.float32)
        few[used] = off[len(off) - np.count_nonzero(used) :]
        np.matmul(group.transpose(0, 2, 1), few, out=slope[many:])
        for (_, rows, _), part in zip(ways[many:], few @ choices[many:, :HIDDEN].transpose(0, 2, 1)):
            back[rows] += part[: rows.stop - rows.start]
        total = squares[1].take(nodes, axis=0) + slope**2
        squares[1][nodes] = total
        self.choices[nodes] = choices - rate * slope / np.sqrt(total)
        hidden *= hidden
        back *= np.subtract(1, hidden, out=hidden)[:, :HIDDEN]
        for tokens, table, square in zip(near, self.inputs, squares[0]):
            order = np.argsort(tokens, kind="stable")
            tokens = tokens.take(order)
            starts = np.concatenate([[0], np.flatnonzero(tokens[1:] != tokens[:-1]) + 1])
            # Two columns add up as one complex number, in less than half the time.
            slope = np.add.reduceat(back.take(order, axis=0).view(np.complex64), starts).view(np.float32)
            used = tokens.take(starts)
            total = square.take(used, axis=0) + slope**2
            square[used] = total
            table[used] = table.take(used, axis=0) - rate * slope / np.sqrt(total)


def changed_rows(old: WindowNetwork, new: WindowNetwork, examples: int) -> pa.RecordBatch:
    """What a task learned, times its examples: only rows that changed, and the examples as row -1."""
    change = new.rows() - old.rows()
    used = np.flatnonzero(change.any(axis=1))
    values = np.vstack([np.full((1, HIDDEN), examples, np.float64), change[used].astype(np.float64) * examples])
    return pa.record_batch([pa.array(np.concatenate([[-1], used])), *(pa.array(np.ascontiguousarray(c)) for c in values.T)], names=["row", *VALUES])


def train_network(docs: DataFrame, text_col: str = "text", rounds: int = ROUNDS, tokenizer: str | None = None) -> WindowNetwork:
    """Learn every token of all documents once. What the tasks send grows with their number, and so with the corpus.

    `text_col` holds texts, or their ids from `with_token_ids`.
    """
    tokens = docs.select(text_col)
    if tokens.schema[0].dataType != T.BinaryType():
        tokens = stored(with_token_ids(tokens, text_col, tokenizer), "token_ids")
    network = WindowNetwork(token_counts(tokens, word_ids(tokenizer).vocabulary, text_col))
    for done in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(network)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = copy.deepcopy(shared.value)
            squares, examples = [np.full(w.shape, 1e-6, np.float32) for w in own.weights], 0
            for batch in batches:
                for at in range(0, batch.num_rows, TEXTS):
                    ids, places, sizes = own.windows(x.as_py() for x in batch.column(0)[at : at + TEXTS])
                    shares = (sizes - done + rounds - 1) // rounds  # this round's share of each text
                    first = np.cumsum(sizes) - sizes + done - rounds * (np.cumsum(shares) - shares)
                    places = places.take(np.repeat(first, shares) + rounds * np.arange(shares.sum()))
                    np.random.default_rng(at).shuffle(places)
                    while len(places):
                        size = min(BATCH, FIRST_BATCH + examples // 16)
                        own.learn(ids, places[:size], squares)
                        examples += len(places[:size])
                        places = places[size:]
            if examples:
                yield changed_rows(shared.value, own, examples)

        changes = tokens.mapInArrow(learn, ", ".join(["row long", *(f"{v} double" for v in VALUES)]))
        total = changes.groupBy("row").agg(*(F.sum(v).alias(v) for v in VALUES)).toArrow()
        if total.num_rows:
            row, values = total["row"].to_numpy(), np.stack([total[v].to_numpy() for v in VALUES], axis=1)
            network.add(row[row >= 0], values[row >= 0] / values[row < 0])
    return network


def score_documents(docs: DataFrame, network: WindowNetwork, text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Add n_tokens, log_likelihood and mean_log_likelihood to every row, from its whole text.

    `text_col` holds texts, or their ids from `with_token_ids`; the tokenizer is the one that the
    network was trained with. A text without tokens, null included, has the sum 0 and no mean. Columns of `docs` with these
    names are replaced.
    """
    added = [T.StructField("n_tokens", T.LongType()), T.StructField("log_likelihood", T.DoubleType()), T.StructField("mean_log_likelihood", T.DoubleType())]
    docs = docs.drop(*(f.name for f in added))
    schema = T.StructType([*docs.schema.fields, *added])
    at, encoded = docs.columns.index(text_col), docs.schema[text_col].dataType == T.BinaryType()
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in (b.slice(k, TEXTS) for b in batches for k in range(0, b.num_rows, TEXTS)):
            texts = (x.as_py() for x in batch.column(at))
            ids, places, sizes = network.windows(texts if encoded else map(word_ids(tokenizer).text_ids, texts))
            chances = np.concatenate([np.zeros(1), *(network.log_chances(ids, places[k : k + CHUNK]) for k in range(0, len(places), CHUNK))])
            ends = np.cumsum(sizes)
            running = np.cumsum(chances, dtype=np.float64)
            total = running[ends] - running[ends - sizes]
            mean = pa.array(total / np.maximum(sizes, 1), mask=sizes == 0)
            yield pa.record_batch([*batch.columns, pa.array(sizes), pa.array(total), mean], names=schema.names)

    return docs.mapInArrow(score, schema)
