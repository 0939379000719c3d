"""Passages that repeat the same words over and over, found with suffix trees.

A run is a stretch of words with a smallest period ``p`` that spans at least two periods
and cannot grow on either side. Every run starts a period at a position where, under an
order of the words or under its reverse, the longest Lyndon word is one period long. So the
longest Lyndon word at each position is the only period to try there. It is extended to the
right with longest common extensions of the text, to the left with those of its reversal.
Extensions come from suffix trees built by Ukkonen's algorithm: two suffixes agree down to
their lowest common ancestor, the shallowest node on an Euler tour between their leaves,
which a table of minima over powers of two answers at once.

Only stretches in which every word lies in a repeated group of words can hold a run, so
trees are built for those alone; most texts have none. Memory grows with the longest such
stretch of one document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm import text as T

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SuffixTree(NamedTuple):
    """Nodes of a suffix tree: node 0 is the root; leaves name the position where their suffix starts."""

    parents: np.ndarray
    first_symbols: np.ndarray
    depths: list[int]
    suffixes: list[int]


def suffix_tree(symbols: list[int]) -> SuffixTree:
    """Ukkonen's algorithm over positive symbols that end in a single 0."""
    size, width = len(symbols), max(symbols) + 1
    begin, end, link, suffix = [0], [0], [0], [-1]
    child: dict[int, int] = {}
    node = edge = along = waiting = 0
    for i, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not along:
                edge = i
            key = node * width + symbols[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(begin)
                begin.append(i), end.append(size), link.append(0), suffix.append(i - waiting + 1)
                target = node
            else:
                at = begin[below]
                length = end[below] - at
                if along >= length:
                    node, edge, along = below, edge + length, along - length
                    continue
                if symbols[at + along] == symbol:
                    along += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                target = child[key] = len(begin)
                begin.append(at), end.append(at + along), link.append(0), suffix.append(-1)
                begin[below] = at + along
                child[target * width + symbols[at + along]] = below
                child[target * width + symbol] = len(begin)
                begin.append(i), end.append(size), link.append(0), suffix.append(i - waiting + 1)
            if unlinked:
                link[unlinked] = target
            unlinked = target
            waiting -= 1
            if node:
                node = link[node]
            elif along:
                along -= 1
                edge = i - waiting + 1
    n = len(child)
    keys, nodes = np.fromiter(child.keys(), np.int64, n), np.fromiter(child.values(), np.int64, n)
    parents, first = np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    parents[nodes], first[nodes] = keys // width, keys % width
    return SuffixTree(parents, first, [b - a for a, b in zip(begin, end)], suffix)


def tour(tree: SuffixTree, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of an Euler tour, and the depth of the shallowest node before each.

    Children are visited in the order of their first symbol, or in the opposite one; the
    end of the text comes first either way.
    """
    nodes = np.arange(1, len(tree.parents))
    symbols = tree.first_symbols[1:]
    if descending:
        symbols = np.where(symbols > 0, symbols.max() + 1 - symbols, 0)
    late_first = nodes[np.lexsort((-symbols, tree.parents[1:]))]
    edges = np.searchsorted(tree.parents[late_first], np.arange(len(tree.parents) + 1)).tolist()
    children, parents = late_first.tolist(), tree.parents.tolist()
    depths, suffixes = tree.depths.copy(), tree.suffixes
    order, shallowest = [], []
    stack, low = children[edges[0]:edges[1]], 0
    while stack:
        node = stack.pop()
        above = depths[parents[node]]
        if above < low:
            low = above
        if suffixes[node] >= 0:
            order.append(suffixes[node])
            shallowest.append(low)
            low = len(parents)
        else:
            depths[node] += above
            stack += children[edges[node]:edges[node + 1]]
    return np.array(order), np.array(shallowest, np.int32)


class Extensions:
    """How far two suffixes of a text agree."""

    def __init__(self, order: np.ndarray, shallowest: np.ndarray):
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.least = [shallowest]
        while 2 << len(self.least) - 1 <= len(order):
            last, step = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-step], last[step:]))

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning of the suffixes at ``a`` and at ``b``, which differ."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b])
        level = np.frexp((high - low + 1).astype(float))[1] - 1
        out = np.empty(len(a), np.int64)
        for x in np.unique(level).tolist():
            own = level == x
            least = self.least[x]
            out[own] = np.minimum(least[low[own]], least[high[own] - (1 << x) + 1])
        return out


def lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each position: the way to the next smaller suffix."""
    ranks, later = rank.tolist(), []
    lengths = [0] * len(ranks)
    for i in range(len(ranks) - 1, -1, -1):
        own = ranks[i]
        while later and ranks[later[-1]] > own:
            later.pop()
        lengths[i] = later[-1] - i if later else 0
        later.append(i)
    return np.array(lengths[:-1])


def find_runs(symbols: list[int], min_length: int) -> list[tuple[int, int, int]]:
    """All runs of ``min_length`` symbols and two periods or more: start, length, period."""
    n = len(symbols)
    tree = suffix_tree([*symbols, 0])
    order, shallowest = tour(tree)
    right = Extensions(order, shallowest)
    opposite = np.empty(n + 1, np.int64)
    opposite[tour(tree, descending=True)[0]] = np.arange(n + 1)
    del tree
    periods = np.concatenate([lyndon_lengths(right.rank), lyndon_lengths(opposite)])
    at = np.tile(np.arange(n), 2)
    onward = right.of(at, at + periods)
    left = Extensions(*tour(suffix_tree([*reversed(symbols), 0])))
    back = left.of(n - at, n - at - periods)
    length = onward + back + periods
    good = length >= np.maximum(2 * periods, min_length)
    return sorted(set(zip((at - back)[good].tolist(), length[good].tolist(), periods[good].tolist())),
                  key=lambda run: (run[0], run[2]))


def repetitive_stretches(words: T.Spans, hashed: np.ndarray, min_length: int) -> list[tuple[int, int]]:
    """Word ranges, never across two texts, that hold every run of ``min_length`` words.

    Each word of a run lies in a group of half that many words that occurs twice in it.
    """
    size = (min_length + 1) // 2
    group, whole = T.windows(hashed, words.row, size)
    at = np.flatnonzero(whole)
    own = T.mix(group[at] + words.row[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own)
    same = own[order[1:]] == own[order[:-1]]
    twice = np.zeros(len(own), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    change = np.zeros(len(hashed) + 1, np.int64)
    np.add.at(change, at[twice], 1)
    np.add.at(change, at[twice] + size, -1)
    inside = np.cumsum(change)[:-1] > 0
    first = inside & np.concatenate([[True], ~inside[:-1] | (words.row[1:] != words.row[:-1])])[:len(inside)]
    last = inside & np.concatenate([~inside[1:] | (words.row[1:] != words.row[:-1]), [True]])[:len(inside)]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    long = ends - starts >= min_length
    return list(zip(starts[long].tolist(), ends[long].tolist()))


def periodic_runs(docs: DataFrame, text: str = "text", min_words: int = 12, keep: list[str] | None = None) -> DataFrame:
    """Add ``runs``, each text's periodic passages, and ``collapsed``, the text with one period of each.

    A run has at least ``min_words`` words and two periods; ``runs`` gives start (a word number
    from 0), length and period in words, by start, then period. ``collapsed`` leaves out the words
    that any run holds after its first period and joins the others by single spaces. Null and
    empty texts have no runs and collapse to an empty text; each row stands for itself.
    """
    def prepare():
        def measure(column: pa.Array) -> list:
            found, collapsed = [], []
            for block in T.blocks(column):
                words = T.spans(block, T.NOT_SPACE)
                edges = np.searchsorted(words.row, np.arange(block.rows + 1)).tolist()
                raw, offsets = block.data.tobytes(), block.offsets.tolist()
                stretches: dict[int, list[tuple[int, int]]] = {}
                for a, b in repetitive_stretches(words, T.hashes(block.data, words), min_words):
                    stretches.setdefault(int(words.row[a]), []).append((a, b))
                for row in range(block.rows):
                    own = raw[offsets[row]:offsets[row + 1]].split()
                    runs = []
                    for a, b in stretches.get(row, ()):
                        known: dict[bytes, int] = {}
                        a, b = a - edges[row], b - edges[row]
                        runs += [(a + start, length, period) for start, length, period in
                                 find_runs([known.setdefault(w, len(known) + 1) for w in own[a:b]], min_words)]
                    if runs:
                        repeated = np.zeros(len(own) + 1, np.int64)
                        for start, length, period in runs:
                            repeated[start + period] += 1
                            repeated[start + length] -= 1
                        own = [w for w, again in zip(own, np.cumsum(repeated).tolist()) if not again]
                    found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                    collapsed.append(b" ".join(own))
            return [pa.array(found, pa.list_(RUN_TYPE)), pa.array(collapsed, pa.binary()).cast(pa.string())]
        return measure

    fields = "runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return T.add_columns(docs, text, fields, prepare, keep)
