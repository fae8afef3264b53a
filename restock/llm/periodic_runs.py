"""Runs of words: stretches of a text that repeat the same few words over and over.

A run is a longest possible stretch whose words are the same as those one period before. Found are all runs
of at least ``REPEATS`` periods and ``SHORTEST`` words, each with its smallest period.

Every run has a root that is the longest Lyndon word at some position, in one of the two orders of the words.
These roots follow from the order of the suffixes. A root is then extended to both sides: how far the text goes
on as it did one period before is the longest common extension (LCE) of two suffixes, and to the left that of
the reversed text. Both come from suffix trees, built word by word with Ukkonen's method. The LCE of two
suffixes is the depth of their lowest common ancestor, which an Euler tour with a table of range minima gives
in constant time.

Most texts hold no run at all, and a tree costs far more than a look at the text. Within a run, every word
lies in a sequence of ``GRAM`` words that occurs again at most a fourth of the run away. So the trees
are built only for the stretches that such near repeats cover; no run is lost or cut by that.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.frames import boxed, unboxed

REPEATS = 4
SHORTEST = 6
#: The longest sequence for which the rule on near repeats holds for every run above.
GRAM = 5

RUNS = "array<struct<start:long,length:long,period:long>>"


class SuffixTree:
    """Suffix tree of a sequence of numbers above 0, with constant-time longest common extensions."""

    def __init__(self, symbols: list[int]):
        self.text = [*symbols, 0]
        self._build()
        self._tour()

    def _build(self) -> None:
        """Ukkonen's method: one symbol after the other, with suffix links. Leaves end at the text's end."""
        text, n = self.text, len(self.text)
        begin, end, link, leaf_end = [0], [0], [0], n
        children: dict[tuple[int, int], int] = {}
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            last = 0
            while waiting:
                if not length:
                    edge = i
                child = children.get((node, text[edge]))
                if child is None:
                    children[node, text[edge]] = len(begin)
                    begin.append(i)
                    end.append(leaf_end)
                    link.append(0)
                    if last:
                        link[last] = node
                    last = node
                else:
                    span = min(end[child], i + 1) - begin[child]
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    if text[begin[child] + length] == symbol:
                        length += 1
                        if last:
                            link[last] = node
                        break
                    split = len(begin)
                    children[node, text[edge]] = split
                    begin += [begin[child], i]
                    end += [begin[child] + length, leaf_end]
                    link += [0, 0]
                    begin[child] += length
                    children[split, symbol] = split + 1
                    children[split, text[begin[child]]] = child
                    if last:
                        link[last] = split
                    last = split
                waiting -= 1
                if not node and length:
                    length -= 1
                    edge = i - waiting + 1
                elif node:
                    node = link[node]
        self._edges = begin, end, children

    def _tour(self) -> None:
        """Order of the suffixes, and the depths at which the Euler tour turns from one leaf to the next."""
        begin, end, children = self._edges
        del self._edges
        n = len(self.text)
        below: list[list[int]] = [[] for _ in begin]
        for (node, _), child in sorted(children.items(), reverse=True):
            below[node].append(child)
        suffixes, turns = [], []
        todo, turn = [(0, 0)], 0
        while todo:
            node, depth = todo.pop()
            if node < 0:
                turn = min(turn, depth)
            elif not below[node] and node:
                turns.append(turn)
                suffixes.append(n - depth)
                turn = depth
            else:
                for child in below[node]:
                    todo += [(-1, depth), (child, depth + end[child] - begin[child])]
        self.rank = np.empty(n, np.int64)
        self.rank[suffixes] = np.arange(n)
        self._least = [np.array(turns, np.int32)]
        while 2 << len(self._least) - 1 <= n:
            low, half = self._least[-1], 1 << len(self._least) - 1
            self._least.append(np.minimum(low[:-half], low[half:]))

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b``, which differ, have in common."""
        x, y = self.rank[a], self.rank[b]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self._least[k][low[at]], self._least[k][high[at] - (1 << int(k))])
        return out


def _next_below(values: list[int]) -> np.ndarray:
    """For each place the next one with a smaller value; the last value is the smallest of all."""
    out, open_places = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            out[open_places.pop()] = i
        open_places.append(i)
    return np.array(out, np.int64)


def _runs_of_stretch(symbols: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence, by Lyndon roots extended to both sides."""
    n = len(symbols)
    ahead, back = SuffixTree((symbols + 1).tolist()), SuffixTree((symbols[::-1] + 1).tolist())
    rank, at = ahead.rank[:n], np.arange(n)
    found = []
    for order in (ahead.rank, n - ahead.rank):
        # The end of the text counts as the smallest symbol in one order and the largest in the other.
        after = np.minimum(_next_below(order.tolist()), n)[:n]
        inside = after < n
        start, root_end = at[inside], after[inside]
        right = ahead.extension(start, root_end)
        left = np.zeros(len(start), np.int64)
        more = start > 0
        left[more] = back.extension(n - start[more], n - root_end[more])
        found.append(np.stack([start - left, root_end + right - start + left, root_end - start], axis=1))
    rows = np.concatenate(found)
    return np.unique(rows[rows[:, 1] >= np.maximum(SHORTEST, REPEATS * rows[:, 2])], axis=0)


def _near_repeats(symbols: np.ndarray, start: int, end: int) -> list[tuple[int, int]]:
    """The parts of a stretch that can hold a run: those covered by sequences that occur again close by."""
    n = end - start
    if n < SHORTEST:
        return []
    part = symbols[start:end]
    grams = part[:n - GRAM + 1].copy()
    for i in range(1, GRAM):
        grams = grams * np.int64(0x5DEECE66D) + part[i:n - GRAM + 1 + i]
    order = np.argsort(grams, kind="stable")
    close = (np.diff(grams[order]) == 0) & (np.diff(order) <= n // REPEATS)
    marks = np.zeros(n + 1, np.int64)
    repeated = np.union1d(order[1:][close], order[:-1][close])
    np.add.at(marks, repeated, 1)
    np.add.at(marks, repeated + GRAM, -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(marks)[:n] > 0, [0]]).astype(np.int8)))
    return [(start + int(a), start + int(b)) for a, b in edges.reshape(-1, 2)]


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of numbers, by start, then period."""
    todo, found = [(0, len(symbols))], [np.zeros((0, 3), np.int64)]
    while todo:
        start, end = todo.pop()
        parts = _near_repeats(symbols, start, end)
        if parts == [(start, end)]:
            found.append(_runs_of_stretch(np.unique(symbols[start:end], return_inverse=True)[1]) + [start, 0, 0])
        else:
            todo += parts
    rows = np.concatenate(found)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _collapse(text: str | None) -> tuple[list, dict | None, str]:
    words = (text or "").encode("utf-8", "surrogatepass").split()
    ids: dict[bytes, int] = {}
    runs = find_runs(np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words)))
    rows = [{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()]
    if rows:
        kept = np.ones(len(words), bool)
        for s, n, p in runs:
            kept[s + p:s + n] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    longest = max(rows, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None)
    return rows, longest, b" ".join(words).decode("utf-8", "surrogatepass")


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``runs``, ``longest_run`` and ``collapsed`` to every row.

    Words are what ASCII blanks, tabs and line ends separate, counted from 0. ``runs`` are ordered by start, then
    period. ``longest_run`` has the most periods; of equal ones it is the first, then the one with the smaller
    period; null without a run. ``collapsed`` holds the words, joined by one blank, without those that only repeat
    what came one period before. A null or blank text has no words, no runs and an empty ``collapsed``. Repeated
    rows are treated alike, and input columns with the names of results are replaced.
    """

    @F.pandas_udf(f"runs {RUNS}, longest struct<start:long,length:long,period:long>, collapsed string")
    def collapsed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_collapse(t) for t in texts], columns=["runs", "longest", "collapsed"])

    found = boxed(docs).withColumn("found", collapsed(F.col("row").getField(text)))
    return unboxed(found, docs.columns, runs=F.col("found.runs"), longest_run=F.col("found.longest"),
                   collapsed=F.col("found.collapsed"))
