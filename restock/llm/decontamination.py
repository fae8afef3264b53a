"""Removing benchmark passages from training text.

Every window of consecutive benchmark words goes into a hash table that the tasks scan all training
texts with; a hit is verified word by word. The table is broadcast in blocks of a bounded number of
bytes: a small benchmark makes one block, a larger one is scanned block after block, and the hits of
all blocks are merged, so the size of the benchmark never decides what is found.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.frames import boxed, unboxed
from restock.session import checkpoint_dir

WINDOW = 13
BLOCK_BYTES = 8 << 20
#: Words are runs of ASCII letters, digits and non-ASCII characters; everything else separates them.
NORMALISED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
WORD_BYTES = re.compile(rb"[^ ]+")
POWERS = np.cumprod(np.full(WINDOW, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMALISED).split()


class PassageTable:
    """Windows of benchmark items by a hash of their word numbers."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        self.names: list[str | None] = []
        flat: list[int] = []
        starts: dict[int, list[tuple[int, int]]] = {}
        for name, text in items:
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)]
            if numbers:
                size = min(window, len(numbers))
                starts.setdefault(size, []).extend(
                    (len(flat) + i, len(self.names)) for i in range(len(numbers) - size + 1))
                self.names.append(name)
                flat.extend(numbers)
        self.flat = np.array(flat, np.int64)
        self.tables = {}
        for size, places in starts.items():
            at, item = np.array(places, np.int64).T
            key = self._key(self.flat[at[:, None] + np.arange(size)])
            order = np.argsort(key, kind="stable")
            self.tables[size] = key[order], at[order], item[order]

    @staticmethod
    def _key(windows: np.ndarray) -> np.ndarray:
        powers = POWERS if windows.shape[1] <= WINDOW else np.cumprod(
            np.full(windows.shape[1], POWERS[0], np.uint64), dtype=np.uint64)
        return ((windows.astype(np.uint64) + np.uint64(1)) * powers[:windows.shape[1]]).sum(axis=1, dtype=np.uint64)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Which of the words lie inside a window, and the items whose windows occur."""
        inside, items = np.zeros(len(words), bool), set()
        numbers = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.concatenate([[0], np.cumsum(numbers < 0)])
        for size, (keys, places, owners) in self.tables.items():
            if len(words) < size:
                continue
            starts = np.flatnonzero(unknown[size:] == unknown[:-size])
            for part in np.array_split(starts, len(starts) // 65536 + 1):
                windows = numbers[part[:, None] + np.arange(size)]
                key = self._key(windows)
                low, high = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
                for i in np.flatnonzero(high > low):
                    same = (self.flat[places[low[i]:high[i], None] + np.arange(size)] == windows[i]).all(axis=1)
                    if same.any():
                        inside[part[i]:part[i] + size] = True
                        items.update(owners[low[i]:high[i]][same].tolist())
        return inside, items


def _ranges(inside: np.ndarray) -> list[int]:
    """Starts and ends, in turn, of the runs of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[0], inside.astype(np.int8), [0]]))).tolist()


def _without(text: str, ranges: list[int]) -> str:
    """The text without what stands from the first to the last word of each range."""
    data = text.encode("utf-8", "surrogatepass")
    words = [m.span() for m in WORD_BYTES.finditer(data.translate(NORMALISED))]
    kept, at = [], 0
    for first, end in zip(ranges[::2], ranges[1::2]):
        kept.append(data[at:words[first][0]])
        at = words[end - 1][1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def _scanner(table: Broadcast) -> Callable[..., Column]:
    """Adds the hits of one block of the benchmark to those of the blocks before."""

    @F.pandas_udf("n_words long, hits array<long>, items array<string>")
    def scan(texts: pd.Series, before: pd.Series, known: pd.Series) -> pd.DataFrame:
        rows = []
        for value, hits, items in zip(texts, before, known):
            words = words_of(value)
            inside, found = table.value.find(words)
            for first, end in zip(hits[::2], hits[1::2]):
                inside[first:end] = True
            names = {table.value.names[k] for k in found} - {None}
            rows.append((len(words), _ranges(inside), sorted(names | set(items))))
        return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return scan


def _blocks(benchmark: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterable[list]:
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text")).where("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-total // block_bytes) or 1
    for block in range(count):
        yield items.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == block).collect()


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Adds ``n_words``, ``n_hit`` (words inside a benchmark window), ``items`` (ids as sorted strings) and ``hits``.

    ``hits`` holds the first word and the end of each run of hit words in turn. A benchmark item shorter
    than the window counts as one window; null and empty texts have no words and no hits. Items without
    an id mark words but are not listed. Input columns with the names of results are replaced.
    """
    spark = docs.sparkSession
    state = boxed(docs).withColumns({"n_words": F.lit(0).cast("long"), "hits": F.array().cast("array<long>"),
                                     "items": F.array().cast("array<string>")})
    for i, block in enumerate(_blocks(benchmark, item_id, item_text, block_bytes)):
        if i:
            checkpoint_dir(spark)
            state = state.checkpoint()
        scan = _scanner(spark.sparkContext.broadcast(PassageTable([(r["id"], r["text"]) for r in block], window)))
        found = state.withColumn("found", scan(F.col("row").getField(text), "hits", "items"))
        state = found.select("row", "found.n_words", "found.hits", "found.items")
    pairs = F.aggregate("hits", F.struct(F.lit(0).cast("long").alias("sum"), F.lit(-1).cast("long").alias("sign")),
                        lambda a, x: F.struct((a["sum"] + a["sign"] * x).alias("sum"), (-a["sign"]).alias("sign")))
    return unboxed(state, docs.columns, n_words=F.col("n_words"), n_hit=pairs["sum"], items=F.col("items"), hits=F.col("hits"))


def is_contaminated(share: int = 20) -> Column:
    """True where words were hit and they make at least one in ``share`` of the text."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", share: int = 20, **names) -> DataFrame:
    """The documents that are not contaminated, as they are."""
    found = find_passages(boxed(docs).withColumn("text", F.col("row").getField(text)), benchmark, **names)
    return unboxed(found.where(~is_contaminated(share)), docs.columns)


def cut_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **names) -> DataFrame:
    """All documents, with the hit passages cut out of their texts."""
    found = find_passages(boxed(docs).withColumn("text", F.col("row").getField(text)), benchmark, **names)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
        return pd.Series([_without(t, list(h)) if len(h) else t for t, h in zip(texts, hits)], dtype=object)

    return unboxed(found.withColumn("cut", cut("text", "hits")), docs.columns, **{text: F.col("cut")}).select(
        *[f"`{c}`" for c in docs.columns])
