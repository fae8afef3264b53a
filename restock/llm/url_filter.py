"""URL filtering with many wildcard rules at once.

Every rule becomes a glob over the canonical form ``.host/path`` of a URL, and all globs are packed
side by side into one bit-parallel Shift-And automaton: one bit per literal character, spread over
as many 64-bit words as the rules need. A batch of URLs advances together, one character a step.
In a glob ``*`` stands for any characters but ``/`` and ``**`` for any characters at all.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.frames import boxed, lower_ascii, unboxed

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, from a path prefix on: ``example.org/es/``."""

    pattern: str
    verdict: str

    def glob(self) -> str:
        host, slash, path = self.pattern.partition("/")
        return f"*.{host}{slash}{path}**"


class WildcardAutomaton:
    """Shift-And masks of a list of globs; ``matches`` runs all of them over a batch of strings.

    State bit i says that the glob characters before i have been read. Each glob has one bit more
    than it has literals; a wildcard keeps the bit that it follows alive.
    """

    def __init__(self, globs: Sequence[str]):
        literals, loops, starts, ends, at = [], [], [], [], 0
        for glob in globs:
            starts.append(at)
            i, data = 0, glob.encode("utf-8")
            while i < len(data):
                if data[i:i + 1] == b"*":
                    deep = data[i:i + 2] == b"**"
                    loops.append((at, deep))
                    i += 1 + deep
                else:
                    at += 1
                    literals.append((at, data[i]))
                    i += 1
            ends.append(at)
            at += 1
        self.words = max(1, (at + 63) // 64)
        self.step = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        for bit, char in literals:
            self.step[char, bit // 64] |= np.uint64(1 << bit % 64)
        for bit, deep in loops:
            for char in range(256):
                if deep or char != ord("/"):
                    self.stay[char, bit // 64] |= np.uint64(1 << bit % 64)
        for bit in starts:
            self.start[bit // 64] |= np.uint64(1 << bit % 64)
        self.ends = np.array(ends, np.int64)

    def matches(self, strings: Sequence[bytes]) -> np.ndarray:
        """A boolean row for each string with one column for each glob."""
        state = np.tile(self.start, (len(strings), 1))
        lengths = np.array([len(s) for s in strings], np.int64)
        begins = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(strings), np.uint8)
        longest_first = np.argsort(-lengths, kind="stable")
        running = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max(initial=0)), side="left")
        for i, n in enumerate(running):
            rows = longest_first[:n]
            char, now = text[begins[rows] + i], state[rows]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[rows] = (moved & self.step[char]) | (now & self.stay[char])
        word, bit = self.ends // 64, (self.ends % 64).astype(np.uint64)
        return (state[:, word] >> bit) & np.uint64(1) == 1


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = ALLOW) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` (the longest that fits, or null) and ``verdict`` to every page.

    A page that no rule fits gets the default verdict, as do null and malformed URLs, whose host and
    path are empty. Of equally long rules the one listed first wins.
    """
    ranked = sorted(rules, key=lambda r: -len(r.pattern))
    automaton = WildcardAutomaton([r.glob() for r in ranked])

    @F.pandas_udf("int")
    def first_rule(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in batches:
            found = []
            for i in range(0, len(hosts), 1024):
                urls = [f".{h}{p}".encode() for h, p in zip(hosts[i:i + 1024], paths[i:i + 1024])]
                hits = automaton.matches(urls)
                found.append(np.where(hits.any(axis=1), hits.argmax(axis=1), -1) if ranked else np.full(len(urls), -1))
            yield pd.Series(np.concatenate(found) if found else [], dtype="int32")

    parts = boxed(pages).withColumns({"host": url_host(F.col("row").getField(url)), "path": url_path(F.col("row").getField(url))})
    judged = parts.withColumn("found", first_rule("host", "path"))
    pick = lambda values: F.get(F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>"),
                                F.when(F.col("found") >= 0, F.col("found")))
    return unboxed(judged, pages.columns, host=F.col("host"), path=F.col("path"),
                   rule=pick([r.pattern for r in ranked]),
                   verdict=F.coalesce(pick([r.verdict for r in ranked]), F.lit(default)))
