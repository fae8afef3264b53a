"""Near copies by SimHash: texts whose 64-bit fingerprints differ in a few bits only.

A bit of a fingerprint is set if it is set in over half the hashes of the text's word sequences. Equal
fingerprints are one row from the start. For the others, an index finds those at most ``BITS`` bits apart:

* The fingerprints are dealt out by a quarter of their bits, each once by every quarter. Of two that differ in
  three bits, at least one quarter is the same, so they meet. A group of more than ``GROUP`` is dealt out again
  by a quarter of the bits left, and so on, so no group is too large for one task, however alike the texts are.
* Within a group, the fingerprints are sorted by their rank in the Gray code, where neighbours differ in
  few bits. Consecutive ones form nodes, and these form further nodes. Each node keeps the bit pattern that all
  below it share. Two nodes whose patterns differ in too many of the bits that both share are left out with all
  that is below them; the differences add up from the top of the tree to the fingerprints themselves.

Each group yields only as many links as are needed to connect what it found linked, not all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.components import merge_groups
from restock.llm.frames import unboxed
from restock.session import checkpoint_dir

WORDS = 3
SEED = 42
#: Fingerprints link up to this distance. Groups by quarters of the bits find no more than three.
BITS = 3
GROUP = 2048
#: Members of a node of the index.
FAN_OUT = 8
#: Hashes that are counted at a time, so that long texts take no more memory than others.
AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """The fingerprint of a text as a signed 64-bit number; 0 for a text without words.

    A-Z count as lower case. A text with fewer words than a sequence has is one sequence.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined, size = b" ".join(found), min(words, len(found))
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.concatenate([[0], ends[:-1]])[:len(found) - size + 1].tolist()
    ends = (ends[size - 1:] - 1).tolist()
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(starts), AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[i:i + AT_ONCE], ends[i:i + AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<i8")[0])


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The places of 64-bit patterns in the Gray code."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _linked_pairs(prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places in ``prints``, sorted by Gray rank, that differ in at most ``bits`` bits."""
    everything = ~np.uint64(0)
    levels = [(prints, np.full(len(prints), everything))]
    while len(levels[-1][0]) > 1:
        pattern, shared = levels[-1]
        first = np.arange(0, len(pattern), FAN_OUT)
        ones, zeros = np.bitwise_and.reduceat(pattern & shared, first), np.bitwise_and.reduceat(~pattern & shared, first)
        levels.append((ones, ones | zeros))
    a = b = np.zeros(min(len(prints), 1), np.int64)
    steps = np.arange(FAN_OUT)
    for pattern, shared in levels[-2::-1]:
        a, b = [x.ravel() for x in np.broadcast_arrays((a[:, None] * FAN_OUT + steps)[:, :, None], (b[:, None] * FAN_OUT + steps)[:, None, :])]
        inside = (a <= b) & (b < len(pattern))
        a, b = a[inside], b[inside]
        near = np.bitwise_count((pattern[a] ^ pattern[b]) & shared[a] & shared[b]) <= bits
        a, b = a[near], b[near]
    return a[a < b], b[a < b]


def connect(prints: np.ndarray, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links, one less than it has members for each set of fingerprints that are connected."""
    prints = prints[np.argsort(gray_rank(prints))]
    a, b = _linked_pairs(prints, bits)
    label = np.arange(len(prints))
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
    further = np.flatnonzero(label != np.arange(len(prints)))
    return prints[further], prints[label[further]]


def quarters(free: int) -> list[int]:
    """The bits of a mask, dealt out to four masks of nearly equal size."""
    places = [i for i in range(64) if free >> i & 1]
    return [sum(1 << i for i in part) for part in np.array_split(np.array(places, object), BITS + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _links(prints: DataFrame, bits: int, group: int) -> DataFrame:
    """Links ``a``, ``b`` between the distinct fingerprints ``node`` that connect all within ``bits`` bits."""

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def connected(groups: pd.Series) -> pd.Series:
        out = []
        for members in groups:
            a, b = connect(members.astype(np.int64).view(np.uint64), bits)
            out.append([{"a": x, "b": y} for x, y in zip(a.view(np.int64).tolist(), b.view(np.int64).tolist())])
        return pd.Series(out, dtype=object)

    @F.pandas_udf("array<long>")
    def finer(masks: pd.Series) -> pd.Series:
        known = {m: [_signed((m | q) & (1 << 64) - 1) for q in quarters(~m & (1 << 64) - 1)] for m in set(masks)}
        return masks.map(known)

    links, crowded = None, prints.select("node", F.lit(0).cast("long").alias("mask"))
    while True:
        dealt = crowded.select("node", F.explode(finer("mask")).alias("mask"))
        dealt = dealt.withColumn("key", F.col("node").bitwiseAND(F.col("mask")))
        if links is not None:  # Two ways lead to the same mask at times.
            dealt = dealt.distinct()
        sizes = dealt.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        dealt = dealt.join(sizes, ["mask", "key"]).checkpoint()
        found = (dealt.where(F.col("n") <= group).groupBy("mask", "key").agg(F.collect_list("node").alias("members"))
                 .select(F.inline(connected("members"))))
        links = found if links is None else links.union(found)
        crowded = dealt.where(F.col("n") > group).select("node", "mask")
        if crowded.isEmpty():
            return links.distinct()


def link_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = WORDS, bits: int = BITS,
                     group: int = GROUP) -> DataFrame:
    """Adds ``fingerprint`` (16 hex digits) and ``component_id`` to every row.

    Two documents link when their fingerprints differ in at most ``bits`` bits, three or fewer; ``component_id`` is
    the smallest id that links lead to. Texts without words, null ones included, have the fingerprint zero and link like
    others. A null id takes the id of its group. The text is not returned; input columns named like results are replaced.
    """
    if not 0 <= bits <= BITS or group < 1 << BITS:
        raise ValueError(f"bits must be between 0 and {BITS}, group {1 << BITS} or more")
    checkpoint_dir(docs.sparkSession)
    names = [c for c in docs.columns if c != text]

    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(doc_id).alias("id"),
                        printed(F.col(text)).alias("print")).checkpoint()
    prints = found.groupBy(F.col("print").alias("node")).agg(F.min("id").alias("least")).checkpoint()
    labels = merge_groups(prints.select("node", F.col("node").alias("label")), _links(prints, bits, group))
    named = labels.join(prints, "node")
    smallest = named.groupBy("label").agg(F.min("least").alias("component"))
    named = named.join(smallest, "label").select("node", "component")
    return unboxed(found.join(named, F.col("print") == F.col("node")), names,
                   fingerprint=F.lpad(F.lower(F.hex("print")), 16, "0"), component_id=F.col("component"))
