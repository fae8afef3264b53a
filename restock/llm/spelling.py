"""Groups spelling variants: words of a corpus that differ in one letter, and the common form of each.

For every word all its edits would have to be looked up among all words. Almost none of them exists, so they
are first probed against Bloom filters of the vocabulary, which every executor holds. There is one filter for
each word length, and all bits of a word lie in one 64-bit block of it. Only what passes is shuffled and joined
with the vocabulary, which removes the false positives, so the result is exact.

Each pair of words is generated once: by deleting a letter of the longer one, or by replacing a letter of one of
them with a letter further on in the alphabet. The filters never take more than ``FILTER_BYTES``, however many words
there are; beyond about 16 million words, more and more false positives go to the join.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.frames import lower_ascii
from restock.session import checkpoint_dir

SHORTEST = 6
LEAST_USES = 5
#: How many times as common as a word its form must be.
RATIO = 5

#: The letters of words after lower-casing, as Latin-1 bytes: a-z, and from A with grave to y with diaeresis.
LETTERS = np.concatenate([np.arange(0x61, 0x7B), np.arange(0xC0, 0x100)]).astype(np.uint64)
FILTER_BYTES = 32 << 20
BITS_PER_WORD = 16
#: Longer words share a filter, so there is a fixed number of them.
LONGEST_OF_OWN = 63
#: Blocks of a filter that are made by one task.
PART = 1 << 14
#: Words of the same length that are edited at a time.
AT_ONCE = 4096

MULTIPLIER = 0x9E3779B97F4A7C15
UNDO = pow(MULTIPLIER, -1, 1 << 64)


def _letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letters."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1).astype(np.uint64)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, MULTIPLIER, np.uint64), dtype=np.uint64)


def _places(sums: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of a filter that each word belongs to, by its sum, and the bits it sets there."""
    x = (sums ^ (sums >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    bits = np.zeros_like(x)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((x >> np.uint64(shift)) & np.uint64(63))
    return (x >> np.uint64(32)) & np.uint64(blocks - 1), bits


def _by_length(words: pd.Series) -> Iterator[tuple[int, list[str]]]:
    for length, same in itertools.groupby(sorted(words, key=len), len):
        same = list(same)
        for i in range(0, len(same), AT_ONCE):
            yield length, same[i:i + AT_ONCE]


def _filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A Bloom filter of the words of each length; all filters together keep below ``FILTER_BYTES``."""
    shard = F.least(F.length("word"), F.lit(LONGEST_OF_OWN + 1))
    counts = {r["shard"]: r["count"] for r in words.groupBy(shard.alias("shard")).count().collect()}
    wanted = {s: max(1, n * BITS_PER_WORD // 64) for s, n in counts.items()}
    shrink = max(1.0, 8 * sum(wanted.values()) / FILTER_BYTES)
    blocks = {s: 1 << int(n / shrink).bit_length() - 1 if n >= shrink else 1 for s, n in wanted.items()}

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, same in _by_length(batch["word"]):
                which = min(length, LONGEST_OF_OWN + 1)
                block, bits = _places((_letters(same) * _powers(length)).sum(axis=1, dtype=np.uint64), blocks[which])
                yield pd.DataFrame({"shard": which, "part": (block // PART).astype(int), "block": (block % PART).astype(int),
                                    "bits": bits.view(np.int64)})

    def packed(part: pd.DataFrame) -> pd.DataFrame:
        made = np.zeros(min(PART, blocks[int(part["shard"].iloc[0])]), np.uint64)
        np.bitwise_or.at(made, part["block"].to_numpy(), part["bits"].to_numpy().view(np.uint64))
        return pd.DataFrame({"shard": part["shard"].iloc[:1], "part": part["part"].iloc[:1], "made": [made.tobytes()]})

    parts = (words.select("word").mapInPandas(placed, "shard int, part int, block int, bits long")
             .groupBy("shard", "part").applyInPandas(packed, "shard int, part int, made binary").collect())
    filters = {s: np.zeros(n, np.uint64) for s, n in blocks.items()}
    for row in parts:
        made = np.frombuffer(row["made"], np.uint64)
        filters[row["shard"]][row["part"] * PART:row["part"] * PART + len(made)] = made
    return filters


def probable_edits(words: pd.Series, filters: dict[int, np.ndarray]) -> Iterator[tuple[str, str]]:
    """Words, each with an edit of it that passes the filter of its length."""

    def passing(sums: np.ndarray, length: int) -> np.ndarray:
        own = filters.get(min(length, LONGEST_OF_OWN + 1))
        if own is None:
            return np.zeros(sums.shape, bool)
        block, bits = _places(sums, len(own))
        return own[block] & bits == bits

    for length, same in _by_length(words):
        letters, powers = _letters(same), _powers(length)
        terms = letters * powers
        sums, before = terms.sum(axis=1, dtype=np.uint64), np.zeros(len(same), np.uint64)
        for i in range(length):
            # Without this letter, the ones after it move one place forward.
            after = (sums - before - terms[:, i]) * np.uint64(UNDO)
            hit = passing(before + after, length - 1)
            if i:
                hit &= letters[:, i] != letters[:, i - 1]
            yield from ((same[k], same[k][:i] + same[k][i + 1:]) for k in np.flatnonzero(hit))
            others = (sums - terms[:, i])[:, None] + LETTERS * powers[i]
            for k, j in np.argwhere((LETTERS > letters[:, i, None]) & passing(others, length)):
                yield same[k], same[k][:i] + chr(int(LETTERS[j])) + same[k][i + 1:]
            before = before + terms[:, i]


def count_words(docs: DataFrame, text: str = "text", shortest: int = SHORTEST, least_uses: int = LEAST_USES) -> DataFrame:
    """The words of all texts, A-Z lower-cased, with their number of uses ``n``, without short and rare ones."""
    found = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(rf"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))).alias("raw"))
    return (found.groupBy("raw").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(lower_ascii(F.col("raw")).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_uses))


def _roots(forms: DataFrame) -> DataFrame:
    """Where the forms (word, form) lead to in the end. Each round follows twice as many steps as the one before."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return roots


def group_spellings(docs: DataFrame, text: str = "text", shortest: int = SHORTEST, least_uses: int = LEAST_USES,
                    ratio: int = RATIO) -> DataFrame:
    """Every word of the texts with its number of uses ``n``, its ``form`` and its ``root``.

    Words are unbroken runs of the letters A-Z, a-z and U+00C0 to U+00FF, at least ``shortest`` long and used at least
    ``least_uses`` times in all; A-Z count as lower case. Two words are near if one inserted, deleted or replaced letter
    turns one into the other; ``n_near`` counts a word's near words. Its form is the most used of them (of equally
    used ones the first by code point) if that is used at least ``ratio`` times, 2 or more, as often, else null; ``form_n``
    is the form's ``n``. The root is where following the forms ends, the word itself without a form. Null and empty
    texts have no words; repeated rows count again; no other column is read.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    spark = docs.sparkSession
    checkpoint_dir(spark)
    words = count_words(docs, text, shortest, least_uses).checkpoint()
    filters = spark.sparkContext.broadcast(_filters(words))

    def edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = probable_edits(batch["word"], filters.value)
            while part := list(itertools.islice(found, 100_000)):
                yield pd.DataFrame(part, columns=["word", "edit"])

    # Editing is slow next to reading, so the words are spread over all cores first.
    spread = words.select("word").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    pairs = (spread.mapInPandas(edits, "word string, edit string")
             .join(words.select(F.col("word").alias("edit")), "edit", "left_semi").checkpoint())
    both = pairs.select("word", F.col("edit").alias("near")).union(pairs.select(F.col("edit").alias("word"), F.col("word").alias("near")))
    near = (both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    named = (words.join(near, "word", "left")
             .select("word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                     F.when(is_form, -F.col("best.less")).alias("form_n")).checkpoint())
    return (named.join(_roots(named.where("form IS NOT NULL").select("word", "form")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
