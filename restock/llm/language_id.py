"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text in the tasks that read it and adds the counts up
by language and hash bucket, so all labelled rows take part and only languages x buckets numbers
reach the driver. The matrix of log-probabilities is broadcast, and texts are scored in batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.frames import boxed, unboxed

ORDERS = (1, 2, 3)
BUCKET_BITS = 15
UNDETERMINED = "und"
#: Characters that are hashed at once; a longer text is taken in pieces of this length.
PIECE = 1 << 20

_LETTERS: np.ndarray | None = None


def _letters() -> np.ndarray:
    global _LETTERS
    if _LETTERS is None:
        _LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _LETTERS


def _codes(piece: str) -> np.ndarray:
    """Code points with every non-letter as a blank."""
    codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(_letters()[codes], codes, np.uint32(32))


def _buckets(codes: np.ndarray, order: int, counted: int) -> np.ndarray:
    """A hash bucket for the n-gram that starts at each of the first ``counted`` positions; the last ones may run into blanks."""
    mixed = np.full(len(codes), order, np.uint64)
    for i in range(order):
        shifted = codes if i == 0 else np.concatenate([codes[i:], np.full(i, 32, np.uint32)])
        mixed = (mixed + shifted) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return ((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)[:counted]


def _batches(texts: pd.Series) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """Code points of several texts in a row, how many count, where each text begins, and which text it is.

    Two blanks before a text and one after it keep its n-grams apart from its neighbours'. A piece of a
    longer text ends its batch and brings the next characters along, so that no n-gram is lost at the cut.
    """
    held, owners, size = [], [], 0
    for i, text in enumerate(texts):
        if not any(map(str.isalpha, text or "")):
            continue
        text = f"  {text.lower()} "
        for at in range(0, len(text), PIECE):
            held.append(_codes(text[at:at + PIECE + max(ORDERS) - 1]))
            owners.append(i)
            size += min(PIECE, len(text) - at)
            if size >= PIECE:
                yield np.concatenate(held), size, np.cumsum([0, *map(len, held[:-1])]), np.array(owners)
                held, owners, size = [], [], 0
    if held:
        yield np.concatenate(held), size, np.cumsum([0, *map(len, held[:-1])]), np.array(owners)


class LanguageModel:
    """Log-probabilities of n-gram buckets by language."""

    def __init__(self, languages: list[str], weights: np.ndarray, priors: np.ndarray):
        self.languages, self.weights, self.priors = languages, weights, priors

    def predict(self, texts: pd.Series) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        total, seen = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), bool)
        if self.languages:
            for codes, counted, begins, owners in _batches(texts):
                for order in ORDERS:
                    np.add.at(total, owners, np.add.reduceat(self.weights[_buckets(codes, order, counted)], begins, axis=0))
                seen[owners] = True
        scores = total + self.priors
        scores -= scores.max(axis=1, keepdims=True, initial=-np.inf) if self.languages else 0
        chances = np.exp(scores)
        best = chances.argmax(axis=1) if self.languages else np.zeros(len(texts), int)
        names = [self.languages[b] if s else UNDETERMINED for b, s in zip(best, seen)]
        return names, np.where(seen, 1 / np.maximum(chances.sum(axis=1), 1), 0.0)


def train(docs: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learns from all rows with a text and a language; without any, every text is undetermined."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, rows in batch.groupby("lang"):
                into = found.setdefault(language, np.zeros((1 << BUCKET_BITS) + 1, np.int64))
                into[-1] += len(rows)
                for codes, counted, _, _ in _batches(rows["text"]):
                    for order in ORDERS:
                        into[:-1] += np.bincount(_buckets(codes, order, counted), minlength=1 << BUCKET_BITS)
        for language, counts in found.items():
            filled = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": language, "bucket": filled, "n": counts[filled]})

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = (labelled.mapInPandas(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), (1 << BUCKET_BITS) + 1))
    table[[languages.index(x) for x in counts["lang"]], counts["bucket"].astype(int)] = counts["n"]
    grams = table[:, :-1] + smoothing
    weights = np.log(grams / grams.sum(axis=1, keepdims=True)).T
    return LanguageModel(languages, np.ascontiguousarray(weights, np.float32), np.log(np.maximum(table[:, -1], 1)))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to every row, judged by the whole text alone.

    A text without letters, empty or null, is ``und`` with score 0. Input columns with the names of
    results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(texts)
        return pd.DataFrame({"lang_pred": pd.Series(names, dtype=object), "score": scores})

    judged = boxed(docs).withColumn("found", judge(F.col("row").getField(text)))
    return unboxed(judged, docs.columns, lang_pred=F.col("found.lang_pred"), score=F.col("found.score"))


def held_out(key: Column, folds: int = 5) -> Column:
    """One of ``folds`` parts of the rows by a checksum of their key as text; a null key is never held out."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == 0, F.lit(False))
