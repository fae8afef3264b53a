"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other. Each has a logistic model over hashed words and
word beginnings, and also sees the probabilities of the categories before it. In training those come
from models that did not see the row (out-of-fold), so a later model learns how far to trust them.

Models are fitted on a bounded sample of the labelled documents (``max_rows``, the smallest hashes of
their ids); every document is then scored as a whole in one pass without a shuffle.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.decontamination import NORMALISED
from restock.llm.frames import boxed, unboxed
from restock.session import checkpoint_dir

BUCKETS = 1 << 18
#: Word beginnings of these lengths in bytes are features beside whole words.
BEGINNINGS = range(3, 10)
MAX_ROWS = 8000
FOLDS = 3
#: Features a model may use: those most associated with its category.
SELECTED = 1024
REMEMBERED_WORDS = 500_000


def _words(text: str | None) -> set[bytes]:
    return set((text or "").lower().encode("utf-8", "surrogatepass").translate(NORMALISED).split())


def _features(word: bytes) -> list[int]:
    parts = [word + b" ", *[word[:n] for n in BEGINNINGS if n <= len(word)]]
    return [zlib.crc32(p) % BUCKETS for p in parts]


@dataclass
class Link:
    """The model of one category."""

    name: str
    weights: np.ndarray
    earlier: np.ndarray
    bias: float
    threshold: float = 0.5

    def chance(self, words: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(words + earlier @ self.earlier + self.bias, -50, 50)))


@dataclass
class ToxicityChain:
    links: list[Link]
    #: Words met before: those without any weight, which are most, and the weights of the others.
    _plain: set[bytes] = field(default_factory=set)
    _weighted: dict[bytes, np.ndarray] = field(default_factory=dict)

    def predict(self, texts: pd.Series) -> np.ndarray:
        """The probability of each category for each text."""
        table = np.stack([link.weights for link in self.links], axis=1)
        used = set(np.flatnonzero(table.any(axis=1)).tolist())
        sums = np.zeros((len(texts), len(self.links)))
        for i, text in enumerate(texts):
            for word in _words(text) - self._plain:
                found = self._weighted.get(word)
                if found is None:
                    features = _features(word)
                    if used.isdisjoint(features):
                        self._plain.add(word)
                        continue
                    found = self._weighted[word] = table[features].sum(axis=0)
                sums[i] += found
            if len(self._plain) + len(self._weighted) > REMEMBERED_WORDS:
                self._plain.clear()
                self._weighted.clear()
        chances = np.zeros_like(sums)
        for k, link in enumerate(self.links):
            chances[:, k] = link.chance(sums[:, k], chances[:, :k])
        return chances


def _association(seen: np.ndarray, with_category: np.ndarray, mean: float) -> np.ndarray:
    """How far each feature's rate of the category is from the mean, in standard deviations; 0 for rare ones."""
    return np.where(seen < 5, 0, np.abs(with_category - seen * mean) / np.sqrt(seen * mean * (1 - mean) + 1))


def _worth_keeping(seen: np.ndarray, with_category: np.ndarray, means: np.ndarray) -> np.ndarray:
    """The features that any model may want: a few times as many for each category as a model uses."""
    keep = np.zeros(BUCKETS, bool)
    for found, mean in zip(with_category, np.clip(means, 1e-4, 1 - 1e-4)):
        keep[np.argsort(-_association(seen, found, mean), kind="stable")[:4 * SELECTED]] = True
    return keep


def _feature_counts(rows: DataFrame, categories: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each feature occurs in all rows, and in those of each category; counted in the executors."""
    truths = [f"c{i}" for i in range(categories)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((categories + 1, BUCKETS))
        for batch in batches:
            for packed, truth in zip(batch["features"], batch[truths].to_numpy(float)):
                row = np.frombuffer(packed, np.uint32)
                for k in (0, *np.flatnonzero(truth) + 1):
                    np.add.at(total[k], row, 1)
        filled = np.flatnonzero(total[0])
        yield pd.DataFrame({"feature": filled} | {f"n{k}": total[k, filled] for k in range(categories + 1)})

    names = [f"n{k}" for k in range(categories + 1)]
    found = (rows.mapInPandas(count, ", ".join(["feature long", *[f"{n} double" for n in names]]))
             .groupBy("feature").agg(*[F.sum(n).alias(n) for n in names]).toPandas())
    total = np.zeros((categories + 1, BUCKETS))
    total[:, found["feature"].to_numpy(int)] = found[names].to_numpy(float).T
    return total[0], total[1:]


class _Rows:
    """Sparse rows of features with their counts."""

    def __init__(self, packed: Sequence[bytes]):
        parts = [np.frombuffer(p, np.uint32).reshape(2, -1) for p in packed]
        self.n = len(parts)
        self.column, self.count = np.concatenate([np.zeros((2, 0), np.uint32), *parts], axis=1).astype(np.int64)
        self.row = np.repeat(np.arange(self.n), [p.shape[1] for p in parts])

    def score(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights=weights[self.column] * self.count, minlength=self.n)

    def fit(self, name: str, use: np.ndarray, truth: np.ndarray, earlier: np.ndarray, steps: int = 200) -> Link:
        """Logistic regression on the rows marked in ``use``, by gradient steps with adaptive rates (Adam)."""
        total, mean = max(use.sum(), 1), np.clip(truth[use].mean() if use.any() else 0.0, 1e-4, 1 - 1e-4)
        own = use[self.row]
        seen = np.bincount(self.column[own], weights=self.count[own], minlength=BUCKETS)
        with_category = np.bincount(self.column[own], weights=truth[self.row[own]] * self.count[own], minlength=BUCKETS)
        chosen = np.argsort(-_association(seen, with_category, mean), kind="stable")[:SELECTED]
        place = np.full(BUCKETS, -1)
        place[chosen] = np.arange(len(chosen))
        held = own & (place[self.column] >= 0)
        column, row, count = place[self.column[held]], self.row[held], self.count[held]
        size, n_earlier = len(chosen), earlier.shape[1]
        weights = np.zeros(size + n_earlier + 1)
        weights[-1] = np.log(mean / (1 - mean))
        slope, spread = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, steps + 1):
            score = np.bincount(row, weights=weights[column] * count, minlength=self.n) + earlier @ weights[size:-1] + weights[-1]
            error = np.where(use, 1 / (1 + np.exp(-np.clip(score, -50, 50))) - truth, 0) / total
            gradient = np.concatenate([np.bincount(column, weights=error[row] * count, minlength=size), error @ earlier, [error.sum()]])
            gradient[:-1] += 1e-4 * weights[:-1]
            slope, spread = 0.9 * slope + 0.1 * gradient, 0.999 * spread + 0.001 * gradient ** 2
            weights -= 0.1 * (slope / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        full = np.zeros(BUCKETS, np.float32)
        full[chosen] = weights[:size]
        return Link(name, full, weights[size:-1], float(weights[-1]))


def _best_threshold(chance: np.ndarray, truth: np.ndarray) -> float:
    """Where the harmonic mean of precision and recall is highest; between two rows' probabilities."""
    order = np.argsort(-chance, kind="stable")
    hits = np.cumsum(truth[order])
    score = 2 * hits / (np.arange(1, len(order) + 1) + max(truth.sum(), 1))
    last = np.flatnonzero(np.append(np.diff(chance[order]) != 0, True))
    best = last[score[last].argmax()]
    below = chance[order][best + 1] if best + 1 < len(order) else 0.0
    return float((chance[order][best] + below) / 2)


def _fit_chain(found: pd.DataFrame, categories: Sequence[str]) -> ToxicityChain:
    """The chain from rows of ``key``, ``c0``, ``c1``, ... and packed ``features``."""
    found = found.sort_values("key", kind="stable").drop_duplicates("key")
    rows, links = _Rows(found["features"].to_numpy()), []
    fold = np.array([zlib.crc32(str(k).encode()) % FOLDS for k in found["key"]], int)
    earlier = np.zeros((rows.n, 0))
    for i, name in enumerate(categories):
        truth, unseen = found[f"c{i}"].to_numpy(float), np.zeros(rows.n)
        for k in range(FOLDS):
            part = rows.fit(name, fold != k, truth, earlier)
            unseen[fold == k] = part.chance(rows.score(part.weights), earlier)[fold == k]
        link = rows.fit(name, np.ones(rows.n, bool), truth, earlier)
        link.threshold = _best_threshold(unseen, truth) if truth.any() else 1.0
        links.append(link)
        earlier = np.column_stack([earlier, unseen])
    return ToxicityChain(links)


def train_chain(docs: DataFrame, labels: DataFrame, categories: dict[str, str], text: str = "text",
                key: str = "doc_id", max_rows: int = MAX_ROWS) -> ToxicityChain:
    """Learns ``categories`` in their order from the labels, each a condition on them in SQL.

    Rows without a text or with a null category are not learnt from. Of labels or texts with the same key
    any one is used, so reruns over repeated keys may differ. Without any labelled rows every
    probability is near zero and nothing is marked.
    """

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array([f for w in sorted(_words(t)) for f in _features(w)], np.uint32).tobytes() for t in texts], dtype=object)

    wanted = [F.expr(c).cast("double").alias(f"c{i}") for i, c in enumerate(categories.values())]
    known = labels.select(F.col(key).alias("key"), *wanted).dropna().dropDuplicates(["key"])
    sample = known.orderBy(F.xxhash64("key"), "key").limit(max_rows)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text IS NOT NULL")
    checkpoint_dir(docs.sparkSession)
    found = texts.join(F.broadcast(sample), "key").withColumn("features", features("text")).drop("text").checkpoint()
    # Whole texts have any number of features. Only the few that a model may use come to the driver.
    seen, with_category = _feature_counts(found, len(categories))
    means = found.agg(*[F.coalesce(F.avg(f"c{i}"), F.lit(0.0)) for i in range(len(categories))]).first()
    keep = docs.sparkSession.sparkContext.broadcast(_worth_keeping(seen, with_category, np.array(means)))

    @F.pandas_udf("binary")
    def kept(packed: pd.Series) -> pd.Series:
        rows = [np.unique(row[keep.value[row]], return_counts=True) for row in (np.frombuffer(p, np.uint32) for p in packed)]
        return pd.Series([np.stack([column, count.astype(np.uint32)]).tobytes() for column, count in rows], dtype=object)

    names = list(categories)
    columns = ["key", *[f"c{i}" for i in range(len(names))], "features"]

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chain = _fit_chain(pd.concat([pd.DataFrame(columns=columns), *batches], ignore_index=True), names)
        yield pd.DataFrame({"chain": [pickle.dumps(chain)]})

    # One task fits the chain, as the sample and the features are bounded; the driver only gets the weights.
    trained = found.withColumn("features", kept("features")).select(*columns).repartition(1).mapInPandas(fitted, "chain binary").first()
    return pickle.loads(trained["chain"]) if trained else _fit_chain(pd.DataFrame(columns=columns), names)


def score_toxicity(docs: DataFrame, chain: ToxicityChain, text: str = "text", result: str = "toxic") -> DataFrame:
    """Adds the probability of each category as ``p_<category>`` and ``result``: whether the last one is reached.

    Texts without words, empty or null, are never marked. Input columns with the names of results
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    @F.pandas_udf("array<double>")
    def predict(texts: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.predict(texts)), dtype=object)

    judged = boxed(docs).withColumn("chances", predict(F.col("row").getField(text)))
    marked = (F.element_at("chances", -1) > chain.links[-1].threshold) & F.coalesce(
        F.col("row").getField(text).rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"), F.lit(False))
    return unboxed(judged, docs.columns, **{f"p_{link.name}": F.get("chances", F.lit(i)) for i, link in enumerate(chain.links)},
                   **{result: marked})
