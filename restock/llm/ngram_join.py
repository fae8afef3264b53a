"""Documents whose sets of word n-grams overlap, by a blocked product of the document x n-gram matrix.

Rows are the distinct n-gram sets (documents with the same set are one row), columns the n-grams, and
the product of the matrix with its transpose holds the overlap of every two documents. Almost all of
it is never computed:

* Columns are ordered from rare to common by counts over the whole corpus. Two sets that are similar
  enough share a column among the first ``size - ceil(t * size) + 1`` of either, so only this block is
  multiplied first. Passages that many documents quote are common and stay outside it. Each column
  more in the block raises the overlap there that a link needs by one; the block is a twentieth of the
  set longer, so documents with a few chance columns in common drop out at once.
* Pairs whose sizes alone rule the similarity out are discarded, and so are those with too little in common
  in the first block. It is a fraction of the matrix row, so most comparisons never move a whole row.
* For the pairs left, the product is completed over all columns and the exact similarity decides.

What is asked for are groups of linked documents, not all links. So each shared column has a hub, one of
the sets that hold it, and all others are compared with that hub first. Two linked sets have a hub in common.
So only sets beside the same hub that are still in different groups are compared after that. They meet in blocks
of bounded size, two at a time, so no link is lost and a crowded hub is dealt out to many tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.components import merge_groups
from restock.llm.frames import join_lookup, small, unboxed
from restock.session import checkpoint_dir

WORDS = 5
PERCENT = 80
#: Hash buckets in which n-grams are counted for the column order; any order gives the same result.
BUCKET_BITS = 17
#: The part of a set by which the first block is longer, and the overlap in it that this asks for.
LONGER = 20
#: Columns of the sets that are compared at once, about.
BLOCK = 1 << 15

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams; a shorter text is one n-gram, an empty one none."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    at = np.flatnonzero(~SPACE[data])
    if not len(at):
        return np.zeros(0, np.uint64)
    starts = np.flatnonzero(np.append(True, np.diff(at) > 1))
    lengths = np.diff(np.append(starts, len(at)))
    powers = np.cumprod(np.full(lengths.max(), MULTIPLIER), dtype=np.uint64)
    place = np.arange(len(at)) - np.repeat(starts, lengths)
    word = _mix(np.add.reduceat((data[at] + np.uint64(1)) * powers[place], starts))
    size = min(words, len(word))
    last = len(word) - size + 1
    gram = np.full(last, size, np.uint64)
    for i in range(size):
        gram = _mix(gram * MULTIPLIER + word[i:i + last])
    gram.sort()
    return gram[np.append(True, gram[1:] != gram[:-1])]


def _buckets(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _packed(grams: np.ndarray) -> bytes:
    """A matrix row in six bytes a column: the upper three quarters of the hashes, which keep their order."""
    return (grams >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(row: bytes) -> np.ndarray:
    grams = np.zeros((len(row) // 6, 8), np.uint8)
    grams[:, 2:] = np.frombuffer(row, np.uint8).reshape(-1, 6)
    return grams.view(np.uint64).ravel()


def _set_id(grams: np.ndarray) -> int:
    """A number for the whole set; with the size of the set beside it, it identifies the set."""
    return int(_mix(np.array([_mix(grams ^ MULTIPLIER).sum(dtype=np.uint64)], np.uint64)).view(np.int64)[0])


def _bucket_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How often n-grams of each hash bucket occur in all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, _buckets(shingle_hashes(text, words)), 1)
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "hits": total[filled]})

    found = (docs.select("text").mapInPandas(count, "bucket long, hits long")
             .groupBy("bucket").agg(F.sum("hits").alias("hits")).toPandas())
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[found["bucket"].to_numpy(int)] = found["hits"]
    return counts


def _least_partner(size: int, percent: int) -> int:
    """The size of the smallest set that can be similar enough to one of ``size``, and the least overlap with any."""
    return -(-percent * size // 100)


def _least_overlap(size: Column) -> Column:
    """What two linked sets have in common in the first block, by the size of the smaller."""
    return 1 + F.floor(size / LONGER)


def _shared_by(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which of the sorted columns ``x`` the sorted columns ``y`` hold too."""
    return y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x


def _rows_of(pairs: DataFrame, sets: DataFrame, a: str, b: str) -> DataFrame:
    """``pairs`` with the whole matrix rows of both: ``left`` for column ``a``, ``right`` for ``b``."""
    left = sets.select(F.col("node").alias(a), F.col("grams").alias("left"))
    right = sets.select(F.col("node").alias(b), F.col("grams").alias("right"))
    return pairs.join(left, a).join(right, b)


def _against_hubs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Each ``node`` beside its ``hub``: their sizes and overlap."""

    @F.pandas_udf("size long, hub_size long, overlap long")
    def compared(left: pd.Series, right: pd.Series) -> pd.DataFrame:
        rows = []
        for a, b in zip(left, right):
            x, y = _unpacked(a), _unpacked(b)
            rows.append((len(x), len(y), int(_shared_by(x, y).sum())))
        return pd.DataFrame(rows, columns=["size", "hub_size", "overlap"])

    found = _rows_of(pairs, sets, "node", "hub").select("node", "hub", compared("left", "right").alias("found"))
    return found.select("node", "hub", "found.*")


def _may_link(pairs: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``node``, ``hub`` that can be linked by their sizes and by what they share in the first block."""
    hubs = firsts.select(F.col("node").alias("hub"), F.col("size").alias("hub_size"), F.col("first").alias("hub_first"))
    both = pairs.join(firsts.select("node", "size", "first"), "node").join(hubs, "hub")
    smaller, larger = F.least("size", "hub_size"), F.greatest("size", "hub_size")
    # Columns of one set that look the same by half of their hash count once in the intersection.
    alike = F.size("first") - F.size(F.array_distinct("first"))
    common = F.size(F.array_intersect("first", "hub_first")) + alike
    return both.where((100 * smaller >= percent * larger) & (common >= _least_overlap(smaller))).select("node", "hub")


def _in_blocks(apart: DataFrame, rows: DataFrame, length: Column, fields: list[str]) -> DataFrame:
    """The sets beside each hub, dealt into blocks of bounded ``length``: a row with a list ``sets`` for every two blocks."""
    blocks = apart.groupBy("hub").agg(F.least(F.ceil(F.sum(length) / BLOCK), F.count(F.lit(1))).cast("int").alias("blocks"))
    dealt = apart.join(blocks, "hub").withColumn("block", F.pmod(F.hash("node"), "blocks"))
    # Every block meets all blocks, itself included.
    met = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")}).drop("blocks", "with")
    return met.join(rows, "node").groupBy("hub", "low", "high").agg(F.collect_list(F.struct(*fields)).alias("sets"))


def _overlaps(block: np.ndarray, node: np.ndarray, label: np.ndarray, rows: list[np.ndarray],
              possible: Callable[[int], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each set of two blocks: its place, the ``possible`` partners of other groups, and the overlap with every set."""
    lengths = np.array([len(r) for r in rows])
    starts = np.append(0, np.cumsum(lengths)[:-1])
    columns = np.unique(np.concatenate(rows), return_inverse=True)[1]
    alone = block.min() == block.max()
    for i, (start, length) in enumerate(zip(starts, lengths)):
        other = (label != label[i]) & ((node > node[i]) if alone else (block > block[i])) & possible(i)
        if other.any():
            held = np.zeros(len(columns), np.int64)
            held[columns[start:start + length]] = 1
            yield i, other, np.add.reduceat(held[columns], starts)


def _with_partners(apart: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """The sets ``hub``, ``node`` that can be linked with one of another group beside the same hub, by their first blocks."""

    @F.pandas_udf("array<long>")
    def partnered(block: pd.Series, node: pd.Series, label: pd.Series, size: pd.Series, first: pd.Series) -> pd.Series:
        out = []
        for blocks, nodes, labels, sizes, rows in zip(block, node, label, size, first):
            def possible(i: int) -> np.ndarray:
                return 100 * np.minimum(sizes[i], sizes) >= percent * np.maximum(sizes[i], sizes)

            found = np.zeros(len(nodes), bool)
            for i, other, common in _overlaps(blocks, nodes, labels, list(rows), possible):
                other &= common >= 1 + np.minimum(sizes[i], sizes) // LONGER
                found |= other
                found[i] |= other.any()
            out.append(nodes[found])
        return pd.Series(out, dtype=object)

    fields = ["block", "node", "label", "size", "first"]
    beside = apart.select("hub", "node", "label", "size")
    length = F.col("size") * (1 - percent / 100 + 1 / LONGER)  # of the first block
    lists = _in_blocks(beside, firsts.select("node", "first"), length, fields)
    return lists.select("hub", F.explode(partnered(*[F.col(f"sets.{c}") for c in fields])).alias("node")).distinct()


def _links_beside_hubs(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The linked pairs ``a``, ``b`` among sets of different groups beside the same hub.

    The sets beside a hub are dealt into blocks, and every two blocks meet once. The overlaps with the hub,
    where they are known, already rule some pairs out; for the others, whole matrix rows are compared.
    """

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def linked(block: pd.Series, node: pd.Series, label: pd.Series, overlap: pd.Series, grams: pd.Series) -> pd.Series:
        out = []
        for blocks, nodes, labels, overlaps, packed in zip(block, node, label, overlap, grams):
            rows = [_unpacked(p) for p in packed]
            sizes = np.array([len(r) for r in rows])

            def possible(i: int) -> np.ndarray:
                most = np.minimum(overlaps[i], overlaps) + np.minimum(sizes[i] - overlaps[i], sizes - overlaps)
                return ~((100 + percent) * most < percent * (sizes[i] + sizes))  # true for NaN

            pairs = []
            for i, other, common in _overlaps(blocks, nodes, labels, rows, possible):
                enough = (100 + percent) * common >= percent * (sizes[i] + sizes)
                pairs += [{"a": int(nodes[i]), "b": int(b)} for b in nodes[other & enough]]
            out.append(pairs)
        return pd.Series(out, dtype=object)

    fields = ["block", "node", "label", "overlap", "grams"]
    known = apart.withColumn("overlap", F.coalesce(F.col("overlap").cast("double"), F.lit(float("nan"))))
    lists = _in_blocks(known, sets, F.col("size"), fields)
    return lists.select(F.inline(linked(*[F.col(f"sets.{c}") for c in fields]))).distinct()


def _hubs_to_compare(shared: DataFrame, percent: int) -> DataFrame:
    """The pairs ``node``, ``hub`` that are enough to find all links.

    The hub of a column is, of the sets that hold it, the one with the most widely held columns. Two linked
    sets share several columns of the first block. Of the hubs of these, the one closest to the sets around it
    is enough, so a set may leave out its least close hubs, as long as they have fewer columns.
    """
    hub = F.max(F.struct("fame", "node")).over(Window.partitionBy("gram"))["node"]
    columns = shared.withColumn("hub", hub).groupBy("node", "hub", "size").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    close = columns.groupBy("hub").agg((F.sum("n") / F.sum("size")).alias("close"))
    so_far = Window.partitionBy("node").orderBy("close", "hub").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (columns.join(close, "hub").withColumn("so_far", F.sum("n").over(so_far))
            .where(F.col("so_far") >= _least_overlap(F.ceil(F.col("size") * percent / 100)))
            .where("node != hub").select("node", "hub", "size").checkpoint())


def _linked_groups(shared: DataFrame, firsts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Groups (node, label) of linked sets.

    ``shared`` holds column, node, size and fame of the first block, ``firsts`` the same columns as a list for each node.
    """
    beside = _hubs_to_compare(shared, percent)
    labels = firsts.select("node", F.col("node").alias("label"))
    compared = _against_hubs(_may_link(beside.select("node", "hub"), firsts, percent), sets).checkpoint()
    linked = compared.where((100 + percent) * F.col("overlap") >= percent * (F.col("size") + F.col("hub_size")))
    labels = merge_groups(labels, linked.select(F.col("node").alias("a"), F.col("hub").alias("b")))

    # Where all sets beside a hub are in one group by now, nothing is left to compare.
    apart = beside.join(labels, "node")
    mixed = apart.groupBy("hub").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    apart = apart.join(mixed.select("hub"), "hub").checkpoint()
    apart = apart.join(_with_partners(apart, firsts, percent), ["hub", "node"])
    apart = apart.join(compared.select("hub", "node", "overlap"), ["hub", "node"], "left").checkpoint()
    return merge_groups(labels, _links_beside_hubs(apart, sets, percent))


def link_similar(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Adds ``n_shingles`` and ``component_id`` to every row.

    Two documents link when the overlap of their n-gram sets is at least ``percent`` of their union;
    ``component_id`` is the smallest id that links lead to. A-Z count as lower case. Documents without
    words, null texts included, have no n-grams and link with nothing: their id is their own. A null id
    takes the id of its group. The text is not returned; input columns named like results are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    names = [c for c in docs.columns if c != text]
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(doc_id).alias("id"),
                        F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    counts = docs.sparkSession.sparkContext.broadcast(_bucket_counts(texts, words))

    @F.pandas_udf("node long, size long, first binary")
    def first_block(values: pd.Series) -> pd.DataFrame:
        rows = []
        for value in values:
            grams = shingle_hashes(value, words)
            need = _least_partner(len(grams), percent)
            order = np.argsort(counts.value[_buckets(grams)], kind="stable")
            # Half of each hash is enough here. Two columns that look the same by it only add pairs to compare.
            first = grams[order[:len(grams) - need + 1 + len(grams) // LONGER]].astype(np.uint32)
            rows.append((_set_id(grams), len(grams), first.tobytes()))
        return pd.DataFrame(rows, columns=["node", "size", "first"])

    @F.pandas_udf("array<int>")
    def columns_of(packed: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(p, np.int32) for p in packed], dtype=object)

    @F.pandas_udf("binary")
    def whole_row(values: pd.Series) -> pd.Series:
        return pd.Series([_packed(shingle_hashes(v, words)) for v in values], dtype=object)

    found = texts.withColumn("found", first_block("text")).select("row", "id", "text_key", "found.*").checkpoint()
    distinct = (found.where("size > 0").groupBy("node", "size")
                .agg(F.min(F.struct("text_key", "id")).alias("text"), F.min("first").alias("first")))
    # Both sides of the join read the same columns, so the block is shuffled once for the two.
    block = distinct.select("node", F.explode(columns_of("first")).alias("gram")).repartition("gram")
    common = (block.groupBy("gram").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count(F.lit(1)).cast("int").alias("held"))
              .where("low != high").select("gram", "held"))
    shared = block.join(common, "gram").checkpoint()
    firsts = shared.groupBy("node").agg(F.collect_list("gram").alias("first"), F.sum("held").alias("held"))
    firsts = (distinct.select("node", "size", "text").join(firsts, "node")
              .where(F.size("first") >= _least_overlap(F.ceil(F.col("size") * percent / 100)))
              .withColumn("fame", (F.col("held") / F.col("size")).cast("float")).drop("held").checkpoint())
    shared = shared.select("gram", "node").join(small(firsts.select("node", "size", "fame")), "node")
    wanted = firsts.select("node", "text.text_key", F.col("text.id").alias("wanted_id"))
    sets = (join_lookup(texts.withColumnRenamed("text_key", "k").select("id", "text", "k"), wanted,
                        (F.col("k") == F.col("text_key")) & F.col("id").eqNullSafe(F.col("wanted_id")))
            .select("node", "text").withColumn("grams", whole_row("text")).select("node", "grams"))
    # The matrix rows are dealt out by node once and stay there: later joins bring the pairs to them.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = sets.repartition(parts, "node").dropDuplicates(["node"]).persist(StorageLevel.DISK_ONLY)
    labels = _linked_groups(shared, firsts.select("node", "size", "first"), sets, percent).withColumnRenamed("node", "labelled")
    sets.unpersist()
    grouped = found.join(labels, F.col("node") == F.col("labelled"), "left").withColumn(
        "group", F.when(F.col("size") > 0, F.coalesce("label", "node"))).select("row", "id", "size", "group")
    smallest = grouped.where("group IS NOT NULL").groupBy(F.col("group").alias("g")).agg(F.min("id").alias("component"))
    out = grouped.join(smallest, F.col("group") == F.col("g"), "left")
    return unboxed(out, names, n_shingles=F.col("size"), component_id=F.coalesce("component", "id"))


def keep_one_of_each_group(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents without the further members of each group of linked ones, with their columns as they are.

    Rows are told apart by a number, so null and repeated ids do no harm. A row's number depends on how the
    rows are dealt out to tasks, which changes when executors come or go. So the rows are written once with
    their numbers, below the session's shared checkpoint folder, and every step reads them from there.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/numbered-{uuid.uuid4()}"
    (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.monotonically_increasing_id().alias("number"))
     .write.parquet(folder))
    rows = spark.read.parquet(folder)
    groups = link_similar(rows.select("number", F.col("row").getField(text).alias("text")), doc_id="number", **options)
    further = groups.where("number != component_id").select("number").checkpoint()
    return unboxed(rows.join(small(further), "number", "left_anti"), docs.columns)
