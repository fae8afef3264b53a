"""Groups of byte-identical texts by distributed most-significant-digit radix partitioning.

All rows start in one group. Each pass splits the groups by the next bytes of their texts and sets
aside every row that is then alone, and every text that has ended. Only rows that still share all
bytes so far carry the rest of their text into the next pass, which reads a wider digit. Two texts
end in the same group exactly when all their bytes agree, so no digest decides equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.frames import unboxed
from restock.session import checkpoint_dir

FIRST_DIGIT = 64
GROWTH = 16
#: Digits are grouping keys; this keeps one key well below the memory page of an aggregation.
WIDEST_DIGIT = 1 << 18


def _split(rows: DataFrame, depth: int, width: int) -> DataFrame:
    """One pass: ``name`` is null for a row now alone, ``rest`` is null once a row's place is settled."""
    keyed = rows.withColumns({"digit": F.substring("rest", 1, width), "ended": F.length("rest") <= width})
    # Before the first checkpoint rows have no stable number, but there the digit itself is a name.
    name = F.first("digit") if depth == 1 else F.min("number").cast("string").cast("binary")
    shared = (keyed.groupBy("name", "digit", "ended").agg(F.count(F.lit(1)).alias("n"), name.alias("next"))
              .where("n > 1").select(F.col("name").alias("g"), F.col("digit").alias("d"), F.col("ended").alias("e"), "next"))
    joined = keyed.join(shared, (keyed["name"] == shared["g"]) & (keyed["digit"] == shared["d"])
                        & (keyed["ended"] == shared["e"]), "left")
    number = F.monotonically_increasing_id() if depth == 1 else F.col("number")
    return joined.select("row", number.alias("number"), F.lit(depth).alias("depth"), F.col("next").alias("name"),
                         F.when(F.col("next").isNotNull() & ~F.col("ended"),
                                F.expr(f"substring(rest, {width + 1})")).alias("rest"))


def group_equal_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Adds ``keep_id``, ``group_size`` and ``kept`` to every row; rows with equal ``text`` form a group.

    The row with the largest id stays; of repeated ids one row stays, and null ids stay last. A null
    text equals an empty one. The text itself is not returned; the other columns are. Input columns with the names of results are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    names = [c for c in docs.columns if c != text]
    row = F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")
    active = docs.select(row, F.coalesce(text, F.lit("")).cast("binary").alias("rest"), F.lit(b"").alias("name"))
    settled, depth, width = None, 1, FIRST_DIGIT
    while True:
        state = _split(active, depth, width).checkpoint()
        done = state.where("rest IS NULL").drop("rest")
        settled = done if settled is None else settled.unionByName(done)
        active = state.where("rest IS NOT NULL")
        if active.isEmpty():
            break
        depth, width = depth + 1, min(width * GROWTH, WIDEST_DIGIT)
    member_id = F.col("row").getField(doc_id)
    groups = (settled.where("name IS NOT NULL").groupBy("depth", "name")
              .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct(member_id.alias("id"), "number")).alias("best"))
              .select(F.col("depth").alias("d"), F.col("name").alias("g"), "n", "best"))
    out = settled.join(groups, (settled["depth"] == groups["d"]) & (settled["name"] == groups["g"]), "left")
    alone = F.col("n").isNull()
    return unboxed(out, names, keep_id=F.when(alone, member_id).otherwise(F.col("best.id")),
                   group_size=F.coalesce("n", F.lit(1).cast("long")),
                   kept=alone | (F.col("best.number") == F.col("number")))
