"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed number of characters. Equal blocks get the same
integer name and different blocks different ones. Then neighbouring names are paired and
each distinct pair gets a name again, which halves the sequence, until one name is left
for each text. Names are given by grouping on the content itself, never on a hash, so
two texts share a name exactly when they are equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.storage import written

BLOCK_CHARS = 4096


def _named(rows: DataFrame, content: Sequence[str]) -> DataFrame:
    """Replace the ``content`` columns by ``name``, an integer that equal contents share.

    The name is the smallest slot number among equal contents. The aggregate combines
    before its shuffle, and the join back splits oversized partitions, so content that
    a third of all rows share does not land in one task.
    """
    names = rows.groupBy(*content).agg(F.min("slot").alias("name"))
    return rows.join(names, list(content)).drop("slot", *content)


def block_identities(docs: DataFrame, keep: Sequence[str], text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``keep`` columns, ``row``, ``length_class`` and ``identity`` for each row of ``docs``.

    Two rows have equal texts exactly when ``(length_class, identity)`` are equal. A null
    text counts as empty. ``row`` numbers the rows, so repeated ids stay apart. ``keep``
    must not hold columns named row, blocks, part, block, slot or name.
    """
    blocks = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    cut = (
        docs.select(*keep, blocks.alias("cut"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("blocks", F.size("cut"))
        .select(*keep, "row", "blocks", F.posexplode_outer("cut").alias("part", "block"))
        .select(*keep, "row", "blocks", F.coalesce("part", F.lit(0)).alias("part"), F.coalesce("block", F.lit("")).alias("block"))
        .withColumn("slot", F.monotonically_increasing_id())
    )
    level = written(_named(cut, ["block"]), "block-names")
    longest = level.agg(F.max("blocks")).first()[0] or 0
    finished = [level.where("blocks <= 1")]
    active, left = level.where("blocks > 1"), longest
    size = F.col("blocks")  # names left of each text, halved (rounded up) at every level
    while left > 1:
        left, size = (left + 1) // 2, F.ceil(size / 2)
        pairs = (
            active.groupBy("row", F.floor(F.col("part") / 2).cast("int").alias("pair"))
            .agg(
                *(F.max(F.when(F.col("part") == 0, F.col(c))).alias(c) for c in keep),
                F.first("blocks").alias("blocks"),
                F.max(F.when(F.col("part") % 2 == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(F.col("part") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            )
            .withColumnRenamed("pair", "part")
            .withColumn("slot", F.monotonically_increasing_id())
        )
        level = written(_named(pairs, ["left", "right"]), "pair-names")
        finished.append(level.where(size <= 1))
        active = level.where(size > 1)
    out = finished[0]
    for rows in finished[1:]:
        out = out.unionByName(rows)
    return out.select(*keep, "row", F.col("blocks").alias("length_class"), F.col("name").alias("identity"))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", keep: Sequence[str] = (), text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, the ``keep`` columns, ``keep_id``,
    ``group_size`` and ``kept``.

    Of rows with equal texts, the one with the largest ``key`` is kept; among repeated
    keys one row. A null key counts as the smallest. An empty table gives no rows.
    """
    named = block_identities(docs, [key, *keep], text)
    groups = named.groupBy("length_class", "identity").agg(
        F.count(F.lit(1)).alias("group_size"), F.max(F.struct(key, "row")).alias("best")
    )
    return named.join(groups, ["length_class", "identity"]).select(
        key, *keep, F.col(f"best.{key}").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept")
    )
