"""Manifest of a dataset as a tree of digests, with a proof for every row.

Each row's digest is a leaf. The leaves of a group (a language, say) are put in
key order and every eight neighbours are hashed together until one digest, the
group's, remains; the groups' digests make up the root in the same way. Whoever
keeps the root can tell later, from a row and its siblings alone, whether the row
is unchanged.

Leaves are dealt into superblocks of ``RUN ** levels`` neighbours. Each superblock
is first reduced to its top, and the tops, few thousandths of the rows, are
reduced level by level with plain aggregations. What a superblock needs from
outside, the siblings of its top and of all nodes above, is then cogrouped with
its leaves, where the tree is finished, proofs are joined and rows are checked.
No task ever holds more than a superblock, however large a group is.

Defined results: a null field counts as ``-``, a null group is a group of its own
and comes first, null keys come before others and rows with equal keys follow in
order of their digests. Equal rows have equal leaves at neighbouring places. An
empty table gives no rows. Other columns take no part.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.session import new_work_dir

#: Neighbours that are hashed together.
RUN = 8
#: Levels of the tree inside a superblock.
BLOCK_LEVELS = 4


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row's fields, each with its length in bytes, so that no two rows share an input."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def block_levels(leaves: list[str], tree_leaves: int, levels: int) -> list[list[str]]:
    """The nodes over a superblock's leaves, level by level, up to its only one. A tree of one leaf has no level more."""
    found = [leaves]
    while len(found) <= levels and tree_leaves > 1:
        nodes = found[-1]
        found.append([digest(nodes[i : i + RUN]) for i in range(0, len(nodes), RUN)])
        tree_leaves = -(-tree_leaves // RUN)
    return found


def levels_above(width: int) -> int:
    """Levels that reduce ``width`` nodes to one."""
    levels = 0
    while width > 1:
        width, levels = -(-width // RUN), levels + 1
    return levels


def with_outer_nodes(nodes: DataFrame, levels: int) -> DataFrame:
    """Add to each node of (``tree``, ``pos``, ``digest``, ``width``, the nodes of its level in the tree) its tree's
    ``top`` and ``path``: the digests before and after it, and after each node above it, on every level upwards."""
    runs = []
    for _ in range(levels):
        members = F.sort_array(F.collect_list(F.struct("pos", "digest")))
        run = nodes.groupBy("tree", F.expr(f"pos div {RUN}").alias("pos")).agg(members.alias("run"), F.max("width").alias("width"))
        run = run.select("tree", "pos", F.col("run.digest").alias("run"), "width")
        runs.append(run)
        # A tree that is already down to one node waits for the taller ones.
        joined = F.when(F.col("width") > 1, F.sha2(F.concat_ws("", "run"), 256)).otherwise(F.col("run")[0])
        nodes = run.select("tree", "pos", joined.alias("digest"), F.expr(f"(width + {RUN - 1}) div {RUN}").alias("width"))
    found = nodes.select("tree", "pos", F.col("digest").alias("top"), F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("path"))
    for run in reversed(runs):
        below = run.join(found, ["tree", "pos"]).select("tree", "pos", "top", "path", "run", "width", F.posexplode("run").alias("at", "digest"))
        sides = F.struct(
            F.concat_ws("", F.slice("run", F.lit(1), F.col("at"))).alias("before"),
            F.concat_ws("", F.slice("run", F.col("at") + 2, F.lit(RUN))).alias("after"),
        )
        path = F.when(F.col("width") > 1, F.concat(F.array(sides), "path")).otherwise(F.col("path"))
        found = below.select("tree", (F.col("pos") * RUN + F.col("at")).alias("pos"), "top", path.alias("path"))
    return found


def leaves_in_order(rows: DataFrame) -> DataFrame:
    """Add to (``group``, ``key``, ``leaf``, ...) the group's number ``tree``, the place ``pos`` in it and its ``leaves``."""
    spark = rows.sparkSession
    order = [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("leaf")]
    # Stored once, so that counts and places see the same partitions even if an executor is lost between them.
    location = new_work_dir(spark, "leaves")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()).write.parquet(location)
    placed = spark.read.parquet(location)
    counts = placed.groupBy("part", "group").agg(F.count("*").alias("rows"))
    groups = counts.groupBy("group").agg(F.sum("rows").alias("leaves"))
    # One row per group: languages or sources, not documents.
    groups = groups.withColumn("tree", F.row_number().over(Window.orderBy(F.col("group").asc_nulls_first())) - 1)
    before = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0))).alias("s")
    starts = starts.join(groups.alias("g"), F.expr("s.group <=> g.group")).select("part", F.col("s.group").alias("its_group"), "start", "leaves", "tree")
    inside = Window.partitionBy("part", "group").orderBy(*order[1:])
    numbered = placed.withColumn("row", F.row_number().over(inside) - 1).withColumnRenamed("part", "its_part")
    return numbered.join(starts, F.expr("its_part = part and group <=> its_group")).withColumn("pos", F.col("start") + F.col("row"))


def manifest(
    docs: DataFrame, fields: dict[str, Column], found: dict[str, Column], group_col: str = "lang", id_col: str = "doc_id", levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Build the tree over ``docs`` and check a later copy of each row against it.

    ``fields`` are a row's contents in the order in which they are hashed, ``found`` those of the later copy. Returns
    per row ``key``, ``leaf``, the group's digest ``subroot``, the ``root``, ``proof`` (digest of all siblings on the
    way to the root, from left to right on each level) and ``folded``, the root that the later copy leads to.
    """
    id_type = docs.schema[id_col].dataType
    rows = docs.select(
        F.col(group_col).alias("group"), F.col(id_col).alias("key"),
        row_digest(list(fields.values())).alias("leaf"), row_digest(list(found.values())).alias("found"),
    )
    placed = leaves_in_order(rows)
    size = RUN**levels
    leaves = placed.select("tree", F.expr(f"pos div {size}").alias("block"), "pos", "leaves", F.col("key").cast("string").alias("key"), "leaf", "found")

    def reduce(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        total = int(rows["leaves"].iloc[0])
        top = block_levels(rows["leaf"].tolist(), total, levels)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "pos": [key[1]], "digest": [top], "width": [-(-total // size)]})

    spark = docs.sparkSession
    location = new_work_dir(spark, "superblocks")
    schema = "tree int, pos long, digest string, width long"
    leaves.select("tree", "block", "pos", "leaves", "leaf").groupBy("tree", "block").applyInPandas(reduce, schema).write.parquet(location)
    tops = spark.read.parquet(location)
    widest, trees = tops.agg(F.coalesce(F.max("width"), F.lit(0)), F.count_distinct("tree")).first()

    inner = with_outer_nodes(tops, levels_above(widest))
    subroots = inner.where("pos = 0").select(F.lit(0).alias("tree"), F.col("tree").cast("long").alias("pos"), F.col("top").alias("digest"), F.lit(trees).alias("width"))
    outer = with_outer_nodes(subroots, levels_above(trees)).select(F.col("pos").alias("of"), F.col("top").alias("root"), F.col("path").alias("rest"))
    needed = inner.join(outer, F.col("tree") == F.col("of")).select(
        "tree", F.col("pos").alias("block"), F.col("top").alias("subroot"), "root",
        F.expr("transform(concat(path, rest), x -> x.before)").alias("before"),
        F.expr("transform(concat(path, rest), x -> x.after)").alias("after"),
    )

    def finish(rows: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        """Finish one superblock: siblings of each leaf inside it, then those from outside, and the root both lead to."""
        rows, above = rows.sort_values("pos"), outside.iloc[0]
        inside = block_levels(rows["leaf"].tolist(), int(rows["leaves"].iloc[0]), levels)[:-1]
        sides = list(zip(above["before"], above["after"], strict=True))
        beyond = [side for pair in sides for side in pair]
        proofs, folded = [], []
        for place, node in enumerate(rows["found"]):
            siblings = []
            for nodes in inside:
                start = place - place % RUN
                before, after = nodes[start:place], nodes[place + 1 : start + RUN]
                siblings += before + after
                node, place = digest([*before, node, *after]), place // RUN
            for before, after in sides:
                node = digest([before, node, after])
            proofs.append(digest(siblings + beyond))
            folded.append(node)
        return pd.DataFrame({
            "key": rows["key"], "leaf": rows["leaf"], "subroot": above["subroot"], "root": above["root"], "proof": proofs, "folded": folded,
        })

    checked = leaves.groupBy("tree", "block").cogroup(needed.groupBy("tree", "block")).applyInPandas(
        finish, "key string, leaf string, subroot string, root string, proof string, folded string"
    )
    return checked.withColumn("key", F.col("key").cast(id_type))
