"""A Merkle tree over the rows of a dataset: one hash stands for all of them, and each row can be proven with a few others.

The hash of a node is the SHA-256 of its children's hashes as hexadecimal text, first child first. Every two neighbours have
one parent; a last node without a neighbour has a parent of its own. Each group of rows, such as a language, has a tree,
and the roots of the groups, in order of the group's name, have a tree above them.

Nodes stay in the rows of their first leaf, so the neighbour of a node at level k lies 2^k rows away. Windows over runs of
2^LEVELS rows therefore build LEVELS levels at once with lag and lead of fixed offsets; the nodes that are left are the rows
of the next turn. So no task holds more than a run, and a turn has 2^LEVELS times fewer rows than the one before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.llm.texts import stored
from pulseboard.operators.ranks import numbered

#: 2^LEVELS rows fit the rows that a Spark window keeps in memory.
LEVELS = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: What stands before and behind a node's hash in the text that its parent hashes.
SIDES = "array<struct<left: string, right: string>>"


def row_hash(*fields: str | Column) -> Column:
    """SHA-256 over the fields, each as its number of UTF-8 bytes, a colon and its text, or as ``-`` if it is null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def climbed(nodes: DataFrame, levels: int) -> DataFrame:
    """``levels`` levels above ``nodes`` (group, slot, node, size): ``top`` in each run's first row and the sides of each level.

    ``size`` is the number of nodes of the group. Levels above a group's root are left out.
    """
    rows = nodes.withColumns({"run": F.shiftright("slot", levels), "top": F.col("node")})
    run = Window.partitionBy("group", "run").orderBy("slot")
    for level in range(levels):
        step = 1 << level
        first, pair = F.col("slot") % step == 0, F.col("slot") % (2 * step) == 0
        rows = rows.withColumns({"_before": F.lag("top", step).over(run), "_behind": F.lead("top", step).over(run)})
        # The last node of a group may have no neighbour.
        behind, open_ = F.coalesce("_behind", F.lit("")), F.col("size") > step
        sides = F.struct(F.when(pair, "").otherwise(F.col("_before")).alias("left"), F.when(pair, behind).otherwise("").alias("right"))
        parent = F.when(open_, F.sha2(F.concat("top", behind), 256)).otherwise(F.col("top"))
        rows = rows.withColumns({f"sides_{level}": F.when(first & open_, F.array(sides)), "top": F.when(pair, parent)})
    return rows.drop("_before", "_behind")


def with_paths(rows: DataFrame, levels: int) -> DataFrame:
    """Replace the sides of single levels by ``path``: those of all levels above each row, lowest first."""
    run = Window.partitionBy("group", "run").orderBy("slot")
    nothing = F.array().cast(SIDES)
    rows = rows.withColumn("path", F.when(F.col("slot") % (1 << levels) == 0, nothing))
    for level in reversed(range(levels)):
        step = 1 << level
        rows = rows.withColumn("_before", F.lag("path", step).over(run))
        above = F.when(F.col("slot") % (2 * step) == 0, F.col("path")).otherwise(F.col("_before"))
        path = F.when(F.col("slot") % step == 0, F.concat(F.coalesce(f"sides_{level}", nothing), above))
        rows = rows.withColumn("path", path).drop("_before", f"sides_{level}")
    return rows


def trees(nodes: DataFrame) -> DataFrame:
    """Add ``root`` and ``path`` to nodes (group, slot, size, node and any others), with one tree for each group."""
    return grown(nodes, nodes.agg(F.max("size")).first()[0] or 0)


def grown(nodes: DataFrame, largest: int) -> DataFrame:
    """``trees`` for groups of at most ``largest`` nodes."""
    levels = min(LEVELS, (max(largest, 1) - 1).bit_length())
    rows = stored(climbed(nodes, levels))
    tops = rows.where(F.col("slot") % (1 << levels) == 0)
    if largest <= 1 << levels:
        upper = tops.select("group", "run", F.array().cast(SIDES).alias("_above"), F.col("top").alias("root"))
    else:
        above = tops.select("group", F.col("run").alias("slot"), F.col("top").alias("node"), F.ceil(F.col("size") / (1 << levels)).alias("size"))
        upper = grown(above, -(-largest >> levels)).select("group", F.col("slot").alias("run"), F.col("path").alias("_above"), "root")
    joined = with_paths(rows, levels).join(upper, ["group", "run"])
    return joined.withColumn("path", F.concat("path", "_above")).drop("run", "top", "size", "_above")


def proven(rows: DataFrame, by: str = "lang", order: str = "doc_id") -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows with a hash in ``leaf``; all other columns stay.

    Leaves ascend by ``order`` within each value of ``by``, missing values first; rows that share both ascend by hash. The
    values of ``by`` ascend by their UTF-8 bytes, and rows without one are a group of their own. ``path`` has everything that
    leads from a leaf to the root. An empty table stays empty.
    """
    names = [c for c in rows.columns]
    # Missing values sort before all others, and a key that is never null joins without special care.
    keyed = rows.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col("leaf").alias("node"), F.col(order).alias("place"))
    group = F.coalesce(F.concat(F.lit("="), F.col(f"row.{by}").cast("string")), F.lit(""))
    placed = numbered(keyed.withColumn("group", group), "group", ["place", "node"]).drop("place")
    leaves = trees(placed)
    heads = stored(leaves.where("slot = 0").select("group", F.col("root").alias("node")))
    tops = trees(numbered(heads.select(F.lit(0).alias("group"), "node", F.col("group").alias("name")), "group", ["name"]))
    joined = leaves.withColumnRenamed("root", "subroot").join(
        tops.select(F.col("name").alias("group"), "root", F.col("path").alias("_above")), "group"
    )
    return joined.select("row.*", "subroot", "root", F.concat("path", "_above").alias("path"))


def folded(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that a leaf leads to along a path. It is the dataset's root only if the leaf is unchanged."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, s: F.sha2(F.concat(s.left, node, s.right), 256))


def siblings(path: str | Column = "path") -> Column:
    """The hashes beside the way to the root, one after another, lowest first."""
    return F.array_join(F.transform(path, lambda s: F.concat(s.left, s.right)), "")


def manifest(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, leaf, subroot, root, path) of each document: what proves later that it belongs to this dataset unchanged."""
    return proven(docs.select("doc_id", "lang", row_hash(*FIELDS).alias("leaf")))
