"""A Merkle manifest of a table: one root hash that fixes every row.

Rows are leaves. Within each group (a language, say) eight neighbouring nodes
become one node of the next level until one is left, the group's subroot; the
subroots become the root in the same way. Beside the root, every row gets its
proof: the hashes that lead from the row to the root. Whoever knows the root
can check a single row with its proof alone.

All hashes are SHA-256 as lowercase hex text; a node hashes the texts of its
parts one after another.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.operators.joins import broadcast_if_small
from cohortcast.sources.sinks import scratch_folder, stage

# Nodes that become one node of the next level.
WIDTH = 8
# One step of a proof: the hashes before and after the row's own node.
STEPS = "array<struct<before: string, after: string>>"


def row_hash(*values: Column) -> Column:
    """Hash of a row: each value as its UTF-8 byte count, a colon and its text; `-` where it is null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def document_hash(text: Column | None = None) -> Column:
    """Hash of a document by all its columns, or as it would be with another text."""
    return row_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col("text") if text is None else text)


def root_from(leaf: Column, proof: Column) -> Column:
    """The root that a row with this hash would have, by its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_hash(proof: Column) -> Column:
    """Hash of all hashes in a proof, from the leaf up, left to right."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda step: F.concat(step["before"], step["after"]))), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Place of each row in its tree from 0 (`place`) and the tree's number of rows (`size`).

    The rows are sorted over all tasks and numbered within each; the rows that
    earlier tasks hold of the same tree are added. No task sees a whole tree.
    """
    spark = rows.sparkSession
    sorted_rows = stage(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                        .withColumn("_row", F.monotonically_increasing_id()), scratch_folder(spark, "sorted-leaves"))
    task = F.shiftright("_row", 33)
    held = sorted_rows.groupBy("tree", task.alias("_task")).agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_task")) - F.col("_rows")
    held = held.select("tree", "_task", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("size"))
    return (sorted_rows.withColumn("_task", task).join(broadcast_if_small(held), ["tree", "_task"])
            .withColumn("place", F.col("_row") + F.col("_shift")).drop("_task", "_row", "_shift"))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """`nodes` (tree, place, size, hash, ...) with the hashes `before` and `after` each in its run of WIDTH.

    Every node asks for the places next to it in its run and meets the nodes
    there in an equijoin.
    """
    first = F.col("place") - F.col("place") % WIDTH
    last = F.least(first + WIDTH, F.col("size")) - 1
    asked = nodes.select("tree", "place", F.explode(F.sequence(first, last)).alias("sibling")).where("place <> sibling")
    found = nodes.select("tree", F.col("place").alias("sibling"), F.col("hash").alias("other"))
    siblings = (asked.join(found, ["tree", "sibling"]).groupBy("tree", "place")
                .agg(F.array_sort(F.collect_list(F.struct("sibling", "other"))).alias("others")))

    def side(chosen) -> Column:
        return F.concat_ws("", F.transform(F.filter("others", chosen), lambda other: other["other"]))

    # A lone node at the end of its level has no siblings.
    return (nodes.join(siblings, ["tree", "place"], "left").withColumn("others", F.coalesce("others", F.array()))
            .withColumn("before", side(lambda other: other["sibling"] < F.col("place")))
            .withColumn("after", side(lambda other: other["sibling"] > F.col("place"))).drop("others"))


def _grow(leaves: DataFrame, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Grow all trees of `leaves` (tree, place, size, hash, ...) to their tops and lead the proofs back down.

    crown: given the tops (tree, depth, hash), adds a column `proof`, where
    each tree's proofs go on, and whatever else its leaves need to know.
    Returns the leaves with these columns, each leaf's own steps first in `proof`.
    """
    spark = leaves.sparkSession
    levels, tops = [], []
    widest = leaves.agg(F.max("size")).first()[0] or 0
    nodes = leaves
    while True:
        tops.append(nodes.where("size = 1"))
        if widest <= 1:
            break
        levels.append(stage(_with_siblings(nodes.where("size > 1")), scratch_folder(spark, "tree-level")))
        # The first node of each run knows all others: it makes their parent.
        nodes = levels[-1].where(F.col("place") % WIDTH == 0).select(
            "tree", F.expr(f"place div {WIDTH}").alias("place"), F.ceil(F.col("size") / WIDTH).alias("size"),
            F.sha2(F.concat("before", "hash", "after"), 256).alias("hash"))
        widest = -(-widest // WIDTH)
    ends = [top.select("tree", F.lit(depth).alias("depth"), "hash") for depth, top in enumerate(tops)]
    crowned = stage(crown(reduce(DataFrame.unionByName, ends)), scratch_folder(spark, "tree-tops")).drop("hash")
    told = [name for name in crowned.columns if name not in ("tree", "depth", "proof")]

    step = F.array(F.struct("before", "after"))
    known = None
    for depth in range(len(levels), -1, -1):
        at_top = crowned.where(F.col("depth") == depth).drop("depth")
        # Only leaves carry columns of their own.
        lone = tops[0].join(at_top, "tree") if depth == 0 else at_top.withColumn("place", F.lit(0).cast("long"))
        if known is not None:
            parents = known.select("tree", F.col("place").alias("parent"), F.col("proof").alias("rest"), *told)
            below = levels[depth].withColumn("parent", F.expr(f"place div {WIDTH}")).join(parents, ["tree", "parent"])
            lone = below.withColumn("proof", F.concat(step, "rest")).select(*lone.columns).unionByName(lone)
        known = lone
    return known


def _rooted(subroots: DataFrame) -> DataFrame:
    """`subroots` (tree, depth, hash), in the order of their trees, with subroot, root and their proofs."""
    leaves = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "depth", "hash"), ["name"])
    grown = _grow(leaves, lambda tops: tops.withColumn("root", F.col("hash")).withColumn("proof", F.array().cast(STEPS)))
    return grown.select(F.col("name").alias("tree"), "depth", "hash", F.col("hash").alias("subroot"), "root", "proof")


def build_manifest(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Add subroot, root and proof to each row of `leaves`.

    leaves: the rows' hashes in a column `leaf`, the columns `group` and
    `order`, and any others, which come back as they are (but for names
    starting with an underscore). Groups are in the byte order of their
    names, null first; rows within a group ascend by `order`, null first.
    Rows equal in `order` are sorted by their hash, and rows equal in both
    are leaves of their own. An empty table gives an empty one.

    `root_from(leaf, proof)` equals root for an unchanged row.
    """
    own = leaves.columns
    packed = leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("_order"), F.col("leaf").alias("hash"), F.struct(*own).alias("_own"))
    # Written first: sorting samples its input, and texts should be hashed once.
    packed = stage(packed, scratch_folder(leaves.sparkSession, "leaves"))
    grown = _grow(_numbered(packed, ["_order", "hash"]), _rooted)
    return grown.select("_own.*", "subroot", "root", "proof")
