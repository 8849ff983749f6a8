"""A Merkle tree over the rows of a dataset, with a proof of membership for every row.

Rows are leaves.  Each group of rows has a tree of its own, and the groups'
roots have one above them.  Every inner node first points to its parent and
holds the digests of its siblings.  Joining the nodes with themselves then
doubles how far each points and appends the siblings met on the way, so the
paths of a tree of height h are complete after log2(h) joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.windows import number_rows
from tallyhouse.plans.storage import materialize

FAN_OUT = 16
LEAF_COLUMNS = "doc_id", "source", "lang", "n_chars", "text"
_TOP = -1  # the tree over the groups' roots
_POSITION_BITS = 33  # of monotonically_increasing_id, below the partition's number


def digest_of(*values: Column) -> Column:
    """Lowercase hex sha256 of the values, each written as its length in bytes, a colon and its text; `-` for null."""
    texts = [v.cast("string") for v in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def joined_digest(digests: Column) -> Column:
    """The digest of a node, from the array of its children's."""
    return F.sha2(F.concat_ws("", digests), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings of a path, level by level and left to right."""
    return joined_digest(F.flatten(F.transform(path, lambda s: F.array(s["before"], s["after"]))))


def _siblings(digests: Column, i: Column) -> Column:
    """What stands before and after child `i` (from 0) of a node."""
    after = F.slice(digests, i + 2, F.size(digests))
    return F.struct(F.concat_ws("", F.slice(digests, F.lit(1), i)).alias("before"), F.concat_ws("", after).alias("after"))


def _placed(rows: DataFrame, group: str, order: Sequence[str], leaf: str) -> tuple[DataFrame, int, int]:
    """Rows with their `tree` (the group's rank), `place` in it and `width`, its leaves; then the widest and the number of trees.

    A group of any size spans several ranges of the order, each counted on its own.
    """
    keyed = rows.select(
        rows[group].alias("key"), F.struct(*[rows[c] for c in order]).alias("at"), rows[leaf].alias("digest"),
        F.struct(*[rows[c] for c in rows.columns]).alias("row"),
        F.monotonically_increasing_id().alias("tie"),  # spreads equal rows, whose order doesn't matter
    )
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col("key").asc_nulls_first(), *(F.col(f"at.{c}").asc_nulls_first() for c in order), F.col("digest"), F.col("tie")]
    ranged = keyed.repartitionByRange(n, *sort).sortWithinPartitions(*sort).drop("at", "tie")
    fixed = materialize(ranged.withColumn("id", F.monotonically_increasing_id()))
    fixed = fixed.select(
        "key", "digest", "row", F.shiftright("id", _POSITION_BITS).alias("range"),
        F.col("id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("position"),
    )

    parts = materialize(fixed.groupBy("key", "range").agg(F.count("*").alias("n"), F.min("position").alias("first")))
    trees = number_rows(parts.groupBy("key").agg(F.sum("n").alias("width")), [F.col("key").asc_nulls_first()], "rank")
    widest, n_trees = trees.agg(F.max("width"), F.count("*")).first()
    before = F.sum("n").over(Window.partitionBy("key").orderBy("range")) - F.col("n")
    starts = parts.withColumn("shift", before - F.col("first"))
    starts = starts.join(trees, starts["key"].eqNullSafe(trees["key"])).select(
        starts["key"], F.col("range"), "shift", (F.col("rank") - 1).alias("tree"), "width"
    )
    starts = materialize(starts)
    joined = fixed.join(starts, (fixed["range"] == starts["range"]) & fixed["key"].eqNullSafe(starts["key"]))
    return joined.select("tree", (F.col("position") + F.col("shift")).alias("place"), "width", "digest", "row"), widest or 0, n_trees


def _gathered(children: DataFrame, *carried: str) -> DataFrame:
    """Each run of FAN_OUT neighbouring children as one row with their parent's `place` and `width` of its level."""
    runs = children.groupBy("tree", F.floor(F.col("place") / FAN_OUT).alias("place")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", *carried))).alias("members"), F.first("width").alias("below")
    )
    return runs.withColumn("width", F.ceil(F.col("below") / FAN_OUT))


def _levels(nodes: DataFrame, widest: int) -> list[DataFrame]:
    """The levels above `nodes` (`tree`, `place`, `width`, `digest`, `node`), up to each tree's root."""
    levels, height = [], 0
    while widest > 1:
        height += 1
        runs = _gathered(nodes.where("width > 1"), "node").withColumn("digest", joined_digest(F.col("members.digest")))
        level = F.lit(height).cast("long") + F.lit(1)
        runs = materialize(runs.withColumn("node", F.struct("tree", level.alias("level"), "place")))
        levels.append(runs)
        nodes, widest = runs, -(-widest // FAN_OUT)
    return levels


def with_proofs(rows: DataFrame, group: str, order: Sequence[str], leaf: str) -> DataFrame:
    """The rows with `subroot` (their group's root), `root` (that of all groups) and `path`.

    `leaf` names the column that holds a row's digest.  A group's leaves ascend
    by `order`, nulls first; equal places are taken by digest.  While several
    nodes are left, every 16 neighbours become the digest of their digests; a
    single leaf is its group's root, and a single group's root is the root.
    Groups ascend bytewise, null first.  `path` holds the siblings `before` and
    `after` a row's node on each level, from the leaf up; `folded` leads from it
    to the root.

    All rows are returned, equal ones as leaves of their own.  Their columns must
    be sortable; those named as the added ones are replaced.  No rows give no rows.
    """
    leaves, widest, n_trees = _placed(rows, group, order, leaf)
    bottom = _gathered(leaves, "row")
    alone = F.col("below") == 1
    bottom = materialize(
        bottom.withColumn("alone", alone)
        .withColumn("digest", F.when(alone, F.col("members")[0]["digest"]).otherwise(joined_digest(F.col("members.digest"))))
        .withColumn("node", F.struct("tree", F.lit(1).cast("long").alias("level"), "place"))
    )
    inner = _levels(bottom.select("tree", "place", "width", "digest", "node"), -(-widest // FAN_OUT))

    tops = None  # the groups' roots are the leaves of the tree above them
    for level in [bottom, *inner]:
        done = level.where("width = 1").select(
            F.lit(_TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(n_trees).cast("long").alias("width"), "digest", "node"
        )
        tops = done if tops is None else tops.union(done)
    above = _levels(tops, n_trees)
    last = above[-1].where("width = 1") if above else tops
    root = last.select("digest").first()
    root = F.lit(root.digest if root else None).cast("string")

    paths = None
    for level in [*inner, *above]:
        top = F.col("tree") == _TOP
        end = (F.col("width") == 1) & (top if above else F.lit(True))
        child = level.select(
            F.when(~end, F.col("node")).alias("up"), top.alias("top"), F.col("members.digest").alias("digests"), F.posexplode("members").alias("i", "member")
        )
        child = child.select(
            "member.node", "up", F.array(_siblings(F.col("digests"), F.col("i"))).alias("path"),
            F.when(F.col("top") & (F.col("member.node.tree") != _TOP), F.col("member.digest")).alias("subroot"),
        )
        paths = child if paths is None else paths.union(child)
    if paths is not None:
        # A group's root keeps its place in its own tree, so its ancestors there end where the tree above takes over.
        paths, reach = materialize(paths), 1
        while reach < len(inner) + len(above):
            to = paths.select(F.col("node").alias("to"), F.col("up").alias("further"), F.col("path").alias("rest"), F.col("subroot").alias("met"))
            paths = materialize(
                paths.join(to, F.col("up") == F.col("to"), "left").select(
                    "node", F.col("further").alias("up"),
                    F.when(F.col("rest").isNull(), F.col("path")).otherwise(F.concat("path", "rest")).alias("path"),
                    F.coalesce("subroot", "met").alias("subroot"),
                )
            )
            reach *= 2
        bottom = bottom.join(paths.select("node", F.col("path").alias("rest"), "subroot"), "node", "left")
    else:
        bottom = bottom.select("*", F.lit(None).alias("rest"), F.lit(None).cast("string").alias("subroot"))

    step = "array<struct<before:string,after:string>>"
    rest = F.coalesce(F.col("rest").cast(step), F.array().cast(step))
    digests = F.col("members.digest")
    each = F.transform("members", lambda m, i: F.struct(m["row"].alias("row"), _siblings(digests, i).alias("own")))
    found = bottom.select("alone", rest.alias("rest"), F.coalesce("subroot", root).alias("subroot"), F.explode(each).alias("member"))
    kept = [F.col("member.row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "path")]
    path = F.when(F.col("alone"), F.col("rest")).otherwise(F.concat(F.array("member.own"), "rest"))
    return found.select(*kept, "subroot", root.alias("root"), path.alias("path"))


def verified(docs: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """Per document its place in the manifest, and whether what was received is what the manifest holds.

    A document's leaf is the digest of `doc_id`, `source`, `lang`, `n_chars` and
    `text`; each source has a tree.  `received` maps names among these to the
    columns of `docs` that hold them as received; what isn't named came as it was.

    Returns `doc_id`, `leaf`, `subroot`, `root`, `proof_sha256` (the digest of all
    siblings on the path), `folded_root` (what the received row and the siblings
    lead to) and `verified` (whether that is the root).  Other columns are ignored.
    Nulls differ from empty texts, and rows that repeat are leaves of their own.
    """
    received = received or {}
    leaves = docs.select(
        docs["doc_id"], docs["source"],
        digest_of(*[docs[c] for c in LEAF_COLUMNS]).alias("leaf"),
        digest_of(*[docs[received.get(c, c)] for c in LEAF_COLUMNS]).alias("received"),
    )
    proven = with_proofs(leaves, "source", ["doc_id"], "leaf").withColumn("folded_root", folded(F.col("received"), F.col("path")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
