"""Merkle manifest of a table: one digest for all rows, and a proof for each row.

Rows are leaves, ordered by id within their language. Every ``FAN_OUT`` consecutive
nodes have a parent, whose digest covers theirs, up to one node for the language; the
languages in order are the leaves of one more tree, whose top is the root. With the
siblings met on the way up, anyone can fold a single row into the root and see
whether it is unchanged.

Every node is labelled with the interval of leaf ranks it covers, so no pointers are
kept. Going down from the root, each level is joined with the one above it on the
bucket of the interval and its containment; a node's siblings are what its parent
covers besides the node's own interval. A bucket holds one parent and at most
``FAN_OUT`` children, so no join or group is ever large, whatever the languages.

A null value is hashed as ``-``, apart from any text. Rows that repeat an id or
everything are leaves of their own, in the order of their digests; null ids and
languages come first. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.common import ranked, written

FAN_OUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_SIBLINGS = "array<struct<left:string,right:string>>"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(digest: Column, siblings: Column) -> Column:
    """The root that follows from a row's digest and its siblings, level by level."""
    return F.aggregate(siblings, digest, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def siblings_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings of a row, from the lowest level up and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _grow(leaves: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """Build all trees of ``tree, rank, digest`` at once, a level at a time.

    Returns the parents of each level (``tree, lo, hi, children``) and the trees whose top that level holds.
    """
    nodes = leaves.select("tree", F.col("rank").alias("lo"), F.col("rank").alias("hi"), "digest")
    levels, tops, width = [], [], 1
    while True:
        width *= FAN_OUT
        runs = written(nodes.groupBy("tree", F.floor(F.col("lo") / width).alias("run")).agg(
            F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children")))
        alone = (F.col("run") == 0) & (F.size("children") == 1)
        tops.append(runs.filter(alone).select("tree", F.inline("children")))
        parents = runs.filter(~alone).select("tree", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"), "children")
        if parents.isEmpty():
            return levels, tops
        levels.append(parents)
        nodes = parents.select("tree", "lo", "hi", F.sha2(F.array_join("children.digest", ""), 256).alias("digest"))


def _attach(nodes: DataFrame, above: DataFrame, width: int) -> DataFrame:
    """Give each node (``tree, lo, hi`` and others) the siblings on its way to the root.

    ``above`` holds the parents, and the tops of the trees that end at this level, which have no ``children``.
    """
    outer = above.select("tree", *[F.col(c).alias(f"_{c}") for c in above.columns if c != "tree"], F.floor(F.col("lo") / width).alias("_bucket"))
    inside = (F.col("_lo") <= F.col("lo")) & (F.col("hi") <= F.col("_hi"))
    joined = nodes.withColumn("_bucket", F.floor(F.col("lo") / width)).join(outer, ["tree", "_bucket"]).filter(inside)
    side = lambda keep: F.array_join(F.transform(F.filter("_children", keep), lambda c: c["digest"]), "")
    own = F.struct(side(lambda c: c["hi"] < F.col("lo")).alias("left"), side(lambda c: c["lo"] > F.col("hi")).alias("right"))
    path = F.when(F.col("_children").isNull(), F.col("_siblings")).otherwise(F.concat(F.array(own), F.col("_siblings")))
    return joined.select(*nodes.columns, path.alias("siblings"), F.col("_subroot").alias("subroot"), F.col("_root").alias("root"))


def _descend(leaves: DataFrame, levels: list[DataFrame], tops: list[DataFrame]) -> DataFrame:
    """Carry siblings and roots from the tops (``tree, lo, hi, siblings, subroot, root``) down to the leaves."""
    children = "array<struct<lo:bigint,hi:bigint,digest:string>>"
    ends = [t.withColumn("children", F.lit(None).cast(children)) for t in tops]
    above = ends[-1]
    for depth in range(len(levels) - 1, -1, -1):
        known = _attach(levels[depth], above, FAN_OUT ** (depth + 2))
        above = known.unionByName(ends[depth])
    return _attach(leaves.withColumns({"lo": F.col("rank"), "hi": F.col("rank")}), above, FAN_OUT).drop("lo", "hi", "rank")


def prove_rows(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``doc_id, lang, digest`` and any other columns, which are kept.

    Adds ``siblings`` (from the lowest level up, those left and right of the way), ``subroot`` and ``root``.
    """
    # An equals sign before each language keeps a missing one apart and first.
    keyed = written(rows.withColumns({"tree": F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")), "_row": F.monotonically_increasing_id()}))
    leaves = ranked(keyed, "tree", ["doc_id", "digest", "_row"]).drop("_row")
    levels, tops = _grow(leaves)

    subroots = None
    for depth, top in enumerate(tops):
        top = top.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "lo", "hi", "digest", F.lit(depth).alias("depth"))
        subroots = top if subroots is None else subroots.unionByName(top)
    subroots = ranked(written(subroots.withColumnsRenamed({"lo": "first", "hi": "last"})), "tree", ["name"])
    upper_levels, upper_tops = _grow(subroots)
    roots = [t.select("tree", "lo", "hi", F.array().cast(_SIBLINGS).alias("siblings"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
             for t in upper_tops]
    placed = written(_descend(subroots, upper_levels, roots).select(
        F.col("name").alias("tree"), F.col("first").alias("lo"), F.col("last").alias("hi"), "siblings", F.col("digest").alias("subroot"), "root", "depth"))
    return _descend(leaves, levels, [placed.filter(F.col("depth") == d).drop("depth") for d in range(len(tops))]).drop("tree")


def check_copies(docs: DataFrame, copy: str) -> DataFrame:
    """Prove every row of ``docs``, then check a copy of its text, held in the column ``copy``, against the root.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root`` and ``verified``: whether the copy equals the text.
    """
    digest = lambda text: row_digest([F.col(text if c == "text" else c) for c in FIELDS])
    proved = prove_rows(docs.select("doc_id", "lang", digest("text").alias("digest"), digest(copy).alias("copy_digest")))
    found = proved.withColumn("folded_root", folded_root(F.col("copy_digest"), F.col("siblings")))
    return found.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", siblings_digest(F.col("siblings")).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
