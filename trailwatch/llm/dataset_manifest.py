"""A Merkle manifest: one digest for a whole table, and for each row the proof that it belongs.

The rows of each group are the leaves of a tree, in the order of their ids; the groups' roots are
the leaves of one more tree. Levels are built bottom up, each from stored nodes.

Proofs come from pointer jumping. At first every node knows the siblings on its way to its
parent. A self-join appends to each node's siblings those of the ancestor it has reached, which
doubles the distance, so a tree of height h takes log2(h) joins. Only nodes on levels that are a
multiple of the distance are needed further up, so all but the leaves thin out quickly."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.llm.tasks import crc32_remainder
from trailwatch.operators.joins import attach_per_key, global_row_number
from trailwatch.operators.lineage import materialize
from trailwatch.tables import load

# Ancestors up to this number are sent to every task: with at most 64 siblings of 32 bytes, 64 MB.
MAX_SENT_ANCESTORS = 20_000
PROOF_TYPE = "array<struct<before:binary,after:binary>>"


def digest(text: Column) -> Column:
    """SHA-256 in lower-case hexadecimal."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row's values: ``-`` for null, else the number of UTF-8 bytes, a colon and the
    value as text, so that no two rows are written alike."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _hex(value: Column) -> Column:
    return F.lower(F.hex(value))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda below, run: digest(F.concat(_hex(run["before"]), below, _hex(run["after"]))))


def proof_digest(proof: Column) -> Column:
    """Digest of all sibling digests of a proof, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(proof, lambda run: _hex(F.concat(run["before"], run["after"]))), ""))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, parts)


def _climb(leaves: DataFrame, run: int) -> tuple[DataFrame, DataFrame]:
    """Roots (tree, digest) and proofs (tree, place, proof) of trees whose ``leaves`` have the
    columns tree, place, digest (binary) and nodes (leaves of the tree). Lone leaves are roots
    themselves and have no proof."""
    height, left = 0, leaves.agg(F.max("nodes")).first()[0] or 0
    while left > 1:
        height, left = height + 1, -(-left // run)
    if not height:
        return leaves.select("tree", "digest"), leaves.select("tree", "place", F.array().cast(PROOF_TYPE).alias("proof")).limit(0)

    nodes, roots, steps = leaves, [leaves.where("nodes = 1").select("tree", "digest")], []
    for level in range(height):
        members = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda m: m["digest"])
        parents = nodes.where("nodes > 1").groupBy("tree", F.expr(f"place div {run}").alias("place"), F.ceil(F.col("nodes") / run).alias("nodes")).agg(members.alias("members"))
        hashed = F.unhex(digest(F.array_join(F.transform("members", _hex), "")))
        nodes = materialize(parents.withColumn("digest", hashed), "tree_levels")
        roots.append(nodes.where("nodes = 1").select("tree", "digest"))
        joined = lambda part: F.aggregate(part, F.lit(b""), lambda a, b: F.concat(a, b))
        child = nodes.select("tree", F.col("place").alias("parent"), "members", F.posexplode("members"))
        before, after = F.slice("members", 1, F.col("pos")), F.slice("members", F.col("pos") + 2, F.lit(run))
        steps.append(child.select("tree", F.lit(level).alias("level"), (F.col("parent") * run + F.col("pos")).alias("place"),
                                  F.array(F.struct(joined(before).alias("before"), joined(after).alias("after"))).alias("proof")))
    proofs, distance = _union(steps), 1
    while distance < height:
        reached = proofs.where(F.col("level") % (2 * distance) == distance).select(
            "tree", (F.col("level") - distance).alias("level"), F.col("place").alias("ancestor"), F.col("proof").alias("further"))
        # Beyond the bound no ancestor has a large share of all nodes below, so a shuffle is even.
        if reached.count() <= MAX_SENT_ANCESTORS:
            reached = F.broadcast(reached)
        below = proofs.where(F.col("level") % (2 * distance) == 0).withColumn("ancestor", F.expr(f"place div {min(run**distance, 1 << 62)}L"))
        longer = F.when(F.col("further").isNull(), F.col("proof")).otherwise(F.concat("proof", "further"))
        proofs = materialize(below.join(reached, ["tree", "level", "ancestor"], "left").select("tree", "level", "place", longer.alias("proof")), "proofs")
        distance *= 2
    return _union(roots), proofs.where("level = 0").drop("level")


def add_proofs(leaves: DataFrame, leaf_column: str = "leaf", group_column: str = "lang", id_column: str = "doc_id", run: int = 2) -> DataFrame:
    """Add ``subroot`` (the root of the row's group), ``root`` (of all groups) and ``proof`` to rows
    that have their digest in ``leaf_column``; input columns of these names are replaced.

    Every ``run`` consecutive nodes are hashed together (at a level's end fewer, even one) until
    one is left. Rows are ordered by id and then digest, null ids first; repeated rows are leaves
    of their own. Groups are ordered as UTF-8 bytes, null first, and null is a group. ``proof`` lists
    from the leaf to the root the digests before and after the row's own node in its run. An
    empty table stays empty. Keep texts out of ``leaves``: its rows are sorted and stored."""
    leaves = leaves.drop("subroot", "root", "proof")
    name = F.col(group_column).cast("string")
    rows = leaves.withColumn("_group", F.when(name.isNull(), "0").otherwise(F.concat(F.lit("1"), name)))
    rows = global_row_number(rows, [F.col("_group"), F.col(id_column).asc_nulls_first(), F.col(leaf_column)], "_number")
    groups = materialize(rows.groupBy("_group").agg(F.min("_number").alias("_first"), F.count("*").alias("_leaves")), "groups")
    groups = materialize(global_row_number(groups, [F.col("_group")], "_tree"), "groups")
    rows = attach_per_key(rows, groups, ["_group"]).withColumn("_place", F.col("_number") - F.col("_first"))
    rows = materialize(rows.drop("_group", "_number", "_first"), "leaves")

    roots, proofs = _climb(rows.select(F.col("_tree").alias("tree"), F.col("_place").alias("place"), F.unhex(leaf_column).alias("digest"), F.col("_leaves").alias("nodes")), run)
    count = groups.count()
    tops = materialize(roots.select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("place"), "digest", F.lit(count).cast("long").alias("nodes")), "subroots")
    root, top_proofs = _climb(tops, run)
    root = root.select(_hex(F.col("digest"))).first()
    none = F.array().cast(PROOF_TYPE)
    per_tree = tops.join(top_proofs.drop("tree"), "place", "left").select(
        (F.col("place") + 1).alias("_tree"), _hex(F.col("digest")).alias("subroot"), F.lit(root[0] if root else None).cast("string").alias("root"),
        F.coalesce("proof", none).alias("_top"))
    proofs = proofs.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "proof")
    found = attach_per_key(rows.join(proofs, ["_tree", "_place"], "left"), per_tree, ["_tree"])
    return found.select(*leaves.columns, "subroot", "root", F.concat(F.coalesce("proof", none), "_top").alias("proof"))


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which about one in seven has a
    wrong ``n_chars``."""
    docs = load(spark, tables_dir, "documents")
    fields = lambda n_chars: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.when(crc32_remainder("doc_id", 7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    proven = add_proofs(docs.select("doc_id", "lang", fields(F.col("n_chars")).alias("leaf"), fields(changed).alias("received")))
    found = proven.withColumn("folded_root", folded(F.col("received"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
