"""A Merkle tree over the rows of a table: one root, and for each row the proof that it belongs to it.

Rows are the leaves of one tree a source, and the roots of these trees are the leaves of the top
tree. A node is labelled with the interval of leaf ranks that it covers, [first, last). An ancestor's
interval contains the node's own, and what is left of the parent's interval to either side holds the
siblings. All joins are between a node and its parent, so no key has more than three rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinora.plans.common import store
from kinora.session import work_dir

#: Children of a node; the last run of a level may have fewer.
ARITY = 3
#: Siblings to the left and right of a node and of each of its ancestors, from the bottom up.
PATH = "array<struct<left: binary, right: binary>>"
CHILDREN = "array<struct<first: bigint, last: bigint, digest: binary>>"


def digest(data: Column) -> Column:
    return F.unhex(F.sha2(data, 256))


def joined(digests: Column) -> Column:
    """An array of binary digests as one string of lower-case hexadecimal digits."""
    return F.lower(F.array_join(F.transform(digests, F.hex), ""))


def row_digest(*values: Column | str) -> Column:
    """Digest of several values, each with its length in front, so that no two rows read alike."""
    texts = [(F.col(value) if isinstance(value, str) else value).cast("string") for value in values]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def ranked(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Add ``first``, the rank of each row within its ``tree`` from 0, and ``size``, the tree's rows.

    Rows are sorted over all tasks and stored. Each task then counts its rows of each tree, and these
    counts tell where the next task's rows go on, so that a large tree is never in one task.
    """
    at = F.monotonically_increasing_id()
    stored = store(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("at", at), folder)
    stored = stored.withColumn("part", F.shiftright("at", 33))
    runs = stored.groupBy("part", "tree").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    runs = runs.select("part", "tree", "start", F.sum("n").over(whole).alias("size"), (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("before"))
    return stored.join(runs, ["part", "tree"]).withColumn("first", F.col("before") + F.col("at") - F.col("start")).drop("at", "part", "start", "before")


def grow(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """All levels of the trees over ``leaves`` (tree, first, size, digest, row), the leaves first.

    Each run of neighbours becomes a node that keeps its children; a tree ends at the level where
    one node covers all its leaves.
    """
    levels = [leaves.withColumns({"last": F.col("first") + 1, "children": F.lit(None).cast(CHILDREN)})]
    largest, span = leaves.agg(F.max("size")).first()[0] or 0, 1
    while span < largest:
        bucket = F.col("first") - F.col("first") % (span * ARITY)
        runs = levels[-1].where(F.col("size") > span).groupBy("tree", bucket.alias("bucket"))
        nodes = runs.agg(F.array_sort(F.collect_list(F.struct("first", "last", "digest"))).alias("children"), F.max("last").alias("last"),
                         F.max("size").alias("size")).withColumnRenamed("bucket", "first")
        levels.append(store(nodes.withColumn("digest", digest(joined(F.col("children.digest")))), f"{folder}/level-{len(levels)}"))
        span *= ARITY
    return levels


def tops(levels: list[DataFrame]) -> DataFrame:
    """The root node of each tree: tree, last, digest and children."""
    whole = (level.where("first = 0 and last = size").select("tree", "last", "digest", "children") for level in levels)
    return reduce(DataFrame.unionByName, whole)


def prove(levels: list[DataFrame], roots: DataFrame, folder: str) -> DataFrame:
    """The ``row``, ``subroot`` and ``path`` of each leaf. ``roots`` has tree, subroot and path of each tree's root.

    From the top down, each node looks up its parent, the node of the next level in its bucket whose
    interval contains its own, and puts its own siblings in front of the parent's path.
    """
    known = None
    for number in range(len(levels) - 1, -1, -1):
        kept = ["last", "children"] if number else ["row"]
        level = levels[number]
        found = level.where("first = 0 and last = size").join(roots, "tree").select("tree", "first", *kept, "subroot", "path")
        if known is not None:
            parents = known.toDF("tree", "bucket", "until", "family", "subroot", "above")
            span = ARITY ** (number + 1)
            nodes = level.where("first > 0 or last < size").withColumn("bucket", F.col("first") - F.col("first") % span)
            nodes = nodes.join(parents, ["tree", "bucket"]).where("first >= bucket and last <= until")
            beside = F.struct(F.unhex(joined(F.filter("family", lambda c: c["last"] <= F.col("first"))["digest"])).alias("left"),
                              F.unhex(joined(F.filter("family", lambda c: c["first"] >= F.col("last"))["digest"])).alias("right"))
            found = found.unionByName(nodes.select("tree", "first", *kept, "subroot", F.concat(F.array(beside), "above").alias("path")))
        known = store(found, f"{folder}/paths-{number}") if number else found
    return known.select("row", "subroot", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, beside: digest(F.lower(F.hex(F.concat(beside["left"], node, beside["right"])))))


def prove_rows(rows: DataFrame, source: str, order: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows that have a binary digest ``leaf``.

    The rows of each value of ``source`` form a tree in ascending ``order``; the subroots, ordered by
    source with null first, form the top tree. Every three neighbours become the digest of their
    digests until one is left, and so do the last ones of a level if they are fewer. A tree of
    one row is that row's leaf. ``path`` holds the siblings of the row's leaf and of each node above
    it; ``folded`` leads from a leaf along it to the root.

    A null ``order`` comes first, and equal ones are ordered by their leaves, so repeated rows have
    places of their own. An empty table gives an empty result. Columns of these names are replaced.
    """
    folder = work_dir(rows.sparkSession, "manifest")
    rest = rows.drop("subroot", "root", "path")
    # The sign in front keeps a null source apart from an empty one, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    leaves = rest.select(tree.alias("tree"), F.col(order).alias("place"), F.col("leaf").alias("digest"), F.struct(*(f"`{c}`" for c in rest.columns)).alias("row"))
    levels = grow(ranked(leaves, ["place", "digest"], f"{folder}/leaves").drop("place"), f"{folder}/nodes")

    subroots = tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", F.struct("tree", "digest").alias("row"))
    above = grow(ranked(subroots, ["place"], f"{folder}/subroots").drop("place"), f"{folder}/top-nodes")
    root = tops(above).select("tree", F.col("digest").alias("subroot"), F.array().cast(PATH).alias("path"))
    roots = prove(above, root, f"{folder}/top").select("row.tree", F.struct("row.digest", F.col("subroot").alias("root")).alias("subroot"), "path")
    proved = prove(levels, store(roots, f"{folder}/roots"), f"{folder}/rows")
    return proved.select("row.*", F.col("subroot.digest").alias("subroot"), "subroot.root", "path")


def tamper_report(documents: DataFrame) -> DataFrame:
    """Tell for each document whether it still belongs to the manifest once line breaks are gone from half of them.

    Texts of documents whose id has an even checksum lose their line breaks; ``verified`` tells
    whether such a document, folded with its original siblings, still leads to the root.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    even = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    changed = F.when(even, F.translate("text", "\n", "")).otherwise(F.col("text"))
    rows = documents.select("doc_id", "source", row_digest(*fields, "text").alias("leaf"), row_digest(*fields, changed).alias("changed"))
    text = lambda c: F.lower(F.hex(c))
    proof = F.sha2(joined(F.transform("path", lambda x: F.concat(x["left"], x["right"]))), 256)
    found = prove_rows(rows, "source", "doc_id").withColumn("found", folded(F.col("changed"), F.col("path")))
    return found.select("doc_id", text("leaf").alias("leaf"), text("subroot").alias("subroot"), text("root").alias("root"), proof.alias("proof_sha256"),
                        text("found").alias("folded_root"), (F.col("found") == F.col("root")).alias("verified"))
