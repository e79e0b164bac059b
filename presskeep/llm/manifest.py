"""A Merkle manifest of documents, and proofs that presented copies belong to it.

Every document is a leaf, a hash of its fields.  The leaves of a language
stand in order of their ids; eight successive nodes at a time are hashed
into one until a single node remains, the language's root.  The language
roots are reduced alike to the root of the whole collection.

A leaf's place is not sorted for but looked up: each language's ids are
merged into a bitmap of 64-bit words, empty words left out, beside a
directory that tells how many ids stand before each word.  A place is that
number plus the count of lower bits in the id's own word.  Places then deal
the nodes to arrays of ``BLOCK`` slots; one task reduces an array by three
levels, and later hands the path to the root back down to its nodes.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presskeep.operators.common import stage

FANOUT = 8
BLOCK_LEVELS = 3
BLOCK = FANOUT ** BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Ids of one bitmap word, and words or directory entries under one entry of the next level, as powers of two.
WORD_BITS = 6
ENTRY_BITS = 16
# A null id stands before all others, in a word of its own.
NULL_WORD = -(1 << (63 - WORD_BITS)) - 1

PATH = "array<struct<left:string,right:string>>"


def leaf_digest(fields: list[Column]) -> Column:
    """Hash of the fields' texts, each with its length in bytes before it; '-' stands for a null one."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def id_places(ids: DataFrame) -> DataFrame:
    """(tree, word, bits, start, size): the bitmap of each tree's ``id`` values with its directory.

    ``start`` counts the ids before the word and ``size`` those of the whole
    tree.  Each level of the directory adds up at most 2^16 entries of the
    level below, so no task orders all words, however the ids are spread.
    """
    words = (ids.select("tree", id_word().alias("word"), id_bit().alias("bit"))
             .groupBy("tree", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
             .withColumn("n", F.bit_count("bits").cast("bigint")))
    levels = [stage(words, "id-bitmap")]
    for _ in range(3):
        levels.append(levels[-1].groupBy("tree", F.shiftright("word", ENTRY_BITS).alias("word")).agg(F.sum("n").alias("n")))

    def before(*keys: str) -> Column:
        earlier = Window.partitionBy("tree", *keys).orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(earlier), F.lit(0).cast("bigint"))

    directory = levels.pop().select("tree", "word", before().alias("start"), F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    while levels:
        parents = directory.select("tree", F.col("word").alias("parent"), F.col("start").alias("offset"), "size")
        entries = levels.pop().withColumn("parent", F.shiftright("word", ENTRY_BITS))
        directory = (entries.withColumn("start", before("parent")).join(parents, ["tree", "parent"])
                     .withColumn("start", F.col("start") + F.col("offset")).drop("parent", "offset", "n"))
    return directory


def id_word() -> Column:
    return F.coalesce(F.shiftright("id", WORD_BITS), F.lit(NULL_WORD))


def id_bit() -> Column:
    return F.coalesce(F.col("id").bitwiseAND((1 << WORD_BITS) - 1), F.lit(0)).cast("int")


def node_hash(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def block_levels(nodes: list[str], size: int) -> list[list[str]]:
    """The nodes of a block and the levels above them, up to the block's one node.

    A block that holds its whole tree ends as soon as one node remains; the
    blocks of a larger tree all rise by the same number of levels.
    """
    levels = [nodes]
    while len(levels[-1]) > 1 or (size > BLOCK and len(levels) <= BLOCK_LEVELS):
        last = levels[-1]
        levels.append([node_hash("".join(last[at:at + FANOUT])) for at in range(0, len(last), FANOUT)])
    return levels


def siblings(levels: list[list[str]], slot: int) -> list[tuple[str, str]]:
    """What stands left and right of a node's ancestors in their runs, level by level."""
    path = []
    for level in levels[:-1]:
        run = slot // FANOUT * FANOUT
        path.append(("".join(level[run:slot]), "".join(level[slot + 1:run + FANOUT])))
        slot //= FANOUT
    return path


def fold(node: str, path: list[tuple[str, str]]) -> str:
    """The root that a node and its siblings on the way up lead to."""
    for left, right in path:
        node = node_hash(left + node + right)
    return node


def in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumns({"block": F.floor(F.col("place") / BLOCK), "slot": F.col("place") % BLOCK}).drop("place")


def reduce_blocks(nodes: DataFrame) -> DataFrame:
    """One node for each block of ``nodes``, placed like the block; child_tree and child_block name that block."""
    def reduce(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("slot")
        size = block["size"][0].as_py()
        top = block_levels(block["digest"].to_pylist(), size)[-1][0]
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [-(-size // BLOCK)], "digest": [top]})

    reduced = (nodes.select("tree", "block", "slot", "size", "digest").groupBy("tree", "block")
               .applyInArrow(reduce, "tree string, place bigint, size bigint, digest string"))
    return in_blocks(reduced.withColumns({"child_tree": F.col("tree"), "child_block": F.col("place")}))


def reduce_trees(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """``nodes`` and what each reduction makes of them, down to one node for each tree; the largest has ``largest``."""
    rounds = [nodes]
    while largest > 1 or len(rounds) == 1:
        rounds.append(stage(reduce_blocks(rounds[-1]), "manifest-nodes"))
        largest = -(-largest // BLOCK)
    return rounds


def extend_paths(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """(tree, block, digest, path) of the blocks that ``nodes`` stand for, given the paths of the nodes' own blocks.

    A block's path holds the siblings from its top node up to the root.
    """
    def extend(key: tuple, block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("slot")
        levels = block_levels(block["digest"].to_pylist(), block["size"][0].as_py())
        upper = [(step["left"], step["right"]) for step in above["path"][0].as_py()]
        path = [[{"left": a, "right": b} for a, b in siblings(levels, slot) + upper] for slot in range(len(block))]
        steps = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"tree": block["child_tree"], "block": block["child_block"], "digest": block["digest"],
                         "path": pa.array(path, steps)})

    return (nodes.groupBy("tree", "block").cogroup(paths.groupBy("tree", "block"))
            .applyInArrow(extend, f"tree string, block bigint, digest string, path {PATH}"))


def check_leaves(leaves: DataFrame, paths: DataFrame) -> DataFrame:
    """(tree, id, leaf, proof_sha256, folded_root): the hash of each leaf's siblings and where the presented leaf leads."""
    def check(key: tuple, block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("slot")
        levels = block_levels(block["digest"].to_pylist(), block["size"][0].as_py())
        upper = [(step["left"], step["right"]) for step in above["path"][0].as_py()]
        rest = "".join(left + right for left, right in upper)
        proofs, folded = [], []
        for slot, presented in enumerate(block["presented"].to_pylist()):
            path = siblings(levels, slot)
            proofs.append(node_hash("".join(left + right for left, right in path) + rest))
            folded.append(fold(presented, path + upper))
        return pa.table({"tree": block["tree"], "id": block["id"], "digest": block["digest"], "proof_sha256": proofs,
                         "folded_root": folded})

    return (leaves.groupBy("tree", "block").cogroup(paths.groupBy("tree", "block"))
            .applyInArrow(check, "tree string, id bigint, digest string, proof_sha256 string, folded_root string"))


def verify_documents(documents: DataFrame, presented: dict[str, str] | None = None) -> DataFrame:
    """Seal ``documents`` in a manifest and check a presented copy of each row against it.

    ``presented`` names, for fields of ``FIELDS``, the column that holds the
    field as it is presented; other fields are presented unchanged.  Returns
    for every row doc_id, its ``leaf``, the ``subroot`` of its language, the
    ``root``, ``proof_sha256`` (hash of its siblings from the leaf up to the
    root), ``folded_root``, which the presented row and these siblings lead
    to, and ``verified``, whether that is the root.

    A null language comes first, and so does a null id within its language.
    The manifest vouches for one content per language and id.  Equal rows
    share a leaf.  Where rows of different content share language and id,
    the one with the least leaf has the place; the others get no proof and
    are not verified.
    """
    presented = presented or {}
    # Languages as text that sorts like them, the null one first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    rows = stage(documents.select(
        tree.alias("tree"), F.col("doc_id").cast("bigint").alias("id"), leaf_digest([F.col(c) for c in FIELDS]).alias("digest"),
        leaf_digest([F.col(presented.get(c, c)) for c in FIELDS]).alias("presented")), "manifest-rows")
    bitmap = id_places(rows)
    below = F.expr("bit_count(bits & ~shiftleft(-1L, bit))")
    leaves = (rows.groupBy("tree", "id").agg(F.min(F.struct("digest", "presented")).alias("leaf")).select("tree", "id", "leaf.*")
              .withColumns({"word": id_word(), "bit": id_bit()}).join(bitmap, ["tree", "word"])
              .withColumn("place", F.col("start") + below))
    leaves = stage(in_blocks(leaves).select("tree", "block", "slot", "size", "id", "digest", "presented"), "manifest-leaves")
    largest = leaves.agg(F.max("size")).first()[0]
    if largest is None:
        return documents.sparkSession.createDataFrame([], "doc_id bigint, leaf string, subroot string, root string, "
                                                          "proof_sha256 string, folded_root string, verified boolean")

    within = reduce_trees(leaves, largest)
    # One row for each language, so one task may order them.
    order = Window.orderBy("tree")
    languages = stage(in_blocks(within[-1].select(
        F.lit("").alias("tree"), (F.row_number().over(order) - 1).cast("bigint").alias("place"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("size"), "digest", F.col("tree").alias("child_tree"),
        F.lit(0).cast("bigint").alias("child_block"))), "manifest-languages")
    across = reduce_trees(languages, languages.count())
    root = across[-1].first()["digest"]
    paths = across[-1].select("tree", F.col("child_block").alias("block"), F.array().cast(PATH).alias("path"))
    for nodes in [*reversed(across[1:-1]), languages, *reversed(within[1:-1])]:
        paths = extend_paths(nodes, paths).drop("digest")
    places = check_leaves(leaves, paths)
    subroots = languages.select(F.col("child_tree").alias("tree"), F.col("digest").alias("subroot"))
    row, place = rows.alias("row"), places.alias("place")
    same = ((F.col("row.tree") == F.col("place.tree")) & F.col("row.id").eqNullSafe(F.col("place.id"))
            & (F.col("row.digest") == F.col("place.digest")))
    return (row.join(place, same, "left").select("row.*", "proof_sha256", "folded_root").join(subroots, "tree")
            .select(F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", F.lit(root).alias("root"),
                    "proof_sha256", "folded_root", F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified")))
