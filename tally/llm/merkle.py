"""A Merkle manifest of a table, and proofs that rows belong to it.

Rows are the leaves of one tree for each value of a column; the trees' roots are the leaves
of a tree above them. Node digests are computed level by level with Spark aggregations.

Proofs for all rows are made as octopus multiproofs. Leaves are dealt into parts of
consecutive places. A part first works out which node digests it can't derive itself: the
smallest union of siblings on the paths from its ends to the root. It fetches those once,
derives the nodes between them, and expands the proof of each of its leaves locally.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.keys import without_null
from tally.operators.ordinals import broadcast_if_small, with_global_position, with_position_within
from tally.sources.store import output_folder, save

FAN_OUT = 8
PART_LEAVES = FAN_OUT ** 4
_TOP = ""  # names the tree above all others


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, in hex. Each counts with its length, so values can't run into each other."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def _climb(leaves: DataFrame, folder: str) -> DataFrame:
    """All nodes over (``tree``, ``size``, ``position``, ``digest``), with their ``level``.

    ``size`` is the number of the tree's nodes on that level; a root's is 1.
    """
    level = leaves.select("tree", F.lit(0).alias("level"), "size", "position", "digest")
    every, number = level, 0
    while not (below := level.where("size > 1")).isEmpty():
        number += 1
        run = F.array_sort(F.collect_list(F.struct("position", "digest")))["digest"]
        above = below.groupBy("tree", F.ceil(F.col("size") / FAN_OUT).cast("long").alias("size"), F.floor(F.col("position") / FAN_OUT).cast("long").alias("position"))
        level = save(above.agg(F.sha2(F.array_join(run, ""), 256).alias("digest")).select("tree", F.lit(number).alias("level"), "size", "position", "digest"), folder, f"level-{number}")
        every = every.union(level)
    return every


def build(rows: DataFrame, tree: str, key: str, digest: str = "digest", carried: Sequence[str] = (),
          work_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The manifest of ``rows``: (leaves, nodes).

    ``leaves`` have a row for each of ``rows``: its key, its digest, the columns ``carried``
    along, ``tree`` (the tree's name as a key without nulls) and ``position`` (from 0, by
    ``key``, nulls first, then digest). Other columns are left out, so their names don't
    matter. ``nodes`` have ``tree``, ``level``, ``size``, ``position`` and ``digest``. The tree
    above all others is named by an empty string and has their roots in the order of their
    keys, a null one first. Repeated rows are leaves of their own; no rows give no nodes.
    """
    folder = output_folder(rows.sparkSession, "merkle", work_dir)
    keyed = save(rows.select(without_null(tree).alias("tree"), key, digest, *carried), folder, "digests")
    leaves = with_position_within(keyed, ["tree"], [F.col(key).asc_nulls_first(), F.col(digest)])
    leaves = save(leaves.withColumn("position", F.col("position") - 1), folder, "leaves")
    sizes = broadcast_if_small(save(leaves.groupBy("tree").agg(F.count("*").alias("size")), folder, "sizes"))
    lower = _climb(leaves.select("tree", "position", F.col(digest).alias("digest")).join(sizes, "tree"), f"{folder}/trees")
    roots = save(with_global_position(lower.where("size = 1"), [F.col("tree")]), folder, "roots")
    slots = roots.select(F.lit(_TOP).alias("tree"), F.lit(roots.count()).alias("size"), (F.col("position") - 1).alias("position"), "digest")
    return leaves, lower.union(_climb(slots, f"{folder}/top"))


def _missing(tree: Column, first: Column, last: Column, size: Column, levels: int) -> list[Column]:
    """For each level, the nodes beside the paths from the leaves ``first`` to ``last`` to the root."""
    found = []
    for level in range(levels):
        width = FAN_OUT ** level
        low, high, nodes = (F.floor(x / width).cast("long") for x in (first, last, size + (width - 1)))
        run = lambda at: F.sequence(F.floor(at / FAN_OUT) * FAN_OUT, F.floor(at / FAN_OUT) * FAN_OUT + (FAN_OUT - 1))
        beside = F.filter(F.array_union(run(low), run(high)), lambda at: ((at < low) | (at > high)) & (at < nodes))
        found.append(F.transform(beside, lambda at: F.struct(tree.alias("tree"), F.lit(level).alias("level"), at.cast("long").alias("position"))))
    return found


def _fetched(nodes: DataFrame) -> DataFrame:
    """What each part of the leaves needs to know of the other nodes: one row for each part."""
    sizes = nodes.where("level = 0 and tree <> ''").groupBy("tree").agg(F.first("size").alias("size"))
    roots = nodes.where("size = 1 and tree <> ''").select("tree", "digest")
    slots = with_global_position(roots, [F.col("tree")]).select("tree", (F.col("position") - 1).alias("slot"))
    levels, trees = nodes.agg(F.max("level") + 1, F.count_if((F.col("level") == 0) & (F.col("tree") == _TOP))).first()
    parts = (sizes.join(slots, "tree").withColumn("trees", F.lit(trees))
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / PART_LEAVES)))))
    first = F.col("part") * PART_LEAVES
    wanted = _missing(F.col("tree"), first, F.least(first + PART_LEAVES, "size") - 1, F.col("size"), levels or 0)
    wanted += _missing(F.lit(_TOP), F.col("slot"), F.col("slot"), F.col("trees"), levels or 0)
    asked = parts.select("tree", "part", F.explode(F.flatten(F.array(*wanted))).alias("node")) if wanted else parts.select("tree", "part", F.lit(None).cast("struct<tree:string,level:int,position:long>").alias("node"))
    asked = asked.select("part", F.col("tree").alias("of"), "node.*")
    sent = asked.join(nodes.select("tree", "level", "position", "digest"), ["tree", "level", "position"])
    sent = sent.groupBy(F.col("of").alias("tree"), "part").agg(F.collect_list(F.struct((F.col("tree") == _TOP).alias("top"), "level", "position", "digest")).alias("nodes"))
    return parts.join(sent, ["tree", "part"], "left")


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class _Paths:
    """The nodes of one tree that a part of its leaves sees, from those leaves and fetched ones."""

    def __init__(self, leaves: dict[int, str], size: int, fetched: dict[tuple[int, int], str]) -> None:
        self.levels = [leaves]
        own = sorted(leaves)
        while size > 1:
            nodes = self.levels[-1]
            nodes.update({at: digest for (level, at), digest in fetched.items() if level == len(self.levels) - 1})
            own = sorted({at // FAN_OUT for at in own})
            self.levels.append({at: _hash("".join([nodes[i] for i in range(at * FAN_OUT, min((at + 1) * FAN_OUT, size))])) for at in own})
            size = -(-size // FAN_OUT)
        self.root = self.levels[-1][0]
        self._known: dict[tuple[int, int], str] = {}

    def _run(self, level: int, at: int) -> tuple[str, str]:
        """Digests before and after a node among those with the same parent."""
        nodes, begin = self.levels[level], at - at % FAN_OUT
        return "".join([nodes[i] for i in range(begin, at)]), "".join([nodes[i] for i in range(at + 1, begin + FAN_OUT) if i in nodes])

    def siblings(self, at: int, level: int = 0) -> str:
        """The digests beside the path from a node to the root; leaves share what lies above them."""
        if level == len(self.levels) - 1:
            return ""
        if (level, at) not in self._known:
            self._known[level, at] = "".join(self._run(level, at)) + self.siblings(at // FAN_OUT, level + 1)
        return self._known[level, at]

    def fold(self, at: int, digest: str) -> str:
        """The root that follows from a leaf's digest and the digests beside its path."""
        for level in range(len(self.levels) - 1):
            before, after = self._run(level, at)
            digest, at = _hash(before + digest + after), at // FAN_OUT
            if digest == self.levels[level + 1][at]:
                return self.root  # from here on the path is the manifest's own
        return digest


def prove(leaves: DataFrame, nodes: DataFrame, key: str, digest: str = "digest", presented: str | None = None,
          work_dir: str | None = None) -> DataFrame:
    """A proof for every leaf of a manifest, tried on the digest that a row has now.

    Columns: key, ``leaf``, ``subroot``, ``root``, ``proof`` (the hex digests beside the path
    from the leaf to the root, level by level, left to right), ``folded_root`` (what the
    column ``presented`` and the proof lead to) and ``verified`` (whether that is the root).
    An empty manifest gives no rows.
    """
    kind = leaves.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, leaf string, subroot string, root string, proof string, folded_root string, verified boolean"
    own = leaves.select(F.col(key).alias("key"), "tree", F.floor(F.col("position") / PART_LEAVES).alias("part"), "position",
                        F.col(digest).alias("leaf"), F.col(presented or digest).alias("now"))

    def expand(part: pa.Table, known: pa.Table) -> pa.Table:
        about = known.drop_columns(["tree"]).to_pylist()[0]
        lower, upper = {}, {}
        for node in about["nodes"] or ():
            (upper if node["top"] else lower)[node["level"], node["position"]] = node["digest"]
        places, digests, now = (part[name].to_pylist() for name in ("position", "leaf", "now"))
        tree = _Paths(dict(zip(places, digests)), about["size"], lower)
        top = _Paths({about["slot"]: tree.root}, about["trees"], upper)
        above = top.siblings(about["slot"])
        folded = [top.root if root == tree.root else top.fold(about["slot"], root) for root in map(tree.fold, places, now)]
        n = len(places)
        return pa.table([part["key"], part["leaf"], pa.array([tree.root] * n), pa.array([top.root] * n),
                         pa.array([tree.siblings(at) + above for at in places]), pa.array(folded), pa.array([root == top.root for root in folded])],
                        names=[key, "leaf", "subroot", "root", "proof", "folded_root", "verified"])

    fetched = save(_fetched(nodes), output_folder(leaves.sparkSession, "merkle-proofs", work_dir), "fetched")
    return own.groupBy("tree", "part").cogroup(fetched.groupBy("tree", "part")).applyInArrow(expand, schema)
