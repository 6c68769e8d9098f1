"""A Merkle tree over a dataset's rows: a root to publish, and for each row a proof that it belongs to it.

Rows are the leaves. Within each group they lie in the order of their ids, and every
two neighbours are hashed together, level by level, until one node is left; the
groups' nodes in turn make the root. A superblock is a run of leaves that one task
can hold: its top is a leaf of the next, much smaller tier. Once all tiers are known,
the nodes outside a superblock that its proofs need come down to it again.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import placed, settled, table

#: Levels of the tree within one superblock, which has two to that power leaves.
LEVELS = 12


def row_digest(*columns: Column | str) -> Column:
    """Hex SHA-256 of a row: each value with its number of UTF-8 bytes before it, a null as a dash."""
    def part(c: Column | str) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def _joined(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _levels(nodes: list[str], height: int) -> list[list[str]]:
    """The nodes and so many levels above them; a node without a neighbour is hashed alone."""
    out = [nodes]
    for _ in range(height):
        below = out[-1]
        out.append([_joined(*below[k : k + 2]) for k in range(0, len(below), 2)])
    return out


def _height(nodes: int) -> int:
    """Levels above so many nodes until one is left."""
    return max(0, int(nodes) - 1).bit_length()


def _steps(levels: list[list[str]], place: int) -> list[str]:
    """What a node meets on its way up: a node on its left (l) or right (r), or none (-)."""
    steps = []
    for level in levels[:-1]:
        other = place ^ 1
        steps.append("-" if other >= len(level) else ("l" if other < place else "r") + level[other])
        place >>= 1
    return steps


def folded(leaf: str, steps: list[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for step in steps:
        leaf = _joined(leaf) if step == "-" else _joined(step[1:], leaf) if step[0] == "l" else _joined(leaf, step[1:])
    return leaf


def _tops(nodes: DataFrame) -> DataFrame:
    """The top of each superblock, as a node of the next tier."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("place")
        first = pdf.iloc[0]
        top = _levels(pdf["node"].tolist(), min(LEVELS, _height(first["of"])))[-1]
        return pd.DataFrame({"group": [first["group"]], "place": [first["place"] >> LEVELS], "of": [1 + (first["of"] - 1 >> LEVELS)], "node": top})

    blocks = nodes.select("group", "place", "of", "node").groupBy("group", F.shiftright("place", LEVELS))
    return blocks.applyInPandas(run, "group string, place long, of long, node string")


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the tops of their superblocks, those tops' tops and so on, until each group has one node."""
    tiers = [nodes, settled(_tops(nodes))]
    while tiers[-1].where("of > 1").limit(1).count():
        tiers.append(settled(_tops(tiers[-1])))
    return tiers


def _proven(nodes: DataFrame, outer: DataFrame, keep: str) -> DataFrame:
    """Each node's steps to the root: up its superblock, then on from the superblock's top.

    ``outer`` has group, place (of the top in its tier), steps, subroot and root.
    ``keep`` names the columns to return, with their types: those of ``nodes``, steps,
    subroot, root, proof_sha256 (of all siblings on the way) and folded_root (where the
    steps lead from the digest ``claimed``).
    """
    names = [c.split()[0] for c in keep.split(", ")]

    def run(own: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("place").reset_index(drop=True)
        levels = _levels(own["node"].tolist(), min(LEVELS, _height(own["of"].iloc[0])))
        onward = list(above["steps"].iloc[0])
        own["steps"] = [_steps(levels, k) + onward for k in range(len(own))]
        own["subroot"], own["root"] = above["subroot"].iloc[0], above["root"].iloc[0]
        if "proof_sha256" in names:
            own["proof_sha256"] = [_joined(*(s[1:] for s in steps)) for steps in own["steps"]]
        if "folded_root" in names:
            own["folded_root"] = [folded(leaf, steps) for leaf, steps in zip(own["claimed"], own["steps"])]
        return own[names]

    own, above = nodes.groupBy("group", F.shiftright("place", LEVELS)), outer.groupBy("group", "place")
    return own.cogroup(above).applyInPandas(run, keep)


def _down(tiers: list[DataFrame], outer: DataFrame, keep: str) -> DataFrame:
    """Bring what lies outside of each superblock down from the groups' tops to the nodes of the lowest tier."""
    for nodes in reversed(tiers[1:-1]):
        outer = _proven(nodes, outer, "group string, place long, steps array<string>, subroot string, root string")
    return _proven(tiers[0], outer, keep)


def dataset_manifest(rows: DataFrame, columns: list[str], id_column: str = "doc_id", group_column: str = "lang",
                     claimed: Column | None = None, with_steps: bool = True) -> DataFrame:
    """Each row's leaf and proof in a Merkle tree over the whole table.

    Returns id, leaf (digest of ``columns``, see ``row_digest``), subroot (of the row's
    group), root, proof_sha256 (digest of all siblings from leaf to root), folded_root and
    verified, and with ``with_steps`` the proof's steps for ``folded``. ``claimed`` is the
    digest to verify, by default the leaf itself: give that of the row as it is now to
    find out whether it still is what the manifest says.

    Leaves ascend by id in their group, and groups by their bytes, null first. Rows that
    repeat an id follow one another by their leaf. Texts are hashed where they lie; only
    digests are shuffled, in superblocks of 4096.
    """
    leaf = row_digest(*columns)
    group = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    own = rows.select(group.alias("group"), F.col(id_column).cast("long").alias("id"), leaf.alias("node"), (leaf if claimed is None else claimed).alias("claimed"))
    tiers = _tiers(placed(own, "id", "node", "claimed"))

    subroots = tiers[-1].select(F.lit("").alias("group"), F.col("group").alias("name"), "node")
    over = _tiers(placed(subroots, "name"))
    top = over[-1].select("group", "place", F.array().cast("array<string>").alias("steps"), F.col("node").alias("subroot"), F.col("node").alias("root"))
    outer = _down(over, top, "name string, node string, steps array<string>, root string")
    outer = settled(outer.select(F.col("name").alias("group"), F.lit(0).cast("long").alias("place"), "steps", F.col("node").alias("subroot"), "root"))

    keep = "id long, node string, subroot string, root string, proof_sha256 string, folded_root string" + ", steps array<string>" * with_steps
    proven = _down(tiers, outer, keep)
    return proven.withColumnsRenamed({"id": id_column, "node": "leaf"}).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents, with a tree for each language."""
    return dataset_manifest(table(spark, sf_dir, "documents"), ["doc_id", "source", "lang", "n_chars", "text"])
