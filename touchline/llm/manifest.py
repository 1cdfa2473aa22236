"""A Merkle manifest: one digest for a whole table of documents, and a proof for each.

Every document is a leaf. Leaves of one language are hashed in pairs, the pairs
again, up to the language's root; the languages' roots are hashed in the same way
to one root. A document's proof is the list of digests that its branch meets on the
way up. With it, anyone can check the document against the root without the others.

Proofs are made by pointer jumping. A node holds the siblings on the way to some
ancestor. A join with that ancestor adds the siblings that it holds itself, so the
distance doubles with each join until all leaves reach the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.common import stored

# Levels of the tree that are hashed at one go: a block has 2 ** LEVELS nodes.
LEVELS = 8
# A sibling in a proof is its side and its digest. A node without one has a mark of the same width.
_ALONE, _RIGHT, _LEFT = "-", ">", "<"
_WIDTH = 65


def field_digest(*fields: Column) -> Column:
    """SHA-256 over fields, each as its UTF-8 length, a colon and its text; null is ``-``."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""

    def up(digest: Column, level: Column) -> Column:
        sibling = F.substr(proof, level * _WIDTH + 2, F.lit(_WIDTH - 1))
        side = F.substr(proof, level * _WIDTH + 1, F.lit(1))
        alone, left = F.sha2(digest, 256), F.sha2(F.concat(sibling, digest), 256)
        return F.when(side == _ALONE, alone).when(side == _LEFT, left).otherwise(F.sha2(F.concat(digest, sibling), 256))

    levels = F.floor(F.length(proof) / _WIDTH).cast("int")
    return F.when(levels == 0, leaf).otherwise(F.aggregate(F.sequence(F.lit(0), levels - 1), leaf, up))


def proof_digests(proof: Column) -> Column:
    """The siblings' digests of a proof, from the leaf up, as one string."""
    return F.translate(proof, f"{_ALONE}{_RIGHT}{_LEFT} ", "")


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, key, digest, own) with ``pos``, their place in the tree by key, and ``n``, the tree's leaves.

    The rows are sorted over all tasks; a place is the one within the task's rows
    plus the rows of earlier tasks. No task sees a whole tree.
    """
    order = ["tree", "key", "digest"]
    in_order = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(in_order.withColumn("at", F.monotonically_increasing_id()), "manifest")
    task = F.shiftright("at", 33)
    runs = rows.groupBy(F.col("tree").alias("t"), task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("t")
    before = F.sum("size").over(tree.orderBy("task")) - F.col("size")
    runs = runs.select("t", "task", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n"))
    placed = rows.join(runs, (rows["tree"] == runs["t"]) & (task == runs["task"]))
    return placed.select("tree", (F.col("at") + F.col("shift")).alias("pos"), "n", "digest", "own")


def _paired(nodes: Column) -> Column:
    """Every two consecutive digests hashed to one; a last one without a partner is hashed alone."""
    firsts = F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2))
    return F.transform(firsts, lambda i: F.sha2(F.concat(F.get(nodes, i), F.coalesce(F.get(nodes, i + 1), F.lit(""))), 256))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Neighbouring nodes hashed up by ``LEVELS`` levels, or up to the root if that is nearer.

    One row per block: its ``members``, for each of them the siblings on its way up
    (``paths``), and the digest at the ``top``.
    """
    member = F.struct("pos", "digest", "own")
    block = F.shiftright("pos", LEVELS).alias("block")
    blocks = nodes.groupBy("tree", "n", block).agg(F.array_sort(F.collect_list(member)).alias("members"))
    blocks = blocks.withColumn("level0", F.col("members.digest"))
    # A tree of n nodes has as many levels above them as n - 1 has binary digits.
    digits = F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0)
    for k in range(LEVELS):
        below = F.col(f"level{k}")
        blocks = blocks.withColumn(f"level{k + 1}", F.when(digits > k, _paired(below)).otherwise(below))

    def path(_: Column, i: Column) -> Column:
        steps = []
        for k in range(LEVELS):
            at = F.shiftright(i, k)
            sibling = F.get(F.col(f"level{k}"), at.bitwiseXOR(1))
            side = F.when(at % 2 == 0, _RIGHT).otherwise(_LEFT)
            step = F.coalesce(F.concat(side, sibling), F.rpad(F.lit(_ALONE), _WIDTH, " "))
            steps.append(F.when(digits > k, step).otherwise(""))
        return F.concat(*steps)

    top = F.get(F.col(f"level{LEVELS}"), F.lit(0)).alias("top")
    return blocks.select("tree", "n", "block", "members", F.transform("members", path).alias("paths"), top)


def prove(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Proofs and roots of the trees over ``leaves`` (tree, key, digest, own), each in the order of its keys.

    Returns (tree, digest, own, proof), one row per leaf, and (tree, root), one row
    per tree. Leaves with equal keys come in the order of their digests.
    """
    nodes = _placed(leaves)
    steps, roots = [], None
    while roots is None or roots.where("n > 1").take(1):
        blocks = stored(_blocks(nodes), "manifest")
        members = blocks.select("tree", F.explode(F.arrays_zip("members", "paths")).alias("m"))
        steps.append(members.select("tree", F.lit(len(steps)).alias("step"), "m.members.*", F.col("m.paths").alias("proof")))
        # The tops are the nodes of the next step; a top that is alone is a root.
        above = F.ceil(F.col("n") / 2**LEVELS).alias("n")
        roots = blocks.select("tree", F.col("block").alias("pos"), above, F.col("top").alias("digest"))
        nodes = roots.withColumn("own", F.lit(None).cast(leaves.schema["own"].dataType))
    proofs = steps[0]
    for step in steps[1:]:
        proofs = proofs.unionByName(step)
    reach = 1
    while reach < len(steps):
        near = proofs.where(F.col("step") % (2 * reach) == 0)
        far = proofs.where(F.col("step") % (2 * reach) == reach)
        far = far.select(F.col("tree").alias("t"), F.col("step").alias("s"), F.col("pos").alias("p"), F.col("proof").alias("rest"))
        above = (near["tree"] == far["t"]) & (near["step"] + reach == far["s"]) & (F.shiftright(near["pos"], LEVELS * reach) == far["p"])
        longer = F.concat("proof", F.coalesce("rest", F.lit("")))
        proofs = near.join(far, above, "left").select(*near.columns[:-1], longer.alias("proof"))
        reach *= 2
    return proofs.where("step = 0").select("tree", "digest", "own", "proof"), roots.select("tree", F.col("digest").alias("root"))


def build_manifest(
    docs: DataFrame,
    *,
    fields: list[str],
    id_col: str = "doc_id",
    group_col: str = "lang",
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """The manifest of ``docs``, one row per document.

    Returns ``id_col``, the columns in ``extra`` (expressions over ``docs``), and:

    * leaf: digest of the document's ``fields``;
    * subroot, root: of its group, and of all groups in the order of their names, null first;
    * proof: the siblings from leaf to root. ``folded(leaf, proof)`` gives the root
      for the document as it was, and something else for any other.

    Nulls are hashed as nulls, apart from empty texts. Rows that share an id are
    leaves of their own, in the order of their digests. An empty table has an empty
    manifest. Columns outside ``fields`` don't change digests.
    """
    # A group's name with a mark before it, so that null is a name too, the first one.
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    own = F.struct(*[column.alias(name) for name, column in (extra or {}).items()], F.col(id_col).alias("__id"))
    leaves = docs.select(group.alias("tree"), F.col(id_col).alias("key"), field_digest(*map(F.col, fields)).alias("digest"), own.alias("own"))
    proofs, subroots = prove(stored(leaves, "manifest"))
    tops = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"), F.struct("tree").alias("own"))
    top_proofs, root = prove(tops)
    upper = top_proofs.select(
        F.col("own.tree").alias("group"), F.col("digest").alias("subroot"), F.col("proof").alias("rest")
    )
    root = root.first()
    joined = proofs.join(stored(upper, "manifest"), F.col("tree") == F.col("group"))
    return joined.select(
        F.col("own.__id").alias(id_col),
        *[F.col("own")[name].alias(name) for name in extra or {}],
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(root and root["root"]).cast("string").alias("root"),
        F.concat("proof", "rest").alias("proof"),
    )
