"""Build and verify a Merkle manifest: one root digest for the corpus and an inclusion proof for each document.

Each source's documents are the leaves of a subtree, and the subtree roots are the leaves of a top-level tree. All trees
are built together, one level at a time: each level is self-joined on sibling indices, and the first node of each
sibling group emits the parent. Proofs are then propagated from parents to children.

Texts are hashed before any shuffle. Leaves are indexed per range partition, and each join on a level matches a node to
at most ``arity`` others, so the build tolerates skewed sources and any number of them. Each level is written to the
shared work directory.

Digests are lower-case hex SHA-256. A parent's digest is the hash of its children's concatenated hex digests.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerframe.errors import require_at_least
from tickerframe.llm.frames import broadcast_if_small, assign_bucketed_positions
from tickerframe.session import new_work_dir
from tickerframe.sources.stored_table import store

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_SCHEMA = "array<struct<before: binary, after: binary>>"
_SIDES = ("old", "new")


def write_manifest(
    docs: DataFrame, path: str, arity: int = 2, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Write and return one entry per row of ``docs`` with its ``leaf``, its source's ``subroot``, and the ``root``.

    Leaves are sorted by ``doc_id`` within each ``source``, and ``position`` is their zero-based index. Each group of
    ``arity`` consecutive nodes forms a parent until one node remains; the last group may be smaller, even one node.
    Subroots are sorted bytewise by source and combined into the root the same way. ``proof`` has one step per level
    from leaf to root, containing the 32-byte sibling digests ``before`` and ``after`` the node.

    Null sources and ids sort first, and :func:`leaf_digest` distinguishes null from empty. Texts are never truncated.
    Rows with the same id are sorted by leaf digest, and duplicate rows become separate leaves. Empty input returns an
    empty manifest, and columns other than ``fields`` are ignored regardless of name.
    """
    require_at_least(2, arity=arity)
    tree_key = F.struct(F.col("source").cast("string").alias("source"))
    leaves = docs.select(
        tree_key.alias("tree"),
        F.col("doc_id").alias("key"),
        leaf_digest(fields).alias("digest"),
    )
    sub_levels = _build_levels(leaves, arity)
    sources = _tree_roots(sub_levels).select(
        F.lit(0).alias("tree"), F.struct("tree", "height").alias("key"), "digest"
    )
    top_levels = _build_levels(sources, arity)

    root = (
        _tree_roots(top_levels)
        .withColumnRenamed("digest", "root")
        .withColumn("proof", F.array().cast(_PROOF_SCHEMA))
    )
    subroots = _propagate_proofs(top_levels, root, arity).select(
        "key.*", F.col("digest").alias("subroot"), "root", "proof"
    )
    entries = _propagate_proofs(sub_levels, _stored(subroots), arity).selectExpr(
        "key AS doc_id",
        "tree.source",
        "index AS position",
        "digest AS leaf",
        "subroot",
        "root",
        "proof",
    )
    return store(entries, path)


def verify_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Return each document's manifest entry, its recomputed root (``folded_root``), and a ``verified`` flag.

    Each row is rehashed and combined with the entry's proof. If several entries share the row's id (including null),
    the first with a matching digest is used, falling back to the first overall. Unmatched rows have ``verified`` false
    and nulls in all other columns except ``doc_id``. Duplicate rows each get a result, and extra columns are ignored.
    """
    id_key = F.struct("doc_id").alias("id")
    entry_key = F.struct("source", "position")
    first_by_digest = manifest.groupBy(F.col("leaf").alias("digest")).agg(
        F.min(entry_key).alias("same_digest")
    )
    first_by_id = manifest.groupBy(id_key).agg(F.min(entry_key).alias("same_id"))
    return (
        docs.select(id_key, leaf_digest(fields).alias("digest"))
        .join(first_by_digest, "digest", "left")
        .join(first_by_id, "id", "left")
        .withColumn("place", F.coalesce("same_digest", "same_id"))
        .join(
            manifest.withColumns({"id": id_key, "place": entry_key}),
            ["id", "place"],
            "left",
        )
        .withColumn(
            "folded_root", compute_root_from_proof(F.col("digest"), F.col("proof"))
        )
        .withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )
        .select(
            "id.doc_id", *manifest.drop("doc_id").columns, "folded_root", "verified"
        )
    )


def find_missing_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Return the ``doc_id``, ``source``, ``leaf`` and ``n_missing`` count of each entry missing from ``docs``.

    Verification alone cannot detect lost rows. Modified rows also count as missing, as do lost copies of a duplicate
    row. If ``docs`` is empty, all entries are missing; if the manifest is empty, none are. Nulls and extra columns
    are handled as in :func:`write_manifest`.
    """
    actual = docs.groupBy(leaf_digest(fields).alias("leaf")).agg(
        F.count("*").alias("n_held")
    )
    expected = manifest.groupBy("doc_id", "source", "leaf").agg(
        F.count("*").alias("n_listed")
    )
    n_missing = (F.col("n_listed") - F.zeroifnull("n_held")).alias("n_missing")
    return (
        expected.join(actual, "leaf", "left")
        .select("doc_id", "source", "leaf", n_missing)
        .filter(F.col("n_missing") > 0)
    )


def find_changed_sources(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each ``source`` whose ``old_subroot`` and ``new_subroot`` differ (null if absent from that manifest)."""
    subroots = [
        F.max(F.when(F.col("side") == side, F.col("subroot"))).alias(f"{side}_subroot")
        for side in _SIDES
    ]
    sources = (
        _union_sides(old, new)
        .filter(F.col("position") == 0)
        .groupBy("source")
        .agg(*subroots)
    )
    return sources.filter(~F.col("old_subroot").eqNullSafe(F.col("new_subroot")))


def compare_manifests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each differing ``source`` and ``doc_id`` with its ``change_kind``: 'added', 'removed' or 'changed'.

    Both manifests must hash the same fields, and either may be empty. Only leaves of the sources returned by
    :func:`find_changed_sources` are shuffled, and no document text is needed. A moved document is reported as removed
    from one source and added to another. Rows with the same id (including null) are treated as one document, which
    also counts as changed if the number of copies of any of its rows changes.
    """
    tree_key = F.struct("source").alias("tree")
    changed_trees = broadcast_if_small(
        _stored(find_changed_sources(old, new).select(tree_key))
    )
    leaves = (
        _union_sides(old, new)
        .select("*", tree_key)
        .join(changed_trees, "tree", "left_semi")
    )
    change_kind = (
        F.when(F.col("old") == 0, "added")
        .when(F.col("new") == 0, "removed")
        .otherwise("changed")
    )
    return (
        leaves.groupBy("source", "doc_id", "leaf")
        .agg(*[F.count_if(F.col("side") == side).alias(side) for side in _SIDES])
        .groupBy("source", "doc_id")
        .agg(
            F.bool_or(F.col("old") != F.col("new")).alias("differs"),
            *[F.sum(side).alias(side) for side in _SIDES],
        )
        .filter("differs")
        .select("source", "doc_id", change_kind.alias("change_kind"))
    )


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash a row's ``fields``, encoding each as ``<UTF-8 byte length>:<value>``, or '-' if null."""
    values = [F.col(name).cast("string") for name in fields]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return _digest(*[F.coalesce(value, F.lit("-")) for value in length_prefixed])


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: _digest(_hex(step["before"]), acc, _hex(step["after"])),
    )


def proof_siblings(proof: Column) -> Column:
    """Concatenate a proof's sibling digests into one hex string, level by level and left to right."""
    return F.array_join(
        F.transform(proof, lambda step: _hex(F.concat(step["before"], step["after"]))),
        "",
    )


def _union_sides(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("side", F.lit("old")).unionByName(
        new.withColumn("side", F.lit("new"))
    )


def _build_levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """Build tree levels bottom-up from ``(tree, key, digest)`` rows. Shorter trees are absent from higher levels."""
    # Materialize because range partitioning scans its input twice, and partition ids must stay fixed once counted.
    partitioned = _stored(leaves).repartitionByRange(
        "tree", "key", "digest", F.monotonically_increasing_id()
    )
    bucketed = _stored(partitioned.withColumn("lane", F.spark_partition_id()))
    nodes = _stored(
        assign_bucketed_positions(bucketed, "tree", ["key", "digest"]).drop("lane")
    )
    max_index = nodes.agg(F.max("position")).first()[0] or 0
    levels = [_with_siblings(nodes.withColumnRenamed("position", "index"), arity)]
    while max_index:
        leftmost = levels[-1].filter((F.col("index") % arity == 0) & ~_is_root())
        parents = leftmost.select(
            "tree",
            _parent_index(arity).alias("index"),
            _digest("digest", "after").alias("digest"),
        )
        levels.append(_with_siblings(parents, arity))
        max_index //= arity
    return levels


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add the sibling digests ``before`` and ``after`` each node, and materialize the level."""
    index = F.col("index")
    slot = F.col("index") % arity
    joined = nodes
    siblings = {shift: f"sibling_{shift}" for shift in range(1, arity)}
    for shift, name in siblings.items():
        sibling_index = (
            index.bitwiseXOR(1) if arity == 2 else index - slot + (slot + shift) % arity
        )
        sibling_nodes = nodes.select(
            "tree", index.alias("shifted"), F.col("digest").alias(name)
        )
        joined = joined.withColumn("shifted", sibling_index).join(
            sibling_nodes, ["tree", "shifted"], "left"
        )
    sibling_digests = {
        "before": F.concat_ws(
            "",
            *[
                F.when(slot + shift >= arity, F.col(name))
                for shift, name in siblings.items()
            ],
        ),
        "after": F.concat_ws(
            "",
            *[
                F.when(slot + shift < arity, F.col(name))
                for shift, name in siblings.items()
            ],
        ),
    }
    return _stored(
        joined.withColumns(sibling_digests).drop("shifted", *siblings.values())
    )


def _tree_roots(levels: list[DataFrame]) -> DataFrame:
    """Return each ``tree`` with its ``height`` and root ``digest``."""
    roots = (
        level.filter(_is_root()).select("tree", F.lit(n).alias("height"), "digest")
        for n, level in enumerate(levels)
    )
    return reduce(DataFrame.unionByName, roots)


def _propagate_proofs(
    levels: list[DataFrame], roots: DataFrame, arity: int
) -> DataFrame:
    """Return each leaf with its tree's columns from ``roots``, prepending its own steps to the inherited ``proof``."""
    step = F.struct(F.unhex("before").alias("before"), F.unhex("after").alias("after"))
    proof = F.when(_is_root(), F.col("proof")).otherwise(F.array_prepend("proof", step))
    inherited_cols = roots.drop("height").columns
    nodes = None
    for height, level in reversed(list(enumerate(levels))):
        parents = roots.filter(F.col("height") == height).select(
            *inherited_cols, F.lit(0).cast("long").alias("parent")
        )
        if nodes is not None:
            parents = parents.unionByName(
                nodes.select(*inherited_cols, F.col("index").alias("parent"))
            )
        nodes = (
            level.withColumn("parent", _parent_index(arity))
            .join(parents, ["tree", "parent"])
            .withColumn("proof", proof)
        )
    return nodes


def _stored(df: DataFrame) -> DataFrame:
    """Materialize to files so the optimizer has accurate size statistics.

    A checkpoint would retain the plan's size estimate, which each level's self-joins raise to a power.
    """
    return store(df, new_work_dir(df.sparkSession, "merkle"))


def _is_root() -> Column:
    return (F.col("index") == 0) & (F.col("after") == "")


def _parent_index(arity: int) -> Column:
    return F.expr(f"index div {arity}")


def _digest(*cols: Column | str) -> Column:
    return F.sha2(F.concat(*cols), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))
