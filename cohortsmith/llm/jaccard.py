"""Near-duplicate clustering with an exact Jaccard similarity join on word shingles.

Exact duplicates are merged first. The distinct texts are assigned to :mod:`neighbourhoods`, which
are split into tiles of bounded size. In each tile a :class:`CountTree` finds and verifies the links
(similar pairs), and the task emits only a spanning forest and link counts.

A large neighbourhood is first sampled into small overlapping tiles, which connects a cluster of
near duplicates at a cost linear in its size. The exhaustive pass that follows skips pairs within
that cluster, since they cannot change the connected components.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.llm.components import connected_components
from cohortsmith.llm.count_tree import CountTree
from cohortsmith.llm.documents import (
    join_results,
    doc_key_columns,
    restore_doc_id,
    text_or_empty,
)
from cohortsmith.llm.execution import (
    Store,
    skew_join_aggregate,
    keep,
    map_slices,
    working_tables,
)
from cohortsmith.llm.neighbourhoods import assign_neighbourhoods
from cohortsmith.llm.words import shingle_sets

# A text's weight is 1 + size // SHINGLES_PER_WEIGHT. The other two are target tile side weights.
SHINGLES_PER_WEIGHT = 2_000
SCOUT_WEIGHT = 64
SIDE_WEIGHT = 512

_LINKS_SCHEMA = "node long, parent long, links long"


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _deduplicate_texts(docs: DataFrame, width: int) -> DataFrame:
    """Return distinct texts with a ``node`` id, min ``id``, ``copies`` and shingle set ``size``."""
    texts = docs.groupBy(_text_digest().alias("digest")).agg(
        F.min(doc_key_columns()["id"]).alias("id"),
        F.count("*").alias("copies"),
        F.first(text_or_empty()).alias("text"),
    )
    size = map_slices(
        lambda x: pa.array(np.diff(shingle_sets(x, width)[1])), "long", F.col("text")
    )
    return texts.withColumn("size", size).withColumn(
        "node", F.monotonically_increasing_id()
    )


def _join_tile(tile: pa.Table, width: int, percent: int, count_links: bool) -> pa.Table:
    """Run the similarity join between a tile's two sides, or a self-join if it has only one."""
    tile = tile.sort_by("node")
    nodes, copies, sides = (
        tile[name].to_numpy() for name in ("node", "copies", "side")
    )
    if tile["left"][0] == tile["right"][0]:
        sides = nodes
    hood_id = tile["hood"][0].as_py()
    prior_hoods = [
        {other for other in ids if other < hood_id} for ids in tile["hoods"].to_pylist()
    ]
    tree = CountTree(*shingle_sets(tile["text"].combine_chunks(), width), percent)
    parents = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    for i in range(len(nodes) - 1):
        is_eligible = (nodes > nodes[i]) & (sides != sides[i])
        is_eligible &= count_links | (parents != parents[i])
        if not is_eligible.any():
            continue
        candidates = tree.candidates(i)
        matches = tree.verified(i, candidates[is_eligible[candidates]])
        if len(matches):
            roots = np.append(parents[matches], parents[i])
            parents[np.isin(parents, roots)] = roots.min()
        if count_links:
            # Count each pair only in the first neighbourhood that its texts share.
            new_matches = [
                j for j in matches.tolist() if prior_hoods[i].isdisjoint(prior_hoods[j])
            ]
            link_counts[i] += copies[new_matches].sum()
            link_counts[new_matches] += copies[i]
    edges = pa.table({"node": nodes, "parent": parents, "links": link_counts})
    return edges.filter((parents != nodes) | (link_counts > 0))


def _part(weight: str, limit: int, salt: int = 0) -> tuple[Column, Column]:
    """Return the partition count, ``ceil(weight / limit)``, and each node's hash partition."""
    num_partitions = F.ceil(F.col(weight) / limit)
    return num_partitions, F.pmod(
        F.xxhash64("node", "hood", F.lit(salt)), num_partitions
    )


def _initial_tiles(memberships: DataFrame) -> DataFrame:
    """Assign each node to up to two small tiles per neighbourhood. Small ones form a single tile."""
    tile_ids = F.array_distinct(
        F.array(*(_part("total", SCOUT_WEIGHT, salt)[1] for salt in (1, 2)))
    )
    sides = memberships.select("node", "hood", F.explode(tile_ids).alias("side"))
    return sides.withColumns({"left": F.col("side"), "right": F.col("side")})


def _exhaustive_tiles(memberships: DataFrame) -> DataFrame:
    """Build tiles covering each pair in a neighbourhood once, except pairs of ``settled`` nodes."""
    weights = memberships.groupBy("hood").agg(
        F.sum(F.when(~F.col("settled"), F.col("weight"))).alias("loose"),
        F.sum(F.when(F.col("settled"), F.col("weight")).otherwise(0)).alias("rest"),
    )
    (num_pending, pending_side), (num_settled, settled_side) = _part(
        "loose", SIDE_WEIGHT
    ), _part("rest", SIDE_WEIGHT)
    side = F.when(F.col("settled"), num_pending + settled_side).otherwise(pending_side)
    num_other_sides = F.when(F.col("settled"), num_pending).otherwise(
        num_pending + num_settled
    )
    sides = skew_join_aggregate(memberships, weights.filter("loose > 0"), "hood")
    other_sides = F.explode(F.sequence(F.lit(0), num_other_sides - 1))
    sides = sides.select("node", "hood", side.alias("side"), other_sides.alias("other"))
    tile_keys = {"left": F.least("side", "other"), "right": F.greatest("side", "other")}
    return sides.withColumns(tile_keys).drop("other")


def _mark_settled(memberships: DataFrame, components: DataFrame) -> DataFrame:
    """Flag the nodes in each neighbourhood's highest-weight component as ``settled``."""
    labelled = memberships.join(components, "node", "left").withColumn(
        "root", F.coalesce("parent", "node")
    )
    weights = labelled.groupBy("hood", "root").agg(F.sum("weight").alias("weight"))
    largest = weights.groupBy("hood").agg(
        F.max(F.struct("weight", "root"))["root"].alias("main")
    )
    return skew_join_aggregate(labelled, largest, "hood").withColumn(
        "settled", F.expr("root = main")
    )


def _link_texts(
    texts: DataFrame, width: int, percent: int, count_links: bool, materialize: Store
) -> DataFrame:
    """Return each linked node's component root as ``parent`` and, optionally, its ``links``."""
    neighbourhoods = materialize(assign_neighbourhoods(texts, width, percent))
    nodes = materialize(
        texts.select("node", "copies", "size", "text").join(neighbourhoods, "node")
    )
    weight = F.expr(f"1 + size div {SHINGLES_PER_WEIGHT}").alias("weight")
    memberships = nodes.select("node", weight, F.explode("hoods").alias("hood"))
    totals = memberships.groupBy("hood").agg(
        F.sum("weight").alias("total"), F.count("*").alias("nodes")
    )
    memberships = materialize(
        skew_join_aggregate(memberships, totals.filter("nodes > 1"), "hood")
    )
    join_tile = partial(
        _join_tile, width=width, percent=percent, count_links=count_links
    )

    def join_tiles(tiles: DataFrame) -> DataFrame:
        grouped = tiles.join(nodes.drop("size"), "node").groupBy(
            "hood", "left", "right"
        )
        return grouped.applyInArrow(lambda tile: join_tile(tile), _LINKS_SCHEMA)

    if count_links:
        edges = materialize(
            join_tiles(
                _exhaustive_tiles(memberships.withColumn("settled", F.lit(False)))
            )
        )
        components = connected_components(edges.filter("node != parent"), materialize)
        return (
            edges.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(components, "node", "left")
        )

    components = connected_components(
        join_tiles(_initial_tiles(memberships)), materialize
    )
    large_hoods = materialize(
        _mark_settled(memberships.filter(F.col("total") > SCOUT_WEIGHT), components)
    )
    if large_hoods.filter("NOT settled").count():
        new_edges = materialize(
            join_tiles(_exhaustive_tiles(large_hoods)).drop("links")
        )
        components = connected_components(
            components.union(_contract_edges(new_edges, components)), materialize
        )
    return components


def _contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Replace edge endpoints with their component roots and drop the resulting self-loops."""
    for endpoint in ("node", "parent"):
        with_roots = edges.join(components.toDF(endpoint, "root"), endpoint, "left")
        edges = with_roots.withColumn(endpoint, F.coalesce("root", endpoint)).drop(
            "root"
        )
    endpoints = F.greatest("node", "parent").alias("node"), F.least(
        "node", "parent"
    ).alias("parent")
    return edges.filter("node != parent").select(*endpoints)


def _classes(docs: DataFrame, width: int, percent: int, count_links: bool) -> DataFrame:
    """Cluster the distinct texts and return one row per ``digest``.

    Each row has ``n_shingles``, the cluster's minimum ``id``, and a ``leads`` flag marking the
    cluster's representative.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    with working_tables(docs.sparkSession) as materialize:
        texts = materialize(_deduplicate_texts(docs, width))
        linked = texts.join(
            _link_texts(texts, width, percent, count_links, materialize), "node", "left"
        )
        linked = linked.withColumn("root", F.coalesce("parent", "node"))
        representatives = linked.groupBy("root").agg(
            F.min(F.struct("id", "digest")).alias("first")
        )
        columns = [
            "digest",
            "size AS n_shingles",
            "first.id",
            "first.digest = digest AS leads",
        ]
        if count_links:
            columns.append(
                "if(size > 0, copies - 1, 0) + coalesce(links, 0) AS n_links"
            )
        return keep(
            skew_join_aggregate(linked, representatives, "root").selectExpr(*columns)
        )


def similarity_classes(
    docs: DataFrame, width: int = 5, percent: int = 75, count_links: bool = False
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the row's cluster.

    Two rows are linked if the Jaccard similarity of their :func:`shingle_sets` is greater than or
    equal to ``percent``, and clusters are the connected components. Shingles are compared by
    64-bit hash. ``count_links`` adds each row's ``n_links``. This verifies every pair of distinct
    near duplicates, tile by tile, so its cost is quadratic in the cluster size.

    A text that is null or has no words gets no links and keeps its own ``doc_id``. Each row is
    compared on its own full text, so duplicate rows link to each other. ``component_id`` is null
    only if every ``doc_id`` in the cluster is null. Empty input gives an empty result.
    """
    clusters = _classes(docs, width, percent, count_links)
    clusters = clusters.withColumn("id", restore_doc_id("id")).withColumnRenamed(
        "id", "component_id"
    )
    joined = join_results(docs, clusters.drop("leads"), {"digest": _text_digest()})
    singleton_id = F.when(F.col("n_shingles") == 0, F.col("doc_id").cast("long"))
    return joined.withColumn(
        "component_id", singleton_id.otherwise(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each :func:`similarity_classes` cluster.

    If several rows in a cluster share that id, only one is kept. All rows without words are kept.
    """
    representatives = _classes(docs, width, percent, count_links=False).filter("leads")
    doc_id = doc_key_columns()["id"].alias("own")
    keyed_docs = docs.select(
        F.struct("*").alias("row"), doc_id, _text_digest().alias("digest")
    )
    keyed_docs = keyed_docs.filter(F.col("row.text").rlike(r"[^\x20\x09-\x0D]"))
    matched = keyed_docs.join(
        representatives.select("digest", F.col("id").alias("own")), ["digest", "own"]
    )
    blank_docs = docs.filter(~text_or_empty().rlike(r"[^\x20\x09-\x0D]"))
    return matched.dropDuplicates(["digest"]).select("row.*").union(blank_docs)
