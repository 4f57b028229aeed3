"""Groups of linked keys (connected components), and associates linked through shared deals.

Components are found by alternating two steps over an edge table. The
large-star step points every larger neighbour of a node to the node's
smallest neighbour; the small-star step does the same for the smaller
neighbours. Each pair of steps at least halves long paths, so the edges
settle as one star per component, centred on its smallest key, after a
number of rounds that grows with the logarithm of the component size. The
loop ends only when a round changes nothing.

A step is one combinable ``min`` per node and one equi-join, so a node with
very many neighbours is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    centre = both.groupBy("src").agg(F.min("dst").alias("_low"))
    return (both.join(centre, "src").filter(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.least("src", "_low").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    centre = edges.groupBy("src").agg(F.min("dst").alias("_low"))
    moved = (edges.join(centre, "src").filter(F.col("dst") != F.col("_low"))
             .select(F.col("dst").alias("src"), F.col("_low").alias("dst")))
    return moved.union(centre.select("src", F.col("_low").alias("dst"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """A digest that changes whenever the edge set does."""
    digest = F.xxhash64("src", "dst")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(digest.cast("decimal(38,0)")),
                           F.bit_xor(digest)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; a component is named after its smallest node.

    ``edges`` has two columns of one orderable type, in any direction; repeats,
    self-links and NULL ends are ignored.
    """
    a, b = edges.columns
    edges = (edges.select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .distinct().checkpoint(eager=True))
    before = _state(edges)
    while before[0]:
        edges = _small_star(_large_star(edges)).checkpoint(eager=True)
        after = _state(edges)
        if after == before:
            break
        before = after
    members = edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    centres = edges.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return members.union(centres)


def shared_deal_edges(clean: DataFrame) -> DataFrame:
    """(deal_id, associate_id) of deals with two or more clean rows."""
    shared = clean.groupBy("deal_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2)
    return (clean.select("deal_id", "associate_id")
            .join(shared.select("deal_id"), "deal_id", "left_semi")
            .distinct())


def component_labels(deal_edges: DataFrame) -> DataFrame:
    """``(associate_id, label)``: the smallest associate id reachable through shared deals.

    Every associate of a deal is linked to the deal's smallest associate.
    """
    lowest = deal_edges.groupBy("deal_id").agg(F.min("associate_id").alias("_low"))
    links = deal_edges.join(lowest, "deal_id").select("associate_id", "_low").distinct()
    groups = connected_components(links)
    return (deal_edges.select("associate_id").distinct()
            .join(groups, F.col("associate_id") == F.col("node"), "left")
            .select("associate_id", F.coalesce("component", "associate_id").alias("label")))


def split_deal_groups(clean: DataFrame) -> DataFrame:
    """Each associate holding a shared deal with their group, its size and their shared deals."""
    edges = shared_deal_edges(clean).checkpoint(eager=True)
    labels = component_labels(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    deals = edges.groupBy("associate_id").agg(F.count(F.lit(1)).alias("shared_deals"))
    return (labels.join(sizes, "label").join(deals, "associate_id")
            .select("associate_id", F.col("label").alias("group_id"), "group_size", "shared_deals"))
