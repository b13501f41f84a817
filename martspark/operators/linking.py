"""Record linkage: group records that share an identifier, directly or transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit

from martspark.operators.joins import lookup_join, lookup_join_by
from martspark.runtime import materialize


def link_records(
    identifiers_df: DataFrame, record_id: str, identifier_col: str
) -> DataFrame:
    """Return each record's ``group_id`` (the lowest record ID in its group) and ``group_size``.

    ``identifiers_df`` may have any number of rows per record; null identifiers create no links. Records that
    share an identifier are each linked to the lowest ID among them, so a placeholder shared by millions creates
    only one link per record. Only linked records take part in the connected components iterations.
    """
    pairs_df = identifiers_df.select(
        col(record_id).alias("high"), identifier_col
    ).dropna()
    id_bounds_df = pairs_df.groupBy(identifier_col).agg(
        F.min("high").alias("low"), F.max("high").alias("highest")
    )
    shared_df = id_bounds_df.filter("low < highest").drop("highest")
    links = (
        lookup_join(pairs_df, shared_df, [identifier_col], "inner")
        .filter("low < high")
        .select("high", "low")
        .distinct()
    )
    components_df = find_connected_components(links)

    groups_df = components_df.groupBy("low").agg((count("*") + 1).alias("group_size"))
    members_df = lookup_join(components_df, groups_df, ["low"], "inner").unionByName(
        groups_df.withColumn("high", col("low"))
    )
    records_df = lookup_join_by(
        identifiers_df.select(record_id).distinct(), record_id, members_df, "high"
    )
    return records_df.select(
        record_id,
        coalesce("low", record_id).alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Rewrite ``high`` to ``low`` links until each points to the lowest ID in its connected component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The link count never grows, and the iteration count is logarithmic in the
    longest path. Each iteration is materialized to shared storage, so a lost executor costs one iteration.
    """
    links, link_count = materialize(links, "links")
    converged = link_count == 0
    while not converged:
        metrics = Observation()
        updated_df = (
            _small_star(_large_star(links))
            .groupBy("high", "low")
            .agg(bool_or("moved").alias("moved"))
        )
        observed_df = updated_df.observe(
            metrics, count_if("moved").alias("moved")
        ).drop("moved")
        links = materialize(observed_df, "links").rows
        converged = metrics.get["moved"] == 0
    return links


def _lowest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy(col("high").alias("id")).agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's ``low`` node with that node's lowest neighbour, if it has a lower one."""
    joined_df = lookup_join_by(links, "low", _lowest_neighbours(links), "id")
    return joined_df.selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's link to its lowest neighbour, and link its other lower neighbours to that neighbour."""
    joined_df = lookup_join_by(links, "high", _lowest_neighbours(links), "id", "inner")
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low <> lowest AS moved",
    )
