"""PageRank over the trip graph, with zones as nodes and trips as edges."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from curbline.schemas import UNKNOWN_ZONE
from curbline.sources.tables import materialize, create_local_dataframe, temporary_table

# Teleports go through this virtual node, whose id matches no zone. Each iteration then needs only
# one join, and the probability mass on this node just scales all scores by the same factor.
_TELEPORT_NODE_ID = -(2**40)
_STEPS_PER_CHECKPOINT = 8


def rank_zones(
    trips: DataFrame, damping_factor: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Return each zone's outbound and inbound trip counts and its PageRank ``score``.

    The score is the stationary probability of a random walk. With probability ``damping_factor``
    a vehicle follows one of its zone's outbound trips. Otherwise, or if there are none, it
    teleports to a random zone. The trips are scanned once, to count the trips per route.
    """
    origin = col("pulocationid")
    destination = col("dolocationid")
    routes = materialize(
        trips.filter((origin != UNKNOWN_ZONE) & (destination != UNKNOWN_ZONE))
        .groupBy(origin.alias("origin"), destination.alias("goal"))
        .agg(count("*").alias("trips")),
        "routes",
    )
    endpoints = routes.unpivot("trips", ["origin", "goal"], "end", "location_id")
    zones = materialize(
        endpoints.groupBy("location_id").agg(
            F.sum(when(col("end") == "origin", col("trips")).otherwise(0)).alias(
                "trips_out"
            ),
            F.sum(when(col("end") == "goal", col("trips")).otherwise(0)).alias(
                "trips_in"
            ),
        ),
        "route-ends",
    )
    if zones.isEmpty():
        return zones.withColumn("score", lit(0.0))
    with temporary_table(
        _transition_probabilities(routes, zones, damping_factor), "moves"
    ) as transitions:
        ranks = _run_power_iteration(transitions, tolerance).filter(
            col("place") != _TELEPORT_NODE_ID
        )
    score = (col("share") / ranks.agg(F.sum("share")).scalar()).alias("score")
    return zones.join(ranks, col("location_id") == col("place")).select(
        *zones.columns, score
    )


def _transition_probabilities(
    routes: DataFrame, zones: DataFrame, damping_factor: float
) -> DataFrame:
    """Return the probability (``chance``) of each transition from node ``place`` to ``goal``."""
    teleport_node = lit(_TELEPORT_NODE_ID)
    zone = col("location_id")
    # The self-loop prevents oscillation between the teleport node and zones with no outbound trips.
    self_loop = [(_TELEPORT_NODE_ID, _TELEPORT_NODE_ID, 0.5)]
    teleport_out_edges = zones.select(teleport_node, zone, lit(0.5 / zones.count()))
    teleport_prob = when(col("trips_out") > 0, 1 - damping_factor).otherwise(1.0)
    trip_edges = routes.join(zones, col("origin") == zone).select(
        "origin", "goal", damping_factor * col("trips") / col("trips_out")
    )
    edges = create_local_dataframe(
        routes.sparkSession, self_loop, "place long, goal long, chance double"
    )
    return (
        edges.union(teleport_out_edges)
        .union(zones.select(zone, teleport_node, teleport_prob))
        .union(trip_edges)
    )


def _run_power_iteration(transitions: DataFrame, tolerance: float) -> DataFrame:
    """Iterate until the L1 change in ranks between checkpoints is within ``tolerance``."""
    ranks = create_local_dataframe(
        transitions.sparkSession, [(_TELEPORT_NODE_ID, 1.0)], "place long, share double"
    )
    delta = 1.0
    with ExitStack() as temp_tables:
        while delta > tolerance:
            new_ranks = ranks
            for _ in range(_STEPS_PER_CHECKPOINT):
                inbound = transitions.join(new_ranks, "place").groupBy(
                    col("goal").alias("place")
                )
                new_ranks = inbound.agg(
                    F.sum(col("share") * col("chance")).alias("share")
                )
            # Drop the previous checkpoint table as soon as the new ranks are materialized.
            with temp_tables.pop_all():
                new_ranks = temp_tables.enter_context(
                    temporary_table(new_ranks, "zone-shares")
                )
                joined = new_ranks.join(
                    ranks.toDF("place", "earlier"), "place", "left"
                ).fillna(0.0)
                delta = joined.agg(F.sum(F.abs(col("share") - col("earlier")))).first()[
                    0
                ]
            ranks = new_ranks
        return materialize(ranks, "zone-shares")
