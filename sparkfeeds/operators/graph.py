"""Iterative graph operators on DataFrames: connected components and chain resolution.

Both run as a short loop of distributed joins. The driver only sees one count per round
to decide whether to stop, never the graph. Each round's result is checkpointed to the
cluster's checkpoint directory (``spark.checkpoint.dir``) so the lineage, and with it
the plan, stays the size of one round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint directory, taken from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; iterative jobs checkpoint there")
    sc.setCheckpointDir(configured)
    return configured


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a frame reliably, cutting its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` holds undirected links between non-NULL node values. Returns (node,
    component, component_size). Each round every node takes the smallest label among its
    own and its neighbours', then the label its label had before, so long chains shorten
    fast. Rounds go on until no label changes, whatever their number.
    """
    links = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    both_ways = materialize(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(both_ways.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")))
    while True:
        heard = both_ways.join(labels, both_ways["b"] == labels["node"]).select(
            F.col("a").alias("node"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("own")
        )
        lowest = (
            heard.unionByName(labels.select("node", "label", F.col("label").alias("own")))
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.max("own").alias("own"))
        )
        before = labels.select(F.col("node").alias("hop"), F.col("label").alias("hop_label"))
        updated = materialize(
            lowest.join(before, lowest["label"] == before["hop"], "left").select(
                "node", F.least("label", "hop_label").alias("label"), "own"
            )
        )
        labels = updated.select("node", "label")
        if updated.where("label != own").isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "component_size")


def resolve_chains(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """Follow a functional graph from every node to where its walk stops.

    ``nodes`` holds every node id (``node``); ``steps`` holds (node, next) for nodes that
    move on (at most one step per node, never to itself). A walk stops at a node with no
    step. Returns (node, final, hops, in_cycle) for every node: walks that never stop
    (they reach a cycle) get in_cycle true and NULL final and hops.

    Pointer doubling: after round k every node knows where it is 2^k steps on, so a
    graph of N nodes is resolved in about log2(N) rounds.
    """
    jump = materialize(
        nodes.select("node")
        .join(steps.select("node", "next"), "node", "left")
        .select(
            "node",
            F.coalesce("next", "node").alias("to"),
            F.when(F.col("next").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("hops"),
        )
    )
    movers = materialize(steps.select(F.col("node").alias("mover")).distinct())
    total = max(nodes.count(), 1)
    rounds = max(1, math.ceil(math.log2(total + 1)) + 1)
    for _ in range(rounds):
        unfinished = jump.join(movers, jump["to"] == movers["mover"], "left_semi").limit(1).count()
        if unfinished == 0:
            break
        nxt = jump.select(F.col("node").alias("mid"), F.col("to").alias("to2"), F.col("hops").alias("hops2"))
        jump = materialize(
            jump.join(nxt, jump["to"] == nxt["mid"], "left").select(
                "node",
                F.coalesce("to2", "to").alias("to"),
                # Only walks in a cycle go further than there are nodes; their hops end as NULL.
                F.when(F.col("hops") <= total, F.col("hops") + F.coalesce("hops2", F.lit(0))).alias("hops"),
            )
        )
    stuck = jump.join(movers, jump["to"] == movers["mover"], "left_semi").select("node").withColumn("stuck", F.lit(True))
    return jump.join(stuck, "node", "left").select(
        "node",
        F.when(F.col("stuck").isNull(), F.col("to")).alias("final"),
        F.when(F.col("stuck").isNull(), F.col("hops")).alias("hops"),
        F.col("stuck").isNotNull().alias("in_cycle"),
    )
