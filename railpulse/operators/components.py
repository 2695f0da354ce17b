"""Connected components of a graph given as an edge list, by hooking and pointer jumping on minimum labels.

Each round, every node takes the smallest label among its neighbours, hands it on to the node that its own
label names, and then jumps to the label of its label. Handing labels on lets whole trees merge at once, so
the number of rounds grows with the logarithm of the longest path, also for chains. Every step is a join or a
grouped minimum that pre-aggregates map-side. Labels are checkpointed to the session's shared checkpoint
folder every round, so the plan does not grow and a lost executor costs only the current round.

The driver only asks once per round whether anything changed; rounds go on until nothing does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.session import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (undirected, duplicates allowed).
    Returns ``node, component``. Node ids compare in their natural order (text order for strings).
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    both = (
        edges.select(F.col("src").alias("node"), F.col("dst").alias("other"))
        .unionByName(edges.select(F.col("dst").alias("node"), F.col("src").alias("other")))
        .where("node <> other")
        .distinct()
        .checkpoint()
    )
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        of_other = labels.select(F.col("node").alias("other"), F.col("label").alias("offer"))
        best = both.join(of_other, "other").groupBy("node").agg(F.min("offer").alias("offer"))
        taken = labels.join(best, "node", "left").select("node", "label", F.least("label", "offer").alias("best"))
        handed = taken.groupBy(F.col("label").alias("node")).agg(F.min("best").alias("handed"))
        hooked = taken.join(handed, "node", "left").select("node", "label", F.least("best", "handed").alias("new"))
        jump = hooked.select(F.col("node").alias("new"), F.col("new").alias("jumped"))
        labels = (
            hooked.join(jump, "new", "left")
            .select("node", F.least("new", "jumped").alias("label"), (F.least("new", "jumped") < F.col("label")).alias("moved"))
            .checkpoint()
        )
        if labels.where("moved").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.select("node", "label")
