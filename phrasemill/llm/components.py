"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.sources.workspace import materialize, run_folder

MAX_ROUNDS = 60


def _towards_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Relink each node's neighbours to the smallest node among them and itself."""
    if larger_only:
        around = links.union(links.select("b", "a"))
    else:
        around = links
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = around.join(least, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in `links` (columns a, b); a component is named by its smallest node.

    Large-star and small-star rounds alternate until the links no longer
    change, which takes about log(n) rounds. Each round is saved in the run
    folder, so a lost executor costs one round at most. No links, no rows.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    now = materialize(now, f"{folder}/links")
    state = None
    for k in range(MAX_ROUNDS):
        # Written between the two steps: the second reads it three times, and small plans spare the driver.
        wide = materialize(_towards_minimum(now, larger_only=True).where("a > b").distinct(), f"{folder}/{k}-wide")
        now = materialize(_towards_minimum(wide, larger_only=False).where("a > b").distinct(), f"{folder}/{k}")
        was, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if was == state:
            break
    else:
        raise RuntimeError("components did not settle")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct()
    )
