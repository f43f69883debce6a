"""Graph jobs over the user-ad click graph.

Both jobs work on the bipartite graph of users and the ads they clicked
(distinct (user_id, ad_id) pairs of accepted clicks), one edge per pair.
Neither enumerates ad pairs: a user who clicked n ads contributes n edges,
not n^2 pairs. Iterations are joins and aggregates; each round's result is
written to the shared folder and read back, so lineage stays short and a
lost executor only costs the current round.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.operators.components import connected_components
from plover.operators.joins import broadcast_lookup
from plover.plans.clicks import click_log, clicks_table, dedup_clicks, heavy_users
from plover.session import materialize

DAMPING = 0.85

log = logging.getLogger(__name__)


def user_ad_edges(clicks: DataFrame) -> DataFrame:
    """Distinct (user_id, ad_id) pairs."""
    return clicks.select("user_id", "ad_id").distinct()


def ad_components(edges: DataFrame) -> DataFrame:
    """Label each ad with the smallest ad id (as text) reachable from it.

    Users and ads become nodes of one graph, numbered by 64-bit hashes, and
    the graph is contracted until no link is left, however long its chains.
    """
    nodes = materialize(edges.select("ad_id", F.xxhash64("ad_id").alias("ad"),
                                     F.xxhash64(F.lit("user"), "user_id").alias("user")), "component-nodes")
    groups = connected_components(nodes.select("ad", "user")).withColumnRenamed("node", "ad")
    ads = nodes.select("ad_id", "ad").distinct().join(groups, "ad").select("ad_id", F.col("component").alias("group"))
    labels = ads.groupBy("group").agg(F.min("ad_id").alias("component"), F.count(F.lit(1)).alias("size"))
    return ads.join(labels, "group").select("ad_id", "component", "size")


def ad_coclick_components(spark: SparkSession, root: str) -> DataFrame:
    """Ads grouped into connected components, linked through ordinary
    (non-heavy) users who clicked both."""
    heavy = heavy_users(dedup_clicks(click_log(spark, root))).select("user_id")
    edges = user_ad_edges(clicks_table(spark, root)).join(heavy, "user_id", "left_anti")
    return ad_components(edges)


def pagerank_bipartite(edges: DataFrame, damping: float = DAMPING, tol: float = 1e-10,
                       max_rounds: int = 300) -> tuple[DataFrame, DataFrame]:
    """Stationary PageRank over an undirected user-ad graph.

    r(v) = (1 - d) / N + d * sum over neighbours u of r(u) / deg(u), with
    N the number of users plus ads. Only the ads' ranks are kept between rounds:
    a round reads the edges once, which lie cached by user, works out each
    user's rank from its ads and hands it on to them. What is shuffled is one
    row per ad and task, unless the ads are too many to be sent to every task.

    The rounds are accelerated by Chebyshev's method, which combines the last two
    results: on an undirected graph the error of a plain round shrinks by factors
    between 0 and d^2 only. That takes about a third of the rounds. Each round's
    ranks are written to the shared folder and read back. Stops when a plain
    round would change the ads' ranks by less than ``tol`` in sum (all scores sum
    to 1), and raises when it still does after ``max_rounds``. Returns (user ranks, ad ranks).
    """
    edges = materialize(edges, "pr-edges")
    users = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("user_deg"))
    n_edges, n_users = users.agg(F.coalesce(F.sum("user_deg"), F.lit(0)), F.count(F.lit(1))).first()
    ads = materialize(edges.groupBy("ad_id").agg(F.count(F.lit(1)).alias("deg"))
                      .withColumn("ad", F.monotonically_increasing_id()), "pr-ads")
    n_ads = ads.count()
    base, d = F.lit((1.0 - damping) / max(n_users + n_ads, 1)), F.lit(damping)
    # Start near the answer: on an undirected graph the undamped stationary
    # distribution is deg / 2E, so mix it with the teleport term. The fixed
    # point is unique; the start only changes how many rounds are needed.
    start = base + d * F.col("deg") / F.lit(2.0 * max(n_edges, 1))
    ranks = ads.select("ad", "deg", start.alias("r"), start.alias("last"))
    by_user = Window.partitionBy("user_id")
    links = (edges.join(ads.select("ad_id", "ad"), "ad_id").select("user_id", "ad")
             .repartition("user_id").sortWithinPartitions("user_id").cache())

    def with_user_ranks(ranks: DataFrame) -> DataFrame:
        shares = ranks.select("ad", (F.col("r") / F.col("deg")).alias("share"))
        return (broadcast_lookup(links, shares, "ad")
                .select("user_id", "ad", (base + d * F.sum("share").over(by_user)).alias("user_r"),
                        F.count(F.lit(1)).over(by_user).alias("user_deg")))

    # The factors of Chebyshev's method for errors that shrink by 0 to d^2 a round.
    shrink = damping * damping
    step, spread, weight = 2.0 / (2.0 - shrink), shrink / (2.0 - shrink), 1.0
    for round_no in range(max_rounds):
        handed = (with_user_ranks(ranks).groupBy("ad")
                  .agg((base + d * F.sum(F.col("user_r") / F.col("user_deg"))).alias("plain")))
        change = F.col("plain") - F.col("r")
        ahead = F.col("last") + F.lit(weight) * (F.col("r") + F.lit(step) * change - F.col("last"))
        ranks = materialize(ranks.select("ad", "deg", "r", "last").join(handed, "ad")
                            .select("ad", "deg", ahead.alias("r"), F.col("r").alias("last"), "plain",
                                    F.abs(change).alias("delta")), "pr-ranks")
        delta = ranks.agg(F.sum("delta")).first()[0] or 0.0
        if delta < tol:
            break
        weight = 1.0 / (1.0 - spread * spread * (weight / 4.0 if round_no else 0.5))
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_rounds} rounds")
    log.info("pagerank stopped after %d rounds", round_no + 1)
    ranks = ranks.select("ad", "deg", F.col("plain").alias("r"))
    links.unpersist()
    users = with_user_ranks(ranks).groupBy("user_id").agg(F.first("user_r").alias("score"))
    return users, ads.join(ranks.select("ad", "r"), "ad").select("ad_id", F.col("r").alias("score"))


def ad_rank_on_user_graph(spark: SparkSession, root: str) -> DataFrame:
    """Ads ranked by stationary PageRank over the user-ad click graph."""
    _, ads = pagerank_bipartite(user_ad_edges(clicks_table(spark, root)))
    return ads
