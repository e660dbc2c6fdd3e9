"""Connected components of undirected graphs.

Each round lets every node join the best-connected node among itself and its
neighbours (ties are broken by a hash that changes from round to round), follows that
choice one step further, and replaces the nodes of every edge by what they joined. The
edges that remain link different groups; they shrink by a constant factor, a star
around a hub collapses at once, and the rounds end when none is left. Repeated edges
between two groups are merged each round, so a giant component does not keep one hot
key. The state of a round is checkpointed to the session's shared folder. As the edges
shrink, so does the number of tasks, or the last rounds would write mostly empty files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

ROWS_PER_TASK = 500_000


def tasks_for(rows: int) -> int:
    """How many tasks a table of so many short rows deserves."""
    return 1 + rows // ROWS_PER_TASK


def _joined_nodes(both: DataFrame, turn: int, tasks: int) -> DataFrame:
    """node, parent: the best-connected neighbour, or the node itself, two steps on."""
    rank = F.struct((-F.count(F.lit(1))).alias("links"), F.xxhash64("src", F.lit(turn)).alias("turn"), F.col("src").alias("at"))
    ranks = both.groupBy("src").agg(rank.alias("rank")).select(F.col("src").alias("node"), "rank").coalesce(tasks)
    offers = both.join(ranks, both["dst"] == ranks["node"]).select("src", "rank").coalesce(tasks)
    best = offers.union(ranks.select("node", "rank")).groupBy("src").agg(F.min("rank")["at"].alias("parent")).coalesce(tasks)
    onward = best.select(F.col("src").alias("parent"), F.col("parent").alias("next"))
    return best.join(onward, "parent").select(F.col("src").alias("node"), F.col("next").alias("parent"))


def component_labels(edges: DataFrame) -> DataFrame:
    """node, label for every node of ``edges`` (src, dst): the smallest node it is
    connected with. Edges with a null end are left out; loops only name their node."""
    checkpoint_root(edges.sparkSession)
    known = edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL")
    both = known.union(known.select("dst", "src")).distinct().checkpoint()
    most = tasks_for(both.count())
    both = both.coalesce(most)
    groups = both.select(F.col("src").alias("node")).distinct().withColumn("group", F.col("node")).coalesce(most)
    both = both.where("src != dst")
    turn = 0
    while left := both.count():
        tasks = tasks_for(left)
        both = both.coalesce(tasks)
        joined = _joined_nodes(both, turn, tasks).coalesce(tasks).checkpoint()
        src, dst = (joined.select(F.col("node").alias(f"_{c}"), F.col("parent").alias(f"new_{c}")) for c in ("src", "dst"))
        moved = both.join(src, both["src"] == src["_src"]).coalesce(tasks)
        moved = moved.join(dst, moved["dst"] == dst["_dst"]).coalesce(tasks)
        both = moved.select(F.col("new_src").alias("src"), F.col("new_dst").alias("dst"))
        both = both.where("src != dst").distinct().coalesce(tasks).checkpoint()
        groups = groups.join(joined.withColumnRenamed("node", "group"), "group", "left").select(
            "node", F.coalesce("parent", "group").alias("group")
        ).coalesce(most).checkpoint()
        turn += 1
    smallest = groups.groupBy("group").agg(F.min("node").alias("label"))
    return groups.join(smallest, "group").select("node", "label")


def connected_components(spark: SparkSession, postings: DataFrame) -> DataFrame:
    """Per account of any posting: account_rk, component_id (the smallest account it is
    connected with through postings) and the component's size."""
    labels = component_labels(
        postings.select(F.col("credit_account_rk").alias("src"), F.col("debet_account_rk").alias("dst"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("account_rk"), F.col("label").alias("component_id"), "size"
    )
