"""Mix sources to target weights under a token budget, with DataFrame functions only.

Documents form a tree, for example domain, language, source.  A node's budget is shared among its
children by weight, but no child gets more than its documents can give in ``max_epochs`` passes.  What a
child cannot take goes to its siblings.  As a node's capacity is the sum over its leaves, a
shortage reaches an ancestor only when all siblings are full.  Each leaf then gives whole
epochs and a prefix of one more, in an order that depends on the seed and the epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.session import run_folder

#: A leaf's order is cut into this many slots, so that no task orders a whole leaf.
SLOTS = 4096


def share_budget(leaves: DataFrame, levels: int, weights: dict[str, float], budget: float | None, max_epochs: int) -> DataFrame:
    """Tokens for each leaf: ``leaves(path array<string>, tokens)`` with ``target``.

    ``weights`` maps paths such as ``web/en`` to weights among siblings; others weigh 1.  Without a budget, all tokens are the budget.
    """
    table = F.create_map(*[F.lit(x) for item in {"": 1.0, **weights}.items() for x in item])
    nodes = leaves.withColumn("capacity", F.col("tokens").cast("double") * max_epochs)
    top = Window.partitionBy("parent")
    total = leaves.agg(F.sum("tokens").cast("double").alias("tokens"), F.sum("tokens").cast("double").alias("capacity"))
    limit = F.col("capacity") * max_epochs
    given = total.select(F.lit("").alias("parent"), (F.least(F.lit(float(budget)), limit) if budget is not None else F.col("tokens")).alias("budget"))
    for level in range(1, levels + 1):
        def path(n: int):
            return F.array_join(F.slice("path", 1, n), "/") if n else F.lit("")

        level_nodes = nodes.groupBy(path(level - 1).alias("parent"), path(level).alias("node")).agg(F.sum("capacity").alias("capacity"))
        level_nodes = level_nodes.withColumn("weight", F.coalesce(table[F.col("node")], F.lit(1.0))).join(given, "parent")
        by_need = top.orderBy(F.col("capacity") / F.greatest("weight", F.lit(1e-12)), "node")
        before = F.coalesce(F.sum("capacity").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
        full = F.col("capacity") * F.col("rest") <= (F.col("budget") - F.col("before")) * F.col("weight")
        level_nodes = level_nodes.withColumn("before", before).withColumn("rest", rest).withColumn("full", full)
        left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0)).over(top)
        open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(top)
        given = level_nodes.select(F.col("node").alias("parent"), F.when(F.col("full"), F.col("capacity")).otherwise(
            F.greatest(left, F.lit(0.0)) * F.col("weight") / F.greatest(open_weight, F.lit(1e-12))).alias("budget"))
    return leaves.withColumn("parent", F.array_join("path", "/")).join(given.withColumnRenamed("budget", "target"), "parent").drop("parent")


def mix(docs: DataFrame, levels: list, weights: dict[str, float], budget: float | None = None, budget_share: float | None = None,
        max_epochs: int = 4, seed: int = 0, name: str = "copies") -> DataFrame:
    """Choose documents so that the tree of ``levels`` (columns) meets its weights: all columns of ``docs`` and ``name``, the number of copies.

    ``docs`` has unique ``doc_id`` and ``text``.  Tokens are words between white space.  A document of the last epoch is in when at least half of it
    lies within the leaf's remaining budget.  Documents chosen zero times are left out, and so are those without words, which weigh nothing.
    A null level counts as the value ``none``.  In ``weights``, a slash within a name is written ``%2F`` and a percent sign ``%25``.  A column of that ``name`` is
    replaced.  ``budget`` is in tokens; ``budget_share`` gives it as a share of all tokens.
    """
    spark, root = docs.sparkSession, run_folder(docs.sparkSession, "mixing")
    words = F.regexp_count("text", F.lit(r"\S+"))
    path = F.array(*[F.replace(F.replace(F.coalesce(c.cast("string"), F.lit("none")), F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F")) for c in levels])
    sizes = docs.select("doc_id", path.alias("path"), F.coalesce(words, F.lit(0)).alias("tokens")).filter("tokens > 0")
    sizes.write.parquet(f"{root}/sizes")
    sizes = spark.read.parquet(f"{root}/sizes")
    leaves = sizes.groupBy("path").agg(F.sum("tokens").alias("tokens"))
    leaves.write.parquet(f"{root}/leaves")
    leaves = spark.read.parquet(f"{root}/leaves")
    if budget_share is not None:
        budget = budget_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    plan = share_budget(leaves, len(levels), weights, budget, max_epochs).select(
        "path", F.floor(F.col("target") / F.col("tokens") + 1e-9).cast("int").alias("epochs"),
        (F.col("target") - F.col("tokens") * F.floor(F.col("target") / F.col("tokens") + 1e-9)).alias("rest"))
    plan.write.parquet(f"{root}/plan")
    plan = spark.read.parquet(f"{root}/plan")

    def order(epoch):
        return F.xxhash64(F.lit(seed), epoch, "doc_id")

    # The prefix ends in one slot of the leaf's order; only that slot's documents are ordered one by one.
    placed = sizes.join(plan, "path").withColumn("place", order(F.col("epochs"))).withColumn("slot", F.shiftright("place", 64 - SLOTS.bit_length() + 1))
    slots = placed.groupBy("path", "slot", "rest").agg(F.sum("tokens").alias("in_slot"))
    until = F.sum("in_slot").over(Window.partitionBy("path").orderBy("slot"))
    last = slots.withColumn("base", until - F.col("in_slot")).filter((F.col("base") <= F.col("rest")) & (F.col("rest") < F.col("base") + F.col("in_slot")))
    inside = placed.join(last.select("path", "slot", "base"), ["path", "slot"])
    up_to = F.col("base") + F.sum("tokens").over(Window.partitionBy("path", "slot").orderBy("place", "doc_id")) - F.col("tokens") / 2
    cut = (inside.withColumn("up_to", up_to).groupBy("path", "slot")
           .agg(F.max(F.when(F.col("up_to") <= F.col("rest"), F.struct("place", "doc_id"))).alias("last_in")))
    plan = plan.join(cut, "path", "left").select(F.col("path").alias("_path"), "epochs", F.col("slot").alias("_slot"), "last_in")
    plan.write.parquet(f"{root}/cuts")
    cuts = spark.read.parquet(f"{root}/cuts")
    place = order(F.col("_cut.epochs"))
    slot = F.shiftright(place, 64 - SLOTS.bit_length() + 1)
    more = (slot < F.col("_cut._slot")) | F.coalesce(F.struct(place.alias("place"), F.col("doc_id")) <= F.col("_cut.last_in"), F.lit(False))
    cuts = cuts.select(F.col("_path"), F.struct("epochs", "_slot", "last_in").alias("_cut"))
    has_words = F.col("text").rlike(r"\S")
    return (docs.filter(has_words).join(cuts, path == F.col("_path"))
            .withColumn(name, F.col("_cut.epochs") + F.coalesce(more, F.lit(False)).cast("int"))
            .filter(F.col(name) > 0).drop("_path", "_cut"))
