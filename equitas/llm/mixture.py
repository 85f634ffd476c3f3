"""Mix sources to target weights through a tree of domain, language and source.

The token budget flows down the tree in proportion to the weights.  A node
never gets more than its documents can fill in ``max_epochs`` passes; what it
cannot use goes to its siblings, and only what all of them cannot use goes to
the siblings of their parent.  Each source then gives whole passes over its
documents and, for the rest, the documents that come first in an order drawn
from the seed and the pass, as long as they fit.

Null names count as the empty name.  Documents without tokens are taken with
every pass that takes all documents.  A weight of 0 leaves a node out.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equitas.sources.sinks import checkpoint_dir

LEVELS = ("domain", "language", "source")
SEED = 17
MAX_EPOCHS = 2
#: Bytes of text that count as one token where no token counts are given.
BYTES_PER_TOKEN = 4
_SHIFT = 53  # the upper 10 of 63 bits

#: Domain of each source; others belong to the domain "other".
DOMAINS = {
    "crawl": ("src0", "src1", "src2", "src3"),
    "reference": ("src4", "src5", "src6", "src7"),
    "forum": ("src8", "src9", "src10", "src11"),
    "news": ("src12", "src13", "src14", "src15"),
}
#: Weights among siblings by path in the tree; 1 where nothing is said.
WEIGHTS = {("crawl",): 3.0, ("reference",): 2.0, ("reference", "en"): 2.0, ("crawl", "en"): 2.0, ("crawl", "en", "src0"): 2.0}


def _weight(columns: list[str], weights: Mapping[tuple[str, ...], float]) -> Column:
    out = F.lit(1.0)
    for path, weight in weights.items():
        if len(path) == len(columns):
            fits = F.lit(True)
            for column, value in zip(columns, path, strict=True):
                fits &= F.col(column) == value
            out = F.when(fits, F.lit(float(weight))).otherwise(out)
    return out


def share_among_siblings(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` over its nodes by ``weight``, at most ``room`` each; the shares replace ``budget``.

    Nodes fill up in the order of room per weight.  The level at which the
    first of them is not filled is the share per weight of all that follow.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), *[c for c in nodes.columns if c in LEVELS])
    filled = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = nodes.where("weight > 0").withColumn("_level", (F.col("budget") - filled) / weights)
    open_ = F.when(F.col("room") / F.col("weight") > F.col("_level"), F.col("_level"))
    level = F.max(open_).over(Window.partitionBy(*parent))
    share = F.least("room", F.greatest(F.lit(0.0), F.coalesce(F.col("weight") * level, F.col("room"))))
    return levelled.withColumn("_share", share).drop("_level", "budget").withColumnRenamed("_share", "budget")


def allot(leaves: DataFrame, budget: Column, weights: Mapping[tuple[str, ...], float], max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``leaves`` (the level columns and ``tokens``) with the token ``budget`` of each.

    ``budget`` may aggregate over all leaves.  What lies under a node of weight
    0 has no room, so that nothing is kept for it further up.
    """
    given = leaves.agg(budget.cast("double").alias("budget"))
    for depth in range(1, len(LEVELS) + 1):
        leaves = leaves.where(_weight(list(LEVELS[:depth]), weights) > 0)
    leaves = leaves.withColumn("room", (F.col("tokens") * max_epochs).cast("double"))
    above: list[str] = []
    for depth in range(1, len(LEVELS) + 1):
        path = list(LEVELS[:depth])
        nodes = leaves.groupBy(*path).agg(F.sum("room").alias("room"))
        nodes = (nodes.join(given, above) if above else nodes.join(given)).withColumn("weight", _weight(path, weights))
        given = share_among_siblings(nodes, above).select(*path, "budget")
        above = path
    return leaves.select(*above, "tokens").join(given, above)


def _place(doc_id: str, seed: int, epoch: Column) -> Column:
    """Where a document comes in the order of one pass."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, F.col(doc_id)), 1)


def plan_mixture(
    documents: DataFrame,
    budget: Column,
    weights: Mapping[tuple[str, ...], float],
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Per source: whole ``epochs``, and ``last``, the last document of the incomplete pass (place and id).

    ``documents`` has the level columns, ``doc_id`` and ``tokens``.  Running
    sums go over 1,024 slices of each source's order first, then over the one
    slice in which the budget ends, so no task sees a whole source.  Where it
    ends is stored before documents are joined to it: they would otherwise be
    dealt by source.
    """
    leaves = documents.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")).checkpoint()
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(F.lit(max_epochs))
    plan = allot(leaves, budget, weights, max_epochs).withColumn("epochs", whole.cast("long"))
    plan = plan.withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens")).drop("tokens", "budget").checkpoint()

    placed = documents.join(plan, list(LEVELS)).withColumn("place", _place("doc_id", seed, F.col("epochs")))
    placed = placed.withColumn("slice", F.shiftright("place", _SHIFT))
    slices = placed.groupBy(*LEVELS, "rest", "slice").agg(F.sum("tokens").alias("within"))
    running = Window.partitionBy(*LEVELS).orderBy("slice")
    slices = slices.withColumn("before", F.sum("within").over(running) - F.col("within"))
    open_ = slices.where("before <= rest").groupBy(*LEVELS)
    ends = open_.agg(F.max_by("before", "slice").alias("before"), F.max("slice").alias("slice")).checkpoint()
    order = Window.partitionBy(*LEVELS).orderBy("place", "doc_id")
    # Dealt by slice as well: otherwise the join would gather each source's documents where its end was computed.
    fitting = (
        placed.join(ends.repartition(*LEVELS, "slice"), [*LEVELS, "slice"])
        .withColumn("until", F.col("before") + F.sum("tokens").over(order))
        .where(F.col("until") <= F.col("rest"))
    )
    last = fitting.groupBy(*LEVELS).agg(F.max("place").alias("place"), F.max_by("doc_id", F.struct("place", "doc_id")).alias("last_id"))
    # Without a fitting document in the last slice, the pass ends before that slice.
    edge = ends.select(*LEVELS, F.shiftleft("slice", _SHIFT).alias("edge"))
    return (
        plan.drop("rest")
        .join(edge, list(LEVELS), "left")
        .join(last, list(LEVELS), "left")
        .select(*LEVELS, "epochs", F.coalesce("place", F.col("edge") - 1, F.lit(-1)).alias("last_place"), "last_id")
    )


def take_copies(documents: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``copies``, how often the mixture takes each document; those it leaves out are gone."""
    place, last = _place("doc_id", seed, F.col("epochs")), F.col("last_place")
    within = (place < last) | (place == last) & (F.col("last_id").isNull() | (F.col("doc_id") <= F.col("last_id")))
    taken = documents.join(plan, list(LEVELS)).withColumn("copies", F.col("epochs") + within.cast("long"))
    return taken.where("copies > 0").drop("epochs", "last_place", "last_id")


def with_levels(documents: DataFrame, domains: Mapping[str, tuple[str, ...]]) -> DataFrame:
    """Add the tree's columns and estimated ``tokens`` to rows with ``text``, ``lang`` and ``source``."""
    source, domain = F.coalesce("source", F.lit("")), F.lit("other")
    for name, members in domains.items():
        domain = F.when(source.isin(*members), F.lit(name)).otherwise(domain)
    tokens = F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / BYTES_PER_TOKEN)
    return documents.withColumns(
        {"domain": domain, "language": F.coalesce("lang", F.lit("")), "source": source, "tokens": tokens.cast("long")}
    )


def mix_documents(documents: DataFrame, share: float = 1.0, weights: Mapping[tuple[str, ...], float] = WEIGHTS) -> DataFrame:
    """``documents`` mixed to ``weights``: a row for each document taken, with its ``copies`` and the tree's columns.

    The budget is ``share`` of all tokens there are.
    """
    checkpoint_dir(documents.sparkSession)
    levelled = with_levels(documents, DOMAINS)
    sized = levelled.select(*LEVELS, "doc_id", "tokens").checkpoint()
    # A stored plan has a known size: the join broadcasts it if small, and otherwise splits a source with very many rows.
    plan = plan_mixture(sized, share * F.sum("tokens"), weights).checkpoint()
    return take_copies(levelled, plan)


def mixture_of_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a corpus as large as the given one, mixed to the target weights."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return mix_documents(documents).select("doc_id", *LEVELS, "tokens", "copies")
