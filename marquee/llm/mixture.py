"""Mixing sources to target weights, with a budget handed down a tree.

Documents lie in the leaves of a tree of column values, such as domain,
language and source. A node's tokens are shared among its children by their
weights. A child that can't use its share, even by repeating its documents as
often as allowed, leaves the rest to its siblings; only what all of them can't
use goes up and on to the siblings of their parent. Every leaf then delivers
its documents in an order drawn anew for each epoch, up to its budget.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import shared_dir

#: Shares by the values on the way from the top of the tree to a node.
Targets = dict[tuple[str | None, ...], float]
#: Documents of one leaf that are ordered together, on average.
PER_SLICE = 1000


def token_estimate(text: Column) -> Column:
    """About four bytes a token, at least one for a text that isn't empty."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)


def share_out(nodes: DataFrame, parent: list[str], total: Column) -> DataFrame:
    """Adds ``budget`` to sibling nodes: ``total`` shared by ``weight`` with no
    node above its ``capacity``, and what is cut off shared among the others.

    Filling by weight is a water level: nodes fill up in order of capacity per
    weight, so a running sum over that order tells for each node whether the
    level reaches its capacity. A node without weight gets nothing."""
    order = Window.partitionBy(*parent).orderBy("fills_at", *[c for c in nodes.columns if c not in ("capacity", "weight")])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = total - F.coalesce(F.sum(F.when(F.col("weight") > 0, F.col("capacity")).otherwise(0.0)).over(before), F.lit(0.0))
    level = F.when(rest > 0, left / rest)  # if this node and all after it stay below capacity
    filled = nodes.withColumn("fills_at", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf"))))
    filled = filled.withColumn("level", level).withColumn(
        # The first such node decides. Of those that fill at once, it has the highest level.
        "final", F.min(F.when(F.col("level") < F.col("fills_at"), F.struct("fills_at", (-F.col("level")).alias("below")))).over(
            Window.partitionBy(*parent)))
    full = F.col("final").isNull() | (F.col("fills_at") < F.col("final.fills_at"))
    return filled.withColumn("budget", F.when(F.col("weight") <= 0, 0.0).when(full, F.col("capacity"))
                             .otherwise(-F.col("final.below") * F.col("weight"))).drop("fills_at", "level", "final")


def with_targets(nodes: DataFrame, levels: list[str], targets: Targets) -> DataFrame:
    """Nodes of one level with the weights that ``targets`` asks for. What these leave
    of the parent's tokens goes to the siblings without a target, by their own weights."""
    own = {path: share for path, share in targets.items() if len(path) == len(levels)}
    if not own:
        return nodes
    target = F.lit(None).cast("double")
    for path, share in own.items():
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(levels, path)])
        target = F.when(same, float(share)).otherwise(target)
    siblings = Window.partitionBy(*levels[:-1])
    left = F.greatest(1 - F.coalesce(F.sum("target").over(siblings), F.lit(0.0)), F.lit(0.0))
    free = F.sum(F.when(F.col("target").isNull(), F.col("weight"))).over(siblings)
    return nodes.withColumn("target", target).withColumn("weight", F.coalesce(
        "target", F.col("weight") * F.try_divide(left, free), F.lit(0.0))).drop("target")


def leaf_budgets(leaves: DataFrame, levels: list[str], total: float | None, epochs: int, flatness: float,
                 targets: Targets | None = None) -> DataFrame:
    """Adds ``budget`` to leaves with their ``tokens``.

    A node without a target weighs its tokens to the power 1 - ``flatness`` (0 keeps
    the natural shares, 1 gives siblings equal shares), and can hold ``epochs`` times its
    tokens. Without a ``total``, the total is the smallest at which the targets
    can be met without leaving out any document."""
    nodes = leaves.withColumn("capacity", F.col("tokens") * float(epochs))
    weight = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(1.0 - flatness))).otherwise(0.0)
    share = leaves.withColumn("share", F.lit(1.0))
    tree = []
    for depth in range(1, len(levels) + 1):
        level = nodes.groupBy(*levels[:depth]).agg(F.sum("tokens").alias("tokens"), F.sum("capacity").alias("capacity"))
        # A small table that several steps below read.
        level = with_targets(level.withColumn("weight", weight), levels[:depth], targets or {}).checkpoint()
        tree.append(level.drop("tokens"))
        part = level.withColumn("part", F.try_divide("weight", F.sum("weight").over(Window.partitionBy(*levels[: depth - 1]))))
        share = _join(share, part.select(*levels[:depth], "part"), levels[:depth]).withColumn(
            "share", F.col("share") * F.col("part")).drop("part")
    if total is None:
        total = share.where("tokens > 0 and share > 0").agg(F.max(F.col("tokens") / F.col("share"))).first()[0] or 0.0
    budgets = share_out(tree[0], [], F.lit(float(total)))
    for depth in range(1, len(levels)):
        above = budgets.select(*levels[:depth], F.col("budget").alias("above"))
        budgets = share_out(_join(tree[depth], above, levels[:depth]), levels[:depth], F.col("above")).drop("above")
    return _join(leaves, budgets.select(*levels, "budget"), levels)


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on keys that may be missing, which match each other."""
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    return left.alias("l").join(right.alias("r"), same).select("l.*", *[F.col(f"r.{c}") for c in right.columns if c not in keys])


def mix(documents: DataFrame, levels: dict[str, Column], key: str, tokens: Column, total: float | None = None,
        epochs: int = 4, flatness: float = 0.2, seed: int = 7, targets: Targets | None = None, epoch: str = "epoch") -> DataFrame:
    """Documents in the proportions of a tree of sources, as rows of
    ``documents`` with ``epoch`` (from 1): one row for each time that a document
    is used. The parameter ``epoch`` names this column, which replaces one of that name.

    ``targets`` asks for shares of a node's parent, by the values on the way to the
    node: ``{("web",): 0.3, ("web", "en"): 0.5}`` gives 30 % of all tokens to the
    domain ``web``, half of these to its English part. Nodes without a target share
    the rest; where targets add up to 1 or more, they get nothing.

    ``levels`` names the tree's levels from the top with the expression of
    each. All documents of a leaf are used equally often, but for those after
    the cut in its last epoch; the document at the cut is used whole. Documents
    without tokens are used once. See :func:`leaf_budgets` for the weights.

    The order within an epoch is that of a seeded hash. A leaf's hash range is
    cut into slices in proportion to its documents; slices are added up first,
    and only rows of the slice with the cut are put in order, so that a leaf
    with most of the corpus is never gathered."""
    shared_dir(documents.sparkSession)
    names = [f"_level{i}" for i in range(len(levels))]
    small = documents.select(F.col(key).alias("_key"), tokens.cast("long").alias("tokens"),
                             *[c.alias(n) for n, c in zip(names, levels.values())])
    leaves = small.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    leaves = leaf_budgets(leaves.checkpoint(), names, total, epochs, flatness, targets)
    whole = F.coalesce(F.floor(F.try_divide("budget", "tokens") + 1e-9), F.lit(0)).cast("int")
    leaves = leaves.select(*names, F.ceil(F.col("rows") / PER_SLICE).alias("slices"), whole.alias("whole"),
                           F.round(F.col("budget") - F.col("tokens") * whole, 6).alias("rest")).checkpoint()

    last = F.xxhash64("_key", F.lit(seed), F.col("whole") + 1)
    placed = _join(small.where("tokens > 0"), leaves, names).withColumn("draw", F.pmod(last, F.lit(1 << 40))).withColumn(
        "slice", F.floor(F.col("draw") * F.col("slices") / F.lit(1 << 40)))
    sums = placed.groupBy(*names, "slice", "rest").agg(F.sum("tokens").alias("held"))
    before = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("left", F.col("rest") - F.coalesce(F.sum("held").over(before), F.lit(0))).where("left > 0")
    inside = _join(placed.select("_key", "tokens", "draw", *names, "slice"), sums.select(*names, "slice", "held", "left"), [*names, "slice"])
    order = Window.partitionBy(*names, "slice").orderBy("draw", "_key").rowsBetween(Window.unboundedPreceding, -1)
    cut = inside.where("held > left").withColumn("ahead", F.coalesce(F.sum("tokens").over(order), F.lit(0))).where("ahead < left")
    extra = inside.where("held <= left").select("_key").unionByName(cut.select("_key")).distinct().withColumn("_more", F.lit(1))

    # Columns of the documents keep out of the way until the end, whatever their names.
    own = [f"_own{i}" for i in range(len(documents.columns))]
    used = documents.select("*", *[c.alias(n) for n, c in zip(names, levels.values())], F.col(key).alias("_key"), tokens.alias("_tokens"))
    used = _join(used.toDF(*own, *names, "_key", "_tokens"), leaves.select(*names, F.col("whole").alias("_whole")), names)
    times = F.when(F.col("_tokens") > 0, F.col("_whole") + F.coalesce("_more", F.lit(0))).otherwise(1)
    rows = used.join(extra, "_key", "left").where(times > 0).withColumn("_epoch", F.explode(F.sequence(F.lit(1), times)))
    kept = {o: c for o, c in zip(own, documents.columns) if c != epoch}
    return rows.select(*kept, "_epoch").toDF(*kept.values(), epoch)
