"""Mix sources to target weights by weighted sampling without replacement.

Sources share the words of the mix by weight, none above a set number of
its own epochs. A source gives as many complete epochs as fit its target;
the rest comes from a sample in the order of exponential keys, scaled by
each document's quality, up to the remaining budget of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cardiokit.llm.links import stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
#: Ranges of the key per doubling; whatever its weight, a source has at most 1 in 3,900 of its documents in one.
KEY_RANGES = 1024
WORD = "[^\\x20\\x09-\\x0D]+"
MARK = "[#$%&*|!]+"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def plainness(text: Column) -> Column:
    """A quality weight between 0 and 1: lower with more runs of marks per word."""
    return 1 / (1 + 10 * F.coalesce(F.regexp_count(text, F.lit(MARK)), F.lit(0)) / (1 + n_words(text)))


def sampling_key(identity: Column, weight: Column) -> Column:
    """Efraimidis and Spirakis' key: exponential, with the weight as its rate. The smallest keys are drawn first.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(identity, F.lit("mix")), 12) + 0.5) / F.lit(float(1 << 52))
    return -F.log(draw) / F.greatest(weight, F.lit(1e-6))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target words of every source.

    Sources in order of code points, null last, take the weights in turn.
    They share the total by weight; what exceeds ``max_epochs`` times a
    source's own words goes to the others by weight, until none is above.
    One row per source: source, source_size, target.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (rank % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * max_epochs
    ranked = per_source.withColumn("weight", weight).withColumn("limit", limit)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    # A source is held at its limit if its share of what the sources before it leave would exceed it.
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    shared = ranked.withColumn("share", share).withColumn("place", F.row_number().over(order))
    free = F.col("share") * F.col("weight") < F.col("limit")
    level = F.min(F.when(free, F.struct("place", "share"))).over(everything)["share"]
    return shared.withColumn("level", level).select(
        "source", "source_size",
        F.when(F.col("level").isNull(), F.col("limit").cast("double")).otherwise(
            F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight"))).alias("target"))


def last_within(keyed: DataFrame, budgets: DataFrame) -> DataFrame:
    """The last key of each source up to which its documents fit its budget of words.

    ``keyed`` has source, key and size, ``budgets`` source and budget; the
    result adds ``last`` (below all keys where nothing fits) and ``rest``, the
    words left over. Words are summed by ranges of the key first; only the
    range where the budget ends is looked at document by document.
    """
    same = F.col("k.source").eqNullSafe(F.col("b.source"))
    ranged = keyed.withColumn("range", F.floor(F.log2("key") * KEY_RANGES))
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("words"), F.max("key").alias("top"))
    upto = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = sums.withColumn("upto", F.sum("words").over(upto))
    ends = (budgets.alias("b").join(sums.alias("k"), same, "left").groupBy("b.source", "budget").agg(
        F.max(F.when(F.col("upto") <= F.col("budget"), F.struct("upto", "top"))).alias("full"),
        F.min(F.when(F.col("upto") > F.col("budget"), F.col("range"))).alias("range")))
    ends = ends.select("source", "budget", "range", F.coalesce("full.top", F.lit(-1.0)).alias("last"),
                       (F.col("budget") - F.coalesce("full.upto", F.lit(0))).alias("rest"))
    inside = (ranged.alias("k").join(ends.alias("b"), same & (F.col("k.range") == F.col("b.range")))
              .groupBy("k.source", "rest", "key").agg(F.sum("size").alias("words")))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    more = (inside.withColumn("running", running).where("running <= rest").groupBy("source")
            .agg(F.max("key").alias("last"), F.max("running").alias("running")))
    return (ends.alias("b").join(more.alias("k"), same, "left")
            .select("b.source", F.coalesce("k.last", "b.last").alias("last"),
                    (F.col("rest") - F.coalesce("running", F.lit(0))).alias("rest")))


def source_plan(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source: its target, complete epochs, and which documents its sample takes once more.

    ``sizes`` has source, size and sampling key of every document. The sample
    goes up to ``last``, before the first document that would exceed the
    target; then it passes over those longer than the ``rest`` of words and
    goes on up to ``last_short``. Documents with equal keys go together.
    """
    targets = source_targets(sizes, weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    plan = stored(targets.withColumn("epochs", epochs), "mixture-targets")
    keyed = sizes.where("size > 0")
    cut = stored(last_within(keyed, plan.select("source", (F.col("target") - F.col("epochs") * F.col("source_size")).alias(
        "budget"))), "mixture-cut")
    same = F.col("k.source").eqNullSafe(F.col("c.source"))
    short = keyed.alias("k").join(cut.alias("c"), same & (F.col("key") > F.col("last")) & (F.col("size") <= F.col("rest")))
    after = last_within(short.select("k.*"), cut.select("source", F.col("rest").alias("budget")))
    return (plan.alias("k").join(cut.alias("c"), same).join(after.alias("a"), F.col("k.source").eqNullSafe(F.col("a.source")))
            .select("k.*", "c.last", "c.rest", F.col("a.last").alias("last_short")))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, into: str = "mix") -> DataFrame:
    """Add to each document how often the mix takes it.

    The new column ``into``, which replaces one of that name, has size (words),
    source_size, target (both of the source) and copies (0 to ``max_epochs``).
    Null texts have size 0 and are never taken; null sources are a source of
    their own; rows with equal keys, sources and texts are taken alike. The
    sizes are stored in the session's shared folder, so that texts are split
    once for the plan and once for the result.
    """
    size, sampling = n_words(F.col(text)), sampling_key(F.col(key), plainness(F.col(text)))
    plan = stored(source_plan(stored(docs.select(F.col(source).alias("source"), size.alias("size"), sampling.alias("key")),
                                     "mixture-sizes"), weights, max_epochs), "mixture-plan")
    plan = plan.select(F.col("source").alias("__source"), F.struct("*").alias("__plan"))
    own = docs.withColumns({"__size": size, "__key": sampling})
    once_more = (F.col("__key") <= F.col("__plan.last")) | (
        (F.col("__size") <= F.col("__plan.rest")) & (F.col("__key") <= F.col("__plan.last_short")))
    copies = F.when(F.col("__size") > 0, F.col("__plan.epochs") + once_more.cast("int")).otherwise(0).cast("int")
    return (own.join(plan, F.col(source).eqNullSafe(F.col("__source")), "left")
            .withColumn(into, F.struct(F.col("__size").alias("size"), F.col("__plan.source_size").alias("source_size"),
                                       F.col("__plan.target").alias("target"), copies.alias("copies")))
            .drop("__source", "__plan", "__size", "__key"))


def repeat_taken(docs: DataFrame, **options) -> DataFrame:
    """Each document as often as the mix takes it, with its own columns; options as for ``mix``."""
    taken = mix(docs, **options, into="__mix").where("__mix.copies > 0")
    return (taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__mix.copies"))))
            .drop("__mix", "__copy"))
