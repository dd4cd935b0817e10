"""Mixing sources to target weights by capped water-filling.

Every source gets words in proportion to its weight, but never more than
``max_epochs`` times its own size; what a capped source cannot take goes to the
others by weight, until nobody is above the cap.  The fill level has a closed
form: order sources by cap over weight; the first ones are capped, the rest
share what is left.

A target of 1.3 times a source's size means one whole repetition of every
document and a further 0.3 of the source.  Documents stand in a fixed random
order, and those within the first 0.3 of the source's words are repeated once
more; the document in which that cut falls gives its first words only, so a
source's taken words equal its target to the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents per ordering group; a source of any size is ordered in groups of about this many.
GROUP_DOCS = 4_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """``sources`` (one row per source) with ``weight``: the given weights in turn, by source name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))


def water_fill(sources: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to ``sources`` (one row per source: ``source_size, weight``).

    The targets share ``budget_share`` of all words.  Where the caps do not
    allow that much, every source gets its cap.  Sources without words or
    weight get 0.
    """
    cap = F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(max_epochs))).otherwise(F.lit(0.0))
    fill = F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")).otherwise(F.lit(0.0))
    order = Window.orderBy("fill", F.col("source").asc_nulls_last())
    ahead, rest, everyone = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    steps = sources.withColumn("cap", cap).withColumn("fill", fill).select(
        "*", (F.sum("source_size").over(everyone) * budget_share).alias("budget"),
        F.coalesce(F.sum("cap").over(ahead), F.lit(0.0)).alias("capped"), F.sum("weight").over(rest).alias("open_weight"),
        F.row_number().over(order).alias("place"))
    level = F.when(F.col("open_weight") > 0, (F.col("budget") - F.col("capped")) / F.col("open_weight"))
    # the first source that the level leaves below its cap fixes the level for all after it
    found = steps.withColumn("level", F.min(F.when(level <= F.col("fill"), F.struct("place", level.alias("level")))).over(everyone)["level"])
    return found.withColumn("target", F.when(F.col("level").isNull(), F.col("cap")).otherwise(F.least("cap", F.col("level") * F.col("weight")))).drop(
        "cap", "fill", "budget", "capped", "open_weight", "place", "level")


def mix(docs: DataFrame, weights: list[float], budget_share: float = 1.5, max_epochs: float = 2.0, seed: int = 7, keep: tuple[str, ...] = ()) -> DataFrame:
    """How often each document goes into the mix.

    ``docs`` holds ``doc_id, text, source``.  Returns per row ``doc_id, source, size,
    source_size, target, repeats, part, taken``: whole repetitions, the words of
    a last partial one, and all words taken, then the columns ``keep``.  Null texts and texts without
    words have size 0 and are repeated with the whole repetitions of their
    source.  A null source is a source of its own.  The same rows give the same
    mix, however they are partitioned; equal rows (id, source and size) are
    told apart by an arbitrary order.
    """
    draw = (F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size")).bitwiseAND(F.lit(2**40 - 1)) / F.lit(float(2**40))).alias("draw")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *keep).select("*", draw))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = stored(water_fill(cyclic_weights(sources, weights), budget_share, max_epochs))
    placed = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "doc_id", sized["source"], "size", "draw", "source_size", "target", *keep,
        F.floor(F.col("draw") * F.ceil(F.col("n_docs") / GROUP_DOCS)).alias("part_no"))
    groups = placed.groupBy("source", "part_no").agg(F.sum("size").alias("words"))
    offsets = groups.select("source", "part_no", F.coalesce(F.sum("words").over(
        Window.partitionBy("source").orderBy("part_no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "part_no").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ordered = placed.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    o = offsets.withColumnsRenamed({"source": "o_source", "part_no": "o_part"})
    positioned = ordered.join(o, ordered["source"].eqNullSafe(o["o_source"]) & (ordered["part_no"] == o["o_part"]))
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    cut = F.round(F.col("target") - F.col("repeats") * F.col("source_size")).cast("long")
    reached = F.least(F.greatest(F.col("cut") - F.col("offset") - F.col("ahead"), F.lit(0)), F.col("size"))
    out = positioned.withColumn("repeats", repeats).withColumn("cut", cut).withColumn("part", reached)
    whole = (F.col("size") > 0) & (F.col("part") == F.col("size"))
    out = out.withColumn("repeats", F.col("repeats") + whole.cast("long")).withColumn("part", F.when(whole, F.lit(0)).otherwise(F.col("part")))
    return out.select("doc_id", "source", "size", "source_size", "target", "repeats", "part",
                      (F.col("repeats") * F.col("size") + F.col("part")).alias("taken"), *keep)


def mixed(docs: DataFrame, weights: list[float], budget_share: float = 1.5, max_epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """``docs`` as the mix takes them: a row for each repetition.

    Texts stay whole: one that the mix takes in part comes in if that part is at
    least half of it.  Every row counts for itself, also without an id or with
    that of another row.  Documents that the mix leaves out and those without
    words are missing.
    """
    # stored, so that a row has the same number in the plan and in the documents
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    plan = mix(rows, weights, budget_share, max_epochs, seed, keep=("_row",))
    copies = F.col("repeats") + (2 * F.col("part") >= F.greatest("size", F.lit(1))).cast("long")
    plan = plan.filter("size > 0").select(F.col("_row").alias("_planned"), copies.alias("_copies")).filter("_copies > 0")
    repeated = rows.join(plan, rows["_row"] == plan["_planned"]).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    return repeated.select(*[rows[c] for c in docs.columns])
