"""Mix sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.common import free_name, settled, table, uniform, word_count

#: Steps, for each doubling of the key, in which a source's keys are first summed; only the step that holds the cut is
#: sorted row by row. Steps that grow with the key hold at most a thousandth of the rows, whatever their weights are.
STEPS = 256
#: Up to so many sources the plan, one short row for each, is sent to all tasks.
MOST_SOURCES = 10_000
#: Signs that running prose hardly uses.
_SIGNS = "#$%&*|<>{}[]=^~/\\@_"


def prose_share(text: str) -> Column:
    """A quality weight from 0.05 to 1 that falls as the share of signs in a text rises."""
    full = F.length(text)
    signs = full - F.length(F.translate(text, _SIGNS, ""))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - 4 * signs / F.greatest(full, F.lit(1))), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add to ``source, source_size`` the words that each source should give.

    Sources in order of their code points, null last, take the weights in turn and
    divide ``share`` times all words among them. No source gives more than ``most``
    times its words; what it can't give is divided among the others in the same way.
    """
    turn = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(turn) - 1) % len(weights) + 1)
    ranked = sizes.withColumn("weight", weight).withColumn("most", most * F.col("source_size"))
    full = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    done, every = full.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(done), F.lit(0.0))
    weights_left = F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    ranked = ranked.withColumn("level", left / weights_left)
    level = F.max(F.when(F.col("level") * F.col("weight") < F.col("most"), F.col("level"))).over(every)
    target = F.least("most", F.coalesce(level * F.col("weight"), F.col("most")))
    return ranked.select("source", "source_size", target.alias("target"))


def mixed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
          quality: Column | None = None, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
          most: float = 2.0, seed: int = 1, into: str = "mix") -> DataFrame:
    """Add to each document how often a mix of the sources takes it.

    New column ``into``: a struct of size (words of the text), source_size, target
    (both of the document's source) and copies. ``quality`` is a document's positive
    sampling weight. Each source first gives whole epochs, as often as its target
    holds all its words; the rest comes from the documents with the smallest
    exponential keys, -ln(u) / quality, whose words reach the target. The numbers u
    come from ids, so a rerun takes the same documents, and repeated rows go together.
    Null texts have size 0, and null sources form a source of their own. Texts without
    words come with the whole epochs only. A column ``into`` of ``docs`` is replaced.
    """
    quality = prose_share(text_column) if quality is None else quality
    group = F.coalesce(F.concat(F.lit("="), F.col(source_column)), F.lit(""))
    key = -F.log(uniform(F.col(id_column), seed=seed)) / quality
    own = F.struct(word_count(text_column).alias("size"), key.alias("key"), group.alias("group"),
                   F.floor(F.log2(key) * STEPS).cast("int").alias("step"))
    rows = settled(docs.select(F.col(source_column).alias("source"), own.alias("own")).select("source", "own.*"))

    steps = settled(rows.groupBy("source", "group", "step").agg(F.sum("size").alias("words")))
    sizes = steps.groupBy("source", "group").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes.drop("group"), weights, share, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    plan = targets.withColumn("group", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).withColumn("epochs", epochs)
    plan = settled(plan.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")).drop("source"))

    few = plan.count() <= MOST_SOURCES

    so_far = F.sum("words").over(Window.partitionBy("group").orderBy("step"))
    cut = steps.withColumn("before", so_far - F.col("words")).join(plan.select("group", "rest"), "group")
    cut = cut.where("before <= rest and rest < before + words").select("group", "step", "before", "rest")
    last = rows.join(cut, ["group", "step"])
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("group").orderBy("key")) - F.col("size") / 2
    last = last.withColumn("reached", reached).where("reached <= rest").groupBy("group").agg(F.max("key").alias("cut_key"))
    plan = plan.join(cut.select("group", F.col("step").alias("cut_step")), "group", "left").join(last, "group", "left")
    own_, group_, plan_ = (free_name(docs, x) for x in ("_own", "_group", "_plan"))
    plan = plan.select(F.col("group").alias(group_), F.struct("source_size", "target", "epochs", "cut_step", "cut_key").alias(plan_))

    out = docs.withColumn(own_, own).join(F.broadcast(plan) if few else plan, F.col(own_)["group"] == F.col(group_))
    mine, its = F.col(own_), F.col(plan_)
    chosen = (mine["step"] < its["cut_step"]) | ((mine["step"] == its["cut_step"]) & (mine["key"] <= its["cut_key"]))
    copies = its["epochs"] + F.coalesce(chosen & (mine["size"] > 0), F.lit(False)).cast("long")
    mix = F.struct(mine["size"].alias("size"), its["source_size"].alias("source_size"), its["target"].alias("target"), copies.cast("long").alias("copies"))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != into.lower()], mix.alias(into))


def mixture(docs: DataFrame, **options) -> DataFrame:
    """The rows of the mix: each document as often as ``mixed`` takes it, with its own columns."""
    into = free_name(docs, "mix")
    taken = mixed(docs, into=into, **options).where(F.col(into)["copies"] > 0)
    nth = free_name(taken, "nth")
    return taken.withColumn(nth, F.explode(F.sequence(F.lit(1).cast("long"), F.col(into)["copies"]))).drop(nth, into)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the words that the mix takes from it."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return mixed(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
