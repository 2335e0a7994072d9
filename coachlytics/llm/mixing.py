"""Mixing sources to target weights under a limit on repetition.

Target sizes come from capped water-filling: each source gets its weight's
share of the whole, sources that would be repeated more often than allowed
are clamped, and their excess goes to the others in proportion to their
weights until nobody is above the limit. Whole repetitions then take every
document of a source; the fraction that is left takes documents in a seeded
random order until the source's target is met.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachlytics.llm.textscan import word_count
from coachlytics.llm.work import store, without

_BIN_SHIFT = 40  # of a 52-bit draw: 4,096 bins per source


def _ranked(sources: DataFrame) -> DataFrame:
    """``sources`` with ``rank``: 0, 1, 2... by code point, null last, without a one-task sort."""
    placed = store(
        sources.orderBy(F.col("source").asc_nulls_last())
        .withColumn("at", F.monotonically_increasing_id()), "mix_sources")
    part = F.shiftright("at", 33)
    sizes = placed.groupBy(part.alias("part")).count()  # one row per sorted partition
    before = sizes.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count"))
                          .alias("before"))
    return (placed.withColumn("part", part).join(before, "part")
            .withColumn("rank", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1))
            .drop("part", "before", "at"))


def source_targets(sizes: DataFrame, weights: list[float], share: float,
                   max_epochs: float) -> DataFrame:
    """Target size per source by capped water-filling.

    ``sizes`` has ``source`` and ``source_size``. The sources, in code-point
    order with null last, take ``weights`` in turn. Each round sums what is
    left for the sources below the limit and clamps those that it lifts
    above; two numbers reach the driver per round.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = store(
        _ranked(sizes)
        .withColumn("weight", F.get(cycle, (F.col("rank") % len(weights)).cast("int")))
        .withColumn("limit", F.col("source_size") * float(max_epochs)), "mix_weights")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # words per unit of weight; it only rises, so a clamped source stays clamped
    while True:
        clamped = F.col("weight") * level >= F.col("limit")
        fixed, weight = sources.agg(
            F.sum(F.when(clamped, F.col("limit")).otherwise(0.0)),
            F.sum(F.when(clamped, 0.0).otherwise(F.col("weight")))).first()
        if not weight:
            break
        risen = max(0.0, share * total - fixed) / weight
        if risen <= level * (1 + 1e-12):
            break
        level = risen
    return sources.select("source", "source_size",
                          F.least(F.col("limit"), F.col("weight") * level).alias("target"))


def _cuts(sized: DataFrame, targets: DataFrame, bins: DataFrame) -> DataFrame:
    """Per source, the place in the seeded order up to which documents get one more copy.

    Sizes summed per bin of the order tell in which bin a source's fraction
    ends; only that bin is ordered document by document.
    """
    by_bin = Window.partitionBy("of").orderBy("bin")
    edge = (bins.join(targets, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("before", F.sum("bin_size").over(by_bin) - F.col("bin_size"))
            .where((F.col("part") > 0) & (F.col("before") <= F.col("part"))
                   & (F.col("part") < F.col("before") + F.col("bin_size")))
            .select("of", F.col("bin").alias("edge_bin"),
                    (F.col("part") - F.col("before")).alias("room")))
    in_order = Window.partitionBy("of").orderBy("draw").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (sized.join(edge, F.col("source").eqNullSafe(F.col("of"))
                       & (F.col("bin") == F.col("edge_bin")))
            .withColumn("upto", F.sum("size").over(in_order))
            .groupBy("of")
            .agg(F.coalesce(
                F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("room"), F.col("draw"))),
                F.shiftleft(F.first("edge_bin").cast("long"), _BIN_SHIFT) - 1).alias("cut")))


def plan_mix(docs: DataFrame, weights: list[float], share: float = 1.5,
             max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns ``docs`` with ``size`` (words; 0 for a null text), ``source_size``,
    ``target`` (its source's) and ``copies`` (0 to ``max_epochs`` rounded up).
    A source's taken words differ from its target by at most half of one
    document. The order is drawn from ``doc_id`` and ``seed``, so reruns agree;
    rows that share a ``doc_id`` are taken together. A null source is a source
    of its own. Columns named like the new ones are replaced; an empty table
    gives an empty result.
    """
    rest = without(docs, "size", "source_size", "target", "copies")
    # 52 bits of hash are a document's place in the seeded order, the first 12 its bin.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 12)
    sized = store(rest.select("source", word_count(F.col("text")).alias("size"), draw.alias("draw"))
                  .withColumn("bin", F.shiftright("draw", _BIN_SHIFT).cast("int")), "mix_sizes")
    bins = store(sized.groupBy("source", "bin").agg(F.sum("size").alias("bin_size")), "mix_bins")
    targets = source_targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")),
                             weights, share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = store(
        targets.withColumn("whole", F.floor(epochs + 1e-9).cast("int"))
        .withColumn("part", F.greatest(F.lit(0.0),
                                       F.col("target") - F.col("whole") * F.col("source_size")))
        .withColumnRenamed("source", "of"), "mix_targets")
    cuts = _cuts(sized, targets, bins).withColumnRenamed("of", "cut_of")
    taken = store(
        targets.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left")
        .select(F.col("of").alias("of__"), "source_size", "target", F.col("whole").alias("whole__"),
                F.coalesce("cut", F.lit(-1)).alias("cut__")), "mix_cuts")
    return (rest.withColumn("size", word_count(F.col("text")))
            .join(taken, F.col("source").eqNullSafe(F.col("of__")), "left")
            .withColumn("copies", F.col("whole__") + (draw <= F.col("cut__")).cast("int"))
            .drop("of__", "whole__", "cut__"))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: ``docs`` with each row as often as ``plan_mix`` takes it.

    ``copy`` numbers a document's repetitions from 1; documents that the mix
    leaves out have no row.
    """
    planned = plan_mix(docs, weights, share, max_epochs, seed)
    return (without(planned, "copy").where(F.col("copies") > 0)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .drop("size", "source_size", "target", "copies"))
