"""Mix sources to target weights by entropy balancing.

Every document gets a rate between 0 and MAX_COPIES: how often the mix should take it. Of
all rates that give each source its target number of words, entropy balancing picks those
with the highest entropy around "take everything once". In them the odds
rate / (MAX_COPIES - rate) are tilted by exp(multiplier * size), with one multiplier for
each source: where a source is cut, long documents go first, so that as many different
documents as possible stay; where it is raised, long documents are repeated first, so that
few are. The multipliers solve a convex problem. Newton steps find them for all sources at
once, each step one distributed aggregation.

Documents of one source and size have the same rate, so the steps run on counts by source
and size. A source of W words has at most sqrt(2 W) different sizes. Everything is
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfeeds.operators.graph import materialize

MAX_COPIES = 3
#: Sources take these weights in turn, in the order of their names.
WEIGHTS = (1, 2, 3)
#: Documents of one source and size are numbered in this many parts, so that none is one task's work.
PARTS = 256
#: Newton steps end when every source is this close to its target; rounding settles the rest.
TOLERANCE = 1e-4
MOST_STEPS = 60
#: Rounds in which single copies are added or left out to come closer to a target.
ADJUSTMENTS = 4
#: Rates are rounded to this many parts of one, so that sums do not depend on their order.
_FINE = 1_000_000


def word_count(text: str = "text") -> Column:
    """Number of runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, target) from the words of each source.

    The words of all sources together are shared by weight. No source gets more than
    MAX_COPIES times what it has; the excess goes to the others by weight. Sources that
    reach their limit are those with the least words per weight, so a running sum in that
    order finds the share at which everything is handed out. NULL is a source, the last.

    The windows run over one row per source, not over documents.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limit = MAX_COPIES * F.col("source_size")
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sizes.select(
            "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).alias("weight")
        )
        .select("source", "source_size", "weight", limit.alias("limit"), (left / left_weight).alias("share"))
        # From the first source on that does not reach its limit, the share is final.
        .withColumn("within", F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.col("share")))
        .withColumn("share", F.first("within", ignorenulls=True).over(everything))
        .select(
            "source",
            "source_size",
            F.least(F.col("limit").cast("double"), F.coalesce(F.col("share") * F.col("weight"), F.col("limit"))).alias("target"),
        )
    )


def _rate() -> Column:
    """The tilted rate; a source without a multiplier is at its limit or has no words."""
    tilted = MAX_COPIES / (1 + (MAX_COPIES - 1) * F.exp(-F.col("multiplier") * F.col("size") / F.col("mean")))
    return F.when(F.col("target") >= F.col("limit"), F.lit(float(MAX_COPIES))).otherwise(tilted)


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def balance(counted: DataFrame, targets: DataFrame) -> DataFrame:
    """``counted`` (source, size, documents) with the ``rate`` of each source and size.

    Each Newton step compares the log-odds of the share taken with those wanted. Both tails
    of that function bend away from the start, so the steps approach the solution from one
    side without overshooting.
    """
    facts = counted.groupBy("source").agg(F.sum("documents").alias("n"))
    state = materialize(
        targets.join(facts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
            F.col("source").alias("of"),
            "target",
            (MAX_COPIES * F.col("source_size")).alias("limit"),
            F.greatest(F.col("source_size") / F.col("n"), F.lit(1.0)).alias("mean"),
            F.lit(0.0).alias("multiplier"),
            F.lit(1.0).alias("gap"),
        )
    )
    keys = ["of", "target", "limit", "mean", "multiplier"]
    for _ in range(MOST_STEPS):
        words = F.col("documents") * F.col("size")
        tilt = F.col("rate") * (1 - F.col("rate") / MAX_COPIES) * F.col("size") / F.col("mean")
        sums = (
            counted.join(state, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("rate", _rate())
            .groupBy(*keys)
            .agg(F.sum(words * F.col("rate")).alias("taken"), F.sum(words * tilt).alias("slope"))
        )
        limit = F.nullif(F.col("limit"), F.lit(0))  # a source without words has nothing to solve
        taken, wanted = F.col("taken") / limit, F.col("target") / limit
        step = (_log_odds(wanted) - _log_odds(taken)) * taken * (1 - taken) * limit / F.nullif(F.col("slope"), F.lit(0.0))
        open_ = (F.col("target") < F.col("limit")) & (F.abs(F.col("taken") - F.col("target")) > TOLERANCE * F.col("target"))
        state = materialize(
            sums.select(
                "of", "target", "limit", "mean",
                F.when(open_ & (F.col("slope") > 0), F.col("multiplier") + step).otherwise(F.col("multiplier")).alias("multiplier"),
                F.when(open_, F.abs(F.col("taken") / F.col("target") - 1)).otherwise(0.0).alias("gap"),
            )
        )
        if state.where(F.col("gap") > 0).isEmpty():
            break
    else:
        raise ArithmeticError(f"some source is not near its target after {MOST_STEPS} steps")
    return counted.join(state, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "size", "documents", "target", _rate().alias("rate")
    )


def round_to_copies(rated: DataFrame) -> DataFrame:
    """(source, size, documents, copies): whole copies for all documents of a source and size.

    Going from long to short documents, copies follow the running sum of the rates. What a
    source then lacks or has too much is made up by the longest documents that fit.
    """
    downwards = Window.partitionBy("source").orderBy(F.desc("size"))
    fine = F.sum(F.col("documents") * F.round(F.col("rate") * _FINE).cast("bigint")).over(downwards)
    upto = F.floor((fine + _FINE // 2) / _FINE)
    chosen = materialize(
        rated.withColumn("upto", upto)
        .withColumn("copies", F.col("upto") - F.lag("upto", 1, 0).over(downwards))
        .select("source", "size", "documents", "target", "copies")
    )
    for _ in range(ADJUSTMENTS):
        gaps = chosen.groupBy("source").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap"))
        gaps = gaps.withColumnRenamed("source", "of")
        spare = F.when(F.col("gap") > 0, MAX_COPIES * F.col("documents") - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.col("size") > 0) & (F.col("size") <= F.abs("gap")) & (spare > 0)
        change = F.least(spare, F.floor(F.abs("gap") / F.greatest("size", F.lit(1)))) * F.signum("gap").cast("bigint")
        best = (
            chosen.join(gaps, F.col("source").eqNullSafe(F.col("of")))
            .where(fits)
            .groupBy("of")
            .agg(F.max(F.struct("size", change.alias("change"))).alias("best"))
            .select("of", F.col("best.size").alias("at"), F.col("best.change").alias("change"))
        )
        chosen = materialize(
            chosen.join(best, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("at")), "left").select(
                "source", "size", "documents", "target",
                (F.col("copies") + F.coalesce("change", F.lit(0))).cast("bigint").alias("copies"),
            )
        )
    return chosen


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) of every document.

    ``size`` is the number of words, ``target`` the words its source should give, ``copies``
    how often the mix takes the document (0 to MAX_COPIES). The same documents give the
    same plan. NULL is a source of its own; NULL and empty texts have size 0 and are taken
    once. Repeated rows count each. An empty table gives an empty plan.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part")
    sized = materialize(docs.select("doc_id", "source", word_count().alias("size"), part))
    parts = materialize(sized.groupBy("source", "size", "part").agg(F.count(F.lit(1)).alias("in_part")))
    counted = materialize(parts.groupBy("source", "size").agg(F.sum("in_part").alias("documents")))
    totals = counted.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = materialize(source_targets(totals, weights))
    copies = round_to_copies(balance(counted, targets))

    # Copies are dealt evenly over the documents of a source and size, numbered part by part.
    same = (F.col("source").eqNullSafe(F.col("c_source"))) & (F.col("size") == F.col("c_size"))
    before = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parts.withColumn("before", F.coalesce(F.sum("in_part").over(before), F.lit(0)))
        .join(copies.select(F.col("source").alias("c_source"), F.col("size").alias("c_size"), "documents", F.col("copies").alias("all_copies")), same)
        .join(targets.select(F.col("source").alias("t_source"), "source_size", "target"), F.col("source").eqNullSafe(F.col("t_source")))
        .select(
            F.col("source").alias("p_source"), F.col("size").alias("p_size"), F.col("part").alias("p_part"),
            "before", "documents", "all_copies", "source_size", "target",
        )
    )
    number = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("doc_id"))
    last = F.floor((F.col("before") + F.col("number")) * F.col("all_copies") / F.col("documents"))
    earlier = F.floor((F.col("before") + F.col("number") - 1) * F.col("all_copies") / F.col("documents"))
    return (
        sized.withColumn("number", number)
        .join(
            offsets,
            F.col("source").eqNullSafe(F.col("p_source")) & (F.col("size") == F.col("p_size")) & (F.col("part") == F.col("p_part")),
        )
        .select(
            "doc_id", "source", "size", "source_size", F.col("target").cast("double").alias("target"),
            F.when(F.col("size") == 0, F.lit(1)).otherwise(last - earlier).cast("bigint").alias("copies"),
        )
    )


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mix itself: each document as often as the plan takes it, with the columns of ``docs``.

    Repeated rows of one doc_id, source and size share the highest number of copies.
    """
    plan = mixing_plan(docs, weights).where("copies > 0").groupBy("doc_id", "source", "size").agg(F.max("copies").alias("copies"))
    plan = plan.select(*(F.col(c).alias(f"plan_{c}") for c in plan.columns))
    matches = (
        docs["doc_id"].eqNullSafe(plan["plan_doc_id"])
        & docs["source"].eqNullSafe(plan["plan_source"])
        & (word_count() == plan["plan_size"])
    )
    return (
        docs.join(plan, matches)
        .withColumn("plan_copy", F.explode(F.sequence(F.lit(1), F.col("plan_copies").cast("int"))))
        .select(*(docs[c] for c in docs.columns))
    )
