"""Mix sources into one training order whose proportions change over the course of training.

Each source has a piecewise linear *schedule*: weights at evenly spaced knots from the start of
training (0) to its end (1). The area under the schedule determines how many words the source
contributes. The area up to a given time is the source's cumulative demand; inverting it gives
each document's position in the training run. Sorting by that position interleaves the sources.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storylink.functions.columns import with_computed_once
from storylink.llm.columns import doc_id, text_or_empty
from storylink.operators.ranking import number_sorted_rows
from storylink.scratch import Workspace, materialize
from storylink.session import shuffle_partitions

MAX_EPOCHS = 3
# Buckets (``lane``) per source and shuffle partition, so even a single source uses all tasks.
_BUCKETS_PER_PARTITION = 8


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
    choices = F.array(
        *(F.lit([float(weight) for weight in weights]) for weights in schedules)
    )
    with Workspace(docs.sparkSession, "sources") as workspace:
        sources = docs.select("source").distinct()
        numbered = number_sorted_rows(
            sources, [F.asc_nulls_last("source")], "number", workspace
        )
        index = ((F.col("number") - 1) % len(schedules)).cast("int")
        return materialize(
            numbered.select("source", choices[index].alias("schedule")), "schedules"
        )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and at which positions in the training run each document is sampled.

    ``schedules`` has one row per ``source`` with its ``schedule``, a list of weights. The budget is
    ``share`` times the word count of ``docs``. Each source is capped at ``max_epochs`` times its
    own word count; any shortfall is redistributed to the others by weight. Documents are sampled
    whole, in an order set by ``seed``, so a source misses its target by at most half a document.

    Returns a row per input row: ``doc`` (a struct of all its columns), its ``size`` in words, its
    source's ``source_size`` and ``target``, and its ``positions`` between 0 and 1, one per copy.
    Null is treated as a regular source. Duplicate rows are separate documents. Null texts, texts
    without words and sources without a schedule get no positions.
    """
    n_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    sample_hash = F.xxhash64(F.lit(seed), doc_id(), "text")
    # Keep columns separate, under numbered aliases, so unused ones are pruned before the shuffle.
    aliases = {f"doc_{index}": name for index, name in enumerate(docs.columns)}
    doc = F.struct(*(F.col(alias).alias(name) for alias, name in aliases.items()))
    bucketed = docs.select(
        *(F.struct("*")[name].alias(alias) for alias, name in aliases.items()),
        _source_key(),
        F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("long").alias("size"),
        sample_hash.alias("draw"),
        F.shiftright(sample_hash, 64 - n_buckets.bit_length()).alias("lane"),
    )
    buckets = _plan_buckets(bucketed, schedules, share, max_epochs)
    bucket_window = Window.partitionBy("source_key", "lane").orderBy("draw", "size")
    running_size = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    size = F.col("size")
    source_size = F.col("source_size")
    target = F.col("target")
    midpoints = F.array(
        *(F.col("middle") + epoch * source_size for epoch in range(max_epochs))
    )
    sampled = F.filter(midpoints, lambda midpoint: (midpoint < target) & (size > 0))
    positions = F.transform(
        sampled, lambda midpoint: _time_at_progress(midpoint / target)
    )
    joined = bucketed.join(buckets, ["source_key", "lane"])
    joined = joined.withColumn(
        "middle", F.col("words_before") + running_size - size / 2
    )
    return with_computed_once(joined, "positions", positions).select(
        doc.alias("doc"), size, source_size, target, "positions"
    )


def training_order(plan: DataFrame) -> DataFrame:
    """Explode the plan into one ``(position, doc)`` row per sampled copy, range-sorted."""
    samples = plan.select(F.explode("positions").alias("position"), "doc")
    return samples.orderBy("position", "doc.source")


def _source_key() -> Column:
    return F.struct(F.col("source").cast("string").alias("source")).alias("source_key")


def _plan_buckets(
    docs: DataFrame, schedules: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each bucket's word offset within its source, and the source's target word count."""
    with Workspace(docs.sparkSession, "curriculum") as workspace:
        buckets = workspace.hold(
            docs.groupBy("source_key", "lane").agg(F.sum("size").alias("words"))
        )
        sources, totals = workspace.hold_measured(
            buckets.groupBy("source_key")
            .agg(F.sum("words").alias("source_size"))
            .join(_integrate_schedules(schedules), "source_key", "left")
            .fillna(0.0, "weight"),
            words=F.sum("source_size"),
        )
        capacity = F.col("source_size") * max_epochs
        scale = _solve_words_per_weight(
            sources, capacity, share * (totals["words"] or 0)
        )
        targets = sources.withColumn(
            "target", F.least(F.col("weight") * scale, capacity)
        )
        running_words = F.sum("words").over(
            Window.partitionBy("source_key").orderBy("lane")
        )
        bucket_offsets = buckets.withColumn(
            "words_before", running_words - F.col("words")
        )
        return materialize(bucket_offsets.join(targets, "source_key"), "lanes")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate each schedule and add its cumulative ``areas`` per knot and its mean ``weight``.

    Areas use the interval between adjacent knots as the unit of time.
    """
    weights = F.first("schedule").cast("array<double>")
    is_valid = (
        (F.count("*") == 1)
        & (F.size(weights) > 0)
        & F.forall(weights, lambda w: w >= 0)
    )
    padded = F.when(F.size(weights) == 1, F.concat(weights, weights)).otherwise(weights)
    error = F.raise_error(
        "a source needs one schedule, of weights that are not negative"
    )
    validated = schedules.groupBy(_source_key()).agg(
        F.when(is_valid, padded).otherwise(error).alias("schedule")
    )
    schedule = F.col("schedule")

    def integrate_up_to(weight: Column, index: Column) -> Column:
        total = F.aggregate(
            F.slice(schedule, 1, index + 1), F.lit(0.0), lambda acc, x: acc + x
        )
        return total - (schedule[0] + weight) / 2

    integrated = validated.withColumn("areas", F.transform(schedule, integrate_up_to))
    return integrated.withColumn(
        "weight", F.element_at("areas", -1) / (F.size(schedule) - 1)
    )


def _solve_words_per_weight(
    sources: DataFrame, capacity: Column, budget: float
) -> float:
    """Find the words per unit weight by water-filling the budget, capped at source capacity."""
    scale = 0.0
    weighted = sources.filter(F.col("weight") > 0)
    while True:
        is_capped = F.col("weight") * scale >= capacity
        capped_words, uncapped_weight = weighted.agg(
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_scale = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return scale
        scale = next_scale


def _time_at_progress(progress: Column) -> Column:
    """Return the time at which the schedule reaches the fraction ``progress`` of its total area."""
    schedule = F.col("schedule")
    areas = F.col("areas")
    n_steps = F.size(schedule) - 1
    target_area = progress * F.element_at(areas, -1)
    step = F.size(
        F.filter(F.slice(areas, 2, n_steps - 1), lambda area: area < target_area)
    )
    weight = schedule[step]
    slope = schedule[step + 1] - schedule[step]
    residual = target_area - areas[step]
    # Solve weight * x + slope * x^2 / 2 = residual, in a form that also holds for a slope of 0.
    offset = (
        2
        * residual
        / (weight + F.sqrt(F.greatest(weight**2 + 2 * slope * residual, F.lit(0.0))))
    )
    return (step + offset) / n_steps
