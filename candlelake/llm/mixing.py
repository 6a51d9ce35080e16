"""Resample sources to target weights by duplicating and dropping whole documents.

A source's target gives each of its documents the same fractional sampling rate. Rounding those
independently would add random error to the total. Pivotal sampling (Deville and Tillé, 1998)
randomly moves mass, measured in words, between two fractional copies until one of them is 0 or 1,
preserving both their expected values and their total mass. The remainders are combined in a tree
reduction, so each source ends up less than one document from its target. No UDFs are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from candlelake.llm.staging import Stage, staging
from candlelake.session import broadcast_if_small, materialize

WORD = r"[^\x20\x09-\x0D]+"
FAN_IN = 64

# Sum weights as decimals so that the result does not depend on row order.
WEIGHT = "decimal(38, 18)"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources in code point order, nulls last.

    Each task numbers one range partition of the sources; only the partition sizes are collected.
    """
    sort_order = col("source").asc_nulls_last()
    sources = docs.select("source").distinct().orderBy(sort_order)
    partitioned = materialize(sources.withColumn("range", spark_partition_id()))
    sizes = dict(partitioned.groupBy("range").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = lit([offset % len(cycle) for offset in offsets])[col("range")]
    row_index = (
        offset + row_number().over(Window.partitionBy("range").orderBy(sort_order)) - 1
    )
    weight = lit([float(value) for value in cycle])[row_index % len(cycle)]
    return partitioned.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The word budget is ``scale`` times the total word count, split in proportion to the ``weight``
    of each ``source`` in ``weights``. Each source is capped at ``max_copies`` times its own word
    count, and the excess is redistributed to the others.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, the source's ``target``,
    ``copies`` and ``taken`` (words across all copies). The result depends on the seed and the
    data, not on row order or partitioning.

    Null is treated as a regular source, and sources without a positive weight get no copies. A
    null text or one with no words has size 0, and its sampling rate is always rounded down. Rows
    with the same id (including null) and source count as one document with their sizes summed.
    """
    if scale < 0 or max_copies < 1:
        raise ValueError(
            "The scale cannot be negative, and one copy at least must be allowed"
        )
    word_count = coalesce(regexp_count("text", lit(WORD)), lit(0))
    with staging(docs.sparkSession) as stage:
        # Wrap the source in a struct to get a null-safe join key.
        keyed = docs.select(
            "doc_id", struct("source").alias("origin"), word_count.alias("size")
        )
        sizes = stage(
            keyed.groupBy("doc_id", "origin").agg(F.sum("size").alias("size"))
        )
        sources = broadcast_if_small(
            _compute_source_targets(sizes, weights, scale, max_copies)
        )
        rate = coalesce(try_divide("target", "source_size"), lit(0.0))
        doc_rates = sizes.join(sources, "origin").withColumn("rate", rate)
        max_leaves = sources.agg(F.max("leaves")).first()[0] or 1
        rounded_up = _select_rounded_up(doc_rates, max_leaves, seed, stage).select(
            _sampling_unit(), lit(1).alias("up")
        )
        copies = floor("rate") + coalesce("up", lit(0))
        plan = (
            doc_rates.select("*", _sampling_unit())
            .join(rounded_up, "unit", "left")
            .withColumn("copies", copies)
        )
        columns = "doc_id", "origin.source", "size", "source_size", "target", "copies"
        return materialize(
            plan.select(*columns, (col("copies") * col("size")).alias("taken"))
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its copy count in a plan from :func:`plan_mix`."""
    join_key = struct("doc_id", "source").alias("unit")
    copy_counts = plan.where(col("copies") > 0).select(join_key, "copies")
    joined = docs.select(join_key, struct("*").alias("row")).join(copy_counts, "unit")
    return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _sampling_unit() -> Column:
    return struct("doc_id", "origin").alias("unit")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Return one row per source with its size, target and reduction tree leaf count."""
    totals = sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), ceil(count("*") / FAN_IN).alias("leaves")
    )
    decimal_weights = weights.select(
        struct("source").alias("origin"), col("weight").cast(WEIGHT)
    )
    by_source = decimal_weights.where(col("weight") > 0).groupBy("origin")
    weighted = totals.join(
        by_source.agg(F.sum("weight").alias("weight")), "origin", "left"
    )
    sources = materialize(weighted.withColumn("limit", col("source_size") * max_copies))
    allocation = coalesce(
        col("weight") * _solve_words_per_weight(sources, scale), lit(0.0)
    )
    target = least(allocation, col("limit").cast("double")).alias("target")
    return sources.select("origin", "source_size", "leaves", target)


def _solve_words_per_weight(sources: DataFrame, scale: float) -> float:
    """Solve for the words allocated per unit of weight to sources below their limits.

    Each iteration splits the budget left by capped sources among the rest, which may cap more of
    them. This is Newton's method on a piecewise linear function, so it converges exactly in a few
    iterations.
    """
    words_per_weight = 0.0
    while True:
        is_capped = col("limit") <= col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("limit")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))).cast("double"),
        ).first()
        next_estimate = (
            (scale * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _deterministic_uniform(*keys: Column | int) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on ``keys``."""
    return shiftrightunsigned(xxhash64(*map(lit, keys)), 11) / float(2**53)


def _rounding_candidate(doc_id: Column, size: Column, mass: Column) -> Column:
    """Build the struct for an unrounded document whose fractional copy is ``mass / size``."""
    return struct(doc_id.alias("doc_id"), size.alias("size"), mass.alias("mass"))


def _select_rounded_up(
    doc_rates: DataFrame, max_leaves: int, seed: int, stage: Stage
) -> DataFrame:
    """Return the ``origin`` and ``doc_id`` of documents whose sampling rate is rounded up."""
    size = col("size")
    candidates = doc_rates.select(
        "origin",
        pmod(xxhash64(lit(seed), "doc_id"), "leaves").alias("node"),
        _rounding_candidate(col("doc_id"), size, col("rate") % 1 * size).alias("stake"),
    ).where(col("stake.mass") > 0)

    num_levels, selected_by_level = 1, []
    while FAN_IN ** (num_levels - 1) < max_leaves:
        num_levels += 1
    for level in range(num_levels):
        sorted_candidates = sort_array(collect_list("stake")).alias("stakes")
        nodes = candidates.groupBy("origin", "node").agg(sorted_candidates)
        resolved = nodes.withColumn(
            "outcome", _resolve_candidates(col("stakes"), seed, level)
        )
        outcomes = stage(resolved.select("origin", "node", "outcome.*"))
        selected_by_level.append(
            outcomes.select("origin", explode("winners").alias("doc_id"))
        )
        candidates = outcomes.select(
            "origin", floor(col("node") / FAN_IN).alias("node"), "stake"
        )

    draw = _deterministic_uniform(seed, num_levels, col("stake.doc_id"))
    selected = candidates.where(draw * col("stake.size") < col("stake.mass"))
    selected = selected.select("origin", "stake.doc_id")
    for level_selected in selected_by_level:
        selected = selected.union(level_selected)
    return selected


def _resolve_candidates(candidates: Column, seed: int, level: int) -> Column:
    """Run sequential pivotal sampling over a node's candidates.

    Returns a struct of the rounded-up ids (``winners``) and the remaining candidate (``stake``).
    """

    def build_state(selected_ids: Column, pending: Column) -> Column:
        return struct(selected_ids.alias("winners"), pending.alias("stake"))

    def pivotal_step(acc: Column, candidate: Column) -> Column:
        pending = acc["stake"]
        selected_ids = acc["winners"]
        mass = pending["mass"] + candidate["mass"]

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            remainder = _rounding_candidate(
                donor["doc_id"], donor["size"], mass - recipient["size"]
            )
            rounded_up = build_state(
                concat(selected_ids, array(recipient["doc_id"])), remainder
            )
            rounded_down = build_state(
                selected_ids,
                _rounding_candidate(recipient["doc_id"], recipient["size"], mass),
            )
            return when(mass >= recipient["size"], rounded_up).otherwise(rounded_down)

        # Move the pending mass to its upper or lower bound, preserving its expected value.
        upper = least(pending["size"], mass)
        lower = greatest(mass - candidate["size"], lit(0.0))
        draw = lower + _deterministic_uniform(seed, level, candidate["doc_id"]) * (
            upper - lower
        )
        to_pending = transfer_mass(pending, candidate)
        to_candidate = transfer_mass(candidate, pending)
        return when(draw < pending["mass"], to_pending).otherwise(to_candidate)

    empty_ids = F.slice(candidates["doc_id"], 1, 0)
    return aggregate(
        F.slice(candidates, 2, F.size(candidates)),
        build_state(empty_ids, candidates[0]),
        pivotal_step,
    )
