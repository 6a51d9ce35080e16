"""Test source mixing against hand-computed targets and the guarantees of pivotal rounding."""

from __future__ import annotations

import random
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import lit

from candlelake.llm import mixing
from tests.llm.texts import index_by_id


def corpus(spark, sizes: list[tuple[str | None, int]]):
    rows = [(n, source, " w\t" * size) for n, (source, size) in enumerate(sizes)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def make_weights_df(spark, **weights: float):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def test_redistributes_excess_from_capped_sources(spark):
    docs = corpus(spark, [("B", 10), ("a", 40), ("é", 550), (None, 400)])
    plan = index_by_id(
        mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, (5, 2, 1)), scale=1.5)
    )
    # 1500-word budget: B and a hit their caps first, then the null source; é gets the remainder.
    assert [plan[n].target for n in range(4)] == pytest.approx([20, 80, 600, 800])
    assert [plan[n].taken for n in (0, 1, 3)] == [20, 80, 800] and plan[2].copies in (
        1,
        2,
    )


def test_targets_match_iterative_redistribution_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(9)
    sources = [*sorted({f"{rng.choice('Aaé😀')}{n}" for n in range(500)}), None]
    sizes = {name: int(2 ** rng.uniform(-1, 9)) for name in sources}
    weights = {name: (5, 0.3, 1)[i % 3] for i, name in enumerate(sources)}

    targets, pending = {}, set(sources)
    while pending:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        words_per_weight = remaining_budget / sum(weights[name] for name in pending)
        capped = {
            n: 2 * sizes[n]
            for n in pending
            if weights[n] * words_per_weight > 2 * sizes[n]
        }
        targets |= capped or {
            name: weights[name] * words_per_weight for name in pending
        }
        pending -= targets.keys()

    docs = corpus(session, rng.sample(list(sizes.items()), len(sizes)))
    weights_df = mixing.assign_cyclic_weights(docs, (5, 0.3, 1))
    assert dict(weights_df.collect()) == weights
    plan = mixing.plan_mix(docs, weights_df, scale=1.5)
    assert dict(plan.select("source", "target").collect()) == pytest.approx(targets)


def test_deep_rounding_tree_meets_targets_without_size_bias(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 12)
    rng = random.Random(8)
    sizes = [(rng.choice("aab"), rng.choice((1, 7, 60))) for _ in range(9000)]
    docs = corpus(spark, sizes)
    weights_df = make_weights_df(spark, a=1.0, b=3.0)
    plan = index_by_id(mixing.plan_mix(docs, weights_df, scale=0.75))
    for source in "ab":
        rows = [row for row in plan.values() if row.source == source]
        rate = rows[0].target / rows[0].source_size
        assert abs(sum(row.taken for row in rows) - rows[0].target) < 60
        assert {row.copies for row in rows} == {int(rate), int(rate) + 1}
        for size in (1, 7, 60):
            assert mean(r.copies for r in rows if r.size == size) == pytest.approx(
                rate, abs=0.04
            )
    assert (
        index_by_id(mixing.plan_mix(docs.repartition(7), weights_df, scale=0.75))
        == plan
    )


def test_residual_fraction_per_source_is_rounded_without_bias(spark):
    docs = corpus(
        spark, [(str(source_id), size) for source_id in range(2000) for size in (2, 30)]
    )
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, [1]), scale=0.3, seed=1
    ).collect()
    for size in (2, 30):
        assert mean(row.copies for row in plan if row.size == size) == pytest.approx(
            0.3, abs=0.03
        )


def test_mix_handles_edge_case_rows_and_preserves_schema(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z"),
        (2, "a", None),
        (3, "b", "w"),
    ]
    docs = spark.createDataFrame(
        [*rows, (4, "c", "")], "doc_id long, source string, text string"
    )
    docs = docs.withColumns(
        {name: lit(name) for name in ("size", "copies", "unit", "row")}
    )
    plan = mixing.plan_mix(
        docs, make_weights_df(spark, a=1.0, c=1.0, absent=9.0), scale=5
    )
    actual = {row.doc_id: (row.size, row.target, row.copies) for row in plan.collect()}
    assert actual == {
        1: (4, 10, 2),
        None: (1, 10, 2),
        2: (0, 10, 2),
        3: (1, 0, 0),
        4: (0, 0, 0),
    }
    mixed_df = mixing.apply_mix(docs, plan)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 4, None: 2, 2: 2}


def test_empty_corpus_returns_empty_mix(spark):
    docs = corpus(spark, [])
    assert (
        mixing.apply_mix(
            docs, mixing.plan_mix(docs, make_weights_df(spark, a=1.0))
        ).collect()
        == []
    )
