import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from claimscope.llm import queries
from claimscope.llm.mixing import (
    mix_sources,
    assign_cyclic_weights,
    add_source_targets,
    sample_mix,
)
from claimscope.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_documents_from_texts,
    split_words,
    with_colliding_columns,
    write_source,
)


def make_weights_df(spark, weights):
    return create_small_dataframe(
        spark, weights.items(), "source string, weight double"
    )


def reference_targets(sizes, weights):
    capped = {}
    while True:
        uncapped = [name for name in sizes if name not in capped]
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining * weights[name] / sum(weights[other] for other in uncapped)
            for name in uncapped
        }
        if not (
            newly_capped := {
                name: 3 * sizes[name]
                for name in uncapped
                if targets[name] > 3 * sizes[name]
            }
        ):
            return targets | capped
        capped |= newly_capped


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "src10", "src2", "￮", "🙂", None]
    docs = make_documents(
        spark, [(doc_id, "text", None, name) for doc_id, name in enumerate(names * 2)]
    )
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == dict(
        zip(names, [5, 2, 1] * 3)
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sizes = {"empty": 0, "a": 1, "b": 40, "c": 75, "d": 884}
    weights = {"empty": 5.0, "a": 5.0, "b": 2.0, "c": 1.0, "d": 1.0}
    rows = [(name, size, weights[name]) for name, size in sizes.items()]
    sources_df = create_small_dataframe(
        spark, rows, "source string, source_size long, weight double"
    )
    targets = dict(
        add_source_targets(sources_df, 1.0, 3).select("source", "target").collect()
    )
    assert targets == pytest.approx({"empty": 0, "a": 3, "b": 120, "c": 225, "d": 652})


def test_copy_counts_match_full_copies_plus_reference_pareto_sample(spark, many_slices):
    weights = {"a": 5.0, "b": 2.0, "c": 1.0}
    docs = spark.range(600).selectExpr(
        "id AS doc_id", "substr('abbccc', id % 6 + 1, 1) AS source", "id % 37 AS size"
    )
    mixed_df = mix_sources(
        docs, make_weights_df(spark, weights), "size", col("size") + 1.0
    )
    rows = mixed_df.withColumn("draw", xxhash64(lit(42), "doc_id")).collect()
    sizes = {
        name: sum(row.size for row in rows if row.source == name) for name in weights
    }

    def get_pareto_sort_key(row):
        uniform = (row.draw % 2**64) / 2**64
        return uniform / (1 - uniform) / (row.size + 1)

    for name, target in reference_targets(sizes, weights).items():
        full_copies, remaining = divmod(target, sizes[name])
        for row in sorted(
            (row for row in rows if row.source == name), key=get_pareto_sort_key
        ):
            assert row.copies == full_copies + (row.size / 2 < remaining)
            remaining -= row.size


def test_sample_has_fixed_size_and_follows_inclusion_odds(spark, many_slices):
    docs = spark.range(12_000).select(
        col("id").alias("doc_id"), lit("only").alias("source")
    )
    # Odds of 1/4 and 1 are probabilities of 0.2 and 0.5, which average to the 0.35 remaining after two full copies.
    odds = when(col("doc_id") % 2 == 0, 0.25).otherwise(1.0)
    rows = collect_sorted_by_id(
        mix_sources(docs, make_weights_df(spark, {"only": 1}), lit(1), odds, share=2.35)
    )
    extra_copies = np.array([row.copies for row in rows]) - 2
    assert set(extra_copies) == {0, 1} and extra_copies.sum() == 4_200
    assert [extra_copies[::2].mean(), extra_copies[1::2].mean()] == pytest.approx(
        [0.2, 0.5], abs=0.015
    )


def test_job_is_deterministic_and_within_half_a_document_of_each_target(
    spark, tmp_path
):
    rng = random.Random(1)
    names = ["a", "b", "hot", "hot", "hot", "hot", "x", "y", None]
    rows = [
        (doc_id, "word " * int(rng.paretovariate(1.2) * 9), None, rng.choice(names))
        for doc_id in range(900)
    ]
    rows += [(900 + i, text, None, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (999, None, None, "wordless")
    ]
    source = write_source(spark, tmp_path, rows)
    result = collect_sorted_by_id(queries.source_mix(spark, source))
    assert [row.size for row in result] == [len(split_words(row[1])) for row in rows]

    sizes, sampled_sizes = Counter(), Counter()
    for row in result:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(
        sizes,
        dict(zip(["a", "b", "hot", "odd", "wordless", "x", "y", None], [5, 2, 1] * 3)),
    )
    for row in result:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size <= 3 * row.size
    for name, target in targets.items():
        assert (
            abs(sampled_sizes[name] - target)
            <= max(row.size for row in result if row.source == name) / 2
        )
    assert collect_sorted_by_id(queries.source_mix(spark, source)) == result


def test_sample_mix_replicates_rows_and_preserves_columns(spark):
    rows = [
        (1, "a", None, "small"),
        (1, "a", None, "small"),
        (None, "b", None, None),
        (7, "c", None, "unweighted"),
    ]
    docs = with_colliding_columns(make_documents(spark, rows))
    mixed_df = sample_mix(
        docs, make_weights_df(spark, {"small": 2, None: 1}), lit(1), share=1.5
    )
    assert mixed_df.dtypes == docs.dtypes
    assert Counter((row.doc_id, row.size) for row in mixed_df.collect()) == {
        (1, "own"): 4,
        (None, "own"): 2,
    }


def test_empty_input_returns_empty_mix(spark):
    docs = make_documents_from_texts(spark, [])
    assert sample_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), lit(1)).isEmpty()
