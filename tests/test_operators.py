import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, sqrt

from curbline.operators import quantiles
from curbline.operators.copies import add_duplicate_index, repeated_rows
from curbline.operators.joins import broadcast_if_small
from curbline.operators.ordering import sort_and_rank
from curbline.operators.ranking import top_n_per_group
from curbline.operators.running import MAX, SUM, aggregate_preceding
from curbline.sources.tables import create_local_dataframe
from tests.comparing import to_sorted_rows

FRACTIONS = [0.0, 0.5, 0.9, 1.0]


def sample_groups():
    rng = random.Random(1)
    return {
        "hot": [rng.gauss(1, 2) for _ in range(5000)] + [None] * 900,
        "far apart": [-1e300, 5e-324, 1.0, 1e300],
        "ties": [0.0, -0.0, 0.0, 2.5, 2.5, -2.5],
        "one": [7.0],
        "no values": [None, None],
        None: [1.0, None, 4.0],
    }


@pytest.mark.parametrize("bands_per_doubling", [None, 1, 256])
def test_histograms_give_exact_counts_means_and_quantiles(spark, bands_per_doubling):
    groups = sample_groups()
    pairs = [(key, x) for key, values in groups.items() for x in values]
    df = create_local_dataframe(spark, pairs, "key string, x double")
    if bands_per_doubling:
        histogram_df = quantiles.build_condensed_histogram(
            df, ["key"], col("x"), FRACTIONS, bands_per_doubling
        )
    else:
        histogram_df = quantiles.build_histogram(df, ["key"], col("x"))
    summary_df = histogram_df.groupBy("key").agg(
        quantiles.row_count(), quantiles.mean(), quantiles.quantile(FRACTIONS)
    )
    stats_by_key = {key: stats for key, *stats in summary_df.collect()}

    assert stats_by_key.pop("no values") == [2, None, None]
    assert len(stats_by_key) == len(groups) - 1
    for key, (count, mean, actual_quantiles) in stats_by_key.items():
        values = [x for x in groups[key] if x is not None]
        assert count == len(groups[key])
        assert mean == pytest.approx(np.mean(values), abs=1e-12 * max(np.abs(values)))
        assert actual_quantiles == pytest.approx(
            np.quantile(values, FRACTIONS), rel=1e-12
        )


def test_condensed_histogram_is_much_smaller_than_input(spark):
    df = spark.range(50_000).select(lit("hot").alias("key"), sqrt("id").alias("x"))
    assert (
        quantiles.build_condensed_histogram(df, ["key"], col("x"), [0.5]).count() < 300
    )


@pytest.mark.parametrize("block_bits", [(), (3,), (2, 30)])
@pytest.mark.parametrize("fold, brute_force", [(SUM, sum), (MAX, max)])
def test_aggregate_preceding_matches_brute_force(spark, fold, brute_force, block_bits):
    rng = random.Random(2)
    positions = [*rng.choices(range(-60, 60), k=80), -(2**62), 2**40, 2**63 - 1]
    pairs = [(position, rng.randrange(-9, 9)) for position in positions]
    df = create_local_dataframe(spark, pairs, "at long, x long")

    actual = to_sorted_rows(
        aggregate_preceding(df, "at", "x", fold, "before", block_bits)
    )

    assert [row[:2] for row in actual] == sorted(pairs)
    for current_position, _, aggregate in actual:
        preceding_values = [x for position, x in pairs if position < current_position]
        assert aggregate == (
            brute_force(preceding_values) if preceding_values else None
        )


@pytest.mark.parametrize(
    "keys", [[], [0], [5] * 40, [*range(-300, 300, 3), *[7] * 200, 2**51]]
)
def test_global_sort_balances_partitions_and_ranks_ties_equally(spark, keys):
    shuffled_keys = random.Random(3).sample(keys, len(keys))
    df = create_local_dataframe(spark, [(key,) for key in shuffled_keys], "key long")

    ranked_df = sort_and_rank(df, col("key"), "rank")
    actual = ranked_df.withColumn("part", spark_partition_id()).collect()

    assert [row.key for row in actual] == sorted(keys)
    assert [row.rank for row in actual] == [
        sorted(keys).index(row.key) + 1 for row in actual
    ]
    assert all(
        size <= len(keys) / 2 + 1
        for size in Counter(row.part for row in actual).values()
    )


def test_duplicate_index_is_contiguous_across_chunks(spark):
    counts = {"a": 1, "b": 5, "c": 6, "d": 23, None: 10}
    df = create_local_dataframe(
        spark, [(name,) for name in Counter(counts).elements()], "name string"
    )
    actual = to_sorted_rows(add_duplicate_index(df, "copy", run_length=5))
    expected = [(name, n + 1) for name, count in counts.items() for n in range(count)]
    assert Counter(actual) == Counter(expected)


def test_duplicate_index_spreads_hot_key_across_partitions(spark):
    df = spark.range(10_000).select(lit("same").alias("name"))
    partition_counts_df = (
        add_duplicate_index(df, "copy", run_length=100)
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < 5_000


def test_duplicate_detection_spans_partitions_and_handles_hash_collisions(spark):
    unique_df = spark.range(300, numPartitions=3).select(
        col("id").alias("a"), col("id").alias("b")
    )
    # Spark's hash functions skip nulls, so these rows all hash to the same value.
    colliding_df = create_local_dataframe(
        spark, [(7, None), (None, 7), (None, 7)], "a long, b long"
    )
    df = unique_df.union(unique_df.filter("a % 100 = 0")).union(colliding_df)
    actual = to_sorted_rows(repeated_rows(df, "copies", hashes_per_task=40))
    assert Counter(actual) == Counter(
        [(0, 0, 2), (100, 100, 2), (200, 200, 2), (None, 7, 2)]
    )


def test_top_n_per_group_keeps_all_rows_of_small_groups(spark):
    df = create_local_dataframe(
        spark, [("a", 3), ("a", 1), ("a", 2), (None, 9)], "key string, x int"
    )
    top_df = top_n_per_group(df, ["key"], [desc("x")], 2)
    assert to_sorted_rows(top_df) == [(None, 9, 1), ("a", 2, 2), ("a", 3, 1)]


def test_broadcasts_only_dataframes_of_known_small_size(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**10)
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df
    assert broadcast_if_small(unknown_size_df) is unknown_size_df
