import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows
from tripflow.operators import merge, nearest
from tripflow.operators.components import connected_components
from tripflow.operators.neighbours import count_neighbours
from tripflow.operators.quantiles import banded_percentiles, exact_percentiles
from tripflow.operators.running import balance_extremes
from tripflow.operators.sampling import stratified_sample
from tripflow.operators.skew import estimate_hot_keys, skew_join
from tripflow.schema import TRIP_SCHEMA
from tripflow.session import default_settings

CLUSTER_SHUFFLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def frame(spark, columns: str, values):
    return spark.createDataFrame(pa.table(dict(zip(columns.split(), zip(*values)))))


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(0, 300_000, 1, 64).select(key.alias("key"))


def test_detects_hot_keys_and_estimates_row_counts(skewed):
    row_counts = estimate_hot_keys(skewed, ["key"]).values()
    assert len(row_counts) == 2 and all(
        70_000 < row_count < 130_000 for row_count in row_counts
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    facts_df = spark.range(0, 1_000).select(
        F.col("id").alias("key"), F.explode(F.lit([1, 2])).alias("fact")
    )
    salted_df = skew_join(skewed, facts_df, ["key"], how)
    unsalted_df = skewed.join(facts_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert Counter(rows(salted_df)) == Counter(rows(unsalted_df))


def test_salted_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError, match="same types"):
        skew_join(skewed, spark.range(1).select(F.lit(0).alias("key")), ["key"])


def test_salted_join_distributes_hot_keys_across_partitions(spark, skewed):
    facts_df = spark.range(0, 1_000).select(
        F.col("id").alias("key"), F.lit(1).alias("fact")
    )
    with default_settings(spark, CLUSTER_SHUFFLE_CONFIG):
        assert (
            largest_task_share(
                skewed.join(facts_df, "key", "left").filter(F.hash("fact") != 1)
            )
            > 1 / 3
        )
        assert (
            largest_task_share(
                skew_join(skewed, facts_df, ["key"], "left").filter(F.hash("fact") != 1)
            )
            < 1 / 4
        )


@pytest.mark.parametrize("small_delivery_bytes", [0, merge.SMALL_DELIVERY_BYTES])
def test_merge_distributes_skewed_ride_id_across_partitions(
    spark, monkeypatch, small_delivery_bytes
):
    monkeypatch.setattr(merge, "SMALL_DELIVERY_BYTES", small_delivery_bytes)
    ride_id = F.when(F.col("id") % 3 == 0, "4.52E+15").otherwise(
        F.col("id").cast("string")
    )
    nulls = {field.name: F.lit(None).cast(field.dataType) for field in TRIP_SCHEMA}
    source_df = spark.range(300_000).withColumns(
        {**nulls, "ride_id": ride_id, "start_lat": F.col("id").cast("double")}
    )
    with default_settings(spark, CLUSTER_SHUFFLE_CONFIG):
        inserted_df = merge.find_new_rides(
            source_df, source_df.filter(F.col("id") % 3 == 1)
        )
        assert inserted_df.count() == 200_000
        assert largest_task_share(inserted_df) < 1 / 4


def test_percentiles_match_nearest_rank_reference(spark):
    rng = random.Random(1)
    values = [
        (rng.choice(["a", "b", ""]), rng.choice([None, rng.randrange(-40, 40) / 8]))
        for _ in range(500)
    ]
    values += [("lone", 3.0), ("nothing", None)]
    percentiles = {"p0": 0, "p25": 25, "p50": 50, "p99": 99, "p100": 100}
    expected = []
    for key in ("a", "b", "", "lone"):
        sorted_values = sorted(
            value for group, value in values if group == key and value is not None
        )
        ranks = (
            max(math.ceil(len(sorted_values) * percentile / 100), 1)
            for percentile in percentiles.values()
        )
        expected.append(
            (key, len(sorted_values), *(sorted_values[rank - 1] for rank in ranks))
        )
    values_df = frame(spark, "key value", values)
    assert_same_rows(
        exact_percentiles(values_df, ["key"], "value", percentiles), expected
    )
    histogram_df = values_df.dropna().groupBy("key", "value").count()
    assert_same_rows(
        banded_percentiles(
            histogram_df, ["key"], "value", percentiles, F.floor("value")
        ),
        expected,
    )


def test_balance_extremes_with_hot_key_match_reference_running_sum(spark):
    events_df = spark.range(150_000).select(
        F.least(F.col("id") % 100, F.lit(3)).alias("key"),
        F.timestamp_millis(F.pmod(F.hash("id"), F.lit(20_000)) * 500).alias("at"),
        (F.pmod(F.hash("id", "id"), F.lit(2)) * 2 - 1).alias("change"),
    )
    deltas = defaultdict(Counter)
    for key, timestamp, delta in rows(events_df):
        deltas[key][timestamp] += delta
    expected = []
    for key, deltas_by_timestamp in deltas.items():
        timestamps = sorted(deltas_by_timestamp)
        balances = list(
            accumulate(deltas_by_timestamp[timestamp] for timestamp in timestamps)
        )
        expected.append(
            (
                key,
                balances[-1],
                min(balances),
                max(balances),
                timestamps[balances.index(max(balances))],
            )
        )
    assert len(estimate_hot_keys(events_df, ["key"])) == 1
    assert_same_rows(balance_extremes(events_df, ["key"]), expected)


@pytest.mark.parametrize("points_per_task", [250_000, 700])
def test_neighbour_counts_match_brute_force(spark, points_per_task):
    rng = random.Random(2)
    dense_points = [
        ("a", rng.randrange(-30, 130), rng.randrange(0, 60)) for _ in range(3_000)
    ]
    points = dense_points + [
        (rng.choice("ab"), rng.randrange(-900, 900), rng.randrange(-30, 30))
        for _ in range(300)
    ]
    expected = {
        (
            key,
            x,
            y,
            sum(
                k == key and abs(x - u) <= 10 and abs(y - v) <= 10 for k, u, v in points
            )
            - 1,
        )
        for key, x, y in set(points)
    }
    counts_df = count_neighbours(
        frame(spark, "key x y", points), ["key"], 10, points_per_task
    )
    assert_same_rows(counts_df, [point for point in expected if point[-1]])


def test_nearest_site_matches_brute_force_in_dense_area(spark):
    def random_coords(count, degrees, lat=44.6, lng=-33.2):
        return [
            (lat + rng.uniform(-degrees, degrees), lng + rng.uniform(-degrees, degrees))
            for _ in range(count)
        ]

    def haversine_metres(point, site):
        (lat, lng), (site_lat, site_lng) = map(math.radians, point), map(
            math.radians, site
        )
        lat_term = math.sin((site_lat - lat) / 2)
        lng_term = math.sin((site_lng - lng) / 2)
        return (
            2
            * 6_371_000
            * math.asin(
                math.sqrt(
                    lat_term**2 + math.cos(lat) * math.cos(site_lat) * lng_term**2
                )
            )
        )

    rng = random.Random(3)
    coords = [
        *random_coords(3 * nearest.CROWDED_CELL, 0.002),
        *random_coords(10, 0.02),
        (10.0, 179.999),
        (89.999, 5.0),
    ]
    sites = [(f"s{i:04}", *coord) for i, coord in enumerate(coords + coords[:50])]
    points = [
        *random_coords(100, 0.002),
        *random_coords(200, 0.02),
        (10.0, -179.999),
        (89.999, -170.0),
        coords[0],
    ]
    closest = (
        (point, min((haversine_metres(point, coord), site) for site, *coord in sites))
        for point in points
    )
    expected = [
        (*point, site, distance)
        for point, (distance, site) in closest
        if distance <= 500
    ]
    assert 100 < len(expected) < len(points)
    result_df = nearest.nearest_site(
        frame(spark, "lat lng", points), frame(spark, "site lat lng", sites), 500
    )
    assert_same_rows(result_df, expected)


def test_connected_components_handle_long_chains_in_any_order(spark):
    nodes = random.Random(4).sample(range(10_000), 400)
    chains = [nodes[:300], sorted(nodes[300:398]), nodes[398:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (nodes[0], nodes[0]),
        (nodes[1], nodes[0]),
    ]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(connected_components(frame(spark, "a b", edges)), expected)


def test_stratified_sample_includes_duplicates_proportionally(spark):
    value = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
    input_df = spark.range(500_001).select(
        F.lit(None).cast("string").alias("stratum"), value.alias("value")
    )
    sample = rows(stratified_sample(input_df, ["stratum"], 100))
    assert len(sample) == 5_001 and {weight for *_, weight in sample} == {
        500_001 / 5_001
    }
    assert 2_300 < sum(value == -1 for _, value, _ in sample) < 2_700
