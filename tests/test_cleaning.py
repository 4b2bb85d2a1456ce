"""Test that cleaning compares only candidate duplicates and gives the same rejection reasons as a full comparison."""

import pytest

from tests.support import assert_same_rows, trip, create_trips_df
from tripflow.operators import sieve
from tripflow.plans import cleaning
from tripflow.scratch import ScratchDir

COORDINATES = {"start_lat": 1.0, "start_lng": 0.0, "end_lat": 1.0, "end_lng": 1.0}
UNIQUE_TRIPS = [trip(f"r{i}", seconds=1_000 + i, **COORDINATES) for i in range(300)]
# The second "a" row is dropped as a duplicate ID, so "b" does not count as a duplicate ride. 0.0 and -0.0 are equal.
TRIPS_WITH_REASONS = [
    (trip("a", seconds=60, **COORDINATES), None),
    (trip("a", seconds=61, **COORDINATES), "repeated_id"),
    (trip("b", seconds=61, **COORDINATES), None),
    (trip("c", seconds=62, **COORDINATES), None),
    (trip("d", seconds=62, **{**COORDINATES, "start_lng": -0.0}), "repeated_ride"),
    (trip("r0"), "bad_position"),
    *((row, None) for row in UNIQUE_TRIPS),
]
TRIPS = [row for row, _ in TRIPS_WITH_REASONS]
EXPECTED = [{**row, "reason": reason} for row, reason in TRIPS_WITH_REASONS]


def test_materializes_only_invalid_rows_and_candidate_duplicates(
    spark, warehouse, monkeypatch
):
    def materialize_and_count(scratch, df):
        materialized_df = original_keep(scratch, df)
        row_counts.append(
            materialized_df.count() if "ride_id" in materialized_df.columns else 0
        )
        return materialized_df

    row_counts, original_keep = [], ScratchDir.keep
    monkeypatch.setattr(ScratchDir, "keep", materialize_and_count)
    assert_same_rows(
        cleaning.clean_trips(warehouse, create_trips_df(spark, TRIPS)), EXPECTED
    )
    assert max(row_counts) == len(TRIPS) - len(UNIQUE_TRIPS)


@pytest.mark.parametrize("words", [1, sieve.FILTER_WORDS])
def test_cleaning_is_idempotent(spark, warehouse, monkeypatch, words):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    duplicates = [{**row, "reason": "repeated_id"} for row in UNIQUE_TRIPS[:40]]
    assert_same_rows(
        cleaning.clean_trips(warehouse, create_trips_df(spark, [*TRIPS, *duplicates])),
        [*EXPECTED, *duplicates],
    )
    recleaned_df = cleaning.clean_trips(
        warehouse, warehouse.read_table(cleaning.CLEAN_TABLE)
    )
    assert_same_rows(recleaned_df, [row for row in EXPECTED if row["reason"] is None])
