"""Build a validated, deduplicated copy of the trips for analysis. The trip table itself retains all rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geo import has_position
from tripflow.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, duration_micros
from tripflow.operators.sieve import split_by_bloom_filter
from tripflow.operators.skew import skew_join
from tripflow.schema import RIDE_DETAIL_COLUMNS, TRIP_COLUMNS, project_trips
from tripflow.scratch import ScratchDir
from tripflow.sources.trip_table import TripTable
from tripflow.sources.warehouse import Warehouse

CLEAN_TABLE = "clean_trips"
QUARANTINE_TABLE = "quarantined_trips"


def clean_trips(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Overwrite the clean and quarantine tables, and return their union with a `reason` that is null for clean rows.

    An invalid row is labelled with its first validation error. Among valid rows with the same id, the first when
    sorted by all columns is kept and the rest are labelled repeated_id. Among remaining rows that differ only by
    id, the smallest id is kept and the rest are labelled repeated_ride.

    `trips` is scanned several times instead of being materialized. A valid row with a unique id and unique ride
    details is shuffled only once, into its day partition.
    """
    table = TripTable(
        warehouse.spark,
        warehouse.table_name(CLEAN_TABLE),
        warehouse.path("derived", CLEAN_TABLE),
    )
    with table.writing(), ScratchDir(warehouse.spark) as scratch:
        candidates, unique = _split_duplicate_candidates(
            project_trips(trips).filter(_validation_error().isNull()), scratch
        )
        invalid = project_trips(trips).filter(_validation_error().isNotNull())
        labelled = scratch.keep(
            _with_rejection_reasons(candidates.unionByName(invalid), scratch)
        )
        clean = unique.unionByName(
            project_trips(labelled.filter(F.col("reason").isNull()))
        )
        table.replace_days(clean, table.dates(), drops_ids=True)
        quarantine = warehouse.replace_table(
            QUARANTINE_TABLE, labelled.filter(F.col("reason").isNotNull())
        )
    return table.scan().unionByName(quarantine, allowMissingColumns=True)


def _split_duplicate_candidates(
    valid_trips: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Split trips into possible duplicates (by id or ride details) and unique rows, aggregating only hashes."""
    hashes = [F.xxhash64("ride_id"), F.xxhash64(*RIDE_DETAIL_COLUMNS)]
    counts = (
        valid_trips.select(F.explode(F.array(*hashes)).alias("hash"))
        .groupBy("hash")
        .count()
    )
    return split_by_bloom_filter(
        valid_trips, hashes, counts.filter(F.col("count") > 1).select("hash"), scratch
    )


def _with_rejection_reasons(trips: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Add `reason`. Duplicates are found with a per-key minimum, which pre-aggregates hot keys before the shuffle."""
    ride = F.struct(*(name for name in TRIP_COLUMNS if name != "ride_id"))
    row_id = F.monotonically_increasing_id().alias("row")
    validated = scratch.keep(
        trips.select(*TRIP_COLUMNS, _validation_error().alias("fault"), row_id)
    )
    first_row = F.min(F.struct(ride.alias("ride"), "row"))
    first_per_id = (
        validated.filter(F.col("fault").isNull())
        .groupBy("ride_id")
        .agg(first_row.alias("first"))
    )
    first_per_id = scratch.keep(first_per_id.select("ride_id", "first.*"))
    min_id_per_ride = first_per_id.groupBy("ride").agg(
        F.min("ride_id").alias("smallest")
    )
    canonical_ids = skew_join(first_per_id, min_id_per_ride, ["ride"]).select(
        "row", "smallest"
    )
    min_id = F.col("smallest")
    duplicate_reason = F.when(min_id.isNull(), "repeated_id").when(
        min_id != F.col("ride_id"), "repeated_ride"
    )
    return validated.join(canonical_ids, "row", "left").select(
        *TRIP_COLUMNS, F.coalesce("fault", duplicate_reason).alias("reason")
    )


def _validation_error() -> Column:
    return (
        F.when(F.col("ride_id").isNull(), "no_ride_id")
        .when(duration_micros().isNull(), "missing_time")
        .when(
            ~duration_micros().between(MICROS_PER_MINUTE, 24 * MICROS_PER_HOUR),
            "bad_duration",
        )
        .when(~has_position("start") | ~has_position("end"), "bad_position")
    )
