"""Persistent audit log of trips added and removed per start date and table version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.functions.time import utc_date
from tripflow.sources.change_feed import SIGN_COLUMN
from tripflow.sources.trip_table import DAY_COLUMN
from tripflow.sources.warehouse import Warehouse

INTAKE_TABLE = "daily_intake"


class IntakeLog:
    """Reader of the trip table's change feed. Changes are retained until consumed, so it can pause indefinitely."""

    def __init__(self, warehouse: Warehouse):
        schema = StructType.fromDDL(
            f"{DAY_COLUMN} DATE, version BIGINT, added BIGINT, removed BIGINT"
        )
        self._warehouse = warehouse
        self._log = warehouse.period_table(INTAKE_TABLE, schema)

    def catch_up(self) -> int:
        """Log the changes since the last call under the current table version, and return that version."""

        def append_daily_counts(
            changes: DataFrame, version: int, change_id: str
        ) -> None:
            per_day = changes.groupBy(
                utc_date("started_at").alias(DAY_COLUMN),
                F.lit(version).cast("long").alias("version"),
            )
            counts = (
                F.count_if(F.col(SIGN_COLUMN) > 0).alias("added"),
                F.count_if(F.col(SIGN_COLUMN) < 0).alias("removed"),
            )
            self._log.append(per_day.agg(*counts), change_id)

        return self._warehouse.follow_trips(
            INTAKE_TABLE, self._log, append_daily_counts
        )

    def added_around(self, version: int) -> DataFrame:
        """Count added trips per day, logged at or before `version` (`read_before`) and after it (`read_after`)."""
        before = F.sum(F.when(F.col("version") <= version, F.col("added")).otherwise(0))
        after = F.sum("added") - before
        return (
            self._log.read()
            .groupBy(DAY_COLUMN)
            .agg(before.alias("read_before"), after.alias("read_after"))
        )
