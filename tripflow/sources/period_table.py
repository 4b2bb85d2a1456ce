"""Derived tables that are partitioned by period and updated in place."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.operators.merge import anti_join_null_safe
from tripflow.sources.dated_table import (
    DatePartitionedTable,
    Day,
    collect_distinct_days,
    spread_over_tasks,
)

PERIOD_COLUMN = "stored_under"


class PeriodTable(DatePartitionedTable):
    """A table partitioned by the date expression `period`, such as week or month. None means a single partition.

    An update reads and rewrites only the affected partitions. Finding them takes an extra pass over the input, so
    the input should be materialized. Passing a `change` ID makes an update idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: StructType,
        period: Column | None,
    ):
        super().__init__(spark, name, location, schema, PERIOD_COLUMN)
        self._columns = schema.fieldNames()
        self._period = F.lit(None).cast("date") if period is None else period

    def read(self, periods: Iterable[Day] | None = None) -> DataFrame:
        df = self.stored()
        return (df if periods is None else df.filter(self.on_dates(periods))).drop(
            PERIOD_COLUMN
        )

    def periods_of(self, df: DataFrame) -> set[Day]:
        """Return the distinct periods that the given rows belong to."""
        return collect_distinct_days(df, self._period)

    def replace(
        self, df: DataFrame, periods: Iterable[Day], change: str | None = None
    ) -> None:
        """Clear the given periods and insert `df` in a single commit. `df` may read from this table."""
        if change is None or not self.folder.is_applied(change):
            with_period_df = df.select(
                *self._columns, self._period.alias(PERIOD_COLUMN)
            )
            self.write(
                spread_over_tasks(with_period_df, PERIOD_COLUMN),
                periods,
                [change] if change else (),
            )

    def append(self, df: DataFrame, change: str | None = None) -> None:
        self.replace(df, (), change)

    def overwrite(self, df: DataFrame) -> None:
        self.replace(df, self.dates())

    def add(
        self,
        amounts_df: DataFrame,
        keys: Sequence[str],
        change: str | None = None,
        keep: Column | None = None,
    ) -> set[Day]:
        """Add amounts to the stored totals by key, summing all non-key columns. Return the affected periods.

        Totals that do not satisfy the `keep` predicate are dropped.
        """
        periods = self.periods_of(amounts_df)
        if periods.intersection(self.dates()):
            sum_exprs = [
                F.sum(name).alias(name) for name in self._columns if name not in keys
            ]
            amounts_df = (
                self.read(periods)
                .unionByName(amounts_df)
                .groupBy(*keys)
                .agg(*sum_exprs)
            )
        self.replace(
            amounts_df if keep is None else amounts_df.filter(keep), periods, change
        )
        return periods

    def upsert(
        self, df: DataFrame, keys: Sequence[str], change: str | None = None
    ) -> None:
        """Insert rows, replacing existing rows with the same key in the affected periods."""
        periods = self.periods_of(df)
        if periods.intersection(self.dates()):
            df = anti_join_null_safe(self.read(periods), df, keys).unionByName(df)
        self.replace(df, periods, change)
