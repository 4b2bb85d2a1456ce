"""Unpivot columns into rows, so that a single aggregation or join covers all of them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.schema import TRIP_SCHEMA

# Each data type has its own value column, so values compare exactly and are never cast to strings.
_VALUE_COLUMN_TYPES = {"text": "string", "time": "timestamp", "number": "double"}
CELL_COLUMNS = ["position", *_VALUE_COLUMN_TYPES]


def unpivot_trips(
    df: DataFrame, columns: Sequence[str], *id_columns: Column | str
) -> DataFrame:
    """Return one row per trip and column: `id_columns`, its `position` in `columns` and the typed value columns."""
    cells = [
        F.struct(
            F.lit(position).alias("position"),
            *(_slot(name, value_col) for value_col in _VALUE_COLUMN_TYPES)
        )
        for position, name in enumerate(columns)
    ]
    return df.select(*id_columns, F.inline(F.array(*cells)))


def has_value() -> Column:
    return (
        F.col("text").isNotNull()
        | F.col("time").isNotNull()
        | F.col("number").isNotNull()
    )


def _slot(name: str, value_col: str) -> Column:
    type_matches = (
        TRIP_SCHEMA[name].dataType.typeName() == _VALUE_COLUMN_TYPES[value_col]
    )
    return (
        F.col(name)
        if type_matches
        else F.lit(None).cast(_VALUE_COLUMN_TYPES[value_col])
    ).alias(value_col)
