"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def sanitize_text(column_name: str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name), F.lit("")))


def row_key() -> Column:
    """Build a document key that handles null or duplicate `doc_id`s. Only rows with equal id and text share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def map_texts(func: Callable[[str], object], result_ddl: str, text: Column) -> Column:
    """Apply `func` to each value of a non-null text column using an Arrow UDF."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return apply(text)


def map_rows(
    func: Callable, result_ddl: str, *columns: Column | str, repetitive: bool = False
) -> Column:
    """Apply `func` row-wise to `columns` using an Arrow UDF. If `repetitive` is set, memoize results per batch."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def apply(*arrays: pa.Array) -> pa.Array:
        compute = cache(func) if repetitive else func
        return pa.array(
            [compute(*(value.as_py() for value in row)) for row in zip(*arrays)],
            arrow_type,
        )

    return apply(*columns)


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring each is evaluated only once per row.

    The optimiser may inline a plain projection into a later filter or into the body of an array function, where it
    would be re-evaluated for every element. A generator acts as an optimisation barrier.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )
