"""Cast the numeric columns of raw rows to their canonical types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.functions.numbers import downcast_lossless
from laborlake.functions.rules import any_of
from laborlake.schemas import NUMERIC_SCHEMA, RAW_SCHEMA


def to_canonical_types(df: DataFrame) -> DataFrame:
    """Cast the raw columns to their canonical types and add a ``value_lost`` flag.

    Values pass through unchanged if the schema already matches. Other schemas come from tools that store
    missing numbers as NaN, so NaN is converted to null. A fractional or out-of-range year or count
    also becomes null and sets ``value_lost``; values are never rounded.
    """
    df = df.select(*RAW_SCHEMA)
    if dict(df.dtypes) == RAW_SCHEMA:
        return df.withColumn("value_lost", F.lit(False))
    source_columns = {
        name: F.when(~F.isnan(name), F.col(name)) for name in NUMERIC_SCHEMA
    }
    cast_columns = {
        name: (
            source_columns[name].cast(sql_type)
            if sql_type == "double"
            else downcast_lossless(source_columns[name], sql_type)
        )
        for name, sql_type in NUMERIC_SCHEMA.items()
    }
    value_lost = any_of(
        source_columns[name].isNotNull() & cast_columns[name].isNull()
        for name in NUMERIC_SCHEMA
    )
    return df.withColumns({**cast_columns, "value_lost": value_lost})
