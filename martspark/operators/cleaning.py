"""Parse raw documents and clean malformed columns into typed rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, col, explode, get, posexplode

from martspark.functions.columns import ColumnOrName, alias_columns
from martspark.functions.documents import parse_json_object
from martspark.functions.numbers import parse_number


def parse_json_column(
    df: DataFrame, json_col: str, schema: str, output_col: str
) -> DataFrame:
    """Replace a JSON string column with the struct ``output_col``, dropping rows without a valid JSON object."""
    # A filter would be pushed below the projection and parse every document a second time.
    parsed = explode(array_compact(F.array(parse_json_object(json_col, schema))))
    return df.withColumn(output_col, parsed).drop(json_col)


def explode_parallel_arrays(
    df: DataFrame, arrays: Mapping[str, ColumnOrName], position_col: str
) -> DataFrame:
    """Explode parallel arrays into one row per element of the first array.

    ``arrays`` maps output column names to arrays. Values are null where an array is too short or missing.
    """
    (first_name, first_array), *other_arrays = arrays.items()
    exploded_df = df.select(
        "*", posexplode(first_array).alias(position_col, first_name)
    )
    return exploded_df.select(
        "*",
        *alias_columns(
            {name: get(array, position_col) for name, array in other_arrays}
        ),
    )


def impute_mean(
    df: DataFrame, input_col: str, output_col: str, flag_col: str
) -> DataFrame:
    """Parse a string column as numbers and impute unparseable values with the mean of the valid ones.

    Adds the number as ``output_col`` and whether it was imputed as ``flag_col``.
    """
    number = parse_number(input_col)
    # Group first so that each distinct string is parsed only once when computing the mean.
    value_counts_df = (
        df.groupBy(input_col).count().select(number.alias("number"), "count").dropna()
    )
    mean = value_counts_df.agg(
        F.sum(col("number") * col("count")) / F.sum("count")
    ).scalar()
    parsed_df = df.withColumn(output_col, number)
    return parsed_df.withColumns(
        {output_col: coalesce(output_col, mean), flag_col: col(output_col).isNull()}
    )
