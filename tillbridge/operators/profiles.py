"""Column profiling for validating a table copy against its source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Count rows, nulls and blank strings (empty or only spaces) for each column in a single scan."""
    profile_exprs = ", ".join(
        f"""named_struct(
            'column_name', '{column}',
            'row_count', count(*),
            'null_count', count(*) - count(`{column}`),
            'blank_count', {f"count_if(trim(`{column}`) = '')" if data_type == "string" else "0L"})"""
        for column, data_type in df.dtypes
    )
    return df.selectExpr(f"array({profile_exprs}) AS columns").select(
        F.lit(table_name).alias("table_name"), F.inline_outer("columns")
    )
