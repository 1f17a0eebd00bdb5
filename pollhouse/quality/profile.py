"""Previews and column profiles of the trusted tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollhouse.operators.frames import spread, union_all
from pollhouse.schemas import DIMENSIONS, PERCENT_COL, RESULT_KEY, TRUSTED_TABLES
from pollhouse.sources.tables import read_tables, register_views

PREVIEW_ROWS = 20


def preview(
    df: DataFrame, order_cols: list[str], num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `num_rows` rows with their `row_no` and the total count in `table_rows`."""
    first_rows = df.orderBy(*order_cols).limit(num_rows)
    return first_rows.withColumns(
        {
            "row_no": F.row_number().over(Window.orderBy(*order_cols)),
            "table_rows": df.select(F.count("*")).scalar(),
        }
    )


def profile(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts and the top value's frequency for each column."""
    data_types = list(dict.fromkeys(field.dataType for field in df.schema))
    value_cols = [f"value_{i}" for i in range(len(data_types))]

    def build_cell_struct(col_name: str) -> Column:
        # Use one field per data type; casting every value to string is far more expensive.
        col_type = df.schema[col_name].dataType
        values = (
            F.col(col_name) if dtype == col_type else F.lit(None).cast(dtype)
            for dtype in data_types
        )
        position = F.lit(df.columns.index(col_name)).alias("position")
        return F.struct(
            position, *(value.alias(name) for value, name in zip(values, value_cols))
        )

    unpivoted_df = df.select(F.inline(F.array(*map(build_cell_struct, df.columns))))
    value_counts = unpivoted_df.groupBy("position", *value_cols).count()
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").cast("int").alias("position"), F.lit(0).alias("count")
    )
    is_not_null = F.greatest(
        F.lit(False), *(F.col(name).isNotNull() for name in value_cols)
    )
    return (
        union_all([value_counts, zero_counts])
        .groupBy(F.lit(df.columns)[F.col("position")].alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_not_null, 0).otherwise(F.col("count"))).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.max(F.when(is_not_null, F.col("count")).otherwise(0)).alias("top_count"),
        )
    )


def preview_trusted_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the six trusted tables as SQL views and return the first rows of each."""
    register_views(read_tables(spark, data_dir, TRUSTED_TABLES))

    def preview_table(
        name: str, order_cols: list[str], *extra_cols: Column | str
    ) -> DataFrame:
        return preview(spark.table(name), order_cols).select(
            F.lit(name).alias("table_name"),
            "row_no",
            F.col(order_cols[0]).alias("first_id"),
            *extra_cols,
            "table_rows",
        )

    null_name = F.lit(None).cast("string").alias("name")
    dim_previews = (
        preview_table(
            name, [dimension.key], F.col(dimension.column("name")).alias("name")
        )
        for name, dimension in DIMENSIONS.items()
    )
    return union_all(
        [
            preview_table("surveys", RESULT_KEY, "party_id", PERCENT_COL, null_name),
            *dim_previews,
        ]
    )


def profile_trusted_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the trusted tables for nulls, distinct values and skew."""
    tables = read_tables(spark, data_dir, TRUSTED_TABLES)
    tables["surveys"] = spread(tables["surveys"])
    return union_all(
        profile(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
