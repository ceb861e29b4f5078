"""Basic column profiling for tables with an inferred schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, NumericType


def _classify_data_type(data_type: DataType) -> str:
    is_integral_decimal = isinstance(data_type, DecimalType) and data_type.scale == 0
    if isinstance(data_type, IntegralType) or is_integral_decimal:
        return "integer"
    return "fractional" if isinstance(data_type, NumericType) else "text"


def _column_total(values: Column, kind: str) -> Column:
    if kind == "text":
        return F.lit(None)
    return F.sum(values.cast("decimal(38,0)") if kind == "integer" else values)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute `kind`, non-null count (`filled`) and `total` for each `column_name` in one pass."""
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    profiles = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(_classify_data_type(field.dataType)).alias("kind"),
            F.count(name).alias("filled"),
            _column_total(F.col(name), _classify_data_type(field.dataType))
            .cast("double")
            .alias("total"),
        )
        for name, field in zip(renamed_df.columns, df.schema)
    )
    return renamed_df.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )
