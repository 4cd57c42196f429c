"""Small DataFrames built from driver-side values: calendars, status records and model coefficients."""

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from raincheck.schemas import Schema, to_ddl


def create_local_dataframe(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame from tuples. Using Arrow makes it a local relation, so no Python worker is started."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def date_range(
    spark: SparkSession, start_date: date, end_date: date, column_name: str
) -> DataFrame:
    """Return one row per date from ``start_date`` to ``end_date`` inclusive, in ``column_name``."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(column_name)
    )
