"""A data lake of Snappy-compressed Parquet datasets partitioned by ``year=/month=/day=``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, make_date, xxhash64
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from emberline.functions.columns import ColumnOrName
from emberline.functions.times import date_partition_path, date_parts, utc_wall_clock
from emberline.operators.rows import conformed_columns
from emberline.sources.constants import create_dataframe
from emberline.sources.folders import Folder

DATE_PARTITION_COLUMNS = ("year", "month", "day")
RECORD_NO = "record_no"


@dataclass(frozen=True)
class Dataset:
    """A data lake directory whose files all share one schema."""

    name: str
    schema: StructType

    def append(
        self, df: DataFrame, root: str, date_col: ColumnOrName | None = None
    ) -> None:
        """Append a batch, partitioned by ``date_col`` or, by default, the current UTC date.

        The rebalance hint coalesces a small partition into one file and splits a large one across tasks.
        """
        rebalanced = self._dated(df, date_col).hint(
            "rebalance", *DATE_PARTITION_COLUMNS
        )
        rebalanced.write.partitionBy(*DATE_PARTITION_COLUMNS).parquet(
            f"{root}/{self.name}", mode="append", compression="snappy"
        )

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the dataset with integer ``year``, ``month`` and ``day`` columns, which support partition pruning.

        ``record_no`` is a hash of the file path and row index that distinguishes exact duplicates.
        """
        schema = StructType(
            [
                *self.schema,
                *(StructField(name, IntegerType()) for name in DATE_PARTITION_COLUMNS),
            ]
        )
        if (
            Folder(spark, root).exists()
            and not Folder(spark, f"{root}/{self.name}").exists()
        ):
            return create_dataframe([], schema.add(RECORD_NO, LongType()))
        records = spark.read.schema(schema).parquet(f"{root}/{self.name}")
        return records.withColumn(
            RECORD_NO, xxhash64("_metadata.file_path", "_metadata.row_index")
        )

    def _dated(self, df: DataFrame, date_col: ColumnOrName | None) -> DataFrame:
        parts = date_parts(
            utc_wall_clock(current_timestamp()) if date_col is None else date_col
        )
        return df.select(
            *conformed_columns(df, self.schema),
            *(part.alias(name) for name, part in parts.items()),
        )


def get_partition_folder() -> Column:
    """Return the date partition path that a record was read from."""
    return date_partition_path(make_date(*DATE_PARTITION_COLUMNS))
