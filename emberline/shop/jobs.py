"""File ingestion jobs for shop clickstream data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from emberline.sources.exports import CORRUPT_RECORD, import_csv, scan_csv
from emberline.sources.sinks import write_parquet
from emberline.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)


def convert_export(
    spark: SparkSession, source: str, output: str, overwrite: bool = False
) -> DataFrame:
    """Convert the clickstream CSV export to Parquet so that downstream jobs do not have to parse it again.

    Logs the number of malformed records and keeps their raw text in ``_corrupt_record`` in the Parquet output.
    """
    parquet_df = write_parquet(
        scan_csv(spark, source, SCHEMAS["shop_events"], single_line=True).rows,
        output,
        overwrite,
    )
    if malformed_count := parquet_df.dropna(subset=CORRUPT_RECORD).count():
        logger.warning("%d records of %s are malformed", malformed_count, source)
    return parquet_df.drop(CORRUPT_RECORD)


def import_exports(
    spark: SparkSession, source: str, output: str, overwrite: bool = False
) -> DataFrame:
    """Import clickstream CSV files with any column order into ``output/records``, flagging ``malformed`` records.

    Timestamps without a time zone are parsed as UTC.
    Reports: ``record_counts`` and ``incomplete_files`` (files whose header is missing a column).
    """
    csv_scan = scan_csv(spark, source, SCHEMAS["shop_events"], single_line=True)
    return import_csv(csv_scan, output, "malformed", overwrite).drop(CORRUPT_RECORD)
