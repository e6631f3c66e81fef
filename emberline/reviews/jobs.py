"""File import and export jobs for reviews."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if

from emberline.operators.aggregates import correlation
from emberline.plans.concurrency import run_concurrently
from emberline.plans.lineage import checkpoint, materialise_as_parquet
from emberline.reviews.cleaning import clean_reviews, load_quality
from emberline.reviews.rankings import top_authors, top_products
from emberline.reviews.suspicion import suspicion_reason
from emberline.reviews.tone import review_polarity
from emberline.sources.exports import CORRUPT_RECORD, import_csv, scan_csv
from emberline.sources.sinks import write_csv, write_json, write_parquet

CSV_SCHEMA = "review_id bigint, product_id string, user_id string, score int, review_time bigint, summary string, text string"
# Map alternative CSV header names to schema column names.
CSV_ALIASES = {"Id": "review_id", "Time": "review_time"}


def load_export(
    spark: SparkSession,
    source: str,
    output: str,
    overwrite: bool = False,
    single_line: bool = False,
) -> DataFrame:
    """Convert a review CSV to Parquet, keeping malformed records and their raw text; return data quality metrics."""
    records = scan_csv(
        spark, source, CSV_SCHEMA, CSV_ALIASES, single_line=single_line
    ).rows
    return load_quality(write_parquet(records, output, overwrite))


def import_exports(
    spark: SparkSession,
    source: str,
    output: str,
    overwrite: bool = False,
    single_line: bool = False,
) -> DataFrame:
    """Import review CSV files with any column order into ``output/records``, flagging ``corrupt`` records.

    Reports: ``record_counts`` and ``incomplete_files`` (files whose header is missing a column).
    """
    csv_scan = scan_csv(spark, source, CSV_SCHEMA, CSV_ALIASES, single_line=single_line)
    return import_csv(csv_scan, output, "corrupt", overwrite).drop(CORRUPT_RECORD)


def export_report(
    raw_reviews: DataFrame, lexicon: DataFrame, output: str, overwrite: bool = False
) -> DataFrame:
    """Clean the reviews once, run the full analysis and return a one-row summary.

    Writes the summary (JSON) and the top products, top authors and all suspicious reviews (CSV) to ``output``.
    """
    reviews = materialise_as_parquet(
        clean_reviews(raw_reviews).withColumn("reason", suspicion_reason()), "reviews"
    )
    is_suspicious = col("reason") != ""
    correlation_df = review_polarity(reviews, lexicon).agg(
        F.round(correlation("score", "polarity"), 3)
    )
    stats = reviews.agg(
        count("*").alias("review_count"),
        count_distinct("product_id").alias("products"),
        count_distinct("user_id").alias("users"),
        avg("score").alias("mean_score"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
        count_if(is_suspicious).alias("suspicious"),
    )
    summary = checkpoint(stats.withColumn("correlation", correlation_df.scalar()))
    csv_reports = {
        "top_products": top_products(reviews),
        "top_authors": top_authors(reviews),
        "suspicious": reviews.filter(is_suspicious).drop("review_date", "text_length"),
    }
    csv_writers = [
        partial(write_csv, df, f"{output}/{name}", overwrite)
        for name, df in csv_reports.items()
    ]
    run_concurrently(
        raw_reviews.sparkSession,
        [partial(write_json, summary, f"{output}/summary", overwrite), *csv_writers],
    )
    return summary
