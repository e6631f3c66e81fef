"""Review queries over the ``food_reviews`` and ``word_lexicon`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators.aggregates import row_count_summary
from emberline.operators.rows import sample_rows
from emberline.plans.lineage import new_scratch_path, materialise_as_parquet
from emberline.plans.study import Study
from emberline.reviews import rankings, suspicion, tone
from emberline.reviews.jobs import export_report
from emberline.sources.tables import read_table


def whole_text_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Export the review summary, rankings and all suspicious reviews, and return the summary."""
    raw_reviews, lexicon = (
        read_table(spark, data_dir, name) for name in ("food_reviews", "word_lexicon")
    )
    return export_report(
        raw_reviews,
        lexicon,
        output or new_scratch_path(spark, "review-report"),
        overwrite,
    )
