"""Summaries and rankings of enriched areas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    stddev_pop,
    stddev_samp,
)

from emberline.functions.columns import explode_structs, record
from emberline.operators.aggregates import correlation, exact_medians
from emberline.operators.ranking import top_n_per_group
from emberline.plans.lineage import checkpoint
from emberline.rates.areas import decimal_difference

AREAS_VIEW = "areas"

# Means use exact decimal arithmetic, falling back to doubles for a risk level if a rate overflows the decimal type.
_LEVEL_SUMMARY_SQL = f"""
WITH exact AS (
    SELECT *, try_cast(rate AS DECIMAL(30, 12)) AS exact_rate,
           try_cast(male AS DECIMAL(30, 12)) - try_cast(female AS DECIMAL(30, 12)) AS exact_gap
    FROM {AREAS_VIEW})
SELECT risk_level,
       count(*) AS areas,
       if(count(exact_rate) = count(*), round(avg(exact_rate), 2)::DOUBLE, round(avg(rate), 2)) AS mean_rate,
       round(min(rate), 2) AS min_rate,
       round(max(rate), 2) AS max_rate,
       if(count(exact_gap) = count(*), round(avg(exact_gap), 2)::DOUBLE, round(avg(male - female), 2)) AS mean_gap
FROM exact
GROUP BY risk_level
"""


def query_areas(areas: DataFrame, query: str) -> DataFrame:
    """Register the DataFrame as the temporary view ``areas`` and run the given SQL query."""
    areas.createOrReplaceTempView(AREAS_VIEW)
    return areas.sparkSession.sql(query)


def level_summary(areas: DataFrame) -> DataFrame:
    """Return the area count, rate statistics and mean gender gap per risk level."""
    return query_areas(areas, _LEVEL_SUMMARY_SQL)


def rankings(
    areas: DataFrame, highest_limit: int = 15, default_limit: int = 10
) -> DataFrame:
    """Compute five rankings in one pass: highest and lowest rate, largest gap, and largest increase and decrease."""

    def build_ranking_struct(
        name: str, metric: Column, descending: bool, limit: int = default_limit
    ) -> Column:
        return record(
            board=lit(name),
            metric=metric,
            order=-metric if descending else metric,
            places=lit(limit),
        )

    rate = F.round("rate", 2)
    rate_change = col("rate_change")
    ranking_structs = [
        build_ranking_struct("highest", rate, descending=True, limit=highest_limit),
        build_ranking_struct("lowest", rate, descending=False),
        build_ranking_struct("gap", col("gender_gap"), descending=True),
        build_ranking_struct("rise", rate_change, descending=True),
        build_ranking_struct("fall", rate_change, descending=False),
    ]
    exploded_df = areas.select("country", explode_structs(ranking_structs)).filter(
        col("metric").isNotNull()
    )
    ranked_df = top_n_per_group(
        exploded_df, ["board"], ["order", "country"], max(highest_limit, default_limit)
    )
    return ranked_df.filter(col("place") <= col("places")).select(
        "board", "place", "country", "metric"
    )


def distribution(areas: DataFrame) -> DataFrame:
    """Compute descriptive statistics for the overall, male and female rates and the gender gap.

    Includes the mean, min, max, standard deviations, exact median and correlation with the male rate.
    """
    measures = checkpoint(
        areas.select(
            "rate", "male", "female", decimal_difference("male", "female").alias("gap")
        )
    )
    stat_structs = [
        record(
            measure=lit(name),
            areas=count(name),
            mean_value=avg(name),
            min_value=F.min(name),
            max_value=F.max(name),
            stddev_sample=stddev_samp(name),
            stddev_population=stddev_pop(name),
            corr_with_male=correlation(name, "male"),
        )
        for name in measures.columns
    ]
    stats = measures.agg(array(*stat_structs).alias("measures")).select(
        inline("measures")
    )
    medians = exact_medians(measures, {name: name for name in measures.columns})
    return stats.join(medians, "measure", "left").select(
        *stats.columns[:-1], "median_value", "corr_with_male"
    )
