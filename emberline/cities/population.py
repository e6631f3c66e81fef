"""Population statistics before and after spatial deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    stddev_pop,
    struct,
)

from emberline.cities.gazetteer import NAME_FIELDS, geo_dedup
from emberline.functions.columns import map_values
from emberline.functions.numbers import order_of_magnitude
from emberline.operators.aggregates import pivot_counts
from emberline.operators.ranking import top_n_per_group
from emberline.plans.lineage import checkpoint

# Number of largest cities to report per stage.
TOP_N_BY_STAGE = {"valid": 10, "deduplicated": 20}


def _union_dedup_stages(cities: DataFrame) -> DataFrame:
    cities = checkpoint(cities.drop(*NAME_FIELDS))
    before, after = (
        df.select(lit(stage).alias("stage"), "line_id", "population")
        for stage, df in (("valid", cities), ("deduplicated", geo_dedup(cities)))
    )
    return before.union(after)


def population_report(cities: DataFrame) -> DataFrame:
    """Return the count, min, max, sum, mean, population standard deviation and ``largest`` cities' line ids per stage."""
    stages = _union_dedup_stages(cities)
    aggregations = {
        "min": F.min,
        "max": F.max,
        "total": F.sum,
        "mean": avg,
        "stddev": stddev_pop,
    }
    stats = stages.groupBy("stage").agg(
        count("*").alias("cities"),
        *(
            agg_func("population").alias(f"{name}_population")
            for name, agg_func in aggregations.items()
        ),
    )
    ranked = top_n_per_group(
        stages, ["stage"], [desc("population"), "line_id"], max(TOP_N_BY_STAGE.values())
    )
    ordered_ids = sort_array(collect_list(struct("place", "line_id")))["line_id"].cast(
        "array<string>"
    )
    top_cities = ranked.filter(col("place") <= map_values("stage", TOP_N_BY_STAGE))
    return stats.join(
        top_cities.groupBy("stage").agg(array_join(ordered_ids, ",").alias("largest")),
        "stage",
    )


def size_histogram(cities: DataFrame) -> DataFrame:
    """Count cities by order of magnitude of population, before and after deduplication."""
    by_size_class = _union_dedup_stages(cities).groupBy(
        order_of_magnitude("population").alias("size_class")
    )
    return by_size_class.agg(
        *pivot_counts("stage", {"valid_cities": "valid", "kept_cities": "deduplicated"})
    )
