"""Cluster cities and predict their population from location. Cities with a missing coordinate are excluded."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    log10,
    when,
)

from emberline.cities.gazetteer import COORDINATES
from emberline.functions.vectors import label_score
from emberline.ml import metrics
from emberline.ml.classification import fit_classifier, forest
from emberline.ml.clustering import Clusterer, clustering_quality, fit_kmeans
from emberline.ml.features import numeric_stages
from emberline.ml.regression import fit_regressor, linear
from emberline.ml.selection import best_of, cross_validate
from emberline.ml.splits import held_out_rows, split_random, training_rows
from emberline.operators.aggregates import share_of_total
from emberline.operators.joins import join_scalar
from emberline.operators.ranking import top_n_per_group
from emberline.plans.layout import checkpoint_in_stable_order
from emberline.plans.lineage import checkpoint
from emberline.plans.study import Study
from emberline.sources.constants import create_dataframe

LARGE_POPULATION = 100_000
REGIONS = 6

_KEY = ["line_id"]
_POSITION_FEATURES = [*COORDINATES, "cluster"]


def _is_large() -> Column:
    return col("population") >= LARGE_POPULATION


def _select_geolocated_cities(cities: DataFrame) -> DataFrame:
    return checkpoint_in_stable_order(
        cities.select(*_KEY, *COORDINATES, "population").dropna(), _KEY
    )


def _with_regions(cities: DataFrame, k: int = REGIONS) -> tuple[DataFrame, Clusterer]:
    geolocated = _select_geolocated_cities(cities)
    features = array(*COORDINATES)
    clusterer = fit_kmeans(geolocated, features, k, max_iterations=20)
    return clusterer.assign(geolocated, features), clusterer


def geo_clusters(cities: DataFrame, k: int = REGIONS, top_n: int = 3) -> Study:
    """Cluster cities by location, adding each cluster's centroid, size and a ``top_place`` rank for its largest cities.

    Report: ``quality``. The two broadcast tables have ``k`` and ``k * top_n`` rows.
    """
    clustered, clusterer = _with_regions(cities, k)
    centroids = clustered.groupBy("cluster").agg(
        *(avg(name).alias(f"centre_{name}") for name in COORDINATES),
        count("*").alias("cluster_size"),
    )
    top_cities = top_n_per_group(
        clustered, ["cluster"], [desc("population"), *_KEY], top_n, "top_place"
    )
    result = (
        clustered.join(broadcast(centroids), "cluster")
        .join(broadcast(top_cities.select(*_KEY, "top_place")), _KEY, "left")
        .select(
            *clustered.columns,
            "centre_latitude",
            "centre_longitude",
            "cluster_size",
            "top_place",
        )
    )
    return Study(
        result,
        {"quality": clustering_quality(clustered, COORDINATES)},
        {"regions": clusterer},
    )


def population_regression(cities: DataFrame, ridge_penalty: float = 0.01) -> Study:
    """Predict log population from coordinates and cluster id. Reports: ``coefficients`` and ``held_out_error``."""
    clustered, clusterer = _with_regions(cities)
    dataset = split_random(
        clustered.select(
            *_KEY, *COORDINATES, log10("population").alias("log_population"), "cluster"
        ),
        _KEY,
    )
    model = fit_regressor(
        training_rows(dataset),
        "log_population",
        _KEY,
        _POSITION_FEATURES,
        linear(ridge_penalty),
    )
    predictions = model.predict(dataset)
    reports = {
        "coefficients": model.coefficients(),
        "held_out_error": metrics.regression_metrics(
            held_out_rows(predictions), "log_population", "prediction"
        ),
    }
    return Study(predictions, reports, {"regions": clusterer, "ridge": model})


def large_city_classifier(
    cities: DataFrame, num_trees: int = 50, max_depth: int = 5
) -> Study:
    """Train a random forest to predict whether a city is large from its coordinates and cluster id.

    Reports: ``class_shares``, ``held_out_scores``, ``confusion`` and ``importances``.
    """
    clustered, clusterer = _with_regions(cities)
    dataset = split_random(clustered.withColumn("is_large", _is_large()), _KEY)
    model = fit_classifier(
        training_rows(dataset),
        "is_large",
        _KEY,
        numeric_stages(_POSITION_FEATURES),
        forest(num_trees, max_depth),
    )
    p_large = label_score("probabilities", model.labels, True)
    scored = checkpoint(
        model.with_probabilities(dataset).select(
            *_KEY, "is_large", "held_out", p_large.alias("p_large")
        )
    )
    predictions = scored.withColumn("predicted_large", col("p_large") > 0.5)

    test_predictions = held_out_rows(predictions)
    reports = {
        "class_shares": share_of_total(predictions, ["is_large"], "cities"),
        "held_out_scores": join_scalar(
            metrics.classification_metrics(
                test_predictions, "is_large", "predicted_large"
            ),
            metrics.roc_auc(test_predictions, "is_large", "p_large"),
        ),
        "confusion": metrics.confusion_matrix(
            test_predictions, "is_large", "predicted_large", [False, True]
        ),
        "importances": metrics.feature_importance(model.stages, _POSITION_FEATURES),
    }
    return Study(predictions, reports, {"regions": clusterer, "forest": model})


def tune_large_city_classifier(
    cities: DataFrame,
    tree_counts: Sequence[int] = (10, 30),
    depths: Sequence[int] = (3, 5),
    num_folds: int = 3,
) -> Study:
    """Grid-search random forests on standardised coordinates with cross-validation, then refit and test the best.

    Returns one row per candidate. Ties go to the smaller forest. The ``best`` model includes the scaler and the forest.
    """
    dataset = split_random(
        _select_geolocated_cities(cities).withColumn("is_large", _is_large()), _KEY
    )
    train = training_rows(dataset)
    stages = numeric_stages(COORDINATES, standardised=True)
    param_grid = {
        f"{trees}_trees_{depth}_deep": (trees, depth)
        for trees, depth in sorted(product(tree_counts, depths))
    }
    accuracies = cross_validate(
        train,
        "is_large",
        _KEY,
        stages,
        {name: forest(*params) for name, params in param_grid.items()},
        num_folds,
    )
    best_name = best_of(list(param_grid), accuracies)
    model = fit_classifier(
        train, "is_large", _KEY, stages, forest(*param_grid[best_name])
    )

    cv_results = create_dataframe(
        [
            (*params, accuracies.get(name), name == best_name)
            for name, params in param_grid.items()
        ],
        "trees int, max_depth int, cv_accuracy double, is_best boolean",
    )
    is_correct = (col("predicted") == col("is_large")).cast("double")
    totals = model.predict(dataset).agg(
        count("*").alias("cities"),
        count_if("is_large").alias("large_cities"),
        avg(when(col("held_out"), is_correct)).alias("accuracy"),
    )
    test_accuracy = when(col("is_best"), col("accuracy")).alias("test_accuracy")
    result = join_scalar(cv_results, totals).select(
        "trees",
        "max_depth",
        "cities",
        "large_cities",
        "cv_accuracy",
        "is_best",
        test_accuracy,
    )
    return Study(result, models={"best": model})
