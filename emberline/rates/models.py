"""Clustering, regression and classification models for enriched areas."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from emberline.ml import metrics
from emberline.ml.classification import fit_classifier, forest
from emberline.ml.clustering import cluster_profile, clustering_quality, fit_kmeans
from emberline.ml.features import numeric_stages, standardise
from emberline.ml.regression import fit_regressor, linear
from emberline.ml.splits import held_out_rows, split_random, training_rows
from emberline.plans.layout import checkpoint_in_stable_order
from emberline.plans.lineage import checkpoint
from emberline.plans.study import Study
from emberline.rates.areas import decimal_difference

_KEY = ["country"]


def _with_gap(areas: DataFrame, *columns: str) -> DataFrame:
    return areas.select(
        *_KEY,
        *columns,
        "male",
        "female",
        decimal_difference("male", "female").alias("gap"),
    )


def cluster_areas(areas: DataFrame, k: int = 4) -> Study:
    """Run k-means on the standardised rates and gender gap, adding the overall ``silhouette`` score to every row.

    Report: ``profile``, the size, mean rate and mean gap of each cluster.
    """
    features = {f"z_{name}": name for name in ("rate", "male", "female", "gap")}
    features_df = checkpoint_in_stable_order(
        standardise(_with_gap(areas, "rate"), features), _KEY
    )
    feature_array = array(*features)
    model = fit_kmeans(features_df, feature_array, k)
    clustered_df = model.assign(features_df, feature_array)
    silhouette = (
        clustering_quality(clustered_df, list(features)).select("silhouette").scalar()
    )
    result_df = clustered_df.select(
        *_KEY, *features, "cluster", silhouette.alias("silhouette")
    )
    return Study(
        result_df,
        {"profile": cluster_profile(clustered_df, ["rate", "gap"])},
        {"centres": model},
    )


def fit_linear_model(areas: DataFrame) -> Study:
    """Fit a least-squares regression of the overall rate on the male rate, female rate and gender gap.

    The features are collinear, so the predictions are well defined but the ``coefficients`` are not unique.
    The ``errors`` report covers both the training and held-out sets.
    """
    split_df = checkpoint(split_random(_with_gap(areas, "rate"), _KEY))
    model = fit_regressor(
        training_rows(split_df), "rate", _KEY, ["male", "female", "gap"], linear()
    )
    predictions = model.predict(split_df).drop("gap")
    reports = {
        "coefficients": model.coefficients(),
        "errors": metrics.regression_metrics(
            predictions, "rate", "prediction", by=["held_out"]
        ),
    }
    return Study(predictions, reports, {"linear": model})


def fit_level_classifier(
    areas: DataFrame, num_trees: int = 50, max_depth: int = 5
) -> Study:
    """Fit a random forest that predicts risk level from historical and per-sex rates, dropping incomplete rows.

    Reports: ``held_out_scores`` and ``importances``.
    """
    features = ["rate_2020", "rate_2019", "male", "female", "gap"]
    split_df = checkpoint(
        split_random(
            _with_gap(areas, "risk_level", "rate_2020", "rate_2019").dropna(), _KEY
        )
    )
    model = fit_classifier(
        training_rows(split_df),
        "risk_level",
        _KEY,
        numeric_stages(features),
        forest(num_trees, max_depth),
    )
    predictions = model.predict(split_df, "predicted_level").drop(*features)
    reports = {
        "held_out_scores": metrics.classification_metrics(
            held_out_rows(predictions), "risk_level", "predicted_level"
        ),
        "importances": metrics.feature_importance(model.stages, features),
    }
    return Study(predictions, reports, {"forest": model})
