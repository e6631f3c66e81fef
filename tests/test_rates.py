import numpy as np
import pytest

from emberline.rates import queries, sql
from emberline.rates.jobs import load_areas
from emberline.rates.summaries import query_areas
from tests.support import (
    assert_rows,
    brute_force_silhouette,
    create_data_dir,
    read_report,
    nearest_centroid_agreement,
    sql_to_pandas,
    z_scores,
)


def test_csv_with_long_column_names_is_loaded_and_can_be_queried(spark, tmp_path):
    rate_columns = [
        f"Rate_{sex}_Per100k_{year}"
        for year in (2021, 2020, 2019)
        for sex in ("BothSexes", "Male", "Female")
    ]
    rows = ['"Isle, ""A""",20,30,0,,,,19.5,,'] * 2 + ["B,5,,1,,,,,,"]
    (tmp_path / "in.csv").write_text(
        "\n".join([",".join(["country", *rate_columns]), *rows])
    )
    areas_df = load_areas(spark, str(tmp_path / "in.csv"), str(tmp_path))
    assert_rows(
        areas_df,
        [
            (
                'Isle, "A"',
                20.0,
                30.0,
                0.0,
                None,
                19.5,
                30.0,
                None,
                0.5,
                "Très élevé",
                "Hausse",
            )
        ],
    )
    assert read_report(tmp_path, "repeats")[0]["rows_removed"] == 1
    assert {"column_name": "male", "null_count": 1} in read_report(tmp_path, "nulls")
    assert_rows(
        query_areas(areas_df, "SELECT trend FROM areas WHERE rate >= 20"), [("Hausse",)]
    )


def test_cluster_assignments_and_silhouette_score(spark, any_dir):
    areas_pdf = (
        sql_to_pandas(sql.CLEAN_ENRICH, any_dir)
        .sort_values("country")
        .eval("gap = male - female")
    )
    clustered_pdf = queries.clusters(spark, any_dir).toPandas().sort_values("country")
    features = clustered_pdf[["z_rate", "z_male", "z_female", "z_gap"]].to_numpy()
    cluster_ids = clustered_pdf.cluster.to_numpy()
    np.testing.assert_allclose(
        features,
        z_scores(areas_pdf[["rate", "male", "female", "gap"]].to_numpy()),
        atol=1e-9,
    )
    assert (
        set(cluster_ids) == {0, 1, 2, 3}
        and nearest_centroid_agreement(features, cluster_ids) >= 0.95
    )
    np.testing.assert_allclose(
        clustered_pdf.silhouette, brute_force_silhouette(features, cluster_ids)
    )


def test_linear_model_matches_least_squares_with_collinear_features(
    spark, any_dir, tmp_path
):
    predictions_pdf = (
        queries.linear_fit(spark, any_dir, str(tmp_path)).toPandas().assign(one=1.0)
    )
    train_pdf = predictions_pdf[~predictions_pdf.held_out]
    feature_columns = ["male", "female", "one"]
    np.testing.assert_allclose(
        predictions_pdf.prediction,
        predictions_pdf[feature_columns]
        @ np.linalg.lstsq(train_pdf[feature_columns], train_pdf.rate)[0],
        atol=1e-3,
    )
    assert {
        row["held_out"]: row["n"] for row in read_report(tmp_path, "errors")
    } == predictions_pdf.held_out.value_counts().to_dict()


def test_risk_level_is_predicted_on_held_out_areas(spark, data_dir, tmp_path):
    predictions_pdf = queries.level_classifier(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    expected_pdf = sql_to_pandas(sql.CLEAN_ENRICH, data_dir).dropna(
        subset=["rate_2020", "rate_2019"]
    )
    assert_rows(
        predictions_pdf[["country", "risk_level"]].values,
        expected_pdf[["country", "risk_level"]].values,
    )
    accuracy = (
        predictions_pdf[predictions_pdf.held_out]
        .eval("predicted_level == risk_level")
        .mean()
    )
    assert accuracy >= 0.85
    assert read_report(tmp_path, "held_out_scores")[0]["accuracy"] == pytest.approx(
        accuracy
    )
    assert {row["feature"] for row in read_report(tmp_path, "importances")} == {
        "rate_2020",
        "rate_2019",
        "male",
        "female",
        "gap",
    }
    importances = [tuple(row.values()) for row in read_report(tmp_path, "importances")]
    assert_rows(queries.level_importances(spark, data_dir), importances)


def test_level_summary_handles_very_large_rates(spark, tmp_path):
    areas = [
        ("A", 1e19, 3e19, 1e19),
        ("B", 3e19, 1.0, 1.0),
        ("C", 1.0, 0.3, 0.1),
        ("D", 1.01, 0.11, 0.1),
    ]
    summary_df = queries.level_summary(
        spark, create_data_dir(tmp_path, area_rates=areas)
    )
    assert_rows(
        summary_df,
        [
            ("Très élevé", 2, 2e19, 1e19, 3e19, 1e19),
            ("Faible", 2, 1.01, 1.0, 1.01, 0.11),
        ],
    )
