import numpy as np
import pytest

from emberline.cities import gazetteer, models, queries, sql
from emberline.cities.jobs import load_gazetteer
from emberline.ml.classification import Classifier
from emberline.sources.tables import read_table
from tests.support import (
    assert_rows,
    brute_force_auc,
    create_data_dir,
    read_report,
    nearest_centroid_agreement,
    sql_to_pandas,
)


@pytest.fixture(scope="module")
def located(data_dir):
    return (
        sql_to_pandas(sql.GEO_DEDUP, data_dir)
        .dropna(subset=["latitude", "longitude"])
        .set_index("line_id")
        .sort_index()
    )


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1"])
def test_text_files_are_decoded_and_numbered_in_order(spark, tmp_path, encoding):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("Country,b,c,d,e,f,g\n", encoding)
    (tmp_path / "in" / "b.txt").write_text(
        "short\nfr,nimes,Nîmes,A9,148000,43.8,4.4\n", encoding
    )
    lines = load_gazetteer(
        spark, str(tmp_path / "in"), str(tmp_path), encoding=encoding
    )
    assert_rows(
        lines.select("line_id", "verdict", "accent_city"),
        [(0, "header", None), (1, "short", None), (2, "valid", "Nîmes")],
    )
    assert {
        row["verdict"]: row["lines"] for row in read_report(tmp_path, "verdicts")
    } == {"header": 1, "short": 1, "valid": 1}


def test_geo_dedup_is_idempotent(spark, any_dir):
    deduped_df = gazetteer.geo_dedup(
        gazetteer.valid_cities(read_table(spark, any_dir, "city_lines"))
    )
    assert_rows(gazetteer.geo_dedup(deduped_df), deduped_df.collect())


def test_geo_dedup_reports_row_counts_before_and_after(spark, any_dir, tmp_path):
    rows_before = gazetteer.valid_cities(
        read_table(spark, any_dir, "city_lines")
    ).count()
    rows_after = queries.geo_dedup(spark, any_dir, str(tmp_path)).count()
    expected = {
        "rows_before": rows_before,
        "rows_after": rows_after,
        "rows_removed": rows_before - rows_after,
    }
    assert read_report(tmp_path, "city_counts") == [expected]


def test_geo_clusters(spark, data_dir, located):
    cities = (
        queries.geo_clusters(spark, data_dir)
        .toPandas()
        .sort_values(["population", "line_id"], ascending=[False, True])
    )
    clusters = cities.groupby("cluster")
    assert sorted(cities.line_id) == list(located.index) and clusters.ngroups == 6
    np.testing.assert_allclose(
        cities[["centre_latitude", "centre_longitude"]],
        clusters[["latitude", "longitude"]].transform("mean"),
    )
    assert (cities.cluster_size == clusters.line_id.transform("size")).all()
    np.testing.assert_array_equal(
        cities.top_place, (clusters.cumcount() + 1).where(lambda rank: rank <= 3)
    )
    assert (
        nearest_centroid_agreement(
            cities[["latitude", "longitude"]].to_numpy(), cities.cluster.to_numpy()
        )
        >= 0.95
    )


def test_quoted_lines_are_parsed_or_rejected_with_reason(spark):
    cases = [
        ('fr,a,"Ay, ""Old"" Town",A,500,1.05,-1.05', "kept", 'Ay, "Old" Town'),
        ("fr,b,Same cell,A,499,1.149,-1.149", "merged", None),
        ("fr,c,Next cell,A,9,1.15,-1.1", "kept", "Next cell"),
        ("fr,d,Later tie,A,9,1.2,-1.1", "merged", None),
        ('"","","""",A,"7",90,-180,extra', "kept", '"'),
        ('fr,e,"Open,A,5,1,1', "bad_quotes", None),
        ('fr,e,In"side,A,5,1,1', "bad_quotes", None),
        ('fr,e,"Closed" early,A,5,1,1', "bad_quotes", None),
        ('fr,"e,E",A,5,1,1', "short", None),
        ('"Country",b,c,d,e,f,g', "header", None),
        ("fr,e,E,A,0,1,1", "bad_population", None),
        ("fr,e,E,A,5,,1", "no_coordinates", None),
        ("fr,e,E,A,5,90.01,1", "out_of_range", None),
    ]
    lines = spark.createDataFrame(
        [(line_id, case[0]) for line_id, case in enumerate(cases)], ["line_id", "line"]
    )
    validated_df = gazetteer.validate_city_locations(lines).select(
        "line_id", "verdict", "accent_city"
    )
    assert_rows(
        validated_df, [(line_id, *case[1:]) for line_id, case in enumerate(cases)]
    )


def test_synthetic_clusters_are_recovered_despite_quoted_commas(spark, tmp_path):
    centroids = [
        (latitude, longitude) for latitude in (-40, 40) for longitude in (-120, 0, 120)
    ]
    points = np.random.default_rng(0).normal(centroids * 50, 3)
    lines = [
        (n, f'xx,c,"Town, {n}",R,{10**6 + n},{lat:.3f},{lon:.3f}')
        for n, (lat, lon) in enumerate(points)
    ]
    base_dir = create_data_dir(
        tmp_path, city_lines=[*lines, (-1, "xx,c,Far,R,5,5000000,3")]
    )
    valid_cities = (
        queries.csv_to_regions(spark, base_dir, base_dir)
        .where("verdict = 'kept'")
        .toPandas()
    )
    assert (
        len(set(zip(valid_cities.line_id % 6, valid_cities.cluster)))
        == valid_cities.cluster.nunique()
        == 6
    )
    assert {row["verdict"]: row["lines"] for row in read_report(tmp_path, "verdicts")}[
        "out_of_range"
    ] == 1
    assert read_report(tmp_path, "quality")[0]["silhouette"] > 0.9
    assert models.population_regression(
        spark.read.parquet(f"{base_dir}/tables/cities")
    ).rows.count() == len(valid_cities)


def test_generated_gazetteer_clusters_are_balanced_and_compact(spark, data_dir):
    cities = (
        queries.csv_to_regions(spark, data_dir).where("verdict = 'kept'").toPandas()
    )
    points = cities[["latitude", "longitude"]].values
    centroids = cities[["centre_latitude", "centre_longitude"]].values
    assert cities.cluster_size.max() <= len(cities) / 2
    assert ((points - centroids) ** 2).sum() < 0.15 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_ridge_is_close_to_least_squares(spark, data_dir, tmp_path):
    cities = (
        queries.population_regression(spark, data_dir, str(tmp_path))
        .toPandas()
        .assign(intercept=1.0)
    )
    weights = {
        row["term"]: row["coefficient"] for row in read_report(tmp_path, "coefficients")
    }
    np.testing.assert_allclose(
        cities.prediction, cities[list(weights)] @ list(weights.values())
    )
    train = cities[~cities.held_out]
    ols_rmse = np.sqrt(
        np.linalg.lstsq(train[list(weights)], train.log_population)[1][0] / len(train)
    )
    assert (
        np.sqrt(((train.prediction - train.log_population) ** 2).mean())
        <= 1.01 * ols_rmse + 0.01
    )
    assert read_report(tmp_path, "held_out_error")[0]["n"] == cities.held_out.sum()


def test_large_city_classifier_beats_baseline_on_test_set(
    spark, data_dir, located, tmp_path
):
    cities = (
        queries.large_classifier(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("line_id")
        .sort_index()
    )
    test = cities[cities.held_out]
    accuracy = (test.predicted_large == test.is_large).mean()
    auc = brute_force_auc(test.is_large, test.p_large)
    assert (cities.is_large == (located.population >= 100_000)).all()
    assert accuracy > test.is_large.value_counts(normalize=True).max() and auc >= 0.8
    (scores,) = read_report(tmp_path, "held_out_scores")
    assert (scores["accuracy"], scores["roc_auc"]) == pytest.approx((accuracy, auc))
    assert len(read_report(tmp_path, "confusion")) == 4
    assert sum(
        row["importance"] for row in read_report(tmp_path, "importances")
    ) == pytest.approx(1)


def test_classifier_handles_single_class(spark, odd_dir):
    assert {
        (row.p_large, row.predicted_large)
        for row in queries.large_classifier(spark, odd_dir).collect()
    } == {(0.0, False)}


def test_tuning_flags_and_saves_best_model(spark, data_dir, located, tmp_path):
    grid = (
        queries.tuned_classifier(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values(["trees", "max_depth"], ignore_index=True)
    )
    is_large = located.population >= 100_000
    assert grid[["trees", "max_depth"]].values.tolist() == [
        [10, 3],
        [10, 5],
        [30, 3],
        [30, 5],
    ]
    assert (set(grid.cities), set(grid.large_cities)) == (
        {len(located)},
        {is_large.sum()},
    )
    assert (
        list(grid.index[grid.is_best])
        == list(grid.test_accuracy.dropna().index)
        == [grid.cv_accuracy.idxmax()]
    )
    assert grid.cv_accuracy.max() > is_large.value_counts(normalize=True).max()
    model = Classifier.load(spark, str(tmp_path / "models" / "best"))
    predicted = (
        model.predict(spark.createDataFrame(located[["latitude", "longitude"]]))
        .toPandas()
        .predicted
    )
    assert (predicted.to_numpy() == is_large).mean() > is_large.value_counts(
        normalize=True
    ).max()
