from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from emberline.ml.factorisation import Factors
from emberline.shop import customers, queries, recommendations, sql
from emberline.shop.jobs import convert_export, import_exports
from tests.odd_rows import LARGE_INT, make_event
from tests.support import (
    assert_matches_sql,
    assert_rows,
    brute_force_silhouette,
    create_data_dir,
    get_executed_plan,
    read_report,
    nearest_centroid_agreement,
    sql_to_pandas,
    z_scores,
)

FEATURES = customers.BEHAVIOUR_FEATURES


def test_export_is_converted_to_utc_and_overwrite_is_opt_in(spark, tmp_path):
    source_path = tmp_path / "export.csv"
    output_path = str(tmp_path / "events")
    source_path.write_text(
        "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n"
        f'2024-03-10 02:30:00 UTC,view,{LARGE_INT},,a.b," x, ""y"" \\",1.5,7,s\n'
        "2023-10-01 08:15:02 GMT+02:00,,,,,,,,\n"
    )
    expected = [
        (
            datetime(2024, 3, 10, 2, 30),
            "view",
            LARGE_INT,
            None,
            "a.b",
            ' x, "y" \\',
            1.5,
            7,
            "s",
        ),
        (datetime(2023, 10, 1, 6, 15, 2), *[None] * 8),
    ]
    assert_rows(convert_export(spark, str(source_path), output_path), expected)
    with pytest.raises(AnalysisException):
        convert_export(spark, str(source_path), output_path)
    assert_rows(
        convert_export(spark, str(source_path), output_path, overwrite=True), expected
    )


def test_import_handles_different_column_order_and_timestamp_format(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "user_session,user_id,price,brand,note,category_code,category_id,product_id,event_type,event_time\n"
        "s,7,1.5,,x,,,9,view,2024-03-10 02:30:00\n"
        "s,7,1d,,x,,,9,view,unknown\n"
    )
    events_df = import_exports(spark, str(tmp_path / "in.csv"), str(tmp_path))
    expected = [
        (datetime(2024, 3, 10, 2, 30), 9, 7, 1.5, False),
        (None, 9, 7, None, True),
    ]
    assert_rows(
        events_df.select("event_time", "product_id", "user_id", "price", "malformed"),
        expected,
    )


def test_top_spenders_handles_very_large_prices_and_sums_cents_exactly(spark, tmp_path):
    prices_by_user = {1: [0.1, 0.2], 2: [0.3], 3: [1e27]}
    events = [
        make_event("purchase", 1, user_id, price)
        for user_id in prices_by_user
        for price in prices_by_user[user_id]
    ]
    ranked_rows = queries.top_spenders(
        spark, create_data_dir(tmp_path, shop_events=events)
    ).collect()
    assert ranked_rows == [(1, 3, pytest.approx(1e27)), (2, 1, 0.3), (3, 2, 0.3)]


def test_rfm_rule_segment_boundaries(spark):
    expected = [
        (6, 6, 1000.01, "Champion"),
        (7, 6, 1000.01, "Loyal"),
        (6, 5, 1000.01, "Loyal"),
        (6, 6, 1000.0, "Loyal"),
        (14, 4, 1.0, "Potential"),
        (13, 3, 1.0, "Potential"),
        (29, 1, 1.0, "New"),
        (30, 9, 9999.0, "At Risk"),
    ]
    rfm_df = spark.createDataFrame(
        [row[:3] for row in expected], ["recency", "frequency", "monetary"]
    )
    assert_rows(customers.rfm_rule_segments(rfm_df), expected)


@pytest.mark.parametrize("min_baskets", [1, 2, 4])
def test_association_rules_match_sql_for_overlapping_baskets(
    spark, tmp_path, min_baskets
):
    purchases = np.random.default_rng(0).integers(0, [25, 30], (300, 2)).tolist()
    input_dir = create_data_dir(
        tmp_path,
        shop_events=[
            make_event("purchase", product_id, 1, 1.0, session=str(session_id))
            for product_id, session_id in purchases
        ],
    )
    reference_sql = sql.BOUGHT_TOGETHER.replace(">= 2", f">= {min_baskets}")
    assert_matches_sql(
        queries.bought_together(spark, input_dir, min_baskets), reference_sql, input_dir
    )


def test_large_basket_is_counted_without_generating_all_pairs(spark, tmp_path):
    baskets = {"giant": range(100_000), "small": [5, 7, 7], "single": [5], None: [5, 7]}
    events = [
        make_event("purchase", product_id, 1, 1.0, session=session_id)
        for session_id in baskets
        for product_id in baskets[session_id]
    ]
    rules_df = queries.bought_together(
        spark, create_data_dir(tmp_path, shop_events=events)
    )
    assert_rows(rules_df, [(5, 7, 2, 3, 2, 2 / 3, 2 / 3, 1.0, 1.0)])


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_executed_plan(queries.top_spenders(spark, data_dir))
    assert (
        "ReadSchema: struct<event_type:string,product_id:bigint,price:double,user_id:bigint>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(" in plan


def test_price_rating_upper_bounds_are_inclusive(spark):
    purchases_df = spark.createDataFrame(
        [("purchase", price) for price in (50.0, 200.0, 500.0, 1000.0, 1000.01)],
        ["event_type", "price"],
    )
    assert [
        row.rating for row in recommendations.ratings_from_price(purchases_df).collect()
    ] == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    ("best_high", "expected"), [(False, (3, "Lost")), (True, (12, "Champions"))]
)
def test_rfm_quartile_score_direction(spark, best_high, expected):
    rfm_df = spark.createDataFrame(
        [(n, n, 9 - n, 9.0 - n) for n in range(4)],
        ["user_id", "recency", "frequency", "monetary"],
    )
    best_customer = (
        customers.rfm_quartile_segments(rfm_df, best_high).where("user_id = 0").first()
    )
    assert (best_customer.rfm_score, best_customer.segment) == expected


def test_approximate_median_is_within_rank_error_bound(spark, any_dir):
    prices_by_category = (
        sql_to_pandas(sql.EVENTS_CLEAN, any_dir)
        .fillna({"main_category": "Unknown"})
        .groupby("main_category")
        .price
    )
    medians = queries.price_median_approx(spark, any_dir).collect()
    assert {
        row.main_category: row.event_count for row in medians
    } == prices_by_category.size().to_dict()
    for category, count, median in medians:
        prices = prices_by_category.get_group(category)
        assert median in prices.values
        assert (
            max((prices < median).sum(), (prices > median).sum()) <= 0.501 * count + 1
        )


def test_user_clusters(spark, data_dir, tmp_path):
    users_pdf = sql_to_pandas(sql.USER_METRICS, data_dir).sort_values("user_id")
    clustered_pdf = (
        queries.user_clusters(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("user_id")
    )
    features = clustered_pdf[list(FEATURES)].to_numpy()
    cluster_ids = clustered_pdf.cluster.to_numpy()
    np.testing.assert_allclose(
        features,
        z_scores(users_pdf[list(FEATURES.values())].to_numpy(float)),
        atol=1e-9,
    )
    assert set(cluster_ids) == {0, 1, 2, 3}
    assert nearest_centroid_agreement(features, cluster_ids) >= 0.95
    assert read_report(tmp_path, "quality")[0]["silhouette"] == pytest.approx(
        brute_force_silhouette(features, cluster_ids)
    )
    for profile in read_report(tmp_path, "profile"):
        assert profile["mean_event_count"] == pytest.approx(
            users_pdf.event_count[cluster_ids == profile["cluster"]].mean()
        )
    profiles = [tuple(profile.values()) for profile in read_report(tmp_path, "profile")]
    assert_rows(queries.cluster_profile(spark, data_dir), profiles)


def test_model_queries_can_overwrite_existing_output(spark, odd_dir, tmp_path):
    for query in (queries.user_clusters, queries.price_rating_model):
        first_count, second_count = (
            query(spark, odd_dir, str(tmp_path), overwrite=True).count()
            for _ in range(2)
        )
        assert first_count == second_count > 0


def test_cluster_sweep(spark, data_dir):
    user_count = len(sql_to_pandas(sql.USER_METRICS, data_dir))
    sweep_pdf = queries.cluster_sweep(spark, data_dir).toPandas().sort_values("k")
    assert list(sweep_pdf.k) == list(range(2, 11)) and set(sweep_pdf.users) == {
        user_count
    }
    np.testing.assert_allclose(sweep_pdf.total_ss, len(FEATURES) * (user_count - 1))
    assert (sweep_pdf.cost < sweep_pdf.total_ss).all() and sweep_pdf.silhouette.between(
        -1, 1
    ).all()
    assert (sweep_pdf.cost <= 1.5 * sweep_pdf.cost.cummin()).all()


def load_factor_matrices(spark, output_dir):
    factors = Factors.load(spark, str(output_dir / "models" / "factors"))
    factor_pdfs = [
        df.toPandas().sort_values("id") for df in (factors.users, factors.products)
    ]
    return [
        (pdf.id.to_numpy(), np.stack(pdf.vector).astype(float)) for pdf in factor_pdfs
    ]


def test_price_rating_model(spark, data_dir, tmp_path):
    predictions_pdf = queries.price_rating_model(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    train_pdf = predictions_pdf[~predictions_pdf.held_out]
    test_pdf = predictions_pdf[predictions_pdf.held_out].dropna()
    assert len(predictions_pdf) == sql_to_pandas(sql.KPI_DASHBOARD, data_dir).orders[0]
    assert 0.1 < predictions_pdf.held_out.mean() < 0.3
    assert (
        predictions_pdf.prediction.notna()
        == (
            predictions_pdf.user_id.isin(train_pdf.user_id)
            & predictions_pdf.product_id.isin(train_pdf.product_id)
        )
    ).all()
    assert predictions_pdf.prediction.min() >= 0
    assert (
        np.sqrt(((train_pdf.prediction - train_pdf.rating) ** 2).mean())
        < train_pdf.rating.std()
    )
    assert read_report(tmp_path, "held_out_error")[0]["rmse"] == pytest.approx(
        np.sqrt(((test_pdf.prediction - test_pdf.rating) ** 2).mean())
    )
    assert (
        spark.read.parquet(str(tmp_path / "tables" / "offers")).count()
        == 10 * train_pdf.user_id.nunique()
    )


def test_recommended_products_have_top_scores_and_beat_popularity_baseline(
    spark, data_dir, tmp_path
):
    recs_pdf = (
        queries.recommend_products(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values(["user_id", "place"])
    )
    ratings_pdf = sql_to_pandas(sql.ACTION_RATINGS, data_dir)
    (user_ids, user_factors), (_, product_factors) = load_factor_matrices(
        spark, tmp_path
    )
    assert set(user_ids) == set(ratings_pdf.user_id)
    np.testing.assert_allclose(
        recs_pdf.score.to_numpy().reshape(-1, 10),
        -np.sort(-user_factors @ product_factors.T)[:, :10],
        atol=1e-9,
    )
    assert not recs_pdf.duplicated(["user_id", "product_id"]).any()
    assert (
        len(recs_pdf.merge(ratings_pdf))
        > ratings_pdf.product_id.value_counts().head(10).sum()
    )
    assert read_report(tmp_path, "held_out_error")[0]["rmse"] > 0


def test_recommended_users_beat_random_baseline(spark, data_dir, tmp_path):
    recs_pdf = queries.recommend_users(spark, data_dir, str(tmp_path)).toPandas()
    ratings_pdf = sql_to_pandas(sql.ACTION_RATINGS, data_dir)
    user_count = ratings_pdf.user_id.nunique()
    product_count = ratings_pdf.product_id.nunique()
    assert len(recs_pdf) == 10 * product_count
    assert len(recs_pdf.merge(ratings_pdf)) >= 2 * 10 * len(ratings_pdf) / user_count
    assert read_report(tmp_path, "coverage") == [
        {"users": user_count, "products": product_count}
    ]


def test_top_spender_recommendations(spark, any_dir):
    recs_pdf = (
        queries.top_spender_offers(spark, any_dir)
        .toPandas()
        .sort_values(["user_id", "place"])
    )
    events_pdf = sql_to_pandas(sql.EVENTS_CLEAN, any_dir)[
        ["product_id", "brand", "category_code", "price"]
    ]
    assert_rows(
        recs_pdf[["user_id", "spend"]].drop_duplicates().values,
        sql_to_pandas(sql.TOP_SPENDERS, any_dir).values[:, 1:],
    )
    assert len(recs_pdf) == 5 * min(5, events_pdf.product_id.nunique())
    assert len(
        recs_pdf.merge(
            events_pdf.fillna("Unknown").replace("", "Unknown").drop_duplicates()
        )
    ) == len(recs_pdf)
    assert (recs_pdf.groupby("user_id").score.diff().dropna() <= 0).all()
