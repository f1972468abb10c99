"""Tests for model performance against holdout baselines, data leakage and persistence."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    write_data_folder,
    create_df,
    message,
    run_sql,
)
from tillstream import schemas, sql_specs
from tillstream.models import (
    anomalies,
    forecast,
    payment,
    recommendations,
    returning,
    segments,
)
from tillstream.operators.sales import mall_days
from tillstream.sources.tables import read_table


def read_quality_metrics(output_dir) -> pd.Series:
    (version_dir,) = (output_dir / "quality").glob("version=*")
    return pd.read_parquet(version_dir).iloc[0]


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, sample_tables, tmp_path
):
    result_df = segments.shopper_segments(spark, sample_tables, str(tmp_path))
    rfm_scores = run_sql(sql_specs.build_statement("shopper_rfm_scores"), sample_tables)
    assert_same_rows(
        result_df.select(result_df.columns[:3]), rfm_scores.select([0, 1, 2])
    )

    shoppers = result_df.toArrow().to_pandas()
    log_features = np.log1p(shoppers[list(segments.FEATURES)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    centroids = scaled_features.groupby(shoppers.segment).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert sorted(set(shoppers.segment)) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == shoppers.segment).mean() >= 0.9
    assert (
        squared_distances[shoppers.index, shoppers.segment].sum()
        <= 0.4 * (scaled_features**2).sum().sum()
    )

    saved_model = segments.load_segment_model(spark, f"{tmp_path}/model")
    assert_same_rows(
        segments.assign_segments(saved_model, result_df.drop("segment")), result_df
    )


def test_shoppers_with_identical_features_share_segment(spark, tmp_path):
    sale = {"quantity": -1, "price": 2.0, "invoice_date": date(2024, 1, 1)}
    tables = write_data_folder(
        tmp_path, shopping_history=[sale | {"customer_id": n} for n in "abc"]
    )
    assert (
        len({row.segment for row in segments.shopper_segments(spark, tables).collect()})
        == 1
    )


def test_forecast_beats_weekday_mean_baseline(spark, sample_tables, tmp_path):
    result_df = forecast.mall_revenue_forecast(spark, sample_tables, str(tmp_path))
    statement = f"""
        SELECT result.*,
               coalesce(sum(total) FILTER (sale.invoice_date = result.invoice_date), 0) AS actual,
               coalesce(sum(total) FILTER (
                   (SELECT min(invoice_date) FROM result) - sale.invoice_date BETWEEN 1 AND 56
                   AND dayname(sale.invoice_date) = dayname(result.invoice_date)
               ), 0) / 8 AS baseline
        FROM result JOIN ({sql_specs.build_statement("sales")}) AS sale USING (shopping_mall)
        GROUP BY ALL"""
    forecasts = run_sql(
        statement, sample_tables, result=result_df.toArrow()
    ).to_pandas()
    assert set(forecasts.groupby("shopping_mall").size()) == {28}
    assert (
        np.allclose(forecasts.actual_revenue, forecasts.actual)
        and (forecasts.forecast_revenue >= 0).all()
    )
    errors = forecasts[["forecast_revenue", "baseline"]].sub(forecasts.actual, axis=0)
    model_rmse, baseline_rmse = np.sqrt((errors**2).mean())
    assert model_rmse < baseline_rmse
    assert list(read_quality_metrics(tmp_path)) == pytest.approx(
        [model_rmse, baseline_rmse]
    )


def test_forecast_does_not_leak_holdout_data(spark, awkward_tables):
    daily_df = mall_days(
        read_table(spark, awkward_tables, "shopping_history"), "shopping_mall"
    )
    cutoff_date = date(2024, 1, 31)
    expected_df = forecast.forecast_revenue(
        daily_df.where(F.col("invoice_date") <= cutoff_date), cutoff_date
    )
    assert not expected_df.isEmpty()
    assert_same_rows(forecast.forecast_revenue(daily_df, cutoff_date), expected_df)


def test_payment_model_beats_class_prior_baseline(spark, sample_tables, tmp_path):
    result_df = payment.payment_method_model(spark, sample_tables, str(tmp_path))
    statement = f"""
        SELECT *, max(invoice_date) OVER () - invoice_date < 90 AS is_held_out
        FROM shopping_history WHERE payment_method IN {payment.METHODS} AND invoice_date NOT NULL"""
    labelled = run_sql(statement, sample_tables).to_pandas()
    class_priors = labelled.payment_method[~labelled.is_held_out].value_counts(
        normalize=True
    )

    holdout = result_df.where("payment_method IS NOT NULL").toArrow().to_pandas()
    assert len(holdout) == labelled.is_held_out.sum()
    labels = holdout.payment_method.map(payment.METHODS.index)
    log_loss = -np.log(
        holdout[payment.PROBABILITY_COLUMNS].to_numpy()[holdout.index, labels]
    ).mean()
    assert log_loss <= 0.98 * -np.log(holdout.payment_method.map(class_priors)).mean()
    assert read_quality_metrics(tmp_path).model_log_loss == pytest.approx(log_loss)


def test_saved_payment_model_scores_edge_case_rows(spark, awkward_tables, tmp_path):
    result_df = payment.payment_method_model(spark, awkward_tables, str(tmp_path))
    predictions = result_df.toArrow().to_pandas()
    probabilities = predictions[payment.PROBABILITY_COLUMNS].to_numpy()
    assert predictions.payment_method.isna().any() and np.allclose(
        probabilities.sum(axis=1), 1
    )
    assert list(predictions.predicted_method) == [
        payment.METHODS[n] for n in probabilities.argmax(axis=1)
    ]

    saved_model = payment.load_payment_model(spark, f"{tmp_path}/model")
    assert_same_rows(
        payment.predict_payment(
            saved_model, result_df.select(schemas.SHOPPING_SCHEMA.names)
        ),
        result_df,
    )


def test_return_model_separates_returning_and_churned_customers(
    spark, sample_tables, tmp_path
):
    result_df = returning.customer_return_model(spark, sample_tables, str(tmp_path))
    customers = result_df.toArrow().to_pandas()
    probabilities = customers.return_probability
    returned = customers.returned
    margins = np.subtract.outer(
        probabilities[returned].to_numpy(), probabilities[~returned].to_numpy()
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert auc >= 0.8 and ((probabilities - returned) ** 2).mean() < returned.var(
        ddof=0
    )
    assert read_quality_metrics(tmp_path).area_under_roc == pytest.approx(
        auc, abs=0.001
    )

    # Check for leakage: refitting without the holdout period must reproduce the saved model.
    daily_df = returning.order_days(read_table(spark, sample_tables, "order_history"))
    cutoff_date = daily_df.agg(F.max("day")).first()[0] - timedelta(days=90)
    refit_model = returning.fit_return_model(
        daily_df.where(F.col("day") <= cutoff_date), cutoff_date
    )
    saved_model = returning.load_return_model(spark, f"{tmp_path}/model")
    assert list(saved_model.coefficients) == pytest.approx(
        list(refit_model.coefficients), abs=1e-4
    )


def test_return_model_scores_every_customer_seen_before_holdout(spark, awkward_tables):
    statement = """
        SELECT customer_id, count(DISTINCT day) FILTER (age >= 90) AS days, bool_or(age < 90)
        FROM (SELECT customer_id, created_at::DATE AS day, max(day) OVER () - day AS age
              FROM order_history WHERE customer_id NOT NULL AND created_at NOT NULL)
        GROUP BY customer_id HAVING days > 0"""
    result_df = returning.customer_return_model(spark, awkward_tables)
    valid_df = result_df.where("return_probability BETWEEN 0 AND 1").drop(
        "return_probability"
    )
    assert_same_rows(valid_df, run_sql(statement, awkward_tables))


def purchases(tables: str) -> tuple[dict, dict]:
    """Return the products purchased by each customer in the training and holdout periods."""
    statement = """
        SELECT customer_id, product_id, max(created_at::DATE) OVER () - created_at::DATE < 90
        FROM order_history
        WHERE customer_id NOT NULL AND product_id NOT NULL AND created_at NOT NULL"""
    splits = defaultdict(set), defaultdict(set)
    for row in run_sql(statement, tables).to_pylist():
        customer, product, is_holdout = row.values()
        splits[is_holdout][customer].add(product)
    return splits


def get_validated_recommendations(result_df, train_purchases: dict) -> dict:
    """Return recommended products by customer, asserting they are new, complete and ranked."""
    catalogue = set().union(*train_purchases.values())
    rows_by_customer = defaultdict(list)
    for row in result_df.orderBy("place").collect():
        rows_by_customer[row.customer_id].append(row)
    assert set(rows_by_customer) <= set(train_purchases)
    for customer, products in train_purchases.items():
        rows, eligible = rows_by_customer[customer], catalogue - products
        assert [row.place for row in rows] == list(range(1, min(10, len(eligible)) + 1))
        assert len({row.product_id for row in rows} & eligible) == len(rows)
        assert all(first.score >= second.score for first, second in zip(rows, rows[1:]))
    return {
        customer: {row.product_id for row in rows}
        for customer, rows in rows_by_customer.items()
    }


def test_recommendations_beat_bestseller_baseline(spark, sample_tables, tmp_path):
    train_purchases, holdout_purchases = purchases(sample_tables)
    result_df = recommendations.product_recommendations(
        spark, sample_tables, str(tmp_path)
    )
    recommended_products = get_validated_recommendations(result_df, train_purchases)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer, products in train_purchases.items():
        bestsellers = [product for product in ranking if product not in products][:10]
        hits += len(holdout_purchases[customer] & recommended_products[customer])
        baseline_hits += len(holdout_purchases[customer].intersection(bestsellers))
    assert hits >= 1.2 * baseline_hits
    assert list(read_quality_metrics(tmp_path)) == [hits, baseline_hits]


def test_recommends_all_eligible_products_when_fewer_than_ten_remain(
    large_spark, awkward_tables
):
    train_purchases, _ = purchases(awkward_tables)
    result_df = recommendations.product_recommendations(large_spark, awkward_tables)
    assert (
        min(
            map(len, get_validated_recommendations(result_df, train_purchases).values())
        )
        < 10
    )


def test_anomaly_model_flags_outliers_and_reports_main_feature(spark, tmp_path):
    normal_order = {"product_id": 1, "quantity": 2, "subtotal": 20.0, "total": 20.0}
    history = [
        normal_order | {"created_at": datetime(2024, 1, 1, 9 + n % 8)}
        for n in range(800)
    ]
    overrides_by_feature = {
        None: {},
        "amount": {"total": 2000.0},
        "quantity": {"quantity": 200, "total": 2000.0},
        "discount": {"discount": 18.0, "total": 2.0},
        "timing": {"created_at": "2025-01-01 03:00:00"},
    }
    live_order = normal_order | {"created_at": "2025-01-01 10:00:00"}
    messages = [
        message(n, **(live_order | overrides))
        for n, overrides in enumerate(overrides_by_feature.values())
    ]
    messages.append(message(len(messages), total="pending", product_id=2))
    tables = write_data_folder(tmp_path, order_history=history, order_messages=messages)

    scores_df = anomalies.order_anomaly_scores(spark, tables, f"{tmp_path}/output")
    expected = [
        (n, feature, feature is not None)
        for n, feature in enumerate([*overrides_by_feature, None])
    ]
    assert_same_rows(
        scores_df.select("msg_offset", "main_trait", "is_anomaly"), expected
    )
    saved_model = anomalies.OrderAnomalyModel.load(spark, f"{tmp_path}/output/model")
    assert (
        saved_model.score(create_df(spark, history, schemas.TYPED_ORDERS_SCHEMA))
        .where("is_anomaly")
        .isEmpty()
    )


def test_extreme_total_is_flagged_without_reference_price(spark, sample_tables):
    history_df = spark.read.parquet(f"{sample_tables}/order_history.parquet")
    outlier = {
        "total": 1e7,
        "product_id": 1,
        "quantity": 1,
        "created_at": datetime(2025, 1, 1, 12),
    }
    orders = [
        outlier | overrides
        for overrides in ({"product_id": -5}, {"product_id": None}, {"quantity": None})
    ]
    scores_df = anomalies.OrderAnomalyModel.learn(history_df).score(
        create_df(spark, orders, schemas.TYPED_ORDERS_SCHEMA)
    )
    assert_same_rows(
        scores_df.select("main_trait", "is_anomaly"), [("amount", True)] * 3
    )


def test_anomaly_rate_is_low_on_unseen_orders(spark, sample_tables):
    scores = anomalies.order_anomaly_scores(spark, sample_tables).toArrow().to_pandas()
    assert 0 < scores.is_anomaly.mean() < 0.02


def test_anomaly_scores_are_finite_for_edge_case_orders(large_spark, awkward_tables):
    scores_df = anomalies.order_anomaly_scores(large_spark, awkward_tables)
    events_sql = sql_specs.build_statement("order_events")
    expected_sql = (
        f"SELECT partition_id, msg_offset FROM ({events_sql}) WHERE is_object"
    )
    valid_df = scores_df.where("anomaly_score BETWEEN 0 AND 100").select(
        *schemas.POSITION_COLUMNS
    )
    assert_same_rows(valid_df, run_sql(expected_sql, awkward_tables))
