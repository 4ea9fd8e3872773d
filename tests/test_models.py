"""Model tests using holdout data and synthetic sales with known patterns."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailflow.operators.catalogue import get_known_products, find_unknown_products
from retailflow.operators.categories import predict_categories
from retailflow.operators.forecast import forecast_demand
from retailflow.queries import catalogue, estimates, inputs
from retailflow.queries.inputs_sql import LAYER_CTES
from retailflow.sources.export import ExportReader
from tests.exports import make_booked_sale, write_export
from tests.support import assert_same_rows, bag, run_sql, format_rows

SERIES_MONTHS_SQL = f"""{LAYER_CTES}
SELECT store_name, category, month,
    sum(quantity) FILTER (year_month BETWEEN '2022-10' AND '2023-09') / 12 AS baseline,
    coalesce(sum(quantity) FILTER (year_month = month), 0)
FROM (SELECT *, unnest(['2023-10', '2023-11', '2023-12']) AS month FROM fact)
WHERE quantity > 0 AND category IS NOT NULL
GROUP BY store_name, category, month HAVING baseline IS NOT NULL"""
UNKNOWN_PRODUCTS_SQL = f"""{LAYER_CTES},
pairs AS (SELECT product_name, category, count(*) AS lines FROM english GROUP BY ALL)
SELECT product_name, sum(lines), first(category ORDER BY category IS NULL, lines DESC, category)
FROM pairs ANTI JOIN lookup ON product_name = product_name_en
WHERE product_name IS NOT NULL GROUP BY product_name"""
MONTHLY_UNITS_SQL = """
SELECT product_name, list(month(sale_date) - 1), list(quantity) FROM booked_sales
WHERE quantity > 0 AND product_name IS NOT NULL AND sale_date IS NOT NULL
GROUP BY product_name HAVING count(*) >= 24"""


@pytest.fixture(params=["sample_export", "awkward_export", "empty_export"])
def export(request):
    return request.getfixturevalue(request.param)


def test_every_series_gets_a_finite_forecast(spark, export):
    rows = estimates.demand_forecast(spark, export).collect()
    assert_same_rows([row[:5] for row in rows], run_sql(SERIES_MONTHS_SQL, export))
    assert all(0 <= row.forecast_quantity < math.inf for row in rows)


def test_forecast_beats_yearly_mean_without_data_leakage(spark, sample_export):
    rows = estimates.demand_forecast(spark, sample_export).collect()
    error = sum(abs(row.forecast_quantity - row.actual_quantity) for row in rows)
    assert error <= 0.8 * sum(
        abs(row.baseline_quantity - row.actual_quantity) for row in rows
    )

    train_df = (
        ExportReader(spark, sample_export).sales().where("sale_date < '2023-10-01'")
    )
    train_only_rows = forecast_demand(train_df, estimates.HOLDOUT_START_MONTH).collect()
    assert_same_rows(
        [(*row[:3], row[5]) for row in train_only_rows],
        [(*row[:3], row[5]) for row in rows],
    )


def test_every_unknown_product_gets_a_catalogue_category(spark, export):
    rows = catalogue.category_prediction(spark, export).collect()
    assert_same_rows([row[:3] for row in rows], run_sql(UNKNOWN_PRODUCTS_SQL, export))
    categories = run_sql(f"{LAYER_CTES} SELECT category_en FROM lookup", export)
    assert {(row.predicted_category,) for row in rows} <= set(categories)


def test_predictions_match_stated_categories_without_label_leakage(
    spark, sample_export
):
    catalogue_df = ExportReader(spark, sample_export).catalogue()
    categories = {
        category for _, category in get_known_products(catalogue_df).collect()
    }
    predictions_df = catalogue.category_prediction(spark, sample_export)
    eval_rows = [
        row for row in predictions_df.collect() if row.stated_category in categories
    ]
    assert len(eval_rows) >= 100
    assert sum(
        row.stated_category == row.predicted_category for row in eval_rows
    ) >= 0.7 * len(eval_rows)

    masked_df = inputs.raw_rows(spark, sample_export).withColumn("category", F.lit("?"))
    masked_predictions_df = predict_categories(
        get_known_products(catalogue_df), find_unknown_products(catalogue_df, masked_df)
    )
    columns = ("product_name", "predicted_category")
    assert bag(masked_predictions_df, *columns) == bag(predictions_df, *columns)


def assert_valid_clusters(spark, export):
    rows = estimates.product_season_clusters(spark, export).collect()
    product_sales = {
        name: (months, units)
        for name, months, units in run_sql(MONTHLY_UNITS_SQL, export)
    }
    assert sorted(row.product_name for row in rows) == sorted(product_sales)
    profiles = {
        name: np.bincount(*sales, 12) / sum(sales[1])
        for name, sales in product_sales.items()
    }
    clusters = {}
    for row in rows:
        clusters.setdefault(row.cluster_no, []).append(profiles[row.product_name])
    assert set(clusters) <= {1, 2, 3, 4}
    assert len(clusters) == min(
        4, len({tuple(profile) for profile in profiles.values()})
    )

    centroids = {label: np.mean(points, axis=0) for label, points in clusters.items()}
    misassigned_count = 0
    for name, line_count, peak_month, cluster_no, distance in rows:
        distances = {
            label: np.linalg.norm(profiles[name] - centroid)
            for label, centroid in centroids.items()
        }
        assert (line_count, peak_month) == (
            len(product_sales[name][0]),
            profiles[name].argmax() + 1,
        )
        assert distance == pytest.approx(distances[cluster_no], abs=1e-9)
        misassigned_count += distance > min(distances.values()) + 1e-9
    assert misassigned_count <= 0.05 * len(rows)


def test_season_clusters_assign_products_to_nearest_centroid(spark, export):
    assert_valid_clusters(spark, export)


@pytest.mark.parametrize("others", [0, 3])
def test_cluster_count_matches_distinct_profiles_when_most_are_identical(
    spark, tmp_path, others
):
    months = [12] * 60 + list(range(1, others + 1))
    sales = [
        make_booked_sale(
            product_name=f"product {index}", sale_date=date(2023, month, 1)
        )
        for index, month in enumerate(months)
    ]
    assert_valid_clusters(spark, write_export(tmp_path, booked_sales=sales * 24))


def test_flags_anomalies_but_not_weekly_seasonality(spark, tmp_path):
    rng = random.Random(2)
    sales = [make_booked_sale(sale_date=None)]
    traffic_factors = {date(2023, 2, 7): 0, date(2023, 3, 8): 0.1, date(2023, 4, 13): 3}
    for day in (date(2023, 1, 2) + timedelta(offset) for offset in range(180)):
        baseline = [40, 40, 40, 40, 40, 100, 0][day.weekday()] * rng.uniform(0.9, 1.1)
        price = Decimal(1000 if day == date(2023, 5, 19) else 10)
        sales += [make_booked_sale(sale_date=day, unit_price=price)] * int(
            baseline * traffic_factors.get(day, 1)
        )
    anomalies_df = estimates.revenue_anomaly_days(
        spark, write_export(tmp_path, booked_sales=sales)
    )

    assert format_rows(anomalies_df, "sale_date", "finding") == [
        "2023-02-07 no_sales",
        "2023-03-08 few_sales",
        "2023-04-13 many_sales",
        "2023-05-19 odd_amounts",
    ]


def test_anomaly_rate_is_below_five_percent(spark, sample_export):
    sql = "SELECT DISTINCT store_name, sale_date FROM booked_sales"
    anomaly_count = estimates.revenue_anomaly_days(spark, sample_export).count()
    assert 0 < anomaly_count < 0.05 * len(run_sql(sql, sample_export))


def test_each_day_is_flagged_at_most_once(spark, export):
    flag_counts = bag(
        estimates.revenue_anomaly_days(spark, export),
        "store_name",
        "currency",
        "sale_date",
    )
    assert set(flag_counts.values()) <= {1}
