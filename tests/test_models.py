"""Test the models for holdout accuracy, data leakage and recovery of simulated effects."""

import heapq
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.cleansing.fixes import standardize_category
from quayside.models import (
    delay_effects,
    demand,
    order_risks,
    queries,
    retention,
    substitutes,
)
from quayside.models.regression import fit_linear
from quayside.sources.tables import Tables, direct_tables
from quayside.sql_definitions import build_statement
from tests.support import row_multiset, direct, make_df, rows, run_duckdb_query


def area_under_curve(labels, scores):
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    twice_u_stat = sum(
        np.searchsorted(negatives, positives, side).sum() for side in ("left", "right")
    )
    return twice_u_stat / (2 * len(positives) * len(negatives))


@pytest.mark.parametrize(
    ("job", "min_area", "max_bias"),
    [
        (queries.cancellation_risk_model, 0.65, 0.03),
        (queries.return_risk_model, 0.63, 0.02),
        (queries.repeat_purchase_model, 0.70, 0.05),
    ],
)
def test_risk_models_meet_holdout_auc_and_calibration_thresholds(
    spark, large_shop_dir, job, min_area, max_bias
):
    keys, labels, scores = map(
        np.array, zip(*rows(job(spark, large_shop_dir)), strict=True)
    )
    assert len(set(keys)) == len(keys) > 5_000
    assert area_under_curve(labels, scores) >= min_area
    assert abs(scores.mean() - labels.mean()) <= max_bias


def test_delay_model_outperforms_median_baseline(spark, large_shop_dir):
    scored_rows = rows(queries.delivery_delay_model(spark, large_shop_dir))
    _, delays, predictions = map(np.array, zip(*scored_rows, strict=True))
    assert (
        np.abs(delays - predictions).mean()
        <= 0.85 * np.abs(delays - np.median(delays)).mean()
    )


def test_demand_forecast_outperforms_naive_baseline(spark, large_shop_dir):
    _, weekly_sales = run_duckdb_query(
        large_shop_dir,
        """SELECT productid, date_trunc('week', orderdate)::DATE::TEXT, sum(quantity)
           FROM direct_order_items JOIN direct_orders USING (orderid)
           WHERE quantity > 0 AND orderdate IS NOT NULL GROUP BY ALL""",
    )
    units = {(product, week): sold for product, week, sold in weekly_sales}
    forecast = rows(queries.weekly_demand_forecast(spark, large_shop_dir))
    assert len(forecast) == 4 * len(
        {product for product, week in units if week < "2024-09-30"}
    )
    assert all(
        sold == units.get((product, str(week)), 0)
        for product, week, sold, _ in forecast
    )
    _, _, actual, predicted = map(np.array, zip(*forecast, strict=True))
    baseline = np.array([units.get((row[0], "2024-09-23"), 0) for row in forecast])
    assert np.abs(actual - predicted).sum() < 0.9 * np.abs(actual - baseline).sum()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.1)


def perturb_future_orders(shop, start, **overrides):
    """Override columns of orders placed on or after ``start`` and mark their items as returned."""
    is_future = F.col("orderdate") >= F.lit(start).cast("timestamp_ntz")
    changes = {
        c: F.when(is_future, value).otherwise(F.col(c))
        for c, value in overrides.items()
    }
    return_status = F.when(is_future, "Approved").otherwise(F.col("returnstatus"))
    items_df = shop.order_items.join(
        shop.orders.select("orderid", "orderdate"), "orderid", "left"
    )
    perturbed = {
        "orders": shop.orders.withColumns(changes).repartition(3),
        "order_items": items_df.withColumn("returnstatus", return_status).drop(
            "orderdate"
        ),
    }
    return Tables(lambda name: perturbed[name] if name in perturbed else shop[name])


@pytest.mark.parametrize(
    ("model", "changes"),
    [
        (
            order_risks.cancellation_risk,
            {
                "orderstatus": "'Cancelled'",
                "paymentstatus": "NULL",
                "expecteddeliverydate": "NULL",
            },
        ),
        (
            order_risks.delivery_delay_forecast,
            {"actualdeliverydate": "expecteddeliverydate"},
        ),
        (order_risks.return_risk, {"orderstatus": "'Returned'"}),
        (
            lambda shop: retention.predict_repeat_purchase(shop.orders, shop.customers),
            {"customerid": "'C1'"},
        ),
    ],
    ids=["cancellation", "delay", "return", "repeat"],
)
def test_edge_case_scores_are_finite_and_have_no_data_leakage(
    spark, odd_dir, model, changes
):
    shop = direct_tables(spark, odd_dir)
    perturbed = perturb_future_orders(
        shop, "2024-10-01", **{c: F.expr(v) for c, v in changes.items()}
    )
    scores, perturbed_scores = (
        {row[0]: row[2] for row in rows(model(s))} for s in (shop, perturbed)
    )
    assert len(set(scores.values())) > 10
    assert all(map(math.isfinite, scores.values()))
    assert scores == {key: perturbed_scores[key] for key in scores}


def test_demand_forecast_has_no_data_leakage(spark, odd_dir):
    shop = direct_tables(spark, odd_dir)
    perturbed = perturb_future_orders(shop, "2024-09-30", orderdate=F.lit(None))
    forecast, perturbed_forecast = (
        row_multiset(
            demand.weekly_demand_forecast(s.orders, s.order_items).drop("actual_units")
        )
        for s in (shop, perturbed)
    )
    assert forecast and forecast == perturbed_forecast


def test_constant_feature_is_dropped(spark):
    records = [(2.0 * x + 1, float(x), math.log(6)) for x in range(200)]
    train_df = make_df(spark, "label double, x double, constant double", records)
    model = fit_linear(train_df, ["constant", "x"])
    assert model.weights == {"x": pytest.approx(2, abs=1e-3)}


def test_orders_get_default_risk_without_training_data(spark):
    order = {"orderid": "O1", "orderdate": "2024-11-01", "orderstatus": "Cancelled"}
    assert rows(order_risks.cancellation_risk(direct(spark, orders=[order]))) == [
        ("O1", 1, 0.5)
    ]


@pytest.mark.parametrize("data", ["shop_dir", "odd_dir"])
def test_delay_effects_match_closed_form_ridge_solution(request, spark, data):
    data_dir = request.getfixturevalue(data)
    source = f"({build_statement('_shop_lines')}) WHERE abs(delay) <= 30"
    _, lines = run_duckdb_query(
        data_dir, f"SELECT supplierid, method, city, delay FROM {source}"
    )
    line_levels = [
        set(zip(("supplier", "method", "city"), line[:3], strict=True))
        for line in lines
    ]
    levels = sorted(set().union(*line_levels))
    design = np.array(
        [[level in line for level in levels] for line in line_levels], dtype=float
    )
    delays = np.array([line[3] for line in lines])
    regularized_gram = design.T @ design + np.eye(len(levels))
    expected_effects = np.linalg.solve(
        regularized_gram, (delays - delays.mean()) @ design
    )

    shop = direct_tables(spark, data_dir)
    tables = shop.orders, shop.order_items, shop.products
    actual = sorted(rows(delay_effects.supplier_delay_effects(*tables)))
    assert [row[:2] for row in actual] == levels
    assert [row[2] for row in actual] == design.sum(axis=0).tolist()
    assert [row[3] for row in actual] == pytest.approx(expected_effects, abs=1e-3)


@pytest.mark.parametrize("quit_chance", [0.0, 0.4])
def test_late_delivery_effect_is_not_confounded_by_purchase_frequency(
    spark, quit_chance
):
    rng, orders = random.Random(11), []
    for customer in range(6_000):
        mean_gap, day = rng.choice([25, 400]), rng.uniform(0, 100)
        churn_day = 300
        while day < churn_day:
            ordered_at = datetime(2024, 1, 1) + timedelta(days=int(day))
            is_late = rng.random() < 0.25
            expected_at = ordered_at + timedelta(days=1)
            delivered_at = expected_at + timedelta(days=6 if is_late else 0)
            ids = f"O{len(orders)}", f"C{customer}"
            orders.append(
                (*ids, ordered_at, None, expected_at, delivered_at, "Delivered")
            )
            if is_late and rng.random() < quit_chance:
                churn_day = min(churn_day, int(day) + 5)
            day += rng.expovariate(1 / mean_gap)

    shop = direct(spark, orders=orders)
    result_df = retention.late_delivery_effect(shop.orders, shop.customers).filter(
        "cohort = 'All'"
    )
    estimates = {row.comparison: row for row in result_df.collect()}
    base_rate = np.mean([1 - math.exp(-90 / mean_gap) for mean_gap in (25, 400)])
    assert estimates["any_delivery"].effect_low > 0.1
    assert estimates["first_delivery"].effect == pytest.approx(
        -quit_chance * base_rate, abs=0.04
    )


def test_first_delivery_is_included_regardless_of_delay(spark):
    def make_order(order_id, customer, day, delay):
        ordered_at = datetime(2024, 1, 1) + timedelta(day)
        return (
            order_id,
            customer,
            ordered_at,
            None,
            ordered_at,
            ordered_at + timedelta(delay),
            "Delivered",
        )

    repeat_orders = [
        make_order(f"O{day}", "loyal", day, delay=0) for day in (0, 30, 200)
    ]
    shop = direct(spark, orders=[make_order("O1", "lost", 0, delay=40), *repeat_orders])
    result_df = retention.late_delivery_effect(shop.orders, shop.customers).filter(
        "cohort = 'All'"
    )
    metric_cols = (
        "late_customers",
        "on_time_customers",
        "late_repeat_rate",
        "on_time_repeat_rate",
    )
    assert rows(result_df, *metric_cols) == [(1, 1, 0, 1)] * 2


def test_substitutes_outperform_popularity_baseline_on_segmented_holdout(spark):
    rng, segments = random.Random(5), range(8)
    catalogue = [(f"{s}-{n}", 9, "active") for s in segments for n in range(4)]
    catalogue += [(f"{s}-gone", 0, "outofstock") for s in segments]

    def sample_basket():
        segment = rng.choice(segments)
        substitute_segment = rng.choice(segments) if rng.random() < 0.3 else segment
        return f"{segment}-gone", f"{substitute_segment}-{rng.randrange(4)}"

    train = [sample_basket() for _ in range(600)]
    holdout = [sample_basket() for _ in range(600)]
    shop = direct(
        spark,
        products=[
            (p, p, "all", "S", 1, stock, status) for p, stock, status in catalogue
        ],
        orders=[(f"O{n}", f"C{n}") for n in range(len(train))],
        order_items=[
            ("L", f"O{n}", item, 1) for n, items in enumerate(train) for item in items
        ],
    )
    result_df = substitutes.stockout_substitutes(
        shop.orders, shop.order_items, shop.products
    )
    recommended = row_multiset(result_df, "stockout_productid", "substitute_productid")
    best_sellers = dict(Counter(substitute for _, substitute in train).most_common(3))
    baseline_hits = sum(substitute in best_sellers for _, substitute in holdout)
    assert sum(pair in recommended for pair in holdout) > 3 * baseline_hits


def test_substitutes_are_ranked_by_buyer_preferences(spark):
    catalogue = {
        "tea": ("drinks", 0, "outofstock"),
        "unsold": ("drinks", 0, "outofstock"),
        "lonely": ("toys", 0, "outofstock"),
        "herbal": ("Drinks ", 9, "active"),
        "cola": ("drinks", 9, "active"),
        "gone": ("drinks", 0, "active"),
        "cup": ("cookware", 9, "active"),
    }
    histories = [["tea", "herbal", "cup", "gone", "gone"]] * 10 + [["cola"]] * 40
    histories.append(["tea", *["cola"] * 500])
    purchases = [
        (f"C{n}", item) for n, history in enumerate(histories) for item in history
    ]
    shop = direct(
        spark,
        products=[
            (p, p, c, "S", 1, stock, status)
            for p, (c, stock, status) in catalogue.items()
        ],
        orders=[(f"O{n}", customer) for n, (customer, _) in enumerate(purchases)],
        order_items=[
            (f"L{n}", f"O{n}", item, 1) for n, (_, item) in enumerate(purchases)
        ],
    )
    result_df = substitutes.stockout_substitutes(
        shop.orders, shop.order_items, shop.products
    )
    assert sorted(rows(result_df.drop("category", "score"))) == [
        ("tea", 1, "herbal", 10),
        ("tea", 2, "cola", 1),
        ("unsold", 1, "cola", 0),
        ("unsold", 2, "herbal", 0),
    ]


def test_substitute_holdout_hit_rate_is_comparable_to_popularity_baseline(
    spark, large_shop_dir
):
    shop = direct_tables(spark, large_shop_dir)
    holdout_filter = F.crc32("customerid") % 4 == 0
    lines_df = shop.orders.withColumn("held_out", holdout_filter).join(
        shop.order_items, "orderid"
    )
    holdout_purchases = defaultdict(set)
    buyer_counts = Counter()
    for customer, item, is_holdout in row_multiset(
        lines_df, "customerid", "productid", "held_out"
    ):
        if is_holdout:
            holdout_purchases[customer].add(item)
        else:
            buyer_counts[item] += 1

    items_by_category = defaultdict(list)
    available_df = shop.products.filter(
        "lower(productstatus) = 'active' AND stockquantity > 0"
    )
    for item, category in rows(
        available_df.select("productid", F.lower(standardize_category()))
    ):
        items_by_category[category].append(item)
    recommended, best_sellers = defaultdict(set), {}
    tables = shop.orders.filter(~holdout_filter), shop.order_items, shop.products
    for stockout_id, _, substitute, category, *_ in rows(
        substitutes.stockout_substitutes(*tables)
    ):
        recommended[stockout_id].add(substitute)
        best_sellers[stockout_id] = set(
            heapq.nlargest(3, items_by_category[category], key=buyer_counts.__getitem__)
        )

    def count_hits(recs):
        return sum(
            len(recs[item] & items)
            for items in holdout_purchases.values()
            for item in items & set(recs)
        )

    assert count_hits(recommended) >= 0.97 * count_hits(best_sellers) > 1_000
