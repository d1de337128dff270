"""Entry points that run the models on the direct track's tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quayside.models import delay_effects, demand, order_risks, retention, substitutes
from quayside.sources.tables import direct_tables


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new orders by cancellation risk so that operations can intervene early."""
    return order_risks.cancellation_risk(direct_tables(spark, data_dir))


def delivery_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how many days late or early an order arrives, using data available at order time."""
    return order_risks.delivery_delay_forecast(direct_tables(spark, data_dir))


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score delivered order lines by their risk of being returned."""
    return order_risks.return_risk(direct_tables(spark, data_dir))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buyers by their probability of ordering next quarter to identify churn risk."""
    shop = direct_tables(spark, data_dir)
    return retention.predict_repeat_purchase(shop.orders, shop.customers)


def late_delivery_effect_on_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the causal effect of a late delivery on repeat purchase probability."""
    shop = direct_tables(spark, data_dir)
    return retention.late_delivery_effect(shop.orders, shop.customers)


def weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of demand for every product with sales history."""
    shop = direct_tables(spark, data_dir)
    return demand.weekly_demand_forecast(shop.orders, shop.order_items)


def supplier_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the days of delay each supplier adds, controlling for shipping method and city."""
    shop = direct_tables(spark, data_dir)
    return delay_effects.supplier_delay_effects(
        shop.orders, shop.order_items, shop.products
    )


def stockout_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend in-stock substitutes for each out-of-stock product from its buyers' preferences."""
    shop = direct_tables(spark, data_dir)
    return substitutes.stockout_substitutes(
        shop.orders, shop.order_items, shop.products
    )
