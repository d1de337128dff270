"""Order status history as a Type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.cleansing.orders import normalize_order_status
from quayside.functions.dates import minutes_between
from quayside.functions.numbers import ratio
from quayside.operators.ordered import with_run_numbers
from quayside.schemas import UPDATE_SEQUENCE
from quayside.storage.scratch import materialize


def _build_status_periods(raw_updates: DataFrame, slices: int | None) -> DataFrame:
    updates = raw_updates.dropna(subset="orderid").select(
        "orderid",
        *UPDATE_SEQUENCE,
        normalize_order_status("orderstatus").alias("status")
    )
    updates = materialize(updates.distinct(), "updates")
    periods = (
        with_run_numbers(updates, ["orderid"], UPDATE_SEQUENCE, "status", "run", slices)
        # Assign each update to its own period and to the previous one, to derive that period's end.
        .withColumn("version", F.explode(F.array("run", F.col("run") - 1))).filter(
            F.col("version") > 0
        )
    )
    in_period = F.col("version") == F.col("run")
    return periods.groupBy(
        "orderid", F.col("version").cast("int").alias("version")
    ).agg(
        F.max(F.when(in_period, F.col("status"))).alias("orderstatus"),
        F.max(F.when(~in_period, F.col("status"))).alias("next_status"),
        F.min("changedat").alias("valid_from"),
        F.min(F.when(~in_period, F.col("changedat"))).alias("valid_to"),
        F.count_if(in_period).alias("update_count"),
    )


def order_status_history(
    raw_updates: DataFrame, slices: int | None = None
) -> DataFrame:
    """Return one row per order and status period; ``valid_to`` is null for the open period.

    Updates are deduplicated and processed in event-time order, regardless of arrival order.
    """
    return _build_status_periods(raw_updates, slices).drop("next_status")


def status_waiting_times(
    raw_updates: DataFrame, slices: int | None = None
) -> DataFrame:
    """Return the period count and the mean and maximum hours for each status transition.

    Open periods get a separate row per status, flagged ``is_open``. Their duration is measured up
    to the latest change in the entire log, which shows where orders have stalled.
    """
    as_of = raw_updates.agg(F.max("changedat")).scalar()
    return (
        _build_status_periods(raw_updates, slices)
        .withColumn("until", F.coalesce("valid_to", as_of))
        .withColumn("minutes", minutes_between("valid_from", "until"))
        .groupBy("orderstatus", "next_status", F.isnull("valid_to").alias("is_open"))
        .agg(
            F.count("*").alias("periods"),
            ratio(F.sum("minutes"), F.count("*") * 60).alias("mean_hours"),
            ratio(F.max("minutes"), F.lit(60)).alias("max_hours"),
        )
    )
