"""The warehouse's product, cohort and supplier reports.

They are written in Spark SQL because the gold layer stores them as views.

Silver keys may repeat, and every match of repeated rows counts. Rather than multiply rows out, the
statements reduce each table to counts per key and multiply those, so a heavily repeated key costs
no more than any other. Order lines are the outer side of their join. That keeps Spark, which weighs
them by their compressed size, from broadcasting the largest table.
"""

from datetime import date

from pyspark.sql import DataFrame

from quayside.defaults import MARKET_CITY, NEW_CUSTOMER_CUTOFF, TOP_PERCENT
from quayside.operators.sql_text import Statement

# Percentage above which a product's cancellation rate is considered high.
HIGH_CANCEL_RATE = 20


def _percent_sql(numerator: str, denominator: str) -> str:
    """Build the SQL for an exact percentage, rounded half up to two decimal places."""
    return f"CAST((({numerator}) * 100000BD DIV nullif({denominator}, 0)) * 0.001 AS DECIMAL(12, 2))"


# `demand` is referenced three times. Every consumer sums its three disjoint counts, and the join to
# products is an outer join, so no consumer can prune it and Spark computes it only once. Consumers
# are joined rather than nested as subqueries, which Spark would plan separately and might recompute.
# The top-percent filter sorts only distinct line counts: under 1.5 million for a trillion lines.
_PROBLEM_PRODUCTS_CTE = f"""
WITH market_orders AS (
    SELECT orderid, orderstatus <=> 'CANCELLED' AS cancelled,
           coalesce(paymentstatus <> 'PAID', false) AS unpaid, count(*) AS copies
    FROM {{orders}}
    WHERE shippingcity = $city
    GROUP BY ALL
),
demand AS (
    SELECT productid,
           sum(if(cancelled, 0, copies)) AS kept,
           sum(if(cancelled AND NOT unpaid, copies, 0)) AS paid_cancels,
           sum(if(cancelled AND unpaid, copies, 0)) AS unpaid_cancels
    FROM {{order_items}} LEFT JOIN market_orders USING (orderid)
    WHERE orderid IS NOT NULL
    GROUP BY productid
),
catalogue AS (
    SELECT productid, productname, count(*) AS copies,
           count_if(productstatus = 'OUTOFSTOCK') AS out_of_stock,
           count_if(productstatus = 'ACTIVE') AS active,
           count_if(stockhealth = 'Null Stock') AS missing_stock,
           count_if(stockhealth = 'Negative Stock') AS negative_stock
    FROM {{products}}
    GROUP BY productid, productname
),
product_demand AS (
    SELECT *, paid_cancels + unpaid_cancels AS cancels, kept + cancels AS lines,
           coalesce(lines * copies, 0) AS total_orders
    FROM demand LEFT JOIN catalogue USING (productid)
),
levels AS (
    SELECT total_orders, count_if(total_orders > 0) AS products, sum(lines) AS lines
    FROM (SELECT total_orders, 0 AS lines FROM product_demand
          UNION ALL
          SELECT 0, kept + paid_cancels + unpaid_cancels FROM demand)
    GROUP BY total_orders
),
level_shares AS (
    SELECT total_orders, products,
           sum(products) OVER (ORDER BY total_orders DESC) AS at_least,
           sum(products) OVER () AS all_products,
           sum(lines) OVER () AS market_lines
    FROM levels
),
top_levels AS (
    SELECT total_orders, market_lines
    FROM level_shares
    WHERE products > 0 AND at_least * 100 <= all_products * $top_percent
),
troubled AS (
    SELECT productid, productname, total_orders,
           {_percent_sql("total_orders", "market_lines")} AS total_orders_percent,
           {_percent_sql("cancels", "lines")} AS cancel_rate_percent,
           cancels * out_of_stock AS outofstock_cancels,
           {_percent_sql("outofstock_cancels", "total_orders")} AS outofstock_cancels_rate_percent,
           cancels * missing_stock AS missing_stock_cancels,
           cancels * negative_stock AS invalid_stock_cancels,
           unpaid_cancels * active AS payment_issue_cancels,
           cancels * copies AS cancelled_lines
    FROM product_demand JOIN top_levels USING (total_orders)
)
"""

_PRODUCTS_BY_VOLUME = Statement(_PROBLEM_PRODUCTS_CTE + """
SELECT * EXCEPT (cancelled_lines)
FROM troubled
WHERE cancel_rate_percent > $min_rate
ORDER BY cancelled_lines DESC, cancel_rate_percent DESC, payment_issue_cancels DESC,
         productid, productname
""")

_PRODUCTS_BY_RATE = Statement(_PROBLEM_PRODUCTS_CTE + """
SELECT * EXCEPT (cancelled_lines, total_orders_percent, payment_issue_cancels)
FROM troubled
WHERE cancel_rate_percent > $min_rate
ORDER BY cancel_rate_percent DESC, cancelled_lines, productid, productname
""")

# An order is late when its delay exceeds the mean non-negative delay, rounded to one decimal place.
_FLAGGED_ORDERS_CTE = """
WITH delays AS (
    SELECT *, datediff(actualdeliverydate, expecteddeliverydate) AS delay_days FROM {orders}
),
delay_counts AS (
    SELECT delay_days, count(*) AS orders FROM delays GROUP BY delay_days
),
usual_delay AS (
    SELECT round((sum(greatest(delay_days, 0) * orders) * 100BD
                  DIV sum(if(delay_days >= 0, orders, NULL))) * 0.01, 1) AS days
    FROM delay_counts
),
flagged_orders AS (
    SELECT *, int(orderstatus <=> 'CANCELLED') AS is_cancelled,
           coalesce(delay_days > (SELECT days FROM usual_delay), false) AS is_late
    FROM delays
    WHERE $city IS NULL OR shippingcity = $city
)
"""

_ORDERS_AND_COHORTS_CTE = _FLAGGED_ORDERS_CTE + """,
cohorts AS (
    SELECT customerid, if(registrationdate > $cutoff, 'New', 'Existing') AS cohort FROM {customers}
)
"""

# The status labels, including their typos, match what existing dashboards expect.
_DELIVERY_STATUS = Statement(_ORDERS_AND_COHORTS_CTE + """
SELECT orderid, customerid, cohort, is_cancelled, delay_days,
       if(actualdeliverydate IS NULL,
          if(expecteddeliverydate IS NULL, 'Cancelled', 'Not deliverd'),
          if(is_late, 'Late delivery', 'Intime delivey')) AS delivery_status
FROM flagged_orders JOIN cohorts USING (customerid)
""")

_COHORTS = Statement(_ORDERS_AND_COHORTS_CTE + f""",
buyers AS (
    SELECT customerid, count(*) AS orders, sum(is_cancelled) AS cancelled, count_if(is_late) AS late
    FROM flagged_orders
    GROUP BY customerid
),
accounts AS (
    SELECT customerid, cohort, count(*) AS copies FROM cohorts GROUP BY customerid, cohort
),
totals AS (
    SELECT cohort, count(*) AS customers, count_if(orders * copies > 1) AS repeaters,
           sum(orders * copies) AS orders, sum(cancelled * copies) AS cancelled,
           sum(late * copies) AS late
    FROM buyers JOIN accounts USING (customerid)
    GROUP BY cohort
)
SELECT cohort, customers AS total_customers, repeaters AS repeated_customers,
       {_percent_sql("repeaters", "customers")} AS repeated_customers_percent,
       orders AS total_orders, cancelled AS cancelled_orders,
       {_percent_sql("cancelled", "orders")} AS cancel_rate,
       {_percent_sql("nullif(late, 0)", "orders")} AS late_delivery_rate
FROM totals
""")

_SUPPLIERS = Statement("""
WITH market_orders AS (
    SELECT orderid, orderstatus <=> 'CANCELLED' AS cancelled,
           $any_payment OR paymentstatus <> 'PAID' AS unpaid,
           orderstatus <=> 'CANCELLED' AND date(actualdeliverydate) > expecteddeliverydate AS late,
           count(*) AS copies
    FROM {orders}
    WHERE shippingcity = $city
    GROUP BY ALL
),
demand AS (
    SELECT productid, sum(copies) AS lines,
           sum(if(cancelled, copies, 0)) AS cancels,
           sum(if(cancelled AND unpaid, copies, 0)) AS unpaid_cancels,
           sum(if(late, copies, 0)) AS late_cancels,
           sum(if(returnstatus = 'Completed', copies, 0)) AS completed,
           sum(if(returnstatus = 'Approved', copies, 0)) AS approved
    FROM {order_items} LEFT JOIN market_orders USING (orderid)
    WHERE orderid IS NOT NULL
    GROUP BY productid
    HAVING lines IS NOT NULL
),
catalogue AS (
    SELECT productid, supplierid, count(*) AS copies,
           count_if(productstatus = 'OUTOFSTOCK') AS out_of_stock,
           count_if(productstatus = 'ACTIVE') AS active,
           count_if(stockhealth = 'Negative Stock') AS negative_stock
    FROM {products}
    GROUP BY productid, supplierid
),
supply AS (
    SELECT supplierid, sum(lines * copies) AS lines, sum(lines * out_of_stock) AS stockouts,
           sum(cancels * copies) AS cancels, sum(cancels * out_of_stock) AS stockout_cancels,
           sum(unpaid_cancels * active) AS unpaid_cancels,
           sum(late_cancels * active) AS late_cancels,
           sum(completed * copies) AS completed, sum(approved * copies) AS approved,
           sum(lines * negative_stock) AS negative_stock
    FROM demand JOIN catalogue USING (productid)
    GROUP BY supplierid
),
listed AS (
    SELECT supplierid, count(*) AS copies FROM {suppliers} GROUP BY supplierid
)
SELECT supplierid,
       copies * lines AS products_supplied,
       copies * stockouts AS products_outofstock_count,
       copies * cancels AS total_cancelled_products,
       copies * stockout_cancels AS cancel_dueto_outofstock,
       copies * unpaid_cancels AS cancel_dueto_notpaid,
       copies * late_cancels AS due_to_delays_cancel,
       copies * completed AS total_returned,
       copies * approved AS total_return_approved,
       copies * negative_stock AS total_invalid_stocks
FROM supply JOIN listed USING (supplierid)
ORDER BY products_supplied DESC, products_outofstock_count DESC, supplierid
""")


def view_statements(
    city: str = MARKET_CITY, cutoff: date = NEW_CUSTOMER_CUTOFF
) -> dict[str, Statement]:
    """Return the gold view statements, keyed by the view names that dashboards and exports use."""
    return {
        "top_demand_cancelled_products": _PRODUCTS_BY_VOLUME.bind(
            city=city, top_percent=TOP_PERCENT, min_rate=HIGH_CANCEL_RATE
        ),
        "customer_behavior_metrics_cohort_view": _COHORTS.bind(
            city=city, cutoff=cutoff
        ),
        "supplier_fulfillment_metrics_portharcourt_view": _SUPPLIERS.bind(
            city=city, any_payment=False
        ),
    }


def top_demand_cancelled_products(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    city: str = MARKET_CITY,
    top_percent: float = TOP_PERCENT,
    min_rate: float = HIGH_CANCEL_RATE,
) -> DataFrame:
    """Return the city's top-demand products with high cancellation rates, and the likely causes.

    All counts are order line counts. A product is top-demand if it and all products with at least
    as many lines make up at most ``top_percent`` of the products ordered. Results are sorted by
    cancellation count, descending.
    """
    statement = _PRODUCTS_BY_VOLUME.bind(
        city=city, top_percent=top_percent, min_rate=min_rate
    )
    return statement.over(orders=orders, order_items=items, products=products)


def top_demand_by_cancel_rate(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    city: str = MARKET_CITY,
    top_percent: float = TOP_PERCENT,
    min_rate: float = HIGH_CANCEL_RATE,
) -> DataFrame:
    """Return the products of ``top_demand_cancelled_products`` by descending cancellation rate.

    Only stock-related cancellation causes are included.
    """
    statement = _PRODUCTS_BY_RATE.bind(
        city=city, top_percent=top_percent, min_rate=min_rate
    )
    return statement.over(orders=orders, order_items=items, products=products)


def with_lateness(orders: DataFrame) -> DataFrame:
    """Add ``delay_days``, ``is_cancelled`` and ``is_late`` (above the mean non-negative delay)."""
    statement = Statement(_FLAGGED_ORDERS_CTE + "SELECT * FROM flagged_orders")
    return statement.bind(city=None).over(orders=orders)


def order_delivery_status(
    orders: DataFrame,
    customers: DataFrame,
    city: str | None = MARKET_CITY,
    cutoff: date = NEW_CUSTOMER_CUTOFF,
) -> DataFrame:
    """Each of the city's orders with its customer's cohort, a cancel flag and a delivery status.

    Customers registered strictly after ``cutoff`` are new. A delivery is late if its delay exceeds
    the mean non-negative delay over all cities. Orders of unknown customers drop out.
    """
    return _DELIVERY_STATUS.bind(city=city, cutoff=cutoff).over(
        orders=orders, customers=customers
    )


def cohort_behavior(
    orders: DataFrame,
    customers: DataFrame,
    city: str | None = MARKET_CITY,
    cutoff: date = NEW_CUSTOMER_CUTOFF,
) -> DataFrame:
    """Compute repeat-purchase, cancellation and late-delivery rates per cohort.

    Pass ``city=None`` to include all cities. The late-delivery rate is null rather than 0 for a
    cohort with no late deliveries.
    """
    return _COHORTS.bind(city=city, cutoff=cutoff).over(
        orders=orders, customers=customers
    )


def supplier_fulfillment(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    city: str = MARKET_CITY,
    any_payment: bool = False,
) -> DataFrame:
    """Count the city's order lines, stockouts, cancellations by cause and returns per supplier.

    If ``any_payment`` is set, ``cancel_dueto_notpaid`` also includes paid cancellations of active
    products. Results are sorted by order line count, descending.
    """
    return _SUPPLIERS.bind(city=city, any_payment=any_payment).over(
        orders=orders, order_items=items, products=products, suppliers=suppliers
    )
