"""DuckDB reference queries for the ``orders`` plans at the default ``as_of`` time."""

from shelfward.plans.shared_sql import (
    INVENTORY_CTE,
    OPEN_STATUSES,
    TODAY,
    count_where,
    parse_date,
)

_PARSED_ORDERS_CTE = f"""dated AS (
    SELECT DISTINCT *, {parse_date("order_date")} AS ordered, {parse_date("requested_delivery_date")} AS requested,
           {parse_date("actual_delivery_date")} AS delivered
    FROM distribution_orders)"""

_OPEN_LINES_CTE = f"""open_lines AS (
    SELECT DISTINCT order_id, material_component_batch AS batch_lot FROM allocations
    WHERE order_status IN {OPEN_STATUSES} AND order_id IS NOT NULL AND material_component_batch IS NOT NULL)"""

ORDERS_PAST_SHIP_BY_DATE = f"""WITH {INVENTORY_CTE}, {_PARSED_ORDERS_CTE}, {_OPEN_LINES_CTE}
SELECT order_id, batch_lot, min(expiry_date - coalesce(dnsa, 0)::INTEGER) AS ship_by,
       greatest(max(requested), {TODAY}) AS needed_on, (needed_on - ship_by)::INTEGER AS days_over
FROM open_lines JOIN held ON lot_number = batch_lot LEFT JOIN dated ON order_number = order_id
GROUP BY 1, 2 HAVING ship_by < needed_on"""

OVERDUE_ORDER_AGING = f"""WITH {_PARSED_ORDERS_CTE},
overdue AS (
    SELECT min(trial_alias) AS trial_alias, ({TODAY} - min(requested))::INTEGER AS age FROM dated
    WHERE order_number IS NOT NULL GROUP BY order_number
    HAVING bool_or(status IN {OPEN_STATUSES}) AND bool_and(actual_delivery_date IS NULL) AND age > 0)
SELECT trial_alias,
       CASE WHEN age > 90 THEN '91+' WHEN age >= 60 THEN '60-90' WHEN age >= 30 THEN '30-59' ELSE '1-29' END
           AS age_band,
       count(*) AS overdue_orders, max(age) AS oldest_days
FROM overdue GROUP BY 1, 2"""

DELIVERY_PERFORMANCE = f"""WITH {_PARSED_ORDERS_CTE}
SELECT trial_alias, order_date[:7] AS order_month, count(*) AS deliveries,
       {count_where("delivered <= requested")} AS on_time, avg(delivered - ordered) AS mean_transit_days,
       median(delivered - ordered) AS median_transit_days
FROM dated WHERE requested IS NOT NULL AND delivered >= ordered GROUP BY 1, 2"""

LOT_RELEASE_AT_ORDER = f"""WITH {_PARSED_ORDERS_CTE},
lines AS (
    SELECT order_id, material_component_batch AS batch_lot, min(ordered) AS placed
    FROM allocations JOIN dated ON order_number = order_id
    WHERE material_component_batch IS NOT NULL AND ordered IS NOT NULL GROUP BY 1, 2),
decisions AS (
    SELECT batch_number, usage_decision_code AS decision_code, {parse_date("usage_decision_date")} AS decided_on
    FROM inspection_lots WHERE usage_decision_code IN ('A', 'B', 'C'))
SELECT order_id, batch_lot, placed AS order_date, decision_code, decided_on,
       coalesce(decision_code <> 'C', false) AS released
FROM lines LEFT JOIN decisions ON batch_number = batch_lot AND decided_on <= placed
QUALIFY row_number() OVER (PARTITION BY order_id, batch_lot ORDER BY decided_on DESC, decision_code DESC) = 1"""

REJECTED_LOT_TRACE = f"""WITH RECURSIVE {_OPEN_LINES_CTE},
feeds AS MATERIALIZED (
    SELECT DISTINCT material_component_batch AS feeder, batch_number AS fed
    FROM allocations JOIN inspection_lots ON order_number = order_id WHERE batch_number IS NOT NULL),
traced(lot_number, hops, source_lot) USING KEY (lot_number) AS (
    SELECT batch_number, 0, batch_number FROM inspection_lots
    WHERE usage_decision_code = 'C' AND batch_number IS NOT NULL
    UNION
    SELECT fed, min(hops) + 1, min(source_lot) FROM traced JOIN feeds ON feeder = lot_number
    WHERE fed NOT IN (SELECT lot_number FROM recurring.traced) GROUP BY fed)
SELECT lot_number, hops, source_lot, count(order_id) AS open_orders
FROM traced LEFT JOIN open_lines ON batch_lot = lot_number GROUP BY ALL"""

COMPETING_ORDER_GROUPS = f"""WITH RECURSIVE {_OPEN_LINES_CTE},
labelled(order_id, group_id) USING KEY (order_id) AS (
    SELECT order_id, order_id FROM open_lines
    UNION
    SELECT order_id, min(offered)
    FROM (SELECT batch_lot, min(group_id) AS offered FROM labelled JOIN open_lines USING (order_id) GROUP BY 1)
    JOIN open_lines USING (batch_lot) JOIN recurring.labelled known USING (order_id)
    WHERE offered < known.group_id GROUP BY 1),
sizes AS (
    SELECT group_id, count(DISTINCT order_id) AS group_orders, count(DISTINCT batch_lot) AS group_lots
    FROM labelled JOIN open_lines USING (order_id) GROUP BY 1)
SELECT order_id, group_id, group_orders, group_lots FROM labelled JOIN sizes USING (group_id)"""

# Expected output of late_delivery_risk, excluding the model's score.
DELIVERY_OUTCOMES = f"""WITH {_PARSED_ORDERS_CTE}
SELECT order_number, min(delivered) > min(requested) AS late FROM dated WHERE order_number IS NOT NULL
GROUP BY 1 HAVING min(ordered) >= DATE '2025-08-01' AND min(requested) IS NOT NULL"""
