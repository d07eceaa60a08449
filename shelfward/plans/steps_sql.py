"""DuckDB reference queries for the ``steps`` plans at the default ``as_of`` time."""

from shelfward.plans.shared_sql import (
    DETECTOR_CTES,
    DUE_DATE,
    HISTORY_CTE,
    HORIZON_END,
    OPEN_STATUSES,
    RISK_KEY_COLUMNS,
    SEVERITY_COUNTS,
    as_double,
    days_until,
    expiry_severity_sql,
)

_SELECT = f"WITH {DETECTOR_CTES} SELECT"
_INVENTORY_COLUMNS = f"lot_number AS batch_lot, warehouse_name AS location, expiry_date, {as_double('qty')} AS quantity"
_DAYS_UNTIL_EXPIRY_COLUMN = f"{days_until('expiry_date')} AS days_until_expiry"
_POSITION_COLUMNS = "trial_alias, location, material"
_SHORTFALL_COLUMNS = "trial_alias, location, material_description AS material, weeks_until_stockout AS weeks_of_cover"

OPEN_ORDER_FILTER = f"""
SELECT * RENAME (material_component_batch AS batch_lot) FROM allocations WHERE order_status IN {OPEN_STATUSES}"""

QUANTITY_CAST = (
    f"{_SELECT} lot_number, actual_qty, {as_double('qty')} AS quantity FROM held"
)

LENIENT_DATE_PARSE = f"{_SELECT} lot_number, expiration_date, expiry_date FROM held"

DAYS_UNTIL_EXPIRY = (
    f"{_SELECT} {_INVENTORY_COLUMNS}, {_DAYS_UNTIL_EXPIRY_COLUMN} FROM held"
)

EXPIRY_HORIZON_FILTER = (
    f"{_SELECT} {_INVENTORY_COLUMNS} FROM held WHERE expiry_date <= {HORIZON_END}"
)

EXPIRY_SEVERITY = f"""{_SELECT} {_INVENTORY_COLUMNS}, {_DAYS_UNTIL_EXPIRY_COLUMN}, {expiry_severity_sql("days_until_expiry")} AS severity
FROM held WHERE days_until_expiry <= 90"""

ALLOCATION_PROJECTION = f"""{_SELECT}
batch_lot, trial_alias, material_description, order_id, order_status, location, expiry_date, quantity
FROM pairs"""

ALLOCATION_INVENTORY_JOIN = (
    f"{_SELECT} batch_lot, count(*) AS pairs FROM pairs GROUP BY 1"
)

EXPIRY_RECOMMENDATION = f"""{_SELECT}
DISTINCT batch_lot, severity, days_until_expiry, recommended_action FROM expiring"""

EXPIRY_ALERT_RECORD = f"""{_SELECT} * EXCLUDE (run_time, order_id, order_status, recommended_action),
struct_pack(order_id, order_status) AS details, recommended_action FROM expiring"""

STRICT_DATE_PARSE = f"""{_SELECT}
trial_alias, visit_date, visit_day, visit_date IS NOT NULL AND visit_day IS NULL AS stops_strict_run
FROM seen"""

RECENT_VISIT_FILTER = f"""{_SELECT}
trial_alias, patient, visit_day AS visit_date FROM seen WHERE visit_day >= DATE '2025-08-13'"""

MONTH_KEY = f"""{_SELECT}
trial_alias, strftime(visit_day, '%Y-%m') AS visit_month, count(*) AS visits FROM seen GROUP BY 1, 2"""

TRIAL_VISIT_COUNTS = f"{_SELECT} trial_alias, total_patients, total_visits FROM rates"

SAFE_RATIO = f"""{_SELECT}
trial_alias, total_patients, total_visits, total_visits / nullif(total_patients, 0) AS visits_per_patient
FROM rates"""

VISITS_PER_ACTIVE_MONTH = (
    f"{_SELECT} trial_alias, active_months, visits_per_month FROM rates"
)

WEEKLY_CONSUMPTION = (
    f"{_SELECT} trial_alias, visits_per_month, packages_per_week FROM rates"
)

POSITIVE_STOCK_HAVING = f"{_SELECT} {_POSITION_COLUMNS} FROM stock WHERE net > 0"

STOCK_DEMAND_LEFT_JOIN = f"""{_SELECT}
s.trial_alias, location, material, {as_double("net")} AS total_stock, r.* EXCLUDE (run_time, trial_alias)
FROM stock s LEFT JOIN rates r ON r.trial_alias IS NOT DISTINCT FROM s.trial_alias WHERE net > 0"""

NULL_DEFAULTS = (
    f"{_SELECT} {_POSITION_COLUMNS}, rate AS packages_per_week, default_rate FROM cover"
)

WEEKS_OF_COVER = f"{_SELECT} {_POSITION_COLUMNS}, weeks_of_cover FROM cover"

SHORTFALL_SEVERITY = f"{_SELECT} {_SHORTFALL_COLUMNS}, severity FROM short"

SHORTFALL_HORIZON_FILTER = f"{_SELECT} {_SHORTFALL_COLUMNS} FROM short"

PROJECTED_SHORTAGE_DATE = (
    f"{_SELECT} {_SHORTFALL_COLUMNS}, projected_shortage_date FROM short"
)

SHORTFALL_RECOMMENDATION = (
    f"{_SELECT} severity, weeks_until_stockout, recommended_action FROM short"
)

SHORTFALL_ALERT_RECORD = f"""{_SELECT} * EXCLUDE (run_time, total_patients, visits_per_month, recommended_action),
struct_pack(total_patients, visits_per_month) AS details, recommended_action FROM short"""

ALERTS_UNION = f"""{_SELECT}
* EXCLUDE (run_time, order_id, order_status, total_patients, visits_per_month) FROM alerts"""

DETAILS_JSON = f"""{_SELECT} {RISK_KEY_COLUMNS},
CASE alert_type WHEN 'EXPIRY_ALERT' THEN to_json(struct_pack(order_id, order_status))
                ELSE to_json(struct_pack(total_patients, visits_per_month)) END::VARCHAR AS details
FROM alerts"""

SEVERITY_SUMMARY = f"{_SELECT} count(*) AS total_alerts, {SEVERITY_COUNTS} FROM alerts"

ALERT_BUCKET_SPLIT = f"""{_SELECT} alert_type, severity, count(run_time) AS alerts
FROM buckets LEFT JOIN alerts USING (alert_type, severity) GROUP BY ALL"""

ISO_DATE_FORMAT = f"""WITH {HISTORY_CTE}
SELECT id, replace(strftime(run_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS run_time_text,
       strftime({DUE_DATE}, '%Y-%m-%d') AS due_date_text
FROM history"""

RUN_ID = f"WITH {HISTORY_CTE} SELECT id, strftime(run_timestamp, 'WD-%Y-%m-%d-%H%M%S') AS run_id FROM history"
