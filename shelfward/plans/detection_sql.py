"""DuckDB reference queries for the ``detection`` plans at the default ``as_of`` time."""

from shelfward.plans.shared_sql import (
    DETECTOR_CTES,
    NOW,
    OPEN_STATUSES,
    SEVERITY_COUNTS,
    count_where,
    build_detector_ctes,
)

EXPIRY_ALERTS = f"WITH {DETECTOR_CTES} SELECT * EXCLUDE (run_time) FROM expiring"

SHORTFALL_PREDICTIONS = f"WITH {DETECTOR_CTES} SELECT * EXCLUDE (run_time) FROM short"

OPEN_ALLOCATED_LOTS = f"WITH {DETECTOR_CTES} SELECT * EXCLUDE (run_time) FROM pairs"

TRIAL_CONSUMPTION_RATES = f"WITH {DETECTOR_CTES} SELECT * EXCLUDE (run_time) FROM rates"

STOCK_BY_LOCATION = f"WITH {DETECTOR_CTES} SELECT trial_alias, location, material, total_stock FROM cover"

STOCK_COVER = f"""WITH {DETECTOR_CTES}
SELECT trial_alias, location, material, total_stock, rate AS packages_per_week, default_rate, weeks_of_cover
FROM cover"""

DAILY_REPLAY = f"""WITH {build_detector_ctes(f"range({NOW}, {NOW} + INTERVAL 21 DAY, INTERVAL 1 DAY)")}
SELECT run_time AS run_timestamp, alert_type, severity, trial_alias, location, batch_lot,
       material_description, order_id, days_until_expiry, current_quantity, weeks_until_stockout,
       projected_shortage_date
FROM alerts"""

ALERT_ROLLUP = f"""WITH {DETECTOR_CTES}
SELECT CASE grouping(trial_alias, location) WHEN 0 THEN 'location' WHEN 1 THEN 'trial' ELSE 'all' END AS level,
       trial_alias, location, count(*) AS total_alerts, {SEVERITY_COUNTS},
       {count_where("alert_type = 'EXPIRY_ALERT'")} AS expiry,
       {count_where("alert_type = 'SHORTFALL_PREDICTION'")} AS shortfall
FROM alerts GROUP BY ROLLUP (trial_alias, location)"""

MOST_URGENT_LOTS = f"""WITH {DETECTOR_CTES},
lots AS (
    SELECT location, batch_lot, min(days_until_expiry) AS days_left, count(DISTINCT order_id) AS open_orders
    FROM expiring WHERE days_until_expiry >= 0 GROUP BY ALL)
SELECT location,
       row_number() OVER (PARTITION BY location ORDER BY days_left, open_orders DESC, batch_lot)::INTEGER
           AS position,
       batch_lot, days_left AS days_until_expiry, open_orders
FROM lots QUALIFY position <= 5"""

TRIAL_RISK_SCORECARD = f"""WITH {DETECTOR_CTES},
card AS (
    SELECT trial_alias,
           (SELECT count(*) FROM expiring WHERE trial_alias = t.trial_alias) AS expiry_alerts,
           (SELECT count(*) FROM short WHERE trial_alias = t.trial_alias) AS shortfall_alerts,
           (SELECT count(*) FROM alerts WHERE trial_alias = t.trial_alias AND severity = 'CRITICAL')
               AS critical_alerts,
           (SELECT min(weeks_until_stockout) FROM short WHERE trial_alias = t.trial_alias) AS min_weeks,
           coalesce((SELECT total_patients FROM rates WHERE trial_alias = t.trial_alias), 0) AS patients,
           (SELECT count(DISTINCT order_id) FROM allocations
            WHERE trial_alias = t.trial_alias AND order_status IN {OPEN_STATUSES}) AS open_orders
    FROM (SELECT DISTINCT trial_alias FROM inventory WHERE trial_alias IS NOT NULL) t)
SELECT *, rank() OVER (ORDER BY critical_alerts DESC, patients DESC) AS risk_rank FROM card"""
