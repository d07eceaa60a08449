"""DuckDB reference queries for the output the ``monitoring`` plans read back, at the default ``as_of`` time."""

from shelfward.plans.shared_sql import (
    DETECTOR_CTES,
    DUE_DATE,
    SEVERITY_COUNTS,
    count_where,
    build_detector_ctes,
)

_RUN_ID = "'WD-2025-11-13-080000' AS run_id"
_SUMMARY_CTE = (
    f"summary AS (SELECT count(*) AS total_alerts, {SEVERITY_COUNTS} FROM alerts)"
)
_RUN_TIMESTAMPS = "[TIMESTAMP '2025-11-13 14:30:00', TIMESTAMP '2025-11-14 08:00:00', TIMESTAMP '2025-11-15 08:00:00']"

FINDINGS_TABLE_SETUP = """
WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM findings_history) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows)
SELECT column_name, ordinal_position::INTEGER AS position,
       (SELECT count(*) FROM findings_history) AS table_rows, filled_rows,
       column_name IN ('id', 'alert_type') AS required,
       CASE WHEN column_name IN ('run_timestamp', 'created_at') THEN 'now'
            WHEN column_name IN ('email_sent', 'acknowledged') THEN 'false'
            WHEN column_name = 'id' THEN 'next' END AS default_value
FROM filled JOIN information_schema.columns USING (column_name) WHERE table_name = 'findings_history'"""

# Excludes id, created_at and details: the table generates the first two and controls how details is serialized.
APPENDED_FINDINGS = f"""WITH {DETECTOR_CTES}
SELECT run_time AS run_timestamp, alert_type, severity, trial_alias, location, batch_lot,
       material_description, expiry_date, days_until_expiry, current_quantity, projected_shortage_date,
       weekly_consumption_rate, weeks_until_stockout, recommended_action, false AS email_sent,
       false AS acknowledged, NULL::VARCHAR AS acknowledged_by, NULL::TIMESTAMP AS acknowledged_at
FROM alerts"""

ALERT_REPORT = f"""WITH {DETECTOR_CTES}, {_SUMMARY_CTE}
SELECT {_RUN_ID}, '2025-11-13T08:00:00' AS run_timestamp, summary.*, lower(alert_type) || 's' AS section,
       lower(severity) AS bucket, trial_alias, location, batch_lot, material_description,
       {DUE_DATE}::VARCHAR AS due_date, current_quantity, order_id, total_patients, recommended_action
FROM summary, alerts"""

REPORT_LIST_LENGTHS = f"""WITH {DETECTOR_CTES}, {_SUMMARY_CTE}
SELECT {_RUN_ID}, summary.*,
       e.critical AS expiry_alerts_critical, e.high AS expiry_alerts_high, e.medium AS expiry_alerts_medium,
       s.critical AS shortfall_predictions_critical, s.high AS shortfall_predictions_high,
       s.medium AS shortfall_predictions_medium
FROM summary, (SELECT {SEVERITY_COUNTS} FROM expiring) e, (SELECT {SEVERITY_COUNTS} FROM short) s"""

ALERT_BUCKET_EXPORT = f"""WITH {DETECTOR_CTES}
SELECT alert_type, severity, count(run_time) AS alerts, count(DISTINCT trial_alias) AS trials,
       min({DUE_DATE}) AS first_due, max({DUE_DATE}) AS last_due
FROM buckets LEFT JOIN alerts USING (alert_type, severity) GROUP BY ALL"""

MONITORING_CYCLE = f"""WITH {DETECTOR_CTES},
counted AS (
    SELECT alert_type, severity, {count_where("is_new")} AS detected, count(is_new) AS table_rows
    FROM buckets LEFT JOIN (
        SELECT alert_type, severity, true AS is_new FROM alerts
        UNION ALL SELECT alert_type, severity, false FROM findings_history) USING (alert_type, severity)
    GROUP BY ALL)
SELECT {_RUN_ID}, alert_type, severity, detected, detected AS stored, detected AS reported, table_rows
FROM counted"""

DAILY_RUNS_WITH_RESTART = f"""WITH {build_detector_ctes(_RUN_TIMESTAMPS)}
SELECT run_time AS run_timestamp, strftime(run_time, 'WD-%Y-%m-%d-%H%M%S') AS run_id,
       count(alert_type) AS total_alerts, {SEVERITY_COUNTS}, 1::BIGINT AS reports
FROM runs LEFT JOIN alerts USING (run_time) GROUP BY run_time"""

DATABASE_MONITORING_CYCLE = f"""WITH {DETECTOR_CTES}
SELECT alert_type, severity, trial_alias, count(*) AS findings, min({DUE_DATE}) AS first_due
FROM alerts GROUP BY ALL"""

DATABASE_TO_REPORT_RUN = f"""WITH {DETECTOR_CTES},
measured AS (
    SELECT *, (length(trial_alias) > 100 OR length(location) > 200 OR length(batch_lot) > 100
               OR length(material_description) > 500) IS TRUE AS too_long
    FROM alerts)
SELECT {_RUN_ID}, alert_type, severity,
       {count_where("NOT too_long AND NOT (SELECT bool_or(too_long) FROM measured)")} AS stored_at_first,
       {count_where("NOT too_long")} AS stored, {count_where("too_long")} AS set_aside, count(too_long) AS reported
FROM buckets LEFT JOIN measured USING (alert_type, severity) GROUP BY alert_type, severity"""
