"""DuckDB reference queries for the ``history`` plans with default parameters."""

from shelfward.plans.shared_sql import (
    DETECTOR_CTES,
    HISTORY_CTE,
    RISK_KEY_COLUMNS,
    UPDATES_CTE,
    count_where,
)

_CRITICAL_COUNT = count_where("severity = 'CRITICAL'")
_LAST_RUN = "(SELECT max(run_timestamp) FROM history)"
_KNOWN_TYPE = "alert_type IN ('EXPIRY_ALERT', 'SHORTFALL_PREDICTION')"

FINDINGS_LOOKUP = f"""WITH {HISTORY_CTE}
SELECT id, run_timestamp, alert_type, severity, trial_alias, location, batch_lot, expiry_date,
       days_until_expiry, current_quantity, recommended_action
FROM history
WHERE run_timestamp >= '2025-10-20' AND run_timestamp < '2025-11-10' AND alert_type = 'EXPIRY_ALERT'
  AND severity IN ('CRITICAL', 'HIGH') AND trial_alias = 'ST-1000000-KVA' AND NOT acknowledged"""

HISTORY_REPORT_BACKFILL = f"""WITH {HISTORY_CTE}
SELECT run_timestamp, strftime(run_timestamp, 'WD-%Y-%m-%d-%H%M%S') AS run_id,
       strftime(run_timestamp, '%Y%m%d_%H%M%S') AS file_stamp,
       replace(strftime(run_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS run_time_text,
       count(*) AS total_alerts,
       {count_where(f"{_KNOWN_TYPE} AND severity = 'CRITICAL'")} AS critical,
       {count_where(f"{_KNOWN_TYPE} AND severity = 'HIGH'")} AS high,
       {count_where(f"{_KNOWN_TYPE} AND severity = 'MEDIUM'")} AS medium
FROM history GROUP BY run_timestamp"""

FINDINGS_RUN_TREND = f"""WITH {HISTORY_CTE},
grid AS (SELECT * FROM (SELECT DISTINCT trial_alias FROM history), (SELECT DISTINCT run_timestamp FROM history)),
counted AS (
    SELECT g.trial_alias, g.run_timestamp, count(id) AS findings, {_CRITICAL_COUNT} AS critical
    FROM grid g
    LEFT JOIN history h ON h.trial_alias IS NOT DISTINCT FROM g.trial_alias AND h.run_timestamp = g.run_timestamp
    GROUP BY ALL)
SELECT *, findings - lag(findings) OVER (PARTITION BY trial_alias ORDER BY run_timestamp) AS findings_change
FROM counted"""

FINDINGS_BY_ORDER = f"""WITH {HISTORY_CTE},
parsed AS (
    SELECT *, CASE WHEN json_valid(details) THEN details ELSE 'null' END AS doc
    FROM history WHERE alert_type = 'EXPIRY_ALERT')
SELECT doc ->> '$.order_id' AS order_id, count(*) AS findings, count(DISTINCT batch_lot) AS lots,
       count(DISTINCT run_timestamp) AS runs, min(run_timestamp) AS first_run, max(run_timestamp) AS last_run,
       last(CASE WHEN json_type(doc, '$.order_status') = 'VARCHAR' THEN doc ->> '$.order_status' END
            ORDER BY run_timestamp, id) AS last_status
FROM parsed WHERE json_type(doc, '$.order_id') = 'VARCHAR' GROUP BY 1"""

# Relies on the three severity labels sorting alphabetically from most to least severe.
ALERT_CHANGES_SINCE_LAST_RUN = f"""WITH {DETECTOR_CTES}, {HISTORY_CTE},
sides AS (
    SELECT {RISK_KEY_COLUMNS}, severity AS was FROM history
    WHERE run_timestamp = {_LAST_RUN} AND severity IN ('CRITICAL', 'HIGH', 'MEDIUM')
    UNION ALL BY NAME SELECT {RISK_KEY_COLUMNS}, severity AS has FROM alerts)
SELECT {RISK_KEY_COLUMNS}, min(was) AS severity_before, min(has) AS severity_now,
       CASE WHEN min(was) IS NULL THEN 'new' WHEN min(has) IS NULL THEN 'gone'
            WHEN min(has) < min(was) THEN 'worse' WHEN min(has) > min(was) THEN 'better' ELSE 'same'
       END AS movement
FROM sides GROUP BY {RISK_KEY_COLUMNS}"""

RISK_EPISODES = f"""WITH {HISTORY_CTE},
run_order AS (
    SELECT run_timestamp, lag(run_timestamp) OVER (ORDER BY run_timestamp) AS run_before
    FROM (SELECT DISTINCT run_timestamp FROM history)),
sightings AS (
    SELECT {RISK_KEY_COLUMNS}, run_timestamp, {_CRITICAL_COUNT} > 0 AS critical,
           lag(run_timestamp) OVER (PARTITION BY {RISK_KEY_COLUMNS} ORDER BY run_timestamp)
               IS DISTINCT FROM any_value(run_before) AS returned
    FROM history JOIN run_order USING (run_timestamp) GROUP BY {RISK_KEY_COLUMNS}, run_timestamp),
episodes AS (
    SELECT *, sum(returned::INTEGER) OVER (PARTITION BY {RISK_KEY_COLUMNS} ORDER BY run_timestamp) AS episode FROM sightings)
SELECT {RISK_KEY_COLUMNS}, min(run_timestamp) AS first_run, max(run_timestamp) AS last_run, count(*) AS runs,
       min(run_timestamp) FILTER (critical) AS first_critical, max(run_timestamp) = {_LAST_RUN} AS ongoing
FROM episodes GROUP BY {RISK_KEY_COLUMNS}, episode"""

RISK_REGISTER = f"""WITH {HISTORY_CTE}
SELECT {RISK_KEY_COLUMNS}, min(run_timestamp) AS first_seen, max(run_timestamp) AS last_seen,
       count(DISTINCT run_timestamp) AS runs_seen, last(severity ORDER BY run_timestamp, id) AS severity,
       last(id ORDER BY run_timestamp, id) AS finding_id, max(run_timestamp) = {_LAST_RUN} AS is_open
FROM history GROUP BY {RISK_KEY_COLUMNS}"""

FINDING_STATUS_MERGE = f"""WITH {HISTORY_CTE}, {UPDATES_CTE},
emailed AS (
    SELECT DISTINCT finding_id AS id, true AS sent FROM updates
    WHERE update_type = 'email_sent' AND event_at IS NOT NULL),
decided AS (
    SELECT finding_id AS id, update_type = 'acknowledged' AS answered, actor, event_at FROM updates
    WHERE update_type IN ('acknowledged', 'reopened') AND event_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY finding_id ORDER BY event_at DESC, update_id DESC) = 1)
SELECT id, coalesce(sent, email_sent) AS email_sent, coalesce(answered, acknowledged) AS acknowledged,
       CASE WHEN answered THEN actor WHEN answered IS NULL THEN acknowledged_by END AS acknowledged_by,
       CASE WHEN answered THEN event_at WHEN answered IS NULL THEN acknowledged_at END AS acknowledged_at
FROM history LEFT JOIN emailed USING (id) LEFT JOIN decided USING (id)"""

ACKNOWLEDGEMENT_LATENCY = f"""WITH {HISTORY_CTE}, {UPDATES_CTE},
answers AS (
    SELECT finding_id AS id, min(event_at) AS answered_at FROM updates
    WHERE update_type = 'acknowledged' GROUP BY ALL),
waits AS (
    SELECT alert_type, severity,
           (epoch_us(least(acknowledged_at, answered_at)) - epoch_us(run_timestamp)) / 3600e6 AS wait
    FROM history LEFT JOIN answers USING (id))
SELECT alert_type, severity, count(*) AS findings, count(wait) AS acknowledged,
       quantile_cont(wait, 0.5) AS median_hours, quantile_cont(wait, 0.9) AS p90_hours
FROM waits GROUP BY ALL"""

EMAIL_OUTBOX = f"""WITH {HISTORY_CTE}
SELECT trial_alias, run_timestamp, count(*) AS findings, {_CRITICAL_COUNT} AS critical,
       min(id) AS first_id, max(id) AS last_id
FROM history WHERE run_timestamp = {_LAST_RUN} AND email_sent IS NOT TRUE GROUP BY ALL"""
