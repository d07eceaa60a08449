"""DuckDB SQL fragments shared by the other ``_sql`` modules. They favor readability over performance."""

OPEN_STATUSES = "('Released', 'In Progress', 'Created')"
NOW = "TIMESTAMP '2025-11-13 08:00:00'"
TODAY = "DATE '2025-11-13'"
HORIZON_END = "DATE '2026-02-12'"
RISK_KEY_COLUMNS = "alert_type, trial_alias, location, batch_lot, material_description"
DUE_DATE = "coalesce(expiry_date, projected_shortage_date)"


def parse_date(column: str) -> str:
    """Return SQL that parses a string column as an ISO date, or null if invalid."""
    well_formed = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {column} NOT LIKE '0000%'"
    return f"(CASE WHEN {well_formed} THEN try_cast({column} AS DATE) END)"


def parse_decimal(column: str) -> str:
    """Return SQL that parses a string column as an exact decimal, or null if invalid."""
    well_formed = f"regexp_full_match({column}, '-?[0-9]{{1,18}}([.][0-9]{{1,6}})?')"
    return f"(CASE WHEN {well_formed} THEN try_cast({column} AS DECIMAL(28, 6)) END)"


def as_double(decimal: str) -> str:
    """Return SQL that casts a decimal to the nearest double."""
    return f"({decimal})::VARCHAR::DOUBLE"


def as_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def days_until(target_date: str, as_of: str = NOW) -> str:
    """Return SQL for the days from ``as_of`` to the start of ``target_date``, rounded down."""
    return f"floor((epoch_us({target_date}::TIMESTAMP) - epoch_us({as_of})) / 86400e6)::INTEGER"


def count_where(condition: str) -> str:
    """Return SQL that counts the rows matching a condition."""
    return f"count(*) FILTER ({condition})"


def expiry_severity_sql(days: str) -> str:
    """Return SQL that maps days until expiry to a severity."""
    return f"CASE WHEN {days} < 30 THEN 'CRITICAL' WHEN {days} < 60 THEN 'HIGH' WHEN {days} <= 90 THEN 'MEDIUM' END"


def shortfall_severity_sql(weeks: str) -> str:
    """Return SQL that maps weeks of cover to a severity."""
    return f"CASE WHEN {weeks} < 2 THEN 'CRITICAL' WHEN {weeks} < 4 THEN 'HIGH' WHEN {weeks} < 8 THEN 'MEDIUM' END"


SEVERITY_COUNTS = f"""
    {count_where("severity = 'CRITICAL'")} AS critical,
    {count_where("severity = 'HIGH'")} AS high,
    {count_where("severity = 'MEDIUM'")} AS medium"""

INVENTORY_CTE = f"""held AS (
    SELECT *, {parse_date("expiration_date")} AS expiry_date, {parse_decimal("actual_qty")} AS qty FROM inventory)"""

VISITS_CTE = f"seen AS (SELECT *, {parse_date('visit_date')} AS visit_day FROM visits)"

HISTORY_CTE = f"""history AS (
    SELECT * REPLACE ({as_utc("run_timestamp")} AS run_timestamp, {as_utc("acknowledged_at")} AS acknowledged_at)
    FROM findings_history)"""

UPDATES_CTE = f"updates AS (SELECT * REPLACE ({as_utc('event_at')} AS event_at) FROM finding_updates)"


def build_detector_ctes(run_times: str) -> str:
    """Build the detector CTEs, ending in ``alerts``, for each timestamp in the SQL list ``run_times``."""
    return f"""{INVENTORY_CTE}, {VISITS_CTE},
runs AS (SELECT unnest({run_times}) AS run_time),
buckets AS (
    SELECT alert_type, unnest(['CRITICAL', 'HIGH', 'MEDIUM']) AS severity
    FROM (VALUES ('EXPIRY_ALERT'), ('SHORTFALL_PREDICTION')) t(alert_type)),
pairs AS (
    SELECT run_time, lot_number AS batch_lot, a.trial_alias, material_description, expiry_date,
           {days_until("expiry_date", "run_time")} AS days_until_expiry,
           warehouse_name AS location, {as_double("qty")} AS quantity, order_id, order_status
    FROM runs, allocations a JOIN held ON material_component_batch = lot_number
    WHERE order_status IN {OPEN_STATUSES}),
expiring AS (
    SELECT run_time, 'EXPIRY_ALERT' AS alert_type, {expiry_severity_sql("days_until_expiry")} AS severity,
           trial_alias, location, batch_lot, material_description, expiry_date, days_until_expiry,
           coalesce(quantity, 0) AS current_quantity, order_id, order_status,
           printf(CASE severity
               WHEN 'CRITICAL' THEN 'URGENT: Expedite shipment or reallocate batch %s immediately'
               WHEN 'HIGH' THEN 'Plan shipment for batch %s within 2 weeks'
               ELSE 'Monitor batch %s' END || ' - expires in %d days', batch_lot, days_until_expiry
           ) AS recommended_action
    FROM pairs WHERE days_until_expiry <= 90),
rates AS (
    SELECT run_time, trial_alias, count(DISTINCT patient) AS total_patients, count(*) AS total_visits,
           count(DISTINCT visit_date[:7]) AS active_months, total_visits / active_months AS visits_per_month,
           visits_per_month * 2 / 4.33::DOUBLE AS packages_per_week
    FROM runs JOIN seen ON visit_day >= run_time::DATE - INTERVAL 3 MONTH
    GROUP BY run_time, trial_alias),
stock AS (
    SELECT trial_alias, warehouse_name AS location, description AS material, sum(qty) AS net
    FROM held GROUP BY ALL),
cover AS (
    SELECT s.run_time, s.trial_alias, location, material, net, {as_double("net")} AS total_stock,
           total_patients, visits_per_month, coalesce(r.packages_per_week, 10) AS rate,
           r.packages_per_week IS NULL AS default_rate, total_stock / rate AS weeks_of_cover
    FROM (SELECT * FROM runs, stock WHERE net > 0) s
    LEFT JOIN rates r ON r.run_time = s.run_time AND r.trial_alias IS NOT DISTINCT FROM s.trial_alias),
short AS (
    SELECT run_time, 'SHORTFALL_PREDICTION' AS alert_type, {shortfall_severity_sql("weeks_of_cover")} AS severity,
           trial_alias, location, material AS material_description, total_stock AS current_quantity,
           rate AS weekly_consumption_rate, weeks_of_cover AS weeks_until_stockout,
           (run_time + to_microseconds((weeks_of_cover * 604800e6)::BIGINT))::DATE AS projected_shortage_date,
           total_patients, visits_per_month,
           printf(CASE severity
               WHEN 'CRITICAL' THEN 'URGENT: Initiate emergency order'
               WHEN 'HIGH' THEN 'Expedite regular order'
               ELSE 'Plan replenishment' END || ' for %s at %s - stockout in %.1f weeks',
               coalesce(trial_alias, 'None'), coalesce(location, 'None'), weeks_of_cover
           ) AS recommended_action
    FROM cover WHERE weeks_of_cover < 8),
alerts AS (SELECT * FROM expiring UNION ALL BY NAME SELECT * FROM short)"""


DETECTOR_CTES = build_detector_ctes(f"[{NOW}]")
