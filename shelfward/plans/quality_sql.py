"""DuckDB reference queries for the ``quality`` plans at the default ``as_of`` time."""

from shelfward.plans.shared_sql import (
    DETECTOR_CTES,
    INVENTORY_CTE,
    OPEN_STATUSES,
    VISITS_CTE,
    as_double,
    count_where,
    days_until,
    expiry_severity_sql,
)

_LOWER = "'abcdefghijklmnopqrstuvwxyz'"
_UPPER = _LOWER.upper()


def _mask_quoted_text(column: str) -> str:
    """Return SQL that masks each closed quoted CSV section with x. A quote left after a comma is unclosed."""
    return f"""regexp_replace(replace(',' || {column} || ',', ',', ',,'), ',"([^"]|"")*"([^"])', ',x\\2', 'g')"""


def _field_count(column: str) -> str:
    return f"(len(string_split({_mask_quoted_text(column)}, ',,')) - 2)::INTEGER"


def _normalize_key(column: str) -> str:
    return f"translate(trim({column}, ' ' || chr(9) || chr(160)), {_LOWER}, {_UPPER})"


def _normalize_trial_name(column: str) -> str:
    unversioned = (
        f"regexp_replace(translate({column}, {_UPPER}, {_LOWER}), '[ _-]v[0-9]+$', '')"
    )
    return f"regexp_replace({unversioned}, '[^a-z0-9]', '', 'g')"


DETECTOR_INPUT_VALIDATION = f"""WITH {INVENTORY_CTE}, {VISITS_CTE},
faults(table_name, column_name, raw_value) AS (
    SELECT 'visits', 'visit_date', visit_date FROM seen WHERE visit_day IS NULL
    UNION ALL SELECT 'inventory', 'expiration_date', expiration_date FROM held WHERE expiry_date IS NULL
    UNION ALL SELECT 'inventory', 'actual_qty', actual_qty FROM held WHERE qty IS NULL
    UNION ALL SELECT 'inventory', 'lot_number', NULL FROM held WHERE lot_number IS NULL
    UNION ALL SELECT 'allocations', 'material_component_batch', NULL FROM allocations
              WHERE material_component_batch IS NULL)
SELECT *, CASE WHEN raw_value IS NULL THEN 'missing' ELSE 'unreadable' END AS problem, count(*) AS row_count,
       raw_value IS NOT NULL AND column_name IN ('visit_date', 'actual_qty') AS stops_strict_run
FROM faults GROUP BY table_name, column_name, raw_value"""

FINDINGS_WIDTH_CHECK = f"""WITH {DETECTOR_CTES},
widths(place, column_name, width) AS (
    VALUES (1, 'alert_type', 50), (2, 'severity', 20), (3, 'trial_alias', 100), (4, 'location', 200),
           (5, 'batch_lot', 100), (6, 'material_description', 500)),
texts AS (SELECT [alert_type, severity, trial_alias, location, batch_lot, material_description] AS text FROM alerts)
SELECT column_name, width, max(length(text[place]))::INTEGER AS longest,
       {count_where("length(text[place]) > width")} AS too_long, too_long = 0 AS fits
FROM widths LEFT JOIN texts ON true GROUP BY column_name, width"""

CSV_BAD_RECORDS = f"""
WITH counted AS (
    SELECT record_id, file_name, record_text, {_field_count("header_line")} AS expected_fields,
           CASE WHEN NOT contains({_mask_quoted_text("record_text")}, ',"')
                THEN {_field_count("record_text")} END AS found_fields
    FROM extract_records JOIN extract_files USING (file_name)
    WHERE header_line IS NOT NULL AND file_name LIKE '%.csv' AND file_name NOT LIKE '%/%' AND record_text <> '')
SELECT *, CASE WHEN found_fields IS NULL THEN 'unclosed_quote'
               WHEN found_fields > expected_fields THEN 'too_many' ELSE 'too_few' END AS problem,
       problem <> 'too_few' AS fails_file
FROM counted WHERE found_fields IS DISTINCT FROM expected_fields"""

TRIAL_NAME_RESOLUTION = f"""
WITH typed AS (
    SELECT raw_name, {_normalize_trial_name("raw_name")} AS spelling
    FROM (SELECT trial_alias AS raw_name FROM enrollment_rates UNION SELECT clinical_study_v FROM submissions)
    WHERE raw_name IS NOT NULL),
known AS (SELECT DISTINCT trial_alias, {_normalize_trial_name("trial_alias")} AS spelling FROM inventory),
closest AS (
    SELECT raw_name, trial_alias, levenshtein(t.spelling, k.spelling) AS edits FROM typed t, known k
    WHERE t.spelling <> '' AND k.spelling <> '' AND edits <= 1
    QUALIFY rank() OVER (PARTITION BY raw_name ORDER BY edits) = 1)
SELECT raw_name, min(trial_alias) AS trial_alias, min(edits)::INTEGER AS distance, count(edits) AS candidates
FROM typed LEFT JOIN closest USING (raw_name) GROUP BY raw_name"""

ALLOCATION_STOCK_RECONCILIATION = f"""WITH {INVENTORY_CTE},
reserved AS (
    SELECT material_component_batch AS batch_lot, count(DISTINCT order_id) AS open_orders,
           coalesce(sum(allocated_qty), 0)::BIGINT AS allocated
    FROM allocations WHERE order_status IN {OPEN_STATUSES} AND material_component_batch IS NOT NULL GROUP BY 1),
stocked AS (SELECT lot_number AS batch_lot, coalesce(sum(qty), 0) AS net FROM held GROUP BY 1)
SELECT batch_lot, open_orders, allocated, {as_double("net")} AS on_hand,
       CASE WHEN net IS NULL THEN 'unknown_lot' ELSE 'over_allocated' END AS problem
FROM reserved LEFT JOIN stocked USING (batch_lot) WHERE net IS NULL OR allocated > net"""

ORDER_STATUS_RECONCILIATION = f"""
WITH allocated AS (
    SELECT order_id, {count_where(f"order_status IN {OPEN_STATUSES}")} > 0 AS open_in_allocations
    FROM allocations WHERE order_id IS NOT NULL GROUP BY 1),
reported AS (
    SELECT order_number AS order_id, {count_where(f"status IN {OPEN_STATUSES}")} > 0 AS open_in_report
    FROM distribution_orders WHERE order_number IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN open_in_report IS NULL THEN 'not_in_report'
               WHEN open_in_allocations IS NULL THEN 'not_allocated' ELSE 'status_differs' END AS problem
FROM allocated FULL JOIN reported USING (order_id) WHERE open_in_allocations IS DISTINCT FROM open_in_report"""

LOT_RECORD_CONFLICTS = f"""WITH {INVENTORY_CTE}
SELECT {_normalize_key("lot_number")} AS lot_key,
       count(DISTINCT lot_number) AS spellings, count(DISTINCT expiry_date) AS expiry_dates,
       min(expiry_date) AS earliest_expiry, max(expiry_date) AS latest_expiry
FROM held WHERE lot_key <> '' GROUP BY 1 HAVING spellings > 1 OR expiry_dates > 1"""

ALERTS_HIDDEN_BY_SPELLING = f"""WITH {INVENTORY_CTE}
SELECT lot_number AS batch_lot, order_id, order_status, material_component_batch AS allocated_lot,
       allocated_lot <> batch_lot AS lot_misspelt, order_status NOT IN {OPEN_STATUSES} AS status_misspelt,
       warehouse_name AS location, expiry_date, {as_double("qty")} AS quantity,
       {days_until("expiry_date")} AS days_until_expiry, {expiry_severity_sql("days_until_expiry")} AS severity
FROM allocations JOIN held ON {_normalize_key("material_component_batch")} = nullif({_normalize_key("lot_number")}, '')
WHERE {_normalize_key("order_status")} IN {OPEN_STATUSES.upper()} AND days_until_expiry <= 90 AND (lot_misspelt OR status_misspelt)"""
