"""DuckDB reference queries for the ``stock`` plans at the default ``as_of`` time."""

from shelfward.plans.extension_sql import SHIPPING_LEAD_TIMES
from shelfward.plans.shared_sql import (
    DETECTOR_CTES,
    INVENTORY_CTE,
    HORIZON_END,
    OPEN_STATUSES,
    VISITS_CTE,
    TODAY,
    as_double,
    days_until,
    expiry_severity_sql,
    shortfall_severity_sql,
)

EXPIRY_EXPOSURE = f"""WITH {INVENTORY_CTE},
timed AS (
    SELECT *, {days_until("expiry_date")} AS days_left,
           EXISTS (FROM allocations WHERE material_component_batch = lot_number AND order_status IN {OPEN_STATUSES})
               AS reserved
    FROM held)
SELECT trial_alias, CASE WHEN days_left < 0 THEN 'EXPIRED' ELSE {expiry_severity_sql("days_left")} END AS band,
       count(DISTINCT lot_number) AS lots,
       {as_double("coalesce(sum(qty) FILTER (reserved), 0)")} AS reserved_qty,
       {as_double("coalesce(sum(qty) FILTER (NOT reserved), 0)")} AS free_qty
FROM timed WHERE days_left <= 90 GROUP BY 1, 2"""

CURRENT_STOCKOUTS = f"""WITH {DETECTOR_CTES}
SELECT s.trial_alias, location, material, {as_double("net")} AS net_stock, total_patients, packages_per_week,
       (SELECT {as_double("coalesce(sum(o.net), 0)")} FROM stock o
        WHERE o.net > 0 AND o.trial_alias IS NOT DISTINCT FROM s.trial_alias
          AND o.material IS NOT DISTINCT FROM s.material) AS stock_elsewhere
FROM stock s JOIN rates r ON s.trial_alias IS NOT DISTINCT FROM r.trial_alias WHERE net <= 0"""

USABLE_STOCK_COVER = f"""WITH {DETECTOR_CTES},
usable AS (
    SELECT trial_alias, warehouse_name, description, sum(qty) AS qty FROM held
    WHERE package_status = 'Usable' AND expiry_date - coalesce(dnsa, 0)::INTEGER >= {TODAY} GROUP BY ALL)
SELECT c.trial_alias, location, material, total_stock, {as_double("greatest(qty, 0)")} AS usable_stock,
       rate AS packages_per_week, usable_stock / rate AS usable_weeks, weeks_of_cover >= 8 AS hidden
FROM cover c LEFT JOIN usable u ON u.trial_alias IS NOT DISTINCT FROM c.trial_alias
 AND warehouse_name IS NOT DISTINCT FROM location AND description IS NOT DISTINCT FROM material
WHERE usable_weeks < 8"""

COUNTRY_STOCK_COVER = f"""WITH {INVENTORY_CTE}, {VISITS_CTE},
demand AS (
    SELECT trial_alias, country, count(*) / count(DISTINCT visit_date[:7]) * 2 / 4.33::DOUBLE AS packages_per_week
    FROM seen WHERE visit_day >= DATE '2025-08-13' AND country IS NOT NULL GROUP BY 1, 2),
materials AS (SELECT DISTINCT trial_alias, material_number FROM held WHERE material_number IS NOT NULL),
stocked AS (SELECT trial_alias, country, material_number, sum(qty) AS net FROM held GROUP BY ALL)
SELECT trial_alias, country, material_number, {as_double("greatest(net, 0)")} AS country_stock,
       packages_per_week, country_stock / packages_per_week AS weeks_of_cover,
       {shortfall_severity_sql("weeks_of_cover")} AS severity
FROM demand JOIN materials USING (trial_alias) LEFT JOIN stocked USING (trial_alias, country, material_number)"""

# The recursive CTE consumes stock one expiry date at a time, mirroring a manual FEFO calculation.
EXPIRY_WASTE_PROJECTION = f"""WITH RECURSIVE {DETECTOR_CTES},
dated AS MATERIALIZED (
    SELECT trial_alias, material_number, expiry_date, sum(qty) AS net,
           floor(greatest(expiry_date - {TODAY}, 0) * coalesce(max(packages_per_week), 10) / 7)::BIGINT AS demand,
           row_number() OVER (PARTITION BY trial_alias, material_number ORDER BY expiry_date) AS turn
    FROM held LEFT JOIN rates USING (trial_alias)
    WHERE trial_alias IS NOT NULL AND material_number IS NOT NULL AND expiry_date IS NOT NULL
    GROUP BY 1, 2, 3 HAVING sum(qty) > 0),
drawn AS (
    SELECT *, least(net, demand) AS used, least(net, demand) AS used_so_far FROM dated WHERE turn = 1
    UNION ALL
    SELECT d.*, least(d.net, d.demand - used_so_far), used_so_far + least(d.net, d.demand - used_so_far)
    FROM drawn p JOIN dated d
      ON d.trial_alias = p.trial_alias AND d.material_number = p.material_number AND d.turn = p.turn + 1)
SELECT trial_alias, material_number, expiry_date, {as_double("net")} AS quantity, demand AS demand_by_expiry,
       {as_double("drawn.used")} AS used, {as_double("net - drawn.used")} AS wasted
FROM drawn"""

REALLOCATION_CANDIDATES = f"""WITH {INVENTORY_CTE},
lots AS (
    SELECT lot_number, min(expiry_date) AS expires, min(material_number) AS material,
           sum(qty) FILTER (package_status = 'Usable') AS available
    FROM held WHERE lot_number IS NOT NULL GROUP BY 1),
lines AS (
    SELECT order_id, lot_number AS batch_lot, material, greatest(max(allocated_qty), 1) AS needed
    FROM allocations JOIN lots ON lot_number = material_component_batch
    WHERE order_status IN {OPEN_STATUSES} AND order_id IS NOT NULL AND expires <= {HORIZON_END} GROUP BY 1, 2, 3)
SELECT order_id, batch_lot, needed, lot_number AS substitute_lot, expires AS substitute_expiry,
       {as_double("available")} AS substitute_qty
FROM lines LEFT JOIN (FROM lots WHERE expires > {HORIZON_END}) s ON s.material = lines.material AND available >= needed
QUALIFY row_number() OVER (PARTITION BY order_id, batch_lot ORDER BY expires, lot_number) = 1"""

TRANSFER_PLAN = f"""WITH {DETECTOR_CTES},
balance AS (
    SELECT trial_alias, material, location, floor(net)::HUGEINT - ceil(8 * rate)::HUGEINT AS surplus FROM cover
    WHERE location IS NOT NULL),
queued AS (
    SELECT *, sum(abs(surplus)) OVER (
        PARTITION BY trial_alias, material, sign(surplus) ORDER BY abs(surplus) DESC, location) AS upto
    FROM balance)
SELECT trial_alias, material, d.location AS from_location, r.location AS to_location,
       (least(d.upto, r.upto) - greatest(d.upto - d.surplus, r.upto + r.surplus))::BIGINT AS packages
FROM queued d JOIN queued r USING (trial_alias, material)
WHERE d.surplus > 0 AND r.surplus < 0 AND d.upto - d.surplus < r.upto AND r.upto + r.surplus < d.upto"""

REPLENISHMENT_ORDERS = f"""WITH {DETECTOR_CTES},
incoming AS (
    SELECT trial_alias, material, to_location AS location, sum(packages)::BIGINT AS packages
    FROM ({TRANSFER_PLAN}) GROUP BY ALL),
countries AS (
    SELECT trial_alias, warehouse_name AS location, description AS material, min(country) AS country
    FROM inventory GROUP BY ALL)
SELECT trial_alias, location, material, severity, projected_shortage_date,
       (ceil(8 * weekly_consumption_rate) - floor(current_quantity))::BIGINT AS needed,
       coalesce(packages, 0) AS transferred, needed - transferred AS to_order, country, max_days AS lead_days,
       projected_shortage_date - {TODAY} - max_days AS days_to_order
FROM (SELECT *, material_description AS material FROM short)
JOIN countries USING (trial_alias, location, material)
LEFT JOIN incoming USING (trial_alias, location, material)
LEFT JOIN ({SHIPPING_LEAD_TIMES}) ON country_name = country"""

BOOKED_VISITS_AT_RISK = f"""WITH {INVENTORY_CTE}, {VISITS_CTE},
bookings AS (
    SELECT *, row_number() OVER (PARTITION BY trial_alias, country ORDER BY visit_day, patient) AS place
    FROM (SELECT DISTINCT trial_alias, country, patient, visit_day FROM seen)
    WHERE country IS NOT NULL AND patient IS NOT NULL AND visit_day >= {TODAY}),
stock AS (SELECT trial_alias, country, material_number, sum(qty) AS packages FROM held GROUP BY ALL)
SELECT trial_alias, country, patient, visit_day AS visit_date, place AS position,
       list(material_number ORDER BY material_number) AS short_materials
FROM bookings JOIN (SELECT DISTINCT trial_alias, material_number FROM held) USING (trial_alias)
LEFT JOIN stock USING (trial_alias, country, material_number)
WHERE material_number IS NOT NULL AND 2 * place > coalesce(packages, 0) GROUP BY ALL"""

# The exact sorted values whose quantiles approx_shelf_life_quantiles estimates.
SORTED_SHELF_LIVES = f"""WITH {INVENTORY_CTE}
SELECT warehouse_name AS location, list_sort(list({days_until("expiry_date")})) AS days_left
FROM held WHERE expiry_date IS NOT NULL GROUP BY 1"""
