"""DuckDB reference queries for the ``demand`` plans with default parameters."""

from shelfward.plans.shared_sql import (
    DETECTOR_CTES,
    VISITS_CTE,
    as_utc,
    count_where,
    shortfall_severity_sql,
)

ENROLLMENT_BY_MONTH = """
SELECT trial_alias, country, site_id, report_year, month_number, max(try_cast(entry AS BIGINT)) AS enrolled
FROM (SELECT *, k::INTEGER AS month_number, trim(string_split(monthly_counts, ',')[k], ' ') AS entry
      FROM enrollment_rates, range(1, 13) months(k))
WHERE report_year IS NOT NULL AND regexp_full_match(entry, '[0-9]{1,9}') GROUP BY ALL"""

ENROLLMENT_SHORTFALL = f"""WITH {DETECTOR_CTES},
recent AS (
    SELECT trial_alias, sum(enrolled)::BIGINT AS recent_enrolled,
           recent_enrolled / 3 * 20 / 4.33::DOUBLE AS weekly_demand
    FROM ({ENROLLMENT_BY_MONTH}) WHERE report_year = 2025 AND month_number IN (8, 9, 10)
    GROUP BY trial_alias HAVING recent_enrolled > 0)
SELECT c.trial_alias, location, material, total_stock, recent_enrolled, weekly_demand,
       total_stock / weekly_demand AS weeks_until_stockout, {shortfall_severity_sql("weeks_until_stockout")} AS severity
FROM cover c JOIN recent r ON c.trial_alias IS NOT DISTINCT FROM r.trial_alias WHERE weeks_until_stockout < 8"""

ENROLLMENT_SPIKES = f"""
WITH months AS (
    SELECT trial_alias, report_year, month_number, sum(enrolled)::BIGINT AS enrolled
    FROM ({ENROLLMENT_BY_MONTH}) GROUP BY ALL)
SELECT m.*, sum(p.enrolled)::BIGINT AS prior_enrolled, 3 * m.enrolled / prior_enrolled AS ratio
FROM months m JOIN months p ON m.trial_alias IS NOT DISTINCT FROM p.trial_alias
 AND 12 * (m.report_year - p.report_year) + m.month_number - p.month_number BETWEEN 1 AND 3
GROUP BY 1, 2, 3, 4 HAVING m.enrolled >= 5 AND prior_enrolled > 0 AND ratio >= 2"""

DEMAND_BACKTEST = f"""WITH {VISITS_CTE},
judged AS (
    SELECT trial_alias, make_date(2025, k, 1) AS check_date, visit_date,
           {as_utc("reported_at")} <= check_date + INTERVAL 8 HOUR
               AND visit_day >= check_date - INTERVAL 3 MONTH AS known,
           visit_day >= check_date AND visit_day < check_date + 56 AS followed
    FROM seen, range(1, 10) months(k) WHERE trial_alias IS NOT NULL)
SELECT trial_alias, check_date, {count_where("known")} AS known_visits,
       known_visits / count(DISTINCT visit_date[:7]) FILTER (known) * 2 / 4.33::DOUBLE AS predicted_weekly,
       {count_where("followed")} * 2 / 8 AS actual_weekly, actual_weekly / predicted_weekly AS ratio
FROM judged GROUP BY trial_alias, check_date HAVING known_visits > 0"""

# Exact counts that approx_rolling_patients estimates.
EXACT_ROLLING_PATIENTS = f"""WITH {VISITS_CTE},
monthly AS (
    SELECT trial_alias, patient, date_trunc('month', visit_day) AS first_day FROM seen
    WHERE patient IS NOT NULL AND visit_day IS NOT NULL)
SELECT m.trial_alias, strftime(m.first_day, '%Y-%m') AS visit_month, count(*) AS window_visits,
       count(DISTINCT patient) AS patients
FROM (SELECT DISTINCT trial_alias, first_day FROM monthly) m
JOIN monthly v ON v.trial_alias IS NOT DISTINCT FROM m.trial_alias
 AND v.first_day BETWEEN m.first_day - INTERVAL 2 MONTH AND m.first_day
GROUP BY ALL"""

# Expected output of visit_demand_forecast, excluding the model's forecast.
FORECAST_OUTCOMES = f"""WITH {VISITS_CTE}
SELECT trial_alias, {count_where("visit_day - DATE '2025-09-01' BETWEEN -56 AND -1")} AS baseline_visits,
       {count_where("visit_day - DATE '2025-09-01' BETWEEN 0 AND 55")} AS actual_visits
FROM seen WHERE trial_alias IS NOT NULL GROUP BY ALL HAVING min(visit_day) < DATE '2025-09-01'"""
