"""DuckDB reference queries for the ``extension`` plans at the default ``as_of`` time."""

from shelfward.plans.quality_sql import TRIAL_NAME_RESOLUTION
from shelfward.plans.shared_sql import (
    INVENTORY_CTE,
    HORIZON_END,
    parse_date,
    days_until,
)

_EXPIRING = f"(WITH {INVENTORY_CTE} SELECT * FROM held WHERE lot_number IS NOT NULL AND expiry_date <= {HORIZON_END})"
_NEWEST_FIRST = "ORDER BY approval_day DESC NULLS LAST, filename_v NULLS LAST"

SHIPPING_LEAD_TIMES = """
SELECT country_name, count(*) AS routes, count(lead) AS readable, min(lead) AS min_days, max(lead) AS max_days,
       avg(lead) AS mean_days
FROM (SELECT *, try_cast(regexp_extract(ip_timeline, '([0-9]+) *[dD][aA][yY]', 1) AS BIGINT) AS lead
      FROM shipping_timelines)
WHERE country_name IS NOT NULL GROUP BY ALL"""

EXTENSION_TECHNICAL_CHECK = f"""
SELECT lot_number, e.material_number, count(inspection_type) > 0 AS technical_ok,
       count(DISTINCT batch_number) AS reevaluated_lots, max({parse_date("start_date")}) AS last_reevaluated
FROM {_EXPIRING} e
LEFT JOIN inspection_lots i ON i.material_number = e.material_number AND inspection_type = 'Re-evaluation'
GROUP BY 1, 2"""

EXTENSION_REGULATORY_CHECK = f"""
SELECT trial_alias, country, count(type_v) AS filings, count(*) FILTER (approved) > 0 AS regulatory_ok,
       first(filename_v {_NEWEST_FIRST}) FILTER (approved) AS evidence,
       max(approval_day) FILTER (approved) AS approved_on
FROM (SELECT DISTINCT trial_alias, country FROM inventory WHERE trial_alias IS NOT NULL AND country IS NOT NULL)
LEFT JOIN (
    SELECT *, clinical_study_v AS trial_alias, {parse_date("approved_date_c")} AS approval_day,
           status_v = 'Approved' AND submission_outcome IS DISTINCT FROM 'Refused' AS approved
    FROM submissions WHERE type_v = 'Shelf-Life Extension') USING (trial_alias, country)
GROUP BY 1, 2"""

APPROVALS_HIDDEN_BY_SPELLING = f"""
SELECT trial_alias, country, evidence, approved_on
FROM (WITH submissions AS (
          SELECT s.* REPLACE (n.trial_alias AS clinical_study_v)
          FROM main.submissions s JOIN ({TRIAL_NAME_RESOLUTION}) n ON raw_name = clinical_study_v AND candidates = 1)
      FROM ({EXTENSION_REGULATORY_CHECK}) WHERE regulatory_ok)
ANTI JOIN (FROM ({EXTENSION_REGULATORY_CHECK}) WHERE regulatory_ok) USING (trial_alias, country)"""

EXTENSION_LOGISTICS_CHECK = f"""
SELECT lot_number, country, {days_until("min(expiry_date)")} AS days_until_expiry, max(max_days) AS lead_days,
       days_until_expiry - lead_days AS slack_days, coalesce(slack_days >= 0, false) AS logistics_ok
FROM {_EXPIRING} LEFT JOIN ({SHIPPING_LEAD_TIMES}) ON country = country_name GROUP BY 1, 2"""

# Expected output of extension_verdicts, excluding the explanation text.
VERDICTS_WITHOUT_EXPLANATION = f"""
WITH checked AS (
    SELECT DISTINCT e.lot_number, e.trial_alias, e.country, e.material_number,
           t.technical_ok IS TRUE AS technical_ok, r.regulatory_ok IS TRUE AS regulatory_ok,
           l.logistics_ok IS TRUE AS logistics_ok
    FROM {_EXPIRING} e
    LEFT JOIN ({EXTENSION_TECHNICAL_CHECK}) t ON t.lot_number = e.lot_number AND t.material_number = e.material_number
    LEFT JOIN ({EXTENSION_REGULATORY_CHECK}) r ON r.trial_alias = e.trial_alias AND r.country = e.country
    LEFT JOIN ({EXTENSION_LOGISTICS_CHECK}) l ON l.lot_number = e.lot_number AND l.country = e.country)
SELECT *, CASE WHEN technical_ok AND regulatory_ok AND logistics_ok THEN 'YES' ELSE 'NO' END AS verdict,
       list_where(['technical', 'regulatory', 'logistics'], [NOT technical_ok, NOT regulatory_ok, NOT logistics_ok])
           AS failed_checks
FROM checked"""
