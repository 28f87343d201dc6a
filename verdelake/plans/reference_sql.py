"""Reference SQL for DuckDB, stating what many queries return.

The statements read the raw extracts registered as views under their own names
(service_requests, customer_records, supplier_records, operator_records,
service_zones, activity_settings). `LOADED_TABLES` restates the whole load in
SQL (cleaning, the quarantine rules and typing), independently of the Spark
plans, and the query statements build on it. The tests run each statement in
DuckDB and compare its rows with the Spark query of the same name.
"""

from verdelake.functions.text import WHITESPACE

_WS = WHITESPACE.replace("'", "''")


def _t(c: str) -> str:
    return f"trim({c}, '{_WS}')"


# The load: cleaned extracts, classified rows and loaded tables, as CTEs.
LOADED_TABLES = f"""
WITH
raw_req AS (
  SELECT {_t('request_id')} AS request_id, {_t('customer_id')} AS customer_id, {_t('supplier_id')} AS supplier_id,
         {_t('operator_id')} AS operator_id, {_t('requested_at')} AS requested_at, {_t('amount')} AS amount_text,
         {_t('duration_min')} AS duration_text, lower({_t('status')}) AS status
  FROM service_requests
),
valid_req AS (
  SELECT *,
    CASE WHEN regexp_full_match(replace(amount_text, ',', '.'), '[+-]?[0-9]+([.][0-9]+)?')
         THEN TRY_CAST(round_even(TRY_CAST(replace(amount_text, ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS amount,
    CASE WHEN regexp_full_match(duration_text, '[+-]?[0-9]+') THEN TRY_CAST(duration_text AS INTEGER) END AS duration_min
  FROM raw_req WHERE status IN ('completata', 'annullata', 'in ritardo')
),
flagged_req AS (
  SELECT *, (amount_text IS NOT NULL AND amount IS NULL) OR (duration_text IS NOT NULL AND duration_min IS NULL) AS excluded
  FROM valid_req
),
clean_req AS (
  SELECT DISTINCT request_id, customer_id, supplier_id, operator_id, requested_at, amount, duration_min, status
  FROM flagged_req WHERE NOT excluded
),
clean_cust AS (SELECT DISTINCT {_t('customer_id')} AS customer_id, {_t('zone')} AS zone, {_t('signup_date')} AS signup_date FROM customer_records),
clean_supp AS (SELECT DISTINCT {_t('supplier_id')} AS supplier_id, {_t('supplier_name')} AS supplier_name, {_t('supply_category')} AS supply_category, {_t('zone')} AS zone FROM supplier_records),
clean_oper AS (SELECT DISTINCT {_t('operator_id')} AS operator_id, {_t('zone')} AS zone, {_t('activity')} AS activity FROM operator_records),
customers AS (
  SELECT customer_id, zone, CAST(signup_date AS DATE) AS signup_date FROM clean_cust
  WHERE customer_id IS NOT NULL AND zone IS NOT NULL AND signup_date IS NOT NULL
    AND regexp_full_match(signup_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(signup_date AS DATE) IS NOT NULL
    AND customer_id NOT IN (SELECT customer_id FROM clean_cust WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
),
suppliers AS (
  SELECT * FROM clean_supp
  WHERE supplier_id IS NOT NULL AND supplier_name IS NOT NULL AND supply_category IS NOT NULL AND zone IS NOT NULL
    AND supplier_id NOT IN (SELECT supplier_id FROM clean_supp WHERE supplier_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
),
operators AS (
  SELECT * FROM clean_oper
  WHERE operator_id IS NOT NULL AND zone IS NOT NULL AND activity IS NOT NULL
    AND operator_id NOT IN (SELECT operator_id FROM clean_oper WHERE operator_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
),
requests AS (
  SELECT request_id, customer_id, supplier_id, operator_id,
         TRY_CAST(replace(requested_at, 'T', ' ') AS TIMESTAMP) AS requested_at, amount, duration_min, status,
         CAST(strftime(TRY_CAST(replace(requested_at, 'T', ' ') AS TIMESTAMP), '%Y%m%d') AS INTEGER) AS date_key
  FROM clean_req
  WHERE request_id IS NOT NULL AND customer_id IS NOT NULL AND supplier_id IS NOT NULL AND operator_id IS NOT NULL
    AND requested_at IS NOT NULL AND status IS NOT NULL
    AND regexp_full_match(requested_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?')
    AND TRY_CAST(replace(requested_at, 'T', ' ') AS TIMESTAMP) IS NOT NULL
    AND request_id NOT IN (SELECT request_id FROM clean_req WHERE request_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    AND customer_id IN (SELECT customer_id FROM customers)
    AND supplier_id IN (SELECT supplier_id FROM suppliers)
    AND operator_id IN (SELECT operator_id FROM operators)
),
wide AS (
  SELECT r.*, s.supplier_name, s.supply_category, o.activity, o.zone, strftime(r.requested_at, '%Y-%m') AS period
  FROM requests r JOIN suppliers s USING (supplier_id) JOIN operators o USING (operator_id)
)
"""


def _round2(num: str, den: str, factor: int = 1) -> str:
    """Half-up rounding of factor * num / den to 2 places in integers (num >= 0), as a double."""
    return f"CAST((CAST({200 * factor} AS HUGEINT) * ({num}) + ({den})) // (2 * ({den})) AS DOUBLE) / 100"


def _kpis(source: str, keys: str = "") -> str:
    group = f"GROUP BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    return f"""
, per AS (
  SELECT {sel}customer_id, count(*) AS n, count(*) FILTER (WHERE status <> 'annullata') AS live_n,
         sum(amount) FILTER (WHERE status <> 'annullata') AS revenue,
         sum(duration_min) FILTER (WHERE status <> 'annullata') AS dur_sum,
         count(duration_min) FILTER (WHERE status <> 'annullata') AS dur_n
  FROM {source} GROUP BY {sel}customer_id
)
SELECT {sel}CAST(coalesce(sum(n), 0) AS BIGINT) AS request_count,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS total_revenue,
       CASE WHEN coalesce(sum(live_n), 0) = 0 THEN 0.0
            WHEN sum(dur_n) = 0 THEN NULL
            ELSE {_round2('sum(dur_sum)', 'sum(dur_n)')} END AS avg_duration,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE {_round2('count(*) FILTER (WHERE n > 1)', 'count(*)', 100)} END AS returning_pct
FROM per {group}
"""


COUNT_INVALID_STATUS_SQL = f"""
SELECT count(*) FILTER (WHERE lower({_t('status')}) IS NULL
                          OR lower({_t('status')}) NOT IN ('completata', 'annullata', 'in ritardo')) AS invalid_rows
FROM service_requests
"""

DROP_EMPTY_ROWS_SQL = """
SELECT request_id, customer_id, supplier_id, operator_id, requested_at, amount, duration_min, status
FROM service_requests
WHERE NOT (request_id IS NULL AND customer_id IS NULL AND supplier_id IS NULL AND operator_id IS NULL
           AND requested_at IS NULL AND amount IS NULL AND duration_min IS NULL AND status IS NULL)
"""

DROP_DUPLICATE_ROWS_SQL = """
SELECT DISTINCT request_id, customer_id, supplier_id, operator_id, requested_at, amount, duration_min, status
FROM service_requests
"""

TRIM_STRINGS_SQL = f"""
SELECT {_t('supplier_id')} AS supplier_id, {_t('supplier_name')} AS supplier_name,
       {_t('supply_category')} AS supply_category, {_t('zone')} AS zone
FROM supplier_records
"""

CLEAN_REQUESTS_SQL = LOADED_TABLES + "SELECT * FROM clean_req"
CLEAN_CUSTOMERS_SQL = LOADED_TABLES + "SELECT * FROM clean_cust"
CLEAN_SUPPLIERS_SQL = LOADED_TABLES + "SELECT * FROM clean_supp"
CLEAN_OPERATORS_SQL = LOADED_TABLES + "SELECT * FROM clean_oper"

ENRICH_REQUESTS_SQL = LOADED_TABLES + """
SELECT request_id, customer_id, supplier_id, operator_id, requested_at, amount, duration_min, status, date_key,
       supplier_name, supply_category, activity, zone, period FROM wide
"""

GLOBAL_KPIS_SQL = LOADED_TABLES + f"""
, per AS (SELECT customer_id, count(*) AS n FROM requests GROUP BY 1)
SELECT (SELECT count(*) FROM requests) AS request_count,
       (SELECT CAST(sum(amount) AS DECIMAL(18,2)) FROM requests WHERE status <> 'annullata') AS total_revenue,
       (SELECT CASE WHEN count(duration_min) > 0 THEN {_round2('sum(duration_min)', 'count(duration_min)')} END
          FROM requests WHERE status <> 'annullata') AS avg_duration,
       (SELECT CASE WHEN count(*) > 0 THEN {_round2('count(*) FILTER (WHERE n > 1)', 'count(*)', 100)} END FROM per)
         AS returning_pct
"""

SLICED_KPIS_SQL = LOADED_TABLES + _kpis("wide")
KPIS_BY_ZONE_SQL = LOADED_TABLES + _kpis("wide", "zone")
KPIS_BY_MONTH_SQL = LOADED_TABLES + _kpis("wide", "period")
KPI_GRID_SQL = LOADED_TABLES + _kpis("wide", "zone, period, activity")

MONTHLY_TREND_SQL = LOADED_TABLES + "SELECT period, count(*) AS request_count FROM wide GROUP BY 1"
DAILY_TREND_SQL = LOADED_TABLES + "SELECT CAST(requested_at AS DATE) AS date, count(*) AS request_count FROM wide GROUP BY 1"
REQUEST_TREND_SQL = LOADED_TABLES + "SELECT period AS bucket, count(*) AS request_count FROM wide GROUP BY 1"
REQUESTS_BY_ZONE_SQL = LOADED_TABLES + "SELECT zone, count(*) AS request_count FROM wide GROUP BY 1"
REQUESTS_BY_HOUR_SQL = LOADED_TABLES + "SELECT CAST(hour(requested_at) AS INTEGER) AS hour, count(*) AS request_count FROM wide GROUP BY 1"
REQUESTS_BY_ACTIVITY_SQL = LOADED_TABLES + """
SELECT activity, count(*) AS request_count, 100.0 * count(*) / (SELECT count(*) FROM wide) AS share_pct
FROM wide GROUP BY 1
"""
MONTHLY_TREND_BY_ACTIVITY_SQL = LOADED_TABLES + "SELECT period, activity, count(*) AS request_count FROM wide GROUP BY 1, 2"
STATUS_COUNTS_SQL = LOADED_TABLES + """
SELECT count(*) FILTER (WHERE status = 'completata') AS completed,
       count(*) FILTER (WHERE status = 'annullata') AS cancelled,
       count(*) FILTER (WHERE status = 'in ritardo') AS late
FROM wide
"""
REQUEST_COUNT_SQL = LOADED_TABLES + "SELECT count(*) AS request_count FROM wide"
TOTAL_REVENUE_SQL = LOADED_TABLES + """
SELECT CAST(coalesce(sum(amount) FILTER (WHERE status <> 'annullata'), 0) AS DECIMAL(18,2)) AS total_revenue FROM wide
"""
ACTIVE_CUSTOMERS_SQL = LOADED_TABLES + "SELECT count(DISTINCT customer_id) AS active_customers FROM wide"
REPEAT_CUSTOMERS_SQL = LOADED_TABLES + """
SELECT customer_id, count(*) AS request_count FROM wide GROUP BY 1 HAVING count(*) > 1
"""
REVENUE_BY_SUPPLIER_SQL = LOADED_TABLES + """
SELECT supplier_name, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS revenue
FROM wide WHERE status <> 'annullata' GROUP BY 1
"""
TOP_SUPPLIERS_SQL = LOADED_TABLES + """
, rev AS (SELECT supplier_name, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS revenue
          FROM wide WHERE status <> 'annullata' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, supplier_name) AS INTEGER) AS rank, supplier_name, revenue
FROM rev ORDER BY revenue DESC, supplier_name LIMIT 5
"""
TOP_SUPPLIERS_BY_ZONE_SQL = LOADED_TABLES + """
, rev AS (SELECT zone, supplier_name, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS revenue
          FROM wide WHERE status <> 'annullata' GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY zone ORDER BY revenue DESC, supplier_name) AS INTEGER) AS rank FROM rev)
SELECT zone, rank, supplier_name, revenue FROM ranked WHERE rank <= 5
"""
BUILD_DATE_DIMENSION_SQL = LOADED_TABLES + """
, days AS (SELECT DISTINCT CAST(requested_at AS DATE) AS date FROM requests)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       ['Lunedì', 'Martedì', 'Mercoledì', 'Giovedì', 'Venerdì', 'Sabato', 'Domenica'][isodow(date)] AS weekday_name,
       CAST(isodow(date) >= 6 AS INTEGER) AS weekend
FROM days
"""
ADD_PERIOD_SQL = LOADED_TABLES + "SELECT request_id, strftime(requested_at, '%Y-%m') AS period FROM requests"
ADD_DATE_KEY_SQL = LOADED_TABLES + "SELECT request_id, requested_at, date_key FROM requests"
EXCLUDE_CANCELLED_SQL = ENRICH_REQUESTS_SQL + " WHERE status <> 'annullata'"
FILTER_OPTIONS_SQL = LOADED_TABLES + """
, vals AS (
  SELECT DISTINCT 'zone' AS filter, zone AS value FROM wide WHERE zone IS NOT NULL
  UNION ALL SELECT DISTINCT 'period', period FROM wide WHERE period IS NOT NULL
  UNION ALL SELECT DISTINCT 'activity', activity FROM wide WHERE activity IS NOT NULL
)
SELECT filter, value, CAST(row_number() OVER (PARTITION BY filter ORDER BY value COLLATE "binary") AS INTEGER) AS position FROM vals
"""
REQUESTS_BEFORE_SIGNUP_SQL = LOADED_TABLES + """
SELECT r.request_id, r.customer_id, CAST(r.requested_at AS DATE) AS request_date, c.signup_date,
       CAST(c.signup_date - CAST(r.requested_at AS DATE) AS INTEGER) AS days_before
FROM requests r JOIN customers c USING (customer_id)
WHERE CAST(r.requested_at AS DATE) < c.signup_date
"""
SUPPLIER_NAMESAKES_SQL = LOADED_TABLES + """
SELECT supplier_name, list_sort(list(DISTINCT supplier_id)) AS supplier_ids, CAST(count(DISTINCT supplier_id) AS BIGINT) AS id_count
FROM suppliers GROUP BY 1 HAVING count(DISTINCT supplier_id) > 1
"""
UNCOVERED_ZONES_SQL = LOADED_TABLES + """
SELECT zone, 'supplier' AS missing FROM service_zones WHERE zone NOT IN (SELECT zone FROM suppliers)
UNION ALL
SELECT zone, 'operator' FROM service_zones WHERE zone NOT IN (SELECT zone FROM operators)
"""
CHECK_PRIMARY_KEY_SQL = LOADED_TABLES + """
SELECT 'requests' AS table_name, request_id AS key_value, count(*) AS rows FROM clean_req GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'customers', customer_id, count(*) FROM clean_cust GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'suppliers', supplier_id, count(*) FROM clean_supp GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'operators', operator_id, count(*) FROM clean_oper GROUP BY 2 HAVING count(*) > 1
"""
CHECK_FOREIGN_KEYS_SQL = LOADED_TABLES + """
SELECT request_id, 'customer' AS ref, customer_id AS ref_value FROM clean_req
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM clean_cust WHERE customer_id IS NOT NULL)
UNION ALL
SELECT request_id, 'supplier', supplier_id FROM clean_req
WHERE supplier_id IS NULL OR supplier_id NOT IN (SELECT supplier_id FROM clean_supp WHERE supplier_id IS NOT NULL)
UNION ALL
SELECT request_id, 'operator', operator_id FROM clean_req
WHERE operator_id IS NULL OR operator_id NOT IN (SELECT operator_id FROM clean_oper WHERE operator_id IS NOT NULL)
"""
REQUESTS_BY_WEEKDAY_SQL = LOADED_TABLES + """
SELECT ['Lunedì', 'Martedì', 'Mercoledì', 'Giovedì', 'Venerdì', 'Sabato', 'Domenica'][isodow(requested_at)] AS weekday_name,
       CAST(isodow(requested_at) >= 6 AS INTEGER) AS weekend, count(*) AS request_count,
       CAST(coalesce(sum(amount) FILTER (WHERE status <> 'annullata'), 0) AS DECIMAL(18,2)) AS live_revenue
FROM requests GROUP BY 1, 2
"""
APPROX_ACTIVE_CUSTOMERS_EXACT_SQL = LOADED_TABLES + """
SELECT zone, period, CAST(count(DISTINCT customer_id) AS DOUBLE) AS exact_customers, count(*) AS request_count
FROM wide GROUP BY 1, 2
"""

QUERIES: dict[str, str] = {
    "count_invalid_status": COUNT_INVALID_STATUS_SQL,
    "drop_empty_rows": DROP_EMPTY_ROWS_SQL,
    "drop_duplicate_rows": DROP_DUPLICATE_ROWS_SQL,
    "trim_strings": TRIM_STRINGS_SQL,
    "clean_requests": CLEAN_REQUESTS_SQL,
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "clean_suppliers": CLEAN_SUPPLIERS_SQL,
    "clean_operators": CLEAN_OPERATORS_SQL,
    "enrich_requests": ENRICH_REQUESTS_SQL,
    "slice_requests": ENRICH_REQUESTS_SQL,
    "exclude_cancelled": EXCLUDE_CANCELLED_SQL,
    "global_kpis": GLOBAL_KPIS_SQL,
    "sliced_kpis": SLICED_KPIS_SQL,
    "kpis_by_zone": KPIS_BY_ZONE_SQL,
    "kpis_by_month": KPIS_BY_MONTH_SQL,
    "kpi_grid": KPI_GRID_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "daily_trend": DAILY_TREND_SQL,
    "request_trend": REQUEST_TREND_SQL,
    "requests_by_zone": REQUESTS_BY_ZONE_SQL,
    "requests_by_hour": REQUESTS_BY_HOUR_SQL,
    "requests_by_activity": REQUESTS_BY_ACTIVITY_SQL,
    "monthly_trend_by_activity": MONTHLY_TREND_BY_ACTIVITY_SQL,
    "status_counts": STATUS_COUNTS_SQL,
    "request_count": REQUEST_COUNT_SQL,
    "total_revenue": TOTAL_REVENUE_SQL,
    "active_customers": ACTIVE_CUSTOMERS_SQL,
    "repeat_customers": REPEAT_CUSTOMERS_SQL,
    "revenue_by_supplier": REVENUE_BY_SUPPLIER_SQL,
    "top_suppliers": TOP_SUPPLIERS_SQL,
    "top_suppliers_by_zone": TOP_SUPPLIERS_BY_ZONE_SQL,
    "build_date_dimension": BUILD_DATE_DIMENSION_SQL,
    "add_period": ADD_PERIOD_SQL,
    "add_date_key": ADD_DATE_KEY_SQL,
    "filter_options": FILTER_OPTIONS_SQL,
    "requests_before_signup": REQUESTS_BEFORE_SIGNUP_SQL,
    "supplier_namesakes": SUPPLIER_NAMESAKES_SQL,
    "uncovered_zones": UNCOVERED_ZONES_SQL,
    "check_primary_key": CHECK_PRIMARY_KEY_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "requests_by_weekday": REQUESTS_BY_WEEKDAY_SQL,
}
