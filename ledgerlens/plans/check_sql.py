"""The jobs' results stated again in DuckDB SQL, as an independent check.

Each constant is one query over the raw tables, registered as views under
their own names (txn_raw, txn_resend, cust_raw, category_raw, category_tree,
city_alias). The cleaning is written once as a chain of common table
expressions that the report queries build on. Tests run both engines on the
same tables and compare the rows.
"""

from __future__ import annotations

import re

# Decimal numeral with optional sign, exponent and surrounding whitespace.
_NUM = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"


def _dec(x: str, p: int = 15, s: int = 2) -> str:
    """Text to decimal(p, s), rounded half away from zero; junk gives null."""
    return (f"(CASE WHEN regexp_matches({x}, {_NUM}) "
            f"THEN TRY_CAST(trim({x}) AS DECIMAL({p},{s})) END)")


def _initcap(x: str) -> str:
    return (f"array_to_string(list_transform(string_split({x}, ' '), "
            f"lambda w: upper(w[1]) || lower(w[2:])), ' ')")


def _date3(x: str) -> str:
    """First of year-month-day '-', day/month/year '/', month-day-year '-'."""
    return f"""coalesce(
      CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
           THEN try(make_date(split_part({x}, '-', 1)::INT, split_part({x}, '-', 2)::INT, split_part({x}, '-', 3)::INT)) END,
      CASE WHEN regexp_matches({x}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
           THEN try(make_date(split_part({x}, '/', 3)::INT, split_part({x}, '/', 2)::INT, split_part({x}, '/', 1)::INT)) END,
      CASE WHEN regexp_matches({x}, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}$')
           THEN try(make_date(split_part({x}, '-', 3)::INT, split_part({x}, '-', 1)::INT, split_part({x}, '-', 2)::INT)) END)"""


def _title(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
            rf"regexp_extract_all({x}, '(\p{{L}}+|\P{{L}}+)'), lambda w: CASE WHEN regexp_matches(w, '^\p{{L}}') "
            f"THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') END")


def _label1(x: str) -> str:
    return f"printf('%.1f', round_even(CAST({x} AS DOUBLE), 1))"


_RAW_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in (
    "customer_id", "date", "amount", "currency", "amount_usd", "category", "sub_category",
    "spending_type", "transaction_type", "payment_method", "notes", "source_file"))

# USD cents from an amount in riel: amount * 100 / 4100, half away from zero.
_KHR_CENTS = "(sign(a_cents) * ((abs(a_cents) * 2 + 4100) // 8200))"

# Category dimension: normalised rows, keys whose rows all agree.
CATEGORY_DIM_CTES = f"""
cat_norm AS (
  SELECT lower(trim(sub_category, ' ')) AS sub_category, {_initcap("trim(category, ' ')")} AS category,
         spending_type FROM category_raw),
cat_dist AS (SELECT DISTINCT sub_category, category, spending_type FROM cat_norm),
cat_dim AS (
  SELECT * FROM cat_dist WHERE sub_category IN (
    SELECT sub_category FROM cat_dist GROUP BY sub_category HAVING count(*) = 1))"""

# Customer dimension: ids whose raw rows are all identical, cleaned.
CUSTOMER_DIM_CTES = f"""
alias_map AS (SELECT lower(trim(alias, ' ')) AS k, min(city) AS canon FROM city_alias
              WHERE alias IS NOT NULL GROUP BY 1),
cust_dist AS (SELECT DISTINCT * FROM (SELECT customer_id, name, age, gender, marital_status, city,
              income_level, monthly_income_usd, occupation, account_type, customer_since FROM cust_raw)),
cust_ok AS (SELECT * FROM cust_dist WHERE customer_id IN (
              SELECT customer_id FROM cust_dist GROUP BY customer_id HAVING count(*) = 1)),
cust_typed AS (
  SELECT customer_id, {_initcap("trim(name, ' ')")} AS name,
         CASE WHEN regexp_matches(age, {_NUM}) THEN trunc(TRY_CAST(trim(age) AS DECIMAL(38,20))) END AS age_n,
         gender, marital_status, {_initcap("trim(city, ' ')")} AS city_n, income_level,
         {_dec("monthly_income_usd", 10, 2)} AS income_n, occupation, account_type,
         CASE WHEN regexp_matches(customer_since, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              THEN try_strptime(customer_since, '%Y-%m-%d')::DATE END AS customer_since
  FROM cust_ok),
cust_dim AS (
  SELECT customer_id, name,
         CASE WHEN age_n BETWEEN 15 AND 90 THEN CAST(age_n AS INTEGER) END AS age,
         gender, marital_status, coalesce(m.canon, city_n) AS city, income_level,
         CASE WHEN income_n > 0 THEN income_n END AS monthly_income_usd,
         occupation, account_type, customer_since
  FROM cust_typed LEFT JOIN alias_map m ON lower(city_n) = m.k)"""

# The cleaned fact.
FACT_CTES = CATEGORY_DIM_CTES + f""",
survivor AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_RAW_ORDER}) AS rn FROM txn_raw)
  WHERE rn = 1),
tx_text AS (
  SELECT transaction_id, customer_id, {_date3("date")} AS date, amount, upper(trim(currency, ' ')) AS currency,
         amount_usd, {_initcap("trim(category, ' ')")} AS category, lower(trim(sub_category, ' ')) AS sub_category,
         lower(trim(transaction_type, ' ')) AS transaction_type,
         {_initcap("trim(payment_method, ' ')")} AS payment_method, notes
  FROM survivor),
tx_amt AS (
  SELECT * REPLACE ({_dec("replace(amount, ',', '')")} AS amount, {_dec("amount_usd")} AS amount_usd)
  FROM tx_text WHERE date IS NOT NULL),
tx_fill AS (
  SELECT *, coalesce(amount <= 0, true) AS is_anomaly,
         CAST(amount * 100 AS BIGINT) AS a_cents FROM tx_amt),
fact AS (
  SELECT t.transaction_id, t.customer_id, t.date, t.amount,
         coalesce(t.currency, 'Unknown') AS currency,
         coalesce(t.amount_usd,
                  CASE t.currency WHEN 'KHR' THEN CAST(CAST({_KHR_CENTS} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2))
                                  WHEN 'USD' THEN t.amount END) AS amount_usd,
         t.category, coalesce(t.sub_category, 'Uncategorised') AS sub_category,
         coalesce(d.spending_type, 'Unknown') AS spending_type,
         coalesce(t.transaction_type, 'Unknown') AS transaction_type,
         coalesce(t.payment_method, 'Unknown') AS payment_method,
         coalesce(t.notes, '') AS notes, t.is_anomaly
  FROM tx_fill t LEFT JOIN cat_dim d ON coalesce(t.sub_category, 'Uncategorised') = d.sub_category)"""

VIEW_CTES = FACT_CTES + "," + CUSTOMER_DIM_CTES + """,
v AS (
  SELECT f.transaction_id, f.date, f.amount, f.currency, f.amount_usd, f.category, f.sub_category,
         f.spending_type, f.transaction_type, f.payment_method, f.is_anomaly,
         c.city, c.occupation, c.income_level, c.age, c.gender, c.monthly_income_usd, c.customer_id,
         strftime(f.date, '%Y-%m') AS month, CAST(year(f.date) AS INTEGER) AS year,
         CAST(month(f.date) AS INTEGER) AS month_num
  FROM fact f LEFT JOIN cust_dim c ON f.customer_id = c.customer_id)"""

_USD = "CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(38,2))"


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


# ---- customers ----------------------------------------------------------------------

NORMALIZE_CUSTOMER_TEXT_SQL = f"""
SELECT customer_id, {_initcap("trim(name, ' ')")} AS name, age, gender, marital_status,
       {_initcap("trim(city, ' ')")} AS city, income_level, monthly_income_usd, occupation, account_type,
       customer_since FROM cust_raw"""

CANONICALIZE_CITY_SQL = f"""
WITH alias_map AS (SELECT lower(trim(alias, ' ')) AS k, min(city) AS canon FROM city_alias GROUP BY 1),
n AS (SELECT customer_id, city AS raw_city, {_initcap("trim(city, ' ')")} AS city_n FROM cust_raw)
SELECT customer_id, raw_city, coalesce(m.canon, city_n) AS city FROM n LEFT JOIN alias_map m ON lower(city_n) = m.k"""

NULL_AGE_OUTLIERS_SQL = f"""
SELECT customer_id, raw_age, CASE WHEN a BETWEEN 15 AND 90 THEN CAST(a AS INTEGER) END AS age FROM (
  SELECT customer_id, age AS raw_age,
         CASE WHEN regexp_matches(age, {_NUM}) THEN trunc(TRY_CAST(trim(age) AS DECIMAL(38,20))) END AS a
  FROM cust_raw)"""

NULL_INVALID_INCOME_SQL = f"""
SELECT customer_id, monthly_income_usd AS raw_income,
       CASE WHEN {_dec("monthly_income_usd", 10, 2)} > 0 THEN {_dec("monthly_income_usd", 10, 2)} END
         AS monthly_income_usd
FROM cust_raw"""

CUSTOMER_DIM_LOAD_SQL = _with(CUSTOMER_DIM_CTES.strip(), "SELECT * FROM cust_dim")

CONFORM_CUSTOMERS_SQL = _with(
    CUSTOMER_DIM_CTES.strip().replace(
        "FROM cust_ok),", "FROM (SELECT * FROM cust_raw)),"),
    "SELECT * FROM cust_dim")

# ---- categories ---------------------------------------------------------------------

NORMALIZE_CATEGORIES_SQL = _with(CATEGORY_DIM_CTES.strip(), "SELECT * FROM cat_norm")

CATEGORY_DIM_LOAD_SQL = _with(CATEGORY_DIM_CTES.strip(), "SELECT * FROM cat_dim")

BUILD_CATEGORY_DIM_SQL = _with(CATEGORY_DIM_CTES.strip() + """,
items AS (SELECT category, unnest(sub_categories) AS item FROM category_tree)""", """
SELECT i.category, lower(trim(i.item, ' ')) AS sub_category, coalesce(d.spending_type, 'Unknown') AS spending_type
FROM items i LEFT JOIN cat_dim d ON lower(trim(i.item, ' ')) = d.sub_category
WHERE i.item IS NOT NULL""")

TAXONOMY_STATS_SQL = _with(CATEGORY_DIM_CTES.strip(), """
SELECT count(*) AS sub_categories, count(DISTINCT category) AS categories FROM cat_dim""")

# ---- transactions -------------------------------------------------------------------

DEDUPE_TRANSACTIONS_SQL = _with(FACT_CTES.strip(), """
SELECT transaction_id, customer_id, date, amount, currency, amount_usd, category, sub_category, spending_type,
       transaction_type, payment_method, notes, source_file FROM survivor""")

NORMALIZE_TRANSACTION_TEXT_SQL = f"""
SELECT transaction_id, customer_id, date, amount, upper(trim(currency, ' ')) AS currency, amount_usd,
       {_initcap("trim(category, ' ')")} AS category, lower(trim(sub_category, ' ')) AS sub_category,
       spending_type, lower(trim(transaction_type, ' ')) AS transaction_type,
       {_initcap("trim(payment_method, ' ')")} AS payment_method, notes, source_file FROM txn_raw"""

FILL_DEFAULTS_SQL = f"""
SELECT transaction_id, customer_id, date, amount, coalesce(currency, 'Unknown') AS currency, amount_usd,
       category, coalesce(sub_category, 'Uncategorised') AS sub_category, spending_type,
       coalesce(transaction_type, 'Unknown') AS transaction_type,
       coalesce(payment_method, 'Unknown') AS payment_method, coalesce(notes, '') AS notes, source_file
FROM ({NORMALIZE_TRANSACTION_TEXT_SQL})"""

PARSE_MIXED_DATES_SQL = f"SELECT transaction_id, date AS raw_date, {_date3('date')} AS date FROM txn_raw"

DROP_BAD_DATES_SQL = _with(FACT_CTES.strip(), f"""
SELECT transaction_id, {_date3('date')} AS date FROM survivor WHERE {_date3('date')} IS NOT NULL""")

PARSE_AMOUNTS_SQL = f"""
SELECT transaction_id, {_dec("replace(amount, ',', '')")} AS amount, {_dec("amount_usd")} AS amount_usd
FROM txn_raw"""

FLAG_ANOMALIES_SQL = f"""
SELECT transaction_id, amount, coalesce(amount <= 0, true) AS is_anomaly FROM ({PARSE_AMOUNTS_SQL})"""

BACKFILL_AMOUNT_USD_SQL = f"""
SELECT transaction_id, currency, amount,
       coalesce(amount_usd, CASE currency
         WHEN 'KHR' THEN CAST(CAST({_KHR_CENTS} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2))
         WHEN 'USD' THEN amount END) AS amount_usd
FROM (SELECT transaction_id, upper(trim(currency, ' ')) AS currency,
             {_dec("replace(amount, ',', '')")} AS amount, {_dec("amount_usd")} AS amount_usd,
             CAST({_dec("replace(amount, ',', '')")} * 100 AS BIGINT) AS a_cents FROM txn_raw)"""

DERIVE_SPENDING_TYPE_SQL = _with(FACT_CTES.strip(), """
SELECT s.transaction_id, coalesce(lower(trim(s.sub_category, ' ')), 'Uncategorised') AS sub_category,
       coalesce(d.spending_type, 'Unknown') AS spending_type
FROM survivor s LEFT JOIN cat_dim d ON coalesce(lower(trim(s.sub_category, ' ')), 'Uncategorised') = d.sub_category""")

ETL_CLEAN_LOAD_SQL = _with(FACT_CTES.strip(), "SELECT * FROM fact")

CALENDAR_COLUMNS_SQL = _with(FACT_CTES.strip(), """
SELECT transaction_id, date, strftime(date, '%Y-%m') AS month, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month_num FROM fact""")

# ---- view, filters and reports ---------------------------------------------------------

ENRICH_CUSTOMERS_SQL = _with(VIEW_CTES.strip(), "SELECT * FROM v")

FILTER_DATE_RANGE_SQL = _with(VIEW_CTES.strip(),
                              "SELECT * FROM v WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'")

FILTER_SEGMENT_SQL = _with(VIEW_CTES.strip(), "SELECT * FROM v WHERE city = 'Prek Amra' AND income_level = 'Low'")

FILTER_ROW_CLASS_SQL = _with(VIEW_CTES.strip(), """
SELECT transaction_id, coalesce(transaction_type = 'debit', false) AS is_debit,
       coalesce(spending_type = 'Income', false) AS is_income, coalesce(spending_type = 'Savings', false) AS is_savings,
       coalesce(spending_type = 'Essential', false) AS is_essential,
       coalesce(spending_type = 'Non-Essential', false) AS is_non_essential,
       coalesce(spending_type IN ('Income', 'Essential', 'Non-Essential', 'Savings'), false) AS is_known_type,
       is_anomaly FROM v""")

DATE_BOUNDS_SQL = _with(VIEW_CTES.strip(), "SELECT min(date) AS min_date, max(date) AS max_date FROM v")

FILTER_OPTIONS_SQL = _with(VIEW_CTES.strip(), """
SELECT option, value, CAST(row_number() OVER (PARTITION BY option ORDER BY value) AS INTEGER) AS position FROM (
  SELECT DISTINCT 'city' AS option, city AS value FROM v WHERE city IS NOT NULL
  UNION ALL SELECT DISTINCT 'income_level', income_level FROM v WHERE income_level IS NOT NULL)""")

DATASET_STATS_SQL = _with(VIEW_CTES.strip(), """
SELECT count(*) AS transactions, count(DISTINCT customer_id) AS customers, min(year) AS first_year,
       max(year) AS last_year FROM v""")

_KPI = """CAST(coalesce(sum(amount_usd) FILTER (WHERE spending_type = 'Income'), 0) AS DECIMAL(38,2)) AS income,
       CAST(coalesce(sum(amount_usd) FILTER (WHERE transaction_type = 'debit'), 0) AS DECIMAL(38,2)) AS expense,
       count(*) FILTER (WHERE is_anomaly) AS anomalies"""

_RATE = "CASE WHEN income > 0 THEN CAST(income - expense AS DOUBLE) / CAST(income AS DOUBLE) * 100 ELSE 0.0 END"

KPI_OVERVIEW_SQL = _with(VIEW_CTES.strip(), f"""
SELECT income, expense, {_RATE} AS savings_rate, anomalies FROM (SELECT {_KPI} FROM v)""")

QUALITY_SUMMARY_SQL = _with(VIEW_CTES.strip(), """
SELECT count(*) AS rows, count(*) FILTER (WHERE is_anomaly) AS anomalies,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE is_anomaly) * 100.0 / count(*) END AS anomaly_pct,
       count(*) FILTER (WHERE payment_method = 'Unknown') AS unknown_payments,
       count(*) FILTER (WHERE lower(sub_category) = 'uncategorised') AS uncategorised FROM v""")

KPI_BY_SEGMENT_SQL = _with(VIEW_CTES.strip() + f""",
seg AS (
  SELECT city, income_level, {_KPI} FROM v WHERE city IS NOT NULL AND income_level IS NOT NULL GROUP BY ALL
  UNION ALL SELECT city, 'All', {_KPI} FROM v WHERE city IS NOT NULL GROUP BY city
  UNION ALL SELECT 'All', income_level, {_KPI} FROM v WHERE income_level IS NOT NULL GROUP BY income_level
  UNION ALL SELECT 'All', 'All', {_KPI} FROM v)""", f"""
SELECT city, income_level, income, expense, {_RATE} AS savings_rate, anomalies FROM seg""")

MONTHLY_BY_SPENDING_TYPE_SQL = _with(VIEW_CTES.strip(), f"""
SELECT month, spending_type, {_USD} AS usd FROM v
WHERE spending_type IN ('Income', 'Essential', 'Non-Essential', 'Savings') GROUP BY month, spending_type""")


def _expense_by(key: str) -> str:
    return f"SELECT {key}, {_USD} AS usd FROM v WHERE transaction_type = 'debit' AND {key} IS NOT NULL GROUP BY {key}"


EXPENSE_BY_CATEGORY_SQL = _with(VIEW_CTES.strip(), _expense_by("category"))
EXPENSE_BY_CITY_SQL = _with(VIEW_CTES.strip(), _expense_by("city"))
EXPENSE_BY_OCCUPATION_SQL = _with(VIEW_CTES.strip(), f"""
SELECT occupation, usd, CAST(row_number() OVER (ORDER BY usd, occupation) AS INTEGER) AS position
FROM ({_expense_by("occupation")})""")

ESSENTIAL_SPLIT_SQL = _with(VIEW_CTES.strip(), f"""
SELECT spending_type, {_USD} AS usd FROM v WHERE spending_type IN ('Essential', 'Non-Essential')
GROUP BY spending_type""")

MONTHLY_SAVINGS_SQL = _with(VIEW_CTES.strip(), f"""
SELECT month, {_USD} AS usd FROM v WHERE spending_type = 'Savings' GROUP BY month""")

SAVINGS_BY_INCOME_LEVEL_SQL = _with(VIEW_CTES.strip(), f"""
SELECT income_level, usd, CAST(row_number() OVER (ORDER BY usd DESC, income_level) AS INTEGER) AS position FROM (
  SELECT income_level, {_USD} AS usd FROM v WHERE spending_type = 'Savings' AND income_level IS NOT NULL
  GROUP BY income_level)""")

INCOME_BY_SOURCE_SQL = _with(VIEW_CTES.strip(), f"""
SELECT sub_category, {_title("sub_category")} AS label, usd,
       CAST(row_number() OVER (ORDER BY usd, sub_category) AS INTEGER) AS position FROM (
  SELECT sub_category, {_USD} AS usd FROM v WHERE spending_type = 'Income' AND sub_category IS NOT NULL
  GROUP BY sub_category)""")

PAYMENT_METHOD_USAGE_SQL = _with(VIEW_CTES.strip(), f"""
SELECT payment_method, {_title("payment_method")} AS label, transactions,
       CAST(row_number() OVER (ORDER BY transactions DESC, payment_method) AS INTEGER) AS position FROM (
  SELECT payment_method, count(transaction_id) AS transactions FROM v WHERE payment_method IS NOT NULL
  GROUP BY payment_method)""")

CURRENCY_DISTRIBUTION_SQL = _with(VIEW_CTES.strip(), """
SELECT currency, count(transaction_id) AS transactions FROM v WHERE currency IS NOT NULL GROUP BY currency""")

ANOMALIES_BY_CATEGORY_SQL = _with(VIEW_CTES.strip(), """
SELECT category, anomalies, CAST(row_number() OVER (ORDER BY anomalies, category) AS INTEGER) AS position FROM (
  SELECT category, count(transaction_id) AS anomalies FROM v WHERE is_anomaly AND category IS NOT NULL
  GROUP BY category)""")


def _customers_by(key: str) -> str:
    return (f"SELECT {key}, count(DISTINCT customer_id) AS customers FROM v WHERE {key} IS NOT NULL "
            f"GROUP BY {key}")


CUSTOMERS_BY_INCOME_LEVEL_SQL = _with(VIEW_CTES.strip(), _customers_by("income_level"))
CUSTOMERS_BY_GENDER_SQL = _with(VIEW_CTES.strip(), _customers_by("gender"))

_SHARE = "CASE WHEN sum(usd) OVER () <> 0 THEN 100.0 * CAST(usd AS DOUBLE) / CAST(sum(usd) OVER () AS DOUBLE) END"
_PCT = "CASE WHEN sum(m) OVER (PARTITION BY g) <> 0 THEN 100.0 * CAST(m AS DOUBLE) / CAST(sum(m) OVER (PARTITION BY g) AS DOUBLE) END"

CITY_EXPENSE_SHARE_SQL = _with(VIEW_CTES.strip(), f"""
SELECT city, usd, pct, {_label1("pct")} || '%' AS label FROM (
  SELECT city, usd, {_SHARE} AS pct FROM ({_expense_by("city")}))""")

_TOP_CATEGORIES = f"""
SELECT category, usd, CAST(row_number() OVER (ORDER BY usd DESC, category) AS INTEGER) AS position
FROM ({_expense_by("category")}) ORDER BY usd DESC, category LIMIT 6"""

TOP_CATEGORIES_SQL = _with(VIEW_CTES.strip(), _TOP_CATEGORIES)

TOP_CATEGORY_SHARE_SQL = _with(VIEW_CTES.strip(), f"""
SELECT category, usd, position, pct, {_label1("pct")} || '%' AS label FROM (
  SELECT *, {_SHARE} AS pct FROM ({_TOP_CATEGORIES}))""")

TOP_SUB_CATEGORIES_SQL = _with(VIEW_CTES.strip(), f"""
SELECT sub_category, {_title("sub_category")} AS label, usd,
       CAST(row_number() OVER (ORDER BY usd DESC, sub_category) AS INTEGER) AS position
FROM ({_expense_by("sub_category")}) ORDER BY usd DESC, sub_category LIMIT 10""")

TOP_CITIES_SQL = _with(VIEW_CTES.strip(), f"""
SELECT city, usd, CAST(row_number() OVER (ORDER BY usd DESC, city) AS INTEGER) AS position
FROM ({_expense_by("city")}) ORDER BY usd DESC, city LIMIT 8""")

SORT_BY_MEASURE_SQL = _with(VIEW_CTES.strip(), f"""
SELECT category, usd, CAST(row_number() OVER (ORDER BY usd DESC, category) AS INTEGER) AS position
FROM ({_expense_by("category")})""")

BREAKDOWN_SHARE_SQL = _with(VIEW_CTES.strip(), f"""
SELECT g AS breakdown, value, CAST(m AS DECIMAL(38,2)) AS measure, {_PCT} AS pct FROM (
  SELECT 'expense_by_category' AS g, category AS value, usd AS m FROM ({_expense_by("category")})
  UNION ALL SELECT 'essential_split', spending_type, {_USD} FROM v
    WHERE spending_type IN ('Essential', 'Non-Essential') GROUP BY spending_type
  UNION ALL SELECT 'currency_distribution', currency, count(transaction_id) FROM v
    WHERE currency IS NOT NULL GROUP BY currency
  UNION ALL SELECT 'customers_by_income_level', income_level, count(DISTINCT customer_id) FROM v
    WHERE income_level IS NOT NULL GROUP BY income_level
  UNION ALL SELECT 'customers_by_gender', gender, count(DISTINCT customer_id) FROM v
    WHERE gender IS NOT NULL GROUP BY gender)""")

SORT_DIMENSIONS_SQL = _with(CATEGORY_DIM_CTES.strip() + "," + CUSTOMER_DIM_CTES, """
(SELECT 'categories' AS dimension,
        CAST(row_number() OVER (ORDER BY category ASC NULLS LAST, sub_category ASC NULLS LAST) AS INTEGER) AS position,
        category AS first, sub_category AS second
 FROM cat_dim ORDER BY category ASC NULLS LAST, sub_category ASC NULLS LAST LIMIT 5)
UNION ALL
(SELECT 'customers', CAST(row_number() OVER (ORDER BY customer_id ASC NULLS LAST, name ASC NULLS LAST) AS INTEGER),
        customer_id, name
 FROM cust_dim ORDER BY customer_id ASC NULLS LAST, name ASC NULLS LAST LIMIT 5)""")

SAMPLE_RECORDS_SQL = _with(VIEW_CTES.strip(), """
SELECT transaction_id, customer_id, date, amount, currency, amount_usd, category, sub_category, spending_type,
       transaction_type, payment_method, is_anomaly,
       CAST(row_number() OVER (ORDER BY transaction_id ASC NULLS FIRST) AS INTEGER) AS position
FROM v ORDER BY transaction_id ASC NULLS FIRST LIMIT 50""")

TITLE_CASE_LABELS_SQL = _with(FACT_CTES.strip(), f"""
SELECT source, value, {_title("value")} AS label FROM (
  SELECT DISTINCT 'sub_category' AS source, sub_category AS value FROM fact WHERE sub_category IS NOT NULL
  UNION ALL SELECT DISTINCT 'payment_method', payment_method FROM fact WHERE payment_method IS NOT NULL)""")

FORMAT_MEASURES_SQL = _with(VIEW_CTES.strip(), f"""
SELECT '$' || {_label1("income / 1000000")} || 'M' AS income_label,
       '$' || {_label1("expense / 1000000")} || 'M' AS expense_label,
       {_label1(_RATE)} || '%' AS savings_rate_label,
       format('{{:,}}', anomalies) AS anomalies_label
FROM (SELECT {_KPI} FROM v)""")

# ---- re-export merge ------------------------------------------------------------------

_RESEND_ORDER = "exported_at DESC NULLS LAST, " + ", ".join(f"{c} ASC NULLS LAST" for c in (
    "customer_id", "date", "amount", "currency", "amount_usd", "category", "sub_category",
    "transaction_type", "payment_method", "notes", "source_file"))


def _resend_chain() -> str:
    """The cleaning chain over the latest re-sent row per id, with r_ names."""
    chain = FACT_CTES[len(CATEGORY_DIM_CTES):]
    chain = chain.replace(f"ORDER BY {_RAW_ORDER}) AS rn FROM txn_raw)",
                          f"ORDER BY {_RESEND_ORDER}) AS rn FROM txn_resend)")
    for name in ("survivor", "tx_text", "tx_amt", "tx_fill", "fact"):
        chain = re.sub(rf"\b{name}\b", f"r_{name}", chain)
    return chain


INCREMENTAL_FACT_MERGE_SQL = _with(FACT_CTES.strip() + _resend_chain(), """
SELECT * FROM fact f WHERE NOT EXISTS (
  SELECT 1 FROM r_fact r WHERE r.transaction_id IS NOT DISTINCT FROM f.transaction_id)
UNION ALL SELECT * FROM r_fact""")


# ---- audit and checks ------------------------------------------------------------------

ETL_AUDIT_SQL = _with(FACT_CTES.strip(), f"""
SELECT n_raw AS raw_transactions, n_cust AS customers, n_cat AS categories, n_after AS after_dedupe,
       n_raw - n_after AS duplicates_removed, n_bad AS bad_dates, n_after - n_bad AS final_rows, anomalies,
       n_raw - (n_after - n_bad) AS total_removed
FROM (SELECT (SELECT count(*) FROM txn_raw) AS n_raw, (SELECT count(*) FROM cust_raw) AS n_cust,
             (SELECT count(*) FROM category_raw) AS n_cat, (SELECT count(*) FROM survivor) AS n_after,
             (SELECT count(*) FROM survivor WHERE {_date3('date')} IS NULL) AS n_bad,
             (SELECT count(*) FROM fact WHERE is_anomaly) AS anomalies)""")

DIMENSION_KEY_CHECK_SQL = _with(CATEGORY_DIM_CTES.strip() + "," + CUSTOMER_DIM_CTES, """
SELECT 'customers' AS table_name, customer_id AS key_value, count(*) AS rows FROM cust_raw
WHERE customer_id IN (SELECT customer_id FROM cust_dist GROUP BY customer_id HAVING count(*) > 1)
GROUP BY customer_id
UNION ALL
SELECT 'categories', sub_category, count(*) FROM cat_norm
WHERE sub_category IN (SELECT sub_category FROM cat_dist GROUP BY sub_category HAVING count(*) > 1)
GROUP BY sub_category""")

_COUNTS = FACT_CTES.strip() + "," + CUSTOMER_DIM_CTES + """,
counts AS (SELECT 'categories' AS table_name, (SELECT count(*) FROM cat_dim) AS row_count
           UNION ALL SELECT 'customers', (SELECT count(*) FROM cust_dim)
           UNION ALL SELECT 'transactions_cleaned', (SELECT count(*) FROM fact))"""

WAREHOUSE_RELOAD_SQL = _with(_COUNTS, "SELECT * FROM counts")

VALIDATE_ROW_COUNTS_SQL = _with(_COUNTS, """
SELECT table_name, row_count AS actual, rule, threshold,
       CASE rule WHEN 'at_least' THEN row_count >= threshold ELSE row_count = threshold END AS passed
FROM counts JOIN (VALUES ('transactions_cleaned', 'at_least', 1000000), ('customers', 'exactly', 400),
                         ('categories', 'exactly', 64)) r(t, rule, threshold) ON counts.table_name = r.t""")

COMBINE_CHUNKS_SQL = """
SELECT transaction_id, customer_id, date, amount, currency, amount_usd, category, sub_category, spending_type,
       transaction_type, payment_method, notes, source_file, CAST(NULL AS TIMESTAMP) AS exported_at FROM txn_raw
UNION ALL
SELECT transaction_id, customer_id, date, amount, currency, amount_usd, category, sub_category, NULL,
       transaction_type, payment_method, notes, source_file, exported_at FROM txn_resend"""

SCAN_CSV_RAW_SQL = """
SELECT transaction_id, customer_id, date, amount, currency, amount_usd, category, sub_category, spending_type,
       transaction_type, payment_method, notes, source_file FROM (
  SELECT COLUMNS(*)::VARCHAR FROM txn_raw)""".replace(
    "SELECT COLUMNS(*)::VARCHAR FROM txn_raw",
    "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in (
        "transaction_id", "customer_id", "date", "amount", "currency", "amount_usd", "category",
        "sub_category", "spending_type", "transaction_type", "payment_method", "notes", "source_file"))
    + " FROM txn_raw")

WAREHOUSE_LAYOUT_SQL = _with(FACT_CTES.strip(), "SELECT *, CAST(year(date) AS INTEGER) AS year FROM fact")

_FACT_TEXTS = ("transaction_id", "customer_id", "currency", "category", "sub_category", "spending_type", "transaction_type", "payment_method", "notes")
SINK_CSV_SINGLE_SQL = _with(FACT_CTES.strip(), "SELECT * REPLACE (" + ", ".join(f"nullif({c}, '') AS {c}" for c in _FACT_TEXTS) + ") FROM fact")


def _draw(salt: str, key: str = "customer_id") -> str:
    return f"(('0x' || substr(md5('{salt}' || ':' || {key}), 1, 8))::BIGINT % 10000)"


def _hash(salt: str, key: str = "customer_id") -> str:
    return f"(('0x' || substr(md5('{salt}' || ':' || {key}), 1, 8))::BIGINT)"


_CUST_COLS = ("customer_id", "name", "age", "gender", "marital_status", "city", "income_level",
              "monthly_income_usd", "occupation", "account_type", "customer_since")

INJECT_NULLS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {_draw(c)} >= {t} THEN {c} END AS {c}" if c in ("age", "monthly_income_usd", "city") else c
    for c, t in [(c, {"age": 100, "monthly_income_usd": 150, "city": 500}.get(c)) for c in _CUST_COLS]
) + " FROM cust_raw"

INJECT_TEXT_NOISE_SQL = "SELECT " + ", ".join(
    (f"CASE WHEN {_draw(c)} < 1000 THEN lower({c}) WHEN {_draw(c)} < 1700 THEN upper({c}) "
     f"WHEN {_draw(c)} < 2200 THEN '  ' || {c} || '  ' ELSE {c} END AS {c}") if c in ("name", "city") else c
    for c in _CUST_COLS) + " FROM cust_raw"

INJECT_DATE_FORMATS_SQL = f"""
SELECT customer_id, d AS customer_since,
       CASE WHEN d IS NULL THEN NULL WHEN {_draw('customer_since')} < 5000 THEN strftime(d, '%Y-%m-%d')
            WHEN {_draw('customer_since')} < 7500 THEN strftime(d, '%d/%m/%Y') ELSE strftime(d, '%m-%d-%Y') END
         AS rendered
FROM (SELECT customer_id, CASE WHEN regexp_matches(customer_since, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                               THEN try_strptime(customer_since, '%Y-%m-%d')::DATE END AS d FROM cust_raw)"""

INJECT_AMOUNT_ERRORS_SQL = f"""
SELECT customer_id, value,
       CASE WHEN value IS NULL THEN NULL WHEN {_draw('monthly_income_usd')} < 100 THEN '0.00'
            WHEN {_draw('monthly_income_usd')} < 300 THEN CAST(CAST(-abs(value) AS DECIMAL(38,2)) AS VARCHAR)
            WHEN {_draw('monthly_income_usd')} < 900 THEN format('{{:,.2f}}', value)
            ELSE CAST(value AS VARCHAR) END AS rendered
FROM (SELECT customer_id, CASE WHEN {_dec("monthly_income_usd", 10, 2)} > 0
                               THEN {_dec("monthly_income_usd", 10, 2)} END AS value FROM cust_raw)"""

INJECT_VARIANTS_SQL = "WITH sp AS (SELECT city AS v_city, list_sort(list(alias)) AS l FROM city_alias " \
    "WHERE alias IS NOT NULL GROUP BY city)\nSELECT " + ", ".join(
        (f"CASE WHEN {_draw('city_var')} < 3000 AND sp.l IS NOT NULL "
         f"THEN sp.l[CAST({_hash('city_pick')} % len(sp.l) AS INTEGER) + 1] ELSE city END AS city")
        if c == "city" else c for c in _CUST_COLS) + " FROM cust_raw LEFT JOIN sp ON cust_raw.city = sp.v_city"

INJECT_OUTLIERS_SQL = "SELECT " + ", ".join(
    (f"CASE WHEN {_draw('age_bad')} < 100 THEN ['0', '150', '999'][CAST({_hash('age_pick')} % 3 AS INTEGER) + 1] "
     f"ELSE age END AS age") if c == "age" else c for c in _CUST_COLS) + " FROM cust_raw"

INJECT_DUPLICATES_SQL = f"SELECT * FROM cust_raw UNION ALL SELECT * FROM cust_raw WHERE {_draw('dup')} < 300"

ASSIGN_WEIGHTED_SQL = f"""
SELECT customer_id, CASE WHEN {_draw('account_type')} < 4000 THEN 'Savings'
                         WHEN {_draw('account_type')} < 7000 THEN 'Current' ELSE 'Mobile Wallet' END AS assigned
FROM cust_raw"""


# Query name -> check SQL, for every query whose result SQL can state.
# ---- periods, summary, rejects, keys and insight ------------------------------------------

KPI_PERIOD_CHANGE_SQL = _with(VIEW_CTES.strip() + f""",
m AS (SELECT month, income, expense, {_RATE} AS savings_rate, anomalies FROM (SELECT month, {_KPI} FROM v GROUP BY month))""", """
SELECT a.*, CASE WHEN b.income > 0 THEN 100.0 * (a.income::DOUBLE - b.income::DOUBLE) / b.income::DOUBLE END AS income_change_pct,
       CASE WHEN b.expense > 0 THEN 100.0 * (a.expense::DOUBLE - b.expense::DOUBLE) / b.expense::DOUBLE END AS expense_change_pct,
       a.savings_rate - b.savings_rate AS savings_rate_change,
       CASE WHEN b.anomalies > 0 THEN 100.0 * (a.anomalies - b.anomalies) / b.anomalies END AS anomalies_change_pct
FROM m a LEFT JOIN m b ON strftime((a.month || '-01')::DATE - INTERVAL 1 MONTH, '%Y-%m') = b.month""")

CUSTOMER_MONTHLY_STATEMENT_SQL = _with(VIEW_CTES.strip() + f""",
m AS (SELECT customer_id, month, count(*) AS transactions, {_KPI},
             coalesce(sum(amount_usd) FILTER (WHERE spending_type = 'Savings'), 0)::DECIMAL(38,2) AS savings
      FROM v WHERE customer_id IS NOT NULL GROUP BY customer_id, month)""", f"""
SELECT a.customer_id, a.month, a.transactions, a.income, a.expense, a.savings, {_RATE} AS savings_rate, a.anomalies,
       (SELECT sum(b.income - b.expense) FROM m b WHERE b.customer_id = a.customer_id AND b.month <= a.month)::DECIMAL(38,2) AS net_to_date
FROM m a""")

DASHBOARD_SUMMARY_LOAD_SQL = _with(VIEW_CTES.strip(), "\nUNION ALL\n".join(f"""
SELECT date, city, income_level, '{name}' AS breakdown, {value} AS value, count(*) AS transactions, count(*) FILTER (WHERE is_anomaly) AS anomalies, {_USD} AS usd,
       coalesce(sum(amount_usd) FILTER (WHERE transaction_type = 'debit'), 0)::DECIMAL(38,2) AS expense,
       coalesce(sum(amount_usd) FILTER (WHERE spending_type = 'Income'), 0)::DECIMAL(38,2) AS income,
       coalesce(sum(amount_usd) FILTER (WHERE spending_type = 'Savings'), 0)::DECIMAL(38,2) AS savings FROM v GROUP BY ALL""" for name, value in (
    ("all", "'All'"), *((c, c) for c in ("category", "sub_category", "spending_type", "payment_method", "currency", "occupation")))))

LOAD_REJECTS_SQL = f"""
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_RAW_ORDER}) AS rn, {_date3("date")} AS day FROM txn_raw)
SELECT CASE WHEN rn > 1 THEN 'duplicate' ELSE 'bad_date' END AS reason, transaction_id, customer_id, date, amount, currency, amount_usd, category,
       sub_category, spending_type, transaction_type, payment_method, notes, source_file FROM ranked WHERE rn > 1 OR day IS NULL"""

ORPHAN_KEYS_SQL = _with(FACT_CTES.strip() + "," + CUSTOMER_DIM_CTES, f"""
SELECT 'customers' AS table_name, customer_id AS key_value,
       CASE WHEN customer_id IN (SELECT customer_id FROM cust_raw) THEN 'rejected' ELSE 'missing' END AS cause, count(*) AS transactions, {_USD} AS usd
FROM fact f WHERE NOT EXISTS (SELECT 1 FROM cust_dim d WHERE d.customer_id = f.customer_id) GROUP BY customer_id
UNION ALL
SELECT 'categories', sub_category, CASE WHEN sub_category IN (SELECT sub_category FROM cat_norm) THEN 'rejected' ELSE 'missing' END, count(*), {_USD}
FROM fact f WHERE NOT EXISTS (SELECT 1 FROM cat_dim d WHERE d.sub_category = f.sub_category) GROUP BY sub_category""")

_PROFILED = ("transaction_id", "customer_id", "date", "amount", "currency", "amount_usd", "category", "sub_category", "spending_type",
             "transaction_type", "payment_method", "notes")
_READ = {"date": _date3("date"), "amount": _dec("replace(amount, ',', '')"), "amount_usd": _dec("amount_usd")}

PROFILE_EXPORTS_SQL = f"WITH r AS ({COMBINE_CHUNKS_SQL})" + "\nUNION ALL\n".join(f"""
SELECT source_file, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE coalesce(trim({c}, ' '), '') = '') AS missing,
       count(*) FILTER (WHERE trim({c}, ' ') <> '' AND {_READ.get(c, "''")} IS NULL) AS unreadable, count(DISTINCT {c}) AS distinct_values
FROM r GROUP BY source_file""" for c in _PROFILED)

UNUSUAL_SPENDING_SQL = _with(FACT_CTES.strip() + """,
paid AS (SELECT *, median(amount_usd::DECIMAL(20,3)) OVER g AS usual, count(*) OVER g AS payments FROM fact
         WHERE transaction_type = 'debit' AND amount_usd > 0 WINDOW g AS (PARTITION BY customer_id, sub_category))""", """
SELECT transaction_id, customer_id, date, sub_category, amount_usd, usual::DOUBLE AS usual_usd, payments FROM paid
WHERE amount_usd > 10 * round(usual, 3)::DECIMAL(20,3)""")

RESEND_CHANGES_SQL = _with(FACT_CTES.strip() + _resend_chain(), "\nUNION ALL\n".join(f"""
SELECT r.transaction_id, '{c}' AS column_name, CASE WHEN f.is_anomaly IS NULL THEN 'added' ELSE 'changed' END AS change,
       f.{c}::VARCHAR AS old_value, r.{c}::VARCHAR AS new_value
FROM r_fact r LEFT JOIN fact f ON r.transaction_id IS NOT DISTINCT FROM f.transaction_id WHERE f.{c} IS DISTINCT FROM r.{c}""" for c in (
    "customer_id", "date", "amount", "currency", "amount_usd", "category", "sub_category", "spending_type", "transaction_type",
    "payment_method", "notes", "is_anomaly")))

WAREHOUSE_CLEANUP_SQL = _with(_COUNTS, "SELECT table_name, row_count, row_count AS stored_rows FROM counts")

LOAD_CSV_EXPORTS_SQL = "WITH " + ", ".join(f"""{table} AS (SELECT {", ".join(f"nullif({c}, '') AS {c}" for c in columns)}{extra} FROM main.{table})"""
                                           for table, columns, extra in (
    ("txn_raw", _PROFILED, ", NULL AS source_file"), ("category_raw", ("category", "sub_category", "spending_type"), ""))) + ", " + ETL_CLEAN_LOAD_SQL.removeprefix("WITH ")


CHECKS = {
    "normalize_customer_text": NORMALIZE_CUSTOMER_TEXT_SQL,
    "canonicalize_city": CANONICALIZE_CITY_SQL,
    "null_age_outliers": NULL_AGE_OUTLIERS_SQL,
    "null_invalid_income": NULL_INVALID_INCOME_SQL,
    "conform_customers": CONFORM_CUSTOMERS_SQL,
    "normalize_categories": NORMALIZE_CATEGORIES_SQL,
    "build_category_dim": BUILD_CATEGORY_DIM_SQL,
    "taxonomy_stats": TAXONOMY_STATS_SQL,
    "dedupe_transactions": DEDUPE_TRANSACTIONS_SQL,
    "normalize_transaction_text": NORMALIZE_TRANSACTION_TEXT_SQL,
    "fill_defaults": FILL_DEFAULTS_SQL,
    "parse_mixed_dates": PARSE_MIXED_DATES_SQL,
    "drop_bad_dates": DROP_BAD_DATES_SQL,
    "parse_amounts": PARSE_AMOUNTS_SQL,
    "flag_anomalies": FLAG_ANOMALIES_SQL,
    "backfill_amount_usd": BACKFILL_AMOUNT_USD_SQL,
    "derive_spending_type": DERIVE_SPENDING_TYPE_SQL,
    "conform_transactions": ETL_CLEAN_LOAD_SQL,
    "calendar_columns": CALENDAR_COLUMNS_SQL,
    "enrich_customers": ENRICH_CUSTOMERS_SQL,
    "filter_date_range": FILTER_DATE_RANGE_SQL,
    "filter_segment": FILTER_SEGMENT_SQL,
    "filter_row_class": FILTER_ROW_CLASS_SQL,
    "date_bounds": DATE_BOUNDS_SQL,
    "filter_options": FILTER_OPTIONS_SQL,
    "dataset_stats": DATASET_STATS_SQL,
    "kpi_overview": KPI_OVERVIEW_SQL,
    "quality_summary": QUALITY_SUMMARY_SQL,
    "kpi_by_segment": KPI_BY_SEGMENT_SQL,
    "monthly_by_spending_type": MONTHLY_BY_SPENDING_TYPE_SQL,
    "expense_by_category": EXPENSE_BY_CATEGORY_SQL,
    "expense_by_city": EXPENSE_BY_CITY_SQL,
    "expense_by_occupation": EXPENSE_BY_OCCUPATION_SQL,
    "essential_split": ESSENTIAL_SPLIT_SQL,
    "monthly_savings": MONTHLY_SAVINGS_SQL,
    "savings_by_income_level": SAVINGS_BY_INCOME_LEVEL_SQL,
    "income_by_source": INCOME_BY_SOURCE_SQL,
    "payment_method_usage": PAYMENT_METHOD_USAGE_SQL,
    "currency_distribution": CURRENCY_DISTRIBUTION_SQL,
    "anomalies_by_category": ANOMALIES_BY_CATEGORY_SQL,
    "customers_by_income_level": CUSTOMERS_BY_INCOME_LEVEL_SQL,
    "customers_by_gender": CUSTOMERS_BY_GENDER_SQL,
    "city_expense_share": CITY_EXPENSE_SHARE_SQL,
    "top_category_share": TOP_CATEGORY_SHARE_SQL,
    "breakdown_share": BREAKDOWN_SHARE_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "top_sub_categories": TOP_SUB_CATEGORIES_SQL,
    "top_cities": TOP_CITIES_SQL,
    "sort_by_measure": SORT_BY_MEASURE_SQL,
    "sort_dimensions": SORT_DIMENSIONS_SQL,
    "sample_records": SAMPLE_RECORDS_SQL,
    "title_case_labels": TITLE_CASE_LABELS_SQL,
    "format_measures": FORMAT_MEASURES_SQL,
    "etl_audit": ETL_AUDIT_SQL,
    "dimension_key_check": DIMENSION_KEY_CHECK_SQL,
    "combine_chunks": COMBINE_CHUNKS_SQL,
    "scan_csv_raw": SCAN_CSV_RAW_SQL,
    "warehouse_layout": WAREHOUSE_LAYOUT_SQL,
    "sink_csv_single": SINK_CSV_SINGLE_SQL,
    "incremental_fact_merge": INCREMENTAL_FACT_MERGE_SQL,
    "inject_nulls": INJECT_NULLS_SQL,
    "inject_text_noise": INJECT_TEXT_NOISE_SQL,
    "inject_date_formats": INJECT_DATE_FORMATS_SQL,
    "inject_amount_errors": INJECT_AMOUNT_ERRORS_SQL,
    "inject_variants": INJECT_VARIANTS_SQL,
    "inject_outliers": INJECT_OUTLIERS_SQL,
    "inject_duplicates": INJECT_DUPLICATES_SQL,
    "assign_weighted": ASSIGN_WEIGHTED_SQL,
    "kpi_period_change": KPI_PERIOD_CHANGE_SQL,
    "customer_monthly_statement": CUSTOMER_MONTHLY_STATEMENT_SQL,
    "dashboard_summary_load": DASHBOARD_SUMMARY_LOAD_SQL,
    "load_rejects": LOAD_REJECTS_SQL,
    "orphan_keys": ORPHAN_KEYS_SQL,
    "profile_exports": PROFILE_EXPORTS_SQL,
    "unusual_spending": UNUSUAL_SPENDING_SQL,
    "resend_changes": RESEND_CHANGES_SQL,
    "load_csv_exports": LOAD_CSV_EXPORTS_SQL,
}
