"""DuckDB statements computing what the jobs compute, for cross-checks.

Each statement reads the landed tables as views named after them. DuckDB's own
casts differ from Spark's (it reads ``'12.0'`` as the integer 12 and ``'on'``
as NULL), so every typing rule is spelled out with regular expressions. The
run date of the jobs is 2024-07-01.
"""

from __future__ import annotations

AS_OF = "DATE '2024-07-01'"

_DATE = r"^\s*(\d{4})[-/.](\d{1,2})[-/.](\d{1,2})(\D|$)"
_INT_TEXT = r"^\s*([+-]?\d+(\.\d*)?([eE][+-]?\d+)?)\s*$"
_REAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_REAL_SPECIAL = r"^\s*(nan|[+-]?inf(inity)?)\s*$"
_TRUE = r"^\s*(t|tr|tru|true|y|ye|yes|on|1)\s*$"
_FALSE = r"^\s*(f|fa|fal|fals|false|n|no|of|off|0)\s*$"
_STRICT = r"^\s*([+-]?\d+)\s*$"


def _safe_date(c: str) -> str:
    part = [f"regexp_extract({c}, '{_DATE}', {i})" for i in (1, 2, 3)]
    return (f"(CASE WHEN regexp_matches({c}, '{_DATE}') AND {part[0]} <> '0000' "
            f"THEN try_cast({part[0]} || '-' || "
            f"lpad({part[1]}, 2, '0') || '-' || lpad({part[2]}, 2, '0') AS DATE) END)")


def _safe_integer(c: str) -> str:
    d = f"try_cast(regexp_extract({c}, '{_INT_TEXT}', 1) AS DOUBLE)"
    return (f"(CASE WHEN regexp_matches({c}, '{_INT_TEXT}') AND abs(round({d})) <= 2147483647 "
            f"THEN CAST(round({d}) AS INTEGER) END)")


def _safe_real(c: str) -> str:
    d = f"try_cast(trim({c}) AS DOUBLE)"
    return (f"(CASE WHEN {c} = 'nan' THEN NULL "
            f"WHEN regexp_matches(lower({c}), '{_REAL_SPECIAL}') THEN CAST(lower(trim({c})) AS FLOAT) "
            f"WHEN NOT regexp_matches({c}, '{_REAL}') THEN NULL "
            f"WHEN abs({d}) > 3.4028235677973366e38 THEN NULL "
            f"WHEN CAST({d} AS FLOAT) = 0 AND regexp_matches({c}, '^[^eE]*[1-9]') THEN NULL "
            f"ELSE CAST({d} AS FLOAT) END)")


def _safe_boolean(c: str) -> str:
    return (f"(CASE WHEN regexp_matches(lower({c}), '{_TRUE}') THEN true "
            f"WHEN regexp_matches(lower({c}), '{_FALSE}') THEN false END)")


def _strict(c: str, t: str = "BIGINT") -> str:
    return f"CAST(regexp_extract({c}, '{_STRICT}', 1) AS {t})"


def _int_text(c: str) -> str:
    return f"try_cast(regexp_extract({c}, '{_STRICT}', 1) AS BIGINT)"


def _gender_code(c: str) -> str:
    return f"(CASE WHEN starts_with({c}, 'F') THEN 0 WHEN starts_with({c}, 'M') THEN 1 END)"


def _car_code(c: str) -> str:
    return f"(CASE WHEN {c} = 'Yes' THEN 1 WHEN {c} = 'No' THEN 0 END)"


_PRODUCT_ATTRS = ("brand, product_line, product_class, product_size, list_price, standard_cost, "
                  "product_first_sold_date")

STORED_TRANSACTIONS_CTE = f"""
txn_lines AS (
  SELECT {_strict('transaction_id')} AS transaction_id, {_strict('product_id')} AS product_id,
         {_strict('customer_id')} AS customer_id,
         {_safe_date('transaction_date')} AS transaction_date,
         {_safe_boolean('online_order')} AS online_order, order_status,
         extracted_at, src_file, src_row
  FROM sheet_transactions),
stored_transactions AS (
  SELECT transaction_id, product_id, customer_id, transaction_date, online_order, order_status,
         extracted_at AS create_dt, extracted_at AS update_dt
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                     ORDER BY extracted_at, src_file, src_row) AS rn
        FROM txn_lines) WHERE rn = 1)"""

STORED_CUSTOMERS_CTE = f"""
cust_joined AS (
  SELECT {_strict('c.customer_id')} AS customer_id, c.first_name, c.last_name, c.gender,
         c.past_3_years_bike_related_purchases, {_safe_date('c.dob')} AS dob, c.job_title,
         c.job_industry_category, c.wealth_segment, c.deceased_indicator, c.owns_car, c.tenure,
         a.address, a.postcode, a.state, a.country, a.property_valuation, c.extracted_at,
         c.src_file AS c_file, c.src_row AS c_row, a.src_file AS a_file, a.src_row AS a_row
  FROM customer_demographic c LEFT JOIN customer_address a
    ON c.customer_id = a.customer_id AND c.extracted_at = a.extracted_at),
stored_customers AS (
  SELECT customer_id, first_name, last_name, gender, past_3_years_bike_related_purchases, dob,
         job_title, job_industry_category, wealth_segment, deceased_indicator, owns_car, tenure,
         address, postcode, state, country, property_valuation,
         extracted_at AS create_dt, extracted_at AS update_dt
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at, c_file, c_row,
                                     a_file NULLS FIRST, a_row NULLS FIRST) AS rn
        FROM cust_joined) WHERE rn = 1)"""

PRODUCT_BATCHES_CTE = f"""
product_lines AS (
  SELECT {_strict('product_id')} AS product_id, brand, product_line, product_class, product_size,
         {_safe_real('list_price')} AS list_price, {_safe_real('standard_cost')} AS standard_cost,
         product_first_sold_date, extracted_at, src_file, src_row
  FROM sheet_transactions),
product_batches AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, extracted_at
                                 ORDER BY src_file, src_row) AS rn
    FROM product_lines) WHERE rn = 1)"""

STORED_PRODUCTS_CTE = PRODUCT_BATCHES_CTE + f""",
product_span AS (
  SELECT product_id, min(extracted_at) AS create_dt, max(extracted_at) AS update_dt,
         count(*) AS times_loaded
  FROM product_batches GROUP BY product_id),
stored_products AS (
  SELECT b.product_id, {', '.join('b.' + a for a in _PRODUCT_ATTRS.split(', '))},
         s.create_dt, s.update_dt
  FROM product_batches b JOIN product_span s
    ON b.product_id = s.product_id AND b.extracted_at = s.update_dt)"""

FEATURE_ROWS_CTE = f"""{STORED_TRANSACTIONS_CTE},{STORED_CUSTOMERS_CTE},
feature_rows AS (
  SELECT t.transaction_id, CAST(t.online_order AS INTEGER) AS online_order,
         {_gender_code('c.gender')} AS gender,
         {_strict('c.past_3_years_bike_related_purchases', 'INTEGER')}
             AS past_3_years_bike_related_purchases,
         CAST(date_diff('day', c.dob, {AS_OF}) AS INTEGER) AS age,
         {_car_code('c.owns_car')} AS owns_car, c.job_industry_category, c.wealth_segment
  FROM stored_transactions t JOIN stored_customers c ON t.customer_id = c.customer_id
  WHERE t.online_order IS NOT NULL AND {_gender_code('c.gender')} IS NOT NULL)"""

LANDED_TRANSACTIONS_CTE = """
landed AS (SELECT DISTINCT * FROM sheet_transactions)"""

SAFE_DATE_SQL = f"""
SELECT DISTINCT src_file, src_row, transaction_date,
       {_safe_date('transaction_date')} AS transaction_day
FROM sheet_transactions"""

SAFE_INTEGER_SQL = f"""
SELECT DISTINCT src_file, src_row,
       {_safe_integer('past_3_years_bike_related_purchases')} AS purchases,
       {_safe_integer('tenure')} AS tenure_years
FROM customer_demographic"""

SAFE_REAL_SQL = f"""
SELECT DISTINCT src_file, src_row, {_safe_real('list_price')} AS list_price_value,
       {_safe_real('standard_cost')} AS standard_cost_value
FROM sheet_transactions"""

SAFE_BOOLEAN_SQL = f"""
SELECT DISTINCT src_file, src_row, online_order, {_safe_boolean('online_order')} AS online
FROM sheet_transactions"""

STRICT_INTEGER_SQL = f"""
SELECT DISTINCT src_file, src_row, {_strict('transaction_id')} AS transaction_id,
       {_strict('product_id')} AS product_id, {_strict('customer_id')} AS customer_id
FROM sheet_transactions"""

PREFIX_CODE_SQL = f"""
SELECT DISTINCT src_file, src_row, gender, {_gender_code('gender')} AS gender_code
FROM customer_demographic"""

VALUE_CODE_SQL = f"""
SELECT DISTINCT src_file, src_row, owns_car, {_car_code('owns_car')} AS owns_car_code
FROM customer_demographic"""

AGE_DAYS_SQL = f"""
SELECT src_file, src_row, dob, CAST(date_diff('day', dob, {AS_OF}) AS INTEGER) AS age_days
FROM (SELECT DISTINCT src_file, src_row, {_safe_date('dob')} AS dob FROM customer_demographic)"""

RENAME_COLUMNS_SQL = """
SELECT customer_id, first_name, last_name, gender, past_3_years_bike_related_purchases, dob,
       job_title, job_industry_category, wealth_segment, deceased_indicator, "default" AS default_x,
       owns_car, tenure, src_file, src_row, extracted_at
FROM customer_demographic"""

LOAD_TRANSACTIONS_SQL = f"WITH {STORED_TRANSACTIONS_CTE} SELECT * FROM stored_transactions"

LOAD_CUSTOMERS_SQL = f"WITH {STORED_CUSTOMERS_CTE} SELECT * FROM stored_customers"

LOAD_PRODUCTS_SQL = f"WITH {STORED_PRODUCTS_CTE} SELECT * FROM stored_products"

BOOLEAN_CODE_SQL = f"""WITH {STORED_TRANSACTIONS_CTE}
SELECT transaction_id, CAST(online_order AS INTEGER) AS online_code FROM stored_transactions"""

STRINGIFY_SQL = f"""WITH {STORED_TRANSACTIONS_CTE}
SELECT CAST(transaction_id AS VARCHAR) AS transaction_id, CAST(product_id AS VARCHAR) AS product_id,
       CAST(customer_id AS VARCHAR) AS customer_id,
       coalesce(strftime(transaction_date, '%Y-%m-%d') || ' 00:00:00', '') AS transaction_date,
       CASE WHEN online_order THEN 'True' WHEN NOT online_order THEN 'False' ELSE '' END
           AS online_order,
       coalesce(order_status, '') AS order_status
FROM stored_transactions"""

FACT_DIMENSION_JOIN_SQL = f"""WITH {STORED_TRANSACTIONS_CTE},{STORED_CUSTOMERS_CTE}
SELECT t.transaction_id, t.customer_id, t.transaction_date, t.online_order, c.gender, c.owns_car,
       c.wealth_segment
FROM stored_transactions t JOIN stored_customers c ON t.customer_id = c.customer_id"""

REQUIRE_NOT_NULL_SQL = f"""WITH {STORED_TRANSACTIONS_CTE},{STORED_CUSTOMERS_CTE}
SELECT t.transaction_id, t.online_order, {_gender_code('c.gender')} AS gender_code
FROM stored_transactions t JOIN stored_customers c ON t.customer_id = c.customer_id
WHERE t.online_order IS NOT NULL AND {_gender_code('c.gender')} IS NOT NULL"""

FEATURE_TABLE_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT transaction_id, online_order, gender, past_3_years_bike_related_purchases, age, owns_car,
       job_industry_category, wealth_segment
FROM feature_rows"""

FULL_REFRESH_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT transaction_id, online_order, gender, past_3_years_bike_related_purchases, age,
       job_industry_category, wealth_segment, owns_car
FROM feature_rows"""

ROW_INDEX_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT transaction_id, row_number() OVER (ORDER BY transaction_id) - 1 AS "index"
FROM feature_rows"""

CATEGORY_VOCABULARY_SQL = f"""WITH {FEATURE_ROWS_CTE},
vals AS (SELECT DISTINCT 'wealth_segment' AS column_name, wealth_segment AS value FROM feature_rows
         WHERE wealth_segment IS NOT NULL
         UNION ALL
         SELECT DISTINCT 'job_industry_category', job_industry_category FROM feature_rows
         WHERE job_industry_category IS NOT NULL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) AS INTEGER)
           AS position
FROM vals"""

ORPHAN_TRANSACTIONS_SQL = f"""WITH {STORED_TRANSACTIONS_CTE},{STORED_CUSTOMERS_CTE}
SELECT customer_id, count(*) AS transactions, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date
FROM stored_transactions t
WHERE NOT EXISTS (SELECT 1 FROM stored_customers c WHERE c.customer_id = t.customer_id)
GROUP BY customer_id"""

DISTINCT_ON_SQL = f"""
SELECT product_id, brand, product_line, product_class, product_size, list_price, standard_cost,
       product_first_sold_date, src_file, src_row, extracted_at
FROM (SELECT {_strict('product_id')} AS product_id, * EXCLUDE (product_id),
             row_number() OVER (PARTITION BY {_strict('product_id')}
                                ORDER BY extracted_at, src_file, src_row) AS rn
      FROM sheet_transactions) WHERE rn = 1"""

STAMP_UPDATE_SQL = f"""WITH {STORED_PRODUCTS_CTE}
SELECT product_id, create_dt, update_dt, times_loaded FROM product_span"""

UPSERT_CHANGE_LOG_SQL = f"""WITH {PRODUCT_BATCHES_CTE},
prev AS (
  SELECT *, lag(struct_pack(brand, product_line, product_class, product_size, list_price,
                            standard_cost, product_first_sold_date))
            OVER (PARTITION BY product_id ORDER BY extracted_at) AS p,
         row_number() OVER (PARTITION BY product_id ORDER BY extracted_at) AS n
  FROM product_batches)
SELECT product_id, extracted_at,
       CASE WHEN n = 1 THEN 'inserted'
            WHEN brand IS DISTINCT FROM p.brand OR product_line IS DISTINCT FROM p.product_line
              OR product_class IS DISTINCT FROM p.product_class
              OR product_size IS DISTINCT FROM p.product_size
              OR list_price IS DISTINCT FROM p.list_price
              OR standard_cost IS DISTINCT FROM p.standard_cost
              OR product_first_sold_date IS DISTINCT FROM p.product_first_sold_date
            THEN 'changed' ELSE 'unchanged' END AS change
FROM prev"""

UPSERT_SQL = f"""WITH {PRODUCT_BATCHES_CTE},
d AS (SELECT max(extracted_at) AS d FROM sheet_transactions),
before AS (SELECT b.* FROM product_batches b, d WHERE b.extracted_at < d.d),
span AS (SELECT product_id, min(extracted_at) AS c, max(extracted_at) AS u FROM before
         GROUP BY product_id),
target AS (SELECT b.product_id, {', '.join('b.' + a for a in _PRODUCT_ATTRS.split(', '))},
                  s.c AS create_dt, s.u AS update_dt
           FROM before b JOIN span s ON b.product_id = s.product_id AND b.extracted_at = s.u),
batch AS (SELECT b.* FROM product_batches b, d WHERE b.extracted_at = d.d)
SELECT coalesce(b.product_id, t.product_id) AS product_id,
       {', '.join(f'CASE WHEN b.product_id IS NOT NULL THEN b.{a} ELSE t.{a} END AS {a}'
                  for a in _PRODUCT_ATTRS.split(', '))},
       CASE WHEN b.product_id IS NOT NULL AND t.product_id IS NULL THEN b.extracted_at
            ELSE t.create_dt END AS create_dt,
       CASE WHEN b.product_id IS NOT NULL THEN b.extracted_at ELSE t.update_dt END AS update_dt
FROM target t FULL OUTER JOIN batch b ON t.product_id = b.product_id"""

INSERT_IF_ABSENT_SQL = f"""WITH
d AS (SELECT max(extracted_at) AS d FROM customer_demographic),
typed AS (SELECT {_strict('customer_id')} AS customer_id, first_name, last_name, gender,
                 wealth_segment, owns_car, extracted_at, src_file, src_row
          FROM customer_demographic),
target AS (SELECT * FROM (SELECT t.*, row_number() OVER (PARTITION BY customer_id
                          ORDER BY extracted_at, src_file, src_row) AS rn
                          FROM typed t, d WHERE t.extracted_at < d.d) WHERE rn = 1),
batch AS (SELECT * FROM (SELECT t.*, row_number() OVER (PARTITION BY customer_id
                         ORDER BY src_file, src_row) AS rn
                         FROM typed t, d WHERE t.extracted_at = d.d) WHERE rn = 1)
SELECT customer_id, first_name, last_name, gender, wealth_segment, owns_car,
       extracted_at AS create_dt FROM target
UNION ALL
SELECT customer_id, first_name, last_name, gender, wealth_segment, owns_car,
       extracted_at AS create_dt
FROM batch WHERE customer_id NOT IN (SELECT customer_id FROM target)"""

LEFT_ENRICH_SQL = """
WITH c AS (SELECT DISTINCT customer_id, extracted_at, src_file, src_row FROM customer_demographic),
     a AS (SELECT DISTINCT * FROM customer_address)
SELECT c.customer_id, c.src_file AS cust_src_file, c.src_row AS cust_src_row,
       a.src_file AS addr_src_file, a.src_row AS addr_src_row, a.address, a.postcode, a.state,
       a.country, a.property_valuation
FROM c LEFT JOIN a ON c.customer_id = a.customer_id AND c.extracted_at = a.extracted_at"""

ADDRESS_FANOUT_SQL = """
WITH l AS (SELECT DISTINCT customer_id, extracted_at FROM customer_demographic),
     a AS (SELECT customer_id, extracted_at, count(*) AS n
           FROM (SELECT DISTINCT customer_id, extracted_at, src_file, src_row FROM customer_address)
           GROUP BY customer_id, extracted_at)
SELECT l.customer_id, l.extracted_at, coalesce(a.n, 0) AS n_addresses
FROM l LEFT JOIN a ON l.customer_id = a.customer_id AND l.extracted_at = a.extracted_at
WHERE coalesce(a.n, 0) <> 1"""

DELIVERY_LOAD_SUMMARY_SQL = f"""WITH {LANDED_TRANSACTIONS_CTE},
lines AS (SELECT {_strict('transaction_id')} AS tid, extracted_at, src_file, src_row FROM landed),
firsts AS (SELECT extracted_at, count(*) AS inserted FROM (
             SELECT *, row_number() OVER (PARTITION BY tid ORDER BY extracted_at, src_file, src_row)
                 AS rn FROM lines) WHERE rn = 1 GROUP BY extracted_at),
per AS (SELECT extracted_at, count(DISTINCT src_file) AS files, count(*) AS lines FROM lines
        GROUP BY extracted_at)
SELECT per.extracted_at, files, lines, coalesce(inserted, 0) AS inserted,
       lines - coalesce(inserted, 0) AS repeats
FROM per LEFT JOIN firsts ON per.extracted_at = firsts.extracted_at"""

LATE_LINES_REPORT_SQL = f"""WITH {LANDED_TRANSACTIONS_CTE},
d AS (SELECT extracted_at, {_safe_date('transaction_date')} AS d FROM landed)
SELECT extracted_at, count(*) AS lines, count(*) FILTER (WHERE d IS NULL) AS undated,
       count(*) FILTER (WHERE date_diff('day', d, CAST(extracted_at AS DATE)) > 30) AS late_30,
       CAST(max(date_diff('day', d, CAST(extracted_at AS DATE))) AS INTEGER) AS max_lag_days
FROM d GROUP BY extracted_at"""

TRANSACTION_ID_CONFLICTS_SQL = f"""WITH {LANDED_TRANSACTIONS_CTE},
lines AS (SELECT {_strict('transaction_id')} AS tid, * FROM landed)
SELECT tid AS transaction_id, count(*) AS lines,
       arg_min(src_file, (extracted_at, src_file, src_row)) AS first_src_file,
       arg_min(src_row, (extracted_at, src_file, src_row)) AS first_src_row,
       count(DISTINCT (product_id, customer_id, transaction_date, online_order, order_status, brand,
                       product_line, product_class, product_size, list_price, standard_cost,
                       product_first_sold_date)) = 1 AS identical
FROM lines GROUP BY tid HAVING count(*) > 1"""

PRODUCT_ATTRIBUTE_CONFLICTS_SQL = f"""WITH {LANDED_TRANSACTIONS_CTE},
lines AS (SELECT {_strict('product_id')} AS pid, * FROM landed)
SELECT pid AS product_id, extracted_at, count(*) AS lines,
       count(DISTINCT ({_PRODUCT_ATTRS})) AS variants
FROM lines GROUP BY pid, extracted_at
HAVING count(DISTINCT brand) > 1 OR count(DISTINCT product_line) > 1
    OR count(DISTINCT product_class) > 1 OR count(DISTINCT product_size) > 1
    OR count(DISTINCT list_price) > 1 OR count(DISTINCT standard_cost) > 1
    OR count(DISTINCT product_first_sold_date) > 1"""

KEY_VIOLATIONS_SQL = f"""
SELECT * FROM (
  SELECT 'sheet_transactions' AS table_name, 'transaction_id' AS key_column,
         {_int_text('transaction_id')} AS key_value, count(*) AS row_count
  FROM sheet_transactions GROUP BY 3
  UNION ALL
  SELECT 'sheet_transactions', 'product_id', {_int_text('product_id')}, count(*)
  FROM sheet_transactions GROUP BY 3
  UNION ALL
  SELECT 'customer_demographic', 'customer_id', {_int_text('customer_id')}, count(*)
  FROM customer_demographic GROUP BY 3)
WHERE key_value IS NULL OR row_count > 1"""

_AUDIT_RULES = (
    ("sheet_transactions", "transaction_date", _safe_date),
    ("sheet_transactions", "online_order", _safe_boolean),
    ("sheet_transactions", "list_price", _safe_real),
    ("sheet_transactions", "standard_cost", _safe_real),
    ("sheet_transactions", "transaction_id", _int_text),
    ("sheet_transactions", "product_id", _int_text),
    ("sheet_transactions", "customer_id", _int_text),
    ("customer_demographic", "dob", _safe_date),
    ("customer_demographic", "past_3_years_bike_related_purchases", _int_text),
)

STAGE_CAST_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} = '') AS blank, "
    f"count(*) FILTER (WHERE {c} <> '' AND {rule(c)} IS NULL) AS failed "
    f"FROM (SELECT DISTINCT * FROM {t})"
    for t, c, rule in _AUDIT_RULES)

QUARANTINE_BAD_ROWS_SQL = f"""WITH {LANDED_TRANSACTIONS_CTE},
r AS (
  SELECT src_file, src_row, transaction_id,
    CASE WHEN {_int_text('transaction_id')} IS NULL OR {_int_text('product_id')} IS NULL
              OR {_int_text('customer_id')} IS NULL THEN 'bad_id'
         WHEN transaction_date <> '' AND {_safe_date('transaction_date')} IS NULL THEN 'bad_date'
         WHEN transaction_date = '' THEN 'blank_date'
         WHEN online_order <> '' AND {_safe_boolean('online_order')} IS NULL THEN 'bad_flag'
         WHEN online_order = '' THEN 'blank_flag'
         WHEN (list_price <> '' AND list_price <> 'nan' AND {_safe_real('list_price')} IS NULL)
           OR (standard_cost <> '' AND standard_cost <> 'nan'
               AND {_safe_real('standard_cost')} IS NULL) THEN 'bad_price' END AS reason
  FROM landed)
SELECT * FROM r WHERE reason IS NOT NULL"""

LOAD_WAREHOUSE_SQL = f"""
SELECT 'dwh_products' AS table_name, count(DISTINCT {_strict('product_id')}) AS row_count
FROM sheet_transactions
UNION ALL
SELECT 'dwh_customers', count(DISTINCT {_strict('customer_id')}) FROM customer_demographic
UNION ALL
SELECT 'dwh_transactions', count(DISTINCT {_strict('transaction_id')}) FROM sheet_transactions"""

FETCH_PAGES_SQL = """
SELECT request_id, category, CAST(n AS INTEGER) AS page_number,
       base_url || '/' || category || '/page-' || CAST(n AS VARCHAR) || '/' AS url
FROM crawl_requests,
     LATERAL (SELECT unnest(range(1, coalesce(max_pages, 100) + 1)) AS n)"""

CATALOGUE_FETCH_FAILURES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category, page_number
                               ORDER BY fetched_at DESC, page_id DESC) AS rn,
         count(*) OVER (PARTITION BY category, page_number) AS attempts
  FROM catalogue_pages)
SELECT category, page_number, page_id, status, fetched_at, attempts
FROM ranked
WHERE rn = 1 AND (status IS NULL OR status NOT IN (200, 404) OR html IS NULL)"""

STAGE_REPLACE_SQL = """
SELECT DISTINCT transaction_id, product_id, customer_id, transaction_date, online_order,
       order_status, brand, product_line, product_class, product_size, list_price, standard_cost,
       product_first_sold_date, src_file, src_row
FROM sheet_transactions
WHERE extracted_at = (SELECT max(extracted_at) FROM sheet_transactions)"""

APPEND_BY_NAME_SQL = """
SELECT customer_id AS "CUSTOMER_ID", address AS "ADDRESS", postcode AS "POSTCODE",
       state AS "STATE", country AS "COUNTRY", property_valuation AS "PROPERTY_VALUATION",
       CAST(NULL AS VARCHAR) AS "GENDER"
FROM customer_address"""

CUSTOMER_CHANNEL_MIX_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT wealth_segment, job_industry_category, count(*) AS transactions,
       sum(online_order) AS online_orders, sum(online_order) / count(*) AS online_share
FROM feature_rows GROUP BY wealth_segment, job_industry_category"""

PRODUCT_PRICE_HISTORY_SQL = f"""WITH {PRODUCT_BATCHES_CTE}
SELECT product_id, extracted_at, list_price, standard_cost,
       list_price - lag(list_price) OVER (PARTITION BY product_id ORDER BY extracted_at)
           AS list_price_change
FROM product_batches"""

def _indicator_map(col: str, vocab: str) -> str:
    return (f"map_from_entries(list_transform({vocab}, lambda k: struct_pack(key := k, "
            f"value := CASE WHEN {col} = k THEN 1 ELSE 0 END)))")


def _indicator_list(col: str, vocab: str) -> str:
    return f"list_transform({vocab}, lambda k: CASE WHEN {col} = k THEN 1.0 ELSE 0.0 END)"


def _vocab(col: str, table: str) -> str:
    return (f"(SELECT coalesce(list(DISTINCT {col} ORDER BY {col}), []) FROM {table} "
            f"WHERE {col} IS NOT NULL)")


ONE_HOT_SQL = f"""WITH {STORED_PRODUCTS_CTE},
v AS (SELECT {_vocab('product_line', 'stored_products')} AS pl,
             {_vocab('product_class', 'stored_products')} AS pc)
SELECT p.product_id, {_indicator_map('p.product_line', 'v.pl')} AS product_line,
       {_indicator_map('p.product_class', 'v.pc')} AS product_class
FROM stored_products p, v"""

ENCODED_FEATURES_SQL = f"""WITH {FEATURE_ROWS_CTE},
v AS (SELECT {_vocab('wealth_segment', 'feature_rows')} AS ws,
             {_vocab('job_industry_category', 'feature_rows')} AS ji)
SELECT f.transaction_id, f.online_order, f.gender, f.past_3_years_bike_related_purchases, f.age,
       f.owns_car, {_indicator_map('f.wealth_segment', 'v.ws')} AS wealth_segment,
       {_indicator_map('f.job_industry_category', 'v.ji')} AS job_industry_category
FROM feature_rows f, v"""

ASSEMBLE_FEATURES_SQL = f"""WITH {FEATURE_ROWS_CTE},
v AS (SELECT {_vocab('wealth_segment', 'feature_rows')} AS ws,
             {_vocab('job_industry_category', 'feature_rows')} AS ji),
m AS (SELECT quantile_disc(gender, 0.5) AS g, quantile_disc(past_3_years_bike_related_purchases, 0.5) AS p,
             quantile_disc(age, 0.5) AS a, quantile_disc(owns_car, 0.5) AS o FROM feature_rows)
SELECT f.transaction_id,
       CAST(list_value(coalesce(f.gender, m.g), coalesce(f.past_3_years_bike_related_purchases, m.p),
                       coalesce(f.age, m.a), coalesce(f.owns_car, m.o))
            || {_indicator_list('f.wealth_segment', 'v.ws')}
            || {_indicator_list('f.job_industry_category', 'v.ji')} AS DOUBLE[]) AS features,
       CAST(f.online_order AS DOUBLE) AS label
FROM feature_rows f, v, m"""


ALSO_BOUGHT_SQL = f"""WITH {STORED_TRANSACTIONS_CTE},
bought AS (SELECT DISTINCT customer_id, product_id FROM stored_transactions
           WHERE coalesce(lower(trim(order_status)) <> 'cancelled', true) AND customer_id <> 1),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS common
          FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
          GROUP BY ALL HAVING count(*) >= 2),
alike AS (SELECT p.*, common / (x.n + y.n - common) AS similarity FROM pairs p
            JOIN buyers x ON x.product_id = p.product_id JOIN buyers y ON y.product_id = p.other_product_id)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, common DESC, other_product_id)
                        AS INTEGER) AS rank, other_product_id, common, similarity
FROM alike QUALIFY rank <= 5"""

ORDER_HISTORY_FEATURES_SQL = f"""WITH {STORED_TRANSACTIONS_CTE}
SELECT t.transaction_id,
       CASE WHEN t.transaction_date IS NOT NULL THEN count(p.transaction_id) END AS past_orders,
       CASE WHEN t.transaction_date IS NOT NULL
            THEN count(*) FILTER (WHERE date_diff('day', p.transaction_date, t.transaction_date) <= 90) END AS past_orders_90,
       CAST(date_diff('day', max(p.transaction_date), t.transaction_date) AS INTEGER) AS days_since_last,
       avg(CAST(p.online_order AS INTEGER)) AS past_online_share
FROM stored_transactions t LEFT JOIN stored_transactions p
  ON p.customer_id = t.customer_id AND p.transaction_date < t.transaction_date AND p.create_dt <= t.create_dt
GROUP BY t.transaction_id, t.transaction_date"""

BY_JOB: dict[str, str] = {
    "safe_date": SAFE_DATE_SQL,
    "safe_integer": SAFE_INTEGER_SQL,
    "safe_real": SAFE_REAL_SQL,
    "safe_boolean": SAFE_BOOLEAN_SQL,
    "strict_integer": STRICT_INTEGER_SQL,
    "prefix_code": PREFIX_CODE_SQL,
    "value_code": VALUE_CODE_SQL,
    "age_days": AGE_DAYS_SQL,
    "rename_columns": RENAME_COLUMNS_SQL,
    "load_transactions": LOAD_TRANSACTIONS_SQL,
    "load_customers": LOAD_CUSTOMERS_SQL,
    "load_products": LOAD_PRODUCTS_SQL,
    "boolean_code": BOOLEAN_CODE_SQL,
    "stringify": STRINGIFY_SQL,
    "fact_dimension_join": FACT_DIMENSION_JOIN_SQL,
    "require_not_null": REQUIRE_NOT_NULL_SQL,
    "feature_table": FEATURE_TABLE_SQL,
    "full_refresh": FULL_REFRESH_SQL,
    "row_index": ROW_INDEX_SQL,
    "category_vocabulary": CATEGORY_VOCABULARY_SQL,
    "orphan_transactions": ORPHAN_TRANSACTIONS_SQL,
    "distinct_on": DISTINCT_ON_SQL,
    "stamp_update": STAMP_UPDATE_SQL,
    "upsert_change_log": UPSERT_CHANGE_LOG_SQL,
    "upsert": UPSERT_SQL,
    "insert_if_absent": INSERT_IF_ABSENT_SQL,
    "left_enrich": LEFT_ENRICH_SQL,
    "address_fanout": ADDRESS_FANOUT_SQL,
    "delivery_load_summary": DELIVERY_LOAD_SUMMARY_SQL,
    "late_lines_report": LATE_LINES_REPORT_SQL,
    "transaction_id_conflicts": TRANSACTION_ID_CONFLICTS_SQL,
    "product_attribute_conflicts": PRODUCT_ATTRIBUTE_CONFLICTS_SQL,
    "key_violations": KEY_VIOLATIONS_SQL,
    "stage_cast_audit": STAGE_CAST_AUDIT_SQL,
    "quarantine_bad_rows": QUARANTINE_BAD_ROWS_SQL,
    "load_warehouse": LOAD_WAREHOUSE_SQL,
    "fetch_pages": FETCH_PAGES_SQL,
    "catalogue_fetch_failures": CATALOGUE_FETCH_FAILURES_SQL,
    "stage_replace": STAGE_REPLACE_SQL,
    "append_by_name": APPEND_BY_NAME_SQL,
    "ensure_table": LOAD_TRANSACTIONS_SQL,
    "customer_channel_mix": CUSTOMER_CHANNEL_MIX_SQL,
    "one_hot": ONE_HOT_SQL,
    "encoded_features": ENCODED_FEATURES_SQL,
    "replace_sink": ENCODED_FEATURES_SQL,
    "assemble_features": ASSEMBLE_FEATURES_SQL,
    "product_price_history": PRODUCT_PRICE_HISTORY_SQL,
    "also_bought": ALSO_BOUGHT_SQL,
    "order_history_features": ORDER_HISTORY_FEATURES_SQL,
}

STAGED_TRANSACTIONS_SQL = """
SELECT DISTINCT * EXCLUDE (extracted_at), extracted_at FROM sheet_transactions"""
