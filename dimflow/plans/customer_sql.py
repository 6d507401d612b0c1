"""SQL (DuckDB dialect) stating what the customer jobs return.

Each constant computes one job's result from the tables registered as
views under their own names (customer_feed, landing_files, country_lookup,
customer_dim, load_tracker). The SQL is written independently of the
Spark code, with plain window functions, so that tests can compare the
two. Defaults match those of ``customer``: business date 2026-01-15,
run time the next day at 02:00 UTC.
"""

from __future__ import annotations

HEADER = ("cust_id,first_name,last_name,email,phone,address,city,state,"
          "country_code,postal_code,updated_at")
TRACKED = ("first_name", "last_name", "email", "phone", "address", "city", "state",
           "postal_code", "country_name", "region")
DIM_COLS = ("customer_sk, cust_id, first_name, last_name, email, phone, address, city, state, "
            "postal_code, country_name, region, current_flag, valid_from, valid_to, load_date, updated_at")
OPEN_END = "TIMESTAMPTZ '9999-12-31 23:59:59+00'"


def _parse(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN timezone('UTC', try_strptime({col}, '%Y-%m-%d')) "
            f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN timezone('UTC', try_strptime({col}, '%Y-%m-%d %H:%M:%S')) END")


def _hash(prefix: str = "") -> str:
    parts = ", ".join(f"coalesce(CAST({prefix}{c} AS VARCHAR), '')" for c in TRACKED)
    return f"sha256(concat_ws('||', {parts}))"


def _ts(value: str) -> str:
    return f"TIMESTAMPTZ '{value}+00'"


VALID_LINES = f"""
valid AS (
  SELECT f.*, l.business_date, l.landed_at, l.file_name
  FROM customer_feed f JOIN landing_files l ON f.file_id = l.file_id
  WHERE l.header = '{HEADER}' AND f.cust_id IS NOT NULL AND trim(f.cust_id, ' ') <> ''
)"""

LOOKUP = """
lk AS (
  SELECT upper(trim(country_code, ' ')) AS code, trim(country_name, ' ') AS country_name,
         trim(region, ' ') AS region
  FROM country_lookup
)"""


def silver_cte(name: str, date_filter: str, run_ts: str) -> str:
    """CTE ``name``: silver rows of the valid lines meeting ``date_filter``."""
    return f"""
{name}_clean AS (
  SELECT cust_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
         trim(email, ' ') AS email, trim(phone, ' ') AS phone, trim(address, ' ') AS address,
         trim(city, ' ') AS city, trim(state, ' ') AS state, trim(postal_code, ' ') AS postal_code,
         upper(trim(country_code, ' ')) AS country_code, {_parse('updated_at')} AS updated_at
  FROM valid WHERE {date_filter}
),
{name}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY updated_at DESC NULLS LAST,
    first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
    phone DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
    postal_code DESC NULLS LAST, country_code DESC NULLS LAST) AS rn
  FROM {name}_clean
),
{name} AS (
  SELECT r.cust_id, r.first_name, r.last_name, r.email, r.phone, r.address, r.city, r.state,
         r.postal_code, lk.country_name, lk.region, r.updated_at, {run_ts} AS load_date
  FROM {name}_ranked r LEFT JOIN lk ON r.country_code = lk.code
  WHERE r.rn = 1
)"""


DEFAULT_T = _ts("2026-01-16 02:00:00")
ALL_T = _ts("2026-01-31 02:00:00")


def merge_ctes(src_filter: str = "business_date = DATE '2026-01-15'", run_ts: str = DEFAULT_T) -> str:
    """CTEs of one merge: src, cur, pairing, opened rows and the merged dimension ``merged``."""
    return f"""WITH {VALID_LINES}, {LOOKUP}, {silver_cte('src', src_filter, run_ts)},
cur AS (SELECT * FROM customer_dim WHERE current_flag = 'Y'),
hist AS (SELECT * FROM customer_dim WHERE current_flag IS DISTINCT FROM 'Y'),
pair AS (
  SELECT s.cust_id, c.customer_sk, {_hash('s.')} AS sh, {_hash('c.')} AS th
  FROM src s LEFT JOIN cur c ON s.cust_id = c.cust_id
),
changed AS (SELECT cust_id, customer_sk FROM pair WHERE customer_sk IS NOT NULL AND sh <> th),
kmax AS (
  SELECT greatest(
    coalesce((SELECT max(last_surrogate_id) FROM load_tracker WHERE table_name = 'dim_customer'), 0),
    coalesce((SELECT max(customer_sk) FROM customer_dim), 0)) AS k
),
opened AS (
  SELECT (SELECT k FROM kmax) + row_number() OVER (ORDER BY s.cust_id) AS customer_sk,
         s.cust_id, s.first_name, s.last_name, s.email, s.phone, s.address, s.city, s.state,
         s.postal_code, s.country_name, s.region, 'Y' AS current_flag, {run_ts} AS valid_from,
         {OPEN_END} AS valid_to, {run_ts} AS load_date, s.updated_at
  FROM src s JOIN pair p ON s.cust_id = p.cust_id
  WHERE p.customer_sk IS NULL OR p.sh <> p.th
),
carried AS (SELECT * FROM cur WHERE cust_id NOT IN (SELECT cust_id FROM changed)),
expired AS (
  SELECT customer_sk, cust_id, first_name, last_name, email, phone, address, city, state,
         postal_code, country_name, region, 'N' AS current_flag, valid_from, {run_ts} AS valid_to,
         {run_ts} AS load_date, updated_at
  FROM cur WHERE cust_id IN (SELECT cust_id FROM changed)
),
merged AS (
  SELECT {DIM_COLS} FROM hist UNION ALL SELECT {DIM_COLS} FROM carried
  UNION ALL SELECT {DIM_COLS} FROM expired UNION ALL SELECT {DIM_COLS} FROM opened
)"""


TRACKED_ROW_HASH = f"SELECT customer_sk, cust_id, {_hash()} AS row_hash FROM customer_dim"

STRICT_ROW_HASH = ("SELECT customer_sk, cust_id, sha256(" + " || ".join(
    f"CASE WHEN {c} IS NULL THEN 'N' ELSE 'S' || CAST(length({c}) AS VARCHAR) || ':' || {c} END"
    for c in TRACKED) + ") AS strict_hash FROM customer_dim")

MATCH_CURRENT_VERSIONS = merge_ctes() + """
SELECT p.cust_id, p.customer_sk, p.sh AS source_hash,
       CASE WHEN p.customer_sk IS NOT NULL THEN p.th END AS target_hash,
       CASE WHEN p.customer_sk IS NOT NULL THEN p.sh = p.th END AS same
FROM pair p"""

NEW_RECORDS = merge_ctes() + """
SELECT s.* FROM src s JOIN pair p ON s.cust_id = p.cust_id WHERE p.customer_sk IS NULL"""

CHANGED_RECORDS = merge_ctes() + """
SELECT s.*, c.customer_sk FROM src s JOIN changed c ON s.cust_id = c.cust_id"""

UNCHANGED_RECORDS = merge_ctes() + """
SELECT s.cust_id, p.customer_sk, s.updated_at
FROM src s JOIN pair p ON s.cust_id = p.cust_id WHERE p.customer_sk IS NOT NULL AND p.sh = p.th"""

CARRY_FORWARD_VERSIONS = merge_ctes() + f"\nSELECT {DIM_COLS} FROM carried"
EXPIRE_CHANGED_VERSIONS = merge_ctes() + f"\nSELECT {DIM_COLS} FROM expired"
OPEN_NEW_VERSIONS = merge_ctes() + f"\nSELECT {DIM_COLS} FROM opened"
SCD2_MERGE = merge_ctes() + "\nSELECT * FROM merged"
INCREMENTAL_DIMENSION_LOAD = SCD2_MERGE
DAILY_LOAD_RUN = SCD2_MERGE
RESUME_INTERRUPTED_LOAD = SCD2_MERGE
LOAD_ALL_DELIVERIES_AT_ONCE = merge_ctes("TRUE", ALL_T) + "\nSELECT * FROM merged"

SCD2_MERGE_NULL_OPEN_END = merge_ctes() + f"""
SELECT customer_sk, cust_id, first_name, last_name, email, phone, address, city, state,
       postal_code, country_name, region, current_flag, valid_from,
       CASE WHEN valid_to = {OPEN_END} THEN NULL ELSE valid_to END AS valid_to, load_date, updated_at
FROM merged"""

SCD2_MERGE_STORED_HASH = merge_ctes() + f"\nSELECT *, {_hash()} AS hash_value FROM merged"

MERGE_STATS = merge_ctes() + """
SELECT (SELECT count(*) FROM src) AS received,
       (SELECT count(*) FROM cur) AS current_before,
       (SELECT count(*) FROM hist) AS history_before,
       (SELECT count(*) FROM pair WHERE customer_sk IS NULL) AS new_rows,
       (SELECT count(*) FROM changed) AS changed_rows,
       (SELECT count(*) FROM pair WHERE customer_sk IS NOT NULL AND sh = th) AS unchanged_rows,
       (SELECT count(*) FROM merged) AS final_rows,
       (SELECT count(*) FROM merged WHERE current_flag = 'Y') AS current_after"""

ROW_COUNT_RECONCILIATION = merge_ctes() + """,
c AS (
  SELECT (SELECT count(*) FROM src) AS source_rows,
         (SELECT count(*) FROM pair WHERE customer_sk IS NULL) AS new_rows,
         (SELECT count(*) FROM changed) AS changed_rows,
         (SELECT count(*) FROM pair WHERE customer_sk IS NOT NULL AND sh = th) AS unchanged_rows,
         (SELECT count(*) FROM customer_dim) AS before_rows,
         (SELECT count(*) FROM merged) AS after_rows
)
SELECT *, source_rows = new_rows + changed_rows + unchanged_rows AS source_balanced,
       after_rows = before_rows + new_rows + changed_rows AS target_balanced
FROM c"""

TRACKER_RECORD = merge_ctes() + f"""
SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM src) AS processed_rows,
       (SELECT max(customer_sk) FROM merged) AS last_surrogate_id,
       (SELECT max(updated_at) FROM src) AS last_source_updated_at, {DEFAULT_T} AS load_date"""

HISTORY_INTEGRITY_CHECK = merge_ctes() + f""",
lost AS (
  SELECT b.cust_id, b.customer_sk, 'lost' AS issue FROM customer_dim b
  WHERE NOT EXISTS (SELECT 1 FROM merged a WHERE a.customer_sk = b.customer_sk)
),
altered AS (
  SELECT b.cust_id, b.customer_sk, 'altered' AS issue
  FROM customer_dim b JOIN merged a ON a.customer_sk = b.customer_sk
  WHERE b.current_flag = 'N' AND (
    {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in DIM_COLS.split(", "))})
),
seq AS (
  SELECT cust_id, customer_sk, valid_to,
         lead(valid_from) OVER (PARTITION BY cust_id ORDER BY valid_from, customer_sk) AS nxt
  FROM merged
)
SELECT * FROM lost UNION ALL SELECT * FROM altered
UNION ALL SELECT cust_id, customer_sk, 'gap' FROM seq WHERE valid_to < nxt
UNION ALL SELECT cust_id, customer_sk, 'overlap' FROM seq WHERE valid_to > nxt"""

INITIAL_DIMENSION_LOAD = f"""WITH {VALID_LINES}, {LOOKUP},
{silver_cte('src', "business_date = DATE '2026-01-01'", _ts('2026-01-02 02:00:00'))}
SELECT row_number() OVER (ORDER BY cust_id) AS customer_sk, cust_id, first_name, last_name, email,
       phone, address, city, state, postal_code, country_name, region, 'Y' AS current_flag,
       {_ts('2026-01-02 02:00:00')} AS valid_from, {OPEN_END} AS valid_to,
       {_ts('2026-01-02 02:00:00')} AS load_date, updated_at
FROM src"""

BUILD_SILVER_CUSTOMERS = f"WITH {VALID_LINES}, {LOOKUP}, {silver_cte('src', 'TRUE', ALL_T)}\nSELECT * FROM src"

ASSIGN_SURROGATE_KEYS = """
SELECT customer_sk, cust_id, valid_from,
       row_number() OVER (ORDER BY cust_id, valid_from, customer_sk) AS new_sk
FROM customer_dim"""

LAST_SURROGATE_KEY = """
SELECT greatest(
  coalesce((SELECT max(last_surrogate_id) FROM load_tracker WHERE table_name = 'dim_customer'), 0),
  coalesce((SELECT max(customer_sk) FROM customer_dim), 0)) AS last_surrogate_key"""

CONTINUE_SURROGATE_KEYS = f"""WITH {VALID_LINES},
fresh AS (SELECT DISTINCT cust_id FROM valid
          WHERE cust_id NOT IN (SELECT cust_id FROM customer_dim))
SELECT cust_id, ({LAST_SURROGATE_KEY.replace(' AS last_surrogate_key', '')}) +
       row_number() OVER (ORDER BY cust_id) AS customer_sk
FROM fresh"""

HIGH_WATER_MARKS = f"""
SELECT max(customer_sk) AS max_customer_sk, max(valid_from) AS max_valid_from,
       max(load_date) AS max_load_date, max(updated_at) AS max_updated_at,
       max(CASE WHEN valid_to < {OPEN_END} THEN valid_to END) AS max_closed_valid_to
FROM customer_dim"""

LOAD_HISTORY = """
WITH t AS (SELECT DISTINCT table_name, processed_rows, last_surrogate_id, last_source_updated_at,
                  load_date FROM load_tracker WHERE table_name = 'dim_customer')
SELECT row_number() OVER (ORDER BY load_date NULLS FIRST, last_surrogate_id NULLS FIRST,
                          processed_rows NULLS FIRST, last_source_updated_at NULLS FIRST) AS run_number,
       *
FROM t"""

NULL_KEY_CHECK = ("SELECT 'null_business_key' AS check_name, count(CASE WHEN cust_id IS NULL THEN 1 END) "
                  "AS violations FROM customer_dim")
UNIQUE_SURROGATE_CHECK = ("SELECT 'duplicate_surrogate_key' AS check_name, count(*) AS violations FROM "
                          "(SELECT customer_sk FROM customer_dim GROUP BY customer_sk HAVING count(*) > 1)")
SINGLE_CURRENT_CHECK = ("SELECT 'multiple_current' AS check_name, count(*) AS violations FROM "
                        "(SELECT cust_id FROM customer_dim WHERE current_flag = 'Y' GROUP BY cust_id "
                        "HAVING count(*) > 1)")
FLAG_VALUE_CHECK = ("SELECT 'bad_current_flag' AS check_name, count(CASE WHEN current_flag IS NULL OR "
                    "current_flag NOT IN ('Y', 'N') THEN 1 END) AS violations FROM customer_dim")
QUALITY_GATE_REPORT = f"""
SELECT check_name, violations, violations = 0 AS passed FROM (
  {NULL_KEY_CHECK} UNION ALL {UNIQUE_SURROGATE_CHECK} UNION ALL {SINGLE_CURRENT_CHECK}
  UNION ALL {FLAG_VALUE_CHECK})"""

CURRENT_SNAPSHOT = "SELECT * FROM customer_dim WHERE current_flag = 'Y'"

VERSION_HISTORY = """
SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY valid_from, customer_sk) AS version_number,
       count(*) OVER (PARTITION BY cust_id) AS version_count
FROM customer_dim"""


def _as_of(ts: str) -> str:
    return f"valid_from <= {ts} AND (valid_to IS NULL OR {ts} < valid_to)"


SNAPSHOT_AS_OF = f"SELECT * FROM customer_dim WHERE {_as_of(_ts('2025-06-30 12:00:00'))}"

CUSTOMERS_BY_REGION_AS_OF = f"""
SELECT region, country_name, count(DISTINCT cust_id) AS customers
FROM customer_dim WHERE {_as_of(_ts('2026-01-01 00:00:00'))}
GROUP BY region, country_name"""


def _nz(x: str) -> str:
    return f"coalesce({x}, '')"


CHANGES_BETWEEN_SNAPSHOTS = f"""
WITH a AS (SELECT * FROM customer_dim WHERE {_as_of(_ts('2025-01-01 00:00:00'))}
           QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY customer_sk DESC) = 1),
b AS (SELECT * FROM customer_dim WHERE {_as_of(_ts('2026-01-01 00:00:00'))}
      QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY customer_sk DESC) = 1)
SELECT coalesce(a.cust_id, b.cust_id) AS cust_id,
       CASE WHEN a.cust_id IS NULL THEN 'added' WHEN b.cust_id IS NULL THEN 'removed' ELSE 'changed' END AS status,
       a.customer_sk AS sk_t1, b.customer_sk AS sk_t2,
       CASE WHEN a.cust_id IS NOT NULL AND b.cust_id IS NOT NULL THEN list_filter([
         {", ".join(f"CASE WHEN {_nz('a.' + c)} <> {_nz('b.' + c)} THEN '{c}' END" for c in TRACKED)}
       ], lambda x: x IS NOT NULL) ELSE []::VARCHAR[] END AS changed_columns
FROM a FULL OUTER JOIN b ON a.cust_id = b.cust_id
WHERE a.cust_id IS NULL OR b.cust_id IS NULL OR a.customer_sk <> b.customer_sk"""

_PAIRS = """
pairs AS (
  SELECT cust_id, lag(customer_sk) OVER w AS old_sk, customer_sk AS new_sk, valid_from AS changed_at,
         lag(customer_sk, 2) OVER w AS prev_sk, """ + ", ".join(
    f"lag({c}) OVER w AS o_{c}, {c} AS n_{c}, lag({c}, 2) OVER w AS p_{c}" for c in TRACKED) + """
  FROM customer_dim
  WINDOW w AS (PARTITION BY cust_id ORDER BY valid_from, customer_sk)
),
log AS (""" + " UNION ALL ".join(
    f"SELECT cust_id, old_sk, new_sk, changed_at, '{c}' AS column_name, o_{c} AS old_value, "
    f"n_{c} AS new_value, p_{c} AS prev_value, prev_sk FROM pairs WHERE old_sk IS NOT NULL "
    f"AND {_nz('o_' + c)} <> {_nz('n_' + c)}" for c in TRACKED) + ")"

ATTRIBUTE_CHANGE_LOG = f"WITH {_PAIRS}\nSELECT cust_id, old_sk, new_sk, changed_at, column_name, old_value, new_value FROM log"

ATTRIBUTE_CHANGE_COUNTS = f"""WITH {_PAIRS}
SELECT CAST(date_trunc('month', timezone('UTC', changed_at)) AS DATE) AS month, column_name,
       count(*) AS changes
FROM log GROUP BY 1, 2"""

REVERTED_CHANGES = f"""WITH {_PAIRS}
SELECT cust_id, column_name, new_sk, changed_at, new_value AS value
FROM log WHERE prev_sk IS NOT NULL AND {_nz('new_value')} = {_nz('prev_value')}"""

MOST_VERSIONED_CUSTOMERS = """
WITH per AS (SELECT cust_id, count(*) AS versions, min(valid_from) AS first_valid_from,
                    bool_or(current_flag = 'Y') AS has_current
             FROM customer_dim GROUP BY cust_id)
SELECT row_number() OVER (ORDER BY versions DESC, cust_id) AS rank, cust_id, versions,
       first_valid_from, coalesce(has_current, false) AS has_current
FROM per ORDER BY versions DESC, cust_id LIMIT 100"""

VERSIONS_OPENED_PER_RUN = f"""
WITH e AS (
  SELECT valid_from AS run_ts, 1 AS o, 0 AS c FROM customer_dim
  UNION ALL SELECT valid_to, 0, 1 FROM customer_dim WHERE valid_to IS NOT NULL AND valid_to <> {OPEN_END}
)
SELECT run_ts, sum(o) AS opened, sum(c) AS closed FROM e WHERE run_ts IS NOT NULL GROUP BY run_ts"""

DORMANT_CURRENT_CUSTOMERS = f"""WITH {VALID_LINES}
SELECT cust_id, customer_sk, valid_from, updated_at FROM customer_dim d
WHERE current_flag = 'Y' AND NOT EXISTS (SELECT 1 FROM valid v WHERE v.cust_id = d.cust_id)"""

VERSION_AT_RECORD_TIME = f"""WITH {VALID_LINES},
r AS (SELECT file_id, cust_id, {_parse('updated_at')} AS t FROM valid)
SELECT r.file_id, r.cust_id, r.t AS updated_at,
       (SELECT max(d.customer_sk) FROM customer_dim d
        WHERE d.cust_id = r.cust_id AND d.valid_from <= r.t AND r.t < d.valid_to) AS customer_sk
FROM r WHERE r.t IS NOT NULL"""

LAND_CUSTOMER_FILES = f"""
SELECT f.file_id, f.cust_id, f.first_name, f.last_name, f.email, f.phone, f.address, f.city, f.state,
       f.country_code, f.postal_code, f.updated_at, {ALL_T} AS load_date
FROM customer_feed f JOIN landing_files l ON f.file_id = l.file_id WHERE l.header = '{HEADER}'"""

REJECTED_LANDING_FILES = f"""
SELECT file_id, file_name, business_date, header, 'bad_header' AS reason
FROM landing_files WHERE header IS DISTINCT FROM '{HEADER}'"""

LAND_COUNTRY_LOOKUP = f"SELECT country_code, country_name, region, {ALL_T} AS load_date FROM country_lookup"

CLEAN_COUNTRY_LOOKUP = f"""
SELECT upper(trim(country_code, ' ')) AS country_code, trim(country_name, ' ') AS country_name,
       trim(region, ' ') AS region, {ALL_T} AS load_date
FROM country_lookup"""

VALIDATE_CUSTOMER_RECORDS = f"""
SELECT f.file_id, f.cust_id, f.first_name, f.last_name, f.email, f.phone, f.address, f.city, f.state,
       f.country_code, f.postal_code, f.updated_at,
       list_filter([CASE WHEN l.header IS DISTINCT FROM '{HEADER}' THEN 'bad_header' END,
                    CASE WHEN f.cust_id IS NULL OR trim(f.cust_id, ' ') = '' THEN 'missing_key' END],
                   lambda x: x IS NOT NULL) AS reasons,
       l.header IS NOT DISTINCT FROM '{HEADER}' AND f.cust_id IS NOT NULL AND trim(f.cust_id, ' ') <> '' AS valid
FROM customer_feed f LEFT JOIN landing_files l ON f.file_id = l.file_id"""

PARSE_UPDATED_AT = f"""
SELECT updated_at AS raw_text, {_parse('updated_at')} AS parsed, count(*) AS rows
FROM customer_feed GROUP BY updated_at"""

LATEST_RECORD_PER_CUSTOMER = f"""
SELECT cust_id, first_name, last_name, email, phone, address, city, state, country_code, postal_code, updated_at
FROM customer_feed
QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY {_parse('updated_at')} DESC NULLS LAST,
  first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
  address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, country_code DESC NULLS LAST,
  postal_code DESC NULLS LAST, updated_at DESC NULLS LAST) = 1"""

SCREEN_LANDING_FILES = f"""
SELECT l.file_id, l.file_name, l.business_date, l.landed_at, l.declared_rows,
       coalesce(c.n, 0) AS actual_rows, l.header = '{HEADER}' AS header_ok,
       EXISTS (SELECT 1 FROM landing_files o WHERE o.file_name = l.file_name AND
               (o.landed_at < l.landed_at OR (o.landed_at = l.landed_at AND o.file_id < l.file_id))) AS relanded,
       coalesce(c.n, 0) = l.declared_rows AS count_ok
FROM landing_files l LEFT JOIN (SELECT file_id, count(*) AS n FROM customer_feed GROUP BY file_id) c
  ON l.file_id = c.file_id"""

_FEED = ("cust_id", "first_name", "last_name", "email", "phone", "address", "city", "state",
         "country_code", "postal_code", "updated_at")

FEED_QUALITY_PROFILE = "WITH lines AS (SELECT f.*, l.business_date FROM customer_feed f JOIN landing_files l ON f.file_id = l.file_id)\n" + " UNION ALL ".join(
    f"SELECT business_date, '{c}' AS column_name, count(*) AS rows, "
    f"count(CASE WHEN {c} IS NULL THEN 1 END) AS null_rows, "
    f"count(CASE WHEN {c} IS NOT NULL AND trim({c}, ' ') = '' THEN 1 END) AS blank_rows, "
    f"count(CASE WHEN {c} IS NOT NULL AND trim({c}, ' ') <> '' AND "
    f"(starts_with({c}, ' ') OR ends_with({c}, ' ')) THEN 1 END) AS padded_rows "
    f"FROM lines GROUP BY business_date" for c in _FEED)

KEY_WHITESPACE_VARIANTS = """
WITH k AS (SELECT cust_id, trim(cust_id, ' ') AS trimmed_key FROM customer_feed
           WHERE cust_id IS NOT NULL AND trim(cust_id, ' ') <> '')
SELECT trimmed_key, list_sort(list(DISTINCT cust_id)) AS variants, count(*) AS rows
FROM k GROUP BY trimmed_key HAVING count(DISTINCT cust_id) >= 2"""

UNMATCHED_COUNTRY_CODES = f"""WITH {VALID_LINES},
codes AS (SELECT DISTINCT upper(trim(country_code, ' ')) AS code FROM country_lookup WHERE country_code IS NOT NULL)
SELECT upper(trim(country_code, ' ')) AS country_code, count(*) AS rows, count(DISTINCT cust_id) AS customers
FROM valid WHERE NOT EXISTS (SELECT 1 FROM codes WHERE codes.code = upper(trim(valid.country_code, ' ')))
GROUP BY 1"""

DUPLICATE_KEY_GROUPS = """
WITH lines AS (SELECT f.*, l.business_date FROM customer_feed f JOIN landing_files l ON f.file_id = l.file_id)
SELECT business_date, cust_id, count(*) AS rows,
       count(DISTINCT [first_name, last_name, email, phone, address, city, state, country_code,
                       postal_code, updated_at]) AS distinct_states
FROM lines GROUP BY business_date, cust_id HAVING count(*) > 1"""

DISTINCT_KEYS_PER_DELIVERY = f"""WITH {VALID_LINES},
firsts AS (SELECT cust_id, min(business_date) AS d FROM valid GROUP BY cust_id),
fresh AS (SELECT d, count(*) AS n FROM firsts
          WHERE cust_id NOT IN (SELECT cust_id FROM customer_dim) GROUP BY d)
SELECT v.business_date, count(*) AS rows, count(DISTINCT v.cust_id) AS distinct_customers,
       coalesce(max(fresh.n), 0) AS new_customers
FROM valid v LEFT JOIN fresh ON fresh.d = v.business_date
GROUP BY v.business_date"""

LATE_ARRIVING_RECORDS = f"""WITH {VALID_LINES},
t AS (SELECT file_id, business_date, cust_id, {_parse('updated_at')} AS ts FROM valid)
SELECT a.file_id, a.business_date, a.cust_id, a.ts AS updated_at,
       (SELECT max(b.ts) FROM t b WHERE b.cust_id = a.cust_id AND b.business_date < a.business_date)
         AS prior_max_updated_at
FROM t a
WHERE a.ts IS NOT NULL AND a.ts < (SELECT max(b.ts) FROM t b
                                   WHERE b.cust_id = a.cust_id AND b.business_date < a.business_date)"""


def _history_sql(base_filter: str, with_seed: bool, batch: str = "business_date",
                 run_ts: str = "timezone('UTC', CAST(d.business_date + INTERVAL 1 DAY + INTERVAL 2 HOUR AS TIMESTAMP))",
                 lines: str = "valid") -> str:
    """Sequential loads stated with lag/lead over every batch at once.

    ``batch`` is the batch column of ``lines`` and ``run_ts`` the run time of a
    batch row ``d``.
    """
    seed = ""
    if with_seed:
        seed = f"""
  UNION ALL
  SELECT NULL AS business_date, cust_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         NULL, NULL, NULL, {_hash()} AS h, TRUE AS is_seed FROM customer_dim WHERE current_flag = 'Y'"""
    k0 = "(SELECT k FROM kmax)" if with_seed else "0"
    kmax = (f""",
kmax AS (
  SELECT greatest(
    coalesce((SELECT max(last_surrogate_id) FROM load_tracker WHERE table_name = 'dim_customer'), 0),
    coalesce((SELECT max(customer_sk) FROM customer_dim), 0)) AS k
)""" if with_seed else "")
    extra = ""
    if lines != "valid":
        extra = f""",
{lines} AS (
  SELECT v.*, CAST(timezone('UTC', v.landed_at) AS DATE) AS landed_day FROM valid v
  WHERE NOT EXISTS (SELECT 1 FROM landing_files o WHERE o.file_name = v.file_name AND
                    (o.landed_at < v.landed_at OR (o.landed_at = v.landed_at AND o.file_id < v.file_id)))
)"""
    return f"""WITH {VALID_LINES}, {LOOKUP}{extra},
cl AS (
  SELECT {batch} AS business_date, cust_id, trim(first_name, ' ') AS first_name,
         trim(last_name, ' ') AS last_name,
         trim(email, ' ') AS email, trim(phone, ' ') AS phone, trim(address, ' ') AS address,
         trim(city, ' ') AS city, trim(state, ' ') AS state, trim(postal_code, ' ') AS postal_code,
         upper(trim(country_code, ' ')) AS country_code, {_parse('updated_at')} AS updated_at
  FROM {lines} WHERE {base_filter}
),
day AS (
  SELECT * FROM cl QUALIFY row_number() OVER (PARTITION BY business_date, cust_id
    ORDER BY updated_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
    email DESC NULLS LAST, phone DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST,
    state DESC NULLS LAST, postal_code DESC NULLS LAST, country_code DESC NULLS LAST) = 1
),
batch AS (
  SELECT d.business_date, d.cust_id, d.first_name, d.last_name, d.email, d.phone, d.address, d.city,
         d.state, d.postal_code, lk.country_name, lk.region, d.updated_at, {run_ts} AS run_ts
  FROM day d LEFT JOIN lk ON d.country_code = lk.code
),
seq AS (
  SELECT *, {_hash()} AS h, FALSE AS is_seed FROM batch{seed}
),
marked AS (
  SELECT *, lag(h) OVER (PARTITION BY cust_id ORDER BY is_seed DESC, business_date) AS prev FROM seq
),
opened AS (SELECT * FROM marked WHERE NOT is_seed AND (prev IS NULL OR prev <> h)){kmax},
keyed AS (
  SELECT {k0} + row_number() OVER (ORDER BY business_date, cust_id) AS customer_sk, *,
         lead(run_ts) OVER (PARTITION BY cust_id ORDER BY run_ts) AS nxt
  FROM opened
)"""


REBUILD_DIMENSION_FROM_FEED = _history_sql("TRUE", False) + f"""
SELECT customer_sk, cust_id, first_name, last_name, email, phone, address, city, state, postal_code,
       country_name, region, CASE WHEN nxt IS NULL THEN 'Y' ELSE 'N' END AS current_flag,
       run_ts AS valid_from, coalesce(nxt, {OPEN_END}) AS valid_to, coalesce(nxt, run_ts) AS load_date,
       updated_at
FROM keyed"""

_SEEDED_TAIL = """,
first_open AS (SELECT cust_id, min(run_ts) AS t FROM opened GROUP BY cust_id)
SELECT d.customer_sk, d.cust_id, d.first_name, d.last_name, d.email, d.phone, d.address, d.city,
       d.state, d.postal_code, d.country_name, d.region,
       CASE WHEN d.current_flag = 'Y' AND f.t IS NOT NULL THEN 'N' ELSE d.current_flag END AS current_flag,
       d.valid_from,
       CASE WHEN d.current_flag = 'Y' AND f.t IS NOT NULL THEN f.t ELSE d.valid_to END AS valid_to,
       CASE WHEN d.current_flag = 'Y' AND f.t IS NOT NULL THEN f.t ELSE d.load_date END AS load_date,
       d.updated_at
FROM customer_dim d LEFT JOIN first_open f ON d.cust_id = f.cust_id
UNION ALL
SELECT customer_sk, cust_id, first_name, last_name, email, phone, address, city, state, postal_code,
       country_name, region, CASE WHEN nxt IS NULL THEN 'Y' ELSE 'N' END, run_ts,
       coalesce(nxt, """ + OPEN_END + """), coalesce(nxt, run_ts), updated_at
FROM keyed"""

REPLAY_DELIVERIES_IN_ORDER = _history_sql("TRUE", True) + _SEEDED_TAIL

# Files landed on one UTC day form a batch, loaded at 06:00 that day; only the
# first landing of each file name counts.
INGEST_NEW_FILES = _history_sql(
    "TRUE", True, batch="landed_day",
    run_ts="timezone('UTC', CAST(d.business_date + INTERVAL 6 HOUR AS TIMESTAMP))",
    lines="first_landings") + _SEEDED_TAIL

LAYER_COUNTS = merge_ctes() + f""",
bronze AS (
  SELECT count(*) AS n FROM customer_feed f JOIN landing_files l ON f.file_id = l.file_id
  WHERE l.business_date = DATE '2026-01-15' AND l.header = '{HEADER}'
)
SELECT 'bronze_customers' AS layer, (SELECT n FROM bronze) AS row_count
UNION ALL SELECT 'bronze_lookup', (SELECT count(*) FROM country_lookup)
UNION ALL SELECT 'silver_customers', (SELECT count(*) FROM src)
UNION ALL SELECT 'silver_lookup', (SELECT count(*) FROM country_lookup)
UNION ALL SELECT 'gold_dimension', (SELECT count(*) FROM merged)
UNION ALL SELECT 'gold_current', (SELECT count(*) FROM merged WHERE current_flag = 'Y')
UNION ALL SELECT 'tracker', (SELECT count(*) + 1 FROM load_tracker)"""


STREAM_FEED_QUALITY_COUNTS = f"""
WITH per_file AS (
  SELECT l.file_id, l.business_date, l.landed_at,
         count(CASE WHEN l.header = '{HEADER}' AND f.cust_id IS NOT NULL AND trim(f.cust_id, ' ') <> ''
                    THEN 1 END) AS valid_rows,
         count(CASE WHEN f.file_id IS NOT NULL AND NOT (l.header = '{HEADER}' AND f.cust_id IS NOT NULL
                    AND trim(f.cust_id, ' ') <> '') THEN 1 END) AS rejected_rows
  FROM landing_files l LEFT JOIN customer_feed f ON f.file_id = l.file_id
  GROUP BY l.file_id, l.business_date, l.landed_at
)
SELECT business_date, count(*) AS files, sum(valid_rows) AS valid_rows,
       sum(rejected_rows) AS rejected_rows, max(landed_at) AS last_landed_at
FROM per_file GROUP BY business_date"""


def oracle_queries() -> dict[str, str]:
    """Every SQL statement, by job name."""
    return {name.lower(): value for name, value in globals().items()
            if name.isupper() and isinstance(value, str) and value.lstrip().upper().startswith(("WITH", "SELECT"))}
