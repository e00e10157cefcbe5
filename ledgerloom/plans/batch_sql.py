"""The batch jobs stated in DuckDB SQL.

Each constant states in plain SQL what the matching job in ``plans.batch``
returns, over views named after the raw landing datasets (``raw_customers``,
``raw_transactions``, ``raw_branches``, ``watchlist``, ``fraud_reviews``).
The tests run both and compare the rows.  Defaults match ``Settings()``:
as-of 2026-07-01, run time and ingest time 2026-07-01 00:00 UTC, so the
silver extract time reads 05:30.
"""

from __future__ import annotations

RUN_TS = "TIMESTAMP '2026-07-01 00:00:00'"
REPORT_TS = "TIMESTAMP '2026-07-01 05:30:00'"

# Strict dd-MM-yyyy HH:mm / dd-MM-yyyy parsing; anything else is NULL.
_TS = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime({c}, '%d-%m-%Y %H:%M') END"
)
_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%d-%m-%Y') AS DATE) END"
)
# Exact money: DECIMAL sums of non-NaN amounts, returned as DOUBLE.
_MONEY = "CASE WHEN NOT isnan({c}) THEN CAST({c} AS DECIMAL(20,2)) END"


def _money_sum(c: str = "amount") -> str:
    return f"CAST(sum({_MONEY.format(c=c)}) AS DOUBLE)"


SILVER_TRANSACTIONS_CTE = f"""
silver_transactions AS (
  SELECT transaction_id, customer_id_trans, branch_id_trans, lower(channel) AS channel,
         transaction_type, amount, currency, {_TS.format(c='"timestamp"')} AS "timestamp",
         status, {REPORT_TS} AS Extract_Time_IST
  FROM (SELECT DISTINCT transaction_id, customer_id_trans, branch_id_trans, channel,
               transaction_type, amount, currency, "timestamp", status
        FROM raw_transactions)
)"""

def _clean_customers_cte(name: str, source: str) -> str:
    """CTEs ``<name>_filled`` and ``<name>`` cleaning an 8-column customer relation."""
    return f"""
{name}_filled AS (
  SELECT customer_id, coalesce(name, 'Unknown') AS name, coalesce(email, 'Unknown') AS email,
         coalesce(phone, 'Unknown') AS phone, coalesce(address, 'Unknown') AS address,
         coalesce(credit_score, 0) AS credit_score, coalesce(join_date, 'Unknown') AS join_date,
         coalesce(last_update, 'Unknown') AS last_update
  FROM {source}
),
{name} AS (
  SELECT customer_id, name, email, regexp_replace(phone, '[^0-9]', '', 'g') AS phone, address,
         credit_score, {_DATE.format(c='join_date')} AS join_date,
         {_TS.format(c='last_update')} AS last_update,
         coalesce(string_split(address, ',')[2], 'Unknown') AS city,
         coalesce(string_split(string_split(address, ',')[3], ' ')[2], 'Unknown') AS state,
         coalesce(TRY_CAST(string_split(string_split(address, ',')[3], ' ')[3] AS INTEGER), 0) AS zip_code,
         CASE WHEN credit_score < 300 THEN 'very poor' WHEN credit_score < 600 THEN 'poor'
              WHEN credit_score < 700 THEN 'fair' WHEN credit_score < 800 THEN 'good'
              ELSE 'excellent' END AS credit_score_category,
         {REPORT_TS} AS Extract_Time_IST
  FROM {name}_filled
)"""


SILVER_CUSTOMERS_CTE = _clean_customers_cte(
    "silver_customers",
    "(SELECT DISTINCT customer_id, name, email, phone, address, credit_score, join_date, last_update"
    " FROM raw_customers)",
)

SILVER_BRANCHES_CTE = f"""
silver_branches AS (
  SELECT coalesce(branch_id, 'Unknown') AS branch_id, coalesce(name, 'Unknown') AS name,
         coalesce(location, 'Unknown') AS location, coalesce(timezone, 'Unknown') AS timezone,
         {REPORT_TS} AS Extract_Time_IST
  FROM (SELECT DISTINCT branch_id, name, location, timezone FROM raw_branches)
)"""

ENRICHED_CTE = f"""{SILVER_TRANSACTIONS_CTE},{SILVER_CUSTOMERS_CTE},{SILVER_BRANCHES_CTE},
enriched AS (
  SELECT t.transaction_id, t.customer_id_trans, t.branch_id_trans, t.channel, t.transaction_type,
         t.amount, t.currency, t."timestamp", t.status,
         t.Extract_Time_IST AS transaction_extract_time_IST,
         c.name AS customer_name, c.email, c.phone, c.address, c.city, c.state, c.zip_code,
         c.credit_score_category, c.Extract_Time_IST AS customer_extract_time_IST,
         b.name AS branch_name, b.location, b.timezone, b.Extract_Time_IST AS branch_extract_time_IST
  FROM silver_transactions t
  JOIN silver_customers c ON t.customer_id_trans = c.customer_id
  JOIN silver_branches b ON t.branch_id_trans = b.branch_id
)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


REFINE_TRANSACTIONS_SILVER = _with(SILVER_TRANSACTIONS_CTE, "SELECT * FROM silver_transactions")
REFINE_CUSTOMERS_SILVER = _with(SILVER_CUSTOMERS_CTE, "SELECT * FROM silver_customers")
REFINE_BRANCHES_SILVER = _with(SILVER_BRANCHES_CTE, "SELECT * FROM silver_branches")

FILL_TRANSACTION_NULLS = f"""
SELECT transaction_id, customer_id_trans, branch_id_trans, lower(channel) AS channel,
       transaction_type, amount, currency, {_TS.format(c='"timestamp"')} AS "timestamp", status,
       {REPORT_TS} AS Extract_Time_IST
FROM (SELECT DISTINCT coalesce(transaction_id, 'Unknown') AS transaction_id,
             coalesce(customer_id_trans, 'Unknown') AS customer_id_trans,
             coalesce(branch_id_trans, 'Unknown') AS branch_id_trans,
             coalesce(channel, 'Unknown') AS channel,
             coalesce(transaction_type, 'Unknown') AS transaction_type,
             CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END AS amount,
             coalesce(currency, 'Unknown') AS currency,
             coalesce("timestamp", 'Unknown') AS "timestamp",
             coalesce(status, 'Unknown') AS status
      FROM raw_transactions)
"""

BUILD_ENRICHED_TRANSACTIONS = _with(ENRICHED_CTE, "SELECT * FROM enriched")

_SEGMENT = "SELECT {key} AS customer_id, '{name}' AS segment_name, '{desc}' AS segment_description, " + RUN_TS + " AS last_update"

HIGH_VALUE_BODY = _SEGMENT.format(
    key="customer_id_trans", name="High_Value", desc="Customers with high transaction volume"
) + f" FROM silver_transactions GROUP BY customer_id_trans HAVING sum({_MONEY.format(c='amount')}) > 10000"
INACTIVE_BODY = _SEGMENT.format(
    key="customer_id_trans", name="Inactive", desc="No transactions in last 90 days"
) + " FROM silver_transactions GROUP BY customer_id_trans HAVING max(\"timestamp\") < TIMESTAMP '2026-04-01 00:00:00'"
NEW_USER_BODY = _SEGMENT.format(
    key="customer_id", name="New_User", desc="Customers who joined in last 30 days"
) + " FROM silver_customers WHERE join_date >= DATE '2026-06-01'"
CREDIT_RISK_BODY = _SEGMENT.format(
    key="customer_id", name="Credit_Risk", desc="Customers with low credit scores"
) + " FROM silver_customers WHERE credit_score < 600"
LOYAL_BODY = _SEGMENT.format(
    key="customer_id", name="Loyal", desc="Consistent activity for over 5 years"
) + " FROM silver_customers WHERE join_date < DATE '2021-07-02'"

SEGMENT_HIGH_VALUE = _with(SILVER_TRANSACTIONS_CTE, HIGH_VALUE_BODY)
SEGMENT_INACTIVE = _with(SILVER_TRANSACTIONS_CTE, INACTIVE_BODY)
SEGMENT_NEW_USER = _with(SILVER_CUSTOMERS_CTE, NEW_USER_BODY)
SEGMENT_CREDIT_RISK = _with(SILVER_CUSTOMERS_CTE, CREDIT_RISK_BODY)
SEGMENT_LOYAL = _with(SILVER_CUSTOMERS_CTE, LOYAL_BODY)

SEGMENTS_ONLY_CTE = f"""
segments AS (
{chr(10).join([HIGH_VALUE_BODY, "UNION ALL", NEW_USER_BODY, "UNION ALL", INACTIVE_BODY, "UNION ALL", CREDIT_RISK_BODY, "UNION ALL", LOYAL_BODY])}
)"""
SEGMENTS_CTE = f"{SILVER_TRANSACTIONS_CTE},{SILVER_CUSTOMERS_CTE},{SEGMENTS_ONLY_CTE}"
BUILD_CUSTOMER_SEGMENTS = _with(SEGMENTS_CTE, "SELECT * FROM segments")
SEGMENT_MEMBERSHIP_MATRIX = _with(SEGMENTS_CTE, """
SELECT customer_id, bool_or(segment_name = 'High_Value') AS high_value,
       bool_or(segment_name = 'New_User') AS new_user, bool_or(segment_name = 'Inactive') AS inactive,
       bool_or(segment_name = 'Credit_Risk') AS credit_risk, bool_or(segment_name = 'Loyal') AS loyal,
       CAST(count(DISTINCT segment_name) AS INTEGER) AS segment_count
FROM segments GROUP BY customer_id""")

_FLAG = "SELECT '{fid}' AS flag_id, {txid} AS transaction_id, '{ftype}' AS flag_type, CAST({score} AS DOUBLE) AS confidence_score, " + RUN_TS + " AS \"timestamp\""

USUAL_LOCATION_CTE = """
location_counts AS (
  SELECT customer_id_trans, location, count(*) AS n FROM enriched GROUP BY customer_id_trans, location
),
usual AS (
  SELECT customer_id_trans, location AS usual_location FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id_trans ORDER BY n DESC, location ASC) AS rn
    FROM location_counts) WHERE rn = 1
)"""
EARLIEST_CTE = """
ranked AS (
  SELECT customer_id_trans, transaction_id,
         count(transaction_id) OVER (PARTITION BY customer_id_trans) AS n,
         row_number() OVER (PARTITION BY customer_id_trans
                            ORDER BY "timestamp" ASC NULLS LAST, transaction_id ASC NULLS LAST) AS rn
  FROM enriched
)"""
WINDOWED_CTE = """
windowed AS (
  SELECT transaction_id, count(*) OVER (
           PARTITION BY customer_id_trans ORDER BY "timestamp"
           RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS n
  FROM enriched WHERE "timestamp" IS NOT NULL
)"""

UNUSUAL_AMOUNT_BODY = _FLAG.format(fid="F1001", txid="transaction_id", ftype="unusual_amount", score="0.75") \
    + " FROM enriched WHERE amount > 10000 AND NOT isnan(amount)"
PATTERN_ANOMALY_BODY = _FLAG.format(fid="F1005", txid="transaction_id", ftype="pattern_anomaly", score="0.70") \
    + " FROM enriched WHERE transaction_type = 'suspicious'"
WATCHLIST_BODY = _FLAG.format(fid="F1004", txid="transaction_id", ftype="watchlist_match", score="0.95") \
    + " FROM enriched WHERE customer_name IN (SELECT listed_name FROM watchlist)"
NEW_GEOLOCATION_BODY = _FLAG.format(fid="F1003", txid="e.transaction_id", ftype="new_geolocation", score="0.80") \
    + " FROM enriched e JOIN usual u ON e.customer_id_trans = u.customer_id_trans" \
      " WHERE e.location IS DISTINCT FROM u.usual_location"
VELOCITY_LIFETIME_BODY = _FLAG.format(fid="F1002", txid="transaction_id", ftype="velocity_check", score="0.60") \
    + " FROM ranked WHERE rn = 1 AND n > 5"
VELOCITY_WINDOWED_BODY = _FLAG.format(fid="F1002", txid="transaction_id", ftype="velocity_check", score="0.60") \
    + " FROM windowed WHERE n > 5"

FLAG_UNUSUAL_AMOUNT = _with(ENRICHED_CTE, UNUSUAL_AMOUNT_BODY)
FLAG_PATTERN_ANOMALY = _with(ENRICHED_CTE, PATTERN_ANOMALY_BODY)
FLAG_WATCHLIST = _with(ENRICHED_CTE, WATCHLIST_BODY)
FLAG_NEW_GEOLOCATION = _with(ENRICHED_CTE + "," + USUAL_LOCATION_CTE, NEW_GEOLOCATION_BODY)
FLAG_VELOCITY_LIFETIME = _with(ENRICHED_CTE + "," + EARLIEST_CTE, VELOCITY_LIFETIME_BODY)
FLAG_VELOCITY_WINDOWED = _with(ENRICHED_CTE + "," + WINDOWED_CTE, VELOCITY_WINDOWED_BODY)

FLAGS_CTE = f"""{ENRICHED_CTE},{USUAL_LOCATION_CTE},{EARLIEST_CTE},
flags AS (
{chr(10).join([UNUSUAL_AMOUNT_BODY, "UNION ALL", VELOCITY_LIFETIME_BODY, "UNION ALL", NEW_GEOLOCATION_BODY, "UNION ALL", WATCHLIST_BODY, "UNION ALL", PATTERN_ANOMALY_BODY])}
)"""
BUILD_FRAUD_FLAGS = _with(FLAGS_CTE, "SELECT * FROM flags")
FRAUD_CASE_QUEUE = _with(FLAGS_CTE, """
SELECT transaction_id, list_sort(list(DISTINCT flag_id)) AS flag_ids,
       max(confidence_score) AS max_confidence, count(*) AS flag_rows
FROM flags WHERE transaction_id IS NOT NULL GROUP BY transaction_id""")

CUSTOMER_METRICS_BODY = f"""
SELECT customer_id_trans, customer_name, {_money_sum()} AS total_spent,
       {_money_sum()} / count({_MONEY.format(c='amount')}) AS average_transaction_value,
       count(transaction_id) AS transaction_count,
       {_money_sum()} / count({_MONEY.format(c='amount')}) * count(transaction_id) AS CLTV
FROM enriched GROUP BY customer_id_trans, customer_name"""
BRANCH_METRICS_BODY = f"""
SELECT branch_id_trans, branch_name, {_money_sum()} AS total_branch_revenue,
       count(transaction_id) AS total_branch_transactions
FROM enriched GROUP BY branch_id_trans, branch_name"""
CHANNEL_METRICS_BODY = f"""
SELECT channel, count(transaction_id) AS total_channel_transactions,
       {_money_sum()} AS total_channel_revenue
FROM enriched GROUP BY channel"""
CUSTOMER_METRICS = _with(ENRICHED_CTE, CUSTOMER_METRICS_BODY)
BRANCH_METRICS = _with(ENRICHED_CTE, BRANCH_METRICS_BODY)
CHANNEL_METRICS = _with(ENRICHED_CTE, CHANNEL_METRICS_BODY)
BUILD_COMPREHENSIVE_METRICS = _with(f"""{ENRICHED_CTE},
cm AS ({CUSTOMER_METRICS_BODY}),
bm AS ({BRANCH_METRICS_BODY}),
chm AS ({CHANNEL_METRICS_BODY}),
grain AS (SELECT DISTINCT customer_id_trans, customer_name, branch_id_trans, branch_name, channel FROM enriched)""",
"""
SELECT g.customer_id_trans, g.customer_name, cm.total_spent, cm.average_transaction_value,
       cm.transaction_count, cm.CLTV, g.branch_name, bm.total_branch_revenue,
       bm.total_branch_transactions, g.channel, chm.total_channel_transactions,
       chm.total_channel_revenue
FROM grain g
LEFT JOIN cm ON g.customer_id_trans IS NOT DISTINCT FROM cm.customer_id_trans
            AND g.customer_name IS NOT DISTINCT FROM cm.customer_name
LEFT JOIN bm ON g.branch_id_trans IS NOT DISTINCT FROM bm.branch_id_trans
            AND g.branch_name IS NOT DISTINCT FROM bm.branch_name
LEFT JOIN chm ON g.channel IS NOT DISTINCT FROM chm.channel""")

CUSTOMER_LIFETIME_TOTALS = _with(SILVER_TRANSACTIONS_CTE, f"""
SELECT customer_id_trans, {_money_sum()} AS total_amount FROM silver_transactions GROUP BY customer_id_trans""")
LAST_TRANSACTION_PER_CUSTOMER = _with(SILVER_TRANSACTIONS_CTE, """
SELECT customer_id_trans, max("timestamp") AS last_transaction FROM silver_transactions GROUP BY customer_id_trans""")
BRANCH_DAILY_REVENUE = _with(ENRICHED_CTE, f"""
SELECT branch_id_trans, branch_name, CAST("timestamp" AS DATE) AS day, {_money_sum()} AS revenue,
       count(transaction_id) AS transactions
FROM enriched GROUP BY branch_id_trans, branch_name, CAST("timestamp" AS DATE)""")
CHANNEL_MONTHLY_VOLUME = _with(SILVER_TRANSACTIONS_CTE, f"""
SELECT channel, CAST(date_trunc('month', "timestamp") AS DATE) AS month,
       count(transaction_id) AS transactions, {_money_sum()} AS amount
FROM silver_transactions GROUP BY channel, CAST(date_trunc('month', "timestamp") AS DATE)""")
REVENUE_BY_CURRENCY_STATUS = _with(SILVER_TRANSACTIONS_CTE, f"""
SELECT currency, status, count(*) AS transactions, {_money_sum()} AS amount,
       count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS missing_amounts
FROM silver_transactions GROUP BY currency, status""")
ORPHAN_TRANSACTIONS_REPORT = _with(f"{SILVER_TRANSACTIONS_CTE},{SILVER_CUSTOMERS_CTE},{SILVER_BRANCHES_CTE}", """
SELECT transaction_id, customer_id_trans, branch_id_trans, amount,
       CASE WHEN NOT has_c AND NOT has_b THEN 'missing_customer_and_branch'
            WHEN NOT has_c THEN 'missing_customer' ELSE 'missing_branch' END AS reason
FROM (SELECT t.*,
             customer_id_trans IN (SELECT customer_id FROM silver_customers) IS TRUE AS has_c,
             branch_id_trans IN (SELECT branch_id FROM silver_branches) IS TRUE AS has_b
      FROM silver_transactions t)
WHERE NOT has_c OR NOT has_b""")
COUNT_ROWS_AROUND_DEDUPE = """
SELECT 'customers' AS table_name, 'before' AS stage, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'customers', 'after', count(*) FROM (SELECT DISTINCT customer_id, name, email, phone, address, credit_score, join_date, last_update FROM raw_customers)
UNION ALL SELECT 'transactions', 'before', count(*) FROM raw_transactions
UNION ALL SELECT 'transactions', 'after', count(*) FROM (SELECT DISTINCT transaction_id, customer_id_trans, branch_id_trans, channel, transaction_type, amount, currency, "timestamp", status FROM raw_transactions)
UNION ALL SELECT 'branches', 'before', count(*) FROM raw_branches
UNION ALL SELECT 'branches', 'after', count(*) FROM (SELECT DISTINCT branch_id, name, location, timezone FROM raw_branches)
"""

CUSTOMER_BURST_SESSIONS = _with(SILVER_TRANSACTIONS_CTE + """,
timed AS (
  SELECT customer_id_trans, "timestamp" AS ts, amount FROM silver_transactions
  WHERE customer_id_trans IS NOT NULL AND "timestamp" IS NOT NULL
),
breaks AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY customer_id_trans ORDER BY ts)
                      <= INTERVAL 30 MINUTES THEN 0 ELSE 1 END AS new_session
  FROM timed
),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY customer_id_trans ORDER BY ts
                                   ROWS UNBOUNDED PRECEDING) AS session_no
  FROM breaks
)""", f"""
SELECT customer_id_trans, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS transactions, {_money_sum()} AS amount
FROM numbered GROUP BY customer_id_trans, session_no HAVING count(*) > 5""")

# Bronze ---------------------------------------------------------------------------

INGEST_CUSTOMERS_BRONZE = f"""
SELECT customer_id, name, email, phone, address, credit_score, join_date, last_update,
       {RUN_TS} AS Extract_Time_UTC
FROM raw_customers"""
INGEST_TRANSACTIONS_BRONZE = f"""
SELECT transaction_id, customer_id_trans, branch_id_trans, channel, transaction_type, amount,
       currency, "timestamp", status, {RUN_TS} AS Extract_Time_UTC
FROM raw_transactions"""
INGEST_BRANCHES_BRONZE = f"""
SELECT branch_id, name, location, timezone, {RUN_TS} AS Extract_Time_UTC FROM raw_branches"""
LOAD_BRONZE_ALL = """
SELECT 'bronze_customers' AS table_name, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'bronze_transactions', count(*) FROM raw_transactions
UNION ALL SELECT 'bronze_branches', count(*) FROM raw_branches"""

# Data quality ---------------------------------------------------------------------

QUARANTINE_BAD_TRANSACTIONS = f"""
SELECT * FROM (
  SELECT transaction_id, customer_id_trans, branch_id_trans, channel, transaction_type, amount,
         currency, "timestamp", status, source_file,
         list_filter([
           CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id' END,
           CASE WHEN customer_id_trans IS NULL THEN 'missing_customer' END,
           CASE WHEN branch_id_trans IS NULL THEN 'missing_branch' END,
           CASE WHEN ({_TS.format(c='"timestamp"')}) IS NULL THEN 'bad_timestamp' END,
           CASE WHEN amount IS NULL OR isnan(amount) THEN 'bad_amount' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM raw_transactions)
WHERE len(reasons) > 0"""

_ZIP_TEXT = "string_split(string_split(address, ',')[3], ' ')[3]"
QUARANTINE_BAD_CUSTOMERS = f"""
SELECT * FROM (
  SELECT customer_id, name, email, phone, address, credit_score, join_date, last_update, source_file,
         list_filter([
           CASE WHEN join_date IS NOT NULL AND ({_DATE.format(c='join_date')}) IS NULL THEN 'bad_join_date' END,
           CASE WHEN last_update IS NOT NULL AND ({_TS.format(c='last_update')}) IS NULL THEN 'bad_last_update' END,
           CASE WHEN address IS NOT NULL AND len(string_split(address, ',')) < 3 THEN 'short_address' END,
           CASE WHEN address IS NOT NULL AND len(string_split(address, ',')) >= 3
                     AND ({_ZIP_TEXT} IS NULL OR TRY_CAST({_ZIP_TEXT} AS INTEGER) IS NULL) THEN 'bad_zip' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM raw_customers)
WHERE len(reasons) > 0"""


def _profile(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in columns:
        col = f'"{name}"'
        nulls = f"count(*) FILTER (WHERE {col} IS NULL" + (f" OR isnan({col}))" if kind == "float" else ")")
        blanks = f"count(*) FILTER (WHERE regexp_full_match({col}, '\\s*'))" if kind == "text" else "0"
        value = f"CASE WHEN NOT isnan({col}) THEN {col} END" if kind == "float" else col
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows, {nulls} AS nulls, "
            f"CAST({blanks} AS BIGINT) AS blanks, count(DISTINCT {value}) AS distinct_values FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_PROFILE = "\nUNION ALL\n".join([
    _profile("raw_customers", [("customer_id", "text"), ("name", "text"), ("email", "text"),
                               ("phone", "text"), ("address", "text"), ("credit_score", "int"),
                               ("join_date", "text"), ("last_update", "text")]),
    _profile("raw_transactions", [("transaction_id", "text"), ("customer_id_trans", "text"),
                                  ("branch_id_trans", "text"), ("channel", "text"),
                                  ("transaction_type", "text"), ("amount", "float"), ("currency", "text"),
                                  ("timestamp", "text"), ("status", "text")]),
    _profile("raw_branches", [("branch_id", "text"), ("name", "text"), ("location", "text"),
                              ("timezone", "text")]),
])

DUPLICATE_DELIVERY_REPORT = """
WITH delivered AS (SELECT * FROM raw_transactions WHERE transaction_id IS NOT NULL),
versions AS (
  SELECT transaction_id, count(*) AS versions FROM (
    SELECT DISTINCT transaction_id, customer_id_trans, branch_id_trans, channel, transaction_type,
           amount, currency, "timestamp", status FROM delivered)
  GROUP BY transaction_id
)
SELECT d.transaction_id, count(*) AS raw_rows, any_value(v.versions) AS versions,
       count(DISTINCT source_file) AS files, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at
FROM delivered d JOIN versions v ON d.transaction_id = v.transaction_id
GROUP BY d.transaction_id HAVING count(*) > 1"""

LATE_ARRIVAL_REPORT = f"""
WITH timed AS (
  SELECT CAST(landed_at AS DATE) AS landing_date, {_TS.format(c='"timestamp"')} AS event,
         CAST(landed_at AS TIMESTAMP) AS landed
  FROM raw_transactions
),
delays AS (
  SELECT *, (epoch_us(landed) - epoch_us(event)) / 3600000000.0 AS delay FROM timed
)
SELECT landing_date, count(*) AS rows, count(event) AS timed_rows,
       count(*) FILTER (WHERE delay > 24) AS late_rows, max(delay) AS max_delay_hours
FROM delays GROUP BY landing_date"""

# Record versions -------------------------------------------------------------------

CUSTOMER_WINNERS_CTE = f"""
customer_winners AS (
  SELECT customer_id, name, email, phone, address, credit_score, join_date, last_update FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY {_TS.format(c='last_update')} DESC NULLS LAST, landed_at DESC NULLS LAST,
               source_file DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST,
               phone DESC NULLS LAST, address DESC NULLS LAST, credit_score DESC NULLS LAST,
               join_date DESC NULLS LAST) AS rn
    FROM raw_customers)
  WHERE rn = 1
),""" + _clean_customers_cte("current_customers", "customer_winners")

MERGE_CUSTOMER_LATEST = _with(CUSTOMER_WINNERS_CTE, "SELECT * FROM current_customers")

MERGE_TRANSACTIONS_LATEST_STATUS = f"""
SELECT transaction_id, customer_id_trans, branch_id_trans, lower(channel) AS channel, transaction_type,
       amount, currency, {_TS.format(c='"timestamp"')} AS "timestamp", status
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, status DESC NULLS LAST,
             channel DESC NULLS LAST, transaction_type DESC NULLS LAST, currency DESC NULLS LAST,
             "timestamp" DESC NULLS LAST, customer_id_trans DESC NULLS LAST,
             branch_id_trans DESC NULLS LAST, amount DESC NULLS LAST) AS rn
  FROM raw_transactions WHERE transaction_id IS NOT NULL)
WHERE rn = 1"""

CUSTOMER_VERSION_HISTORY = f"""
WITH versions AS (
  SELECT customer_id, name, email, phone, address, credit_score, join_date, last_update,
         min(landed_at) AS first_landed, {_TS.format(c='last_update')} AS valid_from
  FROM raw_customers
  GROUP BY customer_id, name, email, phone, address, credit_score, join_date, last_update
),
ordered AS (
  SELECT *, row_number() OVER w AS version, lead(valid_from) OVER w AS next_from,
         lead(1) OVER w IS NULL AS is_current
  FROM versions
  WINDOW w AS (PARTITION BY customer_id
               ORDER BY valid_from ASC NULLS FIRST, first_landed ASC NULLS FIRST, name ASC NULLS FIRST,
                        email ASC NULLS FIRST, phone ASC NULLS FIRST, address ASC NULLS FIRST,
                        credit_score ASC NULLS FIRST, join_date ASC NULLS FIRST)
)
SELECT customer_id, CAST(version AS INTEGER) AS version, name, email, phone, address, credit_score,
       valid_from, CASE WHEN is_current THEN NULL ELSE next_from END AS valid_to, is_current
FROM ordered"""

PARSE_ADDRESSES_TRIMMED = """
WITH distinct_rows AS (
  SELECT DISTINCT customer_id, name, email, phone, address, credit_score, join_date, last_update
  FROM raw_customers
),
parts AS (
  SELECT customer_id, address,
         list_transform(string_split(address, ','), lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')) AS ps
  FROM distinct_rows
),
tokens AS (
  SELECT *, list_filter(regexp_split_to_array(ps[3], '\\s+'), lambda t: t <> '') AS ts FROM parts
)
SELECT customer_id, address, ps[2] AS city, ts[1] AS state, ts[2] AS zip_code FROM tokens"""

ENRICH_WITH_LATEST_CUSTOMER = _with(
    f"{SILVER_TRANSACTIONS_CTE},{CUSTOMER_WINNERS_CTE},{SILVER_BRANCHES_CTE}", """
SELECT t.transaction_id, t.customer_id_trans, t.branch_id_trans, t.channel, t.transaction_type,
       t.amount, t.currency, t."timestamp", t.status,
       t.Extract_Time_IST AS transaction_extract_time_IST,
       c.name AS customer_name, c.email, c.phone, c.address, c.city, c.state, c.zip_code,
       c.credit_score_category, c.Extract_Time_IST AS customer_extract_time_IST,
       b.name AS branch_name, b.location, b.timezone, b.Extract_Time_IST AS branch_extract_time_IST
FROM silver_transactions t
JOIN current_customers c ON t.customer_id_trans = c.customer_id
JOIN silver_branches b ON t.branch_id_trans = b.branch_id""")

# Customer views ----------------------------------------------------------------------

_FLAGS_AND_SEGMENTS = FLAGS_CTE + "," + SEGMENTS_ONLY_CTE + """,
flag_links AS (
  SELECT o.customer_id_trans AS customer_id, f.flag_id, f.flag_type, f.transaction_id
  FROM flags f JOIN (SELECT DISTINCT transaction_id, customer_id_trans FROM enriched) o
    ON f.transaction_id = o.transaction_id
)"""

CUSTOMER_360 = _with(_FLAGS_AND_SEGMENTS + "," + CUSTOMER_WINNERS_CTE, f"""
SELECT c.customer_id, c.name, c.city, c.credit_score_category,
       coalesce(a.transaction_count, 0) AS transaction_count, a.total_amount, a.last_transaction,
       coalesce(s.segments, CAST([] AS VARCHAR[])) AS segments, coalesce(l.flag_count, 0) AS flag_count
FROM current_customers c
LEFT JOIN (SELECT customer_id_trans, count(transaction_id) AS transaction_count,
                  {_money_sum()} AS total_amount, max("timestamp") AS last_transaction
           FROM silver_transactions GROUP BY customer_id_trans) a ON c.customer_id = a.customer_id_trans
LEFT JOIN (SELECT customer_id, list_sort(list(DISTINCT segment_name)) AS segments
           FROM segments GROUP BY customer_id) s ON c.customer_id = s.customer_id
LEFT JOIN (SELECT customer_id, count(*) AS flag_count FROM flag_links GROUP BY customer_id) l
       ON c.customer_id = l.customer_id""")

HIGH_RISK_CUSTOMERS = _with(_FLAGS_AND_SEGMENTS, """
SELECT customer_id, count(*) AS flag_rows, list_sort(list(DISTINCT flag_type)) AS flag_types
FROM flag_links
WHERE customer_id IN (SELECT customer_id FROM segments WHERE segment_name = 'Credit_Risk')
GROUP BY customer_id""")

FRAUD_RULE_PRECISION = _with(FLAGS_CTE + """,
labels AS (
  SELECT transaction_id, is_fraud AS label FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY reviewed_at DESC, review_id DESC) AS rn
    FROM fraud_reviews) WHERE rn = 1
),
flagged AS (SELECT DISTINCT flag_id, transaction_id FROM flags WHERE transaction_id IS NOT NULL)""", """
SELECT f.flag_id, count(*) AS flagged, count(l.label) AS labelled,
       count(*) FILTER (WHERE l.label = 1) AS confirmed,
       CASE WHEN count(l.label) > 0
            THEN CAST(count(*) FILTER (WHERE l.label = 1) AS DOUBLE) / count(l.label) END AS precision
FROM flagged f LEFT JOIN labels l ON f.transaction_id = l.transaction_id
GROUP BY f.flag_id""")


def _counts(pairs: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql.strip()})) AS row_count"
        for name, sql in pairs
    )


GOLD_COUNTS = [
    ("gold_joined_transactions_customers_branches", BUILD_ENRICHED_TRANSACTIONS),
    ("gold_customer_segments", BUILD_CUSTOMER_SEGMENTS),
    ("gold_fraud_flags", BUILD_FRAUD_FLAGS),
    ("gold_comprehensive_aggregated", BUILD_COMPREHENSIVE_METRICS),
]
LAYER_COUNTS = [
    ("bronze_customers", "SELECT * FROM raw_customers"),
    ("bronze_transactions", "SELECT * FROM raw_transactions"),
    ("bronze_branches", "SELECT * FROM raw_branches"),
    ("silver_customers", REFINE_CUSTOMERS_SILVER),
    ("silver_transactions", REFINE_TRANSACTIONS_SILVER),
    ("silver_branches", REFINE_BRANCHES_SILVER),
] + GOLD_COUNTS
LOAD_GOLD_ALL = _counts(GOLD_COUNTS)
REFRESH_ALL_LAYERS = _counts(LAYER_COUNTS)
RERUN_WITHOUT_NEW_FILES = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, c AS rows_after_first, c AS rows_after_second"
    f" FROM (SELECT count(*) AS c FROM ({sql.strip()}))"
    for name, sql in LAYER_COUNTS
)


# Streams: their final results over the whole input -------------------------------------

STREAM_ROW_LEVEL_FLAGS = _with(
    ENRICHED_CTE, "\nUNION ALL\n".join([UNUSUAL_AMOUNT_BODY, WATCHLIST_BODY, PATTERN_ANOMALY_BODY]))
STREAM_CHANNEL_TOTALS = _with(SILVER_TRANSACTIONS_CTE, f"""
SELECT channel, count(transaction_id) AS transactions, {_money_sum()} AS amount
FROM silver_transactions GROUP BY channel""")
STREAM_VELOCITY_WINDOW = _with(SILVER_TRANSACTIONS_CTE + """,
windowed AS (
  SELECT transaction_id, count(*) OVER (
           PARTITION BY customer_id_trans ORDER BY "timestamp"
           RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS n
  FROM silver_transactions WHERE "timestamp" IS NOT NULL AND customer_id_trans IS NOT NULL
)""", VELOCITY_WINDOWED_BODY)
STREAM_LATE_ARRIVAL_ALERTS = f"""
SELECT transaction_id, customer_id_trans, source_file, landed_at, event AS event_time,
       (epoch_us(CAST(landed_at AS TIMESTAMP)) - epoch_us(event)) / 3600000000.0 AS delay_hours
FROM (SELECT *, {_TS.format(c='"timestamp"')} AS event FROM raw_transactions)
WHERE event IS NOT NULL
  AND (epoch_us(CAST(landed_at AS TIMESTAMP)) - epoch_us(event)) / 3600000000.0 > 24"""
RUNNING_ROW_COUNT_STREAM = """
SELECT count(*) AS count FROM (
  SELECT DISTINCT transaction_id, customer_id_trans, branch_id_trans, channel, transaction_type,
         amount, currency, "timestamp", status FROM raw_transactions)"""


CURRENCY_NORMALIZED_REVENUE = _with(ENRICHED_CTE + """,
rates AS (
  SELECT upper(trim(currency)) AS code, rate_date, usd_per_unit,
         row_number() OVER (PARTITION BY upper(trim(currency)), rate_date ORDER BY published_at DESC, rate_id DESC) AS rn
  FROM exchange_rates WHERE usd_per_unit > 0 AND NOT isnan(usd_per_unit) AND NOT isinf(usd_per_unit)
),
priced AS (
  SELECT e.branch_id_trans, e.branch_name, e.channel, e.amount,
         CASE WHEN upper(trim(e.currency)) = 'USD' THEN 1.0 ELSE r.usd_per_unit END AS rate
  FROM enriched e ASOF LEFT JOIN (SELECT * FROM rates WHERE rn = 1) r
    ON upper(trim(e.currency)) = r.code AND CAST(e."timestamp" AS DATE) >= r.rate_date
  WHERE e.amount IS NOT NULL AND NOT isnan(e.amount)
)""", """
SELECT k.branch_id_trans, k.branch_name, k.channel, sum(p.amount * p.rate) AS revenue_usd,
       count(p.rate) AS converted_rows, count(p.amount) - count(p.rate) AS unconverted_rows
FROM (SELECT DISTINCT branch_id_trans, branch_name, channel FROM enriched) k
LEFT JOIN priced p ON k.branch_id_trans IS NOT DISTINCT FROM p.branch_id_trans
  AND k.branch_name IS NOT DISTINCT FROM p.branch_name AND k.channel IS NOT DISTINCT FROM p.channel
GROUP BY k.branch_id_trans, k.branch_name, k.channel""")

LANDING_FILE_RECONCILIATION = _with(SILVER_CUSTOMERS_CTE + "," + SILVER_BRANCHES_CTE + f""",
delivered AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id, customer_id_trans, branch_id_trans, channel, transaction_type, amount, currency,
                 "timestamp", status ORDER BY landed_at, source_file) AS rn
  FROM raw_transactions
),
fates AS (
  SELECT source_file, {_MONEY.format(c="amount")} AS amount,
         CASE WHEN rn > 1 THEN 'repeated'
              WHEN customer_id_trans IN (SELECT customer_id FROM silver_customers) IS TRUE
                   AND branch_id_trans IN (SELECT branch_id FROM silver_branches) IS TRUE THEN 'joined'
              ELSE 'dropped' END AS fate
  FROM delivered
)""", """
SELECT source_file, count(*) AS delivered_rows, count(*) FILTER (fate = 'repeated') AS repeated_rows,
       count(*) FILTER (fate = 'dropped') AS dropped_rows, count(*) FILTER (fate = 'joined') AS joined_rows,
       CAST(sum(amount) FILTER (fate = 'joined') AS DOUBLE) AS joined_amount
FROM fates GROUP BY source_file""")

_BAND = ("CASE WHEN coalesce({c}, 0) < 300 THEN 'very poor' WHEN {c} < 600 THEN 'poor' WHEN {c} < 700 THEN 'fair' "
         "WHEN {c} < 800 THEN 'good' ELSE 'excellent' END")
CREDIT_BAND_MIGRATION = _with(SILVER_TRANSACTIONS_CTE + f""",
history AS ({CUSTOMER_VERSION_HISTORY}),
numbered AS (SELECT *, row_number() OVER () AS n FROM silver_transactions WHERE "timestamp" IS NOT NULL),
placed AS (
  SELECT t.n, t.customer_id_trans, t.amount,
         coalesce(arg_max({_BAND.format(c="h.credit_score")}, h.version) FILTER (h.valid_from <= t."timestamp"), 'none') AS band_then,
         max({_BAND.format(c="h.credit_score")}) FILTER (h.is_current) AS band_now
  FROM numbered t JOIN history h ON t.customer_id_trans = h.customer_id
  GROUP BY t.n, t.customer_id_trans, t.amount
)""", f"""
SELECT band_then, band_now, count(*) AS transactions, count(DISTINCT customer_id_trans) AS customers,
       {_money_sum()} AS amount
FROM placed GROUP BY band_then, band_now""")

SEGMENT_MEMBERSHIP_HISTORY = f"""
WITH days AS (
  SELECT CAST(x AS DATE) AS d FROM generate_series(DATE '2023-02-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(x)
),
tx AS (
  SELECT customer_id_trans AS customer_id, {_MONEY.format(c="amount")} AS amount,
         {_TS.format(c='"timestamp"')} AS ts, CAST(min(landed_at) AS DATE) AS landed
  FROM raw_transactions
  GROUP BY transaction_id, customer_id_trans, branch_id_trans, channel, transaction_type, amount, currency, "timestamp", status
),
activity AS (
  SELECT d, customer_id, sum(amount) AS total, max(ts) AS latest FROM days JOIN tx ON landed < d GROUP BY d, customer_id
),
people AS (
  SELECT d, customer_id, coalesce(credit_score, 0) AS score, {_DATE.format(c="join_date")} AS joined
  FROM days JOIN raw_customers ON CAST(landed_at AS DATE) < d
),
members AS (
  SELECT d, customer_id, 'High_Value' AS segment_name FROM activity WHERE total > 10000
  UNION SELECT d, customer_id, 'Inactive' FROM activity WHERE latest < d - INTERVAL 3 MONTH
  UNION SELECT d, customer_id, 'New_User' FROM people WHERE joined >= d - INTERVAL 1 MONTH
  UNION SELECT d, customer_id, 'Credit_Risk' FROM people WHERE score < 600
  UNION SELECT d, customer_id, 'Loyal' FROM people WHERE joined < d - INTERVAL 1825 DAY
),
runs AS (
  SELECT *, 12 * year(d) + month(d) - row_number() OVER (PARTITION BY customer_id, segment_name ORDER BY d) AS run
  FROM members
)
SELECT customer_id, segment_name, min(d) AS valid_from,
       CASE WHEN max(d) < DATE '2026-07-01' THEN CAST(max(d) + INTERVAL 1 MONTH AS DATE) END AS valid_to
FROM runs GROUP BY customer_id, segment_name, run"""

FRAUD_FLAG_RECONCILIATION = """
WITH t AS (
  SELECT transaction_id, customer_id_trans, branch_id_trans, transaction_type, amount, min(landed_at) AS landed
  FROM raw_transactions
  GROUP BY transaction_id, customer_id_trans, branch_id_trans, channel, transaction_type, amount, currency,
           "timestamp", status
), c AS (
  SELECT customer_id, coalesce(name, 'Unknown') AS name, min(landed_at) AS landed FROM raw_customers
  GROUP BY customer_id, raw_customers.name, email, phone, address, credit_score, join_date, last_update
), b AS (
  SELECT coalesce(branch_id, 'Unknown') AS branch_id, min(landed_at) AS landed FROM raw_branches
  GROUP BY raw_branches.branch_id, name, location, timezone
), e AS (
  SELECT t.*, c.name, greatest(c.landed, b.landed) <= t.landed AS in_time
  FROM t JOIN c ON t.customer_id_trans = c.customer_id JOIN b ON t.branch_id_trans = b.branch_id
), flags AS (
  SELECT transaction_id, 'F1001' AS flag_id, in_time FROM e WHERE amount > 10000 AND NOT isnan(amount)
  UNION ALL SELECT transaction_id, 'F1004', in_time FROM e WHERE name IN (SELECT listed_name FROM watchlist)
  UNION ALL SELECT transaction_id, 'F1005', in_time FROM e WHERE transaction_type = 'suspicious'
)
SELECT transaction_id, flag_id, count(*) AS batch_rows, count(*) FILTER (in_time) AS stream_rows,
       'missing' AS difference
FROM flags GROUP BY transaction_id, flag_id HAVING count(*) > count(*) FILTER (in_time)"""

BY_JOB = {
    "fraud_flag_reconciliation": FRAUD_FLAG_RECONCILIATION,
    "landing_file_reconciliation": LANDING_FILE_RECONCILIATION,
    "credit_band_migration": CREDIT_BAND_MIGRATION,
    "segment_membership_history": SEGMENT_MEMBERSHIP_HISTORY,
    "customer_burst_sessions": CUSTOMER_BURST_SESSIONS,
    "refine_transactions_silver": REFINE_TRANSACTIONS_SILVER,
    "refine_customers_silver": REFINE_CUSTOMERS_SILVER,
    "refine_branches_silver": REFINE_BRANCHES_SILVER,
    "fill_transaction_nulls": FILL_TRANSACTION_NULLS,
    "build_enriched_transactions": BUILD_ENRICHED_TRANSACTIONS,
    "build_customer_segments": BUILD_CUSTOMER_SEGMENTS,
    "build_fraud_flags": BUILD_FRAUD_FLAGS,
    "build_comprehensive_metrics": BUILD_COMPREHENSIVE_METRICS,
    "segment_high_value": SEGMENT_HIGH_VALUE,
    "segment_inactive": SEGMENT_INACTIVE,
    "segment_new_user": SEGMENT_NEW_USER,
    "segment_credit_risk": SEGMENT_CREDIT_RISK,
    "segment_loyal": SEGMENT_LOYAL,
    "segment_membership_matrix": SEGMENT_MEMBERSHIP_MATRIX,
    "flag_unusual_amount": FLAG_UNUSUAL_AMOUNT,
    "flag_pattern_anomaly": FLAG_PATTERN_ANOMALY,
    "flag_watchlist": FLAG_WATCHLIST,
    "flag_new_geolocation": FLAG_NEW_GEOLOCATION,
    "flag_velocity_lifetime": FLAG_VELOCITY_LIFETIME,
    "flag_velocity_windowed": FLAG_VELOCITY_WINDOWED,
    "fraud_case_queue": FRAUD_CASE_QUEUE,
    "customer_metrics": CUSTOMER_METRICS,
    "branch_metrics": BRANCH_METRICS,
    "channel_metrics": CHANNEL_METRICS,
    "customer_lifetime_totals": CUSTOMER_LIFETIME_TOTALS,
    "last_transaction_per_customer": LAST_TRANSACTION_PER_CUSTOMER,
    "branch_daily_revenue": BRANCH_DAILY_REVENUE,
    "channel_monthly_volume": CHANNEL_MONTHLY_VOLUME,
    "revenue_by_currency_status": REVENUE_BY_CURRENCY_STATUS,
    "orphan_transactions_report": ORPHAN_TRANSACTIONS_REPORT,
    "count_rows_around_dedupe": COUNT_ROWS_AROUND_DEDUPE,
    "quarantine_bad_transactions": QUARANTINE_BAD_TRANSACTIONS,
    "quarantine_bad_customers": QUARANTINE_BAD_CUSTOMERS,
    "data_quality_profile": DATA_QUALITY_PROFILE,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "merge_customer_latest": MERGE_CUSTOMER_LATEST,
    "merge_transactions_latest_status": MERGE_TRANSACTIONS_LATEST_STATUS,
    "customer_version_history": CUSTOMER_VERSION_HISTORY,
    "parse_addresses_trimmed": PARSE_ADDRESSES_TRIMMED,
    "enrich_with_latest_customer": ENRICH_WITH_LATEST_CUSTOMER,
    "customer_360": CUSTOMER_360,
    "high_risk_customers": HIGH_RISK_CUSTOMERS,
    "fraud_rule_precision": FRAUD_RULE_PRECISION,
}
