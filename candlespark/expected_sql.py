"""What each query returns, stated as DuckDB SQL over the loader's tables.

The tables are registered as views under their names (``products``,
``responses``, ``raw_candles``, ``candle_history``, ``ticks``). The SQL is a
plain statement of each rule, written for clarity, not speed; tests run it
next to the Spark job and compare the rows. Timestamps are returned as UTC
wall-clock ``TIMESTAMP`` values.

Queries with approximate answers, an open choice of rows, or JSON archives
(whose non-numeric literals DuckDB's JSON reader does not accept) have no
entry; tests check those against brute-force results or exact round trips.
"""

from __future__ import annotations


def _bad(x: str) -> str:
    return f"({x} IS NULL OR isnan({x}) OR isinf({x}))"


_ELEMENTS_BAD = " OR ".join(_bad(f"candle[{i}]") for i in range(1, 7))

# First failed validation rule of a raw candle (NULL when kept).
REASON = f"""CASE
    WHEN candle IS NULL THEN 'malformed'
    WHEN len(candle) <> 6 THEN 'arity'
    WHEN {_ELEMENTS_BAD} OR candle[1] >= 253402300800 THEN 'malformed'
    WHEN candle[1] <= 0 THEN 'timestamp'
    WHEN candle[2] <= 0 OR candle[3] <= 0 OR candle[4] <= 0 OR candle[5] <= 0 THEN 'price'
    WHEN candle[6] < 0 THEN 'volume'
    WHEN candle[3] < candle[2] THEN 'range'
END"""

# Raw times a fetch always lets through, so validation counts them.
LET_THROUGH = "(candle[1] IS NULL OR isnan(candle[1]) OR isinf(candle[1]) OR candle[1] <= 0)"

# Candle-table columns of a kept raw candle [time, low, high, open, close, volume].
CLEAN_COLUMNS = """product,
    CAST(trunc(candle[1]) AS BIGINT) AS timestamp,
    make_timestamp(CAST(round(candle[1] * 1000000) AS BIGINT)) AS datetime,
    candle[4] AS open, candle[3] AS high, candle[2] AS low, candle[5] AS close, candle[6] AS volume,
    printf('%.2f', (candle[3] + candle[2] + candle[4] + candle[5]) / 4)::DOUBLE + 0.0 AS avg_price,
    printf('%.2f', candle[5] - candle[4])::DOUBLE + 0.0 AS price_change,
    printf('%.4f', CASE WHEN candle[4] <> 0 THEN (candle[5] - candle[4]) / candle[4] * 100 ELSE 0 END)::DOUBLE
        + 0.0 AS price_change_pct"""

CANDLE_COLS = (
    "product, timestamp, datetime, open, high, low, close, volume, avg_price, price_change, price_change_pct"
)

STORED = """stored AS (
    SELECT product, timestamp, timezone('UTC', datetime) AS datetime, open, high, low, close, volume,
           avg_price, price_change, price_change_pct
    FROM candle_history)"""


def _latest(fetched: str) -> str:
    """CTEs ``fetched``, ``clean`` and ``latest`` (last version per key) over a fetch."""
    return f"""fetched AS ({fetched}),
clean AS (
    SELECT {CLEAN_COLUMNS}, fetched_at, response_id, seq
    FROM (SELECT f.*, resp.fetched_at FROM fetched f LEFT JOIN responses resp ON resp.response_id = f.response_id)
    WHERE {REASON} IS NULL),
latest AS (
    SELECT {CANDLE_COLS} FROM (
        SELECT *, row_number() OVER (PARTITION BY product, timestamp
                                     ORDER BY fetched_at DESC NULLS LAST, response_id DESC, seq DESC) AS rn
        FROM clean) WHERE rn = 1)"""


_RUN_PRODUCTS_FETCH = "SELECT r.* FROM raw_candles r WHERE r.product IN (SELECT product FROM products)"

_MERGE = f"""SELECT {CANDLE_COLS} FROM latest
UNION ALL
SELECT {CANDLE_COLS} FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.product = s.product AND l.timestamp = s.timestamp)"""


def _load(window: str) -> str:
    fetched = f"""SELECT r.* FROM raw_candles r
    LEFT JOIN (SELECT product, max(timestamp) AS last_ts FROM candle_history GROUP BY product) rp
           ON rp.product = r.product
    WHERE r.product IN (SELECT product FROM products) AND ({window} OR {LET_THROUGH})"""
    return f"WITH {STORED},\n{_latest(fetched)}\n{_MERGE}"


INCREMENTAL_WINDOW = "rp.last_ts IS NULL OR candle[1] >= rp.last_ts + 1"

INCREMENTAL_LOAD_SQL = _load(INCREMENTAL_WINDOW)
FULL_REFRESH_LOAD_SQL = _load("TRUE")
# The backfill week: 2025-03-25T00:00:00Z through 2025-03-31T23:59:59Z.
RANGE_BACKFILL_SQL = _load("candle[1] BETWEEN 1742860800 AND 1743465599")

UPSERT_CANDLES_SQL = f"WITH {STORED},\n{_latest('SELECT * FROM raw_candles')}\n{_MERGE}"

LATEST_PER_KEY_SQL = f"WITH {_latest('SELECT * FROM raw_candles')}\nSELECT * FROM latest"

RUN_STATS_SQL = f"""WITH fetched AS (
    SELECT r.*, {REASON} AS reason FROM raw_candles r
    LEFT JOIN (SELECT product, max(timestamp) AS last_ts FROM candle_history GROUP BY product) rp
           ON rp.product = r.product
    WHERE r.product IN (SELECT product FROM products) AND ({INCREMENTAL_WINDOW} OR {LET_THROUGH}))
SELECT count(*) AS fetched, count_if(reason IS NULL) AS transformed, count_if(reason IS NULL) AS loaded
FROM fetched"""

GAP_FILL_LOAD_SQL = f"""WITH {STORED},
{_latest(_RUN_PRODUCTS_FETCH)},
span AS (SELECT product, min(timestamp) AS lo, max(timestamp) AS hi FROM stored GROUP BY product),
filled AS (
    SELECT l.* FROM latest l JOIN span USING (product)
    WHERE l.timestamp % 3600 = 0 AND l.timestamp > span.lo AND l.timestamp < span.hi
      AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.product = l.product AND s.timestamp = l.timestamp))
SELECT {CANDLE_COLS} FROM stored UNION ALL SELECT {CANDLE_COLS} FROM filled"""

REPLACED_ROWS_SQL = f"""WITH {STORED},
{_latest('SELECT * FROM raw_candles')}
SELECT s.product, s.timestamp, s.close AS old_close, l.close AS new_close,
       s.volume AS old_volume, l.volume AS new_volume,
       (s.open <> l.open OR s.high <> l.high OR s.low <> l.low OR s.close <> l.close OR s.volume <> l.volume)
           AS changed
FROM stored s JOIN latest l ON s.product = l.product AND s.timestamp = l.timestamp"""

LATE_CORRECTIONS_SQL = f"""WITH {STORED},
{_latest('SELECT * FROM raw_candles')},
rp AS (SELECT product, max(timestamp) AS last_ts FROM stored GROUP BY product)
SELECT l.product, l.timestamp, s.product IS NOT NULL AS stored,
       COALESCE(s.open <> l.open OR s.high <> l.high OR s.low <> l.low OR s.close <> l.close
                OR s.volume <> l.volume, FALSE) AS differs,
       l.open, l.high, l.low, l.close, l.volume
FROM latest l JOIN rp ON rp.product = l.product AND l.timestamp <= rp.last_ts
LEFT JOIN stored s ON s.product = l.product AND s.timestamp = l.timestamp"""

VALIDATE_CANDLES_SQL = f"SELECT response_id, product, seq, {REASON} AS reason FROM raw_candles"

_COUNTS = """count(*) AS fetched, count_if(reason IS NULL) AS kept,
    count_if(reason = 'malformed') AS malformed, count_if(reason = 'arity') AS arity,
    count_if(reason = 'timestamp') AS timestamp, count_if(reason = 'price') AS price,
    count_if(reason = 'volume') AS volume, count_if(reason = 'range') AS range"""

REJECT_COUNTS_SQL = f"""SELECT product, {_COUNTS}
FROM (SELECT product, {REASON} AS reason FROM raw_candles) GROUP BY product"""

REJECT_QUARANTINE_SQL = f"""SELECT response_id, product, seq, candle, reason
FROM (SELECT *, {REASON} AS reason FROM raw_candles) WHERE reason IS NOT NULL"""

DECODE_RAW_CANDLES_SQL = """SELECT response_id, product, seq, CAST(len(candle) AS INTEGER) AS n_elements,
       candle[1] AS time, candle[2] AS low, candle[3] AS high, candle[4] AS open,
       candle[5] AS close, candle[6] AS volume
FROM raw_candles"""

CLEAN_BATCH_SQL = f"""SELECT response_id, seq, {CLEAN_COLUMNS}
FROM raw_candles WHERE {REASON} IS NULL"""

DUPLICATE_KEYS_SQL = f"""WITH clean AS (SELECT response_id, {CLEAN_COLUMNS} FROM raw_candles WHERE {REASON} IS NULL)
SELECT product, timestamp, count(*) AS copies,
       count(DISTINCT [open, high, low, close, volume]) AS versions,
       count(DISTINCT response_id) AS responses
FROM clean GROUP BY product, timestamp HAVING count(*) > 1"""

RAW_ARCHIVE_WRITE_SQL = "SELECT response_id, product, seq, candle FROM raw_candles"

RANGED_SOURCE_READ_SQL = """SELECT response_id, product, seq, candle FROM raw_candles
WHERE product IN (SELECT product FROM products)"""

# -- bars from ticks ----------------------------------------------------------

_TRADES = """trades AS (
    SELECT DISTINCT trade_id, product, epoch_us(ts) AS us, price, size
    FROM ticks WHERE price IS NOT NULL AND size IS NOT NULL)"""


def _bars(g: int, extra: str = "") -> str:
    return f"""SELECT {extra}product, (us // {g * 1_000_000}) * {g} AS timestamp,
       arg_min(price, {{'u': us, 'i': trade_id}}) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, {{'u': us, 'i': trade_id}}) AS close, sum(size) AS volume, count(*) AS trades
FROM trades GROUP BY product, (us // {g * 1_000_000}) * {g}"""


OHLCV_BARS_SQL = f"WITH {_TRADES}\n{_bars(3600)}"

MULTI_GRANULARITY_BARS_SQL = f"WITH {_TRADES}\n" + "\nUNION ALL\n".join(
    _bars(g, f"CAST({g} AS INTEGER) AS granularity, ") for g in (60, 300, 900, 3600, 86400)
)

_TICK_CANDLES = f"""WITH {_TRADES},
bars AS ({_bars(3600)}),
raw AS (SELECT product, [CAST(timestamp AS DOUBLE), low, high, open, close, volume] AS candle FROM bars),
candles AS (SELECT {CLEAN_COLUMNS} FROM raw WHERE {REASON} IS NULL)"""

TICK_CANDLE_LOAD_SQL = f"{_TICK_CANDLES}\nSELECT {CANDLE_COLS} FROM candles"

TICK_PRICE_TRENDS_SQL = f"""{_TICK_CANDLES}
SELECT product, datetime, price_change_pct,
       CAST(sum(CAST(price_change_pct AS DECIMAL(38, 4)))
            OVER (PARTITION BY product ORDER BY timestamp) AS DOUBLE) AS cumulative_change
FROM candles"""

TICK_QUALITY_SQL = """SELECT product, count(*) AS rows, count(DISTINCT trade_id) AS trades,
       count(*) - count(DISTINCT trade_id) AS redelivered,
       count_if(price IS NULL) AS null_price, count_if(size IS NULL) AS null_size,
       count_if(price = 0) AS zero_price,
       timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts
FROM ticks GROUP BY product"""

# -- reports over the stored table ----------------------------------------------

HOURLY_VOLUME_SQL = f"WITH {STORED}\nSELECT product, datetime, volume FROM stored ORDER BY product, datetime"

AVERAGE_PRICE_REPORT_SQL = f"WITH {STORED}\nSELECT product, datetime, avg_price FROM stored ORDER BY product, datetime"

PRICE_VOLATILITY_SQL = f"""WITH {STORED}
SELECT product, datetime, high, low, high - low AS spread, (high + low) / 2 AS mid_price,
       CASE WHEN (high + low) / 2 <> 0 THEN (high - low) / ((high + low) / 2) * 100 END AS spread_pct
FROM stored ORDER BY product, datetime"""

PRICE_CHANGE_TRENDS_SQL = f"""WITH {STORED}
SELECT product, datetime, price_change_pct,
       CAST(sum(CAST(price_change_pct AS DECIMAL(38, 4)))
            OVER (PARTITION BY product ORDER BY timestamp) AS DOUBLE) AS cumulative_change
FROM stored ORDER BY product, datetime"""

PRODUCT_COMPARISON_SQL = f"""WITH {STORED},
hours AS (SELECT DISTINCT datetime FROM stored),
names AS (SELECT DISTINCT product FROM stored)
SELECT h.datetime, n.product, s.volume AS value
FROM hours h CROSS JOIN names n
LEFT JOIN stored s ON s.datetime = h.datetime AND s.product = n.product"""

PRODUCT_SUMMARY_SQL = """SELECT product, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       count(*) AS candles, min(low) AS low, max(high) AS high, sum(volume) AS volume,
       arg_max(close, timestamp) AS last_close
FROM candle_history GROUP BY product"""

PRODUCT_COUNTS_SQL = "SELECT product, count(*) AS candles FROM candle_history GROUP BY product"

DISTINCT_PRODUCTS_SQL = "SELECT DISTINCT product FROM candle_history"

DAILY_CANDLES_SQL = """SELECT product, (timestamp // 86400) * 86400 AS day_start,
       arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, timestamp) AS close, sum(volume) AS volume, count(*) AS hours
FROM candle_history GROUP BY product, (timestamp // 86400) * 86400"""

MISSING_HOURS_SQL = """WITH span AS (SELECT product, min(timestamp) AS lo, max(timestamp) AS hi
              FROM candle_history GROUP BY product),
hours AS (SELECT product, unnest(range((lo // 3600 + 1) * 3600, hi, 3600)) AS timestamp FROM span)
SELECT h.product, h.timestamp FROM hours h
WHERE h.timestamp < (SELECT hi FROM span WHERE span.product = h.product)
  AND NOT EXISTS (SELECT 1 FROM candle_history c WHERE c.product = h.product AND c.timestamp = h.timestamp)"""

MOST_VOLATILE_HOURS_SQL = """WITH v AS (
    SELECT product, timestamp,
           CASE WHEN (high + low) / 2 <> 0 THEN (high - low) / ((high + low) / 2) * 100 END AS spread_pct
    FROM candle_history),
ranked AS (
    SELECT product, CAST(row_number() OVER (PARTITION BY product ORDER BY spread_pct DESC, timestamp) AS INTEGER)
               AS rank, timestamp, spread_pct
    FROM v WHERE spread_pct IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 10"""

CANDLE_SLICE_SQL = f"WITH {STORED}\nSELECT {CANDLE_COLS} FROM stored"

CANDLE_TABLE_OPEN_SQL = CANDLE_SLICE_SQL

CANDLE_TABLE_CHECK_SQL = """SELECT product, timestamp, 'duplicate_key' AS problem FROM candle_history
GROUP BY product, timestamp HAVING count(*) > 1
UNION ALL
SELECT product, timestamp, 'null' AS problem FROM candle_history
WHERE product IS NULL OR timestamp IS NULL OR datetime IS NULL OR open IS NULL OR high IS NULL OR low IS NULL
   OR close IS NULL OR volume IS NULL OR avg_price IS NULL OR price_change IS NULL OR price_change_pct IS NULL
UNION ALL
SELECT product, timestamp, 'datetime' FROM candle_history WHERE datetime <> to_timestamp(timestamp)
UNION ALL
SELECT product, timestamp, 'avg_price' FROM candle_history
WHERE avg_price <> printf('%.2f', (high + low + open + close) / 4)::DOUBLE
UNION ALL
SELECT product, timestamp, 'price_change' FROM candle_history
WHERE price_change <> printf('%.2f', close - open)::DOUBLE
UNION ALL
SELECT product, timestamp, 'price_change_pct' FROM candle_history
WHERE price_change_pct <> printf('%.4f', CASE WHEN open <> 0 THEN (close - open) / open * 100 ELSE 0 END)::DOUBLE"""

REPORT_SETS_SQL = """SELECT 'hourly_volume' AS report, count(*) AS rows FROM candle_history
UNION ALL SELECT 'average_price_report', count(*) FROM candle_history
UNION ALL SELECT 'price_volatility', count(*) FROM candle_history
UNION ALL SELECT 'price_change_trends', count(*) FROM candle_history"""

LOAD_AND_REPORT_SQL = f"""WITH final AS ({INCREMENTAL_LOAD_SQL})
SELECT 'hourly_volume' AS report, count(*) AS rows FROM final
UNION ALL SELECT 'average_price_report', count(*) FROM final
UNION ALL SELECT 'price_volatility', count(*) FROM final
UNION ALL SELECT 'price_change_trends', count(*) FROM final"""

# -- requests ---------------------------------------------------------------

RESUME_POINTS_SQL = """WITH last AS (SELECT product, max(timestamp) AS last_timestamp FROM candle_history GROUP BY product),
everyone AS (SELECT product FROM products UNION SELECT product FROM last)
SELECT e.product, l.last_timestamp, l.last_timestamp + 1 AS fetch_start,
       strftime(to_timestamp(l.last_timestamp + 1), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS fetch_start_iso
FROM everyone e LEFT JOIN last l USING (product)"""

# Slices of 300 hourly candles from each product's start through
# 2025-03-31T23:59:59Z; a product without stored rows starts at 2025-01-01T00:00:00Z.
FETCH_PLAN_SQL = """WITH starts AS (
    SELECT p.product, COALESCE(max(c.timestamp) + 1, 1735689600) AS s
    FROM (SELECT DISTINCT product FROM products) p LEFT JOIN candle_history c USING (product)
    GROUP BY p.product),
slices AS (SELECT product, s, unnest(range(0, (1743465599 - s) // 1080000 + 1)) AS k FROM starts WHERE s <= 1743465599)
SELECT product, CAST(k AS INTEGER) AS slice_no, s + k * 1080000 AS slice_start,
       least(s + (k + 1) * 1080000 - 1, 1743465599) AS slice_end
FROM slices"""

RESPONSE_ERRORS_SQL = """SELECT f.response_id, f.product, timezone('UTC', f.fetched_at) AS fetched_at, f.http_status,
       EXISTS (SELECT 1 FROM responses s
               WHERE s.product = f.product AND s.http_status = 200 AND s.fetched_at > f.fetched_at
                 AND s.requested_start <= f.requested_start AND s.requested_end >= f.requested_end) AS retried
FROM responses f WHERE f.http_status <> 200"""

CATALOG_COVERAGE_SQL = """SELECT p.product, p.status, count(c.timestamp) AS candles,
       min(c.timestamp) AS first_timestamp, max(c.timestamp) AS last_timestamp,
       COALESCE(count_if(p.listed_at IS NOT NULL AND c.timestamp < epoch(p.listed_at)), 0) AS before_listing,
       COALESCE(count_if(p.delisted_at IS NOT NULL AND c.timestamp >= epoch(p.delisted_at)), 0) AS after_delisting
FROM products p LEFT JOIN candle_history c ON c.product = p.product
GROUP BY p.product, p.status"""

TICK_CANDLE_DRIFT_SQL = f"""{_TICK_CANDLES}
SELECT s.product, s.timestamp, s.close AS stored_close, r.close AS rebuilt_close, s.close - r.close AS close_diff,
       s.high - r.high AS high_diff, s.low - r.low AS low_diff,
       s.volume AS stored_volume, r.volume AS rebuilt_volume, s.volume - r.volume AS volume_diff
FROM candle_history s JOIN candles r ON r.product = s.product AND r.timestamp = s.timestamp"""

# Per product, hours whose volume is at least five times the median of the
# previous 24 hours' volumes, judged with at least 12 such hours and a median
# above zero.
VOLUME_OUTLIERS_SQL = """WITH w AS (
    SELECT product, timestamp, volume,
           median(volume) OVER win AS median_volume, count(volume) OVER win AS prior_hours
    FROM candle_history WHERE product IS NOT NULL AND timestamp IS NOT NULL
    WINDOW win AS (PARTITION BY product ORDER BY timestamp RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING))
SELECT product, timestamp, volume, median_volume, CAST(prior_hours AS INTEGER) AS prior_hours,
       volume / median_volume AS ratio
FROM w WHERE prior_hours >= 12 AND median_volume > 0 AND volume >= 5.0 * median_volume"""

# The fetch plan of FETCH_PLAN_SQL, each product's range also cut to its
# listing window: from the hour holding listed_at to one second before
# delisted_at.
LISTING_FETCH_PLAN_SQL = """WITH listing AS (
    SELECT product, max(floor(epoch(listed_at)))::BIGINT AS listed, min(floor(epoch(delisted_at)))::BIGINT AS delisted
    FROM products GROUP BY product),
last AS (SELECT product, max(timestamp) AS last_ts FROM candle_history GROUP BY product),
bounds AS (
    SELECT l.product, COALESCE(t.last_ts + 1, 1735689600) AS s0, l.listed, l.delisted
    FROM listing l LEFT JOIN last t ON t.product = l.product),
starts AS (
    SELECT product, greatest(s0, COALESCE((listed // 3600) * 3600, s0)) AS s,
           least(1743465599, COALESCE(delisted - 1, 1743465599)) AS e
    FROM bounds),
slices AS (SELECT product, s, e, unnest(range(0, (e - s) // 1080000 + 1)) AS k FROM starts WHERE s <= e)
SELECT product, CAST(k AS INTEGER) AS slice_no, s + k * 1080000 AS slice_start,
       least(s + (k + 1) * 1080000 - 1, e) AS slice_end
FROM slices"""

# Catalog rows whose cleaned display name is missing or differs from
# BASE/QUOTE, or whose id differs from BASE-QUOTE; one row per problem.
CATALOG_DISPLAY_NAMES_SQL = """WITH c AS (
    SELECT product, display_name, nullif(upper(trim(display_name)), '') AS cleaned_name,
           concat_ws('/', upper(trim(base_currency)), upper(trim(quote_currency))) AS expected_name,
           concat_ws('-', upper(trim(base_currency)), upper(trim(quote_currency))) AS expected_id
    FROM products)
SELECT product, display_name, cleaned_name, expected_name, 'missing_name' AS problem FROM c WHERE cleaned_name IS NULL
UNION ALL
SELECT product, display_name, cleaned_name, expected_name, 'name_mismatch' FROM c
WHERE cleaned_name IS NOT NULL AND cleaned_name <> expected_name
UNION ALL
SELECT product, display_name, cleaned_name, expected_name, 'id_mismatch' FROM c
WHERE product IS NULL OR product <> expected_id"""

# Per product and stored hour: the return over the close one hour earlier and
# the sample standard deviation of the returns of the last 24 hours.
ROLLING_RETURN_VOLATILITY_SQL = """WITH c AS (
    SELECT DISTINCT product, timestamp, datetime, close FROM candle_history
    WHERE product IS NOT NULL AND timestamp IS NOT NULL),
r AS (
    SELECT c.product, c.timestamp, c.datetime, c.close,
           CASE WHEN p.close <> 0 THEN c.close / p.close - 1 END AS hourly_return
    FROM c LEFT JOIN c AS p ON p.product = c.product AND p.timestamp = c.timestamp - 3600)
SELECT product, timestamp, datetime, close, hourly_return,
       stddev_samp(hourly_return) OVER win AS volatility,
       CAST(count(hourly_return) OVER win AS INTEGER) AS returns
FROM r
WINDOW win AS (PARTITION BY product ORDER BY timestamp RANGE BETWEEN 82800 PRECEDING AND CURRENT ROW)"""

# Each version of a candle, the stored one first, with the period in which it
# was the latest known; versions that repeat the values before them are left out.
CANDLE_REVISION_HISTORY_SQL = f"""WITH {_latest('SELECT * FROM raw_candles')},
versions AS (
    SELECT product, timestamp, NULL::TIMESTAMP AS known, 0 AS received, NULL AS response_id, NULL AS seq,
           open, high, low, close, volume FROM candle_history
    UNION ALL
    SELECT product, timestamp, timezone('UTC', fetched_at), 1, response_id, seq, open, high, low, close, volume FROM clean),
counted AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY product, timestamp, known
                               ORDER BY received DESC, response_id DESC, seq DESC) = 1),
compared AS (
    SELECT *, lag(received) OVER w IS NOT NULL AND lag(open) OVER w = open AND lag(high) OVER w = high
              AND lag(low) OVER w = low AND lag(close) OVER w = close AND lag(volume) OVER w = volume AS same
    FROM counted WINDOW w AS (PARTITION BY product, timestamp ORDER BY known NULLS FIRST))
SELECT product, timestamp, CAST(row_number() OVER w AS INTEGER) AS revision, known AS valid_from,
       lead(known) OVER w AS valid_to, open, high, low, close, volume
FROM compared WHERE NOT same WINDOW w AS (PARTITION BY product, timestamp ORDER BY known NULLS FIRST)"""

# Daily candles of the table after all raw candles were merged, and whether the
# merge added an hour to the day or changed the values of one.
DAILY_TABLE_REFRESH_SQL = f"""WITH {STORED},
{_latest('SELECT * FROM raw_candles')},
merged AS ({_MERGE}),
changed AS (
    SELECT DISTINCT l.product, l.timestamp // 86400 * 86400 AS day_start
    FROM latest l LEFT JOIN stored s ON s.product = l.product AND s.timestamp = l.timestamp
    WHERE s.product IS NULL OR s.open <> l.open OR s.high <> l.high OR s.low <> l.low OR s.close <> l.close
       OR s.volume <> l.volume)
SELECT m.product, timestamp // 86400 * 86400 AS day_start, arg_min(open, timestamp) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, timestamp) AS close, sum(volume) AS volume, count(*) AS hours,
       bool_or(c.product IS NOT NULL) AS refreshed
FROM merged m LEFT JOIN changed c ON c.product = m.product AND c.day_start = timestamp // 86400 * 86400
GROUP BY m.product, timestamp // 86400 * 86400"""

# Per product: what was fetched and rejected, and what is stored, missing or suspicious.
DATA_QUALITY_SQL = f"""WITH span AS (
    SELECT product, min(timestamp) AS lo, max(timestamp) AS hi FROM candle_history GROUP BY product),
hours AS (SELECT product, lo, hi, unnest(range(lo // 3600 * 3600, hi, 3600)) AS h FROM span),
missing AS (
    SELECT product, h, h // 3600 - row_number() OVER (PARTITION BY product ORDER BY h) AS run
    FROM hours WHERE h > lo AND NOT EXISTS (
        SELECT 1 FROM candle_history c WHERE c.product = hours.product AND c.timestamp = h)),
runs AS (SELECT product, run, count(*) AS n FROM missing GROUP BY product, run),
gaps AS (SELECT product, sum(n)::BIGINT AS missing, max(n) AS longest_gap FROM runs GROUP BY product),
fetched AS (SELECT product, count(*) AS fetched, count({REASON}) AS rejected FROM raw_candles GROUP BY product),
stored AS (
    SELECT product, count(*) AS stored, count_if(timestamp % 3600 <> 0) AS off_hour,
           count_if(open < low OR open > high OR close < low OR close > high) AS outside_range,
           count_if(volume = 0) AS zero_volume, max(timestamp) AS last
    FROM candle_history GROUP BY product),
names AS (
    SELECT product FROM products UNION SELECT product FROM raw_candles UNION SELECT product FROM candle_history)
SELECT product, product IN (SELECT product FROM products) AS in_catalog,
       coalesce(fetched, 0) AS fetched, coalesce(rejected, 0) AS rejected, coalesce(stored, 0) AS stored,
       coalesce(missing, 0) AS missing, coalesce(longest_gap, 0) AS longest_gap, coalesce(off_hour, 0) AS off_hour,
       coalesce(outside_range, 0) AS outside_range, coalesce(zero_volume, 0) AS zero_volume,
       ((SELECT max(timestamp) FROM candle_history) - last) // 3600 AS hours_behind
FROM names LEFT JOIN fetched USING (product) LEFT JOIN stored USING (product) LEFT JOIN gaps USING (product)"""

# Per product: how its hourly returns move with the mean return of all products.
MARKET_COMOVEMENT_SQL = """WITH r AS (
    SELECT c.product, c.timestamp, c.close / p.close - 1 AS own
    FROM candle_history c JOIN candle_history p ON p.product = c.product AND p.timestamp = c.timestamp - 3600
    WHERE p.close <> 0),
m AS (SELECT timestamp, avg(own) AS market FROM r GROUP BY timestamp)
SELECT product, count(*) AS hours,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation,
       CASE WHEN min(market) < max(market) THEN covar_pop(own, market) / var_pop(market) END AS beta
FROM r JOIN m USING (timestamp) GROUP BY product"""

# Per product, weekday (1 is Monday) and hour of day in UTC: the means of its candles.
TRADING_HOUR_PATTERNS_SQL = """SELECT product, CAST((timestamp // 86400 + 3) % 7 + 1 AS INTEGER) AS weekday,
       CAST(timestamp % 86400 // 3600 AS INTEGER) AS hour, count(*) AS candles, avg(volume) AS avg_volume,
       avg(CASE WHEN high + low <> 0 THEN (high - low) / ((high + low) / 2) * 100 END) AS avg_spread_pct,
       sum(CAST(price_change_pct AS DECIMAL(30, 4)))::DOUBLE / count(*) AS avg_change_pct
FROM candle_history GROUP BY ALL"""

EXPECTED_SQL = {
    "candle_revision_history": CANDLE_REVISION_HISTORY_SQL,
    "daily_table_refresh": DAILY_TABLE_REFRESH_SQL,
    "data_quality_report": DATA_QUALITY_SQL,
    "market_comovement": MARKET_COMOVEMENT_SQL,
    "trading_hour_patterns": TRADING_HOUR_PATTERNS_SQL,
    "rolling_return_volatility": ROLLING_RETURN_VOLATILITY_SQL,
    "volume_outliers": VOLUME_OUTLIERS_SQL,
    "listing_fetch_plan": LISTING_FETCH_PLAN_SQL,
    "catalog_display_names": CATALOG_DISPLAY_NAMES_SQL,
    "catalog_coverage": CATALOG_COVERAGE_SQL,
    "tick_candle_drift": TICK_CANDLE_DRIFT_SQL,
    "ohlcv_bars": OHLCV_BARS_SQL,
    "multi_granularity_bars": MULTI_GRANULARITY_BARS_SQL,
    "daily_candles": DAILY_CANDLES_SQL,
    "tick_price_trends": TICK_PRICE_TRENDS_SQL,
    "tick_quality": TICK_QUALITY_SQL,
    "most_volatile_hours": MOST_VOLATILE_HOURS_SQL,
    "streaming_candle_load": UPSERT_CANDLES_SQL,
    "streaming_tick_bars": OHLCV_BARS_SQL,
    "streaming_reject_counts": REJECT_COUNTS_SQL,
    "validate_candles": VALIDATE_CANDLES_SQL,
    "reject_counts": REJECT_COUNTS_SQL,
    "reject_quarantine": REJECT_QUARANTINE_SQL,
    "clean_batch": CLEAN_BATCH_SQL,
    "latest_per_key": LATEST_PER_KEY_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "upsert_candles": UPSERT_CANDLES_SQL,
    "replaced_rows": REPLACED_ROWS_SQL,
    "late_corrections": LATE_CORRECTIONS_SQL,
    "run_stats": RUN_STATS_SQL,
    "incremental_load": INCREMENTAL_LOAD_SQL,
    "full_refresh_load": FULL_REFRESH_LOAD_SQL,
    "range_backfill": RANGE_BACKFILL_SQL,
    "load_and_report": LOAD_AND_REPORT_SQL,
    "report_sets": REPORT_SETS_SQL,
    "tick_candle_load": TICK_CANDLE_LOAD_SQL,
    "sliced_catch_up": INCREMENTAL_LOAD_SQL,
    "interrupted_load_recovery": INCREMENTAL_LOAD_SQL,
    "raw_archive_write": RAW_ARCHIVE_WRITE_SQL,
    "gap_fill_load": GAP_FILL_LOAD_SQL,
    "hourly_volume": HOURLY_VOLUME_SQL,
    "average_price_report": AVERAGE_PRICE_REPORT_SQL,
    "price_volatility": PRICE_VOLATILITY_SQL,
    "price_change_trends": PRICE_CHANGE_TRENDS_SQL,
    "product_comparison": PRODUCT_COMPARISON_SQL,
    "product_summary": PRODUCT_SUMMARY_SQL,
    "product_counts": PRODUCT_COUNTS_SQL,
    "distinct_products": DISTINCT_PRODUCTS_SQL,
    "missing_hours": MISSING_HOURS_SQL,
    "candle_slice": CANDLE_SLICE_SQL,
    "ranged_source_read": RANGED_SOURCE_READ_SQL,
    "fetch_plan": FETCH_PLAN_SQL,
    "resume_points": RESUME_POINTS_SQL,
    "response_errors": RESPONSE_ERRORS_SQL,
    "decode_raw_candles": DECODE_RAW_CANDLES_SQL,
    "candle_table_open": CANDLE_TABLE_OPEN_SQL,
    "candle_table_check": CANDLE_TABLE_CHECK_SQL,
}
