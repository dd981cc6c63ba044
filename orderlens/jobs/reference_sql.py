"""Reference SQL, in DuckDB's dialect, stating what several jobs return.

Each constant is a complete query over the raw tables registered as views under their own names.
The tests run them next to the Spark jobs and compare the rows. They state results, not plans:
they are written for clarity over a single machine's worth of data.

Exactness conventions shared with the Spark jobs: money is summed as DECIMAL(20,2) and turned into
DOUBLE; coordinates are averaged as the DOUBLE of an exact DECIMAL(38,20) sum divided by the count.
Doubles enter decimals through their shortest text form, as Spark's cast does.
"""

TZ = "America/Sao_Paulo"

# A local time text parsed only in the exact layout 'yyyy-MM-dd HH:mm:ss'.
_PARSE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
          "[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN TRY_CAST({c} AS TIMESTAMP) END")


def _parse(c: str) -> str:
    return _PARSE.format(c=c)


def _to_utc(c: str) -> str:
    """UTC wall time of a local time, null in a daylight-saving gap or overlap."""
    before = (f"(timezone('UTC', timezone('{TZ}', {c} - INTERVAL 1 DAY)) + INTERVAL 1 DAY)")
    after = (f"(timezone('UTC', timezone('{TZ}', {c} + INTERVAL 1 DAY)) - INTERVAL 1 DAY)")
    back_b = f"timezone('{TZ}', timezone('UTC', {before}))"
    back_a = f"timezone('{TZ}', timezone('UTC', {after}))"
    return (f"CASE WHEN {back_b} = {c} AND {back_a} = {c} AND {before} <> {after} THEN NULL "
            f"WHEN {back_b} = {c} THEN {before} WHEN {back_a} = {c} THEN {after} END")


def _money(c: str) -> str:
    return f"CAST(CAST(CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS VARCHAR) AS DECIMAL(20,2))"


def _degrees_mean(c: str) -> str:
    return (f"CAST(CAST(SUM(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,20))) AS VARCHAR) AS DOUBLE)"
            f" / COUNT(*)")


def _normalize(c: str) -> str:
    return (f"regexp_replace(lower(strip_accents(replace(replace({c}, '´', ''''), chr(160), ' '))),"
            f" '^\\s+|\\s+$', '', 'g')")


def _cell(c: str) -> str:
    return f"((floor(4 * {c}) + 0.5) / 4)"


CLEAN_ORDERS_CTE = f"""
clean_orders AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp,
         order_delivered_customer_date, exported_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at,
             order_delivered_customer_date NULLS FIRST, order_purchase_timestamp NULLS FIRST,
             customer_id NULLS FIRST) AS rn
    FROM (SELECT order_id, customer_id, order_status,
                 {_parse('order_purchase_timestamp')} AS order_purchase_timestamp,
                 {_parse('order_delivered_customer_date')} AS order_delivered_customer_date,
                 exported_at
          FROM shop_orders)
    WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
      AND order_delivered_customer_date IS NOT NULL AND order_status = 'delivered')
  WHERE rn = 1)"""

CLEAN_ITEMS_CTE = """
clean_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price,
         freight_value, exported_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY exported_at,
             price NULLS FIRST, freight_value NULLS FIRST, product_id NULLS FIRST,
             seller_id NULLS FIRST, shipping_limit_date NULLS FIRST) AS rn
    FROM order_lines
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL
      AND seller_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price))
  WHERE rn = 1)"""

CLEAN_CUSTOMERS_CTE = """
clean_customers AS (
  SELECT * FROM shop_customers
  WHERE customer_id IS NOT NULL AND customer_zip_code_prefix IS NOT NULL)"""

CLEAN_GEO_CTE = f"""
clean_geo AS (
  SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
         coalesce({_normalize('geolocation_city')}, 'nan') AS geolocation_city,
         geolocation_state, exported_at
  FROM zip_points
  WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL
    AND geolocation_lng IS NOT NULL AND NOT isnan(geolocation_lat)
    AND NOT isnan(geolocation_lng) AND geolocation_lat BETWEEN -90 AND 90
    AND geolocation_lng BETWEEN -180 AND 180)"""

CENTROID_CTE = f"""
centroid AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix,
         {_degrees_mean('geolocation_lat')} AS latitude,
         {_degrees_mean('geolocation_lng')} AS longitude,
         COUNT(*) AS n_points
  FROM clean_geo GROUP BY 1)"""

TOTALS_CTE = f"""
joined AS (
  SELECT i.order_id, i.order_item_id, i.seller_id, i.price, i.freight_value, o.customer_id,
         o.order_purchase_timestamp, o.order_delivered_customer_date
  FROM clean_items i JOIN clean_orders o ON i.order_id = o.order_id),
totals AS (
  SELECT order_id, seller_id, customer_id, order_purchase_timestamp,
         order_delivered_customer_date,
         CAST(coalesce(SUM({_money('price')} + {_money('freight_value')}), 0) AS DOUBLE)
           AS total_order_value
  FROM joined WHERE customer_id IS NOT NULL
  GROUP BY order_id, seller_id, customer_id, order_purchase_timestamp,
           order_delivered_customer_date)"""

LOCATED_CTE = """
located AS (
  SELECT t.order_id, t.seller_id, t.order_purchase_timestamp, t.order_delivered_customer_date,
         t.total_order_value, g.latitude AS delivery_location_latitude,
         g.longitude AS delivery_location_longitude
  FROM totals t
  JOIN clean_customers c ON t.customer_id = c.customer_id
  JOIN centroid g ON c.customer_zip_code_prefix = g.zip_code_prefix
  WHERE g.latitude BETWEEN -90 AND 90 AND g.longitude BETWEEN -180 AND 180)"""

FACTS_CTE = f"""
facts AS (
  SELECT * , CAST(order_purchase_timestamp AS DATE) AS purchase_date,
         CAST(order_delivered_customer_date AS DATE) AS delivery_date
  FROM (
    SELECT order_id, seller_id, total_order_value, delivery_location_latitude,
           delivery_location_longitude,
           CAST(order_purchase_timestamp AS DATE) AS purchase_local_date,
           CAST(order_delivered_customer_date AS DATE) AS delivery_local_date,
           {_to_utc('order_purchase_timestamp')} AS order_purchase_timestamp,
           {_to_utc('order_delivered_customer_date')} AS order_delivered_customer_date
    FROM located)
  WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL)"""

QUOTES_CTE = """
quotes AS (
  SELECT quote_date, max(close) AS close FROM index_quotes
  WHERE ticker = '^GSPC' GROUP BY quote_date)"""

WEATHER_CTE = """
parsed AS (
  SELECT request_id, latitude, longitude, fetched_at,
         CAST(json_extract(body, '$.daily.time') AS VARCHAR[]) AS t,
         CAST(json_extract(body, '$.daily.temperature_2m_mean') AS DOUBLE[]) AS m,
         CAST(json_extract(body, '$.daily.precipitation_sum') AS DOUBLE[]) AS p
  FROM weather_responses
  WHERE http_status = 200 AND json_valid(body)
    AND json_type(body, '$.daily') = 'OBJECT'
    AND json_type(body, '$.daily.time') = 'ARRAY'
    AND json_type(body, '$.daily.temperature_2m_mean') = 'ARRAY'
    AND json_type(body, '$.daily.precipitation_sum') = 'ARRAY'),
usable AS (
  SELECT * FROM parsed WHERE len(t) = len(m) AND len(t) = len(p)),
unpacked AS (
  SELECT request_id, latitude, longitude, fetched_at,
         TRY_CAST(unnest(t) AS DATE) AS obs_date, unnest(m) AS mean_temp,
         unnest(p) AS precipitation
  FROM usable),
weather_daily AS (
  SELECT latitude, longitude, obs_date, mean_temp, precipitation, request_id FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude, obs_date
                                 ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM unpacked)
  WHERE rn = 1)"""

CALENDAR_CTE = """
quoted AS (SELECT quote_date, close FROM quotes WHERE close IS NOT NULL),
calendar AS (
  SELECT d.day AS calendar_date,
         CASE WHEN d.day - q.quote_date <= 90 THEN q.close END AS close,
         CASE WHEN d.day - q.quote_date <= 90 THEN q.quote_date END AS source_date
  FROM (SELECT CAST(unnest(generate_series(min(quote_date), max(quote_date) + 90,
                                           INTERVAL 1 DAY)) AS DATE) AS day
        FROM quotes) d
  ASOF LEFT JOIN quoted q ON d.day >= q.quote_date)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_BASE = (CLEAN_ORDERS_CTE, CLEAN_ITEMS_CTE, CLEAN_CUSTOMERS_CTE, CLEAN_GEO_CTE, CENTROID_CTE,
         TOTALS_CTE, LOCATED_CTE)

CLEAN_ORDERS = _with(CLEAN_ORDERS_CTE) + "\nSELECT * FROM clean_orders"
CLEAN_ORDER_ITEMS = _with(CLEAN_ITEMS_CTE) + "\nSELECT * FROM clean_items"
CLEAN_CUSTOMERS = _with(CLEAN_CUSTOMERS_CTE) + "\nSELECT * FROM clean_customers"
CLEAN_GEOLOCATIONS = _with(CLEAN_GEO_CTE) + "\nSELECT * FROM clean_geo"
ZIP_CENTROID = _with(CLEAN_GEO_CTE, CENTROID_CTE) + "\nSELECT * FROM centroid"
ORDER_SELLER_TOTAL = _with(CLEAN_ORDERS_CTE, CLEAN_ITEMS_CTE, TOTALS_CTE) + \
    "\nSELECT * FROM totals"
ORDER_SELLER_GEO = _with(*_BASE) + "\nSELECT * FROM located"

_ENRICHED_SELECT = """
SELECT f.order_id, f.seller_id, f.order_purchase_timestamp, f.order_delivered_customer_date,
       f.total_order_value, c.close AS market_sentiment_on_purchase_date,
       f.delivery_location_latitude, f.delivery_location_longitude,
       w.mean_temp AS delivery_date_mean_temp, w.precipitation AS delivery_date_precipitation_sum
FROM facts f
JOIN calendar c ON c.calendar_date = f.{purchase}
JOIN weather_daily w ON w.latitude = {cell_lat} AND w.longitude = {cell_lng}
                    AND w.obs_date = f.{delivery}
WHERE c.close IS NOT NULL AND w.mean_temp IS NOT NULL AND w.precipitation IS NOT NULL"""

SELLER_ORDER_CONTEXT = _with(*_BASE, FACTS_CTE, QUOTES_CTE, CALENDAR_CTE, WEATHER_CTE) + \
    _ENRICHED_SELECT.format(purchase="purchase_date", delivery="delivery_date",
                            cell_lat=_cell("f.delivery_location_latitude"),
                            cell_lng=_cell("f.delivery_location_longitude"))

SELLER_ORDER_CONTEXT_LOCAL_DAYS = _with(*_BASE, FACTS_CTE, QUOTES_CTE, CALENDAR_CTE,
                                        WEATHER_CTE) + \
    _ENRICHED_SELECT.format(purchase="purchase_local_date", delivery="delivery_local_date",
                            cell_lat=_cell("f.delivery_location_latitude"),
                            cell_lng=_cell("f.delivery_location_longitude"))

WEATHER_DAILY_TABLE = _with(WEATHER_CTE) + "\nSELECT * FROM weather_daily"

# --- operators and parts of the flagship -------------------------------------------------------

ITEM_TOTAL = _with(CLEAN_ITEMS_CTE) + f"""
SELECT order_id, order_item_id,
       CAST({_money('price')} + {_money('freight_value')} AS DOUBLE) AS item_total
FROM clean_items"""

JOIN_ITEMS_ORDERS = _with(CLEAN_ORDERS_CTE, CLEAN_ITEMS_CTE, TOTALS_CTE) + "\nSELECT * FROM joined"

JOIN_CUSTOMER_ZIP = _with(CLEAN_ORDERS_CTE, CLEAN_ITEMS_CTE, CLEAN_CUSTOMERS_CTE, TOTALS_CTE) + """
SELECT t.order_id, t.seller_id, t.customer_id, c.customer_zip_code_prefix
FROM totals t LEFT JOIN clean_customers c ON t.customer_id = c.customer_id"""

JOIN_ZIP_CENTROID = _with(*_BASE) + """
SELECT t.order_id, t.seller_id, t.customer_id, c.customer_zip_code_prefix, g.latitude,
       g.longitude
FROM totals t LEFT JOIN clean_customers c ON t.customer_id = c.customer_id
LEFT JOIN centroid g ON c.customer_zip_code_prefix = g.zip_code_prefix"""

LOCALIZE_TO_UTC = _with(CLEAN_ORDERS_CTE) + f"""
SELECT order_id, {_to_utc('order_purchase_timestamp')} AS purchase_utc,
       {_to_utc('order_delivered_customer_date')} AS delivered_utc
FROM clean_orders"""

UTC_DATE_KEY = f"""WITH u AS ({LOCALIZE_TO_UTC})
SELECT order_id, CAST(purchase_utc AS DATE) AS purchase_date,
       CAST(delivered_utc AS DATE) AS delivery_date
FROM u WHERE purchase_utc IS NOT NULL AND delivered_utc IS NOT NULL"""

DROP_MISSING_REQUIRED = """
SELECT * FROM order_lines
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL
  AND seller_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)"""

FILTER_DELIVERED = "SELECT * FROM shop_orders WHERE order_status = 'delivered'"

FILTER_VALID_COORDINATES = """
SELECT * FROM zip_points
WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
  AND NOT isnan(geolocation_lat) AND NOT isnan(geolocation_lng)
  AND geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180"""

PROJECT_RENAME = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat AS latitude,
       geolocation_lng AS longitude, geolocation_city AS city, geolocation_state AS state
FROM zip_points"""

DEDUP_KEEP_FIRST = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY exported_at,
        customer_unique_id NULLS FIRST, customer_zip_code_prefix NULLS FIRST,
        customer_city NULLS FIRST, customer_state NULLS FIRST) AS rn
      FROM shop_customers)
WHERE rn = 1"""

CLEAN_SELLERS = f"""
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY exported_at,
        seller_zip_code_prefix NULLS FIRST, seller_city NULLS FIRST,
        seller_state NULLS FIRST) AS rn
      FROM (SELECT seller_id, seller_zip_code_prefix,
                   coalesce({_normalize('seller_city')}, 'nan') AS seller_city, seller_state,
                   exported_at
            FROM shop_sellers WHERE seller_id IS NOT NULL))
WHERE rn = 1"""

NORMALIZE_TEXT = f"""
SELECT raw, {_normalize('raw')} AS normalized FROM (
  SELECT geolocation_city AS raw FROM zip_points UNION
  SELECT customer_city FROM shop_customers UNION
  SELECT seller_city FROM shop_sellers)
WHERE raw IS NOT NULL"""

_LABELS = """
  first(geolocation_city ORDER BY exported_at, geolocation_city) AS city,
  first(geolocation_state ORDER BY exported_at, geolocation_state)
    FILTER (WHERE geolocation_state IS NOT NULL) AS state"""

ZIP_FIRST_LABEL = _with(CLEAN_GEO_CTE) + f"""
SELECT geolocation_zip_code_prefix AS zip_code_prefix, {_LABELS}
FROM clean_geo GROUP BY 1"""

ZIP_GEO_DIMENSION = _with(CLEAN_GEO_CTE) + f"""
SELECT geolocation_zip_code_prefix AS zip_code_prefix,
       {_degrees_mean('geolocation_lat')} AS latitude,
       {_degrees_mean('geolocation_lng')} AS longitude, {_LABELS}, COUNT(*) AS n_points
FROM clean_geo GROUP BY 1"""

# --- market -----------------------------------------------------------------------------------

_FACTS = (*_BASE, FACTS_CTE)

DISTINCT_PURCHASE_DATES = _with(*_FACTS) + """
SELECT purchase_date, min(order_id) AS first_seen FROM facts GROUP BY 1"""

PURCHASE_DATE_BOUNDS = _with(*_FACTS) + """
SELECT min(purchase_date) AS start_date, CAST(max(purchase_date) + 1 AS DATE) AS end_exclusive,
       count(DISTINCT purchase_date) AS n_dates
FROM facts"""

MARKET_QUOTE_SOURCE = _with(*_FACTS, QUOTES_CTE) + """
SELECT quote_date, close FROM quotes
WHERE close IS NOT NULL
  AND quote_date >= (SELECT min(purchase_date) - 90 FROM facts)
  AND quote_date <= (SELECT max(purchase_date) FROM facts)"""

MARKET_DAILY_CALENDAR = _with(QUOTES_CTE) + """,
quoted AS (SELECT quote_date, close FROM quotes WHERE close IS NOT NULL)
SELECT d.day AS calendar_date,
       CASE WHEN d.day - q.quote_date <= 90 THEN q.close END AS close,
       CASE WHEN d.day - q.quote_date <= 90 THEN q.quote_date END AS source_date
FROM (SELECT CAST(unnest(generate_series(min(quote_date), max(quote_date), INTERVAL 1 DAY))
             AS DATE) AS day FROM quotes) d
ASOF LEFT JOIN quoted q ON d.day >= q.quote_date"""

MARKET_ASOF_LOOKBACK = _with(*_FACTS, QUOTES_CTE) + """,
quoted AS (SELECT quote_date, close FROM quotes WHERE close IS NOT NULL),
days AS (SELECT DISTINCT purchase_date FROM facts)
SELECT d.purchase_date,
       CASE WHEN d.purchase_date - q.quote_date <= 90 THEN q.close END AS close,
       CASE WHEN d.purchase_date - q.quote_date <= 90 THEN q.quote_date END AS source_date
FROM days d ASOF LEFT JOIN quoted q ON d.purchase_date >= q.quote_date"""

MARKET_LOOKUP = _with(*_FACTS, QUOTES_CTE) + """
SELECT f.order_id, f.seller_id, f.purchase_date, q.close
FROM facts f LEFT JOIN quotes q ON q.quote_date = f.purchase_date"""

FORWARD_FILL_CTE = """
first_seen AS (SELECT purchase_date, min(order_id) AS first_seen FROM facts GROUP BY 1),
filled AS (
  SELECT d.purchase_date, d.first_seen,
         (last_value(CASE WHEN q.quote_date IS NOT NULL THEN {'c': q.close} END IGNORE NULLS)
            OVER (ORDER BY d.first_seen ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)).c
           AS close
  FROM first_seen d LEFT JOIN quotes q ON q.quote_date = d.purchase_date)"""

MARKET_FORWARD_FILL = _with(*_FACTS, QUOTES_CTE, FORWARD_FILL_CTE) + "\nSELECT * FROM filled"

ENRICH_ORDERS_ENCOUNTER = _with(*_FACTS, QUOTES_CTE, FORWARD_FILL_CTE, WEATHER_CTE) + f"""
SELECT f.order_id, f.seller_id, f.order_purchase_timestamp, f.order_delivered_customer_date,
       f.total_order_value, c.close AS market_sentiment_on_purchase_date,
       f.delivery_location_latitude, f.delivery_location_longitude,
       w.mean_temp AS delivery_date_mean_temp, w.precipitation AS delivery_date_precipitation_sum
FROM facts f
JOIN filled c ON c.purchase_date = f.purchase_date
JOIN weather_daily w ON w.latitude = {_cell('f.delivery_location_latitude')}
                    AND w.longitude = {_cell('f.delivery_location_longitude')}
                    AND w.obs_date = f.delivery_date
WHERE c.close IS NOT NULL AND w.mean_temp IS NOT NULL AND w.precipitation IS NOT NULL"""

# --- weather ----------------------------------------------------------------------------------

WEATHER_UNPACK = _with(WEATHER_CTE) + """
SELECT request_id, latitude, longitude, fetched_at, obs_date, mean_temp, precipitation
FROM unpacked"""

WEATHER_RESPONSE_AUDIT = _with(WEATHER_CTE) + """
SELECT r.latitude, r.longitude, r.start_date, count(*) AS requests,
       count(*) FILTER (WHERE r.http_status <> 200) AS failed,
       count(*) FILTER (WHERE r.http_status = 200 AND u.request_id IS NULL) AS unusable,
       count(u.request_id) AS usable, max(r.fetched_at) AS last_fetched_at,
       count(u.request_id) > 0 AS covered
FROM weather_responses r LEFT JOIN usable u ON u.request_id = r.request_id
GROUP BY 1, 2, 3"""

_NEEDS_CTE = f"""
needs AS (
  SELECT *, {_cell('delivery_location_latitude')} AS cell_latitude,
         {_cell('delivery_location_longitude')} AS cell_longitude
  FROM facts)"""

WEATHER_REQUEST_PLAN = _with(*_FACTS, _NEEDS_CTE) + """
SELECT cell_latitude AS latitude, cell_longitude AS longitude, min(delivery_date) AS start_date,
       max(delivery_date) AS end_date, list_sort(list(DISTINCT delivery_date)) AS dates,
       count(*) AS n_rows
FROM needs
WHERE cell_latitude BETWEEN -90 AND 90 AND cell_longitude BETWEEN -180 AND 180
GROUP BY 1, 2"""

WEATHER_LOOKUP = _with(*_FACTS, _NEEDS_CTE, WEATHER_CTE) + """
SELECT n.order_id, n.seller_id, n.cell_latitude AS latitude, n.cell_longitude AS longitude,
       n.delivery_date, w.mean_temp, w.precipitation
FROM needs n LEFT JOIN weather_daily w ON w.latitude = n.cell_latitude
  AND w.longitude = n.cell_longitude AND w.obs_date = n.delivery_date"""

WEATHER_KEEP_REQUESTED = _with(*_FACTS, _NEEDS_CTE, WEATHER_CTE) + """
SELECT latitude, longitude, obs_date, mean_temp, precipitation FROM weather_daily w
WHERE EXISTS (SELECT 1 FROM needs n WHERE n.cell_latitude = w.latitude
              AND n.cell_longitude = w.longitude AND n.delivery_date = w.obs_date)"""

WEATHER_CACHE_REFRESH = _with(*_FACTS, _NEEDS_CTE, WEATHER_CTE) + """,
missing AS (
  SELECT DISTINCT cell_latitude AS latitude, cell_longitude AS longitude,
         delivery_date AS obs_date
  FROM needs n
  WHERE NOT EXISTS (SELECT 1 FROM weather_daily w WHERE n.cell_latitude = w.latitude
                    AND n.cell_longitude = w.longitude AND n.delivery_date = w.obs_date))
SELECT latitude, longitude, min(obs_date) AS start_date, max(obs_date) AS end_date,
       list_sort(list(obs_date)) AS days
FROM missing GROUP BY 1, 2"""

# --- reports over the enriched result ---------------------------------------------------------

_ENRICHED_CTE = "enriched AS (" + _ENRICHED_SELECT.format(
    purchase="purchase_date", delivery="delivery_date",
    cell_lat=_cell("f.delivery_location_latitude"),
    cell_lng=_cell("f.delivery_location_longitude")) + ")"
_ENRICHED = (*_FACTS, QUOTES_CTE, CALENDAR_CTE, WEATHER_CTE, _ENRICHED_CTE)


def _measure_mean(c: str) -> str:
    return (f"CAST(CAST(SUM(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,10))) AS VARCHAR) AS DOUBLE)"
            f" / COUNT({c})")


SELLER_MONTHLY_PERFORMANCE = _with(*_ENRICHED) + f"""
SELECT seller_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       count(DISTINCT order_id) AS orders, count(*) AS rows,
       CAST(SUM({_money('total_order_value')}) AS DOUBLE) AS revenue,
       {_measure_mean('market_sentiment_on_purchase_date')} AS mean_close,
       {_measure_mean('delivery_date_mean_temp')} AS mean_temp,
       {_measure_mean('delivery_date_precipitation_sum')} AS mean_precipitation
FROM enriched GROUP BY 1, 2"""

SELLER_WEATHER_EXPOSURE = _with(*_ENRICHED) + f"""
SELECT seller_id,
       count(*) FILTER (WHERE delivery_date_precipitation_sum > 0) AS wet_rows,
       count(*) FILTER (WHERE NOT delivery_date_precipitation_sum > 0) AS dry_rows,
       CAST(SUM({_money('total_order_value')})
            FILTER (WHERE delivery_date_precipitation_sum > 0) AS DOUBLE)
         / count(*) FILTER (WHERE delivery_date_precipitation_sum > 0) AS wet_mean_value,
       CAST(SUM({_money('total_order_value')})
            FILTER (WHERE NOT delivery_date_precipitation_sum > 0) AS DOUBLE)
         / count(*) FILTER (WHERE NOT delivery_date_precipitation_sum > 0) AS dry_mean_value
FROM enriched GROUP BY 1"""

DELIVERY_SHIFT_REPORT = _with(*_FACTS) + """
SELECT CAST(date_trunc('month', delivery_local_date) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE delivery_date <> delivery_local_date) AS shifted,
       count(*) FILTER (WHERE delivery_date <> delivery_local_date) / count(*) AS share
FROM facts GROUP BY 1"""

ORDERED_PREVIEW = _with(*_ENRICHED) + """
SELECT * FROM enriched
ORDER BY order_id, seller_id, delivery_location_latitude, delivery_location_longitude LIMIT 3"""

PARTITION_OVERWRITE = _with(*_ENRICHED) + """
SELECT *, CAST(order_purchase_timestamp AS DATE) AS purchase_date FROM enriched"""

DAILY_INCREMENTAL_RUN = f"""WITH p AS ({PARTITION_OVERWRITE})
SELECT * FROM p WHERE purchase_date = DATE '2017-11-24'"""

BACKFILL_RANGE = f"""WITH p AS ({PARTITION_OVERWRITE})
SELECT * FROM p WHERE purchase_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'"""

BACKFILL_DAILY_LOOP = f"""WITH p AS ({PARTITION_OVERWRITE})
SELECT * FROM p WHERE purchase_date BETWEEN DATE '2017-02-01' AND DATE '2017-03-31'"""

RETENTION_ARCHIVE = _with(*_ENRICHED) + """
SELECT *, order_purchase_timestamp < TIMESTAMP '2017-10-17 00:00:00' AS archived
FROM enriched"""

SERVING_LOOKUP = _with(*_ENRICHED) + """,
top AS (SELECT seller_id FROM enriched GROUP BY 1 ORDER BY count(*) DESC, seller_id LIMIT 1)
SELECT e.* FROM enriched e JOIN top t ON e.seller_id = t.seller_id
WHERE e.order_purchase_timestamp >= TIMESTAMP '2018-01-01'
  AND e.order_purchase_timestamp < TIMESTAMP '2018-04-01'
  AND e.delivery_location_latitude BETWEEN -25 AND -15
  AND e.delivery_location_longitude BETWEEN -55 AND -40"""

CSV_SINK = ORDER_SELLER_GEO
EXPORT_SELLER_ORDER_CONTEXT_CSV = SELLER_ORDER_CONTEXT

# --- checks -----------------------------------------------------------------------------------

DQ_NOT_NULL = """
SELECT 'not_null' AS "check", subject, violations, violations = 0 AS passed FROM (
  SELECT 'shop_orders.order_id' AS subject, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM shop_orders
  UNION ALL SELECT 'shop_orders.customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM shop_orders
  UNION ALL SELECT 'shop_orders.order_purchase_timestamp', count(*) FILTER (WHERE order_purchase_timestamp IS NULL) FROM shop_orders
  UNION ALL SELECT 'shop_orders.order_delivered_customer_date', count(*) FILTER (WHERE order_delivered_customer_date IS NULL) FROM shop_orders
  UNION ALL SELECT 'order_lines.order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_lines
  UNION ALL SELECT 'order_lines.order_item_id', count(*) FILTER (WHERE order_item_id IS NULL) FROM order_lines
  UNION ALL SELECT 'order_lines.seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM order_lines
  UNION ALL SELECT 'order_lines.price', count(*) FILTER (WHERE price IS NULL OR isnan(price)) FROM order_lines
  UNION ALL SELECT 'shop_customers.customer_zip_code_prefix', count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) FROM shop_customers
  UNION ALL SELECT 'zip_points.geolocation_lat', count(*) FILTER (WHERE geolocation_lat IS NULL OR isnan(geolocation_lat)) FROM zip_points
  UNION ALL SELECT 'zip_points.geolocation_lng', count(*) FILTER (WHERE geolocation_lng IS NULL OR isnan(geolocation_lng)) FROM zip_points)"""

_RANGE_ROWS = """
  SELECT 'total_order_value' AS subject, count(*) FILTER (WHERE NOT total_order_value > 0) AS violations FROM enriched
  UNION ALL SELECT 'delivery_location_latitude', count(*) FILTER (WHERE NOT delivery_location_latitude BETWEEN -34 AND 6) FROM enriched
  UNION ALL SELECT 'delivery_location_longitude', count(*) FILTER (WHERE NOT delivery_location_longitude BETWEEN -74 AND -34) FROM enriched
  UNION ALL SELECT 'market_sentiment_on_purchase_date', count(*) FILTER (WHERE NOT market_sentiment_on_purchase_date BETWEEN 500 AND 10000) FROM enriched
  UNION ALL SELECT 'delivery_date_mean_temp', count(*) FILTER (WHERE NOT delivery_date_mean_temp BETWEEN -10 AND 45) FROM enriched
  UNION ALL SELECT 'delivery_date_precipitation_sum', count(*) FILTER (WHERE NOT delivery_date_precipitation_sum BETWEEN 0 AND 500) FROM enriched"""

DQ_VALUE_RANGES = _with(*_ENRICHED) + f"""
SELECT 'range' AS "check", subject, violations, violations = 0 AS passed FROM ({_RANGE_ROWS})"""

DQ_ROW_COUNTS = _with(*_ENRICHED) + """,
limits AS (SELECT count(*) AS n FROM order_lines)
SELECT 'row_count' AS "check", subject, CAST(CASE WHEN rows BETWEEN 1 AND (SELECT n FROM limits)
       THEN 0 ELSE 1 END AS BIGINT) AS violations,
       rows BETWEEN 1 AND (SELECT n FROM limits) AS passed, rows
FROM (SELECT 'order_seller_geo' AS subject, count(*) AS rows FROM located
      UNION ALL SELECT 'seller_order_context', count(*) FROM enriched)"""

_SELLERS_CTE = "clean_sellers AS (" + CLEAN_SELLERS + ")"

_REFERENTIAL_ROWS = """
  SELECT 'order_lines.seller_id' AS subject, count(*) AS violations FROM clean_items i
    WHERE NOT EXISTS (SELECT 1 FROM clean_sellers s WHERE s.seller_id = i.seller_id)
  UNION ALL SELECT 'shop_orders.customer_id', count(*) FROM clean_orders o
    WHERE o.customer_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = o.customer_id)
  UNION ALL SELECT 'shop_customers.customer_zip_code_prefix', count(*) FROM clean_customers c
    WHERE NOT EXISTS (SELECT 1 FROM centroid g
                      WHERE g.zip_code_prefix = c.customer_zip_code_prefix)"""

DQ_REFERENTIAL = _with(*_BASE, _SELLERS_CTE) + f"""
SELECT 'referential' AS "check", subject, violations, violations = 0 AS passed FROM (
  {_REFERENTIAL_ROWS}
  UNION ALL SELECT 'order_lines.order_id', count(*) FROM clean_items i
    WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id))"""

DQ_UNIQUE_KEY = _with(*_ENRICHED) + """
SELECT 'unique_key' AS "check", subject, violations, violations = 0 AS passed FROM (
  SELECT 'seller_order_context:order_id' AS subject, count(*) AS violations FROM (
    SELECT order_id FROM enriched GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'seller_order_context:order_id,seller_id', count(*) FROM (
    SELECT order_id, seller_id FROM enriched GROUP BY 1, 2 HAVING count(*) > 1)
  UNION ALL SELECT 'clean_customers:customer_id', count(*) FROM (
    SELECT customer_id FROM clean_customers GROUP BY 1 HAVING count(*) > 1))"""

_NOT_NULL_ENRICHED = "\n  UNION ALL ".join(
    f"SELECT 'not_null' AS \"check\", '{c}' AS subject, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c not in ("order_id", "seller_id", "order_purchase_timestamp",
                                      "order_delivered_customer_date") else "")
    + ") AS violations FROM enriched"
    for c in ("order_id", "seller_id", "order_purchase_timestamp",
              "order_delivered_customer_date", "total_order_value",
              "market_sentiment_on_purchase_date", "delivery_location_latitude",
              "delivery_location_longitude", "delivery_date_mean_temp",
              "delivery_date_precipitation_sum"))

DATA_QUALITY_REPORT = _with(*_ENRICHED, _SELLERS_CTE) + f"""
SELECT "check", subject, violations, violations = 0 AS passed FROM (
  {_NOT_NULL_ENRICHED}
  UNION ALL SELECT 'range', subject, violations FROM ({_RANGE_ROWS})
  UNION ALL SELECT 'row_count', 'seller_order_context',
                   CASE WHEN count(*) >= 1 THEN 0 ELSE 1 END FROM enriched
  UNION ALL SELECT 'referential', subject, violations FROM ({_REFERENTIAL_ROWS})
  UNION ALL SELECT 'unique_key', 'order_id,seller_id', count(*) FROM (
    SELECT order_id, seller_id FROM enriched GROUP BY 1, 2 HAVING count(*) > 1))"""

# --- cleaning audits --------------------------------------------------------------------------

CLEAN_ROW_AUDIT = _with(CLEAN_ORDERS_CTE, CLEAN_ITEMS_CTE, CLEAN_CUSTOMERS_CTE, CLEAN_GEO_CTE,
                        _SELLERS_CTE) + """
SELECT table_name, rows_in, rows_out, rows_in - rows_out AS dropped FROM (
  SELECT 'shop_sellers' AS table_name, (SELECT count(*) FROM shop_sellers) AS rows_in,
         (SELECT count(*) FROM clean_sellers) AS rows_out
  UNION ALL SELECT 'order_lines', (SELECT count(*) FROM order_lines),
         (SELECT count(*) FROM clean_items)
  UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders),
         (SELECT count(*) FROM clean_orders)
  UNION ALL SELECT 'zip_points', (SELECT count(*) FROM zip_points),
         (SELECT count(*) FROM clean_geo)
  UNION ALL SELECT 'shop_customers', (SELECT count(*) FROM shop_customers),
         (SELECT count(*) FROM clean_customers))"""

CLEAN_BY_SCHEMA = _with(CLEAN_ORDERS_CTE, CLEAN_ITEMS_CTE, CLEAN_CUSTOMERS_CTE, CLEAN_GEO_CTE,
                        _SELLERS_CTE) + """
SELECT 'shop_sellers' AS table_name, 'sellers' AS recipe,
       (SELECT count(*) FROM clean_sellers) AS rows_out
UNION ALL SELECT 'order_lines', 'order_items', (SELECT count(*) FROM clean_items)
UNION ALL SELECT 'shop_orders', 'orders', (SELECT count(*) FROM clean_orders)
UNION ALL SELECT 'zip_points', 'geolocations', (SELECT count(*) FROM clean_geo)
UNION ALL SELECT 'shop_customers', 'none', (SELECT count(*) FROM shop_customers)
UNION ALL SELECT 'index_quotes', 'none', (SELECT count(*) FROM index_quotes)"""

CLEANING_REJECTS = f"""
WITH o AS (
  SELECT *, {_parse('order_purchase_timestamp')} AS p,
         {_parse('order_delivered_customer_date')} AS d FROM shop_orders),
ov AS (
  SELECT *, order_id IS NOT NULL AND p IS NOT NULL AND d IS NOT NULL
            AND order_status = 'delivered' AS ok FROM o),
orank AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY CASE WHEN ok THEN 0 ELSE 1 END,
         exported_at, d NULLS FIRST, p NULLS FIRST, customer_id NULLS FIRST) AS rn FROM ov),
l AS (
  SELECT *, (order_id IS NULL OR order_item_id IS NULL OR product_id IS NULL
             OR seller_id IS NULL OR price IS NULL OR isnan(price)) AS missing
  FROM order_lines),
lrank AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY
         CASE WHEN missing THEN 1 ELSE 0 END, exported_at, price NULLS FIRST,
         freight_value NULLS FIRST, product_id NULLS FIRST, seller_id NULLS FIRST,
         shipping_limit_date NULLS FIRST) AS rn FROM l)
SELECT * FROM (
  SELECT 'shop_orders' AS table_name, coalesce(order_id, '') AS row_key,
         CASE WHEN order_id IS NULL THEN 'missing_id' WHEN p IS NULL THEN 'bad_purchase_time'
              WHEN d IS NULL THEN 'bad_delivery_time'
              WHEN order_status <> 'delivered' THEN 'not_delivered'
              WHEN rn > 1 THEN 'duplicate' END AS reason, exported_at
  FROM orank
  UNION ALL
  SELECT 'order_lines', coalesce(order_id, '') || '#' || coalesce(CAST(order_item_id AS VARCHAR), ''),
         CASE WHEN missing THEN 'missing_required' WHEN rn > 1 THEN 'duplicate' END, exported_at
  FROM lrank)
WHERE reason IS NOT NULL"""

# --- streams, stated as batch results ---------------------------------------------------------

STREAM_ORDER_STATE_UPSERT = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date,
       order_estimated_delivery_date, exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC,
        order_delivered_customer_date DESC NULLS LAST, order_status DESC NULLS LAST,
        customer_id DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST,
        order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
        order_estimated_delivery_date DESC NULLS LAST) AS rn
      FROM shop_orders)
WHERE rn = 1"""

STREAM_ORDER_LINES_DEDUP = "SELECT DISTINCT * FROM order_lines"

_EVENT_TIMES = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                "order_delivered_customer_date")

STREAM_LATE_ROWS_QUARANTINE = f"""
WITH p AS (
  SELECT order_id, exported_at, {', '.join(f'{_parse(c)} AS {c}' for c in _EVENT_TIMES)}
  FROM shop_orders),
e AS (
  SELECT order_id, exported_at,
         timezone('UTC', greatest({', '.join(_to_utc(c) for c in _EVENT_TIMES)})) AS last_event
  FROM p)
SELECT order_id, exported_at, last_event,
       (epoch_us(exported_at) - epoch_us(last_event)) / 86400e6 AS lag_days,
       CASE WHEN last_event IS NULL THEN 'invalid'
            WHEN (epoch_us(exported_at) - epoch_us(last_event)) / 86400e6 > 7 THEN 'late'
            ELSE 'main' END AS route
FROM e"""

STREAM_SELLER_DAILY_REVENUE = _with(CLEAN_ITEMS_CTE) + f"""
SELECT seller_id,
       CASE WHEN regexp_matches(shipping_limit_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(substr(shipping_limit_date, 1, 10) AS DATE) END AS ship_day,
       count(*) AS lines, CAST(SUM({_money('price')}) AS DOUBLE) AS revenue
FROM clean_items GROUP BY 1, 2"""

STREAM_WEATHER_UNPACK = WEATHER_DAILY_TABLE

# --- serving types and loads ------------------------------------------------------------------

_SERVING = (("total_order_value", "DECIMAL(12,2)"),
            ("market_sentiment_on_purchase_date", "DECIMAL(10,2)"),
            ("delivery_location_latitude", "DECIMAL(9,6)"),
            ("delivery_location_longitude", "DECIMAL(9,6)"),
            ("delivery_date_mean_temp", "DECIMAL(5,2)"),
            ("delivery_date_precipitation_sum", "DECIMAL(5,2)"))


def _fit(c: str, t: str) -> str:
    return f"TRY_CAST(CAST({c} AS VARCHAR) AS {t})"


_REJECT = ("CASE WHEN order_id IS NULL OR length(order_id) > 50 THEN 'order_id' "
           "WHEN seller_id IS NULL OR length(seller_id) > 50 THEN 'seller_id' "
           "WHEN order_purchase_timestamp IS NULL THEN 'order_purchase_timestamp' "
           "WHEN order_delivered_customer_date IS NULL THEN 'order_delivered_customer_date' "
           + " ".join(f"WHEN {_fit(c, t)} IS NULL THEN '{c}'" for c, t in _SERVING) + " END")

CONFORM_OUTPUT_SCHEMA = _with(*_ENRICHED) + f"""
SELECT order_id, seller_id, order_purchase_timestamp, order_delivered_customer_date,
       {", ".join(f"{_fit(c, t)} AS {c}" for c, t in _SERVING)}, {_REJECT} AS reject_reason
FROM enriched"""

JDBC_BULK_LOAD = f"""WITH conformed AS ({CONFORM_OUTPUT_SCHEMA})
SELECT * EXCLUDE (reject_reason) FROM conformed WHERE reject_reason IS NULL"""


def _early(sql: str, cut: str = "2018-01-01 00:00:00+00") -> str:
    """The same query over the order, line and customer rows exported before ``cut``."""
    for table in ("shop_orders", "order_lines", "shop_customers"):
        sql = sql.replace(f"FROM {table}",
                          f"FROM (SELECT * FROM {table} WHERE exported_at < TIMESTAMPTZ '{cut}') "
                          f"{table}")
    return sql


UPSERT_BY_KEY = f"""
WITH updates AS ({SELLER_ORDER_CONTEXT}),
target AS ({_early(SELLER_ORDER_CONTEXT)})
SELECT * FROM updates
UNION ALL
SELECT * FROM target t
WHERE NOT EXISTS (SELECT 1 FROM updates u WHERE u.order_id = t.order_id
                  AND u.seller_id = t.seller_id)"""

SELLER_DELIVERY_PROMISE = f"""
WITH o AS (
  SELECT order_id, order_purchase_timestamp AS p, order_delivered_customer_date AS d,
         order_estimated_delivery_date AS e
  FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at,
             order_delivered_customer_date NULLS FIRST, order_purchase_timestamp NULLS FIRST,
             customer_id NULLS FIRST) AS rn
    FROM (SELECT order_id, customer_id, order_status,
                 {_parse('order_purchase_timestamp')} AS order_purchase_timestamp,
                 {_parse('order_delivered_customer_date')} AS order_delivered_customer_date,
                 order_estimated_delivery_date, exported_at
          FROM shop_orders)
    WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
      AND order_delivered_customer_date IS NOT NULL AND order_status = 'delivered')
  WHERE rn = 1),
t AS (
  SELECT order_id, CAST(p AS DATE) AS pl, CAST(d AS DATE) AS dl, {_to_utc('p')} AS pu,
         {_to_utc('d')} AS du, CAST({_parse('e')} AS DATE) AS promised
  FROM o),
{CLEAN_ITEMS_CTE.strip()},
pairs AS (SELECT DISTINCT order_id, seller_id FROM clean_items)
SELECT seller_id, CAST(date_trunc('month', pl) AS DATE) AS month, count(*) AS orders,
       SUM(epoch(du) - epoch(pu)) / count(*) / 86400.0
         AS mean_delivery_days,
       count(*) FILTER (WHERE dl > promised) AS late_orders,
       count(*) FILTER (WHERE dl > promised) / count(*) AS late_share
FROM pairs JOIN t USING (order_id)
WHERE pu IS NOT NULL AND du IS NOT NULL
GROUP BY 1, 2"""

WEATHER_GAP_REPORT = _with(*_FACTS, _NEEDS_CTE, WEATHER_CTE) + """,
audit AS (
  SELECT r.latitude, r.longitude, r.start_date, count(*) AS requests,
         count(*) FILTER (WHERE r.http_status <> 200) AS failed, count(u.request_id) AS usable
  FROM weather_responses r LEFT JOIN usable u ON u.request_id = r.request_id
  GROUP BY 1, 2, 3),
per_day AS (
  SELECT n.cell_latitude AS latitude, n.cell_longitude AS longitude, n.delivery_date AS obs_date,
         count(*) AS n,
         bool_or(w.mean_temp IS NOT NULL AND w.precipitation IS NOT NULL) AS covered
  FROM needs n LEFT JOIN weather_daily w ON w.latitude = n.cell_latitude
    AND w.longitude = n.cell_longitude AND w.obs_date = n.delivery_date
  GROUP BY 1, 2, 3),
gaps AS (
  SELECT latitude, longitude, CAST(date_trunc('quarter', obs_date) AS DATE) AS quarter_start,
         count(*) AS needed_days, count(*) FILTER (WHERE covered) AS covered_days,
         SUM(n) AS rows, coalesce(SUM(n) FILTER (WHERE NOT covered), 0) AS rows_without_weather
  FROM per_day GROUP BY 1, 2, 3)
SELECT g.latitude, g.longitude, g.quarter_start, g.needed_days, g.covered_days,
       g.needed_days - g.covered_days AS missing_days, CAST(g.rows AS BIGINT) AS rows,
       CAST(g.rows_without_weather AS BIGINT) AS rows_without_weather,
       coalesce(a.requests, 0) AS requests, coalesce(a.failed, 0) AS failed_requests,
       coalesce(a.usable, 0) AS usable_responses
FROM gaps g LEFT JOIN audit a ON a.latitude = g.latitude AND a.longitude = g.longitude
  AND a.start_date = g.quarter_start"""

CUSTOMER_REPEAT_BUYERS = _with(CLEAN_ORDERS_CTE, CLEAN_ITEMS_CTE, CLEAN_CUSTOMERS_CTE,
                               TOTALS_CTE) + f"""
SELECT p.customer_unique_id, count(DISTINCT t.order_id) AS orders,
       count(DISTINCT t.seller_id) AS sellers,
       CAST(SUM({_money('t.total_order_value')}) AS DOUBLE) AS total_value,
       min(t.order_purchase_timestamp) AS first_purchase,
       max(t.order_purchase_timestamp) AS last_purchase,
       count(DISTINCT t.order_id) > 1 AS repeat_buyer
FROM totals t
JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM clean_customers) p
  ON p.customer_id = t.customer_id
GROUP BY 1"""
