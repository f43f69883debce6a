"""Reference SQL (DuckDB dialect) for the click-log reports.

Each constant states, over the raw tables registered as views under their own
names (``agent_log``, ``ad_catalog``), what the matching job in
``plover.plans.clicks`` returns. Tests run both and compare the rows.
"""

# Parsed and classified log rows (``c``) and the typed click table (``clicks``).
# ``ets`` is the event time as a UTC wall-clock timestamp, used for days.
_CLICKS = """
WITH p AS (
  SELECT file_name, line_no, arrived_at, line, string_split(rtrim(line, ' '), ' ') AS f
  FROM agent_log),
c AS (
  SELECT *,
    CASE WHEN len(f) < 5 THEN 'malformed'
         WHEN NOT coalesce(regexp_full_match(f[1], '[0-9]+')
                  AND TRY_CAST(f[1] AS BIGINT) BETWEEN 946684800000 AND 4102444799999, false)
           THEN 'bad_ts'
         WHEN NOT coalesce(regexp_full_match(f[4], '[0-9]+')
                  AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL, false)
           THEN 'bad_user'
    END AS reason
  FROM p),
clicks AS (
  SELECT file_name, line_no, arrived_at,
         make_timestamptz(TRY_CAST(f[1] AS BIGINT) * 1000) AS event_ts,
         epoch_ms(TRY_CAST(f[1] AS BIGINT)) AS ets,
         f[2] AS province, f[3] AS city, TRY_CAST(f[4] AS BIGINT) AS user_id, f[5] AS ad_id, line
  FROM c WHERE reason IS NULL),
wf AS (
  SELECT f[2] AS province, f[5] AS ad FROM p WHERE len(f) >= 5)
"""

_COLS = "file_name, line_no, arrived_at, event_ts, province, city, user_id, ad_id"

TOP_ADS_PER_PROVINCE = _CLICKS + """
SELECT province, ad, clicks, rnk FROM (
  SELECT province, ad, count(*) AS clicks,
         CAST(row_number() OVER (PARTITION BY province ORDER BY count(*) DESC, ad) AS INTEGER) AS rnk
  FROM wf GROUP BY province, ad)
WHERE rnk <= 3
"""

AD_COUNTS_NESTED_BY_PROVINCE = _CLICKS + """
SELECT province, CAST(sum(clicks) AS BIGINT) AS total_clicks,
       list(struct_pack(ad := ad, clicks := clicks) ORDER BY clicks DESC, ad) AS ads
FROM (SELECT province, ad, count(*) AS clicks FROM wf GROUP BY province, ad)
GROUP BY province
"""

PARSE_CLICK_FIELDS = _CLICKS + """
SELECT file_name, line_no, len(f) >= 5 AS is_well_formed,
       CASE WHEN len(f) >= 5 THEN f[1] END AS ts,
       CASE WHEN len(f) >= 5 THEN f[2] END AS province,
       CASE WHEN len(f) >= 5 THEN f[3] END AS city,
       CASE WHEN len(f) >= 5 THEN f[4] END AS "user",
       CASE WHEN len(f) >= 5 THEN f[5] END AS ad
FROM p
"""

INGEST_CLICK_LOG = _CLICKS + f"SELECT {_COLS} FROM clicks"

QUARANTINE_CLICK_LINES = _CLICKS + """
SELECT file_name, line_no, arrived_at, line, reason FROM c WHERE reason IS NOT NULL
"""

INGEST_LINE_COUNTERS = _CLICKS + """
SELECT count(*) AS rows_read,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason = 'malformed') AS malformed,
       count(*) FILTER (WHERE reason = 'bad_ts') AS bad_ts,
       count(*) FILTER (WHERE reason = 'bad_user') AS bad_user
FROM c
"""

_DEDUP = _CLICKS + """,
d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY line ORDER BY arrived_at, file_name, line_no) AS k
    FROM clicks) WHERE k = 1)
"""

DEDUP_CLICK_LOG = _DEDUP + f"SELECT {_COLS} FROM d"

HEAVY_CLICK_USERS = _DEDUP + """
SELECT user_id, count(*) AS clicks, count(*) / (SELECT count(*) FROM d) AS share
FROM d GROUP BY user_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM d)
"""

CLICKS_FOR_PROVINCE = _CLICKS + f"""
SELECT {_COLS} FROM clicks
WHERE province = (SELECT province FROM clicks GROUP BY province
                  ORDER BY count(*) DESC, province LIMIT 1)
"""

CLICKS_PER_CITY = _CLICKS + """
SELECT province, city, count(*) AS clicks FROM clicks GROUP BY province, city
"""

PROVINCE_CLICK_SHARE = _CLICKS + """
SELECT province, count(*) AS clicks, count(*) / (SELECT count(*) FROM clicks) AS share
FROM clicks GROUP BY province
"""

DAILY_ACTIVE_USERS_PER_PROVINCE = _CLICKS + """
SELECT CAST(ets AS DATE) AS day, province, count(DISTINCT user_id) AS users, count(*) AS clicks
FROM clicks GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT = _CLICKS + """
SELECT CAST(ets AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(event_ts) > 7200000000) AS late_rows,
       CAST(max(floor((epoch_us(arrived_at) - epoch_us(event_ts)) / 1000000.0)) AS BIGINT) AS max_lag_s
FROM clicks GROUP BY 1
"""

FILE_INGEST_AUDIT = _CLICKS + """
SELECT file_name, count(*) AS rows,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) - count(DISTINCT line_no) AS repeated,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM c GROUP BY file_name
"""

FIRST_LAST_CLICK_PER_USER = _CLICKS + """
SELECT user_id, min(event_ts) AS first_click, max(event_ts) AS last_click,
       count(*) AS clicks, count(DISTINCT ad_id) AS distinct_ads
FROM clicks GROUP BY user_id
"""

DAILY_PEAK_AD_CLICKS_PER_PROVINCE = _CLICKS + """
SELECT province, count(*) AS days, CAST(sum(peak) AS BIGINT) AS peak_sum FROM (
  SELECT province, day, max(c) AS peak FROM (
    SELECT province, CAST(ets AS DATE) AS day, ad_id, count(*) AS c
    FROM clicks GROUP BY 1, 2, 3) GROUP BY 1, 2)
GROUP BY province
"""

USER_CLICK_SESSIONS = _DEDUP + """
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS clicks, count(DISTINCT ad_id) AS distinct_ads
FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_ts) - epoch_us(prev) > 1800000000
                     THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid
  FROM (SELECT *, lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS prev FROM d))
GROUP BY user_id, sid
"""

AD_LABEL_LOOKUP = _CLICKS + """
SELECT k.file_name, k.line_no, k.ad_id, a.label
FROM clicks k JOIN ad_catalog a ON k.ad_id = a.ad_id
"""

CLICKS_BY_CATEGORY_PER_PROVINCE = _CLICKS + """
SELECT k.province, a.category, count(*) AS clicks
FROM clicks k LEFT JOIN ad_catalog a ON k.ad_id = a.ad_id
GROUP BY 1, 2
"""

PROVINCE_CATEGORY_GRID = _CLICKS + """
SELECT p.province, g.category, coalesce(n.clicks, 0) AS clicks
FROM (SELECT DISTINCT province FROM clicks) p
CROSS JOIN (SELECT DISTINCT category FROM ad_catalog WHERE category IS NOT NULL) g
LEFT JOIN (SELECT k.province, a.category, count(*) AS clicks
           FROM clicks k JOIN ad_catalog a ON k.ad_id = a.ad_id
           WHERE a.category IS NOT NULL GROUP BY 1, 2) n
  ON n.province = p.province AND n.category = g.category
"""

ADVERTISER_CLICK_RANKING = _CLICKS + """
SELECT advertiser, clicks, users,
       CAST(row_number() OVER (ORDER BY clicks DESC, advertiser) AS INTEGER) AS rnk
FROM (SELECT a.advertiser, count(*) AS clicks, count(DISTINCT k.user_id) AS users
      FROM clicks k JOIN ad_catalog a ON k.ad_id = a.ad_id GROUP BY 1)
"""

EXPORT_CLICKS_AS_TEXT = _CLICKS + """
SELECT concat_ws(' ', CAST(epoch_ms(event_ts) AS VARCHAR), province, city,
                 CAST(user_id AS VARCHAR), ad_id) AS line
FROM clicks
"""

# Layout changes keep every row as it is.
UNCHANGED_CLICK_LOG = "SELECT file_name, line_no, arrived_at, line FROM agent_log"

HOURLY_CLICKS_PER_PROVINCE = _CLICKS + """
SELECT make_timestamptz(CAST(epoch_us(date_trunc('hour', ets)) AS BIGINT)) AS window_start,
       province, count(*) AS clicks
FROM clicks
WHERE epoch_us(arrived_at) - epoch_us(event_ts) <= 7200000000
GROUP BY 1, 2
"""

RETRY_FILE_REPORT = """
WITH r AS (
  SELECT a.file_name, a.arrived_at,
         (SELECT min(b.arrived_at) FROM agent_log b WHERE b.line = a.line AND b.file_name <> a.file_name) AS other
  FROM agent_log a WHERE a.file_name LIKE '%.retry.log')
SELECT file_name, count(*) AS rows, count(*) FILTER (WHERE other < arrived_at) AS already_delivered,
       CAST(max(CASE WHEN other < arrived_at
                     THEN floor((epoch_us(arrived_at) - epoch_us(other)) / 1000000.0) END)
            AS BIGINT) AS max_delay_s
FROM r GROUP BY file_name
"""

PROVINCE_SPELLING_VARIANTS = _CLICKS + """,
s AS (SELECT province, count(*) AS clicks, lower(nfc_normalize(province)) AS canonical
      FROM wf GROUP BY province)
SELECT canonical, province, clicks FROM s
WHERE canonical IN (SELECT canonical FROM s GROUP BY canonical HAVING count(*) > 1)
"""

DAILY_AD_STATS = _DEDUP + """
SELECT CAST(ets AS DATE) AS day, province, ad_id, count(*) AS clicks, count(DISTINCT user_id) AS users
FROM d GROUP BY 1, 2, 3
"""

NEXT_AD_TRANSITIONS = _DEDUP + """,
s AS (
  SELECT user_id, event_ts, ad_id, lead(event_ts) OVER w AS next_ts, lead(ad_id) OVER w AS to_ad
  FROM d WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, ad_id))
SELECT ad_id AS from_ad, to_ad, count(*) AS n, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY ad_id) AS share
FROM s WHERE epoch_us(next_ts) - epoch_us(event_ts) <= 1800000000
GROUP BY ad_id, to_ad
"""

USER_RETENTION_BY_FIRST_DAY = _CLICKS + """,
a AS (SELECT DISTINCT user_id, CAST(ets AS DATE) AS day FROM clicks),
f AS (SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day FROM a),
cohorts AS (SELECT first_day, count(DISTINCT user_id) AS cohort_users FROM f GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_since, cohort_users, count(*) AS active_users,
       count(*) / cohort_users AS share
FROM f JOIN cohorts USING (first_day) GROUP BY 1, 2, 3
"""

TOP_AD_PAIRS_BY_SHARED_USERS = _CLICKS + """,
v AS (SELECT DISTINCT user_id, ad_id FROM clicks),
pairs AS (SELECT a.ad_id AS ad_a, b.ad_id AS ad_b, count(*) AS users
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.ad_id < b.ad_id GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY users DESC, ad_a, ad_b) AS INTEGER) AS rnk, ad_a, ad_b, users
FROM pairs ORDER BY rnk LIMIT 100
"""

RECOVER_REJECTED_CLICKS = _CLICKS + """,
r AS (
  SELECT *, regexp_split_to_array(trim(line, ' ' || chr(9)), '[ \\t]+') AS g FROM c WHERE reason IS NOT NULL),
u AS (
  SELECT *, list_position([regexp_full_match(x, '[0-9]+') for x in g[4:]], true) AS k,
         CASE WHEN regexp_full_match(g[1], '[0-9]+') THEN TRY_CAST(g[1] AS BIGINT) END AS n
  FROM r),
v AS (
  SELECT *, CASE WHEN n BETWEEN 946684800000 AND 4102444799999 THEN n
                 WHEN n BETWEEN 946684800 AND 4102444799 THEN n * 1000 END AS ms
  FROM u WHERE k > 0)
SELECT file_name, line_no, arrived_at, make_timestamptz(ms * 1000) AS event_ts, g[2] AS province,
       array_to_string(g[3:k + 2], ' ') AS city, TRY_CAST(g[k + 3] AS BIGINT) AS user_id, g[k + 4] AS ad_id, reason
FROM v WHERE ms IS NOT NULL AND TRY_CAST(g[k + 3] AS BIGINT) IS NOT NULL AND len(g) >= k + 4
"""

BILLABLE_CLICKS_PER_AD = _DEDUP.replace("WITH", "WITH RECURSIVE", 1) + """,
k AS (SELECT user_id, ad_id, ets, advertiser FROM d JOIN ad_catalog USING (ad_id)),
billed AS (
  SELECT user_id, ad_id, min(ets) AS ets FROM k GROUP BY user_id, ad_id
  UNION ALL
  SELECT b.user_id, b.ad_id, min(k.ets)
  FROM billed b JOIN k ON k.user_id = b.user_id AND k.ad_id = b.ad_id AND k.ets >= b.ets + INTERVAL 24 HOUR
  GROUP BY b.user_id, b.ad_id),
paid AS (SELECT CAST(ets AS DATE) AS day, ad_id, count(*) AS billed FROM billed GROUP BY 1, 2),
counted AS (SELECT CAST(ets AS DATE) AS day, ad_id, advertiser, count(*) AS clicks FROM k GROUP BY 1, 2, 3)
SELECT day, ad_id, advertiser, clicks, coalesce(billed, 0) AS billed FROM counted LEFT JOIN paid USING (day, ad_id)
"""

PEAK_OPEN_SESSIONS_PER_DAY = f"""
WITH s AS (SELECT epoch_us(session_start) AS a, epoch_us(session_end) AS b FROM ({USER_CLICK_SESSIONS})),
days AS (SELECT a, b, unnest(range(a // 86400000000, b // 86400000000 + 1)) AS day FROM s),
changes AS (
  SELECT day, greatest(a, day * 86400000000) AS moment, 1 AS change FROM days
  UNION ALL SELECT day, b + 1, -1 FROM days WHERE b < (day + 1) * 86400000000),
o AS (SELECT day, moment, sum(change) OVER (PARTITION BY day ORDER BY moment) AS n FROM changes)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day, CAST(max(n) AS BIGINT) AS peak,
       make_timestamptz(arg_max(moment, (n, -moment))) AS peak_at
FROM o GROUP BY day
"""
