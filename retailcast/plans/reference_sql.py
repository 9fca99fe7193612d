"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is one standalone query over the raw extracts registered
as views under their table names (``txn_lines``, ``store_master``, ...).
The tests run them on DuckDB and compare the results with the Spark
jobs of the same name.  They are written for clarity, not speed.
"""

from __future__ import annotations


def _iso(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime({c}, '%Y-%m-%d')::DATE END"


def _ymd(c: str, pat: str, y: int, m: int, d: int) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({c}, '{pat}', {i})"

    text = f"{g(y)} || '-' || lpad({g(m)}, 2, '0') || '-' || lpad({g(d)}, 2, '0')"
    return f"CASE WHEN regexp_matches({c}, '{pat}') THEN try_strptime({text}, '%Y-%m-%d')::DATE END"


_YMD = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
_DMY = "^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"


def _clean(c: str) -> str:
    return f"replace(regexp_replace({c}, ' 00:00:00$', ''), '/', '-')"


def _flex_parts(c: str) -> tuple[str, str, str]:
    k = _clean(c)
    return _ymd(k, _YMD, 1, 2, 3), _ymd(k, _DMY, 3, 2, 1), _ymd(k, _DMY, 3, 1, 2)


def _flex(c: str) -> str:
    return "coalesce({}, {}, {})".format(*_flex_parts(c))


def _season(d: str) -> str:
    md = f"(month({d}) * 100 + day({d}))"
    return (
        f"CASE WHEN {d} IS NULL THEN NULL WHEN {md} >= 1221 OR {md} <= 319 THEN 'Invierno' "
        f"WHEN {md} <= 620 THEN 'Primavera' WHEN {md} <= 921 THEN 'Verano' ELSE 'Otoño' END"
    )


def _calendar(d: str) -> str:
    return f"""day({d})::INT AS day, isodow({d})::INT AS weekday, month({d})::INT AS month,
      year({d})::INT AS year, {_season(d)} AS estacion,
      sin(2 * pi() * day({d}) / 31) AS day_sin, cos(2 * pi() * day({d}) / 31) AS day_cos,
      sin(2 * pi() * isodow({d}) / 7) AS weekday_sin, cos(2 * pi() * isodow({d}) / 7) AS weekday_cos,
      sin(2 * pi() * month({d}) / 12) AS month_sin, cos(2 * pi() * month({d}) / 12) AS month_cos,
      ({d} - DATE '2021-01-01')::BIGINT AS days_since_start"""


STORE_DIM = f"""sd AS (
  SELECT s.STORE_ID AS store_id, s.STORE_NAME AS store_name, s.BRAND AS brand_house, s.CITY AS city,
         s.STATE AS state, s.ZIP AS zip, s.STORE_TYPE AS store_type, s.REGION AS region,
         c.CLUSTER AS cluster, {_flex('s.OPENDATE')} AS opendate, {_flex('s.CLOSEDATE')} AS closedate
  FROM store_master s LEFT JOIN store_clusters c ON s.STORE_ID = c.STORE_ID)"""

PRODUCT_DIM = """pd AS (
  SELECT m.sku, m.product_name, m.subgroup, m.category, m."group", m.brand, m.base_price, m.costos,
         g.sku AS groups_sku, g.product_name AS groups_product_name, g.price_group_id,
         g.price_group_name, g.group_type
  FROM product_master m FULL OUTER JOIN product_groups g ON m.sku = g.sku)"""

LOYALTY = """ly AS (
  SELECT city, state, count(loyalty_number)::BIGINT AS loyalty_count,
         (count(*) FILTER (WHERE loyalty_number IS NULL))::BIGINT AS non_loyalty_count
  FROM customer_data GROUP BY city, state)"""

ID_PARTS = f"""ip AS (
  SELECT STORE_SUBGROUP_DATE_ID, row_number() OVER ()::BIGINT AS id_order,
         string_split(STORE_SUBGROUP_DATE_ID, '_')[1] AS store_id,
         string_split(STORE_SUBGROUP_DATE_ID, '_')[2] AS subgroup,
         {_iso("string_split(STORE_SUBGROUP_DATE_ID, '_')[3]")} AS date
  FROM forecast_ids)"""

WIDE = f"""lines AS (
  SELECT STORE_SUBGROUP_DATE_ID AS store_subgroup_date_id, {_iso('DATE')} AS date, STORE_ID AS store_id,
         SUBGROUP AS subgroup, SKU AS sku, PRICE AS price, QUANTITY AS quantity, TOTAL_SALES AS total_sales
  FROM txn_lines),
{STORE_DIM},
{PRODUCT_DIM},
{LOYALTY},
wide AS (
  SELECT l.store_subgroup_date_id, l.date, l.store_id, l.subgroup, l.price, l.quantity, l.total_sales,
         sd.store_name, sd.brand_house, sd.city, sd.state, sd.zip, sd.store_type, sd.region, sd.cluster,
         sd.opendate, sd.closedate, pd.product_name, pd.category, pd."group", pd.brand, pd.base_price,
         pd.costos, pd.price_group_id, pd.price_group_name, pd.group_type,
         {_calendar('l.date')},
         floor((l.date - sd.opendate) / 365.0)::BIGINT AS years_since_open,
         ly.loyalty_count, ly.non_loyalty_count,
         l.price - pd.base_price AS price_diff, l.price / nullif(pd.base_price, 0) AS price_ratio,
         l.price - pd.costos AS profit_diff, l.price / nullif(pd.costos, 0) AS profit_ratio
  FROM lines l
  LEFT JOIN sd ON l.store_id = sd.store_id
  LEFT JOIN pd ON l.subgroup = pd.subgroup AND l.sku = pd.sku
  LEFT JOIN ly ON sd.city = ly.city AND sd.state = ly.state
  WHERE l.date IS NOT NULL)"""

_KEYS = ("subgroup, region, store_id, cluster, store_type, estacion, day, days_since_start, weekday, "
         "month, year, brand_house")
_CYC = ("day_sin", "day_cos", "weekday_sin", "weekday_cos", "month_sin", "month_cos")
_MEANS = ", ".join(f"avg({c}) AS {c}" for c in (*_CYC, "loyalty_count", "non_loyalty_count", "base_price", "costos"))


def _grain(keys: str, where: str = "") -> str:
    return f"""SELECT {keys}, avg(price) AS price, coalesce(sum(total_sales), 0) AS total_sales, {_MEANS},
       avg(price) / nullif(avg(base_price), 0) AS avg_price_ratio,
       avg(price) / nullif(avg(costos), 0) AS avg_profit_ratio
FROM wide {where} GROUP BY {keys}"""


TRAINING_GRAIN_CTE = f"tg AS ({_grain(_KEYS + ', quantity')})"

FENCES_CTE = """ranked AS (
  SELECT subgroup, store_id, total_sales,
         row_number() OVER (PARTITION BY subgroup, store_id ORDER BY total_sales) - 1 AS pos,
         count(*) OVER (PARTITION BY subgroup, store_id) AS n
  FROM tg WHERE subgroup IS NOT NULL AND store_id IS NOT NULL AND total_sales IS NOT NULL),
q AS (
  SELECT subgroup, store_id, max(n)::BIGINT AS n_values,
         max(total_sales) FILTER (WHERE pos = floor((n - 1) * 0.25 + 0.5)) AS q1,
         max(total_sales) FILTER (WHERE pos = floor((n - 1) * 0.75 + 0.5)) AS q3
  FROM ranked GROUP BY subgroup, store_id),
fences AS (
  SELECT subgroup, store_id, n_values, q1, q3, q3 - q1 AS iqr,
         q1 - 3.5 * (q3 - q1) AS lower_bound, q3 + 3.5 * (q3 - q1) AS upper_bound FROM q),
kept AS (
  SELECT tg.* FROM tg JOIN fences f ON tg.subgroup = f.subgroup AND tg.store_id = f.store_id
  WHERE tg.total_sales BETWEEN f.lower_bound AND f.upper_bound)"""

DAILY_ACTUALS_CTE = f"""da AS (
  SELECT {_KEYS}, date, store_subgroup_date_id, avg(price) AS price,
         coalesce(sum(total_sales), 0) AS total_sales, coalesce(sum(quantity), 0) AS quantity, {_MEANS}
  FROM wide GROUP BY {_KEYS}, date, store_subgroup_date_id)"""

SERIES_CTE = """daily AS (
  SELECT subgroup, date, avg(price) AS price, coalesce(sum(quantity), 0) AS quantity,
         coalesce(sum(total_sales), 0) AS total_sales
  FROM wide WHERE subgroup IS NOT NULL AND date IS NOT NULL GROUP BY subgroup, date),
series AS (
  SELECT *, min(date) OVER (PARTITION BY subgroup) AS first_date,
         (date - min(date) OVER (PARTITION BY subgroup))::INT AS days_from_first FROM daily)"""

DAILY_SALES_CTE = """ds AS (
  SELECT date, store_id, subgroup, coalesce(sum(total_sales), 0) AS total_sales
  FROM wide GROUP BY date, store_id, subgroup)"""

LEVELS_CTE = """levels AS (
  SELECT 'store_id' AS dimension, store_id AS level, count(*)::BIGINT AS row_count FROM wide
  WHERE store_id IS NOT NULL GROUP BY store_id
  UNION ALL
  SELECT 'subgroup', subgroup, count(*)::BIGINT FROM wide WHERE subgroup IS NOT NULL GROUP BY subgroup)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _dense_fit(start: str, end: str) -> str:
    """CTEs ``fit_wd``, ``fit_st`` and ``fit_sg`` of the dense closed-form baseline."""
    return f"""days AS (SELECT unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY))::DATE AS date),
nst AS (SELECT count(*) AS n FROM levels WHERE dimension = 'store_id'),
nsg AS (SELECT count(*) AS n FROM levels WHERE dimension = 'subgroup'),
nd AS (SELECT count(*) AS n FROM days),
cells AS (SELECT * FROM ds WHERE store_id IS NOT NULL AND subgroup IS NOT NULL
          AND date BETWEEN DATE '{start}' AND DATE '{end}'),
grand AS (SELECT coalesce(sum(total_sales), 0) / ((SELECT n FROM nd) * (SELECT n FROM nst) * (SELECT n FROM nsg)) AS m FROM cells),
fit_wd AS (
  SELECT isodow(d.date) AS weekday,
         coalesce(sum(c.total_sales), 0) / (count(DISTINCT d.date) * (SELECT n FROM nst) * (SELECT n FROM nsg))
           - 2 * (SELECT m FROM grand) AS weekday_effect
  FROM days d LEFT JOIN cells c ON c.date = d.date GROUP BY isodow(d.date)),
fit_st AS (
  SELECT l.level AS store_id, coalesce(sum(c.total_sales), 0) / ((SELECT n FROM nd) * (SELECT n FROM nsg)) AS store_effect
  FROM levels l LEFT JOIN cells c ON c.store_id = l.level WHERE l.dimension = 'store_id' GROUP BY l.level),
fit_sg AS (
  SELECT l.level AS subgroup, coalesce(sum(c.total_sales), 0) / ((SELECT n FROM nd) * (SELECT n FROM nst)) AS subgroup_effect
  FROM levels l LEFT JOIN cells c ON c.subgroup = l.level WHERE l.dimension = 'subgroup' GROUP BY l.level)"""


STORE_DIMENSION = _with(STORE_DIM) + "SELECT * FROM sd"
PRODUCT_DIMENSION = _with(PRODUCT_DIM) + "SELECT * FROM pd"
CITY_LOYALTY_COUNTS = _with(LOYALTY) + "SELECT * FROM ly"
HORIZON_ID_PARTS = _with(ID_PARTS) + "SELECT * FROM ip"

TYPED_SALE_LINES = f"""SELECT TRANSACTION_ID, {_iso('DATE')} AS sale_date, STORE_ID, SKU, SUBGROUP, PRICE, QUANTITY, TOTAL_SALES
FROM txn_lines WHERE {_iso('DATE')} IS NOT NULL"""

RAW_TABLES_TO_PARQUET = """SELECT 'txn_lines' AS table_name, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_written, 9 AS column_count FROM txn_lines
UNION ALL SELECT 'store_master', count(*), count(*), 12 FROM store_master
UNION ALL SELECT 'store_clusters', count(*), count(*), 4 FROM store_clusters
UNION ALL SELECT 'product_master', count(*), count(*), 8 FROM product_master
UNION ALL SELECT 'product_groups', count(*), count(*), 5 FROM product_groups
UNION ALL SELECT 'customer_data', count(*), count(*), 5 FROM customer_data
UNION ALL SELECT 'forecast_ids', count(*), count(*), 1 FROM forecast_ids"""

CALENDAR_DIMENSION = f"""WITH d AS (
  SELECT DISTINCT {_iso('DATE')} AS date FROM txn_lines WHERE {_iso('DATE')} IS NOT NULL
  UNION SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-01-07', INTERVAL 1 DAY))::DATE)
SELECT date, {_calendar('date')} FROM d"""

WIDE_SALES_FEATURES = _with(WIDE) + "SELECT * FROM wide"

HORIZON_FEATURES = _with(STORE_DIM, LOYALTY, ID_PARTS) + f"""SELECT ip.STORE_SUBGROUP_DATE_ID AS store_subgroup_date_id, ip.store_id, ip.subgroup, ip.date,
  sd.brand_house, sd.city, sd.state, sd.store_type, sd.region, sd.cluster, sd.opendate, sd.closedate,
  {_calendar('ip.date')},
  floor((ip.date - sd.opendate) / 365.0)::BIGINT AS years_since_open, ly.loyalty_count, ly.non_loyalty_count
FROM ip LEFT JOIN sd ON ip.store_id = sd.store_id LEFT JOIN ly ON sd.city = ly.city AND sd.state = ly.state"""

TRAINING_GRAIN = _with(WIDE) + _grain(_KEYS + ", quantity")
BACKTEST_GRAIN = _with(WIDE) + _grain(_KEYS + ", quantity, date, store_subgroup_date_id", "WHERE date < DATE '2023-01-01'")
DAILY_ACTUALS = _with(WIDE, DAILY_ACTUALS_CTE) + "SELECT * FROM da"
DAILY_STORE_SUBGROUP_SALES = _with(WIDE, DAILY_SALES_CTE) + "SELECT * FROM ds"
DAILY_REGION_SUBGROUP_SALES = _with(WIDE) + """SELECT date, region, subgroup, coalesce(sum(total_sales), 0) AS total_sales,
  coalesce(sum(quantity), 0) AS quantity FROM wide GROUP BY date, region, subgroup"""
SEGMENT_DAILY_SERIES = _with(WIDE, SERIES_CTE) + "SELECT subgroup, date, price, quantity, total_sales, first_date, days_from_first FROM series"
DAILY_PRICE_PROFILE = _with(WIDE, SERIES_CTE) + """SELECT subgroup, count(*)::BIGINT AS n_days, (max(price) - min(price)) / 2 AS half_range,
  avg(price) AS mean_price,
  CASE WHEN max(days_from_first) > min(days_from_first)
       THEN (arg_max(price, days_from_first) - arg_min(price, days_from_first)) / (max(days_from_first) - min(days_from_first))
       ELSE 0.0 END AS slope
FROM series WHERE price IS NOT NULL GROUP BY subgroup"""
DIMENSION_LEVELS = _with(WIDE, LEVELS_CTE) + "SELECT * FROM levels"
WEEKDAY_PRICE_MEANS = _with(WIDE) + """SELECT subgroup, weekday, avg(price) AS avg_price FROM wide
WHERE subgroup IS NOT NULL AND date IS NOT NULL GROUP BY subgroup, weekday"""
CALENDAR_PROFILE = _with(WIDE) + """SELECT subgroup, weekday, day, avg(quantity) AS avg_quantity, avg(base_price) AS avg_base_price,
  avg(costos) AS avg_costos, avg(price) AS avg_price FROM wide
WHERE subgroup IS NOT NULL AND date IS NOT NULL GROUP BY subgroup, weekday, day"""
SEGMENT_MEANS = _with(WIDE) + """SELECT subgroup, avg(quantity) AS mean_quantity, avg(base_price) AS mean_base_price,
  avg(costos) AS mean_costos, avg(price) AS mean_price FROM wide WHERE subgroup IS NOT NULL GROUP BY subgroup"""
STORE_SALES_FENCES = _with(WIDE, TRAINING_GRAIN_CTE, FENCES_CTE) + "SELECT * FROM fences"
OUTLIER_FILTERED_GRAIN = _with(WIDE, TRAINING_GRAIN_CTE, FENCES_CTE) + "SELECT * FROM kept"
OUTLIER_REPORT = _with(WIDE, TRAINING_GRAIN_CTE, FENCES_CTE) + """, b AS (SELECT subgroup, count(*) AS n FROM tg WHERE subgroup IS NOT NULL GROUP BY subgroup),
a AS (SELECT subgroup, count(*) AS n FROM kept GROUP BY subgroup)
SELECT b.subgroup, b.n::BIGINT AS rows_before, (b.n - coalesce(a.n, 0))::BIGINT AS rows_removed,
  CASE WHEN b.n > 0 THEN 100.0 * (b.n - coalesce(a.n, 0)) / b.n ELSE 0.0 END AS pct_removed
FROM b LEFT JOIN a ON a.subgroup = b.subgroup"""

FORECAST_SEGMENTS = _with(ID_PARTS) + """SELECT ip.subgroup, count(*)::BIGINT AS id_count, count(DISTINCT s.REGION)::BIGINT AS region_count,
  ip.subgroup IN (SELECT SUBGROUP FROM txn_lines WHERE SUBGROUP IS NOT NULL) AS has_history
FROM ip LEFT JOIN store_master s ON ip.store_id = s.STORE_ID
WHERE ip.subgroup IS NOT NULL GROUP BY ip.subgroup"""

BACKTEST_SPLIT_COUNTS = _with(WIDE, DAILY_ACTUALS_CTE) + f""", tr AS (
  SELECT subgroup, count(*) AS n FROM ({_grain(_KEYS + ', quantity, date, store_subgroup_date_id', "WHERE date < DATE '2023-01-01'")}) t
  WHERE subgroup IS NOT NULL GROUP BY subgroup),
ho AS (SELECT subgroup, count(*) AS n, sum(total_sales) AS s FROM da
  WHERE subgroup IS NOT NULL AND date BETWEEN DATE '2023-01-01' AND DATE '2023-01-08' GROUP BY subgroup)
SELECT coalesce(tr.subgroup, ho.subgroup) AS subgroup, coalesce(tr.n, 0)::BIGINT AS train_rows,
  coalesce(ho.n, 0)::BIGINT AS holdout_rows, coalesce(ho.s, 0.0) AS holdout_sales
FROM tr FULL OUTER JOIN ho ON tr.subgroup = ho.subgroup"""

REALISED_PROFIT = _with(WIDE, DAILY_ACTUALS_CTE) + """, per AS (
  SELECT subgroup, count(*)::BIGINT AS n_rows, coalesce(sum(total_sales - costos * quantity), 0.0) AS realised_profit
  FROM da WHERE subgroup IS NOT NULL AND date BETWEEN DATE '2023-01-01' AND DATE '2023-01-08' GROUP BY subgroup)
SELECT *, sum(realised_profit) OVER () AS total_realised_profit FROM per"""

HORIZON_FEATURE_IMPUTATION = _with(WIDE, ID_PARTS) + """, prof AS (
  SELECT subgroup, weekday, day, avg(quantity) AS q, avg(base_price) AS b, avg(costos) AS c, avg(price) AS p
  FROM wide WHERE subgroup IS NOT NULL AND date IS NOT NULL GROUP BY subgroup, weekday, day),
sm AS (SELECT subgroup, avg(quantity) AS q, avg(base_price) AS b, avg(costos) AS c, avg(price) AS p
  FROM wide WHERE subgroup IS NOT NULL GROUP BY subgroup),
f AS (
  SELECT ip.STORE_SUBGROUP_DATE_ID, ip.subgroup, ip.date,
    greatest(0.0, coalesce(prof.q, sm.q, 0.0)) AS quantity, greatest(0.0, coalesce(prof.b, sm.b, 0.0)) AS base_price,
    greatest(0.0, coalesce(prof.c, sm.c, 0.0)) AS costos, greatest(0.0, coalesce(prof.p, sm.p, 0.0)) AS price
  FROM ip LEFT JOIN prof ON prof.subgroup = ip.subgroup AND prof.weekday = isodow(ip.date) AND prof.day = day(ip.date)
  LEFT JOIN sm ON sm.subgroup = ip.subgroup WHERE ip.date IS NOT NULL)
SELECT *, price / nullif(base_price, 0) AS avg_price_ratio, price / nullif(costos, 0) AS avg_profit_ratio FROM f"""

DENSE_SALES_GRID = _with(WIDE, DAILY_SALES_CTE, LEVELS_CTE) + """SELECT d.date, st.level AS store_id, sg.level AS subgroup, isodow(d.date)::INT AS weekday,
  coalesce(ds.total_sales, 0.0) AS total_sales
FROM (SELECT unnest(generate_series(DATE '2022-12-25', DATE '2023-01-01', INTERVAL 1 DAY))::DATE AS date) d
CROSS JOIN (SELECT level FROM levels WHERE dimension = 'store_id') st
CROSS JOIN (SELECT level FROM levels WHERE dimension = 'subgroup') sg
LEFT JOIN ds ON ds.date = d.date AND ds.store_id = st.level AND ds.subgroup = sg.level"""

LINEAR_BASELINE_FORECAST = _with(WIDE, DAILY_SALES_CTE, LEVELS_CTE, ID_PARTS, _dense_fit("2023-12-25", "2024-01-01")) + """SELECT ip.STORE_SUBGROUP_DATE_ID, ip.id_order, w.weekday_effect + s.store_effect + g.subgroup_effect AS prediction
FROM ip LEFT JOIN fit_wd w ON w.weekday = isodow(ip.date)
LEFT JOIN fit_st s ON s.store_id = ip.store_id
LEFT JOIN fit_sg g ON g.subgroup = CASE WHEN ip.subgroup = 'Snow Sleds' THEN 'Tents' ELSE ip.subgroup END"""

LINEAR_BASELINE_BACKTEST_R2 = _with(WIDE, DAILY_SALES_CTE, LEVELS_CTE, _dense_fit("2022-12-25", "2023-01-01")) + """, grid AS (
  SELECT d.date, st.level AS store_id, sg.level AS subgroup, coalesce(ds.total_sales, 0.0) AS y,
         w.weekday_effect + fs.store_effect + fg.subgroup_effect AS yhat
  FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2023-01-08', INTERVAL 1 DAY))::DATE AS date) d
  CROSS JOIN (SELECT level FROM levels WHERE dimension = 'store_id') st
  CROSS JOIN (SELECT level FROM levels WHERE dimension = 'subgroup') sg
  LEFT JOIN ds ON ds.date = d.date AND ds.store_id = st.level AND ds.subgroup = sg.level
  LEFT JOIN fit_wd w ON w.weekday = isodow(d.date)
  LEFT JOIN fit_st fs ON fs.store_id = st.level
  LEFT JOIN fit_sg fg ON fg.subgroup = sg.level)
SELECT DATE '2022-12-25' AS fit_start, DATE '2023-01-01' AS fit_end, DATE '2023-01-01' AS score_start,
  DATE '2023-01-08' AS score_end, count(*)::BIGINT AS score_cells,
  CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - yhat) * (y - yhat)) / (var_pop(y) * count(*)) END AS r2
FROM grid"""

_KNOWN = """known AS (
  SELECT t.*, t.STORE_ID IN (SELECT STORE_ID FROM store_master WHERE STORE_ID IS NOT NULL) AS store_known,
         t.SKU IN (SELECT sku FROM product_master WHERE sku IS NOT NULL) AS sku_known,
         EXISTS (SELECT 1 FROM product_master m WHERE m.sku = t.SKU AND m.subgroup = t.SUBGROUP) AS pair_known
  FROM txn_lines t)"""

SALE_LINE_QUALITY_REPORT = _with(_KNOWN) + f"""SELECT 'bad_date' AS "check", (count(*) FILTER (WHERE {_iso('DATE')} IS NULL))::BIGINT AS line_count FROM known
UNION ALL SELECT 'repeated_line', ((SELECT count(*) FROM txn_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM txn_lines)))::BIGINT
UNION ALL SELECT 'unknown_store', (count(*) FILTER (WHERE NOT coalesce(store_known, false)))::BIGINT FROM known
UNION ALL SELECT 'unknown_sku', (count(*) FILTER (WHERE NOT coalesce(sku_known, false)))::BIGINT FROM known
UNION ALL SELECT 'subgroup_mismatch', (count(*) FILTER (WHERE sku_known AND NOT pair_known))::BIGINT FROM known
UNION ALL SELECT 'null_price', (count(*) FILTER (WHERE PRICE IS NULL))::BIGINT FROM known
UNION ALL SELECT 'null_quantity', (count(*) FILTER (WHERE QUANTITY IS NULL))::BIGINT FROM known
UNION ALL SELECT 'null_total_sales', (count(*) FILTER (WHERE TOTAL_SALES IS NULL))::BIGINT FROM known
UNION ALL SELECT 'negative_quantity', (count(*) FILTER (WHERE QUANTITY < 0))::BIGINT FROM known
UNION ALL SELECT 'id_mismatch', (count(*) FILTER (WHERE STORE_SUBGROUP_DATE_ID IS DISTINCT FROM
  coalesce(STORE_ID, '') || '_' || coalesce(SUBGROUP, '') || '_' || coalesce(DATE, '')))::BIGINT FROM known"""

SKU_SUBGROUP_MISMATCHES = _with(_KNOWN) + """SELECT k.SKU, k.SUBGROUP AS line_subgroup,
  (SELECT list_sort(list(DISTINCT m.subgroup)) FROM product_master m WHERE m.sku = k.SKU) AS master_subgroups,
  count(*)::BIGINT AS line_count
FROM known k WHERE k.sku_known AND NOT k.pair_known GROUP BY k.SKU, k.SUBGROUP"""

SKU_MULTI_PRICE_GROUPS = """SELECT g.sku, list_sort(list(DISTINCT g.price_group_id) FILTER (WHERE g.price_group_id IS NOT NULL)) AS price_group_ids,
  count(*)::BIGINT AS group_rows,
  (SELECT count(*) FROM txn_lines t WHERE t.SKU = g.sku)::BIGINT AS line_count
FROM product_groups g WHERE g.sku IS NOT NULL GROUP BY g.sku HAVING count(*) >= 2"""

CLOSED_STORE_FORECAST_IDS = _with(ID_PARTS) + f"""SELECT ip.STORE_SUBGROUP_DATE_ID, ip.store_id, ip.date, {_flex('s.CLOSEDATE')} AS closedate
FROM ip JOIN store_master s ON s.STORE_ID = ip.store_id
WHERE ip.date IS NOT NULL AND {_flex('s.CLOSEDATE')} IS NOT NULL AND {_flex('s.CLOSEDATE')} <= ip.date"""


def _parse_report(c: str, prefix: str) -> str:
    """Parsed date, format name and ambiguity flag of ``c``, named ``<prefix>date`` etc."""
    ymd, dmy, mdy = _flex_parts(c)
    fmt = (f"CASE WHEN {c} IS NULL THEN NULL WHEN {ymd} IS NOT NULL THEN 'ymd' WHEN {dmy} IS NOT NULL THEN 'dmy' "
           f"WHEN {mdy} IS NOT NULL THEN 'mdy' ELSE 'none' END")
    amb = (f"CASE WHEN {c} IS NULL THEN NULL ELSE coalesce({dmy} IS NOT NULL AND {mdy} IS NOT NULL AND {dmy} <> {mdy}, false) END")
    return f"{_flex(c)} AS {prefix}date, {fmt} AS {prefix}_format, {amb} AS {prefix}_ambiguous"


STORE_DATE_PARSE_REPORT = f"""SELECT STORE_ID, OPENDATE, {_parse_report('OPENDATE', 'open')}, CLOSEDATE, {_parse_report('CLOSEDATE', 'close')}
FROM store_master"""

CUSTOMER_CITY_MISMATCHES = """WITH pairs AS (
  SELECT city, state, count(*)::BIGINT AS customers, count(loyalty_number)::BIGINT AS loyal_customers
  FROM customer_data WHERE city IS NOT NULL AND state IS NOT NULL GROUP BY city, state)
SELECT p.city, p.state, p.customers, p.loyal_customers, min(s.CITY) AS store_city
FROM pairs p JOIN store_master s ON lower(trim(s.CITY)) = lower(trim(p.city)) AND lower(trim(s.STATE)) = lower(trim(p.state))
WHERE NOT EXISTS (SELECT 1 FROM store_master e WHERE e.CITY = p.city AND e.STATE = p.state)
GROUP BY p.city, p.state, p.customers, p.loyal_customers"""

REGIONAL_OUTLIER_REPORT = _with(WIDE, TRAINING_GRAIN_CTE) + """, rg AS (SELECT * FROM tg WHERE region IS NOT NULL),
ranked AS (
  SELECT subgroup, region, store_id, total_sales,
         row_number() OVER (PARTITION BY subgroup, region, store_id ORDER BY total_sales) - 1 AS pos,
         count(*) OVER (PARTITION BY subgroup, region, store_id) AS n
  FROM rg WHERE subgroup IS NOT NULL AND store_id IS NOT NULL AND total_sales IS NOT NULL),
q AS (
  SELECT subgroup, region, store_id,
         max(total_sales) FILTER (WHERE pos = floor((n - 1) * 0.25 + 0.5)) AS q1,
         max(total_sales) FILTER (WHERE pos = floor((n - 1) * 0.75 + 0.5)) AS q3
  FROM ranked GROUP BY subgroup, region, store_id),
kept AS (
  SELECT rg.subgroup, rg.region FROM rg JOIN q ON rg.subgroup = q.subgroup AND rg.region = q.region AND rg.store_id = q.store_id
  WHERE rg.total_sales BETWEEN q.q1 - 3.5 * (q.q3 - q.q1) AND q.q3 + 3.5 * (q.q3 - q.q1)),
b AS (SELECT subgroup, region, count(*) AS n FROM rg WHERE subgroup IS NOT NULL GROUP BY subgroup, region),
a AS (SELECT subgroup, region, count(*) AS n FROM kept GROUP BY subgroup, region)
SELECT b.subgroup, b.region, b.n::BIGINT AS rows_before, (b.n - coalesce(a.n, 0))::BIGINT AS rows_removed,
  CASE WHEN b.n > 0 THEN 100.0 * (b.n - coalesce(a.n, 0)) / b.n ELSE 0.0 END AS pct_removed
FROM b LEFT JOIN a ON a.subgroup = b.subgroup AND a.region = b.region"""

# Query name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "training_grain": TRAINING_GRAIN,
    "backtest_grain": BACKTEST_GRAIN,
    "daily_actuals": DAILY_ACTUALS,
    "daily_store_subgroup_sales": DAILY_STORE_SUBGROUP_SALES,
    "daily_region_subgroup_sales": DAILY_REGION_SUBGROUP_SALES,
    "segment_daily_series": SEGMENT_DAILY_SERIES,
    "daily_price_profile": DAILY_PRICE_PROFILE,
    "dimension_levels": DIMENSION_LEVELS,
    "weekday_price_means": WEEKDAY_PRICE_MEANS,
    "calendar_profile": CALENDAR_PROFILE,
    "segment_means": SEGMENT_MEANS,
    "store_sales_fences": STORE_SALES_FENCES,
    "outlier_filtered_grain": OUTLIER_FILTERED_GRAIN,
    "outlier_report": OUTLIER_REPORT,
    "regional_outlier_report": REGIONAL_OUTLIER_REPORT,
    "forecast_segments": FORECAST_SEGMENTS,
    "backtest_split_counts": BACKTEST_SPLIT_COUNTS,
    "realised_profit": REALISED_PROFIT,
    "horizon_feature_imputation": HORIZON_FEATURE_IMPUTATION,
    "sale_line_quality_report": SALE_LINE_QUALITY_REPORT,
    "sku_subgroup_mismatches": SKU_SUBGROUP_MISMATCHES,
    "sku_multi_price_groups": SKU_MULTI_PRICE_GROUPS,
    "closed_store_forecast_ids": CLOSED_STORE_FORECAST_IDS,
    "store_date_parse_report": STORE_DATE_PARSE_REPORT,
    "customer_city_mismatches": CUSTOMER_CITY_MISMATCHES,
}
