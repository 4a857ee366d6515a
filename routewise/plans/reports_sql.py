"""Reference SQL (DuckDB dialect) stating what each raw-table report returns.

Each constant reads the tables as views named ``payment_attempts``,
``provider_fees`` and ``attempt_files``; the tests compare the Spark jobs with
these plain single-node formulations.
"""

COLUMN_INFO_SQL = """
WITH c AS (
  SELECT count(*) AS total, count(row_id) AS n0, count(tmsp) AS n1, count(country) AS n2, count(amount) AS n3,
         count(success) AS n4, count(PSP) AS n5, count(three_d_secured) AS n6, count(card) AS n7
  FROM payment_attempts)
SELECT CAST(v.position AS INTEGER) AS position, v."column", v.data_type,
       CAST(CASE v.position WHEN 0 THEN n0 WHEN 1 THEN n1 WHEN 2 THEN n2 WHEN 3 THEN n3 WHEN 4 THEN n4
                            WHEN 5 THEN n5 WHEN 6 THEN n6 ELSE n7 END AS BIGINT) AS non_null,
       CAST(total AS BIGINT) AS total_rows
FROM c, (VALUES (0, 'row_id', 'bigint'), (1, 'tmsp', 'timestamp_ntz'), (2, 'country', 'string'),
                (3, 'amount', 'double'), (4, 'success', 'int'), (5, 'PSP', 'string'),
                (6, 'three_d_secured', 'int'), (7, 'card', 'string')) AS v(position, "column", data_type)
"""

DESCRIBE_COLUMNS_SQL = """
WITH m AS (
  SELECT CAST(amount AS DOUBLE) AS amount, CAST(success AS DOUBLE) AS success,
         CAST(three_d_secured AS DOUBLE) AS three_d_secured, epoch_us(tmsp) / 1e6 AS tmsp
  FROM payment_attempts),
u AS (
  SELECT 'amount' AS "column", amount AS v FROM m UNION ALL
  SELECT 'success', success FROM m UNION ALL
  SELECT 'three_d_secured', three_d_secured FROM m UNION ALL
  SELECT 'tmsp', tmsp FROM m)
SELECT "column", CAST(count(v) AS BIGINT) AS count, avg(v) AS mean,
       CASE WHEN "column" = 'tmsp' THEN NULL ELSE stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM u GROUP BY "column"
"""

PROFILE_TABLE_SQL = """
WITH dups AS (SELECT CAST(count(*) FILTER (WHERE rn > 1) AS BIGINT) AS duplicate_rows FROM (
  SELECT row_number() OVER (PARTITION BY tmsp, country, amount, success, PSP, three_d_secured, card) AS rn
  FROM payment_attempts)),
u AS (
  SELECT 'tmsp' AS "column", CAST(tmsp AS VARCHAR) AS v, NULL::DOUBLE AS x FROM payment_attempts UNION ALL
  SELECT 'country', country, NULL FROM payment_attempts UNION ALL
  SELECT 'amount', CAST(amount AS VARCHAR), amount FROM payment_attempts UNION ALL
  SELECT 'success', CAST(success AS VARCHAR), success FROM payment_attempts UNION ALL
  SELECT 'PSP', PSP, NULL FROM payment_attempts UNION ALL
  SELECT 'three_d_secured', CAST(three_d_secured AS VARCHAR), three_d_secured FROM payment_attempts UNION ALL
  SELECT 'card', card, NULL FROM payment_attempts),
num AS (SELECT * FROM (VALUES ('amount'), ('success'), ('three_d_secured')) t("column")),
freq AS (SELECT "column", v, count(*) AS n FROM u WHERE v IS NOT NULL GROUP BY ALL),
top AS (SELECT "column", max(n) AS top_count, count(*) AS distinct_values FROM freq GROUP BY ALL),
mom AS (
  SELECT "column", count(*) FILTER (WHERE v IS NULL) AS missing,
         count(*) FILTER (WHERE x = 0) AS zeros, count(x) AS n,
         avg(x) AS mu FROM u GROUP BY ALL),
cm AS (
  SELECT u."column", avg(power(x - mu, 2)) AS m2, avg(power(x - mu, 3)) AS m3
  FROM u JOIN mom USING ("column") WHERE x IS NOT NULL GROUP BY ALL)
SELECT mom."column", CAST(missing AS BIGINT) AS missing, CAST(coalesce(distinct_values, 0) AS BIGINT) AS "distinct",
       CASE WHEN mom."column" IN (SELECT "column" FROM num) THEN CAST(zeros AS BIGINT) END AS zeros,
       CAST(coalesce(top_count, 0) AS BIGINT) AS top_count,
       CASE WHEN mom."column" IN (SELECT "column" FROM num) AND m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       duplicate_rows
FROM mom LEFT JOIN top USING ("column") LEFT JOIN cm USING ("column"), dups
"""

CORRELATION_MATRIX_SQL = """
WITH c AS (SELECT CAST(amount AS DOUBLE) AS amount, CAST(success AS DOUBLE) AS success,
                  CAST(three_d_secured AS DOUBLE) AS three_d_secured FROM payment_attempts),
p AS (
  SELECT 'amount' AS x, 'success' AS y, regr_sxy(amount, success) sxy, regr_sxx(amount, success) sxx, regr_syy(amount, success) syy, regr_count(amount, success) n FROM c UNION ALL
  SELECT 'amount', 'three_d_secured', regr_sxy(amount, three_d_secured), regr_sxx(amount, three_d_secured), regr_syy(amount, three_d_secured), regr_count(amount, three_d_secured) FROM c UNION ALL
  SELECT 'success', 'three_d_secured', regr_sxy(success, three_d_secured), regr_sxx(success, three_d_secured), regr_syy(success, three_d_secured), regr_count(success, three_d_secured) FROM c UNION ALL
  SELECT 'amount', 'amount', regr_sxy(amount, amount), regr_sxx(amount, amount), regr_syy(amount, amount), regr_count(amount, amount) FROM c UNION ALL
  SELECT 'success', 'success', regr_sxy(success, success), regr_sxx(success, success), regr_syy(success, success), regr_count(success, success) FROM c UNION ALL
  SELECT 'three_d_secured', 'three_d_secured', regr_sxy(three_d_secured, three_d_secured), regr_sxx(three_d_secured, three_d_secured), regr_syy(three_d_secured, three_d_secured), regr_count(three_d_secured, three_d_secured) FROM c),
r AS (SELECT x, y, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN CASE WHEN x = y THEN 1.0 ELSE sxy / sqrt(sxx * syy) END END AS r FROM p)
SELECT x, y, r FROM r UNION ALL SELECT y, x, r FROM r WHERE x <> y
"""

_HISTOGRAM_BODY = """
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi, count(v) AS n FROM vals),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(100) t(i)),
c AS (SELECT CAST(least(floor((v - lo) / ((hi - lo) / 100)), 99) AS INTEGER) AS bin, count(*) AS n
      FROM vals, b WHERE v IS NOT NULL GROUP BY ALL)
SELECT bins.bin, lo + bins.bin * (hi - lo) / 100 AS lower, lo + (bins.bin + 1) * (hi - lo) / 100 AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM bins CROSS JOIN b LEFT JOIN c USING (bin) WHERE b.n > 0
"""

AMOUNT_HISTOGRAM_SQL = (
    "WITH vals AS (SELECT CAST(amount AS DOUBLE) AS v FROM payment_attempts WHERE amount IS NOT NULL),"
    + _HISTOGRAM_BODY
)

AMOUNT_MEDIAN_SQL = "SELECT CAST(median(amount) AS DOUBLE) AS median FROM payment_attempts"

AMOUNT_DECILE_SUCCESS_RATES_SQL = """
WITH a AS (SELECT amount, success, count(*) OVER () AS n,
                  rank() OVER (ORDER BY amount) - 1 AS s FROM payment_attempts WHERE amount IS NOT NULL)
SELECT CAST(floor(10 * s / n) AS INTEGER) AS decile, min(amount) AS min_amount, max(amount) AS max_amount,
       CAST(count(success) AS BIGINT) AS attempts, avg(success) AS rate
FROM a GROUP BY 1
"""

CATEGORY_COUNTS_SQL = """
SELECT 'country' AS dimension, country AS value, CAST(count(*) AS BIGINT) AS count FROM payment_attempts WHERE country IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'PSP', PSP, count(*) FROM payment_attempts WHERE PSP IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'card', card, count(*) FROM payment_attempts WHERE card IS NOT NULL GROUP BY ALL
"""

FLAG_SHARES_SQL = """
WITH c AS (
  SELECT 'success' AS dimension, success AS value, count(*) AS count FROM payment_attempts WHERE success IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'three_d_secured', three_d_secured, count(*) FROM payment_attempts WHERE three_d_secured IS NOT NULL GROUP BY ALL)
SELECT dimension, CAST(value AS INTEGER) AS value, CAST(count AS BIGINT) AS count,
       100.0 * count / sum(count) OVER (PARTITION BY dimension) AS percent FROM c
"""

SUCCESS_RATE_BY_SQL = """
SELECT 'country' AS dimension, country AS value, CAST(count(success) AS BIGINT) AS attempts, avg(success) AS rate FROM payment_attempts WHERE country IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'PSP', PSP, count(success), avg(success) FROM payment_attempts WHERE PSP IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'card', card, count(success), avg(success) FROM payment_attempts WHERE card IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'three_d_secured', CAST(three_d_secured AS VARCHAR), count(success), avg(success) FROM payment_attempts WHERE three_d_secured IS NOT NULL GROUP BY ALL
"""

OVERALL_SUCCESS_RATE_SQL = (
    "SELECT CAST(count(success) AS BIGINT) AS attempts, avg(success) AS rate FROM payment_attempts"
)

VOLUME_AND_RATE_BY_HOUR_SQL = """
SELECT CAST(hour(tmsp) AS INTEGER) AS hour, CAST(count(success) AS BIGINT) AS attempts, avg(success) AS rate
FROM payment_attempts WHERE tmsp IS NOT NULL GROUP BY 1
"""

VOLUME_AND_RATE_BY_WEEKDAY_SQL = """
SELECT CAST(isodow(tmsp) - 1 AS INTEGER) AS weekday, CAST(count(success) AS BIGINT) AS attempts, avg(success) AS rate
FROM payment_attempts WHERE tmsp IS NOT NULL GROUP BY 1
"""

VOLUME_AND_RATE_BY_DATE_SQL = """
SELECT CAST(tmsp AS DATE) AS date, CAST(count(success) AS BIGINT) AS attempts, avg(success) AS rate
FROM payment_attempts WHERE tmsp IS NOT NULL GROUP BY 1
"""

HOUR_WEEKDAY_SUCCESS_GRID_SQL = """
SELECT CAST(isodow(tmsp) - 1 AS INTEGER) AS weekday, CAST(hour(tmsp) AS INTEGER) AS hour,
       CAST(count(success) AS BIGINT) AS attempts, avg(success) AS rate
FROM payment_attempts WHERE tmsp IS NOT NULL GROUP BY 1, 2
"""

COUNTRY_CARD_SUCCESS_GRID_SQL = """
SELECT country, card, CAST(count(success) AS BIGINT) AS attempts, avg(success) AS rate
FROM payment_attempts WHERE country IS NOT NULL AND card IS NOT NULL GROUP BY 1, 2
"""

_SHARE_TEMPLATE = """
WITH r AS (SELECT {bucket} AS {bname}, {cat} AS {cname} FROM payment_attempts WHERE {where}),
n AS (SELECT {bname}, {cname}, count(*) AS n FROM r GROUP BY ALL),
t AS (SELECT {bname}, sum(n) AS total FROM n GROUP BY ALL),
g AS (SELECT * FROM (SELECT DISTINCT {bname} FROM r) CROSS JOIN (SELECT DISTINCT {cname} FROM r))
SELECT g.{bname}, g.{cname}, 100.0 * coalesce(n.n, 0) / t.total AS percent
FROM g JOIN t USING ({bname}) LEFT JOIN n USING ({bname}, {cname})
"""

HOURLY_COUNTRY_SHARE_SQL = _SHARE_TEMPLATE.format(
    bucket="CAST(hour(tmsp) AS INTEGER)", bname="hour", cat="country", cname="country",
    where="tmsp IS NOT NULL AND country IS NOT NULL AND success IS NOT NULL",
)

HOURLY_PROVIDER_SHARE_SQL = _SHARE_TEMPLATE.format(
    bucket="CAST(hour(tmsp) AS INTEGER)", bname="hour", cat="PSP", cname="PSP",
    where="tmsp IS NOT NULL AND PSP IS NOT NULL AND success IS NOT NULL",
)

DAILY_PROVIDER_SHARE_SQL = _SHARE_TEMPLATE.format(
    bucket="CAST(tmsp AS DATE)", bname="date", cat="PSP", cname="PSP", where="tmsp IS NOT NULL AND PSP IS NOT NULL"
)

WEEKDAY_CARD_RATE_SQL = """
WITH r AS (SELECT CAST(isodow(tmsp) - 1 AS INTEGER) AS weekday, card, success FROM payment_attempts
           WHERE tmsp IS NOT NULL AND card IS NOT NULL),
a AS (SELECT weekday, card, avg(success) AS rate FROM r GROUP BY ALL),
g AS (SELECT * FROM (SELECT DISTINCT weekday FROM r) CROSS JOIN (SELECT DISTINCT card FROM r))
SELECT g.weekday, g.card, a.rate FROM g LEFT JOIN a USING (weekday, card)
"""

WEEKDAY_3DS_RATE_SQL = """
WITH r AS (SELECT CAST(isodow(tmsp) - 1 AS INTEGER) AS weekday, three_d_secured, success FROM payment_attempts
           WHERE tmsp IS NOT NULL AND three_d_secured IS NOT NULL),
a AS (SELECT weekday, three_d_secured, avg(success) AS rate FROM r GROUP BY ALL),
g AS (SELECT * FROM (SELECT DISTINCT weekday FROM r) CROSS JOIN (SELECT DISTINCT three_d_secured FROM r))
SELECT g.weekday, CAST(g.three_d_secured AS INTEGER) AS three_d_secured, a.rate FROM g LEFT JOIN a USING (weekday, three_d_secured)
"""

ROLLING_DAILY_VOLUME_SQL = """
WITH d AS (SELECT CAST(tmsp AS DATE) AS date, count(success) AS attempts FROM payment_attempts
           WHERE tmsp IS NOT NULL GROUP BY 1)
SELECT date, CAST(attempts AS BIGINT) AS attempts,
       CASE WHEN count(*) OVER w = 3 THEN avg(attempts) OVER w END AS rolling_mean_3
FROM d WINDOW w AS (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

DAY_LABELS_SQL = """
SELECT DISTINCT CAST(tmsp AS DATE) AS date,
       strftime(CAST(tmsp AS DATE), '%m-%d') || ' ' ||
       (['Mo', 'Di', 'Mi', 'Do', 'Fr', 'Sa', 'So'])[isodow(tmsp)] AS label
FROM payment_attempts WHERE tmsp IS NOT NULL
"""

FIRST_ROWS_SQL = "SELECT * FROM payment_attempts ORDER BY row_id LIMIT 5"

DEDUPLICATE_ATTEMPTS_SQL = """
SELECT min(row_id) AS row_id, tmsp, country, amount, success, PSP, three_d_secured, card
FROM payment_attempts GROUP BY ALL
"""

DUPLICATE_REPORT_SQL = """
SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, CAST(count(*) AS BIGINT) AS copies
FROM payment_attempts GROUP BY tmsp, country, amount, success, PSP, three_d_secured, card HAVING count(*) >= 2
"""

ROW_SLICE_SQL = """
SELECT * FROM (
  SELECT min(row_id) AS row_id, tmsp, country, amount, success, PSP, three_d_secured, card
  FROM payment_attempts GROUP BY ALL) ORDER BY row_id LIMIT 50 OFFSET 100
"""

QUARANTINE_INVALID_ATTEMPTS_SQL = """
SELECT row_id,
  CASE WHEN tmsp IS NULL THEN 'null_tmsp'
       WHEN PSP IS NULL OR PSP NOT IN (SELECT PSP FROM provider_fees WHERE schedule = 'reference') THEN 'unknown_psp'
       ELSE 'bad_success' END AS reason
FROM payment_attempts
WHERE tmsp IS NULL OR PSP IS NULL OR PSP NOT IN (SELECT PSP FROM provider_fees WHERE schedule = 'reference')
   OR success IS NULL OR success NOT IN (0, 1)
"""
