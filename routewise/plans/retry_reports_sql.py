"""Reference SQL (DuckDB dialect) for the file-order retry reports.

These use plain global windows ordered by ``row_id``, an independent
formulation of what the blocked Spark computation returns.
"""

USABLE_CTE = """
usable AS (
  SELECT min(row_id) AS row_id, tmsp, country, amount, success, PSP, three_d_secured, card
  FROM payment_attempts
  WHERE tmsp IS NOT NULL AND PSP IN (SELECT PSP FROM provider_fees WHERE schedule = 'reference')
  GROUP BY tmsp, country, amount, success, PSP, three_d_secured, card)"""

SEQUENCE_CTE = (
    USABLE_CTE
    + """,
prev AS (
  SELECT *, lag(row_id) OVER w AS prev_row_id, lag(PSP) OVER w AS prev_psp,
         CAST(coalesce(date_sub('second', lag(tmsp) OVER w, tmsp), 0) AS BIGINT) AS timedelta,
         coalesce(country = lag(country) OVER w AND amount = lag(amount) OVER w
                  AND three_d_secured = lag(three_d_secured) OVER w AND card = lag(card) OVER w, false) AS is_retry
  FROM usable WINDOW w AS (ORDER BY row_id)),
chained AS (
  SELECT *, max(CASE WHEN NOT is_retry THEN row_id END) OVER (ORDER BY row_id) AS chain_id,
         is_retry AND PSP <> prev_psp AS switch_step
  FROM prev),
seq AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY chain_id ORDER BY row_id) - 1 AS BIGINT) AS retry_count,
         bool_or(switch_step) OVER (PARTITION BY chain_id ORDER BY row_id) AS switch_sticky
  FROM chained)"""
)

TIME_SINCE_PREVIOUS_SQL = f"WITH {SEQUENCE_CTE} SELECT row_id, timedelta FROM seq"

DETECT_RETRIES_SQL = f"WITH {SEQUENCE_CTE} SELECT row_id, is_retry FROM seq"

RETRY_CHAINS_SQL = f"WITH {SEQUENCE_CTE} SELECT row_id, chain_id, retry_count FROM seq"

PSP_SWITCH_FLAGS_SQL = (
    f"WITH {SEQUENCE_CTE} SELECT row_id, true AS switch_constant, switch_step, switch_sticky FROM seq"
)

FILTER_RETRIES_SQL = f"""WITH {SEQUENCE_CTE}
SELECT row_id, tmsp, timedelta, country, amount, three_d_secured, card, PSP, success FROM seq WHERE is_retry"""

RETRY_GAP_HISTOGRAM_SQL = f"""WITH {SEQUENCE_CTE},
vals AS (SELECT CAST(timedelta AS DOUBLE) AS v FROM seq WHERE is_retry),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi, count(v) AS n FROM vals),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(100) t(i)),
c AS (SELECT CAST(least(floor((v - lo) / ((hi - lo) / 100)), 99) AS INTEGER) AS bin, count(*) AS n
      FROM vals, b GROUP BY ALL)
SELECT bins.bin, lo + bins.bin * (hi - lo) / 100 AS lower, lo + (bins.bin + 1) * (hi - lo) / 100 AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM bins CROSS JOIN b LEFT JOIN c USING (bin) WHERE b.n > 0"""

SLOW_RETRY_GAP_COUNTS_SQL = f"""WITH {SEQUENCE_CTE}
SELECT timedelta, is_retry, CAST(count(*) AS BIGINT) AS count FROM seq WHERE is_retry AND timedelta > 40 GROUP BY ALL"""

SLOW_RETRY_DISTINCT_GAPS_SQL = f"""WITH {SEQUENCE_CTE}
SELECT timedelta, min(row_id) AS first_row_id FROM seq WHERE is_retry AND timedelta > 60 GROUP BY ALL"""

SLOW_RETRY_TOTAL_SQL = f"""WITH {SEQUENCE_CTE}
SELECT CAST(count(*) AS BIGINT) AS slow_retries FROM seq WHERE is_retry AND timedelta > 60"""

OUT_OF_ORDER_ATTEMPTS_SQL = f"""WITH {SEQUENCE_CTE}
SELECT row_id, prev_row_id AS previous_row_id, timedelta FROM seq WHERE timedelta < 0"""

PROVIDER_SWITCH_MATRIX_SQL = f"""WITH {SEQUENCE_CTE}
SELECT prev_psp AS from_psp, PSP AS to_psp, CAST(count(*) AS BIGINT) AS retries, avg(success) AS rate
FROM seq WHERE is_retry GROUP BY ALL"""

RETRY_CHAIN_SUMMARY_SQL = f"""WITH {SEQUENCE_CTE}
SELECT chain_id, CAST(count(*) AS BIGINT) AS attempts, arg_min_null(tmsp, row_id) AS first_tmsp,
       arg_max_null(tmsp, row_id) AS last_tmsp, CAST(count(DISTINCT PSP) AS BIGINT) AS providers,
       CAST(count(*) FILTER (WHERE switch_step) AS BIGINT) AS switches,
       coalesce(bool_or(success = 1), false) AS any_success,
       CAST(arg_max_null(success, row_id) AS INTEGER) AS last_success
FROM seq GROUP BY chain_id"""

SUCCESS_BY_RETRY_POSITION_SQL = f"""WITH {SEQUENCE_CTE}
SELECT retry_count, CAST(count(success) AS BIGINT) AS attempts, avg(success) AS rate FROM seq GROUP BY ALL"""

SWITCH_EFFECT_ON_CHAIN_SUCCESS_SQL = f"""WITH {SEQUENCE_CTE},
c AS (SELECT chain_id, count(*) AS n, bool_or(switch_step) AS switched,
             coalesce(bool_or(success = 1), false) AS ok FROM seq GROUP BY chain_id)
SELECT switched, CAST(count(*) AS BIGINT) AS chains, avg(CAST(ok AS DOUBLE)) AS success_rate
FROM c WHERE n >= 2 GROUP BY ALL"""

RETRY_KEY_SKEW_SQL = f"""WITH {USABLE_CTE},
k AS (SELECT country, amount, three_d_secured, card, count(*) AS rows FROM usable
      WHERE country IS NOT NULL AND amount IS NOT NULL AND three_d_secured IS NOT NULL AND card IS NOT NULL
      GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, country, amount, three_d_secured, card) AS INTEGER) AS rank,
       country, amount, three_d_secured, card, CAST(rows AS BIGINT) AS rows,
       rows / (SELECT count(*) FROM usable) AS share
FROM k ORDER BY rows DESC, country, amount, three_d_secured, card LIMIT 10"""

CHAIN_OUTCOME_BY_FIRST_PROVIDER_SQL = f"""WITH {SEQUENCE_CTE},
c AS (SELECT chain_id, arg_min(PSP, row_id) AS first_psp, count(*) AS n,
             coalesce(bool_or(success = 1), false) AS ok FROM seq GROUP BY chain_id)
SELECT first_psp, CAST(count(*) AS BIGINT) AS chains, avg(n) AS mean_attempts,
       avg(CAST(ok AS DOUBLE)) AS success_rate
FROM c GROUP BY first_psp"""

CHAIN_COST_BY_PROVIDER_PATH_SQL = f"""WITH {SEQUENCE_CTE},
f AS (SELECT PSP, any_value(cost_if_success) AS cs, any_value(cost_if_failure) AS cf
      FROM provider_fees WHERE schedule = 'reference' GROUP BY PSP),
c AS (SELECT chain_id, string_agg(seq.PSP, ' > ' ORDER BY row_id) AS path, coalesce(bool_or(success = 1), false) AS ok,
             coalesce(sum(CASE success WHEN 1 THEN cs WHEN 0 THEN cf END), 0.0) AS cost
      FROM seq JOIN f ON f.PSP = seq.PSP GROUP BY chain_id)
SELECT path, CAST(count(*) AS BIGINT) AS chains, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS successful_chains,
       sum(cost) AS total_cost, sum(cost) / count(*) AS mean_cost
FROM c GROUP BY path"""
