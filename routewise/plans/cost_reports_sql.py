"""Reference SQL (DuckDB dialect) for realized fees, schedule comparison and segment routing."""

from routewise.plans.retry_reports_sql import USABLE_CTE

_OUTCOMES = f"""{USABLE_CTE},
fees AS (SELECT schedule, PSP, any_value(ordinal) AS ordinal, any_value(cost_if_success) AS cs,
                any_value(cost_if_failure) AS cf FROM provider_fees GROUP BY schedule, PSP),
outcomes AS (SELECT * FROM usable WHERE success IS NOT NULL)"""

PROVIDER_KPIS_SQL = f"""WITH {_OUTCOMES},
s AS (SELECT o.PSP, count(*) AS attempts, count(*) FILTER (WHERE success = 1) AS successes,
             sum(CASE WHEN success = 1 THEN cs ELSE cf END) AS realized_cost
      FROM outcomes o JOIN fees f ON f.PSP = o.PSP AND f.schedule = 'reference' GROUP BY o.PSP)
SELECT f.PSP, CAST(coalesce(attempts, 0) AS BIGINT) AS attempts, CAST(coalesce(successes, 0) AS BIGINT) AS successes,
       successes / attempts AS success_rate, coalesce(realized_cost, 0.0) AS realized_cost
FROM fees f LEFT JOIN s USING (PSP) WHERE f.schedule = 'reference'"""

DAILY_PROVIDER_KPIS_SQL = f"""WITH {_OUTCOMES}
SELECT CAST(tmsp AS DATE) AS date, o.PSP, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE success = 1) AS BIGINT) AS successes,
       count(*) FILTER (WHERE success = 1) / count(*) AS success_rate,
       sum(CASE WHEN success = 1 THEN cs ELSE cf END) AS realized_cost
FROM outcomes o JOIN fees f ON f.PSP = o.PSP AND f.schedule = 'reference' GROUP BY 1, 2"""

FEE_SCHEDULE_COMPARISON_SQL = f"""WITH {_OUTCOMES},
c AS (SELECT PSP, count(*) AS n, count(*) FILTER (WHERE success = 1) AS ok,
             count(*) FILTER (WHERE success = 0) AS ko FROM outcomes GROUP BY PSP)
SELECT schedule, f.PSP, CAST(coalesce(n, 0) AS BIGINT) AS attempts,
       coalesce(ok, 0) * cs + coalesce(ko, 0) * cf AS cost
FROM fees f LEFT JOIN c USING (PSP)"""

SEGMENT_RATE_ROUTING_SQL = f"""WITH {_OUTCOMES},
o AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) AS k,
             count(*) OVER () AS n FROM outcomes),
train AS (SELECT * FROM o WHERE k > ceil(n / 5)),
test AS (SELECT * FROM o WHERE k <= ceil(n / 5)),
seg AS (SELECT country, card, three_d_secured, PSP, avg(success) AS rate FROM train GROUP BY ALL),
overall AS (SELECT PSP, avg(success) AS rate FROM train GROUP BY ALL),
cand AS (
  SELECT t.row_id, f.PSP AS provider, f.ordinal, coalesce(s.rate, ov.rate) AS p, f.cs, f.cf
  FROM test t CROSS JOIN (SELECT * FROM fees WHERE schedule = 'reference') f
  LEFT JOIN seg s ON s.PSP = f.PSP AND s.country IS NOT DISTINCT FROM t.country
                  AND s.card IS NOT DISTINCT FROM t.card AND s.three_d_secured IS NOT DISTINCT FROM t.three_d_secured
  LEFT JOIN overall ov ON ov.PSP = f.PSP),
priced AS (SELECT *, p * cs + (1 - p) * cf AS cost FROM cand)
SELECT row_id, arg_min(provider, (cost, ordinal)) AS provider, arg_min(p, (cost, ordinal)) AS p_success,
       min(cost) AS min_cost
FROM priced GROUP BY row_id"""
