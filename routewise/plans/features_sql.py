"""Reference SQL (DuckDB dialect) for the feature, vocabulary and split jobs."""

from routewise.plans.retry_reports_sql import SEQUENCE_CTE, USABLE_CTE

_CALENDAR = """
  CAST(month(tmsp) AS BIGINT) AS month, CAST(weekofyear(tmsp) AS BIGINT) AS week, CAST(day(tmsp) AS BIGINT) AS day,
  CAST(isodow(tmsp) - 1 AS BIGINT) AS dow, CAST(hour(tmsp) AS BIGINT) AS hour, CAST(second(tmsp) AS BIGINT) AS second,
  isodow(tmsp) >= 6 AS is_weekend, hour(tmsp) >= 8 AND hour(tmsp) < 20 AS is_business_hours,
  sin(2 * pi() * day(tmsp) / 31) AS day_sin, cos(2 * pi() * day(tmsp) / 31) AS day_cos,
  sin(2 * pi() * (isodow(tmsp) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(tmsp) - 1) / 7) AS dow_cos,
  sin(2 * pi() * hour(tmsp) / 24) AS hour_sin, cos(2 * pi() * hour(tmsp) / 24) AS hour_cos"""

_FEES = """
fees AS (SELECT PSP, any_value(cost_if_success) AS cs, any_value(cost_if_failure) AS cf
         FROM provider_fees WHERE schedule = 'reference' GROUP BY PSP)"""

ANALYSIS_FEATURES_SQL = f"""WITH {SEQUENCE_CTE}, {_FEES}
SELECT row_id, tmsp, country, amount, success, seq.PSP, three_d_secured, card, {_CALENDAR},
       CASE WHEN success = 1 THEN cs WHEN success = 0 THEN cf END AS cost,
       timedelta, is_retry, retry_count, switch_step AS PSP_switch
FROM seq JOIN fees USING (PSP)"""

_VOCAB = """
vocab AS (
  SELECT feature, CAST(row_number() OVER (PARTITION BY feature ORDER BY value ASC NULLS LAST) - 1 AS INTEGER) AS position, value
  FROM (SELECT DISTINCT 'country' AS feature, country AS value FROM {src}
        UNION SELECT DISTINCT 'card', card FROM {src}
        UNION SELECT DISTINCT 'PSP', PSP FROM {src}))"""

FIT_VOCABULARY_SQL = "WITH " + _VOCAB.format(src="payment_attempts") + " SELECT feature, position, value FROM vocab"


def _onehot(feature: str, column: str) -> str:
    return (
        f"(SELECT list(CASE WHEN v.value IS NOT DISTINCT FROM {column} THEN 1.0 ELSE 0.0 END ORDER BY v.position) "
        f"FROM vocab v WHERE v.feature = '{feature}')"
    )


MODEL_FEATURES_SQL = f"""WITH {SEQUENCE_CTE}, {_FEES}, {_VOCAB.format(src="payment_attempts")}
SELECT row_id, amount, success, three_d_secured, {_CALENDAR},
       cs AS cost_if_success, cf AS cost_if_failure, timedelta, is_retry, retry_count, true AS PSP_switch,
       {_onehot('country', 'seq.country')} AS country_onehot, {_onehot('card', 'seq.card')} AS card_onehot,
       {_onehot('PSP', 'seq.PSP')} AS PSP_onehot
FROM seq JOIN fees USING (PSP)"""

PROVIDER_MODEL_FEATURES_SQL = f"""WITH {SEQUENCE_CTE}, {_FEES},
vocab AS (
  SELECT feature, CAST(row_number() OVER (PARTITION BY feature ORDER BY value ASC NULLS LAST) - 1 AS INTEGER) AS position, value
  FROM (SELECT DISTINCT 'country' AS feature, country AS value FROM usable UNION SELECT DISTINCT 'card', card FROM usable))
SELECT row_id, amount, success, seq.PSP, three_d_secured, {_CALENDAR},
       CASE WHEN success = 1 THEN cs WHEN success = 0 THEN cf END AS cost,
       timedelta, is_retry, retry_count, switch_step AS PSP_switch,
       {_onehot('country', 'seq.country')} AS country_onehot, {_onehot('card', 'seq.card')} AS card_onehot
FROM seq JOIN fees USING (PSP)"""

TRAIN_TEST_SPLIT_SQL = f"""WITH {USABLE_CTE},
o AS (SELECT row_id, row_number() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) AS k,
             count(*) OVER () AS n FROM usable)
SELECT row_id, k <= ceil(n / 5) AS is_test FROM o"""

RETRY_AUDIT_EXPORT_SQL = f"""WITH {SEQUENCE_CTE}
SELECT row_id, tmsp, timedelta, country, amount, three_d_secured, card, PSP, success, is_retry FROM seq"""

PROVIDER_CANDIDATES_SQL = f"""WITH {USABLE_CTE},
f AS (SELECT PSP, any_value(ordinal) AS ordinal, any_value(cost_if_success) AS cost_if_success,
             any_value(cost_if_failure) AS cost_if_failure FROM provider_fees WHERE schedule = 'reference' GROUP BY PSP)
SELECT row_id, f.PSP AS candidate, CAST(f.ordinal AS INTEGER) AS ordinal, f.cost_if_success, f.cost_if_failure
FROM usable CROSS JOIN f"""
