"""What the payment jobs return, in DuckDB's SQL."""

from __future__ import annotations

from routewise.plans.retry_reports_sql import USABLE_CTE

RECONSTRUCT_PAYMENTS_SQL = f"""
WITH {USABLE_CTE},
marked AS (
    SELECT *, country IS NULL OR amount IS NULL OR three_d_secured IS NULL OR card IS NULL
        OR coalesce(lag(success) OVER k = 1, false) OR lag(row_id) OVER k IS NULL
        OR tmsp - lag(tmsp) OVER k > INTERVAL 60 SECOND AS begins
    FROM usable
    WINDOW k AS (PARTITION BY country, amount, three_d_secured, card ORDER BY tmsp, row_id)
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY country, amount, three_d_secured, card ORDER BY tmsp, row_id) AS payment FROM marked
)
SELECT arg_min(row_id, (tmsp, row_id)) AS payment_id, count(*) AS attempts, min(tmsp) AS first_tmsp, max(tmsp) AS last_tmsp,
    arg_min(PSP, (tmsp, row_id)) AS first_psp, arg_max(PSP, (tmsp, row_id)) AS last_psp,
    coalesce(arg_max(coalesce(success, 0), (tmsp, row_id)) = 1, false) AS paid,
    coalesce(sum(CASE success WHEN 1 THEN cost_if_success WHEN 0 THEN cost_if_failure END), 0) AS fees
FROM numbered JOIN (SELECT * FROM provider_fees WHERE schedule = 'reference') USING (PSP)
GROUP BY country, amount, three_d_secured, card, payment
"""

STANDARDIZE_ATTEMPTS_SQL = r"""
WITH long AS (
    SELECT row_id, feature, value, regexp_replace(nfc_normalize(value), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') AS form
    FROM (SELECT row_id, country, PSP, card FROM payment_attempts) UNPIVOT (value FOR feature IN (country, PSP, card))
),
categories AS (SELECT *, regexp_replace(lower(form), '[\s\x{A0}_]+', '', 'g') AS category FROM long),
counted AS (SELECT feature, category, form, count(*) AS n FROM categories GROUP BY ALL),
standard AS (
    SELECT feature, category, form AS standard FROM counted
    QUALIFY row_number() OVER (PARTITION BY feature, category ORDER BY n DESC, form) = 1
),
fixed AS (
    SELECT row_id, max(standard) FILTER (feature = 'country') AS country, max(standard) FILTER (feature = 'PSP') AS PSP,
        max(standard) FILTER (feature = 'card') AS card
    FROM categories JOIN standard USING (feature, category) GROUP BY row_id
)
SELECT a.row_id, a.tmsp, f.country, a.amount, a.success, f.PSP, a.three_d_secured, f.card
FROM payment_attempts a LEFT JOIN fixed f USING (row_id)
"""
