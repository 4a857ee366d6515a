"""Approximate summaries against exact brute-force answers, within their promised error."""

from __future__ import annotations

from helpers import duck
from routewise.plans import reports

KEYED = "country IS NOT NULL AND amount IS NOT NULL AND three_d_secured IS NOT NULL AND card IS NOT NULL"


def test_distinct_keys_within_tolerance(spark, odd_dir):
    got = {r.country: r.keys for r in reports.approx_distinct_retry_keys(spark, odd_dir).collect()}
    con = duck(odd_dir)
    exact = dict(
        con.sql(
            f"SELECT country, count(DISTINCT (country, amount, three_d_secured, card)) FROM payment_attempts "
            f"WHERE {KEYED} GROUP BY country"
        ).fetchall()
    )
    exact[None] = con.sql(
        f"SELECT count(DISTINCT (country, amount, three_d_secured, card)) FROM payment_attempts WHERE {KEYED}"
    ).fetchall()[0][0]
    assert set(got) == set(exact)
    for country, n in exact.items():
        if n < 1000:
            assert got[country] == n
        else:
            assert abs(got[country] - n) <= 0.05 * n


def test_heavy_keys_within_tolerance(spark, odd_dir):
    got = {tuple(r[:4]): r.est_rows for r in reports.approx_heavy_retry_keys(spark, odd_dir).collect()}
    con = duck(odd_dir)
    n = con.sql(f"SELECT count(*) FROM payment_attempts WHERE {KEYED}").fetchall()[0][0]
    counts = {
        tuple(r[:4]): r[4]
        for r in con.sql(
            f"SELECT country, amount, three_d_secured, card, count(*) FROM payment_attempts WHERE {KEYED} GROUP BY ALL"
        ).fetchall()
    }
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.005 * n


def test_quantiles_rank_error(spark, odd_dir):
    rows = reports.approx_amount_quantiles(spark, odd_dir).orderBy("q").collect()
    values = sorted(v for (v,) in duck(odd_dir).sql("SELECT amount FROM payment_attempts WHERE amount IS NOT NULL").fetchall())
    n = len(values)
    assert [r.amount for r in rows] == sorted(r.amount for r in rows)
    for r in rows:
        first = next(i for i, v in enumerate(values) if v == r.amount) + 1
        last = n - next(i for i, v in enumerate(reversed(values)) if v == r.amount)
        target = r.q * n
        assert first - 0.01 * n <= target <= last + 0.01 * n
