"""Properties of the model and routing jobs on the smallest tables."""

from __future__ import annotations

import math

from helpers import duck
from routewise.plans import cost_reports
from routewise.plans.retry_reports_sql import USABLE_CTE


def _model_rows(base_dir):
    sql = f"WITH {USABLE_CTE} SELECT count(*) FROM usable WHERE success IS NOT NULL AND amount IS NOT NULL AND three_d_secured IS NOT NULL"
    return duck(base_dir).sql(sql).fetchall()[0][0]


def test_provider_kpis_cover_schedule(spark, small_dir):
    rows = cost_reports.provider_kpis(spark, small_dir, "negotiated").collect()
    assert sorted(r.PSP for r in rows) == ["Goldcard", "Moneycard", "Simplecard", "UK_Card"]
