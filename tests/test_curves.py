from __future__ import annotations

import numpy as np
import pytest

from aftercare.functions.curves import SurvivalCurve
from aftercare.operators.scoring import with_response
from aftercare.settings import RiskThresholds
from aftercare.tasks import MORTALITY


def test_daily_curve_uses_one_logarithm_and_no_higher_order_functions(spark, capsys):
    scores_df = spark.range(3).selectExpr(
        "'mortality' AS task", "array(1e-6, 0.3D, 1 - 1e-6)[int(id)] AS risk"
    )
    responses_df = with_response(
        scores_df, [SurvivalCurve(MORTALITY.on_daily_grid(), 0.8)], RiskThresholds()
    )
    responses_df.explain()
    plan = capsys.readouterr().out
    assert "lambdafunction" not in plan
    assert plan.count("ln(") == 1
    for row in responses_df.collect():
        survival = (1 - row.risk) ** ((np.arange(366) / 365) ** 0.8)
        assert row.survival_function[0].s_t == 1
        assert [point.t for point in row.survival_function] == list(range(366))
        assert [point.s_t for point in row.survival_function] == pytest.approx(
            survival, rel=1e-12
        )
        assert [point.t for point in row.hazard_function] == list(range(1, 366))
        assert [point.h_t for point in row.hazard_function] == pytest.approx(
            -np.diff(np.log(survival))
        )
        assert row.rmst == pytest.approx(np.trapezoid(survival), rel=1e-12)
