"""Results do not depend on how the input is partitioned, and logs only ever grow."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from peoplelens.operators import evaluation, integration, modelrun, reports, summaries
from peoplelens.plans import jobs
from peoplelens.sources.tables import read_stored


def _rows(df):
    return sorted((tuple((v is None, v if v is not None else 0) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("parts", [1, 5, 13])
def test_reports_ignore_partitioning(spark, odd, parts):
    h, b, a, c = jobs.extracts(spark, odd, "hris_export", "id_bridge", "ats_export", "case_log")
    shuffled = [t.repartition(parts, F.rand(seed=parts)) for t in (h, b, a, c)]
    for fn, args in [
        (reports.turnover_by_department, (0,)),
        (reports.time_to_hire, (0, 1, 2)),
        (reports.ticket_vs_attrition, (0, 1, 3)),
        (summaries.ticket_summary, (3,)),
        (integration.attach_tickets, (0, 1, 3)),
    ]:
        assert _rows(fn(*[shuffled[i] for i in args])) == _rows(fn(*[(h, b, a, c)[i] for i in args]))


def test_ranking_metrics_ignore_partitioning(spark):
    rows = [(i, (i * 37 % 101) / 101.0, i % 4 == 0) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "EmployeeID long, AttritionRiskScore double, Leaver boolean").withColumn(
        "Label", F.col("Leaver").cast("int")
    )
    base = (evaluation.roc_auc(df).first(), evaluation.precision_at_k(df).first())
    for parts in (1, 7):
        again = df.repartition(parts)
        assert (evaluation.roc_auc(again).first(), evaluation.precision_at_k(again).first()) == base


def test_model_run_log_appends_once_and_keeps_earlier_runs(spark):
    # Made-up scored rows for the test.
    df = spark.createDataFrame([(i, i / 10.0, i % 2) for i in range(1, 11)], "EmployeeID long, AttritionRiskScore double, Label int")
    one = modelrun.model_run_log(df, "t-run-1", table="t_model_log").collect()
    two = modelrun.model_run_log(df.where("EmployeeID > 2"), "t-run-2", table="t_model_log").collect()
    again = modelrun.model_run_log(df, "t-run-1", table="t_model_log").collect()
    log = read_stored(spark, "t_model_log")
    assert log.count() == 2
    assert one == again and one[0]["Rows"] == 10 and two[0]["Rows"] == 8
    assert log.where("RunID = 't-run-1'").first()["AUC"] == one[0]["AUC"]


def test_auc_agrees_with_mllib_evaluator(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = [(i, ((i * 53) % 17) / 17.0, 1 if (i * 7) % 5 < 2 else 0) for i in range(1, 801)]
    df = spark.createDataFrame(rows, "EmployeeID long, AttritionRiskScore double, Label int")
    ours = evaluation.roc_auc(df).first()["AUC"]
    mllib = BinaryClassificationEvaluator(
        rawPredictionCol="AttritionRiskScore", labelCol="Label", metricName="areaUnderROC", numBins=0
    ).evaluate(df.withColumn("Label", F.col("Label").cast("double")))
    assert abs(ours - mllib) < 1e-12


def test_rounding_matches_exact_fractions(spark):
    from fractions import Fraction

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from peoplelens.functions.expressions import round_ratio

    def exact(n, d, places, scale, mode):
        if d == 0:
            return None
        q = Fraction(n * scale, d) * 10**places
        sign = -1 if q < 0 else 1
        q = abs(q)
        whole, rest = divmod(q, 1)
        if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and (mode == "half_up" or whole % 2 == 1)):
            whole += 1
        return sign * int(whole) / 10**places

    pairs = st.lists(st.tuples(st.integers(-10**6, 10**6), st.integers(0, 10**5)), min_size=1, max_size=300)

    @settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(pairs)
    def check(rows):
        df = spark.createDataFrame(rows, "n long, d long")
        for places, scale, mode in [(2, 100, "half_up"), (1, 1, "half_even"), (0, 1, "half_up"), (3, 1, "half_even")]:
            got = [r[0] for r in df.select(round_ratio("n", "d", places, scale, mode)).collect()]
            assert got == [exact(n, d, places, scale, mode) for n, d in rows]

    check()
