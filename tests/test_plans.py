"""Plan properties: hot paths stay JVM-side, dedup limits before the shuffle, dimensions broadcast."""

from contrail.plans import ingest
from contrail.plans.features import FeatureLayers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_paths_have_no_python_udfs_and_use_group_limits(spark, sf_small):
    layers = FeatureLayers(spark, sf_small)
    for df in (layers.stage_flights, layers.fact_flights, layers.operational_kpis, layers.route_performance,
               layers.delay_trends, layers.flight_features):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    staged = _plan(layers.stage_flights)
    assert "WindowGroupLimit" in staged
    assert "BroadcastHashJoin" in staged
    assert "BroadcastHashJoin" in _plan(layers.operational_kpis)
