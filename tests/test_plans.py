"""Plan properties that matter at scale: pushdown, pruning, broadcasts and no Python UDFs."""

from reelgrid.plans import marts, people, staging


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_prunes_and_pushes_down(spark, sf01):
    plan = _plan(marts.movies_by_year_theme(*marts.flagship_inputs(spark, sf01)))
    assert "PushedFilters: [IsNotNull(date), LessThanOrEqual(date,2024)]" in plan
    assert "ReadSchema: struct<id:bigint,date:int,minute:bigint>" in plan
    assert "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_theme_pick_limits_before_the_shuffle(spark, sf01):
    df = staging.stg_theme_singles_job(spark, sf01)
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert physical.count("WindowGroupLimit") == 2


def test_pair_counts_stay_in_the_jvm(spark, sf01):
    plan = _plan(people.costar_pairs_job(spark, sf01))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
