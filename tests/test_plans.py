"""Physical-plan checks: no Python in the hot path, pruned scans, few shuffles."""

from __future__ import annotations

import re

from kilowatch.operators import parse
from kilowatch.plans import reports, totals, windows
from kilowatch.plans.common import load_spread_readings
from tests.rows import SAMPLE, messages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    """The adaptive plan as executed (run first), without its initial version."""
    df.collect()
    return _plan(df).split("== Initial Plan ==")[0]


def test_headline_plans_stay_in_the_jvm(spark, sf001):
    for query in (windows.window_national_consumption, totals.meter_hour_usage, reports.meter_sessions, totals.usage_changelog):
        plan = _plan(query(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scan_reads_only_the_needed_columns(spark, sf001):
    plan = _plan(windows.window_national_consumption(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("meter_key" not in s and "topic" not in s for s in scans)


def test_window_aggregate_has_one_shuffle_after_deduplication(spark, sf001):
    final = _final_plan(windows.window_national_consumption(spark, sf001))
    # One exchange to remove copies of records and one for the grouping-sets aggregate.
    assert final.count("Exchange hashpartitioning") == 2


def test_removing_copies_shuffles_only_the_columns_in_use(spark, sf001):
    plan = _plan(windows.window_national_consumption(spark, sf001))
    keys = next(k for k in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan) if "offset_no" in k)
    assert re.findall(r"(\w+)#", keys) == ["partition_id", "offset_no", "ts", "city", "usage_kwh"]


def test_sessions_read_the_readings_once(spark, sf001):
    final = _final_plan(reports.meter_sessions(spark, sf001))
    assert final.count("FileScan parquet") == 1
    # Record key, (meter, hour) for the ordered pass, and meter for stitching
    # fragments; the final (meter, session start) aggregate reuses the last.
    assert final.count("Exchange hashpartitioning") == 3


def test_fields_are_cleaned_without_gathering_records_where_they_are_read(spark):
    """A task that reads a file sends its records on; only the task of their keys looks for copies."""
    plan = _plan(parse.clean_fields(messages(spark, [SAMPLE, SAMPLE])))
    assert "Exchange" in plan
    assert "Aggregate" not in plan[plan.index("Exchange"):]


def test_forecast_shares_decoding_among_all_tasks(spark, sf001):
    """Records leave the tasks that read them undecoded, so a single large file does not hold up the others."""
    plan = _plan(load_spread_readings(spark, sf001, ["ts", "city", "usage_kwh"]))
    assert "Generate" in plan[: plan.index("Exchange")] and "Generate" not in plan[plan.index("Exchange") :]
