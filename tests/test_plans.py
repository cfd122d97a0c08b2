"""Plan checks: transforms stay in the JVM, never pair rows, and push work into the scan."""

from __future__ import annotations

import contextlib
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorloom.operators import messages as M
from sensorloom.operators import reports as R
from sensorloom.plans import history, loads, messages, pushes, readout, weather
from sensorloom.plans.tables import read_table

TRANSFORMS = [messages.explode_measurands, messages.hourly_sensor_means, messages.sensor_last_seen,
              messages.gateway_daily_traffic, messages.pivot_measurands, loads.resolve_keys, loads.surrogate_id,
              history.consolidate_history, weather.weather_hourly, weather.align_series, readout.readings_star,
              readout.check_constraints, pushes.sensor_messages, pushes.late_pushes]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("fn", TRANSFORMS, ids=lambda f: f.__name__)
def test_no_python_and_no_cartesian(spark, data_root, fn):
    plan = plan_text(fn(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_network_filter_reaches_the_scan(spark, data_root):
    df = M.legacy_readings(read_table(spark, f"{data_root}/sf0.001", "message_log"))
    pushed = [line for line in plan_text(df).splitlines() if line.startswith("PushedFilters:")]
    assert pushed and all("EqualTo(networkID,71042)" in line for line in pushed)


def test_projection_prunes_columns(spark, data_root):
    plan = plan_text(messages.pending_flag(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<log_id:bigint,pendingChange:string>" in plan


def test_ordered_jobs_return_rows_in_order(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    sensors = [r.sensorID for r in messages.sort_by_sensor(spark, data_dir).select("sensorID").collect()]
    times = [r[0] for r in history.sort_by_time(spark, data_dir).select("messageDate").collect() if r[0] is not None]
    newest = [r[0] for r in readout.readings_newest_first(spark, data_dir).select("messageDate").collect() if r[0]]
    assert len(sensors) > 1 and sensors == sorted(sensors)
    assert len(times) > 1 and times == sorted(times)
    assert len(newest) > 1 and newest == sorted(newest, reverse=True)


def test_pivot_columns_that_clean_to_one_name_are_numbered(spark):
    cells = spark.createDataFrame(
        [(1, "s", "d", "PM2.5", "", 1.0), (1, "s", "d", "PM25", "", 2.0), (1, "s", "d", None, "PM25", 3.0)],
        "sensorID long, sensorName string, messageDate string, dataType string, plotLabel string, rawData_sum double")
    row = R.wide_report(cells, messages.report_keys(cells), values=["rawData"]).first()
    assert sorted(row[3:]) == [1.0, 2.0, 3.0] and {"PM25rawData", "PM25rawData2", "PM25rawData3"} <= set(row.asDict())


def test_preview_is_a_top_n(spark, data_root):
    plan = plan_text(readout.preview_readings(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


token = st.text(alphabet="ab1.", max_size=3)
delim = st.sampled_from(["%2c", "|", "%7c"])


@settings(max_examples=25, deadline=None)
@given(rows=st.lists(st.tuples(st.lists(token, min_size=1, max_size=5), delim,
                               st.lists(token, min_size=1, max_size=5), delim), min_size=1, max_size=6))
def test_explode_row_count_is_sum_of_longest_lists(spark, rows):
    data = [(i, d1.join(a), d2.join(b), None, "", "") for i, (a, d1, b, d2) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, rawData string, dataType string, dataValue string, "
                                     "plotValues string, plotLabels string")
    expected = sum(max(len(a), len(b)) for a, _, b, _ in rows)
    assert M.explode_measurands(df).count() == expected
