"""Laws of the fault report: its figures agree with the alarm table that it writes."""

from retort.plans import monitoring, plant


def test_report_agrees_with_the_written_alarms(spark, sf001, tmp_path):
    report = {r.log_id: r for r in monitoring.fault_report(spark, sf001, str(tmp_path / "out")).collect()}
    alarms = {r.reading_id for r in spark.read.parquet(str(tmp_path / "out" / "alarms")).where("alarm").collect()}
    readings = plant.readings(spark, sf001).select("reading_id", "unit_id", "ts").toPandas()
    faults = plant.fault_periods(spark, sf001).where("kind = 'fault'").collect()
    assert set(report) == {f.log_id for f in faults}
    for fault in faults:
        row, inside = report[fault.log_id], readings[(readings["unit_id"] == fault.unit_id) & (readings["ts"] >= fault.started_at)]
        inside = inside if fault.ended_at is None else inside[inside["ts"] <= fault.ended_at]
        noticed = inside[inside["reading_id"].isin(alarms)]
        assert (row.n_readings, row.n_alarms) == (len(inside), len(noticed))
        assert (row.first_alarm_at, row.top_sensor is None) == ((noticed["ts"].min().to_pydatetime(), False) if len(noticed) else (None, True))
        assert row.delay_s is None or abs(row.delay_s - (row.first_alarm_at - fault.started_at).total_seconds()) < 1e-5
