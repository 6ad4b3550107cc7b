"""Bands, alerts and alert texts on small made-up series with known answers."""

import datetime as dt
import math

from pulseboard.plans import monitoring


def _series(spark, values, metric="views"):
    t0 = dt.datetime(2026, 11, 19, 0, 0)
    rows = [(metric, t0 + dt.timedelta(minutes=15 * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, bucket_start timestamp_ntz, value double")


def test_bands_and_strict_alert_boundary(spark):
    for x, alert in ((27, True), (26.5, False)):
        rows = monitoring.replay_alerts(_series(spark, [10, 11, 12, 13, 14, 15, 16, x]), n=7).collect()
        last = rows[-1] if rows[-1].bucket_start > rows[0].bucket_start else max(rows, key=lambda r: r.bucket_start)
        last = max(rows, key=lambda r: r.bucket_start)
        assert math.isclose(last.up, 26.5) and math.isclose(last.down, -0.5)
        assert last.is_alert is alert
        assert sum(1 for r in rows if r.up is None) == 7 and not any(r.is_alert for r in rows if r.up is None)


def test_centered_smoothing_and_latest_row(spark):
    bands = monitoring.iqr_bands(_series(spark, list(range(10, 24))))
    latest = monitoring.anomaly_alerts(bands).first()
    assert latest.bucket_start == dt.datetime(2026, 11, 19, 3, 15) and latest.is_alert is False


def test_alert_message_ratio_and_change(spark):
    s = _series(spark, [100] * 8 + [150])
    bands = monitoring.iqr_bands(s)
    alerts = monitoring.anomaly_alerts(bands)
    msg = monitoring.alert_messages(alerts, bands).first()
    assert msg.previous_value == 100 and math.isclose(msg.ratio, 1.5) and math.isclose(msg.change, 0.5)
    assert "views" in msg.message


def test_gap_filled_series_counts_outage_as_zero(spark):
    feed = spark.createDataFrame(
        [(1, "view", dt.datetime(2026, 11, 1, 0, 1)), (2, "like", dt.datetime(2026, 11, 1, 1, 2))],
        "user_id long, action string, time timestamp_ntz",
    )
    msgs = spark.createDataFrame([(1, dt.datetime(2026, 11, 1, 0, 5))], "user_id long, time timestamp_ntz")
    s = monitoring.gap_filled_log_series(feed, msgs).where("metric = 'views'").orderBy("bucket_start").collect()
    assert [r.value for r in s] == [1.0, 0.0, 0.0, 0.0, 0.0]
