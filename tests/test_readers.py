"""Readers: CSV exports with parsed timestamps, tab-separated extracts and SQL over named tables."""

import datetime as dt

from pyspark.sql import functions as F

from pulseboard.sources.readers import read_csv, read_csv_timestamps, read_tsv, read_table, sql_scan, table_path
from tests.conftest import data_dir


def test_csv_timestamps_blank_and_bad_become_null(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_text(
        "order_id,order_purchase_timestamp,order_delivered_customer_date\n"
        "a,2025-03-01 10:00:00,2025-03-05 12:30:00\n"
        "b,2025-03-02 11:00:00,\n"
        "c,not a time,2025-03-09 08:00:00\n"
    )
    df = read_csv_timestamps(spark, str(path), ["order_purchase_timestamp", "order_delivered_customer_date"])
    assert dict(df.dtypes)["order_purchase_timestamp"] == "timestamp_ntz"
    rows = {r.order_id: r for r in df.collect()}
    assert rows["a"].order_delivered_customer_date == dt.datetime(2025, 3, 5, 12, 30)
    assert rows["b"].order_delivered_customer_date is None
    assert rows["c"].order_purchase_timestamp is None and rows["c"].order_delivered_customer_date is not None


def test_tsv_with_and_without_schema(spark, tmp_path):
    path = tmp_path / "extract.tsv"
    path.write_text("user_id\tviews\n1\t3\n2\t\n")
    inferred = read_tsv(spark, str(path))
    assert dict(inferred.dtypes)["views"] == "int"
    typed = read_csv(spark, str(path), "user_id long, views long", sep="\t")
    assert sorted((r.user_id, r.views) for r in typed.collect()) == [(1, 3), (2, None)]


def test_sql_scan_over_paths_and_frames(spark):
    d = data_dir("sf0.01")
    feed = read_table(spark, d, "feed_actions")
    got = sql_scan(
        spark,
        "SELECT f.exp_group, count(*) AS n FROM feed f JOIN msg m ON f.user_id = m.user_id "
        "WHERE f.exp_group = 1 GROUP BY f.exp_group",
        {"feed": feed, "msg": table_path(d, "message_actions")},
    ).collect()
    m = read_table(spark, d, "message_actions")
    want = feed.where(F.col("exp_group") == 1).join(m, "user_id").count()
    assert [(r.exp_group, r.n) for r in got] == ([(1, want)] if want else [])
