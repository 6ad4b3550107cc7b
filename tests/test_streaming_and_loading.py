"""Streams equal batch after a stop and restart; loaders quarantine bad rows and reruns replace."""

import datetime as dt
import math
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulseboard.plans import kpis, monitoring
from pulseboard.sources import loaders, schemas
from pulseboard.sources.day_tables import valid_days
from pulseboard.sources.readers import read_table
from pulseboard.sources.sinks import read_latest, write_table
from pulseboard.streaming import alerts, user_days
from pulseboard.streaming import buckets as sb
from tests.conftest import data_dir


def _land_chunks(spark, tmp, name, chunks=4):
    df = read_table(spark, data_dir("sf0.01"), name).withColumn("_r", F.monotonically_increasing_id())
    cuts = df.select(F.percentile_approx("_r", [i / chunks for i in range(1, chunks)], 100000)).first()[0]
    bounds = [None] + list(cuts) + [None]
    files = []
    for i in range(chunks):
        part = df
        if bounds[i] is not None:
            part = part.where(F.col("_r") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("_r") <= bounds[i + 1])
        out = f"{tmp}/staged_{name}_{i}"
        part.drop("_r").coalesce(1).write.parquet(out)
        files += [os.path.join(out, f) for f in sorted(os.listdir(out)) if f.endswith(".parquet")]
    return files


def _land(files, landing, upto):
    """Copy the first ``upto`` files into the landing folder. The file source takes files in modification
    order, so each gets a time one second after the previous, as files of a log arriving one after another."""
    base = int(os.path.getmtime(files[0]))
    for i, f in enumerate(files[:upto]):
        target = landing / f"{i}.parquet"
        if not target.exists():
            shutil.copy(f, target)
            os.utime(target, (base + i, base + i))


def test_stream_bucket_metrics_equal_batch_after_restart(spark, tmp_path):
    files = _land_chunks(spark, tmp_path, "feed_actions")
    landing = tmp_path / "landing"
    landing.mkdir()
    for step in (2, len(files)):
        _land(files, landing, step)
        stream = sb.read_log_stream(spark, str(landing), schemas.FEED_ACTIONS, max_files_per_trigger=1)
        rows = sb.feed_bucket_stream(stream)
        sb.start_bucket_metrics(rows, str(tmp_path / "table"), str(tmp_path / "ckpt"), era_batches=2).awaitTermination()
    got = sb.bucket_table(spark, str(tmp_path / "table"))
    batch = monitoring.feed_buckets(read_table(spark, data_dir("sf0.01"), "feed_actions"))
    assert got.count() == batch.count()
    assert got.exceptAll(batch.select(*got.columns)).count() == 0


def test_stream_alerts_equal_replay(spark, tmp_path):
    landings = {}
    for name in ("feed_actions", "message_actions"):
        files = _land_chunks(spark, tmp_path, name, chunks=3)
        landings[name] = tmp_path / f"landing_{name}"
        landings[name].mkdir()
        _land(files, landings[name], len(files))
    f = sb.read_log_stream(spark, str(landings["feed_actions"]), schemas.FEED_ACTIONS, max_files_per_trigger=1)
    m = sb.read_log_stream(spark, str(landings["message_actions"]), schemas.MESSAGE_ACTIONS, max_files_per_trigger=1)
    q = sb.start_stream_alerts(
        sb.closed_bucket_stream(f, m), str(tmp_path / "store"), str(tmp_path / "dec"), str(tmp_path / "out"), str(tmp_path / "ck")
    )
    q.awaitTermination()
    got = sb.read_partitioned_batches(spark, str(tmp_path / "dec"))
    replay = monitoring.alert_replay_query(spark, data_dir("sf0.01"))
    assert got.count() > 0.9 * replay.count()
    assert got.select(*replay.columns).exceptAll(replay).count() == 0
    assert got.groupBy("metric", "bucket_start").count().where("count > 1").count() == 0


def test_alerts_of_a_restarted_stream_equal_the_replay(spark, tmp_path):
    logs = {name: _land_chunks(spark, tmp_path, name, chunks=3) for name in ("feed_actions", "message_actions")}
    for name in logs:
        (tmp_path / name).mkdir()
    counts = []
    for step in (2, 3, 3):
        streams = []
        for name, files in logs.items():
            _land(files, tmp_path / name, step)
            streams.append(sb.read_log_stream(spark, str(tmp_path / name), schemas.BY_NAME[name], max_files_per_trigger=1))
        closed = sb.closed_bucket_stream(*streams)
        sb.start_closed_buckets(closed, str(tmp_path / "closed"), str(tmp_path / "ck1")).awaitTermination()
        alerts.start_checks(spark, str(tmp_path / "closed"), str(tmp_path / "checks"), str(tmp_path / "ck2")).awaitTermination()
        counts.append(alerts.published(spark, str(tmp_path / "checks")).count())
    assert 0 < counts[0] < counts[1] == counts[2]
    replay = monitoring.alert_replay_query(spark, data_dir("sf0.01"))
    previous = F.lag("value").over(Window.partitionBy("metric").orderBy("bucket_start"))
    want = {(r.metric, r.bucket_start): r for r in replay.withColumn("previous", previous).where("is_alert").collect()}
    got = alerts.published(spark, str(tmp_path / "checks")).collect()
    assert len({(r.metric, r.bucket_start) for r in got}) == len(got)
    for r in got:
        w = want.pop((r.metric, r.bucket_start))
        ratio = w.value / w.previous if w.previous else None  # no comparison with 0
        assert (r.value, r.previous_value, r.ratio) == (w.value, w.previous, ratio)
        assert r.change == (None if ratio is None else ratio - 1)
        assert math.isclose(r.up, w.up) and math.isclose(r.down, w.down) and r.metric in r.message
    last = max(r.time for r in read_table(spark, data_dir("sf0.01"), "feed_actions").select(F.max("time").alias("time")).collect())
    assert all(start >= last - dt.timedelta(days=1, minutes=30) for _, start in want)


def test_user_days_are_the_same_however_the_logs_arrive(spark, tmp_path):
    logs = {name: _land_chunks(spark, tmp_path, name, chunks=4) for name in ("feed_actions", "message_actions")}
    for name in logs:
        (tmp_path / name).mkdir()
    table, versions = str(tmp_path / "table"), []
    # Made-up order of arrival for the test: the latest rows of the feed come first, so that older days change later.
    for feed_files, message_files in ((logs["feed_actions"][2:], []), (logs["feed_actions"][:2], logs["message_actions"]), ([], [])):
        for name, files in (("feed_actions", feed_files), ("message_actions", message_files)):
            for f in files:
                shutil.copy(f, tmp_path / name / f"{os.path.basename(os.path.dirname(f))}.parquet")
        streams = [sb.read_log_stream(spark, str(tmp_path / name), schemas.BY_NAME[name]) for name in logs]
        user_days.start_user_days(*streams, table, str(tmp_path / "ck")).awaitTermination()
        versions.append(valid_days(spark, table))
    want = kpis.app_user_days(*[read_table(spark, data_dir("sf0.01"), name) for name in logs])
    got = user_days.read_user_days(spark, table)
    assert got.count() == want.count() and got.exceptAll(want.select(*got.columns)).count() == 0
    assert versions[1] == versions[2] and versions[0].keys() < versions[1].keys()


def test_a_repeated_turn_adds_nothing_twice(spark, tmp_path):
    # Made-up rows for the test. The second turn is repeated, as after a stop between writing and noting progress.
    def rows(*days):
        return spark.createDataFrame([(1, dt.date(2026, 11, d), 1, 1, 0, 0, dt.datetime(2026, 11, d)) for d in days], user_days.USER_DAYS)

    table = str(tmp_path / "table")
    for turn, days in enumerate([(1, 2), (2, 3), (2, 3)]):
        user_days.add_activity(rows(*days), table, min(turn, 1))
    got = {r.day.day: r.feed_rows for r in user_days.read_user_days(spark, table).collect()}
    assert got == {1: 1, 2: 2, 3: 1}
    untouched, changed = (valid_days(spark, table)[f"2026-11-0{d}"] for d in (1, 2))
    assert "/00000000000000000000-" in untouched and "/00000000000000000001-" in changed


def test_feed_loader_quarantines_and_rerun_replaces(spark, tmp_path):
    # Made-up rows for the test: one good row and one of each kind of bad row.
    rows = [
        (1, 10, " View", dt.datetime(2026, 11, 1, 8), "ads", 1, "iOS", "DE"),
        (None, 10, "view", dt.datetime(2026, 11, 1, 9), "ads", 1, "iOS", "DE"),
        (2, 10, "share", dt.datetime(2026, 11, 1, 9), None, 1, "iOS", "DE"),
        (3, 10, "like", None, "ads", 1, "iOS", "DE"),
        (4, 10, "like", dt.datetime(2026, 11, 2, 9), "ads", 7, "iOS", "DE"),
    ]
    raw = spark.createDataFrame(rows, schemas.FEED_ACTIONS)
    for _ in range(2):
        valid = loaders.load_feed_log(raw, str(tmp_path))
        assert [(r.user_id, r.action) for r in valid.collect()] == [(1, "view")]
    bad = loaders.read_log(spark, str(tmp_path), "feed_actions").where("reason is not null").collect()
    assert sorted(r.reason for r in bad) == sorted(
        ["user_id is null", "action is neither view nor like", "time is null", "exp_group outside 0 to 4"]
    )


def test_reloading_a_corrected_or_invalid_day_replaces_all_its_rows(spark, tmp_path):
    # Made-up rows for the test: a bad row is corrected, then the whole day turns out invalid.
    def day(user, action, date):
        return spark.createDataFrame([(user, 1, action, dt.datetime(2026, 11, date, 8), "ads", 1, "iOS", "DE")], schemas.FEED_ACTIONS)

    out = str(tmp_path)
    assert loaders.load_feed_log(day(9, "view", 5), out).count() == 1
    assert loaders.load_feed_log(day(1, "share", 1), out).count() == 0
    assert loaders.load_feed_log(day(1, "view", 1), out).count() == 1
    assert loaders.read_log(spark, out, "feed_actions").where("reason is not null").count() == 0
    assert loaders.load_feed_log(day(1, "share", 1), out).count() == 0
    assert loaders.valid(loaders.read_log(spark, out, "feed_actions")).count() == 1
    assert loaders.load_feed_log(day(1, "view", 1).where("false"), out).count() == 0


def test_shop_loader_counts_valid_items(spark, tmp_path):
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", dt.datetime(2025, 1, 1), None, None, None, dt.datetime(2025, 1, 5)),
         ("o2", None, "delivered", dt.datetime(2025, 1, 1), None, None, None, dt.datetime(2025, 1, 5))],
        schemas.SHOP_ORDERS,
    )
    customers = spark.createDataFrame([("c1", "p1", "01234", "city", "SP")], schemas.CUSTOMERS)
    items = spark.createDataFrame(
        [("o1", 1, "x", "s", dt.datetime(2025, 1, 2), 5, 1), ("o1", 2, "x", "s", dt.datetime(2025, 1, 2), -1, 1)],
        "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp_ntz, price int, freight_value int",
    ).selectExpr("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "cast(price as decimal(10,2)) price", "cast(freight_value as decimal(10,2)) freight_value")
    products = spark.createDataFrame([("x", None, None, None)], schemas.PRODUCTS)
    out = loaders.load_shop_exports(orders, customers, items, products, str(tmp_path)).collect()
    assert [(r.order_id, r.customer_unique_id, r.n_items) for r in out] == [("o1", "p1", 1)]


def test_text_exports_set_broken_lines_aside(spark, tmp_path):
    # Made-up exports for the test, with a cut-off line, a price in words and a missing person.
    files = {
        "shop_orders.csv": "order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,"
        "order_delivered_customer_date,order_estimated_delivery_date\n"
        "o1,c1,delivered,2025-01-01 08:30:00,,,,2025-01-05 00:00:00\no2,c2\n",
        "customers.csv": "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\nc1,p1,01234,\"a, b\",SP\n",
        "order_items.csv": "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
        "o1,1,x,s,2025-01-02 00:00:00,5.50,1\no1,2,x,s,2025-01-02 00:00:00,five,1\n",
        "products.tsv": "product_id\tproduct_category_name\tproduct_weight_g\tproduct_photos_qty\nx\t\t10\t1\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    exports = {name.split(".")[0]: str(tmp_path / name) for name in files}
    out = loaders.load_text_exports(spark, exports, str(tmp_path / "out")).collect()
    assert [(r.order_id, r.customer_unique_id, r.n_items, r.order_purchase_timestamp.hour) for r in out] == [("o1", "p1", 1, 8)]
    broken = {tuple(r) for r in read_latest(spark, str(tmp_path / "out" / "broken_lines")).collect()}
    assert broken == {("shop_orders", "o2,c2"), ("order_items", "o1,2,x,s,2025-01-02 00:00:00,five,1")}


def test_a_failed_rerun_leaves_the_old_rows_readable(spark, tmp_path):
    rows, path = spark.range(3), str(tmp_path / "table")
    write_table(rows, path)
    with pytest.raises(Exception, match="made to fail"):
        write_table(rows.select(F.raise_error(F.lit("made to fail")).alias("id")), path)
    assert read_latest(spark, path).count() == 3
    write_table(rows.where("id > 0"), path)
    assert read_latest(spark, path).count() == 2
