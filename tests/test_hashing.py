"""Buckets must equal the standard unsigned XXH64 (seed 0) of the id's eight little-endian bytes."""

import struct

import xxhash
from pyspark.sql import functions as F

from pulseboard.functions.hashing import hash_bucket, uniform
from pulseboard.plans import experiments
from tests.conftest import data_dir


def _expected(uid, m):
    return xxhash.xxh64_intdigest(struct.pack("<q", uid), seed=0) % m


def test_hash_bucket_matches_xxhash(spark):
    ids = list(range(-50, 50)) + [2**40 + 7, -(2**62), 4242]
    got = spark.createDataFrame([(i,) for i in ids], "id long").select("id", hash_bucket("id", 50).alias("b")).collect()
    assert all(r.b == _expected(r.id, 50) for r in got)


def test_bucket_ctr_query_against_python(spark):
    units = experiments.ab_units(spark, data_dir("sf0.01")).collect()
    rows = experiments.bucket_ctr_query(spark, data_dir("sf0.01")).collect()
    for r in rows:
        mine = [u for u in units if u.exp_group == r.exp_group and _expected(u.user_id, 50) == r.bucket]
        assert r.users == len(mine) and r.likes == sum(u.likes for u in mine)
    assert sum(r.users for r in rows) == len(units)


def test_uniform_draws_are_uniform_and_repeatable(spark):
    u = spark.range(200000).select(uniform(7, F.col("id")).alias("u"))
    r = u.agg(F.min("u"), F.max("u"), F.avg("u"), F.var_samp("u")).first()
    assert 0 <= r[0] and r[1] < 1 and abs(r[2] - 0.5) < 0.005 and abs(r[3] - 1 / 12) < 0.002
    again = spark.range(200000).repartition(3).select(uniform(7, F.col("id")).alias("u"))
    assert u.exceptAll(again).count() == 0
