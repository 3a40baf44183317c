"""Points survive their message format; broken messages are rejected."""

from pyspark.sql import functions as F

from ticksmith.plans import point_jobs
from ticksmith.sources.point_messages import decode_points, encode_points


def test_round_trip_and_broken_bytes(spark, data_root):
    points = spark.read.parquet(f"{data_root}/sf0.001/points.parquet")
    # Made-up bytes: a text that is cut short, and an unknown wire type.
    broken = spark.createDataFrame([(-1, bytearray(b"\x0a\x05ab")), (-2, bytearray(b"\x0f\xff\xff"))], "seq long, payload binary")
    decoded, rejects = decode_points(encode_points(points).unionByName(broken))
    columns = ["seq", "ts", "data", "is_gap_fill", F.coalesce("major_key", F.lit("")).alias("key")]
    assert decoded.count() == points.count()
    assert decoded.select(*columns).exceptAll(points.select(*columns)).count() == 0
    assert sorted(r.seq for r in rejects.collect()) == [-2, -1]


def test_stored_messages_give_points(spark, data_root):
    stored = spark.read.parquet(f"{data_root}/sf0.01/point_messages.parquet").count()
    found = point_jobs.decode_points(spark, f"{data_root}/sf0.01")
    assert 0.9 * stored < found.where("major_key is not null and ts is not null").count() < stored
