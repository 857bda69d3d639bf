"""Bounded sources and generated readings."""

from pyspark.sql import functions as F

from keyline.sources import generate, inline


def test_sequence_includes_both_ends(spark):
    assert [r.value for r in inline.from_sequence(spark, 18, 30).orderBy("value").collect()] == list(range(18, 31))


def test_values_and_records(spark):
    assert inline.from_values(spark, [1, 2, 3]).count() == 3
    df = inline.from_records(spark, [("sensor_1", 1, 35.0)], "id string, timestamp long, value double")
    assert df.first().value == 35.0


def test_generated_values_are_constant_per_sensor_and_independent_of_partitioning(spark):
    a = generate.generate_readings(spark, ticks=50, sensors=5)
    assert a.count() == 250
    per_sensor = a.groupBy("id").agg(F.countDistinct("value").alias("k"), F.count(F.lit(1)).alias("n")).collect()
    assert all(r.k == 1 and r.n == 50 for r in per_sensor) and len(per_sensor) == 5
    b = generate.generate_readings(spark, ticks=50, sensors=5).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sorted(r.timestamp for r in a.filter("id = 'sensor_1'").collect()) == [i * 1000 for i in range(50)]
