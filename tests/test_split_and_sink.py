import hashlib
import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators.split import SIDE, content_hash_unit, keyed_side, random_side, train_test_split
from tarmac.sources.sink import read_results, write_results


def test_random_split_is_disjoint_complete_and_near_t(spark):
    df = spark.range(20000).withColumn("v", F.col("id") % 7)
    split = train_test_split(df, 0.3).cache()
    assert split.count() == 20000
    share = split.where(F.col(SIDE) == "test").count() / 20000
    assert abs(share - 0.3) < 4 * (0.3 * 0.7 / 20000) ** 0.5
    assert split.drop(SIDE).exceptAll(df).count() == 0


@pytest.mark.parametrize("t", [0.0, 1.0, -0.1, 1.5])
def test_fraction_must_lie_inside(t):
    with pytest.raises(ValueError):
        random_side(t)


def test_keyed_split_ignores_layout(spark):
    rows = [(i % 50, i % 7, "C" + str(i % 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b int, c string")
    side = keyed_side(0.3, 42, ["a", "b", "c"])
    one = {tuple(r) for r in df.withColumn(SIDE, side).collect()}
    two = {tuple(r) for r in df.repartition(13).withColumn(SIDE, side).collect()}
    assert one == two
    assert len({(a, b, c) for a, b, c, _ in one}) == len(one)


@pytest.mark.parametrize("t", [1e-12, 0.3, 0.5, 1 - 2**-53])
def test_keyed_sides_follow_the_hash_as_a_number(spark, t):
    rows = spark.range(2000).select("id", keyed_side(t, 42, ["id"]), content_hash_unit(["id"])).collect()
    for i, side, unit in rows:
        assert unit == int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) / 2**32
        assert side == ("test" if unit < t else "train")


def test_keyed_sides_need_no_conversion_of_the_hash(spark):
    assert "CONV(" not in str(keyed_side(0.3)).upper()


def test_sink_replaces_and_ignores_stopped_run(spark, tmp_path):
    target = str(tmp_path / "results")
    write_results(spark.range(5).toDF("x"), target)
    stop = F.when(F.spark_partition_id() == 0, F.raise_error(F.lit("stopped")).isNull()).otherwise(F.lit(True))
    with pytest.raises(Exception):
        write_results(spark.range(100, 200, numPartitions=4).toDF("x").where(stop), target)
    assert sorted(r.x for r in read_results(spark, target).collect()) == list(range(5))
    write_results(spark.range(10, 13).toDF("x"), target)
    assert sorted(r.x for r in read_results(spark, target).collect()) == [10, 11, 12]
    assert os.path.isdir(target)
