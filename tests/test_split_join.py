"""The join that spreads hot keys: same rows as a plain join, and no task with all rows of a key."""

import pytest
from pyspark.sql import functions as F
from starfold.operators.joins import split_join


def lines(spark):
    """A third of all rows on one key, a third without key, and rows that repeat."""
    rows = [(i, None if i % 3 == 1 else 7 if i % 3 == 0 else i % 50, f"t{i % 11}") for i in range(3000)]
    return spark.createDataFrame(rows + rows[:20], "id int, k int, note string")


@pytest.fixture
def plain_tasks(spark):
    """No adaptive execution, as in streams, and no broadcast of the right side."""
    names = ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")
    before = [spark.conf.get(n) for n in names]
    for name, value in zip(names, ("false", "-1")):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_rows", [40, 10_000])
def test_same_rows_as_a_plain_join(spark, how, hot_rows):
    left = lines(spark)
    right = spark.createDataFrame([(k, v) for k in (7, 8, 9, 99, None) for v in ("x", "y")], "k int, v string")
    same = sorted(map(tuple, left.join(right, "k", how).collect()), key=repr)
    joined = split_join(left, right, "k", how, hot_rows)
    assert joined.columns == ["k", "id", "note", "v"]
    assert sorted(map(tuple, joined.collect()), key=repr) == same
    assert split_join(left.limit(0), right, "k", how, hot_rows).count() == 0


def test_no_task_holds_a_hot_key(spark, plain_tasks):
    left = lines(spark)
    right = left.groupBy("k").agg(F.count(F.lit(1)).alias("n"))

    def most(joined):
        tasks = joined.groupBy(F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("rows"), F.sum("n"))
        return max(r["rows"] for r in tasks.collect())

    assert most(left.join(right, "k", "left")) > 1000
    assert most(split_join(left, right, "k", "left", 40)) < 700  # 3,020 rows over 8 tasks


def test_other_joins_are_refused(spark):
    with pytest.raises(ValueError):
        split_join(lines(spark), lines(spark), "k", "full")
