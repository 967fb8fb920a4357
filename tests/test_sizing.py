"""A table is broadcast only when its row count is under the bound."""

from regexmine.functions.sizing import small


def _join_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_under_the_bound_and_shuffle_beyond_it(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        few = spark.range(5).withColumnRenamed("id", "k")
        under = big.join(small(few, max_rows=5), "k")
        over = big.join(small(few, max_rows=4), "k")
        assert "BroadcastHashJoin" in _join_plan(under)
        assert "BroadcastHashJoin" not in _join_plan(over)
        assert under.count() == over.count() == 5
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
