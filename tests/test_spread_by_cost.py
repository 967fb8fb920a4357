"""Evaluation tasks take about equally long when the cost of each case is known."""

from pyspark.sql import functions as F

from regexmine.operators import evaluate as ev

KEYS = ["pattern", "subject"]


def made_cases(spark, slow_every=100):
    """5,000 cases, of which one in ``slow_every`` takes half a second or more."""
    n = F.col("id")
    return spark.range(5000).select(
        F.concat(F.lit("p"), n % 7).alias("pattern"), n.cast("string").alias("subject"),
        F.when(n % slow_every == 0, 500_000 + n * 20).when(n % 11 == 0, None).otherwise(n % 50)
        .cast("long").alias("us"))


def test_the_costliest_task_takes_at_most_twice_the_mean(spark):
    cases = made_cases(spark)
    spread = ev.spread_by_cost(cases, KEYS, "us", 16)
    tasks = spread.groupBy(F.spark_partition_id().alias("task")).agg(
        F.sum("us").alias("us"), F.count(F.lit(1)).alias("n")).collect()
    assert len(tasks) == 16
    assert max(r.us for r in tasks) <= 2 * sum(r.us for r in tasks) / 16
    assert max(r.n for r in tasks) <= 2 * 5000 / 16
    assert sorted(map(str, spread.collect())) == sorted(map(str, cases.collect()))


def test_long_runs_get_more_tasks_and_short_ones_no_extra_job(spark):
    hours = made_cases(spark).withColumn("us", F.col("us") * 200)
    total = hours.agg(F.sum("us")).first()[0]
    assert ev.spread_by_cost(hours, KEYS, "us", 4).rdd.getNumPartitions() == -(-total // ev.TASK_US)
    fast = made_cases(spark, slow_every=10_000)
    assert "_task" not in ev.spread_by_cost(fast, KEYS, "us", 4)._jdf.queryExecution().toString()
    assert ev.spread_by_cost(fast.limit(0), KEYS, "us", 4).count() == 0


def test_outcomes_do_not_depend_on_the_spread(spark, monkeypatch):
    monkeypatch.setattr(ev.spread_by_cost, "__defaults__", (0,))
    cases = made_cases(spark).withColumn("flags", F.lit("")).filter("subject < 300")
    outcome = ["subject", "is_match", "captured", "error"]
    rows = lambda cost: sorted(map(str, ev.evaluate(cases, "posix", "groups", cost=cost).select(outcome).collect()))
    assert rows("us") == rows(None)


def test_a_pattern_meets_few_tasks_but_a_popular_one_not_only_one(spark):
    cases = spark.range(4000).select(F.concat(F.lit("p"), (F.col("id") % 40).cast("string")).alias("pattern"),
                                     F.col("id").cast("string").alias("subject"))
    tasks = (cases.repartition(64, ev.by_pattern(64)).select("pattern", F.spark_partition_id().alias("task"))
             .distinct().groupBy("pattern").count().agg(F.min("count"), F.max("count")).first())
    assert 1 < tasks[0] <= tasks[1] <= 8


def test_a_pattern_is_compiled_in_one_task_unless_it_has_many_cases(spark):
    n = F.col("id")
    cases = spark.range(6000).select(
        F.when(n < 2000, F.concat(F.lit("p"), (n % 40).cast("string"))).otherwise("popular").alias("pattern"),
        n.cast("string").alias("subject"), n.alias("us"))
    dealt = ev.spread_by_cost(cases.withColumn("us", F.when(F.col("us") % 2000 == 1, 1_000_000)), KEYS, "us", 64, 0)
    for spread in (ev.spread_by_pattern(cases, 64), ev.spread_by_cost(cases, KEYS, "us", 64), dealt.filter("us is null")):
        tasks = spread.select("pattern", F.spark_partition_id().alias("task")).distinct()
        met = dict(map(tuple, tasks.groupBy("pattern").count().collect()))
        assert 8 < met.pop("popular") <= 4000 // ev.CASES_A_SHARE + 1
        assert set(met.values()) == {1}
        assert spread.columns == cases.columns


def test_one_search_gives_match_and_captures_where_flags_change_nothing(monkeypatch):
    searches = []

    class Counting:
        groups = 0

        def search(self, subject, timeout):
            searches.append(subject)

    pattern = Counting()
    monkeypatch.setattr(ev.engine_lib, "compiled", lambda family, text, flags: pattern)
    assert ev.engine_lib.evaluate("a", "b", "")[:3] == (False, None, None)
    assert searches == ["b"]
