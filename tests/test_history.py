"""The history of behaviour lines: copies, repeated loads and the quarantine."""

from datetime import date

from pyspark.sql import functions as F

from loglens.operators.parse import BEHAVIOR_FIELDS, behavior_fields
from loglens.plans import behavior, history, legacy
from loglens.session import scratch_path


def test_loads_in_any_order_and_again_give_the_same_history(spark, small):
    topic = history.topic_lines(behavior.records(spark, small))
    files = history.legacy_lines(legacy.legacy_log_ingest(spark, small))
    odd = F.col("position") % 2 == 1
    table = scratch_path(spark, "test-history", fresh=True)
    for part in (files.filter(odd), topic, files, topic.filter(odd)):
        history.load_history(part, table)
    got, at_once = history.history(spark, table), history.behavior_history_load(spark, small)
    assert got.exceptAll(at_once).count() == at_once.exceptAll(got).count() == 0

    log = behavior.behavior_log_parse(spark, small)
    valid_files = files.filter("state = 'valid'")
    assert at_once.agg(F.sum("copies")).first()[0] == log.count() + valid_files.count()
    lines = topic.filter("state = 'valid'").select("line").union(valid_files.select("line"))
    assert at_once.count() == at_once.select("line").distinct().count() == lines.distinct().count()
    assert at_once.filter("source = 'topic'").count() == topic.filter("state = 'valid'").select("line").distinct().count()
    assert history.quarantine(spark, table).count() == topic.union(files).filter("state <> 'valid'").count() > 0


def test_a_load_is_not_gathered_in_one_task(spark):
    """All lines of a load have the same value of ``load``, so a shuffle by it would deal them to one task."""
    table = scratch_path(spark, "test-history", fresh=True)
    lines = [("topic/0", i, "topic", "rejected", f"line {i}") for i in range(20)]
    history.load_history(spark.createDataFrame(lines, "origin string, position bigint, source string, state string, line string"),
                         table)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # as for a history of any real size
    try:
        kept = history.quarantine(spark, table)
        assert "BroadcastHashJoin [load" in kept._jdf.queryExecution().executedPlan().toString()
        assert kept.count() == 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


#: Input of a load.
INPUT = "origin string, position bigint, source string, state string, line string"


def line_of(day: str, n: int, tail: str = "mid_1 user_1 order online 北京 海淀") -> str:
    """A behaviour line made up for these tests."""
    return f'10.0.0.{n} - - [{day}/2024:10:00:00 +0800] "GET /p{n} HTTP/1.1" 200 {n} {tail}'.rstrip()


def test_only_days_of_several_loads_are_shuffled(spark):
    table = scratch_path(spark, "test-history", fresh=True)

    def load(*lines):
        rows = [(f"topic/{i}", len(loaded) + i, "topic", "valid", line) for i, line in enumerate(lines)]
        history.load_history(spark.createDataFrame(rows, INPUT), table)
        loaded.extend(lines)
        found = history.history(spark, table)
        assert {r.line: r.copies for r in found.collect()} == {line: loaded.count(line) for line in loaded}
        assert found.count() == len(set(loaded))
        return found

    loaded = []
    shuffled = lambda found: "Exchange hashpartitioning(day" in found._jdf.queryExecution().executedPlan().toString()
    first, second, never = line_of("01/May", 1), line_of("02/May", 2), line_of("31/Feb", 3)
    assert not shuffled(load(first, first, second, never))
    assert not shuffled(load(line_of("03/May", 4)))
    assert shuffled(load(second, never, line_of("02/May", 5)))
    assert {r.line for r in history.history(spark, table, last=date(2024, 5, 1)).collect()} == {first}


def test_stored_fields_are_those_of_the_line(spark):
    table = scratch_path(spark, "test-history", fresh=True)
    lines = [line_of("01/May", 1), line_of("31/Feb", 2), line_of("01/May", 3, ""), line_of("02/May", 4, "mid_2  user_2\tfollow"),
             line_of("02/May", 5, "mid_3 user_3 reg warn 上海 浦东 more"), None]
    rows = [("topic/0", i, "topic", "valid", line) for i, line in enumerate(lines)]
    history.load_history(spark.createDataFrame(rows, INPUT), table)
    found = history.history(spark, table).select("line", "day", *BEHAVIOR_FIELDS)
    want = spark.createDataFrame([(line,) for line in lines], "line string").select("line", *behavior_fields(F.col("line")))
    assert sorted(map(str, found.collect())) == sorted(map(str, want.withColumn("day", F.to_date("event_time")).select(*found.columns).collect()))
