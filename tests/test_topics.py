"""What is published to a topic or a database, with a stand-in for the publisher."""
from loglens.session import scratch_path
from loglens.sinks import reports, topics
from loglens.sinks.batches import write_batch


def test_stored_batch_is_published_once_with_its_key(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(topics, "write_kafka", lambda df, servers, topic: sent.append(
        (sorted((r.key, r.value) for r in df.collect()), servers, topic)))
    path = scratch_path(spark, "topic-tests", fresh=True)
    for batch, value in ((0, "a"), (1, "b")):
        write_batch(spark.createDataFrame([(value,)], "value string"), path, batch, aggregated=True)
        topics.publish_batch(spark, path, batch, "host:9092", "metrics", "user_count")
    topics.publish_batch(spark, path, 2, "host:9092", "metrics", "user_count")
    assert sent == [([("user_count", v)], "host:9092", "metrics") for v in "ab"]


def test_stored_batch_is_appended_to_a_database_table(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(reports, "write_report", lambda df, *target: sent.append((sorted(map(tuple, df.collect())), *target)))
    path = scratch_path(spark, "database-tests", fresh=True)
    for batch, value in ((0, "a"), (1, "b")):
        write_batch(spark.createDataFrame([(value,)], "value string"), path, batch, aggregated=True)
        reports.append_batch(spark, path, batch, "jdbc:x", "t", {"user": "u"})
    reports.append_batch(spark, path, 2, "jdbc:x", "t")
    reports.append_batch(spark, path, 1, None, "t")
    assert sent == [([(v, i)], "jdbc:x", "t", "append", {"user": "u"}) for i, v in enumerate("ab")]


def test_each_row_may_name_its_topic(spark):
    messages = spark.createDataFrame([("k", "v", "t1")], "key string, value string, topic string")
    assert topics.to_topic_records(messages).collect() == [("k", "v", "t1")]
