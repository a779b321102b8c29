"""Alerts sent to a topic, which a small data source of the test stands in for."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from vigil.operators.sinks import publish, text_records

# Made-up alerts.
ALERTS = [("ES_1", "first"), ("ES_2", "first"), ("ES_1", "second")]


class FolderTopic(DataSource):
    """Keeps each message as a file; the option ``fail`` makes every task fail."""

    @classmethod
    def name(cls):
        return "folder_topic"

    def writer(self, schema, overwrite):
        return FolderTopicWriter(self.options["topic"], "fail" in self.options)


class FolderTopicWriter(DataSourceWriter):
    def __init__(self, folder, fail):
        self.folder, self.fail = folder, fail

    def write(self, rows):
        for row in rows:
            if self.fail:
                raise OSError("the topic is not reachable")
            with open(os.path.join(self.folder, uuid.uuid4().hex), "wb") as file:
                file.write(bytes(row["key"]) + b" " + bytes(row["value"]))
        return WriterCommitMessage()


@pytest.fixture
def topic(spark, tmp_path):
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FolderTopic)
    folder = tmp_path / "topic"
    folder.mkdir()
    return folder


def send(spark, alerts, sink):
    frame = spark.createDataFrame(alerts, "key string, message string")
    publish(frame, lambda rows: text_records(rows, "key", "message", "alert_id"), sink, "test-alerts")


def messages(folder):
    return sorted(file.read_bytes().decode() for file in folder.iterdir())


def test_a_repeated_job_sends_only_new_alerts(spark, topic, tmp_path):
    for sent in ({}, {"sent": str(tmp_path / "sent")}):
        sink = {"format": "folder_topic", "topic": str(topic), **sent}
        before = messages(topic)
        send(spark, ALERTS[:2], sink)
        send(spark, ALERTS[:2], sink)
        assert messages(topic) == sorted([*before, "ES_1 first", "ES_2 first"])
        send(spark, ALERTS, sink)
        assert messages(topic) == sorted([*before, "ES_1 first", "ES_1 second", "ES_2 first"])


def test_alerts_that_could_not_be_sent_are_sent_by_the_next_run(spark, topic):
    sink = {"format": "folder_topic", "topic": str(topic)}
    with pytest.raises(Exception, match="not reachable"):
        send(spark, ALERTS, {**sink, "fail": "yes"})
    send(spark, ALERTS, sink)
    assert messages(topic) == ["ES_1 first", "ES_1 second", "ES_2 first"]
