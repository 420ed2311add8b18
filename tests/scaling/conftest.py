import json

import pytest

from linktide.session import scoped_settings


@pytest.fixture
def shuffled_rows(spark, tmp_path_factory):
    """Provide a function that runs an action with auto-broadcast disabled and returns (result, shuffle records written)."""
    jvm, spark_context = spark._jvm, spark._jsc.sc()
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    def measure_shuffle(action):
        log_dir = tmp_path_factory.mktemp("events")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf,
            spark_context.hadoopConfiguration(),
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
                result = action()
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        task_metrics = (
            json.loads(line).get("Task Metrics")
            for line in (log_dir / "log").read_text().splitlines()
        )
        return result, sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
            if metrics
        )

    return measure_shuffle
