"""Check that results are unchanged after partial shuffle output loss, as on executor failure."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import SparkSession

from gridglow.llm import queries
from gridglow.llm.blocks import BLOCK_SETTING
from gridglow.llm.gram_counts import FAN_OUT_SETTING


class ShuffleTracker:
    """Count and remove map outputs of the shuffles a session has run so far."""

    def __init__(self, spark: SparkSession):
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        self.tracker = spark_env.mapOutputTracker()
        self.host = spark_env.blockManager().shuffleServerId()
        as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
        self.statuses = list(as_java(self.tracker.shuffleStatuses().values().toList()))

    def outputs(self) -> int:
        return sum(status.numAvailableMapOutputs() for status in self.statuses)

    def lose_every_other_output(self) -> None:
        for status in self.statuses:
            for map_index in range(0, len(status.mapStatuses()), 2):
                status.removeMapOutput(map_index, self.host)
        self.tracker.incrementEpoch()


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.repeated_passages,
        queries.language_model_scores,
        queries.shard_assignment,
    ],
)
def test_results_are_unchanged_after_partial_shuffle_loss(
    spark, sample_data, configure, query
):
    configure(BLOCK_SETTING, "200000")
    configure(FAN_OUT_SETTING, "5")
    result_df = query(spark, sample_data)
    expected = Counter(result_df.collect())

    shuffle_tracker = ShuffleTracker(spark)
    shuffle_tracker.lose_every_other_output()
    remaining_outputs = shuffle_tracker.outputs()
    assert Counter(result_df.collect()) == expected
    assert shuffle_tracker.outputs() > remaining_outputs
