"""Stateful deduplication of results across micro-batches, with no limit on lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pollhouse.operators.frames import repartition_by_survey
from pollhouse.schemas import RESULT_KEY, SURVEYS_SCHEMA, build_schema
from pollhouse.scratch import materialize
from pollhouse.session import default_settings
from pollhouse.sources.mergeable import MergeableTable, cluster_by_id_range

_COLOCATED_JOIN_SETTINGS = {
    # Avoid a second shuffle when rows partitioned by survey are joined on survey and party.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Stored keys are so compact that millions of them would fall under the broadcast threshold.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class SeenResults:
    """Deduplication state: every result key with the id of the batch it first appeared in.

    Keys are clustered by survey id range, so a batch reads only the ranges it overlaps.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = build_schema(
            *(SURVEYS_SCHEMA[name] for name in RESULT_KEY), batch=LongType()
        )
        self._table = MergeableTable(
            spark, folder, schema, cluster_by_id_range("survey_id")
        )

    def first_arrivals(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return distinct results not seen in earlier batches. A retry returns the same rows."""
        seen_df = self._table.read_near(batch_df).filter(F.col("batch") < batch_id)
        new_df = (
            repartition_by_survey(batch_df, seen_df)
            .distinct()
            .join(seen_df, RESULT_KEY, "anti")
        )
        with default_settings(batch_df.sparkSession, _COLOCATED_JOIN_SETTINGS):
            return materialize(new_df, self._table.spark)

    def note(self, new_df: DataFrame, batch_id: int) -> None:
        keys_df = new_df.select(
            *RESULT_KEY, F.lit(batch_id).cast("bigint").alias("batch")
        )

        def merge_keys(stored_df: DataFrame) -> DataFrame:
            return stored_df.filter(F.col("batch") < batch_id).unionByName(keys_df)

        self._table.merge(keys_df, [], merge_keys)
