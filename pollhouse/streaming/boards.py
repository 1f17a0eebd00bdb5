"""Live dashboard tables, updated incrementally from a stream of survey results."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from pollhouse.analytics.results import (
    SERIES_KEYS,
    get_results_with_sample_size,
    valid_results,
)
from pollhouse.functions.periods import date_range, month_start, week_start
from pollhouse.lake import Lake
from pollhouse.operators.frames import repartition_by_survey, all_not_null, union_all
from pollhouse.schemas import (
    PERCENT_COL,
    PUBLISH_DATE_COL,
    SAMPLE_SIZE_COL,
    SURVEYS_SCHEMA,
    build_schema,
)
from pollhouse.scratch import materialize
from pollhouse.session import run_concurrently
from pollhouse.sources.mergeable import MergeableTable, cluster_by_id_range
from pollhouse.streaming.job import StreamJob
from pollhouse.streaming.repeats import SeenResults


class WeeklyTrend(StreamJob):
    """Maintains each series' sample-size-weighted mean over 14-day windows starting on Mondays."""

    name = "weekly_trend"
    reads = "surveys"

    KEY = (*SERIES_KEYS, "period_start")

    @property
    def table(self) -> MergeableTable:
        schema = StructType.fromDDL(
            "parliament_id bigint, party_id bigint, period_start date, "
            "survey_count bigint, sizes decimal(38, 0), weighted_total double, batch bigint"
        )
        return self.stored_table(schema, F.unix_date("period_start"))

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.each_batch(get_results_with_sample_size(stream_df), self._take_in)

    def result(self) -> DataFrame:
        return self.table.read().select(
            *self.KEY,
            "survey_count",
            F.col("sizes").try_cast("bigint").alias("respondents"),
            (F.col("weighted_total") / F.col("sizes").cast("double")).alias(
                "weighted_percent"
            ),
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        seen = SeenResults(self.spark, self.lake.folder("seen"))
        new_df = seen.first_arrivals(batch_df, batch_id)
        run_concurrently(
            self.spark,
            [lambda: seen.note(new_df, batch_id), lambda: self._add(new_df, batch_id)],
        )

    def _add(self, results_df: DataFrame, batch_id: int) -> None:
        monday = week_start(PUBLISH_DATE_COL)
        incoming_df = results_df.select(
            *SERIES_KEYS,
            F.explode(F.array(monday, F.date_sub(monday, 7))).alias("period_start"),
            F.lit(1).alias("survey_count"),
            F.col(SAMPLE_SIZE_COL).cast("decimal(38, 0)").alias("sizes"),
            (F.col(PERCENT_COL) * F.col(SAMPLE_SIZE_COL)).alias("weighted_total"),
        )

        def idempotent_sum(name: str) -> Column:
            # A period tagged with this batch id was already updated by an earlier attempt.
            committed_total = F.sum(F.when(F.col("batch") == batch_id, F.col(name)))
            return F.coalesce(committed_total, F.sum(name)).alias(name)

        def update_totals(existing_df: DataFrame) -> DataFrame:
            by_period = union_all([existing_df, incoming_df]).groupBy(*self.KEY)
            totals = map(idempotent_sum, incoming_df.drop(*self.KEY).columns)
            return by_period.agg(*totals, F.lit(batch_id).cast("bigint").alias("batch"))

        self.table.merge(incoming_df, [], update_totals)


class LatestResults(StreamJob):
    """Maintains each institute's latest two results per series and flags large swings between them.

    The latest two results overall are always among the stored two and the incoming ones, so the
    output table is the only state needed.
    """

    name = "latest_results"
    reads = "surveys"

    KEY = ("parliament_id", "institute_id", "party_id")
    LARGE_SWING = 3

    # Maps each column of the latest result to its counterpart for the previous result.
    _PREVIOUS = {
        "survey_id": "previous_survey_id",
        PUBLISH_DATE_COL: "previous_publish_date",
        PERCENT_COL: "previous_percent",
    }

    @property
    def table(self) -> MergeableTable:
        schema = StructType.fromDDL(
            "parliament_id bigint, institute_id bigint, party_id bigint, "
            f"survey_id bigint, {PUBLISH_DATE_COL} date, {PERCENT_COL} double, previous_survey_id bigint, "
            "previous_publish_date date, previous_percent double, large_swing boolean"
        )
        return self.stored_table(schema, F.col("institute_id"))

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        results_df = valid_results(
            stream_df, "parliament_id", "institute_id", PUBLISH_DATE_COL
        )
        return self.each_batch(results_df, self._merge)

    def result(self) -> DataFrame:
        return self.table.read().drop("previous_survey_id", "previous_publish_date")

    def _merge(self, batch_df: DataFrame, _: int) -> None:
        incoming_df = materialize(
            self._board(repartition_by_survey(batch_df).distinct()), self.spark
        )

        def update_latest_results(existing_df: DataFrame) -> DataFrame:
            return self._board(self._results_on(existing_df.unionByName(incoming_df)))

        self.table.merge(incoming_df, self.KEY, update_latest_results)

    def _results_on(self, pivoted_df: DataFrame) -> DataFrame:
        latest = F.struct(*self._PREVIOUS)
        previous = F.struct(
            *(
                F.col(prev_name).alias(name)
                for name, prev_name in self._PREVIOUS.items()
            )
        )
        return pivoted_df.select(*self.KEY, F.inline(F.array(latest, previous))).filter(
            all_not_null("survey_id")
        )

    def _board(self, results_df: DataFrame) -> DataFrame:
        def value_at_rank(rank: int, name: str) -> Column:
            return F.max(F.when(F.col("age") == rank, F.col(name)))

        # Use dense_rank so that a stored result and its re-sent duplicate share one rank.
        recency_window = Window.partitionBy(*self.KEY).orderBy(
            F.desc(PUBLISH_DATE_COL), F.desc("survey_id")
        )
        swing = F.round(
            F.abs(value_at_rank(1, PERCENT_COL) - value_at_rank(2, PERCENT_COL)), 6
        )
        return (
            results_df.withColumn("age", F.dense_rank().over(recency_window))
            .filter(F.col("age") <= 2)
            .groupBy(*self.KEY)
            .agg(
                *(value_at_rank(1, name).alias(name) for name in self._PREVIOUS),
                *(
                    value_at_rank(2, name).alias(prev_name)
                    for name, prev_name in self._PREVIOUS.items()
                ),
                F.coalesce(swing >= self.LARGE_SWING, F.lit(False)).alias(
                    "large_swing"
                ),
            )
        )


class PollingWaves(StreamJob):
    """Sessionizes each institute's surveys for a parliament into waves: runs without a long gap.

    New publish dates extend or merge the stored waves. Only the affected waves are recounted, using
    a log of survey ids and publish dates. Spark's session windows would either need a watermark,
    which drops late surveys, or emit every wave on every batch.
    """

    name = "polling_waves"
    reads = "surveys"

    KEY = ("institute_id", "parliament_id")
    LONGEST_PAUSE = 14

    @property
    def table(self) -> MergeableTable:
        schema = StructType.fromDDL(
            "institute_id bigint, parliament_id bigint, "
            "first_date date, last_date date, survey_count bigint"
        )
        return self.stored_table(schema, F.col("institute_id"))

    @property
    def sightings(self) -> MergeableTable:
        """The log of survey publish dates, clustered by month and then by institute id range."""
        schema = build_schema(
            *(
                SURVEYS_SCHEMA[name]
                for name in (*self.KEY, PUBLISH_DATE_COL, "survey_id")
            )
        )
        month = F.unix_date(month_start(PUBLISH_DATE_COL)).cast("bigint")
        clustering = month * 2**32 + F.pmod(
            cluster_by_id_range("institute_id", 6), F.lit(2**32)
        )
        return MergeableTable(
            self.spark, self.lake.folder("sightings"), schema, clustering
        )

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        valid_df = stream_df.filter(all_not_null(*self.KEY, PUBLISH_DATE_COL))
        return self.each_batch(
            valid_df.select(*self.KEY, PUBLISH_DATE_COL, "survey_id"), self._merge
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _merge(self, batch_df: DataFrame, _: int) -> None:
        incoming_df = materialize(batch_df.distinct(), self.spark)
        self.sightings.merge(
            incoming_df,
            [],
            lambda existing_df: existing_df.unionByName(incoming_df).distinct(),
        )
        new_dates_df = incoming_df.drop("survey_id")

        def update_waves(existing_df: DataFrame) -> DataFrame:
            return self._recount(materialize(self._join_up(existing_df, new_dates_df)))

        self.table.merge(new_dates_df, self.KEY, update_waves)

    def _join_up(self, waves_df: DataFrame, dates_df: DataFrame) -> DataFrame:
        """Merge new dates into the stored waves, resetting the affected waves' counts to null."""
        publish_date = F.col(PUBLISH_DATE_COL)
        single_day_waves_df = dates_df.distinct().withColumns(
            {"first_date": publish_date, "last_date": publish_date}
        )
        date_window = Window.partitionBy(*self.KEY).orderBy("first_date", "last_date")
        max_previous_end = F.max("last_date").over(
            date_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_count = F.count_if(F.datediff("first_date", "reached") > self.LONGEST_PAUSE)
        return (
            union_all([waves_df, single_day_waves_df])
            .withColumn("reached", max_previous_end)
            .withColumn("wave", gap_count.over(date_window))
            .groupBy(*self.KEY, "wave")
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                F.when(F.count(publish_date) == 0, F.max("survey_count")).alias(
                    "survey_count"
                ),
            )
            .drop("wave")
        )

    def _recount(self, waves_df: DataFrame) -> DataFrame:
        wave_date = F.explode(date_range("first_date", "last_date"))
        dates_df = waves_df.filter(F.isnull("survey_count")).withColumn(
            PUBLISH_DATE_COL, wave_date
        )
        recounted_df = (
            dates_df.join(
                self.sightings.read_near(dates_df), [*self.KEY, PUBLISH_DATE_COL]
            )
            .groupBy(*self.KEY, "first_date", "last_date")
            .agg(F.count_distinct("survey_id").alias("survey_count"))
        )
        return waves_df.filter(all_not_null("survey_count")).unionByName(recounted_df)


def stream_weekly_trend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a two-week average per party and parliament, including late-arriving surveys."""
    return WeeklyTrend(spark, Lake.at(spark, out_dir)).replay(data_dir)


def stream_latest_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each institute's latest result per party and parliament, flagging large swings."""
    return LatestResults(spark, Lake.at(spark, out_dir)).replay(data_dir)


def stream_polling_waves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group each institute's surveys for a parliament into waves of activity as they arrive."""
    return PollingWaves(spark, Lake.at(spark, out_dir)).replay(data_dir)
