"""Seat projections and majority coalitions derived from poll results."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollhouse.analytics.results import (
    filter_named_parties,
    publish_month,
    publish_year,
    summarize_series,
    round_float_noise,
    valid_results,
)
from pollhouse.schemas import PERCENT_COL, PUBLISH_DATE_COL
from pollhouse.scratch import materialize
from pollhouse.sources.tables import read_table

SEATS = 100
THRESHOLD = 5.0
MAX_COALITION_SIZE = 3

_POLL_KEYS = ["survey_id", "parliament_id", "publish_year"]


def project_seats(
    surveys: DataFrame, seats: int = SEATS, threshold: float = THRESHOLD
) -> DataFrame:
    """Allocate seats per parliament and month by applying Sainte-Laguë to mean party support."""
    _require_positive(seats=seats, threshold=threshold)
    month_keys = ["parliament_id", "publish_month"]
    month_window = Window.partitionBy(*month_keys)
    mean = F.col("mean_percent")
    qualifies = F.col("qualifies")
    parties = (
        summarize_series(filter_named_parties(surveys), publish_month())
        .select(*month_keys, "party_id", mean)
        .withColumn("qualifies", round_float_noise(mean) >= threshold)
    )

    # The method rounds each party's entitlement by at most half a seat, which bounds its seat
    # count. Quotients beyond that bound cannot win a seat, so they are not generated.
    share = mean / F.sum(F.when(qualifies, mean)).over(month_window)
    max_seats = (
        F.ceil(share * (seats + F.count_if(qualifies).over(month_window) / 2)) + 1
    )
    seat_candidates = parties.withColumn(
        "claims", F.when(qualifies, max_seats).otherwise(1)
    ).withColumn("claim", F.explode(F.sequence(F.lit(1), "claims")))
    quotient = round_float_noise(mean / (2 * F.col("claim") - 1))
    rank = F.row_number().over(
        month_window.orderBy(qualifies.desc(), quotient.desc(), "party_id")
    )
    return (
        seat_candidates.withColumn("wins", qualifies & (rank <= seats))
        .groupBy(*parties.columns)
        .agg(F.count_if("wins").cast("int").alias("seats"))
    )


def count_minimal_winning_coalitions(
    surveys: DataFrame, threshold: float = THRESHOLD, largest: int = MAX_COALITION_SIZE
) -> DataFrame:
    """Count the polls won by each minimal winning coalition, per parliament and year.

    Parties are added in descending order of support until the coalition has a majority. The last
    party added is the smallest, so removing any member would lose the majority.
    """
    _require_positive(threshold=threshold, largest=largest)
    year_keys = ["parliament_id", "publish_year"]
    above_threshold = filter_named_parties(surveys).filter(
        F.col(PERCENT_COL) >= threshold
    )
    results = valid_results(above_threshold, "parliament_id", PUBLISH_DATE_COL).select(
        "*", publish_year()
    )
    polls = materialize(
        results.distinct().groupBy(*_POLL_KEYS).agg(F.sum(PERCENT_COL).alias("total"))
    )
    coalitions = _get_winnable_polls(results, polls, largest).withColumns(
        {
            "members": F.array().cast("array<bigint>"),
            "support": F.lit(0.0),
            "wins": F.lit(False),
        }
    )
    for remaining_slots in reversed(range(largest)):
        coalitions = _extend_coalitions(coalitions, remaining_slots)

    members = F.sort_array("members").cast("array<string>")
    win_counts = (
        coalitions.filter("wins")
        .groupBy(
            *year_keys,
            F.array_join(members, "+").alias("coalition"),
            F.size("members").alias("party_count"),
        )
        .agg(F.count("*").alias("winning_surveys"))
    )
    return win_counts.join(polls.groupBy(*year_keys).count(), year_keys).select(
        *win_counts.columns,
        (F.col("winning_surveys") / F.col("count")).alias("survey_share"),
    )


def _get_winnable_polls(
    results: DataFrame, polls: DataFrame, max_size: int
) -> DataFrame:
    """Return polls a coalition could win, with their `total` and parties by descending support.

    No party exceeds 100 percent, so a majority is impossible once the total reaches
    `200 * max_size`. Together with the threshold, this bounds the party count per remaining poll.
    """
    candidate = F.struct(F.col(PERCENT_COL).alias("percent"), "party_id")
    total = F.aggregate(
        "candidates", F.lit(0.0), lambda acc, party: acc + party["percent"]
    )
    return (
        results.join(
            polls.filter(F.col("total") >= 200 * max_size), _POLL_KEYS, "left_anti"
        )
        .groupBy(*_POLL_KEYS)
        .agg(F.sort_array(F.collect_set(candidate), asc=False).alias("candidates"))
        .withColumn("total", total)
        .drop("survey_id")
    )


def _extend_coalitions(coalitions: DataFrame, remaining_slots: int) -> DataFrame:
    """Keep winning coalitions and extend the rest with each smaller party.

    Extensions that cannot reach a majority are pruned.
    """
    partner = F.col("partner")
    support = F.col("support")
    exploded_candidates = F.posexplode_outer(
        F.when(~F.col("wins"), F.col("candidates"))
    ).alias("at", "partner")
    max_support = support + (1 + remaining_slots) * partner["percent"]
    new_support = support + F.coalesce(partner["percent"], F.lit(0.0))
    new_members = F.array_append("members", partner["party_id"])
    return (
        coalitions.select("*", exploded_candidates)
        .filter(F.col("wins") | (2 * max_support > F.col("total")))
        .withColumns(
            {
                "members": F.when(F.col("wins"), F.col("members")).otherwise(
                    new_members
                ),
                "support": new_support,
                "wins": _has_majority(new_support),
                "candidates": F.slice(
                    "candidates", F.col("at") + 2, F.size("candidates")
                ),
            }
        )
        .drop("at", "partner")
    )


def _has_majority(support: Column) -> Column:
    return F.round(2 * support - F.col("total"), 6) > 0


def _require_positive(**values: float) -> None:
    for name, value in values.items():
        if value <= 0:
            raise ValueError(f"{name} must be positive, not {value}")


def seat_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate 100 seats from monthly poll averages, with a 5 percent electoral threshold."""
    return project_seats(read_table(spark, data_dir, "surveys"))


def coalition_majorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each minimal coalition of up to three parties had a majority."""
    return count_minimal_winning_coalitions(read_table(spark, data_dir, "surveys"))
