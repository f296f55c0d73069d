"""Streaming jobs for person records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import shift_timestamp
from footfall.jobs.users import open_score_lookup
from footfall.operators.ranking import latest_per_key
from footfall.operators.sequences import running_count_with_idle_reset
from footfall.plans.persons import (
    AGE_IDLE_TIMEOUT,
    SCORE_REFRESH_INTERVAL,
    age_arrivals,
    enrich_with_scores,
)
from footfall.session import cached
from footfall.sources.tables import PERSON_EVENTS
from footfall.streaming.runtime import (
    ARRIVAL_DELAY,
    LIVE,
    MicroBatch,
    TriggerConfig,
    StreamJob,
    with_arrival_time,
)
from footfall.streaming.settling import FinalizedBatch, foreach_finalized_batch

AGE_COUNTS_SCHEMA = "seq bigint, age int, cnt bigint"
BUSY_AGES_SCHEMA = "seq bigint, age int, ts timestamp, weight bigint"
SCORED_SCHEMA = "seq bigint, person_name string, score int"


def stream_age_counts(
    spark: SparkSession,
    persons: str,
    output: str,
    *,
    idle: timedelta = AGE_IDLE_TIMEOUT,
    delay: timedelta = ARRIVAL_DELAY,
    pace: TriggerConfig = LIVE,
    show: bool = False,
) -> DataFrame:
    """Emit a running count per age for every record, resetting the count after the `idle` timeout.

    A missing arrival time defaults to processing time. Writes `age_counts` and `late_events`. State
    holds the latest record for each active age, weighted by its running count. Idle ages are evicted.
    """
    job = StreamJob(spark, output, pace, show)
    active_ages_state = job.carried("busy_ages", BUSY_AGES_SCHEMA)

    def update_counts(batch: FinalizedBatch) -> None:
        new_df = batch.rows.withColumns({"weight": F.lit(1), "is_new": F.lit(True)})
        combined_df = new_df.unionByName(
            active_ages_state.read(before=batch.id).withColumn("is_new", F.lit(False))
        )
        with cached(
            running_count_with_idle_reset(combined_df, ["age"], idle, F.col("weight"))
        ) as counts_df:
            batch.outputs.write(
                "age_counts", counts_df.filter("is_new").select("seq", "age", "cnt")
            )
            active_df = counts_df.filter(
                shift_timestamp("ts", idle) > batch.watermark
            ).withColumn("weight", F.col("cnt"))
            active_ages_state.replace(
                latest_per_key(active_df, ["age"], ["ts", "seq"]), batch.id
            )

    persons_df = with_arrival_time(job.read_table(persons, PERSON_EVENTS.schema)).drop(
        "person_name"
    )
    foreach_finalized_batch(
        job,
        [persons_df.withColumn("ts", F.col("arrived_at"))],
        age_arrivals,
        delay,
        update_counts,
    )
    return job.outputs.read("age_counts", AGE_COUNTS_SCHEMA)


def stream_scores(
    spark: SparkSession,
    persons: str,
    score_table: str,
    output: str,
    *,
    refresh: timedelta = SCORE_REFRESH_INTERVAL,
    pace: TriggerConfig = LIVE,
    show: bool = False,
) -> DataFrame:
    """Enrich each record with its current score, joining on name.

    Writes `scored_persons`. The lookup table is refreshed while the stream runs. If a refresh
    fails, the last successfully loaded version is used.
    """
    job = StreamJob(spark, output, pace, show)
    lookup = open_score_lookup(spark, score_table, output, refresh)

    def enrich_batch(batch: MicroBatch) -> None:
        scores_df = lookup.current(
            matching=batch.rows.withColumnRenamed("person_name", "student_name")
        )
        batch.outputs.write("scored_persons", enrich_with_scores(batch.rows, scores_df))

    job.for_each_batch(
        job.read_table(persons, PERSON_EVENTS.schema).select("seq", "person_name"),
        enrich_batch,
    )
    return job.outputs.read("scored_persons", SCORED_SCHEMA)
