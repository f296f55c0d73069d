"""Person records: running counts per age and score enrichment."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.presence import all_not_null
from footfall.functions.time import MINUTE, SECOND
from footfall.operators.joins import look_up
from footfall.operators.ranking import latest_per_key
from footfall.operators.sequences import running_count_with_idle_reset

AGE_IDLE_TIMEOUT = 15 * SECOND
SCORE_REFRESH_INTERVAL = 30 * MINUTE
SCORE_LOOKUP_SCHEMA = "student_name string, student_id bigint, score int"


def age_arrivals(persons: DataFrame) -> DataFrame:
    """Return records with a non-null age and arrival time, using the arrival time as `ts`."""
    return persons.filter(all_not_null("age", "arrived_at")).select(
        "seq", "age", F.col("arrived_at").alias("ts")
    )


def age_running_counts(
    persons: DataFrame, idle_timeout: timedelta = AGE_IDLE_TIMEOUT
) -> DataFrame:
    """Compute a running count per age that resets when no record of that age arrives for `idle_timeout`."""
    return running_count_with_idle_reset(
        age_arrivals(persons), ["age"], idle_timeout
    ).select("seq", "age", "cnt")


def score_lookup(scores: DataFrame) -> DataFrame:
    """Build a score lookup table from the latest non-deleted row per name. Null scores default to 0."""
    active_scores = scores.filter(
        (F.col("is_delete") == 0) & all_not_null("student_name")
    )
    entries = active_scores.select(
        "student_name", "student_id", F.coalesce("score", F.lit(0)).alias("score")
    )
    return latest_per_key(entries, ["student_name"], ["student_id"])


def enrich_with_scores(persons: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join person records to the score lookup by name. Unmatched records get a null score."""
    enriched = look_up(
        persons,
        lookup.withColumnRenamed("student_name", "person_name"),
        ["person_name"],
        "left",
    )
    return enriched.select("seq", "person_name", "score")
