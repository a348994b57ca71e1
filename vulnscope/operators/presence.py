"""Dashboard tables of match history, computed without storing or expanding the history.

With one catalogue, a match stays from the first normal run that sees it to the last run. So
each match needs that first run only: counts are added up by it and then accumulated over the
short schedule, and the work does not grow with the number of runs. History that scheduled jobs
stored, with a growing catalogue, is read by the functions of ``operators.history`` instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.times import utc_date
from ..schemas import MATCH_COLUMNS, MATCH_KEY, PREVIEW_COLUMNS
from .history import first_landed_matches
from .reports import severity


def match_presence(inventory: DataFrame, mapping: DataFrame, catalog: DataFrame, normal_runs: DataFrame,
                   mode: str) -> DataFrame:
    """Match columns and ``runs``: the runs that see the match, as (scheduled_at, run_id, ordinal)
    in order. Matches that no run sees are left out."""
    schedule = normal_runs.agg(F.sort_array(F.collect_list(F.struct("scheduled_at", "run_id", "ordinal")))).scalar()
    firsts = first_landed_matches(inventory, mapping, catalog, mode).withColumn("schedule", schedule)
    runs = F.filter("schedule", lambda r: r["scheduled_at"] >= F.col("first_landed"))
    return firsts.select(*MATCH_COLUMNS, runs.alias("runs")).where(F.size("runs") > 0)


def _first(field: str) -> F.Column:
    return F.get("runs", 0)[field]


def matches_by_application(presence: DataFrame) -> DataFrame:
    """History rows per raw application title."""
    return presence.groupBy("Application_Title").agg(F.sum(F.size("runs")).alias("match_count"))


def top_applications(presence: DataFrame, k: int = 10) -> DataFrame:
    """The k titles with the most history rows; ties by title in code point order."""
    return matches_by_application(presence).orderBy(F.desc("match_count"), F.asc("Application_Title")).limit(k)


def endpoints_over_time(presence: DataFrame, normal_runs: DataFrame) -> DataFrame:
    """Distinct raw device names per UTC day of processing, in date order."""
    new = (presence.groupBy("Computer_Name").agg(F.min(_first("scheduled_at")).alias("first_seen"))
           .groupBy(utc_date("first_seen").alias("date")).agg(F.count("*").alias("new")))
    days = normal_runs.select(utc_date("scheduled_at").alias("date")).distinct().join(new, "date", "left")
    total = F.coalesce(F.sum("new").over(Window.orderBy("date")), F.lit(0))
    return days.select("date", total.alias("endpoints")).where("endpoints > 0").orderBy("date")


def approx_endpoints_over_time(presence: DataFrame, normal_runs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct device names per day (relative error ``rsd``), in date order. Names go
    into one sketch for the day they were first seen; a day merges the sketches up to it."""
    size = math.ceil(2 * math.log2(1.04 / rsd))
    name = F.when(F.col("Computer_Name").isNotNull(), F.xxhash64("Computer_Name"))  # sketches ignore empty text
    new = presence.groupBy(utc_date(_first("scheduled_at")).alias("since")).agg(
        F.hll_sketch_agg(name, size).alias("sketch"))
    days = normal_runs.select(utc_date("scheduled_at").alias("date")).distinct()
    return (days.join(new, F.col("since") <= F.col("date"))
            .groupBy("date").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("endpoints_estimate"))
            .orderBy("date"))


def recent_matches(presence: DataFrame, k: int = 25) -> DataFrame:
    """The k newest history rows (then by match key), preview columns only. The latest run sees
    every match, so the first k matches by key hold them all."""
    first = presence.orderBy(*MATCH_KEY).limit(k)
    return (first.select(*PREVIEW_COLUMNS, F.explode("runs.scheduled_at").alias("at"))
            .orderBy(F.desc("at"), *MATCH_KEY).limit(k).select(*PREVIEW_COLUMNS))


def exposure_lifecycle(presence: DataFrame) -> DataFrame:
    """Per match key: first and last time stored, and in how many runs."""
    return presence.select(*MATCH_KEY, _first("scheduled_at").alias("first_seen"),
                           F.element_at("runs", -1)["scheduled_at"].alias("last_seen"),
                           F.size("runs").cast("bigint").alias("runs_present"))


def run_exposure_delta(presence: DataFrame, normal_runs: DataFrame) -> DataFrame:
    """Per normal run: open match keys and those new since the previous run. None is resolved
    while the catalogue and the landed inventory only keep their rows."""
    new = presence.groupBy(_first("ordinal").alias("ordinal")).agg(F.count("*").alias("new"))
    runs = normal_runs.select("run_id", "ordinal").join(new, "ordinal", "left").na.fill(0, ["new"])
    return runs.select("run_id", F.sum("new").over(Window.orderBy("ordinal")).alias("open_count"),
                       F.col("new").alias("new_count"), F.lit(0).cast("bigint").alias("resolved_count"))


def open_exposure_age(presence: DataFrame) -> DataFrame:
    """Exposures open at the latest normal run, with when each was first stored and its age in
    whole days at that run."""
    seen = presence.select(*MATCH_KEY, "cvss_score", _first("scheduled_at").alias("first_seen"),
                           F.element_at("runs", -1)["scheduled_at"].alias("last_seen"))
    age = F.floor((F.unix_micros("last_seen") - F.unix_micros("first_seen")) / F.lit(86_400_000_000))
    return seen.select(*MATCH_KEY, "cvss_score", severity("cvss_score").alias("severity"), "first_seen",
                       age.cast("bigint").alias("age_days"))
