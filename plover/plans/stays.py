"""Jobs over hospital stays as intervals: bed occupancy and readmission labels.

Rows with equal ``admission_id`` are copies and count once. Stays that a job
cannot use are written below its ``out_dir`` as ``set_aside``, with a reason.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.functions.parsing import parse_day
from plover.session import scratch_dir
from plover.sources.tables import read_table, write_parquet

OBSERVED_DAYS = 180
READMISSION_DAYS = 30


def stays(spark: SparkSession, root: str) -> DataFrame:
    """One row per admission with its days ``admitted`` and ``discharged`` (null where unreadable)."""
    return (read_table(spark, root, "admissions").dropDuplicates(["admission_id"])
            .select("admission_id", "patient_id", "department", "length_of_stay",
                    parse_day("admit_date").alias("admitted"), parse_day("discharge_date").alias("discharged")))


def _set_aside(rows: DataFrame, out: str) -> DataFrame:
    """Write the rows with a ``reason`` to ``out`` and return the others."""
    stored = write_parquet(rows, os.path.join(out, "judged"))
    write_parquet(stored.where(F.col("reason").isNotNull()), os.path.join(out, "set_aside"))
    return stored.where(F.col("reason").isNull()).drop("reason")


def bed_occupancy_daily(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Beds in use, arrivals and departures per department and calendar day.

    A stay takes a bed from its admission to the day before its discharge; an
    unreadable discharge day follows from the length of stay. Each department's
    calendar runs from its first admission to its last discharge.
    """
    rows = stays(spark, root).withColumn(
        "discharged", F.coalesce("discharged", F.date_add("admitted", F.col("length_of_stay").cast("int"))))
    reason = (F.when(F.col("admitted").isNull(), "no admission day")
               .when(F.col("discharged").isNull(), "no discharge day")
               .when(F.col("discharged") <= F.col("admitted"), "not discharged on a later day"))
    used = _set_aside(rows.withColumn("reason", reason), out_dir or scratch_dir(spark, "occupancy"))
    moves = (used.unpivot(["department"], ["admitted", "discharged"], "move", "day")
                 .groupBy("department", "day").agg(F.count_if(F.col("move") == "admitted").alias("arrivals"),
                                                   F.count_if(F.col("move") == "discharged").alias("departures")))
    calendar = moves.groupBy("department").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    so_far = Window.partitionBy("department").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(moves, ["department", "day"], "left").fillna(0, ["arrivals", "departures"])
                    .withColumn("occupied", F.sum(F.col("arrivals") - F.col("departures")).over(so_far)))


def _day_sql(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, '\d{{4}}-\d{{2}}-\d{{2}}( \d{{2}}:\d{{2}}:\d{{2}})?')
     THEN TRY_CAST(substr({column}, 1, 10) AS DATE) END"""


STAYS_SQL = f"""
SELECT DISTINCT ON (admission_id) admission_id, patient_id, department, CAST(length_of_stay AS INTEGER) AS los,
       {_day_sql("admit_date")} AS a, {_day_sql("discharge_date")} AS d
FROM admissions
"""

BED_OCCUPANCY_DAILY_SQL = f"""
WITH s AS (SELECT department, a, coalesce(d, a + los) AS d FROM ({STAYS_SQL})),
u AS (SELECT * FROM s WHERE d > a),
c AS (SELECT department, CAST(unnest(generate_series(min(a), max(d), INTERVAL 1 DAY)) AS DATE) AS day
      FROM u GROUP BY department)
SELECT c.department, c.day, count(*) FILTER (u.a = c.day) AS arrivals, count(*) FILTER (u.d = c.day) AS departures,
       count(*) FILTER (u.a <= c.day AND c.day < u.d) AS occupied
FROM c JOIN u ON u.department = c.department GROUP BY ALL
"""


def readmission_labels(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Readmission labels and survival times from the stays alone.

    Per stay with a usable discharge: the patient's earlier admissions, the days
    to the next admission after the discharge (censored after 180 days, or when
    the table ends), and whether it came within 30 days, null where the table
    ends too early to tell. The labelled stays are written as ``labels``.
    """
    out = out_dir or scratch_dir(spark, "readmission-labels")
    reason = F.when(F.col("admitted").isNull(), "no admission day")
    known = _set_aside(stays(spark, root).withColumn("reason", reason), os.path.join(out, "admitted"))
    reason = (F.when(F.col("discharged").isNull(), "no discharge day")
               .when(F.col("discharged") < F.col("admitted"), "discharged before admission"))
    used = _set_aside(known.withColumn("reason", reason), os.path.join(out, "discharged"))
    last = known.agg(F.max("admitted")).first()[0]

    # Admissions and discharges of a patient in one sequence: each looks back or ahead over the admissions.
    arrivals = known.select("patient_id", F.unix_date("admitted").alias("at"), F.lit(1).alias("arrival"), F.lit(None).cast("long").alias("admission_id"))
    asked = lambda day: used.select("patient_id", F.unix_date(day).alias("at"), F.lit(0).alias("arrival"), "admission_id")
    patient = Window.partitionBy("patient_id")
    earlier = patient.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    later = patient.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    prior = (arrivals.unionByName(asked("admitted")).withColumn("prior_admissions", F.coalesce(F.sum("arrival").over(earlier), F.lit(0)))
                     .where("arrival = 0").select("admission_id", "prior_admissions"))
    gaps = (arrivals.unionByName(asked("discharged"))
                    .withColumn("gap", F.min(F.when(F.col("arrival") == 1, F.col("at"))).over(later) - F.col("at"))
                    .where("arrival = 0").select("admission_id", "gap"))
    follow_up = F.greatest(F.datediff(F.lit(last), "discharged"), F.lit(0))
    observed = F.coalesce(F.col("gap") <= OBSERVED_DAYS, F.lit(False))
    labels = used.join(prior, "admission_id").join(gaps, "admission_id").select(
        "admission_id", "patient_id", F.col("prior_admissions").cast("long"),
        F.when(F.col("gap") <= READMISSION_DAYS, 1).when(follow_up >= READMISSION_DAYS, 0).alias("readmitted_within_30d"),
        F.when(observed, F.col("gap")).otherwise(F.least(follow_up, F.lit(OBSERVED_DAYS))).cast("double").alias("time_to_event"),
        observed.cast("int").alias("event_observed"))
    return write_parquet(labels, os.path.join(out, "labels"))


READMISSION_LABELS_SQL = f"""
WITH s AS (SELECT * FROM ({STAYS_SQL}) WHERE a IS NOT NULL),
g AS (SELECT s.admission_id, s.patient_id, count(*) FILTER (o.a < s.a) AS prior,
             min(o.a) FILTER (o.a > s.d) - s.d AS gap, greatest((SELECT max(a) FROM s) - s.d, 0) AS follow_up
      FROM s JOIN s o ON o.patient_id = s.patient_id WHERE s.d >= s.a GROUP BY s.admission_id, s.patient_id, s.d)
SELECT admission_id, patient_id, CAST(prior AS BIGINT) AS prior_admissions,
       CASE WHEN gap <= 30 THEN 1 WHEN follow_up >= 30 THEN 0 END AS readmitted_within_30d,
       CAST(CASE WHEN gap <= 180 THEN gap ELSE least(180, follow_up) END AS DOUBLE) AS time_to_event,
       CASE WHEN gap <= 180 THEN 1 ELSE 0 END AS event_observed
FROM g
"""
