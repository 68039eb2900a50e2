"""Streaming jobs over admission messages.

Messages arrive at least once (a redelivery repeats a message_id with an
identical row) and roughly, not exactly, in arrival order. The jobs read the
feed with an enforced schema and keep their progress in checkpoint folders,
so a stopped job resumes where it left off. Every sink is idempotent per
micro-batch - a batch replayed after a failure rewrites its own output or
adds nothing new - which together with the checkpoint gives exactly-once
results.

Stored tables (under a root folder):
  messages/          each delivered message once (feed_ingest_dedup)
  visit_changes/     the new latest message of every visit a batch changed
  condition_deltas/  +1/-1 contributions of visit states to condition counts
  daily_arrivals/    message counts per arrival day, system and event type
  late/, on_time/    messages split by how late they arrived
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.dates import parse_mdy_date, utc_date
from wardlens.plans.workspace import is_file, path_exists
from wardlens.schema import FEED_COLUMNS, FEED_SCHEMA, VISIT_ID

LATE_AFTER_DAYS = 30


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message feed at path (a folder of Parquet files, or one file) as a
    stream with a fixed schema."""
    if is_file(spark, path):
        # The file source lists folders; a one-file glob names a single file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _committed(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


# Each delivered message once -----------------------------------------------

def ingest_messages(stream: DataFrame, root: str) -> None:
    """Append every message not yet stored to root/messages."""
    target = f"{root}/messages"

    def append_new(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.dropDuplicates(["message_id"])
        stored = _committed(spark, target)
        if stored is not None:
            new = new.join(stored.select("message_id"), "message_id", "left_anti")
        new.write.mode("append").parquet(target)

    _run(stream.writeStream.foreachBatch(append_new), f"{root}/checkpoints/messages")


def stored_messages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(f"{root}/messages").select(FEED_COLUMNS)


# Latest state of each visit ------------------------------------------------

def _latest(df: DataFrame) -> DataFrame:
    rest = [c for c in FEED_COLUMNS if c not in VISIT_ID and c not in ("arrival_ts", "message_id")]
    best = F.max(F.struct("arrival_ts", "message_id", *rest)).alias("_m")
    return df.groupBy(*VISIT_ID).agg(best).select(*VISIT_ID, "_m.*").select(FEED_COLUMNS)


def _contribution(df: DataFrame, sign: int) -> DataFrame:
    return df.select(
        "medical_condition",
        F.lit(sign).alias("visits"),
        (F.col("event_type").isin("discharged", "corrected").cast("int") * sign).alias("discharged"),
        (F.col("survived").eqNullSafe("No").cast("int") * sign).alias("deaths"),
        (F.col("readmission").eqNullSafe("Yes").cast("int") * sign).alias("readmissions"),
    )


def upsert_visits(stream: DataFrame, root: str) -> None:
    """Keep the latest message (greatest arrival_ts, then message_id) of every visit.

    A streaming aggregation holds each visit's latest message in the state
    store; every micro-batch emits the visits it changed. The batch writes
    them to root/visit_changes and, for the condition counts, retracts each
    changed visit's previous state and adds its new one in
    root/condition_deltas. An older message never replaces a newer one,
    because the state keeps the maximum.
    """
    changes_path, deltas_path = f"{root}/visit_changes", f"{root}/condition_deltas"
    latest = _latest(stream)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _overwrite_batch(batch, changes_path, batch_id)
        changes = spark.read.parquet(changes_path)
        now = changes.where(F.col("batch_id") == batch_id).drop("batch_id")
        before = _latest(
            changes.where(F.col("batch_id") < batch_id).drop("batch_id").join(now.select(*VISIT_ID), VISIT_ID, "left_semi")
        )
        deltas = _contribution(before, -1).unionByName(_contribution(now, 1))
        sums = [F.sum(c).alias(c) for c in ("visits", "discharged", "deaths", "readmissions")]
        _overwrite_batch(deltas.groupBy("medical_condition").agg(*sums), deltas_path, batch_id)

    _run(latest.writeStream.outputMode("update").foreachBatch(write_changes), f"{root}/checkpoints/visits")


def condition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per condition: visits, discharged, deaths and readmissions of current states."""
    d = spark.read.parquet(f"{root}/condition_deltas")
    out = d.groupBy("medical_condition").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("visits", "discharged", "deaths", "readmissions")]
    )
    return out.where(F.col("visits") > 0)


# Arrivals per day -----------------------------------------------------------

def count_daily_arrivals(messages: DataFrame, root: str) -> None:
    """Count distinct messages per one-day arrival window, system and event type.

    The stream reads the deduplicated message table; its state holds one
    counter per (day, system, event type), and each batch rewrites the table.
    """
    target = f"{root}/daily_arrivals"
    counts = messages.groupBy(F.window("arrival_ts", "1 day"), "source_system", "event_type").agg(
        F.count(F.lit(1)).alias("messages")
    )
    flat = counts.select(
        utc_date(F.col("window.start")).alias("arrival_date"), "source_system", "event_type", "messages"
    )

    def rewrite(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    _run(flat.writeStream.outputMode("complete").foreachBatch(rewrite), f"{root}/checkpoints/daily_arrivals")


# Late messages ---------------------------------------------------------------

def event_date() -> F.Column:
    """Admission date for 'admitted' messages, discharge date otherwise."""
    return F.when(F.col("event_type") == "admitted", parse_mdy_date("date_of_admission")).otherwise(
        parse_mdy_date("discharge_date")
    )


def lateness(df: DataFrame) -> DataFrame:
    with_date = df.withColumn("event_date", event_date())
    return with_date.withColumn("days_late", F.datediff(utc_date("arrival_ts"), F.col("event_date")))


def split_late(messages: DataFrame, root: str, days: int = LATE_AFTER_DAYS) -> None:
    """Write messages arriving more than `days` after their event to root/late
    and pass the others on unchanged to root/on_time."""
    scored = lateness(messages)
    late = F.coalesce(F.col("days_late") > days, F.lit(False))

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _overwrite_batch(
            batch.where(late).select(
                "message_id", "source_system", "visit_ref", "event_type", "event_date", "arrival_ts",
                F.col("days_late").cast("int").alias("days_late"),
            ),
            f"{root}/late",
            batch_id,
        )
        _overwrite_batch(batch.where(~late).select(FEED_COLUMNS), f"{root}/on_time", batch_id)
        batch.unpersist()

    _run(scored.writeStream.foreachBatch(route), f"{root}/checkpoints/late")


# Batch views over the visit state -------------------------------------------

def admissions_by_hospital_day(visits: DataFrame) -> DataFrame:
    admitted = visits.withColumn("admitted_on", parse_mdy_date("date_of_admission")).where(
        F.col("admitted_on").isNotNull()
    )
    return admitted.groupBy("hospital", "admitted_on").agg(F.count(F.lit(1)).alias("visits"))


def daily_census(visits: DataFrame) -> DataFrame:
    """(hospital, day, in_house): visits admitted on or before the day and not
    yet discharged, for every day from a hospital's first to last event.

    A visit counts from its admission day until the day before its discharge;
    a discharge before admission counts as none. Built from +1/-1 events per
    day and a running sum over the days on which something happens. Each sum
    is then repeated until the next such day, so quiet days are never shuffled.
    """
    v = visits.select(
        "hospital", parse_mdy_date("date_of_admission").alias("a"), parse_mdy_date("discharge_date").alias("d")
    ).where(F.col("a").isNotNull())
    d_eff = F.when(F.col("d") < F.col("a"), F.col("a")).otherwise(F.col("d"))
    events = v.select("hospital", F.col("a").alias("day"), F.lit(1).alias("delta")).unionByName(
        v.where(F.col("d").isNotNull()).select("hospital", d_eff.alias("day"), F.lit(-1).alias("delta"))
    )
    per_day = events.groupBy("hospital", "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("hospital").orderBy("day")
    # Visits without a hospital have days, but are in no house.
    in_house = F.when(F.col("hospital").isNotNull(), F.sum("delta").over(w)).otherwise(0).cast("bigint")
    until = F.coalesce(F.date_sub(F.lead("day").over(w), 1), "day")
    steps = per_day.select("hospital", "day", until.alias("until"), in_house.alias("in_house"))
    return steps.select("hospital", F.explode(F.sequence("day", "until", F.expr("INTERVAL 1 DAY"))).alias("day"), "in_house")
