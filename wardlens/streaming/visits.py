"""The stored history of every visit, kept up to date from admission messages.

The table root/visits holds each delivered message once, in buckets by visit,
with its place in the visit's history. A micro-batch merges its messages into
the buckets they belong to and leaves all others alone. A message that arrives
late takes its place between the stored ones, whatever order they come in.
A batch that is repeated after a failure writes the same rows again.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.functions import parse_mdy_date
from wardlens.functions.dates import utc_date
from wardlens.schema import FEED_COLUMNS, FEED_SCHEMA, RAW_COLUMNS, VISIT_ID
from wardlens.sources.parts import read_parts

#: Buckets of the visit table. Choose so many that a batch touches few of them, and never change the number of a stored table.
BUCKETS = 64
#: Parts of a bucket that are merged and written apart from each other.
SLICES = 16
_PLACE = [T.StructField("version", T.IntegerType()), T.StructField("opens", T.BooleanType()), T.StructField("valid_to", T.TimestampType()), T.StructField("latest", T.BooleanType())]
_SCHEMA = T.StructType([*FEED_SCHEMA.fields, *_PLACE])
_BUCKET = T.StructField("bucket", T.IntegerType())


def _placed(messages: DataFrame) -> DataFrame:
    """Distinct messages with their place in their visit's history.

    A message opens a version if it differs from the one before it, and
    closes the version before. `latest` marks a visit's last message.
    Rows meet once, by bucket and slice, and all steps work on them there.
    """
    keys = ["bucket", "_slice", *VISIT_ID]
    rows = messages.withColumn("_slice", F.pmod(F.hash(*VISIT_ID), F.lit(SLICES))).repartition("bucket", "_slice")
    copies = Window.partitionBy(*keys, "message_id").orderBy("arrival_ts")
    rows = rows.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")
    in_order = Window.partitionBy(*keys).orderBy("arrival_ts", "message_id")
    content = ["event_type", *RAW_COLUMNS]
    last = F.lag(F.struct(F.lit(True).alias("there"), *content)).over(in_order)
    same = F.col("_last.there").isNotNull()
    for c in content:
        same &= F.col(c).eqNullSafe(F.col(f"_last.{c}"))
    rows = rows.withColumn("_last", last).withColumn("opens", ~same).drop("_last")
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    return rows.withColumns({
        "version": F.count_if("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"),
        "valid_to": F.min(F.when(F.col("opens"), F.col("arrival_ts"))).over(later),
        "latest": F.lead("message_id").over(in_order).isNull(),
    })


def merge_messages(stream: DataFrame, root: str, buckets: int = BUCKETS) -> None:
    """Merge all messages available now into root/visits."""

    def merge(batch: DataFrame, update: int) -> None:
        spark = batch.sparkSession
        new = batch.select(*FEED_COLUMNS, F.pmod(F.xxhash64(*VISIT_ID), F.lit(buckets)).cast("int").alias("bucket"))
        touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        if touched:
            stored = read_parts(spark, f"{root}/visits", _SCHEMA, _BUCKET, before=update).where(F.col("bucket").isin(touched))
            placed = _placed(stored.select(new.columns).union(new)).select(*_SCHEMA.fieldNames(), "bucket")
            placed.write.mode("overwrite").partitionBy("bucket").parquet(f"{root}/visits/update={update}")

    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/checkpoints/visit_history")
    query.trigger(availableNow=True).start().awaitTermination()


def visit_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct message with its place in its visit's history."""
    return read_parts(spark, f"{root}/visits", _SCHEMA, _BUCKET).drop("bucket")


def visit_history(messages: DataFrame) -> DataFrame:
    """One row per version of a visit's record; valid_to is null for the open one."""
    rows = messages.where("opens")
    return rows.select(*VISIT_ID, "version", F.col("arrival_ts").alias("valid_from"), "valid_to", "message_id", "event_type", *RAW_COLUMNS)


def overdue_discharges(messages: DataFrame, days: int = 90) -> DataFrame:
    """(visit, hospital, open_since, days_open) of visits that only have admission messages, the last one long ago.

    Days count up to the latest arrival of all messages, from the admission date or else the message's arrival.
    """
    now = messages.agg(utc_date(F.max("arrival_ts")).alias("now"))
    since: Column = F.coalesce(parse_mdy_date("date_of_admission"), utc_date("arrival_ts"))
    last = F.max(F.when(F.col("latest"), F.struct("hospital", since.alias("open_since")))).alias("last")
    visits = messages.groupBy(*VISIT_ID).agg(last, F.bool_and(F.col("event_type") == "admitted").alias("waiting")).where("waiting")
    rows = visits.select(*VISIT_ID, "last.*").join(F.broadcast(now)).withColumn("days_open", F.datediff("now", "open_since"))
    return rows.where(F.col("days_open") > days).drop("now")
