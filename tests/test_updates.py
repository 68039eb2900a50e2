"""Tables that grow with every delivery: late, repeated and reordered input gives the same result.

Names, hospitals and messages are made up for the tests.
"""

import datetime as dt
import itertools
import os

from pyspark.sql import functions as F
from wardlens.schema import FEED_COLUMNS, FEED_SCHEMA
from wardlens.streaming import feed, visits

FORM = "file_name string, line_no int, line string"


def _record(name, admitted="01/05/2022", condition="Asthma", age=30, bill="100.5"):
    return f"{name},{age},Female,A+,{condition},{admitted},Dr A,North,Acme,{bill},101,Urgent,01/07/2022,Normal,Yes,No,Therapy"


def _message(message_id, minute, visit, event, result=None):
    row = dict.fromkeys(FEED_COLUMNS) | {"message_id": message_id, "arrival_ts": dt.datetime(2022, 1, 1, 0, minute), "source_system": "s", "visit_ref": visit}
    return tuple((row | {"event_type": event, "test_results": result, "billing_amount": float("nan")}).values())


def test_history_of_visits_does_not_depend_on_order_or_restarts(spark, tmp_path):
    messages = [
        _message(1, 1, "v", "admitted"), _message(2, 2, "v", "corrected", "Normal"), _message(3, 3, "v", "admitted"),
        _message(4, 4, "v", "admitted"), _message(5, 1, "w", "admitted"), _message(5, 1, "w", "admitted"),
    ]
    expected = {("v", 1, 1, 2), ("v", 2, 2, 3), ("v", 3, 3, None), ("w", 1, 1, None)}
    for k, order in enumerate([(0, 1, 2, 3, 4, 5), (3, 0, 2, 5, 1, 4), (2, 1, 4, 0, 3, 5)]):
        source, root = tmp_path / f"in{k}", str(tmp_path / f"out{k}")
        for batch in itertools.batched(order, 2):
            spark.createDataFrame([messages[i] for i in batch], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(str(source))
            visits.merge_messages(feed.read_feed_stream(spark, str(source)), root, buckets=4)
        rows = visits.visit_history(visits.visit_messages(spark, root)).collect()
        minute = lambda t: t and t.minute
        assert {(r["visit_ref"], r["version"], minute(r["valid_from"]), minute(r["valid_to"])) for r in rows} == expected


def test_a_batch_rewrites_only_its_buckets(spark, tmp_path):
    source = str(tmp_path / "in")
    for k in range(2):
        spark.createDataFrame([_message(k, k, f"visit {k}", "admitted")], FEED_SCHEMA).write.mode("append").parquet(source)
        visits.merge_messages(feed.read_feed_stream(spark, source), str(tmp_path / "out"))
    parts = [p for p in os.listdir(tmp_path / "out/visits/update=1") if p.startswith("bucket=")]
    assert len(parts) == 1 and visits.visit_messages(spark, str(tmp_path / "out")).where(F.col("latest")).count() == 2


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_messages_are_shuffled_once_to_find_their_place(spark):
    messages = [_message(1, 1, "v", "admitted"), _message(1, 1, "v", "admitted"), _message(2, 2, "v", "discharged")]
    placed = visits._placed(spark.createDataFrame(messages, FEED_SCHEMA).withColumn("bucket", F.length("visit_ref")))
    assert sorted((r["message_id"], r["latest"]) for r in placed.collect()) == [(1, False), (2, True)]
    assert _plan(placed).split("Initial Plan")[-1].count("Exchange") == 1


def test_current_parts_are_found_without_a_shuffle_of_rows(spark, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame([_message(1, 1, "v", "admitted")], FEED_SCHEMA).write.parquet(source)
    visits.merge_messages(feed.read_feed_stream(spark, source), root)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(visits.visit_messages(spark, root))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_census_covers_quiet_days_without_a_join(spark):
    stays = [("North", "01/01/2022", "01/04/2022"), ("North", "01/02/2022", None), ("North", "01/08/2022", "01/07/2022"), ("South", "01/05/2022", None), (None, "01/01/2022", "01/02/2022")]
    census = feed.daily_census(spark.createDataFrame(stays, "hospital string, date_of_admission string, discharge_date string"))
    found = {(r["hospital"], r["day"].day): r["in_house"] for r in census.collect()}
    north = dict(enumerate([1, 2, 2, 1, 1, 1, 1, 1], 1))
    assert found == {("North", d): n for d, n in north.items()} | {("South", 5): 1, (None, 1): 0, (None, 2): 0}
    assert "Join" not in _plan(census)
