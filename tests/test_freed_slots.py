import datetime as dt

import pytest

from quire.sources import tables
from quire.streaming import bookings
from tests.compare import assert_same

SESSIONS = ("session_id long, session_date_time timestamp_ntz, mentor_id long, mentee_id long, session_status string, "
            "mentor_domain_id long")


def at(day, hour=0, minute=0):
    return dt.datetime(2022, 7, day, hour, minute)


def test_log_as_a_table_matches_sql(spark, root, duck):
    changes = tables.scan_table(spark, root, "booking_changes")
    assert_same(bookings.freed_slots(changes, tables.sessions(spark, root)), duck, bookings.FREED_SLOTS_SQL)


def test_copies_in_later_files_and_a_batch_cut_off(spark, tmp_path):
    sessions = spark.createDataFrame([(1, at(5, 12), 7, 8, "finished", 3)] * 2 + [(2, None, 7, 8, None, 3)], SESSIONS)
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))

    def arrive(*rows):
        spark.createDataFrame(rows, bookings.CHANGES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    def run(table=sessions):
        arriving = bookings.change_stream(spark, landing, max_files_per_trigger=1)
        bookings.start_freed_slots(arriving, table, out, checkpoint).awaitTermination()

    arrive((10, 1, at(5, 11, 30), "canceled"), (11, 1, at(5, 12), "canceled"), (12, 1, at(4, 12), "canceled"),
           (13, 1, at(4, 11, 59), "canceled"), (14, 2, at(4), "canceled"), (15, 1, None, "canceled"), (16, 1, at(5), "moved"))
    run()
    # The copy of entry 10 and an old entry come late, in a batch that fails halfway.
    arrive((10, 1, at(5, 11, 30), "canceled"), (9, 1, at(5, 9), "canceled"))
    broken = sessions.where("assert_true(session_id > 5) is null")
    with pytest.raises(Exception, match="session_id > 5|ASSERT|assert"):
        run(broken)
    run()
    run()
    found = spark.read.schema(bookings.FREED_SCHEMA).parquet(out).collect()
    assert sorted((r.change_id, r.mentor_id, r.hours_left) for r in found) == [(9, 7, 3.0), (10, 7, 0.5), (12, 7, 24.0)]


def test_stored_sessions_are_not_moved_again(spark, root, duck):
    changes = tables.scan_table(spark, root, "booking_changes")
    stored = bookings.sessions_by_id(tables.sessions(spark, root))
    assert_same(bookings.freed_slots(changes, stored), duck, bookings.FREED_SLOTS_SQL)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("sessions_by_id")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = bookings.freed_slots(changes, stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One exchange for the log's entries, one to tell copies of them apart.
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 2
