"""Tests for the output of the monitoring, presence and visitor streaming jobs between micro-batches."""

from passerby.streaming.monitoring import ClosedHoursJob, SensorSilenceJob
from passerby.streaming.presence import EntranceToCheckoutJob, StaysJob
from passerby.streaming.visitors import CounterSessionsJob, ShopVisitorEventsJob
from tests.support import assert_same_rows, parse_test_time, create_df, line

DAY = "2025-04-01"
HEARTBEAT = "#alive"


def test_silence_alert_opens_on_inactivity_and_closes_on_recovery(spark, inbox, output):
    job = SensorSilenceJob(spark, output)
    sighting = line("s", "10:00:00", "d")
    inbox.deliver(job, ("10:00:00", sighting), ("11:00:01", HEARTBEAT))
    assert_same_rows(job.result(), [("s", parse_test_time("10:00:00"), None, 60)])
    inbox.deliver(job, ("11:30:00", sighting))
    assert_same_rows(
        job.result(),
        [("s", parse_test_time("10:00:00"), parse_test_time("11:30:00"), 90)],
    )


def test_hourly_window_emits_on_close_and_routes_late_lines_separately(
    spark, inbox, output
):
    job = ClosedHoursJob(spark, output)
    inbox.deliver(
        job,
        ("09:10:00", line("s", "09:10:00", "a")),
        ("10:59:59", line("s", "09:20:00", "b")),
    )
    assert job.result().isEmpty()
    late_line = line("s", "09:30:00", "c")
    inbox.deliver(job, ("11:00:00", late_line))
    assert_same_rows(job.result(), [("s", DAY, "09", 2, 2)])
    assert_same_rows(job.late_lines().select("line"), [(late_line,)])
    assert spark.read.format("statestore").load(job.path("progress/hours")).isEmpty()


def test_late_line_merges_two_stays_across_midnight(spark, inbox, output):
    job = StaysJob(spark, output)
    after_midnight = "2025-04-02 00:40:00"
    inbox.deliver(job, line("s", "23:40:00", "d"), line("s", after_midnight, "d"))
    assert job.result().count() == 2
    inbox.deliver(job, line("s", "2025-04-02 00:10:00", "d"))
    assert_same_rows(
        job.result(),
        [
            (
                "s",
                "d",
                parse_test_time("23:40:00"),
                parse_test_time(after_midnight),
                3,
                60,
            )
        ],
    )


def test_checkout_matches_late_arriving_entrance(spark, inbox, output):
    sensors_df = create_df(
        spark, "sensors", [("door", 1, "entrance", 0, 0), ("till", 1, "checkout", 0, 0)]
    )
    job = EntranceToCheckoutJob(spark, output, sensors_df)
    inbox.deliver(job, line("till", "11:00:00", "d"), line("door", "08:59:59", "d"))
    assert_same_rows(job.result().select("line_id", "elapsed_s"), [(1, None)])
    inbox.deliver(job, line("door", "09:00:00", "d"), line("door", "11:00:00", "d"))
    assert_same_rows(job.result().select("line_id", "elapsed_s"), [(1, 7200)])


def test_shop_visitor_event_is_never_duplicated_or_updated(spark, inbox, output):
    history_df = create_df(spark, "device_history", [])
    for times in (["10:09:00", "09:58:00"], ["08:00:00", "11:00:00"]):
        job = ShopVisitorEventsJob(spark, output, history_df)
        inbox.deliver(job, *[line("s", time, "d") for time in times])
        assert_same_rows(
            job.result().select("line_id", "dwell_minutes", "in_history"),
            [(2, 11, False)],
        )


def test_expired_counter_is_evicted_from_state_and_restarts_at_zero(
    spark, inbox, output
):
    job = CounterSessionsJob(spark, output)
    sighting = line("s", "09:00:00", "d")
    inbox.deliver(
        job, ("09:00:00", sighting), ("10:00:00", sighting), ("11:30:00", sighting)
    )
    assert_same_rows(
        job.expired_lives().select("period", "sightings"), [(f"{DAY} 09", 2)]
    )
    assert_same_rows(
        job.open_lives().select("period", "sightings"), [(f"{DAY} 09", 1), (DAY, 3)]
    )
