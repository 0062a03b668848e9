"""Hourly counts over a stream, with records that arrive too late."""

import datetime as dt

from tidepool.runtime import new_run_dir, run_tag
from tidepool.streaming.landing import append_by_batch, hourly_counts, latest_window_counts, run_available


def test_records_behind_the_watermark_are_dropped(spark, lh):
    folder, checkpoint, table = new_run_dir(spark, "changes"), new_run_dir(spark, "checkpoint"), f"hourly_{run_tag()}"
    at = lambda hour, minute=0: dt.datetime(2026, 3, 29, hour, minute)

    def land(*times):
        spark.createDataFrame([(t,) for t in times], "event_ts timestamp_ntz").coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema("event_ts timestamp_ntz").parquet(folder)
        run_available(hourly_counts(stream, "6 hours"), append_by_batch(lh, table), checkpoint, output_mode="update")
        rows = latest_window_counts(lh.read_table(table)).collect()
        return sorted((r.window_start, r.window_end, r.n_changes) for r in rows)

    early = [(at(10), at(11), 2), (at(20), at(21), 1)]
    assert land(at(10, 10), at(10, 59), at(20), None) == early
    # The latest time was 20:00, so whole hours that ended by 14:00 are closed.
    assert land(at(10, 30), at(13, 59), at(14), at(20, 1)) == [early[0], (at(14), at(15), 1), (at(20), at(21), 2)]
