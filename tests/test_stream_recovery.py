"""Streams stopped and restarted from their checkpoints, and micro-batches replayed.

Feed files are written by the test into a watched folder; a run with an
``availableNow`` trigger drains what is there, more files are added, and a second
run over the same checkpoint must continue without losing or repeating rows.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll.sources.feed import read_sales_stream
from tillroll.streaming import feed as feed_streams
from tillroll.streaming import jobs, runner, sinks, state
from tillroll import keyed, storage
from tillroll.keyed import KeyedTable
from tillroll.streaming import totals as total_streams

T0 = dt.datetime(2025, 3, 3, 8, 0, 0, tzinfo=dt.timezone.utc)
FEED_TYPE = pa.schema([
    ("kafka_partition", pa.int32()),
    ("kafka_offset", pa.int64()),
    ("kafka_ts", pa.timestamp("us", tz="UTC")),
    ("msg_key", pa.string()),
    ("value", pa.string()),
])


def land(folder, name, rows):
    """Write feed rows (partition, offset, hours after T0, value) as one Parquet file."""
    table = pa.Table.from_pylist(
        [{"kafka_partition": p, "kafka_offset": o, "kafka_ts": T0 + dt.timedelta(hours=h),
          "msg_key": None, "value": v} for p, o, h, v in rows],
        schema=FEED_TYPE,
    )
    pq.write_table(table, str(folder / name))


def totals_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture()
def dirs(tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    return feed, tmp_path


def at(hours):
    return (T0 + dt.timedelta(hours=hours)).replace(tzinfo=None)


def test_category_totals_resume_after_restart(spark, dirs):
    feed, root = dirs
    catalog = spark.createDataFrame([("1", "Coffee"), ("28", "Tea")], "product_code string, category string")
    land(feed, "part-0001.parquet", [(0, 1, 0, "2025-03-03-1,08:00:00,1,1,2500"),
                                     (0, 2, 0, "2025-03-03-2,08:00:01,28,1,3500")])
    out, ckpt = str(root / "out"), str(root / "ckpt")
    runner.finish(total_streams.stream_category_totals(
        read_sales_stream(spark, str(feed)), catalog, out, ckpt, trigger={"availableNow": True}))
    table = KeyedTable(out, ["sale_date", "category"])
    first = table.read(spark)
    assert totals_of(first, "category", "total_amount") == [("Coffee", 2500), ("Tea", 3500)]
    land(feed, "part-0002.parquet", [(0, 3, 1, "2025-03-03-3,09:00:00,1,1,2500"),
                                     (0, 4, 1, "junk")])
    runner.finish(total_streams.stream_category_totals(
        read_sales_stream(spark, str(feed)), catalog, out, ckpt, trigger={"availableNow": True}))
    final = table.read(spark)
    assert totals_of(final, "category", "total_amount") == [("Coffee", 5000), ("Tea", 3500)]
    assert len(storage.complete_batches(spark, out)) == 2


def test_replayed_batch_changes_nothing(spark, tmp_path):
    out = str(tmp_path / "store")
    sink = total_streams.changed_keys_sink(out, ["key"])
    batch = spark.createDataFrame([("a", 1)], "key string, total_amount long")
    sink(batch, 0)
    sink(spark.createDataFrame([("a", 2)], "key string, total_amount long"), 1)
    # A retried batch 1 with other data must not overwrite what batch 1 wrote.
    sink(spark.createDataFrame([("a", 99)], "key string, total_amount long"), 1)
    assert totals_of(KeyedTable(out, ["key"]).read(spark), "key", "total_amount") == [("a", 2)]


def test_seeded_totals_are_seeded_once(spark, dirs):
    feed, root = dirs
    opening = spark.createDataFrame([(dt.date(2025, 3, 3), "1", 100), (dt.date(2025, 3, 3), "9", 40)],
                                    "sale_date date, product_code string, total_amount long")
    land(feed, "part-0001.parquet", [(0, 1, 0, "2025-03-03-1,08:00:00,1,1,20")])
    out, ckpt = str(root / "out"), str(root / "ckpt")
    runner.finish(total_streams.stream_seeded_totals(read_sales_stream(spark, str(feed)), opening, out, ckpt))
    table = KeyedTable(out, ["sale_date", "product_code"])
    assert totals_of(table.read(spark), "product_code", "total_amount") == [("1", 120), ("9", 40)]
    opening = opening.withColumn("total_amount", F.lit(1_000_000))  # changed before the restart: too late
    land(feed, "part-0002.parquet", [(0, 2, 1, "2025-03-03-2,09:00:00,1,1,5")])
    runner.finish(total_streams.stream_seeded_totals(read_sales_stream(spark, str(feed)), opening, out, ckpt))
    assert totals_of(table.read(spark), "product_code", "total_amount") == [("1", 125), ("9", 40)]


def test_idle_key_restarts_from_zero_across_batches(spark, dirs):
    feed, root = dirs
    land(feed, "part-0001.parquet", [(0, 1, 0, "2025-03-03-1,08:00:00,1,1,100")])
    out, ckpt = str(root / "out"), str(root / "ckpt")
    runner.finish(state.stream_expiring_totals(read_sales_stream(spark, str(feed)), out, ckpt))
    land(feed, "part-0002.parquet", [(0, 2, 30, "2025-03-03-2,08:00:00,1,1,7"),
                                     (0, 3, 31, "2025-03-03-3,09:00:00,1,1,5")])
    runner.finish(state.stream_expiring_totals(read_sales_stream(spark, str(feed)), out, ckpt))
    segments = totals_of(state.read_expiring_totals(spark, out), "total_amount", "expired")
    assert segments == [(12, False), (100, True)]


def test_exactly_once_survives_replays_across_files(spark, dirs):
    feed, root = dirs
    # Envelope lines made up for the test.
    land(feed, "part-0001.parquet", [(0, 1, 0, "pos1 id-001 2025-03-03-1,08:00:00,1,1,100"),
                                     (0, 2, 0, "2025-03-03-2,08:00:05,1,1,50")])
    land(feed, "part-0002.parquet", [(0, 1, 0, "pos1 id-001 2025-03-03-1,08:00:00,1,1,100"),
                                     (0, 3, 0.01, "pos1 id-001 2025-03-03-1,08:00:00,1,1,999")])
    dirs_out = {k: str(root / k) for k in ("sales", "quarantine", "seen", "ckpt")}
    runner.finish(jobs.exactly_once_sales_stream_job(
        read_sales_stream(spark, str(feed), options={"maxFilesPerTrigger": "1"}),
        dirs_out["sales"], dirs_out["quarantine"], dirs_out["seen"], dirs_out["ckpt"]))
    sales = jobs.read_exactly_once_sales(spark, dirs_out["sales"], dirs_out["seen"])
    assert totals_of(sales, "kafka_offset", "amount") == [(1, 100), (2, 50)]


def test_serving_sinks_follow_the_expiry_timeline(spark, tmp_path):
    inc, ups = str(tmp_path / "increments"), str(tmp_path / "upserts")
    deltas = {0: (0, 100), 1: (20, 50), 2: (30, 7)}
    running = 0
    for batch_id in (0, 1, 1, 2):  # batch 1 is delivered twice
        hours, delta = deltas[batch_id]
        if batch_id == 2:
            # Before batch 2, at 25 h: the incremented key (created at 0 h) is gone,
            # the overwritten key (last written at 20 h) is still live.
            assert sinks.read_serving_table(spark, inc, at(25)).count() == 0
            assert [r.value for r in sinks.read_serving_table(spark, ups, at(25)).collect()] == [150]
        sinks.increment_sink(spark.createDataFrame([("k", delta)], "key string, delta long"), inc, batch_id,
                             now=at(hours))
        if batch_id != 1 or running < 150:
            running += delta
        sinks.upsert_sink(spark.createDataFrame([("k", running)], "key string, value long"), ups, batch_id,
                          now=at(hours))
    final_inc = sinks.read_store(spark, inc).collect()
    final_ups = sinks.read_store(spark, ups).collect()
    assert [(r.value, r.expires_at) for r in final_inc] == [(7, at(54))]
    assert [(r.value, r.expires_at) for r in final_ups] == [(157, at(54))]


def test_exactly_once_retry_after_partial_write(spark, dirs):
    feed, root = dirs
    # Envelope lines made up for the test.
    land(feed, "part-0001.parquet", [(0, 1, 0, "pos1 id-001 2025-03-03-1,08:00:00,1,1,100")])
    out = {k: str(root / k) for k in ("sales", "quarantine", "seen", "ckpt")}
    # A first attempt of batch 0 recorded its message id, then failed before writing sales.
    seen = spark.createDataFrame(
        [("id-001", 0, 1, at(0))], "msg_id string, kafka_partition int, kafka_offset long, kafka_ts timestamp")
    storage.write_batch(seen, out["seen"], 0)
    runner.finish(jobs.exactly_once_sales_stream_job(
        read_sales_stream(spark, str(feed)), out["sales"], out["quarantine"], out["seen"], out["ckpt"]))
    sales = jobs.read_exactly_once_sales(spark, out["sales"], out["seen"])
    assert totals_of(sales, "kafka_offset", "amount", "msg_id") == [(1, 100, "id-001")]


def test_a_late_sale_joins_two_segments(spark, dirs):
    feed, root = dirs
    out, ckpt = str(root / "out"), str(root / "ckpt")
    land(feed, "part-0001.parquet", [(0, 1, 0, "2025-03-03-1,08:00:00,1,1,100"), (0, 2, 40, "2025-03-03-2,08:00:00,1,1,7")])
    runner.finish(state.stream_expiring_totals(read_sales_stream(spark, str(feed)), out, ckpt))
    assert totals_of(state.read_expiring_totals(spark, out), "total_amount", "expired") == [(7, False), (100, True)]
    land(feed, "part-0002.parquet", [(1, 1, 20, "2025-03-03-3,08:00:00,1,1,5")])  # from a partition that lags
    runner.finish(state.stream_expiring_totals(read_sales_stream(spark, str(feed)), out, ckpt))
    assert totals_of(state.read_expiring_totals(spark, out), "total_amount", "expired") == [(112, False)]


def test_state_is_compacted_and_counts_each_batch_once(spark, tmp_path, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(storage, "COMPACT_EVERY", 3)
    root = str(tmp_path / "state")
    for batch_id in (0, 1, 1, 2, 2, 3, 4, 5, 6):  # batches 1 and 2 are delivered twice
        added = spark.createDataFrame([("a", 1), (f"b{batch_id}", 1)], "key string, n long")
        state_now = storage.merge_state(added, root, batch_id, ["key"], {"n": F.sum})
        assert {r.key: r.n for r in state_now.collect()} == {"a": batch_id + 1} | {f"b{k}": 1 for k in range(batch_id + 1)}
    assert sorted(storage.complete_batches(spark, f"{root}/bases")) == [2, 5]


def test_idle_segments_leave_the_state(spark, dirs):
    feed, root = dirs
    out, ckpt = str(root / "out"), str(root / "ckpt")
    land(feed, "part-0001.parquet", [(0, k, 0, f"2025-03-{k:02}-1,08:00:00,{k},1,100") for k in range(1, 21)])
    query = runner.finish(state.stream_expiring_totals(read_sales_stream(spark, str(feed)), out, ckpt))
    assert query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"] >= 20
    land(feed, "part-0002.parquet", [(0, 30, 50, "2025-03-05-1,08:00:00,1,1,7")])
    query = runner.finish(state.stream_expiring_totals(read_sales_stream(spark, str(feed)), out, ckpt))
    assert query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"] <= 2  # the last sale and its timer
    # A sale of the first hour, two days late: it still counts, and with its own segment.
    land(feed, "part-0003.parquet", [(1, 1, 1, "2025-03-01-2,08:00:00,1,1,5")])
    runner.finish(state.stream_expiring_totals(read_sales_stream(spark, str(feed)), out, ckpt))
    rows = state.read_expiring_totals(spark, out)
    assert totals_of(rows.where("sale_date = '2025-03-01'"), "total_amount", "expired") == [(105, False)]


def test_an_id_with_most_of_the_messages_is_deduplicated_in_order(spark):
    import random

    rng = random.Random(9)
    times = [("-", t) for t in {rng.randrange(100_000) for _ in range(6000)}]
    times += [(f"id{k}", t) for k in range(40) for t in {rng.randrange(rng.choice([50, 5000])) for _ in range(rng.randrange(1, 9))}]
    expected, last = [], {}
    for name, t in sorted(times):
        if name not in last or t - last[name] > 100:
            last[name] = t
            expected.append((name, t))
    found = state.kept_times(spark.createDataFrame(times, "msg_id string, time long"), 100)
    assert totals_of(found, "msg_id", "time") == expected


def test_a_new_menu_applies_from_its_date_without_a_restart(spark, dirs):
    from tillroll.plans.menus import take_in_menu
    from tillroll.streaming import datedmenu

    feed, root = dirs
    menu, out = str(root / "menu"), str(root / "out")

    def take_in(day, *lines):
        take_in_menu(spark.createDataFrame([(line,) for line in lines], "line string"), menu, dt.date(2025, 3, day))

    def revenue():
        return totals_of(datedmenu.read_dated_revenue(spark, out).selectExpr("day(sale_date) AS day", "category", "total_amount"),
                         "day", "category", "total_amount")

    take_in(1, "Tea,1", "Coffee,2")
    land(feed, "part-0001.parquet", [(0, 1, 0, "2025-03-03-1,08:00:00,1,1,10"), (0, 2, 0, "2025-03-05-1,08:00:00,1,1,20")])
    query = datedmenu.dated_category_revenue(read_sales_stream(spark, str(feed)), menu, out, str(root / "ckpt"),
                                             trigger={"processingTime": "1 second"}, state_partitions=2)
    try:
        query.processAllAvailable()
        assert revenue() == [(3, "Tea", 10), (5, "Tea", 20)]
        take_in(4, "Drinks,1", "junk")
        land(feed, "part-0002.parquet", [(0, 3, 1, "2025-03-06-1,08:00:00,1,1,5"), (0, 4, 1, "2025-03-06-2,08:00:00,2,1,5")])
        query.processAllAvailable()
        assert revenue() == [(3, "Tea", 10), (5, "Drinks", 20), (6, "Drinks", 5)]
    finally:
        query.stop()


def test_an_hour_applied_again_changes_no_store(spark, data_root):
    from tillroll.plans import serving as plans
    from tillroll.plans import tables as T
    from tillroll.session import new_work_dir

    tables = f"{data_root}/sf0.001"
    jobs_ = [(sinks.increment_sink, plans.hourly_category_deltas), (sinks.upsert_sink, plans.hourly_product_totals)]
    for sink, hours in jobs_:
        store, rows = new_work_dir(spark, "replay"), hours(spark, tables).persist()
        ids = sorted(r[0] for r in rows.select("batch_id").distinct().collect())
        half = ids[len(ids) // 2]
        assert sink(rows.where(F.col("batch_id") <= half), store, half, initial=T.store(spark, tables))
        before = sorted(map(str, sinks.read_store(spark, store).collect()))
        assert not sink(rows.where(F.col("batch_id") == half), store, half)
        assert sorted(map(str, sinks.read_store(spark, store).collect())) == before
        assert sink(rows, store, ids[-1])  # all hours again: only the missing ones are applied
        whole = new_work_dir(spark, "whole")
        assert sink(rows, whole, ids[-1], initial=T.store(spark, tables))
        assert sorted(map(str, sinks.read_store(spark, store).collect())) == sorted(map(str, sinks.read_store(spark, whole).collect()))
        changes = spark.read.parquet(*storage.complete_batches(spark, whole).values())
        assert sorted(r[0] for r in changes.select(keyed.BATCH).distinct().collect()) == ids
        rows.unpersist()


def test_keyed_tables_compact_and_remove_only_what_they_wrote(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "COMPACT_EVERY", 3)
    root = str(tmp_path / "table")
    row = "key string, n long"
    KeyedTable(root, ["key"]).write(spark.createDataFrame([("old", 0)], row), 0)  # by an earlier run
    table = KeyedTable(root, ["key"])
    for batch_id in range(1, 12):
        changed = spark.createDataFrame([("a", batch_id), (f"b{batch_id}", 1)], row)
        assert table.write(changed, batch_id) and not table.write(changed, batch_id)
        rows = {r.key: r.n for r in table.read(spark).collect()}
        assert rows == {"old": 0, "a": batch_id} | {f"b{k}": 1 for k in range(1, batch_id + 1)}
    left = sorted(storage.complete_batches(spark, root))
    assert left[0] == 0 and left[1] > 1 and len(storage.complete_batches(spark, table.bases)) == 2


def test_looking_up_the_newest_batch_does_not_touch_the_others(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "table")
    row = spark.createDataFrame([(1,)], "n int").coalesce(1)
    for batch_id in range(12):
        storage.write_batch(row, root, batch_id)
    asked = []
    real = storage.exists
    monkeypatch.setattr(storage, "exists", lambda session, path: asked.append(path) or real(session, path))
    assert storage.latest_batch(spark, root)[0] == 11
    assert storage.is_complete(spark, root, 5) and not storage.is_complete(spark, root, 99)
    assert len(asked) == 2


def test_micro_batches_are_bounded_by_bytes(spark, dirs):
    feed, root = dirs
    for k, rows in enumerate([10, 10, 30_000, 10, 10, 10]):  # the third file is larger than a micro-batch
        land(feed, f"{k}.parquet", [(k, n, 0, f"line {n * n}") for n in range(rows)])
    sizes = {k: (feed / f"{k}.parquet").stat().st_size for k in range(6)}
    limit = 2 * max(size for k, size in sizes.items() if k != 2)
    assert sizes[2] > limit
    stream = read_sales_stream(spark, str(feed), options={"maxBytesPerTrigger": str(limit)})
    runner.finish(feed_streams.deliver_feed(stream, f"{root}/out", f"{root}/checkpoint"))
    taken = [
        {row[0] for row in spark.read.parquet(folder).select("kafka_partition").distinct().collect()}
        for folder in storage.complete_batches(spark, f"{root}/out").values()
    ]
    assert sorted(k for batch in taken for k in batch) == list(range(6))
    assert all(len(batch) == 1 or sum(sizes[k] for k in batch) <= limit for batch in taken)
    assert any(len(batch) > 1 for batch in taken)


def test_looking_up_a_key_reads_only_the_part_of_the_store_where_it_lies(spark, tmp_path):
    store = spark.range(20_000).selectExpr("format_string('key-%05d', (id * 7919) % 20000) AS key", "id AS value", "timestamp'2030-01-01' AS expires_at")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keeps several files of this small store
    try:
        sinks.upsert_sink(store.limit(0), str(tmp_path), 0, initial=store)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    files = (pq.ParquetFile(f).metadata.row_group(0).column(0).statistics for f in tmp_path.glob("bases/*/*.parquet"))
    ranges = sorted((s.min, s.max) for s in files)
    assert len(ranges) > 1
    assert all(one[1] < other[0] for one, other in zip(ranges, ranges[1:]))
    found = sinks.read_serving_table(spark, str(tmp_path), T0, keys=["key-00042"])
    assert [row.key for row in found.collect()] == ["key-00042"]
    plan = found._jdf.queryExecution().toString()
    assert "key-00042" in plan[plan.index("PushedFilters"):]


def test_a_large_micro_batch_is_dealt_over_more_tasks_than_cores(spark, dirs, monkeypatch):
    feed, root = dirs
    monkeypatch.setattr(runner, "ROWS_PER_TASK", 10, raising=False)
    cores = spark.sparkContext.defaultParallelism
    land(feed, "part-0001.parquet", [(0, k, 0, f"2025-03-03-{k},08:00:00,1,1,100") for k in range(80 * cores)])
    sales = str(root / "sales")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # this batch is small in bytes
    try:
        runner.finish(jobs.exactly_once_sales_stream_job(
            read_sales_stream(spark, str(feed)), sales, str(root / "quarantine"), str(root / "seen"), str(root / "ckpt"),
            state_partitions=cores))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    written = spark.read.parquet(*storage.complete_batches(spark, sales).values())
    assert written.count() == 80 * cores
    assert written.select(F.input_file_name()).distinct().count() > 3 * cores


def test_sales_of_one_batch_are_read_as_written_and_of_several_dealt_out_once(spark, dirs):
    feed, root = dirs
    out = {k: str(root / k) for k in ("sales", "quarantine", "seen", "ckpt")}

    def sales():
        runner.finish(jobs.exactly_once_sales_stream_job(
            read_sales_stream(spark, str(feed)), out["sales"], out["quarantine"], out["seen"], out["ckpt"]))
        found = jobs.read_exactly_once_sales(spark, out["sales"], out["seen"])
        plan = found._jdf.queryExecution().executedPlan().toString()
        return totals_of(found, "kafka_offset", "amount"), plan.count("hashpartitioning(kafka_partition")

    # Envelope lines made up for the test.
    land(feed, "part-0001.parquet", [(0, 2, 1, "pos1 id-001 2025-03-03-1,08:00:00,1,1,100"), (0, 3, 1, "2025-03-03-2,08:00:05,1,1,50"),
                                     (0, 3, 1, "2025-03-03-2,08:00:05,1,1,50"), (0, 4, 2, "pos1 id-001 2025-03-03-1,08:00:00,1,1,9")])
    assert sales() == ([(2, 100), (3, 50)], 0)
    land(feed, "part-0002.parquet", [(0, 1, 0, "pos1 id-001 2025-03-03-1,08:00:00,1,1,7"), (0, 3, 1, "2025-03-03-2,08:00:05,1,1,50")])
    rows, shuffles = sales()
    assert rows == [(1, 7), (3, 50)]
    assert shuffles <= 2  # the sales with a message id, and those without


def test_times_of_a_frequent_id_do_not_meet_in_one_task(spark, monkeypatch):
    met = []
    real = state._next_free

    def spied(times, within_us):
        met.append(times.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return real(times, within_us)

    monkeypatch.setattr(state, "_next_free", spied)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        times = spark.range(0, 8000, numPartitions=8).selectExpr("'-' AS msg_id", "id AS time")
        assert state.kept_times(times, 999).count() == 8
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert met == [1000]
