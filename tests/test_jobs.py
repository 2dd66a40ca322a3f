"""Jobs against a store folder: reruns, snapshots, outbox payloads, table setup and status."""

import datetime as dt
import json
import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from barsignals.plans import daily, monthly, runs
from barsignals.session import checkpoint_dir
from barsignals.sources.bars import clean_bars
from barsignals.sources.store import Store
from barsignals.sources.tables import SCHEMAS

NOW = dt.datetime(2024, 6, 29, 9, 0)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_daily_run_is_idempotent(spark, data_root, store_dir):
    src = os.path.join(data_root, "sf0.01")
    first = rows(runs.daily_run(spark, src, store_dir, NOW), "ticker")
    store = Store(spark, src, store_dir)
    bars_after_first = store.raw_bars().count()
    outbox_first = store.outbox().count()
    second = rows(runs.daily_run(spark, src, store_dir, NOW), "ticker")
    assert first == second and len(first) > 0
    assert store.raw_bars().count() == bars_after_first
    assert store.outbox().count() == outbox_first
    snap = store.snapshot("recommendations")
    assert snap.count() == len(first)
    # every watchlist ticker now has parameter rows
    watch = store.table("watchlist").select("ticker")
    assert watch.join(store.table("window_params"), "ticker", "left_anti").count() == 0
    assert watch.join(store.table("threshold_params"), "ticker", "left_anti").count() == 0
    # the appended bars are those of the incremental load that the store did not hold in the same form
    given = Store(spark, src, store_dir + "-empty").raw_bars()
    due = runs.bar_ingest(spark, src, store_dir + "-other")
    assert store.raw_bars().count() - given.count() == due.subtract(clean_bars(given).select(*due.columns)).count()
    assert due.subtract(clean_bars(store.raw_bars()).select(*due.columns)).count() == 0


def test_outbox_payloads_round_trip(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    cards = daily.daily_alerts(spark, src)
    payloads = daily.alert_outbox(spark, src, username="bot", content="hello")
    seen = []
    for r in payloads.collect():
        p = json.loads(r.payload)
        assert p["username"] == "bot" and p["content"] == "hello"
        assert 0 < len(p["embeds"]) <= 10
        for e in p["embeds"]:
            assert list(e) == ["title", "description", "color", "fields", "footer"]
            seen.append(e["title"])
    assert sorted(seen) == sorted(r.title for r in cards.collect())


def test_snapshot_replaces_only_its_date(spark, data_root, store_dir):
    src = os.path.join(data_root, "sf0.01")
    store = Store(spark, src, store_dir)
    old = spark.createDataFrame([("X", dt.date(2024, 6, 27), "HOLD X", 1.0, 30)],
                                "ticker string, analysis_date date, recommendation string, close double, "
                                "window_size int")
    store.write_snapshot("recommendations", old)
    a = runs.recommendation_snapshot(spark, src, store_dir)
    b = runs.recommendation_snapshot(spark, src, store_dir)
    assert rows(a, "ticker") == rows(b, "ticker")
    snap = store.snapshot("recommendations")
    assert snap.filter(F.col("analysis_date") == dt.date(2024, 6, 27)).count() == 1
    assert snap.count() == 1 + a.count()


def test_replace_table_keeps_old_version_when_empty(spark, data_root, store_dir):
    store = Store(spark, os.path.join(data_root, "sf0.01"), store_dir)
    df = spark.createDataFrame([(1,)], "x int")
    store.replace_table("t", df)
    assert store.replace_table("t", df.filter("x > 1")).isEmpty()
    assert [tuple(r) for r in store.table("t").collect()] == [(1,)]
    store.replace_table("t", spark.createDataFrame([("a", 2.0), ("b", None)], "y string, z double"))
    assert rows(store.table("t"), "y") == [("a", 2.0), ("b", None)]
    store.replace_table("t", store.table("t").limit(0), skip_empty=False)
    assert store.table("t").isEmpty()


def test_init_tables_and_status(spark, data_root, tmp_path):
    empty_src = str(tmp_path / "nothing")
    st = {r.name: r for r in runs.init_tables(spark, empty_src, str(tmp_path / "s")).collect()}
    assert {k: v.status for k, v in st.items()} == {
        "price_bars": "empty", "window_params": "empty", "threshold_params": "empty"}
    status = {r.name: (r.status, r.row_count)
              for r in runs.table_status(spark, os.path.join(data_root, "sf0.01"), str(tmp_path / "t")).collect()}
    assert status["price_bars"][0] == "filled" and status["recommendations"] == ("missing", None)


def test_monthly_run_matches_summary(spark, data_root, store_dir):
    src = os.path.join(data_root, "sf0.01")
    got = runs.monthly_run(spark, src, store_dir, NOW).collect()
    want = monthly.monthly_summary(spark, src, NOW).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
    store = Store(spark, src, store_dir)
    # nothing is stale any more
    assert monthly.params.stale_params(store.table("window_params"), store.table("threshold_params"),
                                       NOW).count() == 0


def test_weekly_run_changes_match_tuning(spark, data_root, store_dir):
    from barsignals.plans import weekly

    src = os.path.join(data_root, "sf0.01")
    out = {r.ticker: r for r in runs.weekly_run(spark, src, store_dir, NOW).collect()}
    # bars landed for this run are part of the backtest, so compare against the stored grid
    store = Store(spark, src, store_dir)
    grid = store.table("grid_backtest")
    wc = {r.ticker: r for r in weekly.params.tune_windows(grid, weekly.inputs.windows(spark, src)).collect()}
    tc = {r.ticker: r for r in weekly.params.tune_thresholds(grid, weekly.inputs.thresholds(spark, src)).collect()}
    assert set(out) == set(wc) | set(tc)
    for t, r in out.items():
        if t in wc:
            assert (r.old_window, r.new_window) == (wc[t].old_window, wc[t].new_window)
        else:
            assert r.new_window == r.old_window
        if t in tc:
            assert r.new_buy_threshold == tc[t].new_buy_threshold
    stored_w = {r.ticker: r for r in store.table("window_params").collect()}
    for t in wc:
        assert stored_w[t].window_size == wc[t].new_window
        assert stored_w[t].change_reason == wc[t].reason


def test_daily_run_uses_windows_the_weekly_run_tuned(spark, data_root, store_dir):
    src = os.path.join(data_root, "sf0.01")
    changes = {r.ticker: r for r in runs.weekly_run(spark, src, store_dir, NOW).collect()}
    later = NOW + dt.timedelta(days=1)
    store = Store(spark, src, store_dir)
    version = store.bars_version()
    runs.daily_run(spark, src, store_dir, later)
    labels = {r.ticker: r for r in store.table("recommendations").collect()}
    moved = [t for t, r in changes.items() if r.new_window != r.old_window and t in labels]
    assert moved, "no tuned ticker was labelled"
    for t in moved:
        assert labels[t].window_size == changes[t].new_window
    # the weekly run had loaded the landed bars, so the later run added none
    assert store.bars_version() == version


def split_feed(src, folder, days):
    """A copy of the tables whose feed holds only bars up to a date, and the whole feed beside it."""
    os.makedirs(folder)
    for name in os.listdir(src):
        if name != "landed_bars.parquet":
            os.symlink(os.path.join(src, name), os.path.join(folder, name))
    feed = pq.read_table(os.path.join(src, "landed_bars.parquet"))
    dates = sorted(set(feed["date"].to_pylist()))
    pq.write_table(feed.filter(pc.less_equal(feed["date"], dates[-days])), os.path.join(folder, "landed_bars.parquet"))
    return feed


def test_a_later_delivery_with_the_same_clock_is_loaded(spark, data_root, tmp_path):
    src, folder = os.path.join(data_root, "sf0.001"), str(tmp_path / "tables")
    feed = split_feed(src, folder, 2)
    store = Store(spark, folder, str(tmp_path / "store"))
    runs.bar_ingest(spark, folder, store.store_dir, now=NOW)
    part = store.raw_bars().count()
    os.remove(os.path.join(folder, "landed_bars.parquet"))
    pq.write_table(feed, os.path.join(folder, "landed_bars.parquet"))
    runs.bar_ingest(spark, folder, store.store_dir, now=NOW)
    whole = store.raw_bars()
    assert whole.count() > part and whole.select("id").distinct().count() == whole.count()
    runs.bar_ingest(spark, folder, store.store_dir, now=NOW + dt.timedelta(hours=1))
    assert store.raw_bars().count() == whole.count()
    status = {r.name: r.row_count for r in runs.table_status(spark, folder, store.store_dir).collect()}
    assert status["price_bars"] == whole.count()


def test_added_bars_keep_the_latest_version_and_unique_ids(spark, data_root, store_dir):
    store = Store(spark, os.path.join(data_root, "sf0.001"), store_dir)
    top = store.marks().agg(F.max("max_id")).first()[0]
    schema = ("ticker string, date date, open double, high double, low double, close double, volume long, "
              "dividends double, stock_splits double, created_at timestamp_ntz")
    bar = lambda day, close, hour: ("NEWT", dt.date(2024, 6, day), 1.0, 1.0, 1.0, close, 5, 0.0, None, dt.datetime(2024, 6, 29, hour))
    for load in ([bar(27, 1.0, 9), bar(28, 2.0, 9)], [bar(28, 3.0, 8), bar(26, 1.0, 8)], [bar(28, 4.0, 9)], [bar(28, 4.0, 9)]):
        store.add_bars(spark.createDataFrame(load, schema), "a")
    found = store.added_bars("a").collect()
    assert sorted((r.date.day, r.close) for r in found) == [(26, 1.0), (27, 1.0), (28, 4.0)]
    assert len({r.id for r in found}) == 3 and min(r.id for r in found) > top and store.added_bars("b").isEmpty()
    assert store.marks().filter("ticker = 'NEWT'").first().last_date == dt.date(2024, 6, 28)


def test_a_store_is_found_again_in_its_folder(spark, data_root, tmp_path):
    src, first, second = os.path.join(data_root, "sf0.001"), str(tmp_path / "first"), str(tmp_path / "second")
    labels = rows(runs.daily_run(spark, src, first, NOW), "ticker")
    shutil.copytree(first, second)
    again = Store(spark, src, second)
    assert again.raw_bars().count() == Store(spark, src, first).raw_bars().count()
    assert rows(runs.daily_run(spark, src, second, NOW), "ticker") == labels
    assert again.snapshot("recommendations").count() == len(labels)


@pytest.mark.parametrize("hour", [0, 9, 23])
def test_repeated_loads_add_nothing_at_any_clock(spark, data_root, tmp_path, hour):
    src, store_dir = os.path.join(data_root, "sf0.001"), str(tmp_path / "store")
    stored = []
    for _ in range(3):
        runs.bar_ingest(spark, src, store_dir, now=dt.datetime(2024, 6, 29, hour))
        stored.append(rows(Store(spark, src, store_dir).added_bars(), "id"))
    assert stored[0] == stored[1] == stored[2] and stored[0]


def test_a_stopped_weekly_run_can_be_repeated(spark, data_root, tmp_path, monkeypatch):
    src, write = os.path.join(data_root, "sf0.001"), Store.replace_partitions
    stores = [Store(spark, src, str(tmp_path / name)) for name in ("whole", "stopped")]
    whole = rows(runs.weekly_run(spark, src, stores[0].store_dir, NOW), "ticker")
    for last in ("weekly_changes", "window_params", "threshold_params", "outbox"):

        def stopping(self, name, *args, **kwargs):
            write(self, name, *args, **kwargs)
            if name == last:
                raise KeyboardInterrupt

        monkeypatch.setattr(Store, "replace_partitions", stopping)
        with pytest.raises(KeyboardInterrupt):
            runs.weekly_run(spark, src, stores[1].store_dir, NOW)
    monkeypatch.undo()
    for _ in range(2):
        assert rows(runs.weekly_run(spark, src, stores[1].store_dir, NOW), "ticker") == whole != []
    for name in ("window_params", "threshold_params"):
        assert rows(stores[0].table(name), "ticker") == rows(stores[1].table(name), "ticker")
    assert stores[0].outbox().count() == stores[1].outbox().count()


def test_grid_refresh_scores_only_tickers_with_new_bars(spark, data_root, store_dir):
    src = os.path.join(data_root, "sf0.01")
    store, columns = Store(spark, src, store_dir), ["ticker", "window_size", "buy_threshold", "sell_threshold"]
    since = store.raw_bars().agg(F.max("created_at")).first()[0] - dt.timedelta(days=2)
    first = rows(runs.grid_refresh(spark, src, store_dir, since), *columns)
    whole = store.table("grid_backtest")
    due = {r[0] for r in first}
    assert due == {r.ticker for r in store.raw_bars().filter(F.col("created_at") >= since).select("ticker").distinct().join(whole, "ticker", "left_semi").collect()}
    assert 0 < len(due) < whole.select("ticker").distinct().count()
    everything = rows(whole, *columns)
    # Made-up stale scores of the tickers that are due.
    stale = whole.filter(F.col("ticker").isin(list(due))).withColumn("buy_count", F.lit(-1).cast("long"))
    store.replace_tickers("grid_backtest", stale, stale.select("ticker").distinct())
    assert rows(runs.grid_refresh(spark, src, store_dir, since), *columns) == first
    assert rows(store.table("grid_backtest"), *columns) == everything
    assert runs.grid_refresh(spark, src, store_dir, dt.datetime(2100, 1, 1)).isEmpty()


def test_coverage_adds_up_deliveries_in_any_order(spark, data_root, tmp_path):
    src = os.path.join(data_root, "odd")
    landed = spark.read.parquet(os.path.join(src, "landed_bars.parquet"))
    day = landed.withColumn("s", F.explode(F.array(F.lit("week"), F.lit("month")))).withColumn(
        "start", F.when(F.col("s") == "week", F.trunc("date", "week")).otherwise(F.trunc("date", "month")))
    exact = {(r.s, r.start): r for r in day.groupBy("s", "start").agg(
        F.countDistinct("ticker").alias("tickers"), F.countDistinct("date").alias("days"), F.count("*").alias("rows")).collect()}
    parts = {str(i): landed.filter(F.abs(F.hash("ticker", "date", "close")) % 3 == i) for i in range(3)}
    found = []
    for order in ("0120", "21"):
        for name in order:
            result = runs.feed_coverage_rollup(spark, src, str(tmp_path / order), parts[name], name)
        found.append({(r.period, r.start): r for r in result.collect()})
    assert found[0].keys() == exact.keys()
    for key, r in found[0].items():
        assert (r.days, r["rows"]) == (exact[key].days, exact[key]["rows"]) and abs(r.tickers - exact[key].tickers) <= 0.05 * exact[key].tickers
    assert sum(r["rows"] for r in found[1].values()) < sum(r["rows"] for r in found[0].values())


def test_daily_run_works_on_a_created_store(spark, data_root, tmp_path):
    src, folder = os.path.join(data_root, "sf0.001"), str(tmp_path / "tables")
    os.makedirs(folder)
    for name in ("landed_bars", "watchlist"):
        os.symlink(os.path.join(src, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    store = str(tmp_path / "store")
    runs.init_tables(spark, folder, store)
    assert runs.daily_run(spark, folder, store, NOW).count() > 0


def test_weekly_rerun_and_grid_follow_the_bars(spark, data_root, store_dir):
    src = os.path.join(data_root, "sf0.001")
    first = rows(runs.weekly_run(spark, src, store_dir, NOW), "ticker")
    assert rows(runs.weekly_run(spark, src, store_dir, NOW), "ticker") == first
    store = Store(spark, src, store_dir)
    assert store.is_current("grid_backtest")
    store.add_bars(clean_bars(store.table("price_bars"), keep_time=True).limit(3), "more")
    assert not store.is_current("grid_backtest")
    runs.tune_windows(spark, src, store_dir, NOW)
    assert store.is_current("grid_backtest")


def test_outbox_rerun_takes_new_parameters(spark, data_root, store_dir):
    src = os.path.join(data_root, "sf0.001")
    for content in ("one", "two"):
        found = runs.alert_outbox(spark, src, store_dir, NOW, content=content).collect()
        assert found and all(json.loads(r.payload)["content"] == content for r in found)
    assert Store(spark, src, store_dir).outbox().count() == len(found)


def test_warnings_name_left_out_tickers_and_empty_results(spark, tmp_path):
    folder, store = str(tmp_path / "tables"), str(tmp_path / "store")
    bar = lambda ticker, i, close=1.0: (i, ticker, dt.date(2024, 1, 1) + dt.timedelta(days=i), 1.0, 1.0, 1.0, close, 1, 0.0, 0.0, None)
    given = [*(bar("A", i) for i in range(40)), *(bar("B", i) for i in range(5)), bar("C", 50, None)]
    spark.createDataFrame(given, SCHEMAS["price_bars"]).write.parquet(os.path.join(folder, "price_bars.parquet"))
    spark.createDataFrame([("D", None, False)], SCHEMAS["watchlist"]).write.parquet(os.path.join(folder, "watchlist.parquet"))
    found = {(r.result, r.ticker): (r.reason, r.bars) for r in runs.run_warnings(spark, folder, store, NOW).collect()}
    assert found == {
        ("recommendations", "B"): ("no current bar", 5), ("recommendations", "C"): ("no bars", 0), ("recommendations", "D"): ("no bars", 0),
        ("grid_backtest", "A"): ("too few bars", 40), ("grid_backtest", "B"): ("too few bars", 5), ("grid_backtest", "C"): ("no bars", 0),
        ("grid_backtest", "D"): ("no bars", 0), ("grid_backtest", None): ("no result", None),
        ("strategy_comparison", "B"): ("too few bars", 5), ("strategy_comparison", "C"): ("no bars", 0), ("strategy_comparison", "D"): ("no bars", 0)}
    assert Store(spark, folder, store).outbox().count() == 1


def test_the_checkpoint_folder_stays_the_same(spark):
    assert len({checkpoint_dir(spark) for _ in range(200)}) == 1
