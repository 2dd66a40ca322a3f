"""The scheduled jobs: daily labels, weekly backtest and retuning, monthly parameter refresh.

Each job reads the given tables from `source_dir` and keeps everything it writes in a
`Store` (see `sources.store`). The returned rows do not change if the store changes later.
A job given the same store and run clock again adds no bars that are stored already, and
its alerts take the place of the earlier ones. A weekly run that has finished is not repeated;
its result is returned again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cards
from ..operators import backtest, coverage, params, portfolio, signals, sizing
from ..sources import bars as bar_ops
from ..sources import ingest
from ..sources.store import Store, kept
from . import inputs

STORE_DIR_SETTING = "spark.barsignals.store.dir"

DEFAULT_STATUS_TABLES = ("price_bars", "landed_bars", "watchlist", "window_params", "threshold_params",
                         "recommendations", "grid_backtest", "strategy_comparison")

SNAPSHOT_COLUMNS = ["ticker", "analysis_date", "recommendation", "close", "window_size"]


def open_store(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> Store:
    """The store named by the argument, else by the session setting, else a new folder."""
    return Store(spark, source_dir, store_dir or spark.conf.get(STORE_DIR_SETTING, None))


def load_new_bars(store: Store, now: _dt.datetime, today=None) -> DataFrame:
    """Add the landed bars that the ingest plan admits to the store and return them.

    Tickers whose lookup failed reload their past year each time; of those bars only the ones that differ from the
    stored clean bar are added, so a repeated load adds nothing, whatever the clock.
    """
    marks = kept(store.marks())
    day = ingest.as_date(today) if today is not None else now.date()
    landed = ingest.read_landed(store.spark, store.source_dir)
    due = kept(ingest.bar_ingest(landed, store.table("watchlist"), None, day, marks=marks))
    store.add_bars(ingest.bars_to_add(due, store.raw_bars(), marks, now), "load")
    return due


def run_stamp(now: _dt.datetime) -> str:
    return now.strftime("%Y%m%dT%H%M%S")


def _params(store: Store) -> tuple[DataFrame, DataFrame]:
    """Both parameter tables as they are now."""
    return (kept(store.table("window_params").select(*params.WINDOW_PARAM_COLUMNS)),
            kept(store.table("threshold_params").select(*params.THRESHOLD_PARAM_COLUMNS)))


def _upsert_params(store: Store, windows: DataFrame | None = None, thresholds: DataFrame | None = None) -> None:
    """Insert or replace rows of the parameter tables by ticker; without rows a table is left alone."""
    for name, rows, columns in (("window_params", windows, params.WINDOW_PARAM_COLUMNS),
                                ("threshold_params", thresholds, params.THRESHOLD_PARAM_COLUMNS)):
        if rows is not None and not rows.isEmpty():
            store.replace_table(name, params.upsert(store.table(name).select(*columns), rows))


def seed_missing_params(store: Store, tickers: DataFrame, now: _dt.datetime) -> DataFrame:
    """Insert default window and threshold rows for the given tickers that have none; returns these rows."""
    seeds = kept(params.seed_params(tickers, *_params(store), now))
    _upsert_params(store, params.seeded_windows(seeds), params.seeded_thresholds(seeds))
    return seeds


def daily_run(spark: SparkSession, source_dir: str, store_dir: str | None = None, now=None,
              username: str = "Stock Alert Bot") -> DataFrame:
    """Load new bars, seed missing parameters, label, snapshot, size and queue alert cards."""
    now = signals.now_value(now)
    store = open_store(spark, source_dir, store_dir)
    load_new_bars(store, now)
    seed_missing_params(store, store.table("watchlist"), now)
    windows, thresholds = store.table("window_params"), store.table("threshold_params")
    newest = store.marks().agg(F.max("last_date")).first()[0]
    recent = inputs.recent_clean(store.raw_bars(), windows, columns=inputs.CLOSE_ONLY, latest_hint=newest)
    recs = store.replace_table("recommendations", signals.recommendations(recent, windows, thresholds, now))
    if recs.isEmpty():
        _queue_warning(store, "recommendations", spark.range(1), now, username)
    store.write_snapshot("recommendations", recs.select(*SNAPSHOT_COLUMNS))
    positions = store.replace_table("position_sizing", sizing.position_sizing(recs))
    header = cards.daily_header(now.date().isoformat())
    store.append_outbox(f"daily-{run_stamp(now)}",
                        cards.alert_outbox(cards.daily_alerts(recs), username=username, content=header))
    return positions.select("ticker", "date", "recommendation", "confidence_score", "allocation_pct",
                            "example_amount", "example_shares")


def _retuning(grid: DataFrame, windows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """One row per ticker whose window or thresholds the backtest changes: old and new settings, and both changes in full."""
    wc = params.tune_windows(grid, windows, with_score=True)
    tc = params.tune_thresholds(grid, thresholds, with_score=True)
    tickers = grid.select("ticker").distinct()
    both = wc.select("ticker", F.struct(*wc.columns).alias("window_change")).join(
        tc.select("ticker", F.struct(*tc.columns).alias("threshold_change")), "ticker", "full")
    old = params.current_windows(tickers, windows).join(params.current_thresholds(tickers, thresholds), "ticker")
    new = lambda change, current: F.coalesce(F.col(change), F.col(current))
    return both.join(old, "ticker").select(
        "ticker", F.col("window_size").cast("int").alias("old_window"),
        new("window_change.new_window", "window_size").cast("int").alias("new_window"),
        F.col("buy_threshold").alias("old_buy_threshold"), F.col("sell_threshold").alias("old_sell_threshold"),
        new("threshold_change.new_buy_threshold", "buy_threshold").alias("new_buy_threshold"),
        new("threshold_change.new_sell_threshold", "sell_threshold").alias("new_sell_threshold"),
        "window_change", "threshold_change")


def weekly_run(spark: SparkSession, source_dir: str, store_dir: str | None = None, now=None,
               username: str = "Stock Alert Bot") -> DataFrame:
    """Load bars, backtest, compare strategies, retune parameters and queue cards and the report.

    The changes are stored before any is applied. A run that was stopped and is repeated takes them from there, so it
    returns what it would have without the stop; one that had finished only returns them.
    """
    now = signals.now_value(now)
    store = open_store(spark, source_dir, store_dir)
    run = f"weekly-{run_stamp(now)}"
    changes = store.run_rows("weekly_changes", run)
    finished = store.run_rows("finished_runs", run) is not None
    if changes is None:
        if not finished:
            load_new_bars(store, now)
            version, bars = store.bars_version(), bar_ops.histories(store.raw_bars(), inputs.CLOSE_ONLY, kept)
            grid = store.replace_table("grid_backtest", backtest.grid_backtest(bars))
            store.set_covered("grid_backtest", version)
            if grid.isEmpty():
                _queue_warning(store, "grid_backtest", spark.range(1), now, username)
            store.replace_table("strategy_comparison", portfolio.strategy_comparison(bars))
        changes = kept(_retuning(store.table("grid_backtest"), *_params(store)))
        if finished:
            changes = changes.limit(0)
        else:
            store.replace_partitions("weekly_changes", changes.withColumn("run", F.lit(run)), "run")
    result = changes.drop("window_change", "threshold_change")
    if finished:
        return result

    wc = changes.filter("window_change IS NOT NULL").select("window_change.*")
    tc = changes.filter("threshold_change IS NOT NULL").select("threshold_change.*")
    grid = store.table("grid_backtest")
    seed_missing_params(store, grid.select("ticker").distinct(), now)
    _upsert_params(store, params.window_changes_as_rows(wc, now), params.threshold_changes_as_rows(tc, now))
    windows, thresholds = _params(store)
    best = backtest.best_parameters(grid)
    report = cards.weekly_report(portfolio.best_strategy(store.table("strategy_comparison")), wc, tc,
                                 params.param_overview(windows, thresholds))
    alerts = cards.backtest_alerts(params.best_vs_current(best, windows, thresholds, wc, tc), best)
    payloads = cards.alert_outbox(alerts, username=username, content="## Weekly Backtest Results")
    store.append_outbox(run, payloads.unionByName(cards.text_payload(report, username).select("payload")))
    store.replace_partitions("finished_runs", spark.createDataFrame([(now, run)], "now timestamp_ntz, run string"), "run")
    return result


def monthly_run(spark: SparkSession, source_dir: str, store_dir: str | None = None, now=None, seed=0,
                username: str = "Stock Alert Bot") -> DataFrame:
    """Refresh stale window and threshold rows, write the one-row summary and queue the report."""
    now = signals.now_value(now)
    store = open_store(spark, source_dir, store_dir)
    windows, thresholds = _params(store)
    wu = kept(params.refresh_windows(windows, now))
    tu = kept(params.refresh_thresholds(thresholds, now, seed))
    _upsert_params(store, wu, tu)
    summary = store.replace_table("monthly_summary", params.monthly_summary(wu, tu, now), skip_empty=False)
    refreshed = params.refreshed_params(store.table("window_params"), store.table("threshold_params"), wu, tu)
    report = cards.monthly_report(refreshed, params.month_label(now))
    store.append_outbox(f"monthly-{run_stamp(now)}", cards.text_payload(report, username).select("payload"))
    return summary


def bar_ingest(spark: SparkSession, source_dir: str, store_dir: str | None = None, today=None,
               now=None) -> DataFrame:
    """Incremental load: add the admitted landed bars to the bar store and return them.

    Running it twice adds nothing new.
    """
    now = signals.now_value(now) if now is not None else _dt.datetime.combine(ingest.as_date(today), _dt.time())
    return load_new_bars(open_store(spark, source_dir, store_dir), now, today)


def repair_bars(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store late and revised landed bars that the incremental load passes over; returns what became of each such bar.

    They are stored under their fetch time, as the load would have done, and become the clean bars. A second run changes nothing.
    """
    store = open_store(spark, source_dir, store_dir)
    found = kept(ingest.repair_bars(ingest.read_landed(spark, source_dir), store.table("watchlist"), store.raw_bars(), store.marks()))
    store.add_bars(found.filter("action != 'keep'").drop("action", "old_close"), "repair")
    return found.drop("created_at")


def clean_bars(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Validated bars; the rows validation rejects or supersedes go to the quarantine table."""
    store = open_store(spark, source_dir, store_dir)
    raw = store.raw_bars()
    store.replace_table("bar_quarantine", bar_ops.bar_quarantine(raw))
    return bar_ops.clean_bars(raw)


def grid_backtest(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Backtest the grid and replace the stored grid table (an empty result keeps the old one)."""
    return replace_table(spark, source_dir, store_dir, "grid_backtest")


def strategy_comparison(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Compare strategies and replace the stored comparison table (an empty result keeps the old one)."""
    return replace_table(spark, source_dir, store_dir, "strategy_comparison")


def _stored_grid(store: Store) -> DataFrame:
    """The stored grid, computed anew if bars were added since."""
    if not store.is_current("grid_backtest"):
        version = store.bars_version()
        bars = bar_ops.histories(store.raw_bars(), inputs.CLOSE_ONLY)
        store.replace_table("grid_backtest", backtest.grid_backtest(bars), skip_empty=False)
        store.set_covered("grid_backtest", version)
    return store.table("grid_backtest")


def tune_windows(spark: SparkSession, source_dir: str, store_dir: str | None = None, now=None) -> DataFrame:
    """Window retuning: upsert the changed rows (best score, reason, now) and default rows for grid
    tickers without one into window_params; return the changes."""
    now = signals.now_value(now)
    store = open_store(spark, source_dir, store_dir)
    grid, (windows, thresholds) = _stored_grid(store), _params(store)
    changes = kept(params.tune_windows(grid, windows, with_score=True))
    seeds = params.seeded_windows(params.seed_params(grid.select("ticker").distinct(), windows, thresholds, now))
    _upsert_params(store, params.upsert(seeds, params.window_changes_as_rows(changes, now)))
    return changes.drop("performance_score")


def tune_thresholds(spark: SparkSession, source_dir: str, store_dir: str | None = None, now=None) -> DataFrame:
    """Threshold retuning: upsert the changed rows and default rows for grid tickers without one into
    threshold_params; return the changes."""
    now = signals.now_value(now)
    store = open_store(spark, source_dir, store_dir)
    grid, (windows, thresholds) = _stored_grid(store), _params(store)
    changes = kept(params.tune_thresholds(grid, thresholds, with_score=True))
    seeds = params.seeded_thresholds(params.seed_params(grid.select("ticker").distinct(), windows, thresholds, now))
    _upsert_params(store, None, params.upsert(seeds, params.threshold_changes_as_rows(changes, now)))
    return changes.drop("performance_score")


def merge_window_changes(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                         now=None) -> DataFrame:
    """window_params after upserting the retuning changes, replaced as a whole."""
    now = signals.now_value(now)
    store = open_store(spark, source_dir, store_dir)
    windows = store.table("window_params").select(*params.WINDOW_PARAM_COLUMNS)
    changes = params.tune_windows(_stored_grid(store), windows, with_score=True)
    return store.replace_table("window_params", params.merge_window_changes(windows, changes, now))


def merge_threshold_changes(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                            now=None) -> DataFrame:
    """threshold_params after upserting the retuning changes, replaced as a whole."""
    now = signals.now_value(now)
    store = open_store(spark, source_dir, store_dir)
    thresholds = store.table("threshold_params").select(*params.THRESHOLD_PARAM_COLUMNS)
    changes = params.tune_thresholds(_stored_grid(store), thresholds, with_score=True)
    return store.replace_table("threshold_params", params.merge_threshold_changes(thresholds, changes, now))


def refresh_windows(spark: SparkSession, source_dir: str, store_dir: str | None = None, now=None) -> DataFrame:
    """Monthly window rotation: upsert the refreshed rows into window_params and return them."""
    store = open_store(spark, source_dir, store_dir)
    updates = kept(params.refresh_windows(_params(store)[0], signals.now_value(now)))
    _upsert_params(store, updates)
    return updates


def refresh_thresholds(spark: SparkSession, source_dir: str, store_dir: str | None = None, now=None,
                       seed=0) -> DataFrame:
    """Monthly threshold nudge: upsert the refreshed rows into threshold_params and return them."""
    store = open_store(spark, source_dir, store_dir)
    updates = kept(params.refresh_thresholds(_params(store)[1], signals.now_value(now), seed))
    _upsert_params(store, None, updates)
    return updates


def seed_params(spark: SparkSession, source_dir: str, store_dir: str | None = None, now=None) -> DataFrame:
    """Insert default parameter rows for watchlist tickers without one; return the inserted rows."""
    store = open_store(spark, source_dir, store_dir)
    return seed_missing_params(store, store.table("watchlist"), signals.now_value(now))


def _todays_labels(store: Store, now) -> DataFrame:
    windows = store.table("window_params")
    recent = inputs.recent_clean(store.raw_bars(), windows, columns=inputs.CLOSE_ONLY)
    return signals.recommendations(recent, windows, store.table("threshold_params"), now)


def alert_outbox(spark: SparkSession, source_dir: str, store_dir: str | None = None, now=None,
                 username: str = "Stock Alert Bot", content: str | None = None) -> DataFrame:
    """Serialize the day's cards into payloads and queue them under the run; a rerun replaces them."""
    now = signals.now_value(now)
    store = open_store(spark, source_dir, store_dir)
    payloads = cards.alert_outbox(cards.daily_alerts(_todays_labels(store, now)), username=username,
                                  content=content if content is not None else cards.daily_header())
    return store.append_outbox(f"daily-{run_stamp(now)}", payloads)


def recommendation_snapshot(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                            now=None) -> DataFrame:
    """Write the run's labels under their analysis date and return the rows of that partition."""
    store = open_store(spark, source_dir, store_dir)
    rows = store.replace_table("recommendations", _todays_labels(store, now)).select(*SNAPSHOT_COLUMNS)
    store.write_snapshot("recommendations", rows)
    return rows


def replace_table(spark: SparkSession, source_dir: str, store_dir: str | None = None, name: str = "grid_backtest",
                  now=None) -> DataFrame:
    """Replace a stored result table with a fresh computation and return the table as stored.

    An empty result keeps the previous rows.
    """
    store = open_store(spark, source_dir, store_dir)
    version = store.bars_version()
    bars = bar_ops.histories(store.raw_bars(), inputs.CLOSE_ONLY)
    makers = {
        "grid_backtest": lambda: backtest.grid_backtest(bars),
        "strategy_comparison": lambda: portfolio.strategy_comparison(bars),
        "recommendations": lambda: signals.recommendations(bars, store.table("window_params"),
                                                           store.table("threshold_params"), now),
    }
    result = store.replace_table(name, makers[name]())
    store.set_covered(name, version)
    return kept(store.table(name)) if result.isEmpty() and store.stored(name) else result


def init_tables(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Create the bar store and both parameter tables when absent and report their status."""
    store = open_store(spark, source_dir, store_dir)
    store.init_tables()
    return store.table_status(["price_bars", "window_params", "threshold_params"])


def table_status(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                 names=DEFAULT_STATUS_TABLES) -> DataFrame:
    """Whether each table the jobs read is missing, empty or filled, with its row count."""
    return open_store(spark, source_dir, store_dir).table_status(list(names))


def grid_refresh(spark: SparkSession, source_dir: str, store_dir: str | None = None, since=None) -> DataFrame:
    """Score again the tickers with bars stored since the last grid backtest, and return their rows.

    `since` defaults to the start of the default run's day. Only the partitions of these tickers are written; a store without a
    grid gets a whole one. Without such tickers the result is empty and the stored grid stays.
    """
    store = open_store(spark, source_dir, store_dir)
    since = since or signals.now_value(None).replace(hour=0, minute=0)
    raw = store.raw_bars()
    due = kept(raw.filter(F.col("created_at") >= F.lit(since.isoformat(" ")).cast("timestamp_ntz")).select("ticker").distinct())
    scored = lambda rows: backtest.grid_backtest(bar_ops.histories(rows, inputs.CLOSE_ONLY))
    if store.stored("grid_backtest"):
        return store.replace_tickers("grid_backtest", scored(raw.join(due, "ticker", "left_semi")), due)
    version = store.bars_version()
    grid = store.replace_table("grid_backtest", scored(raw))
    store.set_covered("grid_backtest", version)
    return grid.join(due, "ticker", "left_semi")


def feed_coverage_rollup(spark: SparkSession, source_dir: str, store_dir: str | None = None, delivered: DataFrame | None = None,
                         delivery: str = "landed_bars") -> DataFrame:
    """Add a delivery (by default the landing feed) to the stored summary of each of its dates; returns all weeks and months.

    A delivery that was added under the same name before does not count again.
    """
    store = open_store(spark, source_dir, store_dir)
    days = coverage.feed_days(ingest.read_landed(spark, source_dir) if delivered is None else delivered, delivery)
    if store.stored("feed_days"):
        days = coverage.merged_days(store.table("feed_days"), kept(days))
    store.replace_partitions("feed_days", kept(days), "month")
    return coverage.feed_coverage_rollup(store.table("feed_days"))


def run_warnings(spark: SparkSession, source_dir: str, store_dir: str | None = None, now=None,
                 username: str = "Stock Alert Bot") -> DataFrame:
    """Tickers that the daily and weekly results leave out; queues a warning for each result without any ticker."""
    now = signals.now_value(now)
    store = open_store(spark, source_dir, store_dir)
    store.init_tables(("price_bars",))
    raw = store.raw_bars()
    found = coverage.left_out_tickers(raw, bar_ops.clean_bars(raw, columns=()), store.table("watchlist"))
    found = store.replace_table("run_warnings", found, skip_empty=False)
    for result in ("recommendations", "grid_backtest"):
        _queue_warning(store, result, found.filter(F.col("result") == result).filter("reason = 'no result'"), now, username)
    return found


def _queue_warning(store: Store, result: str, empty: DataFrame, now: _dt.datetime, username: str) -> None:
    """Queue one message if `empty` has a row."""
    text = F.lit(f"No ticker has enough bars for {result}. Check that new bars have landed.")
    payload = F.to_json(F.struct(text.alias("content"), F.lit(username).alias("username")))
    store.append_outbox(f"warning-{result}-{run_stamp(now)}", empty.limit(1).select(payload.alias("payload")))
