"""Bar validation and the bar-level views of the store.

`clean_bars` is the one validated bar table every analysis reads: a positive
close, one row per (ticker, date), the latest append winning. Deduplication is
an aggregation on (ticker, date), so the many copies of a re-fetched ticker are
combined map-side before the shuffle. `histories` partitions long tables by ticker
first, but no task ever holds more raw rows of a ticker than there are trading
days. Every later per-ticker window runs on clean bars, whose size per
ticker is bounded by the trading calendar, not by how often a feed repeated.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from .tables import BAR_COLUMNS, require_columns

_VALUE_COLUMNS = ("open", "high", "low", "dividends", "stock_splits")


def _oldest():
    """Oldest possible load time: a NULL created_at loses to any stamped row."""
    return F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")


# DuckDB text of the clean bar table over a `price_bars` view; later oracle queries embed it.
CLEAN_BARS_SQL = """
SELECT ticker, date,
       CASE WHEN (open::VARCHAR ILIKE '%nan%') THEN NULL ELSE open END AS open,
       CASE WHEN (high::VARCHAR ILIKE '%nan%') THEN NULL ELSE high END AS high,
       CASE WHEN (low::VARCHAR ILIKE '%nan%') THEN NULL ELSE low END AS low,
       close, volume,
       CASE WHEN (dividends::VARCHAR ILIKE '%nan%') THEN NULL ELSE dividends END AS dividends,
       CASE WHEN (stock_splits::VARCHAR ILIKE '%nan%') THEN NULL ELSE stock_splits END AS stock_splits
FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
                               ORDER BY created_at DESC NULLS LAST, id DESC) AS rn
  FROM price_bars
  WHERE close IS NOT NULL AND NOT (close::VARCHAR ILIKE '%nan%') AND close > 0
) WHERE rn = 1
"""

BAR_QUARANTINE_SQL = """
WITH ranked AS (
  SELECT id, ticker, date,
         close IS NOT NULL AND NOT (close::VARCHAR ILIKE '%nan%') AND close > 0 AS ok,
         row_number() OVER (PARTITION BY ticker, date,
                                 close IS NOT NULL AND NOT (close::VARCHAR ILIKE '%nan%') AND close > 0
                            ORDER BY created_at DESC NULLS LAST, id DESC) AS rn
  FROM price_bars
)
SELECT id, ticker, date, CASE WHEN ok THEN 'superseded' ELSE 'bad_close' END AS reason
FROM ranked WHERE NOT ok OR rn > 1
"""

STAGE_BARS_SQL = """
SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits FROM price_bars
"""

MARK_PROCESSED_SQL = "SELECT *, TRUE AS processed FROM price_bars"

HIGH_WATER_MARKS_SQL = """
SELECT ticker, max(date) AS last_date, count(*) AS row_count FROM price_bars GROUP BY ticker
"""

HISTORY_PERIOD_SQL = f"""
WITH clean_bars AS ({CLEAN_BARS_SQL})
SELECT min(date) AS start_date, max(date) AS end_date,
       count(DISTINCT ticker) AS tickers, count(*) AS bars
FROM clean_bars
"""

TICKER_BAR_QUALITY_SQL = f"""
WITH clean_bars AS ({CLEAN_BARS_SQL}),
gaps AS (
  SELECT ticker, max(gap) AS longest_gap_days, count(*) AS clean FROM (
    SELECT ticker, date - lag(date) OVER (PARTITION BY ticker ORDER BY date) AS gap FROM clean_bars
  ) GROUP BY ticker
),
raw AS (
  SELECT ticker, count(*) AS rows,
         count(*) FILTER (WHERE NOT (close IS NOT NULL AND NOT (close::VARCHAR ILIKE '%nan%') AND close > 0)) AS bad_close,
         count(*) - count(DISTINCT date) AS repeated,
         count(*) FILTER (WHERE high < low) AS high_below_low,
         count(*) FILTER (WHERE volume IS NULL) AS null_volume
  FROM price_bars GROUP BY ticker
)
SELECT r.ticker, r.rows, r.bad_close, r.repeated, r.high_below_low, r.null_volume,
       coalesce(g.clean, 0) AS clean, CAST(g.longest_gap_days AS INTEGER) AS longest_gap_days
FROM raw r LEFT JOIN gaps g USING (ticker)
"""

LAGGING_TICKERS_SQL = f"""
WITH clean_bars AS ({CLEAN_BARS_SQL}),
last AS (SELECT ticker, max(date) AS last_date FROM clean_bars GROUP BY ticker),
dates AS (SELECT DISTINCT date FROM clean_bars)
SELECT w.ticker, l.last_date,
       (SELECT count(*) FROM dates d WHERE l.last_date IS NULL OR d.date > l.last_date) AS bars_behind
FROM watchlist w LEFT JOIN last l USING (ticker)
WHERE l.last_date IS NULL OR l.last_date < (SELECT max(date) FROM clean_bars)
"""


def valid_close(col="close"):
    """True when the close is a usable price: not NULL, not NaN, above zero."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (c > 0), F.lit(False))


def nan_to_null(c):
    col = F.col(c)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col).alias(c)


def clean_bars(raw: DataFrame, keep_id: bool = False, columns=None, keep_time: bool = False) -> DataFrame:
    """One bar per (ticker, date) with a positive close; the latest created_at wins, then the largest id.

    NaN in open, high, low, dividends and stock_splits becomes NULL; everything else is kept as stored.
    `columns` names the bar columns to keep besides ticker and date (all by default). The winning
    row depends only on the load time and row id, so asking for fewer columns gives the same
    rows while the Parquet scan reads only what is asked for. `keep_time` adds the load time as created_at.
    """
    require_columns(raw, ("ticker", "date", "close"), "bars")
    cols = raw.columns
    load_time = F.coalesce(F.col("created_at"), _oldest()) if "created_at" in cols else _oldest()
    row_id = F.col("id") if "id" in cols else F.lit(0).cast("long")
    keep = [n for n, _ in BAR_COLUMNS[2:] if columns is None or n in columns]
    winner = F.max(
        F.struct(load_time.alias("_t"), row_id.alias("id"), *[F.col(c) for c in keep])
    ).alias("_w")
    kept = (
        raw.filter(valid_close("close"))
        .groupBy("ticker", "date")
        .agg(winner)
    )
    out = [F.col("ticker"), F.col("date")]
    for name in keep:
        c = F.col(f"_w.{name}")
        if name in _VALUE_COLUMNS:
            c = F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
        out.append(c.alias(name))
    if keep_id:
        out.append(F.col("_w.id").alias("id"))
    if keep_time:
        out.append(F.col("_w._t").alias("created_at"))
    return kept.select(*out)


def spread(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """Partition bars by `keys` so that a partition holds about `config.BARS_PER_PARTITION` of them, however long the table is.

    Sorts and window functions need memory for every row of their partition. A table that fits one partition is left as it is.
    `rows` is the number of rows, if known.
    """
    rows = df.count() if rows is None else rows
    if rows <= config.BARS_PER_PARTITION:
        return df
    least = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(least, -(-rows // config.BARS_PER_PARTITION)), *keys)


def histories(raw: DataFrame, columns=None, keep=None) -> DataFrame:
    """Clean bars for analyses of whole price histories: each ticker's in one partition, see `spread`.

    The rows of a long table are partitioned by ticker before they are cleaned, so cleaning and analysis share one shuffle.
    `keep`, if given, stores the clean bars, so that several analyses share them.
    """
    stored = raw.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
    reloaded = F.when(F.col("n") > config.MOST_TRADING_DAYS, F.struct("ticker", "n"))
    rows, repeats = stored.agg(F.coalesce(F.sum("n"), F.lit(0)), F.collect_list(reloaded)).first()
    if rows > config.BARS_PER_PARTITION:
        raw = _without_repeats(raw, {r["ticker"]: r["n"] for r in repeats if r["ticker"] is not None}, columns)
    bars = clean_bars(spread(raw, "ticker", rows=rows), columns=columns)
    return spread(keep(bars), "ticker", rows=rows) if keep else bars


def _without_repeats(raw: DataFrame, tickers: dict[str, int], columns=None) -> DataFrame:
    """Stored rows in which the given tickers (with their number of rows) have only the winning row of each date.

    Partitioned by ticker, all repeats of a ticker that was loaded over and over would meet in one task. Here they are
    partitioned by date as well.
    """
    if not tickers:
        return raw
    repeated = F.col("ticker").isin(list(tickers))
    rows = spread(raw.filter(repeated), "ticker", "date", rows=sum(tickers.values()))
    winners = clean_bars(rows, keep_id=True, columns=columns, keep_time=True)
    return raw.filter(F.col("ticker").isNull() | ~repeated).unionByName(winners, allowMissingColumns=True)


def latest_valid_date(raw: DataFrame, near: _dt.date | None = None, first_span_days: int = 7) -> _dt.date | None:
    """Latest date that holds a valid bar (the latest clean date), as a driver-side scalar.

    Looks at bars from a week before `near` on (the newest stored date if known, else the default run
    date), then from 28, 112, ... days before, until there is a valid one. The date bound reaches the
    Parquet reader, so normally only the newest data are read. `near` affects the cost, not the result.
    """
    valid = raw.filter(valid_close("close"))
    near = near or config.DEFAULT_NOW.date()
    span = first_span_days
    while span < 100 * 366:
        start = F.lit(near - _dt.timedelta(days=span))
        latest = valid.filter(F.col("date") >= start).agg(F.max("date")).first()[0]
        if latest is not None:
            return latest
        span *= 4
    return valid.agg(F.max("date")).first()[0]


def bars_since(raw: DataFrame, start: _dt.date | None) -> DataFrame:
    """Raw rows dated on or after `start` (all rows when None). Cleaning commutes with this filter."""
    if start is None:
        return raw
    return raw.filter(F.col("date") >= F.lit(start))


def bar_quarantine(raw: DataFrame) -> DataFrame:
    """Every stored row that validation rejects ('bad_close') or that a later valid row supersedes.

    The losers of each (ticker, date) are found with one anti join on the row id against the
    kept rows, so no group of repeats is ever gathered in one place.
    """
    kept_ids = clean_bars(raw, keep_id=True, columns=()).select("id")
    bad = raw.filter(~valid_close("close")).select(
        "id", "ticker", "date", F.lit("bad_close").alias("reason")
    )
    superseded = (
        raw.filter(valid_close("close"))
        .select("id", "ticker", "date")
        .join(kept_ids, "id", "left_anti")
        .withColumn("reason", F.lit("superseded"))
    )
    return bad.unionByName(superseded)


def stage_bars(raw: DataFrame) -> DataFrame:
    """The nine bar columns of the stored rows, unfiltered (row id and load time dropped)."""
    return raw.select(*[n for n, _ in BAR_COLUMNS])


def mark_processed(raw: DataFrame) -> DataFrame:
    """Every stored row unchanged, flagged processed = true for downstream steps."""
    return raw.withColumn("processed", F.lit(True))


def high_water_marks(raw: DataFrame) -> DataFrame:
    """Last stored date and row count per ticker, over all rows, valid or not."""
    return raw.groupBy("ticker").agg(
        F.max("date").alias("last_date"), F.count(F.lit(1)).alias("row_count")
    )


def history_period(bars: DataFrame) -> DataFrame:
    """Date span, ticker count and bar count of a clean bar table, as one row."""
    return bars.agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.countDistinct("ticker").alias("tickers"),
        F.count(F.lit(1)).alias("bars"),
    )


def latest_date(bars: DataFrame) -> DataFrame:
    """One-row frame holding the latest date of the whole table, as `latest_date`."""
    return bars.agg(F.max("date").alias("latest_date"))


def ticker_bar_quality(raw: DataFrame) -> DataFrame:
    """Per-ticker quality counts: bad closes, repeated keys, high below low, NULL volume, clean bars, gaps.

    Counted first per (ticker, date), which combines the repeats of a re-fetched ticker
    map-side, then per ticker.
    """
    per_day = raw.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~valid_close("close")).alias("bad"),
        F.count_if(F.col("high") < F.col("low")).alias("hbl"),
        F.count_if(F.col("volume").isNull()).alias("nv"),
        F.max(valid_close("close")).alias("ok"),
    )
    w = Window.partitionBy("ticker").orderBy("date")
    prev_ok = F.last(F.when(F.col("ok"), F.col("date")), True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    gaps = per_day.withColumn("gap", F.when(F.col("ok"), F.datediff(F.col("date"), prev_ok)))
    return gaps.groupBy("ticker").agg(
        F.sum("n").alias("rows"),
        F.sum("bad").alias("bad_close"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated"),
        F.sum("hbl").alias("high_below_low"),
        F.sum("nv").alias("null_volume"),
        F.count_if(F.col("ok")).alias("clean"),
        F.max("gap").cast("int").alias("longest_gap_days"),
    )


def lagging_tickers(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Watchlist tickers with no clean bar on the latest date, with how many trading dates they trail.

    The distinct dates of the table are bounded by the calendar (about 250 a year), not by the
    data, so ranking them in one ordered window is cheap; the ranks join back by equality.
    """
    last = bars.groupBy("ticker").agg(F.max("date").alias("last_date"))
    dates = bars.select("date").distinct()
    ranked = dates.select(
        "date",
        (F.count(F.lit(1)).over(Window.partitionBy()) - F.row_number().over(
            Window.partitionBy().orderBy("date"))).alias("after"),
    )
    total = dates.agg(F.count(F.lit(1))).scalar()
    latest = dates.agg(F.max("date")).scalar()
    return (
        watchlist.select("ticker")
        .join(last, "ticker", "left")
        .filter(F.col("last_date").isNull() | (F.col("last_date") != latest))
        .join(F.broadcast(ranked), F.col("last_date") == F.col("date"), "left")
        .select(
            "ticker",
            "last_date",
            F.coalesce(F.col("after"), total).cast("long").alias("bars_behind"),
        )
    )
