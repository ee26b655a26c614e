"""Moving averages, the breakout trend screen and chart series.

All windows count bars, not calendar days, and run per symbol in series
order, so one shuffle and one sort by symbol serve every window here.
The number of bars per symbol is bounded by the trading calendar (one a
day plus rare corrections), so a symbol's series always fits one task.
Bars whose close is missing (null, as loaded with ``missing="null"``) are
left out of the series; stored zeros count like any other close.

The screen decides ``passes`` exactly.  Closes are held as whole numbers
of 1/10000 (prices have 4 decimals), so the trailing sums are exact
integers and the three tests compare integers, never rounded floats:

* ``ma5[T] > ma63[T]``  is  ``63 * sum5[T] > 5 * sum63[T]``;
* ``min(ma5[T-4..T]) < ma63[T]``  is  ``63 * min(sum5) < 5 * sum63[T]``;
* the least-squares slope of ma5 against 0, 1, 2, ... has the sign of
  ``2 * sum(x * sum5) - (m - 1) * sum(sum5)`` over the m defined values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators.bars import SERIES_ORDER, series_window, typed_bars, with_bar_index
from bourse.sources.watch_lists import list_symbols, restrict_to_symbols

SHORT = 5
LONG = 63
UNITS = 10000  # prices carry 4 decimals
EXACT = "decimal(38,0)"


def trailing_mean(value: str, n: int, w: Window | None = None) -> F.Column:
    """Mean of the last ``n`` bars including this one; null until ``n`` exist.

    The sum of the 4-decimal prices is exact; only the final division is
    done in floating point, so no digits are cut before it.
    """
    frame = (w or series_window()).rowsBetween(1 - n, 0)
    return F.when(F.count(F.col(value)).over(frame) == n,
                  F.sum(F.col(value)).over(frame).cast("double") / n)


def moving_averages(bar_history: DataFrame, lengths: tuple[int, ...] = (SHORT, LONG)) -> DataFrame:
    """Trailing mean close over each length, for every stored bar.

    Columns: symbol, bar_index, date, close, and ``ma<n>`` per length.
    """
    bars = with_bar_index(typed_bars(bar_history))
    w = series_window()
    return bars.select(
        "symbol", "bar_index", "date", F.col("close").cast("double").alias("close"),
        *[trailing_mean("close", n, w).alias(f"ma{n}") for n in lengths])


#: Bars of a symbol from which its next ones can be screened, with the sums kept beside them.
KEPT_BARS = LONG + SHORT - 1
_SUMS = ["_sum_s", "_sum_xs"]


def screen_state(bars: DataFrame, short: int = SHORT, long: int = LONG, keep_sums: bool = False) -> DataFrame:
    """The screen evaluated at every bar, using only that bar and earlier.

    ``bars`` are typed bars (see ``typed_bars``).  Adds bar_index,
    ma_short, ma_long, slope, dipped and passes.  Bars that come with
    ``earlier_*`` columns follow others that are gone (see ``continued_bars``).
    With ``keep_sums`` the running sums of the slope stay too.
    """
    w = series_window()
    recent = w.rowsBetween(1 - short, 0)
    window_long = w.rowsBetween(1 - long, 0)
    history = w.rowsBetween(Window.unboundedPreceding, 0)
    follows = "earlier_bars" in bars.columns
    earlier = {c: F.col(f"earlier_{c}") if follows else F.lit(0) for c in ("bars", "sum_s", "sum_xs")}

    units = (F.col("close") * UNITS).cast("bigint")
    staged = (with_bar_index(bars.where(F.col("close").isNotNull()))
              .withColumn("bar_index", (F.col("bar_index") + earlier["bars"]).cast("int"))
              .withColumn("_u", units)
              .withColumn("_s", F.when(F.count("_u").over(recent) == short, F.sum("_u").over(recent)))
              .withColumn("_l", F.when(F.count("_u").over(window_long) == long,
                                       F.sum("_u").over(window_long))))
    # x is the position of a defined ma_short value among all defined ones.
    x = (F.col("bar_index") - (short - 1)).cast(EXACT)

    def running(value, before):
        return (F.coalesce(F.sum(value.cast(EXACT)).over(history), F.lit(0)) + before).cast(EXACT)

    staged = (staged
              .withColumn("_m", F.count("_s").over(history) + earlier["bars"])
              .withColumn("_sum_s", running(F.col("_s"), earlier["sum_s"]))
              .withColumn("_sum_xs", running(x * F.col("_s").cast(EXACT), earlier["sum_xs"]))
              .withColumn("_min_s", F.min("_s").over(recent)))

    m = F.col("_m")
    numerator = F.lit(2) * F.col("_sum_xs") - (m - 1).cast(EXACT) * F.col("_sum_s")
    slope = F.when(m >= 2, numerator.cast("double") * 6
                   / (F.lit(float(short * UNITS)) * m.cast("double") * (m.cast("double") * m - 1)))
    rises = F.when(m >= 2, numerator > 0)
    above = F.lit(long) * F.col("_s") > F.lit(short) * F.col("_l")
    dipped = F.coalesce(F.lit(long) * F.col("_min_s") < F.lit(short) * F.col("_l"), F.lit(False))
    return (staged
            .withColumn("ma_short", (F.col("_s") / float(short * UNITS)).cast("double"))
            .withColumn("ma_long", (F.col("_l") / float(long * UNITS)).cast("double"))
            .withColumn("slope", slope)
            .withColumn("dipped", dipped)
            .withColumn("passes", F.coalesce(above & rises & dipped, F.lit(False)))
            .drop("_u", "_s", "_l", "_m", "_min_s", *([] if keep_sums else _SUMS)))


TAIL_COLUMNS = ["symbol", *SERIES_ORDER, "bar_index", "sum_s", "sum_xs"]


def last_bars(state: DataFrame) -> DataFrame:
    """Each symbol's last bars with the slope's sums up to each: all that
    screening its next bars takes.  ``state`` must have kept its sums."""
    beyond = F.lead(F.lit(1), KEPT_BARS).over(series_window())
    return (state.withColumn("_beyond", beyond).where(F.col("_beyond").isNull())
            .select("symbol", *SERIES_ORDER, "bar_index", F.col("_sum_s").alias("sum_s"), F.col("_sum_xs").alias("sum_xs")))


def _settled(tails: DataFrame) -> DataFrame:
    """Per symbol the bar up to which sums stand, whatever follows: the last
    one whose short average reaches back to a bar that is gone."""
    first = F.min("bar_index")
    settled = (tails.groupBy("symbol").agg(first.alias("earlier_bars")).where("earlier_bars > 0")
               .join(tails, "symbol").where(F.col("bar_index") == F.col("earlier_bars") + SHORT - 2))
    return settled.select("symbol", "earlier_bars", F.col("sum_s").alias("earlier_sum_s"), F.col("sum_xs").alias("earlier_sum_xs"),
                          F.struct(*SERIES_ORDER[:-1]).alias("settled"))


def late_symbols(tails: DataFrame, added: DataFrame) -> DataFrame:
    """Symbols whose added bars cannot be screened from their last bars: one
    belongs before them, or there are none."""
    order = F.struct(*SERIES_ORDER[:-1])
    first = added.groupBy("symbol").agg(F.min(order).alias("first"))
    known = tails.select("symbol").distinct().withColumn("known", F.lit(True))
    return (first.join(known, "symbol", "left").join(_settled(tails), "symbol", "left")
            .where(F.col("known").isNull() | (F.col("first") < F.col("settled"))).select("symbol"))


def continued_bars(tails: DataFrame, added: DataFrame) -> DataFrame:
    """The last bars of the symbols that gained some, with the added ones,
    ready for ``screen_state``."""
    bars = tails.join(added.select("symbol").distinct(), "symbol", "left_semi").select("symbol", *SERIES_ORDER)
    none = {c: 0 for c in ("earlier_bars", "earlier_sum_s", "earlier_sum_xs")}
    return (bars.unionByName(added.select("symbol", *SERIES_ORDER))
            .join(_settled(tails).drop("settled"), "symbol", "left").fillna(none))


def latest_screen(state: DataFrame, with_close: bool = False) -> DataFrame:
    """The screen at each symbol's last bar, one row per symbol; its close too
    ``with_close``, as last_close.

    The state is already partitioned by symbol from its windows, so this
    aggregate adds no shuffle.
    """
    last = F.max_by(F.struct("date", "close", "ma_short", "ma_long", "slope", "dipped", "passes"),
                    F.col("bar_index"))
    return (state.groupBy("symbol")
            .agg(last.alias("_t"), (F.max("bar_index") + 1).cast("int").alias("n_bars"))
            .select("symbol", F.col("_t.date").alias("last_date"), "n_bars",
                    *([F.col("_t.close").alias("last_close")] if with_close else []),
                    F.col("_t.ma_short").alias("ma_short"), F.col("_t.ma_long").alias("ma_long"),
                    F.col("_t.slope").alias("slope"), F.col("_t.dipped").alias("dipped"),
                    F.col("_t.passes").alias("passes")))


def trend_screen_bars(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """The screen for the listed symbols over typed bars; see trend_screen."""
    return latest_screen(screen_state(restrict_to_symbols(bars, symbols)))


def trend_screen(bar_history: DataFrame, watch_lists: DataFrame, list_id: int) -> DataFrame:
    """Has each listed symbol's 5-bar average just risen above its 63-bar one?

    A symbol passes when, at its last bar T, ma5[T] > ma63[T], the
    least-squares slope of all defined ma5 values is positive, and one of
    the last five ma5 values is below ma63[T].  Listed symbols without
    bars give no row.
    """
    return trend_screen_bars(typed_bars(bar_history), list_symbols(watch_lists, list_id))


def screen_backfill(bar_history: DataFrame) -> DataFrame:
    """The screen at every bar, as if that bar were the latest."""
    return (screen_state(typed_bars(bar_history))
            .select("symbol", "bar_index", "date", "slope", "passes"))


def screen_signals(bar_history: DataFrame) -> DataFrame:
    """Back-test entry signals: the bars at which a symbol starts passing.

    A signal is a bar that passes the screen while the bar before it did
    not (or is the first bar).  The previous verdict is a ``lag`` over the
    same per-symbol order as the screen, so no extra shuffle is needed.
    Columns: symbol, bar_index, date, close, ma_short, ma_long, slope.
    """
    state = (screen_state(typed_bars(bar_history))
             .withColumn("_before", F.lag("passes").over(series_window())))
    return (state.where(F.col("passes") & ~F.coalesce(F.col("_before"), F.lit(False)))
            .select("symbol", "bar_index", "date", F.col("close").cast("double").alias("close"),
                    "ma_short", "ma_long", "slope"))


HORIZONS = (5, 20, 60)


def screen_performance(bar_history: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Whether the screen pays: returns after its entry signals against those of all bars.

    An entry is a bar that passes while the bar before it did not.  A bar's
    return over a horizon is its close that many bars later against its own; it
    has none if there is no such bar or either close is 0.  One row per horizon
    and year of the earlier bar in which any bar has a return.  The later
    closes come from the screen's own windows, so the history is shuffled once.
    Columns: horizon, year, entries, mean_return, win_rate, all_bars_return.
    """
    w = series_window()
    entry = F.col("passes") & ~F.lag("passes").over(w)
    state = screen_state(typed_bars(bar_history)).withColumn("_entry", F.coalesce(entry, F.lit(False)))
    close = F.when(F.col("close") != 0, F.col("close").cast("double"))
    later = [F.struct(F.lit(n).alias("horizon"), (F.col(f"_after{n}") / close - 1).alias("gain")) for n in horizons]
    gains = (state.select("*", *[F.lead(close, n).over(w).alias(f"_after{n}") for n in horizons])
             .select(F.year("date").alias("year"), "_entry", F.inline(F.array(*later)))
             .where(F.col("gain").isNotNull()))
    entered = F.when(F.col("_entry"), F.col("gain"))
    return (gains.groupBy("horizon", "year")
            .agg(F.count(entered).alias("entries"), F.avg(entered).alias("mean_return"),
                 F.avg((entered > 0).cast("int")).alias("win_rate"), F.avg("gain").alias("all_bars_return")))


def screen_pass_counts(bar_history: DataFrame) -> DataFrame:
    """Per date: symbols with a bar, and symbols with a passing bar.

    The per-(date, symbol) step reuses the windows' partitioning by
    symbol; only the small per-date totals shuffle again.
    """
    state = screen_state(typed_bars(bar_history))
    per_symbol = state.groupBy("date", "symbol").agg(F.max(F.col("passes").cast("int")).alias("p"))
    return (per_symbol.groupBy("date")
            .agg(F.count(F.lit(1)).alias("symbols"), F.sum("p").cast("bigint").alias("passing")))


CHART_LENGTHS = (5, 20, 60)


def chart_series(bars: DataFrame) -> DataFrame:
    """Candle data: bars, 5/20/60-bar averages and an up flag (close > open)."""
    indexed = with_bar_index(bars.where(F.col("close").isNotNull()))
    w = series_window()
    return indexed.select(
        "symbol", "bar_index", "date",
        *[F.col(c).cast("double").alias(c) for c in ("open", "high", "low", "close")],
        "volume",
        *[trailing_mean("close", n, w).alias(f"ma{n}") for n in CHART_LENGTHS],
        (F.col("close") > F.col("open")).alias("up"))


def candle_series(bar_history: DataFrame) -> DataFrame:
    """Chart data for every stored symbol."""
    return chart_series(typed_bars(bar_history))


def screen_chart_series(bar_history: DataFrame, watch_lists: DataFrame, list_id: int) -> DataFrame:
    """Chart data for the full history of the listed symbols that pass.

    The screen, the chart averages and each symbol's final verdict are all
    windows over the same per-symbol order, so one shuffle and one sort of
    the listed symbols' bars serve the whole job.
    """
    bars = restrict_to_symbols(typed_bars(bar_history), list_symbols(watch_lists, list_id))
    w = series_window()
    state = screen_state(bars)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    charted = state.select(
        "symbol", "bar_index", "date",
        *[F.col(c).cast("double").alias(c) for c in ("open", "high", "low", "close")],
        "volume",
        *[trailing_mean("close", n, w).alias(f"ma{n}") for n in CHART_LENGTHS],
        (F.col("close") > F.col("open")).alias("up"),
        F.last("passes").over(whole).alias("_passes_at_last"))
    return charted.where("_passes_at_last").drop("_passes_at_last")
