"""Which shares' prices move alike.

Every share's daily returns are one row, shares are dealt into blocks, and
each task compares two blocks by matrix products over the days both have.  A
task holds two blocks of series and keeps only the best matches of each share,
so its memory is set by the number of blocks, not by the number of pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators.bars import typed_bars
from bourse.operators.signals import LONG

#: Decimals of a correlation; shares that agree on them tie.
DECIMALS = 10


def daily_returns(bar_history: DataFrame) -> DataFrame:
    """symbol, date and ret, the change since the symbol's previous date with a close above 0.

    Of several bars on a date the one stored last counts, among those with a close above 0.
    """
    closes = (typed_bars(bar_history).where("close > 0 and date is not null")
              .groupBy("symbol", "date").agg(F.max_by("close", "rowid").cast("double").alias("close")))
    previous = F.lag("close").over(Window.partitionBy("symbol").orderBy("date"))
    return closes.select("symbol", "date", (F.col("close") / previous - 1).alias("ret")).where("ret is not null")


def _correlations(x: np.ndarray, y: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of every row of x with every row of y over the columns that both have, and how many those are.

    Missing values are NaN, as is a correlation that does not exist.
    """
    has_x, has_y = (~np.isnan(x)).astype(float), (~np.isnan(y)).astype(float)
    x0, y0 = np.nan_to_num(x), np.nan_to_num(y)
    days = has_x @ has_y.T
    sum_x, sum_y = x0 @ has_y.T, has_x @ y0.T
    squares_x, squares_y = days * ((x0 * x0) @ has_y.T), days * (has_x @ (y0 * y0).T)
    spread_x, spread_y = squares_x - sum_x ** 2, squares_y - sum_y ** 2
    enough = days >= min_days
    # Where nearly all of the squares cancel out, sums are too coarse.
    coarse = enough & ((spread_x <= 1e-4 * squares_x) | (spread_y <= 1e-4 * squares_y))
    found = np.full(days.shape, np.nan)
    np.divide(days * (x0 @ y0.T) - sum_x * sum_y, np.sqrt(np.abs(spread_x * spread_y)), out=found, where=enough & ~coarse)
    for i, j in np.argwhere(coarse):
        both = (has_x[i] * has_y[j]) > 0
        u, v = x[i, both], y[j, both]
        if np.ptp(u) > 0 and np.ptp(v) > 0:
            u, v = u - u.mean(), v - v.mean()
            found[i, j] = (u @ v) / np.sqrt((u @ u) * (v @ v))
    return np.clip(found, -1, 1).round(DECIMALS), days.astype(int)


def related_shares(bar_history: DataFrame, symbols: DataFrame, top: int = 10, min_days: int = LONG, blocks: int = 16) -> DataFrame:
    """For each of the symbols (symbol), the `top` others whose daily returns correlate most with its own.

    Two shares are compared over the dates on which both have a return, if
    these are at least `min_days` and neither share's returns on them are all
    equal.  Ties go to the smaller symbol.

    Returns symbol, rank (from 1), related_symbol, correlation and days.
    """
    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("symbol")
        dates = np.unique(np.concatenate(pair["dates"].to_list()))
        series = np.full((len(pair), len(dates)), np.nan)
        for row, (when, values) in enumerate(zip(pair["dates"], pair["returns"])):
            series[row, np.searchsorted(dates, when)] = values
        names, in_left = pair["symbol"].to_numpy(), (pair["block"] == pair["left"]).to_numpy()
        same = in_left.all() and (pair["left"] == pair["right"]).all()
        left, right = (names, names) if same else (names[in_left], names[~in_left])
        found, days = _correlations(series[in_left], series if same else series[~in_left], min_days)
        if same:
            upper = np.triu(np.ones(found.shape, dtype=bool), 1)
            found = np.where(upper, found, np.where(upper.T, found.T, np.nan))
        rows = []
        for own, others, table, n in [(left, right, found, days)] + ([] if same else [(right, left, found.T, days.T)]):
            for i, symbol in enumerate(own):
                best = np.argsort(-table[i], kind="stable")[:top]
                rows += [(symbol, others[j], table[i, j], n[i, j]) for j in best if not np.isnan(table[i, j])]
        return pd.DataFrame(rows, columns=["symbol", "related_symbol", "correlation", "days"])

    series = (daily_returns(bar_history.join(symbols.select("symbol").distinct(), "symbol", "left_semi"))
              .groupBy("symbol").agg(F.collect_list(F.struct(F.unix_date("date").alias("date"), "ret")).alias("x"))
              .select("symbol", F.col("x.date").alias("dates"), F.col("x.ret").alias("returns"), F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int").alias("block")))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    pairs = series.withColumn("other", other).select("symbol", "dates", "returns", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    matches = pairs.groupBy("left", "right").applyInPandas(compare, "symbol string, related_symbol string, correlation double, days int")
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("correlation"), "related_symbol"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= top).select("symbol", "rank", "related_symbol", "correlation", "days")
