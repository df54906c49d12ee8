"""How well a portfolio is spread: correlations, its calmest mix and its outlook.

Spark finds the daily moves and deals them out; each task then works on
matrices of bounded size with numpy.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.functions.metrics import STAKE
from pricebars.operators.dedupe import priced_bars
from pricebars.operators.returns import daily_moves
from pricebars.sources.tables import read_bars

#: Symbols of a portfolio whose moves one task holds twice at most.
BLOCK = 256
#: Share of a portfolio's days on which a symbol needs a return to be mixed.
PRESENT = 0.75
#: Days of a future, and futures drawn for a portfolio.
DAYS, FUTURES = 252, 100_000


def _matrix(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Returns by day and symbol (0 where there is none), where they are, the symbols, and each one's first row."""
    symbols, first, column = np.unique(
        group["symbol"].to_numpy(zero_copy_only=False), return_index=True, return_inverse=True
    )
    days, row = np.unique(group["t"].to_numpy(), return_inverse=True)
    returns, there = np.zeros((len(days), len(symbols))), np.zeros((len(days), len(symbols)))
    returns[row, column], there[row, column] = group["move"].to_numpy() - 1, 1
    return returns, there, symbols, first


def _correlate(group: pa.Table) -> pa.Table:
    """Pearson correlations of all pairs from two blocks of a portfolio's symbols, by products of whole matrices."""
    x, there, symbols, first = _matrix(group)
    raw = x
    x = (x - x.sum(0) / there.sum(0)) * there
    days, sums, squares, products = there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x
    own, block, late = (group[name].to_numpy() for name in ("own", "block", "late"))
    a, b = np.nonzero(np.triu(days >= 2, 1))
    if block[0] != late[0]:  # pairs inside a block belong to that block's own group
        a, b = (side[own[first][a] != own[first][b]] for side in (a, b))
    n = days[a, b]
    spread_a, spread_b = squares[a, b] - sums[a, b] ** 2 / n, squares[b, a] - sums[b, a] ** 2 / n
    with np.errstate(all="ignore"):
        found = (products[a, b] - sums[a, b] * sums[b, a] / n) / np.sqrt(spread_a * spread_b)
    # Differences of nearly equal sums say little, so such pairs are computed from their returns.
    for i in np.flatnonzero(~((spread_a > 1e-8 * squares[a, b]) & (spread_b > 1e-8 * squares[b, a]))):
        common = (there[:, a[i]] * there[:, b[i]]) > 0
        pair = raw[common][:, [a[i], b[i]]]
        if (pair == pair[0]).all(0).any():
            found[i] = np.nan
        else:
            pair = pair - pair.mean(0)
            found[i] = (pair[:, 0] @ pair[:, 1]) / np.sqrt((pair[:, 0] @ pair[:, 0]) * (pair[:, 1] @ pair[:, 1]))
    return pa.table(
        {
            "portfolio": pa.array([group["portfolio"][0].as_py()] * len(a), pa.string()),
            "symbol_a": pa.array(symbols[a], pa.string()),
            "symbol_b": pa.array(symbols[b], pa.string()),
            "days": n.astype(np.int64),
            "correlation": pa.array(np.clip(found, -1, 1), mask=np.isnan(found)),
        }
    )


def correlations(bars: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per portfolio and pair of symbols with two common return days or more, their returns' Pearson correlation.

    Symbols are dealt into blocks of about ``block``, and every two blocks
    meet in one task. So a row travels once for each block of its portfolio,
    not once for each pair. The correlation is null where one symbol's returns
    on the common days are all equal.
    """
    moves = daily_moves(bars)
    sizes = moves.groupBy("portfolio").agg(F.count_distinct("symbol").alias("symbols"))
    blocks = F.ceil(F.col("symbols") / block).cast("long")
    dealt = moves.join(sizes, "portfolio").withColumn("own", F.pmod(F.xxhash64("symbol"), blocks))
    paired = dealt.select("*", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    paired = paired.select(
        "portfolio", "symbol", "t", "move", "own", F.least("own", "other").alias("block"), F.greatest("own", "other").alias("late")
    )
    return paired.groupBy("portfolio", "block", "late").applyInArrow(
        _correlate, "portfolio string, symbol_a string, symbol_b string, days long, correlation double"
    )


def return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of symbols in a portfolio, how alike their daily price moves are."""
    return correlations(read_bars(spark, tables_dir))


def calmest_weights(returns: np.ndarray) -> np.ndarray:
    """The weights, none negative and 1 in total, that make the weighted sum of the columns vary least.

    The sum's variance is the squared length of a point in the hull of the
    centred columns. Columns join the mix while one lies nearer to the origin,
    seen from the best point so far, and leave it when their weight falls to 0.
    """
    x = returns - returns.mean(0)
    x = x / (np.abs(x).max() or 1.0)
    used = [int(np.argmin((x * x).sum(0)))]
    weights = np.ones(1)
    for _ in range(50 * x.shape[1]):
        point = x[:, used] @ weights
        ahead = point @ x
        best = int(np.argmin(ahead))
        if best in used or ahead[best] >= point @ point * (1 - 1e-7) - 1e-18:
            break
        used, weights = [*used, best], np.append(weights, 0.0)
        while True:
            part = x[:, used]
            free = np.linalg.lstsq(part.T @ part + 1, np.ones(len(used)), rcond=None)[0]
            free /= free.sum()
            if (free > 0).all():
                weights = free
                break
            falls = free <= 0
            step = (weights[falls] / np.maximum(weights[falls] - free[falls], 1e-300)).min()
            weights = weights + min(step, 1.0) * (free - weights)
            weights[falls & (weights <= 1e-15)] = 0
            weights[np.flatnonzero(falls)[np.argmin(weights[falls])]] = 0
            used, weights = [k for k, w in zip(used, weights) if w > 0], weights[weights > 0]
            weights /= weights.sum()
    out = np.zeros(x.shape[1])
    out[used] = weights
    return out


def _mix(group: pa.Table) -> pa.Table:
    returns, there, symbols, _ = _matrix(group)
    returns = returns[there.all(1)]
    n = len(symbols) if len(returns) >= 2 else 0
    weights = calmest_weights(returns) if n else np.zeros(0)
    volatility, equal = (float(np.std(returns @ w, ddof=1)) if n else 0.0 for w in (weights, np.full(n, 1 / max(n, 1))))
    return pa.table(
        {
            "portfolio": pa.array([group["portfolio"][0].as_py()] * n, pa.string()),
            "symbol": pa.array(symbols[:n], pa.string()),
            "weight": weights,
            "days": np.full(n, len(returns)),
            "volatility": np.full(n, volatility),
            "equal_volatility": np.full(n, equal),
        }
    )


def calmest_mixes(bars: DataFrame) -> DataFrame:
    """Per portfolio, the split of the money over its symbols whose daily returns vary least.

    Only symbols with returns on most days take part, and only days on which
    all of them have one count. A task holds one portfolio's matrix of days by
    symbols.
    """
    moves = daily_moves(bars)
    days = priced_bars(bars).groupBy("portfolio").agg((F.count_distinct("t") - 1).alias("all_days"))
    present = moves.groupBy("portfolio", "symbol").agg(F.count("*").alias("n")).join(days, "portfolio")
    present = present.where(F.col("n") >= PRESENT * F.col("all_days")).select("portfolio", "symbol")
    return moves.join(present, ["portfolio", "symbol"]).groupBy("portfolio").applyInArrow(
        _mix, "portfolio string, symbol string, weight double, days long, volatility double, equal_volatility double"
    )


def lowest_risk_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each portfolio, how to split the money over its symbols so that its value swings least."""
    return calmest_mixes(read_bars(spark, tables_dir))


def _futures(group: pa.Table) -> pa.Table:
    moves, name = np.log(np.sort(group["move"].to_numpy())), group["portfolio"][0].as_py()
    draw, total = np.random.default_rng(zlib.crc32((name or "").encode())), np.zeros(FUTURES)
    for _ in range(DAYS):
        total += moves[draw.integers(0, len(moves), FUTURES)]
    # Each percentile is a future that was drawn, so it is one that can happen.
    places = [FUTURES * percent // 100 for percent in (5, 50, 95)]
    low, middle, high = STAKE * np.exp(np.partition(total, places)[places])
    columns = {"portfolio": pa.array([name], pa.string()), "days": [len(moves)], "low": [low], "middle": [middle], "high": [high]}
    return pa.table(columns)


def outlooks(bars: DataFrame) -> DataFrame:
    """Per portfolio, what 10,000 may be worth after 252 days drawn at random from its own past.

    A day's move is the mean of its symbols' moves. ``low``, ``middle`` and
    ``high`` are the 5th, 50th and 95th percentile of 100,000 futures. The
    name seeds the draw, so a repeated run gives the same values. A task holds
    one number for each of a portfolio's days.
    """
    days = daily_moves(bars).groupBy("portfolio", "t").agg(F.avg("move").alias("move"))
    return days.groupBy("portfolio").applyInArrow(
        _futures, "portfolio string, days long, low double, middle double, high double"
    )


def value_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portfolio, its value in a year in a bad, a middling and a good case."""
    return outlooks(read_bars(spark, tables_dir))
