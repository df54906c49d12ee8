"""Which past stretch of prices looks most like a symbol's latest one, and what followed it."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.functions.metrics import pct_change
from pricebars.operators.dedupe import priced_bars
from pricebars.sources.tables import read_bars
from pricebars.sources.workspace import stage

#: Bars of a stretch, which is also how many bars must follow a match.
STRETCH = 20
#: Symbols searched by one task, and latest stretches that it looks for.
SERIES, WANTED = 512, 65_536
#: Past curves indexed at once, curves in a cell of that index, and curves looked up at once.
INDEXED, CELL, ASKED = 1 << 19, 256, 4096
#: Waves whose share in a curve decides on its cell.
WAVES = 6
#: More than the relative rounding of a distance in single precision.
SLACK = 1e-5
SCHEMA = "symbol string, distance double, match_symbol string, match_t long, match_c double, later_c double"


def _cells(places: np.ndarray) -> list[np.ndarray]:
    """Row numbers of neighbouring points: halves of halves, each cut across its widest side."""
    todo, done = [np.arange(len(places))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= CELL:
            done.append(rows)
            continue
        own = places[rows]
        order = np.argpartition(own[:, np.ptp(own, 0).argmax()], len(rows) // 2)
        todo += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return done


def nearest(
    curves: np.ndarray, ends: np.ndarray, wanted: np.ndarray, begins: np.ndarray, most: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each wanted curve, its least squared distance to an allowed curve and that curve's place; the first of equals.

    A wanted curve may match those with ``ends`` before its own ``begins``.
    Only curves nearer than ``most`` are found; place -1 means none.

    Curves of similar shape share a cell. The shares of the slowest waves in
    two curves differ by no more than the curves do, so a cell whose range of
    shares is farther away than the best match so far is passed over.
    """
    best, at = most.copy(), np.full(len(wanted), -1)
    if not len(curves):
        return best, at
    n = curves.shape[1]
    waves = np.cos(np.pi / n * np.outer(np.arange(n) + 0.5, np.arange(min(WAVES, n))))
    waves /= np.sqrt((waves**2).sum(0))
    # Curves begin at 1. Without it the numbers are small, and so is their rounding.
    with np.errstate(over="ignore", invalid="ignore"):
        places, asked = (((x - 1) @ waves).astype(np.float32) for x in (curves, wanted))
    cells = _cells(places)
    low, high = (np.array([f(places[rows], axis=0) for rows in cells]) for f in (np.min, np.max))
    oldest = np.array([ends[rows].min() for rows in cells])
    rows = np.concatenate(cells)
    cuts = np.cumsum([0, *map(len, cells)])
    # Single precision finds the candidates. SLACK is more than its rounding, so it hides no match.
    with np.errstate(over="ignore", invalid="ignore"):
        size, wanted_size = (((x - 1) ** 2).sum(1) for x in (curves, wanted))
        largest = np.maximum.reduceat(size[rows], cuts[:-1]).astype(np.float32)
        left = np.column_stack([curves[rows] - 1, (1 - SLACK) * size[rows]]).astype(np.float32)
        right = np.column_stack([2 - 2 * wanted, np.ones(len(wanted))]).astype(np.float32)

    def compare(cell: int, queries: np.ndarray) -> None:
        own = rows[cuts[cell] : cuts[cell + 1]]
        quick = left[cuts[cell] : cuts[cell + 1]] @ right[queries].T
        if np.isinf(best[queries]).any():
            some = own[np.where(ends[own][:, None] < begins[queries], quick, np.inf).argmin(0)]
            distance = ((curves[some] - wanted[queries]) ** 2).sum(1)
            better = (distance < best[queries]) & (ends[some] < begins[queries])
            best[queries[better]], at[queries[better]] = distance[better], some[better]
        limit = (1 + SLACK) * best[queries] - (1 - SLACK) * wanted_size[queries]
        p, q = np.divmod(np.flatnonzero(~(quick > limit.astype(np.float32))), len(queries))
        p, q = own[p], queries[q]
        allowed = ends[p] < begins[q]
        p, q = p[allowed], q[allowed]
        distance = ((curves[p] - wanted[q]) ** 2).sum(1)
        order = np.lexsort([p, distance, q])
        first = order[np.diff(q[order], prepend=-1) > 0]
        p, q, distance = p[first], q[first], distance[first]
        better = (distance < best[q]) | ((distance == best[q]) & (p < at[q]))
        best[q[better]], at[q[better]] = distance[better], p[better]

    with np.errstate(over="ignore", invalid="ignore"):
        for a in range(0, len(wanted), ASKED):
            some = np.arange(a, min(a + ASKED, len(wanted)))
            away = np.float32(-SLACK) * (largest[:, None] + wanted_size[some].astype(np.float32))
            for k in range(waves.shape[1]):
                x = asked[some, k]
                # What x lacks to the cell's range: its distance to the nearest value there.
                away += (x - np.clip(x, low[:, k, None], high[:, k, None])) ** 2
            closed = oldest[:, None] >= begins[some]
            away[closed] = np.inf
            # The cell that looks nearest gives a distance that others must reach.
            guess = away.argmin(0)
            for cell in np.unique(guess):
                compare(cell, some[guess == cell])
            closed[guess, np.arange(len(some))] = True
            near = ~((away > best[some]) | closed)
            for cell in np.flatnonzero(near.any(1)):
                compare(cell, some[near[cell]])
    return best, at


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, one after another, and where each list begins."""
    lists = column.combine_chunks()
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def _match(stretch: int) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        queries, series = group.filter(pc.field("wanted")), group.filter(~pc.field("wanted"))
        if not len(queries) or not len(series):
            return pa.Table.from_pylist([], group_schema)
        wanted = _lists(queries["closes"])[0].reshape(-1, stretch)
        wanted = wanted / wanted[:, :1]
        begins = _lists(queries["days"])[0]
        names = series["symbol"].to_pylist()
        (closes, offsets), days = _lists(series["closes"]), _lists(series["days"])[0]
        # First bars of the stretches with enough bars after them, by symbol and time.
        starts = [np.arange(offsets[i], offsets[i + 1] - 2 * stretch + 1) for i in sorted(range(len(names)), key=names.__getitem__)]
        starts = np.concatenate(starts)
        best, found = np.full(len(wanted), np.inf), np.full(len(wanted), -1)
        for a in range(0, len(starts), INDEXED):
            part = starts[a : a + INDEXED]
            curves = np.lib.stride_tricks.sliding_window_view(closes, stretch)[part]
            curves /= curves[:, :1].copy()
            distance, at = nearest(curves, days[part + stretch - 1], wanted, begins, best)
            better = (at >= 0) & (distance < best)
            best[better], found[better] = distance[better], part[at[better]] + stretch - 1
        hit = np.flatnonzero(found >= 0)
        end = found[hit]
        owner = np.searchsorted(offsets, end, "right") - 1
        columns = [queries["symbol"].take(hit), np.sqrt(best[hit]), series["symbol"].take(owner), days[end], closes[end], closes[end + stretch]]
        return pa.table(columns, group_schema.names).cast(group_schema)

    group_schema = pa.schema(
        [("symbol", pa.string()), ("distance", pa.float64()), ("match_symbol", pa.string()), ("match_t", pa.int64()),
         ("match_c", pa.float64()), ("later_c", pa.float64())]
    )
    return run


def similar_stretches(bars: DataFrame, stretch: int = STRETCH, series: int = SERIES, wanted: int = WANTED) -> DataFrame:
    """For each symbol's latest ``stretch`` bars, the most similar earlier stretch of any symbol.

    Symbols are pooled over portfolios. Curves are compared relative to their
    first close. A match ends before the latest stretch begins and has at
    least ``stretch`` later bars; equal ones go to the smallest symbol, then
    the earliest. ``next_change`` is the change in percent over those bars.
    Symbols with fewer bars, or without a match, give no row. Tasks compare
    about ``series`` symbols' histories with ``wanted`` latest stretches, so
    the work is dealt out in both directions.
    """
    priced = priced_bars(bars, ("symbol", "t"))
    # A symbol has one bar a day, so its history is short.
    history = F.sort_array(F.collect_list(F.struct("t", "c")))
    whole = priced.groupBy("symbol").agg(history.alias("bars")).select("symbol", F.col("bars.t").alias("days"), F.col("bars.c").alias("closes"))
    whole = stage(whole, "histories")  # used four times below
    symbols = whole.count()
    blocks, groups = (max(1, -(-symbols // size)) for size in (series, wanted))
    deal = lambda n: F.pmod(F.xxhash64("symbol"), F.lit(n)).cast("int")
    copy = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    histories = whole.select("*", F.lit(False).alias("wanted"), deal(blocks).alias("block"), copy(groups).alias("part"))
    latest = whole.where(F.size("days") >= stretch).select(
        "symbol",
        F.slice("days", -stretch, 1).alias("days"),
        F.slice("closes", -stretch, stretch).alias("closes"),
        F.lit(True).alias("wanted"),
        copy(blocks).alias("block"),
        deal(groups).alias("part"),
    )
    found = histories.unionByName(latest).groupBy("block", "part").applyInArrow(_match(stretch), SCHEMA)
    best = found.groupBy("symbol").agg(
        F.min(F.struct("distance", "match_symbol", "match_t", "match_c", "later_c")).alias("m")
    )
    ends = whole.select("symbol", F.element_at("days", -1).alias("t"))
    return best.join(ends, "symbol").select(
        "symbol", "t", "m.match_symbol", "m.match_t", "m.distance", pct_change(F.col("m.match_c"), F.col("m.later_c")).alias("next_change")
    )


def similar_price_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each symbol, the past stretch most like its latest 20 bars, and the change that followed."""
    return similar_stretches(read_bars(spark, tables_dir))
