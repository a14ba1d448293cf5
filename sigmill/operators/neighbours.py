"""Nearest neighbours within a symbol and class without comparing all pairs.

Rows with equal features form one point. Each group's points are cut into cells
of about equal size by a tree of planes, whose places come from a small share of
the points; the places decide only how long the search takes, not what it finds.
A point first searches its own cell. Its neighbours found there bound how far a
nearer row can be, so it then searches just those other cells that reach into
that distance. A row is thus copied a few times, whatever the size of its group,
and a task holds single cells.

The exact search visits every such cell, the approximate one only the nearest few.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigmill.session import materialize

# Points that place the planes, for each cell.
PLACING = 16
# Distances equal in exact arithmetic can differ in the last bits.
SLACK = 1e-9
# Distances held at once while a cell is searched.
MOST_DISTANCES = 1 << 21
FOUND = "array<struct<row:bigint,distance:double>>"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Feature lists as rows of one matrix; shorter ones are padded with zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _planes(points: np.ndarray) -> tuple[list[int], list[float], list[int]]:
    """Axis, place and first child of each node of a tree whose leaves hold at most ``PLACING`` points.

    A leaf has no child, -1. Points up to the place belong to the first child,
    the others to the next one.
    """
    axis, place, child, nodes = [], [], [], [np.arange(len(points))]
    for rows in nodes:
        own = points[rows]
        spread = np.where(own.max(axis=0) > own.min(axis=0), own.var(axis=0), -1.0)
        if len(rows) <= PLACING or spread.max(initial=-1.0) < 0:
            node = (0, 0.0, -1)
        else:
            values = own[:, spread.argmax()]
            middle = np.partition(values, len(values) // 2)[len(values) // 2]
            middle = middle if middle < values.max() else values[values < middle].max()
            node = (int(spread.argmax()), float(middle), len(nodes))
            nodes += [rows[values <= middle], rows[values > middle]]
        for part, value in zip((axis, place, child), node):
            part.append(value)
    return axis, place, child


class _Cells:
    """The trees of all groups in flat arrays; a cell's number is that of its leaf."""

    def __init__(self, trees: list):
        sizes = [len(t["axis"]) for t in trees]
        self.roots = np.cumsum([0] + sizes)
        self.axis = np.array([a for t in trees for a in t["axis"]], np.int64)
        self.place = np.array([p for t in trees for p in t["place"]], float)
        self.child = np.array([c + r if c >= 0 else -1 for t, r in zip(trees, self.roots) for c in t["child"]], np.int64)
        width = int(self.axis.max(initial=0)) + 1
        self.low, self.high = (np.full((len(self.axis), width), x) for x in (-np.inf, np.inf))
        # Parents come before their children.
        for node in np.flatnonzero(self.child >= 0):
            first, axis = self.child[node], self.axis[node]
            self.low[first:first + 2], self.high[first:first + 2] = self.low[node], self.high[node]
            self.high[first, axis] = self.low[first + 1, axis] = self.place[node]

    def of(self, root: np.ndarray, x: np.ndarray) -> np.ndarray:
        node, rows = root.copy(), np.arange(len(root))
        while True:
            rows = rows[self.child[node[rows]] >= 0]
            if not len(rows):
                return node
            at = node[rows]
            node[rows] = self.child[at] + (x[rows, self.axis[at]] > self.place[at])

    def reached(self, cell: int, x: np.ndarray, radius: np.ndarray, most: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row of ``x``, all in ``cell``, and another cell of the group within the row's radius."""
        tree = np.searchsorted(self.roots, cell, side="right") - 1
        others = np.arange(self.roots[tree], self.roots[tree + 1])
        others = others[(self.child[others] < 0) & (others != cell)]
        width = min(self.low.shape[1], x.shape[1])
        x, low, high = x[:, :width], self.low[:, :width], self.high[:, :width]
        apart = np.maximum(np.maximum(low[others] - x.max(axis=0), x.min(axis=0) - high[others]), 0)
        others = others[np.sqrt((apart ** 2).sum(axis=1)) <= radius.max() + SLACK]
        rows, cells = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        step = max(1, MOST_DISTANCES // max(len(others), 1))
        for begin in range(0, len(x) if len(others) else 0, step):
            part = x[begin:begin + step]
            square = np.zeros((len(part), len(others)))
            for j in range(width):
                square += np.maximum(np.maximum(low[others, j] - part[:, j, None], part[:, j, None] - high[others, j]), 0) ** 2
            near = np.sqrt(square) <= radius[begin:begin + step, None] + SLACK
            if most is not None and len(others) > most:
                near &= np.argsort(np.argsort(square, axis=1, kind="stable"), axis=1) < most
            row, other = np.nonzero(near)
            rows.append(row + begin)
            cells.append(others[other])
        return np.concatenate(rows), np.concatenate(cells)


def _search(x: np.ndarray, points: np.ndarray, ids: pa.ListArray, k: int, radius: np.ndarray | None = None
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows of ``points`` for each row of ``x``: its place, their ids and distances, in order.

    Only rows within ``radius`` count. Of equal distances the smaller id is first.
    """
    width = max(x.shape[1], points.shape[1])
    x, points = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (x, points))
    # Features that are the same everywhere add nothing.
    axes = np.flatnonzero((np.maximum(x.max(axis=0), points.max(axis=0)) > np.minimum(x.min(axis=0), points.min(axis=0))))
    first, flat = ids.offsets.to_numpy().astype(np.int64), ids.flatten().to_numpy()
    sizes, first = np.diff(first), first[:-1] - first[0]
    out, step = [], max(1, MOST_DISTANCES // len(points))
    for begin in range(0, len(x), step):
        part = x[begin:begin + step]
        distance = np.zeros((len(part), len(points)))
        for j in axes:
            distance += (part[:, j, None] - points[:, j]) ** 2
        distance = np.sqrt(distance)
        limit = np.partition(distance, k - 1, axis=1)[:, k - 1] if len(points) > k else np.full(len(part), np.inf)
        if radius is not None:
            limit = np.minimum(limit, radius[begin:begin + step])
        row, point = np.nonzero(distance <= limit[:, None] + SLACK)
        n = sizes[point]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        row, found, far = np.repeat(row, n), flat[np.repeat(first[point], n) + nth], np.repeat(distance[row, point], n)
        order = np.lexsort((found, np.round(far, 12), row))
        row, found, far = row[order], found[order], far[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        out.append((row[kept] + begin, found[kept], far[kept]))
    return tuple(np.concatenate(parts) for parts in zip(*out))


def _lists(row: np.ndarray, n_rows: int, values: pa.Array) -> pa.ListArray:
    """``values`` as one list for each of ``n_rows``; ``row`` is sorted."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n_rows + 1)), pa.int32()), values)


def _found(row: np.ndarray, n_rows: int, ids: np.ndarray, distance: np.ndarray) -> pa.ListArray:
    return _lists(row, n_rows, pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(distance)], ["row", "distance"]))


def nearest_neighbours(rows: DataFrame, group: list[str], k: int = 5, first_window: int = 256,
                       most_cells: int | None = None) -> DataFrame:
    """The ``k`` nearest other rows of each row within ``group`` by Euclidean distance.

    ``rows`` has ``group`` columns, ``row_id`` (once in a group) and ``features``
    (no nulls, as many for all rows of a group). Ties on distance go to the
    smaller ``row_id``. A cell holds about ``first_window`` points on either side
    of its middle. With ``most_cells`` a row searches no more than that many cells
    besides its own (approximate); without it, the search is exact.
    Returns ``group, row_id, neighbour_rank, neighbour_row_id, distance``.
    """
    spark = rows.sparkSession
    keys = ", ".join(f"`{g}` {rows.schema[g].dataType.simpleString()}" for g in group)
    # Each row is among the nearest rows of its own point, so one more is looked for.
    wanted = k + 1
    copies = Window.partitionBy(*group, "features").orderBy("row_id")
    rows = materialize(rows.select(*group, F.col("row_id").cast("long"), "features")
                       .withColumn("point", F.first("row_id").over(copies))
                       .withColumn("_nth", F.row_number().over(copies)), "neighbour_rows")
    # Of more copies than are wanted, only those with the smallest ids can be neighbours.
    several = rows.where((F.col("_nth") <= wanted) & (F.col("_nth") > 1)).groupBy(*group, "point").agg(
        F.collect_list("row_id").alias("_more"))
    points = rows.where(F.col("_nth") == 1).join(several, [*group, "point"], "left").select(
        *group, "point", "features", F.concat(F.array("point"), F.coalesce("_more", F.array().cast("array<long>"))).alias("ids"))

    share = min(1.0, PLACING / max(2 * first_window, 2 * wanted))
    firsts = rows.where(F.col("_nth") == 1)
    placing = firsts.where(F.pmod(F.xxhash64("point", F.lit(3)), F.lit(1 << 20)) < share * (1 << 20)).select(*group, "features")
    # A group may have no point among these, but needs a tree.
    placing = placing.unionByName(firsts.groupBy(*group).agg(F.min("features").alias("features")))

    def tree(own: pa.Table) -> pa.Table:
        axis, place, child = _planes(_matrix(own["features"]))
        head = own.slice(0, 1).select(group)
        for name, values, kind in (("axis", axis, pa.int32()), ("place", place, pa.float64()), ("child", child, pa.int32())):
            head = head.append_column(name, pa.array([values], pa.list_(kind)))
        return head

    trees = placing.groupBy(*group).applyInArrow(tree, f"{keys}, axis array<int>, place array<double>, child array<int>").collect()
    cells = _Cells(trees)
    shared = spark.sparkContext.broadcast(cells)
    roots = spark.createDataFrame([(*[t[g] for g in group], int(r)) for t, r in zip(trees, cells.roots)], f"{keys}, root long")

    def dealt(batches):
        for batch in batches:
            cell = shared.value.of(batch["root"].to_numpy(), _matrix(pa.chunked_array([batch["features"]])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(cell)], [*batch.schema.names[:-1], "cell"])

    points = materialize(points.join(F.broadcast(roots), group).mapInArrow(
        dealt, f"{keys}, point long, features array<double>, ids array<long>, cell long"), "neighbour_cells")

    def own_cell(own: pa.Table) -> pa.Table:
        x = _matrix(own["features"])
        row, ids, distance = _search(x, x, own["ids"].combine_chunks(), wanted)
        ends = np.searchsorted(row, np.arange(len(x)), side="right")
        enough = np.bincount(row, minlength=len(x)) >= wanted
        radius = np.where(enough, distance[ends - 1], np.inf)
        at, cell = shared.value.reached(own["cell"][0].as_py(), x, radius, most_cells)
        return own.select([*group, "point", "features"]).append_column("radius", pa.array(radius)).append_column(
            "found", _found(row, len(x), ids, distance)).append_column("cells", _lists(at, len(x), pa.array(cell, pa.int64())))

    def other_cell(visitors: pa.Table, own: pa.Table) -> pa.Table:
        n, names = visitors.num_rows, [*group, "point"]
        if not n:
            return visitors.select(names).append_column("found", _found(np.zeros(0, int), 0, np.zeros(0, int), np.zeros(0)))
        if not own.num_rows:
            return visitors.select(names).append_column("found", _found(np.zeros(0, int), n, np.zeros(0, int), np.zeros(0)))
        row, ids, distance = _search(_matrix(visitors["features"]), _matrix(own["features"]), own["ids"].combine_chunks(),
                                     wanted, visitors["radius"].to_numpy())
        return visitors.select(names).append_column("found", _found(row, n, ids, distance))

    searched = materialize(points.groupBy("cell").applyInArrow(
        own_cell, f"{keys}, point long, features array<double>, radius double, found {FOUND}, cells array<long>"), "neighbour_search")
    visitors = searched.select(*group, "point", "features", "radius", F.explode("cells").alias("cell"))
    further = visitors.groupBy("cell").cogroup(points.select("cell", "features", "ids").groupBy("cell")).applyInArrow(
        other_cell, f"{keys}, point long, found {FOUND}").where(F.size("found") > 0)
    nearest = searched.select(*group, "point", "found").unionByName(further).groupBy(*group, "point").agg(
        F.flatten(F.collect_list("found")).alias("_all"))
    ordered = F.array_sort(F.transform("_all", lambda n: F.struct(
        F.round(n["distance"], 12).alias("key"), n["row"].alias("row"), n["distance"].alias("distance"))))
    nearest = nearest.select(*group, "point", F.slice(ordered, 1, wanted).alias("_best"))
    others = F.slice(F.filter("_best", lambda n: n["row"] != F.col("row_id")), 1, k)
    return rows.select(*group, "row_id", "point").join(nearest, [*group, "point"]).select(
        *group, "row_id", F.posexplode(others).alias("_pos", "_nb")).select(
        *group, "row_id", (F.col("_pos") + 1).cast("int").alias("neighbour_rank"),
        F.col("_nb.row").alias("neighbour_row_id"), F.col("_nb.distance").alias("distance"))


def approximate_neighbours(rows: DataFrame, group: list[str], k: int = 5) -> DataFrame:
    """Neighbour search in a row's own cell and the nearest four others that may hold nearer rows.

    The cost of a row is bounded whatever the data.
    """
    return nearest_neighbours(rows, group, k, most_cells=4)


def minority_rows(rows: DataFrame, label: str = "trend") -> DataFrame:
    """Rows of each symbol's smaller class; symbols with equal classes give none."""
    counts = rows.groupBy("symbol", label).agg(F.count(F.lit(1)).alias("_c"))
    per_symbol = counts.groupBy("symbol").agg(
        F.min_by(label, "_c").alias("_minor"), F.min("_c").alias("_lo"), F.max("_c").alias("_hi"),
        F.count(F.lit(1)).alias("_classes"))
    chosen = per_symbol.where((F.col("_lo") < F.col("_hi")) & (F.col("_classes") == 2))
    return rows.join(chosen, (rows["symbol"] == chosen["symbol"])
                     & (rows[label] == chosen["_minor"]), "left_semi")
