"""Short codes for vectors: each part is named by the nearest entry of its codebook.

Codebooks are refined in rounds (assign every part to its nearest entry, then
move each entry to the mean of its parts). Most parts keep their entry from one
round to the next, and a bound shows it without looking at the other entries:

- Entries are dealt into groups. When a part was last compared with a group, in
  round ``s``, the nearest other entry there was at distance ``b``. Since then none
  of the group has come closer than ``b`` minus the largest distance between an
  entry's place now and its place in round ``s``.
- The codebooks of all rounds are kept, so this is the true displacement. The sum
  of the moves of each round, which would do without that history, is longer
  whenever an entry turns back, and lets fewer groups be passed over.

Groups that this does not rule out are compared again, entry by entry. The result
equals that of comparing all parts with all entries each time.

Components are whole numbers and all sums and distances exact, so the codes do
not depend on how Spark cuts the table. Assignments and bounds are written to
shared storage each round, and the previous round's table is removed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmill.llm.vectors import lists, matrix, summed, usable_vectors
from sigmill.session import discard, materialize

LARGEST = 2.0 ** 17
SCALE = 1024
# Up to this size squared distances are exact in double precision.
EXACT = 2 ** 22
ROWS = 4096


@dataclass(frozen=True)
class Codebooks:
    """Entries of all rounds so far: (round, part, entry, position)."""

    history: np.ndarray

    @property
    def now(self) -> np.ndarray:
        return self.history[-1]

    def moved(self, part: int, groups: int) -> np.ndarray:
        """For each round and group of entries: the farthest displacement of one of them since."""
        far = np.sqrt(((self.now[part] - self.history[:, part]).astype(float) ** 2).sum(axis=2))
        return np.stack([far[:, g::groups].max(axis=1) for g in range(groups)], axis=1)


def distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows to all entries."""
    if max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0)) <= EXACT:
        a, b = x.astype(float), entries.astype(float)
        return (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)
    return np.stack([((x - e) ** 2).sum(axis=1) for e in entries], axis=1)


def assign_part(x: np.ndarray, code: np.ndarray, bound: np.ndarray, stamp: np.ndarray, books: Codebooks,
                part: int) -> tuple[np.ndarray, np.ndarray]:
    """Give every row of one part its nearest entry.

    ``bound`` and ``stamp`` have a column for each group of entries; a stamp below
    0 means never compared. Returns codes, bounds, stamps and exact squared errors
    as (code, bound, stamp, error), and the number of entries each row was compared with.
    """
    entries, now, groups = books.now[part], len(books.history) - 1, bound.shape[1]
    error = ((x - entries[code]) ** 2).sum(axis=1)
    low = bound - np.take_along_axis(books.moved(part, groups), np.maximum(stamp, 0), axis=0)
    # The slack covers rounding of the roots; an equal distance is compared again.
    again = (stamp < 0) | ((np.sqrt(error) * (1 + 1e-9) + 1e-6)[:, None] >= low)
    old, own = code, np.sqrt(error)
    nearest, first, second = (np.zeros(bound.shape, kind) for kind in (np.int64, float, float))
    for g in range(groups):
        rows = np.flatnonzero(again[:, g])
        if not len(rows):
            continue
        far = distances(x[rows], entries[g::groups])
        at, each = far.argmin(axis=1), np.arange(len(rows))
        least = far[each, at].astype(np.int64)
        nearest[rows, g], first[rows, g] = at * groups + g, np.sqrt(least)
        far = far.astype(float)
        far[each, at] = np.inf
        second[rows, g] = np.sqrt(far.min(axis=1))
        better = (least < error[rows]) | ((least == error[rows]) & (nearest[rows, g] < code[rows]))
        code = code.copy()
        code[rows[better]], error[rows[better]] = nearest[rows[better], g], least[better]
    bound = np.where(again, np.where(nearest == code[:, None], second, first), bound)
    stamp = np.where(again, now, stamp)
    # An entry that a row has left counts among the others of its group from now on.
    left = np.flatnonzero((old != code) & ~again[np.arange(len(x)), old % groups])
    bound[left, old[left] % groups] = np.minimum(low[left, old[left] % groups], own[left])
    stamp[left, old[left] % groups] = now
    sizes = np.array([len(entries[g::groups]) for g in range(groups)])
    return (code, bound, stamp, error), again @ sizes


STATE = {"x": "array<int>", "code": "array<int>", "bound": "array<float>", "stamp": "array<int>", "error": "bigint",
         "compared": "bigint"}


def _assigned(state: DataFrame, books: Codebooks, groups: int) -> DataFrame:
    """One round of assignment for every row of the state table."""
    shared = state.sparkSession.sparkContext.broadcast(books)
    parts, _, size = books.now.shape
    carried = [f for f in state.schema if f.name not in STATE]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in carried] + [f"{k} {v}" for k, v in STATE.items()])

    def mapped(batches):
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS):
                batch = whole.slice(first, ROWS)
                column = lambda name: batch.column(batch.schema.get_field_index(name))
                x = matrix(column("x"), parts * size).astype(np.int64).reshape(-1, parts, size)
                code = matrix(column("code"), parts).astype(np.int64)
                bound = matrix(column("bound"), parts * groups).astype(float).reshape(-1, parts, groups)
                stamp = matrix(column("stamp"), parts * groups).astype(np.int64).reshape(-1, parts, groups)
                done = [assign_part(x[:, p], code[:, p], bound[:, p], stamp[:, p], shared.value, p) for p in range(parts)]
                code, bound, stamp, error = (np.stack([d[0][i] for d in done], axis=1) for i in range(4))
                # Rounded down, a bound stays one.
                bound = np.nextafter(bound.astype(np.float32), np.float32(-np.inf))
                flat = lambda values, kind: lists(values.reshape(len(x), -1).astype(kind))
                yield pa.RecordBatch.from_arrays(
                    [*(column(f.name) for f in carried), column("x"), flat(code, np.int32), flat(bound, np.float32),
                     flat(stamp, np.int32), pa.array(error.sum(axis=1)), pa.array(sum(d[1] for d in done))],
                    [*(f.name for f in carried), *STATE])

    return state.mapInArrow(mapped, schema)


def _moved_entries(state: DataFrame, now: np.ndarray) -> np.ndarray:
    """Entries at the floor of their parts' mean; unused ones stay."""
    parts, entries, size = now.shape

    def partial(batch):
        x = matrix(batch.column(0), parts * size).reshape(-1, parts, size)
        code = matrix(batch.column(1), parts)
        out = np.zeros((parts, entries, size + 1), np.int64)
        for part in range(parts):
            order = np.argsort(code[:, part], kind="stable")
            used, first = np.unique(code[order, part], return_index=True)
            out[part, used, :size] = np.add.reduceat(x[order, part].astype(np.int64), first, axis=0)
            out[part, used, size] = np.diff(np.append(first, len(order)))
        return out.reshape(-1)

    sums = summed(state.select("x", "code"), partial, parts * entries * (size + 1), "long").reshape(parts, entries, size + 1)
    count = sums[..., size:]
    return np.where(count > 0, sums[..., :size] // np.maximum(count, 1), now)


def compress(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
             carried: list[str] | None = None, parts: int = 4, entries: int = 256, rounds: int = 4,
             groups: int = 16) -> tuple[DataFrame, np.ndarray]:
    """Return the coded rows and the final codebooks (part, entry, position).

    Rows hold id, the ``carried`` columns as k0, k1, ..., code (one entry number
    for each part), error (exact squared distance to what the code stands for)
    and compared (entries that its parts were compared with in the last round).
    Each component is the whole number ``floor(1024 x)``. The codebooks start as
    the parts of the ``entries`` smallest ids (rows without an id last, then by
    their numbers); fewer rows make smaller codebooks. Equal distances go to the
    lower entry. ``groups`` is the number of bounds kept for each part: more of them
    take more room and save more comparisons.

    Left out are vectors that are null, or hold a null, a number that isn't
    finite or one beyond 131072, and those of another width than most (see
    ``usable_vectors``). The width must be a multiple of ``parts``. Repeated rows
    count each time. An empty table gives no rows and empty codebooks.
    """
    rows, width = usable_vectors(table, id_column, vector_column, LARGEST, carried)
    if width % parts:
        raise ValueError(f"vectors of {width} numbers cannot be cut into {parts} equal parts")
    numbers = rows.select(*[c for c in rows.columns if c != "vector"],
                          F.transform("vector", lambda v: F.floor(v * SCALE).cast("int")).alias("x"))
    first = numbers.orderBy(F.col("id").asc_nulls_last(), "x").limit(entries).select("x").collect()
    groups = min(groups, len(first))
    fresh = lambda kind, value, n: F.array_repeat(F.lit(value).cast(kind), n)
    state = numbers.select(
        "*", fresh("int", 0, parts).alias("code"), fresh("float", 0, parts * groups).alias("bound"),
        fresh("int", -1, parts * groups).alias("stamp"), F.lit(0).cast("long").alias("error"),
        F.lit(0).cast("long").alias("compared"))
    if not first:
        return state.where("false").drop("x", "bound", "stamp"), np.zeros((parts, 0, 0), np.int64)
    start = np.array([r["x"] for r in first], np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    books = Codebooks(start[None])
    for _ in range(rounds):
        assigned = materialize(_assigned(state, books, groups), "vector-codes")
        discard(state)
        state = assigned
        books = Codebooks(np.concatenate([books.history, _moved_entries(state, books.now)[None]]))
    assigned = materialize(_assigned(state, books, groups), "vector-codes")
    discard(state)
    return assigned.drop("x", "bound", "stamp"), books.now
