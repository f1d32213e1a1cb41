"""Per-group k-means in two dimensions as distributed Lloyd rounds.

Every group (a set, a file, or a set paired with a k) gets its own centres. A round joins the
points to their group's centres (one wide row per group, broadcast when its size allows),
picks the nearest centre with plain column arithmetic, and sums coordinates per group and
centre. Those sums are combined map-side, so the shuffle carries at most one row per task,
group and centre however skewed the groups are. Only the centres table, k rows per group,
moves between rounds; its lineage is cut every round.

The start is reproducible: centre i is the point with the (i+1)-th smallest key (or, for the
seeded variant, the (i+1)-th smallest seeded hash of the key). ``fit_best_start`` draws several
well-spread starts instead and keeps the cheapest fit. Ties in distance go to the lower
centre id. A centre that loses all its points stays where it is. A group stops after the first
round in which no centre moved more than ``tol``, or after ``max_rounds`` rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.operators.models import Settled, join_model, local_table, settle
from farpoint.session import lineage_dir

# Distinct positions of one group that a task works on where centres are too many to broadcast.
SPOTS_PER_SLOT = 1_000_000
# With more groups than this, those of at most so many points are fitted within one task, several at once.
GROUPS_PER_ROUND = 200
POINTS_PER_FIT = 100_000
POINTS_PER_BUNDLE = 250_000


def _cx(i: int) -> str:
    return f"c{i}_x"


def _cy(i: int) -> str:
    return f"c{i}_y"


def squared_distances(k: int, sx: str = "sx", sy: str = "sy") -> list[Column]:
    """Squared distance from (sx, sy) to each wide centre column; null where a centre is absent."""
    out = []
    for i in range(k):
        dx = F.col(sx) - F.col(_cx(i))
        dy = F.col(sy) - F.col(_cy(i))
        out.append(dx * dx + dy * dy)
    return out


def distances(k: int) -> Column:
    """Squared distances to the centres as one array.

    Written out centre by centre instead, the code generated for a pass over the points gets longer than
    what the JVM compiles, and every point is then scored by its interpreter.
    """
    return F.array(*squared_distances(k))


def nearest(found: str = "_d") -> tuple[Column, Column]:
    """(cluster_id, squared distance) of the nearest centre from an array of distances, ties to the lower id."""
    best = F.array_min(found)
    return (F.array_position(found, best) - 1).cast("int"), best


def widen(centres: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """One row per model key with columns c{i}_x, c{i}_y (null for absent centres)."""
    cols = []
    for i in range(k):
        hit = F.col("cluster_id") == F.lit(i)
        cols.append(F.max(F.when(hit, F.col("center_x"))).alias(_cx(i)))
        cols.append(F.max(F.when(hit, F.col("center_y"))).alias(_cy(i)))
    return centres.groupBy(*keys).agg(*cols)


def initial_centres(
    points: DataFrame,
    group: Sequence[str],
    key: str,
    k: int,
    seed: int | None = None,
) -> DataFrame:
    """Centre i of a group is its point with the (i+1)-th smallest key.

    With a seed, points are ranked by a seeded 64-bit hash of the key instead (key breaks ties),
    which draws k distinct points per group at random but reproducibly. The per-group top-k is
    planned as a partial window-group limit before the exchange, so each task ships at most k rows
    per group.
    """
    order: list[Column] = [F.col(key)]
    if seed is not None:
        order = [F.xxhash64(F.lit(seed), F.col(key)), F.col(key)]
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return (
        points.select(*group, key, "sx", "sy")
        .withColumn("_rank", rank)
        .filter(F.col("_rank") <= k)
        .select(
            *group,
            (F.col("_rank") - 1).cast("int").alias("cluster_id"),
            F.col("sx").alias("center_x"),
            F.col("sy").alias("center_y"),
        )
    )


def spread_starts(points: DataFrame, group: Sequence[str], key: str, k: int, starts: int, seed: int) -> Settled:
    """Centres of ``starts`` random starts per group, numbered by the column ``start``.

    The first centre of a start is any point of its group; each further one is drawn with a chance
    proportional to the squared distance to the nearest centre drawn before, so starts spread over
    the groups of points. Every point runs a race (an exponential variable over its weight) and the
    least time wins, which is such a draw in one aggregation, combined map-side, for all groups and
    starts at once. A group with fewer than k distinct positions gets a centre for each of them.
    """
    keys = [*group, "start"]
    rows = points.select(*group, key, "sx", "sy").withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(starts - 1))))
    weight, chosen = F.lit(1.0), None
    for step in range(k):
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(step), "start", key), 11)
        race = F.when(weight > 0, -F.log((draw + F.lit(0.5)) * F.lit(2.0**-53)) / weight)
        runners = rows.select(*keys, "sx", "sy", race.alias("_time"))
        drawn = runners.groupBy(*keys).agg(F.min_by("sx", "_time").alias("center_x"), F.min_by("sy", "_time").alias("center_y"))
        drawn = drawn.filter("center_x is not null").select(*keys, F.lit(step).alias("cluster_id"), "center_x", "center_y")
        chosen = settle(chosen.df.unionByName(drawn) if chosen else drawn)
        wide = widen(chosen.df, keys, step + 1)
        rows = points.select(*group, key, "sx", "sy").join(F.broadcast(wide) if chosen.small else wide, on=list(group))
        rows = rows.select(*keys, key, "sx", "sy", F.array_min(distances(step + 1)).alias("_weight"))
        weight = F.col("_weight")
    return chosen


def fit_best_start(
    points: DataFrame,
    group: Sequence[str],
    key: str,
    k: int,
    starts: int = 16,
    seed: int = 42,
    max_rounds: int = 20,
    tol: float = 1e-4,
) -> Settled:
    """Fits every group from several well-spread random starts and keeps its cheapest fit.

    All starts share the passes over the points. Returns the centres of the kept fits with
    ``rounds``, ``n_points`` (points nearest to the centre) and ``cost`` (their squared distances).
    """
    group, keys = list(group), [*group, "start"]
    init = spread_starts(points, group, key, k, starts, seed)
    centres = fit_kmeans(points, group, init.df, k, max_rounds, tol, model_keys=keys)
    near = assign(points.select(*group, "sx", "sy"), centres, group, k, model_keys=keys)
    sizes = settle(near.groupBy(*keys, "cluster_id").agg(F.count(F.lit(1)).alias("n_points"), F.sum("d2").alias("cost"))).df
    best = sizes.groupBy(*keys).agg(F.sum("cost").alias("total")).groupBy(*group).agg(F.min_by("start", F.struct("total", "start")).alias("start"))
    found = centres.df.join(best, keys).join(sizes, [*keys, "cluster_id"], "left").drop("start")
    return settle(found.fillna({"n_points": 0, "cost": 0.0}))


def fit_kmeans(
    points: DataFrame,
    group: Sequence[str],
    init: DataFrame,
    k: int,
    max_rounds: int = 20,
    tol: float = 1e-4,
    model_keys: Sequence[str] | None = None,
) -> Settled:
    """Lloyd rounds from given starting centres.

    ``points`` holds ``group`` columns and ``sx``, ``sy``; ``init`` holds ``model_keys``,
    ``cluster_id``, ``center_x`` and ``center_y``. ``model_keys`` defaults to ``group``; extra
    model keys (such as ``k``) fit several models per group in the same pass over the points.
    Returns the final centres with ``rounds``, the number of rounds each model ran.

    With few groups, each round is one Spark job over the points, and the k rows per model travel to
    the driver between rounds, as in MLlib's k-means. With more than ``GROUPS_PER_ROUND`` of them, small
    groups run all their rounds within a task, and only large ones take part in such jobs; their centres
    stay distributed when they are too many to broadcast.
    """
    group = list(group)
    model_keys = list(model_keys or group)
    pts = points.select(*group, "sx", "sy")
    start = settle(init.select(*model_keys, "cluster_id", "center_x", "center_y"))
    if start.small and start.df.select(*group).distinct().count() <= GROUPS_PER_ROUND:
        return _fit_on_driver(pts, group, start.df, k, max_rounds, tol, model_keys)
    return _fit_many_groups(pts, group, start, k, max_rounds, tol, model_keys)


class _RoundPlan:
    """Column expressions of one Lloyd round, built once and reused by every round.

    Building expressions costs a round trip to the JVM per node; a round only swaps the centres
    table, so the expressions are made once per fit. Points with a column ``w`` count that often.
    """

    def __init__(self, k: int, model_keys: list[str], weighted: bool = False):
        self.keys = [F.col(c) for c in model_keys]
        self.distances = distances(k).alias("_d")
        self.cid = nearest()[0].alias("cluster_id")
        self.values = ["sx", "sy", "w"] if weighted else ["sx", "sy"]
        x, y, n = (F.col("sx") * F.col("w"), F.col("sy") * F.col("w"), F.sum("w")) if weighted else ("sx", "sy", F.count(F.lit(1)))
        self.sums = [F.sum(x).alias("_sum_x"), F.sum(y).alias("_sum_y"), n.alias("_n")]
        self.group_keys = [*model_keys, "cluster_id"]

    def sums_for(self, pts: DataFrame, group: list[str], wide: DataFrame) -> DataFrame:
        """Per model and nearest centre: coordinate sums and point count (combined map-side)."""
        chosen = pts.join(wide, on=group).select(*self.keys, self.distances, *self.values).select(*self.keys, self.cid, *self.values)
        return chosen.groupBy(*self.group_keys).agg(*self.sums)


def _fit_on_driver(pts, group, init, k, max_rounds, tol, model_keys) -> Settled:
    """Lloyd rounds whose centres (at most the broadcast bound of rows) are kept on the driver.

    Each round broadcasts one wide row of centres per active model, runs one aggregation over
    the cached points and brings back the per-centre sums; models that have converged drop out
    of later rounds.
    """
    spark = pts.sparkSession
    key_fields = [f for f in init.schema.fields if f.name in model_keys]
    wide_schema = T.StructType(
        key_fields + [T.StructField(n, T.DoubleType(), True) for i in range(k) for n in (_cx(i), _cy(i))]
    )
    cent = init.toArrow().to_pandas()
    cent["rounds"] = 0
    cent["done"] = False
    plan = _RoundPlan(k, model_keys)
    for r in range(1, max_rounds + 1):
        active = cent[~cent["done"]]
        if active.empty:
            break
        wide = active.pivot_table(index=model_keys, columns="cluster_id", values=["center_x", "center_y"], aggfunc="first")
        wide_pdf = pd.DataFrame(index=wide.index).reset_index()
        for i in range(k):
            for name, src in ((_cx(i), "center_x"), (_cy(i), "center_y")):
                wide_pdf[name] = wide[(src, i)].to_numpy(dtype="float64") if (src, i) in wide.columns else np.nan
        table = pa.Table.from_pandas(wide_pdf[wide_schema.names], preserve_index=False)
        wide_df = local_table(spark, table, wide_schema)
        sums = plan.sums_for(pts, group, F.broadcast(wide_df)).toArrow().to_pandas()
        merged = active.drop(columns=["rounds", "done"]).merge(sums, on=[*model_keys, "cluster_id"], how="left")
        n = merged["_n"].fillna(0).to_numpy(dtype="float64")
        has = n > 0
        safe_n = np.where(has, n, 1.0)
        old_x = merged["center_x"].to_numpy(dtype="float64")
        old_y = merged["center_y"].to_numpy(dtype="float64")
        new_x = np.where(has, merged["_sum_x"].fillna(0).to_numpy(dtype="float64") / safe_n, old_x)
        new_y = np.where(has, merged["_sum_y"].fillna(0).to_numpy(dtype="float64") / safe_n, old_y)
        merged["center_x"] = new_x
        merged["center_y"] = new_y
        merged["_shift"] = np.sqrt((new_x - old_x) ** 2 + (new_y - old_y) ** 2)
        settled = merged.groupby(model_keys)["_shift"].transform("max").to_numpy() <= tol
        merged["done"] = settled | (r == max_rounds)
        merged["rounds"] = r
        cent = pd.concat([cent[cent["done"]], merged[cent.columns]], ignore_index=True)
    out_schema = T.StructType(
        key_fields
        + [
            T.StructField("cluster_id", T.IntegerType(), True),
            T.StructField("center_x", T.DoubleType(), True),
            T.StructField("center_y", T.DoubleType(), True),
            T.StructField("rounds", T.IntegerType(), True),
        ]
    )
    cent = cent.astype({"cluster_id": "int32", "rounds": "int32"})
    table = pa.Table.from_pandas(cent[out_schema.names], preserve_index=False)
    return Settled(local_table(spark, table, out_schema), True)


def _lloyd(model: np.ndarray, px: np.ndarray, py: np.ndarray, x: np.ndarray, y: np.ndarray, max_rounds: int, tol: float) -> np.ndarray:
    """Moves the centres ``x`` and ``y`` (a row per model, infinite where absent) in place; returns the rounds of each model.

    ``model`` tells for each point ``px, py`` which row it belongs to.
    """
    n, k = x.shape
    rounds, active = np.zeros(n, np.int32), np.ones(n, bool)
    for r in range(1, max_rounds + 1):
        near = model * k + ((px[:, None] - x[model]) ** 2 + (py[:, None] - y[model]) ** 2).argmin(axis=1)
        count, sum_x, sum_y = (np.bincount(near, weights, n * k).reshape(n, k) for weights in (None, px, py))
        has = count > 0
        new_x, new_y = sum_x[has] / count[has], sum_y[has] / count[has]
        shift = np.zeros((n, k))
        shift[has] = np.sqrt((new_x - x[has]) ** 2 + (new_y - y[has]) ** 2)
        x[has], y[has] = new_x, new_y
        rounds[active] = r
        active &= ~(shift.max(axis=1) <= tol)
        if not active.any():
            break
        left = active[model]
        model, px, py = model[left], px[left], py[left]
    return rounds


def _fit_in_tasks(pts: DataFrame, group: list[str], init: DataFrame, bundles: int, k: int, max_rounds: int, tol: float, model_keys: list[str]) -> DataFrame:
    """The final centres of groups small enough for one task; groups are dealt to ``bundles``, each fitted at once."""
    schema = init.withColumn("rounds", F.lit(0)).schema

    def fit(start: pa.Table, points: pa.Table) -> pa.Table:
        centres, members = start.drop_columns("_bundle").to_pandas(), points.select(group).to_pandas()
        px, py = points["sx"].to_numpy(), points["sy"].to_numpy()
        models = centres[model_keys].drop_duplicates()
        models["_turn"] = models.groupby(group).cumcount()
        out = []
        for _, turn in models.groupby("_turn"):  # one model of each group
            turn = turn.drop(columns="_turn").assign(_model=np.arange(len(turn)))
            found = centres.merge(turn, on=model_keys)
            at = found["_model"].to_numpy(), found["cluster_id"].to_numpy()
            x, y = np.full((2, len(turn), k), np.inf)
            x[at], y[at] = found["center_x"], found["center_y"]
            model = members.merge(turn[[*group, "_model"]], on=group, how="left")["_model"].to_numpy()
            own = ~np.isnan(model)
            rounds = _lloyd(model[own].astype(np.int64), px[own], py[own], x, y, max_rounds, tol)
            out.append(found.assign(center_x=x[at], center_y=y[at], rounds=rounds[at[0]]))
        fitted = pd.concat(out) if out else centres.assign(rounds=0)
        return pa.Table.from_pandas(fitted[schema.names], preserve_index=False)

    bundle = F.pmod(F.xxhash64(*group), F.lit(bundles)).alias("_bundle")
    starts, points = (rows.dropna(subset=group).select("*", bundle).groupBy("_bundle") for rows in (init, pts))
    return starts.cogroup(points).applyInArrow(fit, schema)


def _fit_many_groups(pts, group, init: Settled, k, max_rounds, tol, model_keys) -> Settled:
    """Fits small groups within a task each, which reads the points once, and large ones in rounds over all tasks."""
    sizes = settle(pts.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))).df
    large = settle(sizes.filter(F.col("n") > POINTS_PER_FIT).select(*group))
    total = sizes.filter(F.col("n") <= POINTS_PER_FIT).agg(F.sum("n")).first()[0] or 0
    (few, some), (many, rest) = ([join_model(rows, large, group, how) for rows in (pts, init.df)] for how in ("left_anti", "left_semi"))
    lineage_dir(pts.sparkSession)
    found = _fit_in_tasks(few, group, some, 1 + total // POINTS_PER_BUNDLE, k, max_rounds, tol, model_keys)
    if not large.df.isEmpty():
        start = settle(rest)
        fit = _fit_on_driver if start.small else _fit_distributed
        found = found.unionByName(fit(many, group, start.df, k, max_rounds, tol, model_keys).df)
    return settle(found) if init.small else Settled(found.checkpoint(eager=True), False)


def _laid_out(pts: DataFrame, group: list[str]) -> tuple[DataFrame, DataFrame]:
    """Points in the place where every round finds them, and the ``_slots`` of each group.

    Points at one position become a single row of weight ``w``; the positions of a group are dealt
    to as many slots as its size needs, so that no task holds a large group alone.
    """
    spots = pts.groupBy(*group, "sx", "sy").agg(F.count(F.lit(1)).alias("w"))
    sizes = spots.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / F.lit(SPOTS_PER_SLOT)).cast("int").alias("_slots"))
    sizes = settle(sizes)
    slot = F.pmod(F.xxhash64("sx", "sy"), F.col("_slots")).cast("int")
    spots = join_model(spots, sizes, group).withColumn("_slot", slot).drop("_slots")
    parts = int(pts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spots = spots.repartition(parts, *group, "_slot").persist(StorageLevel.MEMORY_AND_DISK)
    spots.count()
    return spots, sizes.df


def _fit_distributed(pts, group, init, k, max_rounds, tol, model_keys) -> Settled:
    """Lloyd rounds for centre tables too large to broadcast: state checkpointed every round.

    The points are laid out by group once; a round sends the centres to them and only sums back.
    """
    state = init.select(*model_keys, "cluster_id", "center_x", "center_y", F.lit(0).alias("rounds"), F.lit(False).alias("done"))
    lineage_dir(pts.sparkSession)
    state = state.checkpoint(eager=True)
    spots, slots = _laid_out(pts, group)
    plan = _RoundPlan(k, model_keys, weighted=True)
    for r in range(1, max_rounds + 1):
        active = state.filter(~F.col("done"))
        wide = widen(active, model_keys, k).join(slots, group).withColumn("_slot", F.explode(F.sequence(F.lit(0), F.col("_slots") - 1)))
        sums = plan.sums_for(spots, [*group, "_slot"], wide.drop("_slots").hint("shuffle_hash"))
        moved = active.join(sums, on=[*model_keys, "cluster_id"], how="left")
        new_x = F.coalesce(F.col("_sum_x") / F.col("_n"), F.col("center_x"))
        new_y = F.coalesce(F.col("_sum_y") / F.col("_n"), F.col("center_y"))
        moved = moved.select(
            *model_keys,
            "cluster_id",
            new_x.alias("center_x"),
            new_y.alias("center_y"),
            F.sqrt((new_x - F.col("center_x")) ** 2 + (new_y - F.col("center_y")) ** 2).alias("_shift"),
        )
        shifts = moved.groupBy(*model_keys).agg((F.max("_shift") <= F.lit(tol)).alias("_still"))
        moved = moved.join(shifts, on=model_keys).select(
            *model_keys,
            "cluster_id",
            "center_x",
            "center_y",
            F.lit(r).alias("rounds"),
            (F.col("_still") | F.lit(r == max_rounds)).alias("done"),
        )
        state = state.filter(F.col("done")).unionByName(moved).checkpoint(eager=True)
        if state.filter(~F.col("done")).limit(1).count() == 0:
            break
    spots.unpersist()
    return Settled(state.drop("done"), False)


def assign(points: DataFrame, centres: Settled, group: Sequence[str], k: int, model_keys: Sequence[str] | None = None) -> DataFrame:
    """Nearest final centre of every point: adds ``cluster_id`` and ``d2`` (squared distance)."""
    model_keys = list(model_keys or group)
    wide = widen(centres.df, model_keys, k)
    wide = F.broadcast(wide) if centres.small else wide
    near = points.join(wide, on=list(group)).withColumn("_d", distances(k))
    cid, d2 = nearest()
    near = near.withColumns({"cluster_id": cid, "d2": d2})
    own = {f"center_{axis}": F.array(*[name(i) for i in range(k)])[F.col("cluster_id")] for axis, name in (("x", _cx), ("y", _cy))}
    return near.withColumns(own).drop("_d", *[name(i) for i in range(k) for name in (_cx, _cy)])
