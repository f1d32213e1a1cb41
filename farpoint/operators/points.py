"""Point preparation: latest versions, column means, whole-row imputation and standardization.

The detectors all measure distance in standardized units. Preparing a table of points takes one
shuffle by point key (to keep each point's latest version) and one aggregation per group whose
partial results are combined map-side, so a group holding a third of all rows costs no more than
any other. Every per-group model is a small table that is joined back, never a driver loop.

Groups are sets (``set_id``) for the point log and files (``file_id``) for uploaded files; the
point key is ``point_id`` or ``line_no``. Functions take the column names so both share the code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.functions.values import scaled, usable
from farpoint.operators.models import Settled, join_model, settle

CURRENT_COLUMNS = ["point_id", "set_id", "x", "y", "observed_at", "received_at", "source"]


VERSION_ORDER = ["received_at", "x", "y", "set_id", "observed_at", "source"]


def version_key() -> Column:
    """Comparable key of a point version: the later-preferred version has the greater key.

    Struct comparison orders field by field with null lowest and NaN highest, the same order the
    latest-version window uses.
    """
    return F.struct(*[F.col(c) for c in VERSION_ORDER])


def current_points(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Latest version of each point in the ingested log.

    The kept row has the greatest ``received_at``; ties go to the greatest ``x`` and then ``y``,
    where null sorts lowest and NaN highest. Values are kept unchanged. ``n_rows`` counts every raw
    row of the point, verbatim copies included. ``keep`` names extra columns carried along.

    One hash exchange on ``point_id`` followed by a sorted window: the rows of one point meet in
    one task, and a point only has a handful of versions.
    """
    order = [F.col(c).desc_nulls_last() for c in VERSION_ORDER]
    by_point = Window.partitionBy("point_id").orderBy(*order)
    whole = by_point.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        raw.select(*CURRENT_COLUMNS, *(keep or []))
        .withColumn("_rank", F.row_number().over(by_point))
        .withColumn("n_rows", F.count(F.lit(1)).over(whole))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def versions(raw: DataFrame) -> DataFrame:
    """Every version of each point with the period in which it was current.

    Of rows received at the same instant the one with the greatest x counts, then the greatest y, set
    and time of measurement (null lowest, NaN highest). A counting row that repeats the one before it
    starts no version; two nulls, two NaN and the two zeros are equal. ``valid_to`` is null for the last
    version. The only exchange is that by ``point_id``, and a point only has a handful of rows.
    """
    values = ["set_id", "x", "y", "observed_at"]
    arrival = Window.partitionBy("point_id").orderBy("received_at")
    every = Window.partitionBy("point_id").orderBy("received_at", "x", "y", "set_id", "observed_at")
    following = F.lead(F.struct("received_at")).over(every)
    counting = raw.select("point_id", *values, "received_at", following.alias("_next")).filter(
        F.col("_next").isNull() | ~F.col("_next.received_at").eqNullSafe(F.col("received_at"))
    )
    before = F.lag(F.struct(*values)).over(arrival)
    same = [F.col(f"_before.{c}").eqNullSafe(F.col(c)) for c in values]
    repeats = F.col("_before").isNotNull() & same[0] & same[1] & same[2] & same[3]
    return counting.withColumn("_before", before).filter(~repeats).select(
        "point_id",
        F.row_number().over(arrival).alias("version"),
        *values,
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(arrival).alias("valid_to"),
    )


def versions_at(history: DataFrame, instant: Column) -> DataFrame:
    """The points as they were known at an instant, from a table of ``versions``."""
    ended = F.coalesce(F.col("valid_to") <= instant, F.lit(False))
    return history.filter((F.col("valid_from") <= instant) & ~ended)


def with_first_versions(raw: DataFrame) -> DataFrame:
    """The log with each point's ``first`` version (set_id, x, y) and whether it was ``corrected``.

    The first version has the least ``received_at``, ties going to the least ``x`` and then ``y``. A
    point was corrected when its rows hold different coordinates; two nulls, two NaN and the two zeros
    are equal. The latest versions taken from the result need no further exchange.
    """
    by_point = Window.partitionBy("point_id")
    pair = F.struct("x", "y")
    first = F.min(F.struct("received_at", "x", "y", "set_id")).over(by_point)
    corrected = ~F.min(pair).over(by_point).eqNullSafe(F.max(pair).over(by_point))
    return raw.withColumns({"first": first, "corrected": corrected})


def group_value_stats(points: DataFrame, group: str = "set_id") -> DataFrame:
    """One aggregation pass that feeds both the column means and the scaler.

    Per group: the point count, the count and mean of usable values of each coordinate, and the
    count, mean and sample variance of each coordinate over complete points (both usable).
    """
    ux, uy = usable("x"), usable("y")
    both = ux & uy
    return points.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(ux).alias("n_usable_x"),
        F.count_if(uy).alias("n_usable_y"),
        F.count_if(both).alias("n_complete"),
        F.avg(F.when(ux, F.col("x"))).alias("mean_x"),
        F.avg(F.when(uy, F.col("y"))).alias("mean_y"),
        F.avg(F.when(both, F.col("x"))).alias("cmean_x"),
        F.var_samp(F.when(both, F.col("x"))).alias("cvar_x"),
        F.avg(F.when(both, F.col("y"))).alias("cmean_y"),
        F.var_samp(F.when(both, F.col("y"))).alias("cvar_y"),
        *[agg(F.when(ok, F.col(c))).alias(f"{name}_{c}") for c, ok in (("x", ux), ("y", uy)) for name, agg in (("min", F.min), ("max", F.max))],
    )


def column_means_from_stats(stats: DataFrame, group: str = "set_id") -> DataFrame:
    return stats.select(
        group,
        "n_points",
        "n_usable_x",
        "n_usable_y",
        (F.col("n_points") - F.col("n_complete")).alias("n_imputed"),
        "mean_x",
        "mean_y",
    )


def _pooled(axis: str) -> tuple:
    """Mean and sample deviation after every incomplete point is replaced by the mean point.

    The imputed coordinate is the complete points' values plus ``n_imputed`` copies of the column
    mean. Pooling the complete points' (count, mean, M2) with that constant block is exact and as
    stable as Spark's own partial-aggregate merge. An axis whose usable values are all equal is
    centred on that value with spread 0, whatever rounding makes of its mean.
    """
    cmean, cvar = f"cmean_{axis}", f"cvar_{axis}"
    n = F.col("n_points").cast("double")
    n_c = F.col("n_complete").cast("double")
    n_i = n - n_c
    fill = F.col(f"mean_{axis}")
    delta = fill - F.col(cmean)
    center = F.when(F.col("n_complete") == 0, fill).otherwise(F.col(cmean) + delta * n_i / n)
    m2_c = F.coalesce(F.col(cvar) * (n_c - F.lit(1.0)), F.lit(0.0))
    m2 = F.when(F.col("n_complete") == 0, F.lit(0.0)).otherwise(m2_c + delta * delta * n_c * n_i / n)
    constant = F.col(f"min_{axis}") == F.col(f"max_{axis}")
    center = F.when(constant, F.col(f"min_{axis}")).otherwise(center)
    m2 = F.when(constant, F.lit(0.0)).otherwise(F.greatest(m2, F.lit(0.0)))
    spread = F.when(F.col("n_points") > 1, F.sqrt(m2 / (n - F.lit(1.0))))
    return center, spread


def scaler_from_stats(stats: DataFrame, group: str = "set_id") -> DataFrame:
    """Per group: mean and sample deviation of each imputed coordinate (groups with both means)."""
    cx, sx = _pooled("x")
    cy, sy = _pooled("y")
    return stats.filter(F.col("mean_x").isNotNull() & F.col("mean_y").isNotNull()).select(
        group,
        "n_points",
        cx.alias("center_x"),
        sx.alias("spread_x"),
        cy.alias("center_y"),
        sy.alias("spread_y"),
    )


@dataclass
class PreparedModel:
    """What preparing a group's points learned: fill values and scaler, one row per group."""

    stats: DataFrame
    model: Settled
    group: str


def fit_preparation(points: DataFrame, group: str = "set_id") -> PreparedModel:
    """Fit fill values and scaler for every group that has a usable x and a usable y."""
    stats = group_value_stats(points, group)
    scaler = scaler_from_stats(stats, group)
    model = stats.join(scaler.drop("n_points"), group).select(
        group, "mean_x", "mean_y", "center_x", "spread_x", "center_y", "spread_y"
    )
    return PreparedModel(stats=stats, model=settle(model), group=group)


def impute_and_scale(points: DataFrame, prepared: PreparedModel) -> DataFrame:
    """Replace incomplete points whole by the mean point, then standardize both axes.

    Adds ``was_imputed``, ``sx`` and ``sy``; ``x`` and ``y`` become the imputed values. Groups
    without a model (no usable x or no usable y) drop out, as they cannot be filled.
    """
    complete = usable("x") & usable("y")
    joined = join_model(points, prepared.model, prepared.group)
    x = F.when(complete, F.col("x")).otherwise(F.col("mean_x"))
    y = F.when(complete, F.col("y")).otherwise(F.col("mean_y"))
    others = [c for c in points.columns if c not in ("x", "y")]
    return joined.select(
        *others,
        x.alias("x"),
        y.alias("y"),
        (~complete).alias("was_imputed"),
        scaled(x, F.col("center_x"), F.col("spread_x")).alias("sx"),
        scaled(y, F.col("center_y"), F.col("spread_y")).alias("sy"),
    )


def complete_only(points: DataFrame) -> DataFrame:
    """Drop points whose x or y is null, NaN or infinite (the alternative to imputation)."""
    return points.filter(usable("x") & usable("y"))
