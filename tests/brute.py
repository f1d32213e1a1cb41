"""Straightforward single-machine versions of the detection rules, used only to check the jobs.

They follow the rules one point at a time with pandas and NumPy: slow, but easy to read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def usable(v: pd.Series) -> pd.Series:
    return v.notna() & np.isfinite(v.astype("float64").fillna(0.0))


def current_points(raw: pd.DataFrame) -> pd.DataFrame:
    """Latest version per point: received_at, then x, then y (null lowest, NaN highest)."""

    df = raw.copy()
    # tiers: null lowest, then numbers, then NaN highest
    df["_tx"] = np.select([df["x"].isna(), np.isnan(df["x"].astype("float64"))], [0, 2], 1)
    df["_ty"] = np.select([df["y"].isna(), np.isnan(df["y"].astype("float64"))], [0, 2], 1)
    df["_vx"] = df["x"].astype("float64").fillna(0.0)
    df["_vy"] = df["y"].astype("float64").fillna(0.0)
    df = df.sort_values(["point_id", "received_at", "_tx", "_vx", "_ty", "_vy"], ascending=[True, False, False, False, False, False])
    n_rows = df.groupby("point_id").size().rename("n_rows")
    first = df.drop_duplicates("point_id", keep="first").set_index("point_id")
    first = first.join(n_rows)
    return first.reset_index()[["point_id", "set_id", "x", "y", "observed_at", "received_at", "source", "n_rows"]]


def prepare(points: pd.DataFrame, group: str = "set_id") -> pd.DataFrame:
    """Whole-row mean imputation and standardization per group (sample deviation)."""
    out = []
    for g, p in points.groupby(group, sort=False):
        ux, uy = usable(p["x"]), usable(p["y"])
        if not ux.any() or not uy.any():
            continue
        mx, my = p.loc[ux, "x"].mean(), p.loc[uy, "y"].mean()
        complete = ux & uy
        q = p.copy()
        q["x"] = np.where(complete, p["x"], mx)
        q["y"] = np.where(complete, p["y"], my)
        q["was_imputed"] = ~complete
        for c, s in (("x", "sx"), ("y", "sy")):
            v = q[c].astype("float64")
            sd = v.std(ddof=1) if len(v) > 1 else np.nan
            q[s] = 0.0 if (np.isnan(sd) or sd == 0) else (v - v.mean()) / sd
        out.append(q)
    return pd.concat(out, ignore_index=True) if out else points.iloc[0:0]


def kmeans_fixed(xy: np.ndarray, k: int = 5, max_rounds: int = 20, tol: float = 1e-4, start: np.ndarray | None = None):
    """Lloyd rounds from the first k rows (rows must be ordered by key)."""
    centres = (xy[:k] if start is None else start).copy()
    rounds = 0
    for r in range(1, max_rounds + 1):
        d2 = ((xy[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        cid = d2.argmin(axis=1)
        new = centres.copy()
        for i in range(len(centres)):
            m = cid == i
            if m.any():
                new[i] = xy[m].mean(axis=0)
        shift = np.sqrt(((new - centres) ** 2).sum(axis=1)).max()
        centres = new
        rounds = r
        if shift <= tol:
            break
    d2 = ((xy[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return centres, d2.argmin(axis=1), np.sqrt(d2.min(axis=1)), rounds


def flag(dist: np.ndarray, cid: np.ndarray, n_sigma: float = 2.0):
    thr = np.full(len(dist), np.nan)
    for c in np.unique(cid):
        m = cid == c
        thr[m] = dist[m].mean() + n_sigma * dist[m].std(ddof=0)
    return thr, dist > thr


def detect_euclidean(std: pd.DataFrame, group: str = "set_id", key: str = "point_id") -> pd.DataFrame:
    out = []
    for g, p in std.groupby(group, sort=False):
        p = p.sort_values(key)
        xy = p[["sx", "sy"]].to_numpy(dtype="float64")
        _, cid, dist, _ = kmeans_fixed(xy)
        thr, flg = flag(dist, cid)
        q = p.copy()
        q["cluster_id"], q["distance"], q["threshold"], q["is_outlier"] = cid, dist, thr, flg
        out.append(q)
    return pd.concat(out, ignore_index=True)


def pinv2(s: np.ndarray) -> np.ndarray:
    return np.linalg.pinv(s, rcond=1e-10, hermitian=True)


def detect_mahalanobis(std: pd.DataFrame, group: str = "set_id", key: str = "point_id") -> pd.DataFrame:
    out = []
    for g, p in std.groupby(group, sort=False):
        p = p.sort_values(key)
        xy = p[["sx", "sy"]].to_numpy(dtype="float64")
        centres, cid, _, _ = kmeans_fixed(xy)
        dist = np.zeros(len(xy))
        for c in np.unique(cid):
            m = cid == c
            s = np.cov(xy[m].T, ddof=1) if m.sum() > 1 else np.zeros((2, 2))
            pinv = pinv2(s)
            d = xy[m] - centres[c]
            dist[m] = np.sqrt(np.maximum(0.0, np.einsum("ij,jk,ik->i", d, pinv, d)))
        thr, flg = flag(dist, cid)
        q = p.copy()
        q["cluster_id"], q["distance"], q["threshold"], q["is_outlier"] = cid, dist, thr, flg
        out.append(q)
    return pd.concat(out, ignore_index=True)


def neighbor_counts(std: pd.DataFrame, radius: float, group: str = "set_id") -> pd.Series:
    """Other points of the same group within radius (inclusive), by brute force."""
    counts = pd.Series(0, index=std.index, dtype="int64")
    for g, p in std.groupby(group, sort=False):
        xy = p[["sx", "sy"]].to_numpy(dtype="float64")
        d2 = ((xy[:, None, :] - xy[None, :, :]) ** 2).sum(axis=2)
        counts.loc[p.index] = (d2 <= radius * radius).sum(axis=1) - 1
    return counts


class EuclideanModel:
    """Column means, scaler, centres and thresholds of one set, applied to single points."""

    def __init__(self, mean, center, spread, centres, thresholds):
        self.mean, self.center, self.spread, self.centres, self.thresholds = mean, center, spread, centres, thresholds

    def scaled(self, point):
        known = (self.spread > 0) & ~np.isnan(self.spread)
        return np.where(known, (np.asarray(point, float) - self.center) / np.where(known, self.spread, 1.0), 0.0)

    def is_outlier(self, x, y) -> bool:
        point = (x, y) if usable(pd.Series([x, y])).all() else self.mean
        distance = np.sqrt(((self.centres - self.scaled(point)) ** 2).sum(axis=1))
        nearest = int(distance.argmin())
        return bool(distance[nearest] > self.thresholds[nearest])


def euclidean_model(points: pd.DataFrame, start=None) -> EuclideanModel:
    """Fits one set; ``start`` maps its scaler to the first centres (default: the smallest ids)."""
    p = points.sort_values("point_id")
    mean = np.array([p.loc[usable(p[c]), c].mean() for c in ("x", "y")])
    std = prepare(p.assign(set_id=0)).sort_values("point_id")
    center, spread = std[["x", "y"]].mean().to_numpy(), std[["x", "y"]].std(ddof=1).to_numpy()
    for i, c in enumerate(("x", "y")):
        if std[c].nunique() == 1:
            center[i], spread[i] = std[c].iloc[0], 0.0
    model = EuclideanModel(mean, center, spread, None, None)
    xy = np.array([model.scaled(v) for v in std[["x", "y"]].to_numpy()])
    model.start = None if start is None else np.array([model.scaled(c) for c in start])
    model.centres, cid, dist, _ = kmeans_fixed(xy, start=model.start)
    model.sizes = [int((cid == i).sum()) for i in range(len(model.centres))]
    model.thresholds = [dist[cid == i].mean() + 2 * dist[cid == i].std() if n else np.nan for i, n in enumerate(model.sizes)]
    return model


def monthly_models(points: pd.DataFrame) -> pd.DataFrame:
    """Each set's chain of monthly fits; ``points`` holds latest versions with their ``month``."""
    rows = []
    for set_id, p in points.groupby("set_id"):
        last = None
        for month, q in p.groupby("month"):
            if not usable(q.x).any() or not usable(q.y).any():
                continue
            m = euclidean_model(q, last)
            spread = np.nan_to_num(m.spread)
            last = m.centres * spread + m.center
            for i, c in enumerate(last):
                moved = np.nan if m.start is None else np.sqrt(((m.centres[i] - m.start[i]) ** 2).sum())
                rows.append((set_id, month, i, m.sizes[i], c[0], c[1], m.thresholds[i], moved, spread.max()))
    return pd.DataFrame(rows, columns=["set_id", "month", "cluster_id", "n_points", "center_x", "center_y", "threshold", "moved", "spread"])


def correction_effect(raw: pd.DataFrame, last: pd.DataFrame, models: dict) -> dict:
    """Per set: counts of corrected points by their first and last verdict."""
    counts: dict = {}

    def order(v):
        return (0, 0.0) if v is None or v is pd.NA else (2, 0.0) if np.isnan(v) else (1, v + 0.0)

    for point_id, p in raw.groupby("point_id"):
        if point_id not in last.index:
            continue
        versions = sorted((r.received_at, order(r.x), order(r.y), r.set_id, r.x, r.y) for r in p.itertuples())
        if len({v[1:3] for v in versions}) < 2:
            continue
        set_id, x, y = versions[0][3:]
        first = set_id in models and models[set_id].is_outlier(x, y)
        now = bool(last.is_outlier[point_id])
        row = counts.setdefault(int(last.set_id[point_id]), dict.fromkeys(["n_corrected", "n_first_outliers", "n_last_outliers", "n_cleared", "n_raised"], 0))
        for name, hit in zip(row, (True, first, now, first and not now, now and not first)):
            row[name] += hit
    return dict(sorted(counts.items()))


def plant_outliers(prepared: pd.DataFrame) -> pd.DataFrame:
    """Moves every complete point with an id divisible by 100 away from the middle of its set."""
    out = []
    for _, p in prepared.groupby("set_id"):
        q = p.copy()
        q["planted"] = ~q.was_imputed & (q.point_id % 100 == 0)
        j = q.point_id // 100
        for c, turn in (("x", np.cos), ("y", np.sin)):
            spread = p[c].std(ddof=1) if p[c].nunique() > 1 else 0.0
            if spread > 0:
                q[c] = np.where(q.planted, p[c].mean() + (3 + j % 1000 / 250) * spread * turn(np.radians(j % 360)), p[c])
        out.append(q)
    return pd.concat(out, ignore_index=True)
