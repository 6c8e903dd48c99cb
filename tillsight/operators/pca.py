"""Standardisation and principal components of the model features.

The only data-sized work is one aggregate (means, standard deviations and the
pairwise correlations of the p features); the p x p eigen-decomposition runs on
the driver, and the scores are a shuffle-free projection with literal weights.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstantFeatureError(ValueError):
    """A feature has zero variance and cannot be standardised."""


@dataclass(frozen=True)
class Standardizer:
    features: tuple
    center: tuple
    scale: tuple

    def z(self, col: str):
        i = self.features.index(col)
        return (F.col(col).cast("double") - F.lit(self.center[i])) / F.lit(self.scale[i])


@dataclass(frozen=True)
class PcaModel:
    features: tuple
    center: tuple
    scale: tuple
    eigenvalues: tuple
    rotation: tuple          # rotation[j] = unit loading vector of component j + 1
    n_keep: int

    def standardizer(self) -> Standardizer:
        return Standardizer(self.features, self.center, self.scale)

    def score_columns(self, n: int | None = None, prefix: str = "PC") -> list:
        """Literal projections z . v_j for the first ``n`` (default: kept) components."""
        st = self.standardizer()
        n = self.n_keep if n is None else n
        out = []
        for j in range(n):
            expr = None
            for i, f in enumerate(self.features):
                term = st.z(f) * F.lit(float(self.rotation[j][i]))
                expr = term if expr is None else expr + term
            out.append(expr.alias(f"{prefix}{j + 1}"))
        return out


def fit_standardizer(df: DataFrame, features: Sequence[str]) -> Standardizer:
    """Means and sample standard deviations in one aggregate; fails on a constant feature."""
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"), F.stddev_samp(F.col(f).cast("double")).alias(f"s_{f}")]
    row = df.agg(*aggs).first()
    center = tuple(float(row[f"m_{f}"]) for f in features)
    scale = []
    for f in features:
        s = row[f"s_{f}"]
        if s is None or not np.isfinite(s) or s == 0:
            raise ConstantFeatureError(f"feature {f} is constant; it cannot be standardised")
        scale.append(float(s))
    return Standardizer(tuple(features), center, tuple(scale))


def standardize(df: DataFrame, st: Standardizer, id_col: str = "CustomerID") -> DataFrame:
    return df.select(F.col(id_col), *[st.z(f).alias(f) for f in st.features])


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Sample correlation matrix from one distributed aggregate of pairwise ``corr``."""
    p = len(features)
    pairs = [(i, j) for i in range(p) for j in range(i + 1, p)]
    row = df.agg(*[F.corr(F.col(features[i]).cast("double"), F.col(features[j]).cast("double")).alias(f"c{i}_{j}")
                   for i, j in pairs]).first()
    m = np.eye(p)
    for i, j in pairs:
        m[i, j] = m[j, i] = float(row[f"c{i}_{j}"])
    return m


def orient(vectors: np.ndarray) -> np.ndarray:
    """Make each column's entry of largest absolute value positive (first one on a tie)."""
    out = vectors.copy()
    for j in range(out.shape[1]):
        col = out[:, j]
        i = int(np.argmax(np.abs(col)))
        if col[i] < 0:
            out[:, j] = -col
    return out


def keep_count(eigenvalues: Sequence[float], n_components: int, target: float) -> int:
    """max(n_components, smallest k whose cumulative variance share reaches ``target``)."""
    ev = np.asarray(eigenvalues, dtype=float)
    cum = np.cumsum(ev) / ev.sum()
    reach = int(np.argmax(cum >= target - 1e-12)) + 1 if np.any(cum >= target - 1e-12) else len(ev)
    return int(min(len(ev), max(n_components, reach)))


def fit_pca(df: DataFrame, features: Sequence[str], n_components: int = 3, target: float = 0.80) -> PcaModel:
    st = fit_standardizer(df, features)
    corr = correlation_matrix(df, features)
    values, vectors = np.linalg.eigh(corr)
    order = np.argsort(values)[::-1]
    values = values[order]
    vectors = orient(vectors[:, order])
    k = keep_count(values, n_components, target)
    rotation = tuple(tuple(float(x) for x in vectors[:, j]) for j in range(len(features)))
    return PcaModel(tuple(features), st.center, st.scale, tuple(float(v) for v in values), rotation, k)


def loadings_frame(spark, model: PcaModel) -> DataFrame:
    rows = [(f, j + 1, model.rotation[j][i]) for j in range(len(model.features)) for i, f in enumerate(model.features)]
    return spark.createDataFrame(rows, "feature string, pc int, loading double")


def variance_frame(spark, model: PcaModel) -> DataFrame:
    ev = np.asarray(model.eigenvalues)
    pve = ev / ev.sum()
    cum = np.cumsum(pve)
    rows = [(j + 1, float(ev[j]), float(np.sqrt(max(ev[j], 0.0))), float(pve[j]), float(cum[j]),
             bool(ev[j] > 1), bool(j + 1 <= model.n_keep)) for j in range(len(ev))]
    return spark.createDataFrame(rows, "pc int, eigenvalue double, sdev double, pve double, cumulative double, "
                                       "kaiser boolean, kept boolean")


SCORE_ATTRIBUTES = ("GrossMonetary", "NetMonetary", "Frequency", "Recency", "Country", "ReturnRate",
                    "ReturnValueRate", "SinglePurchase")


def scores(features: DataFrame, model: PcaModel, attributes: Sequence[str] = SCORE_ATTRIBUTES,
           id_col: str = "CustomerID") -> DataFrame:
    """Kept PC scores keyed by id, with attributes copied from the same row (no join)."""
    cols = [F.col(id_col), *model.score_columns(), *[F.col(a) for a in attributes]]
    out = features.select(*cols)
    if "NetMonetary" in attributes:
        out = out.withColumn("net_color", F.log10(F.greatest(F.col("NetMonetary"), F.lit(1.0)) + 1))
    return out


def biplot_vectors(score_df: DataFrame, model: PcaModel) -> DataFrame:
    row = score_df.agg(F.max(F.abs("PC1")).alias("m1"), F.max(F.abs("PC2")).alias("m2")).first()
    l1 = np.array([model.rotation[0][i] for i in range(len(model.features))])
    l2 = np.array([model.rotation[1][i] for i in range(len(model.features))])
    scale = 0.7 * min(row["m1"] / np.max(np.abs(l1)), row["m2"] / np.max(np.abs(l2)))
    rows = [(f, float(l1[i] * scale), float(l2[i] * scale), float(1.08 * l1[i] * scale), float(1.08 * l2[i] * scale),
             float(scale)) for i, f in enumerate(model.features)]
    return score_df.sparkSession.createDataFrame(
        rows, "feature string, x_end double, y_end double, label_x double, label_y double, arrow_scale double")
