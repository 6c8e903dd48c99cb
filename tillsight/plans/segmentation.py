"""Jobs of the segmentation: standardise, PCA, k-means, labels and segment profiles.

Model-sized results (means, loadings, centroids) are kept per workspace; the
PC scores, partition, assignments and labelled features are stage tables.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import explore as ex
from tillsight.operators import hierarchy as hc
from tillsight.operators import kmeans as km
from tillsight.operators import pca as pc
from tillsight.operators import quality, segments as sg
from tillsight.operators.features import modelling_matrix
from tillsight.operators.ordering import exact_quantiles
from tillsight.plans.data import checked_matrix
from tillsight.plans.workspace import Workspace


# ---- shared model stages ------------------------------------------------------

def matrix(ws: Workspace) -> DataFrame:
    return ws.stage("modelling_matrix", lambda: checked_matrix(ws.features(), ws.params.monetary_source,
                                                               ws.params.feature_cols))


def pca_model(ws: Workspace) -> pc.PcaModel:
    p = ws.params
    return ws.value("pca_model", lambda: pc.fit_pca(matrix(ws), p.feature_cols, p.n_components, p.variance_target))


def pc_columns(ws: Workspace) -> list[str]:
    return [f"PC{j + 1}" for j in range(pca_model(ws).n_keep)]


def scores(ws: Workspace) -> DataFrame:
    model = pca_model(ws)
    return ws.stage("pc_scores", lambda: pc.scores(modelling_matrix(
        ws.features(), ws.params.feature_cols, ws.params.monetary_source, pc.SCORE_ATTRIBUTES), model))


def points(ws: Workspace, scaled: bool = False) -> DataFrame:
    """PC scores as k-means points (id, dataset 0, PC columns), optionally unit-variance."""
    cols = pc_columns(ws)
    s = scores(ws).select(F.col("CustomerID").alias("id"), F.lit(0).alias("dataset"), *cols)
    if scaled:
        row = s.agg(*[F.stddev_samp(c).alias(c) for c in cols], *[F.avg(c).alias(f"m_{c}") for c in cols]).first()
        s = s.select("id", "dataset", *[((F.col(c) - F.lit(row[f"m_{c}"])) / F.lit(row[c])).alias(c) for c in cols])
    return s


@dataclass(frozen=True)
class Fit:
    """K-means on the PC scores, ``starts`` runs for each k and resample (-1: all customers)."""
    ks: tuple[int, ...]
    scaled: bool = False
    resamples: tuple[int, ...] = (-1,)


def best_fits(ws: Workspace, *fits: Fit) -> dict[Fit, dict[tuple[int, int], km.RunResult]]:
    """Best run of each fit by resample and k.

    Fits that are still missing advance together, so that they share their passes over the customers.
    """
    p = ws.params

    def run(missing: list[Fit]) -> dict:
        pts = reduce(DataFrame.unionByName, [points(ws, scaled).withColumn("dataset", F.lit(int(scaled)))
                                             for scaled in sorted({fit.scaled for fit in missing})])
        runs = [(fit, r) for fit in missing for r in km.make_runs(fit.ks, p.starts, [int(fit.scaled)], fit.resamples)]
        runs = {i: (fit, replace(r, run_id=i)) for i, (fit, r) in enumerate(runs)}
        done = km.lloyd(pts, pc_columns(ws), [r for _, r in runs.values()], seed=p.seed, max_iter=p.max_iter)
        return {fit: {(b, k): best for (_, b, k), best in km.best_runs({i: r for i, r in done.items() if runs[i][0] == fit}).items()}
                for fit in missing}
    return ws.values(fits, run)


def kmeans_best(ws: Workspace, ks, scaled: bool = False) -> dict:
    """Best of ``starts`` runs per k on the PC scores: {k: RunResult}."""
    fit = Fit(tuple(ks), scaled)
    return {k: best for (_, k), best in best_fits(ws, fit)[fit].items()}


def segmentation_fit(ws: Workspace) -> dict:
    """The configured k and the k = 2 companion, fitted together."""
    return kmeans_best(ws, segmentation_ks(ws))


def segmentation_ks(ws: Workspace) -> list[int]:
    return sorted({ws.params.k, 2})


def partition(ws: Workspace) -> DataFrame:
    """(CustomerID, raw_cluster, dist2) of the configured k."""
    best = segmentation_fit(ws)[ws.params.k]
    cols = pc_columns(ws)

    def build():
        pts = scores(ws).select("CustomerID", *cols)
        return km.assign(pts, best.centroids, cols).select("CustomerID", "raw_cluster", "dist2")
    return ws.stage("kmeans_partition", build)


def hierarchy_labels(ws: Workspace) -> DataFrame:
    """Ward, complete and average labels (1..k) of every customer in PC space."""
    def build():
        labels = hc.cluster_points(points(ws), pc_columns(ws), ws.params.k)
        return labels.select(F.col("id").alias("CustomerID"), "ward", "complete", "average")
    return ws.stage("hierarchical_segments", build)


def final_partition(ws: Workspace) -> DataFrame:
    """(CustomerID, raw_cluster) that the segment letters stand for: k-means, or Ward linkage (``hclust``)."""
    source = ws.params.label_source
    if source not in ("kmeans", "hclust"):
        raise ValueError(f"label_source is kmeans or hclust, not {source!r}")
    if source == "hclust":
        return hierarchy_labels(ws).select("CustomerID", F.col("ward").alias("raw_cluster"))
    return partition(ws).select("CustomerID", "raw_cluster")


def final_centroids(ws: Workspace) -> list[list[float]]:
    """The centre of each cluster of the final partition in PC space, by raw cluster number."""
    if ws.params.label_source == "kmeans":
        return [[float(x) for x in c] for c in segmentation_fit(ws)[ws.params.k].centroids]
    cols = pc_columns(ws)
    table = sg.centroids_table(scores(ws), final_partition(ws), cols, "raw_cluster")
    return [[float(r[c]) for c in cols] for r in table.orderBy("raw_cluster").collect()]   # k rows


def label_map(ws: Workspace) -> DataFrame:
    return ws.stage("segment_label_map", lambda: sg.label_map(final_partition(ws), ws.features()))


def assignments(ws: Workspace) -> DataFrame:
    p = ws.params
    df = ws.stage("cluster_assignments", lambda: sg.assignments(final_partition(ws), label_map(ws), p.k, p.label_source))
    ws.value("assignments_checked", lambda: quality.raise_on_violations(
        quality.validate_segment_outputs(scores(ws), df, ws.features(), p.k), "segment outputs"))
    return df


def _with_letters(ws: Workspace, name: str, df: DataFrame) -> DataFrame:
    """A stage with segment letters; rows are counted once it is written, so the join runs once."""
    return ws.value(f"checked_{name}", lambda: sg.check_attached(ws.stage(name, lambda: sg.attach(df, assignments(ws))), df))


def labelled(ws: Workspace) -> DataFrame:
    return _with_letters(ws, "labelled_features", ws.features())


def segment_sales(ws: Workspace) -> DataFrame:
    return _with_letters(ws, "segment_sales_lines", ws.sales())


# ---- jobs ---------------------------------------------------------------------

def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven model features as z-scores (sample sd); fails on a constant feature."""
    ws = Workspace.of(spark, data_dir)
    m = matrix(ws)
    return pc.standardize(m, pc.fit_standardizer(m, ws.params.feature_cols))


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit eigenvectors of the feature correlation matrix, largest entry positive."""
    return pc.loadings_frame(spark, pca_model(Workspace.of(spark, data_dir)))


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalue, variance shares, Kaiser flag and the kept components."""
    return pc.variance_frame(spark, pca_model(Workspace.of(spark, data_dir)))


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept PC scores per customer with profile attributes (a stage table)."""
    return scores(Workspace.of(spark, data_dir))


def biplot_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """PC1/PC2 arrows of the features scaled to the spread of the scores."""
    ws = Workspace.of(spark, data_dir)
    return pc.biplot_vectors(scores(ws), pca_model(ws))


def pc1_extremes(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The customers with the highest PC1 score."""
    s = scores(Workspace.of(spark, data_dir))
    top = s.orderBy(F.col("PC1").desc(), F.col("CustomerID").asc()).limit(n)
    # n rows: numbering them in one task is free
    from pyspark.sql import Window
    w = Window.orderBy(F.col("PC1").desc(), F.col("CustomerID").asc())
    return top.select(F.row_number().over(w).cast("int").alias("pc1_rank"), "CustomerID", "PC1", "PC2",
                      "GrossMonetary", "NetMonetary", "Frequency", "Recency", "Country")


def pc1_histogram(spark: SparkSession, data_dir: str, bins: int = 60) -> DataFrame:
    """Equal-width histogram of PC1 over all customers."""
    h = ex.histograms(scores(Workspace.of(spark, data_dir)), ["PC1"], bins)
    return h.drop("feature")


def pc1_tail_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated upper quantiles of PC1."""
    s = scores(Workspace.of(spark, data_dir))
    q = exact_quantiles(s, "PC1", [0.5, 0.75, 0.9, 0.95, 0.99, 1.0])
    return q.select("p", "value")


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-of-starts k-means partition of the PC scores: raw cluster and squared distance."""
    return partition(Workspace.of(spark, data_dir))


def elbow_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """WCSS and smallest cluster of the best partition for each k in the grid."""
    ws = Workspace.of(spark, data_dir)
    best = kmeans_best(ws, ws.params.k_grid)
    rows = [(int(k), float(r.wcss), int(r.sizes.min())) for k, r in sorted(best.items())]
    return spark.createDataFrame(rows, "k int, wcss double, smallest_cluster bigint")


def segment_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cluster number to letter by descending median net spend."""
    return label_map(Workspace.of(spark, data_dir))


def cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter, raw cluster, label source and k per customer (a validated stage table)."""
    return assignments(Workspace.of(spark, data_dir))


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with each customer's segment letter."""
    return labelled(Workspace.of(spark, data_dir))


def segment_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, PC centroid and within-segment sum of squares per letter."""
    ws = Workspace.of(spark, data_dir)
    return sg.centroids_table(scores(ws), assignments(ws), pc_columns(ws))


def segment_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with the buyer's segment letter; fails if any line is lost."""
    return segment_sales(Workspace.of(spark, data_dir))


def segment_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, invoices and active customers per day and segment."""
    return sg.segment_daily_revenue(segment_sales(Workspace.of(spark, data_dir)))


def segment_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, revenue, medians and shares per segment."""
    return sg.segment_headline(labelled(Workspace.of(spark, data_dir)))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medians and means of the behavioural features per segment."""
    return sg.segment_profile(labelled(Workspace.of(spark, data_dir)))


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five products per segment by revenue, with and without the bulk outlier code."""
    return sg.segment_top_products(segment_sales(Workspace.of(spark, data_dir)))


def segment_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per segment and log feature."""
    return sg.segment_boxplots(labelled(Workspace.of(spark, data_dir)))


def segment_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment means of population z-scores over eight features."""
    return sg.segment_signature(labelled(Workspace.of(spark, data_dir)))


def segment_country_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top customer countries per segment, the rest as Other, with shares."""
    return sg.segment_country_mix(labelled(Workspace.of(spark, data_dir)))


def persona_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, shares, net revenue and median recency per segment and persona."""
    ws = Workspace.of(spark, data_dir)
    return sg.persona_summary(labelled(ws), ws.table("segment_personas"))


# ---- surrogate tree -----------------------------------------------------------

def surrogate(ws: Workspace):
    from tillsight.operators import tree as tr
    return ws.value("surrogate_tree", lambda: tr.fit_tree(labelled(ws), "cluster", seed=ws.params.seed))


def surrogate_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf rules of a shallow Gini tree explaining the segment letters from seven raw features."""
    from tillsight.operators import tree as tr
    ws = Workspace.of(spark, data_dir)
    root, classes = surrogate(ws)
    rows = tr.leaf_rules(root, classes, tr.TREE_FEATURES)
    schema = "leaf int, rule string, depth int, predicted string, n bigint, " + ", ".join(
        f"n_{c} bigint" for c in classes)
    return spark.createDataFrame(rows, schema)


def surrogate_tree_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample confusion counts and accuracy of the surrogate tree over every customer."""
    from tillsight.operators import tree as tr
    ws = Workspace.of(spark, data_dir)
    root, classes = surrogate(ws)
    scored = labelled(ws).select(tr.predict_column(root, classes, tr.TREE_FEATURES).alias("predicted"),
                                 F.col("cluster").alias("actual"))
    table = scored.groupBy("predicted", "actual").agg(F.count(F.lit(1)).alias("n"))
    acc = scored.agg((F.count_if(F.col("predicted") == F.col("actual")) / F.count(F.lit(1))).alias("accuracy"))
    return (table.withColumn("_k", F.lit(1)).join(F.broadcast(acc.withColumn("_k", F.lit(1))), "_k")
            .select("predicted", "actual", F.col("n").cast("long"), "accuracy"))


def validate_segment_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per rule of the PC score and assignment tables; raises when any is non-zero."""
    ws = Workspace.of(spark, data_dir)
    rules = quality.validate_segment_outputs(scores(ws), assignments(ws), ws.features(), ws.params.k)
    return quality.raise_on_violations(rules, "segment outputs")
