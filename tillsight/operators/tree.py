"""A shallow classification tree that explains segment letters from raw features.

Spark ML grows the tree (Gini impurity, depth and leaf-size limits, split
search on binned feature histograms aggregated across the cluster).  The
complexity rule - keep a split only if it removes at least ``cp`` of the
root's misclassifications per split - is applied afterwards from the node
class counts, collapsing the weakest subtrees first.  The result is a list
of leaf rules, and the same rules as one built-in CASE expression score
every customer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TREE_FEATURES = ("Recency", "Frequency", "NetMonetary", "AvgOrderValue", "UniqueProducts", "AvgUnitPrice_winsor",
                 "TenureDays")


@dataclass
class Node:
    counts: np.ndarray                      # per class, in letter order
    feature: int | None = None
    threshold: float | None = None          # left: x < threshold, right: x >= threshold
    left: "Node | None" = None
    right: "Node | None" = None
    depth: int = 0
    path: list = field(default_factory=list)

    @property
    def leaf(self) -> bool:
        return self.left is None

    def errors(self) -> float:
        return float(self.counts.sum() - self.counts.max())


def _from_java(jnode, classes: list, index_of: dict, depth: int = 0) -> Node:
    stats = np.array(list(jnode.impurityStats().stats()), dtype=float)
    counts = np.zeros(len(classes))
    for j, v in enumerate(stats):
        counts[index_of[j]] = v
    node = Node(counts=counts, depth=depth)
    if jnode.getClass().getSimpleName() == "InternalNode":
        split = jnode.split()
        node.feature = int(split.featureIndex())
        # Spark sends x <= t to the left; x < nextafter(t) is the same test on doubles
        node.threshold = float(np.nextafter(float(split.threshold()), np.inf))
        node.left = _from_java(jnode.leftChild(), classes, index_of, depth + 1)
        node.right = _from_java(jnode.rightChild(), classes, index_of, depth + 1)
    return node


def _leaves(node: Node) -> list[Node]:
    return [node] if node.leaf else _leaves(node.left) + _leaves(node.right)


def prune(root: Node, cp: float) -> Node:
    """Collapse subtrees whose misclassification gain per split is below cp x root errors."""
    limit = cp * root.errors()

    def walk(node: Node) -> None:
        if node.leaf:
            return
        walk(node.left)
        walk(node.right)
        leaves = _leaves(node)
        gain = node.errors() - sum(l.errors() for l in leaves)
        if gain / max(len(leaves) - 1, 1) < limit:
            node.left = node.right = None
            node.feature = node.threshold = None

    walk(root)
    return root


def fit_tree(df: DataFrame, label_col: str, features: Sequence[str] = TREE_FEATURES, max_depth: int = 4,
             min_leaf: int = 50, cp: float = 0.01, max_bins: int = 64, seed: int = 1):
    """(root Node, class letters in order) of a Gini tree of ``label_col`` on ``features``."""
    features = list(features)
    classes = sorted(r[0] for r in df.select(label_col).distinct().collect())
    data = VectorAssembler(inputCols=features, outputCol="_features").transform(
        df.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(label_col)))
    indexer = StringIndexer(inputCol=label_col, outputCol="_label", stringOrderType="alphabetAsc").fit(data)
    data = indexer.transform(data)
    model = DecisionTreeClassifier(featuresCol="_features", labelCol="_label", impurity="gini", maxDepth=max_depth,
                                   minInstancesPerNode=min_leaf, maxBins=max_bins, seed=seed).fit(data)
    labels = list(indexer.labels)
    index_of = {j: classes.index(lbl) for j, lbl in enumerate(labels)}
    root = _from_java(model._java_obj.rootNode(), classes, index_of)
    return prune(root, cp), classes


def leaf_rules(root: Node, classes: list, features: Sequence[str]) -> list[tuple]:
    """(leaf, rule, depth, predicted, n, per-class counts) per leaf, left to right."""
    features = list(features)
    out = []

    def walk(node: Node, conds: list) -> None:
        if node.leaf:
            pred = classes[int(np.argmax(node.counts))]   # first (earliest) letter wins ties
            rule = " AND ".join(conds) if conds else "TRUE"
            out.append((len(out) + 1, rule, node.depth, pred, int(node.counts.sum()),
                        *[int(c) for c in node.counts]))
            return
        f = features[node.feature]
        walk(node.left, conds + [f"{f} < {node.threshold!r}"])
        walk(node.right, conds + [f"{f} >= {node.threshold!r}"])

    walk(root, [])
    return out


def predict_column(root: Node, classes: list, features: Sequence[str]) -> Column:
    """The tree as one CASE expression over the raw feature columns."""
    features = list(features)

    def expr(node: Node) -> Column:
        if node.leaf:
            return F.lit(classes[int(np.argmax(node.counts))])
        col = F.col(features[node.feature]).cast("double")
        return F.when(col < F.lit(node.threshold), expr(node.left)).otherwise(expr(node.right))

    return expr(root)
