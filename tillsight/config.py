"""Default parameters of the segmentation pipeline."""

from __future__ import annotations

from dataclasses import dataclass, field

# Model features in their configured order.
MODEL_FEATURES = (
    "log_Recency",
    "log_Frequency",
    "log_NetMonetary",
    "log_UniqueProducts",
    "log_AvgOrderValue",
    "AvgUnitPrice_winsor",
    "TenureDays",
)

# Stock codes that book something other than a product (used when no lookup
# table is supplied).
NON_PRODUCT_CODES = ("POST", "D", "C2", "M", "BANK CHARGES", "AMAZONFEE", "DOT", "CRUK", "PADS", "B")

UNKNOWN_PRODUCT = "Unknown Product"


@dataclass(frozen=True)
class SegmentationParams:
    seed: int = 1
    feature_cols: tuple = MODEL_FEATURES
    monetary_source: str = "net"
    winsor_quantile: float = 0.99
    n_components: int = 3
    variance_target: float = 0.80
    k: int = 3
    k_grid: tuple = tuple(range(2, 11))
    starts: int = 50
    max_iter: int = 100
    bootstrap_b: int = 50
    jaccard_stable: float = 0.75
    jaccard_unstable: float = 0.60
    label_source: str = "kmeans"
    gap_b: int = 50
    gap_k_max: int = 10
    personas: dict = field(default_factory=dict)


DEFAULT_PARAMS = SegmentationParams()
