"""Publishing stages and the model to a folder that outlives the session.

Other sessions read the tables with ``sources.stages.read_stage`` and score with
the model by naming its folder in ``Workspace.configure``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillsight.plans import segmentation
from tillsight.plans.model import saved_model
from tillsight.plans.workspace import Workspace
from tillsight.sources.model_store import save_model
from tillsight.sources.stages import write_stage


def publish_stages(spark: SparkSession, data_dir: str, output_dir: str, with_exports: bool = False) -> dict[str, str]:
    """Write ``sales``, ``cancellations`` and ``features`` as new versions; returns where each one is.

    With ``with_exports`` they cover the export lines too.
    """
    ws = Workspace.of(spark, data_dir)
    ws = ws.refreshed() if with_exports else ws
    stages = {"sales": ws.sales(), "cancellations": ws.cancellations(), "features": ws.features()}
    return {name: write_stage(df, f"{output_dir.rstrip('/')}/{name}") for name, df in stages.items()}


def publish_model(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the PC scores (``scores``) and the fitted model (``model``) as new versions."""
    ws = Workspace.of(spark, data_dir)
    write_stage(segmentation.scores(ws), f"{output_dir.rstrip('/')}/scores")
    save_model(spark, saved_model(ws), f"{output_dir.rstrip('/')}/model")
