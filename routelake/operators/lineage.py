"""Cut lineage through the session's checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and forget its lineage.

    A lost executor later re-reads the checkpoint files instead of recomputing
    the plan.
    """
    return df.checkpoint(eager=True)
