"""Cutting lineage in iterative jobs with reliable checkpoints in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopflow.session import ensure_checkpoint_dir


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and drop its lineage.

    Reliable checkpoints survive the loss of the executor that computed them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
