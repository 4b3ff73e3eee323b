"""Shared helpers for the supervised models: a time-based train/test split and versioned model storage.

Each training run writes its tables to a new folder, then publishes that folder together with its test metrics,
so readers never see a model paired with another run's metrics.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledger_audit.sources.published import PublishedTable, publish_table
from ledger_audit.workspace import create_literal_df

TRAINED_UP_TO = datetime(2024, 10, 1, tzinfo=UTC)


def subset(label: Column, labelled_at: Column, cutoff: datetime) -> Column:
    """Return ``unlabelled`` for a null label, ``train`` if labelled before the cutoff, and ``test`` otherwise."""
    return (
        F.when(label.isNull(), "unlabelled")
        .when(labelled_at < cutoff, "train")
        .otherwise("test")
    )


def new_run_path(folder: str) -> str:
    return f"{folder}/runs/{uuid.uuid4().hex[:12]}"


def publish_run(
    spark: SparkSession, run_path: str, metrics: Mapping[str, float | None]
) -> None:
    """Publish the run at a path from :func:`new_run_path` as its folder's current model, along with its metrics."""
    folder, _, run_id = run_path.rpartition("/runs/")
    record = {"run": run_id, "quality": json.dumps(metrics)}
    publish_table(
        create_literal_df(spark, [record], "run string, quality string"), folder
    )


def get_current_run_path(spark: SparkSession, folder: str) -> str:
    return f"{folder}/runs/{PublishedTable(spark, folder).read().first().run}"


def read_model_metrics(spark: SparkSession, folder: str) -> dict[str, float | None]:
    return json.loads(PublishedTable(spark, folder).read().first().quality)
