"""Evaluate a model against its baseline on held-out rows."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from seismark.sources.folders import save

logger = logging.getLogger(__name__)


def report_error(
    predictions: DataFrame,
    metric: str,
    error: Column,
    baseline_error: Column,
    path: str,
) -> Row:
    """Save and log the mean per-row error of the model and the baseline. Null errors are ignored."""
    report = predictions.agg(
        F.lit(metric).alias("metric"),
        F.count(error).alias("held_out_rows"),
        F.avg(error).alias("model_error"),
        F.avg(baseline_error).alias("baseline_error"),
    )
    row = save(report, path).first()
    logger.info("%s on %d held-out rows: model %s, baseline %s", *row)
    return row
