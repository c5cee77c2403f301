"""Telling a table that was never written from one that cannot be read."""

from __future__ import annotations

from pyspark.errors import AnalysisException


def is_missing(error: AnalysisException) -> bool:
    """Whether reading failed only because the path does not exist."""
    return error.getCondition() == "PATH_NOT_FOUND"
