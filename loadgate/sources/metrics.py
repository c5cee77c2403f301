"""Reading metrics observed while a write runs."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Observation


def observed(obs: Observation, name: str, empty: Any) -> Any:
    """The value of metric ``name``; ``empty`` when the write had no input.

    Adaptive execution may remove a plan whose input turned out empty,
    observation included, so an empty write can leave no metrics behind.
    """
    try:
        value = obs.get.get(name)
    except Exception:
        return empty
    return empty if value is None else value
