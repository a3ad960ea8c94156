"""Broadcast a fixed-size model to executors."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


def share(spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast `model` and return a function that lazily loads and caches a copy per task.

    The model's classes are serialised with it, so the library need not be installed on executors.
    """
    broadcast_model = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    cache = []

    def load_model() -> T:
        if not cache:
            cache.append(pickle.loads(broadcast_model.value))
        return cache[0]

    return load_model
