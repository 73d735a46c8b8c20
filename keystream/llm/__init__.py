"""Operators for preparing language-model training text: scoring, cleaning, joining and encoding documents."""

import pickle
import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Functions that run on executors ship with the job, so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def broadcast(spark: SparkSession, value: object) -> Callable[[], object]:
    """Sends an object with the code of its class, and returns a function that gives it in a task."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)
