"""Broadcast this package's objects to executors that do not have the package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` with its class definitions.

    A plain broadcast would pickle the classes by reference only.
    """
    return spark.sparkContext.broadcast(_PickleWrapper(value))


class _PickleWrapper:
    """Wrapper that serializes a value with cloudpickle and unpickles as that value."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
