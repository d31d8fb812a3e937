"""Python workers import the library from where the tests found it."""

import os

import pytest

import pairscore


@pytest.fixture(scope="session", autouse=True)
def worker_path(spark):
    root = os.path.dirname(os.path.dirname(os.path.abspath(pairscore.__file__)))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)
