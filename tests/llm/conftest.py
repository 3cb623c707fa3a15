"""Fixtures for the training-data operators."""

import re

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def native_only(monkeypatch):
    """Fail if the plan of any Parquet write in the test contains a Python, pandas or Arrow UDF."""
    original_write = DataFrameWriter.parquet

    def checked_write(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().optimizedPlan().toString()
        assert not re.search("Python|Pandas|InArrow", plan)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", checked_write)
