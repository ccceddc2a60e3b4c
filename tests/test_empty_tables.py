"""Every job runs over a data folder whose tables are all empty."""

import inspect
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from workplan import jobs
from workplan.sources.tables import SCHEMAS

JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
)


@pytest.fixture(scope="module")
def empty_folder(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        pq.write_table(spark.createDataFrame([], schema).toArrow(), os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_folder, name):
    assert getattr(jobs, name)(spark, empty_folder).count() == 0
