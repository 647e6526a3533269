import csv
import itertools
import random

import pytest
from peneira.session import temporary_settings
from peneira.sources.source import Source
from tests.support import get_executed_plan


@pytest.fixture(params=["40", "128m"])
def any_split_size(spark, request):
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": request.param}
    ):
        yield


def test_repartitions_only_when_scan_has_too_few_splits(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for n_files in (1, parallelism):
        spark.range(0, 100_000, 1, n_files).write.parquet(
            str(tmp_path / str(n_files)), mode="ignore"
        )
        plan = get_executed_plan(
            Source(str(tmp_path / str(n_files))).read(spark, spread=True)
        )
        assert ("Exchange" in plan) == (n_files < parallelism)
