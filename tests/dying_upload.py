"""Test script in which every task's first attempt crashes mid-upload. Requires a session with task retries."""

import os
import sys

from pyspark import TaskContext

from peneira.session import build_session
from peneira.sinks import objects
from peneira.sinks.csv_files import Publication
from peneira.storage import Location

N_ROWS, N_TASKS = 3_000, 3


class InterruptedUpload(objects._Upload):
    def attempt(self, batches):
        def crash_after_first_batch():
            yield next(batches)
            os._exit(1)

        return super().attempt(
            batches if TaskContext.get().attemptNumber() else crash_after_first_batch()
        )

    def remove_all_but(self, names):
        """Skip cleanup, so that the test can inspect the incomplete objects and readers must ignore them."""


if __name__ == "__main__":
    objects._Upload = InterruptedUpload
    spark = build_session(
        "local[2,2]", {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    )
    Publication(Location(spark, sys.argv[1])).publish_csv(
        spark.range(0, N_ROWS, 1, N_TASKS)
    )
