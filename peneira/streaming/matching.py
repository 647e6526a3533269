"""Match grades to their students, regardless of arrival order.

A stream-stream join is unsuitable: it would keep every grade in state indefinitely, and could not update a match
when a newer student document claims the grade sheet. Both sides are persisted in tables instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from peneira.operators.columns import union_by_name
from peneira.operators.conform import accepted, rejected
from peneira.operators.grouping import latest_by_key
from peneira.operators.skew import lookup
from peneira.records.collections import GRADES, get_sheet_owner_candidates
from peneira.session import run_concurrently
from peneira.sinks.keyed_table import KeyedTable, merge_in_turn
from peneira.sinks.parquet_table import ParquetTable
from peneira.sinks.target import Batch
from peneira.sources.documents import ID_COLUMN
from peneira.sources.raw_tables import raw_source
from peneira.storage import Location
from peneira.streaming.runner import replay_as_stream, start
from peneira.workspace import cached, materialize, new_scratch_location

_GRADE_COLUMNS = ["source_id", "IdNotas", "nota"]
_OWNER_COLUMNS = ["IdNotas", "claim_id", "id_estudante", "id_bootcamp"]
_MATCH_SCHEMA = "source_id string, IdNotas string, nota double, claim_id string, id_estudante string, id_bootcamp string"


@dataclass(frozen=True)
class MatchedGrades:
    """All loaded grades, each joined to the current owner of its grade sheet, if known."""

    folder: Location

    @property
    def quarantine(self) -> ParquetTable:
        return ParquetTable(self.folder / "quarantine")

    @property
    def _owners(self) -> KeyedTable:
        return KeyedTable(
            ParquetTable(self.folder / "owners"), ["IdNotas"], ["claim_id"]
        )

    @property
    def _matches(self) -> KeyedTable:
        # A match to a newer student document supersedes an older one, and any match supersedes an unmatched row.
        # The key clusters grades by sheet, while letting a very large sheet span many files.
        return KeyedTable(
            ParquetTable(self.folder / "matches"),
            ["IdNotas", "source_id"],
            ["claim_id"],
        )

    def read(self) -> DataFrame:
        """Return one row per grade, flagged as ``waiting`` until a student claims its sheet."""
        is_waiting = F.isnull("claim_id").alias("waiting")
        return self._matches.read().select(
            *_GRADE_COLUMNS, "id_estudante", "id_bootcamp", is_waiting
        )

    def start(
        self, grades: DataFrame, students: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Consume both raw document streams in a single query, so that they share one checkpoint."""
        schema = StructType.fromDDL(_MATCH_SCHEMA)
        self._matches.table.create(schema)
        self._owners.table.create(StructType([schema[name] for name in _OWNER_COLUMNS]))
        combined_stream = union_by_name(
            GRADES.check(grades, ["IdNotas"], keep=[ID_COLUMN]).withColumnRenamed(
                ID_COLUMN, "source_id"
            ),
            get_sheet_owner_candidates(students).withColumnRenamed(
                "id_notas", "IdNotas"
            ),
        )
        return start(combined_stream, self._merge, self.folder / "checkpoint", interval)

    def _merge(self, batch_df: DataFrame, batch_id: Batch) -> None:
        """Upsert matches for the batch's grades and for the stored grades of sheets whose owner changed.

        New grades go to new files, and only the files of changed sheets are rewritten. Owners are written last, so
        a batch replayed after a restart detects the same ownership changes.
        """
        with cached(batch_df):
            claims = batch_df.where("claim_id is not null").select(
                *_OWNER_COLUMNS, F.lit(False).alias("is_known")
            )
            stored_owners = self._owners.read_around(batch_df).withColumn(
                "is_known", F.lit(True)
            )
            known_owners = stored_owners.join(
                batch_df.select("IdNotas").distinct(), "IdNotas", "left_semi"
            )
            latest_owners = latest_by_key(
                union_by_name(known_owners, claims),
                ["IdNotas"],
                ["claim_id", "is_known"],
            )
            writes = [
                partial(materialize, latest_owners),
                partial(self.quarantine.append, rejected(batch_df), batch_id),
            ]
            owners, _ = run_concurrently(
                batch_df.sparkSession, lambda write: write(), writes
            )
            changed_owners = owners.where("not is_known").select(_OWNER_COLUMNS)

            new_grades = accepted(batch_df).select(_GRADE_COLUMNS)
            stored_grades = self._matches.read_around(changed_owners).select(
                _GRADE_COLUMNS
            )
            new_matches = lookup(
                new_grades,
                owners.select(_OWNER_COLUMNS),
                ["IdNotas"],
                spread_by=["source_id"],
            )
            updated_matches = lookup(
                stored_grades, changed_owners, ["IdNotas"], spread_by=["source_id"]
            ).where("claim_id is not null")
            matches = materialize(union_by_name(new_matches, updated_matches))
            merge_in_turn(
                [(self._matches, matches), (self._owners, changed_owners)], batch_id
            )
        for table in (self._matches, self._owners):
            table.files.tidy()


def stream_match_grades_to_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streamed grades to streamed students, retaining unmatched grades until their student arrives."""
    matched_grades = MatchedGrades(new_scratch_location(spark, "matched-grades"))
    streams = run_concurrently(
        spark,
        lambda name: replay_as_stream(spark, raw_source(data_dir, name)),
        ["grades", "students"],
    )
    matched_grades.start(*streams).awaitTermination()
    return matched_grades.read()
