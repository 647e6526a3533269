"""The student, grade and bootcamp collections, whose document fields map directly to table columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

from peneira import schemas
from peneira.functions.dates import as_utc, lenient_timestamp
from peneira.functions.expressions import Cleaner, column
from peneira.functions.identifiers import strip_id_punctuation
from peneira.functions.missing import empty_to_null, null_if_in
from peneira.operators.columns import select_ordered
from peneira.operators.conform import (
    TEXT_PARSERS,
    QuarantineContext,
    ColumnSpec,
    accepted,
    conform,
    get_cast_cleaners,
)
from peneira.operators.grouping import latest_by_key
from peneira.sources.documents import ID_COLUMN, ERROR_COLUMN, documents_to_table


def missing_grade_to_null(text: Column) -> Column:
    return null_if_in(text, ("", "NaN"))


@dataclass(frozen=True)
class CollectionSpec:
    """A target schema and its per-field cleaners. Fields without cleaners only have empty strings converted to null."""

    schema: StructType
    business_id: str
    cleaners: Mapping[str, tuple[Cleaner, ...]] = field(default_factory=dict)
    nested: Sequence[str] = ()

    def check(
        self,
        documents_df: DataFrame,
        columns: Sequence[str] | None = None,
        keep: Sequence[str] = (),
        needs_id: bool = False,
        notes: Sequence[str] = (),
    ) -> DataFrame:
        """Clean and ``conform`` documents, passing through the raw columns in ``keep``.

        If ``columns`` is given, only those and the columns needed for validation are built. With
        ``needs_id``, documents without a business ID are rejected. ``notes`` lists metadata columns,
        which are also passed through but excluded from quarantined records.
        """
        strict_columns = [
            target_field.name
            for target_field in self.schema
            if target_field.dataType in TEXT_PARSERS
        ]
        schema = schemas.project_schema(
            self.schema, None if columns is None else (*columns, *strict_columns)
        )
        fields_df = documents_to_table(
            documents_df, self.schema.names, self.nested, notes
        )
        column_specs = {
            name: self._recipe(fields_df.schema, name) for name in self.schema.names
        }
        rejection_reason = column(ERROR_COLUMN)
        if needs_id:
            is_missing_id = (
                column_specs[self.business_id].build(self.business_id).isNull()
            )
            rejection_reason = F.coalesce(
                rejection_reason, F.when(is_missing_id, f"no {self.business_id}")
            )
        record = F.struct(
            *(column(name) for name in fields_df.columns if name not in notes)
        )
        return conform(
            fields_df,
            schema,
            column_specs,
            (*keep, *notes),
            QuarantineContext(column(ID_COLUMN), record, rejection_reason),
        )

    def loaded(
        self, documents_df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the given columns of the rows that loading the collection would write."""
        return select_ordered(
            accepted(self.check(documents_df, columns, keep)), (*keep, *columns)
        )

    def current(self, documents_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return each business ID with the given columns from its latest valid document."""
        valid_df = self.loaded(
            documents_df, (self.business_id, *columns), keep=[ID_COLUMN]
        )
        return latest_by_key(
            valid_df.where(column(self.business_id).isNotNull()),
            [self.business_id],
            [ID_COLUMN],
        ).drop(ID_COLUMN)

    def _recipe(self, source_schema: StructType, name: str) -> ColumnSpec:
        source = schemas.source_name(name)
        source_type = source_schema[source].dataType
        target_type = self.schema[name].dataType
        # A connector may return native timestamps, which should not be round-tripped through strings.
        if source_type == target_type == TimestampType():
            return ColumnSpec(source)
        return ColumnSpec(
            source,
            (
                *get_cast_cleaners(source_type, StringType()),
                *self.cleaners.get(name, (empty_to_null,)),
            ),
        )


STUDENTS = CollectionSpec(
    schemas.STUDENTS,
    business_id="IdEstudante",
    cleaners={
        "cpf": (strip_id_punctuation, empty_to_null),
        "cep": (strip_id_punctuation, empty_to_null),
        "dataNascimento": (lenient_timestamp, as_utc),
    },
    nested=("idiomas", "experienciaProfissional"),
)
GRADES = CollectionSpec(
    schemas.GRADES,
    business_id="IdNotas",
    cleaners={
        "nota": (missing_grade_to_null,),
        "dataInscricao": (lenient_timestamp, as_utc),
    },
)
BOOTCAMPS = CollectionSpec(schemas.BOOTCAMPS, business_id="IdBootcamp")

COMPLETED = "Concluído"
DROPPED_OUT = "Desistente"
LOWEST_SCORE, HIGHEST_SCORE = 0, 10


def is_score_in_range(score_column: str) -> Column:
    """Return whether a grade or test score is between 0 and 10, inclusive."""
    return column(score_column).between(LOWEST_SCORE, HIGHEST_SCORE)


def with_created_at(grades_df: DataFrame) -> DataFrame:
    """Expand raw grade documents to one column per field, casting the insertion time ``created_at`` to a timestamp."""
    fields_df = documents_to_table(grades_df, (*GRADES.schema.names, "createdAt"))
    return fields_df.withColumn(
        "created_at", column("created_at").try_cast("timestamp_ntz")
    )


def get_sheet_owner_candidates(students_df: DataFrame) -> DataFrame:
    """Return raw student documents with both a student and a grade sheet ID. The latest determines the sheet's owner."""
    fields_df = documents_to_table(
        students_df, ("IdNotas", "IdEstudante", "IdBootcamp")
    )
    candidates_df = fields_df.select(
        "id_notas", column(ID_COLUMN).alias("claim_id"), "id_estudante", "id_bootcamp"
    )
    return candidates_df.where("id_notas is not null and id_estudante is not null")
