"""Small test datasets whose expected results can be computed by hand. All people and tax ids are synthetic."""

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peneira.sources.raw_tables import RAW_SCHEMAS


def write_tables(folder, **tables) -> str:
    """Write every raw table as Parquet, empty unless provided. The first column defaults to a 0-based row index."""
    for name, ddl in RAW_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        id_type = str if pa.types.is_string(schema[0].type) else int
        records = [
            {schema.names[0]: id_type(index), **row}
            for index, row in enumerate(tables.get(name, ()))
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def rows(columns: str, *values) -> list[dict]:
    """Build row dicts from space-separated column names and tuples. Single-column rows are passed as scalars."""
    names = columns.split()
    return [dict(zip(names, row if len(names) > 1 else [row])) for row in values]


def tax_id(person_no: int | None) -> str | None:
    return None if person_no is None else f"9{person_no:010d}"


def january_date(day: int) -> dt.date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return dt.date(2023, 12, 31) + dt.timedelta(day)


def make_application_forms(columns: str, *values) -> list[dict]:
    """Build application rows from tuples of a person number, a day for ``january_date``, and values for ``columns``."""
    records = [
        (tax_id(person_no), day and f"{january_date(day):%d/%m/%Y}", *answers)
        for person_no, day, *answers in values
    ]
    return rows(f"cpf2 data_inscricao {columns}", *records)


def make_education_rows(*documents) -> list[dict]:
    return rows(
        "doc_json",
        *(json.dumps(doc) if isinstance(doc, dict) else doc for doc in documents),
    )
