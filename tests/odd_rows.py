"""Edge-case rows to append to the raw tables. All people, tax IDs and corrupted text are synthetic test data."""

import datetime as dt
import itertools
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NOON = dt.datetime(2024, 10, 1, 12)
_BASE_FORM = {
    "cpf2": "123.456.789-09",
    "data_inscricao": "05/03/2024",
    "nome2": "ana d'ávila",
    "etapa": "Vídeo",
}

_DATES = [
    "29/02/2024",
    "29/02/1900",
    "05/03/24",
    "05/03/25",
    "05/03/199",
    "05/03/20245",
    "29/02/0000",
    "21/09/1677",
    "22/09/1677",
    " 05/03/2020",
    "5/3/2020",
    "٠٥/٠٣/٢٠٢٠",
    "05/03/2020\n",
    "00/01/2020",
    "31/13/2030",
]
_TIMESTAMPS = [
    "2020-04-03T10:20:30.900-03:00",
    "2020-04-03 24:00:00",
    "2020-04-03 23:59:60",
    " 2020-04-03 ",
    "2020-4-3",
    "2020-04-03Z",
    "2020-04-03\n",
    "3/4/2020",
    "25/4/2020 1:2:3",
    "02/30/2020",
    "13/13/2020",
    "0/5/2020",
    "2262-04-11 23:59:59",
    "2262-04-12",
    "0001-01-01",
    "3/4/2020  1:2:3",
    "3/4/20",
    "",
]
_SIGNATURE_TIMESTAMPS = [
    "5/3/2024,  1:2:3",
    "05/03/2024,14:30:00",
    "05/03/2024 24:00:00",
    "05/03/2999, 1:00:00",
    "0,5/03/2024 1:1:1",
]
_NUMBERS = [
    "7",
    "7.0",
    " 7. ",
    ".5",
    "+1e1",
    "-0",
    "1e999",
    "Infinity",
    "nan",
    "NaN",
    "7,5",
    "1,2,3",
    ",",
    "\t7",
    "٧",
    " ",
    "007",
    "9223372036854775807",
    "9223372036854775808",
]
_TEXT_ANSWERS = (
    "cidade",
    "logradouro",
    "pais",
    "esta_empregado",
    "curso_formacao",
    "cid",
)
_TEXTS = [
    "",
    " ",
    "\xa0",
    "undefined",
    "Undefined",
    "N/A",
    " N/A",
    "são-joão d'oeste 3ª",
    "SÃO PAULO",
    'a,"b"\nc',
    "x\ry\r\nz",
    "#1 \\ 🙂",
    " BRAZIL\t",
    "ana@example.com",
    "\u2003SIM ",
    "adm adm",
    "baichareu baichareu ti",
    "ed. fisica",
    "c. contabeis",
    "mat² mat_ mat-",
    "adm.x",
    "Cidadela",
    "Cidadelo",
    "Cidadolo",
    "Cidad",
]

_APPLICANTS = [
    {},
    {},
    _BASE_FORM,
    {**_BASE_FORM, "nome_mae": "Rosa", "cidade": "natal"},
    {**_BASE_FORM, "laudo": "Sim"},
    *(
        {**_BASE_FORM, "data_nascimento": text, "data_inscricao": text}
        for text in _DATES
    ),
    *(
        {**_BASE_FORM, "data_assinatura_distrato": text, "status_contrato": "Distrato"}
        for text in _SIGNATURE_TIMESTAMPS
    ),
    *(
        {**_BASE_FORM, "media_teste_logico": text, "cep": text, "numero": text}
        for text in _NUMBERS
    ),
    *(
        {"colaborador_parceiro": text, "uf": text}
        for text in ("Y", " no ", "0", "sp", "TRUE", "ſp")
    ),
    *(dict.fromkeys(_TEXT_ANSWERS, text) for text in _TEXTS),
    *(
        {"cpf2": text}
        for text in (
            "000.000.000-00",
            "1234567890",
            "-1.2.3.45678900",
            " 12345678909",
            "-",
        )
    ),
    # Applicants linked transitively by shared emails, followed by an email shared by too many applicants.
    *(
        {
            "cpf2": f"900000000{link // 2:02d}",
            "email2": f"Casa{(link + 1) // 2}@example.com ",
        }
        for link in range(40)
    ),
    *(
        {"cpf2": f"800000000{person:02d}", "email2": "ninguem@example.com"}
        for person in range(11)
    ),
    *(
        {"email2": f"{mailbox}@example.com"}
        for mailbox in ("ninguem", "casa3", "so", "SO")
    ),
    *(
        {"data_nascimento": "01/01/2000", "nome2": name}
        for name in ("A", "Bo", "Inês", "Ines ", "Inez", " ")
    ),
]

_HEADER = "n,nome2,Extra,Cidade,Laudo"
_FILES = [
    None,
    "",
    "\r\n\n",
    _HEADER,
    f'\ufeff{_HEADER}\r\n\r\n1,"ana, ""a""\r\nb",x,NA,"true"\r\n2,bia\r\n3,c,d,e,true,surplus\r\n4,,,"",Sim\r\n,',
    f"{_HEADER}\n1,bia\n",
    f"{_HEADER}\n1,bia\n",
    '\n\nCidade,Laudo,"nome2", UF,\nnatal,,bia,RN,\n \n',
    "only one column\n1\n",
]

_JOBS = [
    ("2020-01-01", "2020-01-31"),
    ("2020-01-10", "2020-01-12"),
    ("2020-01-31", "2020-02-05"),
    ("2020-01-01", "2020-01-31"),
    ("2024-12-30", None),
    ("2025-01-01", None),
    ("2020-02-30", None),
    ("2021-01-02", "2021-01-01"),
    ("2021-01-01", ""),
    (None, "2021-01-01"),
    ("2021-1-1", None),
]
_STUDENTS = [
    {},
    {
        "id_estudante": "",
        "id_notas": "",
        "id_bootcamp": "",
        "cpf": ".-",
        "cep": "-",
        "idiomas": [],
    },
    {
        "id_estudante": "S1",
        "id_notas": "N1",
        "id_formacao": "F1",
        "cpf": "123.456.789-09",
        "id_bootcamp": "B1",
    },
    {
        "id_estudante": "S2",
        "id_notas": "N1",
        "id_formacao": "F1",
        "idiomas": ["inglÃªs ", "INGLÊS", None, " ", '"🙂\n'],
    },
    {"id_estudante": "S2", "id_notas": "N2", "filhos": "dois"},
    {"id_estudante": "S3"},
    {
        "experiencia_profissional": [
            None,
            *({"inicio": start, "fim": end} for start, end in _JOBS),
        ]
    },
    *({"id_estudante": "S4", "filhos": text} for text in _NUMBERS),
    *({"data_nascimento": text} for text in _TIMESTAMPS),
]

_DOCUMENTS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '"text"',
    '[{"curso": "x"}]',
    '{"curso": "x"} and more',
    '{"curso": "x"}}',
    "{'curso': 'x'}",
    '{"curso": "cut',
    '{"curso": "bad \\q escape"}',
    '{"a": 1},{"b": 2}',
    ' \n{"\\u0063urso": "educa\\u00c3\\u00a7\\u00c3\\u00a3o"} ',
    *(
        json.dumps(document)
        for document in (
            {
                "IdFormacao": "F1",
                "curso": "b",
                "dataInicio": "03/04/2020",
                "dataTermino": "03/04/2020",
            },
            {"IdFormacao": "F1", "curso": "a", "dataInicio": "2020-03-04"},
            {
                "IdFormacao": "F1",
                "curso": "",
                "status": "null",
                "Curso": "other case",
                "": None,
                "a.b`c": ":",
            },
            {
                "IdFormacao": "NA",
                "curso": "true",
                "status": True,
                "instituicao": 12,
                "areaFormacao": "12",
            },
            {"IdFormacao": 7, "curso": '["not a list"]', "status": "{not an object}"},
            {"dataInicio": 2020, "dataTermino": "2020"},
            {"IdFormacao": ["é🙂"]},
            {
                "curso": [
                    "saÃºde",
                    ["SÃO", [None, 1.5, 'a"b\\{'], []],
                    {"k": ["saÃºde🙂"]},
                    "",
                    "[x]",
                ]
            },
            {
                "instituicao": {"z": "saÃºde", "a": {"curso": "inner"}},
                "areaFormacao": [],
                "dataInicio": ["03/04/2020"],
            },
            *({"dataInicio": text} for text in _TIMESTAMPS),
        )
    ),
]

_GRADES = [
    {},
    *(
        {"id_notas": "N3", "nota": text, "media_geral": text, "created_at": NOON}
        for text in _NUMBERS
    ),
    *(
        {"id_notas": "", "data_inscricao": text, "created_at": NOON}
        for text in _TIMESTAMPS
    ),
    *(
        {"id_notas": "N1", "nota": "8", "created_at": NOON + dt.timedelta(hours=hours)}
        for hours in range(-1, 5)
    ),
    {"id_notas": "N1", "nota": "3"},
    {"data_inscricao": "2024-09-24 12:00:00", "created_at": NOON},
    {
        "data_inscricao": "2024-09-24 12:00:00",
        "created_at": NOON + dt.timedelta(microseconds=1),
    },
    {"created_at": dt.datetime(2025, 1, 1)},
]

_CHANGES = [
    {
        "id_estudante": student_id,
        "op": op,
        "changed_at": NOON + dt.timedelta(hours=hours),
        "status_no_bootcamp": status,
    }
    for student_id, op, hours, status in (
        ("S2", "update", 3, None),
        ("S2", "insert", 0, "Cursando"),
        ("S2", "update", 0, "Trancado"),
        ("S2", "update", 1, "Trancado"),
        ("S2", "delete", 2, "Trancado"),
        ("S2", "delete", 2, None),
        ("S2", "update", 4, None),
        ("S1", "delete", 5, None),
        ("S1", "update", 1, "Cursando"),
        ("S3", "UPDATE", 1, "Cursando"),
        ("never seen", "delete", 1, None),
        (None, "insert", 1, "Cursando"),
    )
]

_BOOTCAMPS = [
    {},
    {"id_bootcamp": "", "bootcamp_nome": "N/A"},
    {"id_bootcamp": "B1", "parceiro_associado": "x"},
    {"id_bootcamp": "B1"},
]


def _add_row_ids(rows, id_column: str, **defaults) -> list[dict]:
    ids = (
        (f"{number:024x}" for number in itertools.count())
        if id_column == "_id"
        else itertools.count(1_000_000)
    )
    return [{id_column: row_id, **defaults, **row} for row_id, row in zip(ids, rows)]


EDGE_CASE_ROWS = {
    "applicants_a": _add_row_ids(_APPLICANTS, "row_no"),
    "applicants_b": _add_row_ids(_APPLICANTS[::-2], "row_no"),
    "applicant_files": _add_row_ids(
        [{"csv_text": text} for text in _FILES],
        "file_id",
        file_name="odd.csv",
        received_at=NOON,
    ),
    "students": _add_row_ids(_STUDENTS, "_id"),
    "education_docs": _add_row_ids([{"doc_json": text} for text in _DOCUMENTS], "_id"),
    "grades": _add_row_ids(_GRADES, "_id"),
    "student_changes": _add_row_ids(_CHANGES, "change_id", cep="-") * 2,
    "bootcamps": _add_row_ids(_BOOTCAMPS, "_id"),
    "cleaning_rules": _add_row_ids([{}], "rule_id"),
}


def write_edge_case_tables(source_dir: Path, output_dir: Path) -> None:
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
