"""Warehouse table schemas and their source column name mappings."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _build_schema(names: Iterable[str], **type_overrides: DataType) -> StructType:
    """Build a schema of nullable columns, which are strings unless listed in ``type_overrides``."""
    return StructType(
        [StructField(name, type_overrides.get(name, StringType())) for name in names]
    )


def source_name(name: str) -> str:
    """Return the snake_case name that a target column has in the raw tables."""
    return re.sub(r"(?<=.)[A-Z]", r"_\g<0>", name).lower()


def project_schema(schema: StructType, names: Iterable[str] | None) -> StructType:
    """Project ``schema`` to the named columns, or return it unchanged if ``names`` is None."""
    return (
        schema
        if names is None
        else StructType([schema[name] for name in dict.fromkeys(names)])
    )


# Maps each applicant export header to its target column, in table order.
APPLICANT_HEADERS = {
    "Data de Nascimento": "dataNascimento",
    "PCD": "pcd",
    "CID": "cid",
    "Deficiência": "deficiencia",
    "Laudo": "laudo",
    "Gênero": "genero",
    "Está empregado?": "estaEmpregado",
    "Orientação Sexual": "orientacaoSexual",
    "Pronome": "pronome",
    "Identidade de Gênero": "identidadeGenero",
    "Estado Civil": "estadoCivil",
    "Etnia": "etnia",
    "Órgão Expedidor": "orgaoExpedidor",
    "Data da Expedição": "dataExpedicao",
    "Nome da Mãe": "nomeMae",
    "CEP": "cep",
    "UF": "uf",
    "Cidade": "cidade",
    "Bairro": "bairro",
    "Logradouro": "logradouro",
    "Número": "numero",
    "País": "pais",
    "ONG": "ong",
    "Escolaridade": "escolaridade",
    "Área de Formação": "areaFormacao",
    "Curso de Formação": "cursoFormacao",
    "Conhecimento em Inglês": "conhecimentoIngles",
    "Pergunta Específica": "perguntaEspecifica",
    "Data da Inscrição": "dataInscricao",
    "Etapa": "etapa",
    "Média Teste Lógico": "mediaTesteLogico",
    "Resultado Teste Lógico": "resultadoTesteLogico",
    "Média Teste Técnico": "mediaTesteTecnico",
    "Resultado Teste Técnico": "resultadoTesteTecnico",
    "Resultado do Vídeo": "resultadoVideo",
    "Nota da Dinâmica": "notaDinamica",
    "Status da Inscrição": "statusInscricao",
    "Status do Contrato": "statusContrato",
    "Data Assinatura Distrato": "dataAssinaturaDistrato",
    "Colaborador Parceiro": "colaboradorParceiro",
    "Chapa Parceiro": "chapaParceiro",
    "Liderança Parceiro": "liderancaParceiro",
    "E-mail Responsável": "emailResponsavel",
    "nome2": "nome2",
    "cpf2": "cpf2",
    "email2": "email2",
}

APPLICANTS = _build_schema(
    APPLICANT_HEADERS.values(),
    dataNascimento=DateType(),
    laudo=BooleanType(),
    dataExpedicao=DateType(),
    dataInscricao=DateType(),
    mediaTesteLogico=DoubleType(),
    mediaTesteTecnico=DoubleType(),
    notaDinamica=DoubleType(),
    dataAssinaturaDistrato=TimestampNTZType(),
    colaboradorParceiro=BooleanType(),
)
EXPORT_COLUMNS = tuple(map(source_name, APPLICANTS.names))
# The newer export no longer has the mother's name.
SHARED_EXPORT_COLUMNS = tuple(name for name in EXPORT_COLUMNS if name != "nome_mae")

# Schemas of the student, grade, education and bootcamp tables, with columns in table order.
STUDENTS = _build_schema(
    (
        "IdEstudante",
        "IdFormacao",
        "IdNotas",
        "IdBootcamp",
        "nome",
        "nacionalidade",
        "foto",
        "statusEmpregabilidade",
        "statusNoBootcamp",
        "cidade",
        "escolaridade",
        "cep",
        "deficiencia",
        "nivelIngles",
        "rua",
        "filhos",
        "cpf",
        "complemento",
        "observacoes",
        "genero",
        "estadoCivil",
        "objetivos",
        "nomeSocial",
        "disponibilidadedeMudanca",
        "telefone",
        "uf",
        "tipoDeficiencia",
        "bairro",
        "etnia",
        "dataNascimento",
        "idiomas",
        "experienciaProfissional",
        "email",
        "cid",
        "arquivoCid",
    ),
    filhos=LongType(),
    dataNascimento=TimestampType(),
)

GRADES = _build_schema(
    (
        "IdNotas",
        "nota",
        "dataInscricao",
        "observacoes",
        "disciplina",
        "criteriosAvaliacao",
        "estudanteNome",
        "professorNome",
        "mediaGeral",
        "mediaFinal",
    ),
    nota=DoubleType(),
    dataInscricao=TimestampType(),
)

EDUCATION_KEYS = (
    "IdFormacao",
    "status",
    "curso",
    "instituicao",
    "dataInicio",
    "dataTermino",
    "areaFormacao",
)
EDUCATION_WAREHOUSE = _build_schema(
    EDUCATION_KEYS, dataInicio=TimestampType(), dataTermino=TimestampType()
)
EDUCATION_RELATIONAL = _build_schema(
    EDUCATION_KEYS, dataInicio=DateType(), dataTermino=DateType()
)

BOOTCAMPS = _build_schema(
    ("IdBootcamp", "bootcampNome", "bootcampTipo", "parceiroAssociado")
)
