"""Brute-force DuckDB queries for the matching jobs, using all-pairs comparison and full transitive closure."""

from peneira.functions import sql
from peneira.records import sql as records

IDENTITIES = f"""
    WITH RECURSIVE contacts AS (
        SELECT source, row_no, row_number() OVER (ORDER BY source, row_no) AS id,
            {sql.clean_cpf("cpf2")} AS person_no,
            CASE WHEN contains(email2, '@') THEN lower(trim(email2, ' ')) END AS address
        FROM ({records.BOTH_EXPORTS})
    ), spokes AS (
        SELECT id, min(id) OVER (PARTITION BY person_no) AS hub FROM contacts WHERE person_no IS NOT NULL
        UNION
        SELECT id, min(id) OVER (PARTITION BY address) FROM contacts
        WHERE address IN (SELECT address FROM contacts GROUP BY address HAVING count(DISTINCT person_no) <= 10)
    ), links AS (SELECT id AS one, hub AS other FROM spokes UNION SELECT hub, id FROM spokes),
    reached(id, origin) AS (
        SELECT id, id FROM contacts WHERE id NOT IN (SELECT id FROM spokes WHERE hub < id)
        UNION SELECT other, origin FROM reached JOIN links ON one = id WHERE other > origin
    ), firsts AS (SELECT id, min(origin) AS origin FROM reached GROUP BY id)
    SELECT member.source, member.row_no, head.source AS identity_source, head.row_no AS identity_row,
        count(*) OVER (PARTITION BY origin) AS n_rows
    FROM firsts JOIN contacts member USING (id) JOIN contacts head ON head.id = origin"""

_LATEST_VALUE_EXPRS = ", ".join(
    f"last({name} ORDER BY dataInscricao NULLS FIRST, source, row_no) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("person_no", "nome2", "dataNascimento", "cep", "cidade")
)

GOLDEN_RECORDS = f"""
    SELECT identity_source, identity_row, {_LATEST_VALUE_EXPRS}, max(dataInscricao) AS last_applied,
        count(DISTINCT person_no) AS n_person_numbers, count(*) AS n_rows
    FROM ({IDENTITIES})
    JOIN (
        SELECT source, row_no, {sql.clean_cpf("cpf2")} AS person_no, {records.CLEANED_ANSWERS}
        FROM ({records.BOTH_EXPORTS})
    ) USING (source, row_no)
    GROUP BY identity_source, identity_row"""

CITY_CLUSTERS = f"""
    WITH RECURSIVE cities AS (
        SELECT cidade, {sql.fold_case_and_accents("cidade")} AS folded, count(*) AS n_rows
        FROM ({records.LOADED_APPLICANTS}) WHERE cidade IS NOT NULL GROUP BY cidade
    ), forms AS (SELECT DISTINCT folded FROM cities),
    spelled AS (FROM ({sql.with_single_byte_encoding("forms", "folded")}) WHERE length(folded) >= 6),
    links AS MATERIALIZED (
        SELECT a.folded AS one, b.folded AS other
        FROM spelled a JOIN spelled b ON length(a.folded) BETWEEN length(b.folded) - 1 AND length(b.folded) + 1
        WHERE levenshtein(a.spelling, b.spelling) = 1
    ), reached(folded, origin) AS (
        SELECT folded, folded FROM forms
        UNION SELECT other, origin FROM reached JOIN links ON one = folded WHERE other > origin
    )
    SELECT cidade, n_rows, first(cidade) OVER (PARTITION BY origin ORDER BY n_rows DESC, cidade) AS standard,
        count(*) OVER (PARTITION BY origin) AS n_spellings
    FROM cities JOIN (SELECT folded, min(origin) AS origin FROM reached GROUP BY folded) USING (folded)"""

SIMILAR_NAMES = f"""
    WITH people AS (
        SELECT DISTINCT dataNascimento, nome2, {sql.fold_case_and_accents("nome2")} AS folded FROM ({records.LOADED_APPLICANTS})
    ), spelled AS ({sql.with_single_byte_encoding("people", "folded")})
    SELECT dataNascimento, a.nome2 AS name_a, b.nome2 AS name_b, levenshtein(a.spelling, b.spelling)::INT AS distance
    FROM spelled a JOIN spelled b USING (dataNascimento) WHERE a.nome2 < b.nome2 AND distance <= 2"""
