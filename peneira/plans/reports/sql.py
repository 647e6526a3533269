"""DuckDB SQL equivalents of the reports."""

from peneira.functions import sql
from peneira.plans.reports.selection import STAGES
from peneira.records import sql as records

_BOOTCAMPS = records.select_latest_per_key(records.BOOTCAMP_ROWS, "IdBootcamp")

STUDENTS_WITH_MEAN_GRADE = f"""
    SELECT * REPLACE (coalesce(n_grades, 0) AS n_grades)
    FROM ({records.CURRENT_STUDENTS})
    LEFT JOIN (
        SELECT IdNotas, count(nota) AS n_grades, avg(nota) AS mean_grade FROM ({records.GRADE_ROWS}) GROUP BY ALL
    ) USING (IdNotas)"""

STUDENT_OVERVIEW = f"""
    SELECT IdEstudante, nome, IdBootcamp, bootcampNome, parceiroAssociado, n_grades, mean_grade,
        coalesce(n_education, 0) AS n_education, latest_course
    FROM ({STUDENTS_WITH_MEAN_GRADE})
    LEFT JOIN ({_BOOTCAMPS}) USING (IdBootcamp)
    LEFT JOIN (
        SELECT IdFormacao, count(*) AS n_education,
            first(curso ORDER BY dataInicio DESC NULLS LAST, curso) AS latest_course
        FROM ({records.WAREHOUSE_EDUCATION_ROWS}) GROUP BY IdFormacao
    ) USING (IdFormacao)"""

BOOTCAMP_OUTCOMES = f"""
    SELECT CASE grouping(parceiroAssociado, IdBootcamp) WHEN 0 THEN 'bootcamp' WHEN 1 THEN 'sponsor' ELSE 'all' END
            AS grain,
        parceiroAssociado, IdBootcamp, count(*) AS n_students,
        count(*) FILTER (statusNoBootcamp = 'Concluído') AS n_completed,
        count(*) FILTER (statusNoBootcamp = 'Desistente') AS n_dropped,
        count(*) FILTER (statusNoBootcamp = 'Concluído' AND statusEmpregabilidade = 'Empregado') AS n_employed,
        n_completed / nullif(n_completed + n_dropped, 0) AS completion_rate,
        n_employed / nullif(n_completed, 0) AS employment_rate
    FROM ({records.CURRENT_STUDENTS}) LEFT JOIN ({_BOOTCAMPS}) USING (IdBootcamp)
    GROUP BY ROLLUP (parceiroAssociado, IdBootcamp)"""

TOP_STUDENTS = f"""
    SELECT IdBootcamp, (row_number() OVER ranking)::INT AS place, IdEstudante, n_grades, mean_grade
    FROM ({STUDENTS_WITH_MEAN_GRADE}) WHERE IdBootcamp IS NOT NULL AND n_grades > 0
    WINDOW ranking AS (PARTITION BY IdBootcamp ORDER BY round(mean_grade, 6) DESC, n_grades DESC, IdEstudante)
    QUALIFY place <= 10"""

TEACHER_STATISTICS = f"""
    SELECT disciplina, professorNome, count(*) AS n_grades, count(DISTINCT IdNotas) AS n_sheets,
        avg(nota) AS mean_grade, stddev_samp(nota) AS spread, median(nota) AS median_grade,
        sum(sum(nota)) OVER subject / sum(count(*)) OVER subject AS subject_mean
    FROM ({records.GRADE_ROWS}) WHERE nota BETWEEN 0 AND 10 GROUP BY disciplina, professorNome
    WINDOW subject AS (PARTITION BY disciplina)"""

WORK_EXPERIENCE = r"""
    WITH spans AS (
        SELECT _id, try_cast(job.inicio AS DATE) AS first_day,
            try_cast(coalesce(job.fim, '2024-12-31') AS DATE) AS final_day
        FROM (SELECT _id, unnest(experiencia_profissional) AS job FROM students)
        WHERE regexp_full_match(job.inicio, '\d{4}-\d\d-\d\d') AND job.inicio >= '0001'
            AND (job.fim IS NULL OR regexp_full_match(job.fim, '\d{4}-\d\d-\d\d'))
    ), days AS (
        SELECT _id, first_day, first_day + unnest(range(final_day - first_day + 1))::INT AS worked
        FROM spans WHERE first_day <= final_day
    )
    SELECT _id AS source_id, coalesce(len(experiencia_profissional), 0) AS n_jobs,
        count(*) FILTER (worked = first_day) AS n_usable, count(DISTINCT worked) AS days_worked,
        min(worked) AS first_day
    FROM students LEFT JOIN days USING (_id) GROUP BY ALL"""

SPOKEN_LANGUAGES = f"""
    WITH spoken AS (
        SELECT DISTINCT _id, {sql.title_case(sql.strip(sql.repair_mojibake("entry")))} AS idioma
        FROM (SELECT _id, unnest(idiomas) AS entry FROM ({records.select_latest_per_key("FROM students", "id_estudante")}))
    )
    SELECT idioma, count(*) AS n_students, count(*) FILTER (n = 1) AS n_only
    FROM (SELECT *, count(*) OVER (PARTITION BY _id) AS n FROM spoken WHERE idioma <> '') GROUP BY idioma"""

INSTITUTION_SUMMARY = f"""
    SELECT instituicao, areaFormacao, count(*) AS n_records, count(DISTINCT IdFormacao) AS n_histories,
        count(duration) AS n_dated, median(duration) AS median_days, first(curso ORDER BY n DESC, curso) AS top_course
    FROM (
        SELECT *, CASE WHEN dataTermino >= dataInicio THEN dataTermino - dataInicio END AS duration,
            count(*) OVER (PARTITION BY instituicao, areaFormacao, curso) AS n
        FROM ({records.RELATIONAL_EDUCATION_ROWS}))
    GROUP BY instituicao, areaFormacao"""

SELECTION_FUNNEL = f"""
    WITH counts AS (
        SELECT date_trunc('month', dataInscricao)::DATE AS applied_month, stage_no::INT AS stage_no,
            stages[stage_no] AS stage,
            count(*) FILTER (coalesce(list_position(stages, etapa), 1) >= stage_no) AS n_reached
        FROM (SELECT *, [{sql.literal_list(STAGES)}] AS stages, unnest(range(1, 7)) AS stage_no FROM ({records.APPLICATIONS}))
        GROUP BY ALL
    )
    SELECT *, n_reached / nullif(lag(n_reached) OVER (PARTITION BY applied_month ORDER BY stage_no), 0) AS pass_rate
    FROM counts"""

APPROVAL_BY_GROUP = f"""
    SELECT ['genero,etnia,pcd', 'genero,etnia', 'genero,pcd', 'genero', 'etnia,pcd', 'etnia', 'pcd', 'all']
            [grouping(genero, etnia, pcd) + 1] AS grouped_by,
        genero, etnia, pcd, count(*) AS n_applications, count(DISTINCT person_no) AS n_people,
        count(*) FILTER (statusInscricao = 'Aprovado') AS n_approved,
        n_approved / nullif(n_applications, 0) AS approval_rate
    FROM ({records.APPLICATIONS}) GROUP BY CUBE (genero, etnia, pcd)"""

CONVERSION_BY_CHARITY = f"""
    SELECT ong, count(DISTINCT person_no) AS n_people,
        count(DISTINCT person_no) FILTER (statusInscricao = 'Aprovado') AS n_approved,
        count(DISTINCT enrolled) AS n_enrolled,
        count(DISTINCT enrolled) FILTER (statusInscricao = 'Aprovado') AS n_approved_enrolled,
        n_enrolled / n_people AS enrolment_rate
    FROM ({records.APPLICATIONS})
    LEFT JOIN (SELECT DISTINCT {sql.clean_cpf("cpf")} AS enrolled FROM students) ON enrolled = person_no
    GROUP BY ong"""

REPEAT_APPLICATIONS = f"""
    SELECT person_no, (row_number() OVER in_order)::INT AS attempt, dataInscricao,
        (dataInscricao - lag(dataInscricao) OVER in_order)::INT AS days_since_last, mediaTesteLogico,
        lag(mediaTesteLogico IGNORE NULLS) OVER in_order AS previous_score,
        coalesce(min(dataInscricao) FILTER (statusInscricao = 'Aprovado') OVER person < dataInscricao, false)
            AS approved_before
    FROM ({records.APPLICATIONS})
    WINDOW person AS (PARTITION BY person_no), in_order AS (PARTITION BY person_no ORDER BY dataInscricao)
    QUALIFY count(*) OVER person > 1"""

TERMINATIONS_BY_MONTH = f"""
    SELECT date_trunc('month', dataInscricao)::DATE AS applied_month, count(*) AS n_contracts,
        count(*) FILTER (ended) AS n_terminated, n_terminated / n_contracts AS termination_rate,
        count(*) FILTER (ended AND duration >= 0) AS n_dated,
        median(duration) FILTER (ended AND duration >= 0) AS median_days
    FROM (
        SELECT *, statusContrato = 'Distrato' AS ended, dataAssinaturaDistrato::DATE - dataInscricao AS duration
        FROM ({records.APPLICATIONS}) WHERE statusContrato IN ('Assinado', 'Distrato'))
    GROUP BY applied_month"""

VOLUME_BY_DAY = f"""
    WITH days AS (
        SELECT dataInscricao, count(*) AS n_applications, count(*) FILTER (attempt = 1) AS n_first_time
        FROM (
            SELECT dataInscricao, row_number() OVER (PARTITION BY person_no ORDER BY dataInscricao) AS attempt
            FROM ({records.APPLICATIONS}))
        GROUP BY dataInscricao
    )
    SELECT *, coalesce(sum(n_applications) OVER weeks_before, 0)::BIGINT AS n_previous,
        n_applications * 28 / nullif(n_previous, 0) AS ratio
    FROM days
    WINDOW weeks_before AS (
        ORDER BY dataInscricao RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)"""
