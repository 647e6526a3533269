"""Test CLI commands in-process using a configuration file."""

import shutil

import pytest

from peneira.catalog import QUERIES
from peneira.cli import main
from peneira.plans.incremental import sql as incremental_sql
from peneira.plans.loads.dossiers import read_dossiers
from peneira.sinks.csv_files import Publication
from peneira.sinks.parquet_table import ParquetTable
from peneira.streaming import sql as streaming_sql
from peneira.streaming.matching import MatchedGrades
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture
def configure(small_dir, tmp_path):
    def write_config(extra: str = "") -> list[str]:
        path = tmp_path / "peneira.toml"
        path.write_text(
            f'warehouse = "{tmp_path}"\ndata_dir = "{small_dir}"\ncurrent_year = 2024\n{extra}'
        )
        return ["--config", str(path)]

    return write_config


def _read_job_table(folder, job):
    return ParquetTable(folder / job / "table").read()


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_loads_and_publishes_csv_with_custom_header_mapping(
    folder, tmp_path, configure
):
    (tmp_path / "export.csv").write_text(",UF,Chapa Acme\n0,sp,ab 12\n")
    sources = "".join(
        f'[sources.applicants_{name}]\nformat = "csv"\npath = "{tmp_path}/export.csv"\n'
        for name in "ab"
    )
    config_args = configure(f'[headers]\n"Chapa Acme" = "chapaParceiro"\n{sources}')
    assert main(["load", "load_applicants", *config_args]) == 0
    assert_rows(
        _read_job_table(folder, "load_applicants").select("chapaParceiro"), [("Ab 12",)]
    )
    assert main(["publish", str(tmp_path / "extracts"), *config_args]) == 0
    assert Publication(folder / "extracts").current.names() == ["state=SP"]


def test_merge_student_states_matches_sql(folder, small_dir, configure):
    assert main(["merge", "student_states", "--batch", "1", *configure()]) == 0
    states_df = (
        _read_job_table(folder, "student_states")
        .where("op <> 'delete'")
        .drop("op", "change_id", "_id")
    )
    assert_matches_sql(states_df, incremental_sql.STUDENT_STATES, small_dir)


def test_merges_applications_from_files_with_different_headers(
    folder, tmp_path, configure
):
    # The tax id is synthetic.
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "1.csv").write_text(
        ",cpf2,Data da Inscrição,UF\n1,52998224725,02/01/2024,SP\n"
    )
    (tmp_path / "export" / "2.csv").write_text(
        "n,UF,Data da Inscrição,cpf2\n2,RJ,02/01/2024,52998224725\n"
    )
    sources = "".join(
        f'[sources.applicants_{name}]\nformat = "csv"\npath = "{tmp_path}/export"\n'
        for name in "ab"
    )
    assert main(["merge", "applications", "--batch", "1", *configure(sources)]) == 0
    assert_rows(
        _read_job_table(folder, "applications").select("person_no", "uf"),
        [("52998224725", "RJ")],
    )


def test_exports_dossiers_and_archives_grades_from_json_lines(
    folder, tmp_path, configure, capsys
):
    (tmp_path / "students").write_text(
        '{"_id": "1", "IdEstudante": "S1", "IdNotas": "N1"}'
    )
    (tmp_path / "grades").write_text(
        '{"_id": "1", "IdNotas": "N1", "nota": 7}\n{"_id": "2", "nota": 8}'
    )
    sources = (
        f'[sources.{name}]\nformat = "json"\npath = "{tmp_path / name}"\n'
        for name in ("students", "grades")
    )
    config_args = configure("".join(sources))
    assert main(["export-dossiers", str(tmp_path / "dossiers"), *config_args]) == 0
    assert "n_unclaimed_grades=1)" in capsys.readouterr().out
    assert_rows(
        read_dossiers(Publication(folder / "dossiers")).select(
            "IdEstudante", "grades.nota"
        ),
        [("S1", [7.0])],
    )
    assert main(["merge", "grade_archive", "--batch", "1", *config_args]) == 0
    assert_rows(
        _read_job_table(folder, "grade_archive").select("source_id", "nota"),
        [("1", 7.0), ("2", 8.0)],
    )


def test_stream_ingests_only_new_files(folder, tmp_path, configure):
    (tmp_path / "landing").mkdir()
    config_args = configure(
        f'[sources.education_docs]\nformat = "json"\npath = "{tmp_path}/landing"'
    )
    for name in ("a", "b"):
        (tmp_path / "landing" / f"{name}.json").write_text(
            f'{{"_id": "{name}", "curso": "direito"}}\n'
        )
        assert main(["stream", "education", *config_args]) == 0
    assert_rows(
        _read_job_table(folder, "stream_education").select("source_id", "curso"),
        [("a", "Direito"), ("b", "Direito")],
    )


def test_custom_header_mapping_applies_to_applicant_files(folder, tmp_path, configure):
    (tmp_path / "delivered.csv").write_text(",Municipio\n0,natal\n")
    source = (
        f'[sources.applicant_files]\nformat = "csv"\npath = "{tmp_path}/delivered.csv"'
    )
    assert (
        main(
            [
                "load",
                "load_applicant_files",
                *configure(f'[headers]\nMunicipio = "cidade"\n{source}'),
            ]
        )
        == 0
    )
    assert_rows(
        _read_job_table(folder, "load_applicant_files").select("cidade"), [("Natal",)]
    )


def test_backfills_grades_from_json_lines(folder, tmp_path, configure):
    (tmp_path / "grades.json").write_text(
        '{"nota": 7, "createdAt": "2024-09-06T10:00:00"}\n{"nota": 8}\n'
    )
    config_args = configure(
        f'[sources.grades]\nformat = "json"\npath = "{tmp_path}/grades.json"'
    )
    assert main(["catch-up", "2024-09-06", "2024-09-07", *config_args]) == 0
    assert_rows(
        _read_job_table(folder, "daily_grades").selectExpr("string(run_day)", "nota"),
        [("2024-09-06", 7.0)],
    )


def test_stream_rejects_single_file_source(spark, configure, caplog):
    assert main(["stream", "headcount", *configure()]) == 1
    assert "needs a folder" in caplog.text


def test_config_error_names_unset_environment_variable(configure, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "reload-strictly",
                *configure('[sources.grades]\npath = "${NEVER_SET_ANYWHERE}"'),
            ]
        )
    assert "NEVER_SET_ANYWHERE" in capsys.readouterr().err


def test_remaining_merge_and_stream_commands_write_expected_tables(
    folder, small_dir, tmp_path, configure
):
    sources = ""
    for name in ("students", "grades", "student_changes"):
        (tmp_path / name).mkdir()
        shutil.copyfile(
            f"{small_dir}/{name}.parquet", tmp_path / name / "delivery.parquet"
        )
        sources += f'[sources.{name}]\npath = "{tmp_path / name}"\n'
    cases = {
        "merge current_students --batch 1": (
            "current_students/table",
            incremental_sql.CURRENT_STUDENTS,
        ),
        "merge status_history --batch 1": (
            "status_history/periods",
            incremental_sql.STATUS_PERIODS,
        ),
        "stream headcount": ("stream_headcount/figures", streaming_sql.HEADCOUNT),
        "stream grade_quality": (
            "stream_grade_quality/figures",
            streaming_sql.DAILY_GRADE_QUALITY,
        ),
    }
    for command, (table, expected_sql) in cases.items():
        assert main([*command.split(), *configure(sources)]) == 0
        assert_matches_sql(ParquetTable(folder / table).read(), expected_sql, small_dir)
    assert main(["stream", "matches", *configure(sources)]) == 0
    assert_matches_sql(
        MatchedGrades(folder / "stream_matches").read(),
        streaming_sql.MATCHED_GRADES,
        small_dir,
    )
