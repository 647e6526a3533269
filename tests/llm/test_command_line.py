from peneira.llm.__main__ import main
from tests.llm.corpora import table


def test_cli_writes_job_output(spark, small_dir, tmp_path):
    main(
        [
            "html_extraction",
            "--data-dir",
            small_dir,
            "--output",
            str(tmp_path / "articles.parquet"),
        ]
    )
    assert len(table(str(tmp_path), "articles")) == len(table(small_dir, "pages"))
