import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from peneira.llm.corpus import stored
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, generate_words, table
from tests.support import create_df


def write_empty_labels(data_dir):
    pq.write_table(
        pa.schema([("doc_id", pa.int64()), ("quality", pa.int32())]).empty_table(),
        data_dir / "labels.parquet",
    )


def test_each_stage_produces_expected_output(spark, tmp_path, byte_tokenizer):
    write_empty_labels(tmp_path)
    banner = " ".join(generate_words("banner", 12))
    bodies = {
        n: " ".join(generate_words(n, 30_000 if n == 23 else 100)) for n in range(24)
    }
    rows = [
        (n, f"{banner}\n{body}", "en", f"site{n % 12}") for n, body in bodies.items()
    ]
    rows += [
        (30, None, None, None),
        (31, "", "en", "site0"),
        (32, "too short", "en", "site0"),
        (33, "spam " * 50, "en", "site0"),
    ]
    rows += [
        (34, banner, "en", "site1"),
        (35, bodies[3] + " the end", "en", "site2"),
        (36, bodies[4].upper(), None, None),
    ]
    bodies[None] = " ".join(generate_words("nameless", 100))
    rows += [(None, bodies[None], None, None), rows[5]]
    docs = create_df(
        spark,
        f"{DOCUMENTS_SCHEMA}, key int, row int, ids int",
        [(*row, None, 1, 2, 3) for row in rows],
    )

    results, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    filtered, stripped, deduplicated, mixed, encoded = results

    def get_sorted_ids(stage_rows):
        return sorted((row.doc_id for row in stage_rows), key=str)

    assert get_sorted_ids(filtered) == sorted([*bodies, 5, 34, 35, 36], key=str)
    assert get_sorted_ids(stripped) == sorted([*bodies, 5, 35, 36], key=str)
    assert get_sorted_ids(deduplicated) == sorted(bodies, key=str)
    assert all(
        (row.text, row.n_chars, row.key) == (bodies[row.doc_id], len(row.text), 1)
        for row in mixed
    )
    assert get_sorted_ids(mixed).count(0) == 3 and get_sorted_ids(mixed).count(23) == 1
    assert get_sorted_ids(encoded) == get_sorted_ids(mixed)
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    assert all(
        row.round_trips and row.ids == tokenizer.encode(bodies[row.doc_id]).ids
        for row in encoded
    )


def test_strip_shared_lines_keeps_one_copy_of_article_duplicated_across_sources(
    spark, tmp_path
):
    article = "\n".join(" ".join(generate_words(line, 30)) for line in range(3))
    docs = documents(spark, [article] * 12, source=lambda n: f"site{n}")
    result = corpus_pipeline.strip_shared_lines(spark, docs, str(tmp_path)).collect()
    assert [(row.doc_id, row.text, row.n_chars) for row in result] == [
        (0, article, len(article))
    ]


def test_deduplicates_articles_with_different_bylines_without_leaving_stubs(
    spark, tmp_path
):
    articles = {
        n_sites: " ".join(generate_words(n_sites, 300)) for n_sites in (4, 5, 50)
    }
    copies = [
        (f"{text}\nPosted by site{n} today", f"site{n}")
        for n_sites, text in articles.items()
        for n in range(n_sites)
    ]
    docs = documents(spark, [text for text, _ in copies], source=lambda n: copies[n][1])
    stripped = stored(corpus_pipeline.strip_shared_lines(spark, docs, str(tmp_path)))
    result = corpus_pipeline.keep_one_of_near_copies(
        spark, stripped, str(tmp_path)
    ).collect()
    assert sorted(row.text for row in result) == sorted(
        f"{text}\nPosted by site0 today" for text in articles.values()
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    documents(spark, ["a", "b", "c"]).write.parquet(str(tmp_path / "documents.parquet"))
    calls = []

    def run_first_stage(spark, docs, data_dir):
        calls.append("first")
        return docs.where("doc_id > 0")

    def run_second_stage(spark, docs, data_dir):
        calls.append("second")
        if calls.count("second") == 1:
            raise InterruptedError
        return docs.where("doc_id < 2")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", run_first_stage), ("second", run_second_stage)],
    )
    argv = [
        f"--data-dir={tmp_path}",
        f"--work-dir={tmp_path}/work",
        f"--output={tmp_path}/result.parquet",
    ]
    with pytest.raises(InterruptedError):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert calls == ["first", "second", "second"]
    assert [row["text"] for row in table(str(tmp_path), "result")] == ["b"]


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_empty_labels(tmp_path)
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
