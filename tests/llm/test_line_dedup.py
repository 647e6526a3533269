from collections import defaultdict

from peneira.llm import line_dedup, queries
from peneira.llm.line_dedup import remove_boilerplate
from tests.llm.corpora import documents, generate_words, uses_python_udf, table
from tests.support import assert_rows, create_df

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


def deduplicate_lines_brute_force(rows, min_sites, rows_to_count=None):
    sites_by_line = defaultdict(set)
    for _, site, text in rows_to_count or rows:
        for line in (text or "").split("\n"):
            if site is not None and (stripped := line.strip(" \t\v\f\r")):
                sites_by_line[stripped].add(site)
    for doc_id, site, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(" \t\v\f\r")]) < min_sites
        ]
        yield doc_id, site, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    rows = [
        (1, "a", "Accept cookies\nour motto\n\nfirst story", "k", 9),
        (2, "a", "our motto\nour motto\ntwo sites", "k", 9),
        (3, "b", "  Accept cookies\r\ntwo sites\n\nAccept cookies", "k", 9),
        (4, "c", "Accept cookies", "k", 9),
        (4, "c", "Accept cookies", "k", 9),
        (4, "c", "same id\n\nAccept cookies", "k", 9),
        (None, None, "two sites\nAccept cookies\naccept cookies", "k", 9),
        (6, "d", None, "k", 9),
        (7, "e", "", "k", 9),
    ]
    docs = create_df(spark, f"{DOCUMENTS_SCHEMA}, key string, places int", rows)
    cleaned = remove_boilerplate(docs, min_sites=3, count_as="places")
    texts = [
        "our motto\n\nfirst story",
        rows[1][2],
        "two sites\n",
        "",
        "",
        "same id\n",
        "two sites\naccept cookies",
        None,
        "",
    ]
    removed_counts = [1, 0, 2, 1, 1, 1, 1, 0, 0]
    assert_rows(
        cleaned,
        [
            (*row[:2], text, "k", count)
            for row, text, count in zip(rows, texts, removed_counts)
        ],
    )
    assert not uses_python_udf(cleaned)
    assert (
        remove_boilerplate(docs, min_sites=3, drop_emptied=True).count()
        == len(rows) - 2
    )


def test_keep_originals_preserves_original_of_syndicated_text(spark, as_if_large):
    story = "a story\nthat was syndicated"
    rows = [
        (None, "a", story),
        (9, "b", story),
        (7, "c", story),
        (7, "c", story),
        (8, None, story),
    ]
    rows += [
        (1, "a", "menu\nown"),
        (2, "b", "menu"),
        (3, "c", "menu"),
        (4, None, "menu"),
    ]
    null_text_rows = [(20, "a", None), (21, "b", None), (22, "c", None)]
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows + null_text_rows)
    cleaned = remove_boilerplate(docs, 3, drop_emptied=True, keep_originals=True)
    assert_rows(
        cleaned, [(7, "c", story), (7, "c", story), (1, "a", "own"), *null_text_rows]
    )
    assert not uses_python_udf(cleaned)


def test_keep_originals_still_removes_lines_shared_with_unrelated_texts(spark):
    story = "a story that was syndicated\nand its second paragraph\nquote"
    rows = [(n, site, f"menu\n{story}\n menu") for n, site in enumerate("abc")]
    rows += [(10 + n, site, f"{story}\nedit {n}") for n, site in enumerate("def")]
    rows += [
        (20, "a", "menu\nfirst own\nquote"),
        (21, "b", "menu\nsecond own\nquote"),
        (22, "c", "menu\nthird own"),
    ]
    rows += [(30 + n, site, "menu") for n, site in enumerate("abc")]
    cleaned = remove_boilerplate(
        create_df(spark, DOCUMENTS_SCHEMA, rows),
        3,
        drop_emptied=True,
        keep_originals=True,
    )
    edits = [(10 + n, site, f"edit {n}") for n, site in enumerate("def")]
    unrelated = [
        (20, "a", "first own"),
        (21, "b", "second own"),
        (22, "c", "third own"),
    ]
    assert_rows(cleaned, [(0, "a", story), *edits, *unrelated])


def generate_line(seed, n_words=30):
    return " ".join(generate_words(seed, n_words))


def test_one_document_per_near_duplicate_cluster_keeps_its_article(spark, as_if_large):
    article = generate_line("first", 300)
    paragraphs = [generate_line(f"second {n}") for n in range(8)]
    rows = [(n, f"site{n}", f"menu {n % 2}\n{article}\nby site{n}") for n in range(50)]
    edits = [[*paragraphs[:n], f"edit {n}", *paragraphs[n + 1 :]] for n in range(8)]
    rows += [
        (100 + n, f"site{n}", "\n".join(lines))
        for n, lines in enumerate([*edits, paragraphs])
    ]
    unrelated = [(200 + n, f"site{n}", generate_line(n)) for n in range(10)]
    rows += [
        (doc_id, site, f"menu {doc_id % 2}\n{text}") for doc_id, site, text in unrelated
    ]

    cleaned = remove_boilerplate(
        create_df(spark, DOCUMENTS_SCHEMA, rows),
        keep_originals=True,
        copies_as_one=True,
    )
    originals = [
        (0, "site0", f"{article}\nby site0"),
        (108, "site8", "\n".join(paragraphs)),
    ]
    stripped_copies = [(n, f"site{n}", f"by site{n}") for n in range(1, 50)]
    stripped_copies += [(100 + n, f"site{n}", f"edit {n}") for n in range(8)]
    assert_rows(cleaned, originals + stripped_copies + unrelated)


def test_removes_long_shared_licence_from_duplicates_with_linear_work(
    spark, monkeypatch
):
    stored, sizes = line_dedup.stored, []
    monkeypatch.setattr(
        line_dedup,
        "stored",
        lambda df: sizes.append((stored_df := stored(df)).count()) or stored_df,
    )
    licence = generate_line("licence", 60)
    rows = [
        (5 * n + site, f"site{site}", f"{generate_line(n)}\n{licence}")
        for n in range(400)
        for site in range(5)
    ]
    cleaned = remove_boilerplate(
        create_df(spark, DOCUMENTS_SCHEMA, rows), drop_emptied=True, keep_originals=True
    )
    assert_rows(cleaned, [(5 * n, "site0", generate_line(n)) for n in range(400)])
    assert max(sizes) == 2 * len(rows)


def test_falls_back_to_exact_counts_when_estimates_are_near_threshold(
    spark, as_if_large
):
    """Line n appears on n sites. At these cardinalities, the sketch estimates are off by a few percent."""
    site_counts = [*range(985, 1015), 100, 1500]
    rows = [
        (site, f"site{site}", "\n".join(f"line {n}" for n in site_counts if site < n))
        for site in range(1500)
    ]
    assert_rows(
        remove_boilerplate(
            create_df(spark, DOCUMENTS_SCHEMA, rows), 1000, count_as="removed"
        ),
        deduplicate_lines_brute_force(rows, 1000),
    )


def test_handles_very_long_text_and_empty_input(spark):
    rows = [
        (0, "a", "\n".join(f"menu\nline {n}" for n in range(150_000))),
        (1, "b", "menu"),
    ]
    assert_rows(
        remove_boilerplate(
            create_df(spark, DOCUMENTS_SCHEMA, rows), 2, count_as="removed"
        ),
        deduplicate_lines_brute_force(rows, 2),
    )
    assert remove_boilerplate(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_dir):
    rows = [
        (row["doc_id"], row["source"], row["text"])
        for row in table(medium_dir, "documents")
    ]
    deduplicated_rows = {row[2]: row for row in sorted(rows, reverse=True)}.values()
    assert_rows(
        queries.line_dedup(spark, medium_dir),
        deduplicate_lines_brute_force(rows, 5, deduplicated_rows),
    )
    assert_rows(
        remove_boilerplate(
            create_df(spark, DOCUMENTS_SCHEMA, rows), 10, count_as="removed"
        ),
        deduplicate_lines_brute_force(rows, 10),
    )


def test_query_removes_line_shared_by_five_sources_and_preserves_exact_duplicate_texts(
    spark, tmp_path
):
    with_notice = [(n, f"site{n}", f"story {n}\nshared notice") for n in range(5)]
    duplicates = [
        (10 + n, f"site{n}", "a story\nthat was syndicated") for n in range(12)
    ]
    create_df(spark, DOCUMENTS_SCHEMA, with_notice + duplicates).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [(n, f"site{n}", f"story {n}", 1) for n in range(5)] + [
        (*row, 0) for row in duplicates
    ]
    assert_rows(queries.line_dedup(spark, str(tmp_path)), expected)
