"""Tests for the matching jobs on small inputs, with hand-computed results covering ties and nulls."""

import datetime as dt

from peneira.plans.matching import identities, spellings
from tests.small_tables import make_application_forms, january_date, rows, tax_id
from tests.support import assert_rows

OLDER, NEWER = "applicants_a", "applicants_b"


def test_identity_resolution_is_transitive_and_ignores_email_shared_by_eleven_people(
    run_on,
):
    chain = [
        (None, None, "no address"),
        (1, None, " A@example.org"),
        (2, None, "a@example.org"),
        (None, None, None),
    ]
    shared_emails = [
        (100 * size + n, None, f"{size}@example.org")
        for size in (10, 11)
        for n in range(size)
    ]
    newer_forms = make_application_forms(
        "email2",
        (None, None, "b@example.org"),
        (2, None, "b@example.org"),
        (None, None, "no address"),
    )
    result = run_on(
        identities.resolve_applicant_identities,
        applicants_a=make_application_forms("email2", *chain, *shared_emails),
        applicants_b=newer_forms,
    )

    singletons = [
        (OLDER, 0),
        (OLDER, 3),
        (NEWER, 2),
        *((OLDER, row) for row in range(14, 25)),
    ]
    expected = [(*row, *row, 1) for row in singletons] + [
        (OLDER, row, OLDER, 4, 10) for row in range(4, 14)
    ]
    expected += [
        (*row, OLDER, 1, 4) for row in ((OLDER, 1), (OLDER, 2), (NEWER, 0), (NEWER, 1))
    ]
    assert_rows(result, expected)


def test_golden_record_uses_latest_value_per_field(run_on):
    columns = "nome2 cidade cep laudo"
    older_forms = make_application_forms(
        columns,
        (1, 5, "older", "recife"),
        (1, 2, "early", "natal", "1", "unfit"),
        (1, None, "x", "x", "2"),
    )
    result = run_on(
        identities.applicant_golden_records,
        applicants_a=older_forms,
        applicants_b=make_application_forms(columns, (1, 5, "newer")),
    )
    assert_rows(
        result,
        [
            (
                OLDER,
                0,
                tax_id(1),
                "Newer",
                None,
                "00000001",
                "Recife",
                january_date(5),
                1,
                4,
            )
        ],
    )


def test_city_spellings_cluster_transitively_unless_short_and_break_ties_lexicographically(
    run_on,
):
    cities = rows(
        "cidade", "recife", "recifi", "racifi", "belém", "BELÉM", "belem", "belen", None
    )
    expected = [(city, 1, "Racifi", 3) for city in ("Recife", "Recifi", "Racifi")]
    expected += [
        ("Belém", 2, "Belém", 2),
        ("Belem", 1, "Belém", 2),
        ("Belen", 1, "Belen", 1),
    ]
    assert_rows(run_on(spellings.cluster_city_spellings, applicants_a=cities), expected)


def test_similar_names_require_same_birth_date(run_on):
    people = [
        (name, "02/01/2000")
        for name in ("inês lima", "ines lima", "inez lim", "unrelated", None)
    ]
    people += [("ines lina", "03/01/2000"), ("ines lima", None), ("ines lina", None)]
    result = run_on(
        spellings.similar_applicant_names,
        applicants_a=rows("nome2 data_nascimento", *people),
    )
    pairs = [
        ("Ines Lima", "Inês Lima", 0),
        ("Ines Lima", "Inez Lim", 2),
        ("Inez Lim", "Inês Lima", 2),
    ]
    assert_rows(result, [(dt.date(2000, 1, 2), *pair) for pair in pairs])
