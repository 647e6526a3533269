"""The pruned search must return the same links as a brute-force comparison. All personal data is synthetic."""

import random

import pytest

from peneira.plans.models import link_search, linking
from peneira.plans.models.link_search import (
    MATCH_FEATURES,
    BLOCKING_KEYS,
    LinearLinkScorer,
)
from peneira.plans.models.linking import RecordLinkage
from peneira.workspace import materialize
from tests.plain_python import edit_distance
from tests.support import assert_rows, create_df

PROFILE_TYPE = "struct<name: string, birthday: int, city: string, email: string>"
TYPICAL_SEARCH = LinearLinkScorer(
    -45, dict(zip(MATCH_FEATURES, (30, 25, 8, 20, 12, 10)))
)
ADVERSARIAL_SEARCH = LinearLinkScorer(
    3, dict(zip(MATCH_FEATURES, (-4, 0, 8, 8, -8, -3)))
)


def build_linkage(spark, students, applicants):
    students_df = create_df(
        spark, f"IdEstudante string, student {PROFILE_TYPE}", students
    )
    return RecordLinkage.of(
        students_df,
        create_df(spark, f"person_no string, applicant {PROFILE_TYPE}", applicants),
    )


def extract_features(name, birthday, city, email):
    first, *_, last = (name.split() * 2) if name else (None, None)
    mailbox = email and email.partition("@")[0]
    return dict(
        name=name,
        birthday=birthday,
        city=city,
        email=email,
        first_name=first,
        last_name=last,
        mailbox=mailbox,
    )


def keys(features):
    return {
        (key, *values)
        for key in BLOCKING_KEYS
        if None not in (values := [features[field] for field in key])
    }


def link_brute_force(students, applicants, scorer):
    candidates = [
        (person_no, features := extract_features(*profile), keys(features))
        for person_no, profile in applicants
    ]
    blocks = {
        key: {
            person_no
            for person_no, _, applicant_keys in candidates
            if key in applicant_keys
        }
        for *_, blocking_keys in candidates
        for key in blocking_keys
    }

    def score_feature(feature, left, right):
        if left is None or right is None:
            return 0
        return (
            max(-1, 1 - edit_distance(left, right) / 4)
            if feature in ("name", "city")
            else 2 * (left == right) - 1
        )

    for student_id, profile in students:
        student, scores = extract_features(*profile), []
        for person_no, applicant, applicant_keys in candidates:
            if shared_keys := keys(student) & applicant_keys:
                feature_scores = [
                    score_feature(feature, student[feature], applicant[feature])
                    for feature in MATCH_FEATURES[:-1]
                ]
                feature_scores.append(any(len(blocks[key]) == 1 for key in shared_keys))
                scores.append(
                    (
                        scorer.intercept
                        + sum(
                            a * b
                            for a, b in zip(feature_scores, scorer.weights.values())
                        ),
                        person_no,
                    )
                )
        if scores and max(scores)[0] >= 0:
            yield student_id, max(scores)[1]


@pytest.mark.parametrize(
    ("search", "block_size"),
    [(TYPICAL_SEARCH, 1), (TYPICAL_SEARCH, 1_000), (ADVERSARIAL_SEARCH, 4)],
)
def test_links_match_brute_force_with_nulls_and_typos(
    spark, monkeypatch, search, block_size
):
    rng = random.Random(1)
    choices = (
        ["ana lima"] * 4 + ["ana limo", "ana b lima", "ama lima", "ana sousa", None],
        [20000102] * 3 + [20000103, 19990101, None],
        ["natal", "natol", "nata", "xxtal", "porto alegre", None],
        [f"{n}@example.org" for n in range(12)] + [None] * 6,
    )
    students = [(f"S{n}", tuple(map(rng.choice, choices))) for n in range(120)]
    applicants = list(
        {(str(rng.randrange(150)), tuple(map(rng.choice, choices))) for _ in range(200)}
    )
    monkeypatch.setattr(link_search, "BLOCK_SIZE", block_size)
    monkeypatch.setattr(link_search, "TILE_SIZE", 10)
    links_df = build_linkage(spark, students, applicants).links(search)
    assert_rows(
        links_df.drop("confidence"), link_brute_force(students, applicants, search)
    )


def test_comparisons_per_student_are_bounded_when_names_are_identical(
    spark, monkeypatch
):
    """A third of the students match by email, a third by a misspelled city, and a third have only a name."""
    rng = random.Random(1)
    comparison_counts = []
    original_with_evidence = link_search.with_evidence
    cities = ["".join(rng.choices("abcdefghilmnoprstuv", k=12)) for _ in range(2_000)]
    applicants = [
        (str(n), ("ana lima", 20000102, city, f"{n}@example.org"))
        for n, city in enumerate(cities)
    ]
    students = []
    for n, city in enumerate(cities):
        misspelled_city = (
            city[: n % 11]
            + ("x", "", "x" + city[n % 11])[n // 3 % 3]
            + city[n % 11 + 1 :]
        )
        attributes = [
            (None, None, f"{n}@example.org"),
            (20000102, misspelled_city, None),
            (None, None, None),
        ][n % 3]
        students.append((f"S{n}", ("ana lima", *attributes)))

    monkeypatch.setattr(
        link_search,
        "with_evidence",
        lambda df: comparison_counts.append(df.count()) or original_with_evidence(df),
    )
    links_df = build_linkage(spark, students, applicants).links(TYPICAL_SEARCH)
    assert_rows(
        links_df.drop("confidence"),
        [(f"S{n}", str(n)) for n in range(2_000) if n % 3 < 2],
    )
    assert sum(comparison_counts) <= 16 * len(students)


def test_materialized_profile_count_is_linear_in_input_size(spark, monkeypatch):
    """Forty applicants share each birthday and first name, and half of the students match an applicant."""
    rng, materialized_dfs = random.Random(1), []

    def make_profile(n):
        name, city = (
            "".join(rng.choices("abcdefghilmnoprstuv", k=16)) for _ in range(2)
        )
        return f"ana {name}", 20000101 + n % 5, city, f"{name}@example.org"

    applicants = [(str(n), make_profile(n)) for n in range(200)]
    students = [
        (f"S{n}", make_profile(n) if n % 2 else applicants[n][1]) for n in range(200)
    ]
    for module in (linking, link_search):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
        )
    links_df = build_linkage(spark, students, applicants).links(TYPICAL_SEARCH)
    assert_rows(
        links_df.drop("confidence"), [(f"S{n}", str(n)) for n in range(0, 200, 2)]
    )
    n_profiles = sum(
        df.count()
        for df in materialized_dfs
        if {"student", "applicant"} & set(df.columns)
    )
    assert n_profiles <= 2 * (len(students) + len(applicants))
