"""Record linkage between students and applicants without using the tax id.

A logistic regression model learns the match feature weights from students with a valid tax id. Each student is
then linked to the highest-scoring applicant among all who share a blocking key, regardless of block size.
``link_search`` uses score bounds to find that applicant with few comparisons.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.dates import to_utc_date
from peneira.functions.expressions import column
from peneira.functions.identifiers import email_address, tax_id_verdict
from peneira.functions.missing import empty_to_null
from peneira.functions.text import fold
from peneira.operators.columns import cleaned, union_by_name
from peneira.operators.grouping import top_per_group
from peneira.operators.skew import lookup
from peneira.plans.models.link_search import (
    MATCH_FEATURES,
    LinearLinkScorer,
    lookup_by_block,
    filter_to_searched_blocks,
    build_blocking_keys,
    materialize_match_features,
    with_evidence,
)
from peneira.plans.models.training import (
    SCORE_DECIMALS,
    LinearModel,
    ModelStore,
    held_out,
)
from peneira.plans.reports.selection import read_applications
from peneira.records.collections import STUDENTS
from peneira.sinks.parquet_table import ParquetTable
from peneira.sources.raw_tables import read_raw
from peneira.workspace import materialize, new_scratch_location

# For training, each labelled student is paired with at most this many arbitrary applicants per block.
TRAINING_PAIRS_PER_BLOCK = 8
# Each is also paired with an applicant from one of this many hash buckets, so there are always negative examples.
N_BUCKETS = 16
# Fixed-point scale: model weights (in log-odds) are multiplied by this and rounded to integers.
SCORE_SCALE = 10_000
MATCH_MODEL = LinearModel(MATCH_FEATURES, categories=(), label="is_match", binary=True)


def _normalized_profile(name: str, birth_date: Column, city: str, email: str) -> Column:
    """Build a struct of the four comparison fields, normalizing case, accents and whitespace."""
    name, city = (
        empty_to_null(F.trim(F.regexp_replace(fold(text), r"[^\p{L}\p{N}]+", " ")))
        for text in (name, city)
    )
    # The sources disagree on the order of day and month, so compare them as an unordered pair.
    day = F.dayofmonth(birth_date)
    month = F.month(birth_date)
    birthday = (
        F.year(birth_date) * 10_000 + F.least(day, month) * 100 + F.greatest(day, month)
    )
    fields = (
        name.alias("name"),
        birthday.alias("birthday"),
        city.alias("city"),
        email_address(email).alias("email"),
    )
    return F.struct(*fields)


def _materialize_blocks(block_members: DataFrame) -> DataFrame:
    """Materialize each ``block`` with its size (``n_members``) and a single-person flag (``is_exclusive``)."""
    aggs = F.count("*").alias("n_members"), (F.min("person") == F.max("person")).alias(
        "is_exclusive"
    )
    return materialize(block_members.groupBy("block").agg(*aggs))


def _is_oversized_block() -> Column:
    return column("n_members") > TRAINING_PAIRS_PER_BLOCK


def _materialize_candidates(
    profiles: DataFrame, block_members: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Materialize the profiles in searched blocks, with their exclusive blocks and oversized blocks (``crowds``)."""
    conditions = {"own_blocks": column("is_exclusive"), "crowds": _is_oversized_block()}
    aggs = (
        F.collect_list(F.when(condition, column("block"))).alias(name)
        for name, condition in conditions.items()
    )
    profile_blocks = (
        lookup_by_block(block_members.drop("person"), blocks, "profile_id")
        .groupBy("profile_id")
        .agg(*aggs)
    )
    applicant = (
        column("applicant")
        .withField("own_blocks", column("own_blocks"))
        .alias("applicant")
    )
    return materialize(
        profiles.join(profile_blocks, "profile_id").select(
            "profile_id", "person_no", applicant, "crowds"
        )
    )


@dataclass(frozen=True)
class RecordLinkage:
    """Applicant ``profiles`` and match features for the initial candidate pairs of each block (``first_pairs``).

    For blocks not fully covered by those pairs, ``searches`` holds the students and ``members`` the applicants.
    """

    profiles: DataFrame
    first_pairs: DataFrame
    searches: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, students: DataFrame, applicants: DataFrame) -> RecordLinkage:
        """Build from ``student`` profiles by ``IdEstudante`` and ``applicant`` profiles by ``person_no``.

        Each record belongs to many blocks, so blocks hold only ids and profiles are joined onto the candidate pairs.
        """
        profile_id = F.xxhash64("person_no", F.to_json("applicant")).alias("profile_id")
        profiles = applicants.select("person_no", "applicant", profile_id)
        applicant_blocks = build_blocking_keys("applicant").block
        keyed_students = materialize(
            students.withColumn("keys", build_blocking_keys("student"))
        )
        student_keys = keyed_students.select("IdEstudante", F.inline("keys"))

        person_hash = F.when(
            column("person_no").isNotNull(), F.xxhash64("person_no")
        ).alias("person")
        applicant_keys = profiles.select(
            "profile_id", person_hash, F.explode(applicant_blocks).alias("block")
        )
        block_members = materialize(
            filter_to_searched_blocks(student_keys, applicant_keys)
        )
        blocks = _materialize_blocks(block_members)
        candidates = _materialize_candidates(profiles, block_members, blocks)
        searches = materialize(
            lookup_by_block(student_keys, blocks, "IdEstudante").dropna(
                subset="n_members"
            )
        )

        sampled_members = top_per_group(
            block_members,
            ["block"],
            [F.col("profile_id")],
            TRAINING_PAIRS_PER_BLOCK,
            "rank",
        )
        block_pairs = lookup_by_block(
            searches, sampled_members.select("block", "profile_id"), "IdEstudante"
        )
        pair_ids = materialize(
            block_pairs.select("IdEstudante", "profile_id").distinct()
        )
        candidate_pairs = lookup(
            pair_ids, candidates.drop("crowds"), ["profile_id"], ["IdEstudante"]
        )
        student = column("student").withField("blocks", F.col("keys.block"))
        student_profiles = keyed_students.withColumn("student", student).drop("keys")
        return cls(
            profiles.where(F.size(applicant_blocks) > 0),
            materialize_match_features(
                candidate_pairs.join(student_profiles, "IdEstudante")
            ),
            searches.where(_is_oversized_block()).join(student_profiles, "IdEstudante"),
            candidates.withColumn("block", F.explode("crowds")).drop("crowds"),
        )

    def train(self, students: DataFrame, store: ModelStore) -> LinearLinkScorer:
        """Fit and save the model on students who have a ``known_person`` and are not ``held_out``.

        If there is no usable training data, the returned scorer rejects every pair.
        """
        negative_sample = F.min_by(
            F.struct("person_no", "applicant"), "profile_id"
        ).alias("stranger")
        negatives = self.profiles.groupBy(
            F.pmod("profile_id", N_BUCKETS).alias("lot")
        ).agg(negative_sample)
        sampled = students.withColumn(
            "lot", F.pmod(F.xxhash64("IdEstudante"), N_BUCKETS)
        ).join(F.broadcast(negatives), "lot")
        null_blocks = F.lit(None).cast("array<bigint>")
        negative_pairs = sampled.select(*students.columns, "stranger.*").withColumns(
            {
                "student": column("student").withField("blocks", null_blocks),
                "applicant": column("applicant").withField("own_blocks", null_blocks),
            }
        )
        pairs = union_by_name(self.first_pairs, with_evidence(negative_pairs))
        MATCH_MODEL.train(
            pairs.where("not held_out").withColumn(
                "is_match", F.expr("known_person = person_no")
            ),
            store,
        )
        if (model := store.load(LogisticRegressionModel)) is None:
            return LinearLinkScorer(-1, dict.fromkeys(MATCH_FEATURES, 0))
        intercept, *weights = (
            round(SCORE_SCALE * value)
            for value in (model.intercept, *model.coefficients.toArray())
        )
        return LinearLinkScorer(intercept, dict(zip(MATCH_FEATURES, weights)))

    def links(self, scorer: LinearLinkScorer) -> DataFrame:
        """Return ``linked_person`` and ``confidence`` for students whose best match has a probability above 0.5."""
        best_matches = scorer.best_matches(
            self.searches, self.members, self.first_pairs
        )
        confidence = F.round(
            1 / (1 + F.exp(-F.col("best.score") / SCORE_SCALE)), SCORE_DECIMALS
        ).alias("confidence")
        return best_matches.select(
            "IdEstudante", F.col("best.person_no").alias("linked_person"), confidence
        )


def student_links(
    documents: DataFrame,
    applications: DataFrame,
    store: ModelStore,
    links: ParquetTable,
) -> None:
    """Train with valid tax ids as ground truth, link all students, and overwrite ``links``."""
    current = STUDENTS.current(
        documents, ["cpf", "nome", "dataNascimento", "cidade", "email"]
    )
    students = materialize(
        current.select(
            "IdEstudante",
            F.when(cleaned("cpf", tax_id_verdict) == "valid", column("cpf")).alias(
                "known_person"
            ),
            held_out("IdEstudante"),
            _normalized_profile(
                "nome", to_utc_date("dataNascimento"), "cidade", "email"
            ).alias("student"),
        )
    )
    applicant = _normalized_profile(
        "nome2", column("dataNascimento"), "cidade", "email2"
    ).alias("applicant")
    applicants = materialize(applications.select("person_no", applicant).distinct())

    linkage = RecordLinkage.of(students, applicants)
    links.replace(
        students.drop("student").join(
            linkage.links(linkage.train(students, store)), "IdEstudante", "left"
        )
    )
    store.report(_evaluate_links(links.read(), applicants))


def _evaluate_links(links: DataFrame, applicants: DataFrame) -> dict:
    """Compute link precision and recall on held-out students with a valid tax id."""
    applicant_ids = applicants.select(
        column("person_no").alias("known_person"), F.lit(True).alias("applied")
    ).distinct()
    holdout_df = lookup(
        links.where("held_out and known_person is not null"),
        applicant_ids,
        ["known_person"],
        ["IdEstudante"],
    )
    n_correct = F.count_if(column("linked_person") == column("known_person"))
    metrics = holdout_df.agg(
        F.count("applied").alias("n_held_out"),
        F.try_divide(n_correct, F.count("linked_person")).alias("precision"),
        F.try_divide(n_correct, F.count("applied")).alias("recall"),
    )
    return metrics.first().asDict()


def link_students_to_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each student to an applicant by name, birth date, city and e-mail, for when the tax id is unusable."""
    folder = new_scratch_location(spark, "student-links")
    links = ParquetTable(folder / "links")
    applications = read_applications(
        spark, data_dir, ["nome2", "dataNascimento", "cidade", "email2"]
    )
    student_links(
        read_raw(spark, data_dir, "students"), applications, ModelStore(folder), links
    )
    return links.read()
