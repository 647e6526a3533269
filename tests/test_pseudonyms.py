"""Tests for pseudonymisation. All secrets, names and tax IDs in this file are synthetic."""

import hmac
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from peneira.cli import main
from peneira.functions import keyed
from peneira.functions.missing import MISSING_TOKENS
from peneira.plans.privacy import pseudonyms
from peneira.sinks.parquet_table import ParquetTable
from tests.support import assert_rows, create_df

SECRET = b"made up for this test only"


def expected_pseudonym(value, secret=SECRET):
    if value is None or value in MISSING_TOKENS:
        return value
    digest = hmac.digest(secret, f"text:{value.strip(' ').lower()}".encode(), "sha256")
    return digest.hex()[:32] + "@example.com" * ("@" in value)


def verdict(tax_id):
    if tax_id is None or tax_id in MISSING_TOKENS:
        return "missing"
    if not re.fullmatch("[0-9]{11}", digits := re.sub("[.-]", "", tax_id)):
        return "malformed"
    check_digits = [
        sum(int(digit) * (n + 1 - i) for i, digit in enumerate(digits[:n]))
        * 10
        % 11
        % 10
        for n in (9, 10)
    ]
    return (
        "placeholder"
        if len(set(digits)) == 1
        else "valid" if "%d%d" % tuple(check_digits) == digits[9:] else "bad_check"
    )


def test_pseudonymisation_masks_pii_and_preserves_joins_and_tax_id_validity(
    spark, odd_dir
):
    rows_by_key = {
        row[:2]: row
        for row in pseudonyms.pseudonymise_source_tables(
            spark, odd_dir, SECRET
        ).collect()
    }
    replacements = set()
    for table_name, columns in pseudonyms.SUMMARY_COLUMNS.items():
        for raw in pq.read_table(f"{odd_dir}/{table_name}.parquet").to_pylist():
            masked = rows_by_key.pop((table_name, str(raw[columns["record"]])))
            tax_id = raw.get(columns.get("tax_id"))
            assert (masked.name, masked.email) == (
                expected_pseudonym(raw[columns["name"]]),
                expected_pseudonym(raw.get(columns.get("email"))),
            )
            if verdict(tax_id) in ("valid", "bad_check"):
                assert (
                    re.sub("[0-9]", "0", masked.tax_id) == re.sub("[0-9]", "0", tax_id)
                    and masked.tax_id != tax_id
                )
                replacements.add(
                    (re.sub("[.-]", "", tax_id), re.sub("[.-]", "", masked.tax_id))
                )
            else:
                assert masked.tax_id == (
                    "x" if verdict(tax_id) == "malformed" else tax_id
                )
            assert (
                verdict(masked.tax_id)
                == verdict(tax_id)
                == (masked.verdict or "missing")
            )
    assert (
        not rows_by_key
        and [len(set(side)) for side in zip(*replacements)] == [len(replacements)] * 2
    )


def test_pseudonymise_preserves_schema_and_keeps_secret_out_of_query_plan(spark):
    secret = SECRET * 3
    values = ["Brasil", " Ana@Example.org", "undefined", None]
    df = create_df(
        spark,
        "n int, foto string, pais string, nome_mae string",
        [(1, "a.jpg", value, value) for value in values],
    )
    masked_df = pseudonyms.pseudonymise(df, secret)
    masked_values = [expected_pseudonym(value, secret) for value in values]
    assert_rows(
        masked_df,
        [
            (1, None, country, name)
            for country, name in zip(["Brasil", *masked_values[1:]], masked_values)
        ],
    )
    assert masked_df.dtypes == df.dtypes and not re.search(
        "(?i)(36|5c){8}", masked_df._jdf.queryExecution().toString()
    )
    with pytest.raises(ValueError, match="could be guessed"):
        pseudonyms.pseudonymise(df, b"short")


def test_person_number_never_maps_to_placeholder(spark, monkeypatch):
    monkeypatch.setattr(keyed, "_enciphered", lambda key, number: number + 1)
    numbers_df = create_df(spark, "digits string", zip(["11111111110", "00000000005"]))
    masked_df = numbers_df.select(
        keyed.other_person_number(F.lit(None), F.col("digits"))
    )
    assert_rows(masked_df, zip(["11111111112", "00000000006"]))


def test_no_copy_is_replaced_if_any_fails_validation(spark, folder, monkeypatch):
    tables = {
        "plain": spark.range(2),
        "people": create_df(spark, "cpf string", zip(["52998224725", "123"])),
    }
    monkeypatch.setattr(
        pseudonyms, "other_person_number", lambda key, digits: F.lit("12345678900")
    )
    with pytest.raises(RuntimeError, match="copy of people differs"):
        pseudonyms.write_pseudonymized_copies(tables, folder, SECRET)
    assert not ParquetTable(folder / "plain").exists()


def test_pseudonymise_command_requires_secret(monkeypatch, capsys):
    monkeypatch.delenv(pseudonyms.SECRET_ENV_VAR, raising=False)
    with pytest.raises(SystemExit):
        main(["pseudonymise", "copies", "--data-dir", "raw"])
    assert pseudonyms.SECRET_ENV_VAR in capsys.readouterr().err
