import pytest

from peneira.llm import key_filter


@pytest.mark.parametrize(
    "words, most_doubtful", [(key_filter.FILTER_WORDS, 510), (4, 5_000)]
)
def test_no_false_negatives_even_when_filter_is_saturated(
    spark, monkeypatch, words, most_doubtful
):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", words)
    splits = key_filter.split_by_keys(
        spark.range(5_000).toDF("key"), spark.range(500).toDF("key")
    )
    candidates, unmatched = ([key for (key,) in df.collect()] for df in splits)
    assert sorted(candidates + unmatched) == list(range(5_000))
    assert set(range(500)) <= set(candidates) and len(candidates) <= most_doubtful
