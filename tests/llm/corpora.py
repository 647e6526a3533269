"""Small test corpora. All texts here are synthetic."""

import random
import re

import pyarrow.parquet as pq
from hypothesis import strategies as st

from tests.support import create_df, get_executed_plan

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "It's 12 o'clock, isn't it?\r\n\r\nWE'LL see  <|endoftext|>  you<|startoftext|>",
    "no\u00a0break \u2003 \u3000wide\x85next\x1cline\u2028 ",
    "İstanbul ΟΔΟΣ straße J\u030c e\u0301 \u0558\u088f 漢字かな 😀👩\u200d👩\u200d👧 \x00 \ufeff",
    "a" * 5_000 + " " * 300 + "=" * 700,
]

# Fragments that, when concatenated, exercise every kind of token boundary.
_FRAGMENTS = [
    *"aZé'.,!?<1 \n\t\r\x0b\x1c\x85\u00a0\u2003\u0301\u030cΣ漢😀",
    " ",
    "the",
    "'s",
    "'LL",
    "J",
    "<|endoftext|>",
]
tokenizer_texts = st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map(
    "".join
) | st.text(max_size=20)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, length: int) -> list[str]:
    """Generate random words from a vocabulary large enough that two texts rarely share a bigram."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 6)))
        for _ in range(length)
    ]


def documents(spark, texts, **columns):
    """Create one document per text, with IDs from 0. Each extra column is given as a function of the ID."""
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            **{name: fn(doc_id) for name, fn in columns.items()},
        }
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def uses_python_udf(df) -> bool:
    return re.search("Python|Pandas|InArrow", get_executed_plan(df)) is not None
