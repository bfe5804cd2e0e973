"""Small test corpora. All texts are synthetic, including the malformed ones."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df, get_physical_plan

DOCUMENTS_DDL = "doc_id bigint, text string"

_SYLLABLES = "ka lo mi ren tha us po vel in or es da que bli nor été ß".split()
_STOP_WORDS = "the of and to in is it on a as".split()

# Column names that the operators use internally or in their output.
_CONFLICTING_COLUMNS = (
    "doc digest row added ids pool start end starts ends anchor count id hits kept removed score "
    "fingerprint component component_id n_words n_bytes features quality part item_id a.b"
).split()


def make_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words, determined by ``seed``."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        words = [
            (
                rng.choice(_STOP_WORDS)
                if rng.random() < 0.3
                else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
            )
            for _ in range(min(num_words, rng.randint(5, 14)))
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= len(words)
    return "".join(sentences).strip()


# Null, blank, very short, irregularly spaced, non-Latin and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "nul\x00byte, no break  \n\n  and <|endoftext|> it's 1234 é ΟΔΟΣ   x",
    "漢字だけの文です。" * 30 + "🙂",
    "x" * 30_000,
    make_prose(999, 40_000),
]


def make_document_rows(texts, first: int = 0) -> list[tuple]:
    """Build rows matching ``DOCUMENTS_DDL``, with consecutive IDs starting at ``first``."""
    return list(enumerate(texts, first))


def make_documents_df(rows) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    extra_columns = {name: lit(f"extra {name}") for name in _CONFLICTING_COLUMNS}
    return make_df(DOCUMENTS_DDL, rows).repartition(3).withColumns(extra_columns)


def make_low_quality_text(seed: int, num_words: int) -> str:
    """Generate text with one of three defects: excess symbols, all caps or repeated words."""
    rng = random.Random(seed)
    words = make_prose(seed, num_words).split()
    if seed % 3 == 0:
        return " ".join(word + rng.choice("#$%&*") * 3 for word in words)
    if seed % 3 == 1:
        return " ".join(f"{word.upper()}!!" for word in words)
    return " ".join(word for word in words[::20] for _ in range(20))


def is_one_pass(df: DataFrame) -> bool:
    """Return whether the physical plan has exactly one Python UDF call and no shuffle."""
    plan = get_physical_plan(df)
    udf_outputs = re.findall(r"ArrowEvalPython .*\[(pythonUDF[^\]]*)\]", plan)
    return (
        "Exchange" not in plan and len(udf_outputs) == 1 and "," not in udf_outputs[0]
    )
