"""Builders for small test corpora. All texts, people, numbers and addresses are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

TEXTS_SCHEMA = {"doc_id": "bigint", "text": "string"}
DOCUMENTS_SCHEMA = {
    **TEXTS_SCHEMA,
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "a b c\x1cd\x85e",
    "😀 é İ ß \x00 �",
    "1 2 3 !",
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """
    size key doc result scan verdict prediction score count draw copies target source_key host shard
    component_id text_hash item_id places capture pattern part conversation first pos col a.b
""".split()


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), TEXTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in _CONFLICTING_COLUMNS
            if name not in df.columns
        )
    )


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ba do ki lu me no pa ri su te"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}
