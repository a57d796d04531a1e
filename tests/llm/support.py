"""Helpers for building small synthetic test corpora with deliberate edge cases."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanlens.operators.frames import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\0",
    "12 + 3 = 15!",
    "a",
    "ÉCOLE İß 🙂 漢字",
    "ha " * 50_000,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "row bucket size count digest component kept hash prefix words block shard local_depth score "
    "seed start item label rank segment state turns token_ids n_tokens quality whole"
).split()


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words from a vocabulary large enough to avoid accidental phrase overlap."""
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def generate_sentence(
    rng: random.Random, syllables: Sequence[str], word_count: int
) -> str:
    """Generate a sentence of random words built from the given syllables."""
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(word_count)
    )
    return " ".join(random_words).capitalize() + "."


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.withColumns({name: lit("extra") for name in _CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) pairs, adding conflicting columns."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )
