"""Helpers for building small test corpora. All texts, addresses and names are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import frame

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    """_key _decision doc row key node count block shard half tokens template line found
digest n_lines_removed token_ids round_trip verdict host votes""".split()
)


def table(spark, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return frame(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark, rows: list[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def words(seed: object, n_words: int) -> list[str]:
    """Generate random words. Different seeds are very unlikely to produce a common word."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(n_words)
    ]


def generate_text(seed: object, n_words: int) -> str:
    return " ".join(words(seed, n_words))
