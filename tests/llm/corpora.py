"""Small test corpora and shared helpers. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *"row doc_key words lines term position start size offset block rank group line place".split(),
    *"kept hash n_words host classes weight taken shuffle_key text_key _range _kept a.b".split(),
)
EDGE_CASE_DOCS: list[Doc] = [
    (-7, None),
    (-6, ""),
    (-5, " \t\r\n\x0b\x0c"),
    (-4, "İ ÄÖ ß 😀 no break \x00   end"),
    (None, "a row without an id"),
    (None, None),
    (-3, "one id with two texts"),
    (-3, "the other text of that id"),
    (-2, "a row that comes twice"),
    (-2, "a row that comes twice"),
]


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 100_000) -> str:
    """Generate random text in which every third word is a stop word."""
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if i % 3 == 2
            else f"w{rng.randrange(vocab_size)}"
        )
        for i in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def table(
    spark: SparkSession, rows: list, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns to test name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def to_multiset(data: DataFrame | Iterable) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    rows = data.collect() if isinstance(data, DataFrame) else data
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
