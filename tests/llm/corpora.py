"""Small test corpora. All text, including the toxic words, is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.sources.literals import literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key row box block shard slot score label size group part draw ids copy queue first start "
    "weight epoch threshold kept fingerprint recipe word n_tokens words turn _part _weight a.b"
).split()

TOXIC_WORDS = ("grumblewort", "snarflehead", "muckwit")


def random_text(seed: object, n_words: int, vocabulary: int = 400) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) rows; lang and source are optional."""
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return literal_table(spark, rows_with_defaults, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, blank or huge texts, mixed whitespace and duplicate IDs."""
    duplicate_text = random_text("shared", 60)
    long_text = random_text("long", 250_000, 5000)
    return [
        (5, None, None, None),
        (3, "", "en", "web"),
        (4, " \t\r\n", "fr", None),
        (9, duplicate_text, "en", "web"),
        (9, duplicate_text, "en", "web"),
        (9, random_text("same id", 30), "en", "news"),
        (-2, duplicate_text.replace(" ", " \n\x0b"), None, "news"),
        (None, duplicate_text, "en", "web"),
        (None, random_text("no id", 45), "de", "books"),
        (11, f" {duplicate_text}", "en", "web"),
        (12, duplicate_text.upper(), "en", "books"),
        (13, "Été à Zürich 東京 🚆 a\x00b \x1c ~ <|endoftext|>", "fr", "books"),
        (14, "one", "en", "web"),
        (15, "again " * 90, "en", "news"),
        (16, long_text, "en", "web"),
        (2**62, f"{long_text} end", "en", "web"),
        (17, "x" * 30_000, "en", "news"),
    ]
