"""Small test corpora. All text in this directory is synthetic, including the toxic examples."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from cargolake.sources.literals import literal_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    """doc key_id key_hash turn copies size spans rest fingerprint score ids weight
    target start bytes toxic language _salt _range""".split()
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tu sa vé dor ni plu"
) -> str:
    """Generate random pseudo-words with no repeated sequence long enough to affect the tests."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "Two words",
    "1234 5678 !!!",
    "It's they'll 'tis ''s   spaced\n\n  out  x　　y z\x85",
    "Straße İstanbul ΟΔΟΣ é ́ 日本語のテキスト 😀😀 \x00 \x1c�",
    "<|endoftext|> in  <|endoftext|>s <|startoftext|>the<|endoftext| text, ends.",
    "a" * 3000,
    "ab " * 700,
    generate_text(1, 300).replace(" ", ""),
    generate_text(2, 30_000),
]

EDGE_CASE_ROWS = [
    *((doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (20, generate_text(3, 150), None, None),
    (21, generate_text(4, 150), "de", "books"),
    (21, generate_text(4, 150), "de", "books"),
    (22, generate_text(5, 150), "de", "books"),
    (22, generate_text(6, 150), "de", ""),
    (None, generate_text(7, 150), "fr", "web"),
    (None, None, None, None),
    (-(2**63), generate_text(8, 90), "fr", "web"),
    (2**63 - 1, generate_text(8, 90), "fr", "web"),
]


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame from (id, text, lang, source) tuples."""
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return literal_table(spark, DOCUMENT_SCHEMA, rows_with_length).repartition(3)


def make_numbered_docs(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return table(
        spark, ((doc_id, text, "en", "web") for doc_id, text in enumerate(texts))
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add extra columns that an operator must neither read nor modify."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return docs.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})
