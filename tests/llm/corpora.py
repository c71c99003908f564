"""Small synthetic corpora for the tests."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "one",
    "  two  words  ",
    "12345 !!! ???",
    "nul\x00 and\x1c separators\x85 no\u00a0break\u2028line\u3000wide",
    "Straße İstanbul ǅ ſ K e\u0301 😀😀 👩‍👩‍👧 漢字かな \ufffd \U0010ffff",
    "it's they'RE we've ''s 'll\r\n\r\n  x   \n y\t\tz   ",
    "a <|endoftext|> b<|endoftext|><|endoftext|>  <|endoftext <unk> <s> ▁▁x",
    "new letters a\u088fb a\U000323b0's 1\U00011de02",
    "a" * 20_000,
    "ha " * 5_000,
]


def random_text(rng: Random, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate a text of random words, so that two texts are unlikely to share a passage."""
    return " ".join(_word(rng.randrange(vocabulary)) for _ in range(num_words))


def with_words_replaced(rng: Random, text: str, count: int) -> str:
    """Return a near-duplicate of ``text`` with ``count`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = _word(rng.randrange(10**6, 10**7))
    return " ".join(words)


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs default to a sequence from 0."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    return spark.createDataFrame(table).repartition(3)


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, ordered by ``doc_id``."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def words_of(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def _word(word_id: int) -> str:
    syllable = "bdfgklmnprst"[word_id % 12] + "aeiou"[word_id // 12 % 5]
    return syllable + (_word(word_id // 60) if word_id >= 60 else "")
