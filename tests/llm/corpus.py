"""Small test corpora. All text, names and numbers are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at wh".split(),
    "de": "sch ge ung ein ich ber keit tz ü ö pf zu".split(),
    "fr": "eau que ou ai ment é è ç oi elle tre la".split(),
    "ru": "ст но то ра ко ен ов пр ли ка ы ж".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc finding kept start length ids bucket cell label owner version spans shard tie text_key "
    "salt other n_words perplexity sketch hash place draw signature _hash"
).split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate synthetic sentences in which short words are frequent."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 2, 3, 4])))
        return rng.choice([word] * 12 + [word.capitalize(), f"{word},", f"{word}.\n"])

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text: str, fraction: float, seed: int) -> str:
    """Replace a fraction of the words in the text with unique tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), round(fraction * len(words))):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "x"),
    (
        9005,
        "İstanbul ΟΔΟΣ J̌ É é straße 日本語のテキスト 😀  \x1c nul\x00byte it's (so), ...",
    ),
    (9006, "a" * 5000),
    (9007, "again " * 400),
    (9008, generate_text(9008, 30_000)),
    (9009, generate_text(9009, 40)),
    (9009, generate_text(9009, 40)),
    (9010, generate_text(9010, 40)),
    (9010, generate_text(9011, 40)),
    (None, generate_text(9009, 40)),
    (None, None),
    (-(1 << 62), generate_text(9012, 40)),
]


def create_df(
    spark: SparkSession, rows: list[tuple], columns: str = "doc_id text"
) -> DataFrame:
    """Create a three-partition DataFrame with one integer column followed by string columns."""
    id_column, *string_columns = names = columns.split()
    schema = pa.schema(
        [(id_column, pa.int64()), *((name, pa.string()) for name in string_columns)]
    )
    table = pa.Table.from_pylist(
        [dict(zip(names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table).repartition(3)


def documents(
    spark: SparkSession, rows: list[tuple], columns: str = "doc_id text"
) -> DataFrame:
    """Like ``create_df``, but also add a column for each of ``CONFLICTING_COLUMN_NAMES``."""
    return create_df(spark, rows, columns).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )
