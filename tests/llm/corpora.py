"""Small synthetic corpora for tests."""

import random
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_table, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Per language: stop words, and the syllables used to generate all other words.
_LANGUAGES = {
    "en": ("the of and to in is that it", "th ing er wh ould ight ly ness sh ow ea ck"),
    "de": ("der die und ist nicht zu mit", "sch ung keit ei ü ö lich ge ver pf tz ach"),
    "ru": ("и в не на что он как это", "ст ов ни ра ко ль ен ть пр ож ще ый"),
}

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = (
    "kept key row score count words content range rate copy node bucket digest spans ids "
    "text_hash reason length name cell place Terms"
).split()


@cache
def _generate_vocabulary(lang: str) -> list[str]:
    rng = random.Random(lang)
    syllables = _LANGUAGES[lang][1].split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(1500)]


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    """Generate sentences totalling ``num_words`` words, about a third of them stop words."""
    rng = random.Random(seed)
    stop_words = _LANGUAGES[lang][0].split()
    words = []
    for i in range(num_words):
        word = rng.choice(
            stop_words if rng.random() < 0.35 else _generate_vocabulary(lang)
        )
        words.append({0: word.capitalize(), 11: f"{word}."}.get(i % 12, word))
    return " ".join(words)


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts, lang: str = "en") -> DataFrame:
    return make_df(
        spark,
        [(i, text, lang, "web") for i, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, and duplicate rows and IDs."""
    return [
        (1001, None, "en", "web"),
        (1002, "", None, "web"),
        (1003, " \t\n\v\f\r", "en", None),
        (None, generate_text(1004), "en", "web"),
        (1005, generate_text(1005), "en", "books"),
        (1005, generate_text(1005), "en", "books"),
        (1006, generate_text(1006), None, None),
        (1006, generate_text(1007), "en", "web"),
        (1008, generate_text(1008, 40_000), "en", "books"),
        (1009, "x" * 100_000, "en", "web"),
        (1010, "😀 İ ǅ a b \x00 \x1c\x85 ¶ <|endoftext|> É", "en", "web"),
        (None, None, None, None),
    ]


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns(
        {name: lit("extra") for name in [*_INTERNAL_COLUMN_NAMES, "a.b c"]}
    )


def make_edge_case_df(spark: SparkSession, extra_rows: list[tuple] = ()) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, [*extra_rows, *make_edge_case_rows()], DOCUMENTS_SCHEMA)
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create("documents")
        assert_same_table(actual_df.toArrow(), pa.table(connection.sql(sql)))
