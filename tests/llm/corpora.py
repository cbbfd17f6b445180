"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from reelhouse.operators.frames import create_literal_df

SYLLABLES = "ba ke li mo nu ra se ti vo zu dé ña".split()
FUNCTION_WORDS = "the and of to in that with".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "text_hash score size digest block stays row stratum draw copies rate words n_words kept toxic "
    "threshold rejected contaminated segment _key _plan _copy _range _base _share _rank count"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ÉCOLE école École nbsp   \U0001f600\U0001f600 日本語",
    "a\x00b <|endoftext|> don't  'll\n\n\nend ",
]


def prose(random: Random, words: int) -> str:
    """Generate sentences of synthetic words mixed with function words."""
    sentences = []
    while words > 0:
        length = min(words, random.randint(5, 14))
        sentence = " ".join(
            (
                random.choice(FUNCTION_WORDS)
                if random.random() < 0.3
                else "".join(random.choices(SYLLABLES, k=random.randint(2, 3)))
            )
            for _ in range(length)
        )
        sentences.append(sentence.capitalize() + random.choice([". ", ". ", ".\n"]))
        words -= length
    return "".join(sentences).strip()


def junk(random: Random, words: int) -> str:
    """Generate low-quality text with a random defect typical of scraped content."""
    tokens = prose(random, words).split()
    return random.choice(
        [
            " ".join(f"{word.upper()}!!" for word in tokens),
            " ".join(f"#{word}$%" for word in tokens),
            " | ".join(word for word in tokens if len(word) > 4),
            " ".join([tokens[0]] * words),
        ]
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, optionally followed by lang and source."""
    padded_rows = ((*row, *("en", "web")[len(row) - 2 :]) for row in rows)
    return create_literal_df(
        spark, padded_rows, "doc_id long, text string, lang string, source string"
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and long texts, and duplicate rows and ids."""
    random = Random(1)
    duplicate_text = prose(random, 40)
    long_text = prose(random, 60_000)
    return [
        *((doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        *[(10, duplicate_text, None, None)] * 2,
        (11, duplicate_text, "fr", "books"),
        (11, prose(random, 30), "fr", "books"),
        (None, prose(random, 30), "en", None),
        (-(2**62), long_text, "en", "web"),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    extra_columns = {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    return documents(spark, make_edge_case_rows()).withColumns(extra_columns)


def extract_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Tokenize `text` with `pattern`, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels", "conversations"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, in the same order as `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_python_operators(
    spark: SparkSession, start_id: int = 0
) -> tuple[int, list[str]]:
    """Return the next SQL execution id and the Python operators in plans from `start_id` onward."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .reverseIterator()
    )
    next_id, operators = start_id, []
    while (
        executions.hasNext()
        and (execution := executions.next()).executionId() >= start_id
    ):
        next_id = max(next_id, execution.executionId() + 1)
        operators += re.findall(
            r"\w*(?:Python|Pandas|InArrow|RDD)\w*", execution.physicalPlanDescription()
        )
    return next_id, operators


def mean_by_label(
    result_df: DataFrame, folder: str, label: str, column: str
) -> dict[int, float]:
    labels_df = result_df.sparkSession.read.parquet(f"{folder}/labels.parquet")
    means_df = (
        result_df.join(labels_df, "doc_id")
        .groupBy(label)
        .agg(avg(col(column).cast("int")))
    )
    return dict(means_df.collect())
