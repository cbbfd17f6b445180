"""From raw documents to binary token files, in five stages.

Each stage takes the session, the previous stage's output, and the folder with the `documents`,
`labels` and `benchmark` tables. All but the last return rows of `documents` unchanged.
See the operators in `reelhouse.llm` for how null, empty and duplicate rows are handled.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from reelhouse.llm.decontamination import remove_contaminated
from reelhouse.llm.jaccard import remove_near_duplicates
from reelhouse.llm.mixing import Mix, assign_cyclic_weights
from reelhouse.llm.queries import END_OF_DOCUMENT_ID, SOURCE_WEIGHTS, read_table
from reelhouse.llm.token_files import read_token_files, write_token_files
from reelhouse.llm.tokenizer import TokenizerFile
from reelhouse.llm.toxicity import fit_toxicity
from reelhouse.session import build_session
from reelhouse.storage.scratch import new_scratch_path, temporary_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    Thresholds are fitted on the labelled documents in `sf_dir`. Null and empty texts are scored
    like any other, and duplicate rows are kept or dropped together.
    """
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(training_docs, labels).remove_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Rows without words or an id are kept."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Rows without words are kept."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, with up to two copies per row. Drop rows without words."""
    return Mix.of(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).rows()


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Tokenize all rows, including duplicates, into files in `folder` and return their locations."""
    folder = folder or new_scratch_path(spark, "tokens")
    write_token_files(docs, folder, TokenizerFile.load(), END_OF_DOCUMENT_ID)
    return read_token_files(spark, folder).withColumn("folder", lit(folder))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on `documents`, writing each result as Parquet to the shared scratch folder.

    Token files are written to the new folder `output`, which defaults to a scratch path. Any other
    intermediate files are removed when their stage finishes.
    """
    write_output = partial(
        write_tokens, folder=output or new_scratch_path(spark, "tokens")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = new_scratch_path(spark, name)
        with temporary_scratch(spark):
            result = (write_output if stage is write_tokens else stage)(
                spark, docs, sf_dir
            )
            result.write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder with one <table>.parquet per table"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token files"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with temporary_scratch(spark):
        encoded = run(spark, args.tables, args.output)
        encoded.agg(
            count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        ).show()


if __name__ == "__main__":
    main()
