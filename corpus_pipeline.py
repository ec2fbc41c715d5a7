"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory that also
holds ``labels`` and ``benchmark``. All but the last return rows with the documents schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.llm.corpus import read_table
from brickledger.llm.decontamination import drop_contaminated
from brickledger.llm.mixing import mix_sources
from brickledger.llm.near_duplicates import drop_near_duplicates
from brickledger.llm.queries import (
    TOKEN_FOLDER_SETTING,
    cycling_weights,
    write_and_verify_tokens,
)
from brickledger.llm.toxicity import drop_toxic, train_toxicity
from brickledger.operators.layout import spread
from brickledger.session import build_session
from brickledger.workspace import staged


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop any document it flags."""
    return drop_toxic(
        spread(docs), train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, trim and drop documents to match source weights of 1, 2, 3, 1, 2, 3 and so on."""
    mixed_df = mix_sources(docs, cycling_weights).documents(docs)
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files, read them back, and return each document's location and checksum."""
    return write_and_verify_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("token_files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("tokens", help="a new folder for the token files")
    args = parser.parse_args()
    encoded_df = run(
        build_session(settings={TOKEN_FOLDER_SETTING: args.tokens}), args.corpus
    )
    encoded_df.select(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
