"""Five-stage pipeline that cleans and tokenizes raw documents into a training corpus.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Models are trained on that directory's ``documents`` and ``labels`` tables, and decontamination
uses its ``benchmark`` table. The four filter stages only drop rows and leave all columns
unchanged. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from tapehouse.llm.bpe import BytePairCodec, encode_and_verify
from tapehouse.llm.decontamination import drop_contaminated
from tapehouse.llm.jaccard import drop_near_duplicates
from tapehouse.llm.languages import drop_unidentified, fit_language_identifier
from tapehouse.llm.queries import read_table
from tapehouse.llm.tasks import sanitize_text
from tapehouse.llm.toxicity import drop_toxic, fit_toxicity
from tapehouse.llm.vocabularies import BYTE_BPE_FILENAME, resolve_vocabulary_path
from tapehouse.session import build_session
from tapehouse.sources.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.7. Null and empty texts score as non-toxic."""
    examples, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(examples, labels))


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no identified language, including null texts and texts without letters."""
    return drop_unidentified(
        docs, fit_language_identifier(read_table(spark, sf_dir, "documents"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item with up to 10% edited. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` and a lossless round-trip flag. Null texts have no tokens."""
    encoded = encode_and_verify(
        docs, BytePairCodec.from_file(resolve_vocabulary_path(BYTE_BPE_FILENAME))
    )
    is_lossless = col("decoded_sha256") == sha2(sanitize_text(), 256)
    return encoded.select(
        "doc_id", "n_tokens", "token_ids", is_lossless.alias("is_lossless")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unknown_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--data", required=True, help="folder of the Parquet tables")
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
