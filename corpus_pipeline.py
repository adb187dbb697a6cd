"""From raw documents to token files: filter by quality, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the directory containing ``labels`` and
``benchmark``. Every stage except the last returns rows from its input and preserves all columns, regardless
of their names. Empty input produces empty output. See the operator docstrings for details.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tripmill.llm import recipes
from tripmill.llm.corpus import read_table
from tripmill.llm.ordering import file_row_order
from tripmill.llm.queries import compute_token_checksums
from tripmill.session import build_session
from tripmill.sources.scratch import create_scratch_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a quality score of at least 0.5, including duplicates. Null and empty texts are dropped."""
    return recipes.build_quality_filter(docs, sf_dir).accepted()


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near-duplicate and identical rows, keeping the row with the lowest id (nulls last) per group."""
    return recipes.find_near_duplicates(docs).survivors()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose own text contains a benchmark passage. Null and empty texts are kept."""
    return recipes.find_benchmark_leaks(docs, sf_dir).clean_documents()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice according to the source mix, skipping rows with no words. Null counts as a source."""
    return recipes.build_source_mix(docs).documents()


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row to token files (null text as empty) and return the offsets and checksums read back from them.

    Rows keep their stored order to preserve the source interleaving from the mixing stage. If ``output`` is not
    set, the files are written to the shared scratch directory and kept for the lifetime of the application.
    """
    return compute_token_checksums(
        recipes.build_token_files(
            docs, output or create_scratch_dir(spark, "tokens"), file_row_order()
        )
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and write the token files to ``output``.

    Each stage's output is materialised as Parquet in the shared scratch directory and read back for the next stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        options = {"output": output} if stage is write_tokens else {}
        stage(spark, docs, sf_dir, **options).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with documents, labels and benchmark as Parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new shared folder for the token files"
    )
    args = parser.parse_args()
    checksums_df = run(build_session("corpus pipeline"), args.input, args.output)
    doc_count, token_count = checksums_df.selectExpr(
        "count(*)", "zeroifnull(sum(n_tokens))"
    ).first()
    print(f"{token_count} tokens of {doc_count} documents are in {args.output}")


if __name__ == "__main__":
    main()
