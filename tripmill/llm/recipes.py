"""Operators configured with production settings, for a folder with ``labels`` and ``benchmark`` Parquet tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.corpus import in_fold, read_table
from tripmill.llm.decontamination import ContaminationDetector
from tripmill.llm.mixing import SourceMix, assign_round_robin_weights
from tripmill.llm.quality import QualityFilter
from tripmill.llm.simhash import SimHashGroups
from tripmill.llm.token_files import TokenFiles, write_token_files
from tripmill.llm.tokenizing import get_tokenizer_path

# (number of folds, fold index) of the labels held out to evaluate the classifier.
QUALITY_TEST_FOLD = (3, 1)


def build_quality_filter(docs: DataFrame, folder: str) -> QualityFilter:
    """Build a quality filter with the documents labelled good as positives. Negative labels are not used."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return QualityFilter(
        docs, labels.filter((F.col("quality") == 1) & ~in_fold(*QUALITY_TEST_FOLD))
    )


def find_near_duplicates(docs: DataFrame) -> SimHashGroups:
    return SimHashGroups(docs, shingle_words=3, max_distance=3)


def find_benchmark_leaks(docs: DataFrame, folder: str) -> ContaminationDetector:
    return ContaminationDetector(
        docs, read_table(docs.sparkSession, folder, "benchmark"), window_words=10
    )


def build_source_mix(docs: DataFrame) -> SourceMix:
    """Build a mix with round-robin source weights 5, 2 and 1, a budget of 1.5x the corpus and at most two epochs."""
    return SourceMix(
        docs,
        assign_round_robin_weights(docs, (5, 2, 1)),
        budget_share=1.5,
        max_epochs=2,
    )


def build_token_files(
    docs: DataFrame, output_dir: str, order: Column | None = None
) -> TokenFiles:
    return write_token_files(
        docs,
        output_dir,
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
        by_word=True,
        order=order,
    )
