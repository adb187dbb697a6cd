"""Corpus reports showing each operator's result per document, with digests in place of texts.

Each report takes a SparkSession and the folder containing the ``documents``, ``labels``, ``benchmark`` and
``conversations`` Parquet tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm import recipes
from tripmill.llm.chat import ChatFormat
from tripmill.llm.corpus import in_fold, read_table, table_path
from tripmill.llm.exact_dedup import ExactDeduplicator
from tripmill.llm.ngram_model import InterpolatedModel
from tripmill.llm.substrings import remove_repeated_passages
from tripmill.llm.token_counts import count_tokens, build_line_sections
from tripmill.llm.token_files import TokenFiles
from tripmill.llm.tokenizing import get_tokenizer_path
from tripmill.sources.scratch import create_scratch_dir

_BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"


def source_allotments(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words the mix takes from each document, along with its source's size and target."""
    return recipes.build_source_mix(read_table(spark, folder, "documents")).allotments()


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's hex fingerprint and the minimum id in its near-duplicate group."""
    components = recipes.find_near_duplicates(
        read_table(spark, folder, "documents")
    ).components()
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words in each document match benchmark passages, and which items they match."""
    report = recipes.find_benchmark_leaks(
        read_table(spark, folder, "documents"), folder
    ).report()
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality score and whether its label was held out from training."""
    scores = recipes.build_quality_filter(
        read_table(spark, folder, "documents"), folder
    ).scores()
    held_out = in_fold(*recipes.QUALITY_TEST_FOLD).alias("held_out")
    return scores.select(
        "doc_id",
        held_out,
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words are removed per document as duplicate 20-word passages, and a digest of the rest."""
    cleaned = remove_repeated_passages(
        read_table(spark, folder, "documents"), window_words=20
    )
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each text's log10 probability under trigram and unigram models trained on six of seven folds."""
    model = InterpolatedModel(
        read_table(spark, folder, "documents"), learn_from=~in_fold(7, 2), order=3
    )
    return model.scores().select(
        "doc_id",
        (~F.col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.totals.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    deduplicator = ExactDeduplicator(
        spark,
        table_path(folder, "documents"),
        create_scratch_dir(spark, "exact-duplicates"),
    )
    return (
        deduplicator.catch_up()
        .withColumnRenamed("digest", "text_sha256")
        .drop("locator")
    )


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's byte-level BPE token counts: in total, for the lead, and per paragraph."""
    counts = count_tokens(
        read_table(spark, folder, "documents"),
        build_line_sections(),
        get_tokenizer_path(_BYTE_BPE_RANKS),
    )
    lead_tokens = F.col("sections")[0]["n_tokens"]
    body_tokens = F.col("n_tokens") - lead_tokens
    return counts.select(
        "doc_id",
        "n_tokens",
        lead_tokens.alias("lead_tokens"),
        body_tokens.alias("body_tokens"),
        "n_crossing",
        "sections",
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Compute digests of each conversation's turns and training targets, decoded from token ids and loss mask."""
    chat_format = ChatFormat(get_tokenizer_path(_BYTE_BPE_RANKS))
    return chat_format.audit(chat_format.format(turns))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read them back to report each one's offset, length and checksum."""
    return compute_token_checksums(
        recipes.build_token_files(
            read_table(spark, folder, "documents"), create_scratch_dir(spark, "tokens")
        )
    )


def compute_token_checksums(token_files: TokenFiles) -> DataFrame:
    return token_files.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
