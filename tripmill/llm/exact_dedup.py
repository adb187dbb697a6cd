"""Exact deduplication as a stateful streaming query over Parquet files, using only DataFrame functions."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripmill.functions.evaluation import evaluate_once
from tripmill.llm.corpus import WHITE_SPACE, with_join_hint, text_or_empty
from tripmill.operators.hot_keys import splittable_join
from tripmill.session import changed_settings
from tripmill.sources.files import Files
from tripmill.sources.versioned import VersionedTable

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each partition's state store preallocates megabytes of disk, even when nearly empty.
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
}

_DOCUMENT_SCHEMA = "doc_id long, text string"
_LOCATOR_TYPE = "struct<file: string, row: long>"
# The candidate that sorts first in each duplicate group is retained.
_CANDIDATE_TYPE = (
    f"struct<shortness: int, nameless: boolean, doc_id: long, locator: {_LOCATOR_TYPE}>"
)
_INPUT_SCHEMA = f"digest string, claim {_CANDIDATE_TYPE}"
_STATE_SCHEMA = f"digest string, group_size long, keeper {_CANDIDATE_TYPE}"


def without_white_space(text: Column) -> Column:
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


class ExactDeduplicator:
    """Incrementally deduplicates an append-only Parquet table of documents by normalised text.

    State is stored in RocksDB and never expires. For each digest it holds the group size, the id and
    locator (file and row) of the retained document, and the locator of the first one seen. Text is not kept
    in state. When a digest repeats, the texts are fetched by locator and compared in full, so hash
    collisions are not treated as duplicates. Source files must therefore be immutable.

    Among duplicates, the row with the most code points is retained, with ties broken by smallest id, regardless
    of arrival order. Null text is treated as empty, and long text is not truncated. Null ids sort last, and
    identical rows resolve to the first in file order. Empty input yields no rows. Additional columns are preserved.

    ``state_dir`` holds the checkpoint and the log. Later runs on the same directory read only new files, and
    replaying a batch after a restart is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_path: str,
        state_dir: str,
        normalise: Callable[[Column], Column] = without_white_space,
        digest: Callable[[Column], Column] = sha256,
        files_per_batch: int | None = None,
    ):
        self._spark = spark
        self._source = source_path.rstrip("/")
        self._folder = state_dir
        self._normalise = normalise
        self._digest = digest
        self._files_per_batch = files_per_batch
        record_type = F.when(F.col("claim").isNull(), "states").otherwise("arrivals")
        self._log = VersionedTable(spark, f"{state_dir}/log", record_type)
        self._collisions = VersionedTable(spark, f"{state_dir}/collisions")

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``5 minutes``, or process available files and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._changes()
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
            .trigger(**trigger)
        )
        with changed_settings(self._spark, _ROCKSDB_STATE_CONF):
            return writer.start(checkpointLocation=f"{self._folder}/checkpoint")

    def catch_up(self) -> DataFrame:
        """Process all available files and return the deduplication decisions."""
        self.start().awaitTermination()
        return self.decisions()

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` per processed row."""
        candidates = self._log.stored(StructType.fromDDL(_INPUT_SCHEMA), ["arrivals"])
        states = self._log.stored(StructType.fromDDL(_STATE_SCHEMA), ["states"]).filter(
            "group_size > 1"
        )
        latest_states = states.groupBy("digest").agg(
            F.max(F.struct("group_size", "keeper")).alias("group")
        )
        grouped = splittable_join(candidates, latest_states, ["digest"], "left")
        if self._collisions.partitions():
            collisions = self._collisions.read()
            regrouped = self._grouped_by_content(
                candidates.join(collisions, "digest", "left_semi")
            )
            grouped = grouped.join(collisions, "digest", "left_anti").unionByName(
                regrouped
            )
        retained = F.coalesce("group.keeper", "claim")
        return grouped.select(
            "claim.doc_id",
            retained["doc_id"].alias("keep_id"),
            F.coalesce("group.group_size", F.lit(1)).alias("group_size"),
            (retained["locator"] == F.col("claim.locator")).alias("kept"),
            "digest",
            "claim.locator",
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated rows with all their columns."""
        docs = self._spark.read.parquet(self._source)
        rows = docs.select(_locator(docs), F.struct("*").alias("row"))
        return rows.join(
            self.decisions().filter("kept"), "locator", "left_semi"
        ).select("row.*")

    def _changes(self) -> DataFrame:
        """Build a stream with a candidate for each input row and the updated state of each affected digest."""
        docs = self._arriving()
        candidate = F.struct(
            (-F.length(text_or_empty())).alias("shortness"),
            F.col("doc_id").isNull().alias("nameless"),
            "doc_id",
            _locator(docs),
        )
        digest = self._digest(self._normalise(text_or_empty())).cast("string")
        # Both branches reuse this shuffle of narrow rows, so each text is read and hashed only once.
        candidates = docs.select(
            evaluate_once(digest=digest, claim=candidate)
        ).repartition("claim")
        timestamped = candidates.withColumn(
            "seen", F.struct(F.current_timestamp().alias("at"), "claim.locator")
        )
        states = timestamped.groupBy("digest").agg(
            F.count("*").alias("group_size"),
            F.min("claim").alias("keeper"),
            F.min("seen").alias("first_seen"),
        )
        return candidates.unionByName(states, allowMissingColumns=True)

    def _arriving(self) -> DataFrame:
        # By default Spark ignores files over a week older than the newest, which could skip late-arriving copies.
        reader = self._spark.readStream.schema(_DOCUMENT_SCHEMA).option(
            "maxFileAge", "36500d"
        )
        if self._files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self._files_per_batch)
        return reader.parquet(Files(self._spark, self._source).as_stream_source())

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        """Log a micro-batch and record digests whose texts differ from each other or from the first one seen."""
        logged = self._log.append(batch_id, batch).rows
        repeated_digests = logged.filter("group_size > 1").select(
            "digest", "first_seen.locator"
        )
        new_rows = logged.filter("claim IS NOT NULL").select("digest", "claim.locator")
        rows_to_verify = (
            new_rows.join(repeated_digests, "digest", "left_semi")
            .union(repeated_digests)
            .distinct()
        )
        contents = (
            self._with_content(rows_to_verify).select("digest", "content").distinct()
        )
        self._collisions.append(
            batch_id,
            contents.groupBy("digest").count().filter("count > 1").select("digest"),
        )

    def _with_content(self, locators: DataFrame) -> DataFrame:
        """Add the normalised text for each ``locator``, reading only the referenced files."""
        locators = with_join_hint(
            locators, F.octet_length(F.struct("*").cast("string"))
        )
        files = [
            file for (file,) in locators.select("locator.file").distinct().collect()
        ]
        docs = self._spark.read.schema(_DOCUMENT_SCHEMA).parquet(self._source)
        texts = docs.filter(F.col("_metadata.file_path").isin(files)).select(
            _locator(docs), "text"
        )
        return (
            texts.join(locators, "locator")
            .withColumn("content", self._normalise(text_or_empty()))
            .drop("text")
        )

    def _grouped_by_content(self, candidates: DataFrame) -> DataFrame:
        members = self._with_content(
            candidates.withColumn("locator", F.col("claim.locator"))
        )
        group = F.struct(
            F.count("*").alias("group_size"), F.min("claim").alias("keeper")
        )
        groups = members.groupBy("content").agg(group.alias("group"))
        return splittable_join(members, groups, ["content"]).select(
            "digest", "claim", "group"
        )


def _locator(docs: DataFrame) -> Column:
    metadata = docs.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    ).alias("locator")
