"""A file-based topic in which every record has a stable partition and offset, as in a message broker."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.sources.files import Folder

# Column names match those of Spark's Kafka source.
RECORD_SCHEMA = "partition int, offset bigint, timestamp timestamp, value string"

_PARTITIONS_FILE = "_partitions"


class NumberedTopic:
    """A topic whose records are numbered from 0 and partitioned round-robin, so each partition has contiguous offsets.

    Each batch is a Parquet folder named after its first sequence number and committed by a rename. Only one producer
    per topic is supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Folder(spark, path)

    def exists(self) -> bool:
        return self._root.exists(_PARTITIONS_FILE)

    def create(self, num_partitions: int) -> None:
        """Create the topic if it does not exist. An existing topic keeps its partition count."""
        if self.exists():
            return
        if self._root.glob("[^._]*"):
            raise ValueError(
                f"{self._root.path} already holds records that are not numbered"
            )
        self._root.publish_text(_PARTITIONS_FILE, str(num_partitions))

    @property
    def partitions(self) -> int:
        return int(self._root.read_text(_PARTITIONS_FILE))

    @property
    def pattern(self) -> str:
        """The glob pattern that matches committed batches only."""
        return self._root / "records-*"

    def place(self, sequence_number: Column) -> dict[str, Column]:
        """Map a sequence number to its `topic_partition` and `record_offset`."""
        num_partitions = F.lit(self.partitions)
        partition = (sequence_number % num_partitions).cast("int")
        offset = F.call_function("div", sequence_number, num_partitions)
        return {"topic_partition": partition, "record_offset": offset}

    def number(self) -> Column:
        """Compute a record's sequence number from its partition and offset; the inverse of `place`."""
        return F.col("record_offset") * self.partitions + F.col("topic_partition")

    def has_batch(self, start_sequence: int) -> bool:
        return self._root.exists(_batch_name(start_sequence))

    def publish(self, records_df: DataFrame, start_sequence: int) -> None:
        """Publish a batch of records (`payload`, partition and offset) numbered consecutively from `start_sequence`."""
        staging_folder = self._root.reserve("draft")
        output_df = records_df.select(
            "topic_partition", "record_offset", F.current_timestamp(), "payload"
        )
        output_df.toDF("partition", "offset", "timestamp", "value").write.parquet(
            self._root / staging_folder
        )
        self._root.publish_folder(staging_folder, _batch_name(start_sequence))

    def read(self, partition: int, offset: int, count: int = 1) -> DataFrame:
        """Read up to `count` records from a partition, starting at `offset`. Only batches in that range are scanned."""
        lower_bound, upper_bound = (
            _batch_name(record_offset * self.partitions + partition)
            for record_offset in (offset, offset + count - 1)
        )
        batches = self._root.glob("records-*")
        matching_batches = [name for name in batches if name <= lower_bound][-1:] + [
            name for name in batches if lower_bound < name <= upper_bound
        ]
        records_df = self._spark.read.schema(RECORD_SCHEMA).parquet(
            *(self._root / name for name in matching_batches)
        )
        filtered_df = records_df.filter(
            (F.col("partition") == partition)
            & F.col("offset").between(offset, offset + count - 1)
        )
        return filtered_df.toDF(
            "topic_partition", "record_offset", "published_at", "payload"
        )


def _batch_name(start_sequence: int) -> str:
    return f"records-{start_sequence:020d}"
