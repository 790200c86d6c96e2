"""JSON archive that stores topic records in files with one message per line."""

import math
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    crc32,
    expr,
    lag,
    octet_length,
    regexp_extract,
    sort_array,
    struct,
    zeroifnull,
)

from ledgerline import files
from ledgerline.functions.utc import utc_day
from ledgerline.operators.hot_keys import HotKeys
from ledgerline.operators.keyed import prune_by_ranges
from ledgerline.operators.ordered import long_row_number, scan_groups
from ledgerline.operators.parallel import get_parallelism
from ledgerline.operators.topic_log import (
    BATCH_SIZE,
    FLUSH_SECONDS,
    RECORD_KEY,
    assign_flush_batches,
    build_batch_manifest,
    flush_time,
)
from ledgerline.schemas import ARCHIVE_LINE, create_empty_df
from ledgerline.scratch import staged
from ledgerline.sources.inputs import (
    ARCHIVE_FOLDER,
    is_table,
    read_archive,
    read_archive_files,
    stream_notes,
)
from ledgerline.sources.numbered_table import CompactingTable
from ledgerline.sources.tables import Table

MANIFEST = {
    "partition_no": "bigint",
    "flush_at": "timestamp",
    "chunk": "int",
    "file_name": "string",
    "record_count": "bigint",
    "first_offset": "bigint",
    "last_offset": "bigint",
    "payload_bytes": "bigint",
    # One entry per line, in batch order: archive-relative file path, line number and CRC.
    "links": "array<struct<stored_file: string, stored_line: bigint, crc: bigint>>",
}

# Archived offsets are tracked in a bitmap: one word per 64 consecutive offsets of a partition.
_ARCHIVED_OFFSETS = {
    "partition_no": "bigint",
    "word": "bigint",
    "bits": "bigint",
    "dt": "date",
}
_BITMAP_WORD_KEY = ["partition_no", "word"]

# Tasks are assigned blocks of one day, 8 partitions and 4,096 offsets, and write in `_LINE_ORDER`.
_BLOCK_HASH_EXPR = "xxhash64(dt, partition_no >> 3, record_offset >> 12)"
_LINE_ORDER = ["flush_at", *RECORD_KEY]
_FILES_PER_TASK = 20
_LINE_FILE_OPTIONS = {
    "partitionOverwriteMode": "static",
    # On a mounted disk, Hadoop would otherwise write a checksum file for each small file.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Spark file names contain the task's partition ID and its file counter within the directory.
_LINE_FILE_PATTERN = r"(batch=\d+/dt=([^/]+)/part-(\d+)-[^/]*\.c(\d+)\.[^/]*)\z"


@dataclass(frozen=True)
class Archive:
    """Writes each record of a topic exactly once under `<raw>/archive/batch=N/dt=.../`.

    A batch is committed once its offsets are stored. Before that, a retry reuses the batch number
    and overwrites the files. After that, redelivered records are skipped, even if they arrive late
    or out of order. Readers track batch numbers and list only new directories.
    """

    spark: SparkSession
    raw: str
    batch_size: int = BATCH_SIZE

    @property
    def folder(self) -> str:
        return f"{self.raw}/{ARCHIVE_FOLDER}"

    def exists(self) -> bool:
        return files.exists(self.spark, self.folder)

    def manifest(self) -> Table:
        return Table(
            self.spark, f"{self.raw}/archive_manifest", {**MANIFEST, "batch": "int"}
        )

    def _offsets(self) -> CompactingTable:
        path = f"{self.raw}/archive_offsets"
        return CompactingTable(
            self.spark, path, _ARCHIVED_OFFSETS, "dt", _merge_bitmap_words
        )

    def _batch_folder(self, batch_no: int) -> str:
        return f"{self.folder}/batch={batch_no}"

    def _is_foreign(self) -> bool:
        """Return whether the archive is a table or was written externally without batch numbers."""
        return is_table(self.raw) or (self.exists() and not self._offsets().exists())

    def _lines_of_batches(self, batch_numbers: Iterable[int]) -> DataFrame:
        return read_archive_files(
            self.spark, [self._batch_folder(n) for n in batch_numbers]
        )

    def lines(self) -> DataFrame:
        """Return the archived lines with their partition date and source file."""
        spark = self.spark
        lines = (
            read_archive(spark, self.raw)
            if self.exists()
            else create_empty_df(spark, ARCHIVE_LINE)
        )
        day = regexp_extract("object_key", r".*/dt=([^/]+)/", 1).try_cast("date")
        return lines.select(
            day.alias("dt"), "line", col("object_key").alias("file_name")
        )

    def written_since(self, since: datetime) -> DataFrame:
        """Return lines from writes completed at or after `since`, regardless of partition date."""
        if self._is_foreign():
            return read_archive(self.spark, self.raw).filter(col("written_at") >= since)

        def get_commit_time(batch_no: int) -> datetime:
            return files.get_modification_time(self.spark, self._announcement(batch_no))

        batches = range(files.count_sequential_paths(self.spark, self._announcement))
        return self._lines_of_batches(
            batches[bisect_left(batches, since, key=get_commit_time) :]
        )

    def arrivals(self) -> DataFrame:
        """Return a stream of new writes, which `lines_of` resolves to lines in each micro-batch.

        The stream reads one small commit marker per write, so it never lists or tracks data files.
        """
        if self._is_foreign():
            return read_archive(self.spark, self.raw, stream=True)
        commit_markers = stream_notes(self.spark, f"{self.raw}/archive_announcements")
        return commit_markers.selectExpr("bigint(value) as archive_batch")

    def lines_of(self, batch_df: DataFrame) -> DataFrame:
        if "archive_batch" not in batch_df.columns:
            return batch_df.select(*ARCHIVE_LINE).filter("line is not null")
        batch_numbers = batch_df.select("archive_batch").dropna().collect()
        return self._lines_of_batches(batch_no for (batch_no,) in batch_numbers)

    def _announcement(self, batch_no: int) -> str:
        return f"{self.raw}/archive_announcements/{batch_no}"

    def _announce(self, batch_no: int) -> None:
        files.write_text_if_absent(
            self.spark, self._announcement(batch_no), str(batch_no)
        )

    def append(self, records: DataFrame, manifest_seconds: int | None = None) -> None:
        """Archive new records. If `manifest_seconds` is set, add their batches to the manifest."""
        offsets = self._offsets()
        batch_no = offsets.batch_count()
        if not offsets.exists():
            if files.exists(self.spark, self._batch_folder(0)):
                raise ValueError(
                    f"{offsets.path} is gone; a write would replace archived files."
                )
            files.make_directory(self.spark, offsets.path)
        pending = _explode_lines(records, manifest_seconds or FLUSH_SECONDS)
        if batch_no:
            # The previous write may have been interrupted just before writing its commit marker.
            self._announce(batch_no - 1)
            pending = _exclude_archived_records(
                pending, prune_by_ranges(offsets.read(), pending, "dt")
            )
        with staged(pending) as new_df:
            record_count = new_df.count()
            if not record_count:
                return
            # File creation dominates the cost, so spread even small batches across several tasks.
            lines_per_task = self.batch_size * _FILES_PER_TASK
            num_tasks = min(
                get_parallelism(self.spark), math.ceil(record_count / lines_per_task)
            )
            new_df = new_df.withColumn(
                "task", expr(f"int(pmod({_BLOCK_HASH_EXPR}, {num_tasks}))")
            )
            self._write_lines(new_df, num_tasks, batch_no)
            if manifest_seconds:
                self._write_manifest(new_df, batch_no, manifest_seconds)
            offsets.append(batch_no, _merge_bitmap_words(new_df))
        self._announce(batch_no)

    def _write_lines(self, records: DataFrame, num_tasks: int, batch_no: int) -> None:
        """Write deduplicated lines, using one shuffle to repartition and co-locate duplicates."""
        if hot_keys := HotKeys.find(records, RECORD_KEY):
            records = records.filter(~hot_keys.is_hot()).union(
                records.filter(hot_keys.is_hot()).distinct()
            )
        task_window = Window.partitionBy("task").orderBy("dt", *_LINE_ORDER)
        record_key = struct(*RECORD_KEY)
        lines = (
            records.repartitionById(num_tasks, "task")
            .withColumn(
                "is_repeat", lag(record_key).over(task_window).eqNullSafe(record_key)
            )
            .filter("not is_repeat")
            .sortWithinPartitions("dt", *_LINE_ORDER)
        )
        writer = lines.select("dt", "line").write.partitionBy("dt").mode("overwrite")
        writer.options(**_LINE_FILE_OPTIONS, maxRecordsPerFile=self.batch_size)
        writer.text(self._batch_folder(batch_no))

    def _with_links(self, records: DataFrame, batch_no: int) -> DataFrame:
        """Derive each record's file and line number from the write order, without reading lines."""

        def extract_path_field(group: int, dtype: str) -> Column:
            return regexp_extract("path", _LINE_FILE_PATTERN, group).cast(dtype)

        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        stored_files = reader.load(self._batch_folder(batch_no)).select(
            extract_path_field(1, "string").alias("stored_file"),
            extract_path_field(2, "date").alias("dt"),
            extract_path_field(3, "int").alias("task"),
            extract_path_field(4, "bigint").alias("file_no"),
        )
        return (
            scan_groups(
                records, ["dt", "task"], _LINE_ORDER, {"written": long_row_number()}
            )
            .withColumn("file_no", expr(f"(written - 1) div {self.batch_size}"))
            .withColumn("stored_line", expr(f"(written - 1) % {self.batch_size} + 1"))
            .join(stored_files, ["dt", "task", "file_no"], "left")
        )

    def _write_manifest(
        self, records: DataFrame, batch_no: int, flush_seconds: int
    ) -> None:
        link = struct("stored_file", "stored_line", "crc").alias("link")
        links = sort_array(collect_list(struct("record_offset", link)))["link"].alias(
            "links"
        )
        with staged(
            self._with_links(records.drop("line").distinct(), batch_no)
        ) as linked_df:
            batches = build_batch_manifest(
                assign_flush_batches(linked_df, self.batch_size, flush_seconds), links
            )
            if batch_no:
                # Continue chunk numbering for flush windows started by a previous run.
                window_keys = ["partition_no", "flush_at"]
                previous_df = self.manifest().read().filter(col("batch") < batch_no)
                chunk_counts = (
                    prune_by_ranges(previous_df, linked_df, "flush_at")
                    .groupBy(*window_keys)
                    .count()
                )
                batches = batches.join(chunk_counts, window_keys, "left")
                batches = batches.withColumn(
                    "chunk", col("chunk") + zeroifnull("count")
                )
            Table(
                self.spark, f"{self.manifest().path}/batch={batch_no}", MANIFEST
            ).replace(batches)


def _explode_lines(records: DataFrame, flush_seconds: int) -> DataFrame:
    line = expr(r"replace(replace(record_value, '\r', ' '), '\n', ' ')")
    return records.filter("record_value != ''").select(
        *RECORD_KEY,
        "record_ts",
        utc_day("record_ts").alias("dt"),
        flush_time(flush_seconds).alias("flush_at"),
        expr("record_offset >> 6 as word"),
        expr("shiftleft(1L, int(record_offset & 63)) as bits"),
        octet_length("record_value").alias("size_bytes"),
        crc32(line).alias("crc"),
        line.alias("line"),
    )


def _merge_bitmap_words(words: DataFrame) -> DataFrame:
    return words.groupBy(*_BITMAP_WORD_KEY, "dt").agg(bit_or("bits").alias("bits"))


def _exclude_archived_records(records: DataFrame, bitmaps: DataFrame) -> DataFrame:
    archived_df = bitmaps.groupBy(*_BITMAP_WORD_KEY).agg(
        bit_or("bits").alias("archived")
    )
    joined_df = records.join(archived_df, _BITMAP_WORD_KEY, "left")
    return joined_df.filter("(zeroifnull(archived) & bits) = 0").drop("archived")
