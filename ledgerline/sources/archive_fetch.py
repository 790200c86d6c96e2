"""Fetch archived batches by their timestamped file names."""

from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, isnull, lit, posexplode

from ledgerline import files
from ledgerline.functions.text import first_failure_reason
from ledgerline.operators.keyed import semi_join_on_keys, anti_join_on_keys
from ledgerline.scratch import materialize, create_scratch_dir
from ledgerline.sources.archive import Archive
from ledgerline.sources.inputs import read_archive_files
from ledgerline.sources.tables import Table

# Spark plans a scan from a file list, so cap the number of file names held in memory at once.
FILES_PER_SCAN = 100_000
_BATCH_KEY = ["file_name", "partition_no", "chunk"]
_STORED_LINE = {"stored_file": "string", "stored_line": "bigint", "line": "string"}


class FetchResult(NamedTuple):
    """Verified `lines`, plus a row in `problems` for each unknown file name and corrupt batch."""

    lines: DataFrame
    problems: DataFrame


def _read_stored_files(archive: Archive, links: DataFrame) -> DataFrame:
    """Read lines from only the files referenced in `links`, skipping missing files."""
    spark = archive.spark
    staging_table = Table(spark, create_scratch_dir(spark, "lines"), _STORED_LINE)
    names = (
        links.select("stored_file")
        .dropna()
        .distinct()
        .sort("stored_file")
        .toLocalIterator()
    )
    while scan_files := [name for (name,) in islice(names, FILES_PER_SCAN)]:
        dirs = {f"{archive.folder}/{name.rpartition('/')[0]}" for name in scan_files}
        lines = read_archive_files(
            spark, [path for path in dirs if files.exists(spark, path)]
        )
        stored_lines = lines.selectExpr(
            "substring_index(object_key, '/', -3) as stored_file",
            "line_no as stored_line",
            "line",
        )
        staging_table.append(
            stored_lines.filter(f"stored_file in ({', '.join(map(repr, scan_files))})")
        )
    return staging_table.read()


def fetch_batches(archive: Archive, names: DataFrame) -> FetchResult:
    """Fetch the lines of all batches whose `file_name` is in `names`, using the manifest links.

    Problems are reported as `unknown_name`, `missing_file` or `missing_line`. The last means that
    the line at the recorded position is absent or fails its CRC check.
    """
    batches = semi_join_on_keys(archive.manifest().read(), names, ["file_name"])
    links = batches.select(*_BATCH_KEY, posexplode("links")).selectExpr(
        *_BATCH_KEY, "pos + 1 as line_no", "col.*"
    )
    stored_lines = _read_stored_files(archive, links)
    existing_files = stored_lines.select(
        "stored_file", lit(True).alias("is_present")
    ).distinct()
    failure_reason = first_failure_reason(
        missing_file=isnull("is_present"),
        missing_line=~crc32("line").eqNullSafe(col("crc")),
    )
    validated_df = materialize(
        links.join(existing_files, "stored_file", "left")
        .join(stored_lines, ["stored_file", "stored_line"], "left")
        .withColumn("problem", failure_reason)
    )
    unmatched_df = anti_join_on_keys(
        names.select("file_name").distinct(), batches, ["file_name"]
    )
    corrupt_df = (
        validated_df.filter("problem is not null")
        .select(*_BATCH_KEY, "problem")
        .distinct()
    )
    return FetchResult(
        validated_df.filter("problem is null").select(
            *_BATCH_KEY, "line_no", "line", "stored_file"
        ),
        corrupt_df.unionByName(
            unmatched_df.withColumn("problem", lit("unknown_name")), True
        ),
    )
