"""Streaming results match batch results across input splits, reordering, restarts and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerline.jobs.fraud import train_message_scorer
from ledgerline.schemas import TRANSACTION
from ledgerline.settings import MAX_BATCH_BYTES
from ledgerline.sources.archive import Archive
from ledgerline.sources.datasets import load, table_path, topic_location
from ledgerline.streaming import alerts, flow, summaries, transactions
from tests.support import (
    add_input_file,
    assert_tables_equal,
    timestamp_at,
    list_data_files,
    run_expected_query,
    make_log_line,
    message,
    run_sql,
    to_sorted_tuples,
)


def split_table_randomly(data_dir: str, table_name: str, num_splits: int = 2) -> list:
    table = pq.read_table(table_path(data_dir, table_name))
    shuffled_indices = random.Random(5).sample(range(table.num_rows), table.num_rows)
    return [table.take(shuffled_indices[i::num_splits]) for i in range(num_splits)]


def delete_last_commit(base_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash after a batch and force its replay."""
    (commits_dir,) = base_dir.rglob("commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    for checksum_file in commits_dir.glob(f"*{last_batch_id}.crc*"):
        checksum_file.unlink()


def run_with_restarts(base_dir: Path, batches: list[tuple], start_query) -> None:
    """Restart the stream for each (table, rows) batch, then replay the last batch."""
    for table_name, rows in batches:
        add_input_file(base_dir, table_name, rows)
        start_query().awaitTermination()
    delete_last_commit(base_dir)
    replay_query = start_query()
    replay_query.awaitTermination()
    assert replay_query.lastProgress["batchId"] == len(batches) - 1


def make_out_of_order_duplicates() -> list[tuple]:
    """Build three batches where older duplicates arrive late and can differ in every field."""
    rng = random.Random(6)

    def make_record(offset: int) -> tuple:
        payload = message(
            rng.randrange(130),
            account_id=rng.choice("AAABBC"),
            amount=rng.randrange(-20, 500),
            currency=rng.choice(["USD", None, "EUR"]),
            transaction_type=rng.choice(["deposit", "withdraw"]),
            created_at=timestamp_at(seconds=100 * rng.randrange(130)),
        )
        value = rng.choice([payload] * 9 + [payload[:-1]])
        return (
            rng.randrange(3),
            offset,
            timestamp_at(seconds=rng.randrange(9)),
            None,
            value,
        )

    rows = [make_record(offset) for offset in range(240)]
    return [
        ("topic_records", batch) for batch in (rows[:150], rows[140:232], rows[230:])
    ]


def test_stores_earliest_record_per_id_and_quarantines_invalid_messages(
    spark, tmp_path
):
    output = str(tmp_path / "out")
    stream_kwargs = {**topic_location(tmp_path), "output": output, "once": True}
    run_with_restarts(
        tmp_path,
        make_out_of_order_duplicates(),
        lambda: transactions.stream_transactions(spark, **stream_kwargs),
    )
    actual_df = transactions.get_transactions_table(spark, output).read()
    assert_tables_equal(
        actual_df, run_expected_query(tmp_path, "stream_dedup_transactions")
    )
    invalid_rows = [
        row[:3]
        for row in to_sorted_tuples(
            run_expected_query(tmp_path, "decode_topic_envelopes")
        )
        if row[2]
    ]
    quarantined_df = spark.read.parquet(f"{output}/quarantine/topic_records")
    assert (
        to_sorted_tuples(
            quarantined_df.select("partition_no", "record_offset", "reason")
        )
        == invalid_rows
    )


@pytest.mark.parametrize(
    ("job", "table", "query"),
    [
        (summaries.stream_hours, summaries.HOURLY_TOTALS.table, "stream_hourly_totals"),
        (
            summaries.stream_profiles,
            summaries.ACCOUNT_PROFILES.table,
            "stream_account_profiles",
        ),
        (alerts.stream_bursts, alerts.burst_alerts, "stream_account_bursts"),
    ],
    ids=["hours", "profiles", "bursts"],
)
def test_summaries_retract_superseded_records(spark, tmp_path, job, table, query):
    output = str(tmp_path / "out")
    stream_kwargs = {**topic_location(tmp_path), "output": output, "once": True}
    run_with_restarts(
        tmp_path, make_out_of_order_duplicates(), lambda: job(spark, **stream_kwargs)
    )
    expected = run_expected_query(tmp_path, query)
    assert expected.num_rows > 2
    assert_tables_equal(table(spark, output).read(), expected)


def test_small_batch_on_large_state_appends_few_rows_without_rewriting_files(
    spark, sample_data, tmp_path, either_path
):
    output = tmp_path / "out"
    stream_kwargs = {**topic_location(tmp_path), "output": str(output), "once": True}
    topic_records = pq.read_table(table_path(sample_data, "topic_records"))
    file_listings = []
    for batch in (topic_records.slice(10), topic_records.slice(0, 10)):
        add_input_file(tmp_path, "topic_records", batch)
        summaries.stream_profiles(spark, **stream_kwargs).awaitTermination()
        file_listings.append(list_data_files(output))
    assert file_listings[0] < file_listings[1]
    new_row_count = sum(
        pq.read_metadata(output / name).num_rows
        for name in file_listings[1] - file_listings[0]
    )
    assert new_row_count <= 4 * 10
    actual_df = summaries.ACCOUNT_PROFILES.table(spark, str(output)).read()
    assert_tables_equal(
        actual_df, run_expected_query(sample_data, "stream_account_profiles")
    )


def test_scoring_resumes_after_restart_with_one_score_per_id(
    spark, small_data, tmp_path
):
    model_path = str(tmp_path / "model")
    output = str(tmp_path / "out")
    transactions_path, labels_path = (
        table_path(small_data, name) for name in ("bank_transactions", "fraud_labels")
    )
    train_message_scorer(
        spark,
        table=transactions_path,
        labels=labels_path,
        model=model_path,
        cutoff=timestamp_at(days=59),
    )

    def start_query(data_dir, output):
        return transactions.stream_scores(
            spark,
            **topic_location(data_dir),
            model=model_path,
            output=output,
            once=True,
        )

    batches = [
        ("topic_records", batch)
        for batch in split_table_randomly(small_data, "topic_records")
    ]
    run_with_restarts(tmp_path, batches, lambda: start_query(tmp_path, output))
    start_query(small_data, f"{output}-at-once").awaitTermination()
    scores_df = transactions.read_fraud_scores(spark, output)
    assert 0 < scores_df.count() == scores_df.select("id").distinct().count()
    assert_tables_equal(
        scores_df, transactions.read_fraud_scores(spark, f"{output}-at-once")
    )


def test_late_transaction_merges_bursts_and_its_replacement_splits_them(
    spark, tmp_path, tiny_slices
):
    output = str(tmp_path / "out")

    def ingest_and_get_alerts(
        sent_at: int, minutes_by_id: dict[int, int]
    ) -> list[tuple]:
        rows = [
            (
                sent_at,
                n,
                timestamp_at(seconds=sent_at),
                None,
                message(n, created_at=timestamp_at(minutes=minute)),
            )
            for n, minute in minutes_by_id.items()
        ]
        add_input_file(tmp_path, "topic_records", rows)
        query = alerts.stream_bursts(
            spark, **topic_location(tmp_path), output=output, once=True
        )
        query.awaitTermination()
        return to_sorted_tuples(
            alerts.burst_alerts(spark, output).read().select("started_at", "txn_count")
        )

    long_session = {n: 5 * n for n in range(12)}
    short_session = {n: 5 * n for n in range(13, 17)}
    assert ingest_and_get_alerts(5, long_session | short_session) == [
        (timestamp_at(), 12)
    ]
    assert ingest_and_get_alerts(6, {12: 60}) == [(timestamp_at(), 17)]
    assert ingest_and_get_alerts(1, {12: 9000}) == [(timestamp_at(), 12)]


def test_delivery_join_is_independent_of_arrival_order(spark, small_data, tmp_path):
    output = str(tmp_path / "out")
    raw_path = table_path(tmp_path, "archive_lines")
    topic_splits, archive_splits = (
        split_table_randomly(small_data, name)
        for name in ("topic_records", "archive_lines")
    )
    add_input_file(tmp_path, "archive_lines", archive_splits[0])
    batches = [
        ("topic_records", topic_splits[0]),
        ("archive_lines", archive_splits[1]),
        ("topic_records", topic_splits[1]),
    ]
    stream_kwargs = {
        **topic_location(tmp_path),
        "raw": raw_path,
        "output": output,
        "once": True,
    }
    run_with_restarts(
        tmp_path,
        batches,
        lambda: transactions.stream_deliveries(spark, **stream_kwargs),
    )
    actual_df = transactions.get_deliveries_table(spark, output).read()
    assert_tables_equal(
        actual_df, run_expected_query(small_data, "stream_topic_archive_match")
    )


def test_late_or_duplicate_denials_are_counted_once(
    spark, sample_data, tmp_path, tiny_slices
):
    output = str(tmp_path / "out")
    logs_path = table_path(tmp_path, "access_log_lines")
    batches = [
        ("access_log_lines", batch)
        for batch in split_table_randomly(sample_data, "access_log_lines")
    ]
    run_with_restarts(
        tmp_path,
        batches,
        lambda: alerts.stream_denials(spark, logs=logs_path, output=output, once=True),
    )
    actual_df = alerts.get_denial_alerts_table(spark, output).read()
    assert_tables_equal(
        actual_df, run_expected_query(sample_data, "stream_access_denial_alerts")
    )


def test_denials_are_read_from_raw_log_files(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    lines = [make_log_line(f"R{n}", status="403") for n in range(5)]
    (tmp_path / "logs" / "hour-1").write_text("\n".join([*lines, lines[0], ""]))
    output = str(tmp_path / "out")
    query = alerts.stream_denials(
        spark, logs=str(tmp_path / "logs"), output=output, once=True
    )
    query.awaitTermination()
    actual_df = (
        alerts.get_denial_alerts_table(spark, output)
        .read()
        .select("period_start", "denied_count")
    )
    assert to_sorted_tuples(actual_df) == [
        (timestamp_at(minutes=-5), 5),
        (timestamp_at(), 5),
    ]


def test_consumer_archives_each_record_once_and_is_noop_without_new_input(
    spark, tmp_path
):
    raw_path = str(tmp_path / "raw")

    def start_query():
        return flow.stream_consumer(
            spark, **topic_location(tmp_path), raw=raw_path, once=True
        )

    run_with_restarts(tmp_path, make_out_of_order_duplicates(), start_query)
    files_before = list_data_files(raw_path)
    start_query().awaitTermination()
    assert list_data_files(raw_path) == files_before
    expected = run_sql(
        tmp_path,
        "select record_ts::date dt, record_value line from (select distinct * from topic_records)",
    )
    assert_tables_equal(Archive(spark, raw_path).lines().drop("file_name"), expected)


@pytest.fixture
def one_file_per_batch(spark):
    spark.conf.set(MAX_BATCH_BYTES.key, "1")
    yield
    spark.conf.unset(MAX_BATCH_BYTES.key)
