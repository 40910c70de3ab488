"""Tests for streaming jobs across micro-batch boundaries, restarts and batch retries."""

import os
import threading
import time
from datetime import UTC, datetime, timedelta
from itertools import groupby, pairwise
from statistics import fmean

import pytest
from pyspark.errors import StreamingQueryException

from postmood.operators import lookup, partitioning
from postmood.operators.latency import finished_batches
from postmood.operators.shards import HEADER
from postmood.plans import (
    files_sql,
    latency,
    shards_sql,
    shared_sql,
    streams,
    streams_sql,
)
from postmood.sources.folders import FileSystemClient
from postmood.sources.models import ModelFolder, TableModelRegistry
from postmood.sources.tables import read_table
from postmood.streaming import benchmark, ingest, monitors, predictions, scoring
from postmood.streaming.copies import with_fingerprint, with_running_counts
from postmood.streaming.replay import replay_rows
from postmood.streaming.runner import Limits, run_stream
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    list_scratch_entries,
    settings,
    collect_tuples,
    write_rows,
    write_tables,
)


def get_expected_predictions(data_dir, columns):
    statement = f"""WITH {shared_sql.FEED_PREDICTIONS_CTES}
        SELECT {columns} FROM predictions JOIN prepared USING (doc)"""
    return collect_tuples(run_sql(data_dir, statement))


def run_with_crash_recovery(job, output_dir):
    """Run two batches, delete the second commit to simulate a crash, then restart the job."""
    job(str(output_dir), Limits(batches=2))
    assert commits(output_dir) == ["0", "1"]
    delete_last_commit(output_dir)
    return job(str(output_dir), Limits())


def delete_last_commit(output_dir):
    """Delete the checkpoint's last commit and the next batch's offset and source log entries.

    Without that commit, the next batch would not have been planned.
    """
    last_batch_no = len(commits(output_dir)) - 1
    for log, batch_no in (
        ("commits", last_batch_no),
        ("offsets", last_batch_no + 1),
        ("sources/0", last_batch_no + 1),
    ):
        for path in (output_dir / "progress" / log).glob(f"*{batch_no}*"):
            path.unlink()


def commits(output_dir):
    return sorted(
        path.name for path in (output_dir / "progress" / "commits").glob("[0-9]*")
    )


def make_feed_row(row_id, arrived_at, posted_at):
    return row_id, 1, arrived_at, row_id, posted_at, "nice", None, None, None


def test_timed_scoring_writes_prints_and_logs_every_batch(spark, odd_dir, capsys):
    rows = collect_tuples(streams.score_stream(spark, odd_dir))
    columns = "row_id, file_id, fresh_tokens, predicted, probability"
    assert_same_rows(
        [row[:5] for row in rows], get_expected_predictions(odd_dir, columns)
    )
    file_latencies = {(row[1], *row[5:]) for row in rows}
    assert len(file_latencies) == len({row[1] for row in rows}) == 7
    for _, preprocessing_ms, prediction_ms, total_ms in file_latencies:
        assert min(preprocessing_ms, prediction_ms) > 0
        assert total_ms == pytest.approx(preprocessing_ms + prediction_ms, abs=0.002)
    assert (
        capsys.readouterr().out.count("features|predicted|preprocessing_latency_ms")
        == 7
    )


def test_rows_are_written_exactly_once_across_restarts(spark, odd_dir):
    rows = collect_tuples(streams.score_stream_restart(spark, odd_dir))
    expected = get_expected_predictions(
        odd_dir, "row_id, file_id, predicted, probability"
    )
    assert_same_rows([row[:4] for row in rows], expected)
    file_runs = {(row[1], row[4]) for row in rows}
    assert len(file_runs) == 7 and {run_no for _, run_no in file_runs} == {1, 2}


def test_retried_batch_does_not_duplicate_rows_or_timings(
    spark, odd_dir, scorer, tmp_path
):
    with replay_rows(read_table(spark, odd_dir, "feed_posts")) as stream:
        result_df = run_with_crash_recovery(
            lambda *args: scoring.score_and_time(stream, scorer, *args), tmp_path
        )
    expected = get_expected_predictions(odd_dir, "row_id, predicted")
    assert_same_rows(result_df.select("row_id", "predicted"), expected)
    batches = sorted(
        finished_batches(scoring.open_timing_log(spark, str(tmp_path)).read()).collect()
    )
    assert [row[:2] for row in batches] == [(1, 0), (1, 1), (2, 2), (2, 3)]
    assert sum(row.batch_size for row in batches) == len(expected)


def test_upserts_do_not_double_count_deliveries(spark, odd_dir, scorer, tmp_path):
    feed_df = read_table(spark, odd_dir, "feed_posts")
    with replay_rows(feed_df, ["row_id"]) as newest_first_stream:
        result_df = run_with_crash_recovery(
            lambda *args: predictions.upsert_predictions(
                newest_first_stream, scorer, *args
            ),
            tmp_path,
        )
    assert_matches_sql(result_df, odd_dir, streams_sql.STREAM_UPSERT_PREDICTIONS)
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/*/*")
    assert_same_rows(quarantined_df, feed_df.filter("post_id is null"))


def test_duplicates_are_detected_after_crash(spark, odd_dir, label_content, tmp_path):
    posts_df = read_table(spark, odd_dir, "raw_posts")
    with replay_rows(posts_df.union(posts_df)) as stream:
        labelled_df = run_with_crash_recovery(
            lambda *args: ingest.label_post_stream(stream, label_content, *args, 3),
            tmp_path,
        )
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == 3
    result_df = labelled_df.select(
        "post_id", "collected_at", "tokens", "sentiment", "category"
    )
    assert_matches_sql(result_df, odd_dir, streams_sql.STREAM_LABEL_POSTS)


def test_duplicate_counts_use_native_partial_aggregation_before_shuffle(spark):
    duplicates_df = with_fingerprint(
        spark.range(30_000).selectExpr("id % 2 as n"), ["n"]
    )
    plan = get_physical_plan(
        with_running_counts(duplicates_df, duplicates_df.select("fingerprint"))
    )
    assert "partial_count" in plan.split("Exchange")[1]
    assert "Python" not in plan and "Arrow" not in plan


def test_hourly_counts_are_correct_after_crash_and_dst_transition(
    spark, odd_dir, scorer, tmp_path
):
    feed_df = read_table(spark, odd_dir, "feed_posts")
    # The feed's arrival times span the start of daylight saving time in this time zone.
    with (
        settings(spark, {"spark.sql.session.timeZone": "America/New_York"}),
        replay_rows(feed_df, ["arrived_at", "row_id"], batches=7) as stream,
    ):
        hourly_df = run_with_crash_recovery(
            lambda *args: monitors.aggregate_hourly_sentiment(stream, scorer, *args),
            tmp_path,
        )
    assert_matches_sql(hourly_df, odd_dir, streams_sql.STREAM_HOURLY_SENTIMENT)
    late_df = feed_df.filter(
        "posted_at is null or arrived_at - posted_at > interval 6 hours"
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/set_aside/*/*"), late_df)


@pytest.mark.parametrize(
    "days", [(2, 3, 0), (2, 3, 0, 4)], ids=["last batch", "earlier batch"]
)
def test_rows_from_out_of_order_file_are_quarantined(spark, scorer, tmp_path, days):
    timestamps = [odd_tables.START + timedelta(days=n) for n in days]
    rows = [make_feed_row(n, ts, ts) for n, ts in enumerate(timestamps)]
    feed_df = read_table(spark, write_tables(tmp_path, feed_posts=rows), "feed_posts")
    with replay_rows(feed_df, ["row_id"], len(days)) as stream:
        for limits in (Limits(batches=3), Limits()):
            hourly_df = monitors.aggregate_hourly_sentiment(
                stream, scorer, f"{tmp_path}/out", limits
            )
    counts_df = hourly_df.selectExpr(
        "hour_start", "negative_count + neutral_count + positive_count"
    )
    assert_same_rows(
        counts_df, [(ts, 1) for ts in timestamps if ts != odd_tables.START]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/set_aside/*/*"), [rows[2]])


def test_running_counts_recover_after_crash(spark, odd_dir, scorer, preparer, tmp_path):
    model = scorer.model
    with replay_rows(read_table(spark, odd_dir, "feed_posts"), batches=3) as stream:
        accuracy_df = run_with_crash_recovery(
            lambda *args: monitors.track_accuracy_over_time(stream, scorer, *args),
            tmp_path / "accuracy",
        )
        terms_df = run_with_crash_recovery(
            lambda *args: monitors.detect_new_terms(stream, preparer, model, *args),
            tmp_path / "terms",
        )
    assert_matches_sql(accuracy_df, odd_dir, streams_sql.STREAM_ACCURACY_OVER_TIME)
    assert_matches_sql(terms_df, odd_dir, streams_sql.STREAM_NEW_TERMS)


def test_loads_model_published_mid_stream(spark, odd_dir, preparer, tmp_path):
    class PublishOnSecondPollRegistry(ModelFolder):
        looks = 0

        def published(self):
            self.looks += 1
            if self.looks == 2:
                self.save(TableModelRegistry(spark, odd_dir).current(), 7)
            return super().published()

    tomorrow = datetime.now(UTC).replace(tzinfo=None) + timedelta(days=1)
    data_dir = write_tables(
        tmp_path, feed_posts=[make_feed_row(n, tomorrow, None) for n in (1, 2)]
    )
    registry = PublishOnSecondPollRegistry(spark, f"{tmp_path}/models")
    with replay_rows(
        read_table(spark, data_dir, "feed_posts"), ["row_id"], 2
    ) as stream:
        result_df = predictions.score_with_latest_model(
            stream, preparer, registry, f"{tmp_path}/out"
        )
    assert_same_rows(result_df.select("row_id", "model_id"), [(1, None), (2, 7)])


def test_text_files_are_ingested_with_line_numbers(spark, tmp_path):
    numbered_lines = []
    (tmp_path / "in").mkdir()
    for file_id, rows in groupby(
        sorted(odd_tables.TABLES["shard_lines"]), lambda row: row[0]
    ):
        lines = [text for *_, text in rows]
        (tmp_path / "in" / str(file_id)).write_text("\n".join(lines) + "\n")
        numbered_lines += [(file_id, n, text) for n, text in enumerate(lines, start=1)]
    scratch_before = list_scratch_entries(spark)
    parsed_df, quarantined_df = run_with_crash_recovery(
        lambda output_dir, limits: ingest.ingest_folder(
            spark, f"{tmp_path}/in", output_dir, 2, limits
        ),
        tmp_path / "out",
    )
    assert list_scratch_entries(spark) == scratch_before
    line_key_exprs = "bigint(substring_index(file_path, '/', -1))", "line_no"
    result_df = parsed_df.selectExpr(*line_key_exprs, "status", "raw_data").union(
        quarantined_df.selectExpr(*line_key_exprs, "'quarantined'", "line_text")
    )
    statement = f"""WITH {shards_sql.PARSED_LINES_CTES}
        SELECT file_id, line_no, status, if(status = 'quarantined', line_text, raw_data)
        FROM lines WHERE status <> 'skipped'"""
    data_dir = write_tables(tmp_path / "tables", shard_lines=numbered_lines)
    assert_same_rows(result_df, collect_tuples(run_sql(data_dir, statement)))


def test_follow_mode_processes_new_files_until_time_limit(spark, tmp_path):
    processed_rows = []

    def process_batch(batch_df, batch_no):
        processed_rows.extend(collect_tuples(batch_df))
        if batch_no == 0:
            write_rows(tmp_path / "in" / "late.parquet", "n int", [(2,)])

    write_rows(tmp_path / "in" / "early.parquet", "n int", [(1,)])
    stream = spark.readStream.schema("n int").parquet(f"{tmp_path}/in")
    start_time = time.monotonic()
    run_stream(stream, process_batch, str(tmp_path), Limits(seconds=5, follow=True))
    assert processed_rows == [(1,), (2,)]
    assert time.monotonic() - start_time >= 5 and not spark.streams.active


def test_in_flight_batch_completes_after_time_limit(spark, tmp_path):
    completed_batches = []

    def process_batch(batch_df, batch_no):
        time.sleep(4)
        completed_batches.append((batch_no, batch_df.count()))

    for name in "ab":
        write_rows(tmp_path / "in" / f"{name}.parquet", "n int", [(1,)])
    reader = spark.readStream.schema("n int").option("maxFilesPerTrigger", 1)
    run_stream(
        reader.parquet(f"{tmp_path}/in"),
        process_batch,
        str(tmp_path),
        Limits(seconds=3),
    )
    assert completed_batches == [(0, 1)] and commits(tmp_path) == ["0"]


def test_every_bounded_run_commits_a_new_batch(spark, tmp_path):
    values_by_batch = {}

    def process_batch(batch_df, batch_no):
        is_new = batch_no not in values_by_batch
        values_by_batch[batch_no] = batch_df.first().n
        return is_new

    for n in range(6):
        write_rows(tmp_path / "in" / f"{n}.parquet", "n int", [(n,)])
    reader = spark.readStream.schema("n int").option("maxFilesPerTrigger", 1)
    stream = reader.parquet(f"{tmp_path}/in")
    for run_no in range(1, 5):
        run_stream(
            stream,
            process_batch,
            str(tmp_path),
            Limits(batches=1, follow=run_no % 2 == 0),
        )
        assert len(set(values_by_batch.values())) == len(commits(tmp_path)) == run_no

    # A batch retried because its commit was lost does not count towards the batch limit.
    delete_last_commit(tmp_path)
    run_stream(stream, process_batch, str(tmp_path), Limits(batches=1))
    assert len(set(values_by_batch.values())) == len(commits(tmp_path)) == 5


def test_follow_mode_on_empty_directory_infers_columns_from_first_file(
    spark, odd_dir, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "a.csv").write_text(f"row_id\t{HEADER}\n7\tnice cats\t\t\t\n")
    job_dirs = odd_dir, odd_dir, f"{tmp_path}/in", f"{tmp_path}/out"
    assert scoring.score_folder(spark, *job_dirs).isEmpty()
    threading.Timer(
        5, os.rename, [tmp_path / "a.csv", tmp_path / "in" / "a.csv"]
    ).start()
    result_df = scoring.score_folder(
        spark, *job_dirs, limits=Limits(120, batches=1, follow=True)
    )
    assert collect_tuples(result_df.select("row_id", "tokens")) == [(7, "nice cat")]


def test_timings_are_preserved_after_crash(
    spark, odd_dir, scorer, tmp_path, monkeypatch
):
    original_log_row = scoring.BatchTiming.log_row

    def fail_on_third_batch(timing, run_no):
        assert (run_no, timing.batch_no) != (1, 2), "crashed on purpose"
        return original_log_row(timing, run_no)

    monkeypatch.setattr(scoring.BatchTiming, "log_row", fail_on_third_batch)
    timing_log = scoring.open_timing_log(spark, str(tmp_path))
    with replay_rows(read_table(spark, odd_dir, "feed_posts")) as stream:
        with pytest.raises(StreamingQueryException, match="on purpose"):
            scoring.score_and_time(stream, scorer, str(tmp_path))
        assert_same_rows(timing_log.read().select("batch_no"), [(0,), (1,)])
        result_df = scoring.score_and_time(stream, scorer, str(tmp_path))
    assert result_df.filter("total_latency_ms > 0").count() == len(
        odd_tables.TABLES["feed_posts"]
    )


def test_continuously_arriving_files_are_all_written_and_timed(spark, odd_dir):
    rows = sorted(streams.stream_arrival_latency(spark, odd_dir).collect())
    statement = f"""WITH {shared_sql.FEED_PREDICTIONS_CTES}
        SELECT file_id, count(*), {shared_sql.build_category_counts_sql("predicted")} FROM predictions GROUP BY 1"""
    assert_same_rows(
        [row[:5] for row in rows], collect_tuples(run_sql(odd_dir, statement))
    )
    assert [row.delivered_ms for row in rows] == sorted(
        row.delivered_ms for row in rows
    )
    batches = sorted({(row.batch_no, row.started_ms, row.stored_ms) for row in rows})
    assert [batch[0] for batch in batches] == list(range(len(batches)))
    assert all(earlier[2] <= later[1] for earlier, later in pairwise(batches))
    for row in rows:
        assert 0 <= row.delivered_ms <= row.started_ms < row.stored_ms
        assert row.latency_ms == pytest.approx(row.stored_ms - row.delivered_ms)
        backlog = [
            other
            for other in rows
            if other.delivered_ms <= row.delivered_ms < other.stored_ms
        ]
        assert row.backlog_rows == sum(other.row_count for other in backlog)


def test_replay_preserves_order_and_rate_when_mtime_cannot_be_set(
    spark, tmp_path, monkeypatch
):
    # Simulate an object store, which sets mtime when a file is moved and ignores the requested value.
    original_set_mtime = FileSystemClient.set_modified_millis
    monkeypatch.setattr(
        FileSystemClient,
        "set_modified_millis",
        lambda fs, path, _: original_set_mtime(fs, path, 1000 * int(time.time())),
    )
    processed_batches = []
    with replay_rows(spark.range(9), ["id"], batches=3) as stream:
        run_stream(
            stream,
            lambda batch_df, _: processed_batches.append(
                sorted(collect_tuples(batch_df))
            ),
            str(tmp_path),
        )
    assert processed_batches == [[(n,), (n + 1,), (n + 2,)] for n in (0, 3, 6)]


def test_header_only_file_produces_empty_batch(spark, odd_dir, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(HEADER + "\n")
    result_df = scoring.score_folder(
        spark, odd_dir, odd_dir, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert result_df.isEmpty() and "Batch 0, 0 rows" in capsys.readouterr().out


def test_timed_batch_runs_one_job_each_to_preprocess_write_and_preview(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioning, "BYTES_WORTH_A_TASK", 1)
    scheduler = spark._jsc.sc().dagScheduler()
    job_counts = []

    def run_stream_with_job_counts(stream, process_batch, *args):
        def process_and_count_jobs(batch_df, batch_no):
            jobs_before = scheduler.numTotalJobs()
            process_batch(batch_df, batch_no)
            job_counts.append(scheduler.numTotalJobs() - jobs_before)

        return run_stream(stream, process_and_count_jobs, *args)

    monkeypatch.setattr(scoring, "run_stream", run_stream_with_job_counts)
    row_count = 50 * spark.sparkContext.defaultParallelism
    (tmp_path / "in").mkdir()
    for name in "ab":
        (tmp_path / "in" / name).write_text(
            f"{HEADER}\n" + "nice cats\t\t\t\n" * row_count
        )
    result_df = scoring.score_folder(
        spark, odd_dir, odd_dir, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert job_counts == [3, 3] and result_df.count() == 2 * row_count
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


@pytest.mark.parametrize("shipped", [True, False])
def test_console_previews_first_rows_of_batch(
    spark, odd_dir, tmp_path, monkeypatch, capsys, shipped
):
    if not shipped:
        monkeypatch.setattr(lookup, "MAX_SHIPPED_BYTES", 0)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(f"{HEADER}\n" + "nice cats\t\t\t\n" * 30)
    result_df = scoring.score_folder(
        spark, odd_dir, odd_dir, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    [(predicted, total_ms, row_count)] = collect_tuples(
        result_df.groupBy("predicted", "total_latency_ms").count()
    )
    stdout = capsys.readouterr().out
    preview_rows = [
        line.replace(" ", "").split("|")
        for line in stdout.splitlines()
        if "[nice" in line
    ]
    assert [(row[1], row[3], float(row[6])) for row in preview_rows] == [
        ("[nice,cat]", predicted, total_ms)
    ] * scoring.PREVIEW_ROWS
    assert all("->" in row[2] for row in preview_rows)
    assert (
        row_count == 30
        and "Batch 0, 30 rows" in stdout
        and "only showing top 20" in stdout
    )


def test_checkpoint_on_mounted_disk_uses_filesystem_based_manager(spark, tmp_path):
    config_key = "spark.sql.streaming.checkpointFileManagerClass"
    manager_classes = []

    def record_manager_classes(*_):
        [query] = spark.streams.active
        jvm_query = query._jsq.streamingQuery()
        for log in (jvm_query.offsetLog(), jvm_query.commitLog()):
            manager_classes.append(log.fileManager().getClass().getSimpleName())

    with replay_rows(spark.range(3), batches=1) as stream:
        run_stream(stream, record_manager_classes, str(tmp_path))
    assert manager_classes == ["FileSystemBasedCheckpointFileManager"] * 2
    assert spark.conf.get(config_key, None) is None


def test_batch_failure_propagates_to_caller(spark, tmp_path):
    write_rows(tmp_path / "in" / "a.parquet", "n int", [(1,)])
    stream = spark.readStream.schema("n int").parquet(f"{tmp_path}/in")
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_stream(stream, lambda _, batch_no: 1 / batch_no, str(tmp_path))


def test_replayed_chunks_are_all_counted(spark, odd_dir):
    rows = sorted(
        latency.replay_chunks_latency(spark, odd_dir).collect(),
        key=lambda r: r.batch_no,
    )
    statement = f"""
        WITH {shared_sql.build_tokenize_ctes("labelled_posts", "raw_data")}, {shared_sql.PREDICTIONS_CTES}
        SELECT chunk_no, count(*), {shared_sql.build_category_counts_sql("predicted")}
        FROM predictions JOIN ({files_sql.RECHUNK_CORPUS}) USING (row_id) GROUP BY chunk_no"""
    assert_same_rows(
        [row[:5] for row in rows], collect_tuples(run_sql(odd_dir, statement))
    )
    assert [row.batch_no for row in rows] == list(range(20))
    for n, row in enumerate(rows, start=1):
        assert row.running_mean_ms == pytest.approx(
            fmean(r.total_latency_ms for r in rows[:n])
        )


def test_each_chunk_is_one_batch_regardless_of_size(
    spark, odd_dir, scorer, monkeypatch, capsys
):
    monkeypatch.setattr("postmood.sources.delimited.MAX_ROWS_PER_FILE", 100)
    corpus_df = read_table(spark, odd_dir, "labelled_posts")
    rows = benchmark.benchmark_chunks(corpus_df, scorer, chunks=2).collect()
    assert capsys.readouterr().out.count("Batch ") == 2
    chunk_size, remainder = divmod(len(odd_tables.TABLES["labelled_posts"]), 2)
    assert sorted(row[:2] for row in rows) == [
        (1, chunk_size),
        (2, chunk_size + remainder),
    ]
    assert sorted(row.batch_no for row in rows) == [0, 1]


def test_benchmark_times_every_batch_for_each_batch_size(spark, odd_dir, scorer):
    corpus_df = read_table(spark, odd_dir, "labelled_posts")
    timings_df = benchmark.benchmark_batch_sizes(corpus_df, scorer, (1, 40), batches=3)
    assert all(row.trigger_ms >= row.total_ms for row in timings_df.collect())
    rows = sorted(collect_tuples(benchmark.compute_mean_latencies(timings_df)))
    assert [row[:3] for row in rows] == [(1, 3, 3), (40, 3, 120)]
    for *_, preprocessing_ms, prediction_ms, total_ms in rows:
        assert min(preprocessing_ms, prediction_ms) > 0
        assert total_ms == pytest.approx(preprocessing_ms + prediction_ms, abs=0.002)


def test_benchmark_handles_corpus_smaller_than_requested_sample(spark, tmp_path):
    corpus_rows = [(1, None, None, None, None), (2, "nice", "nice", 0.4, "Neutral")]
    data_dir = write_tables(
        tmp_path, labelled_posts=corpus_rows, **odd_tables.WORD_LISTS_AND_MODELS
    )
    rows = sorted(
        row[:3] for row in collect_tuples(latency.latency_benchmark(spark, data_dir))
    )
    assert rows == [(size, 2, 2) for size in (1, 10, 50, 100, 200, 500)]
