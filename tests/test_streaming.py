"""Compare the streaming jobs with brute-force reference results. `feed` restarts the job for every batch."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    LARGE_DATA_CONF,
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    with_read_counter,
    reference_normalize_name,
    create_df,
    ledger,
    line,
    results_of,
    rows,
    rows_scanned,
    settings,
)
from tests.odd_tables import generate_edge_case_corrections, generate_edge_case_lines
from tillbook import clean_sales
from tillbook.plans.catalog import get_sql_statement
from tillbook.schema import LEDGER_COLUMNS
from tillbook.sources.tables import read_ledger, stream_table
from tillbook.streaming import resends
from tillbook.streaming.best_sellers import SlidingBestSellers
from tillbook.streaming.corrected_totals import CorrectedProductTotals
from tillbook.streaming.live_dashboard import LiveDashboard
from tillbook.streaming.refund_alerts import RECENT_SALES, RefundAlerts
from tillbook.streaming.resends import RECENT, ResendDeduplicator
from tillbook.streaming.sessions import InvoiceSessions
from tillbook.streaming.weekly_close import WeeklyClose

# Many lines share a timestamp, so batch boundaries fall between lines with the same received_at.
LINES_BY_ARRIVAL = sorted(
    generate_edge_case_lines(), key=lambda each: (each["received_at"], each["line_id"])
)


def feed(spark, base_dir, job_class, records, table="invoice_lines", batches=3):
    """Stream the records in batches, restarting the job for each one, and return the last job.

    Each batch is a Parquet file whose modification time is a year earlier than the previous file's.
    After the first batch, its checkpoint commit is deleted to simulate a crash before Spark commits it.
    """
    input_dir = base_dir / "inbox"
    input_dir.mkdir()
    for batch_id in range(batches):
        batch_records = records[
            len(records)
            * batch_id
            // batches : len(records)
            * (batch_id + 1)
            // batches
        ]
        pq.write_table(
            arrow_table(table, batch_records), input_dir / f"{batch_id}.parquet"
        )
        modified_at = datetime(2025 - batch_id, 1, 1).timestamp()
        os.utime(input_dir / f"{batch_id}.parquet", (modified_at, modified_at))
        job = job_class(spark, f"{base_dir}/job")
        job.run(stream_table(spark, str(input_dir), table))
        if batch_id == 0:
            commits_dir = base_dir / "job" / "stream_checkpoint" / "commits"
            latest_commit = max(commits_dir.glob("[0-9]"))
            for commit_file in commits_dir.glob(f"*{latest_commit.name}*"):
                commit_file.unlink()
    return job


def value(each):
    return abs((each["unit_price"] or 0) * (each["units"] or 0))


def monday(each):
    for date_format in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"):
        try:
            parsed = datetime.strptime(each["invoice_date"] or "", date_format)
        except ValueError:
            continue
        if parsed.strftime(date_format) == each["invoice_date"]:
            return parsed.date() - timedelta(days=parsed.weekday())
    return None


def test_live_dashboard(spark, odd_dir, tmp_path):
    job = feed(spark, tmp_path, LiveDashboard, generate_edge_case_lines(), batches=2)
    assert_matches_sql(job.feed(), get_sql_statement("dashboard_feed"), odd_dir)


def test_weekly_close(spark, tmp_path):
    weeks = defaultdict(lambda: ([], []))
    late_ids = []
    for row in filter(monday, LINES_BY_ARRIVAL):
        is_late = (row["received_at"].date() - monday(row)).days >= 10
        weeks[row["shop_id"], monday(row)][is_late].append(value(row))
        late_ids += [(row["line_id"],)] * is_late

    job = feed(spark, tmp_path, WeeklyClose, LINES_BY_ARRIVAL)
    expected = [
        (*key, len(closed), sum(closed), len(late), sum(late))
        for key, (closed, late) in weeks.items()
    ]
    assert_same_rows(rows(job.weeks()), expected)
    assert_same_rows(rows(job.late_lines(), "line_id"), late_ids)


def test_out_of_order_lines_do_not_change_closed_week(spark, tmp_path):
    job = WeeklyClose(spark, str(tmp_path))
    before_close = datetime(2023, 1, 11, 23, 59, 59)
    close_time = datetime(2023, 1, 12)
    job.process(
        ledger(spark, [line(received_at=before_close), line(received_at=close_time)]), 0
    )
    job.process(ledger(spark, [line(received_at=before_close)]), 1)
    assert rows(job.weeks(), "closed_lines", "late_lines") == [(1, 2)]


def test_lost_checkpoint_raises_instead_of_skipping_lines(spark, tmp_path):
    job = WeeklyClose(spark, str(tmp_path))
    job.process(ledger(spark, [line()]), 5)
    with pytest.raises(RuntimeError, match="ahead of the stream's checkpoint"):
        job.process(ledger(spark, [line()]), 0)


def test_sliding_best_sellers(spark, tmp_path):
    windows = defaultdict(Counter)
    for row in filter(monday, LINES_BY_ARRIVAL):
        for offset in range(4 * (row["product"] is not None)):
            windows[monday(row) - timedelta(weeks=offset)][
                reference_normalize_name(row["product"])
            ] += abs(row["units"] or 0)
    expected = [
        (window_start, rank, *best_seller)
        for window_start, units in windows.items()
        for rank, best_seller in enumerate(
            sorted(units.items(), key=lambda item: (-item[1], item[0]))[:10], 1
        )
    ]
    lines_by_date = sorted(
        LINES_BY_ARRIVAL, key=lambda each: each["invoice_date"] or "", reverse=True
    )
    assert_same_rows(
        rows(feed(spark, tmp_path, SlidingBestSellers, lines_by_date).rankings()),
        expected,
    )


def test_resend_deduplication(spark, tmp_path):
    last_seen, expected = {}, []
    for row in LINES_BY_ARRIVAL:
        dedup_key = tuple(row[column] for column in ("shop_id", *LEDGER_COLUMNS))
        if row["received_at"] - last_seen.get(dedup_key, datetime.min) > timedelta(
            hours=24
        ):
            expected.append(row)
        last_seen[dedup_key] = row["received_at"]

    job = feed(spark, tmp_path, ResendDeduplicator, LINES_BY_ARRIVAL)
    assert len(expected) < len(LINES_BY_ARRIVAL)
    assert_same_rows(
        rows(job.kept_lines()), rows(create_df(spark, "invoice_lines", expected))
    )
    oldest_state_time = min(rows(job.store.read(RECENT), "received_at"))[0]
    assert LINES_BY_ARRIVAL[-1]["received_at"] - oldest_state_time <= timedelta(
        hours=24
    )


def test_deduplication_groups_only_duplicated_lines(spark, tmp_path):
    job = ResendDeduplicator(spark, str(tmp_path))
    lines = [line(invoice=f"T-{index}") for index in range(500)]
    with results_of(resends, "materialize") as grouped_dfs:
        job.process(ledger(spark, lines + lines[:3]), 0)
    assert sorted(rows(job.kept_lines(), "line_id")) == [
        (line_id,) for line_id in range(1, 501)
    ]
    assert job.store.read(RECENT).count() == 500
    assert [df.count() for df in grouped_dfs] == [3]


def test_resend_extends_deduplication_window(spark, tmp_path):
    job = ResendDeduplicator(spark, str(tmp_path))
    start = datetime(2021, 11, 5, 12)
    for batch_id, offsets in enumerate([[0, 86400], [2 * 86400, 3 * 86400 + 1]]):
        job.process(
            ledger(
                spark,
                [
                    line(line_id=secs, received_at=start + timedelta(seconds=secs))
                    for secs in offsets
                ],
            ),
            batch_id,
        )
    assert sorted(rows(job.kept_lines(), "line_id")) == [(0,), (3 * 86400 + 1,)]


def test_refund_alerts(spark, tmp_path):
    def filter_by_sign(sign):
        return [
            row
            for row in LINES_BY_ARRIVAL
            if sign * (row["unit_price"] or 0) > 0 and sign * (row["units"] or 0) > 0
        ]

    def join_key(row):
        return (
            row["invoice_id"],
            reference_normalize_name(row["product"]),
            abs(row["unit_price"]),
        )

    def matches(sale, refund):
        delay = refund["received_at"] - sale["received_at"]
        return (
            None not in join_key(refund)
            and join_key(sale) == join_key(refund)
            and timedelta() <= delay <= timedelta(days=30)
        )

    unmatched = [
        refund
        for refund in filter_by_sign(-1)
        if not any(matches(sale, refund) for sale in filter_by_sign(1))
    ]
    job = feed(spark, tmp_path, RefundAlerts, LINES_BY_ARRIVAL)
    job.finish()
    job.finish()

    assert 0 < len(unmatched) < len(filter_by_sign(-1))
    assert_same_rows(
        rows(job.alerts()),
        [
            (row["line_id"], *join_key(row)[:2], row["received_at"], value(row))
            for row in unmatched
        ],
    )
    oldest_state_time = min(rows(job.store.read(RECENT_SALES), "received_at"))[0]
    assert LINES_BY_ARRIVAL[-1]["received_at"] - oldest_state_time <= timedelta(days=37)


def test_refund_waits_for_same_timestamp_sale_and_looks_back_thirty_days(
    spark, tmp_path
):
    job = RefundAlerts(spark, str(tmp_path))
    now = datetime(2021, 11, 20)
    sold_at = {
        "just in time": now - timedelta(days=30),
        "too old": now - timedelta(days=30, seconds=1),
    }
    batches = [
        [line(name, received_at=timestamp) for name, timestamp in sold_at.items()],
        [
            line(name, -10, 0, -1, received_at=now)
            for name in (*sold_at, "same instant", "too late")
        ],
        [
            line("Same instant", received_at=now),
            line("too late", received_at=now + timedelta(seconds=1)),
        ],
    ]
    for batch_id, batch in enumerate(batches):
        job.process(ledger(spark, batch), batch_id)
    assert sorted(rows(job.alerts(), "product")) == [("too late",), ("too old",)]


def test_refund_alerts_track_event_time_without_extra_scan_and_match_refunds_once(
    spark, tmp_path, monkeypatch
):
    job = RefundAlerts(spark, str(tmp_path))
    unmatched_counters = []

    def unmatched_spy(refunds, sales):
        unmatched_df, counter = with_read_counter(
            RefundAlerts._unmatched(job, refunds, sales)
        )
        unmatched_counters.append(counter)
        return unmatched_df

    monkeypatch.setattr(job, "_unmatched", unmatched_spy)
    batch_df, batch_counter = with_read_counter(
        ledger(spark, [line(), line("falda", -10, 0, -1)])
    )
    job.process(batch_df, 0)
    job.finish()
    assert rows(job.alerts(), "line_id") == [(2,)]
    assert [counter.value for counter in (batch_counter, *unmatched_counters)] == [
        3 * 2,
        1,
    ]


@pytest.mark.parametrize("changes", [{}, LARGE_DATA_CONF])
def test_refund_alerts_handle_empty_batches_null_keys_and_duplicate_ids(
    spark, tmp_path, changes
):
    job = RefundAlerts(spark, str(tmp_path))
    empty_df = ledger(spark, [])
    sales = [line(), line(None), line(invoice=None)]
    refunds = [
        line(sale["product"], -10, 0, -1, invoice=sale["invoice_id"]) for sale in sales
    ]
    lines_df = ledger(spark, [*sales, *refunds, {**refunds[-1], "line_id": 6}])
    dst_gap_time = datetime(2023, 3, 12, 2, 30, 0, 7)
    zero_units_df = ledger(spark, [line(received_at=dst_gap_time)]).withColumn(
        "units", F.lit(0)
    )
    with settings(spark, changes):
        for batch_id, batch_df in enumerate(
            [empty_df, lines_df, empty_df.limit(0), empty_df.distinct()]
        ):
            job.process(batch_df, batch_id)
        assert job.alerts().isEmpty()
        job.process(zero_units_df, 4)
    assert sorted(rows(job.alerts(), "line_id")) == [(5,), (6,), (6,)]
    assert job.store.notes["clock"] == "2023-03-12T02:30:00.000007"


def test_small_refund_batch_scans_small_fraction_of_sales_state(spark, tmp_path):
    job = RefundAlerts(spark, str(tmp_path))
    invoice_ids = F.sequence(F.lit(1), F.lit(100_000)).cast("array<string>")
    job.process(
        ledger(spark, [line()]).withColumn("invoice_id", F.explode(invoice_ids)), 0
    )
    with results_of(job.store, "read_ranges") as range_reads:
        job.process(
            ledger(
                spark,
                [
                    line("polo", -10, 0, -1, invoice=invoice)
                    for invoice in ("7", "99999", "unknown")
                ],
            ),
            1,
        )
    job.finish()
    assert rows(job.alerts(), "invoice_id") == [("unknown",)]
    assert 0 < sum(map(rows_scanned, range_reads)) <= 4000


def test_invoice_sessions(spark, tmp_path):
    sessions_by_invoice = defaultdict(list)
    for row in LINES_BY_ARRIVAL:
        sessions = sessions_by_invoice[row["invoice_id"]]
        if not sessions or row["received_at"] - sessions[-1][-1][
            "received_at"
        ] > timedelta(minutes=30):
            sessions.append([])
        sessions[-1].append(row)
    del sessions_by_invoice[None]
    expected = [
        (
            invoice_id,
            lines[0]["received_at"],
            lines[-1]["received_at"],
            len(lines),
            sum(map(value, lines)),
        )
        for invoice_id, invoice_sessions in sessions_by_invoice.items()
        for lines in invoice_sessions
    ]

    job = feed(spark, tmp_path, InvoiceSessions, LINES_BY_ARRIVAL)
    assert sorted(rows(job.sessions())) == sorted(expected)
    assert 0 < job.open_sessions().count() < job.finished_sessions().count()


def test_out_of_order_backlog_causes_no_data_loss(spark, tmp_path):
    job = feed(
        spark,
        tmp_path,
        InvoiceSessions,
        sorted(LINES_BY_ARRIVAL, key=lambda each: each["shop_id"] or 0),
    )
    invoiced_lines = [
        record for record in LINES_BY_ARRIVAL if record["invoice_id"] is not None
    ]
    late_lines = [row.asDict() for row in job.late_lines().collect()]
    sessions = job.sessions().collect()
    assert late_lines and all(record in invoiced_lines for record in late_lines)
    assert len(late_lines) + sum(session.line_count for session in sessions) == len(
        invoiced_lines
    )
    assert sum(map(value, late_lines)) + sum(
        session.sales for session in sessions
    ) == sum(map(value, invoiced_lines))


def test_line_at_watermark_merges_two_sessions(spark, tmp_path):
    job = InvoiceSessions(spark, str(tmp_path))
    start = datetime(2021, 11, 7, 0, 45)
    for batch_id, offsets in enumerate([[0, 35 * 60], [30 * 60, 30 * 60 - 1]]):
        job.process(
            ledger(
                spark,
                [line(received_at=start + timedelta(seconds=secs)) for secs in offsets],
            ),
            batch_id,
        )
    assert (
        rows(job.sessions(), "line_count") == [(3,)] and job.late_lines().count() == 1
    )


def test_corrected_product_totals(spark, odd_dir, tmp_path):
    lines_by_id = {row["line_id"]: row for row in generate_edge_case_lines()}
    corrections = generate_edge_case_corrections(generate_edge_case_lines())
    for row in sorted(
        corrections, key=lambda each: (each["changed_at"], each["correction_id"])
    ):
        if row["change_kind"] == "upsert":
            lines_by_id[row["line_id"]] = row
        elif row["change_kind"] == "delete":
            lines_by_id.pop(row["line_id"], None)
    metrics_by_product = defaultdict(list)
    for row in lines_by_id.values():
        price = row["unit_price"]
        cost = row["unit_cost"]
        units = abs(row["units"] or 0)
        profit = 0 if None in (price, cost) else (abs(price) - cost) * units
        metrics_by_product[reference_normalize_name(row["product"])].append(
            (1, units, value(row), profit)
        )

    CorrectedProductTotals(spark, f"{tmp_path}/job").start_from(
        read_ledger(spark, odd_dir)
    )
    job = feed(
        spark,
        tmp_path,
        CorrectedProductTotals,
        corrections,
        "line_corrections",
        batches=2,
    )
    assert_same_rows(
        rows(job.totals()),
        [
            (name, *map(sum, zip(*metrics, strict=True)))
            for name, metrics in metrics_by_product.items()
        ],
    )


def test_product_with_no_remaining_lines_is_removed_from_totals(spark, tmp_path):
    job = CorrectedProductTotals(spark, str(tmp_path))
    job.start_from(ledger(spark, [line("Polo")]))
    correction = line(
        None,
        line_id=1,
        correction_id=1,
        change_kind="upsert",
        changed_at=datetime(2023, 2, 1),
    )
    job.process(create_df(spark, "line_corrections", [correction]), 0)
    assert rows(job.totals()) == [(None, 1, 1, 10, 6)]
