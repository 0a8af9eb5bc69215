"""Live tables under late rows, repeated batches and stops at the worst moments."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickledger import cli
from clickledger.functions.numbers import DAY
from clickledger.operators import attribution, sessions
from clickledger.plans import incremental, loading
from clickledger.plans.catalog import discover_jobs
from clickledger.plans.inputs import Inputs
from clickledger.session import run_concurrently
from clickledger.sources import filesystem
from clickledger.sources.batch_table import BatchTable
from clickledger.sources.intake import ChangedInputError
from clickledger.sources.tables import read_raw
from clickledger.streaming import clickstream, feeds, leads, merging, orders, reports
from tests import awkward_data
from tests.tables import (
    assert_matches_definition,
    assert_same_rows,
    make_click_fact,
    make_raw_table,
    temporary_settings,
    collect_sorted_tuples,
    write_raw_tables,
)

LIVE_JOBS = [
    job for job in discover_jobs().values() if job.__module__ == incremental.__name__
]
SQL_DEFINITIONS = {
    clickstream.LatestClicks: "upsert_touchpoints",
    clickstream.DistinctClicks: "stream_touchpoints",
    clickstream.HourlyTraffic: "stream_campaign_hourly",
    clickstream.ConversionJourneys: "fact_conversions",
    clickstream.UserSessions: "stream_user_sessions",
    reports.CampaignCosts: "campaign_cpa",
    reports.AttributionComparison: "attribution_comparison",
}


def fail_before_publish(patch, unless="history"):
    """Make every commit stop after its rows are written, except those of tables named by ``unless``."""
    publish = filesystem.publish_note

    def stop(spark, path, text):
        if unless not in path:
            raise InterruptedError(path)
        publish(spark, path, text)

    patch.setattr(filesystem, "publish_note", stop)


@pytest.mark.parametrize("kind", SQL_DEFINITIONS)
def test_order_repeats_and_stops_change_nothing(
    spark, awkward_dir, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(merging, "MAX_PIECES", 1)
    batches = feeds.split_evenly(read_raw(spark, awkward_dir, "ad_events"))
    kind(spark, str(tmp_path)).apply("2", batches[2])
    before = collect_sorted_tuples(kind(spark, str(tmp_path)).read())

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_publish(patch)
        kind(spark, str(tmp_path)).apply("0", batches[0])
    assert_same_rows(kind(spark, str(tmp_path)).read().collect(), before)

    for number in (1, 2, 0, 0, 1):
        kind(spark, str(tmp_path)).apply(str(number), batches[number])
    assert_matches_definition(
        kind(spark, str(tmp_path)).read(), SQL_DEFINITIONS[kind], awkward_dir
    )


def test_a_stream_that_stops_between_table_and_checkpoint_counts_nothing_twice(
    spark, awkward_dir, tmp_path
):
    class StopsAfterMerging(clickstream.HourlyTraffic):
        def absorb(self, batch_id, parts):
            super().absorb(batch_id, parts)
            if batch_id.endswith("-1"):
                raise InterruptedError("stopped for the test")

    inbox = f"{tmp_path}/inbox"
    folder = f"{tmp_path}/live/hourly_traffic"
    read_raw(spark, awkward_dir, "ad_events").repartition(4).write.parquet(inbox)
    file_by_file = feeds.read_inbox(spark, inbox, "ad_events", max_batch_bytes=1)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        feeds.start_live_table_stream(
            file_by_file, StopsAfterMerging(spark, folder), f"{folder}/checkpoint"
        ).awaitTermination()

    assert (
        cli.main(["follow", inbox, str(tmp_path), "hourly_traffic"], spark)
        == cli.SUCCESS
    )
    assert_matches_definition(
        clickstream.HourlyTraffic(spark, folder).read(),
        "stream_campaign_hourly",
        awkward_dir,
    )


def test_a_batch_rewrites_only_the_days_that_it_touches(spark, tmp_path):
    def clicks(*rows):
        keys = ("timestamp", "cost", "load_day")
        return make_raw_table(
            spark,
            "ad_events",
            [{"uid": 1, "click": 1, **dict(zip(keys, row))} for row in rows],
        )

    latest = clickstream.LatestClicks(spark, str(tmp_path))
    first = clicks((0, 5, 0), (DAY, 5, 1), (2 * DAY, 5, 2))
    latest.apply("first", first)
    latest.apply("correction", clicks((DAY, 3, 4)))
    assert [path.rpartition("/")[2] for path in latest.table.obsolete_folders()] == [
        "period=1"
    ]

    latest.apply("first, under another name", first)
    columns = ("click_timestamp_rel", "click_cost", "first_load_day", "last_load_day")
    assert collect_sorted_tuples(latest.read(), *columns) == [
        (0, 5, 0, 0),
        (DAY, 3, 1, 4),
        (2 * DAY, 5, 2, 2),
    ]


def test_a_second_writer_cannot_overwrite_a_commit(spark, tmp_path):
    one = BatchTable(spark, str(tmp_path))
    other = BatchTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        one.read()
    one.commit("a", spark.range(1), F.lit(0))
    with pytest.raises(FileExistsError):
        other.commit("b", spark.range(5), F.lit(0))
    assert collect_sorted_tuples(BatchTable(spark, str(tmp_path)).read()) == [(0,)]


def test_a_late_event_unites_two_sessions_across_midnight(spark, tmp_path):
    table = clickstream.UserSessions(spark, str(tmp_path))
    for name, times in {
        "on time": [DAY - 1_800, DAY + 1_800, DAY + 3_601],
        "late": [DAY],
    }.items():
        table.apply(
            name,
            make_raw_table(
                spark, "ad_events", [{"uid": 1, "timestamp": time} for time in times]
            ),
        )
    assert collect_sorted_tuples(table.read(), "session_start", "event_count") == [
        (DAY - 1_800, 3),
        (DAY + 3_601, 1),
    ]


def test_sessions_from_a_whole_table_equal_the_live_ones(spark, awkward_dir):
    result = sessions.sessionize_events(
        Inputs(spark, awkward_dir).events(text_ids=True)
    )
    assert_matches_definition(result, "stream_user_sessions", awkward_dir)


def test_credit_that_shrinks_to_almost_nothing_leaves_no_residue(spark, tmp_path):
    common = {"timestamp": 1, "click": 1, "conversion": 1, "click_nb": 600, "cost": 1}
    keys = ("uid", "campaign", "click_pos")
    early = [
        {**common, **dict(zip(keys, row))}
        for row in [(1, 10, 1), (1, 30, 2), (2, 10, 5), (2, 30, 1), (3, 10, 3)]
    ]
    late = [[{**common, **dict(zip(keys, (uid, 20, 600)))}] for uid in (2, 1, 3)]
    table = reports.AttributionComparison(spark, str(tmp_path))
    for number, rows in enumerate([early, *late]):
        table.apply(str(number), make_raw_table(spark, "ad_events", rows))
    at_once = attribution.attribution_comparison(
        make_click_fact(spark, sum(late, early))
    )
    assert_same_rows(table.read().collect(), at_once.collect())
    assert_same_rows(
        spark.read.parquet(*table.read().inputFiles()).collect(), at_once.collect()
    )


def test_payments_and_items_wait_for_their_order(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    changes = orders.build_order_changes(
        inputs.orders(), inputs.payments(), inputs.items()
    )
    table = orders.CurrentOrders(spark, str(tmp_path))
    table.apply("amounts", changes.filter("state IS NULL"))
    assert table.read().isEmpty()
    table.apply("orders", changes.filter("state IS NOT NULL"))
    table.apply("amounts", changes.filter("state IS NULL"))
    assert_matches_definition(table.read(), "upsert_order_facts", awkward_dir)


def test_deals_may_arrive_long_before_their_leads(
    spark, awkward_dir, tmp_path, monkeypatch
):
    both = leads.leads_and_deals(
        *(
            read_raw(spark, awkward_dir, name)
            for name in ("qualified_leads", "closed_leads")
        )
    )
    batches = {"deals": both.filter("won_date IS NOT NULL")}
    batches |= zip(
        ("some leads", "more leads", "last leads"),
        feeds.split_evenly(both.filter("won_date IS NULL")),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_publish(patch)
        leads.LeadClosures(spark, str(tmp_path)).apply(
            "more leads", batches["more leads"]
        )
    for name in [*batches, "deals"]:
        leads.LeadClosures(spark, str(tmp_path)).apply(name, batches[name])
    assert_matches_definition(
        leads.LeadClosures(spark, str(tmp_path)).read(),
        "stream_lead_closures",
        awkward_dir,
    )


def test_jobs_run_again_take_in_every_new_file_even_after_a_stop(
    spark, tmp_path, monkeypatch
):
    tables = awkward_data.tables()
    data_dir = str(tmp_path / "raw")
    target = str(tmp_path / "warehouse")

    def deliver(third):
        """Every third row, so that each delivery adds to the days, orders and leads that are already known."""
        for name in (
            "ad_events",
            "qualified_leads",
            "closed_leads",
            "shop_orders",
            "order_payments",
            "order_items",
        ):
            rows = make_raw_table(spark, name, tables[name][third::3]).coalesce(1)
            rows.write.parquet(f"{data_dir}/{name}.parquet", "append")

    def run_and_compare(job):
        assert_matches_definition(
            job(spark, data_dir, target, batches=2), job.__name__, data_dir
        )

    def run_and_stop(job):
        with pytest.raises((InterruptedError, StreamingQueryException)):
            job(spark, data_dir, target, batches=1)

    deliver(0)
    run_concurrently(spark, run_and_compare, LIVE_JOBS)
    deliver(1)
    with monkeypatch.context() as patch:
        fail_before_publish(patch, unless="intake")
        run_concurrently(spark, run_and_stop, LIVE_JOBS)
    deliver(2)
    for _ in range(2):
        run_concurrently(spark, run_and_compare, LIVE_JOBS)


def test_every_loaded_row_reaches_every_live_table(spark, awkward_dir, tmp_path):
    loading.load_raw_sources(spark, awkward_dir, str(tmp_path))
    raw = loading.get_raw_folder(str(tmp_path))
    assert (
        len(LIVE_JOBS) == 9
        and not read_raw(spark, raw, "ad_events")
        .filter("click = 1 AND load_day = 0")
        .isEmpty()
    )
    run_concurrently(
        spark,
        lambda job: assert_matches_definition(job(spark, raw), job.__name__, raw),
        LIVE_JOBS,
    )


@pytest.mark.parametrize(
    "job", [incremental.upsert_touchpoints, incremental.stream_campaign_hourly]
)
def test_input_that_was_taken_in_and_then_changed_is_an_error(spark, tmp_path, job):
    def write(uid):
        return write_raw_tables(
            tmp_path / "raw",
            ad_events=[{"uid": uid, "timestamp": 0, "click": 1, "load_day": 0}],
        )

    assert job(spark, write(1), str(tmp_path)).count() == 1
    with pytest.raises(ChangedInputError, match="ad_events.parquet"):
        job(spark, write(2), str(tmp_path))


@pytest.mark.parametrize("days", [[], [4], [-5, 0, 0, 1, 70], [-(2**31), 2**31 - 1]])
def test_deliveries_are_at_least_three_ascending_and_complete(spark, days):
    deliveries = feeds.split_by_load_day(
        make_raw_table(spark, "ad_events", [{"load_day": day} for day in days])
    )
    assert len(deliveries) >= 3
    assert [
        day for rows in deliveries for (day,) in collect_sorted_tuples(rows, "load_day")
    ] == days


def test_an_event_without_a_delivery_day_is_an_error(spark):
    with pytest.raises(ValueError, match="1 ad events have no load_day"):
        feeds.split_by_load_day(
            make_raw_table(spark, "ad_events", [{"load_day": 1}, {"uid": 1}])
        )


def count_batch_rows(table, batch_id):
    return table.table.read(batches=[batch_id]).count()


def test_a_small_batch_of_orders_writes_no_more_rows_than_it_has(
    spark, sample_dir, tmp_path
):
    inputs = Inputs(spark, sample_dir)
    changes = orders.build_order_changes(
        inputs.orders(), inputs.payments(), inputs.items()
    )
    few = feeds.split_evenly(changes, 100)[0]
    table = orders.CurrentOrders(spark, str(tmp_path))
    table.apply("most", changes.exceptAll(few))
    table.apply("few", few)
    assert 0 < count_batch_rows(table, "few") <= few.count()
    assert_matches_definition(table.read(), "upsert_order_facts", sample_dir)


@pytest.mark.parametrize(
    "kind", [clickstream.UserSessions, clickstream.ConversionJourneys]
)
def test_one_very_late_event_writes_one_row(
    spark, sample_dir, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(merging, "MAX_PIECES", 2)
    events = read_raw(spark, sample_dir, "ad_events")
    table = kind(spark, str(tmp_path))
    late = (
        events.filter("click = 1 AND conversion = 1 AND conversion_id > 0")
        .dropna()
        .orderBy("timestamp")
        .limit(1)
    )
    table.apply("history", events)
    history_files = set(table.table.read().inputFiles())
    table.apply("late", late)
    assert count_batch_rows(table, "late") == 1
    table.apply("later still", late)
    assert len(table.table.periods()) == 2 and history_files < set(
        table.table.read().inputFiles()
    )


def test_the_history_of_untouched_users_is_dropped_before_any_shuffle(
    spark, sample_dir, tmp_path, capsys
):
    events = read_raw(spark, sample_dir, "ad_events")
    table = reports.CampaignCosts(spark, str(tmp_path))
    table.apply("history", events)
    table.apply("one more", events.filter("click = 1").dropna().limit(1))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.revisions("one more").explain()
    plan = capsys.readouterr().out
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 1
    assert table.revisions("one more").count() == 2
