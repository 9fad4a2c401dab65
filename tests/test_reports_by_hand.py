"""Tests for catalogue, planning and quality reports against hand-computed expected rows."""

from collections import Counter
from datetime import date, datetime

import pytest

from roomloom.jobs import JOBS
from tests import odd_tables

JAN_10, FEB_10, APR_10 = (datetime(2024, month, 10) for month in (1, 2, 4))
SECONDS_PER_DAY = 86_400


def run(
    run_id, extracted_at=JAN_10, codes="P", sync="DELTA", arrived_at=None, uuid="u"
):
    timestamps = {
        "extracted_at": extracted_at,
        "arrived_at": arrived_at or extracted_at,
    }
    return {
        "run_id": run_id,
        **timestamps,
        "property_code": codes,
        "uuid": uuid,
        "sync_type": sync,
    }


def make_room_row(room_id, run_id=1, code="P", **values):
    return {"run_id": run_id, "propertycode": code, "functionroomid": room_id, **values}


def make_closure_row(room_id, start, end, **values):
    return make_room_row(
        room_id, statuscode="NA", startdatetime=start, enddatetime=end, **values
    )


def make_setup_row(room_id, name, capacity):
    return make_room_row(
        room_id, functionroomsetuptypename=name, setuptypecapacity=capacity
    )


@pytest.fixture
def report(spark, tmp_path):
    """Provide a function that runs a job and returns a Counter of its output rows.

    Input rooms are assigned sequential record IDs starting at 1.
    """

    def run_report(job_name, rooms=(), runs=(run(1),), setups=(), components=()):
        tables = {
            "export_runs": list(runs),
            "room_headers": [
                room | {"record_id": n} for n, room in enumerate(rooms, 1)
            ],
            "room_setups": list(setups),
            "room_components": list(components),
        }
        rows = JOBS[job_name](spark, odd_tables.write(tmp_path, tables)).collect()
        return Counter(
            tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
        )

    return run_report


def test_full_sync_retires_omitted_rooms_until_they_reappear(report):
    runs = [run(1), run(2, FEB_10, sync="FULL"), run(3, APR_10, sync="FULL")]
    runs += [run(4, APR_10, "P,Q", "full,FULL")]
    rooms = [
        make_room_row("GONE"),
        make_room_row("BACK"),
        make_room_row("OTHER", code="Q"),
        make_room_row("STAYS", 2),
    ]
    rooms += [make_room_row("STAYS", 3), make_room_row("BACK", 4)]
    assert report("catalog_sync", rooms, runs) == Counter(
        [
            ("P", "GONE", 1, 1, True, 2, FEB_10),
            ("Q", "OTHER", 3, 1, False, None, None),
            ("P", "STAYS", 5, 3, False, None, None),
            ("P", "BACK", 6, 4, False, None, None),
        ]
    )


def test_rekeyed_rooms_requires_new_id_to_appear_after_old_id_last_seen(report):
    def make_hall_row(room_id, run_id, name="Hall", area="500"):
        return make_room_row(
            room_id, run_id, functionroomname=name, areainsquarefeet=area
        )

    rooms = [
        make_hall_row("OLD", 1),
        make_hall_row("N2", 2, "HALL"),
        make_hall_row("N1", 2),
        make_hall_row("N2", 3),
        make_hall_row("LAST", 3),
    ]
    rooms += [
        make_hall_row("BIGGER", 2, area="501"),
        make_hall_row("Z1", 1, "Nook", "0"),
        make_hall_row("Z2", 2, "Nook", "0"),
    ]
    assert report(
        "rekeyed_rooms", rooms, [run(1), run(2, FEB_10), run(3, APR_10)]
    ) == Counter(
        [("P", "OLD", "N1", JAN_10, FEB_10), ("P", "N1", "LAST", FEB_10, APR_10)]
    )


def test_month_end_snapshots_forward_fill_months_without_updates(report):
    rooms = [
        make_room_row("A", statuscode="AV", maxmumoccupancy="10"),
        make_room_row("B", maxmumoccupancy="-5"),
    ]
    rooms += [
        make_room_row("A", 2, statuscode="av", maxmumoccupancy="30"),
        make_room_row("A", 3, "Q", statuscode="AV"),
    ]
    assert report(
        "catalog_month_ends", rooms, [run(1), run(2, FEB_10), run(3, APR_10)]
    ) == Counter(
        [
            ("P", date(2024, 1, 1), 2, 2, 1, 10),
            *(("P", date(2024, month, 1), 2, 0, 2, 30) for month in (2, 3, 4)),
            ("Q", date(2024, 4, 1), 1, 1, 0, 0),
        ]
    )


def test_availability_calendar_blocks_day_with_one_second_closure_overlap(report):
    rooms = [
        make_closure_row(
            "BIG", "2024-02-28 23:59:59", "2024-02-29", maxmumoccupancy="100"
        ),
        make_closure_row("SMALL", "2024-02-29", "2024-03-01", maxmumoccupancy="20"),
    ]
    metrics_by_day = {
        day: metrics for _, day, *metrics in report("availability_calendar", rooms)
    }
    assert metrics_by_day.pop(date(2024, 2, 28)) == [1, 1, 20, 20]
    assert metrics_by_day.pop(date(2024, 2, 29)) == [0, 2, 0, None]
    assert metrics_by_day.pop(date(2024, 3, 1)) == [1, 1, 100, 100]
    assert list(metrics_by_day.values()) == [[2, 0, 120, 100]] * 363


def test_free_room_search_returns_top_three_by_smallest_sufficient_capacity(report):
    rooms = [
        make_closure_row(room_id, "2024-11-15", "2024-11-20") for room_id in "ABCDE"
    ]
    rooms += [make_closure_row("E", "2024-11-14 23:59:59", "2024-11-14")]
    setups = [
        make_setup_row("A", "Tight", "79"),
        make_setup_row("A", "Wide", "200"),
        make_setup_row("E", "Exact", "80"),
    ]
    setups += [
        make_setup_row("B", None, "90"),
        make_setup_row("B", "Rows", "90"),
        make_setup_row("C", None, "80"),
    ]
    setups += [make_setup_row("D", "Wide", "200")]
    assert report("free_room_search", rooms, setups=setups) == Counter(
        [("P", 1, "C", None, 80), ("P", 2, "B", "Rows", 90), ("P", 3, "A", "Wide", 200)]
    )


def test_delivery_health_reports_out_of_order_runs_and_gaps(report):
    runs = [run(1, JAN_10, "P,Q,P,", "FULL", arrived_at=datetime(2024, 2, 11))]
    runs += [run(2, FEB_10), run(3, APR_10)]
    assert report("property_delivery_health", runs=runs) == Counter(
        [
            ("P", 3, 1, 32 * SECONDS_PER_DAY, 60 * SECONDS_PER_DAY, JAN_10, 0),
            ("Q", 1, 0, 32 * SECONDS_PER_DAY, None, None, 91 * SECONDS_PER_DAY),
        ]
    )


def test_reconciliation_counts_child_rows_once_per_matching_room_row(report):
    rooms = [
        make_room_row("A"),
        make_room_row(" A"),
        make_room_row("B", code="UNLISTED"),
    ]
    setups = [
        make_room_row("A"),
        make_room_row("A"),
        make_room_row("B"),
        make_room_row(None),
    ]
    components = [make_room_row("A"), make_room_row("A", 2)]
    assert report(
        "run_reconciliation", rooms, setups=setups, components=components
    ) == Counter([(1, 3, 4, 1, 2, 0, 4, 2, 1), (2, 0, 0, 1, 0, 1, 0, 0, 0)])


def test_parameter_audit_compares_listed_and_delivered_property_codes(report):
    runs = [run(1, codes="P,P, Q", uuid="1,2,", sync="FULL"), run(2, codes="IDLE")]
    rooms = [make_room_row("A"), make_room_row("B"), make_room_row("A", code=" Q")]
    assert report("run_parameter_audit", rooms, runs) == Counter(
        [
            (1, "P", "repeated_code", 2),
            (1, "Q", "not_listed", 1),
            *(
                (1, " Q", finding, 0)
                for finding in ("no_rooms", "no_uuid", "no_sync_type")
            ),
        ]
    )


def test_feed_profile_distinguishes_nulled_from_changed_values(report):
    rooms = [
        make_room_row("A", status=status)
        for status in (None, "(null)", " b", "b", "a;", "a", "A")
    ]
    profile = report("feed_profile", rooms)
    assert profile.total() == 29
    assert ("rooms", "status", 7, 1, 1, 2, 3, 6, "a", 2) in profile
    assert ("setups", "setuptypecapacity", 0, 0, 0, 0, 0, None, None, 0) in profile


def test_cast_loss_report_flags_lost_and_altered_values(report):
    rooms = [
        make_room_row("A", code=code, maxmumoccupancy="tbd", widthinfeet="12.5")
        for code in "PPQ"
    ]
    setups = [
        make_setup_row("A", "Rows", "20/25"),
        make_setup_row("A", "Rows", "(null)"),
    ]
    assert report("cast_loss_report", rooms, setups=setups) == Counter(
        [
            ("maxmumoccupancy", "tbd", "lost", 3, 2),
            ("setuptypecapacity", "20/25", "altered", 1, 1),
        ]
    )


def test_component_link_audit_flags_invalid_base_room_references(report):
    rooms = [make_room_row(room_id) for room_id in ("OK", "A/1", "B/1", "B1")]
    links = [
        make_room_row("ALL", basefunctionroomid=base_id)
        for base_id in ("OK", "A/1", "B/1", "X", "X", None)
    ]
    assert report("component_link_audit", rooms, components=links) == Counter(
        [
            (1, "P", "ALL", "A1", "A%1", "misspelled", 1),
            (1, "P", "ALL", "B1", "B%1", "wrong_room", 1),
            (1, "P", "ALL", "X", "X", "dangling", 2),
            (1, "P", "ALL", None, None, "no_base", 1),
        ]
    )


def test_orphan_rows_are_classified_by_first_matching_cause(report):
    rooms = [
        make_room_row("HOME"),
        make_room_row("MOVED", 2),
        make_room_row("MOVED", code="Q"),
        make_room_row("SHARED", code=None),
    ]
    setups = [
        make_room_row(room_id) for room_id in ("HOME", "MOVED", "SHARED", " ", None)
    ]
    assert report(
        "orphan_children", rooms, setups=setups, components=[make_room_row("NOWHERE")]
    ) == Counter(
        [
            ("setups", 1, "P", "MOVED", "other_run", 1),
            ("setups", 1, "P", "SHARED", "other_property", 1),
            ("setups", 1, "P", None, "null_key", 2),
            ("components", 1, "P", "NOWHERE", "unknown_room", 1),
        ]
    )


def test_detects_cross_property_leaks_from_shared_room_id(report):
    rooms = [
        make_room_row("A"),
        make_room_row("A"),
        make_room_row("A", code="Q"),
        make_room_row("B"),
        make_room_row("B", code=None),
    ]
    setups = [make_room_row("A"), make_room_row("A", code=None)]
    components = [make_room_row("A", code="Q")]
    actual = report("cross_property_leaks", rooms, setups=setups, components=components)
    assert actual == Counter([(1, "A", 2, 3, 6, 4, 2)])
