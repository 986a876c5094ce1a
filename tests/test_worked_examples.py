"""Tests comparing exact jobs with hand-computed results for five synthetic users."""

from math import log, sqrt
from numbers import Real

import pytest

from cohortsmith.cli import discover_jobs
from cohortsmith.sources.schemas import (
    FRIEND_REQUESTS,
    PAYMENTS,
    POINTS,
    QUESTION_SETS,
    SEGMENTS,
    USERS,
    VOTES,
)
from tests.support import at, parse_date, to_sorted_tuples, write_tables

APRIL = at("2023-04-01 10:00")
JUNE_1, JUNE_2, JUNE_3, JUNE_9 = (at(f"2023-06-0{day} 10:00") for day in (1, 2, 3, 9))

TABLES = {
    USERS: [
        (1, JUNE_1, "F", "[2, 3]", "[]", 0, -1, 4),
        (2, JUNE_2, "M", "[1]", "[]", 0, 0, 2),
        (3, JUNE_3, "F", "[]", "[]", 3, 0, 0),
        (4, APRIL, "M", "[]", "[]", 1, 1, 1),
        (5, JUNE_1, None, "[]", "[]", 9, 9, 9),
    ],
    FRIEND_REQUESTS: [
        (1, 1, 2, "pending", JUNE_2, JUNE_2),
        (2, 1, 2, "pending", JUNE_2, JUNE_2),
        (3, 2, 1, "accepted", JUNE_2, None),
    ],
    PAYMENTS: [
        (1, 1, "heart.200", "web", JUNE_1),
        (1, 1, "heart.200", "web", JUNE_1),
        (2, 1, "heart.200", "web", JUNE_1),
        (3, 2, "heart.777", "web", JUNE_2),
    ],
    POINTS: [(1, 1, 5, JUNE_1), (2, 1, 5, JUNE_1), (3, 2, None, JUNE_9)],
    VOTES: [
        (1, 1, 2, 7, 0, JUNE_1),
        (2, 1, 3, 7, 0, JUNE_1),
        (3, 2, 1, 7, 2, JUNE_2),
        (4, 1, 2, 8, None, JUNE_1),
    ],
    QUESTION_SETS: [(1, 2, "[10, 11, 12]", JUNE_2), (2, 1, "[]", JUNE_1)],
    SEGMENTS: [(1, 3, 2), (2, 3, 1)],
}

# Job name -> (filter condition applied to the output, expected rows).
EXPECTED = {
    "activity_log": (
        "true",
        [
            (FRIEND_REQUESTS, 1, JUNE_2),
            (PAYMENTS, 1, JUNE_1),
            (PAYMENTS, 2, JUNE_2),
            (POINTS, 1, JUNE_1),
            (POINTS, 2, JUNE_9),
            (USERS, 1, JUNE_1),
            (USERS, 2, JUNE_2),
            (USERS, 3, JUNE_3),
            (USERS, 4, APRIL),
            *[(VOTES, 1, JUNE_1)] * 3,
            (VOTES, 2, JUNE_2),
        ],
    ),
    "clean_friend_requests": ("true", [(1, 2, "pending", JUNE_2, JUNE_2)]),
    "dedupe_point_history": ("true", [(1, 5, JUNE_1, 2), (2, None, JUNE_9, 1)]),
    "question_set_pieces": (
        "true",
        [
            (1, 2, 10, JUNE_2),
            (1, 2, 11, JUNE_2),
            (1, 2, 12, JUNE_2),
            (2, 1, None, JUNE_1),
        ],
    ),
    "null_counts": (
        "null_count > 0",
        [
            (FRIEND_REQUESTS, "updated_at", 3, 1),
            (POINTS, "delta_point", 3, 1),
            (USERS, "gender", 5, 1),
            (VOTES, "opened_times", 4, 1),
        ],
    ),
    "duplicate_counts": (
        "exact_repeats + repeats_ignoring_id > 0",
        [(FRIEND_REQUESTS, 3, 0, 1), (PAYMENTS, 4, 1, 2), (POINTS, 3, 0, 1)],
    ),
    "sales_duplicate_audit": (
        "true",
        [
            (parse_date("2023-06-01"), 3, 600, 1, 200, 200),
            (parse_date("2023-06-02"), 1, 777, 1, 777, 0),
        ],
    ),
    "counter_profile": (
        "true",
        [
            ("pending_chat", 3, 2, 1, 1, 100 / 3),
            ("pending_votes", 3, 3, 2, 0, 200 / 3),
            ("report_count", 3, 2, 1, 0, 100 / 3),
        ],
    ),
    "opened_times_counts": (
        "true",
        [(0, 2, 0.5, 0.5), (2, 1, 0.25, 0.75), (None, 1, 0.25, 1)],
    ),
    "segment_retention": (
        "true",
        [
            (1, "2023-06", 0, 1, 1, 100),
            (1, "2023-06", 7, 1, 1, 100),
            (2, "2023-06", 0, 1, 1, 100),
            (2, "2023-06", 3, 1, 1, 100),
            (None, "2023-04", 0, 1, 1, 100),
            (None, "2023-06", 0, 1, 1, 100),
        ],
    ),
    "single_event_share": ("true", [(4, 2, 50)]),
    "usage_days_ranking": ("true", [(1, 2, 1), (2, 2, 2), (3, 1, 3)]),
    "extreme_voters": (
        "true",
        [("head", 1, 2, 4), ("head", 2, 1, 3), ("tail", 1, 1, 3), ("tail", 2, 2, 4)],
    ),
    "correlation_matrix": (
        "feature_a = 'friend_count'",
        [
            ("friend_count", "block_count", None),
            ("friend_count", "friend_count", 1),
            ("friend_count", "friend_request_count", sqrt(3) / 2),
            ("friend_count", "pending_chat", -sqrt(3) / 2),
            ("friend_count", "pending_votes_count", 1),
            (
                "friend_count",
                "purchase_count",
                200 / sqrt(2 * (200**2 + 777**2 - 977**2 / 3)),
            ),
            ("friend_count", "report_count", -sqrt(3) / 2),
            ("friend_count", "total_votes_count", 3 / sqrt(2 * (9 + 16 - 49 / 3))),
        ],
    ),
    "segment_profile": (
        "true",
        [
            (3, 2, 2 / 3, 2, 488.5, 1, 0, 1 - log(201) / log(778), 0),
            (None, 1, 1 / 3, 1, 0, 0, -2, -2 * log(201) / log(778), -2),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_hand_computed_rows(spark, worked, job):
    condition, rows = EXPECTED[job]
    expected = [
        tuple(pytest.approx(x) if isinstance(x, Real) else x for x in row)
        for row in rows
    ]
    assert (
        to_sorted_tuples(discover_jobs()[job](spark, worked).filter(condition))
        == expected
    )
