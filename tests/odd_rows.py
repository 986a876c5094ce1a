"""Small edge-case tables. All rows, including the malformed text, are synthetic test data."""

from cohortsmith.sources import schemas
from tests.support import at

CUTOFF = at("2023-05-01")
JUST_BEFORE_CUTOFF = at("2023-04-30 23:59:59.999999")
JUNE = at("2023-06-01 23:59")
NEXT_MINUTE = at("2023-06-02 00:01")
DST_GAP_TIME = at("2024-03-10 02:30")
LARGE_INT = 2**62 + 1


def _pieces(count):
    return str(list(range(count)))


TABLES = {
    schemas.USERS: [
        (1, CUTOFF, "F", "[2, 3, 3]", "[]", 0, -2, 12),
        (2, JUST_BEFORE_CUTOFF, "M", "[1]", "[1]", 1, 0, 0),
        (3, None, "F", " [ 1 ,\n2 ] ", None, None, None, None),
        (4, JUNE, None, "[1]", "[]", 0, 0, 3),
        (5, JUNE, "", "[1, 2] trailing", "[null]", -1, 4, -5),
        (6, JUNE, "M", "[1, 2", "['1']", 7, 0, 40),
        (7, DST_GAP_TIME, "M", "[9223372036854775808]", "[01]", 0, 0, 1),
        (8, JUNE, "F", "[9223372036854775807,-4]", "[1.0]", 0, 1, 2),
        (9, JUNE, "F", "", "[1,]", 0, 0, 0),
        (LARGE_INT, JUNE, "M", "[[1]]", "7", 2, 0, 9),
        (-3, NEXT_MINUTE, "F", "[1][2]", "[1 2]", 0, 0, 10),
    ],
    schemas.ATTENDANCE: [
        (1, 1, "['2023-05-02', '2023-05-02', \"2023-05-04\"]"),
        (1, 1, "['2023-05-02', '2023-05-02', \"2023-05-04\"]"),
        (2, 1, '["2023-10-28","2023-10-29"]'),
        (3, 3, "[]"),
        (4, None, "['2023-05-09']"),
        (
            5,
            5,
            "['2023-06-31', '', '2023-6-3', '2023-06-03 ', '2024-02-29', '0000-01-01']",
        ),
        (6, 6, "['2023-04-01', '2023-06-"),
        (7, 20, None),
        (8, 21, "unreadable"),
        (9, 22, "['2023-04-30']"),
        (10, 23, "['2023-07-01', 20230702]"),
        (11, 24, "['2023-07-01', null]"),
        (12, 25, "['2023-07-01'] x"),
        (13, 26, "['1969-12-31', '1970-01-01', '1969-11-20']"),
    ],
    schemas.BLOCKS: [
        (1, 1, 2, 'said "no", twice\nthen left \\', JUNE),
        (1, 1, 2, 'said "no", twice\nthen left \\', JUNE),
        (2, None, 1, "", JUNE),
        (3, 27, None, None, None),
    ],
    schemas.FRIEND_REQUESTS: [
        (1, 1, 2, "pending", JUNE, JUNE),
        (2, 1, 2, "pending", JUNE, JUNE),
        (3, 1, 3, "pending", JUNE, JUNE),
        (4, 1, 3, "Pending", JUNE, JUNE),
        (5, 3, 1, "", NEXT_MINUTE, NEXT_MINUTE),
        (6, 3, None, "refused", None, None),
        (7, 3, None, "refused", None, None),
        (8, 8, 1, "accepted", JUST_BEFORE_CUTOFF, None),
        (9, None, 1, "accepted", JUNE, JUNE),
        (10, 28, 1, None, None, JUNE),
    ],
    schemas.PAYMENTS: [
        (1, 1, "heart.777", "web", JUNE),
        (1, 1, "heart.777", "web", JUNE),
        (2, 1, "heart.777", "web", JUNE),
        (3, 1, "Heart.0777", "web", JUNE),
        (4, 1, "heart.777", "phone", JUNE),
        (5, 8, "heart.200", None, CUTOFF),
        (6, 8, "heart.200", None, CUTOFF),
        (7, 3, "heart.200 ", "web", JUNE),
        (8, 3, "season2.pack.300", "web", None),
        (9, 5, "coupon", "web", JUNE),
        (10, 5, "gift.1234567890", "web", JUNE),
        (11, 6, "하트.999999999", "web", JUNE),
        (12, None, "heart.1000", "web", JUNE),
        (13, 7, None, "web", DST_GAP_TIME),
        (14, 2, "heart.1000", "web", JUST_BEFORE_CUTOFF),
        (15, 9, "heart.７７７", "web", JUNE),
        (16, 29, "heart.1000", "web", NEXT_MINUTE),
    ],
    schemas.POINTS: [
        (1, 1, 5, JUNE),
        (2, 1, 5, JUNE),
        (3, 1, -5, NEXT_MINUTE),
        (4, None, None, None),
        (5, None, None, None),
        (6, 4, 1, at("2023-12-31 12:00")),
        (7, 4, 1, at("2024-01-01 12:00")),
    ],
    schemas.TIMELINE_REPORTS: [
        (1, 6, 1, ' 그만, "정말"\r\n😴 ', at("2023-06-05 10:00:00.000001")),
        (2, 6, 1, "", at("2023-06-05 10:00:00.000002")),
        (3, None, None, None, None),
    ],
    schemas.VOTES: [
        (1, 1, 2, 7, 0, JUNE),
        (2, 1, 2, 7, 0, JUNE),
        (3, 3, None, 7, None, None),
        (4, 3, None, 7, None, None),
        (5, 5, 1, 8, 2, JUNE),
        (6, 6, 1, 8, -1, JUNE),
        (7, 9, 1, 8, 0, JUST_BEFORE_CUTOFF),
        (8, None, 1, 8, 0, JUNE),
    ],
    schemas.QUESTION_REPORTS: [
        (1, 30, 7, "rude", JUNE),
        (2, 6, 7, "rude", JUST_BEFORE_CUTOFF),
    ],
    schemas.QUESTION_SETS: [
        (1, 5, _pieces(3999), JUNE),
        (2, 6, _pieces(4000), JUNE),
        (3, 9, "[1, 1]", None),
        (3, 9, "[1, 1]", None),
        (4, 1, "[]", JUNE),
        (5, 31, "[1, 2", JUNE),
        (6, None, None, JUNE),
        (7, 7, "[4]", JUST_BEFORE_CUTOFF),
    ],
    schemas.CANDIDATES: [
        (1, 1, 1, None),
        (2, 2, 1, JUST_BEFORE_CUTOFF),
        (3, 2, 1, JUNE),
    ],
    schemas.SEGMENTS: [
        (1, 3, 2),
        (2, 0, 0),
        (3, 0, None),
        (5, 0, 0),
        (6, 3, 1),
        (7, None, 0),
        (8, -7, 1),
        (LARGE_INT, 0, 0),
        (-3, 9, 0),
        (99, 1, 1),
    ],
}

IDENTICAL_USERS = {
    schemas.USERS: [(user_id, JUNE, "F", "[1]", "[]", 0, 3, 2) for user_id in range(3)],
    schemas.SEGMENTS: [(0, 0, 0), (1, 1, 1), (2, 1, 1)],
}

LEAST, GREATEST = -(2**63), 2**63 - 1
FIRST_TIME = at("0001-01-01")
LAST_TIME = at("9999-12-31 23:59:59.999999")

EXTREME_VALUES = {
    schemas.USERS: [
        (LEAST, LAST_TIME, "F", f"[{LEAST}]", "[]", GREATEST, LEAST, GREATEST),
        (GREATEST, JUNE, "M", "[]", "[1]", LEAST, GREATEST, 0),
        (0, JUNE, "M", "[]", "[]", 2**62, 2**61, 2**60),
    ],
    schemas.ATTENDANCE: [(LEAST, 0, "['9999-12-31']"), (GREATEST, 1, "['1582-10-10']")],
    schemas.PAYMENTS: [
        (LEAST, 1, "heart.200", "web", FIRST_TIME),
        (GREATEST, LEAST, "heart.200", "web", LAST_TIME),
    ],
    schemas.VOTES: [
        (1, 0, 1, 1, LEAST, JUNE),
        (2, GREATEST, 1, 1, GREATEST, LAST_TIME),
    ],
    schemas.SEGMENTS: [(LEAST, 2**31 - 1, -(2**31)), (0, None, 2**31 - 1)],
}
