"""Synthetic users in four well-separated segments, plus edge cases, for held-out accuracy tests."""

import datetime
import itertools
import random

from cohortsmith.sources import schemas
from tests import odd_rows

USER_IDS = range(1000, 1500)
LABEL_NOISE_RATE = 0.02

# Per PTF segment: weight, behaviour segment, and ranges for active days, purchases and requests.
USER_PROFILES = [
    (45, 0, (1, 3), (0, 0), (0, 3)),
    (25, 1, (8, 20), (0, 0), (0, 4)),
    (15, 1, (2, 9), (0, 0), (15, 30)),
    (15, 2, (1, 15), (1, 4), (0, 10)),
]


def tables():
    rng = random.Random(2)
    row_ids = itertools.count(1000)
    rows = {name: list(edge_cases) for name, edge_cases in odd_rows.TABLES.items()}

    def generate_timestamps(count_range):
        return [
            odd_rows.JUNE + datetime.timedelta(day)
            for day in range(rng.randint(*count_range))
        ]

    for user_id in USER_IDS:
        (segment,) = rng.choices(
            range(len(USER_PROFILES)), [profile[0] for profile in USER_PROFILES]
        )
        _, behaviour, day_range, purchase_range, request_range = USER_PROFILES[segment]
        unread_count = rng.randint(30, 200) if behaviour == 1 else rng.randint(0, 9)
        friend_ids = str(rng.sample(USER_IDS, rng.randint(0, 12)))
        rows[schemas.USERS].append(
            (user_id, odd_rows.JUNE, "F", friend_ids, "[]", 0, 0, unread_count)
        )
        rows[schemas.POINTS] += [
            (next(row_ids), user_id, 5, ts) for ts in generate_timestamps(day_range)
        ]
        for ts in generate_timestamps(purchase_range):
            rows[schemas.PAYMENTS].append(
                (next(row_ids), user_id, "heart.200", "web", ts)
            )
        for ts in generate_timestamps(request_range):
            request = (
                next(row_ids),
                user_id,
                rng.choice(USER_IDS),
                "pending",
                odd_rows.JUNE,
                ts,
            )
            rows[schemas.FRIEND_REQUESTS].append(request)
        labels = (0, 0) if rng.random() < LABEL_NOISE_RATE else (segment, behaviour)
        rows[schemas.SEGMENTS].append((user_id, *labels))
    return rows
