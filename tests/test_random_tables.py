"""Fuzz testing with corrupted lists and skewed tables (one hot user, one heavily duplicated row)."""

import datetime
import json
import random

import pytest
from pyspark.sql import functions as F

from cohortsmith.cli import discover_jobs
from cohortsmith.functions import parsing
from cohortsmith.runtime import create_small_dataframe
from cohortsmith.sources import schemas
from tests.support import at

USERS = 60


def corrupt(text, rng):
    """Simulate corruption by inserting or overwriting up to two random characters."""
    for _ in range(rng.randrange(3)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice('[],-0 9\t\n"e.')
            + text[index + rng.randrange(2) :]
        )
    return text


def parse_json_integers(text):
    try:
        items = json.loads(text)
    except ValueError:
        return None
    is_valid = isinstance(items, list) and all(
        type(x) is int and -(2**63) <= x < 2**63 for x in items
    )
    return items if is_valid else None


def test_id_list_parsing_matches_json_parser(spark):
    rng = random.Random(5)
    id_lists = (
        [rng.getrandbits(rng.randrange(65)) for _ in range(n % 4)] for n in range(5000)
    )
    texts = [corrupt(json.dumps(items), rng) for items in id_lists]
    text_col = F.col("text")
    parsed_df = create_small_dataframe(spark, zip(texts), "text string").select(
        text_col, parsing.id_list(text_col), parsing.id_count(text_col)
    )
    for original, items, count in parsed_df.collect():
        assert items == parse_json_integers(original), original
        assert count == (None if items is None else len(items)), original


def random_value(column, data_type, rng):
    timestamp = at("2023-04-29") + datetime.timedelta(hours=rng.randrange(24 * 400))
    if rng.random() < 0.1:
        return None
    if column.endswith("user_id"):
        return rng.randrange(USERS) if rng.random() < 0.6 else 7
    if column.endswith("id_list"):
        return corrupt(json.dumps(rng.sample(range(USERS), rng.randrange(6))), rng)
    if column.endswith("date_list"):
        return str(
            [str(timestamp.date()), f"2023-09-{rng.randrange(28, 33)}"][
                : rng.randrange(3)
            ]
        )
    if data_type == "string":
        return rng.choice(["heart.777", "heart.4000", "gift.50", "a", "A", "a ", ""])
    return timestamp if data_type == "timestamp_ntz" else rng.randrange(-1, 3)


def random_table(name, rng):
    fields = [field.split() for field in schemas.SCHEMAS[name].split(", ")][1:]
    one_row_per_user = name in (schemas.USERS, schemas.SEGMENTS)
    keys = range(USERS) if one_row_per_user else range(-100, 200, 2)
    rows = [(key, *(random_value(*field, rng) for field in fields)) for key in keys]
    if one_row_per_user:
        return rows
    rekeyed_duplicates = [(key + 1, *values) for key, *values in rng.sample(rows, 20)]
    return rows + rekeyed_duplicates + [rng.choice(rows)] * 90
