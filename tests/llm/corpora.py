"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

SCHEMA = "doc_id long, text string"

# Names that collide with the operators' internal and output columns.
CONFLICTING_COLUMNS = (
    "id variant row result key digest blob node size start end spans ids score kept findings"
    " chunks length offset rank model language first root given component_id n_words"
).split()


def generate_text(seed, num_words, vocab_size=5_000):
    """Generate deterministic pseudo-random text with ``num_words`` words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(text, seed, num_edits):
    """Return ``text`` with random word replacements, insertions and deletions."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"e{seed}x{edit_index}"] * rng.choice(
            [0, 1, 1]
        )
    return " ".join(words)


SHARED_TEXT = generate_text("shared", 70)

EDGE_CASE_ROWS = [
    (1, SHARED_TEXT),
    (2, None),
    (3, ""),
    (4, " \t\r\n\x0b\x0c "),
    (5, "Two words"),
    (6, "two\tWORDS\n"),
    (7, f"{generate_text(7, 30)} {SHARED_TEXT}"),
    (7, f"{generate_text(7, 30)} {SHARED_TEXT}"),
    (8, generate_text(8, 60)),
    (8, f"{generate_text(8, 60)} tail"),
    (None, SHARED_TEXT),
    (None, generate_text("nameless", 60)),
    (None, None),
    (-9, "Ünï\x00códe 한국어 😀 a b   é İ ΟΔΟΣ " * 12),
    (2**62, "a" * 700),
    (11, generate_text("long", 40_000)),
]


def frame(spark, rows, num_partitions=3):
    """Create a documents DataFrame from ``rows`` with at most ``num_partitions`` partitions."""
    return spark.createDataFrame(rows, SCHEMA).coalesce(num_partitions)


def write_corpus(output_dir, rows, labels=()):
    """Write the ``documents`` and ``labels`` tables from (ID, text) and (ID, label) pairs."""

    def build_column(pairs, index, data_type):
        return pa.array([pair[index] for pair in pairs], data_type)

    texts = build_column(rows, 1, pa.string())
    nulls = pa.nulls(len(rows), pa.string())
    doc_columns = {
        "doc_id": build_column(rows, 0, pa.int64()),
        "text": texts,
        "lang": nulls,
    }
    doc_columns |= {"source": nulls, "n_chars": pc.utf8_length(texts).cast(pa.int64())}
    label_columns = {
        "doc_id": build_column(labels, 0, pa.int64()),
        "toxic": build_column(labels, 1, pa.int32()),
    }
    pq.write_table(pa.table(doc_columns), f"{output_dir}/documents.parquet")
    pq.write_table(pa.table(label_columns), f"{output_dir}/labels.parquet")
    return str(output_dir)


def read_corpus(source):
    """Read the ``documents`` table as a list of ``(doc_id, text)`` pairs."""
    table = pq.read_table(f"{source}/documents.parquet").to_pydict()
    return list(zip(table["doc_id"], table["text"]))


def add_conflicting_columns(docs):
    """Add a string column for each name in ``CONFLICTING_COLUMNS``, plus a dotted column name."""
    return docs.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS), "1 AS `a.b`"
    )


def assert_columns_preserved(result, overwritten):
    """Assert that names are unique and conflicting columns are unchanged unless ``overwritten``."""
    assert len(set(result.columns)) == len(result.columns)
    preserved = [name for name in CONFLICTING_COLUMNS if name not in overwritten]
    assert {tuple(row) for row in result.select(*preserved, "`a.b`").collect()} == {
        (*["mine"] * len(preserved), 1)
    }


def sort_rows(rows):
    """Return rows as sorted tuples for null-safe, order-independent comparison."""
    return sorted((tuple(row) for row in rows), key=repr)
