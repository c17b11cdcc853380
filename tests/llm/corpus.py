"""Small test corpora. All text defined here is synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from costlake.session import create_local_df

SYLLABLES = "ba ko ri tu mé zan il ost wek ür pha ny dro lu sti ve ñor gim".split()

# Names that operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    doc variant row bytes edges cut rest bits leader component statistics score found ids kept
    shard size slot digest document file start end distance item_id part path turns a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  words",
    "\N{NO-BREAK SPACE}é\x00\x1c 日本語のテキスト \N{GRINNING FACE}\r\n\r\n end ",
    "<s></s><unk> <|endoftext|>  <|endoftext|>\N{LOWER ONE EIGHTH BLOCK}it's 1234567",
    " " * 100,
    "a" * 5000,
]


def generate_prose(seed, num_words=120):
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip()


def table(spark, schema_ddl, rows):
    schema = StructType.fromDDL(schema_ddl)
    return create_local_df(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def documents(spark, rows):
    """Create a DataFrame from (id, text) pairs, with extra columns to expose name collisions."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def edge_case_rows():
    """Return rows with edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS, start=-3),
        (20, generate_prose("long", 60_000)),
        (21, generate_prose("twice")),
        (21, generate_prose("twice")),
        (21, generate_prose("same id")),
        (None, generate_prose("no id")),
        (None, None),
    ]


def sample_rows(folder):
    docs = pq.read_table(f"{folder}/documents.parquet")
    return list(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))


def to_multiset(df, *columns):
    """Collect the given columns as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_only_filtered(result_df, docs_df, expected_rows):
    """Assert that ``result_df`` has the expected ids and texts, with the schema and extra columns unchanged."""
    assert result_df.dtypes == docs_df.dtypes
    assert to_multiset(result_df, "*") == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected_rows
    )
