"""Synthetic documents, edge-case rows that every operator must handle, and shared test helpers."""

import contextlib
import io
import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import create_map, lit

from tests.support import collect_rows

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_key",
    "_result",
    "_salt",
    "key",
    "node",
    "root",
    "copies",
    "document",
    "id",
    "other_0",
    "a.b",
)


def make_text(seed, n_words):
    rng = random.Random(seed)
    syllables = ("ba", "ne", "ti", "ko", "ru", "sé", "mü", "an", "el", "os", "ch", "ty")
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + rng.choice([""] * 8 + [",", ".", ".\n"])
        for _ in range(n_words)
    )


def make_edge_case_documents(long_text_words=30_000):
    """Return rows with null, empty, blank and very long texts, null ids, and duplicate ids, rows and texts."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n"),
        (9003, make_text("long", long_text_words)),
        (9004, "x" * 3_000),
        (9005, "😀 中文，字。\x00\u00a0\u2028 İß"),
        (None, None),
        (None, make_text("nameless", 60)),
        (9006, make_text("one", 60)),
        (9006, make_text("other", 60)),
        *[(9007, make_text("repeated", 60))] * 2,
        (9009, make_text("tie", 60)),
        (9008, make_text("tie", 60)),
    ]


def documents(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(2)


def with_conflicting_columns(df, *output_columns):
    """Add columns whose names collide with internal and output columns, plus a map that can't be hashed or compared."""
    conflicting_columns = (
        lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)
    )
    return df.select(
        "*", *conflicting_columns, create_map(lit(1), lit(2)).alias("tags")
    )


def collect_and_check_passthrough(df):
    """Collect a result derived from `with_conflicting_columns`, asserting that the extra columns are preserved."""
    assert len(set(df.columns)) == len(df.columns)
    rows = collect_rows(df)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def to_multiset(rows, *columns):
    return Counter(tuple(row[name] for name in columns) for row in rows)


def spans_to_tuples(spans):
    return [(span["start"], span["end"]) for span in spans]


def contiguous_ranges(positions):
    """Collapse a set of integers into maximal half-open ranges."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def connected_components(n_nodes, edges):
    """Return each node's connected component as a set of node indices."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src].update(components[dst])
            for node in components[dst]:
                components[node] = components[src]
    return components


def least(ids):
    return min((value for value in ids if value is not None), default=None)


def count_text_shuffles(df):
    """Count the join and aggregation shuffles in the query plan that include the `text` column."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return len(
        re.findall(
            r"Exchange\nInput.*\btext#.*\nArguments.*ENSURE_REQUIREMENTS",
            plan.getvalue(),
        )
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
