"""Test helpers and small synthetic corpora."""

import os
import random
import re
from importlib import resources

import duckdb
import pyarrow.parquet as pq

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = ["ba", "de", "fi", "go", "hu", "ké", "lo", "mi", "nu", "pa", "rö", "su"]


def generate_text(seed, num_words):
    """Generate a deterministic text of `num_words` synthetic words."""
    choices = random.Random(seed).choices
    return " ".join("".join(choices(_SYLLABLES, k=3)) for _ in range(num_words))


def split_words(text):
    """Split text on ASCII whitespace, treating null as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents():
    """Return rows with nulls in each column, blank and very long texts, duplicate rows and IDs, and unusual characters."""
    return [
        (900, None, "a"),
        (901, "", "a"),
        (902, " \t\r\n\x0b\x0c ", None),
        (None, generate_text("no id", 70), "b"),
        (None, None, None),
        (903, generate_text("twice", 80), "b"),
        (903, generate_text("twice", 80), "b"),
        (904, generate_text("one id", 60), "a"),
        (904, generate_text("two texts", 65), None),
        (905, generate_text("long", 30_000), "c"),
        (906, "x" * 20_000, "c"),
        (907, "\x00 No\u00a0break\u2028İ ÀB 🙂🙂 \x1c\x85 <s> end\x0bof\x0cit ", "é"),
        (-(2**63), "least id", "b"),
    ]


def create_documents_df(spark, rows, clashing=()):
    """Create a multi-partition documents DataFrame with an extra string column for each name in `clashing`."""
    ddl = ", ".join([DOCUMENT_SCHEMA, *(f"`{name}` string" for name in clashing)])
    return create_df(spark, ddl, [(*row, *["other"] * len(clashing)) for row in rows])


def make_document_rows(texts):
    """Build document rows with a single source and sequential IDs starting at 0."""
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts)]


def read_table_rows(corpus_dir, table_name, *columns):
    """Read the given columns of a corpus table as a list of tuples."""
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns), strict=True))


def run_reference_sql(query_name, docs):
    """Run a packaged reference SQL query on a documents DataFrame using DuckDB."""
    connection = duckdb.connect()
    connection.register("documents", docs.toArrow())
    return connection.sql(
        resources.read_text("tillhouse.llm", f"sql/{query_name}.sql", encoding="utf-8")
    ).to_arrow_table()


def get_tokenizer_path(name):
    """Return the path of a public tokenizer under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    """Assert that the physical plan runs entirely in the JVM."""
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))
