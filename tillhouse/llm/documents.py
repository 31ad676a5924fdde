"""What all operators mean by a document's text, its words and its identity."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Python's `bytes.split` cuts at exactly the characters that this pattern leaves out.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return coalesce(col(column), lit(""))


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of the text, which a task can split into words without decoding them."""
    return text_or_empty(column).cast("binary")


def word_count() -> Column:
    """The number of words in the text."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def null_safe_join_key(rows: DataFrame, **fields: Column) -> Column:
    """A struct of values from the rows, which matches in a join even if some of them are null.

    It has the type that it has once it is stored. A join would otherwise cast it, and then shuffle the rows again.
    """
    named = [value.alias(name) for name, value in fields.items()]
    return struct(*named).cast(rows.select(*named).schema.simpleString())


def document_key(docs: DataFrame) -> Column:
    """A join key that tells apart different texts that share an id or have none."""
    return null_safe_join_key(
        docs, doc_id=docs["doc_id"], content=xxhash64(docs["text"])
    )


def make_rowwise_arrow_udf(
    function: Callable[..., object], result_type: str
) -> Callable[..., Column]:
    """A column function that is fed by Arrow batches, but holds only one row at a time as Python objects."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            function(*(value.as_py() for value in row))
            for row in zip(*columns, strict=True)
        )
        return pa.array(results, arrow_type, size=len(columns[0]))

    return arrow_udf(apply, data_type)


def bounded_sample(rows: DataFrame, limit: int, *keys: str) -> DataFrame:
    """At most `limit` rows to fit a model on, chosen by a hash of the keys, so that reruns choose the same.

    The rows are thinned first, so the final choice is among about twice the limit, however many there are.
    """
    ticket = pmod(xxhash64(*keys), lit(1 << 53)) / (1 << 53)
    share = 2 * limit / max(rows.count(), 1)
    return rows.where(ticket < share).orderBy(ticket, *keys).limit(limit)
