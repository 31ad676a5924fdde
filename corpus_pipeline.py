"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing the labels and
benchmark tables. All stages except the last preserve the input columns. Nulls, empty texts, duplicate rows and empty
tables are handled as documented by the operators in `tillhouse.llm`.

Usage: `spark-submit corpus_pipeline.py CORPUS OUTPUT`.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillhouse.llm import decontamination, mixing, quality, sharding, simhash
from tillhouse.llm.corpus import read_table
from tillhouse.llm.queries import standard_recipe, standard_shards
from tillhouse.scratch import materialize, release
from tillhouse.session import get_session


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the fixed and learned quality rules. Null and empty texts are dropped as too short."""
    rules = quality.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return _apply_with_packed_columns(
        docs, lambda df: quality.apply_quality_rules(df, rules).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest ID in each SimHash group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents according to the standard mix, emitting each zero to three times."""
    return _apply_with_packed_columns(
        docs,
        lambda df: mixing.expand_to_whole_documents(
            mixing.mix_sources(df, standard_recipe())
        ),
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `slot` and `shard` columns, replacing any existing columns with those names."""
    return sharding.assign_shards(docs, standard_shards())


STAGES = [
    ("quality_rules", drop_junk),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet in scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dfs = []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(*previous_dfs)
        previous_dfs = [docs]
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the output partitioned by shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    options = parser.parse_args(arguments)
    sharding.write_shards(run(get_session(), options.corpus), options.output)


def _apply_with_packed_columns(
    docs: DataFrame, select_rows: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `select_rows` with passthrough columns packed in a struct, so columns it adds cannot collide with them."""
    input_cols = [name for name in docs.columns if name in ("doc_id", "text", "source")]
    selected_df = select_rows(
        docs.select(*input_cols, struct("*").dropFields("text").alias("packed"))
    )
    return selected_df.select(
        *(
            name if name in input_cols else col("packed")[name].alias(name)
            for name in docs.columns
        )
    )


if __name__ == "__main__":
    main()
