"""Reader for a corpus: a directory of Parquet tables, each a file or directory named `<table>.parquet`.

| Table       | Grain                       | Columns read               |
| ----------- | --------------------------- | -------------------------- |
| `documents` | document                    | `doc_id`, `text`, `source` |
| `labels`    | document quality label      | `doc_id`, `quality`        |
| `benchmark` | evaluation item             | `item_id`, `text`          |
| `pages`     | raw web page                | `page_id`, `url`, `html`   |
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")
