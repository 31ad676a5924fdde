"""Data quality checks for raw JSON lines. Each takes a DataFrame with a `json_line` column and needs no JSON schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    octet_length,
    stack,
    struct,
    when,
)

from tillhouse.domain import CUSTOMERS, ENTITIES, LINE_ITEMS, ORDERS, Entity
from tillhouse.functions.categories import first_match
from tillhouse.functions.json_values import JSON_TYPES, json_type
from tillhouse.functions.numbers import coalesce_zero
from tillhouse.operators import cleaning, parsing
from tillhouse.operators.frames import rebalance_scan, union_all

# Maps each child entity to its parent. The foreign key has the same name as the parent's primary key.
_PARENTS = {ORDERS: CUSTOMERS, LINE_ITEMS: ORDERS}


def validate_landing(lines: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count the records, malformed lines, distinct keys and orphan records for each entity.

    No cleaning rules are applied. Each line is parsed once and emits its primary key and, for child entities, its
    foreign key. A single aggregation by key then groups each parent with its children.
    """

    def extract_keys(entity: Entity) -> DataFrame:
        parsed = parsing.with_json_members(
            rebalance_scan(lines[entity].filter(~parsing.is_blank()))
        )
        is_record = col("members").isNotNull()
        stack_args = [
            lit(entity.name),
            col("members")[entity.key],
            when(is_record, "own").otherwise("unreadable"),
        ]
        if parent := _PARENTS.get(entity):
            stack_args += [
                lit(parent.name),
                col("members")[parent.key],
                when(is_record, "child"),
            ]
        return parsed.select(
            stack(lit(len(stack_args) // 3), *stack_args).alias("owner", "id", "role")
        )

    key_counts = (
        union_all(map(extract_keys, ENTITIES))
        .groupBy("owner", "id")
        .agg(
            *(
                count_if(col("role") == role).alias(role)
                for role in ("own", "unreadable", "child")
            )
        )
        .withColumn("is_key", col("id").isNotNull() & (col("own") > 0))
    )

    def sum_for_entity(entity: Entity, count: Column) -> Column:
        return coalesce_zero(F.sum(when(col("owner") == entity.name, count)))

    def summarize_entity(entity: Entity) -> Column:
        orphan_count = when(~col("is_key"), col("child"))
        return struct(
            lit(entity.name).alias("entity"),
            sum_for_entity(entity, col("own")).alias("record_count"),
            sum_for_entity(entity, col("unreadable")).alias("unreadable_count"),
            sum_for_entity(entity, col("is_key").cast("long")).alias("distinct_keys"),
            (
                sum_for_entity(_PARENTS[entity], orphan_count)
                if entity in _PARENTS
                else lit(None)
            ).alias("orphan_count"),
        )

    return key_counts.agg(
        array(*map(summarize_entity, ENTITIES)).alias("summaries")
    ).select(inline("summaries"))


def membership_distribution(customer_lines: DataFrame) -> DataFrame:
    """Return the count and share of customer records per raw membership level, sorted by level with nulls first."""
    counts = (
        parsing.with_json_members(customer_lines)
        .filter(col("members").isNotNull())
        .groupBy("members.membership_level")
        .agg(F.count("*").alias("record_count"))
    )
    total_count = counts.agg(F.sum("record_count")).scalar()
    return counts.withColumn("share", col("record_count") / total_count).orderBy(
        "membership_level"
    )


def infer_fields(lines: DataFrame) -> DataFrame:
    """Count the values of each JSON type per raw top-level field name, and infer the field's type.

    The inferred type is the one shared by all non-null values, falling back to string.
    """
    counts = (
        parsing.with_json_members(rebalance_scan(lines), values="variant")
        .select(explode("members").alias("field_name", "value"))
        .select("field_name", json_type(col("value")).alias("kind"))
        .groupBy("field_name")
        .agg(
            *(
                count_if(col("kind") == type_name).alias(f"{type_name}_count")
                for type_name in JSON_TYPES
            )
        )
    )
    type_counts = {
        type_name: col(f"{type_name}_count")
        for type_name in JSON_TYPES
        if type_name != "null"
    }
    inferred = first_match(
        (
            (count == sum(type_counts.values()), type_name)
            for type_name, count in type_counts.items()
        ),
        "string",
    )
    return counts.select(
        "field_name",
        inferred.alias("inferred_type"),
        *(f"{type_name}_count" for type_name in JSON_TYPES),
    )


def file_audit(lines: DataFrame, entity: Entity) -> DataFrame:
    """Return the file size and the bronze, rescued, malformed and silver counts per `source_file` and `landed_at`."""
    is_ingested = ~parsing.is_blank()
    return (
        parsing.parse_lines(rebalance_scan(lines), entity)
        .groupBy("source_file", "landed_at")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(octet_length("json_line") + 1).alias("size_bytes"),
            count_if(is_ingested).alias("bronze_rows"),
            count_if(is_ingested & col(parsing.RESCUED_DATA).isNotNull()).alias(
                "rescued_rows"
            ),
            count_if(is_ingested & (parsing.rescued_fields() == "*")).alias(
                "unreadable_rows"
            ),
            count_if(cleaning.is_valid(entity)).alias("silver_rows"),
        )
    )
