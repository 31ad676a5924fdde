"""Parse JSON lines into bronze rows without failing on or dropping malformed records."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    json_object_keys,
    lit,
    lower,
    map_filter,
    map_keys,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    to_json,
    transform_values,
    trim,
    when,
    xxhash64,
)

from tillhouse.domain import Entity
from tillhouse.functions.categories import first_match
from tillhouse.functions.dates import parse_iso_date

RESCUED_DATA = "_rescued_data"
EXTRA_FIELDS = "_extra_fields"

# The key in `_rescued_data` that stores the raw line when it is not a JSON object.
CORRUPT_RECORD = "_corrupt_record"

# By default, Spark also accepts single quotes, and quoted or unquoted NaN and Infinity.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Captures the text before the next number that Spark would reformat, then the number itself. Skips strings and
# integers other than -0.
_UP_TO_INEXACT_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|(?!-0)-?[0-9]++(?![.eE])|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)

# Values that round-trip through Spark unchanged: scalars other than floats, and flat arrays and objects of them.
_JSON_STRING = (
    r'"[^"\\\x00-\x1F]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1F]*+)*+"'
)
_JSON_INTEGER = r"(?:0|-?[1-9][0-9]{0,17}+)"
_JSON_SCALAR = rf"(?:{_JSON_STRING}|{_JSON_INTEGER}|true|false|null)"
_JSON_MEMBER = rf"{_JSON_STRING} *+: *+{_JSON_SCALAR}"
_EXACT_JSON_VALUE = rf"{_JSON_SCALAR}|\[{_JSON_SCALAR}(?:, *+{_JSON_SCALAR})*+\]|\{{{_JSON_MEMBER}(?:, *+{_JSON_MEMBER})*+\}}"

# Patterns for numbers guaranteed to fit each numeric type.
_NUMBER_PATTERNS = {
    "int": r"0|-?[1-9][0-9]{0,8}+",
    "double": rf"{_JSON_INTEGER}(?:\.[0-9]{{1,20}}+)?+",
}


def is_blank() -> Column:
    """Return whether `json_line` is empty or contains only spaces. Blank lines do not count as records."""
    return trim("json_line") == ""


def with_json_members(
    df: DataFrame,
    json_col: str = "json_line",
    values: Literal["string", "variant"] = "string",
) -> DataFrame:
    """Parse `json_col` into a `members` map with case-sensitive keys, or null if it is not a JSON object.

    In string mode, JSON strings are unquoted and other values keep their JSON text. Variant mode is slower
    but preserves each value's type.
    """
    # In practice a string cannot contain its own hash, so the sentinel will not collide with source data.
    marked_df = df.withColumn(
        "_mark", concat(lit("#"), F.hex(xxhash64(json_col)), lit(";"))
    )
    sentinel = col("_mark")
    quote = lit('"')
    text = col(json_col)
    if values == "string":
        # Spark would reformat 1.10 as 1.1, so pass such numbers through the parser as sentinel-wrapped strings.
        text = regexp_replace(
            text,
            _UP_TO_INEXACT_NUMBER,
            concat(lit('$1"'), sentinel, lit("$2"), sentinel, quote),
        )

    def strip_sentinels(_: Column, value: Column) -> Column:
        stripped = replace(
            replace(replace(value, concat(quote, sentinel)), concat(sentinel, quote)),
            sentinel,
        )
        return when(value.contains(sentinel), stripped).otherwise(value)

    # Spark's parser stops after the first value. Wrapping the text in an array that ends with a sentinel object
    # detects trailing content, such as a second record on the same line.
    wrapped = concat(lit("["), text, lit(',{"'), sentinel, lit('":0}]'))
    parsed_df = marked_df.withColumn(
        "_objects",
        from_json(wrapped, f"array<map<string,{values}>>", _STRICT_JSON_OPTIONS),
    )
    is_single_object = (size("_objects") == 2) & array_contains(
        map_keys(get("_objects", 1)), sentinel
    )
    members = when(is_single_object, get("_objects", 0))
    members = (
        transform_values(members, strip_sentinels) if values == "string" else members
    )
    # The generator blocks predicate pushdown, so downstream filters on `members` do not parse the text again.
    return parsed_df.withColumn("members", explode(array(members))).drop(
        "_objects", "_mark"
    )


def with_typed_fields(lines_df: DataFrame, entity: Entity) -> DataFrame:
    """Add `members` and the entity's business fields, with null for values that do not match the declared type.

    String fields accept any value. Dates must be yyyy-MM-dd strings, numbers must be unquoted, and integers
    must fit in 32 bits with no decimal point or exponent.

    Lines matching `is_plainly_written` are parsed once. The rest take a slower path with equivalent results.
    """
    members = col("members")
    is_plain = col("_is_plain")
    # String values in `members` no longer show whether they were quoted, so parse numbers with a typed schema.
    numeric_fields = {
        name: dtype
        for name, dtype in entity.fields.items()
        if dtype in _NUMBER_PATTERNS
    }
    numeric_schema = f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in numeric_fields.items())}>"
    numbers = when(
        members.isNotNull(),
        from_json("_irregular", numeric_schema, _STRICT_JSON_OPTIONS),
    )

    def parse_field(name: str, dtype: str) -> Column:
        if name in numeric_fields:
            return when(is_plain, members[name].try_cast(dtype)).otherwise(
                col("_numbers")[name]
            )
        return parse_iso_date(members[name]) if dtype == "date" else members[name]

    typed_cols = {
        name: parse_field(name, dtype) for name, dtype in entity.fields.items()
    }
    flagged_df = lines_df.withColumn("_is_plain", is_plainly_written(entity))
    plain_members = from_json("json_line", "map<string,string>", _STRICT_JSON_OPTIONS)
    return (
        with_json_members(
            flagged_df.withColumn("_irregular", when(~is_plain, col("json_line"))),
            "_irregular",
        )
        .withColumns(
            {
                "_numbers": numbers,
                "members": when(is_plain, plain_members).otherwise(members),
            }
        )
        .withColumns(typed_cols)
        .drop("_numbers", "_is_plain", "_irregular")
    )


def is_plainly_written(entity: Entity) -> Column:
    """Return whether `json_line` is a single valid object whose values can be parsed losslessly as strings.

    Each numeric field may appear at most once, as null or as a number that fits its type.
    """
    numeric_patterns = {
        name: _NUMBER_PATTERNS[dtype]
        for name, dtype in entity.fields.items()
        if dtype in _NUMBER_PATTERNS
    }
    numeric_members = [
        f'"{name}" *+: *+(?:{pattern}|null)(?!.*"{name}")'
        for name, pattern in numeric_patterns.items()
    ]
    other_member = rf'"(?!(?:{"|".join(numeric_patterns)})")[^"\\\x00-\x1F]*+" *+: *+(?:{_EXACT_JSON_VALUE})'
    member = f" *+(?>{'|'.join([other_member, *numeric_members])}) *+"
    return col("json_line").rlike(rf"(?s)\A *+\{{{member}(?:,{member})*+\}} *+\z")


def parse_lines(lines_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse each `json_line` into the entity's typed fields, preserving data that does not match the schema.

    `_rescued_data` is a JSON object holding fields with a type or name-case mismatch, or the raw line if it is
    not a JSON object. It is null for well-formed records. `_extra_fields` maps undeclared fields to their string
    values. These are not rescued, so adding a field upstream does not cause rows to be rejected.
    """

    def is_unparsed(name: Column, text: Column) -> Column:
        non_string_fields = [
            field for field, dtype in entity.fields.items() if dtype != "string"
        ]
        type_mismatches = (
            (name == field, col(field).isNull() & text.isNotNull())
            for field in non_string_fields
        )
        return first_match(type_mismatches, ~name.isin(*entity.fields))

    def is_declared(name: Column) -> Column:
        return lower(name).isin(*entity.fields)

    raw_members = from_json("json_line", "map<string,variant>")
    mismatched_members = map_filter(
        raw_members, lambda name, _: array_contains("_misplaced", name)
    )
    corrupt_record = to_json(struct(col("json_line").alias(CORRUPT_RECORD)))
    rescued_data = first_match(
        [
            (col("members").isNull(), corrupt_record),
            # A variant cannot hold an object with duplicate keys, so fall back to the raw line.
            (
                size("_misplaced") > 0,
                coalesce(to_json(mismatched_members), corrupt_record),
            ),
        ]
    )
    extra_fields = map_filter("_left_over", lambda name, _: ~is_declared(name))
    return (
        with_typed_fields(lines_df, entity)
        .withColumn("_left_over", map_filter("members", is_unparsed))
        .withColumn("_misplaced", F.filter(map_keys("_left_over"), is_declared))
        .withColumns({RESCUED_DATA: rescued_data, EXTRA_FIELDS: extra_fields})
        .drop("members", "_left_over", "_misplaced")
    )


def rescued_fields() -> Column:
    """Return the sorted, comma-separated field names in `_rescued_data`, or `*` if the whole line was rescued."""
    names = array_join(sort_array(json_object_keys(RESCUED_DATA)), ",")
    return replace(names, lit(CORRUPT_RECORD), lit("*"))
