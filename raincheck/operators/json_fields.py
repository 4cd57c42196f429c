"""Strict field extraction from JSON documents that may not match the expected schema."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.functions.json_text import (
    SENTINEL_TOKEN,
    STRICT_JSON_OPTIONS,
    is_json,
    has_double_rounding_risk,
    quote_long_numbers,
)
from raincheck.operators.projection import with_column_once

# Object keys and array indices from the document root to a field.
JsonPath = tuple[str | int, ...]


def with_json_fields(
    df: DataFrame, json_column: str, schema: str, fields: Mapping[str, JsonPath]
) -> DataFrame:
    """Add ``valid_json`` and a string column for each JSON path in ``fields``.

    ``schema`` is the expected schema, with string leaves so callers can distinguish 65 from 65.0.
    Documents that match it are parsed once. The rest are parsed again to distinguish malformed
    JSON, whose fields are all null, from valid JSON that is only missing some paths.
    """
    raw_json = F.col(json_column)
    values_field = f"_values_{SENTINEL_TOKEN}"
    sentinel_field = f"_end_{SENTINEL_TOKEN}"
    # The sentinel is the second element only if the input is one complete JSON value with no trailing content.
    wrapped_json = F.concat(
        F.lit(f'{{"{values_field}":['),
        raw_json,
        F.lit(f',{{"{sentinel_field}":true}}]}}'),
    )
    wrapper_schema = f"{values_field} array<struct<{schema}, {sentinel_field} boolean>>, _misfit string"
    parsed_wrapper = F.from_json(
        wrapped_json,
        wrapper_schema,
        STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "_misfit"},
    )

    values = F.col("_frame")[values_field]
    is_single_value = (F.size(values) == 2) & F.get(values, 1)[
        sentinel_field
    ].isNotNull()
    use_fast_path = (
        F.col("_frame._misfit").isNull()
        & is_single_value
        & ~has_double_rounding_risk(raw_json)
    )
    parsed_fields = [
        _get_nested_field(values, (0, *path)).alias(name)
        for name, path in fields.items()
    ]
    lossless_json = quote_long_numbers(raw_json)
    fallback_fields = [
        F.get_json_object(lossless_json, _format_json_path(path)).alias(name)
        for name, path in fields.items()
    ]
    extracted_fields = F.when(use_fast_path, F.struct(*parsed_fields)).when(
        is_json(raw_json), F.struct(*fallback_fields)
    )

    parsed_df = with_column_once(
        df.withColumn("_frame", parsed_wrapper), "_found", extracted_fields
    )
    output_columns = {"valid_json": F.col("_found").isNotNull()} | {
        name: F.col("_found")[name] for name in fields
    }
    return parsed_df.withColumns(output_columns).drop("_frame", "_found")


def _get_nested_field(root: Column, path: JsonPath) -> Column:
    return reduce(
        lambda node, step: F.get(node, step) if isinstance(step, int) else node[step],
        path,
        root,
    )


def _format_json_path(path: JsonPath) -> str:
    return "$" + "".join(
        f"[{step}]" if isinstance(step, int) else f"['{step}']" for step in path
    )
