"""Column -> Column helpers, all built from native Spark SQL functions."""
from trackflow.functions.nested import array_first, first_field, nested_field
from trackflow.functions.text import (
    CHECKER_NULL_TOKENS,
    LOAD_NULL_TOKENS,
    id_from_url,
    json_roundtrip_equal,
    null_tokens,
    to_json_text,
)

__all__ = [
    "CHECKER_NULL_TOKENS",
    "LOAD_NULL_TOKENS",
    "array_first",
    "first_field",
    "id_from_url",
    "json_roundtrip_equal",
    "nested_field",
    "null_tokens",
    "to_json_text",
]
