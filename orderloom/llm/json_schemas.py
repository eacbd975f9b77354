"""Checks of JSON values against JSON Schema, as column expressions."""

import json
import operator
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.llm.frames import names_where

Schema = Mapping[str, Any]

# How the compact text of a value of each JSON Schema type looks.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "number": r"^-?\d",
    "integer": r"^-?\d+(\.0+)?$",
    "boolean": "^(true|false)$",
    "null": "^null$",
}
# For each keyword that sets a bound: its fault, what it measures, and the comparison that breaks it.
_BOUNDS = {
    "minimum": ("too_small", "number", operator.lt),
    "maximum": ("too_large", "number", operator.gt),
    "exclusiveMinimum": ("not_above", "number", operator.le),
    "exclusiveMaximum": ("not_below", "number", operator.ge),
    "minLength": ("too_short", "characters", operator.lt),
    "maxLength": ("too_long", "characters", operator.gt),
    "minItems": ("too_few", "items", operator.lt),
    "maxItems": ("too_many", "items", operator.gt),
}
_VALUE_KEYWORDS = {"type", "enum", "const", "pattern", "uniqueItems", *_BOUNDS}
_NESTING_KEYWORDS = {
    "required",
    "properties",
    "additionalProperties",
    "items",
    "allOf",
    "anyOf",
    "oneOf",
    "$ref",
}
_ANNOTATIONS = {
    "$schema",
    "$comment",
    "$defs",
    "title",
    "description",
    "default",
    "examples",
    "format",
    "deprecated",
}


def find_violations(value: Column, schema: Schema, path: str) -> Column:
    """What is wrong with the variant `value`, each fault as `<kind>:<path>`. An absent value has no faults.

    The schema may nest objects, arrays and alternatives, and refer to its own `$defs`. Patterns are
    Java's. A keyword that would not be checked, or a reference that is unknown or circular, raises `ValueError`.
    """
    definitions = {
        f"#/$defs/{name}": part for name, part in schema.get("$defs", {}).items()
    }
    return F.array_distinct(_find_violations(value, schema, path, definitions))


def _find_violations(
    value: Column, schema: Schema, path: str, definitions: Mapping[str, Schema]
) -> Column:
    if unknown := schema.keys() - _VALUE_KEYWORDS - _NESTING_KEYWORDS - _ANNOTATIONS:
        raise ValueError(f"unsupported schema keywords at {path}: {sorted(unknown)}")

    def of_each(values: Column, part: Schema, suffix: str) -> Column:
        found = F.transform(
            values,
            lambda each: _find_violations(each, part, path + suffix, definitions),
        )
        return F.coalesce(F.flatten(found), names_where({}))

    def fitting(keyword: str) -> Column:
        fits = (
            F.size(_find_violations(value, part, path, definitions)) == 0
            for part in schema[keyword]
        )
        return F.when(value.isNotNull(), sum(fit.cast("int") for fit in fits))

    fields = value.try_cast("map<string,variant>")
    properties = schema.get("properties", {})
    faults = {
        f"missing:{path}.{name}": ~F.map_contains_key(fields, name)
        for name in schema.get("required", ())
    }
    faults |= {
        f"{kind}:{path}": condition
        for kind, condition in _value_violations(value, schema).items()
    }
    if "anyOf" in schema:
        faults[f"no_alternative:{path}"] = fitting("anyOf") == 0
    if "oneOf" in schema:
        faults[f"not_one_alternative:{path}"] = fitting("oneOf") != 1

    nested = [
        _find_violations(fields[name], part, f"{path}.{name}", definitions)
        for name, part in properties.items()
    ]
    nested += [
        _find_violations(value, part, path, definitions)
        for part in schema.get("allOf", ())
    ]
    others = F.map_values(
        F.map_filter(fields, lambda name, _: ~name.isin(list(properties)))
    )
    if (additional := schema.get("additionalProperties", True)) is False:
        faults[f"unknown_field:{path}"] = F.array_size(others) > 0
    elif additional is not True:
        nested.append(of_each(others, additional, ".*"))
    if "items" in schema:
        nested.append(of_each(value.try_cast("array<variant>"), schema["items"], "[]"))
    if "$ref" in schema:
        unvisited = dict(definitions)
        if (target := unvisited.pop(schema["$ref"], None)) is None:
            raise ValueError(
                f"unknown or circular reference at {path}: {schema['$ref']}"
            )
        nested.append(_find_violations(value, target, path, unvisited))
    return F.concat(names_where(faults), *nested)


def _value_violations(value: Column, schema: Schema) -> dict[str, Column]:
    """When the value itself has each kind of fault. A bound or pattern applies only to values of its type."""
    text = F.to_json(value)
    items = value.try_cast("array<variant>")
    string = F.when(text.rlike(_TYPE_PATTERNS["string"]), value.try_cast("string"))
    measures = {
        "number": F.when(
            text.rlike(_TYPE_PATTERNS["number"]), value.try_cast("double")
        ),
        "characters": F.length(string),
        "items": F.array_size(items),
    }
    faults = {}
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        faults["wrong_type"] = ~text.rlike(
            "|".join(_TYPE_PATTERNS[name] for name in types)
        )
    if "enum" in schema:
        faults["not_allowed"] = ~text.isin(
            list(map(_to_canonical_json, schema["enum"]))
        )
    if "const" in schema:
        faults["wrong_value"] = text != _to_canonical_json(schema["const"])
    if "pattern" in schema:
        faults["wrong_form"] = ~string.rlike(schema["pattern"])
    if schema.get("uniqueItems"):
        distinct = F.array_distinct(F.transform(items, lambda item: F.to_json(item)))
        faults["repeated_item"] = F.array_size(distinct) < measures["items"]
    for keyword, (kind, measure, breaks) in _BOUNDS.items():
        if keyword in schema:
            faults[kind] = breaks(measures[measure], schema[keyword])
    return faults


def _to_canonical_json(constant: object) -> Column:
    return F.to_json(F.parse_json(F.lit(json.dumps(constant))))
