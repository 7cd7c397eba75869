"""Walking a JSON value to any depth within its own row, also through objects that are held in strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackloom.functions.expressions import let
from trackloom.functions.json_values import (
    elements_of,
    json_type,
    members_of,
    parse_object,
    text_form,
)

# The values found so far, level by level, deepest first.
_LEVELS_SCHEMA = "array<array<struct<path:string,kind:string,content:variant>>>"


def _classify_value(path: Column, value: Column) -> Column:
    """A value as ``(path, kind, content)``. A string that holds an object is ``encoded``, with that as its content."""
    return let(
        F.when(json_type(value) == "string", let(text_form(value), parse_object)),
        lambda decoded: F.struct(
            path.alias("path"),
            F.when(F.isnull(decoded), json_type(value))
            .otherwise("encoded")
            .alias("kind"),
            F.coalesce(decoded, value).alias("content"),
        ),
    )


def _children(parent: Column) -> Column:
    path, content = parent["path"], parent["content"]
    starred = F.transform(
        elements_of(content),
        lambda each: F.struct(F.lit("*").alias("key"), each.alias("value")),
    )
    entries = F.coalesce(F.map_entries(members_of(content)), starred, F.array())
    return F.transform(
        entries,
        lambda entry: _classify_value(
            F.concat_ws("/", path, entry["key"]), entry["value"]
        ),
    )


def _expand_levels(levels: Column, power: Column) -> Column:
    """``levels`` with ``2 ** power`` more below them, unless the bottom has been reached."""
    deeper = F.aggregate(
        F.array_repeat(F.lit(0), F.pow(2, power).cast("int")),
        levels,
        lambda found, _: F.array_prepend(
            found, F.flatten(F.transform(found[0], _children))
        ),
    )
    return F.when(F.array_size(levels[0]) > 0, deeper).otherwise(levels)


def extract_paths(path: Column, value: Column, text: Column) -> Column:
    """``(path, kind)`` of ``value``, whose text form is ``text``, and of everything inside it.

    An expression cannot leave a loop early. Descending in doubling strides takes at most twice the real depth.
    """
    # Every further level takes at least one more bracket, or an escape that stands for one.
    deepest_possible = F.regexp_count(text, F.lit(r"[{\[\\]"))
    powers = F.sequence(F.lit(0), F.floor(F.log2(deepest_possible + 1)))
    levels = F.aggregate(
        powers,
        F.array(F.array(_classify_value(path, value))).cast(_LEVELS_SCHEMA),
        _expand_levels,
    )
    return F.transform(
        F.flatten(levels),
        lambda each: F.struct(each["path"].alias("path"), each["kind"].alias("kind")),
    )
