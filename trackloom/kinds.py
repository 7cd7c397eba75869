"""Conversion kinds and the tags that select them in rule documents."""

STRING = "string"
NUMBER = "number"
BOOLEAN = "boolean"
DATE = "date"
ZONE = "zone"
ORIGINAL_NAME = "original_name"
LIST = "list"
WRAPPED_ARRAY = "wrapped_array"
NESTED_OBJECT = "nested_object"
DIRECTION = "direction"

# Tags as written in rule documents, at the top level of a rule and inside a sub-rule.
TOP_LEVEL_TAGS = {
    "String": STRING,
    "Number": NUMBER,
    "Boolean": BOOLEAN,
    "Date": DATE,
    "Zone": ZONE,
    "REMINDTYPE": ORIGINAL_NAME,
    "Array": LIST,
}
CHILD_TAGS = {
    "String": STRING,
    "Number": NUMBER,
    "Boolean": BOOLEAN,
    "CHANGETYPE": DIRECTION,
}

# This top-level tag takes a third element, the mode, which selects the conversion.
MODAL_TAG = "JSONARRAY"
MODES = {"0": WRAPPED_ARRAY, "1": NESTED_OBJECT}

KNOWN_TAGS = sorted({*TOP_LEVEL_TAGS, *CHILD_TAGS, MODAL_TAG})

# The JSON output type of each conversion.
JSON_TYPES = {
    STRING: "string",
    NUMBER: "number",
    BOOLEAN: "boolean",
    DATE: "string",
    ZONE: "number",
    ORIGINAL_NAME: "string",
    LIST: "array",
    WRAPPED_ARRAY: "array",
    NESTED_OBJECT: "object",
    DIRECTION: "string",
}

# Kinds are compared once per event and mapping, and small integers compare faster than strings.
CODES = {kind: code for code, kind in enumerate(JSON_TYPES)}

TOP_LEVEL = (*TOP_LEVEL_TAGS.values(), *MODES.values())

# Conversions that can reject a value, and so determine whether an event produces a record.
FALLIBLE = (NUMBER, BOOLEAN, DATE, LIST, WRAPPED_ARRAY, NESTED_OBJECT)
