"""The single values of a JSON message body, each with its place, kind and text."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable
from json.decoder import scanstring

from pyspark import cloudpickle

from quayside.functions.decoders import _storable, json_object

# Like the decoders, this runs in Python workers that may not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VALUES = "array<struct<field:string,kind:string,text:string>>"
_GAP = re.compile(r"[ \t\n\r:,]*")  # what stands between names and values


def json_values(body: bytes) -> list[dict]:
    """Every value of a JSON object that is neither NULL nor an object, by JSON Pointer, also from objects inside it.

    ``kind`` is ``number`` (finite as a double), ``boolean`` or ``string``; arrays
    and larger numbers count as strings. ``text`` is a string's content, and any
    other value as written. Of a name given twice in one object, the last member
    counts. Anything but one JSON object in valid UTF-8 raises.
    """
    text = json_object(body)
    scan = json.JSONDecoder(parse_int=float).raw_decode
    found, left = {}, [("", _members(text, _GAP.match(text).end(), scan)[0])]
    while left:
        pointer, value = left.pop()
        if isinstance(value, dict):
            left += [(f"{pointer}/{name.replace('~', '~0').replace('/', '~1')}", member) for name, member in value.items()]
        elif value is not None:
            found[_storable(pointer)] = value
    return [{"field": field, "kind": kind, "text": value} for field, (kind, value) in found.items()]


def _members(text: str, at: int, scan: Callable) -> tuple[dict, int]:
    """The members of the object that starts at ``at`` in valid JSON, and where it ends."""
    members, at = {}, _GAP.match(text, at + 1).end()
    while text[at] != "}":
        name, at = scanstring(text, at + 1)
        at = _GAP.match(text, at).end()
        if text[at] == "{":
            members[name], end = _members(text, at, scan)
        else:
            value, end = scan(text, at)
            members[name] = _described(value, text[at:end])
        at = _GAP.match(text, end).end()
    return members, at + 1


def _described(value, written: str) -> tuple[str, str] | None:
    if value is None:
        return None
    if isinstance(value, str):
        return "string", _storable(value)
    if isinstance(value, bool):
        return "boolean", written
    return "number" if isinstance(value, float) and abs(value) < float("inf") else "string", written
