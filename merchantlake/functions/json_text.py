"""Checks on JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Character around numbers while a JSON text is parsed; it has no meaning in Unicode.
_NUMBER_MARK = "\ue000"


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is one JSON object with nothing but white space around it.

    Spark's JSON functions stop reading where the first value closes.  As the
    only element of an array, and before another element, the text must be
    valid to its end, and no bracket in it can close the array early.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone & followed, F.lit(False))


def json_entries(text: Column) -> Column:
    """The top-level entries of a JSON object as a map: strings as they are, other values as their JSON text.

    Numbers keep the digits that they were written with, such as ``1.50``;
    Spark alone would parse and print them anew.
    """
    mark = _NUMBER_MARK
    # Strings come first in the pattern, so numbers in them are left alone.
    marked = F.regexp_replace(text, r'("(?:[^"\\]|\\.)*+")|(-?[0-9][0-9.eE+-]*)', f"$1{mark}$2{mark}")
    quoted = F.regexp_replace(F.replace(marked, F.lit(mark * 2), F.lit("")), f"{mark}([^{mark}]*){mark}",
                              f'"{mark}$1{mark}"')
    return F.transform_values(F.from_json(quoted, "map<string,string>"), lambda _, value: F.regexp_replace(
        value, f'"?{mark}([^{mark}]*){mark}"?', "$1"))
