"""Web form submissions: JSON payload parsing and the raw landing body.

Payloads are parsed by Spark's JSON reader into a string map, which keeps
numbers exactly as written and nested values as JSON text. Only the sorted-key
re-serialisation of the landing body is Python, as an Arrow-batched pandas UDF
over whole columns.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's Python helpers to executors by value, so workers need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_object(payload: Column) -> Column:
    """The payload as map<string,string>; null when it is not a JSON object.

    Names and texts in single quotes, and text after the closing brace, are not JSON. As the
    JSON reader stops at the end of a value, the payload is read inside an object whose last
    value is the payload's hash: it is only found if nothing stands between.
    """
    end = F.xxhash64(payload).cast("string")
    framed = F.concat(F.lit('{"form":'), payload, F.lit(',"end":"'), end, F.lit('"}'))
    parsed = F.from_json(framed, "form map<string,string>, end string", {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return F.when(parsed["end"] == end, parsed["form"])


def form_cell(parsed: Column, name: str) -> Column:
    """A form field as text: strings and numbers as written, lists joined by '|'.

    JSON null and absent keys are null.
    """
    raw = F.try_element_at(parsed, F.lit(name))
    as_list = F.from_json(raw, "array<string>")
    is_list = raw.startswith("[") & as_list.isNotNull()
    return F.when(is_list, F.array_join(as_list, "|")).otherwise(raw)


def _sorted_json(text: str) -> str | None:
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(value, dict):
        return None
    return json.dumps(value, ensure_ascii=False, sort_keys=True)


@F.pandas_udf(StringType())
def sorted_json(payload: pd.Series) -> pd.Series:
    """Re-serialise JSON objects with keys sorted at every level; null if not an object."""
    return payload.map(lambda t: _sorted_json(t) if isinstance(t, str) else None)
