"""XML notices parsed in Arrow batches.

Spark's ``xpath`` drops empty elements and fails the whole task on one
malformed document, and a variant sorts keys, so children in document order
come from the standard-library parser, one pandas batch at a time.
"""

from __future__ import annotations

import re
import sys
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

# Ship these functions to Python workers by value, so executors need only
# pandas and the standard library, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROOT_NAME = re.compile(r"^\s*(?:<\?[^>]*\?>\s*)?<([^\s/>]+)")

CHILD_SCHEMA = ("file_name string, line_no bigint, notice_id bigint, child_index int, "
                "element_name string, content string")


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _notice(doc: str):
    """(root qualified name, notice element) of a well-formed document, else None."""
    try:
        root = ET.fromstring(doc)
    except ET.ParseError:
        return None
    notice = next(iter(root), None)
    if notice is None:
        return None
    m = _ROOT_NAME.match(doc)
    return (m.group(1) if m else _local(root.tag)), notice


def _as_int(v):
    try:
        return int(v) if v is not None else None
    except ValueError:
        return None


def children_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per child element of the notice, in document order; empty elements have NULL content."""
    for pdf in batches:
        out = []
        for fname, line_no, doc in zip(pdf["file_name"], pdf["line_no"], pdf["line"]):
            parsed = _notice(doc)
            if parsed is None:
                continue
            _, notice = parsed
            nid = _as_int(notice.get("id"))
            for i, child in enumerate(list(notice)):
                text = child.text if child.text not in (None, "") else None
                out.append((fname, line_no, nid, i, _local(child.tag), text))
        yield pd.DataFrame(out, columns=["file_name", "line_no", "notice_id", "child_index", "element_name", "content"])


def extract_schema(fields: list[str]) -> str:
    cols = ", ".join(f"{f.lower()} string" for f in fields)
    return f"file_name string, line_no bigint, notice_id bigint, root_name string, {cols}"


def extract_batches(fields: list[str]):
    """A batch function giving the text of the first child of each named element (NULL if missing or empty)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for fname, line_no, doc in zip(pdf["file_name"], pdf["line_no"], pdf["line"]):
                parsed = _notice(doc)
                if parsed is None:
                    continue
                root_name, notice = parsed
                vals = []
                for f in fields:
                    el = next((c for c in notice if _local(c.tag) == f), None)
                    vals.append(el.text if el is not None and el.text not in (None, "") else None)
                out.append((fname, line_no, _as_int(notice.get("id")), root_name, *vals))
            yield pd.DataFrame(out, columns=["file_name", "line_no", "notice_id", "root_name", *[f.lower() for f in fields]])
    return run
