"""Running MD5 digests of files given as sorted lines, in Arrow batches."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Ship these functions to Python workers by value, so executors need only
# numpy, pandas and the standard library, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MANIFEST_SCHEMA = "file_name string, line_count bigint, size_bytes bigint, md5 string, last_modified timestamp_ntz"


def digest_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stream sorted (file_name, line_no, line, last_modified) rows into one summary row per file.

    Rows arrive grouped by file and in line order; each run of one file inside
    a batch is joined and fed to the file's running MD5, so memory holds one
    batch, never a whole file.
    """
    cur = None
    state = {}
    done: list[tuple] = []

    def finish():
        if cur is not None:
            done.append((cur, state["n"], state["size"], state["md5"].hexdigest(), state["mod"]))

    for pdf in batches:
        names = pdf["file_name"].to_numpy()
        if len(names) == 0:
            continue
        starts = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
        ends = np.r_[starts[1:], len(names)]
        for s, e in zip(starts, ends):
            if names[s] != cur:
                finish()
                cur = names[s]
                state = {"n": 0, "size": 0, "md5": hashlib.md5(), "mod": None}
            lines = pdf["line"].iloc[s:e].dropna()
            data = ("\n".join(lines) + "\n").encode("utf-8") if len(lines) else b""
            state["md5"].update(data)
            state["n"] += int(e - s)
            state["size"] += len(data)
            mod = pdf["last_modified"].iloc[s:e].max()
            state["mod"] = mod if state["mod"] is None or mod > state["mod"] else state["mod"]
        if done:
            yield pd.DataFrame(done, columns=["file_name", "line_count", "size_bytes", "md5", "last_modified"])
            done.clear()
    finish()
    if done:
        yield pd.DataFrame(done, columns=["file_name", "line_count", "size_bytes", "md5", "last_modified"])
