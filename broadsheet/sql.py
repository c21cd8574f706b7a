"""Load the reference DuckDB SQL that defines each query's expected result, regardless of performance.

The files live in a ``sql`` folder next to the code they describe, and the tests compare each query with its
file. Within a file, ``$name`` includes ``name.sql`` and ``$name(column)`` also substitutes the column for ``$1``.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$([a-z_]+)(?:\(([\w.]+)\))?")


def load_expected_sql(name: str) -> str:
    """Load ``<name>.sql`` and expand its includes. The statement references the input tables by name."""
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"expected one file {name}.sql, found {len(paths)}")

    def expand_include(match: re.Match) -> str:
        return "(\n" + load_expected_sql(match[1]).replace("$1", match[2] or "") + ")"

    return _INCLUDE_PATTERN.sub(expand_include, paths[0].read_text(encoding="utf-8"))
