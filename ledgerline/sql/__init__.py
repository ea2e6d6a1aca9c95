"""Reference SQL of jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside this module computes, in DuckDB SQL over the
input tables registered as views under their table names, what the job of
the same name returns.  The tests run both and compare.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def load_queries() -> dict[str, str]:
    """``{job name: SQL text}`` for every ``.sql`` file here."""
    out = {}
    for f in sorted(os.listdir(_HERE)):
        if f.endswith(".sql"):
            with open(os.path.join(_HERE, f)) as fh:
                out[f[:-4]] = fh.read()
    return out
