"""Collects the DuckDB reference SQL written beside each group of queries.

A constant ``NAME_SQL`` in a ``reference`` module states what the query
``name`` returns; tests run it in DuckDB over the same tables and compare.
"""

from __future__ import annotations

import importlib

_MODULES = ("fabkpi.plans.reference", "fabkpi.operators.reference")


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for mod_name in _MODULES:
        try:
            mod = importlib.import_module(mod_name)
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                out[attr[: -len("_SQL")].lower()] = getattr(mod, attr)
    return out
