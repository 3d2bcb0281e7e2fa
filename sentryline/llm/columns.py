"""Keeping a table's own columns apart from those that an operator adds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def keep_apart(docs: DataFrame, used: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The result of ``step``, which sees only the columns ``used`` under their names.

    All others pass through it under names that no operator uses, and get their own back
    afterwards.  A column that ``step`` adds under the name of one of them gets ``new_`` before its name.
    """
    hidden = {name: f"__own_{i}" for i, name in enumerate(docs.columns) if name.lower() not in used}
    result = step(docs.toDF(*[hidden.get(name, name) for name in docs.columns]))
    own = {alias: name for name, alias in hidden.items()}
    taken = {name.lower() for name in docs.columns}
    names = []
    for name in result.columns:
        if name not in own and name.lower() not in used:
            while name.lower() in taken:
                name = f"new_{name}"
        names.append(own.get(name, name))
    return result.toDF(*names)
