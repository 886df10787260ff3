"""Texts with ``___name___`` placeholders, filled to any depth."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from eventide.session import ship_package

# A name begins and ends with neither white space nor "_", and holds no "___".
PLACEHOLDER = re.compile(r"___(?=[^_\s])((?:(?!___).)+)(?<=[^_\s])___", re.DOTALL)


def fill(template: str, sources: Sequence[Mapping[str, str | None]]) -> tuple[str | None, str | None]:
    """The filled text, or null and the first name that has no value or needs itself.

    A name takes the first value that is not null among ``sources``.
    Placeholders inside values are filled first, each name once.
    """
    texts, done, path = {None: template}, {}, {None: iter(PLACEHOLDER.findall(template))}
    while path:
        name, needed = next(reversed(path.items()))
        other = next((n for n in needed if n not in done), None)
        if other is None:
            done[name] = PLACEHOLDER.sub(lambda m: done[m[1]], texts[name])
            del path[name]
            continue
        value = next((s[other] for s in sources if s.get(other) is not None), None)
        if value is None or other in path:
            return None, other
        texts[other], path[other] = value, iter(PLACEHOLDER.findall(value))
    return done[None], None


def filled(template: str, data: Column, first: Mapping[str, str], last: Mapping[str, str] | None = None) -> Column:
    """``text`` and ``unfilled`` of ``fill`` for each row's map ``data``; ``first`` goes before it and ``last`` after it."""
    ship_package()

    def run(keys: pd.Series, values: pd.Series) -> pd.DataFrame:
        rows = (dict(zip(k, v)) if k is not None else {} for k, v in zip(keys, values))
        return pd.DataFrame([fill(template, (first, row, last or {})) for row in rows], columns=["text", "unfilled"], dtype=object)

    return pandas_udf(run, "text string, unfilled string")(F.map_keys(data), F.map_values(data))
