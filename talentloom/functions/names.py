"""Sanitize headers and labels into valid Spark and Parquet column names."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from itertools import count


def clean_name(name: str) -> str:
    """Replace every character that is not a Unicode letter or number with an underscore."""
    return "".join(
        char if unicodedata.category(char)[0] in "LN" else "_" for char in name
    )


def clean_header(header: str) -> str:
    """Convert a questionnaire header to a column name, dropping newlines and spaces, which are only formatting."""
    return clean_name(header.replace("\n", "").replace(" ", ""))


def deduplicate_names(names: Sequence[str]) -> list[str]:
    """Suffix duplicate names with ``_2``, ``_3`` and so on, comparing case-insensitively as Spark does.

    The first occurrence is unchanged. A suffix is skipped if the result would collide with another name.
    """
    reserved = {name.lower() for name in names}
    seen = set()
    result = []
    for name in names:
        unique_name = name
        if name.lower() in seen:
            unique_name = next(
                f"{name}_{n}" for n in count(2) if f"{name}_{n}".lower() not in reserved
            )
            reserved.add(unique_name.lower())
        seen.add(name.lower())
        result.append(unique_name)
    return result


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
