"""Comparing texts regardless of accents, capitals and spacing."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from .cells import squash_name


@cache
def _accents() -> tuple[str, str]:
    """Accented characters with what is left of them, for ``translate``; combining marks, at the end, leave nothing."""
    plain, marks = {}, []
    for c in map(chr, range(0x80, sys.maxunicode + 1)):
        decomposed = unicodedata.normalize("NFD", c)
        left = "".join(x for x in decomposed if not unicodedata.combining(x))
        if not left:
            marks.append(c)
        elif len(left) == 1 and left != c:
            plain[c] = left
    return "".join([*plain, *marks]), "".join(plain.values())


def fold(text: Column) -> Column:
    """``text`` without accents, in lower case, with single spaces and trimmed ends."""
    return squash_name(F.translate(text, *_accents()))
