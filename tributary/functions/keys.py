"""Hashes and surrogate keys, all computed JVM-side with built-in functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def surrogate_key(*parts: Column | str) -> Column:
    """Stable BIGINT key: first 15 hex digits (60 bits) of SHA-256 over the parts joined by '|'.

    ``surrogate_key(source_system, id)`` hashes the text ``source_system || '|' || id``. It
    needs no sequence or global sort, so every run, batch split and layer gives the same key.
    Any NULL part gives a NULL key.
    """
    pieces: list[Column] = []
    for i, p in enumerate(_cols(parts)):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(p.cast("string"))
    digest = F.sha2(F.concat(*pieces), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def record_hash(cols: Sequence[Column | str]) -> Column:
    """Hex SHA-256 of the values as text joined by '||' in column order, NULLs skipped.

    This is the bronze layer's row hash. Because NULLs are skipped, (a, NULL, b) and
    (a, b, NULL) collide; use :func:`content_hash` where that matters.
    """
    return F.sha2(F.concat_ws("||", *[c.cast("string") for c in _cols(cols)]), 256)


def content_hash(cols: Sequence[Column | str]) -> Column:
    """Hex SHA-256 of a null-safe, position-aware encoding of the values.

    The values are encoded as a JSON array, where NULL is ``null`` and text is quoted, so
    equal hashes mean equal values in every position, NULL being distinct from every text.
    """
    return F.sha2(F.to_json(F.array(*[c.cast("string") for c in _cols(cols)])), 256)
