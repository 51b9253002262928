"""Reference SQL for DuckDB, one file per job in ``sql/``, used to test the jobs.

The files run against views named after the tables. Two placeholders keep the
connector's text rules in one place:

``{{text(col)}}``
    ``col`` (bytes) decoded as UTF-8, each maximal invalid subsequence replaced
    by one U+FFFD. The bytes are matched, as hex pairs, against well-formed
    UTF-8 sequences and the truncated prefixes of such sequences (each one
    maximal invalid subpart); every other byte is invalid on its own.
``{{words(col)}}``
    the text column ``col`` split on runs of U+0020 with trailing empty pieces
    dropped (all-space text gives no words, empty text one empty word).
``{{query(name)}}``
    the reference SQL of job ``name``, as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_HEX = "[0-9A-F]"
_CONT = "[89AB]" + _HEX
# Well-formed UTF-8 byte sequences, as uppercase hex.
_WELL_FORMED = ["[0-7]" + _HEX, "C[2-9A-F]" + _CONT, "D" + _HEX + _CONT,
                "E0[AB]" + _HEX + _CONT, "E[1-9ABCEF]" + _CONT + _CONT, "ED[89]" + _HEX + _CONT,
                "F0[9AB]" + _HEX + _CONT + _CONT, "F[123]" + _CONT + _CONT + _CONT, "F48" + _HEX + _CONT + _CONT]
# Truncated well-formed prefixes: each is one maximal invalid subpart.
_TRUNCATED = ["E0[AB]" + _HEX, "E[1-9ABCEF]" + _CONT, "ED[89]" + _HEX,
              "F0[9AB]" + _HEX + _CONT, "F[123]" + _CONT + _CONT, "F48" + _HEX + _CONT,
              "F0[9AB]" + _HEX, "F[123]" + _CONT, "F48" + _HEX]
_ANY_BYTE = _HEX + _HEX
_REPLACEMENT = "EFBFBD"


def text_sql(col: str) -> str:
    pieces = "|".join(_WELL_FORMED + _TRUNCATED + [_ANY_BYTE])
    valid = "|".join(_WELL_FORMED)
    return (f"decode(unhex(array_to_string(list_transform(regexp_extract_all(hex({col}), '{pieces}'), "
            f"lambda t: CASE WHEN regexp_full_match(t, '{valid}') THEN t ELSE '{_REPLACEMENT}' END), '')))")


def words_sql(col: str) -> str:
    return (f"(CASE WHEN {col} <> '' AND rtrim({col}, ' ') = '' THEN CAST([] AS VARCHAR[]) "
            f"ELSE regexp_split_to_array(rtrim({col}, ' '), ' +') END)")


_PLACEHOLDER = re.compile(r"\{\{(text|words|query)\(([\w.]+)\)\}\}")
_FOLDER = Path(__file__).with_name("sql")


def _comment_free(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def expand(sql: str) -> str:
    def sub(m):
        kind, arg = m.group(1), m.group(2)
        if kind == "query":
            return expand(_comment_free((_FOLDER / f"{arg}.sql").read_text()))
        return (text_sql if kind == "text" else words_sql)(arg)
    return _PLACEHOLDER.sub(sub, sql)


def load() -> dict[str, str]:
    return {p.stem: expand(p.read_text()) for p in sorted(_FOLDER.glob("*.sql"))}


ORACLES = load()
