"""Finding credentials in texts.

An Aho-Corasick automaton finds the words that credentials start with in one
pass over a text; regular expressions run only from those places.  Tokens that
carry a checksum count only when it is right.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "checked", "key_block")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
# Access tokens of code hosts and package registries: 30 random characters and their CRC-32 in base 62.
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_KEY_BLOCK = re.compile(r"-----BEGIN ([A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END \1?PRIVATE KEY-----")

# Lower-case words that start a credential, with the kind to try there.
_KEYWORDS = {"password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
             "api_key": "assign", "akia": "access", "ghp_": "checked", "gho_": "checked", "ghu_": "checked",
             "ghs_": "checked", "ghr_": "checked", "npm_": "checked", "-----begin ": "key_block"}
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def checksum_of(random_part: str) -> str:
    """The six characters that follow the random part of a checked token."""
    value, out = zlib.crc32(random_part.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = _BASE62[digit] + out
    return out


# Per kind: the expression and what a match must also meet.
_RULES = {
    "assign": (_ASSIGN, lambda m: len(m.group(2)) >= 6),
    "access": (_ACCESS, lambda m: len(m.group()) >= 20),
    "checked": (_CHECKED, lambda m: checksum_of(m.group(1)) == m.group(2)),
    "key_block": (_KEY_BLOCK, lambda m: True),
}


def keyword_automaton() -> ahocorasick.Automaton:
    """The automaton over the words that start a credential."""
    automaton = ahocorasick.Automaton()
    for word, kind in _KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every credential, in code points, by start and then kind.

    Within a kind matches are leftmost and do not overlap; a match that fails
    its length or checksum rule is dropped but still covers its characters.
    """
    spans = [("hex", *m.span()) for m in _HEX.finditer(text)]
    # Only A-Z may change here, so that positions stay those of the text.
    lowered = text.lower() if text.isascii() else text.encode().lower().decode()
    covered = dict.fromkeys(_RULES, 0)
    for last, (length, kind) in automaton.iter(lowered):
        start = last - length + 1
        expression, holds = _RULES[kind]
        if start >= covered[kind] and (match := expression.match(text, start)):
            covered[kind] = match.end()
            if holds(match):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _per_text(docs: DataFrame, fields: list[T.StructField], values) -> DataFrame:
    """Add columns computed from each text and its spans; a null text counts as empty."""
    names = {f.name for f in fields}
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in names - {"text"}])
    schema = T.StructType([f for f in kept.schema.fields if f.name not in names] + fields)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = keyword_automaton()
        for batch in batches:
            found = []
            for value in batch["text"]:
                text = value.as_py()
                found.append(values(text, find_secrets(text or "", automaton)))
            out = {name: batch[name] for name in batch.schema.names if name not in names}
            for k, field in enumerate(fields):
                out[field.name] = pa.array([row[k] for row in found], _ARROW[field.dataType.typeName()])
            yield pa.RecordBatch.from_pydict(out)

    return kept.mapInArrow(scan, schema)


_SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                      T.StructField("end", T.IntegerType())])
_ARROW = {"string": pa.string(), "integer": pa.int32(),
          "array": pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))}


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The table with ``secrets`` added: an array of (kind, start, end) for each text.

    Positions count code points and ends are exclusive.  A null or empty text
    has an empty array.  An input column of that name is replaced.
    """
    def spans(_text, found):
        return [[{"kind": k, "start": s, "end": e} for k, s, e in found]]

    return _per_text(docs, [T.StructField("secrets", T.ArrayType(_SPAN))], spans)


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The table with every credential in ``text`` replaced by ``mark``; all rows and columns stay.

    Credentials that overlap are replaced together.  A null text stays null.
    """
    def clean(text, found):
        if not found:
            return [text]
        parts, at = [], 0
        for _, start, end in found:
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return ["".join(parts) + text[at:]]

    columns = docs.columns
    return _per_text(docs, [T.StructField("text", T.StringType())], clean).select(*[F.col(f"`{c}`") for c in columns])
