"""Finding secrets in texts: fixed patterns, and random strings by how badly they tokenise.

A subword vocabulary learned from ordinary text covers words and names with long tokens, but breaks a
random string into pieces of one or two characters. So a long unbroken string with few
characters per token is likely a key. Ordinary words joined to a key must not hide it, so the parts between
separators are judged too. Strings that look random for a known reason are left out:
digests, UUIDs, numbers, and names made of words.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import takewhile

import pandas as pd
from pyspark.sql import DataFrame

from opslens.llm.tables import python_rows

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHARS_PER_TOKEN = 2.0  # random letters and digits stay below, words and names above
KINDS = ("assign", "access", "hex", "opaque")

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
LONG_STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
SHORTEST = 20
DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}  # MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512
ALL_HEX = re.compile(r"[0-9a-f]+|[0-9A-F]+")
UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
NAME = re.compile(r"(?:[A-Za-z]{3,}[0-9]{0,4}|[0-9]+|[A-Za-z]{1,2})(?:[-_/=+]+(?:[A-Za-z]{3,}[0-9]{0,4}|[0-9]+|[A-Za-z]{1,2}))*[-_/=+]*")
PART = re.compile(UUID.pattern + "|[A-Za-z0-9]+")
LETTERS = re.compile(r"[A-Za-z]{3,}")

SCHEMA = "doc_id long, text string, spans array<struct<kind: string, start: long, end: long>>"


@lru_cache(maxsize=1)
def vocabulary(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secret-scan", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def breaks_up(value: str, encoding) -> bool:
    return len(value) < CHARS_PER_TOKEN * len(encoding.encode_ordinary(value))


def known_string(value: str) -> bool:
    """Whether a string looks random for a reason that is no secret."""
    return bool((len(value) in DIGEST_LENGTHS and ALL_HEX.fullmatch(value)) or UUID.fullmatch(value) or value.isdecimal())


def is_opaque(value: str, encoding) -> bool:
    """Whether a string is likely a key. What is built like a name is judged by its letters alone."""
    if len(value) < SHORTEST or known_string(value):
        return False
    if NAME.fullmatch(value):
        letters = LETTERS.findall(value)
        if sum(map(len, letters)) < SHORTEST or not any(breaks_up(part, encoding) for part in letters):
            return False
        return sum(map(len, letters)) < CHARS_PER_TOKEN * sum(len(encoding.encode_ordinary(part)) for part in letters)
    return breaks_up(value, encoding)


def opaque_ranges(run: str, taken: list[tuple[int, int]], encoding) -> list[tuple[int, int]]:
    """Where the likely keys of an unbroken string lie, outside the ranges already ``taken``.

    The whole string is tried first, then what stands between its ordinary words, then every part between separators.
    """
    parts = [m.span() for m in PART.finditer(run)]
    stretches: list[tuple[int, int]] = []
    joined = False
    for start, end in parts:
        word = run[start:end]
        ordinary = known_string(word) or len(word) >= 3 and not breaks_up(word, encoding)
        if not ordinary:
            stretches.append((stretches.pop()[0] if joined else start, end))
        joined = not ordinary
    found: list[tuple[int, int]] = []
    for start, end in [(0, len(run)), *stretches, *parts]:
        free = all(end <= a or b <= start for a, b in [*taken, *found])
        if free and is_opaque(run[start:end], encoding):
            found.append((start, end))
    return found


def secret_spans(text: str, encoding) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, in code points, ordered by start and then kind.

    ``assign``, ``access`` and ``hex`` follow fixed patterns. ``opaque`` spans are the strings found by
    their tokens; what a fixed pattern already covers in part is not repeated.
    """
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    fixed = sorted((start, end) for _, start, end in spans)
    at = 0
    for m in LONG_STRING.finditer(text):
        start, end = m.span()
        while at < len(fixed) and fixed[at][1] <= start:
            at += 1
        taken = [(a - start, b - start) for a, b in takewhile(lambda span: span[0] < end, fixed[at:])]
        spans += [("opaque", start + a, start + b) for a, b in opaque_ranges(m[0], taken, encoding)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scanned_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document with its secrets: ``doc_id, text, spans``.

    Whole texts are scanned; a null text is returned as empty. Every input row gives one
    row. ``tokenizer_dir`` holds the vocabulary file and defaults to the environment variable
    TOKENIZER_DIR; executors read it by the same path.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = vocabulary(path)
        for batch in batches:
            texts = batch["text"].fillna("")
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t, encoding)] for t in texts]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text": texts, "spans": spans})

    return python_rows(documents).selectExpr("cast(doc_id as long) doc_id", "text").mapInPandas(scan, SCHEMA)
