"""Licence notices and identifier tags in texts, found by one Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.tables import table_path

# Phrases that are counted and placed, with their labels.
NOTICES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Names of licences in prose, with the start of their SPDX identifier and the versions that the SPDX list has.
FAMILIES = {
    "mit license": ("MIT", []), "isc license": ("ISC", []), "apache license": ("Apache", ["1.1", "2.0"]),
    "mozilla public license": ("MPL", ["1.1", "2.0"]), "eclipse public license": ("EPL", ["1.0", "2.0"]),
    "gnu general public license": ("GPL", ["1.0", "2.0", "3.0"]), "gnu lesser general public license": ("LGPL", ["2.1", "3.0"]),
    "gnu affero general public license": ("AGPL", ["3.0"]), "bsd license": ("BSD", []), "bsd 2 clause": ("BSD-2-Clause", []),
    "bsd 3 clause": ("BSD-3-Clause", []), "cc by nc": ("CC-BY-NC", ["3.0", "4.0"]), "cc by sa": ("CC-BY-SA", ["3.0", "4.0"]),
    "cc by nd": ("CC-BY-ND", ["3.0", "4.0"]), "cc0": ("CC0", ["1.0"]), "public domain": ("public-domain", []),
}


def named_licences() -> dict[str, str]:
    """Phrases that name a licence, with their labels. The version is part of a label only where it is stated."""
    found = {}
    for name, (label, versions) in FAMILIES.items():
        found[name] = label
        for version in versions:
            words = [version.replace(".", " "), *([version[0]] if version.endswith(".0") else [])]
            found |= {f"{name} {before}{v}": f"{label}-{version}" for v in words for before in ("", "v", "version ")}
    return found


NAMED = named_licences()
TAG = "spdx license identifier"
EXPRESSION = re.compile(rb"spdx-license-identifier:[ \t]*([a-z0-9.+:() \t-]+)", re.I)
# How far a licence limits reuse, by the start of its name: 0 not at all, 1 entirely.
LIMITS = {"cc0": 0.0, "public-domain": 0.0, "unlicense": 0.0, "mit": 0.2, "apache": 0.2, "bsd": 0.2, "isc": 0.2,
          "cc-by-nc": 0.8, "cc-by-nd": 0.8, "cc-by-sa": 0.5, "cc-by": 0.2, "mpl": 0.4, "epl": 0.4, "lgpl": 0.4, "gpl": 0.6,
          "agpl": 0.7, "reserved": 1.0}
UNKNOWN_LIMIT = 0.9
NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9.+:-]*")
# What binds tighter comes first.
BINDING = {"WITH": 3, "AND": 2, "OR": 1}

# A-Z become a-z; everything in ASCII but letters and digits separates words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def limit_of(licence: str) -> float:
    name = licence.lower()
    return next((v for k, v in LIMITS.items() if name.startswith(k)), UNKNOWN_LIMIT)


def expression_in(line: str) -> str:
    """The start of ``line`` as far as it is a licence expression; prose and comment marks behind it are left out.

    Operators are capitals. In small letters they may be prose, so only a well-known licence may follow them.
    """
    read: list[str] = []
    depth, waiting, doubtful = 0, True, False
    for token in re.findall(r"[()]|[^\s()]+", line):
        name = token.rstrip(".:")
        if waiting and token == "(":
            depth += 1
        elif waiting:
            if not NAME.fullmatch(name) or name.upper() in BINDING or doubtful and limit_of(name) == UNKNOWN_LIMIT:
                break
            token, waiting = name, False
        elif token == ")" and depth:
            depth -= 1
        elif token in BINDING or token.upper() in BINDING and token.islower():
            waiting, doubtful = True, token.islower()
        else:
            break
        read.append(token)
    while read and (read[-1] == "(" or read[-1].upper() in BINDING):
        depth -= read.pop() == "("
    return " ".join([*read, *")" * depth])


def evaluate(expression: str) -> tuple[set[str], float]:
    """Licences named in an expression with AND, OR, WITH and brackets, and how far it limits reuse.

    OR leaves the reader the freer choice, AND binds to both, and an exception
    (WITH) takes a quarter off. An expression that cannot be read limits as an
    unknown licence does, and its names are still returned.
    """
    names: set[str] = set()
    values: list[float] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        right, left = values.pop(), values.pop()
        values.append({"OR": min(left, right), "AND": max(left, right), "WITH": 0.75 * left}[operator])

    after_with = False
    try:
        for token in re.findall(r"[()]|[^\s()]+", expression):
            word = token.upper()
            if token == "(":
                waiting.append(token)
            elif token == ")":
                while waiting[-1] != "(":
                    apply(waiting.pop())
                waiting.pop()
            elif word in BINDING:
                while waiting and BINDING.get(waiting[-1], 0) >= BINDING[word]:
                    apply(waiting.pop())
                waiting.append(word)
                after_with = word == "WITH"
            else:
                if not after_with:
                    names.add(token)
                values.append(limit_of(token))
                after_with = False
        while waiting:
            apply(waiting.pop())
        value, = values
    except (IndexError, KeyError, ValueError):
        return names, UNKNOWN_LIMIT
    return names, value


def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*NOTICES, *NAMED, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: bytes, phrases: ahocorasick.Automaton) -> tuple:
    """Number of words; number, first and last place of notices; their labels; all labels; limit on reuse."""
    words = text.translate(FOLD).split()
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    places, base, named = [], set(), {}
    at, place, tagged = 0, 0, False
    for end, phrase in phrases.iter(line):
        start = end - len(phrase) - 1
        place += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
        at = start
        if phrase == TAG:
            tagged = True
            continue
        if phrase in NOTICES:
            places.append(place)
            base.add(NOTICES[phrase])
        if phrase in NAMED:
            named[place] = NAMED[phrase]  # of several names that start here, the longest comes last
    labels = set(named.values())
    limit = max(map(limit_of, base | labels), default=0.0)
    for match in EXPRESSION.finditer(text) if tagged else ():
        names, value = evaluate(expression_in(match[1].decode("ascii")))
        labels |= names
        limit = max(limit, value)
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | labels)), limit)


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, words, places of licence notices, their labels, all labels and how far they limit reuse.

    Whole texts are read; null counts as empty and has no labels. Identifier
    tags (``SPDX-License-Identifier:``) are evaluated as licence expressions, as far as these reach.
    """
    schema = ("id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double")
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = automaton()
        for batch in batches:
            rows = [scan(t or b"", phrases) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            columns = [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=names)

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, schema).withColumnRenamed("id", id_col))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licences(spark.read.parquet(table_path(data_dir, "documents")))
