"""Ranked search against scores worked out for every pair of item and document. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re

import pytest

from tallyframe.llm.ranking import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [(900, None), (901, ""), (902, " .,\n"), (903, "Éa ß_ab"), (904, "ab " * 20_000), (None, "ab ac"), (905, "same ab"), (905, "same ab")]


def terms(text):
    return TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def by_hand(docs, items, keep):
    docs = [(key, terms(text)) for key, text in docs]
    n, total = sum(bool(words) for _, words in docs), sum(len(words) for _, words in docs)
    rows = []
    for item, text in items:
        scores = [0] * len(docs)
        for term in terms(text):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in words for _, words in docs) + 1)))
            for place, (_, words) in enumerate(docs):
                times = words.count(term)
                scores[place] += weight * (1000000000 * times // (1000 * times + 8 * (25 + 75 * len(words) * n // total)))
        best = sorted((-score, key) for score, (key, _) in zip(scores, docs) if score and key is not None)
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(best[:keep], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("block_terms", [10, 1_000_000])
def test_ranks_equal_scores_of_every_pair(spark, docs, block_terms):
    draw = random.Random(1)
    words = ["".join(p) for p in zip("abcdefgh" * 3, "bcdefghacdefghabdefghabc")]
    rows = [(k, " ".join(draw.choices(words, k=draw.randint(1, 12))).title()) for k in range(60)] + ODD
    items = [(k, " ".join(draw.choices(words, k=6))) for k in range(8)] + [(8, None), (9, "?"), (10, "unheard of"), (11, "É_Same"), (None, "ab")]
    table = spark.createDataFrame([*items, items[0]], "item_id int, text string")
    found = rank_documents(docs(rows), table, keep=5, block_terms=block_terms)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(rows, items, 5)


def test_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "ab")], "item_id long, text string")
    assert rank_documents(docs(ODD).limit(0), items).count() == 0
    assert rank_documents(docs(ODD), items.limit(0)).count() == 0
    assert rank_documents(docs(ODD[:3]), items).count() == 0
