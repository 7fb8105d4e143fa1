"""Packed sequences hold every token once, in order, as the vocabulary's own tokenizer gives them. Texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyframe.llm import packing

ODD = [(900, None), (901, ""), (902, " " * 3000), (903, "<|endoftext|> Ünï 漢字  \t\n 12"), (904, "abc" * 20_000), (None, "no id"),
       (905, "twice"), (905, "twice")]


def test_every_token_lies_in_one_place(spark, docs):
    draw = random.Random(1)
    rows = [(k, " ".join(draw.choices(["one", "Two's", "trois,", "4444"], k=draw.randint(0, 400)))) for k in range(60)] + ODD
    pieces = packing.stored(packing.tokenized(docs(rows), size=128), "pieces")
    packed = packing.stored(packing.pack(pieces, size=128), "packed")
    tokenizer = Tokenizer.from_file(packing.default_vocabulary())
    expected = sorted([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for _, text in rows)

    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(packed, size=128, padding=7).collect()}
    found, spans = {}, {}
    for r in packed.collect():
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length and (whole[r.sequence_id][r.offset:r.offset + r.length] == ids).all()
        found.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, ids.tolist()))
        spans.setdefault(r.sequence_id, []).append((r.offset, r.offset + r.length))
    twice = found.pop((905, 3))
    assert [start for start, _ in sorted(twice)] == [0, 0]
    texts = [[t for _, ids in sorted(p) for t in ids] for p in found.values()] + [ids for _, ids in twice]
    assert sorted(texts) == expected
    for key, ids in whole.items():
        ends = [0, *[b for _, b in sorted(spans[key])]]
        assert [a for a, _ in sorted(spans[key])] == ends[:-1]
        assert len(ids) == 128 or len(ids) == ends[-1] and len(ids).bit_count() == 1
        assert (ids[ends[-1]:] == 7).all()
    assert len(whole) <= 1 + sum(map(len, expected)) / 128 / 0.98


@pytest.mark.parametrize("histogram", [{1100: 500}, {2048: 3, 1: 1}, {700: 10, 690: 1, 2: 100_000}, {1500: 400, 1400: 300, 3: 5}, {}])
def test_places_are_gapless_and_padding_is_kept(histogram):
    limit, placements = packing.plan_sequences(histogram, 2048, 0.02)
    filled = np.zeros(max([p.first_sequence + p.sequences for p in placements], default=0), int)
    for p in placements:
        run = slice(p.first_sequence, p.first_sequence + p.sequences)
        assert (filled[run] == p.offset).all()
        filled[run] += p.each * p.length
    tokens = sum(length * count for length, count in histogram.items())
    assert filled.sum() == tokens and filled.max(initial=0) <= 2048
    assert len(filled) <= 1 + tokens / 2048 / 0.98
    for length, count in packing.shorter_pieces(histogram, limit, 2048).items():
        ranks = sorted((p.first_rank, p.first_rank + p.each * p.sequences) for p in placements if p.length == length)
        assert [a for a, _ in ranks] == [0, *[b for _, b in ranks[:-1]]] and ranks[-1][1] == count


def test_pieces_are_cut_where_whole_ones_leave_gaps(spark, docs):
    rows = [(k, "one " * 70) for k in range(40)]
    pieces = packing.stored(packing.tokenized(docs(rows), size=128), "pieces")
    packed = packing.pack(pieces, size=128, carry={"checked": F.crc32("ids")}).collect()
    assert len({r.sequence_id for r in packed}) < 40 and sum(r.length for r in packed) == sum(r.doc_tokens for r in packed if not r.start)


def test_empty_table(docs):
    pieces = packing.tokenized(docs([]))
    assert packing.pack(pieces).count() == 0 and packing.sequences(packing.pack(pieces)).count() == 0
