"""The corpus operators against brute force, exact round trips and held-out rows, on small tables with odd rows.

All texts, licences and archives here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import ahocorasick
import numpy as np
import pytest

import corpus_pipeline
from tallyframe.llm import (archives, exact_copies, language_id, licences, ngram_join, quality,
                            shard_tree, tables, token_files)

ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "one"), (905, "x " * 30_000), (None, "no id")]


def invented(seed, n, words=60, alphabet="abcdefgh"):
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices(alphabet, k=draw.randint(2, 6))) for _ in range(words)) for _ in range(n)]


def test_exact_copies(docs):
    texts = invented(1, 5)
    rows = [(k, texts[k % 5] if k % 3 else texts[0] + str(k)) for k in range(40)] + ODD + [(7, texts[2])]
    groups = {}
    for key, text in rows:
        groups.setdefault(text or "", []).append(key)
    found = Counter(map(tuple, exact_copies.exact_copies(docs(rows)).collect()))
    expected = Counter()
    for members in groups.values():
        keep = max((m for m in members if m is not None), default=None)
        expected.update((m, keep, len(members), m == keep) for m in members)
    assert found == expected
    assert exact_copies.exact_copies(docs(rows).limit(0)).count() == 0


def test_shards_follow_weights_and_only_the_new_shard_gains(docs):
    tree = [shard_tree.Leaf("r0", "a", 0, 3), shard_tree.Leaf("r0", "b", 1, 1), shard_tree.Leaf("r1", "c", 2, 4)]
    rows = shard_tree.assign_shards(docs([(k, "t") for k in range(4000)] + ODD), tree)
    grown = shard_tree.assign_shards(rows, shard_tree.grow(tree, 2), shard_col="grown").select("shard", "grown").collect()
    share = Counter(r["shard"] for r in grown)
    assert all(abs(share[leaf.shard] / len(grown) - leaf.weight / 8) < 0.03 for leaf in tree)
    assert {r["grown"] for r in grown if r["grown"] != r["shard"]} == {3}
    # A new weight inside r0 moves rows only between its racks.
    inner = [tree[0]._replace(weight=2), tree[1]._replace(weight=2), tree[2]]
    moved = shard_tree.assign_shards(rows, inner, shard_col="moved").where("moved != shard").select("shard", "moved").distinct().collect()
    assert {tuple(r) for r in moved} == {(0, 1)}
    slots = shard_tree.number_slots(rows, "shard", ["doc_id", "text"]).select("shard", "slot").collect()
    for shard, size in share.items():
        assert sorted(r["slot"] for r in slots if r["shard"] == shard) == list(range(size))


@pytest.mark.parametrize("like", [ngram_join.Similarity(), ngram_join.Similarity(3, 90)])
def test_near_copies_equal_all_pairs(docs, like):
    draw, rows = random.Random(2), list(ODD[:-1])
    for group, text in enumerate(invented(3, 6, 80)):
        for k in range(12):
            words = text.split()
            for _ in range(k % 5):
                words[draw.randrange(len(words))] = f"new{draw.randrange(50)}"
            rows.append((group * 100 + k, " ".join(words)))
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i:i + like.words]) for i in range(max(1, len(words) - like.words + 1))} if words else set()
    root = {k: k for k in sets}
    for _ in sets:  # spread the smallest id along the links
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= like.percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[r] == r for r in root.values()):
            break
    found = {r[0]: (r[1], r[2]) for r in ngram_join.near_copies(docs(rows), like, count_width=1 << 10).collect()}
    assert found == {k: (len(sets[k]), root[k]) for k in sets}
    assert ngram_join.one_of_each_group(docs(rows), like).count() == len(set(root.values()))


def test_texts_are_compared_in_small_batches(spark, docs, monkeypatch):
    setting, seen, store = "spark.sql.execution.arrow.maxRecordsPerBatch", {}, tables.stored

    def noted(df, label):
        seen[label] = int(spark.conf.get(setting))
        return store(df, label)

    monkeypatch.setattr(ngram_join, "stored", noted)
    monkeypatch.setattr(tables, "stored", noted)
    before = spark.conf.get(setting)
    ngram_join.near_copies(docs([(k, text) for k, text in enumerate(invented(17, 4))]))
    assert seen["shingles"] <= 1000 and seen["connected"] <= 1000
    assert spark.conf.get(setting) == before


def test_one_row_of_a_repeated_id_stays(docs):
    one, two = invented(16, 2)
    rows = [(1, one), (1, one), (2, one), (3, two), (3, two), (4, ""), (4, ""), (None, one), (None, one)]
    kept = ngram_join.one_of_each_group(docs(rows))
    assert Counter(r["doc_id"] for r in kept.collect()) == {1: 1, 3: 1, 4: 2, None: 2}


def test_connected_finds_long_chains(spark):
    chain = [(k, k + 1) for k in range(1, 40)] + [(50, 52), (52, 51), (60, 60)]
    found = {tuple(r) for r in tables.connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {(k, 1) for k in range(2, 41)} | {(51, 50), (52, 50)}


def test_language_identification(docs):
    rows = [(k, text, lang) for lang, alphabet in (("aa", "aeiklm"), ("bb", "aouprs"))
            for k, text in enumerate(invented(lang, 60, 30, alphabet), 1000 * (lang == "bb"))]
    model = language_id.fit_languages(docs([r for r in rows if r[0] % 4] + [(5000, "zz zz", None), (5001, None, "aa")]))
    held = docs([r for r in rows if r[0] % 4 == 0] + [(*r, "und") for r in ODD[:3]] + [(910, "12 34!", "und")])
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(held, model).collect()}
    assert found == {r["doc_id"]: r["lang"] for r in held.collect()}
    words = [b"alm%c%c" % (x, y) for x in b"aeik" for y in b"lmouprs"] + [b"q" * 300, "été".encode()]
    table = language_id.WordTable(model, 1000)
    table.add(set(words))
    for word in words:  # many words at once equal one word at a time
        assert np.allclose(table.total([word]), language_id.word_likelihoods(word, model))
    nothing = language_id.fit_languages(docs(rows).limit(0))
    assert {r["lang_pred"] for r in language_id.identify(held, nothing).collect()} == {"und"}


def test_long_words_are_learned_from_whole():
    found = Counter()
    word = "語" * 50 + "é" * 100
    chance = {b" ": 0.2, "語".encode(): 0.3, "é".encode(): 0.5}
    language_id.expected_pieces(word.encode(), 2, chance, 3, found)
    assert {p: round(n, 6) for p, n in found.items()} == {b" ": 2, "語".encode(): 100, "é".encode(): 200}


def test_language_identification_sends_only_texts_to_python(docs, capsys):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "the dog", None), (4, "12", "en")]
    kept = language_id.keep_identified(docs(rows))
    capsys.readouterr()
    kept.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" not in plan
    assert re.sub(r"#\d+", "", " ".join(re.findall(r"EvalPython \[(.*?)\]", plan))) == "predict(text)"
    assert {(r.doc_id, r.lang) for r in kept.collect()} == {(1, "en"), (2, "de"), (3, "en")}


def test_texts_stay_where_no_language_is_known(docs):
    rows = [(1, "some words"), (2, "été"), (3, "日本語"), (4, "12 34!"), *ODD[:3]]
    kept = language_id.keep_identified(docs(rows))
    assert kept.columns == docs(rows).columns
    assert {(r["doc_id"], r["lang"]) for r in kept.collect()} == {(1, None), (2, None), (3, None)}


def test_likelihood_sums_all_segmentations():
    pieces = {b" a": 0.2, b" ": 0.1, b"a": 0.3, b"b": 0.4, b"ab": 0.05}
    model = language_id.LanguageModel(["x"], {p: [v] for p, v in pieces.items()}, [1e-9], 2)

    def total(rest):
        return 1.0 if not rest else sum(v * total(rest[len(p):]) for p, v in pieces.items() if rest.startswith(p))

    assert np.isclose(language_id.word_likelihoods(b"abab", model)[0], np.log(total(b" abab")))


def test_licences(docs):
    assert licences.evaluate("(MIT OR GPL-2.0-only) AND Apache-2.0") == ({"MIT", "GPL-2.0-only", "Apache-2.0"}, 0.2)
    names, limit = licences.evaluate("GPL-2.0-only WITH Classpath-exception-2.0 OR Mystery")
    assert names == {"GPL-2.0-only", "Mystery"} and np.isclose(limit, 0.45)
    assert licences.evaluate("MIT OR (AND")[1] == licences.UNKNOWN_LIMIT
    rows = [(1, "All  rights-reserved, CC\nBY cc by. x"), (2, "SPDX-License-Identifier: MIT OR ISC\nrest"), (3, "recall rights reservedly"), *ODD]
    found = {r["doc_id"]: tuple(r)[1:] for r in licences.scan_licences(docs(rows)).collect()}
    assert found[1] == (8, 3, 0, 5, "cc-by,reserved", "cc-by,reserved", 1.0)
    assert found[2] == (7, 0, None, None, "", "ISC,MIT", 0.2)
    assert found[3] == (3, 0, None, None, "", "", 0.0) and found[900][:2] == (0, 0) and found[905][0] == 30_000
    assert isinstance(licences.automaton(), ahocorasick.Automaton)


def test_quality_on_held_out_rows(spark, docs):
    good, bad = invented(8, 150), [t.upper().replace(" ", "!! ") for t in invented(9, 150)]
    rows = [(k, text) for k, text in enumerate(good + bad)]
    described = quality.describe(docs(rows + ODD))
    labels = spark.createDataFrame([(k, int(k < 150)) for k in range(300) if k % 3], "doc_id long, label int")
    model = quality.fit_quality(described.join(labels, "doc_id", "left"))
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(described, model).collect()}
    assert all((scores[k] >= 0.7) == (k < 150) for k in range(0, 300, 3))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 300 + len(ODD)
    assert quality.fit_quality(described.limit(0).join(labels, "doc_id")) is None


def test_averaged_neighbours_never_fall():
    assert np.allclose(quality._increasing(np.array([1.0, 0, 2, 1, 3]), np.array([1, 3, 1, 1, 1])), [0.25, 0.25, 1.5, 1.5, 3])


def test_archives_round_trip(spark, tmp_path):
    pages = [f"<p>{t}</p>".encode() for t in invented(11, 4)] + [b"", b"same\r\n\r\nWARC/1.1\r\n", b"same\r\n\r\nWARC/1.1\r\n"]
    fields = {1: "URL IP-address Archive-date Content-type Archive-length",
              2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    for version in (1, 2):
        more = " 200 - - 0 f" if version == 2 else ""
        about = f"{version} 0 test\n{fields[version]}\n".encode()
        content = f"filedesc://f 0.0.0.0 20010203 text/plain{more} {len(about)}\n".encode() + about + b"\n"
        for k, page in enumerate(pages):
            body = f"HTTP/1.0 200 OK\r\nX-No: {k + 10 * version}\r\n\r\n".encode() + page
            content += f"http://a.test/b c{k} 1.2.3.4 20010203040506 text/html{more} {len(body)}\n".encode() + body + b"\n"
        os.makedirs(tmp_path / "arc", exist_ok=True)
        (tmp_path / "arc" / f"{version}.arc").write_bytes(content)
    records = archives.read_arc(spark, str(tmp_path / "arc"))
    order = tables.F.regexp_extract("head", r"X-No: (\d+)", 1).cast("long")
    archives.write_warc(records, str(tmp_path / "warc"), order)
    found = archives.read_warc(spark, str(tmp_path / "warc")).withColumn("no", order).collect()
    assert sorted(r["no"] for r in found) == [k + 10 * v for v in (1, 2) for k in range(7)]
    by_id = {r["record_id"]: r for r in found}
    for r in found:
        page = pages[r["no"] % 10]
        assert r["digest"] == archives.payload_digest(page) and r["date"] == "2001-02-03T04:05:06Z"
        stored = r["no"] in (20, 21, 22, 23, 24, 26)
        assert r["record_type"] == ("response" if stored else "revisit")
        assert r["payload_bytes"] == (len(page) if stored else 0)
        assert stored or by_id[r["refers_to"]]["digest"] == r["digest"]


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_token_counts_join_documents_across_blocks(spark, tmp_path, block):
    files = {"a": [5, 6, 0, 0, 7, 8, 9, 1, 2, 3, 4, 0, 9], "b": [0], "c": [3, 3, 3], "d": []}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(tmp_path / name)
    found = {(os.path.basename(r["path"]), r["document"]): (r["first_token"], r["n_tokens"])
             for r in token_files.token_counts(spark, str(tmp_path), 0, block_tokens=block).collect()}
    assert found == {("a", 0): (0, 2), ("a", 1): (3, 0), ("a", 2): (4, 7), ("a", 3): (12, 1), ("b", 0): (0, 0), ("c", 0): (0, 3)}


def test_pipeline_keeps_columns_and_clean_texts(spark, docs, tmp_path):
    texts = invented(12, 40, 120)
    items = spark.createDataFrame(list(enumerate(invented(13, 4, 30))), "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    leak = items.first()["text"]
    rows = [(k, t, "aa", "s") for k, t in enumerate(texts)] + [(50, texts[0] + " end", "aa", "s"), (51, texts[1] + " " + leak, None, "s"), *ODD[:2]]
    table = docs(rows)
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        after = tables.stored(stage(spark, table, str(tmp_path)), "stage")
        assert after.columns[:7] == table.columns[:7], name
        if k == 2:
            assert {r["doc_id"] for r in after.collect()} == set(range(40))
        table = after
    assert table.count() >= 40 and set(r["shard"] for r in table.select("shard").distinct().collect()) <= set(range(8))
