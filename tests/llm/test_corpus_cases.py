"""Single cases that the corpus operators must tell apart. All texts and licence notices are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

import corpus_pipeline
from tallyframe.llm import language_id, licences, shard_tree


@pytest.mark.parametrize("line, labels", [
    ("SPDX-License-Identifier: MIT This file is part of the project", "MIT"),
    ("<!-- SPDX-License-Identifier: MIT -->", "MIT"), ("SPDX-License-Identifier: MIT.", "MIT"),
    ("SPDX-License-Identifier: (MIT OR Apache-2.0) AND Mystery-1 */ more", "Apache-2.0,MIT,Mystery-1"),
    ("SPDX-License-Identifier: MIT or ask the authors", "MIT"), ("SPDX-License-Identifier: MIT or Apache-2.0", "Apache-2.0,MIT"),
    ("SPDX-License-Identifier: none of these", "none"), ("SPDX-License-Identifier: -- AND", ""),
    ("GNU Lesser General Public License, version 2.1", "LGPL-2.1,gpl"), ("the GNU Lesser General Public License", "LGPL,gpl"),
    ("Apache License, Version 2.0; Apache License", "Apache,Apache-2.0"),
])
def test_licence_labels_end_with_the_expression(docs, line, labels):
    assert [r.labels for r in licences.scan_licences(docs([(1, line)])).collect()] == [labels]


def test_numbers_are_no_letters(docs):
    rows = [(k, "some words here", "aa") for k in range(9)] + [(10, "½ ²", "aa"), (11, "Ⅷ 12", "aa"), (12, "½ é", "aa")]
    model = language_id.fit_languages(docs(rows[:9]))
    assert {r.doc_id for r in language_id.identify(docs(rows), model).where("lang_pred = 'und'").collect()} == {10, 11}
    assert {r.doc_id for r in language_id.keep_identified(docs([r[:2] for r in rows])).collect()} == {*range(9), 12}


def test_one_more_shard_takes_rows_only_into_itself(docs):
    rows = docs([(k, "t") for k in range(3000)] + [(None, "t")])
    for shards in range(4, 12):
        rows = shard_tree.assign_shards(rows, shard_tree.grown_tree(shards), shard_col=f"of_{shards}")
    for row in rows.collect():
        assert all(row[f"of_{n + 1}"] in (row[f"of_{n}"], n) for n in range(4, 11)) and row.of_11 is not None
    with pytest.raises(ValueError):
        shard_tree.grown_tree(3)


def test_any_column_name_passes_the_pipeline(spark, docs, tmp_path):
    draw = random.Random(5)
    words = ["".join(draw.choices("aeiklm", k=5)) for _ in range(300)]
    rows = [(k, " ".join(draw.choices(words, k=40)), "aa", "web") for k in range(20)] + [(3, "again " * 9), (None, None)]
    table = docs(rows)
    for name in ("id", "repeated_id", "leaked_id", "row", "key", "content", "leaked", "item_id", "copy", "node", "bucket", "place"):
        table = table.withColumn(name, table["doc_id"] * 2)
    spark.createDataFrame([(1, "an item of the benchmark")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    table.write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*table.columns, "shard"] and {r.doc_id for r in found.collect()} <= set(range(20))
    assert found.where("leaked_id != 2 * doc_id or id != 2 * doc_id").count() == 0
