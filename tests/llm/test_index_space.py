"""The index of repeated strings takes no more space than its steps need. All texts are made up
for the test."""

import random
from pathlib import Path

from ledgerlens.llm import suffix_index
from ledgerlens.llm.storage import shared_folder


def test_merged_and_finished_index_tables_are_deleted(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefgh ", k=1500)) for _ in range(12)]
    texts += [texts[0][:900] + "|" + texts[1][:900]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder = Path(shared_folder(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    found = {r.doc_id: r.n_removed for r in suffix_index.suffix_report(docs).collect()}
    assert found == {i: 900 if i < 2 else 1800 if i == 12 else 0 for i in range(13)}
    left = {path.name.rsplit("-", 1)[0] for path in set(folder.iterdir()) - before}
    assert left == {"suffix-matches", "suffix-repeats"}
