"""Licences named by their headings or in a few words."""

import random
import re

from ledgerlens.llm import licenses

NAMED = {
    "MIT License\n\nCopyright (c) 2020": "mit",
    "This project uses the MIT License": "mit",
    "Apache License, Version 2.0": "apache-2.0",
    "Apache License\n   Version 2.0, January 2004": "apache-2.0",
    "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991": "gpl,gpl-2.0",
    "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": "gpl,gpl-3.0",
    "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": "gpl,lgpl,lgpl-3.0",
    "GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007": "agpl-3.0,gpl",
    "// SPDX-License-Identifier: MIT\nint main() {}": "mit",
    "# SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0",
    "/* SPDX-License-Identifier: BSD-3-Clause */": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted": "isc",
    "identifier of the licence: mit Wasser": "",
    "Mozilla Public License Version 2.0": "mpl-2.0",
    "the licence of an unknown project, version 2.0": "",
}


def test_headings_and_short_forms_name_a_licence(spark):
    docs = spark.createDataFrame(list(enumerate(NAMED)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.licence_report(docs).collect()} == dict(enumerate(NAMED.values()))


def test_phrases_equal_a_plain_scan(spark):
    rng = random.Random(11)
    vocabulary = "cc by general public license all rights reserved mit gnu Über".split()
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(300)] + ["mit", "", None]
    expected = {}
    for i, text in enumerate(texts):
        words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()) if w]
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        expected[i] = (len(words), len(places), min(places, default=(None,))[0], max(places, default=(None,))[0],
                       ",".join(sorted({label for _, label in places})))
    found = licenses.licence_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found} == expected
