import re

import pytest

from retailcast.llm.licences import MENTIONS, permits, postfix, scan, scan_licences


@pytest.mark.parametrize("expression,order,verdict", [
    ("MIT", "MIT", True),
    ("(MIT OR GPL-2.0-only) AND Apache-2.0", "MIT GPL-2.0-only or Apache-2.0 and", True),
    ("GPL-2.0-only WITH Classpath-exception-2.0", "GPL-2.0-only Classpath-exception-2.0 with", True),
    ("MIT AND GPL-3.0 OR AGPL-3.0", "MIT GPL-3.0 and AGPL-3.0 or", False),
    ("Foo-1.0 OR MIT", "Foo-1.0 MIT or", True),
    ("Foo-1.0 AND MIT", "Foo-1.0 MIT and", None),
    ("MIT */ and then", "MIT", True),
    ("MIT OR", "MIT", True),
    ("", "", None),
])
def test_expressions(expression, order, verdict):
    assert " ".join(postfix(expression)) == order
    assert permits(postfix(expression)) is verdict


TEXTS = [
    None, "", "GNU General Public\nLicense gnu general public license", "mit license mit license apache-license",
    "commit license", "CC BY\x00CC-BY 4.0 émit license", "x" * 100_000 + " MIT License",
    "// SPDX-License-Identifier: (MIT OR GPL-2.0)\ncode", "All rights reserved. mit",
]


def _places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in MENTIONS.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), found


def test_places_equal_a_plain_search(spark):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(0, None, 1)]
    got = scan_licences(spark.createDataFrame(rows, "doc_id long, text string, labels int")).collect()
    assert len(got) == len(rows)
    for r in got:
        n, found = _places(TEXTS[r.doc_id])
        places = [i for i, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n, len(found), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({x for _, x in found}))
        assert 0 <= r.score <= 1


def test_tags_and_notices_add_labels():
    assert scan(TEXTS[7])[5:8] == ("gpl,mit", "MIT GPL-2.0 or", True)
    assert scan(TEXTS[8])[5] == "reserved"
