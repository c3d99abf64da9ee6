"""License phrases against a search word by word, and the rules' labels."""

from __future__ import annotations

import random

import pytest

from logtally.llm import license_rules, licenses
from tests.llm import corpora

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def brute(text):
    words = corpora.plain_words(text)
    found = [
        (at, label)
        for phrase, label in PHRASES.items()
        for at in range(len(words))
        if words[at : at + len(phrase.split())] == phrase.split()
    ]
    starts = [at for at, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_match_a_search_word_by_word(spark):
    rng = random.Random(5)
    texts = [*corpora.ODD_TEXTS, "MIT-License", "cc by cc by-cc... BY", "cc by" * 3, "mit licenses", "a MIT License\nmit license"]
    for _ in range(60):
        parts = [rng.choice([*PHRASES, "cc", "by", "license", corpora.sentence(rng, 3)]) for _ in range(rng.randrange(12))]
        texts.append(rng.choice([" ", ", ", "\n"]).join(parts))
    rows = licenses.license_mentions(corpora.documents(spark, texts * 2)).collect()
    assert len(rows) == len(texts) * 2
    for r in rows:
        text = texts[r.doc_id % len(texts)]
        assert (r.n_words, r.n_phrases, r.first_word, r.last_word, r.phrase_labels) == brute(text), text
        assert set(r.phrase_labels.split(",")) <= {*r["labels"].split(","), ""}
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r["labels"])


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("under the GNU Lesser General Public License, version 2.1 or later.", "lgpl-2.1"),
        ("SPDX-License-Identifier: GPL-3.0-only", "gpl-3.0"),
        ("Licensed under the Apache License, Version 2.0", "apache,apache-2.0"),
        ("Creative Commons Attribution-ShareAlike 4.0", "cc-by-sa-4.0"),
        ("All rights reserved.", "proprietary"),
        ("an attribution of no license", ""),
    ],
)
def test_contained_detections_give_way(spark, text, labels):
    row = licenses.license_mentions(corpora.documents(spark, [text])).first()
    assert row["labels"] == labels


# Made-up headers and package data, with the labels they should get.
SHORT_NAMES = {
    "GPLv2": "gpl-2",
    "GPLv3": "gpl-3",
    "GPLv2+": "gpl-2",
    "GPL3": "gpl-3",
    "GPL v3 or later": "gpl-3",
    "LGPLv2.1": "lgpl-2.1",
    "LGPLv3": "lgpl-3",
    "AGPLv3": "agpl-3",
    "MPLv2.0": "mpl-2.0",
    "SPDX-License-Identifier: MIT": "mit",
    "SPDX-License-Identifier: MIT-0": "mit-0",
    "SPDX-License-Identifier: ISC": "isc",
    "SPDX-License-Identifier: Zlib": "zlib",
    "SPDX-License-Identifier: BSD-2-Clause": "bsd-2-clause",
    "SPDX-License-Identifier: BSL-1.0": "boost-1.0",
    "SPDX-License-Identifier: Artistic-2.0": "artistic-2.0",
    "SPDX-License-Identifier: PostgreSQL": "postgresql",
    "SPDX-License-Identifier: OFL-1.1": "ofl-1.1",
    "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1",
    "SPDX-License-Identifier: CC-BY-NC-ND-4.0": "cc-by,cc-by-nc-nd-4.0",
    "SPDX-License-Identifier: 0BSD": "0bsd",
    "BSD-3-Clause": "bsd-3-clause",
    "the 3-clause BSD license": "bsd-3-clause",
    "BSD license": "bsd",
    "ISC License": "isc",
    "zlib/libpng license": "zlib",
    '{"license": "MIT"}': "mit",
    'license = "MIT OR Apache-2.0"': "apache-2.0,mit",
    'license = "Apache-2.0 OR MIT"': "apache-2.0,mit",
    'license = "BSD-3-Clause AND Zlib"': "bsd-3-clause,zlib",
    "released under the terms below, MIT licensed": "mit",
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at "
    "your option) any later version.": "gpl,gpl-2",
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa-4.0",
    "a driving license and Python, Ruby or JSON": "",
    "Er kam mit dem Zug.": "",
    "moved from the MIT to the ISC": "",
}


def labels_of(spark, texts, rules=None):
    rows = licenses.license_mentions(corpora.documents(spark, texts), rules).collect()
    return {texts[r.doc_id]: r["labels"] for r in rows}


def test_short_names(spark):
    assert labels_of(spark, list(SHORT_NAMES)) == SHORT_NAMES


def test_titles_and_sentences_get_their_labels(spark):
    titles = {f"The {title.title()} License.": label for label, title, _ in license_rules._TITLES}
    versions = {
        f"{title.title()} License, Version {v.replace(' ', '.')}": f"{label}-{v.replace(' ', '.')}"
        for label, title, known in license_rules._TITLES
        for v in known
    }
    sentences = {words.capitalize().replace(" ", "\n * ", 3): label for label, words in license_rules._SENTENCES}
    expected = titles | versions | sentences
    found = labels_of(spark, list(expected))
    assert {text: found[text] for text, label in expected.items() if label not in found[text].split(",")} == {}


def test_rules_of_callers_need_no_known_stem(spark):
    rule = licenses.Signature("house", "house rules", "house rules apply", 1.0)
    assert labels_of(spark, ["House rules apply!", "House rules"], [rule]) == {"House rules apply!": "house", "House rules": ""}


def test_empty_table(spark):
    assert licenses.license_mentions(corpora.documents(spark, ["x"]).limit(0)).collect() == []
