import re

from orbweave.llm import licenses

# made up for the test: notices in many spellings, near misses, and characters at the edge of the word class
TEXTS = [
    "Released under the MIT License.",
    "under the mit license, under the mit\nlicense; UNDER-THE-MIT-LICENSE",
    "Apache License, Version 2.0 and cc-by-nc 4.0, cc by nc",
    "apache license version 20, under the mitlicense, éunder the mit license",
    "This work is licensed under the GNU General Public License, version 3.",
    "under the KMIT license cc\x00by\x7fnc",
    "mit der unter the of",
    "",
    None,
    "license " * 500 + "apache license version 2",
]


def test_places_and_labels_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, words string")
    got = {r.doc_id: r for r in licenses.license_scan(docs).collect()}
    for i, text in enumerate(TEXTS):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places, base, labels = [], set(), set()
        for notice in licenses.NOTICES:
            found = [p for p in range(len(words)) if words[p : p + len(notice.words)] == notice.words]
            labels |= {notice.label} if found else set()
            base |= {notice.label} if found and notice.base else set()
            places += found if notice.base else []
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(places, default=None), max(places, default=None))
        assert (r.base_labels, r.labels) == (",".join(sorted(base)), ",".join(sorted(labels)))
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(labels)
    assert licenses.license_scan(docs.limit(0)).count() == 0


# made up for the test: licence passages with altered sentences, and key phrases in other surroundings
MIT = """Permission is hereby given, at no charge, to everybody obtaining a copy of this library and associated documentation files
(the "Software"), to deal in the Software without restriction, including but without any limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies"""
APACHE = """Unless required by applicable law, or agreed to in writing, this work is distributed on an "AS IS" basis, without
warranties or conditions of any kind. See it for the specific language governing permissions and limitations under the License."""


def test_altered_passages_and_short_forms(spark):
    want = {
        MIT: "mit",
        "word " * 5000 + MIT + " word" * 5000 + APACHE: "apache-2,mit",
        MIT.replace("without restriction", "with restrictions"): "",
        "They asked us to deal in the software without restriction.": "",
        "restriction including limitation sublicense publish distribute documentation associated obtaining": "",
        "// SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: Apache-2.0": "apache-2",
        "GPL v3 or GPLv2": "gpl",
        "gplv33 spdx license identifier": "",
    }
    docs = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.base_labels, r.n_base) for r in licenses.license_scan(docs).collect()}
    assert [got[i] for i in range(len(want))] == [(labels, "", 0) for labels in want.values()]


def test_each_template_finds_its_own_passage(spark):
    docs = spark.createDataFrame([(i, t.passage.upper()) for i, t in enumerate(licenses.TEMPLATES)], "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.license_scan(docs, notices=licenses.NOTICES[:3]).collect()}
    assert [got[i] for i in range(len(licenses.TEMPLATES))] == [t.label for t in licenses.TEMPLATES]
