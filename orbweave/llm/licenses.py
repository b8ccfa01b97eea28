"""Licence notices in texts: an index of rare words by position finds where known phrases and passages may stand."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class Notice:
    """A phrase that names a licence; `base` phrases are also counted one by one."""

    label: str
    phrase: str
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.phrase.split()


@dataclass(frozen=True)
class Template:
    """A passage of a licence text, which may be altered in places, but not in its key phrase."""

    label: str
    key: str
    passage: str

    @property
    def notice(self) -> Notice:
        return Notice(self.label, self.key)

    def rare_words(self, rarity: dict[str, float]) -> list[tuple[int, str]]:
        """The rarest long words outside the key phrase, and how far behind its start each stands."""
        words, key = self.passage.split(), self.key.split()
        start = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        others = {w: i - start for i, w in enumerate(words) if len(w) >= LONG_WORD and not start <= i < start + len(key)}
        return sorted((at, w) for w, at in sorted(others.items(), key=lambda o: (-rarity[o[0]], o))[:RARE_WORDS])


#: Letters of a word that may be a rare word of a template, how many of these are looked up, and how many words away from its
#: place each may stand. Half of them must be there.
LONG_WORD, RARE_WORDS, SHIFT = 7, 6, 8

NOTICES = (
    Notice("mit", "under the mit license", base=True),
    Notice("apache-2", "apache license version 2", base=True),
    Notice("cc-by-nc", "cc by nc", base=True),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("apache-2", "apache 2 0 license"),
    Notice("gpl", "gnu general public license"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("mpl", "mozilla public license"),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike"),
    Notice("unlicense", "free and unencumbered software released into the public domain"),
    Notice("gpl", "gpl v2"),
    Notice("gpl", "gpl v3"),
    Notice("gpl", "gplv2"),
    Notice("gpl", "gplv3"),
    Notice("lgpl", "lgpl v3"),
    Notice("agpl", "agpl v3"),
    Notice("apache-2", "spdx license identifier apache 2"),
    *(Notice(name, f"spdx license identifier {name}") for name in ("mit", "gpl", "lgpl", "agpl", "mpl", "bsd", "isc", "unlicense")),
)
#: Passages of the public licence texts, in lower case and without punctuation.
TEMPLATES = (
    Template(
        "mit",
        "to deal in the software without restriction",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"
        " the software to deal in the software without restriction including without limitation the rights to use copy modify merge"
        " publish distribute sublicense and or sell copies of the software",
    ),
    Template(
        "isc",
        "with or without fee is hereby granted",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
        " provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "bsd",
        "must reproduce the above copyright notice",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer"
        " in the documentation and or other materials provided with the distribution",
    ),
    Template(
        "apache-2",
        "except in compliance with the license",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"
        " you may obtain a copy of the license at",
    ),
    Template(
        "apache-2",
        "governing permissions and limitations under the license",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is"
        " basis without warranties or conditions of any kind either express or implied see the license for the specific language"
        " governing permissions and limitations under the license",
    ),
    Template(
        "mpl",
        "source code form is subject to the terms",
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed"
        " with this file you can obtain one at",
    ),
    Template(
        "unlicense",
        "is free to copy modify publish use compile sell or distribute",
        "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled"
        " binary for any purpose commercial or non commercial and by any means",
    ),
)
#: Words are runs of ASCII letters, digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_INSIDE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _any_word(words: set[str]) -> str:
    """A pattern of whole words, told apart by their first letter first: most words of a text have no more to be compared."""
    by_letter = (f"{first}(?:{'|'.join(sorted(w[1:] for w in words if w[0] == first))})" for first in sorted({w[0] for w in words}))
    return f"(?i)(?<!{_INSIDE})({'|'.join(by_letter)})(?!{_INSIDE})"


def document_frequencies(docs: DataFrame, vocabulary: set[str]) -> tuple[dict[str, int], int]:
    """In how many texts each word of the vocabulary stands, and the number of texts; the result is as long as the vocabulary."""
    found = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(_any_word(vocabulary)), 1), F.lower))
    rows = docs.select(F.explode(F.array_append(F.coalesce(found, F.array().cast("array<string>")), F.lit(""))).alias("word")).groupBy("word").count().collect()
    counts = {row["word"]: row["count"] for row in rows}
    return counts, counts.get("", 0)


def _starts(notice: Notice, rarity: dict[str, float]) -> Column:
    """Where the notice stands: places that its (up to) two rarest words agree on, checked on all its words."""
    words = notice.words
    rare = sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i))[:2]

    def places_by(i: int) -> Column:
        return F.transform(F.filter("hits", lambda h: h["word"] == words[i]), lambda h: h["at"] - i)

    return F.filter(
        F.array_intersect(places_by(rare[0]), places_by(rare[-1])), lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, len(words)) == F.array(*map(F.lit, words)))
    )


def _passages(template: Template, rarity: dict[str, float]) -> Column:
    """Where the template's key phrase stands with at least half of the template's rare words around it, each near its place."""
    rare = template.rare_words(rarity)

    def near(start: Column, at: int, word: str) -> Column:
        first = F.greatest(start + (at - SHIFT), F.lit(0))
        around = F.slice("words", first + 1, F.greatest(start + (at + SHIFT + 1) - first, F.lit(0)))
        return F.array_contains(around, word).cast("int")

    return F.filter(_starts(template.notice, rarity), lambda s: 2 * reduce(add, (near(s, at, word) for at, word in rare)) >= len(rare))


def license_scan(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """One row for each text with the licence notices in it; A-Z and a-z are the same.

    A notice stands word for word. A template also gives its label to an altered copy of its passage: the key phrase stands
    word for word, and at least half of the passage's rare words stand within a few words of where the template has them.

    Returns doc_id, n_words, n_base (places of base phrases), first_word and last_word (the smallest and largest of
    these, counted in words from 0, or null), base_labels, labels (distinct, sorted, comma-joined) and score: how rare the
    rarest word of the found notices and key phrases is in the corpus, from 0 (none) to 1. A null text is empty.

    Rarity is counted over all texts first. Then each text is scanned where it lies: only texts with the rarest word
    of a notice are cut into words, and nothing is shuffled.
    """
    passages = {len(notices) + i: template for i, template in enumerate(templates)}
    notices = (*notices, *(template.notice for template in templates))
    vocabulary = {word for notice in notices for word in notice.words}
    vocabulary |= {word for template in templates for word in template.passage.split() if len(word) >= LONG_WORD}
    counts, total = document_frequencies(docs, vocabulary)
    rarity = {word: math.log((total + 1) / (counts.get(word, 0) + 1)) for word in vocabulary}
    rarest = {max(notice.words, key=lambda w: (rarity[w], w)) for notice in notices}
    hooks = {notice.words[i] for notice in notices for i in sorted(range(len(notice.words)), key=lambda i: (-rarity[notice.words[i]], i))[:2]}
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    text = F.coalesce("text", F.lit(""))
    cut = F.filter(F.split(F.translate(text, upper, lower), _SEPARATOR), lambda w: w != "")
    words = docs.select(
        "doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"), F.when(text.rlike(_any_word(rarest)), cut).alias("words")
    )
    numbered = F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    hits = words.withColumn("hits", F.filter(numbered, lambda h: h["word"].isin(*sorted(hooks))))
    places = (_passages(passages[i], rarity) if i in passages else _starts(notice, rarity) for i, notice in enumerate(notices))
    found = hits.select("doc_id", "n_words", *(place.alias(f"n{i}") for i, place in enumerate(places)))

    def labels(chosen: list[int]) -> Column:
        named = F.array(*(F.when(F.size(f"n{i}") > 0, F.lit(notices[i].label)) for i in chosen))
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(named))), ",")

    base = [i for i, notice in enumerate(notices) if notice.base]
    places = F.flatten(F.array(*(F.coalesce(f"n{i}", F.array().cast("array<int>")) for i in base)))
    telling = [F.when(F.size(f"n{i}") > 0, F.lit(max(rarity[w] for w in notice.words))).otherwise(F.lit(0.0)) for i, notice in enumerate(notices)]
    return found.withColumn("places", places).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(list(range(len(notices)))).alias("labels"),
        (F.greatest(*telling) / math.log(total + 2)).alias("score"),
    )
