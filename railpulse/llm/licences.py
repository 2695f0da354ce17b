"""Label licence notices in texts with a positional index of rare words.

Licence templates are short word sequences. Inverse document frequencies over all texts tell which words of a
template are rarest; only those are indexed, each with its position in the template. A text's rare words look
the index up, every hit names the place where the template would have to begin, and places that all indexed words
of a template name are verified: its mandatory phrase must stand there word for word, and most of the other
words too. Everything runs in Spark expressions, within each row.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lower-case ASCII letters, digits and everything beyond ASCII form words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    #: The words that must stand in the text unchanged; the whole template if empty.
    phrase: str = ""

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def required(self) -> tuple[int, int]:
        """First word and number of words of the mandatory phrase."""
        words, phrase = self.words, self.phrase.split() or self.words
        starts = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        return starts[0], len(phrase)


#: Short phrases that name a licence by themselves.
PHRASES = [
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
]

#: Notices that licences ask to put into files, and opening words of licence texts.
NOTICES = [
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file", "apache license version 2 0"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "granted free of charge to any person"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", "use copy modify and or distribute this software"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "use in source and binary forms"),
    Template("gpl", "licensed under the gnu general public license", "gnu general public license"),
    Template("gpl", "under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    Template("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", "gnu lesser general public license"),
    Template("agpl", "under the terms of the gnu affero general public license as published by the free software foundation", "gnu affero general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Template("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Template("cc0", "dedicated to the public domain under cc0 1 0 universal", "cc0 1 0 universal"),
]


def words_of(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def document_frequencies(docs: DataFrame, templates: list[Template], text_col: str = "text") -> tuple[int, dict[str, int]]:
    """Number of texts, and in how many of them each template word occurs. Covers every text."""
    vocabulary = sorted({w for t in templates for w in t.words})
    present = F.array_intersect(words_of(F.col(text_col)), F.array(*map(F.lit, vocabulary)))
    # The null word stands for the text itself.
    found = docs.select(F.explode(F.concat(F.array(F.lit(None).cast("string")), present)).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    return counts.pop(None, 0), counts


def rare_word_index(templates: list[Template], texts: int, frequencies: dict[str, int], rarest: int = 2) -> list[dict]:
    """Postings ``word, template, position`` of each template's words of highest IDF.

    They are taken from the mandatory phrase, so every place where the phrase stands has a hit.
    """
    idf = lambda word: math.log((texts + 1) / (frequencies.get(word, 0) + 1))
    index = []
    for number, template in enumerate(templates):
        first, length = template.required
        places = sorted(range(first, first + length), key=lambda i: (-idf(template.words[i]), i))[:rarest]
        index += [{"word": template.words[i], "template": number, "position": i} for i in places]
    return index


def _constant(value: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def named_by_all(begins: Column, index: list[dict], templates: int) -> Column:
    """The sorted numbers ``start * templates + template`` that as many hits name as the template has postings.

    A posting names a place at most once, so equal neighbours are its different words, and each place is kept once.
    """
    postings = F.array(*[F.lit(sum(p["template"] == t for p in index)) for t in range(templates)])
    others = lambda number: F.get(postings, F.pmod(number, F.lit(templates)).cast("int")) - 1
    return F.filter(begins, lambda number, i: F.coalesce(F.get(begins, i + others(number)) == number, F.lit(False)))


def find_licences(
    docs: DataFrame, templates: list[Template], index: list[dict], least_score: float = 0.8, text_col: str = "text", into: str = "licences"
) -> DataFrame:
    """Add struct column ``into``: ``n_words`` and the ``places`` found, each ``start, template, label, score``.

    ``start`` counts words from 0 and may be negative where a text begins inside a template. ``score`` is the
    share of the template's words that stand in place. Null and empty texts have no words and no places.
    Other columns stay as they are, whatever their names.
    """
    words = F.col(f"_{into}_words")
    postings = _constant(index, "array<struct<word: string, template: int, position: int>>")
    known = _constant(
        [{"label": t.label, "words": t.words, "first": t.required[0], "length": t.required[1]} for t in templates],
        "array<struct<label: string, words: array<string>, first: int, length: int>>",
    )
    rare = F.array(*map(F.lit, sorted({p["word"] for p in index})))
    docs = docs.withColumn(f"_{into}_words", words_of(F.col(text_col)))
    # Texts without any rare word, which are most, are done here.
    docs = docs.withColumn(
        f"_{into}_hits",
        F.when(
            F.arrays_overlap(words, rare),
            F.filter(
                F.transform(words, lambda w, i: F.when(F.array_contains(rare, w), F.struct(w.alias("word"), i.alias("at")))),
                lambda hit: hit.isNotNull(),
            ),
        ).otherwise(F.array().cast("array<struct<word: string, at: int>>")),
    )
    begins = F.flatten(
        F.transform(
            f"_{into}_hits",
            lambda hit: F.transform(
                F.filter(postings, lambda p: p["word"] == hit["word"]),
                lambda p: (hit["at"] - p["position"]).cast("long") * len(templates) + p["template"],
            ),
        )
    )

    def place_of(number: Column) -> Column:
        """Places are single numbers until here, as those are sorted faster."""
        template = F.pmod(number, F.lit(len(templates))).cast("int")
        return F.struct(((number - template) / len(templates)).cast("int").alias("start"), template.alias("template"))

    def verified(place: Column) -> Column:
        """Mandatory phrase in place, and the share of all template words that are."""
        template = F.element_at(known, place["template"] + 1)
        at = place["start"] + template["first"]
        phrase = F.slice(template["words"], template["first"] + 1, template["length"])
        stands = (at >= 0) & (F.slice(words, F.greatest(at, F.lit(0)) + 1, template["length"]) == phrase)
        same = F.filter(template["words"], lambda w, i: F.coalesce(F.get(words, place["start"] + i) == w, F.lit(False)))
        return F.struct(
            place["start"].alias("start"),
            place["template"].alias("template"),
            template["label"].alias("label"),
            F.when(stands, F.size(same) / F.size(template["words"])).otherwise(0.0).alias("score"),
        )

    docs = docs.withColumn(f"_{into}_begins", F.sort_array(begins))
    agreed = named_by_all(F.col(f"_{into}_begins"), index, len(templates))
    places = F.filter(F.transform(F.transform(agreed, place_of), verified), lambda p: p["score"] >= least_score)
    found = F.struct(F.size(words).cast("long").alias("n_words"), F.array_sort(places).alias("places"))
    return docs.withColumn(into, found).drop(f"_{into}_words", f"_{into}_hits", f"_{into}_begins")
