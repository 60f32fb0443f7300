"""Find texts that are a known licence or licence notice, by digest.

A text is brought into one canonical form (lower case, no punctuation, no
copyright statements, one spelling) and its digest is looked up in a table of
known texts. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known texts by licence identifier: two short texts and the usual notices here, the others in licence_texts.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def _full_texts() -> tuple[tuple[str, str], ...]:
    """The texts in licence_texts, named by their files, also without what follows the terms (how to apply them)."""
    found = []
    for file in sorted(resources.files("stockflow.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        found.append((name, text))
        terms, end, _ = text.partition(END_OF_TERMS)
        if end:
            found += [(name, terms), (name, terms + end)]
        if name.startswith("BSD"):
            clauses = name.split("-")[1]
            found += [(name, f"{title}\n{text}") for title in (f"BSD {clauses}-Clause License", f"The BSD {clauses}-Clause License")]
    return tuple(found)


KNOWN_TEXTS = (
    *_full_texts(),
    ("MIT", MIT),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "The MIT License (MIT)\n" + MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC),
    ("ISC", "ISC License\n" + ISC),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("reserved", "All rights reserved."),
)
# Spellings that licence texts use for the same word.
SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "non commercial": "noncommercial", "organisation": "organization",
    "acknowledgement": "acknowledgment", "merchantibility": "merchantability", "copyright owner": "copyright holder",
    "https ": "http ", "per cent": "percent", "whilst": "while", "wilful": "willful", "favour": "favor", "fulfil ": "fulfill ",
}


# Words that a licence text or notice begins with, and so end a copyright statement before it.
OPENINGS = ("permission is hereby granted", "permission to use copy", "redistribution and use in source", "everyone is permitted to copy",
            "this program is", "this library is", "licensed under", "released under", "this work is licensed", "mit license", "the mit license",
            "isc license")
_OPENING = rf"(?:{'|'.join(OPENINGS)})\b"
# Both work on words with single spaces, so that line breaks make no difference.
STATEMENT = rf"\b(?:copyright (?:c|year|yyyy|\d{{4}})|c \d{{4}})(?: \S+){{0,60}}?(?: (?={_OPENING}|all rights reserved$)|$)"
HOLDER_LINE = rf"^((?:\S+ ){{0,12}}?)copyright (?:\S+ ){{1,60}}?(?={_OPENING})"
# BSD licences name their holder in the text, and number their clauses or not.
HOLDER = (r"\b(neither the name of|software is provided by|in no event shall|software developed by) (?:\S+ ){1,15}?"
          r"(nor the names of|(?:and|or) contributors|and its contributors)\b")
CLAUSE = r"\b[1-4] (?=redistributions (?:of source|in binary)|all advertising materials|neither the name)"


def canonical(text: Column) -> Column:
    """The canonical form of a text: words of lower-case letters and digits with one space between them.

    Copyright statements are left out: the word with a sign or a year, or at the
    start with only a name, up to the licence or the end of the text.
    """
    text = F.btrim(F.regexp_replace(F.lower(F.replace(text, F.lit("©"), F.lit(" c "))), r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    for pattern, instead in ((STATEMENT, ""), (HOLDER_LINE, "$1"), (HOLDER, "$1 $2"), (CLAUSE, "")):
        text = F.regexp_replace(text, pattern, instead)
    return F.btrim(text)


def known_digests(spark, known: tuple[tuple[str, str], ...] = KNOWN_TEXTS) -> DataFrame:
    """Digest and licence of each known text, once each."""
    rows = spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text")) for name, text in known])))
    return rows.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "licence").groupBy("digest").agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, known: tuple[tuple[str, str], ...] = KNOWN_TEXTS) -> DataFrame:
    """For every row of docs (doc_id, text): its digest, the licence that the whole text is, and its notices.

    `licence` is null unless the whole text is a known one. `notices` lists in
    order the licences that single lines name, without repeats. The lookup
    table is as small as `known`, so it is sent to all executors. Null and
    empty texts have an empty canonical form and match nothing.
    """
    table = F.broadcast(known_digests(docs.sparkSession, known))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Of any length, since a copyright statement before the notice doesn't count.
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(NOTICE_WORD))
    digests = F.transform(lines, lambda line: F.sha2(canonical(line), 256))
    notices = table.groupBy().agg(F.map_from_entries(F.collect_list(F.struct("digest", "licence"))).alias("names")).first().names
    names = F.create_map(*[F.lit(x) for pair in sorted(notices.items()) for x in pair])
    found = F.filter(F.transform(digests, lambda digest: F.try_element_at(names, digest)), lambda name: name.isNotNull())
    rows = texts.select("doc_id", F.sha2(canonical(F.col("text")), 256).alias("digest"), F.array_distinct(found).alias("notices"))
    return rows.join(table, "digest", "left").select("doc_id", "digest", "licence", "notices")


# A line without any of these is no notice.
NOTICE_WORD = r"(?i)licen[sc]e|released under|rights reserved"
