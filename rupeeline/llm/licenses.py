"""Recognising licences by their sentences.

A text is reduced to its words, so marks and line ends inside sentences do not matter.
Wherever the words of a known licence sentence stand, a map gives its identifier.
Ordered rules then read the sequence of identifiers: the most specific licence comes
first and uses up its sentences, so the BSD text with three clauses is not also
reported as the one with two. Both the map and the rules can be extended.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _spellings(identifier: str, *parts: str) -> dict[str, str]:
    """All sentences made of one choice from each part, where choices are parted by | and may be empty."""
    return {" ".join(" ".join(choice).split()): identifier for choice in product(*(part.split("|") for part in parts))}


_GNU = ("under the|under the terms of the", "gnu {} general public license", "|as published by the free software foundation", "|either", "3|v3|v 3|version 3")
_OLD_GNU = (*_GNU[:4], "2 1|v2 1|v 2 1|version 2 1")
_CC = ("under|under a|under the", "cc|creative commons")

# Known licence sentences in lower case, without marks, and their identifiers. Of those that begin at one word the longest counts.
SENTENCES = {
    "spdx license identifier apache 2 0": "spdx_apache2",
    "spdx license identifier mit": "spdx_mit",
    "spdx license identifier bsd 3 clause": "spdx_bsd3",
    "spdx license identifier bsd 2 clause": "spdx_bsd2",
    "spdx license identifier agpl 3 0": "spdx_agpl3",
    "spdx license identifier lgpl 3 0": "spdx_lgpl3",
    "spdx license identifier lgpl 2 1": "spdx_lgpl21",
    "spdx license identifier gpl 3 0 or later": "spdx_gpl3_later",
    "spdx license identifier gpl 2 0 or later": "spdx_gpl2_later",
    "spdx license identifier gpl 3 0": "spdx_gpl3",
    "spdx license identifier gpl 2 0": "spdx_gpl2",
    "spdx license identifier mpl 2 0": "spdx_mpl2",
    "under the apache license version 2 0": "apache2_grant",
    "you may not use this file except in compliance with the license": "apache2_comply",
    "distributed under the license is distributed on an as is basis": "apache2_as_is",
    "under the mit license": "mit_name",
    "under the terms of the mit license": "mit_name",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit_grant",
    "the above copyright notice and this permission notice shall be included": "mit_notice",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd_grant",
    "redistributions of source code must retain the above copyright notice": "bsd_source",
    "redistributions in binary form must reproduce the above copyright notice": "bsd_binary",
    "may be used to endorse or promote products": "bsd_endorse",
    "permission to use copy modify and or distribute this software for any purpose with or without fee": "isc_grant",
    "free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl_free",
    "either version 3 of the license": "gpl_v3_later",
    "either version 2 of the license": "gpl_v2_later",
    "as published by the free software foundation version 3": "gpl_v3_only",
    "as published by the free software foundation version 2": "gpl_v2_only",
    "cc0 1 0": "cc0",
    "dedicated to the public domain": "cc0",
    "waived all copyright and related or neighboring rights": "cc0",
    "waived all copyright and related or neighbouring rights": "cc0",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "all_rights",
    **_spellings("agpl3_name", *(part.format("affero") for part in _GNU)),
    **_spellings("lgpl3_name", *(part.format("lesser") for part in _GNU)),
    **_spellings("lgpl21_name", *(part.format("lesser") for part in _OLD_GNU)),
    **_spellings("gpl3_name", "licensed under the gnu general public license", "3|v3|v 3|version 3"),
    **_spellings("gpl2_name", "licensed under the gnu general public license", "2|v2|v 2|version 2"),
    **_spellings("mpl2_terms", "subject to the terms of the mozilla public license", "v2 0|v 2 0|version 2 0"),
    **_spellings("cc_by_nc_sa4", *_CC, "by nc sa|attribution noncommercial sharealike", "4 0"),
    **_spellings("cc_by_nc_nd4", *_CC, "by nc nd|attribution noncommercial noderivatives", "4 0"),
    **_spellings("cc_by_nc4", *_CC, "by nc|attribution noncommercial", "4 0"),
    **_spellings("cc_by_sa4", *_CC, "by sa|attribution sharealike", "4 0"),
    **_spellings("cc_by4", *_CC, "by|attribution", "4 0"),
}

# Ordered rules: licence and the sentence identifiers that show it, each followed by a blank.
RULES = [
    ("Apache-2.0", r"(spdx_apache2 )|(apache2_grant )(apache2_comply )?(apache2_as_is )?|(apache2_comply )(apache2_as_is )"),
    ("BSD-3-Clause", r"(spdx_bsd3 )|(bsd_grant )(bsd_source )(bsd_binary )(bsd_endorse )"),
    ("BSD-2-Clause", r"(spdx_bsd2 )|(bsd_grant )(bsd_source )(bsd_binary )"),
    ("MIT", r"(spdx_mit )|(mit_name )?(mit_grant )(mit_notice )?|(mit_name )"),
    ("ISC", r"(isc_grant )"),
    ("AGPL-3.0", r"(spdx_agpl3 )|(agpl3_name )"),
    ("LGPL-3.0", r"(spdx_lgpl3 )|(lgpl3_name )"),
    ("LGPL-2.1", r"(spdx_lgpl21 )|(lgpl21_name )"),
    ("GPL-3.0-or-later", r"(spdx_gpl3_later )|(gpl_free )(gpl_v3_later )"),
    ("GPL-2.0-or-later", r"(spdx_gpl2_later )|(gpl_free )(gpl_v2_later )"),
    ("GPL-3.0", r"(spdx_gpl3 )|(gpl3_name )|(gpl_free )(gpl_v3_only )"),
    ("GPL-2.0", r"(spdx_gpl2 )|(gpl2_name )|(gpl_free )(gpl_v2_only )"),
    ("GPL", r"(gpl_free )"),
    ("MPL-2.0", r"(spdx_mpl2 )|(mpl2_terms )"),
    ("CC-BY-NC-SA-4.0", r"(cc_by_nc_sa4 )"),
    ("CC-BY-NC-ND-4.0", r"(cc_by_nc_nd4 )"),
    ("CC-BY-NC-4.0", r"(cc_by_nc4 )"),
    ("CC-BY-SA-4.0", r"(cc_by_sa4 )"),
    ("CC-BY-4.0", r"(cc_by4 )"),
    ("Unlicense", r"(unlicense )"),
    ("CC0-1.0", r"(cc0 )"),
    ("All-rights-reserved", r"(all_rights )"),
]



def _telling_words(sentences: Mapping[str, str]) -> list[str]:
    """A few long words of which every sentence has one at least."""
    left, chosen = [s.split() for s in sentences], []
    while left:
        words = sorted({max(s, key=len) for s in left} | {w for s in left for w in s if len(w) > 6})
        chosen.append(max(words, key=lambda w: sum(w in s for s in left)))
        left = [s for s in left if chosen[-1] not in s]
    return chosen


def _known_sentences(words: Column, sentences: Mapping[str, str]) -> Column:
    """Identifiers of the known sentences in ``words``, by where they begin."""
    known = F.create_map(*[F.lit(x) for pair in sentences.items() for x in pair])
    openings = F.array(*[F.lit(x) for x in sorted({" ".join(s.split()[:2]) for s in sentences})])
    sizes = sorted({len(s.split()) for s in sentences}, reverse=True)

    def begins(word: Column, at: Column) -> Column:
        named = F.coalesce(*[F.try_element_at(known, F.array_join(F.slice(words, at + 1, size), " ")) for size in sizes])
        return F.when(F.array_contains(openings, F.concat_ws(" ", word, F.get(words, at + 1))), named)
    return F.array_compact(F.transform(words, begins))


def find_licenses(docs: DataFrame, sentences: Mapping[str, str] = SENTENCES, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """(doc_id, licenses, sentences) for every row of ``docs(doc_id, text)``.

    ``licenses`` holds the licences found, in the order of the rules, and ``sentences`` the
    identifiers of the known sentences in the order of the text. Both are empty for texts
    without any, and for null texts. Repeated rows are read one by one.

    ``sentences`` maps sentences of two words or more, in lower case and without marks, to their identifiers.
    """
    words = F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " "), " ")
    # Most texts have none of the words that tell a sentence, and need no closer look.
    known = F.when(F.col("text").rlike("(?i)" + "|".join(_telling_words(sentences))), _known_sentences(F.col("words"), sentences))
    empty = F.array().cast("array<string>")
    ordered = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(pattern).alias("pattern")) for name, pattern in rules])
    start = F.struct(F.concat(F.array_join("sentences", " "), F.lit(" ")).alias("left"), empty.alias("found"))
    read = F.aggregate(ordered, start, lambda state, rule: F.struct(
        F.regexp_replace(state["left"], rule["pattern"], F.lit("")).alias("left"),
        F.when(F.regexp_like(state["left"], rule["pattern"]), F.array_append(state["found"], rule["name"]))
        .otherwise(state["found"]).alias("found")), lambda state: state["found"])
    return (docs.select("doc_id", "text", words.alias("words")).select("doc_id", F.coalesce(known, empty).alias("sentences"))
            .select("doc_id", F.when(F.size("sentences") > 0, read).otherwise(empty).alias("licenses"), "sentences"))
