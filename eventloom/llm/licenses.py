"""Licences named or quoted in texts, found by their sentences.

A text is cut into sentences, each is normalised and looked up among the known licence sentences, and the identifiers of
the known ones, in order, are matched against licence rules. A sentence that names several licences has an identifier for
each. A rule is an ordered list of identifiers; unknown sentences may stand between them. Texts are read twice, with line ends as sentence ends and as mere spaces, so that wrapped and
single-line notices are both found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.textcolumns import let
from eventloom.sources import read_table

#: What may stand before a licence's name: a subject, the grant and other licences. Conditions and denials grant nothing.
_UNDER = (
    r"((?!(if|when|whether|unless|no|not|none|nothing|neither|never|nor|unlike|some|many|most|any) )([^ ]+ ){1,8}?(is|are) ((also|now|dual|free|open|source|software|made|and) )*)?"
    r"(dual )?(licen[sc]ed|released|distributed|published|available)( and (licen[sc]ed|released|distributed|published|available))? under "
    r"(the terms of )?(([^ ]+ ){1,12}?(and|or) )?((either|both) )?(of )?((the|a|an) )?"
)
#: What may follow it: further clauses, but not the rest of a longer Creative Commons name.
_MORE, _CC_MORE = r"( .*)?", r"(?! (sa|nc|nd|share ?alike|non ?commercial|no ?deriv[a-z]*)( |$))( .*)?"

#: Known sentences as regular expressions over normalised text (lower case, words of letters, digits and inner dots).
SENTENCES = {
    "apache-2-named": _UNDER + r"apache (licen[sc]e )?(version |v)?2(\.0)?" + _MORE,
    "apache-2-compliance": r"(licensed under the apache license version 2\.0 the license )?you may not use this file except in compliance with the license",
    "apache-2-copy": r"you may obtain a copy of the license at.*",
    "apache-2-as-is": r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis.*",
    "mit-named": _UNDER + r"mit licen[sc]e" + _MORE,
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software.*",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-as-is": r"the software is provided as is without warranty of any kind.*",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted.*",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": r"([0-9]\.? )?redistributions of source code must retain the above copyright notice.*",
    "bsd-binary": r"([0-9]\.? )?redistributions in binary form must reproduce the above copyright notice.*",
    "bsd-names": r"([0-9]\.? )?neither the name of .* nor the names of its contributors may be used to endorse or promote products.*",
    "gpl-3-named": _UNDER + r"(gnu general public licen[sc]e|gnu gpl|gpl) ?(version |v)?3(\.0)?" + _MORE,
    "gpl-2-named": _UNDER + r"(gnu general public licen[sc]e|gnu gpl|gpl) ?(version |v)?2(\.0)?" + _MORE,
    "bsd-3-named": _UNDER + r"((new|revised|modified) bsd|bsd 3 clause|3 clause bsd)( licen[sc]e)?" + _MORE,
    "bsd-2-named": _UNDER + r"((simplified|freebsd) bsd|bsd 2 clause|2 clause bsd)( licen[sc]e)?" + _MORE,
    "lgpl-named": _UNDER + r"(gnu (lesser|library) general public licen[sc]e|gnu lgpl|lgpl)" + _MORE,
    "lgpl-grant": r"(.* is free software )?you can redistribute it and or modify it under the terms of the gnu (lesser|library) general public license.*",
    "mpl-2-named": _UNDER + r"(mozilla public licen[sc]e|mpl) ?(version |v)?2(\.0)?" + _MORE,
    "mpl-2-notice": r"this source code form is subject to the terms of the mozilla public license.*",
    "gpl-grant": r"(.* is free software )?you can redistribute it and or modify it under the terms of the gnu general public license.*",
    "gpl-warranty": r".* is distributed in the hope that it will be useful but without any warranty.*",
    "cc-by-named": _UNDER + r"(cc by|creative commons attribution)" + _CC_MORE,
    "cc-by-sa-named": _UNDER + r"(cc by sa|creative commons attribution share ?alike)" + _CC_MORE,
    "cc-by-nc-named": _UNDER + r"(cc by nc|creative commons attribution non ?commercial)" + _CC_MORE,
    "all-rights-reserved": r"(copyright .* )?all rights reserved",
}

#: Licences by the short names that stand in titles, in ``License:`` lines and in SPDX marks, normalised like sentences.
NAMES = {
    "apache 2.0": "Apache-2.0",
    "apache license 2.0": "Apache-2.0",
    "apache license version 2.0": "Apache-2.0",
    "mit": "MIT",
    "isc": "ISC",
    "bsd 2 clause": "BSD-2-Clause",
    "bsd 3 clause": "BSD-3-Clause",
    "gpl 2.0": "GPL-2.0",
    "gplv2": "GPL-2.0",
    "gpl 3.0": "GPL-3.0",
    "gplv3": "GPL-3.0",
    "lgpl 2.1": "LGPL",
    "lgpl 3.0": "LGPL",
    "mpl 2.0": "MPL-2.0",
    "mozilla public license 2.0": "MPL-2.0",
    "mozilla public license version 2.0": "MPL-2.0",
    "cc by 4.0": "CC-BY",
    "cc by sa 4.0": "CC-BY-SA",
    "cc by nc 4.0": "CC-BY-NC",
}
#: What stands around a short name, and the mark after which unknown names may stand beside known ones.
_AROUND = r"^(.*spdx license identifier |licen[sc]e )?(the )?| (licen[sc]e)( mit)?$| (only|or later)(?= |$)| with .*$"
_SPDX = r"(^| )spdx license identifier "

#: Licences by the sentences that prove them, in this order. ``name:`` stands for a short name.
RULES = [
    *((name, [f"name:{name}"]) for name in dict.fromkeys(NAMES.values())),
    ("Apache-2.0", ["apache-2-named"]),
    ("Apache-2.0", ["apache-2-compliance", "apache-2-copy"]),
    ("MIT", ["mit-named"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-as-is"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-3.0", ["gpl-3-named"]),
    ("GPL-2.0", ["gpl-2-named"]),
    ("GPL", ["gpl-grant", "gpl-warranty"]),
    ("BSD-3-Clause", ["bsd-3-named"]),
    ("BSD-2-Clause", ["bsd-2-named"]),
    ("LGPL", ["lgpl-named"]),
    ("LGPL", ["lgpl-grant", "gpl-warranty"]),
    ("MPL-2.0", ["mpl-2-named"]),
    ("MPL-2.0", ["mpl-2-notice"]),
    ("CC-BY", ["cc-by-named"]),
    ("CC-BY-SA", ["cc-by-sa-named"]),
    ("CC-BY-NC", ["cc-by-nc-named"]),
    ("Proprietary", ["all-rights-reserved"]),
]

#: Every known sentence has one of these words, so other texts and sentences need no look-up.
TRIGGERS = r"(?i)licen[sc]e|permission|redistribut|all\s+rights\s+reserved|copyright|without\s+(any\s+)?warranty"
#: A colon after "License" or "Identifier" keeps the name that follows in the same sentence.
_SENTENCE_END = r"(?<=[.;:!?])(?<!(?i:licen[sc]e|identifier):)\s+|\n\s*\n"


def _normal(sentence: Column) -> Column:
    spaced = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}.]+|\.(?![0-9])", " ")
    return F.trim(F.regexp_replace(spaced, " +", " "))


def _short_names(sentence: Column) -> Column:
    """Licences of a sentence that consists of short names only, or of those known after an SPDX mark."""
    known = F.create_map(*[F.lit(x) for name, licence in NAMES.items() for x in (name, f"name:{licence}")])
    parts = F.split(F.regexp_replace(sentence, _AROUND, ""), " (?:and|or) ")
    return let(F.transform(parts, lambda p: known[p]), lambda f: F.when(sentence.rlike(_SPDX) | F.forall(f, lambda x: x.isNotNull()), f).otherwise(F.array()))


def _identifiers(sentence: Column) -> Column:
    whole = F.array(*[F.when(sentence.rlike(f"^(?:{pattern})$"), F.lit(name)) for name, pattern in SENTENCES.items()])
    return F.concat(whole, _short_names(sentence))


def known_sentences(text: Column, end: str) -> Column:
    """Identifiers of the licence sentences of a text, in order."""
    named = F.filter(F.split(text, end), lambda s: s.rlike(TRIGGERS) | s.rlike("(?i)the license"))
    return F.filter(F.flatten(F.transform(named, lambda s: let(_normal(s), _identifiers))), lambda x: x.isNotNull())


def matched_licenses(found: Column) -> Column:
    """Licences whose rules the identifiers fulfil; a BSD text with three clauses isn't also one with two."""
    path = F.concat(F.lit(" "), F.array_join(found, " "), F.lit(" "))
    matched = lambda p: F.array_compact(F.array(*[F.when(p.rlike(".*".join(f" {s}(?= )" for s in rule)), F.lit(name)) for name, rule in RULES]))
    return let(let(path, matched), lambda m: F.when(F.array_contains(m, "BSD-3-Clause"), F.array_remove(m, "BSD-2-Clause")).otherwise(m))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, licenses (sorted names, each once) and sentences (identifiers in order).

    Only ``doc_id`` and ``text`` are used. A text without a known licence, also a null or empty one, has empty arrays.
    """
    none = F.array().cast("array<string>")
    text = F.col("text").cast("string")
    read = docs.select("doc_id", F.when(text.rlike(TRIGGERS), text).alias("text"))
    lines, wrapped = known_sentences(F.col("text"), _SENTENCE_END + r"|\n"), known_sentences(F.col("text"), _SENTENCE_END)
    read = read.select("doc_id", F.coalesce(lines, none).alias("lines"), F.coalesce(wrapped, none).alias("wrapped"))
    licenses = F.array_sort(F.array_union(matched_licenses(F.col("lines")), matched_licenses(F.col("wrapped"))))
    more = F.when(F.size("lines") >= F.size("wrapped"), F.col("lines")).otherwise(F.col("wrapped"))
    return read.select("doc_id", licenses.alias("licenses"), more.alias("sentences"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences found in every stored document."""
    return scan_licenses(read_table(spark, tables, "documents"))
