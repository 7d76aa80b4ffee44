"""Licences named or quoted in documents, recognised sentence by sentence.

A sentence that belongs to a licence has an identifier. Each text becomes the
sequence of identifiers found in it, and rules say which sequences stand for
which licence. Rules are tried in order: sentences that a longer rule has
explained are gone when a shorter one is tried.

Licence texts are often wrapped, while notices stand on lines of their own. So
each text is cut into sentences twice, with every line break as an end and
with blank lines only, and what either cut finds counts. Lines that hold only
comment marks are blank, and list numbers are no part of a sentence.

Notices vary in wording, so they are recognised by a grant ("licensed under",
"modify it under the terms of") with the names of one or more licences right
after it. A sentence that only names a licence is a title. Where a known sentence
names the holder of the rights, any name fits.
Identifiers after ``SPDX-License-Identifier:`` are taken as they stand.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Identifier and wording of known sentences.
SENTENCES = (
    ("apache-notice", "Licensed under the Apache License, Version 2.0"),
    ("apache-header", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                      "compliance with the License"),
    ("apache-copy", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("mit-notice", "Released under the MIT License"),
    ("mit-grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                  'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
                  "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
                  "to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("mit-condition", "The above copyright notice and this permission notice shall be included in all copies or substantial "
                      "portions of the Software"),
    ("bsd-grant", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                  "the following conditions are met"),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                   "following disclaimer"),
    ("bsd-binary", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                   "following disclaimer in the documentation and/or other materials provided with the distribution"),
    ("bsd-names", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                  "products derived from this software without specific prior written permission"),
    ("gpl3-notice", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl3-terms", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                   "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                   "option) any later version"),
    ("cc-by-nc-4-notice", "Licensed under CC BY-NC 4.0"),
    ("cc-by-4-notice", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("rights-reserved", "All rights reserved"),
    ("apache-copy", "You may obtain a copy of the License at"),
    ("apache-title", "Apache License Version 2.0, January 2004"),
    ("apache-title", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("bsd-names", "Neither the name of the copyright holder nor the names of contributors may be used to endorse or promote "
                  "products derived from this software without specific prior written permission"),
    ("gpl2-title", "GNU General Public License Version 2, June 1991"),
    ("gpl3-title", "GNU General Public License Version 3, 29 June 2007"),
    ("lgpl21-title", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("lgpl3-title", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("agpl3-title", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("mpl2-title", "Mozilla Public License Version 2.0"),
    ("isc-grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                  "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("isc-grant", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
                  "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd-grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                   "granted"),
    ("unlicense-grant", "This is free and unencumbered software released into the public domain"),
    ("zlib-grant", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
                   "to alter it and redistribute it freely, subject to the following restrictions"),
    ("boost-title", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("cc0-title", "CC0 1.0 Universal"),
)

#: Identifier and pattern of known sentences that name somebody, in normalised wording. The name itself can end
#: in a full stop and so cut the sentence; what follows it is enough.
OPEN_SENTENCES = (
    ("bsd-names", r"\bnor the names of (?:its |their |any |other )?contributors may be used to endorse or promote products derived from "
                  r"this software without (?:specific )?prior written permission$"),
    ("bsd-names", r"\bmay not be used to endorse or promote products derived from this software without (?:specific )?prior written permission$"),
)

_LATER = r"(?: of the (?:\w+ )*license)?(?:\+| or (?:at your option )?(?:any )?(?:later|newer))"


def _gnu(short: str, name: str, versions: tuple[str, ...]) -> list[tuple[str, str]]:
    """Names of a GNU licence: each version or later, that version, any."""
    named = rf"(?:gnu )?(?:{name}general public licen[sc]e|{short.lower()})(?: {short.lower()})?(?: licen[sc]e)?"
    published = r"(?: as published by the free software foundation)?(?: either)?(?: ?v(?:ersion|\.)?)? ?"
    found = []
    for version in versions:
        number = version.removesuffix(".0").replace(".", r"\.") + r"(?:\.0)?(?!\.?[0-9])"
        found += [(f"{short}-{version}-or-later", named + published + number + _LATER), (f"{short}-{version}-only", named + published + number)]
    return [*found, (short, named)]


def _creative_commons() -> list[tuple[str, str]]:
    """Names of the Creative Commons licences, with each version and without."""
    long = {"by": "attribution", "nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s?(?: works)?"}
    found = []
    for terms in ("by-nc-sa", "by-nc-nd", "by-nc", "by-sa", "by-nd", "by"):
        parts = terms.split("-")
        named = rf"(?:(?:creative commons|cc) )?(?:{' '.join(long[x] for x in parts)}|(?<=cc ){' '.join(parts)})(?: licen[sc]e)?"
        for version in ("4.0", "3.0", "2.5", "2.0", "1.0", ""):
            number = r" (?:version |v)?" + version.replace(".0", r"(?:\.0)?").replace("2.5", r"2\.5") + r"(?!\.?[0-9])" if version else ""
            found.append((f"CC-{terms.upper()}" + (f"-{version}" if version else ""), named + number))
    return found


#: Licence and how it is named in notices, in normalised wording. The first that fits counts.
NAMES = (
    *_gnu("AGPL", "affero ", ("3.0",)),
    *_gnu("LGPL", "(?:lesser|library) ", ("2.0", "2.1", "3.0")),
    *_gnu("GPL", "", ("1.0", "2.0", "3.0")),
    *_creative_commons(),
    ("CC0-1.0", r"(?:creative commons )?(?:cc0|cc zero|zero)"),
    ("Apache-1.1", r"apache(?: software)?(?: licen[sc]e)?(?: version| v)? ?1\.1"),
    ("Apache-2.0", r"apache(?: software)?(?: licen[sc]e)?(?: version| v)? ?2(?:\.0)?"),
    ("Apache", r"apache(?: software)? licen[sc]e"),
    ("MIT-0", r"mit (?:0|no attribution)"),
    ("MIT", r"(?:mit|expat|mit x11|x11 mit)"),
    ("BSD-4-Clause", r"(?:bsd 4 clause|4 clause bsd|four clause bsd|original bsd)"),
    ("BSD-3-Clause", r"(?:bsd 3(?: clause)?|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)"),
    ("BSD-2-Clause", r"(?:bsd 2(?: clause)?|2 clause bsd|two clause bsd|simplified bsd|freebsd)"),
    ("0BSD", r"(?:0bsd|zero clause bsd|bsd zero clause)"),
    ("BSD", r"bsd"),
    ("MPL-1.1", r"(?:mozilla public licen[sc]e|mpl)(?: version| v\.?)? ?1\.1"),
    ("MPL-2.0", r"(?:mozilla public licen[sc]e|mpl)(?: mpl)?(?: version| v\.?)? ?2(?:\.0)?"),
    ("MPL", r"(?:mozilla public licen[sc]e|mpl)"),
    ("EPL-1.0", r"(?:eclipse public licen[sc]e|epl)(?: version| v\.?)? ?1(?:\.0)?"),
    ("EPL-2.0", r"(?:eclipse public licen[sc]e|epl)(?: version| v\.?)? ?2(?:\.0)?"),
    ("CDDL-1.0", r"(?:common development and distribution licen[sc]e|cddl)"),
    ("EUPL-1.2", r"(?:european union public licen[sc]e|eupl)(?: version| v\.?)? ?1\.2"),
    ("ISC", r"isc"),
    ("Unlicense", r"(?:the )?unlicense"),
    ("Zlib", r"zlib(?: libpng)?"),
    ("BSL-1.0", r"boost software licen[sc]e"),
    ("Artistic-2.0", r"artistic licen[sc]e(?: version| v)? ?2(?:\.0)?"),
    ("WTFPL", r"(?:wtfpl|do what the fuck you want to public licen[sc]e)"),
    ("OFL-1.1", r"(?:sil )?open font licen[sc]e"),
    ("ODbL-1.0", r"(?:open database licen[sc]e|open data commons open database licen[sc]e|odbl)"),
    ("GFDL", r"(?:gnu free documentation licen[sc]e|gfdl)"),
    ("PSF-2.0", r"(?:python software foundation|psf) licen[sc]e"),
)
#: What stands before the name of a licence in a notice.
GRANT = (r"\b(?:licen[sc]ed|released|distributed|published|available|provided|covered|shared|redistribute it|modify it|"
         r"subject to|dedicated)(?: to the public)?(?: under|(?<=subject to)|(?<=dedicated) to)(?: the| a| an)?(?: terms(?: and conditions)? of)?(?: the| a| an)? ")
#: What can stand between a grant and the names of several licences, and between these.
CHOICE = r"^(?:(?:either|both|one|any|your choice)(?: of)? |the |a |an |terms of )*"
ALSO = r" (?:and or|or|and)(?: under)? (?=(?:the |a |an )?(?:" + "|".join(name for _, name in NAMES) + r")(?![a-z0-9]))"
#: Licences whose name alone says which version is meant.
TITLES = tuple((licence, name) for licence, name in NAMES
               if licence not in ("AGPL", "LGPL", "GPL", "Apache", "BSD", "MPL", "GFDL") and not (licence.startswith("CC-") and licence[-1].isalpha()))

#: Licence and the identifiers that stand for it, one right after the other among the known sentences of a text.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-condition")),
    ("Apache-2.0", ("apache-header", "apache-copy")),
    ("Apache-2.0", ("apache-header",)),
    ("Apache-2.0", ("apache-notice",)),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-notice",)),
    ("GPL-3.0-or-later", ("gpl3-terms",)),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-notice",)),
    ("CC-BY-4.0", ("cc-by-4-notice",)),
    ("all-rights-reserved", ("rights-reserved",)),
    ("Apache-2.0", ("apache-title",)),
    ("GPL-2.0-only", ("gpl2-title",)),
    ("GPL-3.0-only", ("gpl3-title",)),
    ("LGPL-2.1-only", ("lgpl21-title",)),
    ("LGPL-3.0-only", ("lgpl3-title",)),
    ("AGPL-3.0-only", ("agpl3-title",)),
    ("MPL-2.0", ("mpl2-title",)),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("Unlicense", ("unlicense-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-title",)),
    ("CC0-1.0", ("cc0-title",)),
    *((licence, (f"names-{licence}",)) for licence, _ in NAMES),
)

#: Sentences also end where a list of conditions begins, and wrapped ones before a line that starts a notice.
ENDS = r"(?=\s)(?<=[.!?]|met:|conditions:|restrictions:)(?<!\b[vV]\.)\s+"
LINES = ENDS + r"|\n"
PARAGRAPHS = ENDS + (r"|\n(?:[^\p{L}\p{N}\n]|dnl\b|REM\b)*+(?:\n|(?=(?:Licensed|Released|Permission|Redistributions?|This|SPDX|All rights)\b))")
#: Every known sentence and every notice has one of these, in lower case.
SIGNS = ("licen", "permission", "redistribution", "reserved", "copyright notice", "neither the name", "public", "universal", "under",
         "terms", "dedicated", "subject to", "spdx")
SPDX = r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]*[\w+]\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*[\w.+-]*[\w+]\)*)*)"


def normalised(sentence: Column) -> Column:
    """Lower case without a list number; one space for anything but letters,
    digits, full stops and a plus after a digit."""
    plain = F.regexp_replace(F.lower(sentence), r"(?:\n\W*(?:dnl|rem)\b|(?<![0-9])\+|[^a-z0-9.+])+", " ")
    return F.btrim(F.regexp_replace(plain, r"^[ .]*(?:dnl |rem )?(?:(?:[0-9]{1,2}|[a-z]|i{2,3}|iv)[ .]+(?=[a-z]))?", ""), F.lit(" ."))


def _signed(text: Column) -> Column:
    """Whether a text may hold a known sentence or a notice."""
    return F.exists(F.array(F.lower(text)), lambda x: reduce(Column.__or__, [F.contains(x, F.lit(sign)) for sign in SIGNS]))


def _first_name(text: Column, before: str, names: tuple, after: str) -> Column:
    return F.coalesce(*[F.when(text.rlike(f"{before}{name}{after}"), F.lit(f"names-{licence}")) for licence, name in names])


def _named(sentence: Column) -> Column:
    """The identifiers of the licences that a notice or title names."""
    parts = F.split(F.regexp_extract(sentence, f"{GRANT}(.*)$", 1), ALSO)
    granted = F.transform(parts, lambda part: _first_name(part, CHOICE, NAMES, r"(?![a-z0-9])"))
    title = F.when(sentence.rlike("licen[sc]e"), _first_name(sentence, r"^(?:licen[sc]e )?(?:the )?", TITLES, r"(?: licen[sc]e)?(?: mit| isc)?$"))
    return F.when(sentence.rlike(GRANT), granted).otherwise(F.array(title))


def _spdx(text: Column) -> Column:
    """The licences in a text's SPDX lines, old identifiers in today's form."""
    lines = F.regexp_extract_all(text, F.lit(SPDX), F.lit(1))
    parts = F.flatten(F.transform(lines, lambda x: F.split(F.regexp_replace(x, r"[()]|\s+WITH\s+\S+", ""), r"\s+(?:OR|AND)\s+")))
    return F.transform(parts, lambda x: F.regexp_replace(F.regexp_replace(x, r"^([AL]?GPL-[0-9.]+)$", "$1-only"), r"^([AL]?GPL-[0-9.]+)\+$", "$1-or-later"))


def _identifiers(text: Column, ends: str) -> Column:
    """The identifiers of a text's known sentences in order, each between bars."""
    known = F.create_map(*[x for name, wording in SENTENCES for x in (normalised(F.lit(wording)), F.lit(name))])
    signed = F.filter(F.split(text, ends), _signed)

    def identified(sentence: Column) -> Column:
        name = F.coalesce(F.try_element_at(known, sentence), *[F.when(sentence.rlike(pattern), F.lit(name)) for name, pattern in OPEN_SENTENCES])
        return F.when(name.isNotNull(), F.array(name)).otherwise(_named(sentence))

    found = F.flatten(F.transform(F.transform(signed, normalised), identified))
    return F.array_join(F.transform(F.array_compact(found), lambda x: F.concat(F.lit("|"), x, F.lit("|"))), "")


def _licences(identifiers: Column, rules=RULES) -> Column:
    """The licences that the ordered rules find in a sequence of identifiers."""
    ordered = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("|" + "||".join(ids) + "|").alias("ids")) for name, ids in rules])
    start = F.struct(identifiers.alias("rest"), F.array().cast("array<string>").alias("names"))
    return F.aggregate(ordered, start, lambda state, rule: F.struct(
        F.replace(state["rest"], rule["ids"], F.lit("")).alias("rest"),
        F.when(F.contains(state["rest"], rule["ids"]), F.array_append(state["names"], rule["name"]))
        .otherwise(state["names"]).alias("names")))["names"]


def licences(docs: DataFrame) -> DataFrame:
    """(doc_id, licence, sentences), a row for each licence of each document.

    ``sentences`` lists the identifiers found in the document. Documents
    without a licence, null and empty texts give no row; repeated rows each
    give their own.
    """
    found = docs.where(_signed(F.col("text"))).select("doc_id", _identifiers(F.col("text"), LINES).alias("by_line"),
                        _identifiers(F.col("text"), PARAGRAPHS).alias("by_paragraph"),
                        _spdx(F.col("text")).alias("spdx")).where("by_line != '' or by_paragraph != '' or size(spdx) > 0")
    names = F.array_distinct(F.concat(_licences(F.col("by_line")), _licences(F.col("by_paragraph")), "spdx"))
    marked = F.when(F.size("spdx") > 0, F.lit("|spdx-identifier|")).otherwise("")
    sentences = F.array_distinct(F.array_remove(F.split(F.concat("by_line", "by_paragraph", marked), r"\|"), ""))
    return found.select("doc_id", F.explode(names).alias("licence"), sentences.alias("sentences"))
