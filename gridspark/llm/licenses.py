"""Recognise licences from the sentences of a text.

A text is normalised, so that line breaks, comment marks and punctuation do not
matter, and searched for a table of known licence sentences: short notices, file
headers, and sentences typical of full licence texts.  Ordered rules over the
resulting identifiers then name the licence, so that a grant followed by its
conditions counts as one licence.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TERMS = r"(?:an? |the )?(?:terms (?:and conditions )?of (?:an? |the )?)?"
UNDER = rf"(?:licen[sc]ed|released|distributed|available|published) under {TERMS}"
TAG = r"spdx licen[sc]e identifier "
# Full texts of the GNU licences speak of "a work licensed under" one another.
GNU = r"(?<!a work licensed )under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:version \d(?: \d)? of )?(?:the )?gnu "
NC, SA, ND = r" (?:nc|non ?commercial)", r" (?:sa|share ?alike)", r" (?:nd|no ?deriv(?:ative)?s)"
CREATIVE_COMMONS = {"by-nc-sa": NC + SA, "by-nc-nd": NC + ND, "by-nc": NC, "by-sa": SA, "by-nd": ND, "by": ""}
CC = rf"(?:{UNDER}(?:cc|creative commons)|this creative commons|{TAG}cc) (?:by|attribution)"
FREE_USE = r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"

# Sentence identifier: pattern of the normalised sentence (lower case, single spaces, no punctuation).
# Where two fit at the same place, the first counts.
SENTENCES = {
    "apache-grant": rf"under {TERMS}apache licen[sc]e(?: version| v)? ?2(?: 0)?|apache licen[sc]e version 2 0 january 2004|{TAG}apache 2 0",
    "apache-copy": r"you may not use this file except in compliance with the licen[sc]e",
    "mit-grant": rf"{UNDER}mit licen[sc]e|{TAG}mit\b",
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "bsd-redistribution": r"redistribution and use in source and binary forms",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd-name": (r"neither the names? of (?:\w+ ){1,60}?may be used to endorse"
                 r"|the names? of (?:\w+ ){1,60}?may not be used to endorse"),
    "bsd-3-grant": rf"{UNDER}(?:(?:new|modified|revised|3 clause) bsd|bsd 3 clause)|{TAG}bsd 3 clause",
    "bsd-2-grant": rf"{UNDER}(?:(?:simplified|2 clause) bsd|bsd 2 clause)|{TAG}bsd 2 clause",
    "bsd-grant": rf"(?:{UNDER}|governed by a )bsd(?: style)? licen[sc]e",
    "lgpl-grant": (rf"{GNU}(?:lesser|library) general public licen[sc]e|{UNDER}(?:gnu )?lgpl|{TAG}lgpl"
                   r"|gnu (?:lesser|library) general public licen[sc]e version (?:2 june 1991|2 1 february 1999|3 29 june 2007)"),
    "agpl-grant": (rf"{GNU}affero general public licen[sc]e|{UNDER}(?:gnu )?agpl|{TAG}agpl"
                   r"|gnu affero general public licen[sc]e version 3 19 november 2007"),
    "gpl-grant": (rf"{GNU}general public licen[sc]e|{UNDER}(?:gnu )?gpl|{TAG}gpl"
                  r"|gnu general public licen[sc]e version (?:2 june 1991|3 29 june 2007)"),
    "mpl-2": rf"subject to the terms of the mozilla public licen[sc]e|{UNDER}mozilla public licen[sc]e(?: version| v)? ?2|{TAG}mpl 2 0",
    "mpl-1": r"subject to the mozilla public licen[sc]e version 1 1",
    "cddl": r"subject to the terms of the common development and distribution licen[sc]e",
    "epl": rf"under {TERMS}eclipse public licen[sc]e|{TAG}epl",
    "boost": (rf"{UNDER}boost software licen[sc]e|{TAG}bsl 1 0"
              r"|permission is hereby granted free of charge to any person or organization obtaining a copy"),
    "isc-permission": rf"{FREE_USE} provided that the above copyright|{UNDER}isc licen[sc]e|{TAG}isc\b",
    "0bsd-permission": rf"{FREE_USE}|{TAG}0bsd",
    "zlib-altered": rf"altered source versions must be plainly marked as such|{UNDER}zlib licen[sc]e|{TAG}zlib\b",
    "unlicense": rf"this is free and unencumbered software released into the public domain|{TAG}unlicense",
    "cc0": (rf"waived all copyright and related or neighbou?ring rights|cc0 1 0 universal|{TAG}cc0"
            rf"|{UNDER}(?:cc0|creative commons (?:zero|cc0))"),
    **{f"cc-{kind}{other}": rf"{CC}{parts}{version}" for kind, parts in CREATIVE_COMMONS.items()
       for other, version in (("", r"(?: licen[sc]e)?(?: version| v)? ?4 0"), ("-other", r"\b"))},
    "all-rights": r"all rights reserved",
    "as-is": r"(?:the software is provided|provided) as is",
}
# Licence: sentence identifiers that must follow each other in this order; the first rule that fits wins.
RULES = (
    ("BSD-4-Clause", ("all-rights", "bsd-redistribution", "bsd-advertising", "bsd-name")),
    ("BSD-4-Clause", ("bsd-redistribution", "bsd-advertising", "bsd-name")),
    ("BSD-3-Clause", ("all-rights", "bsd-redistribution", "bsd-name")),
    ("BSD-3-Clause", ("bsd-redistribution", "bsd-name")),
    ("BSD-3-Clause", ("bsd-3-grant",)),
    ("BSD-2-Clause", ("all-rights", "bsd-redistribution")),
    ("BSD-2-Clause", ("bsd-redistribution",)),
    ("BSD-2-Clause", ("bsd-2-grant",)),
    ("BSD", ("bsd-grant",)),
    ("MIT", ("mit-permission", "as-is")),
    ("MIT", ("mit-permission",)),
    ("MIT", ("mit-grant",)),
    ("MPL-1.1", ("mpl-1", "apache-copy")),
    ("MPL-1.1", ("mpl-1",)),
    ("CDDL", ("cddl", "apache-copy")),
    ("CDDL", ("cddl",)),
    ("Apache-2.0", ("apache-grant",)),
    ("Apache-2.0", ("apache-copy",)),
    ("LGPL", ("lgpl-grant",)),
    ("AGPL", ("agpl-grant",)),
    ("GPL", ("gpl-grant",)),
    ("MPL-2.0", ("mpl-2",)),
    ("EPL", ("epl",)),
    ("BSL-1.0", ("boost",)),
    ("ISC", ("isc-permission",)),
    ("0BSD", ("0bsd-permission",)),
    ("Zlib", ("zlib-altered",)),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0",)),
    *((f"CC-{kind.upper()}{version}", (f"cc-{kind}{other}",)) for kind in CREATIVE_COMMONS
      for other, version in (("", "-4.0"), ("-other", ""))),
    ("proprietary", ("all-rights",)),
)
KNOWN = re.compile("|".join(f"(?P<s{i}>{pattern})" for i, pattern in enumerate(SENTENCES.values())))
NAMES = tuple(SENTENCES)
# Every known sentence holds one of these.
HINTS = ("licen", "rights reserved", "hereby granted", "redistribution and use", "used to endorse", "advertising materials",
         "provided as is", "creative commons", "under cc", "under a cc", "under the cc", "of the cc", "of a cc", "cc0", "gpl",
         "bsd", "altered source", "unencumbered", "all copyright and related")
BETWEEN_WORDS = re.compile(r"[\W_]+")


def sentence_ids(text: str | None) -> list[str]:
    """Identifiers of the known sentences of a text, in order."""
    normal = BETWEEN_WORDS.sub(" ", text.lower()) if text else ""
    if not any(hint in normal for hint in HINTS):
        return []
    return [NAMES[int(m.lastgroup[1:])] for m in KNOWN.finditer(normal)]


def licences_of(identifiers: list[str]) -> list[str]:
    """Licences in order of their first sentence; each sentence serves one rule."""
    free, found = list(enumerate(identifiers)), []
    for licence, rule in RULES:
        while True:
            used, wanted = [], list(rule)
            for place, identifier in free:
                if wanted and identifier == wanted[0]:
                    used.append(place)
                    wanted.pop(0)
            if wanted:
                break
            found.append((used[0], licence))
            free = [x for x in free if x[0] not in used]
    return list(dict.fromkeys(licence for _, licence in sorted(found)))


def find_licences(documents: DataFrame) -> DataFrame:
    """For every row: doc_id, ``sentences`` (identifiers in order) and ``licences``.

    Null and empty texts have neither.  Repeated rows come back as often as they
    occur.
    """
    def scan(batches):
        for batch in batches:
            sentences = [sentence_ids(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sentences, pa.list_(pa.string())),
                 pa.array([licences_of(s) for s in sentences], pa.list_(pa.string()))],
                names=["doc_id", "sentences", "licences"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(scan, "doc_id long, sentences array<string>, licences array<string>"))
