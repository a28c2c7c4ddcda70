"""Recognise licences from the sentences of a text.

Texts are cut into sentences, each sentence is normalised and looked up among
known licence sentences, and the resulting sequence of sentence identifiers is
matched against ordered rules: a rule fires when its identifiers occur in its
order, other sentences in between allowed.

Rows: NULL and empty texts have no licence.  A repeated licence is named once.
Repeated rows are scanned one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Known licence sentences, normalised: lower-case letters, digits and dots inside
# numbers, single spaces.  Wording is that of the public licence texts and notices.
SENTENCES = {
    "mit-notice": "released under the mit license",
    "mit-notice-2": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction including "
                 "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                 "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                 "the following conditions",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee "
                 "is hereby granted provided that the above copyright notice and this permission notice appear in all "
                 "copies",
    "apache-notice": "licensed under the apache license version 2.0",
    "apache-header": "licensed under the apache license version 2.0 the license",
    "apache-use": "you may not use this file except in compliance with the license",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl2-notice": "this work is licensed under the gnu general public license version 2",
    "gpl3-grant": "you can redistribute it and or modify it under the terms of the gnu general public license as "
                  "published by the free software foundation either version 3 of the license or at your option any "
                  "later version",
    "gpl2-grant": "you can redistribute it and or modify it under the terms of the gnu general public license as "
                  "published by the free software foundation either version 2 of the license or at your option any "
                  "later version",
    "lgpl2-grant": "you can redistribute it and or modify it under the terms of the gnu library general public "
                   "license as published by the free software foundation either version 2 of the license or at your "
                   "option any later version",
    "lgpl2.1-grant": "you can redistribute it and or modify it under the terms of the gnu lesser general public "
                     "license as published by the free software foundation either version 2.1 of the license or at "
                     "your option any later version",
    "lgpl3-grant": "you can redistribute it and or modify it under the terms of the gnu lesser general public "
                   "license as published by the free software foundation either version 3 of the license or at your "
                   "option any later version",
    "agpl3-grant": "you can redistribute it and or modify it under the terms of the gnu affero general public "
                   "license as published by the free software foundation either version 3 of the license or at your "
                   "option any later version",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted "
                 "provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and "
                  "the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions "
                  "and the following disclaimer in the documentation and or other materials provided with the "
                  "distribution",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                   "or promote products derived from this software without specific prior written permission",
    "cc-by-notice": "licensed under cc by 4.0",
    "cc-by-sa-notice": "licensed under cc by sa 4.0",
    "cc-by-nc-notice": "licensed under cc by nc 4.0",
    "cc-by-nd-notice": "licensed under cc by nd 4.0",
    "cc-by-long": "this work is licensed under a creative commons attribution 4.0 international license",
    "cc-by-sa-long": "this work is licensed under a creative commons attribution sharealike 4.0 international license",
    "cc0-notice": "licensed under cc0 1.0",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "spdx": "spdx license identifier",
    "reserved": "all rights reserved",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v 2.0",
}

# Ordered rules: licence, its terms, and the sentences that must follow one another.
# Where several rules fire for sentences of one family, the earlier rule is the more specific.
RULES = (
    ("MIT", "permissive", ("mit-grant", "mit-condition")),
    ("MIT", "permissive", ("mit-notice",)),
    ("MIT", "permissive", ("mit-notice-2",)),
    ("ISC", "permissive", ("isc-grant",)),
    ("Apache-2.0", "permissive", ("apache-header", "apache-use")),
    ("Apache-2.0", "permissive", ("apache-notice",)),
    # The BSD licences open with a reservation, which then is no statement of its own.
    ("BSD-3-Clause", "permissive", ("reserved", "bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-3-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", "permissive", ("reserved", "bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-2-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0", "copyleft", ("gpl3-grant",)),
    ("GPL-2.0", "copyleft", ("gpl2-grant",)),
    ("LGPL-2.0", "copyleft", ("lgpl2-grant",)),
    ("LGPL-2.1", "copyleft", ("lgpl2.1-grant",)),
    ("LGPL-3.0", "copyleft", ("lgpl3-grant",)),
    ("AGPL-3.0", "copyleft", ("agpl3-grant",)),
    ("GPL-3.0", "copyleft", ("gpl3-notice",)),
    ("GPL-2.0", "copyleft", ("gpl2-notice",)),
    ("MPL-2.0", "copyleft", ("mpl-notice",)),
    ("CC-BY-4.0", "permissive", ("cc-by-notice",)),
    ("CC-BY-4.0", "permissive", ("cc-by-long",)),
    ("CC-BY-SA-4.0", "copyleft", ("cc-by-sa-notice",)),
    ("CC-BY-SA-4.0", "copyleft", ("cc-by-sa-long",)),
    ("Unlicense", "public-domain", ("unlicense",)),
    ("CC-BY-NC-4.0", "non-commercial", ("cc-by-nc-notice",)),
    ("CC-BY-ND-4.0", "no-derivatives", ("cc-by-nd-notice",)),
    ("CC0-1.0", "public-domain", ("cc0-notice",)),
    ("All-Rights-Reserved", "reserved", ("reserved",)),
)

# Short names that follow an SPDX tag, or "licensed under the", normalised like sentences.
SHORT_NAMES = {
    "MIT": ("mit",),
    "ISC": ("isc",),
    "Apache-2.0": ("apache 2.0",),
    "BSD-2-Clause": ("bsd 2 clause",),
    "BSD-3-Clause": ("bsd 3 clause",),
    "GPL-2.0": ("gpl 2.0", "gpl 2.0 only", "gpl 2.0 or later", "gpl v2", "gnu gpl v2"),
    "GPL-3.0": ("gpl 3.0", "gpl 3.0 only", "gpl 3.0 or later", "gpl v3", "gnu gpl v3"),
    "LGPL-2.1": ("lgpl 2.1", "lgpl 2.1 only", "lgpl 2.1 or later"),
    "LGPL-3.0": ("lgpl 3.0", "lgpl 3.0 only", "lgpl 3.0 or later"),
    "AGPL-3.0": ("agpl 3.0", "agpl 3.0 only", "agpl 3.0 or later"),
    "MPL-2.0": ("mpl 2.0",),
    "CC-BY-4.0": ("cc by 4.0",),
    "CC-BY-SA-4.0": ("cc by sa 4.0",),
    "CC0-1.0": ("cc0 1.0",),
    "Unlicense": ("unlicense",),
}
_TERMS = {licence: terms for licence, terms, _ in RULES}
for _licence, _names in SHORT_NAMES.items():
    for _name in _names:
        SENTENCES[f"name:{_name}"] = _name
        RULES += ((_licence, _TERMS[_licence], ("spdx", f"name:{_name}")),)
        for _notice in (f"licensed under the {_name}", f"licensed under the {_name} license"):
            if _notice not in SENTENCES.values():
                SENTENCES[f"notice:{_notice}"] = _notice
                RULES += ((_licence, _TERMS[_licence], (f"notice:{_notice}",)),)

_ID_OF = {sentence: name for name, sentence in SENTENCES.items()}
# The GNU headers name their version after a semicolon or a comma; both are read as one sentence.
_END = re.compile(r"(?!;[\s*#/]+either version)[.!?:;](?=\s|$)|\n\s*\n")
_TOKEN = re.compile(r"[a-z]+[0-9]*|[0-9]+(?:\.[0-9]+)*")
_SUBJECT = re.compile(r"^this (?:project|software|work|code|program|library|package|repository|file) is ")


def _known(sentence: str) -> str | None:
    """The identifier of a sentence, whatever its indentation, comment marks and subject."""
    normal = " ".join(_TOKEN.findall(sentence))
    return _ID_OF.get(normal) or _ID_OF.get(_SUBJECT.sub("", normal))


def sentence_ids(text: str) -> list[str]:
    """Identifiers of the known sentences of a text, in order.

    A line break may fall inside a sentence (wrapped licence texts) or end one
    (a notice on its own line), so both readings are looked up.
    """
    found = []
    for sentence in _END.split(text.lower()):
        lines = sentence.split("\n")
        if whole := _known(sentence):
            found.append(whole)
        elif len(lines) > 1:
            found.extend(hit for line in lines if (hit := _known(line)))
    return found


def match_rules(ids: list[str]) -> list[tuple[str, str]]:
    """Licences, with their terms, whose sentences occur in order; a sentence serves one licence."""
    matched, used = [], set()
    for licence, terms, needed in RULES:
        rest = iter(enumerate(ids))
        places = [next((i for i, x in rest if x == sentence), None) for sentence in needed]
        if None not in places and not used.issuperset(places):
            used.update(places)
            if (licence, terms) not in matched:
                matched.append((licence, terms))
    return matched


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, the identifiers found and the licences they make up."""
    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType),
        T.StructField("sentences", T.ArrayType(T.StringType())),
        T.StructField("licenses", T.ArrayType(T.StringType())),
        T.StructField("terms", T.ArrayType(T.StringType())),
    ])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = pa.list_(pa.string())
        for batch in batches:
            ids = [sentence_ids(str(x, "utf-8", "replace")) if x else [] for x in batch.column(1).to_pylist()]
            licences = [match_rules(x) if x else [] for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, strings), pa.array([[n for n, _ in x] for x in licences], strings),
                 pa.array([sorted({t for _, t in x}) for x in licences], strings)],
                names=[key, "sentences", "licenses", "terms"])

    return docs.select(key, docs[text].cast("binary")).mapInArrow(scan, schema)
