"""Licence notices, recognised by their sentences, in built-in expressions only.

A text is cut into sentences; each is normalised (lower case, words parted by one space) and looked
up among known licence sentences. The identifiers found, in order, are then matched against the
licence rules, longest rule first: a rule is a sequence of identifiers with nothing else between.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of public licence texts and of the usual notices, by identifier.
SENTENCES = {
    "mit-notice": ["Released under the MIT License.", "Licensed under the MIT License.",
                   "This project is licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "mit-grant": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        'the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to '
        'permit persons to whom the Software is furnished to do so, subject to the following conditions:'],
    "mit-condition": ["The above copyright notice and this permission notice shall be included in all copies or substantial "
                      "portions of the Software."],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                  "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
                  "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                  "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "0bsd-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                   "hereby granted."],
    "apache-2-notice": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0",
                        "This project is licensed under the Apache License, Version 2.0."],
    "apache-2-terms": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                       'compliance with the License.'],
    "apache-2-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
                      "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0"],
    "gpl-3-notice": ["This work is licensed under the GNU General Public License, version 3.",
                     "Licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only"],
    "gpl-3-terms": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                    "option) any later version."],
    "gpl-2-terms": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                    "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                    "option) any later version."],
    "cc-by-nc-4": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0.",
                   "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-4": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0.",
                "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "gpl-2-only-terms": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                         "Public License version 2 as published by the Free Software Foundation."],
    "lgpl-2-terms": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library "
                     "General Public License as published by the Free Software Foundation; either version 2 of the License, or (at "
                     "your option) any later version."],
    **{f"{name}-terms": [f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
                         f"General Public License as published by the Free Software Foundation, either version {version} of the "
                         "License, or (at your option) any later version." for thing in ("program", "library")]
       for name, kind, version in (("lgpl-2.1", "Lesser", "2.1"), ("lgpl-3", "Lesser", "3"), ("agpl-3", "Affero", "3"))},
    "mpl-2-terms": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "unlicense-terms": ["This is free and unencumbered software released into the public domain."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                  "the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                   "following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                   "following disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                  "products derived from this software without specific prior written permission."],
    "bsd-advertising": ["All advertising materials mentioning features or use of this software must display the following "
                        "acknowledgement:"],
    "bsd-product": ["This product includes software developed by the copyright holder."],
}

#: Licence, and the sentence identifiers that state it, in order.
RULES = [
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-product", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("Apache-2.0", ["apache-2-terms", "apache-2-copy"]),
    ("Apache-2.0", ["apache-2-terms"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("GPL-3.0-or-later", ["gpl-3-terms"]),
    ("GPL-3.0-only", ["gpl-3-notice"]),
    ("GPL-2.0-or-later", ["gpl-2-terms"]),
    ("GPL-2.0-only", ["gpl-2-only-terms"]),
    ("LGPL-2.0-or-later", ["lgpl-2-terms"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-terms"]),
    ("LGPL-3.0-or-later", ["lgpl-3-terms"]),
    ("AGPL-3.0-or-later", ["agpl-3-terms"]),
    ("MPL-2.0", ["mpl-2-terms"]),
    ("Unlicense", ["unlicense-terms"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
]

#: Licences that notices and SPDX tags name: the sentence identifier, and the names besides the SPDX identifier.
NAMED = {
    "MIT": ("mit-notice", ["MIT License"]),
    "ISC": ("isc-notice", ["ISC License"]),
    "Apache-2.0": ("apache-2-notice", ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"]),
    "BSD-2-Clause": ("bsd-2-notice", ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"]),
    "BSD-3-Clause": ("bsd-3-notice", ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"]),
    "MPL-2.0": ("mpl-2-notice", ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"]),
    "EPL-2.0": ("epl-2-notice", ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v. 2.0"]),
    "BSL-1.0": ("bsl-1-notice", ["Boost Software License, Version 1.0", "Boost Software License 1.0"]),
    "Zlib": ("zlib-notice", ["zlib License"]),
    "Unlicense": ("unlicense-notice", []),
    "CC0-1.0": ("cc0-1", ["CC0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal License"]),
    "MIT OR Apache-2.0": ("mit-or-apache-2", ["Apache-2.0 OR MIT"]),
}
for _version in ("4.0", "3.0"):
    for _kind, _words in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                          ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
        _long = f"Creative Commons {_words} {_version}"
        NAMED[f"CC-{_kind}-{_version}"] = (f"cc-{_kind.lower()}-{_version[0]}", [
            f"{_long} International License", f"{_long} Unported License", f"{_long} License", f"a {_long} International License",
            f"a {_long} Unported License", f"a {_long} License"])
for _short, _words, _version in (("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3"), ("AGPL", "Affero ", "3")):
    _full = _version if "." in _version else _version + ".0"
    _names = [f"{_name}{_part}{_v}" for _name in (f"GNU {_words}General Public License", f"GNU {_short}", _short)
              for _part in (" version ", " v", "v") for _v in sorted({_version, _full})] + [f"{_short}-{_full}"]
    NAMED[f"{_short}-{_full}-only"] = (f"{_short.lower()}-{_version}-notice", [*_names, *[f"{_n} only" for _n in _names]])
    NAMED[f"{_short}-{_full}-or-later"] = (f"{_short.lower()}-{_version}-later", [
        f"{_short}-{_full}+", *[f"{_n} or {_later}" for _n in _names for _later in ("later", "any later version", "(at your option) any later version")]])
for _licence, (_id, _names) in NAMED.items():
    SENTENCES.setdefault(_id, []).extend(
        f"{_start}{_name}" for _name in [_licence, *_names] for _start in ("Licensed under the ", "SPDX-License-Identifier: "))
    if (_licence, [_id]) not in RULES:
        RULES.append((_licence, [_id]))

#: SPDX identifiers of exceptions that a tag may add to a licence with WITH.
EXCEPTIONS = ["Linux-syscall-note", "Classpath-exception-2.0", "GCC-exception-2.0", "GCC-exception-3.1", "LLVM-exception",
              "Autoconf-exception-2.0", "Autoconf-exception-3.0", "Bison-exception-2.2", "Font-exception-2.0", "Libtool-exception",
              "OCaml-LGPL-linking-exception", "OpenJDK-assembly-exception-1.0", "Qt-GPL-exception-1.0", "WxWindows-exception-3.1"]

#: Every known sentence has one of these; texts without any need no further look.
CUES = r"(?i)licen[sc]|permission|redistribution|copyright|unencumbered|advertising\s+materials|includes\s+software|(?:released|distributed|available)\s+under"
#: The colon of an SPDX tag and the point of "v. 2.0" end no sentence.
SENTENCE_END = r"(?<=[.!?:])(?<!(?i:SPDX-License-Identifier:))(?<![ (][vV]\.)\s+(?![a-z])"
#: An empty line, or the end of a line with an SPDX tag, which never runs on.
PARAGRAPH_END = r"\n[ \t\r#*;/-]*\n|\n(?<=SPDX-License-Identifier:[^\n]{1,200}\n)"
#: An end of line, with the sign that opens each line of a comment.
LINE_END = r"[ \t]*[\r\n]+[ \t]*(?:[*#;/-]+[ \t]*)?"


#: How notices begin before the licence's name.
NOTICE = (r"^(?:this (?:work|project|software|program|library|package|file|code|repository) is )?"
          r"(?:licensed|released|distributed|available|made available) under (?:the terms of )?(?:the )?")


#: What differs between copies of one normalised sentence, and what stands for it: beginnings of notices, pointers to a
#: licence file, and the names that licences leave to be filled in.
VARIANTS = [
    (NOTICE, "licensed under "),
    (r" (?:see|as found in|as described in) (?:the )?(?:accompanying |included )?(?:file )?(?:licen[cs]e|copying)(?: .*)?$", ""),
    (r"^(?:neither the names? of .{1,400}? may be used|the names? of .{1,400}? may not be used)(?= to endorse )",
     "neither the name of the copyright holder nor the names of its contributors may be used"),
    (r"^this product includes software developed (?:by|at|for) .*$", "this product includes software developed by the copyright holder"),
]
#: How a normalised SPDX tag begins, and where its expression is cut: AND parts licences, OR and WITH stay as links.
TAG = "spdx license identifier "
TAG_PARTS = r" and |(?= with )|(?= or (?!later))|(?<= or )(?!later)"


def normalise(sentence: str) -> str:
    """Lower case, one space for whatever is neither letter nor digit, and one form for all variants."""
    words = re.sub(r"[^\w]+", " ", re.sub(r"(?<=\.\d)\+", " or later", sentence.lower()), flags=re.ASCII).strip()
    for pattern, form in VARIANTS:
        words = re.sub(pattern, form, words)
    return words


def _known(sentences: Column) -> Column:
    """Each sentence's identifier, an empty string for unknown ones; numbers of clauses are left out."""
    forms = {normalise(form): name for name, forms in SENTENCES.items() for form in forms}
    forms |= {" or ": "or"} | {f" with {normalise(name)}": f"with {name}" for name in EXCEPTIONS}
    known = F.create_map(*[F.lit(x) for pair in forms.items() for x in pair])

    def plain(s: Column) -> Column:
        words = F.trim(F.regexp_replace(F.regexp_replace(F.lower(s), r"(?<=\.\d)\+", " or later"), r"[^a-z0-9_]+", " "))
        for pattern, form in VARIANTS:
            words = F.regexp_replace(words, pattern, form)
        return words

    def tag_parts(s: Column) -> Column:
        parts = F.transform(F.split(F.substring(s, len(TAG) + 1, 1 << 30), TAG_PARTS),
                            lambda part: F.when(part.startswith(" "), part).otherwise(F.concat(F.lit(TAG), part)))
        return F.when(s.startswith(TAG) & F.try_element_at(known, s).isNull(), parts).otherwise(F.array(s))

    clean = F.flatten(F.transform(F.transform(sentences, plain), tag_parts))
    return F.transform(F.filter(clean, lambda s: s.rlike("[a-z]")), lambda s: F.coalesce(F.try_element_at(known, s), F.lit("")))


def sentence_ids(text: Column) -> Column:
    """Identifiers of a text's known sentences in order; an empty string for each other sentence.

    Within a paragraph, sentences may run on over line ends or end with their line. Whichever
    reading finds more known sentences holds for the paragraph.
    """
    def of_paragraph(paragraph: Column) -> Column:
        by_line = _known(F.split(paragraph, f"{SENTENCE_END}|{LINE_END}"))
        running = _known(F.split(F.regexp_replace(paragraph, LINE_END, " "), SENTENCE_END))
        return F.when(F.size(F.array_remove(running, "")) > F.size(F.array_remove(by_line, "")), running).otherwise(by_line)

    return F.flatten(F.transform(F.split(text, PARAGRAPH_END), of_paragraph))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, sentence_ids, licenses) for every row: known sentences and the licences they state, in order.

    An SPDX tag gives each licence that AND joins; choices stay together as ``A OR B``, exceptions as ``A WITH E``. Unknown
    parts of a tag are left out. A licence that is stated twice appears twice. Null and empty texts have none. Repeated rows and
    rows without an id keep their own row. Other columns are not read.
    """
    found = docs.select(F.col(id_col).alias("id"), F.when(F.col(text_col).rlike(CUES), sentence_ids(F.col(text_col))).alias("ids"))
    # consecutive identifiers as <a><b>; other sentences part them
    chain = F.array_join(F.transform("ids", lambda i: F.when(i == "", F.lit(".")).otherwise(F.concat(F.lit("<"), i, F.lit(">")))), "")
    for licence, ids in sorted(RULES, key=lambda rule: -len(rule[1])):
        chain = F.replace(chain, F.lit("".join(f"<{i}>" for i in ids)), F.lit("{" + licence + "}"))
    chain = F.replace(F.regexp_replace(chain, r"\}<with ([^>]*)>", " WITH $1}"), F.lit("}<or>{"), F.lit(" OR "))
    none = F.array().cast("array<string>")
    return found.select(F.col("id").alias(id_col), F.coalesce(F.filter("ids", lambda i: i != ""), none).alias("sentence_ids"),
                        F.coalesce(F.regexp_extract_all(chain, F.lit(r"\{([^}]*)\}")), none).alias("licenses"))
