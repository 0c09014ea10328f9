"""Licence notices in running text, wrapped, numbered and in comments."""

import re

from affinity.llm import licenses

S = {name: forms[0] for name, forms in licenses.SENTENCES.items()}


def test_every_known_sentence_has_a_cue_and_a_rule():
    for name, forms in licenses.SENTENCES.items():
        assert all(re.search(licenses.CUES, f) for f in forms)
        assert any(name in ids for _, ids in licenses.RULES)


def test_rules(spark):
    wrapped = re.sub(r"(.{50,60}) ", r"\1\n", S["mit-grant"] + "\n\n" + S["mit-condition"])
    bsd = "\n\n".join([S["bsd-grant"], "1. " + S["bsd-source"], "2. " + S["bsd-binary"]])
    comment = "# " + re.sub(r"(.{40,50}) ", r"\1\n# ", S["apache-2-terms"]) + "\n# " + S["apache-2-copy"]
    cases = {
        1: ("Some text without an end\nReleased under the MIT License.\nMore text.", ["MIT"]),
        2: (wrapped, ["MIT"]), 3: (bsd, ["BSD-2-Clause"]), 4: (bsd + "\n\n3. " + S["bsd-names"], ["BSD-3-Clause"]),
        5: (bsd.replace("2. ", "Something else stands here.\n"), []), 6: (comment, ["Apache-2.0"]),
        7: ("It is Licensed under CC BY 4.0.", []), 8: (None, []), 9: ("", []), 10: ("word " * 50_000 + "\n" + S["gpl-3-notice"], ["GPL-3.0-only"]),
        11: ("licensed under the apache license, version 2.0. Released under the MIT License.", ["Apache-2.0", "MIT"]),
        12: (S["mit-condition"] + " " + S["mit-grant"], []), 13: ("$1 {x} <a> license", []),
    }
    rows = [(i, text, ["x"]) for i, (text, _) in cases.items()] + [(1, cases[1][0], None), (None, cases[1][0], None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids array<string>")
    got = licenses.find_licenses(df).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.licenses == (cases[r.doc_id][1] if r.doc_id else ["MIT"]), r
    assert licenses.find_licenses(df.limit(0)).collect() == []


def test_every_form_is_found(spark):
    forms = [(name, form) for name, forms in licenses.SENTENCES.items() for form in forms]
    rows = [(i, f"Some words.\n// {form}\nMore words.") for i, (_, form) in enumerate(forms)]
    for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert r.sentence_ids == [forms[r.doc_id][0]], forms[r.doc_id]


def test_common_notices_and_tags(spark):
    cases = {
        "/* SPDX-License-Identifier: MIT */": "MIT", "# SPDX-License-Identifier: GPL-2.0+\nimport os": "GPL-2.0-or-later",
        "SPDX-License-Identifier: GPL-2.0": "GPL-2.0-only", "// SPDX-License-Identifier: (MIT OR Apache-2.0)": "MIT OR Apache-2.0",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1-or-later", "Released under CC0 1.0 Universal.": "CC0-1.0",
        "This work is licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "This software is released under the GPLv2.": "GPL-2.0-only",
        "Distributed under the terms of the BSD 3-Clause License.": "BSD-3-Clause", "Licensed under the AGPL-3.0.": "AGPL-3.0-only",
        "This project is licensed under the GNU General Public License v3.0 or later.": "GPL-3.0-or-later",
        licenses.SENTENCES["mpl-2-terms"][0]: "MPL-2.0", licenses.SENTENCES["unlicense-terms"][0]: "Unlicense",
    }
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.licenses for r in got} == {i: [x] for i, x in enumerate(cases.values())}


def test_tags_with_several_licences_and_exceptions(spark):
    cases = {
        "# SPDX-License-Identifier: MIT AND Apache-2.0": ["MIT", "Apache-2.0"],
        "/* SPDX-License-Identifier: GPL-2.0+ WITH Linux-syscall-note */": ["GPL-2.0-or-later WITH Linux-syscall-note"],
        "// SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": ["Apache-2.0 WITH LLVM-exception"],
        "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0": ["GPL-2.0-only WITH Classpath-exception-2.0"],
        "SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-3-Clause)": ["GPL-2.0-or-later OR BSD-3-Clause"],
        "SPDX-License-Identifier: ((GPL-2.0 WITH Linux-syscall-note) OR MIT) AND ISC": ["GPL-2.0-only WITH Linux-syscall-note OR MIT", "ISC"],
        "SPDX-License-Identifier: LicenseRef-Own AND MIT": ["MIT"], "SPDX-License-Identifier: LicenseRef-Own": [],
        "SPDX-License-Identifier:": [], "SPDX-License-Identifier: AND OR WITH": [],
    }
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.licenses for r in got} == dict(enumerate(cases.values()))


def test_licence_texts_as_projects_fill_them_in(spark):
    """The licences' own words; the organisations in them are made up for the test."""
    grant = """Copyright (c) 2011, Example Labs, Inc.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""
    two = """
    * Redistributions of source code must retain the above copyright notice,
      this list of conditions and the following disclaimer.
    * Redistributions in binary form must reproduce the above copyright notice,
      this list of conditions and the following disclaimer in the documentation
      and/or other materials provided with the distribution.
"""
    names = """    * Neither the name of Example Labs, Inc. nor the names of its contributors may
      be used to endorse or promote products derived from this software without
      specific prior written permission.
"""
    author = """    * The name of the author may not be used to endorse or promote products
      derived from this software without specific prior written permission.
"""
    advertising = """    * All advertising materials mentioning features or use of this software
      must display the following acknowledgement:
      This product includes software developed by the Example University and its contributors.
"""
    end = '\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.\n'
    isc = """Permission to use, copy, modify, and distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
    cases = [(grant + two + end, ["BSD-2-Clause"]), (grant + two + names + end, ["BSD-3-Clause"]), (grant + two + author + end, ["BSD-3-Clause"]),
             (grant + two + advertising + names + end, ["BSD-4-Clause"]), (isc + end, ["ISC"]),
             ("Released under the MIT license (see LICENSE).", ["MIT"]), ("This project is licensed under the MIT License - see the LICENSE.md file for details", ["MIT"])]
    got = licenses.find_licenses(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.licenses for r in got} == {i: found for i, (_, found) in enumerate(cases)}
