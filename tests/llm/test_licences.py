from pagelex.llm import licences, plans

BSD = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:

 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer.
 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""


def test_licences_of_texts(spark):
    names = " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote " \
            "products derived from this software without specific prior written permission."
    texts = {1: "Some text.\nReleased under the MIT License.\nmore", 2: BSD, 3: BSD + names, 4: None, 5: "",
             6: "no end\nLicensed under  the APACHE License, version 2.0\nAll rights reserved.", 7: "The MIT License is short. " * 20_000,
             None: "All rights reserved."}
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id bigint, text string, licence int")
    got = {}
    for r in licences.licences(docs).collect():
        got.setdefault(r.doc_id, set()).add(r.licence)
    assert got == {1: {"MIT"}, 2: {"BSD-2-Clause"}, 3: {"BSD-3-Clause"}, 6: {"Apache-2.0", "all-rights-reserved"},
                   None: {"all-rights-reserved"}}
    assert licences.licences(docs.where("false")).count() == 0


APACHE = """# Copyright 2015 ACME
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
"""
GNU = """ * This {0} is free software; you can redistribute it and/or modify
 * it under the terms of the GNU {1}General Public License as published by
 * the Free Software Foundation; either version {2} of the License, or
 * (at your option) any later version."""


def test_common_licences_and_their_notices(spark):
    """Notices made up for the test, and usual headers of source files."""
    cases = [
        (APACHE, "Apache-2.0"), (APACHE.replace("#\n", ""), "Apache-2.0"), (BSD.replace("met:\n\n", "met:\n"), "BSD-2-Clause"),
        (" ".join(BSD.replace(" * ", " ").split()), "BSD-2-Clause"), (BSD.replace("1.", "(1)").replace("2.", "b)"), "BSD-2-Clause"),
        (GNU.format("program", "", "2"), "GPL-2.0-or-later"), (GNU.format("library", "Lesser ", "2.1"), "LGPL-2.1-or-later"),
        (GNU.format("program", "Affero ", "3"), "AGPL-3.0-or-later"), ("Licensed under the GPLv2.", "GPL-2.0-only"),
        ("Released under GPL v3+", "GPL-3.0-or-later"), ("It is distributed under the GNU GPL.", "GPL"),
        ("This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0.", "MPL-2.0"),
        ("This project is licensed under the ISC License - see LICENSE.", "ISC"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"),
        ("Text is available under the Creative Commons Attribution-ShareAlike 3.0 License.", "CC-BY-SA-3.0"),
        ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"), ("Released under CC0 1.0", "CC0-1.0"), ("Licensed under CC BY-NC 4.0", "CC-BY-NC-4.0"),
        ("/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */", "GPL-2.0-only"), ("# SPDX-License-Identifier: EPL-2.0", "EPL-2.0"),
        ("The house stood under the mit tree.", None), ("He was released under a new name.", None),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id bigint, text string")
    got = {}
    for r in licences.licences(docs).collect():
        got.setdefault(r.doc_id, set()).add(r.licence)
    assert {t: got.get(i) for i, (t, _) in enumerate(cases)} == {t: {x} if x else None for t, x in cases}


def test_query_finds_every_notice_line(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").collect()
    want = sorted(r.doc_id for r in docs if "Released under the MIT License." in r.text.split("\n"))
    got = plans.licence_mentions(spark, tiny).where("licence = 'MIT'").collect()
    assert sorted(r.doc_id for r in got) == want


def test_any_holder_several_licences_and_titles(spark):
    """Notices made up for the test, with invented holders."""
    end = "contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    cases = [
        (BSD + f"\n 3. Neither the name of Example Inc. nor the names of its\n    {end}", {"BSD-3-Clause"}),
        (BSD + f"\n * Neither the name of the University of Somewhere nor the names of its {end}", {"BSD-3-Clause"}),
        (BSD + "\n3. The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.", {"BSD-3-Clause"}),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", {"Apache-2.0", "MIT"}),
        ("It is dual-licensed under the MIT license and the Apache License 2.0.", {"Apache-2.0", "MIT"}),
        ("Released under the MPL 2.0, or the GPL version 2 or later or the LGPL 2.1.", {"MPL-2.0", "GPL-2.0-or-later", "LGPL-2.1-only"}),
        ("MIT License\n\nCopyright (c) 2020 Somebody", {"MIT"}), ("The MIT License (MIT)", {"MIT"}), ("License: MIT", {"MIT"}),
        ("License: Apache-2.0", {"Apache-2.0"}), ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", {"GPL-3.0-only"}),
        ("A driving license and the MIT campus.", None), ("MIT", None), ("Licensed under and or the", None),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id bigint, text string")
    got = {}
    for r in licences.licences(docs).collect():
        got.setdefault(r.doc_id, set()).add(r.licence)
    assert {t: got.get(i) for i, (t, _) in enumerate(cases)} == dict(cases)
