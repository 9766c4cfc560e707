from eventlake.llm.licenses import license_scan, scan_licenses
from tests.helpers import read_table_rows
from tests.llm.corpora import generate_text, make_texts_df

BSD_HEAD = """/* Copyright (c) 2001 Made-Up Holder. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice, this list.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NAME = " * 3. The name may not be used to endorse or promote products derived from this software without leave.\n"
MIT_PERMISSION_GRANT = "# Permission is hereby granted, free of charge, to any person\r\n# obtaining a copy of this software.\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies."

# Synthetic notices based on the wording of the public licenses.
LICENSE_CASES = [
    (
        BSD_HEAD + BSD_SOURCE + BSD_BINARY + BSD_NAME,
        ["BSD-3-Clause", "All-Rights-Reserved"],
        "permissive",
    ),
    (
        BSD_HEAD + BSD_SOURCE + "See the licence. " + BSD_BINARY,
        ["BSD-2-Clause", "All-Rights-Reserved"],
        "permissive",
    ),
    (BSD_HEAD + BSD_BINARY + BSD_SOURCE, ["All-Rights-Reserved"], "proprietary"),
    (MIT_PERMISSION_GRANT + MIT_NOTICE, ["MIT"], "permissive"),
    (
        MIT_PERMISSION_GRANT + 'THE SOFTWARE IS PROVIDED "AS IS".',
        ["MIT-0"],
        "permissive",
    ),
    (MIT_PERMISSION_GRANT, [], None),
    ("no stop before this\nReleased under the MIT Licence", ["MIT"], "permissive"),
    (
        'Licensed under the Apache License, Version 2.0 (the "License");',
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    ("SPDX-License-Identifier: LGPL-2.1-only", ["LGPL-2.1-only"], "copyleft"),
    ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"], "permissive"),
    ("Licensed under GPLv3+.", ["GPL-3.0-or-later"], "copyleft"),
    ("Distributed under the GNU GPL.", ["GPL"], "copyleft"),
    (
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published"
        " by\nthe Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    (
        "This form is subject to the terms of the Mozilla Public License, v. 2.0. If",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Licensed under CC BY 4.0.", ["CC-BY-4.0"], "permissive"),
    (
        "Available under a Creative Commons Attribution-NonCommercial-ShareAlike licence.",
        ["CC-BY-NC-SA"],
        "restricted",
    ),
    (
        "Licensed under CC BY-NC 4.0\nReleased under the MIT License.",
        ["MIT", "CC-BY-NC-4.0"],
        "restricted",
    ),
    (
        "This is free and unencumbered software released into the public domain.",
        ["Unlicense"],
        "public domain",
    ),
    ("This is not licensed under the MIT License.", [], None),
    ("She got her licence at MIT. The software came later.", [], None),
    (
        generate_text(1, 200_000) + ". " + "All rights reserved. " * 2000,
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("", [], None),
    (None, [], None),
]


def test_detects_license_notices(spark):
    rows = (
        scan_licenses(make_texts_df(spark, [case[0] for case in LICENSE_CASES]))
        .drop("text")
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licenses, row.terms) for row in rows] == [
        case[1:] for case in LICENSE_CASES
    ]
    assert (
        rows[1].license_sentences
        == "unknown rights-reserved bsd-grant bsd-source unknown bsd-binary".split()
    )
    assert rows[-1].license_sentences == []


def test_detects_all_licenses_in_corpus_without_false_positives(spark, sample):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "All-Rights-Reserved",
    }
    docs = read_table_rows(sample, "documents")
    expected = {
        doc["doc_id"]: {
            name for notice, name in notices.items() if notice in doc["text"]
        }
        for doc in docs
    }
    assert set().union(*expected.values()) == set(notices.values())
    assert {
        row.doc_id: set(row.licenses) for row in license_scan(spark, sample).collect()
    } == expected
