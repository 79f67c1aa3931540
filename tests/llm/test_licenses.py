"""License detection tests. Notices quote public licenses; copyright holders and modified clauses are fictional."""

from dayfold.llm.license_rules import LicenseRule, SentencePattern
from dayfold.llm.licenses import scan_licenses
from dayfold.llm.queries import run_license_detection
from dayfold.sources.extract import Extract
from tests.llm.helpers import documents, collect_sorted

BSD = [
    "Copyright (c) 2020 Example Inc. and others. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided "
    "that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions.",
    "2. Redistributions in binary form must reproduce the above copyright\n * notice, this list of conditions.",
    "3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.',
]
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it, "
    "subject to the following conditions: The above copyright notice and this permission notice shall be included "
    'in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY.'
)
GPL = (
    "You can redistribute it under the terms of the GNU General\n# Public License as published by the Free Software "
    "Foundation; either version 2 of the License, or (at your option) any later version."
)
ADDED_CLAUSE = "Redistributions for military use are prohibited."

EXPECTED = {
    "\n * ".join(BSD): (["BSD-3-Clause"], "permissive"),
    " ".join(BSD[:4] + BSD[5:]): (["BSD-2-Clause"], "permissive"),
    " ".join([*BSD[:4], ADDED_CLAUSE, *BSD[4:]]): (["LicenseRef-unknown"], "unknown"),
    " ".join([*BSD[:2], BSD[3], BSD[2], *BSD[4:]]): (["LicenseRef-unknown"], "unknown"),
    MIT: (["MIT"], "permissive"),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Distributed under the GNU Lesser General Public Licence v2.1.": (
        ["LGPL-2.1-only"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: AGPL-3.0-or-later": (
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "All rights reserved. Licensed under the Apache License, Version 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Available under a Creative Commons Attribution-ShareAlike 3.0 License.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.\nReleased under the MIT License.": (
        ["MIT", "CC-BY-NC-4.0"],
        "non-commercial",
    ),
    "Words. " * 20_000 + "RELEASED UNDER THE MIT LICENSE": (["MIT"], "permissive"),
    "Shared under GPLv3.": (["GPL-3.0-only"], "copyleft"),
    "Not licensed under the MIT License. All rights reserved.": (
        ["LicenseRef-all-rights-reserved"],
        "proprietary",
    ),
    "Licensed under the Frobnitz Community License.": (
        ["LicenseRef-unknown"],
        "unknown",
    ),
    "They studied under MIT professors and have a driving license.": ([], None),
    "": ([], None),
    None: ([], None),
}


def test_detects_licenses_by_sentence_sequence(spark):
    actual = collect_sorted(
        scan_licenses(documents(spark, EXPECTED)), "licenses", "license_category"
    )
    assert actual == list(EXPECTED.values())


def test_supports_custom_patterns_and_rules(spark):
    patterns = [
        SentencePattern("ask", "ask for permission"),
        SentencePattern("pay", "pay a license fee"),
    ]
    texts = [
        "Ask for permission. Then pay a licence fee.",
        "Pay a license fee. Ask for permission.",
    ]
    result_df = scan_licenses(
        documents(spark, texts),
        patterns,
        [LicenseRule("Own", "proprietary", "ask pay")],
    )
    assert collect_sorted(result_df, "sentence_ids", "licenses") == [
        (["ask", "pay"], ["Own"]),
        (["pay", "ask"], []),
    ]


def test_legal_keyword_prefilter_does_not_change_results(spark, monkeypatch):
    short_notices = {
        "Released under Apache 2.0.": "names-Apache-2.0",
        "Distributed under BSD-3-Clause.": "names-BSD-3-Clause",
        "Released under MIT.": "names-MIT",
        "Subject\nto the MPL 2.0.": "names-MPL-2.0",
        "Identifier: ISC": "names-ISC",
        "Placed in the public\n * domain.": "public-domain",
        'The software is provided "as is".': "as-is",
        'Distributed on an "AS IS" basis.': "as-is",
        "You may obtain a copy of the terms.": "where-to-find",
        "No name may be used to endorse or promote products derived from this software without it.": "bsd-endorsement",
        "In no event shall we be liable.": "no-liability",
    }
    docs_df = documents(
        spark, [*short_notices, *(text for text in EXPECTED if len(text or "") < 2000)]
    )
    sentence_ids = collect_sorted(scan_licenses(docs_df), "sentence_ids")
    assert sentence_ids[: len(short_notices)] == [
        [sentence_id] for sentence_id in short_notices.values()
    ]
    monkeypatch.setattr("dayfold.llm.licenses.LEGAL_WORDS", ("",))
    assert collect_sorted(scan_licenses(docs_df), "sentence_ids") == sentence_ids


def test_custom_patterns_do_not_require_legal_keywords(spark):
    patterns_and_rules = [SentencePattern("ask", "ask us first")], [
        LicenseRule("Own", "proprietary", "ask")
    ]
    assert collect_sorted(
        scan_licenses(documents(spark, ["Ask us first."]), *patterns_and_rules),
        "licenses",
    ) == [["Own"]]


def test_detects_all_corpus_licenses_without_false_positives(spark, data_root):
    license_by_phrase = {
        "Apache": "Apache-2.0",
        "MIT Lic": "MIT",
        "GNU Gen": "GPL-3.0-only",
        "BY-NC": "CC-BY-NC-4.0",
    }
    data_dir = str(data_root / "sf0.01")
    for row in (
        run_license_detection(spark, data_dir)
        .join(Extract(spark, data_dir).read("documents"), "doc_id")
        .collect()
    ):
        declared_licenses = {
            license_id
            for phrase, license_id in license_by_phrase.items()
            if phrase in row.text
        }
        fallback_licenses = (
            {"LicenseRef-all-rights-reserved"}
            if "rights reserved" in row.text
            else {""}
        )
        assert set(row.licenses.split(",")) == (declared_licenses or fallback_licenses)
