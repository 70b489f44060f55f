"""The notices here are synthetic test data based on standard wording and grant no license."""

import random

from tests.llm.corpus import documents, prose, stored
from tests.support import physical_plan, collect_rows
from waybill.llm.licenses import scan_licenses
from waybill.llm.queries import document_licenses

MIT = """/* Copyright (c) 2020 A. Person
 *
 * Permission is hereby granted, free of charge, to any person
 * obtaining a copy of this software, subject to the following conditions:
 *
 * The above copyright notice and this permission notice shall be
 * included in all copies. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. */"""
BSD_GRANT = "Redistribution and use in source and binary forms, with or without\nmodification, is fine:"
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice."
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright\n   notice."
)
BSD_ENDORSEMENT_CLAUSE = (
    "3. Neither the name of Example Inc. nor others may be used to endorse or promote products "
    "derived from this software without permission."
)
GNU_NOTICE_TEMPLATE = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""

CASES = {
    MIT: ["MIT"],
    MIT.upper(): ["MIT"],
    "\n".join([BSD_GRANT, BSD_SOURCE_CLAUSE, BSD_BINARY_CLAUSE]): ["BSD-2-Clause"],
    "\n".join(
        [BSD_GRANT, BSD_SOURCE_CLAUSE, BSD_BINARY_CLAUSE, BSD_ENDORSEMENT_CLAUSE]
    ): ["BSD-3-Clause"],
    "\n".join([BSD_GRANT, BSD_BINARY_CLAUSE, BSD_SOURCE_CLAUSE]): [],
    "\n".join(
        [BSD_GRANT, BSD_SOURCE_CLAUSE, "The weather was fine.", BSD_BINARY_CLAUSE]
    ): [],
    GNU_NOTICE_TEMPLATE.format("", 3): ["GPL-3.0-or-later"],
    GNU_NOTICE_TEMPLATE.format("Lesser ", 2.1): ["LGPL-2.1-or-later"],
    "Distributed under the GNU Affero General Public Licence v3.": ["AGPL-3.0-only"],
    "Released under GPLv2+": ["GPL-2.0-or-later"],
    "It is available under the GPL.": ["GPL"],
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not': [
        "Apache-2.0"
    ],
    "This is subject to the terms of the Mozilla Public License, v. 2.0. If a copy": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: BSD-3-Clause\nint main;": ["BSD-3-Clause"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License.": [
        "CC-BY-NC-SA-3.0"
    ],
    "Shared under CC0. Licensed under CC BY 4.0. Shared under CC0.": [
        "CC0-1.0",
        "CC-BY-4.0",
    ],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "All rights reserved.": ["All-Rights-Reserved"],
    "All rights reserved. Released under the MIT License.": ["MIT"],
    "This file is not licensed under the MIT License.": [],
    "She studied at MIT and has a driving licence.": [],
}


def test_detects_licenses_from_ordered_clauses(spark):
    actual = collect_rows(scan_licenses(documents(spark, enumerate(CASES))))
    assert {text: licenses for text, (_, licenses, *_) in zip(CASES, actual)} == CASES
    assert [status for _, _, status, _ in actual] == [
        "recognised" if licenses else "unknown" for licenses in CASES.values()
    ]
    assert actual[0][3] == ["COPYRIGHT", "MIT_GRANT", "MIT_NOTICE", "AS_IS"]


def test_handles_edge_case_rows(spark):
    long_text = prose(random.Random(9), 40_000, "abcdefg")
    text_with_notice = f"{long_text} released under the MIT License. {long_text}"
    rows = [
        (None, "Plain words."),
        (1, None),
        (2, ""),
        (3, text_with_notice),
        (3, text_with_notice),
    ]
    assert collect_rows(scan_licenses(documents(spark, rows))) == [
        *((doc_id, [], "none", []) for doc_id in (None, 1, 2)),
        *[(3, ["MIT"], "recognised", ["NAMES_MIT"])] * 2,
    ]
    assert collect_rows(scan_licenses(documents(spark, []))) == []


def test_query_detects_all_license_notices_in_sample(spark, sample_dir):
    license_by_notice = {
        "Released under the MIT License": "MIT",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "licensed under the GNU General Public License, version 3": "GPL-3.0-only",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    result_df = document_licenses(spark, sample_dir)
    assert "Exchange" not in physical_plan(result_df)
    actual = dict(collect_rows(result_df, "doc_id", "licenses"))
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text"):
        assert {
            name for notice, name in license_by_notice.items() if notice in text
        } <= set(actual[doc_id])
        assert (
            "licens" in text.lower() or "reserved" in text.lower() or not actual[doc_id]
        )
    assert {name for names in actual.values() for name in names} >= set(
        license_by_notice.values()
    )
