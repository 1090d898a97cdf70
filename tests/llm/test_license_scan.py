from flowsift.llm import queries
from flowsift.llm.license_rules import COMMON_LICENSES
from flowsift.llm.license_scan import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    column,
    documents,
    generate_text,
    read_sample_texts,
)
from tests.support import physical_plan

# Synthetic notices with fictional copyright holders, using each license's standard wording.
BSD = """/* Copyright 2001 Example Works. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
NON_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software."
LICENSES_BY_NOTICE = {
    "Released under the MIT License.": ["MIT"],
    "RELEASED!! UNDER | the\nMIT": [],
    "a | b | c\nDISTRIBUTED  under the\n# MIT licence\nd | e": ["MIT"],
    'Licensed under the Apache License, Version 2.0 (the "License").': ["Apache-2.0"],
    "// SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
    "SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
    "Available under the 2-clause BSD license.": ["BSD-2-Clause"],
    "SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1-or-later"],
    "License: GPLv3": ["GPL-3.0-only"],
    "Published under the GNU Affero General Public License v3.0": ["AGPL-3.0-only"],
    "Released under the GPL. Version 2 of the tool is faster.": ["GPL"],
    "You can redistribute it and/or modify it under the terms of the GNU General Public\n"
    "License as published by the Free Software Foundation; either version 2 of the License,\n"
    "or (at your option) any later version.": ["GPL-2.0-or-later"],
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike": [
        "CC-BY-NC-SA"
    ],
    "See creativecommons.org/licenses/by-sa/3.0/": ["CC-BY-SA-3.0"],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    BSD: ["BSD-2-Clause", "All-Rights-Reserved"],
    BSD + NON_ENDORSEMENT_CLAUSE: ["BSD-3-Clause", "All-Rights-Reserved"],
    f"{NON_ENDORSEMENT_CLAUSE}\n{BSD}": ["BSD-2-Clause", "All-Rights-Reserved"],
    "This is not licensed under the MIT License.": [],
    "She studied at MIT and was released under mitigating circumstances.": [],
}


def test_identifies_licenses_from_notices(spark):
    docs = documents(spark, LICENSES_BY_NOTICE)
    assert (
        dict(zip(LICENSES_BY_NOTICE, column(scan_licenses(docs), "licenses")))
        == LICENSES_BY_NOTICE
    )
    rules_without_cues = COMMON_LICENSES._replace(cues=("",))
    assert collect_by_doc_id(
        scan_licenses(docs, rules_without_cues)
    ) == collect_by_doc_id(scan_licenses(docs))


def test_most_restrictive_license_grant_determines_category(spark):
    texts = [
        "Released under the MIT License. Licensed under CC BY-NC 4.0. Released under MIT.",
        BSD,
        "All rights reserved.",
        "Use of this text needs a licence from us. It rains.",
    ]
    result = collect_by_doc_id(scan_licenses(documents(spark, texts)))
    categories = [result[doc_id]["category"] for doc_id in range(4)]
    assert categories == ["non-commercial", "permissive", "proprietary", "unknown"]
    assert (
        result[0]["licenses"]
        == [result[0]["license"], "MIT"]
        == ["CC-BY-NC-4.0", "MIT"]
    )
    assert (result[3]["license"], result[3]["unknown_sentences"]) == (None, 1)


def test_handles_edge_case_and_long_texts(spark):
    long_texts = [
        f"{generate_text(1, 100_000)}{terminator} All rights reserved."
        for terminator in (".", "")
    ]
    categories = column(
        scan_licenses(documents(spark, [*EDGE_CASE_TEXTS, *long_texts])), "category"
    )
    assert categories == ["none"] * len(EDGE_CASE_TEXTS) + ["proprietary"] * 2


def test_query_detects_licenses_without_shuffle_or_python_udfs(spark, data_dir):
    notices = {
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0-only": "licensed under the GNU General Public License, version 3.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "MIT": "Released under the MIT License.",
        "All-Rights-Reserved": "All rights reserved.",
    }
    result = queries.document_licenses(spark, data_dir)
    expected = [
        [name for name in notices if notices[name] in text]
        for text in read_sample_texts(data_dir)
    ]
    assert column(result, "licenses") == expected and any(expected)
    assert not [
        operator
        for operator in ("Exchange", "Python", "Arrow")
        if operator in physical_plan(result)
    ]


def test_rules_reference_exactly_the_defined_sentences():
    referenced = {
        name for rule in COMMON_LICENSES.rules for name in rule.sentences.split()
    }
    assert referenced == set(COMMON_LICENSES.sentences)
