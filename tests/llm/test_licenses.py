from __future__ import annotations

import pytest

from rillmark.llm.licenses import scan_licenses
from rillmark.llm.queries import document_licenses
from rillmark.llm.tables import read_table
from rillmark.plans.inspection import summarize_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side

# Excerpts from public licenses. Copyright holders are fictional test data.
BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:\n"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSE = """ * 3. Neither the name of Acme Inc. nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.\n"""
BSD_AS_IS = ' * THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
COPYRIGHT_NOTICE = "Copyright (c) 2019 Acme. All rights reserved.\n"
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies."""
GPL = """// This program is free software: you can redistribute it and/or modify it under the terms of the
// GNU General Public License as published by the Free Software Foundation, either version 3 of the
// License, or (at your option) any later version. See the GNU General Public License for more details."""
GPL_TEXT = """GNU GENERAL PUBLIC LICENSE
   Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed."""
APACHE_TEXT = """Apache License
   Version 2.0, January 2004
   http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION

   1. Definitions.

      "License" shall mean the terms and conditions for use, reproduction,
      and distribution as defined by Sections 1 through 9 of this document."""
ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications."""
BOOST = """Permission is hereby granted, free of charge, to any person or organization
obtaining a copy of the software, all subject to the following:

The copyright notices in the Software and this entire statement must be included in all copies."""
GFDL = """Permission is granted to copy, distribute and/or modify this document under the terms of the
GNU Free Documentation License, Version 1.3 or any later version."""

CASES = {
    COPYRIGHT_NOTICE
    + BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_ENDORSE
    + BSD_AS_IS: (["BSD-3-Clause"], "permissive"),
    BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_AS_IS: (["BSD-2-Clause"], "permissive"),
    BSD_BINARY + BSD_SOURCE + BSD_GRANT + BSD_AS_IS: ([], "unknown"),
    MIT: (["MIT"], "permissive"),
    GPL: (["GPL-3.0-or-later"], "copyleft"),
    f"{MIT}\n{GPL}\n{MIT}": (["MIT", "GPL-3.0-or-later"], "copyleft"),
    COPYRIGHT_NOTICE: (["LicenseRef-All-Rights-Reserved"], "proprietary"),
    "no stop here\nLICENCED under the Apache  Licence, Version 2.0": (
        ["Apache-2.0"],
        "permissive",
    ),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "SPDX-License-Identifier: LGPL-2.1-or-later": (
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    "SPDX-License-Identifier: BSD-3-Clause": (["BSD-3-Clause"], "permissive"),
    "Released under GPLv2.": (["GPL-2.0-only"], "copyleft"),
    "Available under a Creative Commons Attribution-ShareAlike 3.0 licence": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Licensed under CC BY-NC-ND 4.0. Licensed under CC BY 2.5": (
        ["CC-BY-NC-ND-4.0", "CC-BY-2.5"],
        "non_commercial",
    ),
    "Published under CC0 1.0.": (["CC0-1.0"], "public_domain"),
    "This is not released under the MIT License.": ([], "unknown"),
    "A forged <NAMED:MIT> [MIT] license.": ([], "unknown"),
    "They studied at MIT and ran Apache 2.": ([], "none"),
    GPL_TEXT: (["GPL-3.0-only"], "copyleft"),
    APACHE_TEXT: (["Apache-2.0"], "permissive"),
    "An essay on the GNU General Public License, Version 2, June 1991.": (
        [],
        "unknown",
    ),
    ZLIB: (["Zlib"], "permissive"),
    BOOST: (["BSL-1.0"], "permissive"),
    GFDL: (["GFDL-1.3-or-later"], "copyleft"),
    "Distributed under the Boost Software License, Version 1.0.": (
        ["BSL-1.0"],
        "permissive",
    ),
    "Licensed under the BSL 1.1": ([], "unknown"),
    "Licensed under the EUPL-1.2": (["EUPL-1.2"], "copyleft"),
    "SPDX-License-Identifier: GPL-2.0+": (["GPL-2.0-or-later"], "copyleft"),
}
MULTI_LICENSE_CASES = {
    "SPDX-License-Identifier: MIT AND GPL-3.0-only": (
        ["MIT", "GPL-3.0-only"],
        "copyleft",
    ),
    "SPDX-License-Identifier: (Unlicense OR Zlib) AND MPL-2.0": (
        ["Unlicense", "Zlib", "MPL-2.0"],
        "weak_copyleft",
    ),
    "SPDX-License-Identifier: GPL-2.0-or-later OR BSD-2-Clause": (
        ["GPL-2.0-or-later", "BSD-2-Clause"],
        "copyleft",
    ),
    "Licensed under either of Apache License, Version 2.0 or MIT license.": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "Released under the GPL or under the Artistic License 2.0.": (
        ["GPL-1.0-or-later", "Artistic-2.0"],
        "copyleft",
    ),
    "This is not released under the MIT or Apache 2.0 licence.": ([], "unknown"),
    "They studied under a licensed tutor and MIT paid.": ([], "unknown"),
}


def test_detects_licenses_from_sentence_sequences(spark):
    rows = scan_licenses(documents(spark, list(CASES))).collect()
    assert {row.text: (row.licenses, row.category) for row in rows} == CASES
    assert [row.sentence_ids for row in rows if row.text == GPL] == [
        ["GNU_LATER:GPL:3.0", "GNU_SEE"]
    ]


def test_detects_all_licenses_in_multi_license_notices(spark):
    rows = scan_licenses(documents(spark, list(MULTI_LICENSE_CASES))).collect()
    assert {
        row.text: (row.licenses, row.category) for row in rows
    } == MULTI_LICENSE_CASES


def test_sample_document_licenses_match_notices(spark, sample_tables):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    docs = read_table(spark, sample_tables, "documents")
    expected = [
        [name for notice, name in notices.items() if notice in row.text]
        for row in collect_sorted_by_id(docs)
    ]
    assert (
        any(expected)
        and [
            row.licenses
            for row in collect_sorted_by_id(document_licenses(spark, sample_tables))
        ]
        == expected
    )
    plan = summarize_plan(scan_licenses(docs))
    assert (plan.shuffles, plan.python_steps) == (0, 0)


def test_handles_edge_case_rows_and_empty_input(spark):
    trailing_notice_text = EDGE_CASE_TEXTS[-1] + " released under the MIT License"
    docs = with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_TEXTS, trailing_notice_text, trailing_notice_text],
            [*range(10), None, None],
        )
    )
    actual = [
        (row.licenses, row.category, row._found)
        for row in collect_sorted_by_id(scan_licenses(docs))
    ]
    assert actual == [([], "none", "own")] * 10 + [(["MIT"], "permissive", "own")] * 2
    assert scan_licenses(documents(spark, [])).collect() == []
