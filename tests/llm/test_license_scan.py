import re
import time

from tallyline.llm.corpus import read_corpus
from tallyline.llm.license_scan import query_license_scan, scan_licenses
from tests.helpers import get_query_plan, collect_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_documents_df,
    with_conflicting_columns,
)
from tests.llm.plain_licenses import scanned

# Synthetic license headers built from excerpts of the published license texts.
MIT_PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal in the Software
without restriction, subject to the following conditions:"""
MIT_NOTICE = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
BSD = """ * Copyright (c) 2001 Example Authors
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
ENDORSEMENT = """ * 3. Neither the name of the copyright holder nor the names of its contributors may be used
 *    to endorse or promote products derived from this software without specific prior written permission."""
GPL = """# This program is free software: you can redistribute it and/or modify it under the terms of
# the GNU Lesser General Public License as published by the Free Software Foundation, either
# version 2.1 of the License, or (at your option) any later version."""
GNU_OPENING = """Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc.
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed."""
GPL_TEXT = f"""GNU GENERAL PUBLIC LICENSE\n{GNU_OPENING}
You have permission to combine any covered work with a work licensed under version 3 of the GNU Affero
General Public License. You can redistribute it under the terms of the GNU General Public License."""
LGPL_TEXT = f"GNU LESSER GENERAL PUBLIC LICENSE\n{GNU_OPENING}\nThe copy may be distributed under the GNU GPL."
MPL_TEXT = """MOZILLA PUBLIC LICENSE\nVersion 1.1\n\n1. Definitions.\n\n1.8. "License" means this document.

1.8.1. "Licensable" means having the right to grant, to the maximum extent possible. All Rights Reserved."""
ALL_RIGHTS_RESERVED_RESULT = (["LicenseRef-All-Rights-Reserved"], "proprietary")

LICENSE_CASES = {
    f"{MIT_PERMISSION}\n\n{MIT_NOTICE}\n\n{AS_IS}": (["MIT"], "permissive"),
    f"{MIT_PERMISSION} {AS_IS}": (["MIT-0"], "permissive"),
    f"{MIT_NOTICE} {MIT_PERMISSION}": ([], "unknown"),
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD + ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    GPL: (["LGPL-2.1-or-later"], "copyleft"),
    "// SPDX-License-Identifier: GPL-2.0+\nint mit = 1;": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "Dual LICENCED under\nthe MIT licence or Apache v2.0.": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Released under the MIT License. Photos are licensed under Creative Commons "
    "Attribution-NonCommercial-ShareAlike 4.0.": (
        ["CC-BY-NC-SA-4.0", "MIT"],
        "non-commercial",
    ),
    "© 2020 Example. All rights reserved.": (
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    "Released under the MIT License. All rights reserved.": (["MIT"], "permissive"),
    "# This text is in the public\n# domain.": (
        ["LicenseRef-Public-Domain"],
        "public-domain",
    ),
    "This is not licensed under the GPL.": ([], "unknown"),
    "People argue about the MIT License.": ([], "unknown"),
    "Copyright 2019, published by the MIT Press, all rights reserved.": ALL_RIGHTS_RESERVED_RESULT,
    "This file is not available under the MIT License.": ([], "unknown"),
    "This work isn't licensed under the MIT License.": ([], "unknown"),
    "This code may not be used under the terms of the MIT License.": ([], "unknown"),
    "No part of this book is released under CC BY 4.0, and it is not in the public domain.": (
        [],
        "unknown",
    ),
    "It is not licensed under the MIT License; all rights reserved.": ALL_RIGHTS_RESERVED_RESULT,
    "It is no longer released under the MIT License but is licensed under the GPLv3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "You may not use it except under the terms of the ISC license.": (
        ["ISC"],
        "permissive",
    ),
    "License: Nutzung nur mit Genehmigung": ([], "unknown"),
    "License: mit Genehmigung des Verlags": ([], "unknown"),
    "License: MIT": (["MIT"], "permissive"),
    "The fee for the licence is covered by the MIT Libraries.": ([], "unknown"),
    "Licensed under the MIT License, not the GPL.": (["MIT"], "permissive"),
    "Use of this source code is governed by a BSD-style license.": (
        ["LicenseRef-BSD"],
        "permissive",
    ),
    "SPDX-License-Identifier: 0BSD": (["0BSD"], "permissive"),
    "SPDX-License-Identifier: BSL-1.0": (["BSL-1.0"], "permissive"),
    "<!-- SPDX-License-Identifier: MIT-0 -->": (["MIT-0"], "permissive"),
    "/* SPDX-License-Identifier: (gpl-2.0 WITH Linux-syscall-note) OR mit */": (
        ["GPL-2.0-only", "MIT"],
        "copyleft",
    ),
    "# SPDX-License-Identifier: MIT AND BUSL-1.1": (["BUSL-1.1", "MIT"], "unknown"),
    "# SPDX-License-Identifier: LicenseRef-MIT-Internal": (
        ["LicenseRef-MIT-Internal"],
        "unknown",
    ),
    GPL_TEXT: (["GPL-3.0-only"], "copyleft"),
    f"{GPL_TEXT}\n\nThe logo is licensed under CC BY-NC 4.0.": (
        ["CC-BY-NC-4.0", "GPL-3.0-only"],
        "non-commercial",
    ),
    LGPL_TEXT: (["LGPL-3.0-only"], "copyleft"),
    MPL_TEXT: (["MPL-1.1"], "copyleft"),
    "Contents\n\nMIT License\n\nApache License 2.0": ([], "unknown"),
    "Er kam mit dem Zug.": ([], "none"),
    f"{LONG_TEXT}\nLicensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
}


def test_detects_licenses_by_sentence_content_and_order(spark):
    for row in scan_licenses(documents(spark, list(LICENSE_CASES))).collect():
        assert (row.licenses, row.license_category) == LICENSE_CASES[
            row.text
        ], row.text[-200:]
        assert (row.license_sentences, row.licenses) == scanned(row.text), row.text[
            -200:
        ]


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = {
        doc_id: scanned(text)
        for doc_id, text in collect_by_id(
            read_corpus(spark, sample_dir), "text"
        ).items()
    }
    result = collect_by_id(
        query_license_scan(spark, sample_dir), "license_sentences", "licenses"
    )
    assert result == {
        doc_id: (" ".join(sentences), ",".join(licenses))
        for doc_id, (sentences, licenses) in expected.items()
    }


def test_scans_megabyte_of_license_phrases_within_time_limit(spark):
    phrases = "is provided by licensed under the the above copyright notice and this permission notice not but "
    texts = [
        phrases * 11_000 + "released under the MIT License",
        "All rights reserved. " * 20_000 + "License: MIT",
    ]
    result = scan_licenses(documents(spark, texts))
    start_time = time.monotonic()
    assert collect_rows(result, "licenses") == [(["MIT"],)] * 2
    assert time.monotonic() - start_time < 60


def test_edge_case_rows_have_no_license(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (3, "one")]
    result = scan_licenses(
        with_conflicting_columns(
            make_documents_df(spark, rows), "licenses", "license_sentences"
        )
    )
    assert collect_rows(result, "doc_id", "licenses", "license_category") == [
        (doc_id, [], "none") for doc_id, _ in rows
    ]


def test_query_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    result = query_license_scan(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_query_plan(result))
    assert {("MIT",), ("Apache-2.0",), ("",)} <= set(collect_rows(result, "licenses"))


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
