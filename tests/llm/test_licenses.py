"""Licence scanning tests. Projects, copyright holders and sentences are synthetic and not in the training notices."""

import re

import pytest

from tests.llm.corpus import generate_text
from tests.support import executed_plan
from wardflow.llm.license_notices import standard_notices
from wardflow.llm.licenses import scan_licenses, train_license_model
from wardflow.session import checkpointed

NOTICES = {
    "Gadget is released under the MIT licence, so enjoy it": "MIT",
    "Copyright 2021 Example Ltd. All rights reserved. Licensed under the Apache License, Version 2.0.": "Apache",
    "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided "
    "that the following\r\n# conditions are met:": "BSD",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
    "Our tool is distributed under the terms of the GNU General Public License.": "GPL",
    "This library is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is released under the GNU Affero General Public License.": "AGPL",
    "Photo by Ana Test, licensed under CC BY 4.0": "CC-BY",
    "Photo by Ana Test, licensed under CC BY-SA 4.0": "CC-BY-SA",
    "Photo by Ana Test, licensed under CC BY-NC-SA 4.0": "CC-BY-NC",
    "© 2020 EXAMPLE LTD. ALL RIGHTS RESERVED": "proprietary",
}
NON_LICENSE_TEXTS = [
    "Her licence to practise was revoked under the new rules.",
    "MIT released a study on the rights of all workers.",
    "We compared the Apache web server with version 2.0 of ours.",
    "Licensed under the Example Community License.",
    None,
    "",
    "\n\n",
]


@pytest.mark.parametrize("n_prose", [0, 300])
def test_detects_reworded_notices_at_any_position_and_ignores_incidental_mentions(
    documents, draw, n_prose
):
    corpus = [generate_text(draw, 40) for _ in range(n_prose)] + [
        "Released under the MIT License."
    ] * n_prose
    model = train_license_model(documents(corpus))
    standard_cases = {
        notice: family
        for family, notices in standard_notices().items()
        for notice in notices
    }
    expected = {
        **NOTICES,
        **dict.fromkeys(NON_LICENSE_TEXTS, "unknown"),
        **standard_cases,
    }
    dual_license_text = f"Licensed under the MIT License.\nKa {generate_text(draw, 100_000)}\nLicensed under the Apache License 2.0."

    *rows, dual_license_row = scan_licenses(
        documents([*expected, dual_license_text]), model
    ).collect()
    assert {text: row.license for text, row in zip(expected, rows)} == expected
    assert dual_license_row.licenses == ["Apache", "MIT"]
    assert [
        (f.paragraph, f.family, f.similarity) for f in dual_license_row.findings
    ] == [(0, "MIT", 1), (2, "Apache", 1)]


def test_prediction_without_template_match_is_reported_as_unconfirmed(documents):
    docs = checkpointed(
        documents(["Is the GNU Affero General Public Licence a good idea?"] * 2)
    )
    scanned_df = scan_licenses(docs, train_license_model(documents([])))
    findings = [
        (row.license, [(f.family, f.confirmed) for f in row.findings])
        for row in scanned_df.collect()
    ]
    assert findings == [("unknown", [("AGPL", False)])] * 2
    assert not re.search("Python|Arrow|Exchange", executed_plan(scanned_df))
