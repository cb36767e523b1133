"""Licence labels of real phrases, written by hand. The base phrases keep their own labels."""

import pytest

from feedback_digest.llm import license_scan

LABELS = {
    "MIT License": "mit", "The MIT Licence": "mit", "released under the MIT license": "mit", "ISC License": "isc",
    "He studied at MIT in Boston": "", "with artistic license": "", "GPLv3": "gpl-3", "GPL v2": "gpl-2", "GPL-3": "gpl-3",
    "GNU General Public License, version 3": "gpl,gpl-3", "GNU GPL": "gpl", "LGPLv2.1": "lgpl-2.1",
    "GNU Lesser General Public License v2.1": "gpl,lgpl-2.1", "GNU Affero General Public Licence version 3": "agpl-3",
    "AGPL": "agpl", "Apache License, Version 2.0": "apache-2.0", "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Apache": "apache", "BSD 3-Clause": "bsd-3-clause", "New BSD License": "bsd", "Mozilla Public License 2.0": "mpl-2.0",
    "Eclipse Public License v1.0": "epl-1.0", "CC BY 4.0": "cc-by,cc-by-4.0", "CC BY-SA 3.0": "cc-by,cc-by-sa-3.0",
    "CC0 1.0": "cc0-1.0", "No rights reserved": "public-domain", "All rights reserved.": "reserved", "Some rights reserved": "reserved",
    "placed in the public domain": "public-domain", "SPDX-License-Identifier: MIT": "mit", "Unlicense": "unlicense",
    "Boost Software License 1.0": "boost-1.0", "SIL Open Font License 1.1": "ofl-1.1", "WTFPL": "wtfpl",
    "proprietary and confidential": "proprietary", "unauthorised copying": "proprietary", "the general public": "", "": "",
    "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
}


@pytest.fixture(scope="module")
def found(spark):
    docs = spark.createDataFrame(list(enumerate(LABELS)), "doc_id long, text string")
    return {r.doc_id: r.labels for r in license_scan.scan(docs).collect()}


def test_labels_of_real_phrases(found):
    assert {text: found[k] for k, text in enumerate(LABELS)} == LABELS
