"""Licence notices are named, other text is left alone."""

from cardlens.llm.license_scan import plain_paragraphs, scan_licenses, train_license_classifier


def test_notices_are_found_and_other_text_is_not(spark, odd_docs, odd_rows, no_docs):
    plain = plain_paragraphs(odd_docs)
    assert len(plain) > 100
    classifier = train_license_classifier(plain)
    text = odd_rows[10][1]
    # Wordings made up for this test; the last ones speak of licences without giving one.
    cases = {
        101: ("Copyright 2020 Example. Licensed under the Apache License, Version 2.0.", ["Apache"]),
        102: (text + "\nReleased under the MIT License.\n" + text, ["MIT"]),
        103: ("Licensed under CC BY-NC 4.0.\n\nThis work is licensed under the GNU General Public License, version 3.", ["CC-BY-NC", "GPL"]),
        104: ("Licensed under CC BY-SA 4.0", ["CC-BY-SA"]),
        105: ("The driver must carry a licence under the general rules of public roads.", []),
        107: ("SPDX-License-Identifier: Apache-2.0", ["Apache"]),
        108: ("MIT License\n\n" + text, ["MIT"]),
        109: ("Permission to use, copy, modify, and/or distribute this software for any purpose is granted.", ["ISC"]),
        110: ("This program is made available under the terms of the Eclipse Public License v. 2.0", ["EPL"]),
        111: ("Licensed under the Winterberg Artistic License.", ["unknown"]),
        112: ("SPDX-License-Identifier: OFL-1.1", ["unknown"]),
        113: ("Guides licensed under the mountain rules may lead groups.", []),
        106: ("A general license to the public under this version", []),
    }
    docs = odd_docs.union(spark.createDataFrame([(i, t, None, None, None, None, None) for i, (t, _) in cases.items()], odd_docs.schema))
    rows = scan_licenses(docs, classifier).collect()
    assert len(rows) == len(odd_rows) + len(cases)
    for r in rows:
        assert r["licenses"] == cases.get(r["doc_id"], ("", []))[1], r
        assert (r["confidence"] is None) == (r["n_notices"] == 0)
    assert scan_licenses(no_docs, classifier).count() == 0
