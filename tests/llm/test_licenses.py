"""Licence notices in wordings that the classifier has learned and in others."""

import re

from ledgerline.llm import licenses

GNU = ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {} Public\n"
       "License as published by the Free Software Foundation; either\nversion {} of the License, or (at your option) any "
       "later version.")
# Made up for the test, in wordings of which most are not among the learned phrases.
NOTICES = [
    ("Licensed under the MIT License.", ["MIT"]), ("Distributed under the MIT license.", ["MIT"]),
    ("// SPDX-License-Identifier: MIT", ["MIT"]), ("This package is covered by the terms of the MIT License", ["MIT"]),
    ("You may use it under the Apache License, Version 2.0", ["Apache-2.0"]),
    ("# SPDX-License-Identifier: GPL-2.0-only", ["GPL-2.0"]),
    (GNU.format("General", "2"), ["GPL-2.0"]), (GNU.format("General", "3"), ["GPL-3.0"]),
    (GNU.format("Lesser General", "2.1"), ["LGPL-2.1"]), (GNU.format("Lesser General", "3"), ["LGPL-3.0"]),
    (GNU.format("Affero General", "3"), ["AGPL-3.0"]),
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
    ("Content is licensed under CC BY-SA 4.0.", ["CC-BY-SA"]), ("Licensed under CC BY 4.0.", ["CC-BY"]),
    ("Photos are made available under a Creative Commons Attribution-NonCommercial 4.0 International License",
     ["CC-BY-NC"]),
    ("Licensed under CC BY-NC-ND 4.0.", ["CC-BY-NC-ND"]),
    ("The licence of the pub was granted in public.", []), ("The MIT License is a popular choice.", []),
    ("", []), (None, []), ("x" * 100_000, []),
]


def test_families_are_told_apart(spark):
    prose = [" ".join(f"w{(i * 7 + j * j) % 400}" for j in range(30)) for i in range(80)]
    rows = [(i, t and f"{prose[i]}\n\n{t}\n\n{prose[-i - 1]}", "x") for i, (t, _) in enumerate(NOTICES)]
    rows += [(1000 + i, p, "x") for i, p in enumerate(prose)] + [(None, "Licensed under the MIT License.", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, family string")
    model = licenses.train_license_model(docs)
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(docs, model).collect()}
    assert len(found) == len(rows)
    assert {t: found[i] for i, (t, _) in enumerate(NOTICES)} == dict(NOTICES)
    assert not any(found[1000 + i] for i in range(len(prose))) and found[None] == []
    assert licenses.find_licenses(docs.limit(0), model).count() == 0


def test_every_ordinary_paragraph_is_learned_from(spark):
    # Made up for the test: four pieces of notices that say nothing of a licence, among thousands of other lines.
    pieces = [
        "use in source and binary forms, with or without modification, are permitted provided that the following",
        "to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        "to any person obtaining a copy of this software and associated documentation files, to deal in the Software",
        "This program is free software: you can redistribute it and/or modify it under the terms",
    ]
    lines = [f"w{i} w{i * i}" for i in range(6000)]
    docs = spark.createDataFrame([("\n".join(lines[i::100] + pieces[i:i + 1]),) for i in range(100)], "text string")
    model = licenses.train_license_model(docs)
    scored = model.pipeline.transform(spark.createDataFrame([(p,) for p in pieces], "paragraph string"))
    assert [(licenses.UNKNOWN, *sorted(licenses.NAMES))[int(r.prediction)] for r in scored.collect()] == [
        licenses.UNKNOWN] * len(pieces)


def test_every_name_and_notice_has_a_mark():
    texts = [n for names in licenses.NAMES.values() for n in names] + [text for _, text, _ in licenses.NOTICES]
    assert [t for t in texts if not re.search(licenses._MARKS, t)] == []
