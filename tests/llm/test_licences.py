"""Test licence sentence matching and rules. The notices and copyright holders are fictitious."""

from rotorlake.llm.licences import licence_scan, scan_licences
from tests.llm.support import documents, random_text, read_dataset_rows
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_records,
    get_dataset_dir,
)

BSD_HEAD = """/* Copyright (c) 2019 Example Works. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY = " * 2. Redistributions in binary form must reproduce the above notice.\n"
BSD_NAMES = (
    " * 3. No name may be used to endorse or promote\n * products derived from this.\n"
)
MIT = """# Permission is hereby granted, free of charge, to any person
# obtaining a copy of this software, to deal in it, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies.
"""
GPL = """You can redistribute it and/or modify it under the terms of the GNU {}General
Public License as published by the Free Software Foundation; either version {} of the
License, or (at your option) any later version."""
SPDX = "// SPDX-License-Identifier:"

CASES = [
    (BSD_HEAD + BSD_SOURCE + BSD_BINARY, ["BSD-2-Clause"], "permissive"),
    (BSD_HEAD + BSD_SOURCE + BSD_BINARY + BSD_NAMES, ["BSD-3-Clause"], "permissive"),
    (
        BSD_HEAD + BSD_BINARY + BSD_SOURCE,
        ["All-Rights-Reserved", "Unrecognised"],
        "proprietary",
    ),
    (MIT, ["MIT"], "permissive"),
    (GPL.format("", 2), ["GPL-2.0-or-later"], "copyleft"),
    (GPL.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "weak_copyleft"),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (f"{SPDX} GPL-3.0+\n{SPDX} ISC", ["GPL-3.0-or-later", "ISC"], "copyleft"),
    ("LICENCED UNDER THE APACHE LICENCE, VERSION 2.0", ["Apache-2.0"], "permissive"),
    (
        "Licensed under CC BY 4.0. Licensed under CC BY 4.0.",
        ["CC-BY-4.0"],
        "permissive",
    ),
    (
        "Released under MIT. Licensed under CC BY-NC-SA.",
        ["CC-BY-NC-SA", "MIT"],
        "non_commercial",
    ),
    ("Licensed under the Example Terms.", ["Unrecognised"], "unrecognised"),
    ("This work is not licensed under the MIT License.", [], "none"),
    (
        "They studied at MIT, under a tree, and read about the GPL and driving licences.",
        [],
        "none",
    ),
    (
        f"{random_text(1, 60_000)}\nAll rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("", [], "none"),
    (None, [], "none"),
]


def test_classifies_notices_and_edge_cases(spark):
    rows = [(doc_id, case[0]) for doc_id, case in enumerate(CASES)] + [(None, MIT)] * 2
    result_df = scan_licences(documents(spark, rows))
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(CASES)]
    assert_same_rows(
        result_df.drop("sentences"), expected + [(None, ["MIT"], "permissive")] * 2
    )
    assert collect_records(result_df.filter("doc_id = 3"))[0]["sentences"] == [
        "mit_grant",
        "mit_notice",
    ]
    assert scan_licences(documents(spark, [])).count() == 0


def test_sample_dataset_matches_known_notices_without_shuffle(spark):
    notices = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0-only": "licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
    }
    data_dir = get_dataset_dir("sf0.01")
    expected = [
        (doc_id, ",".join(name for name, notice in notices.items() if notice in text))
        for doc_id, text in read_dataset_rows(data_dir, "documents", "doc_id", "text")
    ]
    result_df = licence_scan(spark, data_dir)
    assert_same_rows(result_df.select("doc_id", "licences"), expected)
    assert "Exchange" not in get_physical_plan(result_df)
