import pytest

from cofollow.llm.licenses import recognise, scan_licenses
from tests.llm.rows import collect_by_id, make_documents_df, generate_text

BSD = [
    "Copyright (c) 2020 Example Ltd. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that "
    "the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above\ncopyright notice.",
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".',
]
GPL = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""
MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it.
The above copyright notice and this permission notice shall be included in all copies."""
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is granted"
PSF = """This LICENSE AGREEMENT is between the Python Software Foundation and the Licensee. PSF hereby grants Licensee
a nonexclusive, royalty-free, world-wide license, provided that "Copyright (c) 2001 PSF; All Rights Reserved" stays."""
OLD_MPL = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may
not use this file except in compliance with the License. See the License for details. All Rights Reserved."""
GPL_TITLE = """GNU GENERAL PUBLIC LICENSE Version 2, June 1991

Everyone is permitted to copy and distribute verbatim copies of this license document."""
GFDL = """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
Documentation License, Version 1.3 or any later version."""
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


@pytest.mark.parametrize(
    ("text", "licenses", "category"),
    [
        ("Released under the MIT License.", ["MIT"], "permissive"),
        (
            "LICENCED!! UNDER!! THE!! APACHE!! LICENCE,!! VERSION 2.0.!!",
            ["Apache-2.0"],
            "permissive",
        ),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0-only"],
            "copyleft",
        ),
        ("Distributed under LGPLv2.1+", ["LGPL-2.1-or-later"], "weak-copyleft"),
        (
            "// SPDX-License-Identifier: AGPL-3.0-or-later",
            ["AGPL-3.0-or-later"],
            "copyleft",
        ),
        ("// SPDX-License-Identifier: MIT\nint main();", ["MIT"], "permissive"),
        ("Released under the GPL.", ["GPL"], "copyleft"),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
        (
            "Available under a Creative Commons Attribution-ShareAlike License",
            ["CC-BY-SA"],
            "copyleft",
        ),
        (MPL, ["MPL-2.0"], "weak-copyleft"),
        ("© 2021 Example. All rights reserved.", [ALL_RIGHTS_RESERVED], "proprietary"),
        (
            f"{BSD[0]} {BSD[0]} No copying without permission. {BSD[5]}",
            [ALL_RIGHTS_RESERVED],
            "proprietary",
        ),
        (
            "Code is released under the MIT License. Pictures: all rights reserved.",
            [ALL_RIGHTS_RESERVED, "MIT"],
            "proprietary",
        ),
        (
            "\n".join([BSD[0], "Copyright 2021 Other Ltd.", *BSD]),
            ["BSD-3-Clause"],
            "permissive",
        ),
        (
            "\n".join([*BSD[:4], "The software must not be sold.", BSD[5]]),
            [],
            "unknown",
        ),
        (
            f"{ISC}, provided that this permission notice appear in all copies. {BSD[5]}",
            ["ISC"],
            "permissive",
        ),
        (f"{ISC}. {BSD[5]}", ["0BSD"], "permissive"),
        (
            f"It combines with other software that is released under the GPL. {PSF}",
            ["PSF-2.0"],
            "permissive",
        ),
        (OLD_MPL, ["MPL-1.1"], "weak-copyleft"),
        (GFDL, ["GFDL-1.3-or-later"], "copyleft"),
        (f"{GPL_TITLE} There is no warranty.\n\n{GPL}", ["GPL-2.0-only"], "copyleft"),
        (GPL, ["GPL-2.0-or-later"], "copyleft"),
        (MIT, ["MIT"], "permissive"),
        (f"{MIT}\n\n{GPL}\n\n{MIT}", ["GPL-2.0-or-later", "MIT"], "copyleft"),
        ("\n".join(BSD), ["BSD-3-Clause"], "permissive"),
        ("\n".join(BSD[:4] + BSD[5:]), ["BSD-2-Clause"], "permissive"),
        ("\n".join(BSD[:0:-1]), [], "unknown"),
        (
            "\n".join([*BSD[1:4], "The software must not be sold.", BSD[5]]),
            [],
            "unknown",
        ),
        ("This is not licensed under the MIT License.", [], "unknown"),
        ("Komm mit! The cat is under the table. Copyright 2020 Example.", [], "none"),
    ],
    ids=lambda value: str(value)[:25],
)
def test_license_rules_match_clauses_in_order(text, licenses, category):
    assert recognise(text)[:2] == (licenses, category)


def test_detects_license_notice_at_end_of_long_text(spark):
    results = collect_by_id(
        scan_licenses(
            make_documents_df(
                spark,
                [
                    generate_text(1, 50_000) + "\nReleased under the MIT License.",
                    None,
                    "",
                ],
            )
        )
    )
    assert [tuple(results[doc_id])[1:] for doc_id in range(3)] == [
        (["MIT"], "permissive", ["MIT"]),
        *[([], "none", [])] * 2,
    ]
