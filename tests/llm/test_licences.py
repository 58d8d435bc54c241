"""Tests for licence detection. The copyright holders and the in-house licence are fictional."""

import random
import textwrap
from importlib.resources import files

from tallyhouse.llm.licence_texts import ALL_RIGHTS_RESERVED, iter_known_texts
from tallyhouse.llm.licences import (
    load_builtin_licences,
    read_licence_folder,
    scan_licences,
)
from tests.llm.support import make_documents_df, random_text, with_conflicting_columns
from tests.support import collect_sorted_rows


def text_of(wanted: str) -> str:
    return next(text for licence, text in iter_known_texts() if licence == wanted)


def test_matching_ignores_formatting_but_requires_exact_wording(spark):
    mit, bsd, apache = map(text_of, ("MIT", "BSD-3-Clause", "Apache-2.0"))
    long_text = random_text(random.Random(1), 5_000)
    reformatted_mit = textwrap.fill(
        mit.upper().replace("SUBLICENSE", "SUB-LICENCE"), 12
    )
    cases = [
        (
            f"MIT Licence\n\nCopyright (c) 2021 A. Person\n{mit}",
            True,
            ["MIT"],
            "permissive",
        ),
        (reformatted_mit, True, ["MIT"], "permissive"),
        (
            f"© 1999 Example Ltd. All rights reserved.\r\n{bsd}".replace(
                "holder nor", "owner nor"
            )
            .replace("1.", "*")
            .replace("2.", "*"),
            True,
            ["BSD-3-Clause"],
            "permissive",
        ),
        (mit.replace("without restriction", "with restriction"), False, [], None),
        (
            f"{textwrap.indent(apache, '# ', bool)}\nimport os",
            False,
            ["Apache-2.0"],
            "permissive",
        ),
        (f"{long_text}\nreleased under the mit licence", False, ["MIT"], "permissive"),
        ("Text.\nNot released under the MIT License.", False, [], None),
        (
            "Text.\nCopyright 2020 Somebody. All rights reserved.",
            False,
            [ALL_RIGHTS_RESERVED],
            "reserved",
        ),
        (
            "// SPDX-License-Identifier: GPL-3.0-only\nLicensed under CC BY-NC 4.0.",
            False,
            ["CC-BY-NC-4.0", "GPL-3.0-only"],
            "non-commercial",
        ),
    ]
    documents_df = make_documents_df(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    )

    scanned_df = scan_licences(documents_df, load_builtin_licences(spark))

    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    assert collect_sorted_rows(scanned_df.drop("digest")) == expected


def test_detects_full_text_of_long_licences(spark):
    categories = dict.fromkeys(
        ("Apache-2.0", "Unlicense", "Zlib"), "permissive"
    ) | dict.fromkeys(
        ("EPL-1.0", "EPL-2.0", "GPL-2.0-only", "GPL-3.0-only", "MPL-2.0"), "copyleft"
    )
    licence_dir = files("tallyhouse.llm") / "texts"
    texts = {
        name: (licence_dir / f"{name}.txt").read_text(encoding="utf-8")
        for name in categories
    }
    apache = texts["Apache-2.0"]
    variants = [
        *texts.items(),
        (
            "Apache-2.0",
            apache.replace("[yyyy] [name of copyright owner]", "2021 A. Person"),
        ),
        ("Apache-2.0", apache.partition("APPENDIX")[0].upper()),
        ("Unlicense", texts["Unlicense"].partition("For more information")[0]),
        ("Zlib", texts["Zlib"].replace("zlib License", "Copyright (c) 2021 A. Person")),
    ]
    # This licence text is deliberately corrupted for the test.
    corrupted_text = texts["EPL-2.0"].replace("royalty-free", "royalty-bearing")
    documents_df = make_documents_df(
        spark, enumerate([corrupted_text, *(text for _, text in variants)])
    )

    scanned_df = scan_licences(documents_df, load_builtin_licences(spark))

    expected = [
        (doc_id, True, [name], categories[name])
        for doc_id, (name, _) in enumerate(variants, start=1)
    ]
    assert collect_sorted_rows(scanned_df.drop("digest")) == [
        (0, False, [], None),
        *expected,
    ]


def test_handles_edge_case_documents_with_custom_licence_folder(spark, tmp_path):
    for name, text in (
        ("House-1.0", "Use it freely."),
        ("Twin", "USE IT FREELY"),
        ("Blank", "--"),
    ):
        (tmp_path / f"{name}.txt").write_text(text)
    known_licences = read_licence_folder(spark, str(tmp_path))
    rows = [
        (1, None),
        (2, ""),
        (3, "use it, freely"),
        (3, "use it, freely"),
        (None, "x"),
    ]

    scanned_df = scan_licences(
        with_conflicting_columns(make_documents_df(spark, rows), "digest licence unit"),
        known_licences,
    )

    assert collect_sorted_rows(scanned_df, "doc_id", "licences", "terms") == [
        (1, [], None),
        (2, [], None),
        (3, ["House-1.0", "Twin"], "other"),
        (None, [], None),
    ]
    assert scan_licences(make_documents_df(spark, []), known_licences).isEmpty()
