"""Tests for license detection on notice variants and on the license lines in the sample data."""

import textwrap
from pathlib import Path

from lakemart.llm import licenses, steps
from lakemart.llm.licenses import (
    ALL_RIGHTS_RESERVED,
    known_licenses,
    read_licenses,
    scan_licenses,
)
from lakemart.llm.queries import document_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_text,
    read_sample_rows,
    get_sample_path,
)
from tests.support import get_physical_plan, collect_sorted_rows, settings

LICENSE_TEXTS_DIR = Path(licenses.__file__).with_name("license_texts")
MIT, BSD, MPL = (
    (LICENSE_TEXTS_DIR / f"{name}.txt").read_text()
    for name in ("MIT", "BSD-3-Clause", "MPL-2.0")
)
NO_LICENSE_RESULT = ([], None, False)


def test_matching_ignores_formatting_but_not_wording(spark):
    commented_mit = textwrap.indent(
        textwrap.fill(MIT.upper().replace('"', "”"), 31), " * "
    )
    bsd_variant = BSD.replace("HOLDER", "OWNER").replace("1.", "(a)").replace("2.", "*")
    cases = {
        f"MIT Licence\r\n\r\nCopyright (c) 2020 Nobody\r\n{MIT}": (
            ["MIT"],
            "permissive",
            True,
        ),
        commented_mit.replace("SUBLICENSE", "SUB-LICENCE"): (
            ["MIT"],
            "permissive",
            True,
        ),
        f"© 1999 Nobody. All rights reserved.\n{bsd_variant}": (
            ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
            "permissive",
            True,
        ),
        f"{generate_text(0, 9)}\n\n{MPL}\n{generate_text(1, 9)}": (
            ["MPL-2.0"],
            "copyleft",
            False,
        ),
        "// SPDX-License-Identifier: GPL-2.0-only\nint x;": (
            ["GPL-2.0"],
            "copyleft",
            False,
        ),
        "License: MIT\nLicense: CC BY-NC 4.0": (
            ["CC-BY-NC-4.0", "MIT"],
            "non_commercial",
            False,
        ),
        "Released under the GNU GPL v3.0.": (["GPL-3.0"], "copyleft", True),
        "x\n\n\nAll rights reserved. Released under\nMIT": (
            ["MIT"],
            "permissive",
            False,
        ),
        "x\nAll rights reserved. License: ISC": (["ISC"], "permissive", False),
        "Released under the GNU GPL v4.": NO_LICENSE_RESULT,
        "Not released under the MIT License.": NO_LICENSE_RESULT,
        MIT.replace("without restriction", "for good, not evil"): NO_LICENSE_RESULT,
        "Copyright 2020 Made Up Ltd": NO_LICENSE_RESULT,
        **dict.fromkeys(EDGE_CASE_TEXTS, NO_LICENSE_RESULT),
    }
    result_df = scan_licenses(corpus(spark, list(cases)))
    assert [row[1:] for row in collect_sorted_rows(result_df)] == list(cases.values())


def test_detects_multi_paragraph_license_embedded_in_longer_text(spark):
    def make_source_file(header: str) -> str:
        comment = textwrap.indent(
            f"Part of the widget.\n{header.strip()}", "# ", lambda line: True
        )
        return f"#!/bin/sh\n{comment}\necho größe\n\nexit 0"

    apache = (LICENSE_TEXTS_DIR / "Apache-2.0.txt").read_text()
    cases = {
        make_source_file(MIT): (["MIT"], "permissive", False),
        make_source_file("\n".join(apache.split())): (
            ["Apache-2.0"],
            "permissive",
            False,
        ),
        f"{generate_text(0, 5000)}\n{BSD}{MIT * 200}": (
            ["BSD-3-Clause", "MIT"],
            "permissive",
            False,
        ),
        make_source_file(MIT.replace("and/or sell", "but not let")): NO_LICENSE_RESULT,
        make_source_file(
            MIT.replace("\n\n", "\n\nUse it for good.\n\n", 1)
        ): NO_LICENSE_RESULT,
        make_source_file(f"No {MIT}"): NO_LICENSE_RESULT,
        make_source_file(f"{MIT.strip()} None of this holds."): NO_LICENSE_RESULT,
        f"{generate_text(0, 9)}\n{MIT[:-40]}": NO_LICENSE_RESULT,
    }
    result_df = scan_licenses(corpus(spark, list(cases)))
    assert [row[1:] for row in collect_sorted_rows(result_df)] == list(cases.values())


def test_detects_line_wrapped_notice_among_other_lines(spark):
    notice = (
        "This work is licensed under a Creative Commons\n"
        "Attribution-NonCommercial 4.0 International License."
    )
    non_commercial = (["CC-BY-NC-4.0"], "non_commercial", False)
    cases = {
        f"Photo by X.\n{notice}": non_commercial,
        "\n".join(["Photo by X.", *notice.split(), "Taken in May."]): non_commercial,
        "# Widget\n# License:\n# MIT\nexit 0": (["MIT"], "permissive", False),
        "x\nReleased under\nGNU LGPL version\n2.1\ny": (
            ["LGPL-2.1"],
            "copyleft",
            False,
        ),
        "x\nAll rights reserved. Released under\nISC\ny": (
            ["ISC"],
            "permissive",
            False,
        ),
        "All rights\nreserved.\nPhoto by X.": (
            [ALL_RIGHTS_RESERVED],
            "reserved",
            False,
        ),
        "x\nNot released under the\nMIT License.": NO_LICENSE_RESULT,
        f"Photo by X.\n{notice} None of this holds.": NO_LICENSE_RESULT,
    }
    result_df = scan_licenses(corpus(spark, list(cases)))
    assert [row[1:] for row in collect_sorted_rows(result_df)] == list(cases.values())


def test_scan_avoids_python_udfs_and_broadcasts_known_licenses(spark, monkeypatch):
    plans, original_write = [], steps._write

    def spy(df, path):
        plans.append(get_physical_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(steps, "_write", spy)
    plans.append(
        get_physical_plan(scan_licenses(corpus(spark, [MIT, f"Notes\n{MIT}"])))
    )
    assert not any("Python" in plan or "InArrow" in plan for plan in plans)
    (first_pass_plan,) = (plan for plan in plans if "posexplode" in plan)
    assert (
        "BroadcastHashJoin" in first_pass_plan
        and "hashpartitioning" not in first_pass_plan
    )


def test_results_are_unchanged_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_LICENSES", 0)
    monkeypatch.setattr("lakemart.llm.corpus.MAX_BROADCAST_IDS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted_rows(
            scan_licenses(corpus(spark, [MIT, f"Notes\n{MIT}"]))
        )
    assert actual == [
        (0, ["MIT"], "permissive", True),
        (1, ["MIT"], "permissive", False),
    ]


def test_each_known_text_matches_only_its_own_license(spark):
    license_rows = known_licenses(spark).collect()
    actual = collect_by_id(
        scan_licenses(corpus(spark, [row.text for row in license_rows]))
    )
    assert [actual[n].licenses for n in range(len(license_rows))] == [
        [row.license] for row in license_rows
    ]


def test_reads_custom_licenses_from_files(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Use it at home.\nOnly there.")
    (tmp_path / "Blank.txt").write_text("\n")
    documents_df = corpus(spark, ["USE IT AT HOME, only there!", ""])
    actual = collect_sorted_rows(
        scan_licenses(documents_df, read_licenses(spark, str(tmp_path)))
    )
    assert actual == [(0, ["House-1.0"], "unreviewed", True), (1, *NO_LICENSE_RESULT)]


def test_detects_all_license_lines_in_sample_data(spark):
    license_by_line = {
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    }
    actual = collect_by_id(document_licenses(spark, get_sample_path()))
    for doc_id, row in read_sample_rows("documents").items():
        expected = {
            license_by_line[line]
            for line in row["text"].split("\n")
            if line in license_by_line
        }
        assert actual[doc_id].licenses == sorted(expected)
    assert any(row.licenses for row in actual.values())
