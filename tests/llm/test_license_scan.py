"""Tests for licence scanning and which differences canonicalization ignores. Copyright holders are fictional."""

import re
import textwrap
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfward.llm import license_scan, plans
from shelfward.llm.known_licenses import BSD, BSD_THIRD_CLAUSE, MIT, MOZILLA_HEADER
from shelfward.llm.license_scan import read_licenses, scan_licenses
from tests.llm.support import collect_by_doc_id, make_documents_df, generate_text
from tests.support import get_data_folder, get_final_plan, collect_sorted_rows, table

SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def format_as_comment(text, width):
    return textwrap.indent(textwrap.fill(text, width), " * ")


BRITISH_MIT = (
    MIT.replace("sublicense", "sub-licence")
    .replace(" and ", " & ")
    .replace("HOLDERS", "OWNERS")
)
CASES = {
    "as published": (MIT, ["MIT"], "permissive", True),
    "titled": (
        f"The MIT License (MIT)\r\n\r\nCopyright (c) 2031 Nobody\r\n\r\n{MIT}",
        ["MIT"],
        "permissive",
        True,
    ),
    "wrapped in a comment": (
        f"/*\n * © Nobody\n{format_as_comment(MIT.upper(), 21)}\n */",
        ["MIT"],
        "permissive",
        True,
    ),
    "respelt": (BRITISH_MIT.replace('"', "“"), ["MIT"], "permissive", True),
    "other bullets": (
        "Copyright 2030, Nobody. All rights reserved.\n"
        + re.sub(r"\d\. ", "(a) ", BSD.format(BSD_THIRD_CLAUSE)),
        ["BSD-3-Clause"],
        "permissive",
        True,
    ),
    "one clause fewer": (BSD.format(""), ["BSD-2-Clause"], "permissive", True),
    "one word more": (MIT.replace("is hereby", "is not hereby"), [], None, False),
    "added condition": (
        f"{MIT}\nThe Software shall be used on weekdays only.",
        [],
        None,
        False,
    ),
    "header": (
        f"{format_as_comment(MOZILLA_HEADER, 50)}\n\nint main() {{}}",
        ["MPL-2.0"],
        "copyleft",
        False,
    ),
    "two notices": (
        "SPDX-License-Identifier: MIT\nSome text.\nLicensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
        False,
    ),
    "denied": ("This is not released under the MIT License.", [], None, False),
    "after a very long text": (
        f"{generate_text(1, 100_000)}\nReleased under GPLv2",
        ["GPL-2.0-only"],
        "copyleft",
        False,
    ),
    "null": (None, [], None, False),
    "empty": ("", [], None, False),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = collect_by_doc_id(
        scan_licenses(
            make_documents_df(spark, enumerate(text for text, *_ in CASES.values()))
        )
    )
    return {name: rows[doc_id] for doc_id, name in enumerate(CASES)}


@pytest.mark.parametrize("name", CASES)
def test_detects_license_only_when_wording_matches(scanned, name):
    assert (
        scanned[name]["licenses"],
        scanned[name]["category"],
        scanned[name]["whole_text"],
    ) == CASES[name][1:]


def test_license_variants_share_canonical_digest(scanned):
    assert (
        len(
            {
                scanned[name]["canonical_sha256"]
                for name in ("as published", "wrapped in a comment", "respelt")
            }
        )
        == 1
    )


def test_custom_catalog_handles_duplicates_and_nulls_without_broadcast(
    spark, as_if_large, monkeypatch, written_plans
):
    monkeypatch.setattr(license_scan, "MAX_BROADCAST_DIGESTS", 0)
    custom_license = ("Own", "secret", "Do as you please.")
    entries = [
        custom_license,
        custom_license,
        ("Twin", "permissive", custom_license[2]),
        ("Blank", None, None),
        (None, None, "Other words"),
    ]
    licenses_df = table(spark, "license string, category string, text string", entries)
    documents_df = make_documents_df(
        spark, [(None, "DO as you\nplease"), (None, "Other words"), (1, ""), (1, "")]
    )
    result_df = scan_licenses(documents_df, licenses_df)
    assert collect_sorted_rows(result_df, "doc_id", "category", "licenses") == [
        (None, None, []),
        (None, "secret", ["Own", "Twin"]),
        (1, None, []),
    ]
    assert not re.search(
        "Broadcast|Python|Pandas|InArrow",
        "".join([*written_plans, get_final_plan(result_df)]),
    )
    assert scan_licenses(make_documents_df(spark, []), licenses_df).count() == 0


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="this system has no copies of the long licences",
)
def test_matches_long_licenses_by_digest(spark):
    license_by_file = {
        name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0")
    }
    license_by_file |= {
        name: f"{name}.0-only"
        for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    license_by_file |= {
        name: f"{name}-only" for name in ("GFDL-1.2", "GFDL-1.3", "LGPL-2.1")
    } | {"Artistic": "Artistic-1.0-Perl"}
    cases = []
    for filename, name in license_by_file.items():
        text = (SYSTEM_LICENSES_DIR / filename).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        cases += [
            (text, name),
            (textwrap.indent(terms.upper(), "# "), name),
            (f"{text}\nOn weekdays only.", None),
        ]
    matched_df = scan_licenses(
        make_documents_df(spark, enumerate(text for text, _ in cases))
    ).where("whole_text")
    assert collect_sorted_rows(matched_df, "doc_id", "licenses") == [
        (doc_id, [name]) for doc_id, (_, name) in enumerate(cases) if name
    ]


def test_reads_long_licenses_from_directory(spark, tmp_path):
    # Use synthetic text in place of the full licence texts.
    for seed, name in enumerate(["Apache-2.0.txt", "Own"]):
        (tmp_path / name).write_text(textwrap.fill(generate_text(seed, 3000), 70))
    documents_df = make_documents_df(
        spark,
        [(seed, format_as_comment(generate_text(seed, 3000), 50)) for seed in range(3)],
    )
    actual = collect_sorted_rows(
        scan_licenses(documents_df, read_licenses(spark, str(tmp_path))),
        "doc_id",
        "licenses",
        "category",
    )
    assert actual == [
        (0, ["Apache-2.0"], "permissive"),
        (1, ["Own"], None),
        (2, [], None),
    ]


def test_document_licenses_detects_every_notice_on_its_own_line(spark):
    license_by_notice = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    data_dir = get_data_folder("sf0.01")
    actual = collect_by_doc_id(plans.document_licenses(spark, data_dir))
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        lines = re.sub(r"[^\w\n]", "", row["text"].lower()).split("\n")
        expected = sorted(
            name
            for notice, name in license_by_notice.items()
            if re.sub(r"\W", "", notice.lower()) in lines
        )
        assert actual[row["doc_id"]]["licenses"] == expected
    assert any(row["licenses"] for row in actual.values())
