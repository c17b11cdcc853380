"""Tests for license scanning. The copyright holders and the custom license are fictional."""

import textwrap
from collections import Counter

from costlake.llm import jobs
from costlake.llm.license_texts import MIT, known_texts
from costlake.llm.licenses import canonical_lines, read_licenses, scan_licenses
from tests.helpers import physical_plan
from tests.llm.corpus import documents, edge_case_rows, generate_prose, sample_rows

BSD = next(text for name, text in known_texts() if name == "BSD-3-Clause")


def collect_findings(scan_df):
    return Counter(
        (row.doc_id, row.license_id, *row.licenses) for row in scan_df.collect()
    )


def test_normalization_drops_only_copyright_statements():
    text = "# Copyright (C) 2020 Ada\n(c) 1999 Bo\n © Cy\ncopyright notice & LICENCE\n(c) a clause"
    expected = [b"", b"", b"", b"copyright notice and license", b"c a clause"]
    assert canonical_lines(text.encode()) == expected


def test_matches_reformatted_licenses_but_not_altered_terms(spark):
    rewrapped = textwrap.fill(MIT, 40, break_on_hyphens=False).replace(
        '"AS IS"', "“as is”"
    )
    commented = textwrap.indent(rewrapped.replace("sublicense", "sub-licence"), " * ")
    reworded = BSD.replace("HOLDER OR", "OWNER OR")
    rows = [
        (101, f"The MIT Licence\r\n\r\nCopyright (c) 2031 Nobody\r\n\r\n{MIT}"),
        (102, f"/*\n * Copyright 2031 Nobody\n{commented}\n */"),
        (103, f"Copyright (c) <year> <owner>\nAll rights reserved.\n{reworded}"),
        (104, MIT.replace("free of charge", "for a fee")),
        (
            105,
            f"{generate_prose(1)}\nReleased under the MIT licence\nLicensed under CC BY-NC 4.0.",
        ),
        (106, "It was never released under the MIT License."),
    ]
    scan_df = scan_licenses(documents(spark, rows + edge_case_rows()))
    assert "BroadcastHashJoin" in physical_plan(scan_df)
    assert collect_findings(scan_df) == Counter(
        [
            (101, "MIT", "MIT"),
            (102, "MIT", "MIT"),
            (103, "BSD-3-Clause", "BSD-3-Clause"),
            (104, None),
            (105, None, "CC-BY-NC-4.0", "MIT"),
            (106, None),
            *((doc_id, None) for doc_id, _ in set(edge_case_rows())),
        ]
    )


def test_scans_with_file_based_catalog_without_broadcast(spark, tmp_path):
    (tmp_path / "Tea-1.0.txt").write_text(
        "Copyright [yyyy] [name]\n\nUse it.\n\nThen send tea."
    )
    (tmp_path / "Blank.txt").write_text("\n")
    catalog = read_licenses(spark, str(tmp_path))
    docs = documents(spark, [(1, "use it - then send TEA"), (2, "Use it."), (3, "")])
    scan_df = scan_licenses(docs, catalog, max_broadcast_bytes=0)
    assert collect_findings(scan_df) == {
        (1, "Tea-1.0", "Tea-1.0"): 1,
        (2, None): 1,
        (3, None): 1,
    }
    assert scan_licenses(docs.limit(0), catalog.limit(0)).count() == 0


def test_job_detects_license_notices_in_sample_documents(spark, sample_dir):
    notices = {
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    }
    expected = Counter(
        (
            doc_id,
            None,
            *sorted({notices[line] for line in text.split("\n") if line in notices}),
        )
        for doc_id, text in sample_rows(sample_dir)
    )
    assert collect_findings(jobs.find_licenses(spark, sample_dir)) == expected
