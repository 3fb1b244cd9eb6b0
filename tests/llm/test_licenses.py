"""The notices here are made up for the tests, and say nothing about this library's license."""

from __future__ import annotations

import random
import textwrap
from itertools import pairwise

import pytest

from starcensus.llm import queries
from starcensus.llm.alignment import FuzzyPattern
from starcensus.llm.license_templates import SPDX_TAG, Template, load_standard_templates
from starcensus.llm.licenses import CUE_PATTERN, LicenseScanner, scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text

TEMPLATES = [template for template in load_standard_templates() if template != SPDX_TAG]
FULL_LICENSE_TEXTS = dict(sorted(TEMPLATES, key=lambda template: len(template.wording)))

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def scanner() -> LicenseScanner:
    return LicenseScanner(load_standard_templates(), CUE_PATTERN, 0.85)


def find_unaltered_licenses(scanner: LicenseScanner, text: str) -> list[str]:
    return [
        finding.license for finding in scanner.findings(text) if not finding.altered
    ]


def test_distinguishes_each_template_from_similar_licenses(scanner):
    for seed, template in enumerate(TEMPLATES * 2):
        wrapped = textwrap.fill(template.wording.upper(), 40, break_long_words=False)
        comment = textwrap.indent(wrapped, "# ")
        text = (
            f"{generate_text(seed, seed % 150)}\n{comment}\n{generate_text(-seed, 200)}"
        )
        actual = [
            (finding.license, finding.differences, finding.altered)
            for finding in scanner.findings(text)
        ]
        assert actual == [(template.license, [], False)], template.wording[:200]


def test_reports_wording_differences(scanner):
    text = "É! " + FULL_LICENSE_TEXTS["MIT"].replace(
        "any person", "any individual"
    ).replace("documentation", "")
    [finding] = scanner.findings(text)
    assert finding[:3] == ("MIT", 3, len(text) - 2) and not finding.altered
    assert finding.differences == ["-person", "+individual", "-documentation"]
    assert finding.saved_bytes > 500


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Licensed under the terms of the MIT license.", ["MIT"]),
        ("Released under MIT licence\nNo warranty", ["MIT"]),
        ("This library is available under the Apache License 2.0.", ["Apache-2.0"]),
        (
            "Licensed under the GNU General Public License, version 3 or later.",
            ["GPL-3.0-or-later"],
        ),
        ("Distributed under the GPLv2.", ["GPL-2.0-only"]),
        ("SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"]),
        ("/* SPDX-License-Identifier: mit-0 */ and more", ["MIT-0"]),
        (
            "SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0) AND Zlib.",
            ["GPL-2.0+ WITH Classpath-exception-2.0", "Zlib"],
        ),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("Under the GNU General Public License, version 9.", []),
        (
            "This is not free and unencumbered software released into the public domain.",
            [],
        ),
        (
            "They lost their driving license under the bridge, and all their rights with it.",
            [],
        ),
        ("The pub may sell beer under the license granted by the council.", []),
        ("This file is not licensed under the MIT License.", []),
        (
            "This file isn't, whatever you have heard, licensed under the MIT License.",
            [],
        ),
        ("Released under the MIT License, for research purposes only.", []),
        ("Licensed under MIT-CMU.", []),
        ("Many people like the MIT License.", []),
    ],
)
def test_notice_detection_uses_full_sentence_context(scanner, text, expected):
    assert find_unaltered_licenses(scanner, text) == expected


def test_headers_and_full_texts_resolve_to_single_license(scanner):
    terms, _, appendix = FULL_LICENSE_TEXTS["Apache-2.0"].partition("APPENDIX")
    header = appendix[appendix.index("Copyright [yyyy]") :]
    assert [find_unaltered_licenses(scanner, text) for text in (terms, header)] == [
        ["Apache-2.0"]
    ] * 2
    for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1"):
        gpl_appendix = FULL_LICENSE_TEXTS[f"{name}-only"].partition("END OF TERMS")[2]
        assert find_unaltered_licenses(scanner, gpl_appendix) == [f"{name}-or-later"]
    bsd_with_holder = FULL_LICENSE_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Velmora Harbour Works Ltd"
    )
    assert find_unaltered_licenses(scanner, bsd_with_holder.replace("*", "1.")) == [
        "BSD-3-Clause"
    ]


@pytest.mark.parametrize(
    ("old", "new"),
    [
        ("without restriction", "without restriction, for noncommercial purposes only"),
        ("conditions:", "conditions: The Software may not be sold."),
        (
            "conditions:",
            "conditions: Each user pays the authors one hundred coins a year for it.",
        ),
        ("SOFTWARE.", "SOFTWARE, AND ONLY IF YOU ARE A STUDENT."),
    ],
)
def test_modified_terms_are_reported_as_altered(scanner, old, new):
    text = " ".join(FULL_LICENSE_TEXTS["MIT"].split()).replace(old, new)
    [finding] = scanner.findings(text)
    assert finding.license == "MIT" and finding.altered and finding.differences
    assert find_unaltered_licenses(scanner, text[: text.index(new) + len(new)]) == []


@pytest.mark.parametrize(
    "rider",
    [
        "The Software may not be sold.",
        "You are not permitted to use this work for training models.",
        "Commercial use is strictly prohibited.",
        "Thanks to all who helped. For non-commercial use only.",
        "Not for resale!",
        "The License does not grant to you the right to sell the Software.",
    ],
)
def test_rider_in_nearby_sentence_marks_statement_as_altered(scanner, rider):
    for statement in (
        FULL_LICENSE_TEXTS["MIT"],
        "Under the MIT License.",
        "SPDX-License-Identifier: MIT",
    ):
        for text in (f"{statement}\n\n{rider}", f"{rider}\n\n{statement}"):
            [finding] = scanner.findings(text)
            assert finding.license == "MIT" and finding.altered and finding.differences
        assert find_unaltered_licenses(
            scanner, f"{statement}\n\n{generate_text(0, 70)}. {rider}"
        ) == ["MIT"]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Under the MIT License. It is not hard to use. Do not edit this file.",
            ["MIT"],
        ),
        (
            "Under the MIT License. This file may not be used except according to it.",
            ["MIT"],
        ),
        (
            "Under the MIT License. This method must not be used by two threads.",
            ["MIT"],
        ),
        ("Licensed under CC BY-NC 4.0. No commercial use.", ["CC-BY-NC-4.0"]),
        (
            "All rights reserved. This work may not be sold.",
            ["LicenseRef-All-Rights-Reserved"],
        ),
    ],
)
def test_sentence_without_new_restriction_is_not_treated_as_rider(
    scanner, text, expected
):
    assert find_unaltered_licenses(scanner, text) == expected


def test_adjacent_licenses_are_not_treated_as_riders(scanner):
    assert find_unaltered_licenses(
        scanner, "\n\n".join(FULL_LICENSE_TEXTS.values())
    ) == list(FULL_LICENSE_TEXTS)


def test_alignment_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(500):
        pattern, text = (
            rng.choices("abc", k=rng.randint(1, size)) for size in (70, 90)
        )
        row = [0] * (len(text) + 1)
        for i, pattern_token in enumerate(pattern, 1):
            prev_row, row = row, [i]
            for j, text_token in enumerate(text):
                row.append(
                    min(
                        prev_row[j] + (pattern_token != text_token),
                        prev_row[j + 1] + 1,
                        row[j] + 1,
                    )
                )
        alignment = FuzzyPattern(pattern).best(["x", *text], range(1, len(text) + 1))
        assert (alignment.edits, alignment.stop - 1) == (min(row), row.index(min(row)))
        assert [step[1] for step in alignment.steps if step[0] != "+"] == pattern
        assert [step[1] for step in alignment.steps if step[0] != "-"] == text[
            alignment.start - 1 : alignment.stop - 1
        ]


def test_scan_matches_exhaustive_alignment(scanner):
    class ExhaustiveScanner(LicenseScanner):
        def winners(self, text):
            return [
                (index, range(len(text.words)), 0)
                for index in range(len(self.patterns))
            ]

    exhaustive_scanner = ExhaustiveScanner(load_standard_templates(), CUE_PATTERN, 0.85)
    rng = random.Random(0)
    size_ranges = pairwise([0, 99, 8000])
    templates_by_size = [
        [t for t in TEMPLATES if a < len(t.wording) <= b] for a, b in size_ranges
    ]
    n_findings = 0
    for seed in range(120):
        fragments = []
        for template in (rng.choice(rng.choice(templates_by_size)) for _ in range(3)):
            mutation_rate = rng.choice([0, 0.03, 0.1])
            for word in template.wording.split():
                replacement = rng.choice(["", "lomi", f"the {word}", f"not {word}"])
                fragments.append(replacement if rng.random() < mutation_rate else word)
            fragments.append(
                generate_text(seed, rng.choice([0, 5, 80]))
                + rng.choice(["", ".", "\n"])
            )
        findings = scanner.findings(text := " ".join(fragments))
        assert [
            finding._replace(saved_bytes=0) for finding in findings
        ] == exhaustive_scanner.findings(text)
        n_findings += len(findings)
    assert n_findings > 250


def test_adjacent_statements_are_each_detected_once(scanner):
    assert (
        find_unaltered_licenses(scanner, "\n".join([*NOTICES] * 20))
        == [*NOTICES.values()] * 20
    )


def test_edge_case_inputs(spark):
    long_text = f"{generate_text(0, 100_000)} Released under the MIT License."
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    rows.append((99, "This file is not licensed under the MIT License."))
    result = (
        scan_licenses(make_documents(spark, rows))
        .select("doc_id", "licenses")
        .collect()
    )
    assert_same_rows(
        result, [(doc_id, ["MIT"] * (doc_id is None)) for doc_id, _ in rows]
    )
    assert scan_licenses(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="no cue"):
        scan_licenses(make_documents(spark, []), [Template("Own", "Do as you like.")])


def test_report_matches_substring_search_for_notices(spark, sample_dir):
    expected = [
        (
            row.doc_id,
            sorted(name for notice, name in NOTICES.items() if notice in row.text),
        )
        for row in queries.read_table(spark, sample_dir, "documents").collect()
    ]
    report = queries.license_statements(spark, sample_dir)
    assert_same_rows(report.select("doc_id", "licenses").collect(), expected)
