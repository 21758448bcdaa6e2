import re

import pytest

from sparkmine.llm.license_templates import (
    EXTENDED_LICENSES,
    EXTENSION_WORDS,
    LICENSE_TEMPLATES,
)
from sparkmine.llm.licenses import LshConfig, scan_licenses
from sparkmine.llm.queries import license_scan, load_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_rows


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def brute_force_license_matches(text):
    """Slide every template over the text and return ``(containment, license)`` for each match not superseded."""
    text_shingles, matches = shingles(text), {}
    for index, (name, template) in enumerate(LICENSE_TEMPLATES):
        template_shingles, window_size = (
            set(shingles(template)),
            len(shingles(template)) * 5 // 4,
        )
        for start in (
            start
            for start, shingle in enumerate(text_shingles)
            if shingle in template_shingles
        ):
            positions = [
                pos
                for pos, shingle in enumerate(
                    text_shingles[start : start + window_size], start
                )
                if shingle in template_shingles
            ]
            if (
                containment := len({text_shingles[pos] for pos in positions})
                / len(template_shingles)
            ) >= 0.8:
                matches[containment, len(template_shingles), -index, -start, name] = (
                    range(start, positions[-1] + 1)
                )

    def is_extended(match):
        following = (
            other
            for other in matches
            if 0 <= matches[other].start - matches[match].start <= EXTENSION_WORDS
        )
        return any(EXTENDED_LICENSES.get(other[-1]) == match[-1] for other in following)

    candidates = {
        match: set(positions)
        for match, positions in matches.items()
        if not is_extended(match)
    }
    best_matches = [
        match
        for match in candidates
        if all(
            candidates[other].isdisjoint(candidates[match])
            for other in candidates
            if other > match
        )
    ]
    return [(containment, name) for containment, *_, name in best_matches]


def assert_matches_sliding_window_reference(result_df, rows):
    actual = [
        (row.doc_id, row.licenses, row.containment) for row in result_df.collect()
    ]
    reference = [
        (doc_id, brute_force_license_matches(text)) for doc_id, text, *_ in rows
    ]
    expected = [
        (doc_id, sorted({name for _, name in matches}), max(matches, default=[None])[0])
        for doc_id, matches in reference
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str) and any(
        licenses for _, licenses, _ in actual
    )


def test_matches_reference_for_every_template_and_offset(cluttered):
    licensed_texts = [
        f"{generate_text(offset, offset)}\n{template.upper() if offset % 2 else template}. {generate_text(offset % 3 * 9, name)}"
        for name, template in LICENSE_TEMPLATES
        for offset in range(9)
    ]
    rows = make_edge_case_documents() + make_documents(licensed_texts, first_id=1000)
    result_df = scan_licenses(cluttered(rows))
    assert_matches_sliding_window_reference(result_df, rows)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


def test_matches_reference_on_sample_documents(spark, sample_folder):
    rows = collect_sorted_rows(
        load_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    assert_matches_sliding_window_reference(license_scan(spark, sample_folder), rows)


def test_ignores_distant_fragments_and_prefers_more_specific_license(frame):
    templates = dict(reversed(LICENSE_TEMPLATES))
    filler = generate_text(5000, "gap")
    gpl_notice = "General Public License as published by the Free Software Foundation, either version 3 of the License"
    cases = {
        f"They met under the MIT dome. {filler} We do not use the MIT license here.": [],
        f"GNU General Public License {filler} Mozilla Public License Version 2.0": [
            "MPL-2.0"
        ],
        f"the GNU Lesser {gpl_notice}": ["LGPL"],
        f"the GNU Affero {gpl_notice}": ["AGPL-3.0"],
        f"the GNU Lesser {gpl_notice} {filler} the GNU {gpl_notice}": [
            "GPL-3.0",
            "LGPL",
        ],
        f"{templates['BSD-2-Clause']}: {generate_text(60, 'clauses')} {templates['BSD-3-Clause']}": [
            "BSD-3-Clause"
        ],
        f"{templates['BSD-2-Clause']} {filler} {templates['BSD-3-Clause']}": [
            "BSD-2-Clause",
            "BSD-3-Clause",
        ],
        "All rights reserved.\n" * 20_000: ["LicenseRef-All-Rights-Reserved"],
    }
    actual = collect_sorted_rows(
        scan_licenses(frame(DOCUMENT_SCHEMA, make_documents(cases))),
        "doc_id",
        "licenses",
    )
    assert actual == list(enumerate(cases.values()))


def test_tolerates_small_edits_but_rejects_fragments_and_other_versions(frame):
    mit_template = next(
        template
        for name, template in LICENSE_TEMPLATES
        if template.startswith("Permission is hereby")
    )
    texts = [
        mit_template.replace("person", "human").replace(" ", "\n * "),
        mit_template[: len(mit_template) // 2],
        "See the GNU General Public License, version 3.",
        "See the GNU General Public License, version 1.",
    ]
    actual = collect_sorted_rows(
        scan_licenses(frame(DOCUMENT_SCHEMA, make_documents(texts))),
        "doc_id",
        "license",
        "licenses",
    )
    assert actual == [
        (0, "MIT", ["MIT"]),
        (1, None, []),
        (2, "GPL-3.0", ["GPL-3.0"]),
        (3, None, []),
    ]


@pytest.mark.parametrize("banding", [LshConfig(), LshConfig(4, 2, 0.01)])
def test_lsh_bands_bound_miss_probability_at_minimum_similarity(banding):
    jaccard = 1 / (banding.window_shingles + banding.passage_shingles - 1)
    assert (
        1 - jaccard**banding.rows_per_band
    ) ** banding.bands <= banding.miss_probability / 2


def test_handles_empty_input_and_rejects_templates_under_three_words(frame):
    assert scan_licenses(
        frame(DOCUMENT_SCHEMA, []), banding=LshConfig(4, 2, 0.01)
    ).isEmpty()
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(frame(DOCUMENT_SCHEMA, []), [("MIT", "MIT License")])
