from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow as pa
import pytest

from shelfmatch.llm import license_templates
from shelfmatch.llm.license_scan import (
    ROWS_PER_BAND,
    TemplateIndex,
    compute_band_count,
    scan_licenses,
)
from shelfmatch.llm.license_templates import TEMPLATES, Template, read_templates
from shelfmatch.llm.words import tokenize_alphanumeric
from tests.llm.corpus import (
    apply_random_edits,
    create_df,
    sort_rows,
    generate_prose,
    words,
)

# License files shipped with Debian, mapped to their SPDX identifiers.
SYSTEM_FOLDER = Path("/usr/share/common-licenses")
SYSTEM_LICENSES = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2",
    "GFDL-1.3": "GFDL-1.3",
    "GPL-1": "GPL-1.0",
    "GPL-2": "GPL-2.0",
    "GPL-3": "GPL-3.0",
    "LGPL-2": "LGPL-2.0",
    "LGPL-2.1": "LGPL-2.1",
    "LGPL-3": "LGPL-3.0",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


@pytest.fixture(scope="module")
def real_texts() -> dict[str, str]:
    if not all((SYSTEM_FOLDER / name).exists() for name in SYSTEM_LICENSES):
        pytest.skip(f"{SYSTEM_FOLDER} lacks some licenses")
    return {
        spdx: (SYSTEM_FOLDER / name).read_text()
        for name, spdx in SYSTEM_LICENSES.items()
    }


def names(texts, templates=TEMPLATES) -> list[list[str]]:
    results = (
        TemplateIndex(templates, 0.8, 0.999, 2).search(pa.array(texts)).to_pylist()
    )
    return [
        list(dict.fromkeys(notice["license"] for notice in notices))
        for notices in results
    ]


@pytest.mark.parametrize("similarity", [0.1, 0.25, 0.5])
def test_band_count_is_minimal_for_target_probability(similarity):
    n_bands = compute_band_count(similarity, 0.999)
    miss_prob = 1 - similarity**ROWS_PER_BAND
    assert miss_prob**n_bands <= 0.001 < miss_prob ** (n_bands - 1)


def test_detects_each_template_at_any_offset_without_matching_similar_licenses():
    rng = random.Random(1)
    cases = [
        (
            template,
            f"{generate_prose(rng, n)} ",
            template.text.upper().replace(" ", "\n * "),
        )
        for template in TEMPLATES
        for n in range(0, 70, 3)
    ]
    texts = pa.array(
        f"{prefix}{notice} {generate_prose(rng, len(prefix) % 9)}"
        for _, prefix, notice in cases
    )
    for (template, prefix, notice), actual in zip(
        cases, TemplateIndex(TEMPLATES, 0.8, 0.999, 2).search(texts).to_pylist()
    ):
        end = len(prefix) + len(notice.rstrip("."))
        assert actual == [
            {
                "license": template.license,
                "start": len(prefix),
                "end": end,
                "containment": 1.0,
            }
        ]


@pytest.mark.parametrize("n_shingles", [10, 35, 130])
def test_matches_at_containment_threshold_but_not_below(n_shingles):
    rng = random.Random(n_shingles)
    originals = [[f"t{n}w{i}" for i in range(n_shingles + 1)] for n in range(100)]
    index = TemplateIndex(
        [Template(str(n), " ".join(tokens)) for n, tokens in enumerate(originals)],
        0.8,
        0.999,
        2,
    )

    def search(n_shared):
        texts = [
            [*words(rng, rng.randrange(300)), *tokens[: n_shared + 1], *words(rng, 300)]
            for tokens in originals * 3
        ]
        return index.search(pa.array(map(" ".join, texts))).to_pylist()

    results = [
        [(notice["license"], notice["containment"]) for notice in notices]
        for notices in search(n_shingles * 4 // 5)
    ]
    assert (
        sum(matches == [(str(n % 100), 0.8)] for n, matches in enumerate(results))
        >= 297
    )
    assert not any(search(n_shingles * 4 // 5 - 1))


def test_handles_edge_case_rows(spark):
    filler = generate_prose(random.Random(2), 700_000)
    two_notices = "© é. All rights reserved.\nParts are released under the MIT license!"
    expected = [
        (
            1,
            two_notices,
            [
                ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
                ("MIT", "under the MIT license"),
            ],
        ),
        (None, "CC BY-NC 4.0", [("CC-BY-NC-4.0", "CC BY-NC 4.0")]),
        (None, "CC BY-NC 4.0", [("CC-BY-NC-4.0", "CC BY-NC 4.0")]),
        (2, f"{filler} cc by 4.0", [("CC-BY-4.0", "cc by 4.0")]),
        (3, "They gave up all rights", []),
        (4, "reserved seats are under the stairs, by the license office", []),
        (5, "rights", []),
        (6, "", []),
        (7, None, []),
    ]
    docs = create_df(spark, [row[:2] for row in expected]).selectExpr(
        "*", "'mine' AS notices"
    )
    for input_df in (docs, docs.repartition(1)):
        rows = scan_licenses(input_df).collect()
        actual = [
            (
                row.doc_id,
                row.text,
                [
                    (notice.license, row.text[notice.start : notice.end])
                    for notice in row.notices
                ],
            )
            for row in rows
        ]
        assert sort_rows(actual) == sort_rows(expected)


def test_rejects_templates_shorter_than_a_shingle():
    with pytest.raises(ValueError, match="shingle_words"):
        TemplateIndex([Template("X", "copyleft")], 0.8, 0.999, 2)


def test_real_license_texts_match_only_their_spdx_id(real_texts):
    assert names(real_texts.values()) == [[spdx] for spdx in real_texts]
    assert names([" ".join(real_texts.values())]) == [list(real_texts)]


def test_license_version_without_template_is_not_matched(real_texts):
    templates = [t for t in TEMPLATES if t.license != "LicenseRef-All-Rights-Reserved"]
    for spdx in (
        "GPL-1.0",
        "GPL-3.0",
        "LGPL-2.0",
        "LGPL-2.1",
        "GFDL-1.3",
        "MPL-1.1",
        "MPL-2.0",
    ):
        assert names(
            [real_texts[spdx]], [t for t in templates if t.license != spdx]
        ) == [[]], spdx
    assert names(
        [
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 3.0."
        ]
    ) == [[]]


def test_distinguishes_bsd_variants_by_clauses(real_texts):
    three_clause = real_texts["BSD-3-Clause"]
    two_clause = re.sub(r"(?s)3\. Neither.*permission\.", "", three_clause)
    bulleted = re.sub(r"\d\.", "*", three_clause).replace(
        "the University", "Made-up Works Inc."
    )
    assert names([two_clause, bulleted, f"{two_clause} {three_clause}"]) == [
        ["BSD-2-Clause"],
        ["BSD-3-Clause"],
        ["BSD-2-Clause", "BSD-3-Clause"],
    ]


def test_detects_spdx_tags_and_ignores_mentions():
    expected = {
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: MIT-0": ["MIT-0"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "SPDX-License-Identifier: Made-Up-1.0": [],
        "It is compatible with the GNU General Public License, Version 2.0.": [],
    }
    assert names(expected) == list(expected.values())


def test_supports_full_license_texts_as_templates(
    spark, real_texts, tmp_path, monkeypatch
):
    for spdx, text in real_texts.items():
        (tmp_path / f"{spdx}.txt").write_text(text)
    templates = read_templates(spark, str(tmp_path))
    rng = random.Random(3)
    copies = [
        apply_random_edits(rng, text.split(), len(text) // 1_000)
        for text in real_texts.values()
    ]
    docs = create_df(
        spark,
        [
            (n, " ".join([*words(rng, 500), *tokens, *words(rng, 500)]))
            for n, tokens in enumerate(copies)
        ],
    )
    rows = scan_licenses(docs, [*TEMPLATES, *templates]).orderBy("doc_id").collect()
    assert [[notice.license for notice in row.notices] for row in rows] == [
        [spdx] for spdx in real_texts
    ]
    other_templates = [
        t for t in templates if t.license not in ("LGPL-2.0", "GFDL-1.3")
    ]
    assert names([real_texts["LGPL-2.0"], real_texts["GFDL-1.3"]], other_templates) == [
        [],
        [],
    ]
    monkeypatch.setattr(license_templates, "MAX_TEMPLATE_BYTES", 1_000)
    with pytest.raises(ValueError, match="bytes of templates"):
        read_templates(spark, str(tmp_path))


def test_lsh_search_matches_brute_force_containment():
    rng = random.Random(4)
    originals = [words(rng, n) for n in (12, 17, 18, 33, 34, 70, 140)]
    texts = [
        [
            *words(rng, rng.randrange(60)),
            *apply_random_edits(rng, tokens, len(tokens) // rng.randint(7, 12)),
            *words(rng, 40),
        ]
        for tokens in originals * 60
    ]
    expected = {}
    for template_idx, original in enumerate(originals):
        template_bigrams = set(zip(original, original[1:]))
        for text_idx, text in enumerate(texts):
            bigrams = list(zip(text, text[1:]))
            max_overlap = max(
                len(template_bigrams.intersection(bigrams[i : i + len(original) - 1]))
                for i in range(len(bigrams))
            )
            if 5 * max_overlap >= 4 * len(template_bigrams):
                expected[text_idx, template_idx] = max_overlap
    index = TemplateIndex(
        [Template(str(n), " ".join(tokens)) for n, tokens in enumerate(originals)],
        0.8,
        0.999,
        2,
    )
    actual = index.matches(tokenize_alphanumeric(pa.array(map(" ".join, texts))))
    assert {
        (text_idx, m.template): m.n_found
        for text_idx, matches in actual.items()
        for m in matches
    } == expected
    assert 0.3 * len(texts) < len(expected) < 0.9 * len(texts)
