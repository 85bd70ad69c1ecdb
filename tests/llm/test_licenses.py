"""Tests for license scanning, checked against a brute-force search of every window for every template."""

import math
import re
from functools import cache
from random import Random

import pyarrow as pa
import pytest

from caseflow.llm import queries
from caseflow.llm.license_templates import TEMPLATES, LicenseTemplate
from caseflow.llm.licenses import LicenseScanner, ScanSpec, scan_licenses
from caseflow.llm.words import ALPHANUMERIC, split_words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    replace_words,
    random_words,
    read_shared_rows,
)
from tests.support import get_data_dir


@cache
def _shingles(text: str, size: int) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(*(words[i:] for i in range(size))))


def _contains_template(text: str, template: str) -> bool:
    size = min(3, len(_shingles(template, 1)))
    shingles = _shingles(text, size)
    template_shingles = set(_shingles(template, size))
    version_shingles = {
        shingle for shingle in template_shingles if re.search("[0-9]", "".join(shingle))
    }
    stride = 2 ** math.ceil(math.log2(len(_shingles(template, size))))
    windows = (
        set(shingles[i : i + 2 * stride]) for i in range(0, len(shingles), stride)
    )
    return any(
        5 * len(template_shingles & window) >= 4 * len(template_shingles)
        and version_shingles <= window
        for window in windows
    )


def test_lsh_search_matches_brute_force():
    rng, texts = Random(0), []
    for i, template in enumerate(TEMPLATES * 2):
        words = template.text.split()
        mutated_words = replace_words(
            words, rng.choices(range(len(words)), k=rng.randint(0, 2))
        )
        texts.append(
            " ".join(
                random_words(i, rng.randint(0, 150))
                + mutated_words
                + random_words(-i, rng.randint(0, 9))
            )
        )
    words = split_words(pa.array(texts), ALPHANUMERIC)
    size_classes = LicenseScanner(TEMPLATES, ScanSpec()).classes
    actual = {
        (row, m.template)
        for size_class in size_classes
        for row, m in size_class.matches(*words.shingles(size_class.shingle_words))
    }
    pairs = ((row, i) for row in range(len(texts)) for i in range(len(TEMPLATES)))
    assert actual == {
        (row, i)
        for row, i in pairs
        if _contains_template(texts[row], TEMPLATES[i].text)
    }
    assert all(
        (1 - size_class.least_similarity**size_class.banding.rows)
        ** size_class.banding.bands
        <= 1e-6
        for size_class in size_classes
    )


def test_each_template_matches_only_its_own_license():
    _, matches_per_doc = LicenseScanner(TEMPLATES, ScanSpec()).scan(
        pa.array([f"é {template.text} é" for template in TEMPLATES])
    )
    assert [[match[:3] for match in matches] for matches in matches_per_doc] == [
        [(template.license, 1, 2)] for template in TEMPLATES
    ]


def test_spans_and_categories_on_edge_case_rows(spark):
    text = (
        "😀 RELEASED UNDER THE MIT LICENSE. "
        + " ".join(random_words(0, 40_000))
        + "\nAll rights reserved."
    )
    result = scan_licenses(
        make_documents_df(
            spark, [(1, text), (2, "All rights reserved. " * 3000), *EDGE_CASE_ROWS]
        )
    ).collect()
    rows_by_id = {row.doc_id: row for row in result}
    assert len(result) == 2 + len(EDGE_CASE_ROWS)
    assert [text[m.start : m.end] for m in rows_by_id[1].matches] == [
        "UNDER THE MIT LICENSE",
        "All rights reserved",
    ]
    assert (
        rows_by_id[1].category == "proprietary" and len(rows_by_id[2].matches) == 3000
    )
    assert all(rows_by_id[doc_id][1:] == (None, []) for doc_id, _ in EDGE_CASE_ROWS)
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_classifies_common_headers_and_license_abbreviations():
    text_by_license = {template.license: template.text for template in TEMPLATES}
    copyright_notice = "Copyright (c) 2020 The Makers. All rights reserved."
    cases = {
        f"{copyright_notice} {text_by_license['BSD-3-Clause']}": (
            "permissive",
            "BSD-3-Clause",
        ),
        f"{copyright_notice} {text_by_license['Apache-2.0']}": (
            "permissive",
            "Apache-2.0",
        ),
        f"Shared as CC BY-NC 3.0. {copyright_notice} CC BY-NC 3.0": (
            "non_commercial",
            "CC-BY-NC-3.0",
        ),
        copyright_notice: ("proprietary", "LicenseRef-All-Rights-Reserved"),
        "Text under CC BY-SA 3.0.": ("copyleft", "CC-BY-SA-3.0"),
        "CC BY-ND 4.0": ("no_derivatives", "CC-BY-ND-4.0"),
        "GPLv3": ("copyleft", "GPL-3.0"),
        "This is LGPLv2.1 code": ("copyleft", "LGPL-2.1"),
        text_by_license["GPL-2.0"].replace("version 2", "version 1"): (
            "copyleft",
            "GPL-1.0",
        ),
        text_by_license["GPL-2.0"].replace("version 2", "version 7"): (None,),
        text_by_license["Apache-2.0"].replace("2.0", "1.1"): (None,),
    }
    categories, matches_per_doc = LicenseScanner(TEMPLATES, ScanSpec()).scan(
        pa.array(list(cases))
    )
    actual = [
        (category, *(match[0] for match in matches[-1:]))
        for category, matches in zip(categories, matches_per_doc)
    ]
    assert actual == list(cases.values())


def test_rejects_template_without_words():
    with pytest.raises(ValueError, match="needs a word"):
        LicenseScanner([LicenseTemplate("MIT", "permissive", "(!)")], ScanSpec())


def test_license_findings_on_shared_tables(spark):
    notices = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public License",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    rows_by_id = collect_by_doc_id(
        queries.license_findings(spark, get_data_dir("sf0.01"))
    )
    for doc_id, text in read_shared_rows("documents", "doc_id", "text"):
        assert rows_by_id[doc_id].licenses == ",".join(
            name for name, notice in notices.items() if notice in text
        )
