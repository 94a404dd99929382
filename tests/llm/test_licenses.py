from __future__ import annotations

import re
import textwrap
from itertools import combinations, pairwise
from random import Random

import pytest

from stockval.llm import jobs
from stockval.llm.alignment import longest_increasing, patience_alignment
from stockval.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from stockval.llm.licenses import scan_licenses
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, read_sample_rows, table

pytestmark = pytest.mark.side_by_side

NOTICES = {
    "GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "under the MIT License": "MIT",
    "Apache License, Version 2.0": "Apache-2.0",
}


def run_license_scan(spark, texts, *args):
    return (
        scan_licenses(table(spark, enumerate(texts)), *args).orderBy("doc_id").collect()
    )


def increases(values):
    return all(a < b for a, b in pairwise(values))


def test_longest_increasing_subsequence_matches_brute_force():
    rng = Random(0)
    for length in [*range(9)] * 10:
        values = rng.sample(range(length), length)
        subsequence = longest_increasing(list(enumerate(values)))
        assert all(map(increases, zip(*subsequence)))
        assert not any(map(increases, combinations(values, len(subsequence) + 1)))


def test_alignments_pair_equal_words_in_order():
    rng = Random(1)
    for _ in range(2000):
        text, template = (rng.choices("abcdef", k=rng.randrange(12)) for _ in range(2))
        pairs = patience_alignment(text, template)
        assert all(text[i] == template[j] for i, j in pairs) and all(
            map(increases, zip(*pairs))
        )
        assert len(patience_alignment(template, template)) == len(template)


def test_aligns_gaps_on_locally_unique_words():
    text = "x one y of z two w of v three".split()
    template = "one of two of three".split()
    assert patience_alignment(text, template) == [
        (1, 0),
        (3, 1),
        (5, 2),
        (7, 3),
        (9, 4),
    ]


def test_detects_licenses_in_sample_documents(spark, sample_dir):
    matches_by_id = {
        row.doc_id: row.matches
        for row in jobs.license_scan(spark, sample_dir).collect()
    }
    for row in read_sample_rows(sample_dir, "documents"):
        expected = {
            license_id
            for notice, license_id in NOTICES.items()
            if notice in row["text"]
        }
        assert expected <= {match.license for match in matches_by_id[row["doc_id"]]}
        if (
            "license" not in row["text"].lower()
            and "reserved" not in row["text"].lower()
        ):
            assert matches_by_id[row["doc_id"]] == []
    assert sum(map(len, matches_by_id.values())) > 10


def test_detects_every_template_embedded_in_long_text(spark):
    filler = " ".join(generate_words(Random(2), 3000)) + " of the é "
    texts = [
        f"{filler}# {template.text.upper()} {filler}" for template in DEFAULT_TEMPLATES
    ]
    for template, row in zip(DEFAULT_TEMPLATES, run_license_scan(spark, texts)):
        (match,) = row.matches
        assert (row.license, row.coverage) == (template.license, 1)
        assert match.start == len(filler.encode()) + 2


def test_edited_repeated_and_misleading_license_texts(spark):
    mit = DEFAULT_TEMPLATES[0].text
    edited = mit.replace("free of charge", "gratis").replace(
        "merge,", "merge, adapt, remix,"
    )
    shuffled = " ".join(Random(3).sample(mit.split(), len(mit.split())))
    misleading = "Released under the Beer License. All human rights are reserved."
    texts = [
        edited,
        f"{mit} {mit} All rights reserved. All rights reserved.",
        shuffled,
        misleading,
    ]
    first, second, *others = run_license_scan(
        spark, [*texts, mit[:300], "under the", "MIT License"]
    )
    assert first.license == "MIT" and 0.9 < first.coverage < 1
    assert (
        second.license == "MIT"
        and [match.coverage for match in second.matches] == [1] * 4
    )
    assert (
        second.text[second.matches[-1].start : second.matches[-1].end]
        == "All rights reserved"
    )
    assert [row.matches for row in others] == [[]] * 5


def test_custom_templates_edge_case_rows_and_empty_input(spark):
    (row,) = run_license_scan(
        spark,
        ["do what you like"],
        [LicenseTemplate("Own", "Do what you really like.")],
    )
    assert (row.license, row.coverage) == ("Own", 0.8)
    documents = table(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    documents = documents.selectExpr("*", "1 AS license")
    assert (
        collect_rows(scan_licenses(documents).drop("text"))
        == [(None, None, 0, [])] * 16
    )
    assert scan_licenses(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="essential"):
        scan_licenses(
            documents, [LicenseTemplate("Own", "some words", essential="other")]
        )


def test_identifies_verbatim_rewrapped_and_edited_full_licenses(spark):
    rng = Random(4)
    full_licenses = [
        template for template in DEFAULT_TEMPLATES if len(template.text) > 5000
    ]
    assert {"LGPL-2.0", "LGPL-3.0", "MPL-1.1", "CC0-1.0", "GFDL-1.3"} <= {
        t.license for t in full_licenses
    }

    def generate_variants(text):
        edits = [[word] for word in text.split()]
        for index in rng.sample(range(len(edits)), len(edits) // 12):
            edits[index] = generate_words(rng, rng.randrange(3))
        yield text
        yield textwrap.fill(text, 50, initial_indent=" * ", subsequent_indent=" * ")
        yield "Copyright 2020. All rights reserved. " + " ".join(sum(edits, []))

    rows = run_license_scan(
        spark,
        [
            text
            for template in full_licenses
            for text in generate_variants(template.text)
        ],
    )
    assert [row.license for row in rows] == [
        template.license for template in full_licenses for _ in range(3)
    ]
    assert all(0.85 < row.coverage < 1 for row in rows[2::3])

    (combined,) = run_license_scan(
        spark, ["\n".join(template.text for template in full_licenses * 2)]
    )
    assert [match[:2] for match in combined.matches] == [
        (template.license, 1) for template in full_licenses * 2
    ]


def test_conflicting_license_keyword_prevents_match(spark):
    notice = "Distributed under the GNU {} General Public License, version {}."
    variants = [
        ("", "2"),
        ("Library", "2"),
        ("Lesser", "2.1"),
        ("Affero", "2"),
        ("Library", "3"),
    ]
    rows = run_license_scan(spark, [notice.format(*variant) for variant in variants])
    assert [row.license for row in rows] == [
        "GPL-2.0",
        "LGPL-2.0",
        "LGPL-2.1",
        None,
        None,
    ]


def test_reports_every_identifier_in_spdx_tag(spark):
    tags = {
        "Apache-2.0 OR GPL-3.0": ["Apache-2.0", "GPL-3.0"],
        "MIT-0 */ int main": ["MIT-0"],
        "EPL-2.0.\nOR not": ["EPL-2.0"],
        "(GPL-2.0+ WITH Linux-syscall-note) and (LicenseRef-x OR MIT)": [
            *("GPL-2.0+", "Linux-syscall-note", "LicenseRef-x", "MIT")
        ],
        "": [],
    }
    rows = run_license_scan(
        spark, [f"é // SPDX-License-Identifier: {tag}" for tag in tags]
    )
    assert [[match.license for match in row.matches] for row in rows] == list(
        tags.values()
    )
    assert rows[0].license == "Apache-2.0"


def test_breaks_ties_by_position_then_template_order(spark):
    templates = [
        LicenseTemplate("A", "keep it"),
        LicenseTemplate("B", "use it"),
        LicenseTemplate("C", "use it"),
    ]
    (row,) = run_license_scan(spark, ["use it, keep it"], templates)
    assert (row.license, [match.license for match in row.matches]) == ("B", ["B", "A"])


def test_window_filter_matches_brute_force_alignment(spark):
    rng = Random(5)
    template_words = "you may copy and change this work as you please".split()

    def has_match(text):
        words = re.findall(r"\w+", text)
        windows = (
            words[start : start + 12]
            for start, w in enumerate(words)
            if w in template_words
        )
        return any(
            len(patience_alignment(window, template_words)) >= 8 for window in windows
        )

    def generate_noisy_text():
        edits = (
            rng.choice([[word]] * 7 + [[], [word, "x"], ["you"]])
            for word in template_words
        )
        return " ".join(
            [*rng.choices(["x", *template_words], k=4), *sum(edits, []), "x"]
        )

    texts = [generate_noisy_text() for _ in range(1000)]
    actual = [
        bool(row.matches)
        for row in run_license_scan(
            spark, texts, [LicenseTemplate("A", " ".join(template_words))]
        )
    ]
    assert actual == list(map(has_match, texts)) and 300 < sum(actual) < 900
