from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stationflow.llm import queries
from stationflow.llm.license_templates import STANDARD_TEXTS, TEMPLATES
from stationflow.llm.licenses import LicenseScanner, with_licenses
from stationflow.llm.patience import align, lcs_length, longest_increasing_subsequence
from tests.llm.corpora import LONG_TEXT, make_text_batch, get_executed_plan, make_prose

MIT = STANDARD_TEXTS["MIT"]


def scan_licenses(text: str, templates=TEMPLATES) -> list[dict]:
    return (
        LicenseScanner(templates, 0.8)
        .license_matches(make_text_batch([text]))[0]
        .as_py()
    )


def rises(values) -> bool:
    return all(prev < curr for prev, curr in pairwise(values))


def longest_common_length(left, right) -> int:
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for j, right_item in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_item == right_item
                else max(prev_row[j + 1], row[j])
            )
    return row[-1]


@given(st.lists(st.integers(0, 6), max_size=9))
def test_increasing_subsequence_has_maximum_length(values):
    subsequence = longest_increasing_subsequence(list(enumerate(values)))
    assert rises([i for i, _ in subsequence]) and rises(
        [value for _, value in subsequence]
    )
    assert not any(map(rises, combinations(values, len(subsequence) + 1)))


@given(
    st.lists(st.integers(0, 5), max_size=25), st.lists(st.integers(0, 5), max_size=25)
)
def test_alignment_is_ordered_and_gaps_have_no_common_items(left, right):
    pairs = align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert len(pairs) <= lcs_length(left, right) == longest_common_length(left, right)
    for (i, j), (next_i, next_j) in pairwise(
        [(-1, -1), *pairs, (len(left), len(right))]
    ):
        assert i < next_i and j < next_j
        assert not set(left[i + 1 : next_i]) & set(right[j + 1 : next_j])


@given(st.permutations(range(12)), st.permutations(range(3, 15)))
def test_alignment_of_unique_items_is_a_longest_common_subsequence(left, right):
    assert len(align(left, right)) == longest_common_length(left, right)


@pytest.mark.parametrize(
    ("name", "wording"), TEMPLATES, ids=[name for name, _ in TEMPLATES]
)
def test_each_template_matches_only_its_own_license(name, wording):
    (match,) = scan_licenses(f"{make_prose(40, 1)}\n{wording}\n{make_prose(40, 2)}")
    assert (match["license"], match["coverage"]) == (name, 1.0)


def test_span_uses_character_offsets_in_commented_uppercase_text():
    commented = MIT.upper().replace("\n", "\n * ")
    text = f"é😀 the software {make_prose(30, 1)} /* {commented} */"
    (match,) = scan_licenses(text)
    assert text[match["start"] : match["end"]] == commented.removesuffix(".")


def test_coverage_decreases_with_edits_and_depends_on_word_order():
    words = MIT.replace("and/or", "and or").split()
    edited = [
        f"other{i} words" if i % 10 == 5 else word for i, word in enumerate(words)
    ]
    (match,) = scan_licenses(" ".join(edited))
    assert match["coverage"] == pytest.approx(1 - len(words[5::10]) / len(words))
    assert scan_licenses(" ".join(words[: len(words) // 2])) == []
    assert scan_licenses(" ".join(random.Random(0).sample(words, len(words)))) == []


def test_short_notices_do_not_match_scattered_or_wrong_words():
    assert (
        scan_licenses(f" {make_prose(20, 1)} ".join(["under", "the", "MIT", "License"]))
        == []
    )
    assert scan_licenses("under the GNU General Public License, version 7") == []


def test_detects_multiple_and_repeated_licenses_after_long_text():
    matches = scan_licenses(
        f"{LONG_TEXT} {MIT} {MIT} All rights reserved. {STANDARD_TEXTS['ISC']}"
    )
    names = ["MIT", "MIT", "ISC", "LicenseRef-All-Rights-Reserved"]
    assert [(match["license"], match["coverage"]) for match in matches] == [
        (n, 1.0) for n in names
    ]


def test_detects_license_from_spdx_identifier():
    (match,) = scan_licenses(
        "// SPDX-License-Identifier: LGPL-2.1-or-later\nint main() { return 0; }"
    )
    assert (match["license"], match["start"]) == ("LGPL-2.1", 3)


def test_custom_templates_break_ties_by_name_and_must_contain_words():
    (match,) = scan_licenses("do share", [("B", "do share"), ("A", "Do, share")])
    assert match["license"] == "A"
    with pytest.raises(ValueError, match="has no words"):
        scan_licenses("text", [("A", "...")])


def test_query_detects_sample_notices_without_false_positives(
    spark, sample_dir, sample_texts
):
    notices = {
        "MIT": "under the mit license",
        "Apache-2.0": "under the apache license, version 2.0",
        "GPL-3.0": "under the gnu general public license, version 3",
        "CC-BY-NC-4.0": "under cc by-nc 4.0",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
    }
    rows = queries.license_scan(spark, sample_dir).collect()
    assert {row.license for row in rows} == {*notices, None}
    for row in rows:
        text = sample_texts[row.doc_id].lower()
        detected = {match.license for match in row.license_matches}
        assert detected >= {name for name, notice in notices.items() if notice in text}
        assert not detected or "under" in text or "reserved" in text


def test_edge_case_rows_have_no_license_and_require_no_shuffle(odd_docs, no_docs):
    scanned = with_licenses(odd_docs.withColumn("license", lit(1)))
    assert scanned.columns == [
        *odd_docs.columns,
        "license",
        "coverage",
        "license_matches",
    ]
    assert [row[-3:] for row in scanned.collect()] == [
        (None, 0.0, [])
    ] * odd_docs.count()
    assert "Exchange" not in get_executed_plan(scanned)
    assert with_licenses(no_docs).collect() == []
