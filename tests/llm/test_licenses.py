"""Test license matching against brute-force Dice coefficients for every line and template."""

import re
import textwrap
from itertools import pairwise

import pytest

from subtide.llm import queries
from subtide.llm.license_templates import LICENSE_TEXTS, standard_templates
from subtide.llm.licenses import find_licenses
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import documents, read_sample_rows, generate_text

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def bigrams(text: str) -> set:
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def dice(left: set, right: set) -> float:
    return 2 * len(left & right) / (len(left) + len(right))


def test_job_matches_brute_force_line_comparison(spark, sample_dir, capsys):
    templates = [
        (name, bigrams(text))
        for name, text in collect_tuples(standard_templates(spark))
    ]
    result = queries.document_licenses(spark, sample_dir)
    actual = dict(collect_tuples(result, "doc_id", "all_licenses"))
    expected = {}
    for doc in read_sample_rows(sample_dir, "documents"):
        line_bigrams = map(bigrams, doc["text"].split("\n"))
        best_matches = (
            max((dice(line, template), name) for name, template in templates)
            for line in line_bigrams
        )
        expected[doc["doc_id"]] = ",".join(
            sorted({name for score, name in best_matches if score >= 0.8})
        )
    assert actual == expected and len(set(actual.values())) > 4
    result.explain()
    assert not re.search("Python|Arrow|NestedLoop", capsys.readouterr().out)


def test_detects_license_texts_and_notices_at_any_position(spark):
    modified_mit = (
        LICENSE_TEXTS["MIT"]
        .replace("any person", "any company or person")
        .replace("merge, ", "")
    )
    header = textwrap.indent(textwrap.fill(modified_mit.upper(), 50), " * ")
    cases = [
        (1, f"/* Copyright someone\n{header}\n */ {generate_text(1, 300)}", ["MIT"]),
        (2, LICENSE_TEXTS["BSD-3-Clause"], ["BSD-3-Clause"]),
        (3, LICENSE_TEXTS["BSD-2-Clause"], ["BSD-2-Clause"]),
        (
            4,
            "All rights reserved. Licensed under CC BY-NC-SA 4.0",
            [ALL_RIGHTS_RESERVED, "CC-BY-NC-SA-4.0"],
        ),
        (
            5,
            "This work is licensed under the GNU General Public License, version 2.",
            ["GPL-2.0"],
        ),
        (6, "This work is licensed under the Unheard License.", []),
        (
            7,
            f"{generate_text(2, 50_000)} released under the MIT license {generate_text(3, 9)}",
            ["MIT"],
        ),
        *[(8, "All rights reserved; all rights reserved.", [ALL_RIGHTS_RESERVED] * 2)]
        * 2,
        (8, "the same id, no notice", []),
        (None, "all rights reserved", [ALL_RIGHTS_RESERVED]),
        (9, None, []),
        (10, "", []),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    actual = collect_tuples(
        find_licenses(docs), "doc_id", "licenses.license", "licenses.dice"
    )
    assert_same_rows(
        [row[:2] for row in actual], [(case[0], case[2]) for case in cases]
    )
    scores_by_doc = {doc_id: scores for doc_id, _, scores in actual}
    assert scores_by_doc[1] == [
        pytest.approx(dice(bigrams(modified_mit), bigrams(LICENSE_TEXTS["MIT"])))
    ]


def test_handles_custom_templates_ties_and_empty_tables(spark):
    terms = "do as you please with this"
    template_rows = [
        ("B", terms),
        ("A", terms),
        (None, terms),
        ("short", "do as"),
        ("none", None),
    ]
    templates = spark.createDataFrame(template_rows, "license string, text string")
    docs = documents(spark, [(1, f"Well, {terms}!")])
    assert collect_tuples(find_licenses(docs, templates), "licenses") == [
        ([(1, 7, "A", 1.0)],)
    ]
    assert collect_tuples(find_licenses(docs, templates.limit(0)), "licenses") == [
        ([],)
    ]
    assert find_licenses(documents(spark, []), templates).collect() == []


def test_detects_partial_licenses_embedded_in_text(spark):
    words = LICENSE_TEXTS["MIT"].split()
    num_removed = len(words) * 3 // 10
    variants = [
        words[:-num_removed],
        words[num_removed:],
        words[:50] + words[50 + num_removed :],
    ]
    passages = [" ".join(variant) for variant in variants]
    rows = [
        (n, f"{generate_text(n, 200)} {text} {generate_text(9, 200)}")
        for n, text in enumerate(passages)
    ]
    actual = collect_tuples(
        find_licenses(documents(spark, rows)), "doc_id", "inline(licenses)"
    )
    scores = [dice(bigrams(text), bigrams(LICENSE_TEXTS["MIT"])) for text in passages]
    assert min(scores) >= 0.8
    expected = [(n, "MIT", score) for n, score in enumerate(scores)]
    assert_same_rows([(row[0], *row[3:]) for row in actual], expected)


def test_detects_embedded_truncated_headers_with_correct_version(spark):
    def truncate_after(name: str, phrase: str) -> str:
        return "".join(LICENSE_TEXTS[name].partition(phrase)[:2])

    gnu_licenses = ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
    versions = {
        name: name.partition("-")[2].removesuffix(".0") for name in gnu_licenses
    }
    headers = {
        **{
            name: f"{truncate_after(name, 'Foundation')}; version {version}."
            for name, version in versions.items()
        },
        "ISC": truncate_after("ISC", "above copyright notice"),
        "MPL-2.0": truncate_after("MPL-2.0", "with this file"),
    }
    texts = (
        f"{generate_text(1, 60)} {header} {generate_text(2, 60)}"
        for header in headers.values()
    )
    actual = collect_tuples(
        find_licenses(documents(spark, enumerate(texts))), "doc_id", "inline(licenses)"
    )
    expected = [
        (n, 60, name, dice(bigrams(header), bigrams(LICENSE_TEXTS[name])))
        for n, (name, header) in enumerate(headers.items())
    ]
    assert_same_rows([(*row[:2], *row[3:]) for row in actual], expected)


def test_distinguishes_gnu_license_headers(spark):
    names = {
        "GPL-3.0": "General",
        "LGPL-3.0": "Lesser General",
        "AGPL-3.0": "Affero General",
    }
    headers = [
        LICENSE_TEXTS["GPL-3.0"].replace("General", name) for name in names.values()
    ]
    result = find_licenses(documents(spark, enumerate(headers))).orderBy("doc_id")
    assert collect_tuples(result, "licenses.license") == [
        ([spdx_id],) for spdx_id in names
    ]
