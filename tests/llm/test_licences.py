"""Tests for licence detection. The notices are test data and do not apply to this repository."""

from itertools import pairwise

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from stayrank.llm import jobs
from stayrank.llm.licence_spans import TemplateAligner
from stayrank.llm.licences import (
    PARAGRAPH_BREAK,
    _sample_background,
    fit_licence_model,
    scan_licences,
)
from tests.helpers import column, count_shuffles
from tests.llm.corpus import VERY_LONG_TEXT, documents, uses_python

SAMPLE_NOTICES = {
    "Released under the MIT License": "mit",
    "Licensed under the Apache License": "apache",
    "licensed under the GNU General Public License": "gpl",
    "Licensed under CC BY-NC": "cc-by-nc",
    "All rights reserved": "proprietary",
    "": "none",
}

UNSEEN_WORDINGS = {
    "SPDX-License-Identifier: Apache-2.0": "apache",
    "Copyright 2020 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "Content is available under CC BY-SA 3.0 unless otherwise noted.": "cc-by-sa",
    "This work is licenced under the GNU General Public Licence, version 2.": "gpl",
    "You can redistribute it and/or modify\nit under the terms of the GNU Lesser\nGeneral Public License.": "lgpl",
    "Released under the MIT License.\nThe logo is licensed under CC BY-ND 4.0.": "mixed",
    "Licensed under the Harbour Public License.": "unknown",
    "Er geht mit dem Hund spazieren.": "none",
    "We walked across the commons to the public library.": "none",
}

CREATIVE_COMMONS = "This work is licensed under a Creative Commons Attribution-{} 4.0 International License."

# Texts where a bag-of-words match suggests different licence families from the confirmed ones.
MISLEADING_WORDINGS = {
    CREATIVE_COMMONS.format("NonCommercial-ShareAlike"): ["cc-by-nc"],
    CREATIVE_COMMONS.format("NonCommercial-NoDerivatives"): ["cc-by-nc"],
    CREATIVE_COMMONS.format("Share Alike Non-Commercial"): ["cc-by-nc"],
    "Licensed under a Creative Commons Attribution, Non-Commercial and No Derivatives licence.": [
        "cc-by-nc"
    ],
    "Licensed under Attribution-NonCommercial 4.0 International (CC BY-NC 4.0).": [
        "cc-by-nc"
    ],
    "CC BY-NC-SA 4.0": ["cc-by-nc"],
    "The MIT License is short.": [],
    "This work is not in the public domain.": [],
    "The manual isn't licensed under the MIT License.": [],
    "Do not copy, all rights reserved.": ["proprietary"],
    "All the rights of the tenant are reserved to the court, and all rights of way stay open.": [],
    "The terms of the MIT License are shorter than those of the GNU General Public License.": [],
    "The code is released under the MIT License. The data is licensed under CC BY-NC 4.0.": [
        "cc-by-nc",
        "mit",
    ],
    "License: MIT for code and CC BY-NC for data.": ["cc-by-nc", "mit"],
    "Released under the MIT License. Tested on Linux and BSD.": ["mit"],
    "No longer available under the GPL, but under the Apache License.": ["apache"],
    "All rights reserved.\n\nRedistributions of source code must retain the above copyright notice.": [
        "bsd"
    ],
    "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nYou may convey a copy under the GNU GPL.": [
        "lgpl"
    ],
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_licence_model(jobs.read(spark, sample_dir, "documents"))


def test_detects_sample_notices_without_false_positives(spark, sample_dir, model):
    scanned = scan_licences(jobs.read(spark, sample_dir, "documents"), model)
    assert count_shuffles(scanned) == 0 and not uses_python(scanned)
    actual = scanned.select(
        F.regexp_extract("text", "|".join(filter(None, SAMPLE_NOTICES)), 0), "licence"
    ).distinct()
    assert sorted(map(tuple, actual.collect())) == sorted(SAMPLE_NOTICES.items())


def test_classifies_unseen_wordings(spark, model):
    scanned = scan_licences(documents(spark, UNSEEN_WORDINGS), model)
    assert dict(scanned.select("text", "licence").collect()) == UNSEEN_WORDINGS


def test_family_confirmation_requires_ordered_template_alignment(spark, model):
    scanned = scan_licences(documents(spark, MISLEADING_WORDINGS), model)
    assert dict(scanned.select("text", "families").collect()) == MISLEADING_WORDINGS


def test_alignments_match_hand_computed_scores_and_spans(spark):
    aligner = TemplateAligner.compile(
        spark, {"club": ["one two three [club rules] four five six seven"]}
    )
    edited = "one two new three, the club rules four five six"
    expected = {
        "So one two three club rules four five six seven go": [
            (1, "one two three club rules four five six seven")
        ],
        edited: [(1 - 1.5 / 8, edited)],
        "not one two three club rules": [(0, "one two three club rules")],
        "one two three club house rules four five six seven": [],
        "one two three club. Rules four five six seven": [],
    }
    actual = (
        documents(spark, expected)
        .select("text", aligner.spans(F.col("text")))
        .collect()
    )
    assert {
        text: [(span.template_match, span.span) for span in spans]
        for text, spans in actual
    } == expected


def test_probabilities_match_python_reference(spark, sample_dir, model):
    synthetic_docs = documents(spark, UNSEEN_WORDINGS | MISLEADING_WORDINGS)
    for row in scan_licences(
        jobs.read(spark, sample_dir, "documents").union(synthetic_docs), model
    ).collect():
        for index, paragraph in enumerate(regex.split(PARAGRAPH_BREAK, row.text)):
            words = regex.findall(
                r"\p{L}[\p{L}0-9]*", paragraph.lower().replace("licenc", "licens")
            )
            ngrams = {*words, *map(" ".join, pairwise(words))} & model.weights.keys()
            logits = (
                np.sum([model.bias, *map(model.weights.get, ngrams)], axis=0)
                / model.temperature
            )
            logits[model.classes.index("unknown")] += model.unknown_offset
            odds = dict(zip(model.classes, np.exp(logits - logits.max()), strict=True))
            notices = [notice for notice in row.notices if notice.paragraph == index]
            assert bool(notices) == (odds["none"] < 1)
            other_odds = sum(
                odds[label]
                for label in odds.keys() - {notice.family for notice in notices}
            )
            for notice in notices:
                assert notice.probability == pytest.approx(
                    odds[notice.family] / (odds[notice.family] + other_odds)
                )


def test_locates_and_confirms_notice_at_end_of_long_text(spark, model):
    text = VERY_LONG_TEXT.replace("\n", ".\n") + ".\n\nReleased under the MIT License."
    ((notice,),) = column(scan_licences(documents(spark, [text]), model), "notices")
    assert (
        notice.paragraph,
        notice.family,
        notice.template_match,
        notice.confirmed,
    ) == (600, "mit", 1.0, True)
    assert 0.8 < notice.probability <= 1


def test_prediction_without_matching_template_is_not_confirmed(spark, model):
    (row,) = scan_licences(
        documents(spark, ["Redistribution and use in source and binary forms"]), model
    ).collect()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("bsd", False)
    ]
    assert (row.families, row.licence) == ([], "none")


def test_background_paragraphs_are_not_truncated(spark):
    words = ["harbour"] * 1_000 + ["lighthouse"]
    assert sorted(
        column(
            _sample_background(documents(spark, [" ".join(words)]), "text", 10),
            "context",
        )
    ) == [[], words]


def test_edge_case_rows_have_no_licence(odd_docs, model):
    assert (
        column(scan_licences(odd_docs, model), "licence") == ["none"] * odd_docs.count()
    )


@pytest.mark.parametrize("which", ["odd", "empty"])
def test_fits_custom_families_on_edge_case_or_empty_corpus(
    spark, odd_docs, no_docs, which
):
    model = fit_licence_model(
        odd_docs if which == "odd" else no_docs,
        {"house": ["For members of the club only"]},
    )
    scanned = scan_licences(
        documents(spark, ["For members of the club only.", "A walk in the park."]),
        model,
    )
    assert column(scanned, "licence") == ["house", "none"]
    assert scan_licences(no_docs, model).collect() == []
