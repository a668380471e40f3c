"""Licence notices of one sentence, and whole notices with altered conditions."""

from __future__ import annotations

import pytest

from innsight.llm.licences import TEMPLATES, all_templates, scan


@pytest.mark.parametrize("text, label", [
    ("Released under the MIT License.", "mit-sentence"),
    ("Licensed under the Apache License, Version 2.0.", "apache-2.0-sentence"),
    ("This work is licensed under the GNU General Public License, version 3.", "gpl-3.0-sentence"),
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc-4.0-sentence"),
])
def test_sentences_keep_version_and_variant(text, label):
    *_, labels, score = scan(f"Some words. {text} More words.", all_templates())
    assert label in labels.split(",") and labels.count("sentence") == 1 and score == 1.0


@pytest.mark.parametrize("label, condition", [("mit-notice", "shall be included"), ("bsd-notice", "must reproduce")])
def test_altered_conditions_are_another_notice(label, condition):
    text = TEMPLATES[label].replace("[[", "").replace("]]", "").replace("1|a", "1").replace("2|b", "2")
    assert label in scan(text, all_templates())[-2]
    assert label not in scan(text.replace(condition, "need not be kept"), all_templates())[-2]
