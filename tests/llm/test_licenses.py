"""Licence names, kinds and versions in whole texts, headers and notices. All other texts are made up."""

import pytest

from shoppulse.llm import licenses
from shoppulse.llm.license_texts import HEADERS, LICENSES
from tests.llm.test_texts import prose


def names(documents, texts):
    found = [[] for _ in texts]
    for row in licenses.find_licenses(documents(enumerate(texts))).orderBy("doc_id", "start").collect():
        found[row.doc_id].append(row.license)
    return found


def plain(text):
    return text.replace("«", "").replace("»", "")


def test_whole_texts_get_their_names(documents):
    texts = [f"{prose(k, 40)}\n{plain(text)}\n{prose(-k, 40)}" for k, text in enumerate(LICENSES.values())]
    assert names(documents, texts) == [[name] for name in LICENSES]


def test_altered_texts_get_their_names(documents):
    """Every twelfth word is another one, unless it belongs to the title."""
    texts = []
    for text in LICENSES.values():
        title = text.partition("»")[0].count(" ") + 30 if "»" in text else 0
        texts.append(" ".join("changed" if k % 12 == 11 and k > title else word for k, word in enumerate(plain(text).split())))
    assert names(documents, texts) == [[name] for name in LICENSES]


def test_headers_get_their_names(documents):
    assert names(documents, [f"{prose(k, 9)} {plain(text)}" for k, (_, text) in enumerate(HEADERS)]) == [[name] for name, _ in HEADERS]


NOTICES = {
    "Licensed under CC BY 4.0.": "CC BY 4.0",
    "Licensed under CC BY-NC 4.0.": "CC BY-NC 4.0",
    "CC text. Released under CC BY-SA 4.0!": "CC BY-SA 4.0",
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.": "CC BY-NC-SA 3.0",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "It is distributed under the terms of the GNU Lesser General Public License, version 2.1 or later.": "LGPL-2.1",
    "Available under the GNU General Public License.": "GPL",
    "Released under the BSD License.": "BSD",
    "Released under the MIT License.": "MIT",
    "licensed under MIT": "MIT",
    "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the Mozilla Public License 2.0": "MPL-2.0",
}


def test_notices_get_their_names(documents):
    expected = [[f"{name} notice"] for name in NOTICES.values()]
    assert names(documents, [f"{prose(k, 9)}. {text} {prose(-k, 9)}" for k, text in enumerate(NOTICES)]) == expected


@pytest.mark.parametrize("text", ["Released under the Foo License.", "a license of the city", "under general public pressure", "rights reserved", "MIT"])
def test_other_sentences_are_no_licences(documents, text):
    assert names(documents, [text]) == [[]]


def test_odd_tables(documents):
    notice = "All rights reserved."
    found = licenses.find_licenses(documents([(1, notice), (1, notice), (None, notice), (2, None), (3, ""), (4, "x" * 100_000 + " " + notice * 3)])).collect()
    assert sorted((str(row.doc_id), row.coverage) for row in found) == [("1", 1.0), ("1", 1.0), ("4", 1.0), ("4", 1.0), ("4", 1.0), ("None", 1.0)]
    assert licenses.find_licenses(documents([])).count() == 0
