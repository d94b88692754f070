"""Operators on texts against the library, brute force or exact round trips. All texts are made up."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoppulse.llm import bpe, licenses, line_dedup, near_dedup, pii, quality, token_files, toxicity
from shoppulse.llm.license_texts import LICENSES

ODD = [None, "", " \n\t ", "It's 12 o'clock, SIR!", "Ünï É é ΑΣ 漢字 😀 “quoted”", "<|endoftext|>x", "x" * 3000, "word " * 4000, "a\x00b"]


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeioubcdfgklmnprst") for _ in range(pick.randint(2, 9))) for _ in range(words))


def test_bpe_agrees_with_the_library(spark, documents, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    texts = ODD + [prose(k, 300) for k in range(20)]
    coded = bpe.encode_documents(documents(enumerate(texts)), tokenizer).collect()
    for row in coded:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded_text == library.decode(ids, skip_special_tokens=False)
        assert row.size == "kept"
    assert bpe.encode_documents(documents([]), tokenizer).count() == 0


def test_guesses_that_pass_the_check_are_exact(tokenizer):
    encoder = bpe.BpeEncoder(tokenizer)
    for piece in prose(1, 500).split() + ["aaaaaaaaaa", "abababab"]:
        assert np.frombuffer(encoder.encode([piece])[0], "<u4").tolist() == encoder.merged(piece)


def test_columns_of_ids_decode(spark, tokenizer):
    rows = spark.createDataFrame([([1, None, 10**6, 49407],), (None,), ([],)], "ids array<int>")
    assert [r[0] for r in rows.select(bpe.decode(F.col("ids"), tokenizer)).collect()] == ['" <|endoftext|>', "", ""]


def test_packed_integers_come_back():
    numbers = np.array([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], dtype="<u4")
    for count in range(len(numbers) + 1):
        control, data = token_files.pack(numbers[:count])
        assert token_files.unpack(control, data, count).tolist() == numbers[:count].tolist()


def test_token_files_hold_documents_in_order(spark, documents, tokenizer, scratch):
    library = Tokenizer.from_file(tokenizer)
    rows = [(5, "b"), (None, "n"), (3, "z z"), (5, "a a a")] + [(10 + k, text) for k, text in enumerate(ODD)]
    token_files.write_tokens(documents(rows), scratch + "/t", tokenizer)
    start = 0
    found = sorted(token_files.read_tokens(spark, scratch + "/t").collect(), key=lambda r: r.start)
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, len(ids), ids)
        start += len(ids)


def kept_lines(texts):
    """By definition: a line with words stays unless an earlier one is equal or, if both are long enough, one word away."""
    seen, out = [], []
    for text in texts:
        lines = []
        for line in text.split("\n"):
            words = line.lower().split()
            near = [w for w in seen if w == words or min(len(w), len(words)) >= 10 and line_dedup.one_edit_apart(np.array(w), np.array(words))]
            if not words or not near:
                lines.append(line)
            if words:
                seen.append(words)
        out.append("\n".join(lines))
    return out


def test_lines_one_word_apart_go(documents):
    pick = random.Random(3)
    lines = [prose(k, size) for k, size in enumerate([4, 5, 9, 10, 11, 12, 30, 60])]
    texts = []
    for _ in range(40):
        own = []
        for line in pick.sample(lines, 3):
            words = line.split()
            for _ in range(pick.choice([0, 1, 1, 2])):
                at = pick.randrange(len(words))
                words[at : at + pick.randint(0, 1)] = pick.choice([[], ["new"], ["other"]])
            own.append(" ".join(words))
        texts.append("\n".join(own))
    done = line_dedup.without_repeated_lines(documents(enumerate(texts))).orderBy("document.doc_id").collect()
    assert [row.document.text for row in done] == kept_lines(texts)


def test_short_lines_go_if_they_repeat(documents):
    rows = [(1, "Read more\n\n漢字漢字漢字\nonce"), (2, "read  more\n\n漢字漢字漢字\nread less")]
    done = line_dedup.without_repeated_lines(documents(rows)).orderBy("document.doc_id").collect()
    assert [(r.document.text, r.n_removed) for r in done] == [(rows[0][1], 0), ("\nread less", 2)]


def test_lines_of_odd_rows(documents):
    line = prose(1, 12)
    rows = [(1, line), (1, line), (None, line), (2, None), (3, ""), (4, "\n\n")]
    done = line_dedup.without_repeated_lines(documents(rows)).collect()
    assert sorted((str(r.document.doc_id), str(r.document.text)) for r in done) == sorted([("1", ""), ("1", ""), ("None", line), ("2", "None"), ("3", ""), ("4", "\n\n")])
    assert line_dedup.without_repeated_lines(documents([])).count() == 0


def test_near_duplicates_form_classes(documents):
    base = [prose(k, 200) for k in range(6)]
    rows = [(k, text) for k, text in enumerate(base)]
    for k, text in enumerate(base[:3]):
        words = text.split()
        words[100] = "changed"
        rows += [(10 + k, " ".join(words)), (20 + k, text.upper()), (30 + k, " ".join(words[:120]))]
    rows += [(40, None), (41, ""), (42, "one two"), (43, "One  two"), (None, base[5])]
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(documents(rows)).collect()}
    expected = {doc_id: doc_id for doc_id, _ in rows} | {10: 0, 20: 0, 11: 1, 21: 1, 12: 2, 22: 2, 43: 42, None: 5}
    assert found == expected
    left = [r.doc_id for r in near_dedup.without_near_duplicates(documents(rows + rows[:2])).collect()]
    assert sorted(left) == sorted({v for v in expected.values()})


def test_variants_of_one_original_form_one_class(documents):
    original = prose(0, 400).split()
    rows = [(0, " ".join(original))]
    for k in range(1, 1201):
        words, pick = list(original), random.Random(k)
        for part in range(6):  # 30 of 396 shingles change: 0.86 like the original, about 0.75 like each other
            words[part * 65 + pick.randrange(5, 60)] = f"new{k}x{part}"
        rows.append((k, " ".join(words)))
    assert {r.class_id for r in near_dedup.near_duplicates(documents(rows)).collect()} == {0}


def test_buckets_of_several_classes_give_all_links_across(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 3)
    roots = [0] * 8 + [8] * 5 + [13, 14, 15]
    kinds = [1] * 7 + [2] + [3] * 4 + [2] + [3, 4, 5]  # documents of one kind are alike: 7 and 12, 8 to 11 and 13
    rows = [(band, bytes([k]), bytes([root])) for band in (1, 2) for k, root in enumerate(roots)]
    sets = [(bytes([k]), [10 * kind + i for i in range(9)] + [1000 + k]) for k, kind in enumerate(kinds)]  # 9 of 11 in common
    members, shingles = spark.createDataFrame(rows, "band bigint, node binary, root binary"), spark.createDataFrame(sets, "node binary, shingles array<int>")
    found = near_dedup.components(near_dedup._links_across(members, shingles, 0.8)).collect()
    assert {(row.node[0], row.root[0]) for row in found} == {(0, 0), (8, 0), (13, 0)}


def test_signatures_estimate_weighted_similarity():
    pick = np.random.default_rng(0)
    elements, a = pick.integers(0, 2**63, 300).astype(np.uint64), pick.uniform(0.2, 6, 300)
    b = a * pick.uniform(0.5, 1.5, 300)
    equal = []
    for turn in range(30):
        own = near_dedup.mixed(elements + np.uint64(turn))
        one, other = near_dedup.signatures(np.repeat([0, 1], 300), np.tile(own, 2), np.concatenate([a, b]), 2)
        equal.append((one == other).mean())
    assert abs(np.mean(equal) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_licences_are_found_where_they_stand(documents):
    mit = LICENSES["MIT"]
    altered = re.sub(r"\bfree of charge\b", "gratis", mit)
    text = f"{prose(1, 50)}\nReleased under the MIT License.\n{mit}\n{prose(2, 5)} {altered}"
    found = licenses.find_licenses(documents([(1, text), (2, None), (3, prose(4, 100) + " the license of software")])).collect()
    assert [(r.doc_id, r.license) for r in found] == [(1, "MIT notice"), (1, "MIT"), (1, "MIT")]
    assert text[found[1].start : found[1].end] == mit[:-1] and found[1].coverage == 1 > found[2].coverage > 0.9


def test_patience_alignment_keeps_order():
    assert licenses.align("a b c d e".split(), "a x c d y e".split()) == [(0, 0), (2, 2), (3, 3), (4, 5)]
    assert licenses.align([], ["a"]) == []


def test_repeated_personal_data_is_labelled_alike(documents):
    # Made-up contact details.
    text = "Call +49 171 5550123 or write to mo.ex@example.org. Later: 0171 5550123, or mo.ex again. Order 88120031."
    training = [(k, f"Call +49 171 555{k:04d} or a{k}@example.org from 10.0.0.{k} about {k}{k}7 items of {20000 + k}") for k in range(200)]
    potentials = pii.train(documents(training))
    row = pii.find_personal_data(documents([(1, text), (2, None)]), potentials).orderBy("doc_id").first()
    assert [text[s.start : s.end] for s in row.base] == ["+49 171 5550123", "mo.ex@example.org"]
    assert "0171 5550123" in [text[s.start : s.end] for s in row.spans] and len(row.spans) < 5


def test_oddly_spaced_card_numbers_are_found_alone(documents):
    # Made-up contact details and the card number that is published for tests.
    cards = ["4111 1111 1111 1111", "5500-0000-0000-0004", "340000000000009"]
    training = [(k, f"Call +49 171 555{k:04d} or a{k}@example.org, card {cards[k % 3]}, about {k}{k}7 items of {20000 + k}, order {10**12 + 7 * k}") for k in range(200)]
    potentials = pii.train(documents(training))
    for text in ("Paid by 4111  1111  1111  1111 today", "Paid by 4111. 1111. 1111. 1111 today"):
        base, spans = pii.find(text, potentials)
        assert not base and [(pii.KINDS[kind], text[start:end]) for start, kind, end in spans] == [("card", text[8:-6])]
    assert pii.find("Order 88120031 of 2026-04-03, 12 items", potentials) == ([], [])


@pytest.mark.parametrize("text", ["a@b.c_d@e.f", "@x.y z@", "1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111 1111 1111 4111-1111", "+1 (234) 567-8901 +12", "1" * 5000])
def test_patterns_match_plain_expressions(text):
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"]
    found = [(m.start(), kind, m.end()) for kind, p in enumerate(plain) for m in re.finditer(p, text) if len(text) < 5000 and (kind == 0 or max(map(int, m[0].split("."))) <= 255)]
    assert [span for span in pii.pattern_spans(text) if span[1] < 2] == sorted(found)


def test_quality_statistics_and_outliers(documents):
    repeated = prose(1, 10)
    assert quality.text_statistics(f"{repeated}\n{repeated}\n#a\n\n") == (21, 2 * len(repeated.replace(" ", "")) + 2, 1, 1, 20)
    clean = [(k, prose(k, 60 + k), "en", "a") for k in range(120)]
    junk = [(500, " ".join(word + "###" for word in prose(7, 100).split()), "en", "a"), (501, None, None, None), (502, "short", "en", "a")]
    kept = {r.doc_id: r.kept for r in quality.judged(documents(clean + junk)).collect()}
    assert not any(kept[k] for k in (500, 501, 502)) and sum(kept[k] for k in range(120)) >= 118


def test_toxicity_is_learned_from_positive_labels(spark, documents):
    # "zorgle" and "blurb" stand for insults.
    rows = [(k, prose(k, 60) + (f" {'zorgle' if k % 2 else 'blurb'}!" if k % 5 == 0 else "")) for k in range(1500)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(0, 1500, 3)], "doc_id bigint, toxic int")
    model = toxicity.train(documents(rows), labels)
    right = [(model.score(text) >= 0.5) == (k % 5 == 0) for k, text in rows]
    assert np.mean(right) > 0.95
    assert 0 <= model.score(None) < 0.5 and model.score("") == model.score(None)
    empty = toxicity.train(documents([]), labels.limit(0))
    assert empty.score("zorgle") < 0.5


def test_a_group_with_much_junk_loses_it(documents):
    pick = random.Random(11)
    clean = [prose(k, pick.randint(60, 400)) for k in range(260)]
    junk = [" ".join(pick.choice(["#$%", "|<>|", "&&", "ab*", "x"]) + str(pick.random())[2:9] for _ in range(pick.randint(60, 400))) for _ in range(140)]
    kept = {row.doc_id: row.kept for row in quality.judged(documents(enumerate(clean + junk))).collect()}
    assert sum(kept[k] for k in range(260)) >= 255
    assert sum(kept[k] for k in range(260, 400)) <= 3


def test_long_numbers_are_no_addresses():
    assert pii.pattern_spans(f"1.2.3.{'0' * 5000}4 a@b.c 1.2.3.{'9' * 5000}") == [(0, 1, 5007), (5008, 0, 5013)]
