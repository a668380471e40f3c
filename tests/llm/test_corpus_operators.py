"""Corpus operators against brute-force versions and exact round trips, on rows made up for the tests."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re
import struct
import zlib

import pytest
from pyspark.sql import functions as F

from innsight.llm import captures, licences, near_duplicates
from innsight.llm.exact_duplicates import exact_duplicates
from innsight.llm.languages import UNKNOWN, identify_languages
from innsight.llm.line_rules import quality_rules
from innsight.llm.prefix_bpe import token_digests
from innsight.llm.private_data import learn_rule, private_data, redacted, score_limits, with_private_spans
from innsight.llm.section_tokens import section_tokens
from innsight.llm.sequence_packing import pack_documents
from innsight.llm.vocabulary import vocabulary_path

TEXTS = [
    None, "", " ", "a", "one two  three", "one\ttwo three", "line\n\nline\n a b", "x " * 3000, "y" * 20_000,
    "a b c d e f g h " * 4, "it's  don't\r\n 日本語 ½² 😀", "<|endoftext|> written out", "# $ % & | < >",
    # Invented addresses and numbers.
    "mail a@b.co_x@d.com or 10.0.0.256 and 10.0.0.25", "card 4111 1111 1111 1111, call +1 (555) 555-1234",
    "under the MIT License and the GNU General Public License", "cc by cc by apache license",
]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(4)
    words = ["alpha", "beta", "Gamma,", "delta.\n", "eps", "1.2.3.4", "zeta"]
    more = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    return list(enumerate(TEXTS + more + more[:5]))


@pytest.fixture(scope="module")
def documents(spark, texts):
    # Columns named like results must not get in the way.
    rows = [(i, t, "en" if i % 3 else None, "s", 1.0, "x") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, bits string")


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary_path())


def test_tokens_equal_the_library(documents, texts):
    found, library = by_id(token_digests(documents)), tokenizer()
    for i, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["n_tokens"] == len(ids)
        assert found[i]["ids_sha256"] == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_section_tokens_add_up_and_follow_first_characters(documents, texts):
    sections, library = collections.defaultdict(list), tokenizer()
    for row in section_tokens(documents).orderBy("doc_id", "section").collect():
        sections[row["doc_id"]].append(row)
    for i, text in texts:
        text = text or ""
        assert "".join(text[s["start"]: s["end"]] for s in sections[i]) == text
        assert sum(s["n_tokens"] for s in sections[i]) == len(library.encode(text, add_special_tokens=False).ids)
    assert [s["n_tokens"] for s in sections[0]] == [0]


def test_packing_places_every_token_once(documents, texts):
    library, limit = tokenizer(), 256
    rows = pack_documents(documents, limit).collect()
    for i, text in texts:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert sum(r["length"] for r in pieces) == len(ids) and all(r["length"] == limit for r in pieces[1:])
        for r in pieces:
            part = ids[r["start"]: r["start"] + r["length"]]
            assert r["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
    bins = collections.defaultdict(list)
    for r in rows:
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in bins.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= limit
    assert len(bins) <= -(-sum(r["length"] for r in rows) // limit) + 1


def test_exact_duplicates_with_and_without_history(spark, documents, texts):
    def plain(text):
        return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")

    groups = collections.defaultdict(list)
    for i, text in texts:
        groups[plain(text)].append(i)
    found = by_id(exact_duplicates(documents))
    for i, text in texts:
        same = groups[plain(text)]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (min(same), len(same), i == min(same))
    history = spark.createDataFrame([(-5, "one two three"), (-6, None)], "doc_id long, text string")
    found = by_id(exact_duplicates(documents, history))
    assert found[4]["keep_id"] == -5 and found[0]["keep_id"] == -6 and found[3]["keep_id"] == 3
    assert {i for i, r in found.items() if r["kept"]} == {min(g) for t, g in groups.items() if t not in ("", "one two three")}


def test_near_duplicates_equal_brute_force(spark, documents, texts):
    prints = {i: near_duplicates.fingerprint(t or "") % 2**64 for i, t in texts}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if bin(prints[a] ^ prints[b]).count("1") <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    found = by_id(near_duplicates.near_duplicate_groups(documents))
    assert {i: r["component_id"] for i, r in found.items()} == root
    assert all(r["fingerprint"] == f"{prints[i]:016x}" for i, r in found.items())


def test_crowded_blocks_give_the_same_groups(spark, monkeypatch):
    rng = random.Random(2)
    values = {0} | {sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 2, 3, 4, 5) for _ in range(30)}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "bits long")
    results = []
    for crowd in (1000, 3):
        monkeypatch.setattr(near_duplicates, "CROWD", crowd)
        links = near_duplicates.fingerprint_links(prints)
        results.append(sorted(map(tuple, near_duplicates.connected(links).collect())))
    assert results[0] == results[1] and len(results[0]) > 30


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"aa": ["lo", "mi", "ra"], "bb": ["tek", "zun", "ov"], "cc": ["she", "thi", "ing"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang)
            for i, lang in enumerate(list(parts) * 60)]
    rows += [(900, None, "aa"), (901, "½ ² ①", "bb"), (902, "", None)]
    found = by_id(identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[:-3])
    assert {found[i]["lang_pred"] for i in (900, 901, 902)} == {UNKNOWN}
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in found.items())


def test_quality_counts_equal_brute_force(documents, texts):
    found = by_id(quality_rules(documents))
    for i, text in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k: k + 8]) for k in range(len(words) - 7)]
        seen = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_shared_lines_deplete_documents(spark):
    menu = " ".join(f"entry{k}" for k in range(20))
    body = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(12)]
    rows = [(i, f"{menu}\n{body[i]}" if i < 8 else f"{menu}\nx{i}", "host") for i in range(12)]
    found = by_id(quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), most=10))
    assert {i for i, r in found.items() if r["kept"]} == set(range(8)) and found[0]["shared_words"] == 20


def test_private_data_and_redaction(documents, texts):
    found = by_id(private_data(documents))
    address, numbers = TEXTS[13], TEXTS[14]
    spans = f"email:5:11,email:11:19,ip:{address.index('10.0.0.25', 30)}:{len(address)}"
    assert found[13]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
    assert (found[14]["n_card"], found[14]["n_phone"]) == (1, 1)
    clean = by_id(with_private_spans(documents, None).select("doc_id", redacted(F.col("text"), "spans").alias("t")))
    assert clean[14]["t"] == "card [card], call [phone]" and clean[0]["t"] is None and clean[3]["t"] == "a"
    assert numbers.startswith("card 4111")


def test_credentials_are_replaced_whole(spark):
    # Invented credentials: one longer than most, one with an address and one with a card number inside.
    values = ["eyJ0" + "aB3." * 200, "x7!joe@mail.example.com#tail9", "q-4111111111111111-tail"]
    rows = [(i, f"so password = {v} ends") for i, v in enumerate(values)] + [(3, "write to joe@mail.example.com. The end")]
    found = with_private_spans(spark.createDataFrame(rows, "doc_id long, text string"), "c.kind = 'secret' or c.kind = 'address'")
    clean = by_id(found.select("doc_id", redacted(F.col("text"), "spans").alias("t")))
    assert [clean[i]["t"] for i in range(4)] == ["so [secret] ends"] * 3 + ["write to [email]. The end"]


def test_private_spans_beyond_the_strict_rules(spark):
    # Invented personal data, among many plain addresses and numbers that are not personal.
    hidden = ["joe [at] mail [dot] com", "(030) 555-1234", "078-05-1120", "4111111111111111 5500005555555559"]
    rows = [(i, f"to {h} now") for i, h in enumerate(hidden)] + [(4, "phone: 30 5550 1234"), (5, "on 2024-01-05 12:30")]
    rows += [(i, f"write to a{i}@b.com by 2024-02-{i % 28 + 1:02d} 10:15, part {i * 7919 + 10**7}") for i in range(10, 90)]
    expected = ["to [address] now", "to [number] now", "to [number] now", "to [number] [number] now", "phone: [number]",
                "on 2024-01-05 12:30"]
    for some in (rows, rows[:1]):
        docs = spark.createDataFrame(some, "doc_id long, text string")
        found = with_private_spans(docs, learn_rule(docs)).select("doc_id", redacted(F.col("text"), "spans").alias("t"))
        clean = [r["t"] for r in found.orderBy("doc_id").collect()]
        assert clean[:6] == expected[: len(some)]
        assert all(t == row[1].replace(f"a{row[0]}@b.com", "[email]") for t, row in zip(clean[6:], some[6:]))


def test_score_limits_of_kinds():
    steps = [("number", 0.9, 95.0, 100.0), ("secret", 0.7, 1.0, 9.0), ("number", 0.1, 0.0, 5.0)]
    assert score_limits(steps) == {"address": 0.8, "number": 0.5, "secret": 0.8}


def test_licence_phrases_and_templates(documents):
    found = by_id(licences.licence_notices(documents))
    assert found[15]["labels"] == "gpl,mit" and found[15]["n_base"] == 2
    assert (found[16]["first_word"], found[16]["last_word"], found[16]["base_labels"]) == (0, 4, "apache,cc-by")
    assert found[0]["n_words"] == 0 and found[0]["first_word"] is None
    template = licences.Template("use of {{2}} is [[freely|widely]] allowed here")
    for text, accepted in [("use of it is allowed here", True), ("x Use of my tool is widely allowed here y", True),
                           ("use of my own tool is allowed here", False), ("use of it is not allowed here", False)]:
        words = licences.words_of(text)
        assert template.found(words, b" " + b" ".join(words) + b" ") == accepted


def test_archives_round_trip_in_order(spark, scratch_dir):
    html = ["<p>a\r\n\r\nWARC/1.1\r\n\r\n", "", None, "é\r\n", "same", "same", "same", "\r\n\r\n\r\n"] * 3
    rows = [(i, None if i == 3 else f"http://www.site{i % 4}.example/p{i % 5}", h, i) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest long").repartition(3)
    found = captures.capture_history(pages, os.path.join(scratch_dir, "warc"), F.timestamp_seconds("page_id")).collect()
    last = {h or "": i for i, h in enumerate(html)}
    for r in found:
        payload = html[r["page_id"]] or ""
        winner = last[payload]
        assert r["payload_bytes"] == len(payload.encode())
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (
            ("response", None) if winner == r["page_id"] else ("revisit", winner))
    keys = [(r["url_key"], r["timestamp"], r["page_id"]) for r in found]
    assert len(keys) == len(html) and keys == sorted(keys)


def test_empty_tables(spark, documents, scratch_dir):
    none = documents.limit(0)
    for job in (token_digests, section_tokens, pack_documents, exact_duplicates, near_duplicates.near_duplicate_groups,
                identify_languages, quality_rules, private_data, licences.licence_notices):
        assert job(none).count() == 0, job.__name__
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert captures.capture_history(pages, os.path.join(scratch_dir, "none"), F.timestamp_seconds("page_id")).count() == 0
