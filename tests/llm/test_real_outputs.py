"""Outputs beyond counts and digests: cleaned texts, token ids, places of archived records."""

from __future__ import annotations

import glob
import gzip
from urllib.parse import unquote, urlparse

from pyspark.sql import functions as F

from innsight.llm.captures import capture_history
from innsight.llm.line_rules import without_shared_lines
from innsight.llm.prefix_bpe import decoded_texts, token_ids
from innsight.llm.vocabulary import vocabulary_path


def test_shared_lines_leave_their_texts(spark):
    rows = [(i, f"Home |  MENU\n\nstory number {i}\nthe end {i % 7}", "news", "extra") for i in range(12)]
    rows += [(3, rows[3][1], "news", "extra"), (50, "Home | menu\nkept here", None, "x"), (51, None, "news", "x"),
             (None, "home | menu\nno id", "news", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, line string")
    found = map(tuple, without_shared_lines(documents).collect())
    expected = [(i, text.split("\n", 1)[1] if text and source else text, source, line) for i, text, source, line in rows]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_token_ids_equal_the_library_and_decode_to_the_text(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary_path())
    texts = [None, "", "it's  done\n", "日本語 ½ 😀", "a" * 5000, "<|endoftext|>"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens = token_ids(documents)
    ids = {r["doc_id"]: r["ids"] for r in tokens.collect()}
    assert ids == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert dict(map(tuple, decoded_texts(tokens).collect())) == {i: t or "" for i, t in enumerate(texts)}


def test_index_entries_locate_their_records(spark, scratch_dir):
    html = ["<p>one</p>", None, "two\r\n\r\nWARC/1.1\r\n\r\nthree ½", "<p>one</p>", ""]
    pages = spark.createDataFrame([(i, f"http://a.org/{i % 3}", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string").repartition(2)
    rows = capture_history(pages, f"{scratch_dir}/captures", F.timestamp_seconds("page_id")).collect()
    assert {r["page_id"] for r in rows} == set(range(len(html))) and glob.glob(f"{scratch_dir}/captures/*.gz")
    for r in rows:
        with gzip.open(unquote(urlparse(r["archive"]).path)) as archive:
            archive.seek(r["archive_offset"])
            head = archive.read(2000).partition(b"\r\n\r\n")[0].decode()
        assert head.startswith("WARC/1.1\r\n") and f"WARC-Record-ID: <urn:page:{r['page_id']}>" in head
        assert ("WARC-Profile: " in head) == (r["record_type"] == "revisit")
