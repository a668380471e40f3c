"""Web archives of pages and one ordered index over all of them.

Pages are written as WARC records.  Of equal payloads one capture is a response; the
others are revisits that refer to it and keep only the HTTP headers.  Reading the
archives gives an index entry for each record.  Each archive is one run of entries,
sorted by URL key and time; the key space is cut into ranges, and every range merges
its part of all runs with a loser tree, so the index is in order as a whole.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
RANGE_ROWS = 200_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
"""Says that a revisit record leaves out its payload because an earlier record has an equal one."""
ENTRY = ["url_key", "timestamp", "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
         "archive_offset"]
INDEX = [*ENTRY, "archive"]
INDEX_TYPES = ("url_key string, timestamp string, page_id long, payload_bytes long, payload_digest string, "
               "record_type string, refers_to long, archive_offset long, archive string")


def base32_sha1(text: Column) -> Column:
    """SHA-1 in upper-case base32: every five hexadecimal digits make four letters."""
    digits = F.concat(*(F.lpad(F.conv(F.substring(F.sha1(text), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` with the payload's ``digest`` and, for repeats of it, ``refers_to``.

    The largest ``page_id`` of equal payloads is the response, as are all payloads of
    fewer than ``least_bytes`` bytes.  Ids meet by digest without the pages' text.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), base32_sha1(html).alias("digest"))
    ids = pages.filter(F.octet_length("html") >= least_bytes).groupBy("page_id", "digest").agg(F.lit(1).alias("one"))
    last = ids.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    repeats = ids.join(last, "digest").filter("page_id < refers_to").select("page_id", "digest", "refers_to")
    return pages.join(repeats, ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, folder: str, captured_at: Column, least_bytes: int = 0) -> None:
    """Write a record for every page to gzipped WARC files in the new folder ``folder``."""
    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def page(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))

    repeat = F.col("refers_to").isNotNull()
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                     F.octet_length("html"), F.lit(END), F.when(repeat, "").otherwise(F.col("html")))
    records = with_revisits(pages.withColumn("url", F.regexp_replace("url", r"[\x00-\x20]", "%20")), least_bytes)
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(repeat, "revisit").otherwise("response")),
        header("WARC-Record-ID", page("page_id")),
        header("WARC-Date", F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("WARC-Refers-To", page("refers_to")),
        header("WARC-Profile", F.when(repeat, REVISIT_PROFILE)),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        header("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"), "block",
    )
    records.withColumn("block", block).select(record.alias("value")).write.option("lineSep", END).option(
        "compression", "gzip").text(folder)


def url_key(url: str | None) -> str:
    """The URL with its host's labels reversed, so that a site's pages sort together."""
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower()


class RecordReader:
    """Puts WARC records together from an archive's text, cut at every blank line.

    Each comes with the byte at which it starts in the uncompressed archive.
    """

    def __init__(self):
        self.parts: list[bytes] = []
        self.size, self.need, self.offset = 0, 0, 0

    def feed(self, piece: str) -> Iterator[tuple[dict[str, str], bytes, int]]:
        data = (piece + END).encode("utf-8")
        self.parts.append(data)
        self.size += len(data)
        while self.size and self.size >= self.need:
            data = b"".join(self.parts)
            head, end, rest = data.partition(END.encode())
            fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:] if ": " in line)
            length = int(fields.get("Content-Length", 0))
            self.need = len(head) + len(end) + length + len(END)
            if not end or len(data) < self.need:
                self.parts = [data]
                return
            yield fields, rest[:length], self.offset
            self.offset += self.need
            data = data[self.need:]
            self.parts, self.size, self.need = [data], len(data), 0


def entry(fields: dict[str, str], block: bytes, offset: int) -> tuple:
    """Index entry of one record; a response's digest and length are those of its payload as read."""
    def page(name: str) -> int | None:
        return int(fields[name].removeprefix("<urn:page:").rstrip(">")) if name in fields else None

    head, _, payload = block.partition(END.encode())
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(head.rpartition(b": ")[2])
    if kind == "response":
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    time = "".join(c for c in fields.get("WARC-Date", "") if c.isdigit())
    return (url_key(fields.get("WARC-Target-URI")), time, page("WARC-Record-ID"), size, digest, kind,
            page("WARC-Refers-To"), offset)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Index entries of all records in a folder of WARC files, each with its ``archive``."""
    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run, reader = None, RecordReader()
        for batch in batches:
            found = []
            for piece, file in zip(batch["value"], batch["run"]):
                if file != run:
                    run, reader = file, RecordReader()
                found.extend((*entry(*record), run) for record in reader.feed(piece))
            table = pd.DataFrame(found, columns=INDEX)
            yield table.astype({"page_id": "Int64", "refers_to": "Int64"})

    lines = spark.read.option("lineSep", END).text(folder)
    return lines.select("value", F.col("_metadata.file_path").alias("run")).mapInPandas(entries, INDEX_TYPES)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """All rows of sorted runs in order, by a loser tree.

    Each inner node keeps the run that lost there; a new row of the winning run only
    plays against the losers on its way up.
    """
    k = len(runs)
    heads = [iter(run) for run in runs]
    rows = [next(head, None) for head in heads]

    def beats(a: int, b: int) -> bool:
        return rows[b] is None or rows[a] is not None and (rows[a], a) < (rows[b], b)

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while k and rows[best] is not None:
        yield rows[best]
        rows[best] = next(heads[best], None)
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def merged_index(entries: DataFrame) -> DataFrame:
    """Entries of all runs in the order of URL key, time and page.

    The number of ranges follows the number of entries.  Ranges are cut by the whole
    sort key, so the captures of one busy URL spread over many of them.
    """
    order = ["url_key", "timestamp", "page_id"]

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            columns = [batch[c].astype(object).where(batch[c].notna(), None).tolist() for c in INDEX]
            for row in zip(*columns):
                runs.setdefault(row[-1], []).append(row)

        def key(row: tuple) -> tuple:
            return row[0], row[1], row[2] is not None, row[2] or 0

        runs_in_order = [[(key(r), i, r) for i, r in enumerate(sorted(rows, key=key))] for _, rows in sorted(runs.items())]
        found = []
        for _, _, row in merge_runs(runs_in_order):
            found.append(row)
            if len(found) == 10_000:
                yield pd.DataFrame(found, columns=INDEX).astype({"page_id": "Int64", "refers_to": "Int64"})
                found = []
        yield pd.DataFrame(found, columns=INDEX).astype({"page_id": "Int64", "refers_to": "Int64"})

    ranges = math.ceil(entries.count() / RANGE_ROWS) or 1
    ranges = max(ranges, entries.sparkSession.sparkContext.defaultParallelism)
    return entries.repartitionByRange(ranges, *order).mapInPandas(merged, INDEX_TYPES)


def capture_history(pages: DataFrame, folder: str, captured_at: Column, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives in ``folder``, read them back and return the ordered index.

    An entry names the ``archive`` and the byte at which its record starts there once uncompressed.

    A null ``html`` is an empty payload, a null ``url`` has the key ``)/``.  A page with a
    null id is written as a response of its own.  Repeated rows are written and returned
    as often as they occur.  Other columns of ``pages`` play no part.
    """
    write_archives(pages, folder, captured_at, least_bytes)
    return merged_index(read_archives(pages.sparkSession, folder).checkpoint())
