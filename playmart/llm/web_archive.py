"""Web archives (WARC) of page captures, and one capture history merged from all of them.

Archives are gzip-compressed WARC 1.1.  Of captures with equal payloads, one is
a response and the others are revisits that refer to it.  Spark's own text
writer and reader move the records, so archives may lie in any storage that
Spark reaches and a task that is run again leaves no half-written file.

The captures read from the archives are sorted locally into runs.  Spark deals
ranges of the global order out to tasks, and each range merges its parts of all
runs with a loser tree.
"""
from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.tables import stored, with_group_min

_MARK = b"WARC/1."
_KEY = ("url_key", "captured_at", "id")
CAPTURE = ("url_key string, captured_at string, id bigint, record_type string, payload_bytes bigint, "
           "payload_digest string, refers_to bigint, file string")


def base32_sha1(data: Column) -> Column:
    """Upper-case base-32 SHA-1 of a binary column: four times 40 bits as 8 digits each."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", time_col: str | None = None, least_bytes: int = 0) -> None:
    """Write one WARC record for each page; the payload is the UTF-8 text of ``payload_col``, empty if null.

    Of pages with equal payloads of at least ``least_bytes`` the one with the
    largest id is the response.  ``time_col`` holds UTC times; without it the
    time of writing stands for all.  Line breaks within a URL become blanks.
    """
    payload = F.coalesce(payload_col, F.lit("")).cast("binary")
    captures = pages.select(
        F.col(id_col).cast("bigint").alias("id"), F.regexp_replace(F.col(url_col), r"[\r\n]+", " ").alias("url"),
        F.date_format(F.col(time_col) if time_col else F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("at"),
        payload.cast("string").alias("payload"), F.octet_length(payload).alias("n"), base32_sha1(payload).alias("digest"))
    revisits = (with_group_min(captures.where((F.col("n") >= least_bytes) & F.col("id").isNotNull())
                               .select("id", "digest"), "digest", "id")
                .where("id < group_max").select("id", "digest", F.col("group_max").alias("response")).distinct())
    revisit = F.col("response").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("n").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    name = lambda c: F.concat(F.lit("<urn:capture:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    field = lambda title, value: F.concat(F.lit(f"{title}: "), value)
    record = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", name("id")), field("WARC-Target-URI", F.col("url")), field("WARC-Date", F.col("at")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, field("WARC-Refers-To", name("response"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        field("Content-Length", F.octet_length("block").cast("string")), F.lit(""), F.col("block"), F.lit(""))
    (captures.join(revisits, ["id", "digest"], "left").withColumn("block", block).select(record.alias("value"))
     .write.option("compression", "gzip").option("lineSep", "\r\n").text(path))


def parse_records(fragments: Iterable[tuple[str, bytes]]) -> Iterator[tuple[str, dict[str, str], bytes]]:
    """WARC records (file, fields, block) from what stands between version marks.

    A mark inside a block has cut that block in two; the record's own length tells, and the parts are joined.
    """
    file, held = None, b""
    for source, part in fragments:
        if held.strip() and source != file:
            raise ValueError(f"the last record of {file} is cut off")
        held = held + _MARK + part if held and source == file else part
        file = source
        head, gap, block = held.partition(b"\r\n\r\n")
        if not gap:
            continue
        fields = dict(x.split(": ", 1) for x in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in x)
        n = int(fields["Content-Length"])
        if len(block) >= n:
            yield source, fields, block[:n]
            held = b""
    if held.strip():
        raise ValueError(f"the last record of {file} is cut off")


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda x: int(x[len("<urn:capture:"):-1]) if x and x != "<urn:capture:>" else None
    fragments = ((f, v) for b in batches for f, v in zip(b.column("file").to_pylist(), b.column("value").to_pylist()))
    rows: list[dict] = []
    names = [c.split()[0] for c in CAPTURE.split(", ")]
    schema = pa.schema([(c.split()[0], pa.int64() if c.endswith("bigint") else pa.string())
                        for c in CAPTURE.split(", ")])
    for file, fields, block in parse_records(fragments):
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), len(payload)
        if fields["WARC-Type"] == "revisit":
            size = int(http.rpartition(b"Content-Length: ")[2])
        elif base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} in {file} does not match its digest")
        rows.append(dict(zip(names, (fields.get("WARC-Target-URI"), fields["WARC-Date"], number(fields["WARC-Record-ID"]),
                                     fields["WARC-Type"], size, digest, number(fields.get("WARC-Refers-To")), file))))
        if len(rows) == 4096:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, schema)


def url_key(url: Column) -> Column:
    """A URL with its host's labels reversed, so that a site's pages stand together; '' for null."""
    host = F.lower(F.regexp_extract(url, r"^[^:/?#]*://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"^[^:/?#]*://[^/?#]*", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each capture in the archives under ``path``; a payload that differs from its digest is an error.

    A task reads one archive as a stream and holds one record at a time.
    """
    lines = (spark.read.option("lineSep", _MARK.decode()).text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value")))
    return lines.mapInArrow(_captures, CAPTURE).withColumn("url_key", url_key(F.col("url_key")))


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path from leaf to root.

    An inner node keeps the run that lost there, and the winner moves up.
    """
    k = len(runs)
    if not k:
        return
    feeds = [iter(r) for r in runs]
    head = [next(f, None) for f in feeds]

    def wins(a: int, b: int) -> bool:
        return head[b] is None or (head[a] is not None and (head[a], a) < (head[b], b))

    loser, winner = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winner[2 * node], winner[2 * node + 1]
        winner[node], loser[node] = (a, b) if wins(a, b) else (b, a)
    best = winner[1] if k > 1 else 0
    while head[best] is not None:
        yield head[best]
        head[best] = next(feeds[best], None)
        node = (best + k) // 2
        while node:
            if wins(loser[node], best):
                loser[node], best = best, loser[node]
            node //= 2


def _order(row: dict) -> tuple:
    return row["url_key"], row["captured_at"], row["id"] is not None, row["id"] or 0


def _merged(at_once: int):
    """The captures of one range in order; they arrive as pieces of sorted runs, one after the other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: list[list[tuple]] = []
        kind, last = None, None
        for batch in batches:
            kind = batch.schema
            for row in batch.to_pylist():
                key = _order(row)
                if last is None or key < last:
                    runs.append([])
                runs[-1].append((key, (len(runs), len(runs[-1])), row))
                last = key
        merged = ({**runs[j - 1][i][2], "position": n} for n, (_, (j, i)) in enumerate(
            merge_runs([[(key, place) for key, place, _ in own] for own in runs]) if runs else ()))
        while rows := list(islice(merged, at_once)):
            yield pa.RecordBatch.from_pylist(rows, kind.append(pa.field("position", pa.int64())))
    return run


def capture_history(captures: DataFrame, at_once: int = 20_000) -> DataFrame:
    """All captures in the order of URL key, time and id: by ``range``, then by ``position`` within it.

    Each input partition is sorted into a run.  Spark cuts the runs into ranges
    of about ``at_once`` captures, by URL, time and id together, so a page with
    very many captures spreads over several; each range merges its runs.
    """
    runs = stored(captures.sortWithinPartitions(*_KEY), "capture-runs")
    parts = runs.count() // at_once + 1
    dealt = runs.repartitionByRange(parts, *_KEY).withColumn("range", F.spark_partition_id())
    return dealt.mapInArrow(_merged(4096), f"{CAPTURE}, range int, position bigint")
