"""Write web pages to WARC archives and keep a globally ordered index of captures.

Of pages with equal payloads, one is stored in full (a response record); the
others refer to it (revisit records).  Reading an archive back gives a run: its
captures, sorted by URL key, time and page.  The runs are then merged, each task
taking one range of keys from all of them with a loser tree, which compares a new
entry only with the losers on its way up.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.storage import open_input, open_output, shared_url, staged

LEAST_SHARED = 100
ARCHIVE_BYTES = 32 << 20
FAN_IN = 128
MARKS = 128
CAPTURED_AT = "2025-01-01T00:00:00Z"

CAPTURE = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, "
           "url_key string, captured_at string, archive string, position long")
FIELDS = [part.split()[0] for part in CAPTURE.split(", ")]
ARROW = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (p.split() for p in CAPTURE.split(", "))])


def url_key(url: str | None) -> str:
    """The host's labels in reverse, then path and query, so that a site's pages sort together."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return (url or "").lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path.rstrip("/") or "/") + (f"?{parts.query}" if parts.query else "")


def record(row: dict, captured_at: str) -> bytes:
    """One WARC record, compressed on its own."""
    payload = (row["html"] or "").encode()
    head = {"WARC-Type": row["record_type"], "WARC-Record-ID": f"<urn:page:{row['page_id']}>", "WARC-Date": captured_at,
            "WARC-Target-URI": "".join((row["url"] or "").splitlines()),
            "WARC-Payload-Digest": f"sha256:{row['digest']}", "WARC-Payload-Length": row["bytes"],
            "Content-Type": "application/http; msgtype=response"}
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if row["record_type"] == "revisit":
        head |= {"WARC-Refers-To": f"<urn:page:{row['refers_to']}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    else:
        block += payload
    head["Content-Length"] = len(block)
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def records(url: str) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header and payload of each record of an archive."""
    with open_input(url) as source:
        position, waiting = 0, b""
        while waiting or (waiting := source.read(1 << 16)):
            member, unpacked, size = zlib.decompressobj(31), [], 0
            while not member.eof:
                if not waiting and not (waiting := source.read(1 << 16)):
                    raise EOFError(f"{url} ends within a record")
                unpacked.append(member.decompress(waiting))
                size += len(waiting) - len(member.unused_data)
                waiting = member.unused_data
            head, _, rest = b"".join(unpacked).partition(b"\r\n\r\n")
            header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield position, header, rest[:int(header["Content-Length"])].partition(b"\r\n\r\n")[2]
            position += size


def _page(name: str | None) -> int | None:
    value = name and name.removeprefix("<urn:page:").removesuffix(">")
    return int(value) if value and value != "None" else None


def captures(url: str) -> list[tuple]:
    """An archive's captures; digests and lengths are taken from the payloads that it holds."""
    found = []
    for position, head, payload in records(url):
        full = head["WARC-Type"] == "response"
        digest = hashlib.sha256(payload).hexdigest() if full else head["WARC-Payload-Digest"].removeprefix("sha256:")
        found.append((_page(head["WARC-Record-ID"]), len(payload) if full else int(head["WARC-Payload-Length"]), digest,
                      head["WARC-Type"], _page(head.get("WARC-Refers-To")), head["WARC-Target-URI"],
                      url_key(head["WARC-Target-URI"]), head["WARC-Date"], url, position))
    return found


def sort_key(capture) -> str:
    """Orders captures by URL key, time, page and place; a NUL sorts before every character that a URL can hold."""
    page = 0 if capture[0] is None else capture[0] + (1 << 63)
    return "\0".join([capture[6], capture[7], f"{page:020d}", capture[8], f"{capture[9]:012d}"])


class LoserTree:
    """Merges sorted iterators of (key, entry)."""

    def __init__(self, sources: list[Iterator[tuple]]):
        self.sources = sources
        self.heads = [next(s, None) for s in sources]
        self.losers = [-1] * len(sources)
        for leaf in range(len(sources)):
            self._play(leaf)

    def _before(self, a: int, b: int) -> bool:
        one, other = self.heads[a], self.heads[b]
        return other is None or one is not None and (one[0], a) < (other[0], b)

    def _play(self, winner: int) -> None:
        """Let a source's new head rise; each match leaves its loser at the node. Node 0 holds the winner."""
        node = (winner + len(self.sources)) // 2
        while node:
            if self.losers[node] < 0:  # the other side has not played yet
                self.losers[node] = winner
                return
            if self._before(self.losers[node], winner):
                self.losers[node], winner = winner, self.losers[node]
            node //= 2
        self.losers[0] = winner

    def __iter__(self):
        while self.sources and (head := self.heads[self.losers[0]]) is not None:
            yield head
            winner = self.losers[0]
            self.heads[winner] = next(self.sources[winner], None)
            self._play(winner)


def write_run(url: str, entries) -> list[tuple[str, int]]:
    """Write sorted (key, capture) lines; returns some keys with their places in the file."""
    marks, every, place = [], 1, 0
    with open_output(url) as out:
        for number, (key, capture) in enumerate(entries):
            if number % every == 0:
                marks.append((key, place))
                if len(marks) == 2 * MARKS:
                    marks, every = marks[::2], every * 2
            line = json.dumps([key, capture]).encode() + b"\n"
            out.write(line)
            place += len(line)
    return marks


def read_run(url: str, marks, low: str | None, high: str | None) -> Iterator[tuple]:
    """A run's entries with ``low <= key < high``."""
    start = max((place for key, place in marks if low is not None and key <= low), default=0)
    with open_input(url) as source:
        source.seek(start)
        rest = b""
        while chunk := source.read(1 << 18):
            *lines, rest = (rest + chunk).split(b"\n")
            for line in lines:
                key, capture = json.loads(line)
                if high is not None and key >= high:
                    return
                if low is None or key >= low:
                    yield key, capture


def write_archives(pages: DataFrame, captured_at: str = CAPTURED_AT) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html); one row for each archive file.

    A null html is an empty payload.  Of equal payloads of at least 100 bytes the
    rows with the smallest page_id are responses.  Files of failed task attempts
    are not listed.
    """
    folder = shared_url(pages, "archives")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"),
                        F.octet_length(html).cast("long").alias("bytes"), F.sha2(html.cast("binary"), 256).alias("digest"))
    first = (rows.where(F.col("bytes") >= LEAST_SHARED).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    decided = rows.join(first, "digest", "left").select(
        "page_id", "url", F.when(~revisit, F.col("html")).alias("html"), "bytes", "digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first")).alias("refers_to"))

    def write(batches):
        held, size = [], 0

        def flush():
            url = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            with open_output(url) as out:
                for part in held:
                    out.write(part)
            return pa.RecordBatch.from_pydict({"archive": [url], "records": [len(held)]})

        for batch in batches:
            for row in batch.to_pylist():
                held.append(record(row, captured_at))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return staged(decided.mapInArrow(write, "archive string, records long"), "archive-list")


def merge_captures(archives: DataFrame) -> DataFrame:
    """Read archives back and merge their captures: each partition holds one range, in order of URL key and time."""
    spark, folder = archives.sparkSession, shared_url(archives, "capture-runs")
    run_schema = "run string, marks array<struct<key:string,place:long>>"

    def listed(url, marks):
        return pa.RecordBatch.from_arrays([pa.array([url]), pa.array(
            [[{"key": k, "place": p} for k, p in marks]], pa.list_(pa.struct([("key", pa.string()), ("place", pa.int64())])))],
            names=["run", "marks"])

    def sort_archives(batches):
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                url = f"{folder}/{uuid.uuid4().hex}.jsonl"
                yield listed(url, write_run(url, sorted((sort_key(c), c) for c in captures(archive))))

    def merge_groups(batches):
        for batch in batches:
            for group in batch.column(0).to_pylist():
                url = f"{folder}/{uuid.uuid4().hex}.jsonl"
                yield listed(url, write_run(url, LoserTree([read_run(run, (), None, None) for run in group])))

    names = archives.select("archive")
    runs = staged(names.repartition(max(1, names.count())).mapInArrow(sort_archives, run_schema), "runs")
    while (number := runs.count()) > FAN_IN:
        groups = (runs.groupBy(F.pmod(F.hash("run"), F.lit(-(-number // (FAN_IN // 2)))).alias("of"))
                  .agg(F.collect_list("run").alias("group")).select("group"))
        runs = staged(groups.repartition(groups.count()).mapInArrow(merge_groups, run_schema), "runs")
    # At most FAN_IN runs with 2 * MARKS keys each.
    known = [(r["run"], [(m["key"], m["place"]) for m in r["marks"]]) for r in runs.collect()]
    keys = sorted(key for _, marks in known for key, _ in marks)
    parts = max(1, min(len(keys), spark.sparkContext.defaultParallelism * 2))
    bounds = [None, *(keys[i * len(keys) // parts] for i in range(1, parts)), None]

    def merge_range(batches):
        for batch in batches:
            for part in batch.column(0).to_pylist():
                low, high = bounds[part], bounds[part + 1]
                rows = []
                for _, capture in LoserTree([read_run(run, marks, low, high) for run, marks in known]):
                    rows.append(capture)
                    if len(rows) == 5_000:
                        yield pa.RecordBatch.from_pylist([dict(zip(FIELDS, r)) for r in rows], schema=ARROW)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(FIELDS, r)) for r in rows], schema=ARROW)

    return spark.range(0, parts, 1, parts).mapInArrow(merge_range, CAPTURE)
