"""Web archives (WARC 1.1): write records once, index them, and read any selection back.

Writing gives an index row per record: its archive file, offset, length, URL and payload
digest. Everything that selects records works on that small table. Reading sorts the selected
index rows by place and merges neighbouring records into one byte-range read, so each archive
is read in few sequential pieces and nothing else of it is touched.

Every record is a gzip member of its own. A payload seen before is not stored again: the
record of the smallest id holds it, and the others are ``revisit`` records that refer to it
and keep only the HTTP headers (whose Content-Length tells the payload's size).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.llm.batches import bound_text_batches
from laketrail.llm.store import open_store
from laketrail.sources.tables import read_table
from laketrail.staging import Staging

ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 8 << 20
GAP_BYTES = 64 << 10
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "record_id long, url string, digest string, archive string, offset long, length long"
_MASK = (1 << 64) - 1


def _record_name(run: int, record_id: int) -> str:
    """A record's URN: the run in the upper half of a UUID, the record's own id in the lower."""
    return f"<urn:uuid:{uuid.UUID(int=run << 64 | record_id & _MASK)}>"


def _record_number(name: str) -> int:
    low = uuid.UUID(name.strip("<>").removeprefix("urn:uuid:")).int & _MASK
    return low - (1 << 64) if low >> 63 else low


def _member(name: str, url: str | None, date: str, digest: str, payload: bytes, size: int, refers_to: str | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: {name}",
        f"WARC-Date: {date}",
        # White space and control characters would break the header line.
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=_URL_SAFE)}",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if refers_to:
        head += [f"WARC-Refers-To: {refers_to}", f"WARC-Profile: {_REVISIT}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", mtime=0)


_URL_SAFE = "!#$%&'()*+,/:;=?@[]~"


def write_archives(
    records: DataFrame, folder: str, date: str, staging: Staging, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write ``records`` (record_id, url, payload as bytes) to WARC files under ``folder``.

    Returns the stored index. A null payload is empty. Of records with equal payloads of at
    least ``min_revisit_bytes``, the one with the smallest id is the response (all rows of that
    id, if it repeats) and the others revisit it; a record without an id is a response.
    A task writes files under names of its own attempt, and only a finished task's files enter
    the index, so lost or repeated tasks leave at most files that nothing refers to.
    """
    bound_text_batches(records.sparkSession)
    records = records.select(
        F.col("record_id").cast("long").alias("record_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce("payload", F.lit(b"")).alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    repeated = staging.store(
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("record_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 and first is not null")
        .select("sha1", "first"),
        "repeated",
    )
    run = uuid.uuid4().int >> 64

    def write(batches):
        store, path = open_store(folder)
        out, name = None, ""
        try:
            for batch in batches:
                rows = []
                for record_id, url, payload, sha1, first in zip(*(c.to_pylist() for c in batch.columns)):
                    if out is None or out.tell() >= ARCHIVE_BYTES:
                        if out:
                            out.close()
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out = store.open_output_stream(f"{path}/{name}", compression=None)
                    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                    own = f"<urn:uuid:{uuid.uuid4()}>" if record_id is None else _record_name(run, record_id)
                    revisits = first is not None and record_id is not None and record_id != first
                    member = _member(
                        own, url, date, digest, payload, len(payload), _record_name(run, first) if revisits else None
                    )
                    rows.append((record_id, url, digest, name, out.tell(), len(member)))
                    out.write(member)
                if rows:
                    yield _batch(rows, _INDEX)
        finally:
            if out:
                out.close()

    open_store(folder)[0].create_dir(open_store(folder)[1], recursive=True)
    joined = records.join(repeated, "sha1", "left").select("record_id", "url", "payload", "sha1", "first")
    return staging.store(joined.mapInArrow(write, _INDEX), "index")


_KINDS = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    fields = [f.split() for f in ddl.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, _KINDS[kind]) for c, (_, kind) in zip(zip(*rows), fields)], [name for name, _ in fields]
    )


def parse_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one gzip member."""

    def fields(lines):
        return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}

    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    warc = fields(head.decode().split("\r\n"))
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, fields(http.decode("latin-1").split("\r\n")), payload


def _merged(rows):
    """Groups of index rows, sorted by place, that one read covers."""
    group = []
    for row in rows:
        if group and (
            row[3] != group[0][3]
            or row[4] - (group[-1][4] + group[-1][5]) > GAP_BYTES
            or row[4] + row[5] - group[0][4] > RANGE_BYTES
        ):
            yield group
            group = []
        group.append(row)
    if group:
        yield group


def read_records(selected: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records of the ``selected`` index rows back from ``folder``.

    Returns record_id, url, record_type, payload_bytes, payload_digest, refers_to and, if
    ``payloads``, the payload (null for a revisit). Size and digest of a response are those of
    the bytes read; a revisit has those of the payload it refers to.
    """
    ddl = (
        "record_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"
        + ", payload binary" * payloads
    )
    columns = [f.split()[0] for f in _INDEX.split(", ")]

    def read(batches):
        store, path = open_store(folder)
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in columns)))
        name, file, found, held = None, None, [], 0
        for group in _merged(rows):
            if group[0][3] != name:
                if file:
                    file.close()
                name = group[0][3]
                file = store.open_input_file(f"{path}/{name}")
            start = group[0][4]
            data = file.read_at(group[-1][4] + group[-1][5] - start, start)
            for record_id, url, _, _, offset, length in group:
                warc, http, payload = parse_record(data[offset - start : offset - start + length])
                if warc["warc-type"] == "revisit":
                    size, digest = int(http["content-length"]), warc["warc-payload-digest"].removeprefix("sha1:")
                    row = (record_id, url, "revisit", size, digest, _record_number(warc["warc-refers-to"]), None)
                else:
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    row = (record_id, url, "response", len(payload), digest, None, payload)
                found.append(row if payloads else row[:-1])
                held += len(payload) * payloads + 200
                if held > RANGE_BYTES:
                    yield _batch(found, ddl)
                    found, held = [], 0
        if found:
            yield _batch(found, ddl)
        if file:
            file.close()

    placed = selected.select(*columns).repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    return placed.mapInArrow(read, ddl)


def archive_pages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and read all archives back, one row per page."""
    pages = read_table(spark, tables_dir, "pages")
    staging = Staging(spark, "archives")
    folder = staging.path("warc")
    records = pages.select(
        F.col("page_id").alias("record_id"), "url", F.encode("html", "UTF-8").alias("payload")
    )
    index = write_archives(records, folder, "2024-01-01T00:00:00Z", staging)
    return read_records(index, folder, payloads=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
