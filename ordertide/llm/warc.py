"""Web archives: writing, normalising and reading WARC files.

An archive compressed as one stream has to be inflated from its start for
every record.  The normaliser inflates it once and writes each record as a
gzip member of its own, with an index of the members' places beside it.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ordertide.session import checkpoint_root

#: Payloads shorter than this are stored again instead of pointing at an equal one.
REVISITED_BYTES = 100
RECORDS_PER_FILE = 20_000
RECORD_END = b"\r\n\r\n"
#: Compressed bytes that are inflated at a time.
READ_BYTES = 1 << 14


def page_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One WARC record, without its closing line ends, for each row of ``pages(page_id, url, html)``.

    Of pages with equal payloads the smallest page_id holds the payload; the
    others are revisit records that name it.  Rows that repeat that id hold the
    payload as well, as do rows without an id.
    """
    html = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20").alias("url"),
                        html.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    heads = rows.where(F.col("size") >= REVISITED_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(heads, "digest", "left")
    revisit = F.coalesce(F.col("head") < F.col("page_id"), F.lit(False))
    line = lambda *parts: F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts], F.lit("\r\n"))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    answer = F.concat(line("HTTP/1.1 200 OK"), line("Content-Type: text/html; charset=utf-8"),
                      line("Content-Length: ", F.col("size").cast("string")), F.lit("\r\n"))
    body = F.concat(answer, F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string")))
    head = F.concat(
        line("WARC/1.1"), line("WARC-Type: ", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID: ", name(F.col("page_id"))), line("WARC-Date: ", date), line("WARC-Target-URI: ", F.col("url")),
        line("WARC-Payload-Digest: sha256:", F.col("digest")),
        F.when(revisit, F.concat(line("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                                 line("WARC-Refers-To: ", name(F.col("head"))))).otherwise(F.lit("")),
        line("Content-Type: application/http; msgtype=response"),
        line("Content-Length: ", F.octet_length(body).cast("string")), F.lit("\r\n"))
    return rows.select(F.concat(head, body).alias("value"))


def write_stream_archives(records: DataFrame, path: str) -> None:
    """Write records to WARC files that are compressed as a whole."""
    records.write.option("lineSep", RECORD_END.decode()).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def inflate(data: bytes, at: int = 0, members: int | None = None) -> Iterator[tuple[bytes, int]]:
    """The content of a gzip file in pieces, each with the place in the file that it takes one to.

    Starts at the member at ``at`` and ends after ``members`` of them.
    """
    view = memoryview(data)
    while at < len(view) and members != 0:
        stream = zlib.decompressobj(31)
        while not stream.eof:
            piece = view[at:at + READ_BYTES]
            if not piece:
                raise ValueError("the gzip stream ends early")
            content = stream.decompress(piece)
            at += len(piece) - len(stream.unused_data)
            yield content, at
        members = members and members - 1


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and full bytes of each WARC record in an inflated stream."""
    held = bytearray()

    def fill(n: int) -> bool:
        while len(held) < n:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while fill(1):  # an empty member adds nothing
        while (end := held.find(RECORD_END)) < 0:
            if not fill(len(held) + 1):
                raise ValueError("the archive ends within a record's header")
        head = held[:end].decode("utf-8").split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head[1:])}
        size = end + len(RECORD_END) + int(fields["content-length"]) + len(RECORD_END)
        if not fill(size):
            raise ValueError("the archive ends within a record")
        yield fields, bytes(held[:size])
        del held[:size]


def normalise(data: bytes) -> tuple[bytes, list[dict]]:
    """One gzip member per record, and each member's offset, length and record id."""
    members, index, at = [], [], 0
    for fields, record in records(content for content, _ in inflate(data)):
        member = gzip.compress(record, 6, mtime=0)
        index.append({"offset": at, "length": len(member), "id": fields["warc-record-id"], "type": fields["warc-type"]})
        members.append(member)
        at += len(member)
    return b"".join(members), index


def _without_last_zero(file: bytes) -> bytes:
    """A gzip file less its last byte, which is made to be zero.

    A member ends with the high byte of its length, zero below 16 MiB; after a
    larger one an empty member follows.
    """
    return (file if file.endswith(b"\0") else file + gzip.compress(b"", mtime=0))[:-1]


def normalise_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite every archive in ``source`` with a member per record and a sidecar index.

    ``target`` gets a folder ``archive=<name>`` for each, with the archive in
    ``part=warc`` and its index, a gzip file of JSON lines, in ``part=index``.
    Each archive is handled by one task and must fit into its memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                archive, index = normalise(content.as_py())
                lines = gzip.compress("".join(json.dumps(x) + "\n" for x in index).encode(), mtime=0)
                for part, file in (("warc", archive), ("index", lines)):
                    yield pa.RecordBatch.from_pydict({
                        "value": pa.array([_without_last_zero(file)], pa.binary()),
                        "archive": [path.rsplit("/", 1)[-1].split(".", 1)[0]], "part": [part]})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path", "content")
    files = files.mapInArrow(run, "value binary, archive string, part string")
    # Each file is one line of binary text whose separator is the file's own last byte.
    files.withColumn("value", F.col("value").cast("string")).write.option("lineSep", "\0").partitionBy(
        "archive", "part").text(target)


RECORD = ("archive string, offset long, length long, record_id string, record_type string, url string, "
          "refers_to string, payload_digest string, payload_bytes long")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of normalised archives with its place; the payload's size is that of the full payload."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data, at, rows = content.as_py(), 0, []
                while at < len(data):
                    pieces = list(inflate(data, at, members=1))
                    end = pieces[-1][1]
                    for fields, whole in records(iter([b"".join(content for content, _ in pieces)])):
                        rows.append(_read_record(archive, at, end - at, fields, whole))
                    at = end
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([(name, pa.int64() if kind == "long" else pa.string())
                        for name, kind in (x.split() for x in RECORD.split(", "))])
    files = spark.read.format("binaryFile").load(path).where("part = 'warc'")
    return files.select(F.col("archive").cast("string"), "content").mapInArrow(run, RECORD)


def _read_record(archive: str, at: int, size: int, fields: dict[str, str], whole: bytes) -> dict:
    """A record's fields; a held payload must have the length and digest that its headers give."""
    block = whole[whole.index(RECORD_END) + 4:-4]
    head, _, payload = block.partition(RECORD_END)
    length = next(int(x.split(b":")[1]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length"))
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    if fields["warc-type"] == "response" and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['warc-record-id']} in {archive}")
    return {"archive": archive, "offset": at, "length": size, "record_id": fields["warc-record-id"],
            "record_type": fields["warc-type"], "url": fields["warc-target-uri"], "refers_to": fields.get("warc-refers-to"),
            "payload_digest": digest, "payload_bytes": length}


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive ``pages(page_id, url, html)`` and read the archives back.

    Returns one row per page: ``page_id, payload_bytes, payload_digest,
    record_type, refers_to``, then the archive and the place of its record.
    Null pages are empty payloads.  The archives stay in ``folder``, by default
    a new one in the shared checkpoint folder.
    """
    spark = pages.sparkSession
    folder = folder or f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    write_stream_archives(page_records(pages), f"{folder}/streams")
    normalise_archives(spark, f"{folder}/streams", f"{folder}/records")
    page = lambda column: F.expr(f"try_cast(regexp_extract({column}, 'page:(-?[0-9]+)>', 1) as bigint)")
    return read_archives(spark, f"{folder}/records").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "archive", "offset", "length")
