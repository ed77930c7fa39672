"""WARC archives of pages: write them, normalise whole-file gzip streams, and read records back.

An archive compressed as one gzip stream can only be read from its start.  The normaliser
inflates such a file once, in pieces, writes every record again as a gzip member of its
own, and returns an index with the place of each, which is also written beside the
archives.  Files are streamed to and from shared storage by the tasks; a task that runs
again writes new files, and only the files of the finished attempt are in the index.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionrisk.llm.frames import saved, tasks
from regionrisk.session import fresh_state_dir

END = b"\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str, write: bool = False):
    store, place = pa.fs.FileSystem.from_uri(path)
    return store.open_output_stream(place, compression=None) if write else store.open_input_stream(place, compression=None)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None) -> bytes:
    """One WARC record with its HTTP header; a revisit of ``first_id`` has no payload of its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first_id is None else b"")
    fields = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((url or "").splitlines()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        **({} if first_id is None else {"WARC-Refers-To": f"<urn:page:{first_id}>", "WARC-Profile": IDENTICAL}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + block + END


def header(data: bytes) -> dict[str, str]:
    """The fields of a WARC or HTTP header, names in lower case."""
    lines = data.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def write_archives(pages: DataFrame, folder: str, min_payload: int = 0, level: int = 4) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives, each one gzip stream; returns their paths (path).

    A null html is an empty payload.  Of pages with equal payloads of at least ``min_payload``
    bytes the smallest page_id is written as response, the others revisit it.  Rows without
    an id are responses, and rows that share an id are told apart by their payloads.
    """
    digest = F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256)
    found = pages.where("page_id is not null").select("page_id", digest.alias("digest"), F.octet_length(F.coalesce("html", F.lit(""))).alias("bytes"))
    first = found.where(F.col("bytes") >= min_payload).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")).where("first_id < last_id")
    revisits = found.where(F.col("bytes") >= min_payload).join(first, "digest").where("page_id > first_id").select("page_id", "digest", "first_id").distinct()
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("binary").alias("html"), digest.alias("digest")).join(
        revisits, ["page_id", "digest"], "left").drop("digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, deflate = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, zlib.compressobj(level, wbits=31)
        for batch in batches:
            for page_id, url, html, first_id in zip(*[batch[c] for c in ("page_id", "url", "html", "first_id")], strict=True):
                out = out or _open(path, write=True)
                payload = html.as_buffer().to_pybytes() if html.is_valid else b""
                out.write(deflate.compress(record(page_id.as_py(), url.as_py(), payload, first_id.as_py())))
        if out:
            out.write(deflate.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return saved(rows.mapInArrow(run, "path string"), "archives")


def records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Split an inflated stream into whole records by their Content-Length."""
    data = bytearray()
    for chunk in chunks:
        data += chunk
        start = 0
        while (head := data.find(END, start)) >= 0:
            end = head + len(END) + int(header(bytes(data[start:head]))["content-length"]) + len(END)
            if end > len(data):
                break
            yield bytes(data[start:end])
            start = end
        del data[:start]


def inflated(path: str, piece: int = 1 << 20) -> Iterator[bytes]:
    """The content of a gzip file of one or many members, read once from start to end."""
    with _open(path) as source:
        inflate = zlib.decompressobj(wbits=31)
        while data := source.read(piece):
            while data:
                yield inflate.decompress(data)
                data = inflate.unused_data
                if inflate.eof:
                    inflate = zlib.decompressobj(wbits=31)


def normalise(archives: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite each archive of ``archives`` (path) with one gzip member per record.

    Returns the index, which is also written to ``folder``/index as Parquet: path, offset,
    length (of the member) and record_id of each record.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                to, offset, index = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, []
                with _open(to, write=True) as out:
                    for one in records(inflated(path)):
                        deflate = zlib.compressobj(level, wbits=31)
                        member = deflate.compress(one) + deflate.flush()
                        out.write(member)
                        index.append((to, offset, len(member), header(one[: one.find(END)])["warc-record-id"]))
                        offset += len(member)
                        if len(index) == 10_000:
                            yield _rows(index, ["path", "offset", "length", "record_id"])
                            index = []
                yield _rows(index, ["path", "offset", "length", "record_id"])

    index = archives.repartition(max(1, archives.count()), "path").mapInArrow(run, "path string, offset long, length long, record_id string")
    index.write.parquet(f"{folder}/index")
    return archives.sparkSession.read.schema(index.schema).parquet(f"{folder}/index")


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"offset": pa.int64(), "length": pa.int64(), "page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64()}
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.string())) for n, c in zip(names, columns, strict=True)], names)


def read_records(index: DataFrame) -> DataFrame:
    """Read every record of ``index`` from its own member: page_id, url, payload_bytes, payload_digest, record_type, refers_to.

    The payload of a response is checked against its digest.
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    number = lambda urn: int(urn[len("<urn:page:") : -1]) if urn and urn != "<urn:page:>" else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, source = None, None
        for batch in batches:
            rows = []
            for path, offset, length in zip(*[batch[c].to_pylist() for c in ("path", "offset", "length")], strict=True):
                if path != at:
                    at, source, place = path, _open(path), 0
                source.read(offset - place)
                head, _, block = zlib.decompress(source.read(length), wbits=31).partition(END)
                place = offset + length
                warc = header(head)
                http, _, payload = block.partition(END)
                kind, digest = warc["warc-type"], warc["warc-payload-digest"].removeprefix("sha1:")
                if kind == "response" and payload_digest(payload[: -len(END)]) != digest:
                    raise ValueError(f"payload of {warc['warc-record-id']} in {path} does not match its digest")
                rows.append((number(warc["warc-record-id"]), warc["warc-target-uri"], int(header(http)["content-length"]), digest, kind, number(warc.get("warc-refers-to"))))
            yield _rows(rows, names)

    ordered = index.repartition(tasks(index), "path").sortWithinPartitions("path", "offset")
    return ordered.mapInArrow(run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived(pages: DataFrame, min_payload: int = 0) -> DataFrame:
    """Write ``pages`` to archives in shared storage, normalise them, and read every record back."""
    folder = fresh_state_dir(pages.sparkSession, "warc")
    context = pages.sparkSession.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path
    store = place(folder).getFileSystem(context._jsc.hadoopConfiguration())
    for part in ("streams", "members"):
        store.mkdirs(place(folder, part))
    store.deleteOnExit(place(folder))
    return read_records(normalise(write_archives(pages, f"{folder}/streams", min_payload), f"{folder}/members"))
