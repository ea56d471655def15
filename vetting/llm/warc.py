"""Web archives: WARC files compressed record by record with a shared Zstandard dictionary.

Each task writes one ``.warc.zst`` file.  It trains a dictionary on the first
records it gets, stores it in a skippable frame at the head of the file, as the
format prescribes, and compresses every record as a frame of its own.  Small,
similar pages then compress well and a reader can still start at any record.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetting.llm.tables import attach, id_text, saved
from vetting.session import work_dir
from vetting.sinks.storage import filesystem, qualified

DICTIONARY_FRAME = 0x184D2A5D
RECORD_ID = "urn:page:"
END = b"\r\n"


def _record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP head of the page but not its body."""
    revisit = refers_to is not None
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = head if revisit else head + payload
    fields = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{RECORD_ID}{page_id or ''}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {'%20'.join((url or 'about:blank').split())}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        fields += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(fields).encode("utf-8", "replace") + END * 2 + block + END * 2


def _dictionary(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of up to ``size`` bytes for records like these, or None where they are too few to learn from."""
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, records)) // 10), records)
    except zstandard.ZstdError:
        return None


def _writer(folder: str, date: str, sample_bytes: int, dictionary_bytes: int):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def records():
            for batch in batches:
                for page_id, url, html, refers_to in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
                    yield _record(page_id, url, (html or "").encode("utf-8", "replace"), refers_to, date)

        stream, sample, held = records(), [], 0
        for record in stream:
            sample.append(record)
            held += len(record)
            if held >= sample_bytes:
                break
        if not sample:
            return
        # A name of its own for every attempt: a task that runs again never touches a file that is already listed.
        target = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, path = filesystem(target)
        files.create_dir(path.rsplit("/", 1)[0], recursive=True)
        trained = _dictionary(sample, dictionary_bytes)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
        written = 0
        with files.open_output_stream(path, compression=None) as out:
            if trained is not None:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(trained.as_bytes())) + trained.as_bytes())
            for part in (sample, stream):
                for record in part:
                    out.write(compressor.compress(record))
                    written += 1
        yield pd.DataFrame({"path": [target], "records": [written]})

    return write


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_revisit: int = 100,
                   sample_bytes: int = 4_000_000, dictionary_bytes: int = 100_000) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in ``folder``; returns the files with their number of records.

    Of pages with equal content of at least ``least_revisit`` bytes, the one
    with the smallest page_id is stored whole and the others as revisits that
    refer to it.  ``date`` is the capture time written into each record.

    A NULL html is an empty page.  A page without a page_id is stored whole
    unless a page with an id has the same content.  Repeated rows with the
    smallest page_id are all stored whole.  A NULL url becomes ``about:blank``.
    """
    content = F.coalesce(F.col("html").cast("string"), F.lit(""))
    page = F.col("page_id").cast("long").alias("page_id")
    rows = saved(pages.where(F.octet_length(content) >= least_revisit).select(page, F.xxhash64(content).alias("html_hash"), F.sha2(content, 256).alias("digest")), "page-digests")
    first = rows.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
    first = saved(first.where("copies > 1"), "page-copies")
    revisits = (attach(rows, first, "digest", "copies").where("refers_to is not null and not (page_id <=> refers_to)")
                .select(F.coalesce("page_id", F.lit(-(2**63))).alias("page"), "html_hash", "refers_to").distinct())
    whole = pages.select(page, F.col("url").cast("string").alias("url"), content.alias("html"), F.xxhash64(content).alias("html_hash"),
                         F.coalesce(F.col("page_id").cast("long"), F.lit(-(2**63))).alias("page"))
    placed = whole.join(revisits, ["page", "html_hash"], "left").select(id_text("page_id"), "url", "html", id_text("refers_to"))
    folder = qualified(pages.sparkSession, folder)
    return saved(placed.mapInPandas(_writer(folder, date, sample_bytes, dictionary_bytes), "path string, records long"), "archive-files")


def _stream(path: str):
    """The records of an archive as one decompressed stream."""
    files, inner = filesystem(path)
    source = files.open_input_stream(inner, compression=None)
    magic, size = struct.unpack("<II", source.read(8))
    trained = None
    if magic == DICTIONARY_FRAME:
        trained = zstandard.ZstdCompressionDict(source.read(size))
    else:
        source.close()
        source = files.open_input_stream(inner, compression=None)
    return zstandard.ZstdDecompressor(dict_data=trained).stream_reader(source, read_across_frames=True, closefd=True)


def read_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an archive."""
    import io

    with io.BufferedReader(_stream(path), 1 << 20) as source:
        while source.readline():  # the version line
            fields = {}
            while (line := source.readline()) not in (END, b""):
                name, _, value = line.decode("utf-8").partition(":")
                fields[name.lower()] = value.strip()
            yield fields, source.read(int(fields["content-length"]))
            source.read(4)


def _page(fields: dict[str, str], block: bytes) -> tuple:
    """What a record says about its page; a revisit's digest and length are those stored for the whole page."""
    head, _, payload = block.partition(END * 2)
    kind, number = fields["warc-type"], fields["warc-record-id"].strip("<>").removeprefix(RECORD_ID)
    length = int(next(x for x in head.split(END) if x.lower().startswith(b"content-length:")).split(b":")[1])
    digest = hashlib.sha256(payload).hexdigest() if kind == "response" else fields["warc-payload-digest"].removeprefix("sha256:")
    refers = fields.get("warc-refers-to", "").strip("<>").removeprefix(RECORD_ID)
    return (number or None, fields["warc-target-uri"], length, digest, kind,
            refers or None, payload.decode("utf-8", "replace") if kind == "response" else None)


COLUMNS = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, html string"


def read_archives(files: DataFrame, rows_per_batch: int = 500) -> DataFrame:
    """The pages in the archives whose paths are in ``files``, one file per task at a time; revisits have no html."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in COLUMNS.split(", ")]
        for batch in batches:
            for path in batch["path"]:
                rows = []
                for fields, block in read_records(path):
                    rows.append(_page(fields, block))
                    if len(rows) == rows_per_batch:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                yield pd.DataFrame(rows, columns=names)

    # A fixed number of partitions: the paths are small, so Spark would otherwise merge them all into one task.
    pages = files.select("path").repartition(max(1, files.count())).mapInPandas(read, COLUMNS)
    return pages.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def archive_folder(pages: DataFrame) -> str:
    """A new folder for one run's archives, under the shared checkpoint folder."""
    return work_dir(pages.sparkSession, "archive")
