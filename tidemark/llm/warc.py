"""WARC archives: write records with an index, read back chosen records by byte range.

Archives are gzip files with one member per record, so any record can be read on its
own.  Each task writes its own archive and returns the index of what it wrote; an
archive of a task that failed or ran twice is in no index and is never read.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read
from tidemark.plans.common import materialize
from tidemark.session import work_dir

INDEX = ("file string, offset long, size long, page_id long, url string, payload_digest string, "
         "record_type string, refers_to long")
#: Ranges with gaps up to this many bytes are read as one, up to this many bytes at once.
GAP, SPAN = 64 << 10, 8 << 20
#: Payloads below this many bytes are always written in full.
SMALL = 100
#: Bytes of archives that one task reads back.
TASK_BYTES = 64 << 20


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a local path or a URI that pyarrow knows (hdfs, s3, gs, file)."""
    if "://" not in path and path.startswith("file:"):
        path = path[len("file:"):]
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def record(kind: str, page_id: int | None, url: str | None, digest: str, payload: bytes,
           refers_to: int | None) -> bytes:
    """One WARC record: header lines, an empty line, the payload and two line ends."""
    clean = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {clean}",
             f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: text/html; charset=utf-8",
             f"Content-Length: {len(payload)}"]
    if kind == "revisit":
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record."""
    head, _, body = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, body[:int(fields["Content-Length"])]


def revisits(pages: DataFrame) -> DataFrame:
    """Add payload_digest, record_type and refers_to to pages.

    Of equal payloads of at least 100 bytes, the smallest page_id is the response and the
    others revisit it; repeated rows of that page_id, rows without a page_id and smaller
    payloads are responses.
    """
    body = F.coalesce("html", F.lit(""))
    keyed = pages.withColumn("payload_digest", F.sha2(body, 256))
    first = (keyed.where(F.octet_length(body) >= SMALL).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    other = F.col("page_id") > F.col("first")
    return keyed.join(first, "payload_digest", "left").select(
        "page_id", "url", "html", "payload_digest",
        F.when(other, "revisit").otherwise("response").alias("record_type"),
        F.when(other, F.col("first")).alias("refers_to"))


def write(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page to archives in ``folder``; return their index, stored.

    Null html is an empty payload, a null url an empty target.  No pages write no archive.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        name, at, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for pages in batches:
                rows = []
                for row in pages.itertuples(index=False):
                    known = None if pd.isna(row.refers_to) else int(row.refers_to)
                    page = None if pd.isna(row.page_id) else int(row.page_id)
                    full = (row.html or "").encode() if row.record_type == "response" else b""
                    packed = gzip.compress(record(row.record_type, page, row.url,
                                                  row.payload_digest, full, known), 3, mtime=0)
                    out = out or system.open_output_stream(f"{path}/{name}", compression=None)
                    out.write(packed)
                    rows.append((name, at, len(packed), page, row.url, row.payload_digest,
                                 row.record_type, known))
                    at += len(packed)
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")]).astype(
                    {"page_id": "Int64", "refers_to": "Int64"})
        finally:
            if out:
                out.close()

    return materialize(revisits(pages).mapInPandas(run, INDEX))


def spans(index: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Index rows of one archive, sorted by offset, in runs worth reading at once."""
    start, begin, end = 0, None, None
    for i, (offset, size) in enumerate(zip(index["offset"], index["size"])):
        if begin is not None and (offset - end > GAP or offset + size - begin > SPAN):
            yield index.iloc[start:i]
            start, begin = i, None
        begin = offset if begin is None else begin
        end = offset + size
    if begin is not None:
        yield index.iloc[start:]


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists: what their headers say, and the payload.

    Returns page_id, url, record_type, payload_digest, refers_to and payload (binary).
    Ranges are read in order within each archive, neighbours together.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        for batch in batches:
            for name, own in batch.groupby("file", sort=False):
                with system.open_input_file(f"{path}/{name}") as archive:
                    for span in spans(own):
                        begin = int(span["offset"].iloc[0])
                        end = int(span["offset"].iloc[-1] + span["size"].iloc[-1])
                        archive.seek(begin)
                        data, rows = archive.read(end - begin), []
                        for offset, size in zip(span["offset"], span["size"]):
                            at = int(offset) - begin
                            head, payload = parse(gzip.decompress(data[at:at + int(size)]))
                            page = head["WARC-Record-ID"][len("<urn:page:"):-1]
                            ref = head.get("WARC-Refers-To", "<urn:page:None>")[len("<urn:page:"):-1]
                            rows.append((None if page == "None" else int(page),
                                         head["WARC-Target-URI"], head["WARC-Type"],
                                         head["WARC-Payload-Digest"].removeprefix("sha256:"),
                                         None if ref == "None" else int(ref), payload))
                        yield pd.DataFrame(rows, columns=["page_id", "url", "record_type",
                                                          "payload_digest", "refers_to", "payload"]
                                           ).astype({"page_id": "Int64", "refers_to": "Int64"})

    blocks = index.withColumn("_block", F.floor(F.col("offset") / TASK_BYTES))
    # The index is small, so the number of tasks has to follow from what they read.
    size = index.agg(F.sum("size")).first()[0] or 0
    tasks = 1 + size // TASK_BYTES
    ordered = (blocks.repartition(tasks, "file", "_block").sortWithinPartitions("file", "offset")
               .drop("_block"))
    return ordered.select("file", "offset", "size").mapInPandas(
        run, "page_id long, url string, record_type string, payload_digest string, "
             "refers_to long, payload binary")


def archive_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Archive every page, read the archives back and describe each record's full payload."""
    folder = work_dir(spark, "warc")
    index = write(read(spark, base, "pages"), folder)
    found = materialize(read_records(index, folder).select(
        "page_id", "record_type", "refers_to", F.col("payload_digest").alias("stated"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest")))
    response = F.col("record_type") == "response"
    full = found.where(response).select(
        F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("stated"),
        "payload_bytes", "payload_digest").distinct()
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    resolved = found.where(~response).drop("payload_bytes", "payload_digest").join(
        full, ["refers_to", "stated"], "left")
    return found.where(response).select(columns).unionByName(resolved.select(columns))
