"""Web pages as WARC archives: a sharded writer with the same files for the same input, and a reader.

Pages are sorted by id and cut into ranges, whose borders follow from exact sums of sizes and so
are the same in every run. Each range is written to files of bounded compressed size under
temporary names; each file is moved to its final name when it is whole, and reported; the reports
are the manifest. Readers take the files in the manifest, so what a lost task left behind is never
read. A task that runs again writes the same bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.shared import kept, read, shared_dir

FILE_BYTES = 32 << 20
#: A range, the work of one task, holds so many times that much html before compression.
RANGE_FILES = 2
#: Equal payloads shorter than this are stored again instead of referred to.
LEAST_REVISIT = 100
DATE = "2026-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member with a response record, or a revisit record that has the HTTP head alone."""
    digest = hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:x-page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:x-page:{refers_to}>"]
    press = zlib.compressobj(6, zlib.DEFLATED, 31)  # gzip without a time stamp
    return press.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + press.flush()


def revisits(pages: DataFrame) -> DataFrame:
    """(page_id, refers_to) of pages whose payload a page with a smaller id has; only ids and digests are moved."""
    payload = F.encode("html", "UTF-8")
    digests = pages.filter(F.octet_length("html") >= LEAST_REVISIT).select("page_id", F.sha2(payload, 256).alias("digest"))
    digests = kept(digests)
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return digests.join(firsts, "digest").filter("page_id > refers_to").select("page_id", "refers_to").distinct()


def range_starts(pages: DataFrame, most: int) -> list[int]:
    """The first page_id of each range of about ``most`` bytes; one number per range.

    Spark samples the borders of its own ranges anew each time. They only serve to add up sizes
    here: how much html lies before a page doesn't depend on them.
    """
    size = F.sum(F.coalesce(F.octet_length("html"), F.lit(0)) + 500).alias("size")
    sizes = pages.filter("page_id IS NOT NULL").groupBy("page_id").agg(size).repartitionByRange("page_id")
    sizes = kept(sizes.withColumn("part", F.spark_partition_id()))
    before = sizes.groupBy("part").agg(F.sum("size").alias("whole")).withColumn(  # one row per partition
        "before", F.sum("whole").over(Window.orderBy("part")) - F.col("whole"))
    running = F.sum("size").over(Window.partitionBy("part").orderBy("page_id")) - F.col("size")
    number = F.floor((F.col("before") + F.col("running")) / most)
    firsts = sizes.withColumn("running", running).join(before, "part").groupBy(number.alias("number")).agg(F.min("page_id").alias("id"))
    return sorted(r["id"] for r in firsts.select("id").collect())


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) to ``folder`` and returns the manifest (file, records, bytes).

    ``folder`` must be reachable for all executors, as a mounted path or an object store. Null
    html is an empty payload. Rows that share a page_id are told apart by their payloads only.
    """
    notes = revisits(pages).select("page_id", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("url"),
                                   F.lit(None).cast("string").alias("html"), "refers_to")
    rows = pages.select("page_id", F.lit(1).alias("kind"), "url", "html", F.lit(None).cast("bigint").alias("refers_to"))
    later = np.array(range_starts(pages, RANGE_FILES * file_bytes)[1:], np.int64)

    @F.pandas_udf("int")
    def range_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(later, page_id, "right"))

    # what is known about a page travels as a row in front of it, so the pages move only once
    ordered = (
        rows.unionByName(notes).withColumn("range", range_of(F.coalesce("page_id", F.lit(-(2**63)))))
        .repartitionById(len(later) + 1, "range").sortWithinPartitions("page_id", "kind", "url", "html")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/_temporary", recursive=True)
        task = TaskContext.get()
        number, out, done, note = 0, None, [], (None, None)

        def close() -> None:
            out.close()
            store.move(temporary, f"{root}/{name}")
            done.append((name, records, size))

        for batch in batches:
            for page_id, kind, url, html, refers_to, own in zip(*[c.to_pylist() for c in batch.columns]):
                if not kind:
                    note = (page_id, refers_to)
                    continue
                if out is None:
                    name, records, size = f"pages-{own:06d}-{number:04d}.warc.gz", 0, 0
                    temporary = f"{root}/_temporary/{name}.{task.taskAttemptId()}"
                    out, number = store.open_output_stream(temporary, compression=None), number + 1
                payload = (html or "").encode()
                known = note[1] if note[0] == page_id and len(payload) >= LEAST_REVISIT else None
                data = record(page_id, url, payload, known)
                out.write(data)
                records, size = records + 1, size + len(data)
                if size >= file_bytes:
                    close()
                    out = None
        if out is not None:
            close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["file", "records", "bytes"])

    ordered.mapInArrow(write, "file string, records bigint, bytes bigint").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def records_of(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of an archive, one at a time."""
    with gzip.GzipFile(fileobj=stream) as data:
        while line := data.readline():
            if not line.strip():
                continue
            headers = {}
            while line := data.readline().strip():
                key, _, value = line.decode().partition(": ")
                headers[key] = value
            yield headers, data.read(int(headers["Content-Length"]))


def read_archives(manifest: DataFrame, folder: str, with_html: bool = True) -> DataFrame:
    """The pages in the archives of ``manifest``. A payload that doesn't match its digest raises an error."""
    page = lambda urn: int(urn[12:-1]) if urn and urn[12:-1] else None
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, html string"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
        pack = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), types)], [c.split()[0] for c in schema.split(", ")])
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for headers, block in records_of(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha256:"), headers["WARC-Type"]
                        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"{name}: the payload of {headers['WARC-Record-ID']} is damaged")
                        html = payload.decode() if with_html and kind == "response" else None
                        rows.append((page(headers["WARC-Record-ID"]), int(http.rpartition(b": ")[2]), digest, kind,
                                     page(headers.get("WARC-Refers-To")), html))
                        held += len(payload) * with_html + 200
                        if held > 4 << 20:
                            yield pack(rows)
                            rows, held = [], 0
                if rows:
                    yield pack(rows)

    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("file").repartition(tasks, "file").mapInArrow(parse, schema)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all pages to new archives in the shared folder and lists what the archives hold."""
    folder = f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}"
    manifest = write_archives(read(spark, sf_dir, "pages"), folder)
    return read_archives(manifest, folder, with_html=False).drop("html")
