"""Web archives: pages written as WARC records and read back record by record.

Each record is one gzip member. A page whose payload equals that of an
earlier page is stored as a revisit that names it. The reader goes through an
archive once, in small blocks, so records and archives of any size need
little memory; it frames each record by its content length and verifies the
digest of each stored payload.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tolltally.llm.files import file_system, new_file
from tolltally.session import new_workspace, stage

BLOCK = 1 << 18
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def member(page_id, url: str | None, html: str, digest: str, refers_to, written: str, level: int) -> bytes:
    """One WARC record, compressed."""
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    uri = quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else f"urn:page:{page_id}"
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": written,
              "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha256:{digest}"}
    if refers_to is not None:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
        payload = b""
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + len(payload)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    gzip = zlib.compressobj(level, wbits=31)
    return gzip.compress(b"".join((head.encode(), http, payload, b"\r\n\r\n"))) + gzip.flush()


def earlier_pages(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``id`` and ``refers_to`` of each page whose payload of at least
    ``least_bytes`` a page of a smaller id has too. Works on digests alone."""
    digests = stage(pages.where(F.octet_length("html") >= least_bytes).select("id", F.sha2("html", 256).alias("digest")),
                    "page-digests")
    firsts = stage(digests.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "first-pages")
    return digests.join(firsts, "digest").where("id > refers_to").select("id", "refers_to").distinct()


def write_warc(pages: DataFrame, folder: str | None = None, revisit_bytes: int = 100, level: int = 4,
               id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one record per page; returns the archives (``path``, ``records``).

    Of pages with equal payloads of at least ``revisit_bytes`` the one with
    the smallest id is stored, others revisit it; rows that repeat that id are
    stored again. A null page is empty. A page without an id gets a record
    whose id reads back as null.
    """
    folder = folder or new_workspace(pages.sparkSession, "warc")
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out, records = new_file(folder, f"{TaskContext.get().partitionId():06d}", ".warc.gz"), None, 0
        files, local = file_system(path)
        for batch in batches:
            if out is None:
                files.create_dir(local.rpartition("/")[0], recursive=True)
                out = files.open_output_stream(local, compression=None)
            for page_id, url, html, digest, refers_to in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                out.write(member(page_id, url, html, digest, refers_to, written, level))
                records += 1
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [records]})

    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html"))
    linked = rows.join(earlier_pages(rows, revisit_bytes), "id", "left")
    records = linked.select(F.col("id").cast("string").alias("id"), "url", "html", F.sha2("html", 256).alias("digest"),
                            F.col("refers_to").cast("string").alias("refers_to"))
    return stage(records.mapInPandas(write, "path string, records long"), "archives")


def blocks(stream) -> Iterator[list[bytes]]:
    """The gzip members of a stream, each as an iterator of decompressed blocks."""
    rest = stream.read(BLOCK)
    while rest:
        gzip = zlib.decompressobj(wbits=31)

        def parts():
            nonlocal rest
            while not gzip.eof:
                if not rest and not (rest := stream.read(BLOCK)):
                    raise ValueError("an archive ends within a record")
                yield gzip.decompress(rest, BLOCK)
                rest = gzip.unconsumed_tail or gzip.unused_data
        yield parts()
        rest = rest or stream.read(BLOCK)


def fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def read_member(parts: Iterator[bytes]) -> tuple[dict[str, str], dict[str, str], str, int]:
    """WARC fields, HTTP fields, payload digest and stored payload length of a record."""
    data, heads = b"", []
    while len(heads) < 2:
        while b"\r\n\r\n" not in data:
            data += next(parts)
        head, data = data.split(b"\r\n\r\n", 1)
        heads.append(head)
    record, http = map(fields, heads)
    left = int(record["Content-Length"]) - len(heads[1]) - 4
    length, digest = left, hashlib.sha256()
    while left:
        digest.update(data[:left])
        left, data = left - len(data[:left]), data[left:]
        data = data or (next(parts) if left else b"")
    if data + b"".join(parts) != b"\r\n\r\n":
        raise ValueError(f"record {record['WARC-Record-ID']} is not framed by its length")
    return record, http, digest.hexdigest(), length


def read_warc(archives: DataFrame) -> DataFrame:
    """One row per record of the archives at ``path``: page_id, length and
    SHA-256 of the full payload, type, and the page a revisit refers to.
    Raises an error on a payload that does not match its digest."""
    def page(uri: str | None) -> int | None:
        number = uri and uri.strip("<>").rpartition(":")[2]
        return int(number) if number and number != "None" else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            rows = []
            files, local = file_system(path)
            with files.open_input_stream(local, compression=None) as stream:
                for parts in blocks(stream):
                    record, http, digest, length = read_member(parts)
                    said = record["WARC-Payload-Digest"].removeprefix("sha256:")
                    if record["WARC-Type"] == "response" and (said, int(http["Content-Length"])) != (digest, length):
                        raise ValueError(f"record {record['WARC-Record-ID']} has a damaged payload")
                    rows.append((page(record["WARC-Record-ID"]), int(http["Content-Length"]), said,
                                 record["WARC-Type"], page(record.get("WARC-Refers-To"))))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")]).astype(
                {"page_id": "Int64", "refers_to": "Int64"})

    return archives.select("path").repartition(max(1, archives.count())).mapInPandas(read, RECORD)
