"""Writing pages as WARC archives, and reading archives in parallel.

A reader that starts inside an archive cannot tell a record's first line from
the same bytes in a payload. So tasks only propose records: each place with
the magic line gives its own offset and the offset where its successor must
start. Pointer jumping then follows these links from the start of every file,
doubling the distance in each round, and only records on the way are real.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formlake.llm.common import broadcast_if_small
from formlake.session import materialize

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
FIELD = re.compile(rb"([^:\r\n]+): *([^\r\n]*)")
PAGE = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@F.pandas_udf(T.StringType())
def text_digest(texts: pd.Series) -> pd.Series:
    return pd.Series([payload_digest((text or "").encode("utf-8", "surrogatepass")) for text in texts], dtype=object)


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    compression: str = "gzip",
    records_per_file: int = 100_000,
) -> None:
    """Write one record for each row to archives in the new folder ``path``.

    Of the pages with one payload, the smallest id is a response and the
    others are revisits that refer to it and carry no payload; payloads below
    ``min_revisit_bytes`` are always written. A null page is an empty payload.
    Pages without an id are always responses. Compression is by file.
    """
    rows = pages.select(
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.regexp_replace(F.col(f"`{url_col}`"), r"[\x00-\x20\x7F]", "%20").alias("url"),
        F.coalesce(F.col(f"`{html_col}`"), F.lit("")).alias("html"),
    )
    digests = materialize(
        rows.select(F.col("id").alias("of"), F.xxhash64("html").alias("same"), F.octet_length("html").alias("bytes"), text_digest("html").alias("digest")).distinct()
    )
    first = digests.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest").agg(F.min("of").alias("first"))
    kinds = digests.join(first, "digest", "left").withColumn("first", F.when(F.col("of") > F.col("first"), F.col("first")))
    is_new = F.col("first").isNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit(END))
    written = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = F.concat_ws(
        "\r\n",
        F.concat(F.lit("WARC-Type: "), F.when(is_new, "response").otherwise("revisit")),
        F.concat(F.lit(f"WARC-Record-ID: <{PAGE}"), "id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), written),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit(f"WARC-Refers-To: <{PAGE}"), "first", F.lit(">")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(is_new, F.col("bytes")).otherwise(0)),
    )
    record = F.concat(F.lit(MAGIC), header, F.lit(END), http, F.when(is_new, F.col("html")).otherwise(""))
    joined = rows.join(kinds, F.col("id").eqNullSafe(F.col("of")) & (F.xxhash64("html") == F.col("same")))
    joined.select(record.alias("value")).write.options(lineSep=END, compression=compression, maxRecordsPerFile=records_per_file).text(path)


def parse_record(piece: bytes) -> dict | None:
    """What a candidate says of itself, from the bytes after its magic line.

    ``length`` is how many bytes the record takes after that line. The
    payload's digest is null if the record goes on beyond ``piece``.
    """
    head, found, rest = piece.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, v in FIELD.findall(head)}
    size = fields.get(b"content-length", b"")
    if not found or not size.isdigit():
        return None
    return {"length": len(head) + 8 + int(size), **parse_block(fields, rest[: int(size)], int(size))}


def parse_block(fields: dict[bytes, bytes], block: bytes, size: int) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    told = dict((k.strip().lower(), v.strip()) for k, v in FIELD.findall(http))
    text = {name: fields.get(key, b"").decode("utf-8", "replace") or None for name, key in (("kind", b"warc-type"), ("record_id", b"warc-record-id"), ("refers_to", b"warc-refers-to"), ("url", b"warc-target-uri"))}
    if fields.get(b"warc-type") == b"revisit":
        told_size = told.get(b"content-length", b"0")
        return text | {"bytes": int(told_size) if told_size.isdigit() else 0, "digest": fields.get(b"warc-payload-digest", b"").decode().removeprefix("sha1:")}
    return text | {"bytes": len(payload), "digest": payload_digest(payload) if len(block) == size else None}


CANDIDATE = "file string, block long, at long, size long, length long, kind string, record_id string, refers_to string, url string, bytes long, digest string"


def pieces_of(spark: SparkSession, path: str) -> DataFrame:
    """The bytes between magic lines, in the order of each file block."""
    text = spark.read.option("lineSep", MAGIC).text(path)
    return text.select(F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))


def placed(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, int, int, bytes]]:
    """(file, block, offset of the piece in what its block reads, piece)."""
    where, at = None, 0
    for batch in batches:
        for piece, file, block in zip(batch["piece"], batch["file"], batch["block"], strict=True):
            if (file, block) != where:
                where, at = (file, block), 0
            yield file, block, at, piece
            at += len(piece) + len(MAGIC)


def candidates_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = []
    nothing = dict.fromkeys(("length", "kind", "record_id", "refers_to", "url", "bytes", "digest"))
    for file, block, at, piece in placed(batches):
        rows.append({"file": file, "block": block, "at": at, "size": len(piece) + len(MAGIC)} | (parse_record(piece) or nothing))
        if len(rows) == 5000:
            yield pd.DataFrame(rows).astype({"length": "Int64", "bytes": "Int64"})
            rows = []
    if rows:
        yield pd.DataFrame(rows).astype({"length": "Int64", "bytes": "Int64"})


def follow_chain(links: DataFrame) -> DataFrame:
    """(file, at) of the records that can be reached from the start of their
    file, by ``links`` (file, at, next)."""
    reached = links.groupBy("file").agg(F.min("at").alias("at"))
    jumps, n = links, 0
    while True:
        onward = reached.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = materialize(reached.unionByName(onward).distinct())
        if (now := reached.count()) == n:
            return reached
        n = now
        further = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("after"))
        jumps = materialize(jumps.join(further, ["file", "next"]).select("file", "at", F.col("after").alias("next")))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, url, kind, refers_to, bytes, digest) of every record.

    ``bytes`` and ``digest`` (SHA-1 in base 32) are those of the full
    payload; for a revisit they are what its headers say. Files may be
    compressed or not. Bytes before a file's first record are skipped.
    """
    found = materialize(pieces_of(spark, path).mapInPandas(candidates_in, CANDIDATE))
    ahead = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = found.groupBy("file", "block").agg(F.sum("size").alias("read")).withColumn("start", F.coalesce(F.sum("read").over(ahead), F.lit(0)))
    located = materialize(
        found.join(broadcast_if_small(starts.select("file", "block", "start")), ["file", "block"])
        .withColumn("offset", F.col("start") + F.col("at"))
        .where("offset > 0")
    )
    links = located.where("length is not null").select("file", F.col("offset").alias("at"), (F.col("offset") + F.col("length") + len(MAGIC)).alias("next"))
    real = follow_chain(links).select("file", F.col("at").alias("offset"), F.lit(True).alias("real"))
    records = materialize(located.where("length is not null").join(real, ["file", "offset"]))

    columns = ["record_id", "url", "kind", "refers_to", "bytes", "digest"]
    if not (torn := records.where("digest is null")).limit(1).count():
        return records.select(columns)
    return records.where("digest is not null").select(columns).unionByName(mend(spark, path, located, records, torn).select(columns))


def mend(spark: SparkSession, path: str, located: DataFrame, records: DataFrame, torn: DataFrame) -> DataFrame:
    """The records whose payload has the magic line, with digests of the whole payload."""
    so_far = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    owners = records.select("file", "offset", F.col("offset").alias("own"), F.col("digest").isNull().alias("is_torn"))
    owned = (
        located.select("file", "block", "at", "offset")
        .join(owners, ["file", "offset"], "left")
        .withColumn("owner", F.last("own", ignorenulls=True).over(so_far))
        .withColumn("is_torn", F.last("is_torn", ignorenulls=True).over(so_far))
        .where("is_torn")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in placed(batches):
            yield pd.DataFrame([row], columns=["file", "block", "at", "piece"])

    @F.pandas_udf("struct<bytes: long, digest: string>")
    def whole(parts: pd.Series) -> pd.DataFrame:
        found = [parse_record(MAGIC.encode().join(bytes(p["piece"]) for p in row)) for row in parts]
        return pd.DataFrame({"bytes": [r["bytes"] for r in found], "digest": [r["digest"] for r in found]})

    texts = pieces_of(spark, path).mapInPandas(cut, "file string, block long, at long, piece binary")
    joined = (
        texts.join(broadcast_if_small(materialize(owned.select("file", "block", "at", "offset", "owner"))), ["file", "block", "at"])
        .groupBy("file", F.col("owner").alias("offset"))
        .agg(F.array_sort(F.collect_list(F.struct("offset", "piece"))).alias("parts"))
        .select("file", "offset", whole("parts").alias("whole"))
    )
    return torn.drop("bytes", "digest").join(joined, ["file", "offset"]).select("*", "whole.bytes", "whole.digest")
