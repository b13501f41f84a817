"""Read and write dictionary-compressed WARC archives.

Records are compressed individually to allow random access. To avoid repeating common markup and headers in every
record, a compression dictionary is trained on the records and embedded in each file.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sha1,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from martspark.llm.batches import map_large_rows
from martspark.llm.rows import bounded_sample
from martspark.llm.storage import (
    create_output_folder,
    list_files,
    open_file,
    published_file,
)
from martspark.llm.warc_format import (
    Record,
    create_compressor,
    build_dictionary_frame,
    iter_records,
)
from martspark.operators.joins import lookup_join, lookup_join_by
from martspark.runtime import materialize

MIN_REVISIT_BYTES = 1000
DICTIONARY_BYTES = 110 << 10
SAMPLE_RECORDS = 2000
_SAMPLED_BYTES_PER_RECORD = 16 << 10
_MIN_SAMPLES = 16
_BATCH_BYTES = 4 << 20

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    sample_records: int = SAMPLE_RECORDS,
    dictionary_bytes: int = DICTIONARY_BYTES,
    level: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row to ``.warc.zst`` files, one per task, in ``output_dir``, which must be empty or new.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id is written as a response
    and the rest as revisit records. The dictionary is trained on up to 16 KB from each of ``sample_records`` records
    sampled by hash, and is omitted if there are too few records. Returns an index of ``page_id``, ``path``, and the
    ``offset`` and ``length`` of each record's frame.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and spaces and control characters in URLs
    are percent-encoded. Null ids sort lowest. Exact duplicate rows are all written and share one record id.
    Empty input produces no archive, and other columns are ignored.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        col(id_column).cast("long").alias("page_id"),
        coalesce(url_column, lit("about:blank")).alias("url"),
        coalesce(html_column, lit("")).cast("binary").alias("payload"),
    )
    create_output_folder(pages.sparkSession, output_dir)
    dictionary = _train_dictionary(
        captures, warc_date, sample_records, dictionary_bytes
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        non_empty_batches = filter(len, batches)
        if (first_batch := next(non_empty_batches, None)) is None:
            return
        path = f"{output_dir}/pages-{TaskContext.get().partitionId():06d}.warc.zst"
        compressor = create_compressor(dictionary, level)
        with published_file(path) as file:
            offset = file.write(build_dictionary_frame(dictionary))
            for batch in chain([first_batch], non_empty_batches):
                index_rows = []
                for page in batch.to_pylist():
                    length = file.write(
                        compressor.compress(_build_record(page, warc_date).to_bytes())
                    )
                    index_rows.append(
                        {
                            "page_id": page["page_id"],
                            "path": path,
                            "offset": offset,
                            "length": length,
                        }
                    )
                    offset += length
                yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)

    index_df = map_large_rows(
        _with_originals(captures, min_revisit_bytes),
        write_partition,
        from_arrow_schema(_INDEX_SCHEMA),
    )
    return materialize(index_df, "warc-index").rows


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream all records from the archives under ``input_dir``, verifying each response against its digest.

    Returns ``page_id``, ``url``, ``record_id``, ``record_type``, ``refers_to_record``, ``payload_digest`` (SHA-1 in
    hex) and ``payload``, which is null for revisit records.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with open_file(path) as file:
                for record in iter_records(file):
                    rows.append(_record_to_row(record))
                    buffered_bytes += len(record.block)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    return list_files(spark, input_dir, "*.warc.zst").mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with its size in ``payload_bytes`` and resolve revisits to their original responses.

    A revisit gets the original's payload size, and the original's page id in ``refers_to``.
    """
    with_sizes = records.withColumn(
        "payload_bytes", F.length("payload").cast("long")
    ).drop("payload")
    metadata_df = materialize(with_sizes, "warc-records").rows
    originals = metadata_df.where("record_type = 'response'").selectExpr(
        "record_id", "page_id AS refers_to", "payload_bytes"
    )
    revisits = metadata_df.where("record_type = 'revisit'").drop("payload_bytes")
    resolved_df = lookup_join_by(
        revisits, "refers_to_record", originals.distinct(), "record_id"
    )
    return metadata_df.where("record_type <> 'revisit'").unionByName(
        resolved_df, allowMissingColumns=True
    )


def _with_originals(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the canonical ``original`` row for each duplicated large payload, aggregating digests instead of payloads."""
    hashed_df = captures.withColumn("digest", unhex(sha1("payload")))
    large_payloads = hashed_df.where(F.length("payload") >= min_revisit_bytes)
    original = F.max(struct("page_id", "url")).alias("original")
    digest_groups = large_payloads.groupBy("digest").agg(
        original, count("*").alias("rows")
    )
    originals = materialize(
        digest_groups.where("rows > 1").drop("rows"), "warc-originals"
    ).rows
    # Small payloads are not deduplicated, so key them by a row hash to keep a very common one from skewing the join.
    dedup_key = when(F.length("payload") >= min_revisit_bytes, col("digest"))
    join_key = coalesce(dedup_key, unhex(F.hex(xxhash64("page_id", "url"))))
    return lookup_join(
        hashed_df.withColumn("digest", join_key), originals, ["digest"]
    ).drop("digest")


def _train_dictionary(
    captures: DataFrame, warc_date: str, sample_records: int, dictionary_bytes: int
) -> bytes:
    truncated_df = captures.withColumn(
        "payload", substring("payload", 1, _SAMPLED_BYTES_PER_RECORD)
    )
    sample_df = bounded_sample(
        truncated_df, xxhash64("page_id", "url"), sample_records, captures.count()
    )
    records = [
        _build_record(page, warc_date).to_bytes()
        for page in sample_df.toArrow().to_pylist()
    ]
    if len(records) < _MIN_SAMPLES:
        return b""
    return zstandard.train_dictionary(dictionary_bytes, records, k=256, d=8).as_bytes()


def _build_record(page: dict[str, Any], warc_date: str) -> Record:
    payload = page["payload"]
    original = page.get("original")
    digest = f"sha1:{b32encode(hashlib.sha1(payload).digest()).decode()}"
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["WARC-Page-ID"] = page["page_id"]
    if original is None or (original["page_id"], original["url"]) == (
        page["page_id"],
        page["url"],
    ):
        return Record(headers, http_headers.encode() + payload)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
        "WARC-Refers-To-Date": warc_date,
        "WARC-Truncated": "length",
    }
    return Record(headers, http_headers.encode())


def _record_id(page: dict[str, Any], digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page['page_id']} {digest} {page['url']}').urn}>"


def _escape_header_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url)


def _record_to_row(record: Record) -> dict[str, Any]:
    headers = record.headers
    digest_header = headers.get("WARC-Payload-Digest", "")
    digest = (
        b32decode(digest_header.removeprefix("sha1:")).hex()
        if digest_header.startswith("sha1:")
        else None
    )
    payload = record.payload() if headers["WARC-Type"] == "response" else None
    if payload is not None and digest not in (None, hashlib.sha1(payload).hexdigest()):
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest."
        )
    return {
        "page_id": int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None,
        "url": headers.get("WARC-Target-URI"),
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload_digest": digest,
        "payload": payload,
    }
