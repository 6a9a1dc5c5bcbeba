"""Read and write web pages as WARC archives with deduplicated payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens.llm.warc_source import read_warc, write_warc
from entrylens.operators.joins import SaltedGroups
from entrylens.runtime import materialise

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Custom WARC headers: the record's page id and, for revisits, the original page id and payload size.
_PAGE_ID = "Page-ID"
_ORIGINAL_PAGE_ID = "Refers-To-Page-ID"
_PAYLOAD_LENGTH = "Payload-Length"

# The base32 alphabets used by Spark's `conv` and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    crawled_at: datetime | None = None,
) -> None:
    """Write one WARC record per row (`page_id`, `url`, `html`), with the UTF-8 HTML as its payload (empty if null).

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest page id is written as
    a response, and the others as revisits that refer to it. Rows tied for that id are all responses, and null ids sort
    lowest. The header for a null id or URL is omitted. Other columns are ignored, and empty input writes no files.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    payload_groups = SaltedGroups(
        pages.withColumn("sha1", F.sha1("payload")), "sha1", "page_id", "url"
    )
    payload_stats = payload_groups.aggregate(
        F.max("page_id").alias("original"),
        ((F.count("*") > 1) & (F.max(F.length("payload")) >= min_revisit_bytes)).alias(
            "is_shared"
        ),
    )
    pages = payload_groups.join(
        materialise(payload_stats.filter("is_shared").drop("is_shared"), "originals"),
        "left",
    )

    page_id = F.col("page_id")
    original_id = F.col("original")
    size = F.length("payload")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(page_id)
    custom_headers = {
        _PAGE_ID: page_id,
        _ORIGINAL_PAGE_ID: F.when(is_revisit, original_id),
        _PAYLOAD_LENGTH: size,
    }
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    columns = {
        "record_type": F.when(is_revisit, "revisit").otherwise("response"),
        "record_id": _record_id(page_id),
        "date": F.lit(
            f"{(crawled_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "target_uri": F.col("url"),
        "payload_digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "refers_to": F.when(is_revisit, _record_id(original_id)),
        "profile": F.when(is_revisit, REVISIT_PROFILE),
        "content_type": F.lit("application/http; msgtype=response"),
        "other_headers": F.map_from_arrays(
            F.lit(list(custom_headers)), F.array(*custom_headers.values())
        ),
        "http_headers": F.format_string(http_headers, size),
        "payload": F.when(~is_revisit, F.col("payload")),
    }
    write_warc(
        pages.select(*(value.alias(name) for name, value in columns.items())), path
    )


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per archived page: `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`, `url`.

    For responses, the size and base32 SHA-1 are computed from the stored payload. For revisits, they are read from
    the headers, as is `refers_to`, the id of the page that stores the payload.
    """

    def get_custom_header(name: str) -> Column:
        return F.try_element_at("other_headers", F.lit(name.lower())).try_cast("long")

    def select_page_columns(
        records: DataFrame, size: Column, digest: Column
    ) -> DataFrame:
        return records.select(
            get_custom_header(_PAGE_ID).alias("page_id"),
            size.cast("long").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            get_custom_header(_ORIGINAL_PAGE_ID).alias("refers_to"),
            F.col("target_uri").alias("url"),
        )

    responses = read_warc(spark, path, "record_type = 'response'").withColumn(
        "sha1", F.sha1("payload")
    )
    revisits = read_warc(spark, path, "record_type = 'revisit'", payloads=False)
    return select_page_columns(
        responses, F.length("payload"), _hex_to_base32(F.col("sha1"))
    ).unionByName(
        select_page_columns(
            revisits,
            get_custom_header(_PAYLOAD_LENGTH),
            F.substring_index("payload_digest", ":", -1),
        )
    )


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID from the page id and payload hash, so a revisit can derive its response's record id."""
    digest = F.md5(F.concat_ws("/", page_id, "sha1"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 base32, mapping every ten hex digits to eight base32 digits."""
    groups = (
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)
