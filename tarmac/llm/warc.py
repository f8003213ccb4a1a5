"""Derived WARC records: metadata and plain text of archived responses.

Each response record yields a `metadata` record with what its HTTP headers and
its page say, and a `conversion` record with the page's text. Both refer to the
response by its identifier and carry its address and date on. Their own
identifiers are a function of that identifier, so a task that runs again after a
lost executor writes the same records.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tarmac.llm.text import Texts, add_text_columns

#: Parts of a page that hold no text; one that is never closed runs to the end.
HIDDEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)")
TITLE, TITLE_END = re.compile(r"(?i)<title\b[^<>]*+>"), re.compile(r"(?i)</title")
#: Elements that start a new line.
LINES = re.compile(r"(?i)<\s*+(?:/\s*+)?+(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^<>]*>")
TAG = re.compile(r"<[a-zA-Z/!?][^<>]*>")
#: Numbered characters with more digits than any has; Python refuses to read very long numbers.
LONG_NUMBER = re.compile(r"&#([0-9]{9,})")
BLANKS, BREAKS = re.compile(r"[^\S\n]+"), re.compile(r" ?\n\s*")


def plain_text(page: str) -> str:
    """The text a reader sees: a line for each block, without markup or repeated blanks."""
    page = TAG.sub("", LINES.sub("\n", HIDDEN.sub(" ", page)))
    return BREAKS.sub("\n", BLANKS.sub(" ", unescape(page))).strip()


def title(page: str) -> str:
    """The text of the first title; one that is never closed counts as none."""
    begin = TITLE.search(page)
    end = begin and TITLE_END.search(page, begin.end())
    return " ".join(unescape(page[begin.end() : end.start()]).split()) if end else ""


def unescape(text: str) -> str:
    return html.unescape(LONG_NUMBER.sub(lambda m: f"&#{m[1].lstrip('0')[:8] or 0}", text))


def digest(block: Column) -> Column:
    """A block's SHA-1 in base 32, as WARC headers write it."""
    sha = F.sha1(block.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(sha, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.concat(F.lit("sha1:"), F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"))


def derived_id(source: Column, kind: str) -> Column:
    """A record identifier in the form of a UUID, made from the source's identifier."""
    h = F.md5(F.concat(F.lit(kind + " of "), source))
    cut = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), cut[0], F.lit("-"), cut[1], F.lit("-8"), cut[2], F.lit("-8"), cut[3], F.lit("-"), cut[4], F.lit(">"))


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each response with an identifier: metadata and conversion.

    `responses` has record_id, target_uri, date, and block, the HTTP message as
    text. Its other columns are carried on, unless they bear a name of the result:
    warc_type, record_id, refers_to, target_uri, date, content_type,
    http_headers, payload_digest (of the source's payload), block_digest,
    content_length and block. A block without an empty line has no headers and is
    all payload. Null or empty payloads give an empty text. Rows without an
    identifier cannot be referred to and yield nothing. The metadata record's block
    has a field for each HTTP header of the source, named `sourceHeader-` and its name.
    """
    made = ("warc_type", "refers_to", "content_type", "http_headers", "payload_digest", "block_digest", "content_length")
    used = ("record_id", "target_uri", "date", "block")
    other = [c for c in responses.columns if c.lower() not in (*made, *used, "payload", "page_text", "page_title", "derived")]
    block = F.coalesce("block", F.lit(""))
    end = F.instr(block, "\r\n\r\n")
    split = responses.where(F.col("record_id").isNotNull()).select(
        *other, "record_id", "target_uri", "date",
        F.when(end > 0, F.substring(block, F.lit(1), end - 1)).otherwise("").alias("http_headers"),
        F.when(end > 0, F.substring(block, end + 4, F.length(block))).otherwise(block).alias("payload"),
    )

    def prepare():
        def compute(texts: Texts) -> list:
            data, offsets = texts
            pages = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])]
            return [pa.array([f(p) for p in pages], pa.string()) for f in (plain_text, title)]

        return compute

    read = add_text_columns(split, "payload", [StructField("page_text", StringType()), StructField("page_title", StringType())], prepare)
    source = F.regexp_extract("http_headers", r"(?i)\ncontent-type:[ \t]*([^\r\n]*)", 1)
    payload_digest = digest(F.col("payload"))
    status = F.substring_index("http_headers", "\r\n", 1)
    # A line that begins with a blank continues the header before it.
    headers = F.regexp_replace(F.expr("substring(http_headers, length(substring_index(http_headers, '\r\n', 1)) + 1)"), r"\r\n(?=[^ \t\r\n])", "\r\nsourceHeader-")
    facts = F.concat(
        F.lit("title: "), F.col("page_title"), F.lit("\r\nsourceContentType: "), source,
        F.lit("\r\nsourcePayloadDigest: "), payload_digest,
        F.when(status != "", F.concat(F.lit("\r\nsourceStatus: "), status, headers)).otherwise(""), F.lit("\r\n"),
    )
    kinds = F.array(
        F.struct(F.lit("metadata").alias("type"), F.lit("application/warc-fields").alias("content"), facts.alias("block")),
        F.struct(F.lit("conversion").alias("type"), F.lit("text/plain; charset=utf-8").alias("content"), F.col("page_text").alias("block")),
    )
    records = read.select(*other, "record_id", "target_uri", "date", "http_headers", payload_digest.alias("payload_digest"), F.explode(kinds).alias("derived"))
    body, kind = F.col("derived.block"), F.col("derived.type")
    identifier = F.when(kind == "metadata", derived_id(F.col("record_id"), "metadata")).otherwise(derived_id(F.col("record_id"), "conversion"))
    return records.select(
        *other, kind.alias("warc_type"), identifier.alias("record_id"), F.col("record_id").alias("refers_to"), "target_uri", "date",
        F.col("derived.content").alias("content_type"), "http_headers", "payload_digest",
        digest(body).alias("block_digest"), F.octet_length(body).cast("long").alias("content_length"), body.alias("block"),
    )


def serialize_records(records: DataFrame) -> DataFrame:
    """The derived records in the WARC 1.1 file format, one `record` text for each.

    A file of these texts, one after another, is a valid archive.
    """
    header = lambda name, value: F.coalesce(F.concat(F.lit(name + ": "), value, F.lit("\r\n")), F.lit(""))
    return records.select(
        "record_id",
        F.concat(
            F.lit("WARC/1.1\r\n"), header("WARC-Type", F.col("warc_type")), header("WARC-Record-ID", F.col("record_id")),
            header("WARC-Refers-To", F.col("refers_to")), header("WARC-Target-URI", F.col("target_uri")), header("WARC-Date", F.col("date")),
            header("WARC-Refers-To-Target-URI", F.col("target_uri")), header("WARC-Refers-To-Date", F.col("date")),
            header("Content-Type", F.col("content_type")), header("WARC-Block-Digest", F.col("block_digest")),
            header("Content-Length", F.col("content_length").cast("string")), F.lit("\r\n"), F.col("block"), F.lit("\r\n\r\n"),
        ).alias("record"),
    )
