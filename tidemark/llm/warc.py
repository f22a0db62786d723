"""WARC derivatives: metadata and plain-text conversion records for archived responses.

Each response yields two records that name it in WARC-Refers-To. The metadata record keeps the
response's HTTP headers and payload digest and adds title, language and link count. The conversion
record holds the page's visible text. Record ids are derived from the response's id, so a repeated
run gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import blocks, map_arrow

# A head may lack its end tag. One that has it ends there, unless a body or another head starts before,
# outside of comments and scripts. Any other ends behind its title; the rest of it holds no text.
HIDDEN = re.compile(r"""
    <!--.*?(?:-->|\Z)
    | <(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)
    | <head\b(?: <!--(?:(?!</head\s*>).)*?(?:-->|(?=</head\s*>)|\Z)
                | <(script|style|noscript|template)\b(?:(?!</head\s*>).)*?(?:</\2\s*>|(?=</head\s*>)|\Z)
                | (?!</head\s*>|<(?:head|body)\b). )*+</head\s*>
    | <head\b[^<>]*>(?: \s | <!--.*?--> | <(script|style|noscript|template)\b.*?</\3\s*> | <(?:meta|link|base)\b[^>]*>
                      )*+(?:<title\b[^>]*>[^<]*</title\s*>)?
    """, re.S | re.I | re.X)
LINE_BREAK = re.compile(r"</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|h[1-6]|tr|table|section|article|nav|header|footer|main"
                        r"|aside|form|pre|blockquote)\b[^>]*(?:>|\Z)", re.I)
TAG = re.compile(r"</?[A-Za-z!?][^>]*(?:>|\Z)")
BLANKS = re.compile(r"[^\S\n]+")
EMPTY_LINES = re.compile(r" ?\n[ \n]*")
TITLE_END = re.compile("</title", re.I)
LANGUAGE = re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", re.I)
LINK = re.compile(r"\bhref\s*=", re.I)
END = "\r\n"

RESPONSE = ["page_id", "record_id", "target_uri", "date", "http_headers", "payload"]


def tags(page: str, name: str) -> Iterator[re.Match]:
    """The start tags of a name, each up to its end or that of the page. They don't overlap, so this takes linear time."""
    return re.finditer(rf"<{name}\b[^>]*", page, re.I)


def title_of(page: str) -> str | None:
    first = next(tags(page, "title"), None)
    end = first and TITLE_END.search(page, first.end() + 1)
    return html.unescape(page[first.end() + 1:end.start()]) if end else None


def visible_text(page: str) -> str:
    """The text a reader sees, one line for each block element."""
    text = TAG.sub("", LINE_BREAK.sub("\n", HIDDEN.sub(" ", page)))
    return EMPTY_LINES.sub("\n", BLANKS.sub(" ", html.unescape(text))).strip()


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def fields(pairs: list[tuple[str, object]]) -> str:
    """Header lines; a field without value is left out, and line breaks in values become spaces."""
    return "".join(f"{name}: {' '.join(str(value).split())}{END}" for name, value in pairs if value not in (None, ""))


def derive(response: dict) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    page = response["payload"] or ""
    source = response["payload_digest"] or digest(page.encode())
    language = next((m for tag in tags(page, "html") if (m := LANGUAGE.search(tag[0]))), None)
    details = fields([("title", title_of(page)), ("language", language and language[1]),
                      ("outlinks", sum(1 for tag in tags(page, "a") if LINK.search(tag[0]))),
                      ("source-payload-digest", source)])
    headers = "".join(line.strip() + END for line in (response["http_headers"] or "").splitlines() if line.strip())
    records = []
    for kind, content_type, block in (("metadata", "application/warc-fields", details + headers),
                                      ("conversion", "text/plain; charset=utf-8", visible_text(page))):
        data = block.encode()
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{response["record_id"]} {kind}')}>"
        header = "WARC/1.1" + END + fields([
            ("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", response["record_id"]),
            ("WARC-Target-URI", response["target_uri"]), ("WARC-Date", response["date"]),
            ("WARC-Block-Digest", digest(data)), ("Content-Type", content_type), ("Content-Length", len(data))])
        records.append((response["page_id"], kind, record_id, response["record_id"], response["target_uri"], source,
                        digest(data), header, block))
    return records


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Two rows for every row of ``responses`` (page_id, record_id, target_uri, date, http_headers, payload).

    A null payload is an empty page: its conversion record is empty. Null fields are left out of the
    headers. Repeated responses give repeated records. An optional column payload_digest holds the
    responses' own digests, which both records keep: the stored page may have had another encoding.
    Where it is null, the digest is that of the payload in UTF-8.
    """
    given = F.col("payload_digest") if "payload_digest" in responses.columns else F.lit(None)

    def build(batch: pa.RecordBatch):
        for block in blocks(batch, "payload"):
            rows = [record for response in block.to_pylist() for record in derive(response)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64() if i == 0 else pa.string()) for i, c in enumerate(zip(*rows))],
                    names=[str(i) for i in range(9)])

    return map_arrow(responses.select(*RESPONSE, given.cast("string").alias("payload_digest")), build, "page_id long, record_type string, record_id string, "
                     "refers_to string, target_uri string, source_digest string, block_digest string, "
                     "header string, block string")


def write_warc(records: DataFrame, path: str) -> None:
    """Writes the records as gzipped WARC files, one for each partition."""
    records.select(F.concat("header", F.lit(END), "block")).write.option("compression", "gzip").option(
        "lineSep", END * 2).text(path)
