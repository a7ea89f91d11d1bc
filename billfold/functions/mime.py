"""Decoding of exported mail messages with Spark expressions.

A raw message is URL-safe base64 of a whole MIME document.  Decoding happens in
the JVM: base64 and UTF-8 checks, a regex over the header block, and a split of
multipart bodies on their boundary.  No Python runs per message.

Body rules:

* a top-level ``text/*`` message gives its payload as is (trailing line break
  kept);
* a ``multipart/*`` message gives the payloads of its top-level ``text/*`` parts
  joined in order with no separator; nested multiparts and other media types
  give nothing; the line break just before each boundary line belongs to the
  boundary;
* any other media type gives an empty body.

Transfer encodings (quoted-printable, base64) and encoded-word headers are left
as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The URL-safe and standard base64 alphabets together, with the pad character.
_B64_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="
_B64_ALPHABET_DROP = r"[^A-Za-z0-9+/_=-]"


def base64_bytes(text: Column) -> Column:
    """Bytes of base64 text, read the lenient way; null when it is not valid.

    Characters outside the alphabet are skipped.  The data characters left must
    form whole quads or end with enough ``=`` padding, and ``=`` may only come
    at the end.  Both the URL-safe and the standard alphabet are accepted.

    Clean input (the usual case) is decoded as it is.  That nothing was skipped
    or missing shows in the number of bytes; other input is cleaned first.
    """
    standard = F.replace(F.replace(text, F.lit("-"), F.lit("+")), F.lit("_"), F.lit("/"))
    direct = F.try_to_binary(standard, F.lit("base64"))
    missing = F.when(text.endswith("=="), 2).when(text.endswith("="), 1).otherwise(0)
    clean = 4 * (F.octet_length(direct) + missing) == 3 * F.octet_length(text)
    return F.when(clean, direct).otherwise(_cleaned_base64_bytes(text))


def _cleaned_base64_bytes(text: Column) -> Column:
    foreign = F.length(F.translate(text, _B64_CHARS, "")) > 0
    kept = F.when(foreign, F.regexp_replace(text, _B64_ALPHABET_DROP, "")).otherwise(text)
    data = F.replace(kept, F.lit("="), F.lit(""))
    n = F.length(data)
    pad = F.length(kept) - n
    whole = (n % 4 == 0) | ((n % 4 == 2) & (pad >= 2)) | ((n % 4 == 3) & (pad >= 1))
    first_pad = F.instr(kept, "=")
    valid = whole & ((first_pad == 0) | (first_pad == n + 1))
    return F.when(valid, F.try_to_binary(F.translate(data, "-_", "+/"), F.lit("base64")))


def _header_value(header_block: Column, name: str) -> Column:
    """First header called ``name`` (any case) in a header block, unfolded as written."""
    pattern = r"(?im)^" + name + r":[ \t]*([^\r\n]*(?:\r?\n[ \t][^\r\n]*)*)"
    return F.when(header_block.rlike(pattern), F.regexp_extract(header_block, pattern, 1))


def _media_type(header_block: Column) -> Column:
    """Lower-case media type from Content-Type; ``text/plain`` when absent or odd."""
    raw_type = F.lower(F.trim(F.regexp_extract(header_block, r"(?im)^content-type:[ \t]*([^;\r\n]*)", 1)))
    return F.when(raw_type.rlike(r"^[^/]+/[^/]+$"), raw_type).otherwise(F.lit("text/plain"))


# The empty line between headers and payload.  A leading line break means no headers.
BLANK_LINE = r"\r?\n\r?\n"
END_OF_HEADERS = r"^\r?\n|" + BLANK_LINE


def _payload(parted: Column) -> Column:
    """What follows the empty line in text split there; text without one is all headers."""
    return F.coalesce(F.get(parted, 1), F.lit(""))


def _transfer_encoding(header_block: Column) -> Column:
    value = F.regexp_extract(header_block, r"(?im)^content-transfer-encoding:[ \t]*([^;\r\n]*)", 1)
    return F.lower(F.trim(value))


def quoted_printable_text(text: Column) -> Column:
    """Quoted-printable text decoded as UTF-8; null if the bytes are not UTF-8.

    Soft line breaks (``=`` at a line end) are removed and ``=XX`` becomes the
    byte XX.  The escapes are rewritten as URL escapes (after protecting
    ``%`` and ``+``) and decoded by ``try_url_decode``.
    """
    protected = F.replace(F.replace(text, F.lit("%"), F.lit("%25")), F.lit("+"), F.lit("%2B"))
    joined = F.regexp_replace(protected, r"=\r?\n", "")
    escaped = F.regexp_replace(joined, r"=([0-9A-Fa-f]{2})", "%$1")
    return F.call_function("try_url_decode", escaped)


def decode_transfer(payload: Column, header_block: Column) -> Column:
    """A payload with its base64 or quoted-printable transfer encoding undone.

    Other encodings, and payloads that do not decode to UTF-8, stay as written.
    """
    cte = _transfer_encoding(header_block)
    as_base64 = F.try_validate_utf8(base64_bytes(payload).cast("string"))
    return F.coalesce(
        F.when(cte == "base64", as_base64).when(cte == "quoted-printable", quoted_printable_text(payload)),
        payload,
    )


def _multipart_pieces(body: Column, boundary: Column) -> Column:
    """A multipart payload cut at its delimiter lines, without the preamble.

    One regular-expression split finds the delimiter lines (``--boundary`` at
    a line start, optionally ``--`` and blanks after it; the line break before
    it belongs to the delimiter).  A piece starts with what its delimiter line
    holds after the boundary.
    """
    quoted = F.concat(F.lit(r"\Q"), boundary, F.lit(r"\E"))
    delim_re = F.concat(F.lit(r"(?:^|\r?\n)--"), quoted, F.lit(r"(?=(?:--)?[ \t]*(?:\r?\n|$))"))
    return F.slice(F.call_function("split", body, delim_re), 2, 1 << 30)


def _text_of_pieces(pieces: Column, transfer: bool = False) -> Column:
    """Join the text parts among the pieces of a multipart payload.

    The close delimiter (``--boundary--``) and everything after it are dropped.
    A part without headers has its empty line right after the delimiter line,
    so one split tells headers and payload apart in either case.
    """
    close_at = F.array_position(F.transform(pieces, lambda p: p.startswith("--")), True)
    parts = F.when(close_at > 0, F.slice(pieces, 1, close_at - 1)).otherwise(pieces)

    def part_text(parted: Column) -> Column:
        head, payload = F.get(parted, 0), _payload(parted)
        if transfer:
            payload = decode_transfer(payload, head)
        return F.when(_media_type(head).startswith("text/"), payload).otherwise(F.lit(""))

    # Each step of the chain is computed once; inside a lambda a repeated expression would run again.
    parted = F.transform(parts, lambda p: F.split(p, BLANK_LINE, 2))
    return F.array_join(F.transform(parted, part_text), "")


def with_decoded_message(
    df: DataFrame, raw: str = "raw", transfer: bool = False, body_if=None
) -> DataFrame:
    """Add ``decoded, subject, content_type, body`` decoded from column ``raw``.

    ``decoded`` is false when ``raw`` is not valid URL-safe base64 or its bytes
    are not UTF-8; then the other three columns are null.  The work is staged in
    successive projections so that each intermediate text is computed once.
    With ``transfer`` the base64 and quoted-printable transfer encodings of text
    payloads are undone; by default payloads stay as written.
    """
    staged = df.withColumn("_mime_bytes", base64_bytes(F.col(raw))).withColumn(
        "_mime_text", F.col("_mime_bytes").cast("string")
    )
    ok = F.coalesce(F.col("_mime_bytes").isNotNull() & F.is_valid_utf8(F.col("_mime_text")), F.lit(False))
    staged = staged.withColumn("decoded", ok).withColumn(
        "_mime_text", F.when(F.col("decoded"), F.col("_mime_text"))
    )
    staged = staged.withColumn("_mime_parted", F.split("_mime_text", END_OF_HEADERS, 2))
    staged = staged.withColumn("_mime_head", F.get("_mime_parted", 0))
    head = F.col("_mime_head")
    content_type = F.coalesce(_header_value(head, "content-type"), F.lit(""))
    boundary = F.coalesce(
        F.when(
            content_type.rlike(r'(?i);\s*boundary="'),
            F.regexp_extract(content_type, r'(?i);\s*boundary="([^"]*)"', 1),
        ),
        F.regexp_extract(content_type, r'(?i);\s*boundary=([^;\s"]+)', 1),
    )
    staged = staged.withColumn("content_type", F.when(F.col("decoded"), _media_type(head))).withColumn(
        "_mime_boundary", boundary
    )
    media = F.col("content_type")
    payload = _payload(F.col("_mime_parted"))
    single = decode_transfer(payload, head) if transfer else payload
    staged = staged.withColumn("subject", _header_value(head, "subject"))
    wanted = F.col("decoded") if body_if is None else F.col("decoded") & body_if(F.col("subject"))
    multipart = media.startswith("multipart/") & (F.col("_mime_boundary") != "")
    staged = staged.withColumn(
        "_mime_pieces", F.when(wanted & multipart, _multipart_pieces(payload, F.col("_mime_boundary")))
    )
    body = (
        F.when(media.startswith("text/"), single)
        .when(multipart, _text_of_pieces(F.col("_mime_pieces"), transfer))
        .otherwise(F.lit(""))
    )
    staged = staged.withColumn("body", F.when(wanted, body))
    return staged.drop("_mime_bytes", "_mime_text", "_mime_parted", "_mime_head", "_mime_boundary", "_mime_pieces")


# Receipt date inside a Received header: weekday, day, month, year, time, a
# negative UTC offset and a three-letter zone comment.
RECEIVED_DATE = (
    r"(?U)\b(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d{1,2} (?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"\d{4} \d{2}:\d{2}:\d{2} -\d{4} \(\w{3}\)"
)


# The same date with either offset sign and the zone comment optional.
RECEIVED_DATE_LENIENT = (
    r"(?U)\b(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d{1,2} (?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"\d{4} \d{2}:\d{2}:\d{2} [+-]\d{4}(?: \(\w{3}\))?"
)


def first_received_at(headers: Column, strict: bool = True) -> Column:
    """Receipt instant from the first header named exactly ``Received``.

    Null when there is no such header or its value holds no receipt date; later
    Received headers are never consulted.  ``strict`` requires a negative
    offset and a three-letter zone comment; otherwise any offset is accepted
    and the comment is optional.
    """
    pattern = RECEIVED_DATE if strict else RECEIVED_DATE_LENIENT
    first = F.get(F.filter(headers, lambda h: h["name"] == F.lit("Received")), 0)["value"]
    stamp = F.regexp_substr(first, F.lit(pattern))
    # Drop the weekday and the zone comment, keep the numeric offset.
    core = F.regexp_extract(stamp, r"^\w+, (\d.*?[+-]\d{4})", 1)
    return F.try_to_timestamp(core, F.lit("d MMM yyyy HH:mm:ss Z"))
