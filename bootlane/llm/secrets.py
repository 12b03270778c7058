"""Secrets in texts: patterns of assignments and keys, and structures confirmed by decoding."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "jwt", "der", "openssh")

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Runs that can hold an encoded key or a signed token, by their first signs and length.
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[Meb]|30|6[fF])[A-Za-z0-9+/_-]{16,}={0,2}(?:\.[A-Za-z0-9_-]+){0,2}")
#: How encoded JSON objects, DER sequences and OpenSSH keys start; they can stand within a longer run, such as a path.
HEAD = re.compile(r"ey[JA]|ew[ok0]|MI|M[A-H].CAQ|b3BlbnNzaC")
#: What an OpenSSH key starts with: its format's name and a zero byte.
OPENSSH = "b3BlbnNzaC1rZXktdjEA"
#: The first part of a signed token, and the two others.
TOKEN = re.compile(r"[A-Za-z0-9_-]+(={0,2}(?:\.[A-Za-z0-9_-]+){2})?")
RUN = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
#: The body between the lines that frame a private key. Its line breaks may be escaped, as in JSON.
FRAMED = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----((?:[A-Za-z0-9+/=\s]++|\\++[nr])++)-----END [A-Z ]*PRIVATE KEY-----")
BREAK = re.compile(r"\s+|\\+[nr]")
#: Object identifiers of password-based encryption (PKCS #5 and #12) start so.
ENCRYPTION = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))

SPANS = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer"))


def decoded(run: str) -> bytes | None:
    """The bytes of a base64 (either alphabet, padded or not) run, or None."""
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(run + "=" * (-len(run) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the elements that fill ``data`` exactly, or None if the lengths don't add up."""
    at, items = 0, []
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            size, at = int.from_bytes(data[at:at + n], "big"), at + n
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def is_der_key(data: bytes) -> bool:
    """A private key in DER: one sequence whose elements fill it.

    A small version number leads a plain key. An encrypted one is the method
    of its encryption and a string of bytes.
    """
    if len(data) < 24 or data[0] != 0x30 or not (outer := der_items(data)) or len(outer) != 1:
        return False
    inner = der_items(outer[0][1])
    if inner and [tag for tag, _ in inner] == [0x30, 0x04]:
        method = der_items(inner[0][1])
        return bool(method) and method[0][0] == 0x06 and method[0][1].startswith(ENCRYPTION)
    return bool(inner) and len(inner) >= 3 and inner[0][0] == 0x02 and inner[0][1] in (b"\0", b"\1")


def is_openssh_key(data: bytes) -> bool:
    """An OpenSSH private key: its magic words, then cipher, key derivation and options, each led by its length."""
    magic = b"openssh-key-v1\0"
    if not data.startswith(magic):
        return False
    at = len(magic)
    for _ in range(3):
        size = int.from_bytes(data[at:at + 4], "big")
        at += 4 + size
        if at > len(data):
            return False
    return at + 4 <= len(data)


def is_signed_token(run: str) -> bool:
    """Three parts joined by dots: a JSON header that names its algorithm, a JSON object, a signature."""
    parts = run.split(".")
    if len(parts) != 3:
        return False
    try:
        header, claims = (json.loads(decoded(p) or b"") for p in parts[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def structure(run: str) -> str | None:
    """The kind of secret that a run of base64 or hex digits decodes to, or None."""
    if "." in run:
        return "jwt" if is_signed_token(run) else None
    for data in (decoded(run), bytes.fromhex(run) if re.fullmatch(r"(?:[0-9A-Fa-f]{2})+", run) else None):
        if data:
            if is_openssh_key(data):
                return "openssh"
            if is_der_key(data):
                return "der"
    return None


def der_end(text: str, start: int) -> int | None:
    """Where the base64 of a DER sequence that starts at ``start`` ends by its own length; None if it can't be a key."""
    head = decoded(text[start:start + 12])
    if not head or len(head) < 9:
        return None
    n = head[1] & 0x7F if head[1] >= 0x80 else 0
    if n > 4 or head[2 + n] not in (0x02, 0x30):
        return None
    size = 2 + n + (int.from_bytes(head[2:2 + n], "big") if n else head[1])
    end = start - -4 * size // 3
    return end if end <= len(text) else None


def spans_from_heads(text: str) -> Iterator[tuple[str, int, int]]:
    """Keys and signed tokens by how they start, wherever that is.

    Heads of one run share its end, so a long run is read once and not again from each of them.
    """
    run_end, token_end = 0, None
    for m in HEAD.finditer(text):
        start = m.start()
        if m[0][0] == "e":
            if start >= run_end:
                found = TOKEN.match(text, start)
                run_end, token_end = (found.start(1), found.end()) if found[1] else (found.end(), None)
            if token_end and is_signed_token(text[start:token_end]):
                yield "jwt", start, token_end
        elif m[0][0] == "b":
            if text.startswith(OPENSSH, start) and (run := RUN.match(text, start)) and structure(run[0]) == "openssh":
                yield "openssh", *run.span()
        elif (end := der_end(text, start)) and is_der_key(decoded(text[start:end]) or b""):
            padding = -(end - start) % 4
            yield "der", start, end + padding * (text[end:end + padding] == "=" * padding)


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) in a text, in code points, ends exclusive, ordered by start and kind."""
    spans = {("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6}
    if "AKIA" in text:
        spans |= {("access", *m.span()) for m in ACCESS.finditer(text)}
    spans |= {("hex", *m.span()) for m in HEX.finditer(text)}
    spans |= {(kind, *m.span()) for m in ENCODED.finditer(text) if (kind := structure(m[0]))}
    spans |= set(spans_from_heads(text))
    if "PRIVATE KEY-----" in text:
        spans |= {(kind, *m.span(1)) for m in FRAMED.finditer(text) if (kind := structure(BREAK.sub("", m[1])))}
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


@F.arrow_udf(SPANS)
def find_secrets(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Column function: the secrets of each whole text; none for a null or empty text.

    Patterns report assignments (``assign``), access key ids (``access``) and
    long hex runs (``hex``). Runs of base64 or hex are also decoded, and
    reported as ``jwt``, ``der`` or ``openssh`` only if their inner lengths and
    headers hold together. Spans of different kinds may overlap.
    """
    for batch in texts:
        found = [[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t.as_py() or "")] for t in batch]
        yield pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and digests of the secrets of each document, one row for each input row.

    ``base_sha256`` digests the spans of the three pattern kinds, written as
    ``kind:start:end`` and joined by commas; ``spans`` lists all of them so.
    """
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return docs.select(F.col(id_col).alias("doc_id"), find_secrets(F.col(text_col)).alias("found")).select(
        "doc_id",
        *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(listed(of_kind(*KINDS[:3])), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
