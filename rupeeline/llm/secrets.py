"""Finding credentials in text: by their surroundings and form, and by decoding what looks like an encoded key.

Three plain patterns report assigned values, access-key ids and long hex runs.
Private keys and signed tokens are reported only once they have been decoded:
a key's nested lengths must fit together and its fields must be those of a key
format, and a token's first part must name a signature that its last part can be.
Random text of the same letters fails these tests, so they add few false alarms.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names of what is found, in the order in which findings with one start are listed.
KINDS = ["assign", "access", "hex", "key", "token"]

# Only A-Z and a-z count as letters here, so case is ignored within ASCII.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")

# Every assigned value follows one of these; most texts have none, and a plain search is quicker.
ASSIGNED_NAMES = ("pass", "secret", "token", "key")

# A key in base64 begins with M (a sequence) or with the name of the OpenSSH format. Its lines may end
# with real line ends or, inside quoted strings, with the letters \n.
KEY_BASE64 = re.compile(r"[Mb](?:(?<![A-Za-z0-9+/].)|(?<=\\n.))(?:(?<=M)|3BlbnNzaC1rZXktdjEA)(?:[A-Za-z0-9+/]|(?:(?:[\r\n]|\\[rn])\s*+)++(?=[A-Za-z0-9+/])){30,}={0,2}")
KEY_HEX = re.compile(r"30(?<![0-9A-Fa-f]..)(?:[0-9A-Fa-f]{2}){30,}")
TOKEN = re.compile(r"(e[wy](?<![A-Za-z0-9_-]..)[A-Za-z0-9_-]{8,})\.(e[wy][A-Za-z0-9_-]*)\.([A-Za-z0-9_-]{40,})")
LINE_END = re.compile(r"\s|\\r|\\n")

# Bytes of a signature, by the name of its method. RSA signatures are as long as the key, 128 bytes at least.
SIGNATURES = {"HS256": 32, "HS384": 48, "HS512": 64, "ES256": 64, "ES384": 96, "ES512": 132, "ES256K": 64, "EdDSA": 64}
RSA_METHODS = {"RS256", "RS384", "RS512", "PS256", "PS384", "PS512"}

INTEGER, BITS, OCTETS, OBJECT_ID, SEQUENCE = 2, 3, 4, 6, 0x30


def _fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, contents) of the elements that fill ``data``; None if their lengths don't fit."""
    at, out = 0, []
    while at < len(data):
        element = _element(data, at)
        if element is None:
            return None
        tag, start, at = element
        out.append((tag, data[start:at]))
    return out


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """(tag, start of the contents, end) of the element at ``at``; None if it isn't whole."""
    if at + 2 > len(data):
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size >= 0x80:
        digits = size & 0x7F
        if not 1 <= digits <= 4 or start + digits > len(data):
            return None
        size, start = int.from_bytes(data[start:start + digits]), start + digits
    return (tag, start, start + size) if start + size <= len(data) else None


def _sequence_key(data: bytes) -> int:
    """Length of the private key that ``data`` begins with (RSA, DSA, elliptic curve, or any in its general wrapping), or 0."""
    outer = _element(data, 0)
    if outer is None or outer[0] != SEQUENCE:
        return 0
    fields = _fields(data[outer[1]:outer[2]])
    if not fields or fields[0][0] != INTEGER or len(fields[0][1]) != 1:
        return 0
    tags, version = [tag for tag, _ in fields], fields[0][1][0]
    if all(tag == INTEGER and value for tag, value in fields):
        known = version == 0 and len(tags) in (6, 9) or version == 1 and len(tags) == 9
    elif tags[1:3] == [SEQUENCE, OCTETS]:
        method = _fields(fields[1][1])
        known = version in (0, 1) and bool(method) and method[0][0] == OBJECT_ID and len(fields[2][1]) >= 16
    else:
        known = version == 1 and tags[1] == OCTETS and 16 <= len(fields[1][1]) <= 80 and all(t in (0xA0, 0xA1) for t in tags[2:])
    return outer[2] if known else 0


def _openssh_key(data: bytes) -> int:
    """Length of the OpenSSH private key that ``data`` begins with, or 0."""
    at, parts = len(b"openssh-key-v1\0"), []
    if data[:at] != b"openssh-key-v1\0":
        return 0
    for place in range(6):  # cipher, key derivation and its options, number of keys (1), public key, private part
        size = 4 if place == 3 else int.from_bytes(data[at:at + 4])
        at += 0 if place == 3 else 4
        if at + size > len(data):
            return 0
        parts.append(data[at:at + size])
        at += size
    cipher, private = parts[0], parts[5]
    return at if int.from_bytes(parts[3]) == 1 and (cipher != b"none" or private[:4] == private[4:8] != b"") else 0


def _keys(text: str) -> Iterator[tuple[int, int]]:
    for match in KEY_BASE64.finditer(text):
        found = match.group()
        letters = LINE_END.sub("", found).rstrip("=")
        letters = letters[:len(letters) - (len(letters) % 4 == 1)]
        data = base64.b64decode(letters + "=" * (-len(letters) % 4))
        size = _sequence_key(data) or _openssh_key(data)
        if size:
            yield match.start(), match.start() + _written(found, -(-size * 4 // 3), -size % 3)
    for match in KEY_HEX.finditer(text):
        size = _sequence_key(binascii.unhexlify(match.group()))
        if size:
            yield match.start(), match.start() + 2 * size


def _written(found: str, letters: int, padding: int) -> int:
    """How much of ``found`` the first ``letters`` of its base64 letters take, line ends between them and padding included."""
    at = 0
    while letters:
        end = LINE_END.match(found, at)
        at, letters = (end.end(), letters) if end else (at + 1, letters - 1)
    return at + len(re.match("=*", found[at:at + padding]).group())


def _json_object(part: str) -> dict | None:
    try:
        value = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):  # not base64, not UTF-8 or not JSON
        return None
    return value if isinstance(value, dict) else None


def _tokens(text: str) -> Iterator[tuple[int, int]]:
    for match in TOKEN.finditer(text):
        header = _json_object(match[1])
        method, size = header and header.get("alg"), len(match[3]) * 3 // 4
        signed = isinstance(method, str) and (SIGNATURES.get(method) == size or method in RSA_METHODS and size >= 128)
        if signed and _json_object(match[2]) is not None:
            yield match.span()


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything found in one text, in code points, by start and then in the order of ``KINDS``."""
    found, lower = [], text.lower()
    if any(name in lower for name in ASSIGNED_NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS_ID.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    found += [(start, 3, end) for start, end in _keys(text)]
    found += [(start, 4, end) for start, end in _tokens(text)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) for every row of ``docs(doc_id, text)``: an array of (kind, start, end), empty where there are none.

    Places count code points from 0; the end is exclusive. A null text counts as empty.
    Repeated rows are scanned one by one, and other columns are ignored. Public keys,
    encrypted keys in the general wrapping and unsigned tokens are not reported.
    """
    place = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), x)) for x in secrets_in(text.as_py() or "")] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(place))], names=["doc_id", "secrets"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")
