"""Find credentials in texts, also inside nested URL, Unicode, base64 and compressed layers.

Each text starts a worklist. Every layer is scanned, then whatever it holds in encoded form
is unwrapped into new layers until nothing new appears. Each layer remembers which part of
the text every character came from, so a span found anywhere maps back to the text.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import lzma
import re
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import map_batches, read_table, start_task, texts_of

# kind: (pattern, group that must be long enough, its least length), in reporting order
KINDS = {
    "assign": (re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)",
                          re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),  # shorter runs never count, so they are not matched
}
ORDER = {kind: n for n, kind in enumerate(KINDS)}
URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
# Base64 as mail and command-line tools wrap it: full lines of one width, then a last one.
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/]{76}\r?\n|[A-Za-z0-9+/]{64}\r?\n)+[A-Za-z0-9+/]*={0,2}")
# A run may begin with a path or a name; the encoded part can start after any of these.
JOINTS = re.compile(r"[/_+-]")
CONTROL = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f]")
# How gzip, zlib, bzip2 and xz data begin.
PACKED = (b"\x1f\x8b\x08", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda", b"BZh", b"\xfd7zXZ")
# What one compressed layer may expand to; a larger one is reported and masked whole, not unwrapped.
LAYER_BYTES = 64 << 20


def scan(text: str) -> list[tuple[str, int, int]]:
    """Spans of every kind in plain text: leftmost, not overlapping within a kind."""
    return [(kind, *m.span()) for kind, (pattern, group, least) in KINDS.items()
            for m in pattern.finditer(text) if len(m[group]) >= least]


class Layer:
    """Decoded text with, for each character, its start and end in the original text."""

    def __init__(self, text: str, starts, ends):
        self.text, self.starts, self.ends = text, starts, ends

    def replaced(self, pattern, decode) -> "Layer | None":
        """This layer with each match decoded in place; None if nothing was."""
        out, starts, ends, last, changed = [], [], [], 0, False
        for m in pattern.finditer(self.text):
            piece = decode(m)
            if piece is None:
                continue
            changed = True
            a, b = m.span()
            out += [self.text[last:a], piece]
            starts += [*self.starts[last:a], *[self.starts[a]] * len(piece)]
            ends += [*self.ends[last:a], *[self.ends[b - 1]] * len(piece)]
            last = b
        if not changed:
            return None
        return Layer("".join([*out, self.text[last:]]), [*starts, *self.starts[last:]], [*ends, *self.ends[last:]])


def decode_url(m) -> str | None:
    try:
        return bytes.fromhex(m[0].replace("%", "")).decode()
    except UnicodeDecodeError:
        return None


def decode_unicode(m) -> str | None:
    code = int(m[1] or m[2] or m[3], 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else None


def inflate(data: bytes, limit: int) -> bytes | None:
    """Unpack gzip, zlib, bzip2 or xz data; None if it is none of them; ValueError beyond ``limit``."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 1 and (data[0] * 256 + data[1]) % 31 == 0:
        unpack = zlib.decompressobj(47).decompress
    elif data[:3] == b"BZh":
        unpack = bz2.BZ2Decompressor().decompress
    elif data[:6] == b"\xfd7zXZ\x00":
        unpack = lzma.LZMADecompressor().decompress
    else:
        return None
    try:
        out = unpack(data, limit + 1)
    except (zlib.error, OSError, lzma.LZMAError, EOFError):
        return None
    if len(out) > limit:
        raise ValueError("layer too large")
    return out


def decode_base64(run: str, limit: int) -> tuple[str, bool] | None:
    """The text in a base64 run, and whether it was packed; None for any other run."""
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    if len(body) % 4 == 1:
        return None
    try:
        data, packed = base64.b64decode(body + "=" * (-len(body) % 4)), False
        while (inner := inflate(data, limit)) is not None and inner != data:
            data, packed = inner, True
        text = data.decode()
    except (binascii.Error, UnicodeDecodeError):
        return None
    return None if CONTROL.search(text) else (text, packed)


def may_start(run: str, at: int) -> bool:
    """Whether the first bytes from a place in a base64 run are text or the start of packed data."""
    head = run[at:at + 64].replace("-", "+").replace("_", "/")
    data = base64.b64decode(head[:len(head) // 4 * 4])
    if data.startswith(PACKED):
        return True
    try:
        return not CONTROL.search(codecs.getincrementaldecoder("utf-8")().decode(data))
    except UnicodeDecodeError:
        return False


def unwrap(run: str, limit: int) -> tuple[int, str, bool] | None:
    """Where the encoded part of a base64 run starts, its text, and whether it was packed."""
    if inner := decode_base64(run, limit):
        return 0, *inner
    for joint in JOINTS.finditer(run, 0, len(run.rstrip("=")) - 16):
        if may_start(run, joint.end()) and (inner := decode_base64(run[joint.end():], limit)):
            return joint.end(), *inner
    return None


def find_secrets(text: str, limit: int = LAYER_BYTES) -> tuple[list, list, list]:
    """(spans in the plain text, further spans from decoded layers, spans of layers too large to read)."""
    base = sorted(scan(text), key=lambda s: (s[1], ORDER[s[0]], s[2]))
    if not ("%" in text or "\\" in text or BASE64.search(text)):
        return base, [], []
    known, extra, unread = set(base), set(), []
    # equal content counts again wherever else in the text it stands
    work, seen = [Layer(text, range(len(text)), range(1, len(text) + 1))], {(text, 0, len(text))}
    while work:
        layer = work.pop()
        found = [layer.replaced(URL, decode_url), layer.replaced(UNICODE, decode_unicode)]
        for m in [*BASE64.finditer(layer.text), *WRAPPED.finditer(layer.text)]:
            run = "".join(m[0].split())
            start, end = m.span()
            try:
                inner = unwrap(run, limit)
            except ValueError:
                unread.append(("unread", layer.starts[start], layer.ends[end - 1]))
                continue
            if inner:
                at, content, packed = inner
                if packed or len(run) < end - start:
                    found.append(Layer(content, [layer.starts[start + at]] * len(content), [layer.ends[end - 1]] * len(content)))
                else:
                    found.append(base64_layer(layer, start + at, end, content))
        for new in found:
            if new and new.text and (place := (new.text, new.starts[0], new.ends[-1])) not in seen:
                seen.add(place)
                work.append(new)
                extra |= {(kind, new.starts[a], new.ends[b - 1]) for kind, a, b in scan(new.text)} - known
    return base, sorted(extra, key=lambda s: (s[1], ORDER[s[0]], s[2])), unread


def base64_layer(layer: Layer, start: int, end: int, content: str) -> Layer:
    """Map each decoded character to the base64 characters that hold its bytes."""
    starts, ends, at = [], [], 0
    last = end - 1
    for c in content:
        size = len(c.encode())
        starts.append(layer.starts[min(last, start + at * 4 // 3)])
        at += size
        ends.append(layer.ends[min(last, start + (at * 4 + 2) // 3 - 1)])
    return Layer(content, starts, ends)


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document.

    Returns a row per input row: doc_id, counts per kind in the plain text, base (its spans
    as ``kind:start:end``, comma-joined), spans (the same with those of decoded layers) and
    complete (false if a compressed layer was too large to read). Null texts count as empty.
    """

    def find(batches):
        for batch in batches:
            rows = [find_secrets(text) for text in texts_of(batch)]
            kinds = [[kind for kind, _, _ in base] for base, _, _ in rows]
            yield {"doc_id": batch.column("doc_id"),
                   **{f"n_{kind}": [found.count(kind) for found in kinds] for kind in KINDS},
                   "base": [joined(base) for base, _, _ in rows],
                   "spans": [joined(sorted(base + extra, key=lambda s: (s[1], ORDER[s[0]], s[2])))
                             for base, extra, _ in rows],
                   "complete": [not unread for _, _, unread in rows]}

    return map_batches(docs.select("doc_id", "text"), find,
                       "doc_id bigint,n_assign bigint,n_access bigint,n_hex bigint,base string,spans string,"
                       "complete boolean")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mask``; all columns and rows stay.

    Overlapping spans become one mask. Null texts stay null and empty ones empty; repeated rows are
    treated alike. ``n_chars`` follows the text where that column exists.
    """

    @F.pandas_udf("string")
    def masked(texts):
        start_task()
        return texts.map(lambda text: None if text is None else hide(text, mask))

    out = docs.withColumn("text", masked("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else out


def hide(text: str, mask: str) -> str:
    base, extra, unread = find_secrets(text)
    out, last = [], 0
    for _, start, end in sorted(base + extra + unread, key=lambda s: s[1:]):
        if start >= last:
            out += [text[last:start], mask]
        last = max(last, end)
    return "".join([*out, text[last:]])


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the plain spans, and all spans."""
    return scan_secrets(read_table(spark, root, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans", "complete")
