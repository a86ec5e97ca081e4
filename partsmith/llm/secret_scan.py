"""Find secrets in texts: known notations, and encoded keys and tokens that prove to be ones.

Three notations are reported as they match: a value assigned to a name such as
``password``, an access key id, and a long run of hex digits.  Any long run of
base64 or hex may also be a secret in itself, and mostly isn't.  So such a
candidate is decoded and its structure is read; it is reported only if it is

* a private key in DER: nested lengths that fit, with a version and key material,
* an OpenSSH private key: its magic string and the length-prefixed names after it,
* a signed token: three parts whose first two are JSON objects and that names its algorithm.

A key begins where its first bytes are found and ends where its own lengths say so,
whatever comes before and after it and however it is broken into lines.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame

from partsmith.llm.batches import add_columns

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
#: One of these is in each text that ``ASSIGNED`` matches, in lower case.
NAMES = ("passw", "secret", "token", "api_key", "apikey")
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_DIGITS = re.compile(r"[0-9a-f]{24,}")
#: Characters of either base64 alphabet, and of hex.
DIGITS = re.compile(r"[A-Za-z0-9+/_-]+")
#: What may stand between an encoded key's lines: white space, and line ends or slashes that are escaped.
GAP = re.compile(r"(?:[ \t\r\n]|\\[nrt]?)+")
#: All of a text: digits, what may stand between them, and anything else.
PIECES = re.compile(rf"({DIGITS.pattern})|({GAP.pattern})|(?s:.)")
#: Bytes that a DER header may take, and values that a private key may have.
HEADER, MOST_VALUES = 6, 10
#: How DER sequences and OpenSSH keys begin in base64, and private keys of both kinds in hex.
BASE64_KEY = re.compile(r"M(?=[A-P])|b3BlbnNzaC1rZXktdjEA")
HEX_KEY = re.compile(r"30(?=[0-8][0-9a-f]{1,9}02010[0-3])|6f70656e7373682d6b65792d763100", re.IGNORECASE)
#: An encoded run in lines of some length, for keys whose lengths don't fit.
ENCODED = re.compile(rf"[A-Za-z0-9+/_-]{{32,}}(?:{GAP.pattern}[A-Za-z0-9+/]{{16,}})*={{0,2}}")
#: Dots join the parts of a signed token.
#: A run that has no such parts is passed over as a whole.
SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]++(\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++)?")
#: The first bytes of an OpenSSH private key.
SSH_MAGIC = b"openssh-key-v1\0"
#: The kinds, in the order in which spans that begin together are listed.
KINDS = ("assign", "access", "hex", "token", "key", "sshkey")
#: What stands for a secret in a cleaned text.
REMOVED = "[secret removed]"


def decoded(run: str) -> bytes:
    """The bytes of a base64 run of either alphabet, or nothing."""
    plain = re.sub(r"[\r\n=]", "", run).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return b""


def read_bytes(text: str, at: int, size: int, as_hex: bool) -> tuple[bytes, int]:
    """The ``size`` bytes that are encoded from ``at`` on, and where they end; no bytes if there are fewer."""
    missing, parts = 2 * size if as_hex else -(-4 * size // 3), []
    if missing > len(text) - at:
        return b"", at
    while missing:
        if found := DIGITS.match(text, at, at + missing):
            parts.append(found[0])
            missing -= len(found[0])
        elif not (found := GAP.match(text, at)):
            return b"", at
        at = found.end()
    run = "".join(parts)
    if not as_hex:
        return decoded(run), at
    try:
        return bytes.fromhex(run), at
    except ValueError:
        return b"", at


class EncodedText:
    """A text's encoded digits without what stands between their lines, so that bytes can be read at any place.

    Made once for a text: however many keys may begin in it, no digit is read again for each.
    """

    def __init__(self, text: str):
        runs, self.starts, self.places, self.ends = [], [], [], []
        size = 0
        for found in PIECES.finditer(text):
            if found[1]:
                runs.append(found[1])
                self.starts.append(found.start())
                self.places.append(size)
                size += len(found[1])
            elif not found[2] and (not self.ends or self.ends[-1] < size):
                self.ends.append(size)  # what is neither ends all keys before it
        self.ends.append(size)
        self.digits = "".join(runs)

    def place(self, at: int) -> int:
        """The place among the digits of the digit at ``at`` in the text."""
        run = bisect_right(self.starts, at) - 1
        return self.places[run] + at - self.starts[run]

    def text_end(self, place: int) -> int:
        """Where in the text the digit before ``place`` ends."""
        run = bisect_left(self.places, place) - 1
        return self.starts[run] + place - self.places[run]


class EncodedBytes:
    """The bytes that are encoded from one place on."""

    def __init__(self, text: EncodedText, at: int, as_hex: bool):
        self.text, self.first, self.as_hex = text, text.place(at), as_hex
        left = text.ends[bisect_right(text.ends, self.first)] - self.first
        self.size = left // 2 if as_hex else left * 3 // 4

    def read(self, at: int, size: int) -> bytes:
        """Up to ``size`` bytes from ``at`` on."""
        size = min(size, self.size - at)
        if size <= 0:
            return b""
        if self.as_hex:
            try:
                return bytes.fromhex(self.text.digits[self.first + 2 * at : self.first + 2 * (at + size)])
            except ValueError:
                return b""
        group = at // 3
        run = self.text.digits[self.first + 4 * group : self.first - (-4 * (at + size) // 3)]
        return decoded(run)[at - 3 * group :]

    def end(self, size: int) -> int:
        """Where in the text the first ``size`` bytes end."""
        return self.text.text_end(self.first + (2 * size if self.as_hex else -(-4 * size // 3)))


def der_header(data: bytes) -> tuple[int, int, int] | None:
    """Tag, and where the value at the beginning of ``data`` starts and ends; None if it has no proper length."""
    if len(data) < 2:
        return None
    tag, size, start = data[0], data[1], 2
    if size >= 128:
        n = size - 128
        size, start = int.from_bytes(data[2 : 2 + n], "big"), 2 + n
        if not 1 <= n <= 4 or size < 128:
            return None
    return tag, start, start + size


def der_key_size(data: EncodedBytes) -> int | None:
    """The size of the private key at the beginning of ``data``; None if there is none.

    A key is one DER sequence: a small version number, then large numbers, an algorithm or key octets.
    """
    outer = der_header(data.read(0, HEADER))
    if not outer or outer[0] != 0x30 or outer[2] > data.size:
        return None
    values, at = [], outer[1]
    while at < outer[2]:
        value = der_header(data.read(at, HEADER))
        if not value or at + value[2] > outer[2] or len(values) == MOST_VALUES:
            return None
        values.append((value[0], at + value[1], at + value[2]))
        at += value[2]
    if len(values) < 2 or values[0][0] != 0x02 or values[0][2] - values[0][1] != 1 or data.read(values[0][1], 1) > b"\3":
        return None
    tags = [tag for tag, _, _ in values]
    numbers = len(tags) >= 6 and set(tags) == {0x02}
    wrapped = tags[1] == 0x30 and 0x04 in tags[2:] and (der_header(data.read(values[1][1], HEADER)) or [0])[0] == 0x06
    curve = tags[1] == 0x04 and values[1][2] - values[1][1] >= 16
    return outer[2] if numbers or wrapped or curve else None


def ssh_key_end(text: str, at: int, data: EncodedBytes) -> int | None:
    """Where the OpenSSH private key that begins at ``at`` ends; None if there is none.

    After the magic come cipher, key function and its options, the number of keys, which
    is 1, and the public and the private part.  A key that is cut off or has other
    lengths ends with its run, if its cipher and function are named.
    """
    size = len(SSH_MAGIC)
    if data.read(0, size) != SSH_MAGIC:
        return None
    for part in ("cipher", "function", "options", "keys", "public", "private"):
        number = int.from_bytes(data.read(size, 4), "big")
        cut_off = size + 4 > data.size or part != "keys" and size + 4 + number > data.size
        if part in ("cipher", "function") and (cut_off or not 0 < number < 64):
            return None
        if cut_off or part == "keys" and number != 1:
            run = ENCODED.match(text, at)
            return run and run.end()
        size += 4 if part == "keys" else 4 + number
    return data.end(size)


def may_begin_key(text: str, at: int, as_hex: bool) -> bool:
    """Whether a sequence in DER begins at ``at`` with a version number, as few others do."""
    first, _ = read_bytes(text, at, 9, as_hex)  # the longest header and a version number
    outer = der_header(first)
    return bool(outer) and first[outer[1] : outer[1] + 2] == b"\x02\x01"


def find_keys(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each encoded private key, with the padding after it."""
    spans, encoded = [], None
    for beginning, as_hex in ((BASE64_KEY, False), (HEX_KEY, True)):
        at = 0
        while found := beginning.search(text, at):
            start, at = found.span()
            in_der = found[0] in ("M", "30")
            if in_der and not may_begin_key(text, start, as_hex):
                continue
            encoded = encoded or EncodedText(text)
            data = EncodedBytes(encoded, start, as_hex)
            if in_der:
                size = der_key_size(data)
                end = size and data.end(size)
            else:
                end = ssh_key_end(text, start, data)
            if end:
                at = end
                while not as_hex and at < end + 2 and text[at : at + 1] == "=":
                    at += 1
                spans.append(("key" if in_der else "sshkey", start, at))
    return spans


def is_signed_token(run: str) -> bool:
    """Whether the first two parts are JSON objects and the first names an algorithm."""
    try:
        header, claims = (json.loads(decoded(part)) for part in run.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def find(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of each secret in ``text``, by start and then kind."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS_ID.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX_DIGITS.finditer(text)]
    if "eyJ" in text:
        spans += [("token", *m.span()) for m in SIGNED.finditer(text) if m[1] and is_signed_token(m[0])]
    spans += find_keys(text)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def without(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each stretch that ``spans`` cover replaced by ``REMOVED``."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], REMOVED]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with ``secrets``: array of kind, start and end (exclusive, in code points), by start and then kind.

    A null or empty text has none; repeated rows stay; a column named secrets is
    replaced; an empty table gives an empty result.
    """
    as_rows = lambda text: [dict(zip(("kind", "start", "end"), span)) for span in find(text or "")]
    return add_columns(df, [text_col], "secrets array<struct<kind string, start bigint, end bigint>>", lambda: lambda texts: ([as_rows(t) for t in texts],))


def remove_secrets(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with ``REMOVED`` in place of each secret in its texts; null stays null, and all other texts stay as they are."""
    columns = df.columns
    clean = lambda text: text and without(text, find(text))
    return add_columns(df, [text_col], f"`{text_col}` string", lambda: lambda texts: ([clean(t) for t in texts],)).select(columns)
