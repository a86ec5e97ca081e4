"""Secrets are reported if they have a known notation or prove to be keys.  All keys here are made up and open nothing."""

import base64
import json
import time

import pytest

from partsmith.llm.secret_scan import REMOVED, find, remove_secrets, scan_secrets

b64 = lambda data: base64.b64encode(data).decode()
url64 = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")


def der(tag, *parts):
    data = b"".join(parts)
    size = bytes([len(data)]) if len(data) < 128 else bytes([0x82]) + len(data).to_bytes(2, "big")
    return bytes([tag]) + size + data


RSA = der(0x30, der(2, b"\0"), *(der(2, bytes([7]) * n) for n in (129, 3, 128, 64, 64, 64, 64, 64)))
WRAPPED = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2a\x86\x48"), der(5)), der(4, b"k" * 40))
CURVE = der(0x30, der(2, b"\1"), der(4, b"k" * 32))
PUBLIC = der(0x30, der(0x30, der(6, b"\x2a\x86\x48"), der(5)), der(3, b"k" * 60))
SSH = b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b"", b"k" * 40))
TOKEN = f"{url64({'alg': 'HS256'})}.{url64({'sub': 'someone'})}.c2lnbmF0dXJl"


def kinds(text):
    return [kind for kind, _, _ in find(text)]


def test_known_notations():
    assert find('é Password: "hunter22" x') == [("assign", 2, 21)]
    assert find("token=abcde") == []
    assert kinds("token=token: abcdefgh") == []  # the first match takes the second name and is too short
    assert kinds("toKen=abcdefgh ſecret=abcdefgh") == []  # letters that only fold to ASCII
    assert find("xAKIA" + "A" * 16) == [("access", 1, 21)]
    assert kinds("AKIA" + "A" * 15) == []
    assert find("g" + "0a" * 12 + "g") == [("hex", 1, 25)]
    assert find("api_key = " + "0a" * 12) == [("assign", 0, 34), ("hex", 10, 34)]


def test_encoded_keys_are_confirmed():
    for data in (RSA, WRAPPED, CURVE):
        assert kinds(f"see {b64(data)} there") == ["key"]
        assert "key" in kinds(data.hex().upper())
        assert "key" not in kinds(b64(data[:-1]))  # a length doesn't fit
    lines = "\n".join(b64(RSA)[i : i + 64] for i in range(0, len(b64(RSA)), 64))
    assert kinds(f"-----BEGIN-----\n{lines}\n-----END-----") == ["key"]
    assert kinds(b64(SSH)) == ["sshkey"]
    assert kinds(b64(PUBLIC)) == kinds(b64(b"just some long harmless text, no key at all")) == []


def test_keys_end_where_their_lengths_say():
    """Keys made up for the test: in lines with a short last one, escaped or indented, and next to other keys."""
    p521 = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2a\x86\x48"), der(5)), der(4, b"k" * 223))
    ssh = b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b""))
    ssh += (1).to_bytes(4, "big") + b"".join(len(x).to_bytes(4, "big") + x for x in (b"p" * 51, b"k" * 97))
    for data, kind in ((p521, "key"), (RSA, "key"), (CURVE, "key"), (ssh, "sshkey")):
        for width in (64, len(b64(data).rstrip("=")) - 3):
            lines = [b64(data)[i : i + width] for i in range(0, len(b64(data)), width)]
            for gap in ("\n", "\r\n", "\\n", "\\r\\n", "\n    ", " "):
                text = f"-----BEGIN KEY-----{gap}{gap.join(lines)}{gap}-----END KEY-----"
                start = text.index(lines[0])
                assert find(text) == [(kind, start, text.rindex(lines[-1]) + len(lines[-1]))]
    slashes = der(0x30, der(2, b"\1"), der(4, b"\xff" * 32))
    assert kinds(b64(slashes).replace("/", "\\/")) == ["key"]
    whole = der(0x30, der(2, b"\1"), der(4, b"k" * 32), der(5))  # 41 bytes
    bare = b64(whole).rstrip("=")
    assert find(f"{bare}\n{bare}\nand more") == [("key", 0, len(bare)), ("key", len(bare) + 1, 2 * len(bare) + 1)]
    assert find(f"{bare}\nSixteenOrMoreLetters") == [("key", 0, len(bare))]


@pytest.mark.parametrize("part", [
    "eyJ", "eyJa.", "b3BlbnNzaC1rZXktdjEA", "b3BlbnNzaC1rZXktdjEAAAAABG5vbmUAAAAE\n", "MIIEpAIBAAKCAQEA", "MIQAAQAAAgEAAgEA", "3084000100000201000201", "MDACAQAC", "M A", "token ", "30 ", "eyJbW1tb",
])
def test_long_texts_take_linear_time(part):
    """Beginnings of keys and tokens without end, made up to be slow to refute."""
    started = time.process_time()
    find(part * (1_000_000 // len(part)))
    find(part * (500_000 // len(part)) + b64(RSA) + " " + TOKEN)
    assert time.process_time() - started < 20


def test_keys_after_false_beginnings():
    for before in ("MIIEpAIBAAKCAQEA", "MIQAAQAAAgEAAgEA ", "b3BlbnNzaC1rZXktdjEA ", "eyJ "):
        text = before * 300 + "! " + b64(RSA) + " ! " + TOKEN
        assert kinds(text)[-2:] == ["key", "token"]


def test_signed_tokens_are_confirmed():
    assert kinds(TOKEN) == ["token"]
    assert kinds(f"{url64({'typ': 'x'})}.{url64({'sub': 'someone'})}.c2lnbmF0dXJl") == []


def test_tables(spark):
    rows = [(1, f"a {TOKEN} b"), (2, None), (3, ""), (4, "clean"), (4, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id, len(r.secrets)) for r in scan_secrets(docs).collect()) == [(1, 1), (2, 0), (3, 0), (4, 0), (4, 0)]
    cleaned = sorted(((r.doc_id, r.text) for r in remove_secrets(docs).collect()), key=str)
    assert cleaned == [(1, f"a {REMOVED} b"), (2, None), (3, ""), (4, "clean"), (4, "clean")]
    assert remove_secrets(docs.limit(0)).collect() == []
