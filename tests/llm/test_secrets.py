"""Keys and signed tokens in the places where texts hold them. All secrets here are made up for the test."""

from __future__ import annotations

import time
import base64
import json

import pytest

from bootlane.llm.secrets import secret_spans


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def coded(data: bytes) -> str:
    return base64.b64encode(data).decode()


PLAIN = coded(der(0x30, der(2, b"\0"), der(0x30, der(6, bytes(9))), der(4, bytes(range(256)) * 2)))
METHOD = der(0x30, der(6, bytes.fromhex("2a864886f70d01050d")), der(0x30, der(4, bytes(8))))
ENCRYPTED = coded(der(0x30, METHOD, der(4, bytes(range(256)) * 2)))
DIGEST = coded(der(0x30, der(0x30, der(6, bytes.fromhex("608648016503040201")), der(5)), der(4, bytes(300))))
TOKEN = ".".join(
    base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (b'{"alg":"HS256"}', b'{"sub":"someone"}', bytes(range(32)))
)


def found(text: str) -> set[tuple[str, str]]:
    return {(kind, text[a:b]) for kind, a, b in secret_spans(text) if kind in ("jwt", "der", "openssh")}


@pytest.mark.parametrize("before", ["", "https://host.example/confirm/", "id-", "id_", "example/"])
def test_token_within_a_longer_run(before):
    assert found(f"see {before}{TOKEN} now") == {("jwt", TOKEN)}


@pytest.mark.parametrize("before", ["", "keys/", "id_"])
def test_key_within_a_longer_run(before):
    assert found(f"see {before}{PLAIN} now") == {("der", PLAIN)}
    openssh = coded(b"openssh-key-v1\0" + (b"\0\0\0\4none" * 2) + bytes(4) + b"\0\0\0\1" + bytes(60))
    assert found(f"see {before}{openssh} now") == {("openssh", openssh)}


@pytest.mark.parametrize("body", [PLAIN, ENCRYPTED])
def test_framed_key_with_plain_and_escaped_breaks(body):
    lines = "\n".join(["", *(body[i:i + 64] for i in range(0, len(body), 64)), ""])
    text = f"-----BEGIN ENCRYPTED PRIVATE KEY-----{lines}-----END ENCRYPTED PRIVATE KEY-----\n"
    assert found(text) == {("der", lines)}
    assert found(json.dumps({"private_key": text})) == {("der", json.dumps(lines)[1:-1])}


def test_other_structures_are_no_keys():
    assert found(f"{DIGEST} x/{DIGEST} x/{PLAIN[:-40]} a/{TOKEN[3:]}") == set()


def test_long_runs_are_read_once():
    """A run full of heads takes time in proportion to its length (it took minutes when each was followed to the end)."""
    start = time.process_time()
    for head in ("eyJ", "b3BlbnNzaC"):
        assert secret_spans(head * 200_000) == []
    assert time.process_time() - start < 20
