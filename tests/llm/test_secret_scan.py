"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import base64
import hashlib
import re
import tracemalloc
import zlib

import pytest

from arpent.llm import checksums, queries
from arpent.llm.secret_rules import SECRET_RULES, SecretRule
from arpent.llm.secret_scan import SecretScanner, redact_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted_by_id,
    random_texts,
    sample_rows,
    write_documents,
)

GENERIC = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def encode_base(number: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(width))
    )


def with_base62_crc(prefix: str, body: str = "MadeUpForTheTest" + "x" * 14) -> str:
    return prefix + body + encode_base(zlib.crc32(body.encode()), checksums.BASE62, 6)


def with_hex_crc(body: str) -> str:
    return f"{body}_{zlib.crc32(body.encode()).to_bytes(4, 'little').hex()}"


def wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(41) + bytes(range(33))
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base(int.from_bytes(payload + checksum), checksums.BASE58, 111)


CHECKSUMMED_SECRETS = {
    "github": with_base62_crc("ghp_"),
    "npm": with_base62_crc("npm_"),
    "grafana": with_hex_crc("glsa_" + "MadeUpForTheTest" * 2),
    "wallet": wallet_key(),
    "jwt": base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode()
    + ".e30.MadeUpForTheTestOnly",
}


def test_generic_rules_match_reference_regex_search(spark, sample_dir, data):
    tokens = ["token", "SeCrEt", "api_key", "paſſword", "=", ":", " ", '"']
    tokens += ["AKIA", "Z" * 8, "0a1b2c3d", "ABCDEF12", "é😀"]
    texts = [
        *EDGE_CASE_TEXTS,
        "secret:token: abcdefgh",
        "f" * 200_000 + " token=abcdef",
        *random_texts(tokens, 3_000, 30, ""),
    ]
    texts += [row["text"] for row in sample_rows(sample_dir)]
    actual = collect_sorted_by_id(
        queries.document_secrets(spark, write_documents(spark, data, texts))
    )
    for text, row in zip(texts, actual, strict=True):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                GENERIC.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        joined_spans = ",".join(span for *_, span in spans)
        counts = [sum(rule_index == i for _, rule_index, _ in spans) for i in range(3)]
        assert list(row[1:]) == [
            *counts,
            hashlib.sha256(joined_spans.encode()).hexdigest(),
            joined_spans,
        ]
    assert all(
        sum(row[column] for row in actual)
        for column in ("n_assign", "n_access", "n_hex")
    )


@pytest.mark.parametrize("kind", CHECKSUMMED_SECRETS)
def test_checksum_accepts_valid_token_and_rejects_corrupted_token(kind):
    token = CHECKSUMMED_SECRETS[kind]
    scan = SecretScanner(SECRET_RULES).scan
    assert scan(f"é {token}.") == [(kind, 2, 2 + len(token), 2, 2 + len(token), True)]
    assert scan(f"é {token[:5]}Q{token[6:]}.") == []


def test_bech32_accepts_spec_test_vectors():
    assert checksums.is_bech32("A12UEL5L") and checksums.is_bech32(
        f"abcdef1{checksums.BECH32}mqqqxw"
    )
    assert not checksums.is_bech32("A12UEL5Q")
    assert SecretScanner(SECRET_RULES).scan("AGE-SECRET-KEY-1" + "Q" * 58) == []


def test_formats_without_checksum_are_reported_as_unverified():
    filler = "MadeUpForTheTest"
    texts = {
        "gitlab": "glpat-" + filler * 2,
        "slack": "xoxb-1-" + filler * 2,
        "stripe": "sk_live_" + filler * 2,
        "google": "AIza" + filler * 2 + "xyz",
        "url_password": f"postgres://ann:{filler}@db.example.com/x",
        "private_key": "\n".join(
            [
                "-----BEGIN TEST PRIVATE KEY-----",
                filler,
                "-----END TEST PRIVATE KEY-----",
            ]
        ),
    }
    scan = SecretScanner(SECRET_RULES).scan
    assert [[(f.kind, f.verified) for f in scan(text)] for text in texts.values()] == [
        [(kind, False)] for kind in texts
    ]
    assert scan("A secret token of esteem, see https://example.com:8080/a@b") == []


def test_findings_are_sorted_by_offset_when_keywords_are_nested():
    scan = SecretScanner(
        [
            SecretRule("inner", ["key"], "key"),
            SecretRule("outer", ["monkeys"], "monkeys"),
        ]
    ).scan
    assert [finding[:2] for finding in scan("monkeys key monkeys")] == [
        ("outer", 0),
        ("inner", 3),
        ("inner", 8),
        ("outer", 12),
        ("inner", 15),
    ]


def test_peak_memory_is_bounded_for_long_hex_dump():
    scan = SecretScanner(SECRET_RULES).scan
    hex_dump = "0123456789abcdef" * 20_000
    tracemalloc.start()
    try:
        findings, (_, peak_bytes) = scan(hex_dump), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [finding[:3] for finding in findings] == [("hex", 0, len(hex_dump))]
    assert peak_bytes < 10 * len(hex_dump)


def test_redaction_masks_overlapping_secrets_once(spark):
    texts = [
        f'é token = "{"ab12" * 8}" and {CHECKSUMMED_SECRETS["npm"]}.',
        "nothing here",
        "",
        None,
    ]
    actual = collect_sorted_by_id(redact_secrets(make_corpus(spark, texts)))
    assert [row.text for row in actual] == [
        'é token = "[SECRET]" and [SECRET].',
        *texts[1:],
    ]
