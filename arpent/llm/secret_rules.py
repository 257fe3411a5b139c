"""Secret detection rules, based on the token formats that issuers publish."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from arpent.llm import checksums


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret. Every match of `pattern` must begin with one of the `keywords`.

    Keyword matching is case-insensitive and treats all hex digits as equal. The secret is the `value` capture group,
    or the whole match if there is no such group. It must have at least `min_length` characters and pass `check`.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    min_length: int = 1
    check: Callable[[str], bool] | None = None


def _with_token_boundaries(pattern: str) -> str:
    """Wrap the pattern in lookarounds so that it doesn't match inside a longer token."""
    return rf"(?<![A-Za-z0-9_-])(?:{pattern})(?![A-Za-z0-9])"


_BASE58 = f"[{checksums.BASE58}]"
_BECH32 = f"[{checksums.BECH32}]"

# Heuristic patterns for likely secrets, regardless of issuer.
GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]+", min_length=24),
)

ISSUER_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        _with_token_boundaries(r"gh[pousr]_[A-Za-z0-9]{36}"),
        check=checksums.ends_in_base62_crc,
    ),
    SecretRule(
        "npm",
        ("npm_",),
        _with_token_boundaries(r"npm_[A-Za-z0-9]{36}"),
        check=checksums.ends_in_base62_crc,
    ),
    SecretRule(
        "grafana",
        ("glsa_",),
        _with_token_boundaries(r"glsa_[A-Za-z0-9]{32}_[0-9a-f]{8}"),
        check=checksums.ends_in_hex_crc,
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        _with_token_boundaries(f"AGE-SECRET-KEY-1{_BECH32.upper()}{{58}}"),
        check=checksums.is_bech32,
    ),
    SecretRule(
        "nostr",
        ("nsec1",),
        _with_token_boundaries(f"nsec1{_BECH32}{{58}}"),
        check=checksums.is_bech32,
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        _with_token_boundaries(f"[xyz]prv{_BASE58}{{107}}"),
        check=checksums.is_base58_check,
    ),
    SecretRule(
        "jwt",
        ("eyJ",),
        _with_token_boundaries(
            r"eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]{16,}+"
        ),
        check=checksums.has_signing_header,
    ),
    SecretRule(
        "gitlab", ("glpat-",), _with_token_boundaries(r"glpat-[A-Za-z0-9_-]{20,}+")
    ),
    SecretRule(
        "slack",
        ("xoxa-", "xoxb-", "xoxp-", "xoxr-", "xoxs-"),
        _with_token_boundaries(r"xox[abprs]-[0-9][A-Za-z0-9-]{20,}+"),
    ),
    SecretRule(
        "stripe",
        ("sk_live_", "rk_live_"),
        _with_token_boundaries(r"[sr]k_live_[A-Za-z0-9]{24,}+"),
    ),
    SecretRule("google", ("AIza",), _with_token_boundaries(r"AIza[A-Za-z0-9_-]{35}")),
    SecretRule(
        "sendgrid",
        ("SG.",),
        _with_token_boundaries(r"SG\.[A-Za-z0-9_-]{22}\.[A-Za-z0-9_-]{43}"),
    ),
    SecretRule(
        "pypi", ("pypi-AgE",), _with_token_boundaries(r"pypi-AgE[A-Za-z0-9_-]{50,}+")
    ),
    SecretRule(
        "url_password", ("://",), r"://[^\s:/@]++:(?P<value>[^\s/@]++)@", min_length=3
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----(?:[^-]++|-(?!----))*+-----END \1-----",
    ),
)

SECRET_RULES = GENERIC_RULES + ISSUER_RULES
