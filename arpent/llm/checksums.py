"""Checksum and header validators for credential formats. Each assumes its input matches the format's pattern."""

import base64
import hashlib
import json
import zlib
from string import ascii_lowercase, ascii_uppercase, digits

BASE62 = digits + ascii_uppercase + ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Generator coefficients for the Bech32 checksum, from BIP 173.
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def ends_in_base62_crc(token: str) -> bool:
    """Check that the last six characters are the Base62-encoded CRC-32 of the payload after the prefix."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def ends_in_hex_crc(token: str) -> bool:
    """Check that the text after the last underscore is the little-endian hex CRC-32 of the text before it."""
    body, _, checksum = token.rpartition("_")
    return bytes.fromhex(checksum) == zlib.crc32(body.encode()).to_bytes(4, "little")


def is_base58_check(key: str) -> bool:
    """Validate a Base58Check checksum: the last four bytes equal the first four of the payload's double SHA-256."""
    number = _decode_base_n(key, BASE58)
    raw = number.to_bytes((number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def is_bech32(key: str) -> bool:
    """Validate a Bech32 checksum: the polymod of the expanded prefix and data equals 1."""
    prefix, _, data = key.lower().rpartition("1")
    prefix_bytes = prefix.encode()
    remainder = 1
    for value in (
        *(byte >> 5 for byte in prefix_bytes),
        0,
        *(byte & 31 for byte in prefix_bytes),
        *map(BECH32.index, data),
    ):
        carry = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            remainder ^= coefficient * (carry >> bit & 1)
    return remainder == 1


def has_signing_header(token: str) -> bool:
    """Check that a JWT's header decodes to a JSON object with an `alg` field."""
    try:
        header = json.loads(base64.urlsafe_b64decode(token.partition(".")[0] + "=="))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header


def _decode_base_n(text: str, alphabet: str) -> int:
    number = 0
    for character in text:
        number = number * len(alphabet) + alphabet.index(character)
    return number
