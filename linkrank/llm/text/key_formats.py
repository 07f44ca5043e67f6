"""Detection of private keys and signed tokens by parsing their structure."""

import base64
import json
import re

# DER tags (ITU-T X.690), mapped to the one-letter codes used in structure strings.
DER_TAGS = {
    0x02: "i",
    0x03: "b",
    0x04: "s",
    0x05: "n",
    0x06: "o",
    0x30: "Q",
    0xA0: "A",
    0xA1: "B",
}
CONSTRUCTED_BIT = 0x20
MAX_DER_DEPTH = 16

# Private-key structure patterns: RFC 8017, OpenSSL's DSA format, RFC 5915 and RFC 5958 (last two).
DER_KEYS = {
    "rsa_key": re.compile(r"Q\(i{9}(Q.*)?\)"),
    "dsa_key": re.compile(r"Q\(i{6}\)"),
    "ec_key": re.compile(r"Q\(is(A\(.*\))?(B\(b\))?\)"),
    "pkcs8_key": re.compile(r"Q\(iQ\(o.*\)s(A\(.*\))?x?\)"),
    "encrypted_key": re.compile(r"Q\(Q\(oQ.*\)s\)"),
}
SSH_KEY_MAGIC = b"openssh-key-v1\0"

# OpenPGP (RFC 9580): the tag of a secret-key packet, its versions, and the public-key algorithms.
PGP_SECRET_KEY_TAG = 5
PGP_KEY_VERSIONS = (4, 5, 6)
PGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)
PGP_PACKET_BIT = 0x80

# The header of an encrypted PEM block (RFC 1421). Its initialisation vector is one cipher block.
PEM_CIPHER = re.compile(r"DEK-Info: [A-Z0-9-]+-CBC,((?:[0-9A-Fa-f]{16}){1,2})\b")

# The signature lengths, in bytes, that each JSON Web Signature algorithm allows (RFC 7518, 8037).
RSA_SIGNATURE = range(128, 2049)
SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "RS256": RSA_SIGNATURE,
    "RS384": RSA_SIGNATURE,
    "RS512": RSA_SIGNATURE,
    "PS256": RSA_SIGNATURE,
    "PS384": RSA_SIGNATURE,
    "PS512": RSA_SIGNATURE,
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
}


def decode_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding; return empty bytes if invalid."""
    encoded = encoded.rstrip("=")
    try:
        return base64.b64decode(
            encoded + "=" * (-len(encoded) % 4), b"-_", validate=True
        )
    except ValueError:
        return b""


def decode_hex(encoded: str) -> bytes:
    """Decode a hex string; return empty bytes if invalid."""
    try:
        return bytes.fromhex(encoded)
    except ValueError:
        return b""


def _take(data: memoryview, count: int) -> tuple[memoryview, memoryview]:
    if count > len(data):
        raise ValueError("a length points past the end of its container")
    return data[:count], data[count:]


def _parse_der_structure(data: memoryview, depth: int = 0) -> str:
    """Return the DER structure as a string like ``Q(ii)``. Elements must span ``data`` exactly."""
    if depth > MAX_DER_DEPTH:
        raise ValueError("nested more deeply than any key")
    structure = []
    while data:
        (tag, length), data = _take(data, 2)
        if length >= 0x80:
            length_bytes, data = _take(data, length - 0x80)
            length = int.from_bytes(length_bytes)
            if length < 0x80 or length_bytes[0] == 0:
                raise ValueError("a length is not in its shortest form")
        content, data = _take(data, length)
        structure.append(DER_TAGS.get(tag, "x"))
        if tag & CONSTRUCTED_BIT:
            structure.append(f"({_parse_der_structure(content, depth + 1)})")
        if data and depth == 0:
            raise ValueError("bytes follow the outermost element")
    return "".join(structure)


def _read_ssh_strings(
    data: memoryview, count: int
) -> tuple[list[memoryview], memoryview]:
    strings = []
    for _ in range(count):
        length_bytes, data = _take(data, 4)
        string, data = _take(data, int.from_bytes(length_bytes))
        strings.append(string)
    return strings, data


def _is_ssh_key(data: memoryview) -> bool:
    (cipher, _, _), data = _read_ssh_strings(data, 3)
    key_count, data = _take(data, 4)
    (public_key, *_, private_section), _ = _read_ssh_strings(
        data, int.from_bytes(key_count) + 1
    )
    (key_type,), _ = _read_ssh_strings(public_key, 1)
    check_ints, private_keys = _take(private_section, 8)
    if cipher != b"none":
        return len(private_section) % 8 == 0
    return check_ints[:4] == check_ints[4:] and _read_ssh_strings(private_keys, 1)[
        0
    ] == [key_type]


def _read_pgp_packet(data: memoryview) -> tuple[int, memoryview, memoryview]:
    """Parse one packet in the legacy or current format; return ``(tag, body, remaining bytes)``."""
    (header_byte,), data = _take(data, 1)
    if not header_byte & PGP_PACKET_BIT:
        raise ValueError("no packet starts here")
    if header_byte < 0xC0:
        length_bytes, data = _take(data, 1 << (header_byte & 3))
        return header_byte >> 2 & 0x0F, *_take(data, int.from_bytes(length_bytes))
    (length,), data = _take(data, 1)
    if length == 255:
        length_bytes, data = _take(data, 4)
        length = int.from_bytes(length_bytes)
    elif length >= 224:
        raise ValueError("the packets of a key state their whole length")
    elif length >= 192:
        (low_byte,), data = _take(data, 1)
        length = (length - 192) * 256 + low_byte + 192
    return header_byte & 0x3F, *_take(data, length)


def _is_pgp_key(data: memoryview) -> bool:
    tag, body, data = _read_pgp_packet(data)
    (version, *_, algorithm), _ = _take(body, 6)
    while data:
        *_, data = _read_pgp_packet(data)
    return (
        tag == PGP_SECRET_KEY_TAG
        and version in PGP_KEY_VERSIONS
        and algorithm in PGP_ALGORITHMS
    )


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the private-key format, or None for other data such as public keys or certificates."""
    try:
        if data.startswith(SSH_KEY_MAGIC):
            return (
                "ssh_key"
                if _is_ssh_key(memoryview(data)[len(SSH_KEY_MAGIC) :])
                else None
            )
        if data and data[0] & PGP_PACKET_BIT:
            return "pgp_key" if _is_pgp_key(memoryview(data)) else None
        structure = _parse_der_structure(memoryview(data))
    except ValueError:
        return None
    return next(
        (kind for kind, pattern in DER_KEYS.items() if pattern.fullmatch(structure)),
        None,
    )


def is_encrypted_pem(headers: str, data: bytes) -> bool:
    """Return whether the headers declare a CBC cipher and ``data`` is non-empty and block-aligned."""
    cipher_match = PEM_CIPHER.search(headers)
    return (
        bool(cipher_match and data)
        and len(data) % len(decode_hex(cipher_match[1])) == 0
    )


def is_signed_token(header: str, claims: str, signature: str) -> bool:
    """Return whether the claims decode and the signature length matches the header's algorithm."""
    try:
        allowed_lengths = SIGNATURE_BYTES[json.loads(decode_base64(header))["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    return (
        bool(decode_base64(claims)) and len(decode_base64(signature)) in allowed_lengths
    )
