"""Decryption of the client-id header, `base64(iv):base64(ciphertext)`.

The header carries the client IP encrypted with AES-256 in CBC mode and PKCS#7
padding under a shared 32-byte key. Everything runs as built-in expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.text import null_or_empty, trim_unicode

# Standard Base64 with correct padding; the empty string encodes zero bytes.
_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def _key_literal(key) -> Column:
    if isinstance(key, str):
        key = key.encode("utf-8")
    if len(key) != 32:
        raise ValueError("the client-id key must be 32 bytes (AES-256)")
    return F.lit(bytes(key))


def client_id_parts(auth_id: Column, key) -> dict:
    """Intermediate columns of the decryption, each NULL once a step fails."""
    parts = F.split(auth_id, ":", -1)
    two_parts = F.size(parts) == 2
    iv_text = F.get(parts, 0)
    ct_text = F.get(parts, 1)
    base64_ok = iv_text.rlike(_BASE64) & ct_text.rlike(_BASE64)
    iv = F.try_to_binary(iv_text, F.lit("base64"))
    ct = F.try_to_binary(ct_text, F.lit("base64"))
    iv_ok = F.octet_length(iv) == 16
    ct_ok = (F.octet_length(ct) > 0) & (F.octet_length(ct) % 16 == 0)
    plain = F.try_aes_decrypt(
        F.concat(iv, ct), _key_literal(key), F.lit("CBC"), F.lit("PKCS")
    )
    return {
        "present": ~null_or_empty(auth_id),
        "two_parts": two_parts,
        "base64_ok": base64_ok,
        "iv_ok": iv_ok,
        "ct_ok": ct_ok,
        "plain": plain,
    }


def decrypt_client_id(auth_id: Column, key) -> Column:
    """Client IP from the header, or NULL when any step fails.

    The plaintext is read as UTF-8 (invalid sequences become U+FFFD) and
    trimmed of Unicode white space; an empty plaintext is a failure.
    """
    p = client_id_parts(auth_id, key)
    ok = p["present"] & p["two_parts"] & p["base64_ok"] & p["iv_ok"] & p["ct_ok"]
    plain = F.when(ok, p["plain"])
    text = F.make_valid_utf8(plain.cast("string"))
    return F.when(F.octet_length(plain) > 0, trim_unicode(text))


def client_id_failure(auth_id: Column, key) -> Column:
    """Why a present header fails to decrypt: the first failing step, else NULL."""
    p = client_id_parts(auth_id, key)
    plain = p["plain"]
    return (
        F.when(~p["present"], F.lit(None))
        .when(~p["two_parts"], "parts")
        .when(~p["base64_ok"], "base64")
        .when(~p["iv_ok"], "iv_length")
        .when(~p["ct_ok"], "ciphertext_length")
        .when(plain.isNull(), "padding")
        .when(F.octet_length(plain) == 0, "empty")
    )
