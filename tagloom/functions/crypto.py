"""Phone-number keys: AES-128-ECB with PKCS#7 padding, as base64 text.

Existing facts join on the ciphertext of a phone number, which works only
because ECB is deterministic: equal phones give equal keys. These expressions
encrypt or decrypt a whole column with Spark's built-in AES functions, so no
row ever leaves the JVM.

Set ``spark.sql.redaction.string.regex`` to hide literal keys in plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _key(key_hex: str) -> Column:
    if len(bytes.fromhex(key_hex)) not in (16, 24, 32):
        raise ValueError("AES keys are 16, 24 or 32 bytes")
    return F.unhex(F.lit(key_hex))


def encrypt_phone(c: Column, key_hex: str, prehash: bool = False) -> Column:
    """base64(AES-ECB-PKCS(utf8(c))); with ``prehash`` the input is the lower-case hex SHA-256 of ``c``.

    Spark's ``base64`` may wrap long output in lines; the breaks are removed so
    the key is one standard base64 string.
    """
    plain = F.sha2(c, 256) if prehash else c
    enc = F.aes_encrypt(plain.cast("binary"), _key(key_hex), F.lit("ECB"), F.lit("PKCS"))
    return F.when(c.isNotNull(), F.regexp_replace(F.base64(enc), r"[\r\n]", ""))


def decrypt_phone(c: Column, key_hex: str) -> Column:
    """Plain text of a base64 AES-ECB ciphertext; null for bad base64, length, padding or UTF-8."""
    raw = F.try_to_binary(c, F.lit("base64"))
    whole_blocks = (F.octet_length(raw) > 0) & (F.octet_length(raw) % 16 == 0)
    dec = F.try_aes_decrypt(raw, _key(key_hex), F.lit("ECB"), F.lit("PKCS"))
    return F.when(whole_blocks, F.try_validate_utf8(dec.cast("string")))


def encrypt_phones(df, col: str, key_hex: str, prehash: bool = False, out: str = "phone_key_new"):
    """Adds ``out``: the joinable key of every value of ``col``."""
    return df.withColumn(out, encrypt_phone(F.col(col), key_hex, prehash))


def decrypt_phones(df, col: str, key_hex: str, out: str = "phone_plain"):
    """Adds ``out``: the plain text of every ciphertext in ``col`` (null where it cannot be decrypted)."""
    return df.withColumn(out, decrypt_phone(F.col(col), key_hex))
