"""Phone keys: AES-128-ECB with PKCS#7 padding, checked against the FIPS-197 known answer."""

from pyspark.sql import functions as F

from tagloom.config import EXAMPLE_AES_KEY_HEX
from tagloom.functions.crypto import decrypt_phones, encrypt_phone, encrypt_phones


def test_known_answer_first_block(spark):
    df = spark.createDataFrame([("00112233445566778899aabbccddeeff",)], "h string")
    enc = df.select(F.hex(F.aes_encrypt(F.unhex("h"), F.unhex(F.lit(EXAMPLE_AES_KEY_HEX)), F.lit("ECB"),
                                        F.lit("PKCS"))).alias("c")).first()["c"]
    assert enc.lower()[:32] == "69c4e0d86a7b0430d8cdb78070b4c55a"


def test_round_trip_equal_keys_and_bad_input(spark):
    # Made-up phone numbers for the test.
    df = spark.createDataFrame([("0912345678",), ("0912345678",), (" 0912345678 ",), (None,)], "phone string")
    enc = encrypt_phones(df, "phone", EXAMPLE_AES_KEY_HEX, out="k")
    rows = decrypt_phones(enc, "k", EXAMPLE_AES_KEY_HEX, out="back").collect()
    assert [r["back"] for r in rows] == [r["phone"] for r in rows]
    keys = [r["k"] for r in rows]
    assert keys[0] == keys[1] != keys[2] and keys[3] is None
    assert all("\n" not in k for k in keys[:3])
    bad = spark.createDataFrame([("not base64!",), ("AAAA",), ("",)], "k string")
    assert [r["back"] for r in decrypt_phones(bad, "k", EXAMPLE_AES_KEY_HEX, out="back").collect()] == [None] * 3


def test_prehash_encrypts_the_sha256_hex_without_line_breaks(spark):
    df = spark.createDataFrame([("0912345678",)], "phone string")
    k = df.select(encrypt_phone(F.col("phone"), EXAMPLE_AES_KEY_HEX, prehash=True).alias("k")).first()["k"]
    assert len(k) == 108 and "\n" not in k and "\r" not in k
    back = decrypt_phones(spark.createDataFrame([(k,)], "k string"), "k", EXAMPLE_AES_KEY_HEX).first()["phone_plain"]
    import hashlib
    assert back == hashlib.sha256(b"0912345678").hexdigest()


def test_ciphertext_of_invalid_utf8_decrypts_to_null(spark):
    # Bytes made up for the test: 0xff 0xfe is not valid UTF-8.
    df = spark.createDataFrame([(bytearray(b"\xff\xfe"),)], "b binary")
    k = df.select(F.base64(F.aes_encrypt("b", F.unhex(F.lit(EXAMPLE_AES_KEY_HEX)), F.lit("ECB"),
                                         F.lit("PKCS"))).alias("k")).first()["k"]
    back = decrypt_phones(spark.createDataFrame([(k,)], "k string"), "k", EXAMPLE_AES_KEY_HEX).first()["phone_plain"]
    assert back is None
