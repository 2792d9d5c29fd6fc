"""Format-preserving pseudonyms for personal data in texts.

Card and telephone numbers, network addresses and dates are permuted by a keyed
Feistel network within their own format: a valid card number becomes another
valid card number, a date another date. Equal values get equal pseudonyms in all
documents, so they stay linked, and whoever holds the key can undo them.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.tables import corpus_table

ROUNDS = 6
# So many keyed letters at least, that no two mailboxes of a domain share a name.
MAILBOX_LETTERS = 20
KEY_SETTING = "spark.gleaner.pseudonymKey"

EMAIL = r"(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
ADDRESS = r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\w|\.[0-9])"
# A time may follow a date.
DATE = r"(?<![\w-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?:(?![\w-])|(?=[Tt][0-9]{2}))"
CARD_GROUPS = r"(?:[0-9]{4}[ -]){3}[0-9]{4}"
CARD = rf"(?<!\w)(?:[0-9]{{13,18}}|{CARD_GROUPS})(?!\w)"
# Between digits of a telephone number; what follows must not be a value of its own.
GAP = rf"(?:(?:[ .-]?\(|\)[ .-]?|[ .-])(?!{ADDRESS}|{DATE}|{CARD_GROUPS}(?![ -]?[0-9]|\w)))?"
# Numbers after +1 have ten digits, others 8 to 15 with their country code.
PHONE = rf"(?<![\w+])\+(?:1(?:{GAP}[0-9]){{10}}|[2-9](?:{GAP}[0-9]){{7,14}})(?![0-9])"
COUNTRY_CODE = "^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
ANY = "|".join([EMAIL, PHONE, ADDRESS, DATE, CARD])

FIRST_DAY = "1900-01-01"
# Days from 1900 to 2099: 73,049 = 319 * 229.
DAY_PARTS = (319, 229)


def permuted(left: Column, right: Column, left_size: Column, right_size: Column, secret: str, kind: str) -> Column:
    """A keyed permutation of pairs ``(a, b)`` of whole numbers below the two sizes.

    Each round shifts one number by a keyed digest of the other and swaps them;
    undoing the shifts in reverse order gives the pair back.
    """
    def swap(pair: Column, number: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(secret), F.lit(kind), number.cast("string"), pair["b"].cast("string")), 256)
        shift = F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")
        return F.struct(pair["b"].alias("a"), F.pmod(pair["a"] + shift, pair["of_a"]).alias("b"),
                        pair["of_b"].alias("of_a"), pair["of_a"].alias("of_b"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"),
                     left_size.cast("long").alias("of_a"), right_size.cast("long").alias("of_b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, swap)


def _permuted_digits(digits: Column, secret: str, kind: str) -> Column:
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    pair = permuted(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n), F.pow(F.lit(10), half),
                    F.pow(F.lit(10), n - half), secret, kind)
    return F.concat(F.lpad(pair["a"].cast("string"), half, F.lit("0")), F.lpad(pair["b"].cast("string"), n - half, F.lit("0")))


def checksum(digits: Column) -> Column:
    """The Luhn sum modulo 10: zero for valid card numbers."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10


def _in_layout(layout: Column, digits: Column) -> Column:
    """``layout`` with its digits replaced in order."""
    def put(done: Column, sign: Column) -> Column:
        is_digit = sign.rlike("[0-9]")
        return F.struct(F.concat(done["text"], F.when(is_digit, F.substring(digits, done["next"], F.lit(1))).otherwise(sign)).alias("text"),
                        (done["next"] + is_digit.cast("int")).alias("next"))
    return F.aggregate(F.split(layout, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), put)["text"]


def pseudonym(value: Column, secret: str) -> Column:
    """What stands for one matched value; the value itself if it isn't valid."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)

    body = _permuted_digits(F.substring(digits, F.lit(1), n - 1), secret, "card")
    card = F.concat(body, ((10 - checksum(F.concat(body, F.lit("0")))) % 10).cast("string"))
    country = F.regexp_extract(digits, COUNTRY_CODE, 0)
    phone = F.concat(country, _permuted_digits(F.substring(digits, F.length(country) + 1, n), secret, "phone"))

    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    pair = permuted(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], F.lit(65536), F.lit(65536), secret, "address")
    address = F.concat_ws(".", *[p.cast("string") for half in ("a", "b") for p in (F.floor(pair[half] / 256), pair[half] % 256)])

    day = F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date")
    since = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
    days = permuted(F.floor(since / DAY_PARTS[1]), since % DAY_PARTS[1], F.lit(DAY_PARTS[0]), F.lit(DAY_PARTS[1]), secret, "date")
    date = F.date_add(F.lit(FIRST_DAY).cast("date"), (days["a"] * DAY_PARTS[1] + days["b"]).cast("int")).cast("string")

    # A mailbox has no fixed set of values to permute: its name becomes keyed letters.
    name = F.substring_index(value, "@", 1)
    letters = F.translate(F.sha2(F.concat_ws("|", F.lit(secret), F.lower(value)), 256), "0123456789abcdef", "bcdfghjklmnpqrst")
    email = F.concat(F.substring(letters, F.lit(1), F.greatest(F.length(name), F.lit(MAILBOX_LETTERS))), F.lit("@"), F.substring_index(value, "@", -1))

    return (F.when(value.contains("@"), email)
            .when(value.startswith("+"), _in_layout(value, phone))
            .when(value.contains("."), F.when(F.forall(octets, lambda o: o < 256), address).otherwise(value))
            .when(value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.coalesce(date, value))
            .otherwise(F.when(checksum(digits) == 0, _in_layout(value, card)).otherwise(value)))


def pseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with personal values replaced.

    Covers e-mail addresses, telephone numbers with country code in any
    grouping, IPv4 addresses, dates from 1900 to 2099 (year-month-day, also before a time) and card numbers with a valid
    check digit; what only looks like one stays. Null texts stay null and have
    no values; the rest of a text is untouched; repeated rows change alike.

    Returns doc_id, text, n_values (values replaced).
    """
    found = F.regexp_extract_all("text", F.lit(ANY), 0)
    # Most texts hold neither digits nor mail addresses.
    values = F.when(F.col("text").rlike("[0-9@]"), found).otherwise(F.array().cast("array<string>"))
    return (docs.select("doc_id", "text", F.coalesce(values, F.array().cast("array<string>")).alias("found"))
            .withColumn("new", F.transform("found", lambda v: pseudonym(v, secret)))
            .select("doc_id",
                    F.when(F.size("found") == 0, F.col("text")).otherwise(F.concat_ws("", F.zip_with(
                        F.split("text", ANY, -1), "new", lambda before, new: F.concat(before, F.coalesce(new, F.lit("")))))).alias("text"),
                    F.size(F.filter(F.arrays_zip("found", "new"), lambda p: p["found"] != p["new"])).alias("n_values")))


def session_key(spark: SparkSession) -> str:
    """The key in ``spark.gleaner.pseudonymKey``. Without one, a random key is
    made and kept there, so that values stay linked within the session; set your
    own to link them across sessions or to undo pseudonyms later."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole document table under the session's key."""
    return pseudonymise(corpus_table(spark, data_dir, "documents"), session_key(spark))
