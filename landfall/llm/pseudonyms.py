"""Replace personal data by pseudonyms of the same format, with Spark expressions alone.

Numbers and dates are permuted by a Feistel network: a value is cut into two parts,
and each in turn is moved by a keyed digest of the other, within its own range. So a
pseudonym has the format of its value, different values keep different pseudonyms, and
equal values stay linked across documents.
"""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import table

log = logging.getLogger(__name__)

KEY_SETTING = "spark.landfall.pseudonym.key"

_BYTE = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
ADDRESS = rf"(?<![\d.]){_BYTE}(?:\.{_BYTE}){{3}}(?!\.?\d)"
_YEAR, _MONTH, _DAY = r"(?:19|20)\d\d", r"(?:0[1-9]|1[0-2])", r"(?:0[1-9]|[12]\d|3[01])"
#: Year first, or day and month in either order.
DATE = (rf"(?<![\d.-])(?:{_YEAR}-{_MONTH}-{_DAY}|{_YEAR}/{_MONTH}/{_DAY}|{_DAY}[./]{_MONTH}[./]{_YEAR}|{_MONTH}/{_DAY}/{_YEAR})"
        r"(?![.-]?\d)")
#: International bank account numbers; letters stand in the country's code and in the bank's.
ACCOUNT = r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){1,6}(?: ?\d{1,3})?(?![\p{L}\p{N}])"
_GROUPS = r"[\dA-Fa-f]{1,4}(?::[\dA-Fa-f]{1,4})"
ADDRESS_6 = rf"(?<![\w:.])(?=[A-Fa-f:]*\d)(?:{_GROUPS}{{7}}|(?:{_GROUPS}{{0,5}})?::(?:{_GROUPS}{{0,5}})?)(?![\w:])"
#: Four groups of four digits that aren't years, or another usual grouping of card numbers.
_CARD = r"(?<!\d)(?:(?!(?:(?:19|20)\d\d[ -]){3})\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}[ -]\d{4}[ -]\d{5}|\d{6}[ -]\d{13})(?!\d)"
#: Behind a digit and a full stop a run is a fraction, unless it's a valid card number.
_FRACTION = r"\d\.\d{13,19}(?!\d)"
_RUN = r"(?<!\d)(?<!\d\.)\d{13,19}(?!\d)"
PHONE = rf"(?<![\d.])(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-](?!{_CARD})\d{{4}}(?!\d)|(?<!\d)\+\d{{8,15}}(?!\d)"
#: Numbers in other groups: with a country's code, or with a leading 0 and at least one gap.
_OTHER_PHONE = r"(?<!\d)\+\d{1,3}(?:[ .-]?\(?\d\)?){7,12}(?!\d)|(?<![\d.,-])(?=\d{2,5}[ .-])0\d(?:[ .-]?\d){7,9}(?!\d)"
#: Up to three short groups behind a card number, such as its security code or the rest of a longer number.
_REST = rf"(?:(?:[ -](?!{PHONE})\d{{3,4}}){{1,3}}(?![ .,/-]?\d))?"
_OTHER = rf"[ -](?:{_CARD}|{_RUN}|{ADDRESS}|{DATE}|{PHONE})"
NUMBER = (rf"{_CARD}{_REST}|{_RUN}|{_FRACTION}|(?<!\d)(?<!\d\.)\d(?:(?!{_OTHER})[ -]?\d){{12,18}}(?:(?={_OTHER})|(?![ -]?\d))"
          r"|(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])")
SECRET = r"(?<![\p{L}\p{N}])(?=\p{L}*\d)[0-9A-Fa-f]{32,128}(?![\p{L}\p{N}])"
#: The look ahead spares most letters the patterns that start with a digit or a phone number's sign.
PERSONAL = rf"{EMAIL}|{SECRET}|{ACCOUNT}|{ADDRESS_6}|(?=[\d+(])(?:{'|'.join((ADDRESS, DATE, PHONE, _OTHER_PHONE, NUMBER))})"
ROUNDS = 6


def _digest(key: str, *parts: Column | str) -> Column:
    """Sixty bits of a keyed SHA-256 digest."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *parts), 256), 1, 15), 16, 10).cast("long")


def _permuted(left: Column, right: Column, lefts: Column, rights: Column, key: str) -> Column:
    """A struct of both parts, moved to another pair within their ranges, one to one."""
    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"), lefts.cast("long").alias("n"), rights.cast("long").alias("m"))

    def turn(x: Column, k: Column) -> Column:  # moves one part, then lets the parts change places
        moved = F.pmod(x["a"] + F.pmod(_digest(key, k.cast("string"), x["n"].cast("string"), x["b"].cast("string")), x["n"]), x["n"])
        return F.struct(x["b"].alias("a"), moved.alias("b"), x["m"].alias("n"), x["n"].alias("m"))

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn)


def _permuted_digits(digits: Column, key: str) -> Column:
    """Another run of as many digits."""
    n = F.length(digits)
    a = F.floor(n / 2).cast("int")
    size = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    both = _permuted(F.substr(digits, F.lit(1), a), F.substr(digits, a + 1), size(a), size(n - a), key)
    return F.concat(F.lpad(both["a"].cast("string"), a, "0"), F.lpad(both["b"].cast("string"), n - a, "0"))


def _check_sum(digits: Column) -> Column:
    """Luhn sum of digits that a check digit follows."""
    def value(d: Column, k: Column) -> Column:
        twice = d.cast("int") * F.when(k % 2 == 0, 2).otherwise(1)
        return twice - F.when(twice > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda s, x: s + x)


def _refilled(shape: Column, digits: Column) -> Column:
    """A value with its digits replaced one by one and everything else left."""
    def sign(c: Column, k: Column) -> Column:
        before = F.length(F.regexp_replace(F.substr(shape, F.lit(1), k + 1), r"\D", ""))
        return F.when(c.rlike(r"\d"), F.substr(digits, before, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.split(shape, ""), sign), "")


def _date(value: Column, key: str) -> Column:
    """Another day from 1900 to 2099 in the same notation; a leap day stays one."""
    part = lambda at, n=2: F.substring(value, at, n)
    year_first, month_first = value.rlike(r"^\d{4}"), part(4).rlike("^(?:1[3-9]|[23])")
    month, number = F.when(month_first, part(1)).otherwise(part(4)), F.when(month_first, part(4)).otherwise(part(1))
    plain = F.when(year_first, F.concat_ws("-", part(1, 4), part(6), part(9))).otherwise(F.concat_ws("-", part(7, 4), month, number))
    day = F.try_to_timestamp(plain, F.lit("yyyy-MM-dd")).cast("date")
    leap = F.date_format(day, "MM-dd") == "02-29"
    nth = F.datediff(F.to_date(F.concat(F.lit("2001-"), F.date_format(day, "MM-dd"))), F.lit("2001-01-01").cast("date"))
    both = _permuted(F.year(day) - 1900, nth, F.lit(200), F.lit(365), key)
    other = F.concat(F.lpad((both["a"] + 1900).cast("string"), 4, "0"), F.lit("-"), F.date_format(F.date_add(F.lit("2001-01-01").cast("date"), both["b"].cast("int")), "MM-dd"))
    moved = (F.year(day) - 1904) / 4 + F.pmod(_digest(key, F.lit("leap")), F.lit(48)) + 1
    leaps = F.concat((F.pmod(moved.cast("int"), F.lit(49)) * 4 + 1904).cast("string"), F.lit("-02-29"))
    new = F.when(leap, leaps).otherwise(other)
    year, new_month, new_day = F.substring(new, 1, 4), F.substring(new, 6, 2), F.substring(new, 9, 2)
    local = F.concat(F.when(month_first, new_month).otherwise(new_day), part(3, 1), F.when(month_first, new_day).otherwise(new_month), part(6, 1), year)
    return F.when(day.isNull(), value).when(year_first, F.concat(year, part(5, 1), new_month, part(8, 1), new_day)).otherwise(local)


def _account(value: Column, key: str) -> Column:
    """Another account number of the same country and bank code, with valid check digits."""
    body = F.substr(value, F.lit(5))
    body = _refilled(body, _permuted_digits(F.regexp_replace(body, r"\D", ""), key))
    signs = F.split(F.concat(F.regexp_replace(body, " ", ""), F.substring(value, 1, 2), F.lit("00")), "")

    def rest(so_far: Column, c: Column) -> Column:  # of the number in which A is 10, divided by 97
        return F.when(c.rlike(r"\d"), so_far * 10 + F.try_to_number(c, F.lit("9")).cast("int")).otherwise(so_far * 100 + F.ascii(c) - 55) % 97

    check = 98 - F.aggregate(F.filter(signs, lambda c: c != ""), F.lit(0), rest)
    return F.concat(F.substring(value, 1, 2), F.lpad(check.cast("string"), 2, "0"), body)


def _address_6(value: Column, key: str) -> Column:
    """Another address with as many digits in each group."""
    digits = F.sha2(F.concat(F.lit(key), F.lower(value)), 256)
    return F.array_join(F.transform(F.split(value, ""), lambda c, k: F.when(c == ":", c).when(c != "", F.substr(digits, k + 1, F.lit(1))).otherwise("")), "")


def _valid_card(digits: Column) -> Column:
    """Whether the last digit is the check digit of those before it."""
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    return F.length(digits).between(13, 19) & (F.pmod(_check_sum(body) + F.substring(digits, -1, 1).cast("int"), F.lit(10)) == 0)


def _permuted_card(digits: Column, key: str) -> Column:
    """Another card number with a valid check digit."""
    body = _permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
    return F.concat(body, F.pmod(-_check_sum(body), F.lit(10)).cast("string"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of PERSONAL."""
    digits = F.regexp_replace(value, r"\D", "")
    # A card number of 16 digits keeps its pseudonym whatever digits stand beside it.
    n = F.length(digits)
    first, last = F.substr(digits, F.lit(1), F.lit(16)), F.substr(digits, n - 15)
    before = F.concat(_permuted_card(first, key), _permuted_digits(F.substr(digits, F.lit(17)), key))
    behind = F.concat(_permuted_digits(F.substr(digits, F.lit(1), n - 16), key), _permuted_card(last, key))
    fraction = F.substr(value, F.lit(3))
    # A phone number keeps its country's code or its leading 0.
    kept = F.when(value.startswith("0"), 1).otherwise(F.greatest(F.length(digits) - 10, F.lit(0)))
    phone = F.concat(F.substr(digits, F.lit(1), kept), _permuted_digits(F.substr(digits, kept + 1), key))
    octets = F.split(value, r"\.")
    number = lambda k: octets[k].cast("int") * 256 + octets[k + 1].cast("int")
    both = _permuted(number(0), number(2), F.lit(65536), F.lit(65536), key)
    address = F.concat_ws(".", *[F.floor(both[p] / 256).cast("string") if high else (both[p] % 256).cast("string") for p in "ab" for high in (True, False)])
    secret = F.substr(F.concat(F.sha2(F.concat(F.lit(key), value), 512)), F.lit(1), F.length(value))
    return (F.when(value.contains("@"), F.concat(F.lit("user"), F.substring(F.sha2(F.concat(F.lit(key), F.lower(value)), 256), 1, 12), F.lit("@example.org")))
            .when(value.rlike(f"^(?:{SECRET})$"), secret)
            .when(value.rlike(f"^(?:{ACCOUNT})$"), _account(value, key))
            .when(value.contains(":"), _address_6(value, key))
            .when(value.rlike(f"^(?:{ADDRESS})$"), address)
            .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
            .when(value.rlike(f"^(?:{PHONE}|{_OTHER_PHONE})$"), _refilled(value, phone))
            .when(value.rlike(f"^{_FRACTION}$"), F.when(fraction.rlike("^[2-6]") & _valid_card(fraction), F.concat(F.substring(value, 1, 2), _permuted_card(fraction, key))).otherwise(value))
            .when((n >= 19) & _valid_card(first), _refilled(value, before))
            .when((n > 19) & _valid_card(last), _refilled(value, behind))
            .when(_valid_card(digits), _refilled(value, _permuted_card(digits, key)))
            .otherwise(_refilled(value, _permuted_digits(digits, key))))


def pseudonymised(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Replace e-mail and IP addresses, dates, phone, card and bank account numbers and secrets in whole texts.

    Values are found by format, so ordinary words and short numbers stay. A null text
    stays null. All other columns and all rows stay as they are.
    """
    text = F.col(text_column)
    found = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    pieces = F.zip_with(F.split(text, PERSONAL, -1), found, lambda gap, value: F.concat(gap, F.coalesce(pseudonym(value, key), F.lit(""))))
    return docs.withColumn(text_column, F.when(text.rlike(PERSONAL), F.array_join(pieces, "")).otherwise(text))


def session_key(spark: SparkSession) -> str:
    """The secret of the pseudonyms: the setting spark.landfall.pseudonym.key, or one drawn for this session."""
    key = spark.conf.get(KEY_SETTING, None)
    if key is None:
        key = secrets.token_hex(16)
        spark.conf.set(KEY_SETTING, key)
        log.warning("%s isn't set: pseudonyms use a random key and won't be equal in another session", KEY_SETTING)
    return key


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their personal data replaced."""
    return pseudonymised(table(spark, sf_dir, "documents").select("doc_id", "text"), session_key(spark))
