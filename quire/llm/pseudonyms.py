"""Format-preserving pseudonyms for personal data in texts.

Card, phone, social security and bank account numbers, internet addresses and
dates are found by pattern and validated.  Each is then replaced by another valid
value of the same kind, written in the same way.  A keyed Feistel network permutes
the values of each kind, so equal values get equal pseudonyms in every document,
different values get different ones, and the key's holder can undo it.  Names in
mail addresses and the secret part of credentials are no numbers; they get letters
and digits of the same length from a keyed hash.

Everything is a column expression.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.tables import scan_table

ROUNDS = 8
FIRST_DAY = "1900-01-01"
YEARS, DAYS = 200, 365

_ALONE, _END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
_GAP = r"[ ./\x{A0}\x{202F}-]?"
#: Numbers with a country code, with or without the "(0)" of national calls; the first two have a fixed length.
_ABROAD = "|".join((rf"3[34](?:{_GAP}\(0\))?(?:{_GAP}\d){{9}}{_END}", rf"44(?:{_GAP}\(0\))?(?:{_GAP}\d){{10}}{_END}",
                    rf"[2-9](?:{_GAP}\(?\d\)?){{6,15}}{_END}"))
#: National numbers: French pairs, British and German area codes, Spanish groups.
_HOME = "|".join((
    rf"0[1-9](?:{_GAP}\d\d){{4}}{_END}",
    r"(?=\(?(?:\d[ )./-]{0,3}){9})(?:\(0[1-9]\d{1,4}\) ?|0[1-9]\d{1,4}(?:[ .]| ?[/-] ?)?)\d{2,8}(?:[ .-]\d{2,6}){0,3}" + _END,
    r"(?<!\d[ .,])(?:[6-9]\d\d(?:[ -]\d{3}){2}|[6-9]\d\d(?:[ -]\d\d){3}|[89]\d[ -]\d{3}(?:[ -]\d\d){2})(?![ .,]?\d)" + _END))
#: Countries by the length of their bank account numbers.
_ACCOUNTS = {15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|CR|HR|LI|LV",
             22: "BG|BH|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
             25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
             29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}
_ACCOUNT = "|".join(rf"(?:{names})\d\d(?: ?[A-Z0-9]){{{size - 4}}}{_END}" for size, names in _ACCOUNTS.items())
#: Each kind's pattern; where several match, the first one listed counts.
PATTERNS = {
    "mail": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,9}",
    "credential": r"AKIA[0-9A-Z]{16}(?![0-9A-Z])|"
                  r"(?i:password|passwd|secret|token|api_?key)\s?[=:]\s?[\"']?[A-Za-z0-9+/_-]{8,200}",
    "phone": _ALONE + r"(?:\+1[ .-]?\(?[2-9]\d\d\)?[ .-]?[2-9]\d\d[ .-]?\d{4}|(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4})" + _END,
    "abroad": rf"(?<![\p{{L}}\p{{N}}+])(?:\+|00(?=(?:{_GAP}\(?\d\)?){{10}}))(?:{_ABROAD})",
    "date": _ALONE + r"(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})" + _END,
    "security": _ALONE + r"\d{3}-\d\d-\d{4}" + _END,
    "address": r"(?<![\p{L}\p{N}]|\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)" + _END,
    "account": _ALONE + rf"(?=[A-Z]{{2}}\d\d)(?:{_ACCOUNT}|[A-Z]{{2}}\d\d(?: ?\d{{4}}){{3,6}}(?: ?\d{{1,3}})?{_END})",
    "card": _ALONE + r"\d(?:[ -]?\d){12,18}" + _END,
    "home": _ALONE + rf"(?:{_HOME})",
}
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())


def _number(text: Column) -> Column:
    return text.try_cast("long")


def _padded(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _keyed_hash(key: str, *values: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[v.cast("string") for v in values]), 256)


def permuted(key: str, left: Column, right: Column, lefts: Column, rights: Column, undo: bool = False) -> Column:
    """Permute the pairs below (``lefts``, ``rights``): a struct of the new ``left`` and ``right``.

    Each round adds a keyed hash of one half to the other, within its range, so it
    can be undone whatever the ranges are.
    """
    sign = -1 if undo else 1

    def step(state: Column, turn: Column) -> Column:
        other = F.when(turn % 2 == 1, state["right"]).otherwise(state["left"])
        shift = sign * F.conv(F.substring(_keyed_hash(key, lefts, rights, turn, other), 1, 15), 16, 10).cast("long")
        return F.struct(F.when(turn % 2 == 1, F.pmod(state["left"] + F.pmod(shift, lefts), lefts))
                        .otherwise(state["left"]).alias("left"),
                        F.when(turn % 2 == 0, F.pmod(state["right"] + F.pmod(shift, rights), rights))
                        .otherwise(state["right"]).alias("right"))

    turns = F.sequence(F.lit(ROUNDS), F.lit(1)) if undo else F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(turns, F.struct(left.cast("long").alias("left"), right.cast("long").alias("right")), step)


def _refilled(shape: Column, digits: Column, places: str = "[0-9]") -> Column:
    """``shape`` with its digits, or other ``places``, replaced by ``digits``, one after another."""
    return F.aggregate(
        F.split(shape, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda done, sign: F.when(sign.rlike(places), F.struct(
            F.concat(done["text"], F.substring(digits, done["next"], 1)).alias("text"), (done["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(done["text"], sign).alias("text"), done["next"].alias("next"))),
        lambda done: done["text"])


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def _permuted_digits(key: str, digits: Column) -> Column:
    """A permutation of the digit strings of each length, up to 36 digits."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    ten = F.lit(10.0)
    mixed = permuted(key, _number(F.substring(digits, 1, half)), _number(F.substring(digits, half + 1, size)),
                     F.pow(ten, half).cast("long"), F.pow(ten, size - half).cast("long"))
    return F.concat(_padded(mixed["left"], half), _padded(mixed["right"], size - half))


def _phone(key: str, found: Column, digits: Column) -> Column:
    area, exchange, line = (_number(F.substring(digits, at, size)) for at, size in ((-10, 3), (-7, 3), (-4, 4)))
    mixed = permuted(key, area - 200, (exchange - 200) * 10_000 + line, F.lit(800), F.lit(8_000_000))
    exchange = F.floor(mixed["right"] / 10_000) + 200
    return _refilled(found, F.concat(F.substring(digits, 1, F.length(digits) - 10), _padded(mixed["left"] + 200, 3),
                                     _padded(exchange, 3), _padded(mixed["right"] % 10_000, 4)))


def _abroad(key: str, found: Column, digits: Column) -> Column:
    """Country code and first digit stay; "(0)" and the national form lead to the same other digits."""
    before = F.length(F.regexp_replace(F.substring_index(found, "(0)", 1), "[^0-9]", ""))
    trunk = found.contains("(0)")
    plain = F.when(trunk, F.concat(F.substring(digits, F.lit(1), before), F.substring(digits, before + 2, F.lit(40)))).otherwise(digits)
    kept = (F.when(found.startswith("+"), 3).when(digits.startswith("00"), 5).when(digits.startswith("0"), 2).otherwise(1))
    changed = _once(F.substring(plain, kept + 1, F.lit(40)), lambda own: _permuted_digits(key, own))
    return _once(F.concat(F.substring(plain, F.lit(1), kept), changed), lambda other: _refilled(
        found, F.when(trunk, F.concat(F.substring(other, F.lit(1), before), F.lit("0"),
                                      F.substring(other, before + 1, F.lit(40)))).otherwise(other)))


def _date(key: str, found: Column, _: Column) -> Column:
    changed = found
    for form in ("dd/MM/yyyy", "MM/dd/yyyy", "dd.MM.yyyy", "yyyy-MM-dd"):
        day = F.datediff(F.try_to_timestamp(found, F.lit(form)), F.to_date(F.lit(FIRST_DAY)))
        mixed = permuted(key, F.floor(day / DAYS), day % DAYS, F.lit(YEARS), F.lit(DAYS))
        other = F.date_add(F.to_date(F.lit(FIRST_DAY)), (mixed["left"] * DAYS + mixed["right"]).cast("int"))
        changed = F.when(day.between(0, YEARS * DAYS - 1), F.date_format(other, form)).otherwise(changed)
    return changed


def _security(key: str, found: Column, digits: Column) -> Column:
    area, group, serial = (_number(F.substring(digits, at, size)) for at, size in ((1, 3), (4, 2), (6, 4)))
    mixed = permuted(key, area - 1 - (area > 666).cast("int"), (group - 1) * 9_999 + serial - 1,
                     F.lit(898), F.lit(99 * 9_999))
    area_number = mixed["left"] + 1 + (mixed["left"] >= 665).cast("int")
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, F.concat_ws("-", _padded(area_number, 3), _padded(F.floor(mixed["right"] / 9_999) + 1, 2),
                                     _padded(mixed["right"] % 9_999 + 1, 4))).otherwise(found)


def _address(key: str, found: Column, _: Column) -> Column:
    first, second, third, fourth = (_number(F.split_part(found, F.lit("."), F.lit(k))) for k in range(1, 5))
    mixed = permuted(key, (first - 1) * 256 + second, third * 256 + fourth, F.lit(223 * 256), F.lit(65_536))
    valid = first.between(1, 223) & (F.greatest(second, third, fourth) < 256)
    return F.when(valid, F.concat_ws(".", F.floor(mixed["left"] / 256) + 1, mixed["left"] % 256,
                                     F.floor(mixed["right"] / 256), mixed["right"] % 256)).otherwise(found)


def _remainder_97(signs: Column) -> Column:
    """The number that a bank account's signs spell, letters counting from 10, modulo 97."""
    def step(rest: Column, sign: Column) -> Column:
        return F.when(sign.rlike("[0-9]"), (rest * 10 + _number(sign)) % 97).otherwise((rest * 100 + F.ascii(sign) - 55) % 97)

    return F.aggregate(F.split(signs, ""), F.lit(0).cast("long"), step)


def _account(key: str, found: Column, _: Column) -> Column:
    """Digits are permuted; letters move on in the alphabet by a keyed hash of the new digits."""
    signs = F.regexp_replace(found, " ", "")
    country, own = F.substring(signs, 1, 2), F.substring(signs, 5, 40)
    mixed = _once(F.regexp_replace(own, "[^0-9]", ""), lambda digits: F.when(
        F.length(digits) > 1, _permuted_digits(key, digits)).otherwise(digits))

    def moved(shifts: Column) -> Column:
        def one(sign: Column, at: Column) -> Column:
            shift = F.conv(F.substring(shifts, 2 * at + 1, F.lit(2)), 16, 10).cast("int")
            return F.when(sign.rlike("[A-Z]"), F.char(65 + (F.ascii(sign) - 65 + shift) % 26)).otherwise(sign)
        return F.array_join(F.transform(F.split(own, ""), one), "")

    def whole(other: Column) -> Column:
        check = 98 - _remainder_97(F.concat(other, country, F.lit("00")))
        return _refilled(found, F.concat(country, _padded(check, 2), other), "[0-9A-Z]")

    other = _once(mixed, lambda digits: F.when(own.rlike("[A-Z]"), _refilled(
        _once(_keyed_hash(key, digits), moved), digits)).otherwise(digits))
    valid = _remainder_97(F.concat(own, country, F.substring(signs, 3, 2))) == 1
    return F.when(valid, _once(other, whole)).otherwise(found)


def _luhn_sum(digits: Column) -> Column:
    """The sum of a card number's digits with every second one from the right doubled."""
    def step(total: Column, sign: Column, place: Column) -> Column:
        twice = _number(sign) * (1 + place % 2)
        return total + twice - 9 * (twice > 9).cast("int")

    placed = F.transform(F.split(F.reverse(digits), ""), lambda sign, place: F.struct(sign.alias("sign"), place.alias("place")))
    return F.aggregate(placed, F.lit(0).cast("long"), lambda total, at: step(total, at["sign"], at["place"]))


def _card(key: str, found: Column, digits: Column) -> Column:
    body = F.concat(F.substring(digits, 1, 1), _permuted_digits(key, F.substring(digits, 2, F.length(digits) - 2)))
    check = (10 - _luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return F.when(_luhn_sum(digits) % 10 == 0, _refilled(found, F.concat(body, check.cast("string")))).otherwise(found)


def _mail(key: str, found: Column, _: Column) -> Column:
    name, place = F.split_part(found, F.lit("@"), F.lit(1)), F.split_part(found, F.lit("@"), F.lit(2))
    letters = F.translate(_keyed_hash(key, F.lower(found)), "0123456789abcdef", "bcdfghjklmnpqrst")
    return F.concat(F.substring(letters, 1, F.length(name)), F.lit("@"), place)


def _credential(key: str, found: Column, _: Column) -> Column:
    secret = F.regexp_extract(found, r"^(?:AKIA|.*?[=:]\s?[\"']?)(.*)$", 1)
    signs = F.repeat(_keyed_hash(key, secret), 4)
    signs = F.substring(F.when(found.startswith("AKIA"), F.upper(signs)).otherwise(signs), 1, F.length(secret))
    return F.concat(F.substring(found, 1, F.length(found) - F.length(secret)), signs)


_CHANGES = {"mail": _mail, "credential": _credential, "phone": _phone, "abroad": _abroad, "date": _date,
            "security": _security, "address": _address, "account": _account, "card": _card, "home": _abroad}


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of ``ANY``; what fails validation stays as it is."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    changed = found
    for kind, change in reversed(_CHANGES.items()):
        own_key = f"{key}|{'abroad' if kind == 'home' else kind}"
        changed = F.when(found.rlike(f"^(?:{PATTERNS[kind]})$"), change(own_key, found, digits)).otherwise(changed)
    return changed


def pseudonymize(text: Column, key: str) -> Column:
    """``text`` with all personal data replaced; null stays null."""
    changed = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda found: pseudonym(found, key))
    joined = F.zip_with(F.split(text, ANY), F.concat(changed, F.array(F.lit(""))), lambda part, new: F.concat(part, new))
    return F.when(text.rlike("[0-9@=:]") & text.rlike(ANY), F.array_join(joined, "")).otherwise(text)


def pseudonymize_documents(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced under ``key``."""
    return docs.withColumn("text", pseudonymize(F.col("text"), key))


def pseudonym_key(spark: SparkSession) -> str:
    """The key in the setting ``spark.quire.pseudonym.key``, or else a random one.

    With a random key, equal values stay linked within one run only, and nobody can undo
    the pseudonyms.
    """
    return spark.conf.get("spark.quire.pseudonym.key", None) or secrets.token_hex(16)


def pseudonymous_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data under pseudonyms: ``doc_id, text, changed``."""
    docs = scan_table(spark, root, "documents", ["doc_id", "text"])
    return (docs.select("doc_id", F.col("text").alias("original"), pseudonymize(F.col("text"), pseudonym_key(spark)).alias("text"))
            .select("doc_id", "text", (~F.col("text").eqNullSafe(F.col("original"))).alias("changed")))
