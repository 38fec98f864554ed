"""Pseudonyms for personal data that keep its format and its links.

Card numbers, phone numbers, national ids, network addresses and dates are
replaced by others of the same form: a keyed Feistel network permutes all
values of a format among themselves. Equal values therefore get equal
pseudonyms in every document, different values different ones, and who has the
key can turn them back. A mail address gets a keyed name of fixed length.

All of it is built-in SQL functions. A text is split at its matches, each match
is replaced, and the parts are joined again, so a row never leaves its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: The domain is one run of characters: Java's regular expressions recurse into repeated groups, as deep as a text is long.
MAIL = r"(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}"
ADDRESS = r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9-])(?:1[6-9]|2[0-9])[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])"
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
PHONE = r"(?<![0-9+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
#: From each group of digits on, the longest text that could be a card number, overlapping the next.
CARD = r"(?=[0-9])(?<![0-9])(?=([0-9](?:[ -]?[0-9]){12,18})(?![0-9]))"
#: Earlier patterns win where several match at one place. Looking at the first character
#: alone passes over most of a text.
NUMBERS = "(?=[0-9+(])(?:" + "|".join((ADDRESS, DATE, NATIONAL_ID, PHONE)) + ")"

#: Dates are permuted within blocks of so many days, about two centuries.
DAYS, YEARS = 365, 200


def _keyed(key: str, tweak: Column | str, value: Column) -> Column:
    """A pseudo-random whole number of up to 15 digits from the key, the format and a value."""
    message = F.concat_ws("|", F.lit(key), F.lit(tweak) if isinstance(tweak, str) else tweak, value.cast("string"))
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.sha2(message, 256)), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


def permuted(value: Column, low: Column, high: Column, key: str, tweak: Column | str, back: bool = False) -> Column:
    """A permutation of the whole numbers below ``low * high``, keyed and different for each ``tweak``.

    The number is a pair (a, b) with a below ``high`` and b below ``low``. Each
    round adds to one of the two a keyed function of the other. ``back`` undoes it.
    """
    start = F.struct(F.floor(value / low).cast("long").alias("a"), F.pmod(value, low).cast("long").alias("b"))
    sign = -1 if back else 1
    tweak = F.lit(tweak) if isinstance(tweak, str) else tweak

    def turned(pair: Column, number: Column) -> Column:
        mark = F.concat_ws("#", tweak, number.cast("string"))
        even = number % 2 == 0
        a = F.when(even, F.pmod(pair["a"] + sign * _keyed(key, mark, pair["b"]), high)).otherwise(pair["a"])
        b = F.when(even, pair["b"]).otherwise(F.pmod(pair["b"] + sign * _keyed(key, mark, pair["a"]), low))
        return F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))

    order = range(ROUNDS - 1, -1, -1) if back else range(ROUNDS)
    return F.aggregate(F.array(*map(F.lit, order)), start, turned, lambda pair: pair["a"] * low + pair["b"])


def _ten_to(digits: Column) -> Column:
    return F.pow(F.lit(10.0), digits).cast("long")


def _permuted_digits(digits: Column, key: str, tweak: str, back: bool) -> Column:
    """A string of up to 18 digits permuted among those of its length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    mark = F.concat_ws("-", F.lit(tweak), n.cast("string"))
    return F.lpad(permuted(digits.cast("long"), _ten_to(half), _ten_to(n - half), key, mark, back).cast("string"), n, "0")


def _luhn_sum(digits: Column, doubled_first: Column) -> Column:
    """The Luhn checksum of a digit string; ``doubled_first`` is 1 if its last digit counts double."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        (i + doubled_first) % 2 == 1, F.coalesce(d.cast("int"), F.lit(0)) * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
    ).otherwise(F.coalesce(d.cast("int"), F.lit(0))))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d)


def _cards(text: Column) -> Column:
    """The valid card numbers in a text, longest first.

    Other numbers may stand next to one, such as its security code or expiry
    date, so from each group of digits on, the longest valid run of groups counts.
    """
    def longest(run: Column) -> Column:
        starts = F.transform(F.sequence(F.length(run), F.lit(13), F.lit(-1)), lambda n: F.substring(run, F.lit(1), n))
        whole = lambda part: F.substring(run, F.length(part), F.lit(2)).rlike("^[0-9](?:[^0-9]|$)")
        digits = lambda part: F.regexp_replace(part, "[^0-9]", "")
        valid = lambda part: whole(part) & (F.length(digits(part)) >= 13) & (_luhn_sum(digits(part), F.lit(0)) % 10 == 0)
        return F.get(F.filter(starts, valid), F.lit(0))

    found = F.array_distinct(F.filter(F.transform(F.regexp_extract_all(text, F.lit(CARD), F.lit(1)), longest), lambda c: c.isNotNull()))
    return F.transform(F.reverse(F.array_sort(F.transform(found, lambda c: F.struct(F.length(c), c.alias("card"))))), lambda c: c["card"])


def _in_format(match: Column, digits: Column) -> Column:
    """``digits`` written with the separators of ``match``."""
    def put(done: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        return F.struct(
            F.concat(done["text"], F.when(is_digit, F.substring(digits, done["used"] + 1, F.lit(1))).otherwise(c)).alias("text"),
            (done["used"] + is_digit.cast("int")).alias("used"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
    return F.aggregate(F.split(match, ""), start, put, lambda done: done["text"])


def _card(match: Column, key: str, back: bool) -> Column:
    """Keep length and validity."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    body = _permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card", back)
    check = F.pmod(-_luhn_sum(body, F.lit(1)), F.lit(10)).cast("string")
    return _in_format(match, F.concat(body, check))


def _phone(match: Column, key: str, back: bool) -> Column:
    """Keep the country code; permute the ten digits of the number."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    code = F.substring(digits, F.lit(1), F.length(digits) - 10)
    return _in_format(match, F.concat(code, _permuted_digits(F.right(digits, F.lit(10)), key, "phone", back)))


def _address(match: Column, key: str, back: bool) -> Column:
    parts = F.transform(F.split(match, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p)
    moved = permuted(number, F.lit(65536), F.lit(65536), key, "address", back)
    return F.concat_ws(".", *(F.pmod(F.floor(moved / 256**i), F.lit(256)).cast("string") for i in (3, 2, 1, 0)))


def _date(match: Column, key: str, back: bool) -> Column:
    """Another day of the same block of two centuries; impossible dates stay."""
    day = F.unix_date(F.try_to_date(match, "yyyy-MM-dd")).cast("long") + 25_567  # days since 1900
    block = F.floor(day / (DAYS * YEARS)).cast("long")
    moved = permuted(F.pmod(day, F.lit(DAYS * YEARS)), F.lit(DAYS), F.lit(YEARS), key, "date", back)
    written = F.date_from_unix_date((block * DAYS * YEARS + moved - 25_567).cast("int")).cast("string")
    return F.coalesce(written, match)


def _mail(match: Column, key: str) -> Column:
    name = F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.sha2(F.concat_ws("|", F.lit(key), F.lower(match)), 256)), 256), 1, 16)
    return F.concat(F.lit("user-"), name, F.lit("@mail.invalid"))


def pseudonym(match: Column, key: str, back: bool = False) -> Column:
    """The pseudonym of one piece of personal data, or with ``back`` the value behind one."""
    whole = lambda pattern: match.rlike(f"^(?:{pattern})$")
    return (
        F.when(F.contains(match, F.lit("@")), match if back else _mail(match, key))
        .when(whole(ADDRESS), _address(match, key, back))
        .when(whole(DATE), _date(match, key, back))
        .when(whole(NATIONAL_ID), _in_format(match, _permuted_digits(F.regexp_replace(match, "-", ""), key, "national id", back)))
        .when(whole(PHONE), _phone(match, key, back))
        .otherwise(_card(match, key, back))
    )


def pseudonymised(docs: DataFrame, key: str, back: bool = False) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced, and ``n_replaced``, how many pieces were.

    All rows and columns stay; a column that was called ``n_replaced`` before
    is replaced. Null texts stay null and empty ones empty, with nothing
    replaced. ``back`` restores numbers and dates, not mail addresses. Where one,
    three or five more digits follow a card number, about one in ten pseudonyms
    is valid together with them and isn't restored.
    """
    text = F.col("text").cast("string")
    mark = "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name
    cards, pattern, at_hand, new = f"{mark}cards", f"{mark}pattern", f"{mark}found", f"{mark}new"
    # a text's own card numbers become part of its pattern
    numbers = F.when(F.size(cards) > 0, F.concat(
        F.lit(f"{NUMBERS}|(?<![0-9])(?:"), F.array_join(cards, "|"), F.lit(")(?![0-9])")
    )).otherwise(F.lit(NUMBERS))
    some = F.size(at_hand) > 0
    joined = F.array_join(F.flatten(F.zip_with(F.split(text, F.col(pattern), -1), new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with(at_hand, new, lambda a, b: a != b), lambda differs: differs))
    return (
        docs.withColumn(cards, _cards(text))
        .withColumn(pattern, F.when(F.contains(text, F.lit("@")), F.concat(F.lit(f"{MAIL}|"), numbers)).otherwise(numbers))
        .withColumn(at_hand, F.regexp_extract_all(text, F.col(pattern), F.lit(0)))
        .withColumn(new, F.when(some, F.transform(at_hand, lambda match: pseudonym(match, key, back))))
        .withColumns({"text": F.when(some, joined).otherwise(text), "n_replaced": F.when(some, changed).otherwise(0)})
        .drop(cards, pattern, at_hand, new)
    )
