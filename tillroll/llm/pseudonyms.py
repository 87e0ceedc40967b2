"""Pseudonyms for personal data that keep its format and stay equal across documents.

Card numbers, telephone numbers, social security numbers, IPv4 addresses and dates are
found by pattern, validated, and then permuted by a keyed Feistel network within the set
of valid values of their kind: a card number becomes another one of the same length with a
right check digit, a date another real date.  A permutation gives different values different
pseudonyms, and the same value the same one in every document.  E-mail addresses keep their
domain and get a keyed name.

Everything is a column expression.  A text is cut once at its matches, and only the
matches, a few characters each, go through the network.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_WORK = "personal data at work"

#: The outer ++ keeps Java's matcher from recursing once a label, which overflows its stack on long runs.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
PHONE = (
    r"(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{3}\)[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"
    r"|(?<![0-9.-])(?:\+?1[ .-])?[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}(?![0-9])"
    r"|\+[0-9]{1,3}(?:[ .-]?[0-9]){7,12}(?![0-9])"
)
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
DATE = (
    r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])"
    r"|(?<![0-9/])[0-9]{2}/[0-9]{2}/[0-9]{4}(?![0-9/])"
    r"|(?<![0-9.])[0-9]{2}\.[0-9]{2}\.[0-9]{4}(?![0-9]|\.[0-9])"
)
#: Separated digits stand as 4-4-4-4, 4-6-5 or 4-6-4.
CARD = r"(?<![0-9])(?:[0-9]{4}([ -])(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{4,5})|[0-9]{13,19})(?![0-9])"
PERSONAL = "|".join((EMAIL, ADDRESS, PHONE, SOCIAL, DATE, CARD))
#: Quick to look for, and part of whatever PERSONAL matches: texts without it need no search.
HINT = r"[0-9]{2}|@|[0-9]\.[0-9]|\+[0-9]"


def _feistel(left: Column, right: Column, sizes: tuple[Column, Column], secret: Column) -> Column:
    """Struct (left, right) after a keyed permutation of the pairs below ``sizes``."""

    def noise(turn: Column, value: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", secret, turn.cast("string"), value.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")

    def turned(pair: Column, turn: Column) -> Column:
        odd = turn % 2 == 1
        return F.struct(
            F.when(odd, F.pmod(pair["left"] + noise(turn, pair["right"]), sizes[0])).otherwise(pair["left"]).alias("left"),
            F.when(odd, pair["right"]).otherwise(F.pmod(pair["right"] + noise(turn, pair["left"]), sizes[1])).alias("right"),
        )

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turned)


def _bind(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def _digits_permuted(digits: Column, secret: Column) -> Column:
    """A string of 2 to 18 digits as another one of the same length."""
    half = (F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    sizes = tuple(F.pow(F.lit(10), n).cast("long") for n in (half, rest))
    pair = _feistel(F.left(digits, half), F.right(digits, rest), sizes, secret)
    return _bind(pair, lambda p: F.concat(F.lpad(p["left"].cast("string"), half, "0"), F.lpad(p["right"].cast("string"), rest, "0")))


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, and all else as it was."""

    def step(done: Column, char: Column) -> Column:
        digit = char.between("0", "9")
        return F.struct(
            F.concat(done["text"], F.when(digit, F.substring(digits, done["next"], F.lit(1))).otherwise(char)).alias("text"),
            (done["next"] + digit.cast("int")).alias("next"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(F.split(value, ""), start, step)["text"]


def _checked(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _card(value: Column, digits: Column, secret: Column) -> Column:
    body = _digits_permuted(F.left(digits, F.length(digits) - 1), secret)
    numbers = _bind(body, lambda b: F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(b, d.cast("string"))), _checked)[0])
    return F.when(_checked(digits), _bind(numbers, lambda new: _refilled(value, new)))


def _phone(value: Column, digits: Column, secret: Column) -> Column:
    """The last ten digits change, so a number is the same with and without its country code."""
    own = F.least(F.lit(10), F.length(digits))
    new = F.concat(F.left(digits, F.length(digits) - own), _digits_permuted(F.right(digits, own), secret))
    return _bind(new, lambda d: _refilled(value, d))


def _address(value: Column, secret: Column) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))

    def text(p: Column) -> Column:
        return F.concat_ws(".", *((F.floor(p[side] / size) % 256).cast("string") for side in ("left", "right") for size in (256, 1)))

    half = F.lit(65536)
    return _bind(octets, lambda o: F.when(F.array_max(o) <= 255, _bind(_feistel(o[0] * 256 + o[1], o[2] * 256 + o[3], (half, half), secret), text)))


def _social(value: Column, digits: Column, secret: Column) -> Column:
    """Area 001-899 but 666, group 01-99, serial 0001-9999."""
    area, group, serial = (F.substring(digits, a, n).cast("int") for a, n in ((1, 3), (4, 2), (6, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    pair = _feistel(area - 1 - (area > 666).cast("int"), (group - 1) * 9999 + serial - 1, (F.lit(898), F.lit(99 * 9999)), secret)

    def text(p: Column) -> Column:
        new = p["left"] + 1 + (p["left"] >= 665).cast("int")
        parts = (new, F.floor(p["right"] / 9999) + 1, p["right"] % 9999 + 1)
        return F.concat_ws("-", *(F.lpad(x.cast("string"), n, "0") for x, n in zip(parts, (3, 2, 4), strict=True)))

    return F.when(valid, _bind(pair, text))


def _date(value: Column, secret: Column) -> Column:
    """Another day of the same hundred years, which start in 1930, 2030 and so on.

    The days of such a period number 36,525 = 75 * 487, or 36,524 = 92 * 397 if its round
    year is no leap year.
    """
    layouts = ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy", "dd.MM.yyyy")

    def moved(layout: str) -> Column:
        day = F.try_to_timestamp(value, F.lit(layout)).cast("date")
        first = F.make_date((F.floor((F.year(day) - 1930) / 100) * 100 + 1930).cast("int"), F.lit(1), F.lit(1))

        def permuted(start: Column) -> Column:
            number = F.datediff(day, start)
            long = F.datediff(F.add_months(start, 1200), start) == 36525
            width = F.when(long, 487).otherwise(397)
            pair = _feistel(F.floor(number / width), number % width, (F.when(long, 75).otherwise(92), width), secret)
            return _bind(pair, lambda p: F.date_format(F.date_add(start, (p["left"] * width + p["right"]).cast("int")), layout))

        return _bind(first, permuted)

    shape = {"-": layouts[:1], "/": layouts[1:3], ".": layouts[3:]}
    return F.coalesce(*(F.when(value.contains(mark), moved(x)) for mark, own in shape.items() for x in own))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match, or null if the value is not valid for its kind."""

    def kind(name: str) -> Column:
        return F.lit(f"{key}|{name}")

    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    digits = F.regexp_replace(value, "[^0-9]", "")
    name = F.concat(F.lit("u"), F.substring(F.sha2(F.concat_ws("|", kind("email"), F.lower(value)), 256), 1, 12))
    return (
        F.when(value.contains("@"), F.concat(name, F.lit("@"), F.substring_index(value, "@", -1)))
        .when(whole(ADDRESS), _address(value, kind("address")))
        .when(whole(SOCIAL), _social(value, digits, kind("social")))
        .when(whole(DATE), _date(value, kind("date")))
        .when(whole(CARD.replace("\\2", "\\1")), _card(value, digits, kind("card")))
        .otherwise(_phone(value, digits, kind("phone")))
    )


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with every valid piece of personal data in ``text_col`` replaced by its pseudonym.

    Null and empty texts and all other columns stay as they are.  ``key`` decides the
    permutations: keep it secret, and use the same one for corpora whose values should stay
    linked.  With ``count_col``, a column of that name gives the number of values replaced.
    """
    text, work = F.col(text_col), F.col(_WORK)
    found = F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)))
    values = F.transform(work, lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))
    pieces = F.zip_with(
        F.split(text, PERSONAL, -1), work, lambda gap, v: F.concat(gap, F.coalesce(v["new"], v["old"], F.lit("")))
    )
    columns = {text_col: F.when(F.size(work) > 0, F.array_join(pieces, "")).otherwise(text)}
    if count_col:
        columns[count_col] = F.coalesce(F.size(F.filter(work, lambda v: v["new"].isNotNull())), F.lit(0))
    # Each step reads the one before more than once, so Spark keeps them apart and seeks the matches once.
    return docs.withColumn(_WORK, found).withColumn(_WORK, F.when(F.size(work) > 0, values)).withColumns(columns).drop(_WORK)
