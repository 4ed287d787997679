"""Format-preserving pseudonyms for personal data in texts.

Mail addresses, telephone numbers, IPv4 addresses, payment card numbers and dates are replaced by
others of the same format through a keyed Feistel permutation, so equal values stay equal in all
documents and different ones stay different. Card numbers and dates are validated first; digits that
fail validation are not personal data and stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MAIL = r"(?<![\w.%+-])[\w%+-]++(?:\.[\w%+-]++)*+@[\w-]++(?:\.[\w-]++)*\.[A-Za-z]{2,}"
#: Telephone numbers as written in America, France, Spain and Germany, then any other with a country code.
_PHONES = (
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{4}",
    r"(?:(?:\+|00)33[ .-]?(?:\(0\) ?)?|0)[1-9](?<gap>[ .-]?)\d\d(?:\k<gap>\d\d){3}",
    r"(?:\+|00)34[ .-]?[6-9]\d\d(?:[ .-]?\d{3}){2}",
    r"(?:(?:\+|00)34[ .-]?)?[6-9]\d\d(?:[ -]\d{3}[ -]\d{3}|(?:[ .-]\d\d){3})",
    r"(?:(?:\+|00)49[ ./-]?(?:\(0\) ?)?\(?|\(?0)[1-9]\d{1,4}(?:\)[ /-]?| ?[/-] ?| )(?:\d{5,9}|\d{2,4}(?:[ -]\d{2,4}){1,3}|\d{3,4})",
    r"0[1-9]\d{8,10}",
    r"(?:\+|00)[1-9]\d{6,14}",
    r"\+[1-9]\d{0,2}(?:[ ./-]?\(\d{1,4}\))?(?:[ ./-]?\d{2,}|[ ./-]\d){2,6}",
)
PHONE = r"(?<![\w+])(?:" + "|".join(form + r"(?![\w-])" for form in _PHONES) + ")"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"
#: Card numbers as an unbroken run or in the usual groups. Three digits after four groups of four end a longer number
#: or are a security code, which the check digit tells.
CARD = (
    r"(?<![\w-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3}(?![ -]?\d))?|\d{4}[ -]\d{6}[ -]\d{4,5}"
    r"|\d{8}[ -]\d{8}|\d{6}[ -]\d{13})(?![\w-])"
)
DATE = r"(?<![\w/-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\w/-])"
PERSONAL = "|".join((MAIL, ADDRESS, DATE, CARD, PHONE))

#: Dates are permuted among the 250 x 294 days from this one, which end in March 2101.
FIRST_DAY, DAY_RADICES = "1900-01-01", (250, 294)
ROUNDS = 6


def _at(values: Column, place: Column) -> Column:
    return F.element_at(values, place + 1)


def permuted(values: Column, radices: Column, key: str) -> Column:
    """A keyed permutation of an array of numbers, each from 0 up to its place's radix.

    Rounds of a Feistel network alternate between the even and the odd places: each place moves by an
    amount that depends on the key, the round and the other half.
    """

    def moved(state: Column, step: Column) -> Column:
        other = F.filter(state, lambda _, i: i % 2 != step % 2)
        digest = F.sha2(F.concat_ws("/", F.lit(key), step.cast("string"), F.array_join(radices.cast("array<string>"), ","),
                                    F.array_join(other.cast("array<string>"), ",")), 256)
        # The digest travels as an array of one, so that the places share it.
        return F.flatten(F.transform(F.array(digest), lambda d: F.transform(state, lambda v, i: F.when(
            i % 2 == step % 2, F.pmod(v + F.conv(F.substring(d, (i * 5) % 56 + 1, F.lit(8)), 16, 10).cast("long"), _at(radices, i))
        ).otherwise(v))))

    steps = F.array(*(F.lit(step) for step in range(ROUNDS)))
    return F.aggregate(steps, values.cast("array<bigint>"), moved)


def _letters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _first_of_class(letter: Column) -> Column:
    return F.when(letter.rlike("[0-9]"), 48).when(letter.rlike("[a-z]"), 97).when(letter.rlike("[A-Z]"), 65)


def written_alike(text: Column, key: str) -> Column:
    """Digits, small and capital letters permuted within their kind; all else stays in place."""
    letters = _letters(text)
    radix = lambda c: F.when(c.rlike("[0-9]"), 10).when(c.rlike("[A-Za-z]"), 26).otherwise(1)
    value = lambda c: F.coalesce(F.ascii(c) - _first_of_class(c), F.lit(0))
    new = permuted(F.transform(letters, value), F.transform(letters, radix), key)
    return F.array_join(F.zip_with(letters, new, lambda c, v: F.coalesce(F.char(_first_of_class(c) + v), c)), "")


def _luhn_sum(digits: Column) -> Column:
    """Sum of a Luhn number: from the right, every second digit doubled, less 9 if that exceeds 9."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    worth = F.transform(F.reverse(digits), lambda d, i: F.when(i % 2 == 1, doubled(d)).otherwise(d))
    return F.aggregate(worth, F.lit(0), lambda total, d: total + d)


def _digits(text: Column) -> Column:
    return F.split(F.regexp_replace(text, "[^0-9]", ""), "(?<=.)(?=.)").cast("array<int>")


def _spaced_alike(text: Column, number: Column) -> Column:
    """The text with the digits of ``number``, as many as its own, in place of them."""
    place = lambda i: F.length(F.regexp_replace(F.substring(text, F.lit(1), i + 1), "[^0-9]", ""))
    return F.array_join(F.transform(_letters(text), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(number, place(i), F.lit(1))).otherwise(c)), "")


def card_alike(text: Column, key: str) -> Column:
    """Another valid card number with the same separators and first digit; an invalid one stays.

    Three digits that follow a valid number of four groups of four stay too.
    """
    short = F.substring(text, 1, 19)
    coded = text.rlike(r"^\d{4}(?:[ -]\d{4}){3}[ -]\d{3}$") & (_luhn_sum(_digits(short)) % 10 == 0)
    return F.when(coded, F.concat(_valid_alike(short, key), F.substring(text, 20, 4))).otherwise(_valid_alike(text, key))


def _valid_alike(text: Column, key: str) -> Column:
    digits = _digits(text)
    body = F.slice(digits, 2, F.size(digits) - 2)
    new = F.concat(F.slice(digits, 1, 1), permuted(body, F.transform(body, lambda _: F.lit(10)), key).cast("array<int>"))
    check = F.pmod(-_luhn_sum(F.concat(new, F.array(F.lit(0)))), F.lit(10))
    number = F.concat(F.array_join(new.cast("array<string>"), ""), check.cast("string"))
    return F.when(_luhn_sum(digits) % 10 == 0, _spaced_alike(text, number)).otherwise(text)


def phone_alike(text: Column, key: str) -> Column:
    """Another number with the same separators; it depends on the digits alone, so all notations of a number stay linked."""
    digits = _digits(text)
    new = permuted(digits, F.transform(digits, lambda _: F.lit(10)), key)
    return _spaced_alike(text, F.array_join(new.cast("array<string>"), ""))


def address_alike(text: Column, key: str) -> Column:
    new = permuted(F.split(text, r"\.").cast("array<int>"), F.array(*[F.lit(256)] * 4), key)
    return F.array_join(new.cast("array<string>"), ".")


def date_alike(text: Column, key: str) -> Column:
    """Another date in the same notation; one that the calendar lacks or outside the permuted days stays.

    A slashed date is day/month, or month/day where day/month is not valid. The latter gets another date that is
    only valid so, which keeps the two apart.
    """
    high, low = DAY_RADICES
    date_of = lambda parts: F.date_add(F.lit(FIRST_DAY).cast("date"), (_at(parts, F.lit(0)) * low + _at(parts, F.lit(1))).cast("int"))
    moved = lambda parts: permuted(parts, F.array(F.lit(high), F.lit(low)), key)

    def permuted_as(notation: str) -> Column:
        day = F.datediff(F.try_to_date(text, notation), F.lit(FIRST_DAY).cast("date"))
        new = moved(F.array(F.floor(day / low), day % low))
        if notation == "MM/dd/yyyy":
            # Going on from a day past the 12th leads to another such day, and no two lead to the same.
            new = F.aggregate(F.sequence(F.lit(1), F.lit(60)), new, lambda parts, _: F.when(F.dayofmonth(date_of(parts)) > 12, parts).otherwise(moved(parts)))
        return F.when(day.between(0, high * low - 1), F.date_format(date_of(new), notation)).otherwise(text)

    slashed = F.when(F.try_to_date(text, "dd/MM/yyyy").isNotNull(), permuted_as("dd/MM/yyyy")).otherwise(permuted_as("MM/dd/yyyy"))
    return F.when(text.contains("-"), permuted_as("yyyy-MM-dd")).when(text.contains("/"), slashed).otherwise(permuted_as("dd.MM.yyyy"))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one piece of personal data, by its format."""
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    mail = F.concat(written_alike(F.substring_index(found, "@", 1), key), F.lit("@"), F.substring_index(found, "@", -1))
    kinds = [(found.contains("@"), mail), (whole(ADDRESS), address_alike(found, key)), (whole(DATE), date_alike(found, key)),
             (whole(CARD), card_alike(found, key))]
    return reduce(lambda rest, kind: F.when(kind[0], kind[1]).otherwise(rest), reversed(kinds), phone_alike(found, key))


def pseudonymized(text: str | Column, key: str) -> Column:
    """The text with its personal data replaced; null stays null, and texts without any stay as they are."""
    text = F.col(text) if isinstance(text, str) else text
    found = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    between = F.split(text, PERSONAL, -1)
    replaced = F.transform(found, lambda f: pseudonym(f, key))
    rebuilt = F.array_join(F.flatten(F.zip_with(between, replaced, lambda b, r: F.array(b, F.coalesce(r, F.lit(""))))), "")
    return F.when(text.rlike(r"[0-9@]") & text.rlike(PERSONAL), rebuilt).otherwise(text)
