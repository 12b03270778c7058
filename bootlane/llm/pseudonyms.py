"""Personal data replaced by pseudonyms of the same format, keyed and the same wherever a value recurs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bootlane.llm.common import free_name

#: Rounds of the Feistel network, an even number.
ROUNDS = 8
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
#: Day or month first.
SPELLED_DATE = "|".join(
    rf"(?<![\d{s}])\d{{1,2}}{s}\d{{1,2}}{s}(?:19|20)\d{{2}}(?!{s}?\d|{after})" for s, after in ((r"\.", r"\.\d"), ("/", "/"), ("-", "-"))
)
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
PHONE = r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
#: Phone numbers without a country code: North American, French, Spanish, and those with a zero before the area code.
NATIONAL = "|".join([
    r"(?<!\d)(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    r"(?<![\d.-])0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})(?!\d)",
    r"(?<![\d.,-])(?<!\d )(?:[6-9]\d\d(?: \d\d){3}|[89]\d \d{3} \d\d \d\d|[67]\d\d \d{3} \d{3})(?! ?\d)",
    # Five digits, a hyphen and four more are a postal code.
    r"(?<![\d.,/-])(?!\d{5}-\d{4}(?!\d))(?:\(0\d{1,4}\) ?|0\d{1,4}(?: ?[/-] ?| ))"
    r"(?:\d{3,4}[ -]\d{3,5}|\d{2,3}(?: \d\d){2,3}|\d{4,9}(?:-\d{1,4})?)(?!\d)",
])
#: Anything that could be personal data; what it is, and whether it is valid, is decided for each match.
NUMBER = rf"(?=[\d+(])(?:{'|'.join([ADDRESS, DATE, SPELLED_DATE, SOCIAL, CARD, PHONE, NATIONAL])})"
CANDIDATE = f"{EMAIL}|{NUMBER}"
#: What a phone number keeps: its country code, if it has one, and zeros before the number itself.
PREFIX = r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}))?0*"
#: Digits that one hash shifts, by three hexadecimal signs each.
DIGITS_PER_HASH = 21


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def feistel(values: Column, radices: Column, key: str) -> Column:
    """A keyed permutation of arrays of digits, each digit below its own radix.

    Half of the digits are shifted by amounts hashed from the key, the round
    and the other half, in turns. So every array has one image, and no two
    have the same.
    """

    def shifted(own: Column, other: Column, radix: Column, turn: Column) -> Column:
        text = F.array_join(other.cast("array<string>"), ",")
        blocks = F.sequence(F.lit(0), F.floor(F.size(own) / DIGITS_PER_HASH).cast("int"))
        hashes = bound(text, lambda t: F.transform(blocks, lambda i: F.sha2(F.concat_ws("|", F.lit(key), turn, i, t), 256)))
        amount = lambda h, i: F.conv(
            F.substr(h[F.floor(i / DIGITS_PER_HASH).cast("int")], i % DIGITS_PER_HASH * 3 + 1, F.lit(3)), 16, 10
        ).cast("int")
        return bound(hashes, lambda h: F.transform(own, lambda x, i: F.pmod(x + amount(h, i), radix[i]).cast("int")))

    def permuted(both: Column) -> Column:
        half = F.floor(F.size(both["values"]) / 2).cast("int")
        parts = lambda x: (F.slice(x, 1, half), F.slice(x, half + 1, F.size(x) - half))
        (a, b), (a_radix, b_radix) = parts(both["values"]), parts(both["radices"])
        # Each round shifts the first part and swaps both, so after an even number they stand in their old places.
        start = F.struct(a.alias("a"), b.alias("b"), a_radix.alias("ra"), b_radix.alias("rb"))
        step = lambda s, turn: F.struct(
            s["b"].alias("a"), shifted(s["a"], s["b"], s["ra"], turn).alias("b"), s["rb"].alias("ra"), s["ra"].alias("rb")
        )
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.concat(s["a"], s["b"]))

    return bound(F.struct(values.alias("values"), radices.alias("radices")), permuted)


def same_format(text: Column, key: str) -> Column:
    """ASCII text with its digits, lower and upper case letters permuted among their kind; other signs stay."""
    kind = lambda c, digit, lower, upper, other: (
        F.when(c.between(48, 57), digit).when(c.between(97, 122), lower).when(c.between(65, 90), upper).otherwise(other)
    )

    def permuted(codes: Column) -> Column:
        base = F.transform(codes, lambda c: kind(c, F.lit(48), F.lit(97), F.lit(65), c))
        radix = F.transform(codes, lambda c: kind(c, F.lit(10), F.lit(26), F.lit(26), F.lit(1)))
        values = F.zip_with(codes, base, lambda c, b: c - b)
        return F.array_join(F.zip_with(feistel(values, radix, key), base, lambda v, b: F.char(v + b)), "")

    return bound(F.transform(F.filter(F.split(text, ""), lambda c: c != ""), F.ascii), permuted)


def spelled_as(text: Column, digits: Column) -> Column:
    """``digits`` in the places of the digits of ``text``, between its separators."""
    place = lambda i: F.length(F.regexp_replace(F.substr(text, F.lit(1), i + 1), r"\D", ""))
    signs = F.filter(F.split(text, ""), lambda c: c != "")
    put = lambda d: F.transform(signs, lambda c, i: F.when(c.between("0", "9"), F.substr(d, place(i), F.lit(1))).otherwise(c))
    return F.array_join(bound(digits, put), "")


def valid_card(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def new_card(card: Column, key: str) -> Column:
    """Another number with the same first digit and a valid check digit, grouped alike; the grouping has no part in it."""
    old = F.regexp_replace(card, "[ -]", "")
    front = F.concat(F.substring(old, 1, 1), same_format(F.substr(old, F.lit(2), F.length(old) - 2), key + "card"))

    def checked(front: Column) -> Column:
        fits = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: valid_card(F.concat(front, d.cast("string"))))
        return F.concat(front, fits[0].cast("string"))

    return spelled_as(card, bound(front, checked))


def new_phone(phone: Column, key: str) -> Column:
    """Another number with the same prefix, written alike; neither the prefix nor the separators have a part in it."""
    old = F.regexp_replace(phone, r"[^\d+]", "")
    digits = F.filter(F.split(F.regexp_replace(old, PREFIX, ""), ""), lambda c: c != "")
    # The first digit is no zero and becomes none, so that numbers with other prefixes stay apart.
    least = lambda i: F.when(i == 0, 1).otherwise(0)
    moved = feistel(
        F.transform(digits, lambda c, i: c.cast("int") - least(i)), F.transform(digits, lambda c, i: 10 - least(i)), key + "phone"
    )
    new = F.array_join(F.transform(moved, lambda v, i: (v + least(i)).cast("string")), "")
    return spelled_as(phone, F.concat(F.translate(F.regexp_extract(old, PREFIX, 0), "+", ""), new))


def new_date(date: Column, key: str) -> Column:
    """Another day of the same century, for the years 1900 to 2099, written alike; null if there is no such day.

    A date that can be read with the day or the month first counts as day
    first. Days up to the 12th stay among themselves, so its pseudonym can
    be read both ways too. The 36,524 and 36,525 days of these centuries are 92 x 397 and 75 x 487,
    so a day is a number of two digits with these radices.
    """
    parts = F.split(date, "[./-]")
    read = lambda *order: F.try_to_date(F.concat_ws("-", *(F.get(parts, F.lit(i)) for i in order)), "yyyy-M-d")
    iso, day_first, month_first = read(0, 1, 2), read(2, 1, 0), read(2, 0, 1)

    def moved(day: Column) -> Column:
        late = F.year(day) >= 2000
        first = F.when(late, F.to_date(F.lit("2000-01-01"))).otherwise(F.to_date(F.lit("1900-01-01")))
        small, large = F.when(late, 75).otherwise(92), F.when(late, 487).otherwise(397)
        n = F.date_diff(day, first)
        digits = feistel(F.array(F.floor(n / large).cast("int"), (n % large).cast("int")), F.array(small, large), key + "date")
        return bound(digits, lambda m: F.date_add(first, (m[0] * large + m[1]).cast("int")))

    def walked(old: Column) -> Column:
        # Going on from image to image until one is of the same kind permutes each kind; 64 steps always do in practice.
        ends = lambda day: day.isNotNull() & ((F.dayofmonth(day) > 12) == (F.dayofmonth(old) > 12))
        step = lambda day, _: F.when(ends(day), day).otherwise(moved(F.coalesce(day, old)))
        return F.aggregate(F.sequence(F.lit(1), F.lit(64)), F.lit(None).cast("date"), step)

    def written(new: Column) -> Column:
        short = date.rlike(r"(?<!\d)\d(?!\d)")
        either = lambda brief, full: F.when(short, F.date_format(new, brief)).otherwise(F.date_format(new, full))
        spelled = F.when(day_first.isNotNull(), either("d-M-yyyy", "dd-MM-yyyy")).otherwise(either("M-d-yyyy", "MM-dd-yyyy"))
        return F.when(iso.isNotNull(), F.date_format(new, "yyyy-MM-dd")).otherwise(
            F.replace(spelled, F.lit("-"), F.regexp_extract(date, "[./-]", 0))
        )

    return bound(bound(F.coalesce(iso, day_first, month_first), walked), written)


def new_address(address: Column, key: str) -> Column:
    parts = F.transform(F.split(address, r"\."), lambda p: p.cast("int"))
    return F.array_join(feistel(parts, F.array_repeat(F.lit(256), 4), key + "address").cast("array<string>"), ".")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match, or null if it isn't valid personal data."""
    kept = lambda pattern: F.regexp_extract(value, pattern, 0)
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    valid_address = F.forall(F.split(value, r"\."), lambda p: p.cast("int") <= 255)
    return (
        F.when(F.contains(value, F.lit("@")), F.concat(same_format(F.substring_index(value, "@", 1), key + "email"), kept("@.*$")))
        .when(whole(ADDRESS), F.when(valid_address, new_address(value, key)))
        .when(whole(f"{DATE}|{SPELLED_DATE}"), F.when(value.rlike("^(?:19|20)..-|[./-](?:19|20)..$"), new_date(value, key)))
        .when(whole(SOCIAL), F.when(~value.rlike("^(?:000|666|9)|-00-|-0000$"), same_format(value, key + "social")))
        .when(whole(CARD), F.when(valid_card(F.regexp_replace(value, "[ -]", "")), new_card(value, key)))
        .when(value.startswith("+") | F.length(F.regexp_replace(value, r"\D", "")).between(9, 12), new_phone(value, key))
    )


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal data in every text by pseudonyms and count them in ``n_replaced``.

    Found are e-mail addresses, IPv4 addresses, payment cards with a valid
    check digit, phone numbers with a country code or in national formats, social
    security numbers, and dates from 1900 to 2099 (ISO, day first or month first). A pseudonym has the format of its value and is valid where
    the value was; it depends on the value and ``key`` alone, so equal values
    stay linked in all documents, and different ones stay apart. Cards and phone
    numbers are equal if their digits are, however they are grouped. Numbers that
    fail validation stay, as does everything else. A null text stays null and
    counts 0. A column ``n_replaced`` of ``docs`` is replaced.
    """
    found, between, made = (free_name(docs, c) for c in ("found", "between", "made"))
    text = F.col(text_col)
    matches = lambda pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # Looking for addresses costs most, and few texts have the sign that all of them hold.
    parts = docs.withColumn(found, F.when(F.contains(text, F.lit("@")), matches(CANDIDATE)).otherwise(matches(NUMBER))).withColumns({
        between: F.when(F.size(found) > 0, F.split(text, CANDIDATE, -1)), made: F.transform(found, lambda m: pseudonym(m, key)),
    })
    final = F.concat(F.zip_with(made, found, lambda new, old: F.coalesce(new, old)), F.array(F.lit("")))
    joined = F.array_join(F.zip_with(between, final, lambda a, b: F.concat(a, b)), "")
    return parts.withColumns({
        text_col: F.when(F.size(found) > 0, joined).otherwise(text),
        "n_replaced": F.coalesce(F.size(F.filter(made, lambda m: m.isNotNull())), F.lit(0)).cast("long"),
    }).drop(found, between, made)
