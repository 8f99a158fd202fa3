"""Format-preserving pseudonyms for personal data, as built-in Spark expressions.

Numbers and dates that pass their kind's validation are replaced by others of
the same format through a keyed Feistel network: a permutation, so equal values
get equal pseudonyms in every document and different values stay different.

===========  ==============================================  =======================
kind         accepted when                                   pseudonym keeps
===========  ==============================================  =======================
card         13 to 19 digits with a right Luhn check digit   separators, Luhn check
phone        international or (999) 999-9999 notation        separators, country code
address      four numbers from 0 to 255                      four numbers from 0 to 255
date         a calendar day of 1700 to 2099                  notation, century
security     999-99-9999 with assignable parts               separators
e-mail       local part and domain                           domain, letters' case
secret       32 to 64 hexadecimal digits in quotes           length, letters' case
===========  ==============================================  =======================

A date with slashes is read as month/day/year, or as day/month/year where its first
number is no month. Days after the 12th get such days as pseudonyms, and earlier days
earlier ones, so a pseudonym is read in the same way as its date. One day, or one telephone
number, has one pseudonym in every notation.

Everything else stays as it is. A NULL text stays NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
# Every pattern starts at a place that one look at the neighbouring characters
# settles, and takes its first run whole, so a text is scanned once. Repeated groups
# are bounded, as each turn takes a frame of the stack; a domain has 127 parts at most.
EMAIL = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@"
         r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,125}\.[A-Za-z]{2,}")
SECRET = r"(?<=[\"'])[0-9a-fA-F]{32,64}(?=[\"'])"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
DATE = (r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})"
        r"(?![\d/-]|\.\d)")
SECURITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = (r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)"
         r"|(?<![\d+])\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d.-])\d{3}-\d{3}-\d{4}(?![\d-])")
CARD = r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-])"
ANY = f"{EMAIL}|(?=[0-9a-fA-F+(])(?:{'|'.join((SECRET, ADDRESS, DATE, SECURITY, PHONE, CARD))})"
# Telephone country codes: those of one and two digits, and three for all others.
COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# What every kind holds at least one of.
SIGNS = "[0-9@]"
# Days in a century are the product of these two numbers, so a pair of residues
# names every day once: 36,525 days with the leap century year, else 36,524.
LEAP_CENTURY, COMMON_CENTURY = (75, 487), (92, 397)

# Steps to a day on the same side of the 12th; four in ten days or more are, so no key needs nearly as many.
WALK = 100


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _noise(key: str, label: Column, other: Column) -> Column:
    """Keyed number of 52 bits from the other half."""
    seed = F.concat_ws("|", F.lit(key), label, other.cast("string"))
    return F.conv(F.substring(F.sha2(seed, 256), 1, 13), 16, 10).cast("long")


def _permute_pair(pair: Column, a: Column, b: Column, key: str, kind: Column) -> Column:
    """Feistel permutation of the pairs ``l`` in 0..a-1 and ``r`` in 0..b-1."""

    def turn(p: Column, step: Column) -> Column:
        label = F.concat(kind, step.cast("string"))
        even = step % 2 == 0
        noise = _noise(key, label, F.when(even, p["r"]).otherwise(p["l"]))
        return _let(noise, lambda n: F.struct(
            F.when(even, (p["l"] + n) % a).otherwise(p["l"]).alias("l"),
            F.when(even, p["r"]).otherwise((p["r"] + n) % b).alias("r")))

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), pair, turn)


def _pair(l: Column, r: Column) -> Column:
    return F.struct(l.cast("long").alias("l"), r.cast("long").alias("r"))


def _permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Feistel permutation of the digit strings of one length (2 to 36 digits)."""
    size = F.length(digits)
    half = F.shiftright(size, 1)
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    moved = _permute_pair(_pair(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, size)),
                          power(half), power(size - half), key, F.lit(kind))
    return _let(moved, lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"),
                                          F.lpad(p["r"].cast("string"), size - half, "0")))


def _fill(shape: Column, digits: Column, skip: int | Column = 0) -> Column:
    """``shape`` with its digits, after the first ``skip``, replaced in order."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("n"))

    def put(state: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        new = F.when(is_digit & (state["n"] >= skip), F.substring(digits, state["n"] - skip + 1, F.lit(1)))
        return F.struct(F.concat(state["out"], F.coalesce(new, c)).alias("out"),
                        (state["n"] + is_digit.cast("int")).alias("n"))

    return F.aggregate(F.split(shape, ""), start, put, lambda s: s["out"])


def _luhn_sum(digits: Column, doubled_from_end: int) -> Column:
    """Luhn sum; every second digit counts double, from this place at the end on."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == doubled_from_end, (c.cast("int") * 2) % 10 + F.floor(c.cast("int") / 5).cast("int"))
        .otherwise(c.cast("int")))
    return F.aggregate(places, F.lit(0), lambda s, x: s + F.coalesce(x, F.lit(0)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column, key: str) -> Column:
    def renumber(digits: Column) -> Column:
        body = _permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
        whole = _let(body, lambda n: F.concat(n, ((10 - _luhn_sum(n, 0) % 10) % 10).cast("string")))
        return F.when((_luhn_sum(digits, 1) % 10 == 0) & ~digits.rlike("^0+$"), whole)

    return _let(_let(_digits(value), renumber), lambda n: F.when(n.isNotNull(), _fill(value, n)))


def _phone(value: Column, key: str) -> Column:
    country = F.when(value.startswith("+"), F.length(F.regexp_extract(_digits(value), COUNTRY, 0))).otherwise(0)
    national = _let(F.substring(_digits(value), country + 1, F.length(value)),
                    lambda n: _permute_digits(n, key, "phone"))
    return _let(national, lambda n: _fill(value, n, country))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    moved = lambda p: _permute_pair(_pair(p[0] * 256 + p[1], p[2] * 256 + p[3]),
                                    F.lit(65536), F.lit(65536), key, F.lit("address"))
    written = lambda n: F.concat_ws(".", *(x.cast("string") for half in (n["l"], n["r"])
                                           for x in (F.shiftright(half, 8), half % 256)))
    return _let(parts, lambda p: F.when(F.forall(p, lambda x: x <= 255), _let(moved(p), written)))


def _date(value: Column, key: str) -> Column:
    numbers = F.transform(F.split(value, r"[-/.]"), lambda n: n.cast("int"))
    day_first = value.rlike(r"^(?:1[3-9]|[2-9]\d)/")
    day = _let(numbers, lambda n: F.when(F.contains(value, F.lit("-")), _calendar_day(n[0], n[1], n[2]))
               .when(F.contains(value, F.lit("/")) & ~day_first, _calendar_day(n[2], n[0], n[1]))
               .otherwise(_calendar_day(n[2], n[1], n[0])))

    def moved(d: Column) -> Column:
        century = F.floor(F.year(d) / 100).cast("int")
        first = F.make_date(century * 100, F.lit(1), F.lit(1))
        leap = century % 4 == 0
        a, b = (F.when(leap, F.lit(x)).otherwise(F.lit(y)) for x, y in zip(LEAP_CENTURY, COMMON_CENTURY))
        offset = F.datediff(d, first)
        pair = _permute_pair(_pair(F.floor(offset / b), offset % b), a, b, key,
                             F.concat(F.lit("date"), century.cast("string")))
        new = _let(pair, lambda p: F.date_add(first, (p["l"] * b + p["r"]).cast("int")))
        return F.when(F.year(d).between(1700, 2099), new)

    def same_side(old: Column) -> Column:
        """Permute on until the day is after the 12th like the old one, or like it isn't: a permutation of each."""
        return F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), moved(old), lambda x, _: F.when(
            (F.day(x) <= 12) != (F.day(old) <= 12), _let(x, moved)).otherwise(x))

    written = (F.when(F.contains(value, F.lit("-")), F.lit("yyyy-MM-dd")).when(day_first, F.lit("dd/MM/yyyy"))
               .when(F.contains(value, F.lit("/")), F.lit("MM/dd/yyyy")).otherwise(F.lit("dd.MM.yyyy")))
    return _let(_let(day, same_side), lambda d: F.call_function("date_format", d, written))


def _calendar_day(year: Column, month: Column, day: Column) -> Column:
    """The date, or NULL where the calendar has none."""
    known = month.between(1, 12) & (year >= 1) & (day >= 1)
    first = F.make_date(year, F.when(known, month).otherwise(1), F.lit(1))
    return F.when(known & (day <= F.dayofmonth(F.last_day(first))), F.date_add(first, day - 1))


def _security(value: Column, key: str) -> Column:
    valid = ~value.rlike(r"^(000|666|9)|-00-|-0000$")
    return F.when(valid, _fill(value, _permute_digits(_digits(value), key, "security")))


def _shift(half: Column, other: Column, tweak: Column, key: str, letters: int) -> Column:
    """Shift each letter and digit of a half within its own kind, by the other half's noise."""
    seed = F.concat_ws("|", F.lit(key), tweak, other)
    noise = F.array_join(F.array(*(F.sha2(F.concat(seed, F.lit(f"|{i}")), 256) for i in range(2))), "")

    def moved(noise: Column, c: Column, i: Column) -> Column:
        by = F.conv(F.substring(noise, (i * 3) % 124 + 1, F.lit(3)), 16, 10).cast("int")
        code = F.ascii(c)
        within = lambda first, size: F.char(first + (code - first + by) % size)
        return (F.when(c.between("0", "9"), within(48, 10)).when(c.between("a", chr(96 + letters)), within(97, letters))
                .when(c.between("A", chr(64 + letters)), within(65, letters)).otherwise(c))

    return _let(noise, lambda n: F.array_join(F.transform(F.split(half, ""), lambda c, i: moved(n, c, i)), ""))


def _letters(value: Column, tweak: Column, key: str, letters: int) -> Column:
    """Feistel permutation of strings of one length; a character keeps its kind."""
    half = F.floor(F.length(value) / 2).cast("int")
    pair = F.struct(F.substring(value, F.lit(1), half).alias("l"),
                    F.substring(value, half + 1, F.length(value)).alias("r"))

    def turn(p: Column, step: Column) -> Column:
        even = step % 2 == 0
        label = F.concat(tweak, step.cast("string"))
        this, other = (F.when(even, p[x]).otherwise(p[y]) for x, y in (("l", "r"), ("r", "l")))
        return _let(_shift(this, other, label, key, letters), lambda new: F.struct(
            F.when(even, new).otherwise(p["l"]).alias("l"), F.when(even, p["r"]).otherwise(new).alias("r")))

    return _let(F.aggregate(F.array(*map(F.lit, range(4))), pair, turn), lambda p: F.concat(p["l"], p["r"]))


def _email(value: Column, key: str) -> Column:
    domain = F.substring_index(value, "@", -1)
    return F.concat(_letters(F.substring_index(value, "@", 1), domain, key, 26), F.lit("@"), domain)


KINDS = (("email", EMAIL, _email), ("secret", r"[0-9a-fA-F]{32,64}",
                                    lambda v, key: _letters(v, F.lit("secret"), key, 6)),
         ("address", r"(?:\d{1,3}\.){3}\d{1,3}", _address),
         ("date", r"\d{4}-\d{2}-\d{2}|\d{1,2}([/.])\d{1,2}\1\d{4}", _date),
         ("security", r"\d{3}-\d{2}-\d{4}", _security), ("phone", r"[+(].*|\d{3}-\d{3}-\d{4}", _phone),
         ("card", r"\d[\d -]*", _card))


def pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one found value, or the value itself where its validation fails."""
    return F.coalesce(reduce(
        lambda rest, kind: F.when(value.rlike(f"^(?:{kind[1]})$"), kind[2](value, key)).otherwise(rest),
        reversed(KINDS), F.lit(None).cast("string")), value)


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text",
                          count_col: str | None = None) -> DataFrame:
    """``docs`` with the personal data in its text replaced; other columns unchanged.

    ``count_col`` adds the number of replaced values (0 for a NULL text) under
    that name. Keep ``key`` secret and use one key for all documents that are
    to stay linked.
    """
    text = docs[text_col].cast("string")
    candidate = text.rlike(SIGNS)
    names = docs.columns
    row = F.struct(*(docs[c].alias(f"_{i}") for i, c in enumerate(names))).alias("row")
    found = (docs.select(row, F.when(candidate, F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).alias("found"))
             .select("row", "found", F.transform("found", lambda v: pseudonym(v, key)).alias("replaced")))
    text = F.col(f"row._{names.index(text_col)}").cast("string")
    # Zipped, not looked up: the optimizer may write out "replaced" here, which then runs once and not for each part.
    joined = F.when(F.size("found") > 0, F.array_join(F.zip_with(
        F.split(text, ANY), "replaced", lambda part, new: F.concat(part, F.coalesce(new, F.lit("")))), "")
    ).otherwise(text)
    out = [(joined if c == text_col else F.col(f"row._{i}")).alias(c) for i, c in enumerate(names)]
    if count_col:
        changed = F.size(F.filter(F.arrays_zip("found", "replaced"), lambda p: p["found"] != p["replaced"]))
        out.append(F.greatest(F.coalesce(changed, F.lit(0)), F.lit(0)).alias(count_col))
    return found.select(*out)
