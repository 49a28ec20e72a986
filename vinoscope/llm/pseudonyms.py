"""Replace personal data by pseudonyms of the same format.

Card numbers, phone numbers, network addresses and dates are validated and then permuted
within their format by a keyed Feistel network: a card number stays a valid card
number, a date stays a date, and two different values never get the same pseudonym. Equal
values get equal pseudonyms, so records of one person stay linked across documents, and
who has the key can undo it. E-mail addresses have no fixed format to permute within; they
get a keyed name at a reserved domain. Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
DATE = r"(?:(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]\d[/.][01]\d[/.](?:19|20)\d\d)(?!\d)"
#: Phone numbers without a country: three, three and four digits, or a 0 before nine or ten more, in groups or not.
NATIONAL = (r"(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}(?![ .-]?\d)"
            r"|(?:\(0[1-9]\d{0,3}\)|0[1-9])(?:[ ./-]?\d){7,9}(?![ .-]?\d)")
#: Values that may follow a phone or card number after a space, and are no part of it.
NEXT = rf"{DATE}|{ADDRESS}|[A-Za-z0-9._%+-]{{1,64}}@"
#: Kinds and their patterns, tried in this order at each place. A domain has at most 127 labels.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,125}\.[A-Za-z]{2,}",
    "address": rf"(?<![\d.]){ADDRESS}",
    "date": r"(?<![\d-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\d-])|(?<![\d/.])[0-3]\d([/.])[01]\d\1(?:19|20)\d\d(?!\d)",
    "phone": (rf"\+[1-9](?:[ .()-]{{0,2}}\d){{6}}(?:(?![ -](?:{NEXT}|{NATIONAL}|\d{{4}}(?:[ -]\d{{4}}){{3}}(?![ -]\d{{4}}(?![\d-]))))[ .()-]{{0,2}}\d){{1,8}}(?!\d)"
              rf"|(?<![\w.,/+-])(?:{NATIONAL})"),
    "card": rf"(?<![\d-])\d(?:(?![ -](?:{NEXT}|{NATIONAL}))[ -]?\d){{12,}}+",
}
ANY = "|".join(f"(?:{p})" for p in KINDS.values())
#: Every match holds one of these, and most texts hold none.
SIGN = "[@0-9]"
#: Dates that are permuted among each other: the days from 1900 to 2099, as two factors.
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)


def _keyed(key: str, *parts: Column) -> Column:
    """A number from a keyed hash, below 2 ** 52."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts], F.lit(key)), 256), 1, 13), 16, 10).cast("long")


def feistel(value: Column, low: Column, high: Column, key: str, kind: str) -> Column:
    """Permute ``value`` within 0 .. low * high - 1: its two digits in base ``low`` change in turn by a keyed hash of the other."""
    start = F.struct(F.floor(value / low).cast("long").alias("a"), F.pmod(value, low).alias("b"))

    def turn(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        a = F.when(even, F.pmod(s["a"] + _keyed(key, F.lit(kind), i, s["b"]), high)).otherwise(s["a"])
        b = F.when(even, s["b"]).otherwise(F.pmod(s["b"] + _keyed(key, F.lit(kind), i, s["a"]), low))
        return F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["a"] * low + s["b"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _in_format(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in order."""
    places = F.sequence(F.lit(1), F.length(text))
    return F.array_join(F.transform(places, lambda i: F.when(
        F.substring(text, i, F.lit(1)).between("0", "9"),
        F.substring(digits, F.length(_digits(F.substring(text, F.lit(1), i))), F.lit(1))).otherwise(F.substring(text, i, F.lit(1)))), "")


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A digit string of the same length, up to 18 digits."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    ten = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    return F.lpad(feistel(digits.cast("long"), ten(half), ten(size - half), key, kind).cast("string"), size, "0")


def luhn_digit(payload: Column) -> Column:
    """The check digit that makes a card number of ``payload`` valid."""
    size = F.length(payload)
    total = F.aggregate(F.sequence(F.lit(1), size), F.lit(0), lambda t, i: t + F.when(
        (size - i) % 2 == 0, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.substring(payload, i, F.lit(1)).cast("int") + 1))
        .otherwise(F.substring(payload, i, F.lit(1)).cast("int")))
    return F.pmod(-total, F.lit(10)).cast("string")


def _is_card(text: Column) -> Column:
    """Whether the digits of a text have a card number's length and check digit."""
    digits = _digits(text)
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    return F.when(F.length(digits).between(13, 19), luhn_digit(payload) == F.substring(digits, F.length(digits), F.lit(1))).otherwise(False)


def _cards_within(run: Column) -> Column:
    """Cut a run of digit groups into card numbers and what stands around them, such as an expiry date or a security code.

    A card number starts with a group of four digits or more. The longest valid one at each place is found first, for each place
    alone; then the leftmost are taken that do not overlap.
    """
    piece = "struct<kind:string,original:string>"

    def cut(parts: Column) -> Column:
        joined = lambda i, n: F.array_join(F.slice(parts, i, n), "")

        def longest(i: Column) -> Column:
            # Nineteen digits and the signs between them, at most.
            lengths = F.when(F.length(F.get(parts, i - 1)) >= 4, F.sequence(F.least(F.lit(37), F.size(parts) - i + 1), F.lit(1), F.lit(-1)))
            valid = F.filter(lengths, lambda n: F.regexp_like(F.get(parts, i + n - 2), F.lit(r"\d")) & _is_card(joined(i, n)))
            return F.struct(i.alias("start"), F.coalesce(F.get(valid, F.lit(0)), F.lit(0)).alias("size"))

        cards = F.filter(F.transform(F.sequence(F.lit(1), F.size(parts)), longest), lambda c: c["size"] > 0)
        none = F.array().cast("array<struct<start:int,size:int>>")
        taken = F.aggregate(cards, F.struct(F.lit(1).alias("next"), none.alias("taken")), lambda s, c: F.when(c["start"] < s["next"], s).otherwise(
            F.struct((c["start"] + c["size"]).alias("next"), F.concat(s["taken"], F.array(c)).alias("taken"))), lambda s: s["taken"])

        def pieces(chosen: Column) -> Column:
            end = lambda k: F.coalesce(F.get(chosen, k)["start"] + F.get(chosen, k)["size"], F.lit(1))
            text = lambda kind, start, n: F.struct(kind.alias("kind"), joined(start, n).alias("original")).cast(piece)
            around = F.flatten(F.transform(chosen, lambda c, k: F.array(
                text(F.lit(None).cast("string"), end(k - 1), c["start"] - end(k - 1)), text(F.lit("card"), c["start"], c["size"]))))
            last = end(F.size(chosen) - 1)
            return F.concat(around, F.array(text(F.lit(None).cast("string"), last, F.size(parts) - last + 1)))

        return F.transform(F.array(taken), pieces)[0]

    # Bound to a name in this way, the groups are cut out once and not at each place.
    return F.transform(F.array(F.regexp_extract_all(run, F.lit(r"\d+|[ -]"), F.lit(0))), cut)[0]


def _date(text: Column) -> Column:
    """The date written, or NULL if there is no such day."""
    day_first = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))
    return F.when(F.substring(text, 5, 1) == "-", text).otherwise(day_first).try_cast("date")


def classify(text: Column) -> Column:
    """The kind of a match of ``ANY``, or NULL if it is no valid value."""
    return (F.when(F.contains(text, F.lit("@")), "email").when(F.startswith(text, F.lit("+")), "phone")
            .when(F.regexp_like(text, F.lit(r"^\d{1,3}(\.\d{1,3}){3}$")), "address")
            .when(F.length(_digits(text)) == 8, F.when(_date(text).isNotNull(), "date"))
            .when(F.regexp_like(text, F.lit(f"^(?:{NATIONAL})$")), "phone").when(_is_card(text), "card"))


def pseudonym(text: Column, kind: Column, key: str) -> Column:
    """The pseudonym of a value of a kind; without a kind, the text itself."""
    digits = _digits(text)
    payload = _permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    country = F.regexp_extract(text, r"^(?:\+\d{1,3}|\(?\d)", 0)  # or the first digit, which makes a national number one
    local = F.substring(text, F.length(country) + 1, F.length(text))
    octets = F.split(text, r"\.")
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda n, o: n * 256 + o.cast("long"))
    moved = feistel(number, F.lit(65536), F.lit(65536), key, "address")
    address = F.concat_ws(".", *[F.pmod(F.shiftright(moved, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)])
    first = F.lit(FIRST_DAY).cast("date")
    day = F.date_add(first, feistel(F.date_diff(_date(text), first).cast("long"), F.lit(DAYS[0]), F.lit(DAYS[1]), key, "date").cast("int"))
    year_first = F.substring(text, 5, 1) == "-"
    date = F.when(year_first, F.date_format(day, "yyyyMMdd")).otherwise(F.date_format(day, "ddMMyyyy"))
    name = F.concat(F.lit("u"), F.lpad(_keyed(key, F.lit("email"), F.lower(text)).cast("string"), 16, "0"), F.lit("@example.invalid"))
    return (F.when(kind == "email", name).when(kind == "phone", F.concat(country, _in_format(local, _permuted_digits(_digits(local), key, "phone"))))
            .when(kind == "address", address).when(kind == "date", _in_format(text, date))
            .when(kind == "card", _in_format(text, F.concat(payload, luhn_digit(payload)))).otherwise(text))


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace all personal data of each document.

    Returns one row per input row: ``<id_col>``, ``text`` with pseudonyms in place, ``found``, an array of
    ``kind, original, pseudonym`` in order of place. All else in the text stays as it is.

    NULL texts are empty. Values that fail validation (no such day, wrong check digit) are left alone and
    not reported. Rows that repeat an identifier are treated each for itself; other columns are
    ignored. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    matches = F.when(F.regexp_like(text, F.lit(SIGN)), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(
        F.array().cast("array<string>"))
    matched = docs.select(F.col(id_col).alias("id"), text.alias("text"), matches.alias("matches"))
    one = lambda m: F.array(F.struct(classify(m).alias("kind"), m.alias("original")))
    cut = F.transform("matches", lambda m: F.transform(one(m), lambda p: F.when(
        p["kind"].isNull() & F.regexp_like(m, F.lit(r"^\d[\d -]{12,}$")), _cards_within(m)).otherwise(F.array(p)))[0])
    replaced = matched.withColumn("cut", cut).withColumn("replaced", F.transform("cut", lambda ps: F.transform(ps, lambda p: F.struct(
        p["kind"].alias("kind"), p["original"].alias("original"), pseudonym(p["original"], p["kind"], key).alias("pseudonym")))))
    replaced = replaced.withColumn("found", F.flatten("replaced"))
    pieces = F.flatten(F.transform(F.arrays_zip(F.split("text", ANY, -1).alias("gap"), F.col("replaced")), lambda p: F.concat(
        F.array(p["gap"]), F.coalesce(F.transform(p["replaced"], lambda r: r["pseudonym"]), F.array().cast("array<string>")))))
    whole = F.when(F.size("matches") > 0, F.array_join(pieces, "")).otherwise(F.col("text"))
    return replaced.select(F.col("id").alias(id_col), whole.alias("text"), F.filter("found", lambda f: f["kind"].isNotNull()).alias("found"))
