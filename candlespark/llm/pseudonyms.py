"""Keyed pseudonyms for personal data that keep the format of what they replace.

Card numbers, telephone numbers, IP addresses and dates are numbered within
their format (the valid cards of a length, the days of a calendar cycle and so
on), permuted by a keyed Feistel network over exactly that range, and written
back in the same format. A valid value thus gives another valid value, equal
values stay equal across all documents, different ones stay different, and the
holder of the key can reverse it. Addresses of people and machine credentials,
which have no such numbering, are replaced by keyed digests of the same look.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from candlespark.llm.words import let

ROUNDS = 10

#: Between two groups of a card's digits. What has the look of another value doesn't go on with the card.
GAP = r"[ -](?!\d{13}|\d{4}(?:[ -]\d{4}){3}(?!\d)|\d{4}[ -]\d{6}[ -]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4}(?!\w)|\d{1,3}\.\d)"
#: What is searched, by kind. The first that fits at a place counts.
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.){1,127}[A-Za-z]{2,}+(?![\w-])",
    "aws_key": r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",
    "secret": r"(?<!\w)(?i:password|passwd|pwd|secret|token|api_key)\s{0,3}[=:]\s{0,3}[\"']?[0-9A-Za-z+/_-]{8,}+(?:\.[0-9A-Za-z+/_-]++)*+[\"']?",
    "date": r"(?<![\w-])(?:1[789]|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\w-])",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\w|\.\d)",
    "phone": r"(?<![\w+])(?:\+1[ .-]?)?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    "card": rf"(?<![\w-])[3-6](?:\d{{12,18}}|\d{{3}}(?:[ -]\d{{4}}){{3}}(?:{GAP}\d{{1,3}})?|(?:\d|{GAP}\d){{12,18}})(?![\w-])",
}
ANY = "|".join(PATTERNS.values())
#: 400 Gregorian years from this day on, 189 * 773 days.
FIRST_DAY = "1700-01-01"


def feistel(number: Column, a_size: int | Column, b_size: int | Column, key: str, kind: str, reverse: bool = False) -> Column:
    """A keyed permutation of the numbers under ``a_size * b_size``.

    Each round changes one half by a digest of the other, modulo its own size,
    so the result stays within the range without repeated attempts.
    """
    a_size, b_size = (F.lit(x).cast("long") if isinstance(x, int) else x for x in (a_size, b_size))
    order = list(range(ROUNDS))[:: -1 if reverse else 1]

    def mixed(state: Column, turn: Column) -> Column:
        def moved(half: Column, other: Column, size: Column) -> Column:
            text = F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), size.cast("string"), other.cast("string"))
            by = F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long") % size
            return F.pmod(half - by if reverse else half + by, size)

        even = turn % 2 == 0
        return F.struct(
            F.when(even, moved(state["a"], state["b"], a_size)).otherwise(state["a"]).alias("a"),
            F.when(even, state["b"]).otherwise(moved(state["b"], state["a"], b_size)).alias("b"),
        )

    start = F.struct(F.call_function("div", number, b_size).alias("a"), (number % b_size).alias("b"))
    return F.aggregate(F.array(*map(F.lit, order)), start, mixed, lambda s: s["a"] * b_size + s["b"])


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a string of digits whose last one counts singly."""
    return F.aggregate(
        F.transform(
            F.split(F.reverse(digits), ""),
            lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
        ),
        F.lit(0),
        lambda total, x: total + x,
    )


def with_digits_of(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced, one after another, by ``digits``."""
    return F.aggregate(
        F.split(pattern, ""),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda s, ch: F.when(
            ch.between("0", "9"),
            F.struct(F.concat(s["text"], F.substr(digits, s["next"], F.lit(1))).alias("text"), (s["next"] + 1).alias("next")),
        ).otherwise(F.struct(F.concat(s["text"], ch).alias("text"), s["next"].alias("next"))),
        lambda s: s["text"],
    )


def pseudonym(value: Column, key: str, reverse: bool = False) -> Column:
    """What stands in for one found value; the value itself if it isn't a valid one of its kind.

    ``reverse`` restores cards, telephone numbers, IP addresses and dates.
    """
    hex_of = lambda kind, text, n: F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), text), 256), 1, n)
    part = lambda text, start, size: F.substring(text, start, size).cast("long")

    def card(digits: Column) -> Column:
        # The issuer's digit stays, the check digit follows from the others.
        body = F.substr(digits, F.lit(2), F.length(digits) - 2)
        left = F.floor(F.length(body) / 2).cast("int")
        a, b = (F.rpad(F.lit("1"), n + 1, "0").cast("long") for n in (left, F.length(body) - left))
        moved = F.lpad(feistel(body.cast("long"), a, b, key, "card", reverse).cast("string"), F.length(body), "0")
        return let(
            F.concat(F.substring(digits, 1, 1), moved),
            lambda d: F.concat(d, ((10 - luhn_sum(F.concat(d, F.lit("0"))) % 10) % 10).cast("string")),
        )

    def first_card(text: Column) -> Column:
        # Other numbers can follow a card: its shortest valid run of whole groups counts.
        runs = F.array(*(F.regexp_extract(text, rf"^((?:[ -]?\d){{{n}}})(?!\d)", 1) for n in range(13, 20)))
        return F.get(F.filter(runs, lambda x: (x != "") & (luhn_sum(F.regexp_replace(x, r"\D", "")) % 10 == 0)), F.lit(0))

    def new_card(text: Column) -> Column:
        # Moved on while a shorter run is valid by chance, so that the same digits are found again.
        once = lambda x: with_digits_of(x, card(F.regexp_replace(x, r"\D", "")))
        return F.aggregate(F.sequence(F.lit(1), F.lit(20)), once(text), lambda x, _: F.when(F.length(first_card(x)) < F.length(x), once(x)).otherwise(x))

    def phone(digits: Column) -> Column:
        # Area codes and exchanges from 200 on have 800 values each; others stay among the 200 below.
        area, exchange = part(digits, 1, 3), part(digits, 4, 3)
        least = lambda x: F.when(x < 200, 0).otherwise(200)
        size = lambda x: F.when(x < 200, 200).otherwise(800).cast("long")
        number = ((area - least(area)) * size(exchange) + exchange - least(exchange)) * 10_000 + part(digits, 7, 4)
        moved = feistel(number, size(area) * 100, size(exchange) * 100, key, "phone", reverse)
        return let(
            moved,
            lambda n: F.concat(
                F.lpad((F.floor(n / (size(exchange) * 10_000)) + least(area)).cast("string"), 3, "0"),
                F.lpad((F.floor(n / 10_000) % size(exchange) + least(exchange)).cast("string"), 3, "0"),
                F.lpad((n % 10_000).cast("string"), 4, "0"),
            ),
        )

    def ip(parts: Column) -> Column:
        number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, x: n * 256 + x.cast("long"))
        return let(
            feistel(number, 65_536, 65_536, key, "ip", reverse),
            lambda n: F.concat_ws(".", *((F.shiftright(n, s) % 256).cast("string") for s in (24, 16, 8, 0))),
        )

    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date")).cast("long")
    digits = F.regexp_replace(value, r"\D", "")
    local = F.right(digits, F.lit(10))
    of_secret = lambda i: F.regexp_extract(value, r"""^(\w+\s*[=:]\s*["']?)([^"']*)(.*)$""", i)
    secret = of_secret(2)
    return (
        F.when(value.contains("@"), F.concat(F.lit("user."), hex_of("email", F.lower(value), 12), F.lit("@example.invalid")))
        .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), F.upper(hex_of("aws_key", value, 16))))
        .when(value.rlike(r"^[A-Za-z]"), F.concat(of_secret(1), F.rpad(hex_of("secret", secret, 64), F.length(secret), "0"), of_secret(3)))
        .when(value.rlike(r"^\d{4}-\d\d-\d\d$"), F.when(day.isNull(), value).otherwise(
            F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), feistel(day, 189, 773, key, "date", reverse).cast("int")), "yyyy-MM-dd")))
        .when(value.rlike(r"^\d+(\.\d+){3}$"), ip(F.split(value, r"\.")))
        .when(F.length(digits) >= 13, let(first_card(value), lambda x: F.when(x.isNull(), value).otherwise(
            F.concat(new_card(x), F.substr(value, F.length(x) + 1)))))
        .when(F.length(digits) <= 11, with_digits_of(value, F.concat(F.left(digits, F.length(digits) - 10), phone(local))))
        .otherwise(value)
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text", reverse: bool = False) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced and ``n_replaced``, the number of places changed.

    NULL stays NULL and counts 0, as does a text without personal data. Numbers
    that fail their format's check (the Luhn sum of a card, the calendar for a
    date) are left alone. Every other column is kept; one that is named
    ``n_replaced`` already is replaced. Repeated rows are treated alike.
    """
    found = F.when(F.col(text).rlike(r"[@=:]|\d\D?\d|AKIA"), F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(1)))
    found = F.coalesce(found, F.array().cast("array<string>"))
    docs = docs.withColumn("n_replaced", found)
    new = F.transform("n_replaced", lambda x: pseudonym(x, key, reverse))
    between = F.split(text, ANY, -1)
    joined = let(new, lambda names: F.array_join(F.zip_with(between, names, lambda t, n: F.concat(t, F.coalesce(n, F.lit("")))), ""))
    changed = F.size(F.filter(F.zip_with("n_replaced", new, lambda a, b: a != b), lambda x: x))
    return docs.withColumns(
        {text: F.when(F.size("n_replaced") > 0, joined).otherwise(F.col(text)), "n_replaced": F.when(F.size("n_replaced") > 0, changed).otherwise(0)}
    )
