"""Replace personal numbers, dates and mail names by pseudonyms of the same format.

Each value is split into components, such as digits, letters or the parts of an address. A
Feistel network permutes them: in each round, a keyed hash of one half is added to the other
half, each component modulo its own range. Equal values thus get equal pseudonyms in all
documents, different values different ones, and only the key's holder can link them back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.tables import read_table

FEISTEL_ROUNDS = 8
KEY_SETTING = "spark.flowlens.pseudonym.key"

MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
#: With country code; with area code in brackets; in groups of 3, 3 and 4 digits; with a leading 0 and separators.
PHONE = (r"(?<![\w+])(?<!\d[.-])(?:\+\d(?:[ ./-]?\(?\d\)?){6,14}"
         r"|(?:\d{1,3}[ .-]?)?\(\d{2,5}\)[ .-]?\d(?:[ .-]?\d){4,8}"
         r"|(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}"
         r"|0\d{1,4}[ /-]\d(?:[ -]?\d){4,8}|0\d(?:\.\d{2}){4})(?![.-]?\d)")
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)"
ISO_DATE = r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-])"
#: Day, month and year, or month, day and year where only that is a date.
DAY_DATE = r"(?<![\w-])(?<!\d[./])\d{1,2}(?:\.\d{1,2}\.|/\d{1,2}/|-\d{1,2}-)\d{4}(?![\w-]|[./]\d)"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
ANY = "|".join([MAIL, ISO_DATE, DAY_DATE, PHONE, ADDRESS, SOCIAL, CARD])

#: Numbers with one digit more keep their first, so that they link with and without the country code 1.
NATIONAL_DIGITS = 10

#: Dates are permuted within 400 years, which always have 189 x 773 days.
FIRST_DAY, LAST_DAY, DAY_RANGES = "1800-01-01", "2199-12-31", (189, 773)
#: Of these, 9 x 9833 are after the 12th of a month.
LATE_DAY_RANGES = (9, 9833)


def feistel(values: Column, ranges: Column, key: Column) -> Column:
    """Permute ``values`` (array of int, each from 0 to below its entry in ``ranges``)."""
    half = F.floor(F.size(values) / 2).cast("int")
    sides = lambda x: (F.slice(x, F.lit(1), half), F.slice(x, half + 1, F.size(x)))
    (a, a_ranges), (b, b_ranges) = zip(sides(values), sides(ranges), strict=True)

    def turn(state: Column, step: Column) -> Column:
        noise = lambda k: F.conv(F.substring(
            F.sha2(F.concat_ws("|", key, step.cast("string"), F.floor(k / 30).cast("string"), F.array_join(state["b"].cast("array<string>"), ",")), 512),
            k % 30 * 4 + 1, F.lit(4)), 16, 10).cast("int")
        added = F.transform(state["a"], lambda x, k: F.pmod(x + noise(k), F.get(state["a_ranges"], k)))
        return F.struct(state["b"].alias("a"), state["b_ranges"].alias("a_ranges"), added.alias("b"), state["a_ranges"].alias("b_ranges"))

    start = F.struct(a.alias("a"), a_ranges.alias("a_ranges"), b.alias("b"), b_ranges.alias("b_ranges"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def _characters(value: Column, fixed: Column, key: Column) -> Column:
    """Permute digits among digits and letters among letters of their case, except where ``fixed`` matches the rest."""
    signs = F.split(value, "")
    first = lambda c: F.when(c.between("0", "9"), 48).when(c.between("A", "Z"), 65).when(c.between("a", "z"), 97)
    free = lambda c, k: first(c).isNotNull() & (k < fixed)
    values = F.transform(signs, lambda c, k: F.when(free(c, k), F.ascii(c) - first(c)).otherwise(0))
    ranges = F.transform(signs, lambda c, k: F.when(free(c, k), F.when(first(c) == 48, 10).otherwise(26)).otherwise(1))
    return F.array_join(F.zip_with(signs, F.transform(feistel(values, ranges, key), lambda x, k: F.struct(x.alias("x"), k.alias("k"))),
                                   lambda c, new: F.when(free(c, new["k"]), F.char(first(c) + new["x"])).otherwise(c)), "")


def _permuted_digits(digits: Column, key: Column) -> Column:
    values = F.transform(F.split(digits, ""), lambda c: F.ascii(c) - 48)
    return F.array_join(feistel(values, F.transform(values, lambda _: F.lit(10)), key).cast("array<string>"), "")


def _written_like(value: Column, digits: Column) -> Column:
    """``value`` with ``digits`` in place of its own."""
    return F.array_join(F.zip_with(F.split(value, r"\d", -1), F.split(digits, ""), lambda sign, digit: F.concat(sign, F.coalesce(digit, F.lit("")))), "")


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Sum of digits from the right, each second one doubled, the first of these at place ``doubled``."""
    total = lambda a, x: a + x
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, k: F.when(k % 2 == doubled, c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0)).otherwise(c.cast("int")))
    return F.aggregate(each, F.lit(0), total)


def _moved(number: Column, ranges: tuple[int, int], key: Column) -> Column:
    """Permute the numbers from 0 to below the product of ``ranges``."""
    a, b = ranges
    new = feistel(F.array(F.floor(number / b).cast("int"), F.pmod(number, F.lit(b)).cast("int")), F.array(F.lit(a), F.lit(b)), key)
    return F.aggregate(new, F.lit(0), lambda high, low: high * b + low)


def _day(date: Column, key: Column) -> Column:
    """Permute all days from FIRST_DAY to LAST_DAY."""
    first = F.lit(FIRST_DAY).cast("date")
    return F.date_add(first, _moved(F.datediff(date, first), DAY_RANGES, key))


def _late_day(date: Column, key: Column) -> Column:
    """Permute the days after the 12th of a month, which month-first dates need to stay recognisable."""
    first = F.lit(FIRST_DAY).cast("date")
    months = (F.year(date) - int(FIRST_DAY[:4])) * 12 + F.month(date) - 1
    before = lambda month: F.datediff(F.add_months(first, month), first) - month * 12
    new = F.array(_moved(F.datediff(date, first) - (months + 1) * 12, LATE_DAY_RANGES, key))
    days_a_month = LATE_DAY_RANGES[0] * LATE_DAY_RANGES[1] / 4800

    def place(n: Column) -> Column:
        near = F.floor(n / days_a_month).cast("int")
        month = F.array_max(F.filter(F.sequence(F.greatest(near - 2, F.lit(0)), near + 2), lambda m: before(m) <= n))
        return F.date_add(first, n + (month + 1) * 12)

    return F.element_at(F.transform(new, place), 1)


def _day_date(value: Column, key: Column) -> Column:
    """The pseudonym of a DAY_DATE with its order, separators and leading zeros; NULL if there is no such day."""
    part = lambda k: F.element_at(F.split(value, "[./-]"), k)
    date = lambda day, month: F.try_to_date(F.concat_ws("-", part(3), F.lpad(part(month), 2, "0"), F.lpad(part(day), 2, "0")), "yyyy-MM-dd")
    sign = F.regexp_extract(value, "[./-]", 0)
    filled = F.regexp_like(value, F.lit(r"^\d\d.\d\d."))
    known = lambda found: found.between(FIRST_DAY, LAST_DAY)
    written = lambda new, full, short: F.replace(
        F.call_function("date_format", new, F.when(filled, full).otherwise(short)), F.lit("-"), sign)
    return (F.when(known(date(1, 2)), written(_day(date(1, 2), key), "dd-MM-yyyy", "d-M-yyyy"))
            .when(known(date(2, 1)), written(_late_day(date(2, 1), key), "MM-dd-yyyy", "M-d-yyyy")))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value; a value that isn't valid in its format stays.

    Only a number's digits count, so it has one pseudonym whatever stands between them.
    """
    keyed = lambda kind: F.lit(f"{key}|{kind}")
    whole = lambda pattern: F.regexp_like(value, F.lit(f"^(?:{pattern})$"))
    digits = F.regexp_replace(value, r"\D", "")
    body = _permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), keyed("card"))
    # The checksum needs the new digits three times; a one-element array computes them once.
    card = F.transform(F.array(body), lambda new: F.concat(new, F.pmod(-_luhn_sum(new, 0), F.lit(10)).cast("string")))[0]
    fixed = F.when(F.length(digits) == NATIONAL_DIGITS + 1, 1).otherwise(0)
    number = F.concat(F.substring(digits, F.lit(1), fixed), _permuted_digits(F.substring(digits, fixed + 1, F.length(digits)), keyed("number")))
    octets = F.split(value, r"\.").cast("array<int>")
    address = F.array_join(feistel(octets, F.array(*[F.lit(256)] * 4), keyed("address")).cast("array<string>"), ".")
    day = F.try_to_date(value, "yyyy-MM-dd")
    return (F.when(F.contains(value, F.lit("@")), _characters(value, F.instr(value, "@") - 1, keyed("mail")))
            .when(whole(ISO_DATE), F.when(day.between(FIRST_DAY, LAST_DAY), _day(day, keyed("date")).cast("string")).otherwise(value))
            .when(whole(DAY_DATE), F.coalesce(_day_date(value, keyed("date")), value))
            .when(whole(ADDRESS), F.when(F.forall(octets, lambda x: x < 256), address).otherwise(value))
            .when(whole(SOCIAL) | whole(PHONE), _written_like(value, number))
            .when(_luhn_sum(digits, 1) % 10 == 0, _written_like(value, card)).otherwise(value))


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """The documents with pseudonyms in ``text`` and, in ``n_replaced``, how many values have one.

    Cards must pass their checksum and get a new valid one; dates and network addresses must
    exist. Mail addresses keep their domain. All else, NULL and empty texts too, stays as it is.
    An own column ``n_replaced`` is replaced.
    """
    old, new = (f"{name}_{'_'.join(docs.columns)}" for name in ("old", "new"))  # no column has such a name
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    values = docs.withColumn(old, F.when(F.regexp_like("text", F.lit(r"[\d@]")), found))
    values = values.withColumn(new, F.transform(old, lambda v: pseudonym(v, key)))
    joined = F.zip_with(F.split("text", ANY, -1), new, lambda rest, name: F.concat(rest, F.coalesce(name, F.lit(""))))
    changed = F.aggregate(F.zip_with(old, new, lambda a, b: (a != b).cast("int")), F.lit(0), lambda a, x: a + x)
    return values.withColumns({
        "text": F.when(F.size(old) > 0, F.array_join(joined, "")).otherwise(F.col("text")),
        "n_replaced": F.coalesce(changed, F.lit(0)),
    }).drop(old, new)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms, under the key in the setting KEY_SETTING.

    Without the setting, the key is drawn at random, and pseudonyms link within this result only.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonymised(read_table(spark, data_dir, "documents"), key)
