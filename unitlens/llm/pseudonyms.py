"""Keyed pseudonyms for personal data, in the format of the original.

Numbers and dates that pass their checks are permuted within their own format by a
Feistel network whose halves are numbers modulo any size: card numbers stay valid card
numbers and dates stay dates.  One key maps a value to the same pseudonym in
every text, and no two values of a format to the same one, so records stay linked.  Mail
addresses have no fixed format to permute; they get a keyed name at a reserved domain.

Everything is Spark SQL.  Matches that fail their check (a sixteen-digit number with a
wrong check digit, an address part over 255) stay as they are, like the rest of the text.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

KEY_SETTING = "spark.unitlens.pseudonymKey"
ROUNDS = 4
FIRST_DAY, YEARS_SPLIT, DAYS_SPLIT = "1900-01-01", 256, 286  # 73,216 days, to 2100

DATE_FORMATS = {
    r"\d{4}-\d{2}-\d{2}": "yyyy-MM-dd",
    r"\d{2}/\d{2}/\d{4}": "MM/dd/yyyy",
    r"\d{2}\.\d{2}\.\d{4}": "dd.MM.yyyy",
}
# Kind -> pattern.  The first kind that matches at a place takes it.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "phone": r"(?:\+\d{1,3} ?)?\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d.+-])(?:\+1[ .-]?)?[2-9]\d{2}[.-]\d{3}[.-]\d{4}(?!\d)",
    "address": r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)",
    "date": r"(?<![\d./-])(?:" + "|".join(DATE_FORMATS) + r")(?![/-]?\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4})(?!\d)",
}


def session_key(spark: SparkSession) -> str:
    """The secret in the session's ``spark.unitlens.pseudonymKey``; without one a new random key, whose pseudonyms link within one run only."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def _quoted(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _permuted(kind: str, key: str, left: str, right: str, left_size: str, right_size: str) -> str:
    """SQL for a struct (l, r): the pair's place after the keyed permutation of left_size x right_size pairs."""
    def f(turn: str, half: str) -> str:
        return f"cast(conv(left(sha2(concat_ws(':', {_quoted(key)}, '{kind}', {turn}, {half}), 256), 12), 16, 10) as bigint)"
    return (f"aggregate(sequence(1, {ROUNDS}), struct(cast({left} as bigint) as l, cast({right} as bigint) as r), (s, i) -> "
            f"transform(array((s.l + {f('2 * i', 's.r')}) % {left_size}), "
            f"l -> struct(l as l, (s.r + {f('2 * i + 1', 'l')}) % {right_size} as r))[0])")


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _luhn(digits: str) -> str:
    return (f"aggregate(sequence(1, length({digits})), 0, (t, i) -> t + transform(array(cast(substring({digits}, -i, 1) as int)"
            f" * if(i % 2 = 0, 2, 1)), d -> if(d > 9, d - 9, d))[0]) % 10")


def _email(key: str) -> str:
    return f"concat('user-', left(sha2(concat_ws(':', {_quoted(key)}, 'email', lower(m)), 256), 16), '@example.invalid')"


def _phone(key: str) -> str:
    """The last ten digits, as ten digits; a country code and the spacing stay.

    Area codes start with 2 to 9; numbers with such a code are permuted among themselves, and so are the others.
    """
    new = _permuted("phone", key, "cast(left(d, 5) as bigint) - b", "right(d, 5)", "if(b = 0, 20000, 80000)", "100000")
    body = _let("b", "if(d < '2', 0, 20000)", _let("p", new, "concat(lpad(p.l + b, 5, '0'), lpad(p.r, 5, '0'))"))
    new = _let("d", "right(regexp_replace(m, '[^0-9]', ''), 10)", body)
    return _let("n", new, r"concat(regexp_extract(m, '^(.*?)[0-9]{3}[^0-9]*[0-9]{3}[^0-9]*[0-9]{4}$', 1), left(n, 3), "
                          r"regexp_extract(m, '([^0-9]*)[0-9]{3}[^0-9]*[0-9]{4}$', 1), substring(n, 4, 3), "
                          r"regexp_extract(m, '([^0-9]*)[0-9]{4}$', 1), right(n, 4))")


def _address(key: str) -> str:
    places = _let("p", _permuted("address", key, "o[0] * 256 + o[1]", "o[2] * 256 + o[3]", "65536", "65536"),
                  "concat_ws('.', p.l div 256, p.l % 256, p.r div 256, p.r % 256)")
    return _let("o", r"transform(split(m, '[.]'), x -> cast(x as bigint))", f"if(array_max(o) < 256, {places}, m)")


def _date(key: str) -> str:
    cases = []
    for pattern, fmt in DATE_FORMATS.items():
        day = f"datediff(cast(try_to_timestamp(m, '{fmt}') as date), date'{FIRST_DAY}')"
        new = _let("p", _permuted("date", key, f"n div {DAYS_SPLIT}", f"n % {DAYS_SPLIT}", str(YEARS_SPLIT), str(DAYS_SPLIT)),
                   f"date_format(date_add(date'{FIRST_DAY}', cast(p.l * {DAYS_SPLIT} + p.r as int)), '{fmt}')")
        cases.append(f"when m rlike {_quoted('^' + pattern + '$')} then "
                     + _let("n", day, f"if(n between 0 and {YEARS_SPLIT * DAYS_SPLIT - 1}, {new}, m)"))
    return f"case {' '.join(cases)} end"


def _social(key: str) -> str:
    """Areas 001 to 899 without 666, groups 01 to 99, serials 0001 to 9999."""
    new = _let("p", _permuted("social", key, "a - 1 - if(a > 666, 1, 0)",
                              "(cast(substring(m, 5, 2) as bigint) - 1) * 9999 + cast(right(m, 4) as bigint) - 1", "898", "989901"),
               "concat_ws('-', lpad(p.l + 1 + if(p.l >= 665, 1, 0), 3, '0'), lpad(p.r div 9999 + 1, 2, '0'), lpad(p.r % 9999 + 1, 4, '0'))")
    return _let("a", "cast(left(m, 3) as bigint)",
                f"if(a between 1 and 899 and a <> 666 and substring(m, 5, 2) <> '00' and right(m, 4) <> '0000', {new}, m)")


def _card(key: str) -> str:
    """All digits between the first, which names the kind of issuer, and the check digit."""
    new = _let("p", _permuted("card", key, "substring(d, 2, 5)", "substring(d, 7, length(d) - 7)", "100000",
                              "cast(rpad('1', length(d) - 6, '0') as bigint)"),
               "concat(left(d, 1), lpad(p.l, 5, '0'), lpad(p.r, length(d) - 7, '0'))")
    checked = _let("n", new, f"concat(n, (10 - {_let('z', 'concat(n, 0)', _luhn('z'))}) % 10)")
    spaced = r"if(length(m) = length(d), n, regexp_replace(n, '([0-9]{4})(?=[0-9])', concat('$1', substring(m, 5, 1))))"
    return _let("d", "regexp_replace(m, '[^0-9]', '')", f"if({_luhn('d')} = 0, {_let('n', checked, spaced)}, m)")


PSEUDONYMS = {"email": _email, "phone": _phone, "address": _address, "date": _date, "social": _social, "card": _card}


def _replacements(key: str) -> Column:
    """The pseudonym of every match in ``_found``."""
    cases = " ".join(f"when m rlike {_quoted('^(?:' + PATTERNS[kind] + ')$')} then {replace(key)}"
                     for kind, replace in PSEUDONYMS.items())
    return F.expr(f"transform(_found, m -> case {cases} else m end)")


def pseudonymise_texts(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with pseudonyms in the column ``text``; ``count`` names a column for the number of replaced values.

    Rows are never dropped.  A null text stays null and has 0 values.  ``key`` is the
    secret; it is part of the query plan, so keep plans and event logs as safe as the key.
    """
    pattern = "|".join(PATTERNS.values())
    found = F.when(F.col(text).rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    new = docs.withColumn("_found", found).withColumn("_new", F.when(F.size("_found") > 0, _replacements(key)))
    between = F.split(F.col(text), pattern, -1)
    joined = F.array_join(F.flatten(F.zip_with(between, "_new", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    if count:
        changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
        new = new.withColumn(count, F.when(F.col("_new").isNull(), 0).otherwise(changed))
    return new.withColumn(text, F.when(F.col("_new").isNull(), F.col(text)).otherwise(joined)).drop("_found", "_new")
