"""Format-preserving pseudonymisation of PII in text, using only DataFrame functions.

Each value is detected by regex, validated, and replaced using a keyed permutation of all valid values of the same
format. Equal values therefore get the same pseudonym in every document and distinct values never collide, with no
lookup table or shuffle.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import cache
from string import ascii_lowercase, digits
from unicodedata import ucd_3_2_0

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    dayofmonth,
    element_at,
    floor,
    forall,
    format_string,
    get,
    greatest,
    left,
    lit,
    lower,
    lpad,
    nvl2,
    octet_length,
    overlay,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_to_date,
    upper,
    when,
    zip_with,
)

from shelfcast.llm.feistel import permute
from shelfcast.llm.frames import let, unique_column_names

# Dates are permuted within a range of 270 x 271 days, ending in May 2100.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (270, 271)
# Formats are tried in this order so that zero padding is preserved and ambiguous dates are parsed month first.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "MM/dd/yyyy",
    "M/d/yyyy",
    "dd/MM/yyyy",
    "d/M/yyyy",
    "dd.MM.yyyy",
    "d.M.yyyy",
    "MMMM d, yyyy",
    "MMM d, yyyy",
    "d MMMM yyyy",
    "d MMM yyyy",
)
# Three in five dates fall after the 12th of the month, so a cycle walk this long misses them with probability 10^-25.
MAX_CYCLE_WALK_STEPS = 64
# Each character of an email local part is replaced within its own alphabet: one of these, or else that of its script.
EMAIL_LOCAL_PART_ALPHABETS = (
    digits,
    ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)

# Default length of a phone number after its country code, and the country codes with shorter numbers, keyed by length.
NATIONAL_DIGITS = 10
SHORT_NATIONAL_NUMBERS = {
    8: "45 47 65 216 356 357 370 371 852 965 974",
    9: "27 31 32 33 34 36 40 41 46 48 51 56 61 66 84 212 254 351 353 380 420 421 966 971 972",
}
# Country codes in the IBAN registry, keyed by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

_MONTH_PATTERN = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
# A match must not be part of a longer word or number, but a date may be followed by a time.
_BEFORE = r"(?<![\p{L}\p{N}_])(?<!\d[.-])"
_AFTER = r"(?:(?=T\d\d:)|(?![\p{L}\p{N}_]|[.-]\d))"


@dataclass(frozen=True)
class _Cipher:
    key: Column
    inverse: bool

    def __call__(self, indices: Column, radices: Column) -> Column:
        return permute(indices, radices, self.key, self.inverse)

    def tweaked(self, tweak: Column) -> "_Cipher":
        return _Cipher(concat_ws("|", self.key, tweak), self.inverse)

    def decimal(self, number: Column) -> Column:
        """Map a string of decimal digits to another of the same length."""
        return array_join(
            self(_to_digit_array(number), array_repeat(lit(10), F.length(number))), ""
        )


def pseudonymise(
    docs: DataFrame, secret: str, kinds: Collection[str] | None = None
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add ``pii_kinds``, the kind of each replaced value in order.

    ``kinds`` selects a subset of the keys of `PII_KINDS`. Values that fail validation, such as a number with a wrong
    check digit or 30 February, are left unchanged. A null text stays null and gets an empty ``pii_kinds``. Rows are
    processed independently, and texts are scanned in full regardless of length.

    A key derived from ``secret`` appears in the query plan, so treat event logs as being as sensitive as the secret.
    """
    return _transform_pii(docs, secret, kinds, inverse=False)


def depseudonymise(
    docs: DataFrame, secret: str, kinds: Collection[str] | None = None
) -> DataFrame:
    """Restore the values replaced by `pseudonymise`.

    A date may be restored in an earlier format from `DATE_FORMATS` if its pseudonym also matches that format. A grouped
    card number preceded by another four-digit group is not restored if that group happens to form a valid card number
    with the pseudonym.
    """
    return _transform_pii(docs, secret, kinds, inverse=True)


def _permute_email(value: Column, cipher: _Cipher) -> Column:
    """Permute the local part case-insensitively, preserving the domain, punctuation and letter case."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    pattern = r"[\p{L}\p{N}]"

    def classify_char(char: Column) -> Column:
        def attach_alphabet(letter: Column) -> Column:
            alphabet_arrays = (
                lit(list(alphabets))
                for alphabets in (EMAIL_LOCAL_PART_ALPHABETS, _build_script_alphabets())
            )
            candidates = [
                get(F.filter(alphabets, lambda alphabet: alphabet.contains(letter)), 0)
                for alphabets in alphabet_arrays
            ]
            return struct(
                char.alias("char"),
                letter.alias("letter"),
                coalesce(*candidates, letter).alias("alphabet"),
            )

        is_uppercase = (F.length(lower(char)) == 1) & (upper(char) == char)
        return let(when(is_uppercase, lower(char)).otherwise(char), attach_alphabet)

    def decode_char(char_info: Column, index: Column) -> Column:
        new_char = substring(char_info["alphabet"], index.cast("int") + 1, 1)
        return when(char_info["char"] == char_info["letter"], new_char).otherwise(
            upper(new_char)
        )

    def permute_chars(chars: Column) -> Column:
        indices = transform(
            chars,
            lambda char_info: position(char_info["letter"], char_info["alphabet"]) - 1,
        )
        radices = transform(chars, lambda char_info: F.length(char_info["alphabet"]))
        return zip_with(
            chars, cipher.tweaked(lower(domain))(indices, radices), decode_char
        )

    permuted_chars = let(
        transform(_extract_matches(local_part, pattern), classify_char), permute_chars
    )
    return concat_ws("@", _replace_matches(local_part, pattern, permuted_chars), domain)


@cache
def _build_script_alphabets() -> list[str]:
    """Group the remaining letters and digits into alphabets by script and Unicode category.

    The Unicode version is pinned to keep pseudonyms stable.
    """
    groups = defaultdict(list)
    predefined_chars = "".join(EMAIL_LOCAL_PART_ALPHABETS)
    for char in map(chr, range(0x10000)):
        category = ucd_3_2_0.category(char)
        uppercase = char.upper()
        if (
            category in ("Ll", "Lo", "Nd")
            and char.isalnum()
            and char == char.lower()
            and char not in predefined_chars
        ):
            has_uppercase = (
                len(uppercase) == 1
                and ucd_3_2_0.category(uppercase) == "Lu"
                and uppercase.lower() == char
            )
            groups[ucd_3_2_0.name(char).split()[0], category, has_uppercase].append(
                char
            )
    return list(map("".join, groups.values()))


def _permute_iban(value: Column, cipher: _Cipher) -> Column:
    """Permute the account digits and recompute the check digits, preserving the country code and letters."""

    def mod97(text: Column) -> Column:
        numeric_text = array_join(
            transform(_extract_matches(text, r"\w"), lambda char: conv(char, 36, 10)),
            "",
        )
        return aggregate(
            _to_digit_array(numeric_text),
            lit(0),
            lambda acc, digit: (acc * 10 + digit) % 97,
        )

    def build_iban(account: Column) -> Column:
        check_digits = 98 - mod97(concat(account, country, lit("00")))
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)

    country = substring(value, 1, 2)
    account = substr(value, lit(5))
    check_digits = substring(value, 3, 2)
    is_valid = check_digits.between("02", "98") & (
        mod97(concat(account, country, check_digits)) == 1
    )
    return when(
        is_valid,
        let(
            _replace_digits(account, cipher.decimal(_extract_digits(account))),
            build_iban,
        ),
    )


def _permute_card_groups(value: Column, cipher: _Cipher) -> Column:
    """Permute a single card number, or the card numbers within a run of four-digit groups.

    Any four consecutive groups may form a card number. Where valid candidates overlap, the leftmost takes precedence.
    """
    group_width = len("0000 ")
    window_width = len("0000 0000 0000 0000")

    def slice_bytes(start: Column, length: Column) -> Column:
        return substring(value.cast("binary"), start + 1, length).cast("string")

    def try_replace_at(acc: Column, start: Column) -> Column:
        consumed = octet_length(acc)
        permuted = when(
            start >= consumed,
            let(
                slice_bytes(start, lit(window_width)),
                lambda number: _permute_card_number(number, cipher),
            ),
        )
        return let(
            permuted,
            lambda card: nvl2(
                card, concat(acc, slice_bytes(consumed, start - consumed), card), acc
            ),
        )

    def overlay_prefix(acc: Column) -> Column:
        return when(acc != "", overlay(value, acc, 1))

    window_starts = sequence(
        lit(0), greatest(octet_length(value) - window_width, lit(0)), lit(group_width)
    )
    return aggregate(window_starts, lit(""), try_replace_at, overlay_prefix)


def _permute_card_number(value: Column, cipher: _Cipher) -> Column:
    """Permute a card number, preserving the first digit (the card network) and recomputing the Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        reversed_digits = _to_digit_array(reverse(payload))
        terms = transform(
            reversed_digits,
            lambda digit, index: when(index % 2 == 0, doubled[digit]).otherwise(digit),
        )
        check_digit = pmod(
            aggregate(terms, lit(0), lambda acc, term: acc - term), lit(10)
        )
        return concat(payload, check_digit.cast("string"))

    number = _extract_digits(value)
    payload = left(number, F.length(number) - 1)
    permuted = concat(substring(payload, 1, 1), cipher.decimal(substr(payload, lit(2))))
    return when(
        value.rlike("^[2-6]") & (append_check_digit(payload) == number),
        _replace_digits(value, let(permuted, append_check_digit)),
    )


def _permute_ssn(value: Column, cipher: _Cipher) -> Column:
    """Permute an SSN within the valid range: area 001 to 899 except 666, with a non-zero group and serial."""
    area, group, serial = (split(value, "-")[index].cast("int") for index in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    indices = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            permuted[0] + 1 + (permuted[0] >= 665).cast("int"),
            permuted[1] + 1,
            permuted[2] + 1,
        )

    return when(is_valid, let(cipher(indices, lit([898, 99, 9999])), format_ssn))


def _permute_ip_address(value: Column, cipher: _Cipher) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = split(value, r"\.")
    is_valid = forall(
        octets, lambda octet: (octet.cast("int") < 256) & ~octet.rlike("^0.")
    )
    lower_bounds = transform(
        octets, lambda octet: element_at(lit([0, 10, 100]), F.length(octet))
    )
    radices = transform(
        octets, lambda octet: element_at(lit([10, 90, 156]), F.length(octet))
    )
    indices = cipher(
        zip_with(octets, lower_bounds, lambda octet, low: octet.cast("int") - low),
        radices,
    )
    return when(
        is_valid,
        array_join(
            zip_with(indices, lower_bounds, lambda index, low: index + low), "."
        ),
    )


def _permute_phone(value: Column, cipher: _Cipher) -> Column:
    """Permute up to the last ten digits. A delimited country code is preserved and does not affect the other digits."""
    number = _extract_digits(value)
    prefix_length = greatest(
        F.length(number) - NATIONAL_DIGITS,
        F.length(regexp_extract(value, r"^\+(\d{1,3})\D", 1)),
    )
    permuted = concat(
        left(number, prefix_length), cipher.decimal(substr(number, prefix_length + 1))
    )
    return when(F.length(number).between(8, 15), _replace_digits(value, permuted))


def _permute_date(value: Column, cipher: _Cipher) -> Column:
    """Permute a date. The same date maps to the same pseudonym in every format, with one exception.

    A date such as 18/11/1999 is parsed day first only because its day exceeds 12. Such dates are cycle-walked until the
    result also has a day above 12. Otherwise the pseudonym would be parsed month first and could collide with another.
    """
    high_radix, low_radix = DAY_RADICES

    def permute_day(day: Column) -> Column:
        day_offset = datediff(day, lit(FIRST_DAY))
        indices = cipher(
            array(floor(day_offset / low_radix), day_offset % low_radix),
            lit([high_radix, low_radix]),
        )
        return let(
            indices,
            lambda pair: date_add(
                lit(FIRST_DAY), (pair[0] * low_radix + pair[1]).cast("int")
            ),
        )

    def cycle_walk(day: Column, step: Column) -> Column:
        return when((step == 1) | (dayofmonth(day) <= 12), permute_day(day)).otherwise(
            day
        )

    def replace_date(parsed_dates: Column) -> Column:
        original_date = get(array_compact(parsed_dates), 0)
        day_offset = datediff(original_date, lit(FIRST_DAY))
        num_steps = when(
            value.rlike(r"^(1[3-9]|[23]\d)/"), MAX_CYCLE_WALK_STEPS
        ).otherwise(1)
        permuted = aggregate(sequence(lit(1), num_steps), original_date, cycle_walk)

        def format_date(day: Column) -> Column:
            indexed_formats = enumerate(DATE_FORMATS)
            return coalesce(
                *[
                    when(parsed_dates[index].isNotNull(), date_format(day, fmt))
                    for index, fmt in indexed_formats
                ]
            )

        return when(
            day_offset.between(0, high_radix * low_radix - 1),
            let(permuted, format_date),
        )

    return let(array(*[try_to_date(value, fmt) for fmt in DATE_FORMATS]), replace_date)


def _build_prefix_pattern(
    prefixes_by_length: dict[int, str], suffix_pattern: Callable[[int], str]
) -> str:
    """Build a regex matching any of the prefixes, each followed by the ``suffix_pattern`` for its length key."""
    return "|".join(
        f"(?:{prefixes.replace(' ', '|')}){suffix_pattern(length)}"
        for length, prefixes in prefixes_by_length.items()
    )


# When the expected length is known, the match ends there so that it does not consume a following number.
_REGISTERED_IBAN_PATTERN = _build_prefix_pattern(
    IBAN_LENGTHS, lambda length: rf"\d\d(?: ?[A-Z\d]){{{length - 4}}}"
)
_FULL_PHONE_PATTERN = _build_prefix_pattern(
    SHORT_NATIONAL_NUMBERS | {NATIONAL_DIGITS: r"\d{1,3}"},
    lambda length: rf"(?!\d)(?:(?:[ .-]| ?\(|\)[ .-]?)?\d){{{length}}}(?:[.-]?\d){{0,4}}",
)

# Maps each PII kind to its regex and a function that returns the pseudonym, or null if the value is invalid.
PII_KINDS: dict[str, tuple[str, Callable[[Column, _Cipher], Column]]] = {
    "email": (
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        _permute_email,
    ),
    "iban": (
        rf"(?=[A-Z]{{2}}\d)(?:{_REGISTERED_IBAN_PATTERN}"
        r"|[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?(?![A-Z]{4})[A-Z\d]{4}){1,6}(?: ?\d{1,3})?)",
        _permute_iban,
    ),
    "card": (
        r"[2-6]\d{12,18}|[2-6]\d{3}[ -]\d{6}[ -]\d{4,5}"
        r"|\d{4}(?:[ -]\d{4}){3}(?: \d{4}(?![\p{L}\p{N}_]|[./-]\d| \d{6} \d{4}))*+",
        _permute_card_groups,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _permute_ssn),
    "ip_address": (r"\d{1,3}(?:\.\d{1,3}){3}", _permute_ip_address),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}(?:[.-]|(?!(?: \d{4}){4}) )\d{4}"
        rf"|\+(?:\d{{8,15}}|{_FULL_PHONE_PATTERN}|\d{{1,3}}(?: ?\(\d{{1,4}}\))?(?:[ .-]\d{{1,10}}){{1,5}})",
        _permute_phone,
    ),
    "date": (
        rf"\d{{4}}[/-]\d\d[/-]\d\d|\d\d?[/.]\d\d?[/.]\d{{4}}|{_MONTH_PATTERN} \d\d?, \d{{4}}|\d\d? {_MONTH_PATTERN} \d{{4}}",
        _permute_date,
    ),
}


def _transform_pii(
    docs: DataFrame, secret: str, kinds: Collection[str] | None, inverse: bool
) -> DataFrame:
    kinds = set(PII_KINDS if kinds is None else kinds)
    if not secret or not kinds or kinds - set(PII_KINDS):
        raise ValueError(f"Give a secret, and kinds from among {', '.join(PII_KINDS)}.")
    selected_rules = {kind: rule for kind, rule in PII_KINDS.items() if kind in kinds}
    cipher = _Cipher(lit(hashlib.sha256(secret.encode()).hexdigest()), inverse)
    pii_pattern = f"{_BEFORE}(?:{'|'.join(pattern for pattern, _ in selected_rules.values())}){_AFTER}"

    def resolve_match(value: Column) -> Column:
        candidates = []
        for kind, (pattern, permute_fn) in selected_rules.items():
            replacement = permute_fn(value, cipher.tweaked(lit(kind)))
            candidate = struct(
                lit(kind).alias("kind"), value.alias("old"), replacement.alias("new")
            )
            candidates.append(when(value.rlike(f"^(?:{pattern})$"), candidate))
        return coalesce(*candidates)

    (matches_col,) = unique_column_names(docs, "values")
    text, matches = col("text"), col(matches_col)
    # Every pattern requires a digit or an at sign, and prefiltering on those is much cheaper than the full regex.
    matched_df = docs.withColumn(
        matches_col,
        when(
            text.rlike("[0-9@]"),
            transform(_extract_matches(text, pii_pattern), resolve_match),
        ),
    )
    rewritten_text = _replace_matches(
        text,
        pii_pattern,
        transform(matches, lambda value: coalesce(value["new"], value["old"])),
    )
    replaced_matches = F.filter(matches, lambda value: value["new"].isNotNull())
    output_columns = {
        "text": when(size(matches) > 0, rewritten_text).otherwise(text),
        "pii_kinds": coalesce(replaced_matches["kind"], array()),
    }
    return matched_df.withColumns(output_columns).drop(matches_col)


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of the ``replacements`` array."""
    parts = zip_with(
        split(text, pattern),
        replacements,
        lambda unmatched, replacement: concat_ws("", unmatched, replacement),
    )
    return array_join(parts, "")


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, r"\D", "")


def _to_digit_array(text: Column) -> Column:
    return _extract_matches(text, r"\d").cast("array<int>")


def _replace_digits(template: Column, number: Column) -> Column:
    return _replace_matches(template, r"\d", _extract_matches(number, r"\d"))
