"""Personal data in texts, replaced by made-up values of the same type and format.

A common given name is replaced by another of the same gender, script and length. Other values are replaced symbol by symbol:
digits by digits, vowels by vowels, letters by letters of the same script and case. How far each symbol moves along its alphabet
depends on a key and on the symbols beside it, so the whole step can be undone by who
holds the key. Two values of one type therefore never share a replacement, no value keeps its own, and
one value has the same replacement in every text, without a table of values.
"""

from __future__ import annotations

import hashlib
import re
import secrets
import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.sources.tables import read_table

KINDS = ("email", "address", "card", "phone", "name")
#: Titles that announce a name; they stay, and with them the person's gender.
TITLES = "Mr Mrs Ms Miss Dr Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Г-н Г-жа Κος Κα".split()

#: Words before a name in greetings, requests and introductions, and closings before a signature.
GREETINGS = (
    "Dear|Hi|Hello|Hey|Contact|Attn:?|Ask for|[Mm]y name is|Hallo|Liebe|Lieber|[Ii]ch heiße|[Mm]ein Name ist|Bonjour|Cher|Chère|"
    "[Jj]e m'appelle|Hola|Querido|Querida|Estimado|Estimada|[Mm]e llamo|Уважаемый|Уважаемая|[Мм]еня зовут"
)
CLOSINGS = (
    "[Rr]egards|[Ss]incerely|[Yy]ours truly|[Yy]ours faithfully|[Bb]est wishes|Cheers|Grüßen?|Cordialement|Saludos|Atentamente|С уважением"
)
#: Given names that are seldom other words; a capitalised word after one is taken for a family name.
MALE_NAMES = (
    "James John Robert Michael William David Richard Joseph Thomas Charles Christopher Daniel Matthew Anthony Steven Paul Andrew Joshua "
    "Kenneth Kevin Brian George Edward Ronald Timothy Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott "
    "Brandon Benjamin Samuel Gregory Alexander Patrick Peter Henry Simon Martin Oliver Hans Klaus Jürgen Wolfgang Stefan Andreas "
    "Matthias Uwe Günter Jean Pierre Michel Philippe Jacques François Nicolas Julien José Juan Carlos Luis Javier Miguel Pedro Pablo "
    "Diego Fernando Ahmed Mohammed Muhammad Ali Omar Hassan Wei Rahul Sanjay Hiroshi "
    "Александр Сергей Дмитрий Алексей Андрей Иван Γιώργος Γιάννης"
).split()
FEMALE_NAMES = (
    "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Lisa Nancy Betty Margaret Sandra Ashley Kimberly Emily "
    "Donna Michelle Carol Amanda Dorothy Melissa Deborah Stephanie Rebecca Sharon Laura Cynthia Kathleen Amy Angela Shirley Anna Emma "
    "Nicole Helen Samantha Katherine Christine Rachel Carolyn Janet Catherine Maria Heather Diane Julie Joyce Victoria Kelly Alice Julia "
    "Sophie Charlotte Ursula Monika Petra Sabine Renate Heike Katrin Marie Nathalie Isabelle Sylvie Françoise Céline Camille Carmen Ana "
    "Lucía Marta Elena Fatima Aisha Priya Yuki Анна Мария Елена Ольга Наталья Татьяна Μαρία Ελένη"
).split()


def _alike(names: list[str]) -> list[list[str]]:
    """The names in groups of one script and length."""
    groups: dict[tuple[str, int], list[str]] = {}
    for name in names:
        groups.setdefault((unicodedata.name(name[0]).split()[0], len(name)), []).append(name)
    return list(groups.values())


#: A given name's like ones and its place among them; a name without any is replaced letter by letter.
_GIVEN = {name: (group, at) for names in (MALE_NAMES, FEMALE_NAMES) for group in _alike(names) for at, name in enumerate(group)}
_GIVEN_FORMS = {form for name in _GIVEN for form in (name, name.upper())}

_NUMBERS = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]{1,64}@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<address>(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w.]*\d))"
    r"|(?P<card>(?<!\w)\d(?:[ -]?\d){12,18}(?!\w))"
    r"|(?P<phone>(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?\d{1,5}(?:[ .-]?\d{1,5}){1,7}(?!\w)"
    r"|(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,5}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,4}(?!\w))"
)
#: A word of a name; longer ones are no names, and take no longer to pass over.
_WORD = r"[^\W\d_](?:[\w'’-]{0,40}\w)?(?!\w)"
_NAMES = re.compile(rf"(?<!\w)(?:{'|'.join(TITLES)})\.? ({_WORD}(?: {_WORD})?)")
_CAPITAL = r"(?=[^\W\d_a-zà-öø-ÿа-яёά-ώ])"
_FULL_NAME = rf"{_CAPITAL}{_WORD}(?: (?:[A-Z]\. )?{_CAPITAL}{_WORD}){{0,2}}"
_UNTITLED = [
    re.compile(rf"(?<!\w)(?:{GREETINGS}) ({_FULL_NAME})(?=[ \t]*(?:[,.!:;\n]|$))"),
    re.compile(rf"(?<!\w)(?:{CLOSINGS})[,.]?\s*\n\s*({_FULL_NAME})(?=[ \t]*(?:[,.\n]|$))"),
    re.compile(rf"(?<!\w)({_CAPITAL}{_WORD} (?:[A-Z]\. )?{_CAPITAL}{_WORD}),? ?[<(\[]?(?=[\w.+-]{{1,64}}@\w)"),
]
_CAPITALISED = re.compile(rf"(?<!\w)({_CAPITAL}{_WORD})(?= (?:[A-Z]\. )?({_CAPITAL}{_WORD})|)")
#: Words that follow greetings, closings and "Contact" without naming anyone. A phrase that holds one names nobody.
_NOBODY = set(
    "All Everyone Everybody Team Sir Madam Sirs Customer Customers Friend Friends Us There World Support Sales Valued Client Clients Member "
    "Members Colleague Colleagues Reader Readers Guest Guests Student Students Parents Neighbour Neighbours Information Info Form Forms "
    "Details Page Number Numbers Person Name Address Office Department Service Services Center Centre Desk Hours Email Phone Me You Him Her "
    "Them Lens Lenses Sport Sports Tracing Kunde Kunden Kollegen Freunde Formular Client Clients Cliente Clientes Amigos Collègues Monsieur Madame".split()
) | set(TITLES)
_SPARE = re.compile(r"[0-9@]")
#: Alphabets whose letters replace each other: digits, then vowels and other letters by script and case.
_ALPHABETS = [
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "àáâäèéêëìíîïòóôöùúûü", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
]
_PLACE = {letter: (alphabet, at) for alphabet in _ALPHABETS for at, letter in enumerate(alphabet)}


@lru_cache(4096)
def _place(letter: str) -> tuple[str, int] | None:
    """The alphabet that a letter moves along, and its place there; None for signs.

    Letters outside the alphabets above move among those of their kind that stand near them in Unicode.
    """
    if letter in _PLACE or not letter.isalnum():
        return _PLACE.get(letter)
    kind, script, first = unicodedata.category(letter), unicodedata.name(letter, "?").split()[0], ord(letter) & ~0xFF
    near = [chr(point) for point in range(first, first + 256) if chr(point) not in _PLACE]
    alphabet = "".join(c for c in near if unicodedata.category(c) == kind and unicodedata.name(c, "?").split()[0] == script)
    return alphabet, alphabet.index(letter)


def _pass(values: list[int], sizes: list[int], key: bytes, step: int, sign: int) -> None:
    """Move each value by what the key and the values passed before it say; the other ``sign`` undoes it."""
    state = hashlib.blake2b(repr((step, sizes)).encode(), key=key, digest_size=16)
    for place in range(len(values))[::step]:
        before, moved = values[place], (values[place] + sign * int.from_bytes(state.digest()[:8], "big")) % sizes[place]
        values[place] = moved
        state.update(bytes([moved if sign > 0 else before]))


def _moved(symbols: list[tuple[int, int]], key: bytes) -> list[int]:
    """Move ``(value, alphabet size)`` symbols to others; no two lists share a result, and none is its own.

    The symbols are mixed in two passes, one of them is moved by one place, and the passes are undone: that spreads the
    change over all symbols.
    """
    values, sizes = [value for value, _ in symbols], [size for _, size in symbols]
    changed = next((place for place, size in enumerate(sizes) if size > 1), None)
    if changed is not None:
        _pass(values, sizes, key, -1, 1)
        _pass(values, sizes, key, 1, 1)
        values[changed] = (values[changed] + 1) % sizes[changed]
        _pass(values, sizes, key, 1, -1)
        _pass(values, sizes, key, -1, -1)
    return values


def _letters(text: str, key: bytes) -> str:
    """Replace every letter and digit; other characters stay."""
    found = [_place(letter) for letter in text]
    mask = "".join(letter if place is None else place[0][0] for letter, place in zip(text, found))
    places = [place for place, alphabet in enumerate(found) if alphabet]
    values = _moved([(found[p][1], len(found[p][0])) for p in places], hashlib.blake2b(mask.encode(), key=key[:64], digest_size=16).digest())
    out = list(text)
    for place, value in zip(places, values):
        out[place] = found[place][0][value]
    return "".join(out)


def _name(value: str, key: bytes) -> str:
    """Another name: a given one by a like one, any other by its letters, all but the last, which often tells the gender."""
    group, at = _GIVEN.get(value, ((), 0))
    if len(group) > 1:
        chance = hashlib.blake2b(group[0].encode(), key=key, digest_size=8).digest()
        return group[(at + 1 + int.from_bytes(chance, "big") % (len(group) - 1)) % len(group)]
    made = value
    while True:
        made = _letters(made[:-1], key) + made[-1] if len(made) > 1 else _letters(made, key)
        if len(_GIVEN.get(made, ((), 0))[0]) < 2:  # given names replace each other only
            return made


def _check_digit(digits: list[int]) -> int:
    doubled = [d if n % 2 else sum(divmod(2 * d, 10)) for n, d in enumerate(reversed(digits))]
    return -sum(doubled) % 10


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement of a value of one of ``KINDS``.

    Mail addresses move to the reserved domain ``example``. Internet addresses keep four
    parts up to 255. A card number's check digit is right where it was. Phone numbers
    keep their country code and punctuation, given names their gender.
    """
    key = hashlib.blake2b(kind.encode(), key=key[:64], digest_size=16).digest()
    if kind == "email":
        return f"{_letters(value, key)}.example"
    if kind == "address":
        return ".".join(map(str, _moved([(int(part) % 256, 256) for part in value.split(".")], key)))
    if kind == "card":
        digits = [int(d) for d in value if d.isdecimal()]
        moved = _moved([(d, 10) for d in digits[:-1]], key)
        moved.append((_check_digit(moved) + digits[-1] - _check_digit(digits[:-1])) % 10)
        following = iter(moved)
        return "".join(str(next(following)) if letter.isdecimal() else letter for letter in value)
    if kind == "phone":
        code = re.match(r"\+\d{1,3}(?=[ .(-])|", value)[0]
        return code + _letters(value[len(code) :], key)
    return _name(value, key)


def replace_personal_data(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with replacements, and the kind of every value replaced, in no set order.

    Names are found after titles, greetings and closings, before a mail address, and by
    common given names. A name is replaced wherever its words stand in the text.
    """
    found: list[str] = []

    def replaced(match: re.Match) -> str:
        digits = sum(letter.isdecimal() for letter in match[0])
        if match.lastgroup == "phone" and not (7 if match[0][0] in "+(" else 9) <= digits <= 15:
            return match[0]
        found.append(match.lastgroup)
        return surrogate(match.lastgroup, match[0], key)

    names = {word for match in _NAMES.findall(text) for word in match.split(" ") if not word[0].islower()}
    for pattern in _UNTITLED:
        for match in pattern.findall(text):
            words = match.split(" ")
            if _NOBODY.isdisjoint(words):
                names.update(word for word in words if word[-1] != ".")
    for given, family in _CAPITALISED.findall(text):
        if given in _GIVEN_FORMS:
            names.update(word for word in (given, family) if word and word not in _NOBODY)
    if _SPARE.search(text):
        text = _NUMBERS.sub(replaced, text)
    if names:
        # A name in capitals is the same name, so it gets the same replacement, in capitals.
        capitals = {name.upper(): name for name in sorted(names) if not name.isupper()}
        originals = {name: capitals.get(name, name.capitalize()) for name in {*names, *capitals} if name.isupper() and len(name) > 1}

        def renamed(match: re.Match) -> str:
            found.append("name")
            original = originals.get(match[0])
            return surrogate("name", original, key).upper() if original else surrogate("name", match[0], key)

        forms = sorted({*names, *originals}, key=len, reverse=True)
        text = re.sub(rf"(?<![\w@.])(?:{'|'.join(map(re.escape, forms))})(?!\w)", renamed, text)
    return text, found


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """Replace the personal data of every text.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``text`` with replacements, and ``replaced``, the kinds of the
    values replaced. Null stays null; empty texts and texts without personal data stay as
    they are. Equal texts get equal results, wherever they are.
    """
    secret = key.encode()

    @F.pandas_udf("text string, replaced array<string>")
    def replace(texts: pd.Series) -> pd.DataFrame:
        rows = [(None, []) if text is None else replace_personal_data(text, secret) for text in texts]
        return pd.DataFrame(rows, columns=["text", "replaced"])

    return documents.select("doc_id", replace("text").alias("found")).select("doc_id", "found.text", "found.replaced")


#: The setting of the Spark session that holds the key.
KEY_SETTING = "spark.flightdeck.surrogates.key"


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every row of ``documents`` with its personal data replaced.

    Whoever has the key can undo the replacements, so it is never part of the code: it comes from ``key`` or from the session's
    ``KEY_SETTING``. Without either a random one serves this call only.
    """
    key = key or spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonymise(read_table(spark, tables_dir, "documents"), key)
