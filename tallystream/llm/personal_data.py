"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers, logins, accounts.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits, URL schemes and words that
announce an identifier. At each anchor a small parser reads outwards to the boundaries that the kind
allows and validates what it has read. The parsers read each stretch once, so long runs of digits or
letters cost no more than other text.
"""

from __future__ import annotations

import functools
import re

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from tallystream.llm.spans import Span, span_table
from tallystream.sources.tables import read_table

#: Kinds in the order in which spans are listed. The first four are counted.
KINDS = ("email", "ip", "card", "phone", "login", "account")
#: Characters of an IBAN by country.
IBAN_SIZES = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
#: Words before account and identity numbers.
CUES = ("iban", "account", "acct", "konto", "kontonummer", "compte", "cuenta", "ssn", "passport")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_GROUPED = re.compile(r"[0-9](?:[\x20-]?[0-9])*")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]*")
_LOGIN = re.compile(r"[^\s/?#@\"'<>]+@[A-Za-z0-9.-]+")
_NUMBER = re.compile(r"(?:\x20?(?:no|nr|number)\b)?[.:#=\x20]{1,3}((?:[\x20-]?[A-Z0-9]){5,36})")


@functools.cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for mark in ("@", "+", "://", *"0123456789"):
        found.add_word(mark, (mark if mark in "@+://" else "digit", len(mark)))
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            found.add_word(form, ("cue", len(form)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        value = int(d) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def is_account(number: str) -> bool:
    """An IBAN with the right check digits, or 6 to 17 digits."""
    plain = number.replace(" ", "").replace("-", "")
    if re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", plain):
        return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    return bool(re.fullmatch(r"[0-9]{6,17}", plain))


def account_size(run: str, cut: bool) -> int:
    """How much of ``run``, groups of capitals and digits, is an account number; 0 if it starts with none.

    An IBAN is as long as its country has it. Otherwise groups are dropped from the end until the rest is
    valid. ``cut`` says that the last group goes on as a longer word; it counts only if nothing else is valid.
    """
    marks = [m.end() for m in re.finditer("[A-Z0-9]", run)]
    ends = [m.end() for m in re.finditer("[A-Z0-9]+", run)][::-1]
    size = IBAN_SIZES.get(run.lstrip(" -")[:2], len(marks) + 1)
    tries = marks[size - 1:size] + (ends[1:] + ends[:1] if cut else ends)
    return next((end for end in tries if is_account(run[:end])), 0)


def find_personal_data(text: str) -> tuple[list[Span], list[Span]]:
    """The base spans (e-mail, IP, card, phone) and all spans, by kind as listed, then start."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    email_from = dotted_to = grouped_to = 0
    for last, (anchor, size) in _anchors().iter(text):
        start = last + 1 - size
        if anchor == "digit":
            if start >= dotted_to:
                parts = _DOTTED.match(text, start)
                dotted_to, at = parts.end(), start
                numbers = parts[0].split(".")
                for i in range(0, len(numbers) - 3, 4):
                    end = at + sum(map(len, numbers[i:i + 4])) + 3
                    if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in numbers[i:i + 4]):
                        found["ip"].append((at, end))
                    at = end + 1
            if start >= grouped_to:
                grouped_to = _GROUPED.match(text, start).end()
                digits = text[start:grouped_to].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    found["card"].append((start, grouped_to))
        elif anchor == "@":
            before = text[email_from:start]
            begin = email_from + len(before.rstrip(_LOCAL))
            domain = _DOMAIN.match(text, last + 1)
            if begin < start and domain:
                found["email"].append((begin, domain.end()))
            email_from = domain.end() if begin < start and domain else last + 1
        elif anchor == "+":
            if run := _PHONE.match(text, start):
                end = start + len(run[0].rstrip(" ().-"))
                if end - start >= 4 and 9 <= sum(c.isdigit() for c in text[start:end]) <= 15:
                    found["phone"].append((start, end))
        elif anchor == "://":
            if user := _LOGIN.match(text, last + 1):
                found["login"].append(user.span())
        elif number := _NUMBER.match(text, last + 1):
            if length := account_size(number[1], text[number.end():number.end() + 1].isalnum()):
                found["account"].append((number.start(1) + len(number[1]) - len(number[1].lstrip(" -")), number.start(1) + length))
    every = [(kind, *span) for kind in KINDS for span in found[kind]]
    return [s for s in every if s[0] in KINDS[:4]], every


def personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` of those
    spans and ``spans``, which also has logins in URLs and account numbers after a word that announces them.

    A null text counts as empty and has no spans. Repeated rows and null ids each get a row. Other columns
    of the input, whatever their names, are ignored; an empty table gives an empty result.
    """
    return span_table(documents, id_col, text_col, KINDS[:4], find_personal_data)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return personal_data(read_table(spark, folder, "documents"))
