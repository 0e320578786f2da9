"""Finding and masking personal data by anchors.

One pass of an Aho-Corasick automaton finds at-signs, plus signs, digits, URL
schemes and words that announce an identifier.  At each anchor a small parser
widens to the left and right and checks what it finds.  Finds of one kind never
overlap, and those of different kinds may.

==========  =====================================================================
email       local part, at-sign and a domain of two labels or more
ip          four numbers of at most 255, joined by dots
card        12 to 19 digits, single blanks or hyphens between, with a right Luhn sum
phone       a plus sign and 9 to 15 digits
url         a web or mail address with its scheme, up to the next blank or quote
account     an account, tax, passport or insurance number after a word that names it
==========  =====================================================================
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "url", "account")
SPANS = "array<struct<kind:string,start:int,end:int>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
DIGITS = re.compile(r"[0-9]++")
ADDRESS = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL = re.compile(r"[^\s\"'<>]*[^\s\"'<>.,;:!?)\]]")
ACCOUNT = re.compile(r"[ \t]*(?:(?:no|nr|number|id)\b\.?)?[ \t]*[:#=]?[ \t]*([A-Za-z]{0,2}[0-9][A-Za-z0-9]*(?:[ -][A-Za-z0-9]*[0-9][A-Za-z0-9]*)*)", re.I)

SCHEMES = ("http://", "https://", "ftp://", "mailto:")
CUES = ("account", "iban", "ssn", "social security", "passport", "tax id", "insurance number",
        "kontonummer", "steuernummer", "reisepass", "cuenta", "pasaporte", "compte", "passeport")


def luhn(digits: str) -> bool:
    """Whether the digits' check sum is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


@lru_cache(1)
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for d in "0123456789":
        found.add_word(d, ("digit", 1))
    found.add_word("@", ("email", 1))
    found.add_word("+", ("phone", 1))
    for kind, words in (("url", SCHEMES), ("account", CUES)):
        for word in words:
            for form in {word, word.upper(), word.capitalize(), word.title()}:
                found.add_word(form, (kind, len(word)))
    found.make_automaton()
    return found


def find(text: str) -> list[tuple[int, int, str]]:
    """Start, end (exclusive, in code points) and kind of all personal data, by start and then kind."""
    found = []
    done = dict.fromkeys(KINDS, 0)
    for last, (kind, size) in anchors().iter(text):
        at = last + 1 - size
        if kind == "digit":
            if at >= done["card"]:
                done["card"] = at + 1
                if match := CARD.match(text, at):
                    done["card"] = match.end()
                    digits = match[0].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and luhn(digits):
                        found.append((at, match.end(), "card"))
            if at >= done["ip"]:
                if match := ADDRESS.match(text, at):
                    done["ip"] = match.end()
                    if all(len(x := part.lstrip("0")) <= 3 and int(x or 0) <= 255 for part in match[0].split(".")):
                        found.append((at, match.end(), "ip"))
                else:
                    done["ip"] = DIGITS.match(text, at).end()
        elif at < done[kind]:
            continue
        elif kind == "email":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (match := DOMAIN.match(text, at + 1)):
                done["email"] = match.end()
                found.append((start, match.end(), "email"))
        elif kind == "phone":
            if match := PHONE.match(text, at):
                done["phone"] = match.end()
                if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                    found.append((at, match.end(), "phone"))
        elif kind == "url":
            if match := URL.match(text, last + 1):
                done["url"] = match.end()
                found.append((at, match.end(), "url"))
        elif match := ACCOUNT.match(text, last + 1):
            done["account"] = match.end()
            if 6 <= len(re.sub("[ -]", "", match[1])) <= 34 and sum(map(str.isdigit, match[1])) >= 5:
                found.append((match.start(1), match.end(), "account"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def find_pii(text: Column) -> Column:
    """Spans of personal data in each text, ordered; null and empty texts have none."""
    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        found = [find(t or "") for t in texts.to_pylist()]
        offsets = np.zeros(len(found) + 1, np.int32)
        np.cumsum([len(x) for x in found], out=offsets[1:])
        flat = [x for one in found for x in one]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
            [pa.array([x[2] for x in flat], pa.string()), pa.array([x[0] for x in flat], pa.int32()),
             pa.array([x[1] for x in flat], pa.int32())], ["kind", "start", "end"]))

    return spans(text)


def mask(text: str) -> str:
    """The text with each stretch of personal data replaced by its kind in brackets."""
    parts, end = [], 0
    for start, stop, kind in find(text):
        if start >= end:
            parts += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def mask_pii(text: Column) -> Column:
    """Each text with personal data masked; null stays null."""
    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([t if t is None else mask(t) for t in texts.to_pylist()], pa.string())

    return masked(text)


def join_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
