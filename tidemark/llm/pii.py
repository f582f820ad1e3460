"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Email addresses, IP addresses, payment cards and phone numbers with a country code are kept
whenever their own check passes.  Account numbers (IBAN), social security numbers and phone
numbers without a country code look like many other numbers, so they also need a checksum or
a word such as "tel" or "ssn" shortly before them.
"""

from __future__ import annotations

import bisect
import itertools
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds that need no more than their own check, in the order in which spans of one start are listed.
CERTAIN = ("email", "ip", "card", "phone")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("score", pa.float64())]))
CONTEXT = 40  # characters before a span in which a word counts
ACCEPTED = 0.5

_DIGIT = re.compile("[0-9]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_WORD = re.compile(r"[^\W\d_]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def digits_of(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def passes_luhn(number: str) -> bool:
    """The check digit of payment cards: every second digit from the right counts double."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """The check digits of account numbers: moved to the end and read as a number, 1 is left over by 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _is_card(text: str) -> bool:
    number = digits_of(text)
    return 12 <= len(number) <= 19 and passes_luhn(number)


def _is_ip(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_social_security(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found by their domains: no text before an "@" is read twice."""
    free = 0
    for domain in _DOMAIN.finditer(text):
        at = domain.start()
        start = free + len(text[free:at].rstrip(_LOCAL))
        free = at + 1
        if start < at:
            free = domain.end()
            yield start, free


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, also with blanks between groups; words in capitals may follow them."""
    for found in _ACCOUNT.finditer(text):
        ends = [m.start() for m in re.finditer(" ", found[0])] + [len(found[0])]
        for end in reversed(ends):
            number = found[0][:end].replace(" ", "")
            if 15 <= len(number) <= 34 and passes_mod_97(number):
                yield found.start(), found.start() + end
                break


class Rule(NamedTuple):
    """How one kind is proposed, checked and scored; ``words`` before a span add ``boost``."""

    kind: str
    find: re.Pattern | Callable[[str], Iterator[tuple[int, int]]]
    check: Callable[[str], bool]
    score: float
    boost: float
    words: frozenset[str]


_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_PHONE_WORDS = frozenset("phone telephone tel call mobile cell fax telefon teléfono téléphone".split())
RULES = (
    Rule("email", _emails, lambda text: True, 0.8, 0.2, frozenset("email mail contact write".split())),
    # Possessive repeats and the look behind keep long runs of digits from being read more than once.
    Rule("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip, 0.6, 0.3,
         frozenset("ip address host server".split())),
    Rule("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card, 0.7, 0.3,
         frozenset("card credit visa mastercard payment".split())),
    Rule("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), lambda text: 9 <= len(digits_of(text)) <= 15, 0.7, 0.3,
         _PHONE_WORDS),
    Rule("account", _accounts, lambda text: True, 0.8, 0.2, frozenset("iban account bank konto cuenta compte".split())),
    Rule("social_security", re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), _is_social_security,
         0.3, 0.5, frozenset("ssn social security".split())),
    Rule("local_phone", re.compile(r"(?<![A-Za-z0-9+(./-])\(?[0-9](?:[ ()./-]{0,2}[0-9])++"),
         lambda text: 7 <= len(digits_of(text)) <= 15, 0.2, 0.4, _PHONE_WORDS),
)
_ORDER = {rule.kind: i for i, rule in enumerate(RULES)}


def _proposed(text: str, rule: Rule) -> Iterator[Span]:
    places = rule.find(text) if callable(rule.find) else (m.span() for m in rule.find.finditer(text))
    for start, end in places:
        if rule.check(text[start:end]):
            near = _WORD.findall(text[max(0, start - CONTEXT):start].lower())
            score = rule.score + (0 if rule.words.isdisjoint(near) else rule.boost)
            yield Span(rule.kind, start, end, round(score, 3))


def personal_data(text: str) -> list[Span]:
    """All accepted spans of a text in code points (end exclusive), by start, then kind.

    Certain kinds may overlap each other; the other kinds are left out where they overlap them.
    """
    if "@" not in text and not _DIGIT.search(text):
        return []
    certain = sorted((s for rule in RULES if rule.kind in CERTAIN for s in _proposed(text, rule)),
                     key=lambda s: (s.start, _ORDER[s.kind]))
    starts = [s.start for s in certain]
    reach = list(itertools.accumulate((s.end for s in certain), max))

    def covered(span: Span) -> bool:
        before = bisect.bisect_left(starts, span.end)
        return before > 0 and reach[before - 1] > span.start

    others = [s for rule in RULES if rule.kind not in CERTAIN for s in _proposed(text, rule)
              if s.score >= ACCEPTED and not covered(s)]
    return sorted(certain + others, key=lambda s: (s.start, _ORDER[s.kind]))


def find_personal_data(docs: DataFrame, *keep: str, text: str = "text", to: str = "spans") -> DataFrame:
    """The columns ``keep`` of every row and ``to``: kind, start, end and score of its personal data.

    Whole texts are read.  Null and empty texts have no spans, repeated rows stay, and
    columns not in ``keep`` (which may not hold ``to``) are not read.
    """
    schema = T.StructType([*docs.select(*keep).schema.fields, T.StructField(to, SPANS)])

    def found(batches):
        for batch in batches:
            spans = [[s._asdict() for s in personal_data(t.as_py() or "")] for t in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(spans, _ARROW_SPANS)],
                                             names=[*keep, to])

    return docs.select(*keep, F.col(text).alias("_read")).mapInArrow(found, schema)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each stretch of personal data in ``text`` by its kind in brackets, such as ``[email]``.

    Overlapping spans become one, named for the first.  Null texts stay null and all other columns pass.
    """

    def masked(value: str | None) -> str | None:
        spans = personal_data(value or "")
        if not spans:
            return value
        out, at = [], 0
        for span in spans:
            if span.start >= at:
                out += [value[at:span.start], f"[{span.kind}]"]
            at = max(at, span.end)
        return "".join([*out, value[at:]])

    def replaced(batches):
        for batch in batches:
            i = batch.schema.get_field_index(text)
            yield batch.set_column(i, text, pa.array([masked(t.as_py()) for t in batch.column(i)], pa.string()))

    return docs.mapInArrow(replaced, docs.schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each certain kind, a digest of those spans and a list of all."""
    certain = F.filter("spans", lambda s: s["kind"].isin(*CERTAIN))
    found = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(found, kind))).cast("long").alias(f"n_{kind}") for kind in CERTAIN]
    return find_personal_data(docs, "doc_id").select(
        "doc_id", *counts, F.sha2(_listed(certain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
