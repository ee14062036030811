"""Find and redact personal data: e-mail addresses, IP addresses, card and phone numbers, secrets.

Strict patterns with checks (octets, the Luhn digit, digit counts) give the certain
spans.  Loose generators then propose further spans, which may overlap: numbers
that a strict pattern misses because they touch others, phone numbers without a
country code, keys and tokens.  Boosted trees judge each proposal by its format
and its surroundings, and a threshold per kind, set for high precision, selects.

The trees learn from made examples: valid and invalid values of each kind, written into
places of the corpus' own texts.  ``CONTEXTS`` documents bound that sample, of which the first
``CONTEXT_LENGTH`` characters serve as places; all texts are searched whole.  Every search takes time
in proportion to the text, also in runs of a million digits.

Defined results: null and empty texts have no spans.  Proposals that overlap a certain span are
dropped; selected ones of different kinds may overlap.  Positions count code points, the end exclusive.
Repeated rows have equal spans; other columns are ignored.
"""

from __future__ import annotations

import bisect
import random
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicurve.llm.boosting import Trees
from epicurve.llm.common import map_batches

KINDS = ["email", "ip", "card", "phone", "secret"]
CONTEXTS = 2_000
CONTEXT_LENGTH = 400
PRECISION = 0.98

NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A match can only begin where a run of digits begins, and it takes runs whole.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: High-recall generators; the first group is the proposed span.
LOOSE = {
    "email": re.compile(
        r"(?i)(?<![\w.%+-])([a-z0-9][\w.%+-]{0,63}(?: ?[(\[] ?at ?[)\]] ?| at )[a-z0-9-]{1,63}"
        r"(?:(?: ?[(\[] ?dot ?[)\]] ?| dot |\.)[a-z0-9-]{2,63}){1,4})(?![\w-])"
    ),
    "ip": re.compile(r"(?<![0-9.])([0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![0-9])"),
    "card": re.compile(r"(?<![0-9])([0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+])(\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4})(?![0-9])"),
    "secret": re.compile(r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{20,})(?![A-Za-z0-9+/_-])"),
}
HINTS = re.compile(r"(?i)\b(token|key|secret|password|passwd|pwd|auth|bearer|api|phone|tel|call|mobile|fax|card|visa|ip|host|server)\b")

Span = tuple[str, int, int]


def digits(text: str) -> str:
    return "".join([c for c in text if "0" <= c <= "9"])


def luhn(number: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    total = 0
    for i, c in enumerate(reversed(number)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def octets(text: str) -> bool:
    parts = [p.lstrip("0") or "0" for p in text.split(".")]
    return all(len(p) <= 3 and int(p) <= 255 for p in parts)


def certain_spans(text: str) -> list[Span]:
    """What the strict patterns find, kind by kind, leftmost first."""
    out: list[Span] = []
    at, end = text.find("@"), 0
    while at >= 0:
        begin = at
        while begin > end and text[begin - 1] in NAME:
            begin -= 1
        if begin < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            out.append(("email", begin, end))
        at = text.find("@", max(at + 1, end))
    out += [("ip", m.start(), m.end()) for m in IP.finditer(text) if octets(m.group())]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(number := digits(m.group())) <= 19 and luhn(number):
            out.append(("card", m.start(), m.end()))
    if "+" in text:
        out += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m.group())) <= 15]
    return out


def proposals(text: str) -> list[Span]:
    """Further spans that might be personal data."""
    return [(kind, m.start(1), m.end(1)) for kind, pattern in LOOSE.items() for m in pattern.finditer(text)]


def apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """The spans that overlap none of the others."""
    begins, reached = [], [0]
    for _, begin, end in sorted(others, key=lambda s: s[1]):
        begins.append(begin)
        reached.append(max(reached[-1], end))
    # Those that begin before a span ends must all have ended where it begins.
    return [s for s in spans if reached[bisect.bisect_left(begins, s[2])] <= s[1]]


def describe(text: str, span: Span) -> list[float]:
    """Format and context of a proposed span as figures."""
    kind, begin, end = span
    own, before, after = text[begin:end], text[max(0, begin - 24) : begin], text[end : end + 8]
    number = digits(own)
    changes = sum((a.isdigit() != b.isdigit()) for a, b in zip(own, own[1:], strict=False))
    hints = HINTS.findall(before)
    return [
        KINDS.index(kind),
        len(own),
        len(number) / len(own),
        len(set(own)) / len(own),
        changes / len(own),
        float(kind == "card" and luhn(number)),
        float(kind == "ip" and octets(own)),
        float(own.isalpha()),
        float("dot" in own.lower() or "at)" in own.lower() or "at]" in own.lower()),
        sum(c.isupper() for c in own) / len(own),
        own.count("-") + own.count("_") + own.count("/"),
        float(bool(hints)),
        float(before[-1:] in ("=", ":", '"', "'") or before[-2:] in ("= ", ": ")),
        float(before[-1:].isalnum() or before[-1:] in (".", "-", "/")),
        float(after[:1].isalnum() or (after[:1] in (".", "-", "/") and after[1:2].isalnum())),
    ]


def made_value(kind: str, true: bool, r: random.Random) -> str:
    """A made value: of this kind, or one that only looks like it."""
    number = lambda n: "".join(r.choices("0123456789", k=n))
    if kind == "email":
        name, host, other = ("".join(r.choices("etaoinshrdlucm", k=r.randint(3, 9))) for _ in range(3))
        if true:
            at, dot = r.choice([(" at ", " dot "), ("(at)", "(dot)"), (" [at] ", " [dot] "), ("[at]", "."), (" (at) ", ".")])
            return name + at + host + dot + r.choice(["com", "org", "net", "edu", "es", "fr"])
        return f"{name} at {host}.{other}"
    if kind == "ip":
        parts = [r.randint(1, 255) if true else r.randint(0, 999) for _ in range(4)]
        return ".".join(map(str, parts if true or max(parts) > 255 else [*parts[:3], 700]))
    if kind == "card":
        value = number(15)
        last = next(d for d in "0123456789" if luhn(value + d))
        return value + (last if true else str((int(last) + r.randint(1, 9)) % 10))
    if kind == "phone":
        if true:
            return r.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}"]).format(number(3), number(3), number(4))
        return r.choice(["-", "/"]).join([number(4), number(3), number(3), number(4)])
    if true:
        value = "".join(r.choices(r.choice(["0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"]), k=r.choice([24, 32, 40, 64, r.randint(100, 1000)])))
        return r.choice(['token = "{}"', "api_key: {}", "secret={}", "{}"]).format(value)
    if r.random() < 0.1:
        return r.choice("-_/x") * r.randint(20, 1000)
    words = ["".join(r.choices("etaoinshrdlu", k=r.randint(3, 9))) for _ in range(r.choice([5, 5, 5, r.randint(20, 150)]))]
    return r.choice(["-", "/", "_", ""]).join(words) + r.choice(["", number(2)])


@dataclass
class Judge:
    """The trees and the probability from which each kind of proposal is taken."""

    trees: Trees
    least: dict[str, float]

    def spans(self, text: str, certain: list[Span]) -> list[Span]:
        """All spans of a text: the certain ones and the selected proposals."""
        more = apart(proposals(text), certain)
        if not more:
            return certain
        # Proposals of one kind come from one pattern and never overlap.
        chance = self.trees.probability(np.array([describe(text, s) for s in more]))
        taken = [s for s, p in zip(more, chance, strict=True) if p >= self.least[s[0]]]
        return sorted([*certain, *taken], key=lambda s: (KINDS.index(s[0]), s[1]))


def train(docs: DataFrame) -> Judge:
    """Fit trees and thresholds on made values in places of about ``CONTEXTS`` texts."""
    texts = docs.where(F.length("text") > 0).select("doc_id", F.left("text", F.lit(CONTEXT_LENGTH)).alias("text"))
    every = max(1, texts.count() // CONTEXTS)
    some = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).orderBy("doc_id", "text")
    places = [r.text for r in some.select("text").collect()] or [""]
    r, rows, truth = random.Random(5), [], []
    for i in range(4 * CONTEXTS):
        kind, true = r.choice(KINDS), r.random() < 0.5
        value, place = made_value(kind, true, r), places[i % len(places)]
        words = place.split(" ")
        at = r.randint(0, len(words))
        text = " ".join([*words[:at], value, *words[at:]])
        begin = len(" ".join(words[:at])) + bool(at)
        for span in proposals(text):
            if span[0] == kind and begin <= span[1] < begin + len(value):
                rows.append(describe(text, span))
                truth.append(true)
    x, y = np.array(rows), np.array(truth, float)
    apart = np.arange(len(y)) % 4 == 3
    trees = Trees.fit(x[~apart], y[~apart])
    chance, kinds = trees.probability(x[apart]), x[apart, 0].astype(int)
    least = {}
    for number, kind in enumerate(KINDS):
        p, t = chance[kinds == number], y[apart][kinds == number]
        good = [c for c in np.linspace(0.5, 0.99, 50) if (p >= c).any() and t[p >= c].mean() >= PRECISION]
        least[kind] = float(good[0]) if good else 2.0
    return Judge(trees, least)


def find(docs: DataFrame, judge: Judge) -> DataFrame:
    """The spans of every text: ``doc_id, base, spans``, each an array of ``kind, begin, end``
    (``base``: the certain ones), ordered by kind and place."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32())]))
    named = lambda spans: [{"kind": k, "begin": b, "end": e} for k, b, e in spans]

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            certain = [certain_spans(t) for t in texts]
            every = [judge.spans(t, c) for t, c in zip(texts, certain, strict=True)]
            spans = [pa.array(map(named, found), kind) for found in (certain, every)]
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), *spans], ["doc_id", "base", "spans"])

        return step

    span = "array<struct<kind: string, begin: int, end: int>>"
    return map_batches(docs.select("doc_id", "text"), make, f"doc_id bigint, base {span}, spans {span}")


def redact(docs: DataFrame, judge: Judge) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets."""

    def clean(text: str | None) -> str | None:
        if not text:
            return text
        out, at = [], 0
        for kind, begin, end in sorted(judge.spans(text, certain_spans(text)), key=lambda s: (s[1], -s[2])):
            if begin >= at:
                out += [text[at:begin], f"<{kind}>"]
            at = max(at, end)
        return "".join(out) + text[at:]

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            place = batch.schema.get_field_index("text")
            texts = pa.array([clean(t) for t in batch.column(place).to_pylist()], pa.string())
            return batch.set_column(place, "text", texts)

        return step

    return map_batches(docs, make, docs.schema)
