"""Personal data in texts, disguised forms included, with source positions.

Plain identifiers are found in the text as it stands: e-mail addresses, IPv4
addresses, payment card numbers (13 to 19 digits, Luhn checksum) and phone
numbers that start with a plus (9 to 15 digits). Then a transducer rewrites
disguises: look-alike letters and digits, spelled digits ("five five"), "at"
and "dot" written out, and invisible characters. The same detectors run over
its output, and each find is mapped back to the source characters that gave
it. A disguised find is added if it doesn't overlap a plain one of its kind;
plain finds always stay.

Null texts count as empty. Texts of any length are searched whole, in time
that grows with their length. Repeated rows give repeated results, an empty
table an empty result; other columns are not read and may have any name.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9][0-9. -]+")  # stretches that can hold addresses or cards
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")

# Cyrillic and Greek letters that look like Latin ones, and Latin variants that count as i or s when case is ignored.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧοıİſ", "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXoiIs"))
# Full-width forms of the printable ASCII characters, and the mathematical digits.
LOOK_ALIKES |= {chr(0xFEE0 + c): chr(c) for c in range(33, 127)} | {chr(0x1D7CE + k): str(k % 10) for k in range(50)}
LOOKS_ALIKE = re.compile("[" + "".join(map(re.escape, LOOK_ALIKES)) + "]")
TO_LATIN = str.maketrans(LOOK_ALIKES)

DIGIT_WORDS = ["zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"]
HIDDEN = "\u00ad\u200b\u200c\u200d\u2060\ufeff"  # soft hyphen, zero-width characters, byte order mark
SPELLED = "(?:" + "|".join(DIGIT_WORDS) + r")\b"
# Each group is one disguise; the character it stands for is in OUTPUT. A bare "dot"
# counts before a number, a short label such as "com", or a label with its own "dot".
DISGUISES = re.compile(
    r"(?P<at>(?<!\s)\s*+[\[({]\s*+(?:at|@)\s*+[\])}]\s*+|(?<=\w)\s++at\s++(?=[a-z0-9-]+(?:\s++dot\s|\s*+[\[({]\s*+(?:dot|\.)\s*+[\])}])))"
    rf"|(?P<dot>(?<!\s)\s*+[\[({{]\s*+(?:dot|\.)\s*+[\])}}]\s*+|(?<=\w)\s++dot\s++(?=[0-9]|[a-z]{{2,4}}\b|{SPELLED}|[a-z0-9-]+\s++dot\s))"
    rf"|(?P<plus>\bplus\s++(?=[0-9]|{SPELLED}))"
    rf"|(?P<digit>\b{SPELLED})(?:[ -]+(?=[0-9]|{SPELLED}))?"
    rf"|(?P<hidden>[{HIDDEN}])", re.IGNORECASE)
OUTPUT = {"at": "@", "dot": ".", "plus": "+", "hidden": ""}
SPELLED_ALONE = re.compile(rf"\b{SPELLED}")
# Every other disguise holds one of these or a sign in brackets, so most texts need no rewriting.
MARKS = ("dot", "plus", *HIDDEN)
BRACKETED = re.compile(r"[\[({]\s*+(?:at|@|\.)\s*+[\])}]")


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: from each at sign, the domain ahead, then the longest local part behind."""
    free, at = 0, text.find("@")
    while at >= 0:
        if at > free and text[at - 1] in LOCAL_PART and (m := DOMAIN.match(text, at + 1)):
            start = at - 1
            while start > free and text[start - 1] in LOCAL_PART:
                start -= 1
            yield start, m.end()
            free = m.end()
        at = text.find("@", at + 1)


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of identifiers as written, by kind, then start."""
    ips, cards = [], []
    for run in NUMBERS.finditer(text):
        for m in IP.finditer(run[0]):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                ips.append(("ip", run.start() + m.start(), run.start() + m.end()))
        for m in CARD.finditer(run[0]):
            digits = NO_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                cards.append(("card", run.start() + m.start(), run.start() + m.end()))
    phones = [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(NO_DIGIT.sub("", m[0])) <= 15]
    return [("email", *span) for span in emails(text)] + ips + cards + phones


class Rewritten:
    """The transducer's output and the way back from its positions to the source."""

    def __init__(self, text: str) -> None:
        out, self.at, self.source = [], [], []  # pieces: where they start here, and their source span
        size = done = 0
        for m in DISGUISES.finditer(text):
            kind = m.lastgroup
            put = str(DIGIT_WORDS.index(m["digit"].lower())) if kind == "digit" else OUTPUT[kind]
            for piece, span in ((text[done:m.start()], (done, m.start(), True)), (put, (*m.span(), False))):
                if piece:
                    self.at.append(size)
                    self.source.append(span)
                    out.append(piece)
                    size += len(piece)
            done = m.end()
        self.at.append(size)
        self.source.append((done, len(text), True))
        self.text = "".join(out) + text[done:]

    def span(self, start: int, end: int) -> tuple[int, int]:
        """The source span of the output characters from ``start`` to ``end``."""
        first, last = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        a, b = self.source[first], self.source[last]
        return a[0] + (start - self.at[first]) * a[2], b[0] + end - self.at[last] if b[2] else b[1]


def may_disguise(latin: str) -> bool:
    """Whether ``DISGUISES`` may match; true for every text in which it does."""
    lower = latin.lower()
    return any(m in lower for m in MARKS) or bool(BRACKETED.search(lower) or SPELLED_ALONE.search(lower))


def find_personal_data(text: str | None) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, plain) by kind, then start; positions count characters, the end excluded."""
    text = text or ""
    plain = find_plain(text)
    latin = text if text.isascii() or not LOOKS_ALIKE.search(text) else text.translate(TO_LATIN)
    found = [(*x, True) for x in plain]
    if latin is not text or may_disguise(latin):
        rewritten = Rewritten(latin)
        taken = {k: [x[1:] for x in plain if x[0] == k] for k in KINDS}
        for kind, start, end in find_plain(rewritten.text):
            start, end = rewritten.span(start, end)
            if not overlaps(taken[kind], start, end):
                found.append((kind, start, end, False))
    return sorted(found, key=lambda x: (KINDS.index(x[0]), x[1]))


def overlaps(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether one of the sorted spans that don't overlap each other meets this one."""
    k = bisect_right(spans, (end - 1, 1 << 62)) - 1
    return k >= 0 and spans[k][1] > start


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row: id and ``spans``, an array of (``kind``, ``start``, ``end``, ``plain``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "plain"), x)) for x in find_personal_data(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind_of_spans)], names=["id", "spans"])

    kind_of_spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))
    kind = docs.schema[id_col].dataType.simpleString()
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return read.mapInArrow(run, f"id {kind}, spans array<struct<kind: string, start: long, end: long, plain: boolean>>").withColumnRenamed("id", id_col)
