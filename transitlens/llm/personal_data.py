"""Personal data in texts: mail addresses, IP addresses, card and phone numbers.

Plain ones are found as they stand.  Disguised ones are found in a second reading, after
transducers have undone the disguise: look-alike letters and digits of other alphabets,
digits written as words, and "at" and "dot" in place of their signs.  A transducer notes
which source characters each piece of its output comes from, so every find is reported at
its place in the source.
"""

from __future__ import annotations

import bisect
import hashlib
import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.rows import found, map_texts

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ANY_DIGIT = re.compile(r"[0-9]")


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> list[Span]:
    # Each address has one "@": its name is what stands before it, back to the last find.
    spans, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            spans.append(Span(start, last, "email"))
        at = text.find("@", at + 1)
    return spans


def plain_spans(text: str) -> list[Span]:
    """Personal data as it stands in the text: leftmost, not overlapping within a kind;
    ordered by start, then by kind."""
    spans = _emails(text)
    if ANY_DIGIT.search(text):
        spans += [Span(*m.span(), "ip") for m in IP.finditer(text)
                  if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
                spans.append(Span(*m.span(), "card"))
        spans += [Span(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅοαενικρτυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                      "aeopcyxijsdhqwABEKMHOPCTXIJSoaevikptuABEZHIKMNOPTYX", strict=True))
NUMBER_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
                "seven": "7", "eight": "8", "nine": "9"}
for _words in ("null eins zwei drei vier fünf sechs sieben acht neun", "zéro un deux trois quatre cinq six sept huit neuf",
               "cero uno dos tres cuatro cinco seis siete ocho nueve"):
    NUMBER_WORDS |= {word: str(digit) for digit, word in enumerate(_words.split())}

_number = "|".join(NUMBER_WORDS)
#: Six or more digits in a row, some as words (in plain text, three at least).
SPELLED = re.compile(rf"\b(?:(?:{_number}|[0-9]+)[ .,-]{{1,2}}){{5,}}(?:{_number}|[0-9]+)\b", re.I)
SPELLED_PART = re.compile(rf"(?:{_number})\b[ ,]*", re.I)
SIGNS = re.compile(r"(?<!\s)\s*(?:[\[({<]\s*(?P<sign>at|dot|punkt|arroba|arobase|point|punto)\s*[\])}>])\s*", re.I)
#: Without brackets the words are common, so they count only in the form of an address: what follows
#: the name, and the name itself, read backwards from there.
SPOKEN = re.compile(r"(?P<at> at |@)[A-Za-z0-9-]+(?:(?: dot |\.)[A-Za-z0-9-]+)+\b", re.I)
SPOKEN_NAME = re.compile(r"[A-Za-z0-9_%+-]+(?:(?: tod |\.)[A-Za-z0-9_%+-]+)*\b", re.I)
SPOKEN_IP = re.compile(r"(?<![0-9.])[0-9]{1,3}(?:(?: dot |\.)[0-9]{1,3}){3}(?![0-9])", re.I)
AT_WORDS = {"at", "arroba", "arobase"}
#: Last parts of domains that an address spoken without brackets may have: common ones and those of countries.
SPOKEN_ENDS = set("""com org net edu gov mil int info biz name pro app dev xyz online site shop tech cloud blog eu
    ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg ch
    ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et fi fj fk fm fo fr ga gb gd ge gf gg gh gi gl gm
    gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky kz la
    lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl no np
    nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn so sr ss st su
    sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm
    zw""".split())
#: Words that stand before "at" and the name of a site in plain sentences, as in "find us at example.com".
BEFORE_SITES = set("""us me it them him her you this that these those more is are was were be been look looking available online
    visit found find here there out up and or now live website site page information info details only free store shop sold
    hosted published posted located based read seen see""".split())
#: What shows that a single word before "at" and a site is a name: a word that asks to write to it.
CUE = re.compile(r"\b(?:e-?mails?|mail|write|ask|contact|schreib\w*|frag\w*|écri\w*|escrib\w*|correo|courriel)(?: (?:to|an|à|a))?:? $", re.I)
#: A quick look for an address with " at " and plain dots.
SPOKEN_AT = re.compile(r" at [a-z0-9-]+\.[a-z0-9]", re.I)
#: Characters past the accented letters of Latin and the usual punctuation.
FAR_CHARACTER = re.compile("[^\x00-\u036f\u1e00-\u1eff\u2010-\u2027]")
BRACKET = re.compile(r"[\[({<]")


def maybe_disguised(text: str) -> bool:
    """A quick look for traces of a disguise; it never misses one."""
    if not text.isascii() and FAR_CHARACTER.search(text) or BRACKET.search(text) and SIGNS.search(text):
        return True
    low = text.lower()
    return " dot " in low or " at " in low and SPOKEN_AT.search(text) is not None or sum(map(low.count, NUMBER_WORDS)) >= 3 and SPELLED.search(text) is not None


class Mapped:
    """A text that was rewritten piece by piece, and where each piece comes from."""

    def __init__(self, text: str) -> None:
        self.text, self.at, self.pieces = text, [0], [(0, len(text), False)]

    def rewrite(self, changes: list[tuple[int, int, str]]) -> Mapped:
        """Replace ranges of the present text, given in order, by other text."""
        if not changes:
            return self
        made, out, size, last = Mapped(""), [], 0, 0
        made.at, made.pieces = [], []

        def add(text: str, start: int, end: int, changed: bool) -> None:
            nonlocal size
            if text:
                made.at.append(size)
                made.pieces.append((start, end, changed))
                out.append(text)
                size += len(text)

        def keep(start: int, end: int) -> None:
            while start < end:
                i = bisect.bisect_right(self.at, start) - 1
                stop = min(end, self.at[i + 1] if i + 1 < len(self.at) else len(self.text))
                source, source_end, changed = self.pieces[i]
                if not changed:
                    source, source_end = source + start - self.at[i], source + stop - self.at[i]
                add(self.text[start:stop], source, source_end, changed)
                start = stop

        for start, end, new in changes:
            keep(last, start)
            add(new, self.source(start, start + 1)[0], self.source(end - 1, end)[1], True)
            last = end
        keep(last, len(self.text))
        made.text = "".join(out)
        return made

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source characters that a range of this text comes from."""
        first, last = (bisect.bisect_right(self.at, i) - 1 for i in (start, end - 1))
        (a, _, changed), (b, b_end, b_changed) = self.pieces[first], self.pieces[last]
        return a if changed else a + start - self.at[first], b_end if b_changed else b + end - self.at[last]


def _latin(c: str) -> str:
    """The plain ASCII character that ``c`` stands for, or itself."""
    if c in LOOKALIKES:
        return LOOKALIKES[c]
    plain = unicodedata.normalize("NFKC", c)
    if len(plain) == 1 and plain.isascii():
        return plain
    return str(unicodedata.digit(c, c))


def spoken_addresses(text: str) -> Iterator[list[tuple[int, int, str]]]:
    """For each address spoken without brackets, its spoken signs and what they stand for.

    A site may follow "at" in any sentence.  If its dots are plain, the name before must have a dot or a
    digit, or a word before it must ask to write to it.
    """
    last = 0
    for m in SPOKEN.finditer(text):
        name = SPOKEN_NAME.match(text[last:m.start()][::-1])
        last, start = m.end(), m.start() - (name.end() if name else 0)
        end = re.split("[ .]", m[0])[-1]
        if not name or end.lower() not in SPOKEN_ENDS:
            continue
        own = text[start:m.start()]
        if " dot " not in text[start:last].lower():
            # With a capital after the dot, two sentences may lack the space between them.
            evidence = re.search("[0-9._]", own) or CUE.search(text[max(0, start - 40):start])
            if m["at"] == "@" or end != end.lower() or own.lower() in BEFORE_SITES or not evidence:
                continue
        yield [(start + part.start(), start + part.end(), "@" if part[1].lower() == "at" else ".")
               for part in re.finditer(r" (at|dot) ", text[start:last], re.I)]


def undisguise(text: str) -> Mapped:
    """Run the transducers, one after the other, over the text."""
    # One character for one: places don't move.
    mapped = Mapped(text)
    if not text.isascii():
        mapped.text = text.translate({ord(c): _latin(c) for c in set(text) if ord(c) > 0x36F})
    signs = [(m.start(), m.end(), "@" if m["sign"].lower() in AT_WORDS else ".") for m in SIGNS.finditer(mapped.text)]
    mapped = mapped.rewrite(signs)
    spoken = [part for address in spoken_addresses(mapped.text) for part in address]
    mapped = mapped.rewrite(spoken)
    mapped = mapped.rewrite([(m.start() + dot.start(), m.start() + dot.end(), ".") for m in SPOKEN_IP.finditer(mapped.text)
                             for dot in re.finditer(" dot ", m[0], re.I)])
    spelled = []
    for m in SPELLED.finditer(mapped.text):
        whole = m[0]
        for part in SPELLED_PART.finditer(whole):
            word = re.match(r"[^\W\d_]+", part[0])[0]
            end = part.end() if part.end() < len(whole) else part.start() + len(word)
            spelled.append((m.start() + part.start(), m.start() + end, NUMBER_WORDS[word.lower()]))
    return mapped.rewrite(spelled)


def all_spans(text: str, plain: list[Span]) -> list[Span]:
    """The plain spans and, where none of the same kind is, the disguised ones."""
    if not maybe_disguised(text):
        return plain
    mapped = undisguise(text)
    if mapped.text == text:
        return plain
    more = [Span(*mapped.source(s.start, s.end), s.kind) for s in plain_spans(mapped.text)]
    taken = {kind: [s for s in plain if s.kind == kind] for kind in KINDS}

    def free(span: Span) -> bool:
        # Spans of a kind don't overlap, so the last that begins before this one's end decides.
        before = bisect.bisect_left(taken[span.kind], span.end, key=lambda s: s.start)
        return before == 0 or taken[span.kind][before - 1].end <= span.start

    return in_order(plain + [s for s in more if free(s)])


SCHEMA = ("n_email long, n_ip long, n_card long, n_phone long, plain array<struct<start: int, end: int, kind: string>>, "
          "spans array<struct<start: int, end: int, kind: string>>")


def _find(texts: pa.Array) -> dict[str, pa.Array]:
    plain = [plain_spans(t or "") for t in texts.to_pylist()]
    spans = [all_spans(t.as_py() or "", p) for t, p in zip(texts, plain)]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    made = {f"n_{k}": pa.array([sum(s.kind == k for s in p) for p in plain], pa.int64()) for k in KINDS}
    return made | {name: pa.array([[s._asdict() for s in row] for row in rows], kind) for name, rows in
                   (("plain", plain), ("spans", spans))}


def find_personal_data(docs: DataFrame, keep=("doc_id",)) -> DataFrame:
    """The ``keep`` columns and a last one, a struct of the number of ``plain`` finds of each
    kind, these finds, and all finds (``spans``), with disguised ones.  Places count code
    points.  Null counts as empty."""
    return map_texts(docs, SCHEMA, _find, keep=keep)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """For each document how much it has of each kind, a digest of the plain finds, and all finds."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found(find_personal_data(docs), "doc_id").select(
        "doc_id", *(f"n_{k}" for k in KINDS), F.sha2(joined("plain").cast("binary"), 256).alias("base_sha256"),
        joined("spans").alias("spans"), (F.size("spans") - F.size("plain")).cast("long").alias("n_disguised"))
