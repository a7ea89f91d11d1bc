"""Personal data in text: fixed patterns, and a trained character tagger for other spellings.

The tagger reads overlapping windows around digits and at signs.  Where windows
overlap their scores are averaged, and one decoding runs over each whole stretch of
joined windows, so that a span cut by one window's edge is still found once and whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from billfold.llm.arrays import bound_batches, text_blocks
from billfold.llm.tagger import PAD, Tagger

KINDS = ["email", "ip", "card", "phone"]
SPANS = "array<struct<kind: string, start: int, end: int, pattern: boolean>>"
WINDOW, STEP = 64, 32

_LOCAL = np.isin(np.arange(256), np.frombuffer(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-", np.uint8))
_DOMAIN = re.compile(rb"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))


def _digits(text: bytes) -> bytes:
    return re.sub(rb"[^0-9]", b"", text)


def luhn(digits: bytes) -> bool:
    """Whether the last digit is the right check digit."""
    total = sum(d - 48 for d in digits[-1::-2]) + sum(2 * (d - 48) - 9 * (d > 52) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: bytes) -> list[tuple[int, int, int]]:
    """(start, kind number, end) in bytes of every match of the fixed patterns.

    Emails are found from their at signs: the longest run of name characters before it
    that is not part of the previous match, and the dotted name behind it.
    """
    found, last, at = [], 0, text.find(b"@")
    while at >= 0:
        start = at
        while start > last and _LOCAL[text[start - 1]]:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, last := domain.end()))
        else:
            last = at + 1
        at = text.find(b"@", last)
    for m in _IP.finditer(text):
        if all(len(x.lstrip(b"0")) <= 3 and int(x) <= 255 for x in m[0].split(b".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return found


def _plausible(kind: int, text: bytes, around: bytes) -> bool:
    """Whether a tagged span has the content its kind needs and is no part of a longer word."""
    digits = _digits(text)
    if re.search(rb"[0-9A-Za-z\x80-\xff]", around):
        return False
    if kind == 0:
        return re.fullmatch(rb"[^@]{2,}@[^@]*\.[^@]{2,}", text) is not None
    if re.search(rb"[^-0-9 ().+]", text):
        return False
    if kind == 1:
        numbers = re.findall(rb"[0-9]+", text)
        return len(numbers) == 4 and all(len(x) <= 3 and int(x) <= 255 for x in numbers)
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 10 <= len(digits) <= 15


def labelled_examples(contexts: list[str], count: int = 2000, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Training windows: invented personal data and other numbers written into real contexts.

    Returns character codes and tags (0 outside, then first and further characters of
    each kind).  All values are random; none is taken from the texts.
    """
    rng = np.random.default_rng(seed)

    def digits(n: int) -> str:
        return "".join(map(str, rng.integers(0, 10, n)))

    def name(low: int, high: int) -> str:
        return "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(low, high)))

    def card() -> str:
        head = digits(15)
        full = next(head + str(d) for d in range(10) if luhn((head + str(d)).encode()))
        gap = rng.choice(["", " ", "-", " . "])
        return gap.join(full[i : i + 4] for i in range(0, 16, 4))

    def ip() -> str:
        return rng.choice([".", " . "], p=[0.8, 0.2]).join(map(str, rng.integers(0, 256, 4)))

    def email() -> str:
        at = rng.choice(["@", " @ "], p=[0.7, 0.3])
        return f"{name(3, 9)}{rng.choice(['', '.' + digits(2), '_' + name(2, 5)])}{at}{name(3, 8)}.{name(2, 4)}"

    def phone() -> str:
        form = rng.choice(["+{} ({}) {}-{}", "({1}) {2}-{3}", "{1}-{2}-{3}", "00{} {} {} {}", "{1}.{2}.{3}"])
        return form.format(digits(1), digits(3), digits(3), digits(4))

    def number() -> str:
        form = rng.choice(["{}", "{}.{}", "{}-{}-{}", "{}:{}", "#{}{}", "{},{}"])
        return form.format(*(digits(n) for n in rng.integers(1, 7, 3)))

    makers = [email, ip, card, phone, number, number]
    codes, tags = np.full((count, WINDOW), PAD), np.zeros((count, WINDOW), np.int64)
    for i in range(count):
        kind = int(rng.integers(0, len(makers)))
        around = (contexts[int(rng.integers(0, len(contexts)))] if contexts else "").encode()
        value = makers[kind]().encode()
        cut = int(rng.integers(0, len(around) + 1))
        at = int(rng.integers(-8, WINDOW - 16))  # some values are cut by the window's edge
        left = (b" " * WINDOW + around[:cut] + b" ")[-WINDOW:]
        line = (left + value + b" " + around[cut:] + b" " * WINDOW)[WINDOW - at if at > 0 else WINDOW + -at :]
        codes[i] = np.frombuffer(line[:WINDOW].ljust(WINDOW), np.uint8)
        if kind < len(KINDS):
            start, end = max(at, 0), min(at + len(value), WINDOW)
            tags[i, start:end] = 2 * kind + 2
            if at >= 0:
                tags[i, start] = 2 * kind + 1
    return codes, tags


def train_tagger(docs: DataFrame, text_col: str = "text", *, contexts: int = 400) -> Tagger:
    """Train on invented values set into short passages of at most ``contexts`` documents."""
    bound_batches(docs.sparkSession)
    text = F.col(text_col)
    rows = (
        docs.where(F.length(text) > 0)
        .select(F.substr(text, 1 + F.pmod(F.xxhash64(text), F.length(text)).cast("int"), F.lit(200)).alias("part"))
        .orderBy(F.xxhash64("part"), "part")
        .limit(contexts)
        .collect()
    )
    tagger = Tagger(1 + 2 * len(KINDS))
    tagger.fit(*labelled_examples([re.sub(r"[0-9@]", "", r.part) for r in rows]))
    return tagger


def tagged_spans(tagger: Tagger, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every span the tagger finds in a block of texts.

    Only windows that hold a digit or an at sign are read: no kind does without one.
    """
    marks = np.flatnonzero(_DIGIT[data] | (data == 64))
    if not len(marks):
        return []
    row = np.searchsorted(offsets, marks, side="right") - 1
    step = (marks - offsets[row]) // STEP
    # Each mark lies in two windows; a text's first step has only one.
    key = np.unique(np.stack([np.concatenate([row, row]), np.concatenate([step, np.maximum(step - 1, 0)])]), axis=1)
    row, begin = key[0], offsets[key[0]] + key[1] * STEP
    stop = offsets[row + 1]
    joined = (row[1:] == row[:-1]) & (begin[1:] <= begin[:-1] + STEP)
    stretch = np.concatenate([[0], np.cumsum(~joined)])
    first = np.flatnonzero(np.concatenate([[True], ~joined]))
    left = begin[first]
    sizes = np.minimum(begin[np.append(first[1:] - 1, len(begin) - 1)] + WINDOW, stop[first]) - left
    weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)
    base = np.cumsum(sizes + WINDOW) - sizes - WINDOW
    tags = 1 + 2 * len(KINDS)
    sums = np.zeros((int(base[-1] + sizes[-1] + WINDOW), tags), np.float32)
    shares = np.zeros(len(sums), np.float32)
    for i in range(0, len(begin), 2048):
        place = begin[i : i + 2048, None] + np.arange(WINDOW)
        codes = np.where(place < stop[i : i + 2048, None], data[np.minimum(place, len(data) - 1)], PAD)
        scores = tagger.emissions(codes) * weight[:, None]
        to = (base - left)[stretch[i : i + 2048], None] + place
        for side in (0, 1):  # windows two apart never overlap
            np.add.at(sums, to[side::2].ravel(), scores[side::2].reshape(-1, tags))
            np.add.at(shares, to[side::2].ravel(), np.broadcast_to(weight, to[side::2].shape).ravel())
    sums /= np.maximum(shares, 1)[:, None]
    found = []
    order = np.argsort(sizes, kind="stable")
    at = 0
    while at < len(order):  # stretches of like length together
        most = max(2 * int(sizes[order[at]]), 256)
        some = order[at : min(int(np.searchsorted(sizes[order], most, side="right")), at + 1024)]
        at += len(some)
        time = int(sizes[some].max())
        path = tagger.best_path(sums[np.minimum(base[some, None] + np.arange(time), len(sums) - 1)], sizes[some])
        kind = np.where(np.arange(time) < sizes[some, None], (path + 1) // 2, 0)
        fresh = np.diff(kind, axis=1, prepend=0) != 0
        fresh |= (path % 2 == 1) & (kind > 0)
        for r in np.flatnonzero(kind.any(axis=1)):
            cuts = [*np.flatnonzero(fresh[r]).tolist(), time]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if kind[r, a]:
                    found.append((int(left[some[r]]) + a, int(kind[r, a]) - 1, int(left[some[r]]) + b))
    return found


def _spans_of(tagger: Tagger, data: np.ndarray, offsets: np.ndarray) -> list[list[dict]]:
    out: list[list[dict]] = [[] for _ in offsets[1:]]
    marked = np.unique(np.searchsorted(offsets, np.flatnonzero(_DIGIT[data] | (data == 64)), side="right") - 1)
    tagged = sorted(tagged_spans(tagger, data, offsets))
    at = np.searchsorted([s[0] for s in tagged], offsets) if tagged else np.zeros(len(offsets), int)
    for r in marked.tolist():
        low = int(offsets[r])
        text = data[low : offsets[r + 1]].tobytes()
        found = [(*s, True) for s in pattern_spans(text)]
        taken = np.array([(s[0], s[2]) for s in found]).reshape(-1, 2)
        for start, kind, end in tagged[at[r] : at[r + 1]]:
            start, end = start - low, end - low
            part = text[start:end]
            start, end = start + len(part) - len(part.lstrip()), end - len(part) + len(part.rstrip())
            around = text[max(start - 1, 0) : start] + text[end : end + 1]
            if not ((taken[:, 0] < end) & (taken[:, 1] > start)).any() and _plausible(kind, text[start:end], around):
                found.append((start, kind, end, False))
        if found:
            points = np.concatenate([[0], np.cumsum((data[low : offsets[r + 1]] & 0xC0) != 0x80)])
            out[r] = [
                {"kind": KINDS[k], "start": int(points[a]), "end": int(points[b]), "pattern": p}
                for a, k, b, p in sorted(found)
            ]
    return out


_SPAN_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())])
)


def personal_data(tagger: Tagger, docs: DataFrame, text_col: str = "text") -> Column:
    """Spans of personal data in each text, by start and then kind; positions count characters.

    Everything the fixed patterns match is reported with ``pattern`` true; the tagger
    adds spans that overlap none of these.  Null and empty texts have no spans.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def find(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            spans = [s for _, offsets, data in text_blocks(texts) for s in _spans_of(shared.value, data, offsets)]
            yield pa.array(spans, _SPAN_TYPE)

    return arrow_udf(find, SPANS)(F.col(text_col))


def masked(tagger: Tagger, docs: DataFrame, text_col: str = "text") -> Column:
    """The texts with all personal data replaced by its kind in brackets, such as ``[EMAIL]``.

    Of overlapping spans the first names the kind.  A null text stays null.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def mask(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            spans = (s for _, offsets, data in text_blocks(texts) for s in _spans_of(shared.value, data, offsets))
            yield pa.array([_mask(*x) if x[1] else x[0] for x in zip(texts.to_pylist(), spans, strict=True)], pa.string())

    return arrow_udf(mask, "string")(F.col(text_col))


def _mask(text: str, spans: list[dict]) -> str:
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at : span["start"]], f"[{span['kind'].upper()}]"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])
