"""Find personal data by anchor expansion.

One Aho-Corasick pass over a text finds the anchors: at-signs, digit patterns,
URL schemes, words that announce an identifier and the marks that secret keys
begin with.  Letter case doesn't matter for them.  From each anchor a small
parser walks outwards to the exact bounds of the address or number and checks it.
Offsets are code points, the end exclusive.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")
DIGITS = frozenset(string.digits)
LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
LABEL = frozenset(string.ascii_letters + string.digits + "-")
PHONE = frozenset(string.digits + " ().-")
ACCOUNT = frozenset(string.ascii_letters + string.digits + "-_")
GROUP = frozenset(string.ascii_uppercase + string.digits)
URL_END = frozenset(string.whitespace + "<>\"'`")
SCHEMES = ("http://", "https://", "ftp://")
# words that announce an account number, an identity number or a secret
CUES = ("account", "acct", "iban", "ssn", "passport", "customer id", "user id", "api_key", "api key", "token", "password", "secret")
# how keys of widespread services begin
KEY_MARKS = ("AKIA", "ghp_", "sk_live_", "sk_test_")

Span = tuple[str, int, int]


def anchors() -> ahocorasick.Automaton:
    """The automaton: pattern to (kind of anchor, length)."""
    found = ahocorasick.Automaton()
    found.add_word("@", ("email", 1))
    for a in string.digits:
        found.add_word(f"+{a}", ("phone", 2))
        for b in string.digits:
            found.add_word(f"{a}.{b}", ("ip", 3))
            for between in ("", " ", "-"):
                found.add_word(f"{a}{between}{b}", ("card", 2 + len(between)))
    for scheme in SCHEMES:
        found.add_word(scheme, ("url", len(scheme)))
    for cue in CUES:
        found.add_word(cue, ("account", len(cue)))
    for mark in KEY_MARKS:
        found.add_word(mark.lower(), ("key", len(mark)))
    found.make_automaton()
    return found


def _run(text: str, at: int, allowed: frozenset) -> int:
    """The end of the run of ``allowed`` characters that begins at ``at``."""
    end = len(text)
    while at < end and text[at] in allowed:
        at += 1
    return at


def email(text: str, at: int, free: int) -> Span | None:
    """The address around the at-sign at ``at``; nothing before ``free`` belongs to it."""
    start = at
    while start > free and text[start - 1] in LOCAL:
        start -= 1
    end = _run(text, at + 1, LABEL)
    if start == at or end == at + 1:
        return None
    labels = 1
    while end < len(text) and text[end] == "." and (more := _run(text, end + 1, LABEL)) > end + 1:
        end, labels = more, labels + 1
    return ("email", start, end) if labels > 1 else None


def dotted(text: str, start: int) -> tuple[list[Span], int]:
    """Addresses in the chain of dotted numbers that begins at ``start``, four numbers each."""
    parts, at = [], start
    while True:
        end = _run(text, at, DIGITS)
        parts.append((at, end))
        if not (end + 1 < len(text) and text[end] == "." and text[end + 1] in DIGITS):
            break
        at = end + 1
    fits = lambda a, b: len(number := text[a:b].lstrip("0")) <= 3 and int(number or 0) <= 255
    quads = (parts[i:i + 4] for i in range(0, len(parts) - 3, 4))
    return [("ip", q[0][0], q[3][1]) for q in quads if all(fits(*p) for p in q)], end


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def card(text: str, start: int) -> tuple[list[Span], int]:
    """The digits from ``start`` on with single spaces or hyphens between, if they are a card number."""
    end = _run(text, start, DIGITS)
    while end + 1 < len(text) and text[end] in " -" and text[end + 1] in DIGITS:
        end = _run(text, end + 1, DIGITS)
    digits = text[start:end].replace(" ", "").replace("-", "")
    return [("card", start, end)] if 13 <= len(digits) <= 19 and luhn(digits) else [], end


def phone(text: str, start: int) -> tuple[list[Span], int]:
    """The international number that begins with the plus sign at ``start``."""
    end = _run(text, start + 1, PHONE)
    while text[end - 1] not in DIGITS:
        end -= 1
    if end < start + 4:
        return [], start + 1
    return [("phone", start, end)] if 9 <= sum(c in DIGITS for c in text[start:end]) <= 15 else [], end


def url(text: str, start: int) -> tuple[list[Span], int]:
    """The web address whose scheme begins at ``start``, without closing punctuation."""
    end = text.index("/", start) + 2
    first = end
    while end < len(text) and text[end] not in URL_END:
        end += 1
    stop = end
    while stop > first and text[stop - 1] in ".,;:!?)]}":
        stop -= 1
    return [("url", start, stop)] if stop > first else [], end


def _identifier(text: str, start: int, least: int) -> tuple[list[Span], int]:
    """The identifier of ``least`` characters or more, with a digit, that begins at ``start``; groups of four may have spaces between."""
    end = _run(text, start, ACCOUNT)
    group = start
    while end - group == 4 and text[end:end + 1] == " ":
        more = _run(text, end + 1, GROUP)
        if not DIGITS.intersection(text[end + 1:more]) or text[more:more + 1].isalnum():
            break
        group, end = end + 1, more
    found = text[start:end].replace(" ", "")
    return [("account", start, end)] if len(found) >= least and DIGITS.intersection(found) else [], end


def account(text: str, start: int, cue: int) -> tuple[list[Span], int]:
    """The identifier that follows the cue from ``start`` to ``cue``, with or without quotes."""
    first = cue
    while first < min(len(text), cue + 12) and text[first] in " :=#.\t\"'":
        first += 1
    if first == cue or text[start - 1:start].isalnum():
        return [], cue
    found, end = _identifier(text, first, 6)
    return found, max(cue, end)


def key(text: str, start: int, mark: int) -> tuple[list[Span], int]:
    """The secret key that begins with the mark from ``start`` to ``mark``."""
    if text[start:mark] not in KEY_MARKS or text[start - 1:start].isalnum():
        return [], mark
    found, end = _identifier(text, start, 16)
    return found, max(mark, end)


def _lowered(text: str) -> str:
    """``text`` in lower case, with every character in its place."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def personal_data(text: str | None, automaton: ahocorasick.Automaton) -> list[Span]:
    """All spans, ordered by kind as in KINDS, then by start; matches of a kind never overlap."""
    spans: list[Span] = []
    free = dict.fromkeys(KINDS, 0)
    for last, (kind, length) in automaton.iter(_lowered(text or "")):
        start = last - length + 1
        parse = {"ip": dotted, "card": card, "phone": phone, "url": url}.get(kind)
        expand = {"account": account, "key": key}.get(kind)
        kind = "account" if expand else kind
        if kind == "email":
            if start >= free[kind] and (found := email(text, start, free[kind])):
                spans.append(found)
                free[kind] = found[2]
            continue
        # an anchor inside what was read already says nothing new
        if start < free[kind]:
            continue
        if kind in ("ip", "card"):
            while start > free[kind] and text[start - 1] in DIGITS:
                start -= 1
        found, free[kind] = parse(text, start) if parse else expand(text, start, last + 1)
        spans += found
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in ``docs`` (doc_id, text): one row per document.

    Returns doc_id, a count per kind (n_email, n_ip, n_card, n_phone, n_url,
    n_account), ``spans``, every span as kind:start:end, joined by commas, and
    ``base_sha256``, the hash of that string for the first four kinds alone.
    Null and empty texts have no spans.  Repeated rows are read one by one.
    """
    counts = [f"n_{k}" for k in KINDS]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                spans = personal_data(text.as_py(), automaton)
                named = [f"{k}:{a}:{b}" for k, a, b in spans]
                base = ",".join(n for n, s in zip(named, spans, strict=True) if s[0] in BASE_KINDS)
                per_kind = {f"n_{k}": 0 for k in KINDS}
                for s in spans:
                    per_kind[f"n_{s[0]}"] += 1
                rows.append(per_kind | {"base_sha256": hashlib.sha256(base.encode()).hexdigest(), "spans": ",".join(named)})
            schema = pa.schema([(c, pa.int64()) for c in counts] + [("base_sha256", pa.string()), ("spans", pa.string())])
            columns = pa.RecordBatch.from_pylist(rows, schema)
            yield pa.record_batch([batch.column("doc_id"), *columns.columns], names=["doc_id", *schema.names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, {', '.join(f'{c} long' for c in counts)}, base_sha256 string, spans string")
